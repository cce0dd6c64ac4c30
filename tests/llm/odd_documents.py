"""Small made-up documents with odd rows, shared by the tests of the corpus operators."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, id string"


def sentence(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice("abcdefghij") + str(rng.randrange(400)) for _ in range(n))


def odd_documents(seed: int = 5) -> list[tuple]:
    """Plain texts, exact and near copies, nulls, empty, blank and very long texts, repeated rows
    and two columns whose names operators could use themselves."""
    rng = random.Random(seed)
    texts: list[str | None] = [sentence(rng, rng.choice([3, 30, 80, 200])) for _ in range(40)]
    long = sentence(rng, 30_000)
    texts += [None, "", " \t\n ", "one", "One  two\nthree", "one two three", long, long + " end"]
    for base in texts[5:9]:
        words = base.split()
        for _ in range(12):
            changed = list(words)
            changed[rng.randrange(len(changed))] = "edit" + str(rng.randrange(9))
            texts.append(" ".join(changed))
    texts += [texts[1], texts[1].replace(" ", "\t\n"), texts[1].upper(), "é ß 漢字 🙂 x y"]
    rows = [
        (i, text, "en", None if i % 11 == 3 else f"s{i % 4}", None, "x", "y") for i, text in enumerate(texts, start=1)
    ]
    return rows + [rows[3], rows[3], (None, "no id", None, None, None, None, None)]
