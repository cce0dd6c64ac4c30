"""Periodic runs against a search of every stretch and period."""

import hashlib

import numpy as np
import pytest

from trailstat.llm import periodic_runs
from trailstat.llm.periodic_runs import Extensions, find_runs, run_digests, runs_of_words


def every_run(words, shortest=6, repeats=4):
    """All (start, length, period), by trying every period at every start."""
    n, best = len(words), {}
    for q in range(1, n // repeats + 1):
        start = 0
        while start < n - q:
            end = start
            while end < n - q and words[end] == words[end + q]:
                end += 1
            length = end + q - start
            if length >= max(shortest, repeats * q):
                best.setdefault((start, length), q)
            start = end + 1
    return sorted((start, length, q) for (start, length), q in best.items())


def collapse(words, runs):
    dropped = {i for start, length, q in runs for i in range(start + q, start + length)}
    return " ".join(word for i, word in enumerate(words) if i not in dropped)


def test_extensions_count_equal_words():
    rng = np.random.default_rng(3)
    for letters, n in [(1, 90), (2, 200), (3, 150)]:
        codes = rng.integers(0, letters, n)
        codes[n // 2:n // 2 + 40] = codes[:40]
        common = Extensions(codes, letters)
        i, j = rng.integers(0, n + 1, (2, 400))
        i, j = i[i != j], j[i != j]
        for a, b, got in zip(i, j, common(i, j)):
            length = 0
            while max(a, b) + length < n and codes[a + length] == codes[b + length]:
                length += 1
            assert got == length


@pytest.mark.parametrize("repeats", [2, 4])
def test_runs_equal_a_search_of_all_stretches(monkeypatch, repeats):
    monkeypatch.setattr(periodic_runs, "GRID_POINTS", 50)
    rng = np.random.default_rng(repeats)
    for _ in range(40):
        documents = []
        for _ in range(rng.integers(1, 6)):
            words = [b"abc"[k:k + 1] for k in rng.integers(0, rng.integers(1, 4), rng.integers(0, 60))]
            at, q = rng.integers(0, len(words) + 1), rng.integers(1, 9)
            words[at:at] = [b"x%d" % (k % q) for k in range(rng.integers(0, 50))]
            documents.append(words)
        runs = runs_of_words(documents, 6, repeats)
        for number, words in enumerate(documents):
            got = [tuple(row) for row in runs[runs[:, 0] == number][:, 1:].tolist()]
            assert got == every_run(words, 6, repeats)


def test_documents_of_every_kind(spark):
    words = {
        1: "one two three four five six seven".split(),
        2: ["so"] * 6 + "it ends".split(),
        3: ("a b c " * 5 + "a b d d d d d d").split(),
        4: ("la " * 5000 + "li " * 5000).split(),
        5: ["é ö", "\x1c"] * 4,
    }
    texts = {k: " \n\t ".join(v) for k, v in words.items()} | {6: None, 7: "", 8: " \r\n "}
    rows = [(k, v, "x") for k, v in texts.items()] + [(3, texts[3], "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    found = {}
    for row in find_runs(docs).collect():
        found.setdefault(row.id, []).append(([tuple(r) for r in row.runs], row.collapsed))
    assert {k: len(v) for k, v in found.items()} == {k: 2 if k == 3 else 1 for k in texts}
    for k, results in found.items():
        runs = every_run(words.get(k, []))
        assert all(result == (runs, collapse(words.get(k, []), runs)) for result in results)
    assert find_runs(docs.limit(0)).count() == 0


def test_digests_name_the_longest_run(spark):
    docs = spark.createDataFrame(
        [("p", "b b b b b b c a a a a a a d " + "e f " * 3), ("q", "no run")], "name string, body string"
    )
    rows = {r.id: r for r in run_digests(find_runs(docs, id_col="name", text_col="body")).collect()}
    p, q = rows["p"], rows["q"]
    assert (p.n_runs, p.start, p.length, p.period, p.exponent_milli) == (2, 0, 6, 1, 6000)
    assert p.runs_sha256 == hashlib.sha256(b"0,6,1\n7,6,1\n").hexdigest()
    assert p.collapsed_sha256 == hashlib.sha256(b"b c a d e f e f e f").hexdigest()
    assert (q.n_runs, q.start, q.length, q.period, q.exponent_milli) == (0, None, None, None, None)
    assert q.runs_sha256 == hashlib.sha256(b"").hexdigest()
