"""Personal data: strict spans against the plain rules, added spans by held-out accuracy.

All addresses and numbers below are made up for the tests.
"""

import random
import re

from odd_documents import SCHEMA, odd_documents
from pyspark.sql import functions as F

from trailstat.llm import personal_data
from trailstat.llm.personal_data import find_personal_data, listed_spans

RULES = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    doubled = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def passes(kind, match):
    digits = re.sub("[^0-9]", "", match)
    return {
        "email": True,
        "ip": kind == "ip" and all(int(part) <= 255 for part in match.split(".")),
        "card": 16 <= len(digits) <= 19 and luhn(digits),
        "phone": 8 <= len(digits) <= 15,
    }[kind]


def strict_spans(text):
    return [(kind, m.start(), m.end()) for kind, rule in RULES.items()
            for m in re.finditer(rule, text or "") if passes(kind, m.group())]


def card(rng, valid=True):
    head = "".join(rng.choice("0123456789") for _ in range(15))
    return next(head + d for d in "0123456789" if luhn(head + d) == valid)


def test_strict_spans_follow_the_rules(spark):
    rng = random.Random(2)
    pieces = ["a@b.cd", "x_@a.b.c.", "@", ".", "a..b@c-d.e_f@g.h", "1.2.3.4", "256.1.1.1", "1.2.3.4.5.6.7.8", "0001.02.3.255", " ",
              "-", "+", "\n", "+12 (34) 567-890", "+1 2", "4111 1111 1111 1111", "4111-1111-1111-1112", "é", "🙂", "12", "7", "(", ")",
              "%", "word", "a@b", "+49.30.1234567", card(rng), card(rng), " ", "$1", "\\", "[at]"]
    texts = ["".join(rng.choice(pieces) for _ in range(rng.randrange(1, 25))) for _ in range(600)]
    texts += [None, "", *(part * 1_500 for part in ["a", "a.b@", "1", "1 ", "+1 ("]), "a@b" + ".c" * 1_500]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in find_personal_data(docs).collect():
        got = [(s.kind, s.start, s.end) for s in row.spans if s.strict]
        assert got == strict_spans(texts[row.id]), texts[row.id][:200]
        assert all(0 <= s.start < s.end <= len(texts[row.id]) for s in row.spans)


def test_odd_rows(spark):
    docs = spark.createDataFrame(odd_documents(), SCHEMA).withColumn("text", F.concat_ws(" ", "text", F.lit("me@here.org")))
    found = find_personal_data(docs)
    assert found.count() == docs.count() and found.filter(F.exists("spans", lambda s: s.kind == "email")).count() == docs.count()
    assert find_personal_data(docs.limit(0)).count() == 0
    assert find_personal_data(docs.select("doc_id", F.lit(None).cast("string").alias("text"))).filter("size(spans) > 0").isEmpty()


def test_added_spans_are_mostly_real(spark):
    """Mistyped card numbers and addresses written out are found; order numbers are left alone."""
    rng = random.Random(4)
    filler = "the quick brown fox jumps over some lazy dogs near old river banks".split()
    rows, hidden, harmless = [], set(), set()
    for i in range(3000):
        words = rng.choices(filler, k=12)
        kind = rng.randrange(4)
        if kind == 0:
            valid = rng.random() < 0.9
            value, cue = card(rng, valid), "card"
            real = not valid
        elif kind == 1:
            value, cue, real = "".join(rng.choice("0123456789") for _ in range(16)), "order", False
        elif kind == 2:
            plain = rng.random() < 0.8
            value = f"{rng.choice(filler)}{i}" + ("@{}.com" if plain else " (at) {} [dot] com").format(rng.choice(filler))
            cue, real = "write", not plain
        else:
            rows.append((i, " ".join(words)))
            continue
        text = " ".join([*words[:6], cue, value, *words[6:]])
        span = (i, text.index(value), text.index(value) + len(value))
        if real:
            hidden.add(span)
        elif cue == "order" and not luhn(value):
            harmless.add(span)
        rows.append((i, text))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    added = {(r.id, s.start, s.end) for r in find_personal_data(docs).collect() for s in r.spans if not s.strict}
    assert len(hidden & added) >= 0.9 * len(hidden)
    assert len(harmless & added) <= 0.05 * len(harmless)
    assert len(hidden & added) >= 0.9 * len(added)


def test_every_candidate_is_learnt_from(spark, monkeypatch):
    tables, store = {}, personal_data.stored

    def kept(df, name):
        tables[name] = store(df, name)
        return tables[name]

    monkeypatch.setattr(personal_data, "stored", kept)
    number = F.lpad(F.pmod(F.xxhash64("id"), F.lit(10**16)).cast("string"), 16, "0")
    find_personal_data(spark.range(50_000).select(F.col("id").alias("doc_id"), F.concat(F.lit("no "), number).alias("text")))
    assert tables["personal_data_examples"].count() == 50_000


def test_spans_as_text(spark):
    docs = spark.createDataFrame([(1, "+1 234 5678 a@b.c d@e.f")], "doc_id long, text string")
    assert find_personal_data(docs).select(listed_spans(F.col("spans"))).first()[0] == "email:12:17,email:18:23,phone:0:11"
