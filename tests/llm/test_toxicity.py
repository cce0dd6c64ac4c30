import random

import numpy as np
import pyarrow as pa
from odd_documents import SCHEMA, odd_documents, sentence
from pyspark.sql import functions as F

from trailstat.llm.hashed_words import word_hashes
from trailstat.llm.labelled import label_sample
from trailstat.llm.toxicity import Keys, corpus_contexts, fit_logistic, packed_steps, toxicity_scorer, unpacked_steps


def corpus(seed=1, n=400):
    """Made-up texts; every fourth holds a few of ten made-up insults."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        words = sentence(rng, rng.choice([20, 60, 200])).split()
        toxic = i % 4 == 0
        if toxic:
            for _ in range(max(2, len(words) // 40)):
                words.insert(rng.randrange(len(words)), f"zz{rng.randrange(10)}insult")
        rows.append((i, " ".join(words), int(toxic)))
    return rows


def test_held_out_accuracy(spark):
    rows = corpus()
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(i, x) for i, _, x in rows if i < 300], "doc_id long, toxic int")
    score = toxicity_scorer(docs, label_sample(labels, F.col("toxic"), 1000))
    found = {r.doc_id: r.score for r in docs.select("doc_id", score(F.col("text")).alias("score")).collect()}
    held = [(found[i] >= 0.3, bool(x)) for i, _, x in rows if i >= 300]
    assert sum(a == b for a, b in held) >= 0.95 * len(held)


def test_odd_rows_get_a_score(spark):
    docs = spark.createDataFrame(odd_documents(), SCHEMA)
    labels = docs.select("doc_id", (F.col("doc_id") % 3 == 0).cast("int").alias("toxic"))
    score = toxicity_scorer(docs, label_sample(labels, F.col("toxic"), 1000))
    found = [r.score for r in docs.select(score(F.col("text")).alias("score")).collect()]
    assert len(found) == docs.count() and all(0 <= s <= 1 for s in found)


def test_without_labels_or_documents(spark):
    docs = spark.createDataFrame(odd_documents(), SCHEMA)
    none = spark.createDataFrame([], "doc_id long, toxic int")
    score = toxicity_scorer(docs, label_sample(none, F.col("toxic"), 10))
    assert {r.score for r in docs.select(score(F.col("text")).alias("score")).collect()} == {0.5}
    empty = spark.createDataFrame([], SCHEMA)
    score = toxicity_scorer(empty, label_sample(none, F.col("toxic"), 10))
    assert empty.select(score(F.col("text"))).count() == 0


def test_different_predecessors_are_counted_without_limit(spark):
    texts = [f"p{i} often" for i in range(5000)] + [f"p{i} seldom" for i in range(700)] * 2
    texts += ["often", "often", "seller p1", "selling p1", None, ""]
    known = next(word_hashes(pa.array(["often seldom sellers"])))
    words, stems = Keys(known.hashes[:2]), Keys(known.stems()[2:])
    docs = spark.createDataFrame([(t,) for t in texts], "text string").repartition(5)
    found = {r.unit: r.contexts for r in corpus_contexts(docs, words, stems).collect()}
    often, seldom = words.find(known.hashes[:2])
    # "often" also starts a text; the rest are p0 to p4999 at a start and p1 after two words.
    # "seller" begins like the third known word, "selling" does not.
    assert found == {often: 5001, seldom: 700, 2: 1, 3: 5000 + 2 + 1}


def test_an_expression_of_ordinary_words_counts(spark):
    """Made-up texts: all hold the same two words, the toxic ones side by side."""
    rng = random.Random(2)
    rows = []
    for i in range(600):
        words = sentence(rng, 40).split()
        for _ in range(2):
            at = rng.randrange(5, 30)
            words[at:at] = ["cold", "fish"] if i % 4 == 0 else ["fish", words[at], "cold"]
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(i, x) for i, _, x in rows if i < 400], "doc_id long, toxic int")
    score = toxicity_scorer(docs, label_sample(labels, F.col("toxic"), 1000))
    found = {r.doc_id: r.score for r in docs.select("doc_id", score(F.col("text")).alias("score")).collect()}
    held = [(found[i] >= 0.3, bool(x)) for i, _, x in rows if i >= 400]
    assert sum(a == b for a, b in held) >= 0.95 * len(held)


def test_fit_of_well_separated_texts():
    rng = np.random.default_rng(1)
    labels = (rng.random(5000) < 0.1).astype(float)
    # Made-up features that nearly repeat each other, as those of texts do.
    mark = np.where(labels == 1, 5, -9) + rng.normal(size=5000)
    features = np.stack([mark, mark / 2 + rng.normal(size=5000) * 0.01, np.maximum(mark, 0) ** 2], axis=1)
    weights = fit_logistic(features, labels)
    assert (((weights[0] + features @ weights[1:]) > 0) == labels).mean() > 0.999


def test_word_pairs_are_packed_small():
    rng = np.random.default_rng(1)
    firsts = rng.integers(0, 2**46, 2000, dtype=np.uint64) << np.uint64(18)
    # Each of 2,000 made-up first words stands before 50 of 200,000 known words.
    pairs = np.unique(np.repeat(firsts, 50) | rng.integers(0, 200_000, 100_000, dtype=np.uint64))
    data = packed_steps(pairs)
    assert np.array_equal(unpacked_steps(data), pairs)
    assert len(pa.compress(data, codec="lz4", asbytes=True)) < 4 * len(pairs)
