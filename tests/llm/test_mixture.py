import re
from collections import Counter, defaultdict

import pytest
from odd_documents import SCHEMA, odd_documents
from pyspark.sql import functions as F

from trailstat.llm.mixture import copies, mix_documents, plan_mix


def targets(sizes, weights=(5, 2, 1), share=1.5, most=2.0):
    """Share by weight, stop sources at their limit, share the excess again until none is above."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    result, free, left = {}, set(names), share * sum(sizes.values())
    while free:
        total = sum(weight[s] for s in free)
        over = {s for s in free if left * weight[s] / total >= most * sizes[s]}
        if not over:
            result.update({s: left * weight[s] / total for s in free})
            break
        for s in over:
            result[s] = most * sizes[s]
        left -= sum(result[s] for s in over)
        free -= over
    return result


def check(spark, rows):
    rows_, plan = plan_mix(spark.createDataFrame(rows, SCHEMA))
    sizes = Counter()
    for r in rows:
        sizes[r[3]] += len(re.findall(r"[^\x20\x09-\x0D]+", r[1] or ""))
    plans = {r.source: r for r in plan.collect()}
    wanted = targets(sizes)
    assert {s: p.source_size for s, p in plans.items()} == dict(sizes)
    for source, p in plans.items():
        assert p.target == pytest.approx(wanted[source])
    taken, largest = Counter(), defaultdict(int)
    for r in rows_.collect():
        p = plans[r.source]
        n = p.times + (r.hash < p.below)
        assert 0 <= n <= 2
        taken[r.source] += n * r.size
        largest[r.source] = max(largest[r.source], r.size)
    for source in plans:
        assert abs(taken[source] - wanted[source]) <= largest[source]
    return taken


def test_targets_are_met_and_reruns_agree(spark):
    rows = odd_documents()
    assert check(spark, rows) == check(spark, rows[::-1])


def test_mixed_corpus_repeats_rows(spark):
    docs = spark.createDataFrame(odd_documents(), SCHEMA)
    sized, plan = plan_mix(docs)
    plan = plan.withColumnRenamed("source", "_source")
    wanted = sized.join(plan, F.col("source").eqNullSafe(F.col("_source"))).agg(
        F.sum(copies(F.col("times"), F.col("below"), F.col("hash")))
    ).first()[0]
    mixed = mix_documents(docs)
    assert mixed.columns == docs.columns
    assert mixed.count() == wanted


def test_empty_table(spark):
    assert mix_documents(spark.createDataFrame([], SCHEMA)).count() == 0


def test_sources_without_words(spark):
    docs = spark.createDataFrame([(1, None, None, "a", None, None, None), (2, "", None, None, None, None, None)], SCHEMA)
    assert mix_documents(docs).count() == 0
