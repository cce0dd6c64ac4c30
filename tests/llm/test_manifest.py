"""The manifest against trees built node by node in plain Python."""

import hashlib

import pytest
from odd_documents import SCHEMA, odd_documents
from pyspark.sql import functions as F

from trailstat.llm import manifest
from trailstat.llm.manifest import build_manifest, fold, manifest_digests, row_digest

COLUMNS = ["doc_id", "source", "lang", "n_chars", "text"]


def h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    texts = [None if row[c] is None else str(row[c]) for c in COLUMNS]
    return h(*("-" if t is None else f"{len(t.encode())}:{t}" for t in texts))


def climb(nodes):
    """(last node, for every first node the nodes beside it, level by level)."""
    besides, under = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(k, min(k + 3, len(nodes))) for k in range(0, len(nodes), 3)]
        for run in runs:
            for k in run:
                for i in under[k]:
                    besides[i] += [nodes[other] for other in run if other != k]
        under = [[i for k in run for i in under[k]] for run in runs]
        nodes = [h(*(nodes[k] for k in run)) for run in runs]
    return nodes[0], besides


def expected(rows):
    """Sorted (doc_id, leaf, subroot, root, digest of the nodes beside)."""
    groups = {}
    for row in rows:
        groups.setdefault(row["source"], []).append((row["doc_id"] is not None, row["doc_id"] or 0, leaf(row), row["doc_id"]))
    names = sorted(groups, key=lambda name: (name is not None, (name or "").encode()))
    trees = {name: (sorted(groups[name]), *climb([node for _, _, node, _ in sorted(groups[name])])) for name in names}
    root, above = climb([trees[name][1] for name in names])
    return sorted(
        ((i, node, top, root, h(*beside, *above[k])) for k, name in enumerate(names)
         for (_, _, node, i), beside in zip(trees[name][0], trees[name][2]) for top in [trees[name][1]]),
        key=str,
    )


def digests(docs, seen=None):
    values = [F.col(c) for c in COLUMNS]
    return manifest_digests(build_manifest(docs, row_digest(*values), seen=seen if seen is not None else row_digest(*values)))


@pytest.mark.parametrize("levels", [1, 2, 6])
def test_every_node_equals_a_plain_tree(spark, monkeypatch, levels):
    monkeypatch.setattr(manifest, "LEVELS", levels)
    monkeypatch.setattr(manifest, "SPAN", 3**levels)
    rows = [(i, f"text {i}\n", "en", source, i, None, None)
            for source, n in [("a", 1), ("b", 2), ("ab", 3), ("é", 4), ("", 10), (None, 28), ("Z", 83)]
            for i in range(n * 1000, n * 1001)]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = digests(docs).collect()
    assert sorted([tuple(r)[:5] for r in got], key=str) == expected([r.asDict() for r in docs.collect()])
    assert all(r.verified and r.folded_root == r.root for r in got)


def test_odd_rows_and_changed_rows(spark):
    docs = spark.createDataFrame(odd_documents(), SCHEMA)
    seen = row_digest(*(F.col(c) for c in COLUMNS[:-1]), F.regexp_replace("text", "\n", ""))
    got = digests(docs, seen).collect()
    rows = [r.asDict() for r in docs.collect()]
    assert sorted([tuple(r)[:5] for r in got], key=str) == expected(rows)
    changed = {leaf(r) for r in rows if "\n" in (r["text"] or "")}
    assert changed and all(r.verified == (r.leaf not in changed) for r in got)
    assert digests(docs.limit(0)).count() == 0


def test_a_proof_serves_its_own_row_only(spark):
    docs = spark.range(50).select(F.col("id").alias("doc_id"), F.lit("s").alias("source"))
    found = build_manifest(docs, row_digest(F.col("doc_id"))).withColumn("folded", fold(F.lit("0" * 64), F.col("proof")))
    assert found.filter("folded = root").isEmpty() and found.select("root").distinct().count() == 1
