import numpy as np
import pytest

from trailstat.llm import near_vectors as operator
from trailstat.llm.near_vectors import near_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, id string, unit int"


def vectors(n=900, width=16, seed=1):
    """Made-up vectors: scattered ones, tight groups of several sizes, a chain, and odd rows."""
    rng = np.random.default_rng(seed)
    parts = [rng.normal(size=(n, width))]
    for size in (2, 5, 150):
        parts.append(rng.normal(size=width) + rng.normal(size=(size, width)) * 0.05)
    start, end = rng.normal(size=(2, width))
    parts.append(np.linspace(start, end, 25))
    held = np.concatenate(parts).astype(np.float32)
    rows = [(int(i), v.tolist()) for i, v in zip(rng.permutation(10 * len(held)), held)]
    width_of = [None] * width
    odd = [None, [], [0.0] * width, [float("nan")] + [1.0] * (width - 1), [float("inf")] + [1.0] * (width - 1), width_of]
    return rows + [(-1 - k, v) for k, v in enumerate(odd)]


def brute_force(rows, threshold):
    good = [(i, np.array(v, float)) for i, v in rows if v and None not in v and np.isfinite(v).all() and np.any(v)]
    ids = [i for i, _ in good]
    units = np.array([v / np.linalg.norm(v) for _, v in good])
    hits = units @ units.T >= threshold
    np.fill_diagonal(hits, False)
    component = np.array(ids)
    while True:
        least = np.array([min([component[k], *component[hits[k]]]) for k in range(len(ids))])
        if (least == component).all():
            break
        component = least
    result = {i: (0, i) for i, _ in rows}
    result.update({i: (int(h.sum()), int(c)) for i, h, c in zip(ids, hits, component)})
    return result


@pytest.mark.parametrize("block_rows", [64, 4096])
def test_links_and_groups_match_all_pairs(spark, monkeypatch, block_rows):
    monkeypatch.setattr(operator, "BLOCK_ROWS", block_rows)
    rows = vectors()
    docs = spark.createDataFrame([(i, v, 1, "x", 2) for i, v in rows], SCHEMA)
    found = {r.id: (r.n_links, r.component) for r in near_vectors(docs).collect()}
    assert found == brute_force(rows, 0.95)


def test_vectors_of_several_lengths(spark):
    rows = vectors(60) + [(10**6 + i, v) for i, v in vectors(40, width=5, seed=2)] + [(-50 - k, [float(k + 1)]) for k in range(4)]
    docs = spark.createDataFrame([(i, v, 1, "x", 2) for i, v in rows], SCHEMA)
    expected = {}
    for width in {len(v or []) for _, v in rows}:
        expected |= brute_force([(i, v) for i, v in rows if len(v or []) == width], 0.95) if width else {i: (0, i) for i, v in rows if not v}
    assert {r.id: (r.n_links, r.component) for r in near_vectors(docs).collect()} == expected


def test_far_subtrees_are_left_out():
    rng = np.random.default_rng(2)
    centres = np.eye(8)
    held = np.concatenate([c + rng.normal(size=(100, 8)) * 0.01 for c in centres])
    held /= np.linalg.norm(held, axis=1, keepdims=True)
    nodes = operator.fit_tree(held, 100)
    leaf, radius = operator.descend(nodes, held)
    pairs = operator.close_leaves(nodes, {k: r for k, r in enumerate(radius) if r >= 0}, 0.3)
    assert len(set(leaf)) >= 8
    assert all(np.linalg.norm(nodes[a].centre - nodes[b].centre) < 0.5 for a, b in pairs)


def test_without_usable_vectors(spark):
    assert near_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = near_vectors(spark.createDataFrame([(4, None, None, None, None)], SCHEMA)).collect()
    assert [(r.id, r.n_links, r.component) for r in rows] == [(4, 0, 4)]
