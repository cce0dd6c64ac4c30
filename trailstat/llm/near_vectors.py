"""Near-duplicate vectors by a dual traversal of a cover tree.

The tree is fitted on a bounded sample: nested levels of centres, each level with half the radius of
the one above. Every vector then descends to its nearest leaf, and each node keeps as its covering
radius the largest distance of any vector below it. Two nodes are compared from the root down, and a
pair of subtrees is left out as soon as the distance of the centres less both covering radii exceeds
the threshold: no vectors below them can be linked. Surviving pairs of leaves are compared vector by
vector in double precision, in blocks of bounded size, so links are exact and no leaf has to fit into
a task. A block pair reports each vector's number of links and its smallest relative, never the pairs.

Vectors that are null, zero, of another length than the first centre's, or hold null or non-finite
components are linked with nothing. Null identifiers are left unlinked too. An empty table gives an
empty result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailstat.llm.components import LocalGroups, connected_components
from trailstat.llm.tables import stored

SAMPLE_ROWS = 4096
MAX_LEAVES = 256
BLOCK_ROWS = 4096
TILE_ROWS = 512
SLACK = 1e-9  # distances are computed in double precision


@dataclass
class Node:
    centre: np.ndarray
    number: int
    children: list["Node"] = field(default_factory=list)


def fit_tree(sample: np.ndarray, leaf_rows: float) -> list[Node]:
    """Nodes of a cover tree, the root first.

    A node is split while it holds more than ``leaf_rows`` vectors of the sample. Its children are
    centres more than half its radius apart; every vector goes to the nearest child.
    """
    root = Node(sample[0] if len(sample) else np.zeros(0), 0)
    nodes, todo = [root], [(root, sample, 1.0)]
    while todo:
        node, held, radius = todo.pop(0)
        if len(held) <= leaf_rows or radius < 1e-3:
            continue
        room = min(max(2, math.ceil(len(held) / leaf_rows)), MAX_LEAVES - len(nodes))
        if room < 2:
            break
        centres = [node.centre]
        nearest = np.linalg.norm(held - node.centre, axis=1)
        while len(centres) < room and nearest.max() > radius:
            centres.append(held[int(nearest.argmax())])
            nearest = np.minimum(nearest, np.linalg.norm(held - centres[-1], axis=1))
        if len(centres) == 1:  # all within the radius: the next level halves it
            todo.append((node, held, radius / 2))
            continue
        owner = np.argmin([np.linalg.norm(held - c, axis=1) for c in centres], axis=0)
        for k, centre in enumerate(centres):
            child = Node(centre, len(nodes))
            nodes.append(child)
            node.children.append(child)
            todo.append((child, held[owner == k], radius / 2))
    return nodes


def descend(nodes: list[Node], vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The leaf of every vector, and per node the largest distance of a vector below it."""
    leaf = np.zeros(len(vectors), dtype=np.int32)
    radius = np.full(len(nodes), -1.0)
    todo = [(nodes[0], np.arange(len(vectors)))]
    while todo:
        node, rows = todo.pop()
        if not len(rows):
            continue
        radius[node.number] = np.linalg.norm(vectors[rows] - node.centre, axis=1).max()
        leaf[rows] = node.number
        if node.children:
            owner = np.argmin([np.linalg.norm(vectors[rows] - c.centre, axis=1) for c in node.children], axis=0)
            todo += [(child, rows[owner == k]) for k, child in enumerate(node.children)]
    return leaf, radius


def close_leaves(nodes: list[Node], radius: dict[int, float], reach: float) -> list[tuple[int, int]]:
    """Pairs of leaves that can hold vectors within ``reach`` of each other."""
    found, todo = [], [(nodes[0], nodes[0])]
    while todo:
        a, b = todo.pop()
        if a.number not in radius or b.number not in radius:
            continue
        if np.linalg.norm(a.centre - b.centre) - radius[a.number] - radius[b.number] > reach + SLACK:
            continue
        if not a.children and not b.children:
            found.append((a.number, b.number))
        elif a is b:
            todo += [(x, y) for i, x in enumerate(a.children) for y in a.children[i:]]
        elif a.children and (not b.children or radius[a.number] >= radius[b.number]):
            todo += [(x, b) for x in a.children]
        else:
            todo += [(a, y) for y in b.children]
    return found


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1) if len(column) else np.zeros((0, 0))


def compare_blocks(table: pa.Table, threshold: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Links within or between the blocks of a table (side, id, unit): ids, links, smallest relative."""
    side = table["side"].to_numpy()
    ids, units = table["id"].to_numpy(), _matrix(table["unit"].combine_chunks())
    one = bool((side == 0).all())
    first = np.flatnonzero(side == 0)
    second = first if one else np.flatnonzero(side == 1)
    links = np.zeros(len(ids), dtype=np.int64)
    groups = LocalGroups(ids)

    for start in range(0, len(first), TILE_ROWS):
        rows = first[start:start + TILE_ROWS]
        hits = units[rows] @ units[second].T >= threshold
        if one:
            hits[np.arange(len(rows)), np.arange(start, start + len(rows))] = False
        links[rows] += hits.sum(axis=1)
        if not one:
            links[second] += hits.sum(axis=0)
        for i in np.flatnonzero(hits.any(axis=1)):
            groups.link(rows[i], second[hits[i]])
    linked = np.flatnonzero(links)
    return ids[linked], links[linked], groups.least(linked)


def near_vectors(vectors: DataFrame, threshold: float = 0.95, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """One row per row of ``vectors``: id, n_links and component (smallest identifier reachable)."""
    values = F.transform(F.col(vector_col), lambda v: v.cast("double"))
    norm = F.sqrt(F.aggregate("values", F.lit(0.0), lambda s, v: s + v * v))
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), values.alias("values")).withColumn("norm", norm)
    usable = F.col("id").isNotNull() & (F.col("norm") > 0) & (F.col("norm") < float("inf"))
    units = stored(
        rows.filter(usable).select("id", F.transform("values", lambda v: v / F.col("norm")).alias("unit"))
        .withColumn("width", F.size("unit")),
        "near_vectors_units",
    )
    everyone = vectors.select(F.col(id_col).cast("long").alias("id"))
    widths = [row["width"] for row in units.select("width").distinct().collect()]  # one row per length of vectors
    if not widths:
        return everyone.withColumn("n_links", F.lit(0).cast("long")).withColumn("component", F.col("id"))
    # Vectors of different lengths have no cosine, so each length is a table of its own.
    parts = [_found_links(units.filter(F.col("width") == width).drop("width"), threshold) for width in widths]
    found = reduce(DataFrame.unionByName, parts)
    links = found.groupBy("id").agg(F.sum("links").alias("n_links"))
    joined = links.join(connected_components(found.select(F.col("id").alias("a"), F.col("least").alias("b"))), "id", "left")
    return everyone.join(joined, "id", "left").select(
        "id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component", "id").alias("component")
    )


def _found_links(units: DataFrame, threshold: float) -> DataFrame:
    """Stored rows (id, links, least) for unit vectors (id, unit) of one length."""
    sample = units.orderBy(F.xxhash64("id")).limit(SAMPLE_ROWS).select("unit").toArrow()
    centres = _matrix(sample["unit"].combine_chunks())
    count = units.count()
    nodes = fit_tree(centres, max(BLOCK_ROWS * len(centres) / count, len(centres) / MAX_LEAVES))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaf, radius = descend(nodes, _matrix(batch.column(1)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(leaf), pa.nulls(len(leaf), pa.int32()), pa.nulls(len(leaf), pa.float64())],
                names=["id", "unit", "leaf", "node", "radius"],
            )
            reached = np.flatnonzero(radius >= 0).astype(np.int32)
            none = len(reached)
            yield pa.RecordBatch.from_arrays(
                [pa.nulls(none, pa.int64()), pa.nulls(none, batch.column(1).type), pa.nulls(none, pa.int32()),
                 pa.array(reached), pa.array(radius[reached])],
                names=["id", "unit", "leaf", "node", "radius"],
            )

    placed = stored(
        units.select("id", "unit").mapInArrow(place, "id long, unit array<double>, leaf int, node int, radius double"),
        "near_vectors_placed",
    )
    covering = {r.node: r.radius for r in placed.filter("node IS NOT NULL").groupBy("node").agg(F.max("radius").alias("radius")).collect()}
    pairs = close_leaves(nodes, covering, math.sqrt(2 - 2 * threshold))

    held = placed.filter("id IS NOT NULL")
    sizes = {r.leaf: r["count"] for r in held.groupBy("leaf").count().collect()}  # at most MAX_LEAVES rows
    blocks = {leaf: math.ceil(n / BLOCK_ROWS) for leaf, n in sizes.items()}
    plan = units.sparkSession.createDataFrame(
        [(a, b, 0, blocks[a], blocks[b]) for a, b in pairs] + [(b, a, 1, blocks[b], blocks[a]) for a, b in pairs],
        "leaf int, other int, side int, own_blocks int, other_blocks int",
    )
    # Each vector goes to every pair of blocks that its own block is part of.
    sent = (
        held.join(F.broadcast(plan), "leaf")
        .withColumn("own", F.pmod(F.xxhash64("id"), F.col("own_blocks")).cast("int"))
        .withColumn("theirs", F.explode(F.sequence(F.lit(0), F.col("other_blocks") - 1)))
    )
    same = F.col("leaf") == F.col("other")
    wanted = ~same | ((F.col("side") == 0) & (F.col("own") <= F.col("theirs"))) | ((F.col("side") == 1) & (F.col("own") > F.col("theirs")))
    first = F.col("side") == 0
    sent = sent.filter(wanted).select(
        F.when(first, F.col("leaf")).otherwise(F.col("other")).alias("leaf_a"),
        F.when(first, F.col("other")).otherwise(F.col("leaf")).alias("leaf_b"),
        F.when(first, F.col("own")).otherwise(F.col("theirs")).alias("block_a"),
        F.when(first, F.col("theirs")).otherwise(F.col("own")).alias("block_b"),
        "side", "id", "unit",
    )

    def compare(table: pa.Table) -> pa.Table:
        return pa.table(dict(zip(("id", "links", "least"), compare_blocks(table, threshold))))

    return stored(
        sent.groupBy("leaf_a", "leaf_b", "block_a", "block_b").applyInArrow(compare, "id long, links long, least long"),
        "near_vectors_found",
    )
