"""Near-duplicate documents by bottom-k sketches of word shingles.

A document's set holds its distinct runs of five words (A-Z lower-cased), as 64-bit hashes of one
hash function; with fewer words the whole sequence is its only shingle, and without words it is
empty and linked with nothing. Two documents are linked if the Jaccard similarity of their sets
reaches the threshold.

1. Documents with the same set are one class, represented by its smallest identifier.
2. The sketch is the ``SKETCH`` smallest hashes of the set. Linked documents share most of their
   sketches, so they meet in the inverted list of at least one of the rarest values of either; lists of
   passages that many documents contain are hardly ever needed.
3. Each list goes to its most central member, the one whose values most others share. Near copies
   of one text so meet in one or a few groups, however many lists they share.
4. Within a group, blocks of bounded size are compared: overlaps of the sketches estimate which
   documents can be linked, and products of the full sets' incidence matrices give their exact similarity. A
   block reports one relative per document, never the pairs, so a group of thousands of near copies
   adds a row per document and no link is missed.

Null identifiers and repeated rows form classes like others. An empty table gives an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trailstat.llm.components import LocalGroups, connected_components
from trailstat.llm.hashed_words import mix, shingle_hashes, word_hashes
from trailstat.llm.tables import small, stored

SKETCH = 64
BLOCK_SHINGLES = 500_000
BLOCK_ROWS = 1024
CELLS = 1 << 22  # of an incidence matrix at a time


def common_share(percent: int) -> float:
    """Least share of a sketch that documents linked at ``percent`` have in common.

    It lies five standard deviations below the similarity, so about one pair in a million falls short.
    """
    similarity = percent / 100
    return similarity - 5 * math.sqrt(similarity * (1 - similarity) / SKETCH)


def _lists(rows: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, rows)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), np.concatenate([*rows, np.zeros(0, np.uint64)]).view(np.int64))


def sketch(docs: DataFrame, words: int = 5) -> DataFrame:
    """id, n_shingles, two hashes of the whole set, and the smallest values of the set."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0)
            for part in word_hashes(batch.column(1)):
                sets = [s for _, s in shingle_hashes(part, words)]
                yield pa.RecordBatch.from_arrays(
                    [
                        ids.slice(part.first, len(sets)),
                        pa.array([len(s) for s in sets], pa.int64()),
                        pa.array(np.array([s.sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64)),
                        pa.array(np.array([mix(s).sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64)),
                        _lists([s[:SKETCH] for s in sets]),
                    ],
                    names=["id", "n_shingles", "sum1", "sum2", "sketch"],
                )

    return docs.mapInArrow(run, "id long, n_shingles long, sum1 long, sum2 long, sketch array<long>")


def shingle_sets(docs: DataFrame, words: int = 5) -> DataFrame:
    """id and the whole set of shingle hashes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in word_hashes(batch.column(1)):
                sets = [s for _, s in shingle_hashes(part, words)]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(part.first, len(sets)), _lists(sets)], names=["id", "shingles"])

    return docs.mapInArrow(run, "id long, shingles array<long>")


def rare_values(classes: DataFrame, percent: int) -> DataFrame:
    """(value, id, n_shingles): for every class the rarest values of its sketch that others share.

    As many values are looked at as two linked documents can differ in, plus one; those that no
    other class has come first and are left out.
    """
    postings = classes.select("id", "n_shingles", F.size("sketch").alias("kept"), F.explode("sketch").alias("value"))
    shared = postings.groupBy("value").agg(F.count("*").alias("lists")).filter("lists > 1")
    found = postings.join(shared, "value")
    of_class = Window.partitionBy("id")
    needed = F.col("kept") - F.ceil(F.col("kept") * common_share(percent)) + 1 - (F.col("kept") - F.count("*").over(of_class))
    nth = F.row_number().over(of_class.orderBy("lists", "value"))
    central = F.sum("lists").over(of_class)
    return (
        found.withColumn("needed", needed).withColumn("nth", nth).withColumn("central", central).filter("nth <= needed")
        .select("value", "id", "n_shingles", "central")
    )


def overlaps(values: np.ndarray, ends: np.ndarray, rows: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Sizes of the intersections of the sets of ``rows`` with those of ``others``.

    Set i is ``values[ends[i]:ends[i + 1]]``. Values that one set alone has are left out at once.
    """
    owner = np.repeat(np.arange(len(ends) - 1), np.diff(ends))
    _, column, count = np.unique(values, return_inverse=True, return_counts=True)
    shared = count[column] > 1
    owner, column = owner[shared], (np.cumsum(count > 1) - 1)[column[shared]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    width, common = int(column[-1]) + 1 if len(column) else 0, np.zeros((len(rows), len(others)), dtype=np.float32)
    step = max(1, CELLS // (len(ends) - 1))
    for start in range(0, width, step):
        part = slice(*np.searchsorted(column, [start, start + step]))
        held = np.zeros((len(ends) - 1, min(step, width - start)), dtype=np.float32)
        held[owner[part], column[part] - start] = 1
        common += held[rows] @ held[others].T
    return common


def compare_blocks(table: pa.Table, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Linked documents of a table (side, id, sketch, shingles) and their smallest relative."""
    table = table.combine_chunks()
    side, ids = table["side"].to_numpy(), table["id"].to_numpy()
    rows = np.flatnonzero(side == 0)
    others = rows if (side == 0).all() else np.flatnonzero(side == 1)

    def column(name: str, kept: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        lists = table[name].combine_chunks()
        lists = lists if kept is None else lists.take(pa.array(kept))
        sizes = lists.value_lengths().to_numpy()
        return lists.flatten().to_numpy(), np.concatenate([[0], np.cumsum(sizes)])

    values, ends = column("sketch")
    kept = np.diff(ends)
    likely = overlaps(values, ends, rows, others) >= common_share(percent) * np.minimum(kept[rows][:, None], kept[others][None, :])
    likely &= ids[rows][:, None] != ids[others][None, :]
    rows, others = rows[likely.any(axis=1)], others[likely.any(axis=0)]
    if not len(rows):
        return ids[:0], ids[:0]
    left = np.union1d(rows, others)
    values, ends = column("shingles", left)
    size, ids = np.diff(ends), ids[left]
    rows, others = np.searchsorted(left, rows), np.searchsorted(left, others)
    common = overlaps(values, ends, rows, others).astype(np.int64)
    linked = 100 * common >= percent * (size[rows][:, None] + size[others][None, :] - common)
    linked &= ids[rows][:, None] != ids[others][None, :]
    groups = LocalGroups(ids)
    for i in np.flatnonzero(linked.any(axis=1)):
        groups.link(rows[i], others[linked[i]])
    found = np.union1d(rows[linked.any(axis=1)], others[linked.any(axis=0)])
    return ids[found], groups.least(found)


def near_copies(docs: DataFrame, percent: int = 80, words: int = 5, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: id, n_shingles and component (its smallest identifier)."""
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    sketches = stored(sketch(texts, words), "near_copies_sketches")
    same_set = ["n_shingles", "sum1", "sum2"]
    filled = sketches.filter("n_shingles > 0 AND id IS NOT NULL")
    classes = stored(
        filled.groupBy(*same_set).agg(F.min("id").alias("id"), F.first("sketch").alias("sketch")), "near_copies_classes"
    )
    lists = stored(rare_values(classes, percent), "near_copies_lists")
    heads = lists.groupBy("value").agg(F.max_by("id", F.struct("central", -F.col("id"))).alias("head"), F.count("*").alias("held"))
    groups = stored(lists.join(heads.filter("held > 1"), "value").select("head", "id", "n_shingles").distinct(), "near_copies_groups")

    wanted = stored(groups.select("id").distinct(), "near_copies_ids")
    sets = shingle_sets(texts.join(small(wanted), "id", "left_semi"), words).dropDuplicates(["id"])
    sets = stored(sets.join(classes.select("id", "sketch"), "id"), "near_copies_sets")
    blocks = F.greatest(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES), F.ceil(F.count("*") / BLOCK_ROWS))
    sent = (
        groups.join(groups.groupBy("head").agg(blocks.cast("int").alias("blocks")), "head")
        .withColumn("own", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
        .withColumn("theirs", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("id", "head", F.least("own", "theirs").alias("a"), F.greatest("own", "theirs").alias("b"),
                (F.col("own") > F.col("theirs")).cast("int").alias("side"))
    )

    def compare(table: pa.Table) -> pa.Table:
        return pa.table(dict(zip(("a", "b"), compare_blocks(table, percent))))

    links = sent.join(sets, "id").groupBy("head", "a", "b").applyInArrow(compare, "a long, b long")
    joined = classes.drop("sketch").join(connected_components(links), "id", "left").withColumn("component", F.coalesce("component", "id"))
    return sketches.drop("sketch").join(joined.drop("id"), same_set, "left").select(
        "id", "n_shingles", F.when(F.col("id").isNull(), None).otherwise(F.coalesce("component", "id")).alias("component")
    )


def drop_near_copies(docs: DataFrame, percent: int = 80, words: int = 5, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one document of every group, the one with the smallest identifier.

    Documents without words or identifier all stay; so do rows that repeat an identifier that stays.
    """
    found = near_copies(docs, percent, words, id_col, text_col)
    dropped = stored(found.filter("id <> component").select("id").distinct(), "near_copies_dropped")
    return docs.join(small(dropped), docs[id_col] == dropped["id"], "left_anti")
