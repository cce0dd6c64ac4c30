"""Mixing sources to target weights by hash thresholds.

Every document has a fixed hash. Words are summed by source and hash bucket; the first bucket
in which a source's running total passes its budget is refined into smaller buckets until a single
hash value is left. Documents below that threshold are taken, so the selection is a plain filter,
nothing is sorted, and a larger budget always takes a superset. Budgets above a source's size
repeat the whole source and take the rest by threshold.

Rows with equal identifiers share a hash and are taken together. A null source is a source of its
own; null texts have size 0. An empty table gives an empty mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trailstat.llm.tables import small, stored

HASH_BITS = 60
BUCKET_BITS = 12


def word_count(text: Column) -> Column:
    """Number of words, runs of characters outside ``[\\x20\\x09-\\x0D]``; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def mix_hash(identifier: Column) -> Column:
    return F.xxhash64(identifier).bitwiseAND((1 << HASH_BITS) - 1)


def source_targets(sizes: DataFrame, weights: list[float], share: float, most: float) -> DataFrame:
    """Add ``target`` to one row per source (source, source_size).

    Sources in code-point order, null last, have the repeating ``weights`` and share ``share``
    times all words. No target exceeds ``most`` times its source; the excess goes to the others by
    weight. With the sources ordered by limit per weight, those before the first one whose limit
    exceeds its part of what is left are the ones at their limit.
    """
    order = Window.orderBy(F.col("source").isNull(), "source")
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), F.col("_nth") % len(weights) + 1)
    sources = (
        sizes.withColumn("_nth", (F.row_number().over(order) - 1).cast("int"))
        .withColumn("_weight", weight)
        .withColumn("_limit", F.col("source_size") * F.lit(float(most)))
    )
    ranked = Window.orderBy(F.col("_limit") / F.col("_weight"), "_nth")
    before = ranked.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) * F.lit(float(share)) - F.coalesce(F.sum("_limit").over(before), F.lit(0.0))
    weight_left = F.sum("_weight").over(everything) - F.coalesce(F.sum("_weight").over(before), F.lit(0.0))
    sources = sources.withColumn("_level", left / weight_left)
    free = F.col("_limit") > F.col("_level") * F.col("_weight")
    level = F.min(F.when(free, F.struct(F.col("_limit") / F.col("_weight"), "_nth", "_level"))).over(everything)
    return sources.withColumn(
        "target", F.least("_limit", F.coalesce(level["_level"] * F.col("_weight"), F.col("_limit")))
    ).drop("_nth", "_weight", "_limit", "_level")


def thresholds(rows: DataFrame, targets: DataFrame) -> DataFrame:
    """Add ``times`` (whole repeats) and ``below`` (hash threshold) to the table of targets.

    ``rows`` is a stored table of source, size and hash. The document at the threshold is taken if
    that brings the source closer to its target.
    """
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    plan = targets.withColumn("times", whole.cast("int")).withColumn(
        "_rest", F.col("target") - F.col("times") * F.col("source_size")
    )
    edge = plan.select("source", "_rest", F.lit(0).cast("long").alias("_bucket"), F.lit(0).cast("long").alias("_sum"))
    for shift in range(HASH_BITS - BUCKET_BITS, -1, -BUCKET_BITS):
        edges = small(edge.select(F.col("source").alias("_source"), "_rest", F.col("_bucket").alias("_outer"), "_sum"))
        inside = F.col("source").eqNullSafe(F.col("_source")) & (
            F.shiftright("hash", shift + BUCKET_BITS) == F.col("_outer")
        )
        sums = (
            rows.join(edges, inside)
            .groupBy("source", "_rest", "_sum", F.shiftright("hash", shift).alias("_bucket"))
            .agg(F.sum("size").alias("_size"))
        )
        running = Window.partitionBy("source").orderBy("_bucket")
        upto = F.col("_sum") + F.sum("_size").over(running)
        passed = sums.withColumn("_upto", upto).filter(F.col("_upto") > F.col("_rest"))
        first = passed.groupBy("source").agg(F.min(F.struct("_bucket", "_rest", "_upto", "_size")).alias("_edge"))
        edge = stored(
            first.select("source", "_edge._rest", "_edge._bucket", (F.col("_edge._upto") - F.col("_edge._size")).alias("_sum"),
                         F.col("_edge._upto").alias("_upto")),
            "mix_edges",
        )
    closer = (F.col("_upto") - F.col("_rest")) < (F.col("_rest") - F.col("_sum"))
    found = edge.select(F.col("source").alias("_source"), (F.col("_bucket") + closer.cast("long")).alias("_below"))
    return (
        plan.join(found, F.col("source").eqNullSafe(F.col("_source")), "left")
        .withColumn("below", F.when(F.col("_rest") > 0, F.coalesce("_below", F.lit(0))).otherwise(0))
        .drop("_source", "_below", "_rest")
    )


def plan_mix(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: tuple[float, ...] = (5, 2, 1),
    share: float = 1.5,
    most: float = 2.0,
) -> tuple[DataFrame, DataFrame]:
    """The sized rows (id, source, size, hash) and the plan per source, both stored tables."""
    rows = stored(
        docs.select(
            F.col(id_col).alias("id"),
            F.col(source_col).alias("source"),
            word_count(F.col(text_col)).alias("size"),
            mix_hash(F.col(id_col)).alias("hash"),
        ),
        "mix_rows",
    )
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = stored(source_targets(sizes, list(weights), share, most), "mix_targets")
    return rows, stored(thresholds(rows, targets), "mix_plan")


def copies(plan_times: Column, below: Column, hashed: Column) -> Column:
    """How many times the mix takes a document."""
    return plan_times + (hashed < below).cast("int")


def mix_documents(docs: DataFrame, id_col: str = "doc_id", source_col: str = "source", **settings) -> DataFrame:
    """The mixed corpus: rows of ``docs``, repeated as often as the mix takes them."""
    _, plan = plan_mix(docs, id_col=id_col, source_col=source_col, **settings)
    # Whole rows travel in one column, so theirs may have any name.
    rows = docs.select(F.struct("*").alias("row"), F.col(source_col).alias("row_source"), mix_hash(F.col(id_col)).alias("hash"))
    taken = rows.join(small(plan), F.col("row_source").eqNullSafe(F.col("source"))).withColumn(
        "copies", copies(F.col("times"), F.col("below"), F.col("hash"))
    )
    return taken.filter("copies > 0").select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")
