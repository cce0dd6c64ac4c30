"""Intermediate tables in the shared working folder, and joins with small key tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trailstat.session import work_dir

BROADCAST_ROWS = 500_000


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder of the shared working storage and read it back.

    This cuts the lineage: what follows survives the loss of executors without computing the
    earlier steps again, and sees one fixed version of every row.
    """
    path = work_dir(df.sparkSession, name, fresh=True)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a stored table of short rows for broadcast if it has at most ``rows`` rows.

    A longer table is returned as it is and joins by a shuffle.
    """
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df


def number_within(df: DataFrame, groups: list[str], spread: list[str], pieces: int = 64) -> DataFrame:
    """Add ``place``: 0, 1, 2, ... without gaps within each group, for a stored table.

    No group is ordered in one task: rows are numbered within ``pieces`` parts of their group,
    chosen by a hash of ``spread``, and a table of part sizes gives the parts their first number.
    The numbering follows the hash order of ``spread``, so reruns agree up to rows equal in it.
    """
    order = F.xxhash64(*spread)
    parts = df.withColumn("_part", F.pmod(order, F.lit(pieces)))
    before = Window.partitionBy(*groups).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = parts.groupBy(*groups, "_part").agg(F.count("*").alias("_rows"))
    firsts = sizes.withColumn("_first", F.coalesce(F.sum("_rows").over(before), F.lit(0))).drop("_rows")
    inside = Window.partitionBy(*groups, "_part").orderBy(order, *spread)
    numbered = parts.withColumn("_inside", F.row_number().over(inside) - 1)
    return (
        numbered.join(firsts, [*groups, "_part"])
        .withColumn("place", F.col("_first") + F.col("_inside"))
        .drop("_part", "_first", "_inside")
    )
