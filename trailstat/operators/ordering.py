"""Dense positions inside very large groups without gathering a group into one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def dense_positions(df: DataFrame, group: Sequence[str], order: Sequence[str], name: str = "position") -> DataFrame:
    """Number the rows of each group 1, 2, ... in ascending ``order`` (NULL first).

    Rows are dealt out as sorted ranges of similar size, so a large group spans several ranges.
    They are numbered within their range, and a table with one row per group and range gives every
    range its first number. The ranges are written to the checkpoint folder, as both steps must
    see the same ones.
    """
    ranges = df.repartitionByRange(*group, *order).withColumn("_range", F.spark_partition_id()).checkpoint(eager=True)
    before = Window.partitionBy(*group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = ranges.groupBy(*group, "_range").agg(F.count(F.lit(1)).alias("_size"))
    firsts = sizes.withColumn("_first", F.coalesce(F.sum("_size").over(before), F.lit(0))).drop("_size")
    inside = F.row_number().over(Window.partitionBy(*group, "_range").orderBy(*order))
    return (
        ranges.withColumn("_inside", inside)
        .join(firsts, [*group, "_range"])
        .withColumn(name, (F.col("_first") + F.col("_inside")).cast("int"))
        .drop("_range", "_first", "_inside")
    )
