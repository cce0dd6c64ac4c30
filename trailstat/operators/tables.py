"""Small table-level helpers shared by the jobs."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def union_tables(*dfs: DataFrame, by_name: bool = True) -> DataFrame:
    """Union that keeps duplicates; by column name (missing columns become NULL) or by position."""
    if by_name:
        return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)
    return reduce(lambda a, b: a.union(b), dfs)


def ordered_preview(df: DataFrame, keys: Sequence[str], n: int = 20) -> DataFrame:
    """The first ``n`` rows in ascending ``keys`` order, numbered from 1 in ``position``.

    Spark plans the sort and limit as one top-n per task before a single small merge.
    """
    top = df.orderBy(*keys).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*keys)).cast("int").alias("position"), *df.columns)
