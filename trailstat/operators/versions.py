"""Landed records arrive more than once; the newest fetch of a key is its current version."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_version(df: DataFrame, keys: str | Sequence[str], order: str = "fetched_at") -> DataFrame:
    """One row per key: the row with the largest ``order`` value.

    Rows that tie on key and ``order`` are copies by the data's promise, so any of them may win;
    the whole row is compared as a final tie-break to keep the result deterministic. This is an
    aggregation with map-side combine, so a key landed many times never gathers in one task.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    others = [c for c in df.columns if c not in keys and c != order]
    best = F.max(F.struct(F.col(order).alias(order), *[F.col(c) for c in others])).alias("_v")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_v.{c}").alias(c) for c in [order, *others]]).select(
        *df.columns
    )


def merge_latest(stored: DataFrame, incoming: DataFrame, keys: str | Sequence[str], order: str = "fetched_at") -> DataFrame:
    """Upsert ``incoming`` into ``stored``: the newest fetch of each key wins, whatever the order
    in which rows are merged; an older row than the stored one changes nothing."""
    return latest_version(stored.unionByName(incoming), keys, order)
