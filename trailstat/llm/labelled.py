"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailstat.llm.tables import stored


def fold(identifier: Column) -> Column:
    """One of four folds, from the CRC-32 of the identifier as text."""
    return F.crc32(identifier.cast("string").cast("binary")) % 4


def label_sample(labels: DataFrame, label: Column, rows: int, id_col: str = "doc_id") -> DataFrame:
    """At most ``rows`` labelled identifiers (id, label), the same ones in every run.

    Null identifiers and labels are left out; of repeated identifiers the largest label counts.
    """
    known = labels.select(F.col(id_col).alias("_label_id"), label.cast("int").alias("_label")).dropna()
    known = known.groupBy("_label_id").agg(F.max("_label").alias("_label"))
    return stored(known.orderBy(F.xxhash64("_label_id"), "_label_id").limit(rows), "label_sample")
