"""Scans of the landed tables, always with a declared schema.

Tables live in one folder as ``<name>.parquet`` datasets. Landed API responses may also be read
as JSON (one record per line, or whole-file documents with ``multi_line``), with the same schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailstat.schemas import TABLES


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under the folder ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Parquet scan of a landed table under ``root`` with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(root, name))


def read_landed_json(
    spark: SparkSession, path: str, name: str, multi_line: bool = False
) -> DataFrame:
    """JSON scan of landed API records for table ``name``; fields not in the schema are ignored
    and missing fields become NULL."""
    return spark.read.schema(TABLES[name]).option("multiLine", multi_line).json(path)


def read_corpus(spark: SparkSession, path: str) -> DataFrame:
    """The plain-text corpus: one post per line, in column ``value``."""
    return spark.read.text(path)


def read_stopword_file(spark: SparkSession, path: str) -> DataFrame:
    """A stopword file as a ``stopword_lists`` row: the whole text of each file, named after it."""
    files = spark.read.text(path, wholetext=True)
    return files.select(F.col("_metadata.file_name").alias("list_name"), F.col("value").alias("content"))
