"""Writers of the storage zones and keyed datasets.

Zones are folders under a root the caller supplies. A zone write replaces the earlier content of
that zone at one moment, so readers never find half of it; a keyed write replaces only the keys present
in the written rows, so reruns over a subset of keys leave the others intact. Keys with few values get a
folder each (``write_by_key``); keys with as many values as there are activities share ``KEY_PARTS`` parts
(``write_by_hash``), so the number of files does not grow with them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailstat.operators.tables import union_tables
from trailstat.schemas import GPX_POINTS, GPX_TRKPT
from trailstat.sources.current import CurrentTable

KEY_PARTS = 64  # a part may have several files


def zone_path(root: str, zone: str, table: str) -> str:
    return f"{root.rstrip('/')}/{zone}/{table}"


def write_zone(df: DataFrame, path: str) -> DataFrame:
    """Make ``df`` the content of the zone at ``path`` and return it as stored."""
    zone = CurrentTable(df.sparkSession, path, df.schema)
    zone.replace(df)
    return zone.read()


def read_zone(spark: SparkSession, path: str) -> DataFrame:
    """The current content of the zone at ``path``."""
    return CurrentTable(spark, path).read()


def named_results(spark: SparkSession, root: str, names: list[str]) -> DataFrame:
    """Rows of several datasets under ``root``, each named in ``result``; missing columns are NULL."""
    return union_tables(*(read_zone(spark, f"{root}/{n}").select(F.lit(n).alias("result"), "*") for n in names))


def write_report(df: DataFrame, path: str, header: bool = False) -> str:
    """Replace the CSV dataset at ``path``; by default without a header line.

    Outer white space stays, and every text is quoted, so names with quotes, commas or line breaks
    can be read back (with the same options and ``multiLine``).
    """
    kept = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "quoteAll": True, "escape": '"'}
    df.write.mode("overwrite").options(header=header, **kept).csv(path)
    return path


def write_by_key(df: DataFrame, path: str, *keys: str) -> str:
    """Write ``df`` partitioned by ``keys``, replacing only the key values it contains."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*keys)
        .parquet(path)
    )
    return path


def gathered(df: DataFrame, key: str) -> DataFrame:
    """Rows of one ``key`` together, but a key with very many rows spread over several tasks."""
    return df.hint("rebalance", F.col(key))


def write_text(df: DataFrame, path: str, column: str = "value") -> str:
    """Replace the text dataset at ``path``: one line per row of ``column``."""
    df.select(column).write.mode("overwrite").text(path)
    return path


def write_by_hash(df: DataFrame, path: str, key: str, form: str = "parquet") -> DataFrame:
    """Write ``df`` in parts chosen by a hash of ``key``, and return the stored table.

    The rows replace stored ones of the same key values. Only parts with such a value are rewritten,
    and all of them change at one moment.
    """
    part = F.pmod(F.hash(key), F.lit(KEY_PARTS)).cast("int")
    table = CurrentTable(df.sparkSession, path, df.schema, form)
    rows = df.withColumn("_part", part)
    if table.folders():
        rows = rows.checkpoint(eager=True)
        touched = {r["_part"] for r in rows.select("_part").distinct().collect()}  # at most KEY_PARTS
        written = rows.select(F.col(key).alias("_written")).distinct()
        others = table.read(touched).join(written, F.col(key).eqNullSafe(F.col("_written")), "left_anti")
        rows = rows.unionByName(others.withColumn("_part", part))
    table.replace_parts(gathered(rows, "_part"), "_part")
    return table.read()


def read_gpx_files(spark: SparkSession, folder: str, glob: str = "*.gpx") -> DataFrame:
    """Landed GPX files of one folder as point rows shaped like ``gpx_points``.

    One row per ``<trkpt>`` (segments are flattened, so ``trkseg`` is NULL); ``file_name`` is the
    decoded file name. Spark's file listing skips names that start with ``_`` or ``.``.
    """
    rows = (
        spark.read.format("xml")
        .option("rowTag", "trkpt")
        .option("ignoreNamespace", "true")
        .option("pathGlobFilter", glob)
        .schema(GPX_TRKPT)
        .load(folder)
    )
    name = F.url_decode(F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B")))
    return rows.select(
        name.alias("file_name"),
        F.lit(None).cast("int").alias("trkseg"),
        "_lat",
        "_lon",
        "ele",
        "time",
        "extensions",
    ).select([F.col(f.name).cast(f.dataType) for f in GPX_POINTS.fields])
