"""Structured Streaming jobs that keep the stored tables current while landed rows keep arriving.

Each job reads a landing folder as a file stream and handles every micro-batch with
``foreachBatch``. A batch adds versions of what it changes (the hours of a track, the statistics of a
post) under its own number; the newest version counts when the table is read, and a repeated batch
replaces its own versions. Efforts replace the parts of their table that a batch changes.

Progress lives in the stream's checkpoint folder, so a stopped job resumes where it stopped and
the final tables do not depend on batch sizes, arrival order or restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trailstat.operators import posts as post_ops
from trailstat.operators import tracks as track_ops
from trailstat.operators.versions import latest_version
from trailstat.plans.rides import apply_versions, read_stored_efforts
from trailstat.plans.tracks import RAW_SCHEMA, REPORT_SCHEMA
from trailstat.schemas import ACTIVITIES, GPX_POINTS, POST_BODIES
from trailstat.sources.store import read_if_exists


def _file_stream(spark: SparkSession, landing: str, schema, files_per_batch: int) -> DataFrame:
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(landing)


def _run(stream: DataFrame, handler, checkpoint: str) -> StreamingQuery:
    """Process everything available now in micro-batches, then stop."""
    return (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


# --------------------------------------------------------------------------------------------
# GPS tracks
# --------------------------------------------------------------------------------------------

KEY = ["_ref", "_chunk"]


def _save(df: DataFrame, root: str, name: str, number: int) -> DataFrame:
    """Store what one batch adds to a table; a repeated batch replaces its own rows only."""
    path = f"{root}/{name}/batch={number}"
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _current_chunks(spark: SparkSession, root: str, before: int | None = None) -> DataFrame | None:
    """Totals of every chunk as its newest batch left it, with the number of that ``batch``."""
    totals = read_if_exists(spark, f"{root}/chunks")
    if totals is None:
        return None
    return latest_version(totals if before is None else totals.filter(F.col("batch") < before), KEY, order="batch")


def _stored_points(spark: SparkSession, root: str, chunks: DataFrame) -> DataFrame:
    """Measured points of the given chunks; only batches that hold one of them are read."""
    batches = [r["batch"] for r in chunks.select("batch").distinct().collect()]  # at most one per batch run
    points = spark.read.parquet(f"{root}/points").filter(F.col("batch").isin(batches))
    return points.join(chunks.select(*KEY, "batch"), [*KEY, "batch"], "left_semi").drop("batch")


def track_batch(spark: SparkSession, batch: DataFrame, number: int, root: str, report: bool) -> None:
    """Add one batch of GPX points to the stored tracks.

    Points are kept by track and hour, measured within the hour. A late point makes a new version of
    its own hour; the numbers of all later points follow from the counts of the hours when the zone is
    read. The totals of the hours are written last and decide which version counts. With ``report`` the
    interval reports of the touched tracks are worked out again, from the measured hours.
    """
    points = track_ops.measured_chunks(batch)
    if points.isEmpty():
        return
    known, earlier = _current_chunks(spark, root, number), None
    if known is not None:
        touched = known.join(points.select(*KEY).distinct(), KEY, "left_semi").checkpoint(eager=True)
        earlier = _stored_points(spark, root, touched)
    points = _save(track_ops.measured_chunks(batch, earlier), root, "points", number)
    totals = _save(track_ops.chunk_totals(points), root, "chunks", number)
    if report:
        chunks = _current_chunks(spark, root).join(totals.select("_ref").distinct(), "_ref", "left_semi")
        profile = track_ops.profile_of_chunks(_stored_points(spark, root, chunks), chunks.drop("batch"))
        _save(track_ops.interval_report(track_ops.window_table(profile)), root, "report", number)


def start_track_stream(
    spark: SparkSession, landing: str, root: str, checkpoint: str, report: bool = False,
    files_per_batch: int = 1,
) -> StreamingQuery:
    stream = _file_stream(spark, landing, GPX_POINTS, files_per_batch)
    return _run(stream, lambda batch, number: track_batch(spark, batch, number, root, report), checkpoint)


def read_raw_zone(spark: SparkSession, root: str) -> DataFrame:
    """All points that have arrived, numbered within their track."""
    chunks = _current_chunks(spark, root)
    if chunks is None:
        return spark.createDataFrame([], RAW_SCHEMA)
    points = _stored_points(spark, root, chunks)
    return track_ops.profile_of_chunks(points, chunks.drop("batch")).select(*track_ops.POINT_COLUMNS)


def read_report(spark: SparkSession, root: str) -> DataFrame:
    """The newest report of every track."""
    rows = read_if_exists(spark, f"{root}/report")
    if rows is None:
        return spark.createDataFrame([], REPORT_SCHEMA)
    newest = F.max("batch").over(Window.partitionBy("_ref"))  # one or two rows per track and batch
    return rows.withColumn("newest", newest).filter("batch = newest").select(*REPORT_SCHEMA.fieldNames())


# --------------------------------------------------------------------------------------------
# Ride efforts
# --------------------------------------------------------------------------------------------

def start_effort_stream(
    spark: SparkSession, landing: str, details: DataFrame, segments: DataFrame, store: str,
    checkpoint: str, files_per_batch: int = 1,
) -> StreamingQuery:
    """Apply arriving activity versions to the effort table at ``store``."""
    stream = _file_stream(spark, landing, ACTIVITIES, files_per_batch)
    return _run(stream, lambda b, _id: apply_versions(spark, b, details, segments, store), checkpoint)


def read_effort_store(spark: SparkSession, store: str) -> DataFrame:
    return read_stored_efforts(spark, store)


# --------------------------------------------------------------------------------------------
# Blog post statistics
# --------------------------------------------------------------------------------------------

STATS_SCHEMA = "blog_id bigint, post_id string, num string, date timestamp, wc int"


def blog_batch(batch: DataFrame, number: int, items: DataFrame, root: str) -> None:
    """Store the statistics of the posts whose bodies are in this batch, as new versions.

    No other post is read or parsed. A repeated batch replaces its own versions.
    """
    bodies = latest_version(batch, "selfLink").withColumn("has_body", F.col("content").isNotNull())
    stats = post_ops.post_stats(items.join(bodies, "selfLink"), "fetched_at", "has_body")
    stats.write.mode("overwrite").parquet(f"{root}/versions/batch={number}")


def start_blog_stream(
    spark: SparkSession, landing: str, listings: DataFrame, root: str, checkpoint: str,
    files_per_batch: int = 1,
) -> StreamingQuery:
    """Keep post statistics current while post bodies arrive; listings are read as they stand."""
    items = post_ops.listing_items(listings)
    stream = _file_stream(spark, landing, POST_BODIES, files_per_batch)
    return _run(stream, lambda batch, number: blog_batch(batch, number, items, root), checkpoint)


def read_blog_stats(spark: SparkSession, root: str) -> DataFrame:
    """Current statistics: the version of each post with the newest body; without a body it drops out."""
    versions = read_if_exists(spark, f"{root}/versions")
    if versions is None:
        return spark.createDataFrame([], STATS_SCHEMA)
    current = latest_version(versions.drop("batch"), "post_id").filter("has_body")
    return current.select("blog_id", "post_id", "num", "date", "wc")
