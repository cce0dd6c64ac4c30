"""Track jobs: from landed GPX points to the raw, trusted and refined zones.

``run_interval_report`` is the whole job. The other functions are the single tables of the job,
each computed lazily from the landed points; every job function takes the session and the
folder holding the landed tables.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trailstat.operators import tracks as ops
from trailstat.operators.learned import learned_report
from trailstat.schemas import EXTENSIONS
from trailstat.session import job, work_dir
from trailstat.sources.gpx import gpx_points
from trailstat.sources.tables import read_table
from trailstat.sources.zones import write_report, write_zone, zone_path

RAW_SCHEMA = T.StructType(
    [
        T.StructField("_ref", T.StringType()),
        T.StructField("tot_s", T.IntegerType()),
        T.StructField("_lat", T.DoubleType()),
        T.StructField("_lon", T.DoubleType()),
        T.StructField("ele", T.DoubleType()),
        T.StructField("time", T.TimestampType()),
        T.StructField("extensions", EXTENSIONS),
    ]
)

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("_ref", T.StringType()),
        T.StructField("cat2", T.IntegerType()),
        T.StructField("dist_m", T.DoubleType()),
        T.StructField("time_s", T.LongType()),
        T.StructField("pace_min_km", T.StringType()),
    ]
)


@dataclass(frozen=True)
class TrackZones:
    """Locations of the zones under one root."""

    root: str

    @property
    def raw(self) -> str:
        return zone_path(self.root, "raw", "points")

    @property
    def rejects(self) -> str:
        return zone_path(self.root, "rejects", "points")

    @property
    def trusted(self) -> str:
        return zone_path(self.root, "trusted", "windows")

    @property
    def refined(self) -> str:
        return zone_path(self.root, "refined", "report_csv")


def ingest(spark: SparkSession, points: DataFrame, root: str) -> DataFrame:
    """Write rejected rows and the numbered raw zone under ``root``; return the raw zone."""
    zones = TrackZones(root)
    write_zone(ops.rejected_points(points), zones.rejects)
    return write_zone(ops.index_points(points), zones.raw)


def run_interval_report(
    spark: SparkSession,
    points: DataFrame,
    root: str,
    method: str = "legacy",
    n: int = 3,
    lookback: int = 6,
    min_votes: int = 4,
    bias: float = 0.1,
    register_views: bool = True,
) -> dict[str, DataFrame]:
    """The whole interval job.

    Writes the raw zone (numbered points) and the rejected rows,
    writes the trusted zone (every n-th point with its n-step distance) and the refined zone
    (the report as CSV without header), and returns the job's tables by name. With
    ``register_views`` the tables are also exposed to SQL as temporary views.
    """
    zones = TrackZones(root)
    write_zone(ops.rejected_points(points), zones.rejects)
    # Points are numbered and measured once; the raw zone and the windows both come from these rows.
    profile = ops.point_profile(points, method=method).checkpoint(eager=True)
    raw = write_zone(profile.select(*ops.POINT_COLUMNS), zones.raw)
    windows = ops.window_table(profile, n=n, lookback=lookback, min_votes=min_votes, bias=bias)
    # The window table feeds both the trusted zone and the report: write it once.
    windows = windows.checkpoint(eager=True)
    trusted = write_zone(ops.rolling_windows(windows), zones.trusted)
    report = ops.interval_report(windows, n=n)
    write_report(report, zones.refined)
    tables = {
        "track_points": raw,
        "track_steps": ops.step_distances(profile),
        "track_running_distance": ops.cumulative_distance(profile),
        "track_totals": ops.track_summary(profile.filter("tot_s = 0"), bias=bias),
        "track_windows": trusted,
        "track_window_classes": ops.window_classes(windows),
        "track_smoothed_classes": ops.smoothed_classes(windows),
        "track_report": report,
    }
    if register_views:
        for name, df in tables.items():
            df.createOrReplaceTempView(name)
    return tables


# --------------------------------------------------------------------------------------------
# Job functions over a folder of landed tables
# --------------------------------------------------------------------------------------------

def _points(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "gpx_points")


def _profile(spark: SparkSession, tables: str, method: str = "legacy") -> DataFrame:
    return ops.point_profile(_points(spark, tables), method=method)


@job
def gpx_file_ingest(spark: SparkSession, tables: str) -> DataFrame:
    """Points of landed GPX files, the rows that every track job starts from."""
    return gpx_points(read_table(spark, tables, "gpx_files"))


@job
def track_raw_ingest(spark: SparkSession, tables: str) -> DataFrame:
    """Numbered raw zone of the landed points, written under the shared work folder."""
    return ingest(spark, _points(spark, tables), work_dir(spark, "track_raw_ingest", fresh=True))


@job
def track_interval_report(spark: SparkSession, tables: str) -> DataFrame:
    """Interval report with all zones written under the shared work folder."""
    tables_out = run_interval_report(
        spark, _points(spark, tables), work_dir(spark, "track_interval_report", fresh=True)
    )
    return tables_out["track_report"]


@job
def track_interval_report_haversine(spark: SparkSession, tables: str) -> DataFrame:
    """Interval report with great-circle step distances."""
    profile = _profile(spark, tables, "haversine")
    return ops.interval_report(ops.window_table(profile))


@job
def track_point_counts(spark: SparkSession, tables: str) -> DataFrame:
    return ops.point_counts(_points(spark, tables))


@job
def track_ingest_rejects(spark: SparkSession, tables: str) -> DataFrame:
    """Rejected rows are stored apart from the raw zone, then counted per file and reason."""
    path = TrackZones(work_dir(spark, "track_ingest_rejects", fresh=True)).rejects
    rejected = write_zone(ops.rejected_points(_points(spark, tables)), path)
    return rejected.groupBy("file_name", "reason").agg(F.count(F.lit(1)).alias("rows"))


@job
def track_step_distances(spark: SparkSession, tables: str) -> DataFrame:
    return ops.step_distances(_profile(spark, tables))


@job
def track_step_distances_haversine(spark: SparkSession, tables: str) -> DataFrame:
    return ops.step_distances(_profile(spark, tables, "haversine"))


@job
def track_total_distance(spark: SparkSession, tables: str) -> DataFrame:
    return ops.total_distance(ops.track_totals(_points(spark, tables)))


@job
def track_cumulative_distance(spark: SparkSession, tables: str) -> DataFrame:
    return ops.cumulative_distance(_profile(spark, tables))


@job
def track_summary(spark: SparkSession, tables: str) -> DataFrame:
    return ops.track_summary(ops.track_totals(_points(spark, tables)))


@job
def track_rolling_windows(spark: SparkSession, tables: str) -> DataFrame:
    """Every third point with its window distance, written as the trusted zone."""
    path = TrackZones(work_dir(spark, "track_rolling_windows", fresh=True)).trusted
    return write_zone(ops.rolling_windows(ops.window_table(_profile(spark, tables))), path)


@job
def track_window_classes(spark: SparkSession, tables: str) -> DataFrame:
    return ops.window_classes(ops.window_table(_profile(spark, tables)))


@job
def track_smoothed_classes(spark: SparkSession, tables: str) -> DataFrame:
    return ops.smoothed_classes(ops.window_table(_profile(spark, tables)))


@job
def track_interval_stretches(spark: SparkSession, tables: str) -> DataFrame:
    """Every single fast and slow stretch of each track, in order."""
    # Both the windows and the heart rates come from the profile: number the points once.
    profile = _profile(spark, tables).checkpoint(eager=True)
    return ops.interval_stretches(profile, ops.window_table(profile))


@job
def track_intervals_learned(spark: SparkSession, tables: str) -> DataFrame:
    """Interval report whose fast and slow parts come from a model learned from each track's speeds."""
    return learned_report(_profile(spark, tables).checkpoint(eager=True))


@job
def track_heatmap(spark: SparkSession, tables: str) -> DataFrame:
    """Tracks and points per map tile at four zoom levels, the numbers behind a heat map."""
    return ops.heatmap(_points(spark, tables))


@job
def track_report_head(spark: SparkSession, tables: str) -> DataFrame:
    return ops.report_head(ops.interval_report(ops.window_table(_profile(spark, tables))))


# --------------------------------------------------------------------------------------------
# Tables that SQL over the landed gpx_points table can state
# --------------------------------------------------------------------------------------------

TRACK_RAW_INGEST_SQL = """
WITH usable AS (
  SELECT DISTINCT file_name, trkseg, _lat, _lon, ele, time, extensions
  FROM gpx_points
  WHERE file_name LIKE '%.gpx' AND time IS NOT NULL
)
SELECT file_name AS _ref,
       CAST(count(*) OVER earlier AS INTEGER) AS tot_s,
       _lat, _lon, ele, time, extensions
FROM usable
WINDOW earlier AS (
  PARTITION BY file_name
  ORDER BY time, _lat NULLS FIRST, _lon NULLS FIRST, ele NULLS FIRST, trkseg NULLS FIRST,
           extensions.TrackPointExtension.hr NULLS FIRST, extensions.TrackPointExtension.cad NULLS FIRST,
           extensions NULLS FIRST
  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
"""

TRACK_POINT_COUNTS_SQL = f"SELECT _ref, count(*) AS count FROM ({TRACK_RAW_INGEST_SQL}) points GROUP BY _ref"

TRACK_HEATMAP_SQL = f"""
SELECT zoom, CAST(floor((_lon + 180) / 360 * power(2, zoom)) AS INTEGER) AS x,
       CAST(floor((1 - ln(tan(radians(_lat)) + 1 / cos(radians(_lat))) / pi()) / 2 * power(2, zoom)) AS INTEGER) AS y,
       count(DISTINCT _ref) AS tracks, count(*) AS points
FROM ({TRACK_RAW_INGEST_SQL}) p, (VALUES (10), (12), (14), (16)) z(zoom)
WHERE _lat BETWEEN -85.05 AND 85.05 AND _lon >= -180 AND _lon < 180
GROUP BY ALL
"""

TRACK_INGEST_REJECTS_SQL = """
SELECT file_name, reason, count(*) AS rows
FROM (SELECT file_name,
             CASE WHEN NOT suffix(file_name, '.gpx') THEN 'not_gpx'
                  WHEN time IS NULL THEN 'no_time' END AS reason
      FROM gpx_points) r
WHERE reason IS NOT NULL
GROUP BY file_name, reason
"""
