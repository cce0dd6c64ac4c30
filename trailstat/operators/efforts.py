"""Ride activities and segment efforts: selection, effort building and activity summaries."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trailstat.operators.versions import latest_version

EFFORT_COLUMNS = [
    "activity_id",
    "effort_id",
    "segment_id",
    "start_index",
    "end_index",
    "dist",
    "avg_grade",
    "date",
    "avg_power",
    "duration_s",
]


# --------------------------------------------------------------------------------------------
# Activities
# --------------------------------------------------------------------------------------------

def current_activities(activities: DataFrame) -> DataFrame:
    """One row per activity id: its latest fetch."""
    return latest_version(activities, "id")


def _utc_midnight(day: str | None, name: str) -> dt.datetime | None:
    if day is None:
        return None
    try:
        if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", day):
            raise ValueError(day)
        d = dt.date.fromisoformat(day)
    except (TypeError, ValueError) as err:
        raise ValueError(f"{name} must be a YYYY-MM-DD date, got {day!r}") from err
    return dt.datetime(d.year, d.month, d.day, tzinfo=dt.timezone.utc)


def activities_between(
    activities: DataFrame, after: str | None = None, before: str | None = None
) -> DataFrame:
    """Activities with ``after < start_date < before``; bounds are dates at UTC midnight and
    either may be omitted. A malformed bound raises ``ValueError``."""
    lo, hi = _utc_midnight(after, "after"), _utc_midnight(before, "before")
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (F.col("start_date") > F.lit(lo).cast("timestamp"))
    if hi is not None:
        cond = cond & (F.col("start_date") < F.lit(hi).cast("timestamp"))
    return activities.filter(cond)


def is_road_ride(type_: str = "Ride", exclude_name: str = "Gravel") -> Column:
    """Type exactly ``type_`` and name not exactly ``exclude_name``; a NULL name is kept."""
    return (F.col("type") == type_) & ~F.col("name").eqNullSafe(exclude_name)


def road_rides(activities: DataFrame, type_: str = "Ride", exclude_name: str = "Gravel") -> DataFrame:
    return activities.filter(is_road_ride(type_, exclude_name))


def latest_activities(activities: DataFrame, n: int = 10, by: str = "athlete_id") -> DataFrame:
    """Each owner's ``n`` newest activities (ties: larger id first), with ``rank`` 1..n.

    The rank filter lets Spark keep only the top ``n`` per owner on the map side before the
    shuffle, so an owner with very many activities is not gathered into one task.
    """
    w = Window.partitionBy(by).orderBy(F.col("start_date").desc(), F.col("id").desc())
    return activities.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n)


def local_time(text: Column) -> Column:
    """Local wall time written with a trailing ``Z`` that does not mean UTC."""
    return F.regexp_replace(text, "Z$", "").try_cast("timestamp_ntz")


def activity_summary(rides: DataFrame) -> DataFrame:
    """Name, local date, km, climbing, moving time, km/h and average power of each activity."""
    return rides.select(
        F.col("id").alias("activity_id"),
        "name",
        local_time(F.col("start_date_local")).alias("date"),
        (F.col("distance") / 1000.0).alias("dist_km"),
        F.col("total_elevation_gain").alias("elevation_m"),
        F.col("moving_time").alias("moving_time_s"),
        (F.col("average_speed") * 3.6).alias("speed_kmh"),
        F.col("average_watts").alias("power_w"),
    )


def _fixed(x: Column, places: int) -> Column:
    """Decimal text with ``places`` digits, rounded half-up on the shortest decimal form."""
    return F.round(x.cast("decimal(38,10)"), places).cast(f"decimal(38,{places})").cast("string")


def _or_none(text: Column) -> Column:
    return F.coalesce(text, F.lit("None"))


def summary_lines(summary: DataFrame) -> DataFrame:
    """The seven text lines of each activity summary: ``(activity_id, line_no, line)``."""
    t = F.col("moving_time_s")
    lines = F.array(
        F.concat(F.lit("Name: "), _or_none(F.col("name"))),
        F.concat(F.lit("Date: "), _or_none(F.date_format("date", "yyyy-MM-dd HH:mm:ss"))),
        F.concat(F.lit("Dist: "), _or_none(_fixed(F.col("dist_km"), 2)), F.lit(" km")),
        F.concat(F.lit("Elevation: "), _or_none(_fixed(F.col("elevation_m"), 2)), F.lit(" m")),
        F.concat(
            F.lit("Time: "),
            _or_none(F.format_string("%d:%02d:%02d", F.expr("moving_time_s div 3600"),
                                     F.expr("(moving_time_s % 3600) div 60"), t % 60)),
        ),
        F.concat(F.lit("Speed: "), _or_none(_fixed(F.col("speed_kmh"), 2)), F.lit(" km/h")),
        F.concat(F.lit("Power: "), _or_none(_fixed(F.col("power_w"), 1)), F.lit(" w")),
    )
    return summary.select(
        "activity_id", F.posexplode(lines).alias("line_no", "line")
    ).select("activity_id", (F.col("line_no") + 1).cast("int").alias("line_no"), "line")


def summary_text(summary: DataFrame) -> DataFrame:
    """One seven-line text per activity: ``(activity_id, value)``."""
    lines = summary_lines(summary)
    return lines.groupBy("activity_id").agg(
        F.array_join(
            F.transform(F.array_sort(F.collect_list(F.struct("line_no", "line"))), lambda s: s["line"]),
            "\n",
        ).alias("value")
    )


def summary_dates(texts: DataFrame) -> DataFrame:
    """Read summaries back: the activity date is the first word of the last ``Date:`` line.

    A name may hold line breaks, even one that looks like a date line; an unreadable date is NULL.
    """
    day = F.regexp_extract("value", r"(?s)^.*\nDate: ([^ \n]*)", 1)
    return texts.select(
        F.col("activity_id").cast("long").alias("activity_id"),
        day.try_cast("date").alias("activity_date"),
    )


def read_summaries(texts: DataFrame) -> DataFrame:
    """Typed rows from stored summaries ``(activity_id, value)``; ``None`` comes back as NULL.

    The name is everything up to the last ``Date:`` line, so it may hold line breaks.
    """
    pattern = (
        r"(?s)^Name: (.*)\nDate: ([^\n]*)\nDist: (\S+) km\nElevation: (\S+) m"
        r"\nTime: (\S+)\nSpeed: (\S+) km/h\nPower: (\S+) w\s*$"
    )

    def part(i: int) -> Column:
        return F.regexp_extract("value", pattern, i)

    clock = F.split(part(5), ":")
    hours, minutes, seconds = (F.get(clock, F.lit(i)).try_cast("long") for i in range(3))
    return texts.select(
        F.col("activity_id").cast("long").alias("activity_id"),
        F.nullif(part(1), F.lit("None")).alias("name"),
        part(2).try_cast("timestamp_ntz").alias("date"),
        part(3).try_cast("double").alias("dist_km"),
        part(4).try_cast("double").alias("elevation_m"),
        (hours * 3600 + minutes * 60 + seconds).alias("moving_time_s"),
        part(6).try_cast("double").alias("speed_kmh"),
        part(7).try_cast("double").alias("power_w"),
    )


def summary_differences(read_back: DataFrame, summary: DataFrame) -> DataFrame:
    """Activities whose summary read back differs from the table by more than rounding."""
    def close(name: str, step: float) -> Column:
        near = F.abs(F.col(f"r.{name}") - F.col(f"s.{name}")) <= step * 0.5000001
        return F.coalesce(near, F.col(f"r.{name}").isNull() & F.col(f"s.{name}").isNull())

    same = (
        F.col("r.name").eqNullSafe(F.nullif(F.col("s.name"), F.lit("None")))
        & F.col("r.date").eqNullSafe(F.date_trunc("second", "s.date").cast("timestamp_ntz"))
        & F.col("r.moving_time_s").eqNullSafe(F.col("s.moving_time_s"))
        & close("dist_km", 0.01) & close("elevation_m", 0.01) & close("speed_kmh", 0.01) & close("power_w", 0.1)
    )
    both = read_back.alias("r").join(summary.alias("s"), F.col("r.activity_id") == F.col("s.activity_id"), "full")
    return both.filter(~F.coalesce(same, F.lit(False)) | F.col("r.activity_id").isNull() | F.col("s.activity_id").isNull()).select(
        F.coalesce("r.activity_id", "s.activity_id").alias("activity_id"), F.struct("r.*").alias("text"), F.struct("s.*").alias("table")
    )


# --------------------------------------------------------------------------------------------
# Efforts
# --------------------------------------------------------------------------------------------

def explode_efforts(activities: DataFrame) -> DataFrame:
    """One row per listed effort: ``(activity_id, position, effort_id, distance)``."""
    return activities.select(
        F.col("id").alias("activity_id"), F.posexplode("segment_efforts").alias("position", "e")
    ).select(
        "activity_id",
        F.col("position").cast("int").alias("position"),
        F.col("e.id").alias("effort_id"),
        F.col("e.distance").alias("distance"),
    )


def listed_efforts(activities: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Distinct listed efforts per activity; an id listed twice keeps its first distance."""
    keys = ["activity_id", *extra, "effort_id"]
    rows = activities.select(
        F.col("id").alias("activity_id"), *extra, F.posexplode("segment_efforts").alias("pos", "e")
    ).select("activity_id", *extra, "pos", F.col("e.id").alias("effort_id"), F.col("e.distance").alias("dist"))
    return rows.groupBy(*keys).agg(F.min_by("dist", "pos").alias("dist"))


def current_details(details: DataFrame) -> DataFrame:
    return latest_version(details, "id")


def unique_segments(segments: DataFrame) -> DataFrame:
    """Segment rows sharing an id are copies: keep one per id."""
    return segments.select("id", "average_grade").dropDuplicates(["id"])


def _power(watts: Column) -> Column:
    return F.when(F.isnan(watts), F.lit(None).cast("double")).otherwise(watts)


def details_of(activities: DataFrame, details: DataFrame) -> DataFrame:
    """Detail rows of the efforts that the given activities list."""
    listed = activities.select(F.explode("segment_efforts.id").alias("id")).distinct()
    return details.join(listed, "id", "left_semi")


def look_up(listed: DataFrame, details: DataFrame, segments: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Every listed effort with its current detail and its segment's grade, as far as they exist.

    ``missing`` tells what could not be found: ``no_detail``, ``no_segment`` or NULL.
    """
    d = current_details(details).select(
        F.col("id").alias("effort_id"),
        "segment_id",
        "start_index",
        "end_index",
        local_time(F.col("start_date_local")).alias("date"),
        _power(F.col("average_watts")).alias("avg_power"),
        F.col("elapsed_time").alias("duration_s"),
    )
    s = unique_segments(segments).select(
        F.col("id").alias("segment_id"), F.col("average_grade").alias("avg_grade"), F.lit(True).alias("_segment")
    )
    missing = F.when(F.col("segment_id").isNull(), "no_detail").when(F.col("_segment").isNull(), "no_segment")
    looked = listed.join(d, "effort_id", "left").join(s, "segment_id", "left")
    return looked.select(*extra, *EFFORT_COLUMNS, missing.alias("missing"), "_segment")


def found(looked: DataFrame) -> DataFrame:
    """The looked-up efforts that have both a detail and a segment."""
    return looked.filter(F.col("_segment").isNotNull()).drop("missing", "_segment")


def not_found(looked: DataFrame) -> DataFrame:
    """The other looked-up efforts, with the ``reason``."""
    return looked.filter(F.col("missing").isNotNull()).select(
        "activity_id", "effort_id", "segment_id", F.col("missing").alias("reason")
    )


def build_efforts(activities: DataFrame, details: DataFrame, segments: DataFrame) -> DataFrame:
    """The effort table of the given (current) activities."""
    return found(look_up(listed_efforts(activities), details, segments))


def lookup_failures(activities: DataFrame, details: DataFrame, segments: DataFrame) -> DataFrame:
    """Listed efforts that ``build_efforts`` drops, with ``reason`` ``no_detail`` or
    ``no_segment`` and the detail's ``segment_id``."""
    return not_found(look_up(listed_efforts(activities), details, segments))


def upsert_efforts(activities: DataFrame, details: DataFrame, segments: DataFrame) -> DataFrame:
    """Efforts as left by applying every landed activity version in fetch order.

    A version writes only if it is a road ride and yields at least one effort; it then replaces
    all earlier rows of its activity. So each activity keeps the efforts of its latest writing
    version. Computed for all versions at once; the result also carries ``_version``.
    """
    versions = activities.dropDuplicates(["id", "fetched_at"]).filter(is_road_ride())
    listed = listed_efforts(versions, extra=("fetched_at",))
    built = found(look_up(listed, details, segments, extra=("fetched_at",)))
    # An activity has few efforts, so the newest writing version is found with a window.
    newest = F.max("fetched_at").over(Window.partitionBy("activity_id"))
    return built.withColumn("_newest", newest).filter(F.col("fetched_at") == F.col("_newest")).select(
        *EFFORT_COLUMNS, F.col("fetched_at").alias("_version")
    )


def personal_records(efforts: DataFrame) -> DataFrame:
    """Efforts that beat all earlier times of their athlete on their segment, numbered from 1.

    ``gain_s`` is the time gained on the record before. An effort listed in several activities
    counts once; equal times are no record. Efforts without a date are left out.
    """
    by = ["athlete_id", "segment_id"]
    timed = efforts.filter(F.col("date").isNotNull()).groupBy(*by, "effort_id").agg(
        F.min("date").alias("date"), F.min("duration_s").alias("duration_s")
    )
    order = Window.partitionBy(*by).orderBy("date", "effort_id")
    best = F.min("duration_s").over(order.rowsBetween(Window.unboundedPreceding, -1))
    records = timed.withColumn("_best", best).filter(F.col("_best").isNull() | (F.col("duration_s") < F.col("_best")))
    return records.select(
        *by, F.row_number().over(order).cast("int").alias("record_no"), "effort_id", "date", "duration_s",
        (F.col("_best") - F.col("duration_s")).alias("gain_s"),
    )


def effort_stretches(efforts: DataFrame) -> DataFrame:
    """Where the efforts of each activity lie along its recorded positions, overlapping ones merged.

    One row per stretch: ``stretch_no`` along the activity, its first and last position, its ``efforts``
    and ``shared``, the positions that two or more of them cover. Efforts that end before they start
    are left out. Efforts are ordered per activity; an activity lists few.
    """
    order = Window.partitionBy("activity_id").orderBy("start_index", "end_index", "effort_id")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    start, end = F.col("start_index"), F.col("end_index")
    covered = efforts.filter(end >= start).withColumn("_reach", F.max(end).over(before))
    # Positions from the start on that an earlier effort covers end here; those up to the furthest such
    # end so far are already counted as shared.
    twice = covered.withColumn("_twice", F.when(F.col("_reach") >= start, F.least(end, "_reach")))
    counted = F.coalesce(F.max("_twice").over(before), start - 1)
    rows = twice.withColumn("_shared", F.greatest(F.col("_twice") - F.greatest(start - 1, counted), F.lit(0)))
    opens = (F.col("_reach").isNull() | (start > F.col("_reach"))).cast("int")
    return (
        rows.withColumn("stretch_no", F.sum(opens).over(order.rowsBetween(Window.unboundedPreceding, 0)).cast("int"))
        .groupBy("activity_id", "stretch_no")
        .agg(
            F.min(start).alias("from_index"),
            F.max(end).alias("to_index"),
            F.count(F.lit(1)).alias("efforts"),
            F.coalesce(F.sum("_shared"), F.lit(0)).cast("long").alias("shared"),
        )
    )
