"""GPS track operators: ingestion rules, point numbering, distances and interval classes.

A track is the set of landed points of one file. Everything that depends on the order of points
inside a track (numbering, step distances, running totals, trailing windows) is computed without
ever placing a whole track in one task, because a single logger file may hold a large share of
all points:

1. *Numbering* shuffles points by ``(_ref, time chunk)``. Chunks are contiguous time ranges, so
   inside a chunk the points can be sorted, deduplicated, measured and summed locally. A small
   table with one row per chunk (point count, distance, first and last point) then gives every
   chunk its offsets with a window over chunks, and is joined back on the chunk key, which the
   point side is already partitioned by.
2. *Window classes* need only the rows at every third point. They are shuffled by
   ``(_ref, block)``, where a block is a fixed number of consecutive windows, and each block also
   receives the few windows before it (a halo) so that the trailing vote is computed locally.

Everything stays in native Spark expressions; per-track and per-chunk tables are small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trailstat.functions.geo import DISTANCE_TYPE, distance_m, map_tile
from trailstat.functions.pace import format_pace, running_speed

# Order of points inside a track: time, then the tie-breakers, NULL first. The whole extensions
# struct comes last so that rows differing only in which part of it is NULL are ordered too.
POINT_ORDER = ["time", "_lat", "_lon", "ele", "trkseg", "_hr", "_cad", "extensions"]

POINT_COLUMNS = ["_ref", "tot_s", "_lat", "_lon", "ele", "time", "extensions"]

# Default size of a time chunk during numbering. At about one point per second a chunk holds
# a few thousand points; every point of one timestamp falls into the same chunk.
CHUNK_SECONDS = 3600

# Consecutive chunks per group when chunk offsets are summed (two-level prefix sums).
GROUP_CHUNKS = 1024

# Consecutive windows per block in the window-class stage.
BLOCK_WINDOWS = 100_000

DEC = DISTANCE_TYPE
SUM_DEC = "decimal(28,4)"


# --------------------------------------------------------------------------------------------
# Ingestion rules
# --------------------------------------------------------------------------------------------

def gpx_file(name: Column) -> Column:
    """True for names ending with ``.gpx`` exactly (case-sensitive)."""
    return name.endswith(".gpx")


def reject_reason(points: DataFrame) -> Column:
    """Why a landed row is left out of the raw zone, or NULL if it is kept."""
    return (
        F.when(~gpx_file(F.col("file_name")), F.lit("not_gpx"))
        .when(F.col("time").isNull(), F.lit("no_time"))
    )


def kept_points(points: DataFrame) -> DataFrame:
    """Rows of GPX files that carry a time; the track key ``_ref`` is the exact file name."""
    return points.filter(gpx_file(F.col("file_name")) & F.col("time").isNotNull())


def rejected_points(points: DataFrame) -> DataFrame:
    """Rows left out of the raw zone, with their ``reason``."""
    return points.withColumn("reason", reject_reason(points)).filter(F.col("reason").isNotNull())


def ingest_rejects(points: DataFrame) -> DataFrame:
    """Count of rejected rows per ``(file_name, reason)``; repeated rows count each time."""
    return (
        rejected_points(points)
        .groupBy("file_name", "reason")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def distinct_points(points: DataFrame) -> DataFrame:
    """Kept points without exact repeats, in no order."""
    kept = kept_points(points).select(
        F.col("file_name").alias("_ref"), "trkseg", "_lat", "_lon", "ele", "time", "extensions"
    )
    return kept.dropDuplicates()


def point_counts(points: DataFrame) -> DataFrame:
    """Kept points per track after removing exact repeats: ``(_ref, count)``.

    Needs no ordering, so it is a distinct followed by a partially aggregated count.
    """
    return distinct_points(points).groupBy("_ref").agg(F.count(F.lit(1)).alias("count"))


def heatmap(points: DataFrame, zooms: Sequence[int] = (10, 12, 14, 16)) -> DataFrame:
    """Tracks and points in each map tile at several zoom levels: ``zoom, x, y, tracks, points``.

    Points are counted once, per track and tile of the closest zoom. A tile holds whole tiles of closer
    zooms, so the other levels add up those counts.
    """
    closest = max(zooms)
    tile = map_tile(F.col("_lat"), F.col("_lon"), closest)
    closest_tiles = (
        distinct_points(points).select("_ref", tile.alias("_tile")).filter(F.col("_tile").isNotNull())
        .groupBy("_ref", "_tile.x", "_tile.y").agg(F.count(F.lit(1)).alias("points"))
    )
    levels = F.explode(F.array(*(
        F.struct(F.lit(z).alias("zoom"), F.shiftright("x", closest - z).alias("x"), F.shiftright("y", closest - z).alias("y"))
        for z in zooms
    )))
    per_track = (
        closest_tiles.select("_ref", "points", levels.alias("_level"))
        .groupBy("_level.zoom", "_level.x", "_level.y", "_ref").agg(F.sum("points").alias("points"))
    )
    return per_track.groupBy("zoom", "x", "y").agg(F.count(F.lit(1)).alias("tracks"), F.sum("points").alias("points"))


# --------------------------------------------------------------------------------------------
# Stage 1: numbering, step distances and running totals
# --------------------------------------------------------------------------------------------

def _chunked(points: DataFrame, chunk_seconds: int, numbered: bool) -> DataFrame:
    """Kept points keyed by ``(_ref, _chunk)``; the chunk key is never NULL, as time is not."""
    chunk_us = int(chunk_seconds) * 1_000_000
    chunk = F.coalesce(F.expr(f"unix_micros(time) div {chunk_us}"), F.lit(0)).alias("_chunk")
    if numbered:
        return points.select("_ref", chunk, "tot_s", "_lat", "_lon", "ele", "time", "extensions")
    return kept_points(points).select(
        F.col("file_name").alias("_ref"),
        chunk,
        "trkseg",
        "_lat",
        "_lon",
        "ele",
        "time",
        "extensions",
        F.col("extensions.TrackPointExtension.hr").alias("_hr"),
        F.col("extensions.TrackPointExtension.cad").alias("_cad"),
    )


def _local_profile(
    points: DataFrame, chunk_seconds: int, method: str, numbered: bool
) -> DataFrame:
    """Measured chunks of ``points``. Points that are already numbered keep their order."""
    return _measured(_chunked(points, chunk_seconds, numbered), ["time", "tot_s"] if numbered else POINT_ORDER, method)


def _measured(chunked: DataFrame, order: list[str], method: str) -> DataFrame:
    """Deduplicated points of each chunk in order, with local rank, local step distance and the
    running sum of local steps. The first point of a chunk has no local step.

    All window functions share one partitioning and one ordering, so the chunk is sorted once.
    """
    w = Window.partitionBy("_ref", "_chunk").orderBy(*order)
    ranked = (
        chunked.withColumn("_rk", F.dense_rank().over(w))
        .withColumn("_prev_rk", F.lag("_rk").over(w))
        .filter(F.col("_prev_rk").isNull() | (F.col("_prev_rk") != F.col("_rk")))
        .drop("_prev_rk")
    )
    local_step = distance_m(
        F.lag("_lat").over(w), F.lag("_lon").over(w), F.col("_lat"), F.col("_lon"), method
    )
    return ranked.withColumn("_step", local_step).withColumn(
        "_run", F.sum("_step").over(w.rowsBetween(Window.unboundedPreceding, 0))
    )


def _entry(prev_last: Column, first: Column, method: str) -> Column:
    return distance_m(prev_last["_lat"], prev_last["_lon"], first["_lat"], first["_lon"], method)


def chunk_totals(local: DataFrame) -> DataFrame:
    """One row per measured chunk: its points, the distance inside it, its first and last point."""
    return local.groupBy("_ref", "_chunk").agg(
        F.count(F.lit(1)).alias("_n"),
        F.coalesce(F.sum("_step"), F.lit(0).cast(SUM_DEC)).alias("_inner"),
        F.min_by(F.struct("_lat", "_lon"), "_rk").alias("_first"),
        F.max_by(F.struct("_lat", "_lon"), "_rk").alias("_last"),
    )


def _chunk_sums(totals: DataFrame, method: str, group_chunks: int) -> tuple[DataFrame, DataFrame]:
    """One row per chunk and one per group of ``group_chunks`` consecutive chunks.

    Prefix sums run on these two levels so that no window holds all chunks of a long track: over
    the chunks of a group, then over the groups of a track.
    """
    per_chunk = totals.withColumn("_group", F.expr(f"_chunk div {int(group_chunks)}"))
    wg = Window.partitionBy("_ref", "_group").orderBy("_chunk")
    before_g = wg.rowsBetween(Window.unboundedPreceding, -1)
    chunks = (
        per_chunk.withColumn("_entry_in", _entry(F.lag("_last").over(wg), F.col("_first"), method))
        .withColumn("_t_in", F.col("_inner") + F.coalesce(F.col("_entry_in"), F.lit(0).cast(DEC)))
        .withColumn("_pre_in", F.coalesce(F.sum("_t_in").over(before_g), F.lit(0).cast(SUM_DEC)))
        .withColumn("_n_in", F.coalesce(F.sum("_n").over(before_g), F.lit(0)))
        .withColumn("_is_first", F.row_number().over(wg) == 1)
    )
    groups = chunks.groupBy("_ref", "_group").agg(
        F.sum("_n").alias("_gn"),
        F.sum("_t_in").alias("_gt"),
        F.min_by("_first", "_chunk").alias("_gfirst"),
        F.max_by("_last", "_chunk").alias("_glast"),
    )
    wt = Window.partitionBy("_ref").orderBy("_group")
    groups = groups.withColumn("_gentry", _entry(F.lag("_glast").over(wt), F.col("_gfirst"), method)).withColumn(
        "_gtotal", F.col("_gt") + F.coalesce(F.col("_gentry"), F.lit(0).cast(DEC))
    )
    return chunks, groups


def _chunk_offsets(totals: DataFrame, method: str, group_chunks: int) -> DataFrame:
    """One row per chunk: its point offset, its distance offset, the step into its first point
    and the track's totals."""
    chunks, groups = _chunk_sums(totals, method, group_chunks)
    before_t = Window.partitionBy("_ref").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("_ref")
    groups = groups.select(
        "_ref",
        "_group",
        "_gentry",
        F.coalesce(F.sum("_gn").over(before_t), F.lit(0)).alias("_gpoint_off"),
        F.coalesce(F.sum("_gtotal").over(before_t), F.lit(0).cast(SUM_DEC)).alias("_gdist_off"),
        F.sum("_gn").over(whole).alias("_track_points"),
        F.sum("_gtotal").over(whole).alias("_track_m"),
    )
    joined = chunks.join(groups, ["_ref", "_group"])
    first = F.col("_is_first")
    return joined.select(
        "_ref",
        "_chunk",
        F.when(first, F.col("_gentry")).otherwise(F.col("_entry_in")).alias("_entry"),
        (F.col("_gpoint_off") + F.col("_n_in")).alias("_point_off"),
        (
            F.col("_gdist_off")
            + F.when(first, F.lit(0).cast(SUM_DEC)).otherwise(
                F.coalesce(F.col("_gentry"), F.lit(0).cast(DEC)) + F.col("_pre_in")
            )
        ).alias("_dist_off"),
        "_track_points",
        "_track_m",
    )


def point_profile(
    points: DataFrame,
    method: str = "legacy",
    chunk_seconds: int = CHUNK_SECONDS,
    numbered: bool = False,
    group_chunks: int = GROUP_CHUNKS,
) -> DataFrame:
    """Every kept, deduplicated point with its number and distances.

    Columns: ``_ref, tot_s`` (0-based position in time order), the landed ``_lat, _lon, ele,
    time, extensions``, ``dist_m`` (step from the previous point, 0 on the first point),
    ``tot_m`` (distance so far), ``max_tot_s`` and ``max_tot_m`` of the whole track.
    Distances are ``decimal(18,4)`` steps and exact decimal sums.

    ``points`` are landed rows (``file_name``, ``trkseg``, ...) to which the ingestion rules
    apply, or with ``numbered=True`` rows of the raw zone, whose ``tot_s`` is kept.
    """
    local = _local_profile(points, chunk_seconds, method, numbered)
    return profile_of_chunks(local, chunk_totals(local), method, group_chunks)


def measured_chunks(points: DataFrame, earlier: DataFrame | None = None, method: str = "legacy") -> DataFrame:
    """Landed points, joined by the points of ``earlier`` measured chunks, measured chunk by chunk."""
    chunked = _chunked(points, CHUNK_SECONDS, numbered=False)
    if earlier is not None:
        chunked = chunked.unionByName(earlier.select(*chunked.columns))
    return _measured(chunked, POINT_ORDER, method)


def profile_of_chunks(
    local: DataFrame, totals: DataFrame, method: str = "legacy", group_chunks: int = GROUP_CHUNKS
) -> DataFrame:
    """The columns of ``point_profile`` from measured chunks and their totals."""
    joined = local.join(_chunk_offsets(totals, method, group_chunks), ["_ref", "_chunk"])
    first = F.col("_rk") == 1
    step = F.when(first, F.coalesce(F.col("_entry"), F.lit(0).cast(DEC))).otherwise(
        F.col("_step")
    )
    entry = F.coalesce(F.col("_entry"), F.lit(0).cast(DEC))
    run = F.coalesce(F.col("_run"), F.lit(0).cast(SUM_DEC))
    return joined.select(
        "_ref",
        (F.col("_point_off") + F.col("_rk") - 1).cast("int").alias("tot_s"),
        "_lat",
        "_lon",
        "ele",
        "time",
        "extensions",
        step.cast(DEC).alias("dist_m"),
        (F.col("_dist_off") + entry + run).cast(SUM_DEC).alias("tot_m"),
        (F.col("_track_points") - 1).cast("int").alias("max_tot_s"),
        F.col("_track_m").cast(SUM_DEC).alias("max_tot_m"),
    )


def track_totals(
    points: DataFrame,
    method: str = "legacy",
    chunk_seconds: int = CHUNK_SECONDS,
    numbered: bool = False,
    group_chunks: int = GROUP_CHUNKS,
) -> DataFrame:
    """``(_ref, max_tot_s, max_tot_m)`` of every track, added up from its chunks.

    Takes the points that ``point_profile`` takes, and agrees with its last two columns.
    """
    local = _local_profile(points, chunk_seconds, method, numbered)
    _, groups = _chunk_sums(chunk_totals(local), method, group_chunks)
    return groups.groupBy("_ref").agg(
        (F.sum("_gn") - 1).cast("int").alias("max_tot_s"), F.sum("_gtotal").cast(SUM_DEC).alias("max_tot_m")
    )


def index_points(points: DataFrame, chunk_seconds: int = CHUNK_SECONDS) -> DataFrame:
    """The raw zone: kept points numbered 0, 1, 2, ... in time order within each track."""
    return point_profile(points, "legacy", chunk_seconds).select(*POINT_COLUMNS)


def step_distances(profile: DataFrame) -> DataFrame:
    """One row per step (each point after the first): ``_ref, tot_s, dist_m, ele, ext``."""
    return profile.filter(F.col("tot_s") >= 1).select(
        "_ref",
        "tot_s",
        F.col("dist_m").cast("double").alias("dist_m"),
        "ele",
        F.col("extensions").alias("ext"),
    )


def total_distance(totals: DataFrame) -> DataFrame:
    """Sum of step distances per track with at least one step."""
    return totals.filter(F.col("max_tot_s") >= 1).select("_ref", F.col("max_tot_m").cast("double").alias("dist_m"))


def cumulative_distance(profile: DataFrame) -> DataFrame:
    """Running distance and average speed at every point of tracks with at least one step."""
    return profile.filter(F.col("max_tot_s") >= 1).select(
        "_ref",
        "tot_s",
        F.col("dist_m").cast("double").alias("dist_m"),
        F.col("tot_m").cast("double").alias("tot_m"),
        running_speed(F.col("tot_m"), F.col("tot_s")).alias("pace_m_s"),
    )


def mean_speed(max_tot_m: Column, max_tot_s: Column, bias: float = 0.1) -> Column:
    """Biased mean speed of a track: ``bias + max_tot_m / max_tot_s``."""
    return F.lit(bias) + F.try_divide(max_tot_m.cast("double"), max_tot_s.cast("double"))


def track_summary(totals: DataFrame, bias: float = 0.1) -> DataFrame:
    """Per track with a step: ``max_tot_s``, ``max_tot_m`` and the biased ``mean_m_s``."""
    return (
        totals.filter(F.col("max_tot_s") >= 1)
        .select(
            "_ref",
            "max_tot_s",
            F.col("max_tot_m").cast("double").alias("max_tot_m"),
            mean_speed(F.col("max_tot_m"), F.col("max_tot_s"), bias).alias("mean_m_s"),
        )
    )


# --------------------------------------------------------------------------------------------
# Stage 2: windows of n points, classes and the trailing vote
# --------------------------------------------------------------------------------------------

def _window_rows(profile: DataFrame, n: int) -> DataFrame:
    """Rows at every n-th point (including 0) of tracks with at least one step."""
    return profile.filter(
        (F.col("max_tot_s") >= 1) & (F.col("tot_s") % n == 0)
    ).select(
        "_ref",
        "tot_s",
        "tot_m",
        (F.col("tot_s") / n).cast("long").alias("_j"),
        "max_tot_s",
        "max_tot_m",
    )


def blocked_windows(
    profile: DataFrame, n: int, halo: int, block_windows: int
) -> DataFrame:
    """Window rows keyed by ``(_ref, _block)``; the last ``halo`` windows of a block are also
    copied into the next block and flagged as not owned there."""
    if block_windows < halo:
        raise ValueError("block_windows must be at least the halo size")
    rows = _window_rows(profile, n)
    home = F.floor(F.col("_j") / block_windows)
    tail = (F.col("_j") % block_windows) >= (block_windows - halo)
    return (
        rows.withColumn("_home", home)
        .withColumn(
            "_block",
            F.explode(F.when(tail, F.array(home, home + 1)).otherwise(F.array(home))),
        )
        .withColumn("_own", F.col("_block") == F.col("_home"))
    )


def window_table(
    profile: DataFrame,
    n: int = 3,
    lookback: int = 6,
    min_votes: int = 4,
    bias: float = 0.1,
    block_windows: int = BLOCK_WINDOWS,
) -> DataFrame:
    """Every n-th point with its window distance, class and smoothed class.

    Columns: ``_ref, tot_s, tot_m, roll_m`` (distance over the last n steps; 0 at the start),
    ``win_m, cat, weight, cat2`` (NULL at ``tot_s`` = 0, which starts no window).
    ``cat`` = 1 if ``win_m > n * mean_m_s``; ``weight`` sums ``cat`` over this window and the
    ``lookback`` windows before it; ``cat2`` = 1 if ``weight >= min_votes``.
    """
    halo = lookback + 1
    blocked = blocked_windows(profile, n, halo, block_windows)
    w = Window.partitionBy("_ref", "_block").orderBy("_j")
    prev_tot = F.lag("tot_m").over(w)
    with_win = blocked.withColumn(
        "roll_m",
        F.when(F.col("_j") == 0, F.lit(0).cast(SUM_DEC)).otherwise(F.col("tot_m") - prev_tot),
    )
    threshold = F.lit(n) * mean_speed(F.col("max_tot_m"), F.col("max_tot_s"), bias)
    classed = with_win.withColumn(
        "cat",
        F.when(F.col("_j") >= 1, F.when(F.col("roll_m") > threshold, 1).otherwise(0)),
    )
    voted = classed.withColumn(
        "weight",
        F.when(
            F.col("_j") >= 1, F.sum("cat").over(w.rowsBetween(-lookback, 0)).cast("long")
        ),
    )
    return voted.filter(F.col("_own")).select(
        "_ref",
        "tot_s",
        F.col("tot_m").cast("double").alias("tot_m"),
        F.col("roll_m").cast(SUM_DEC).alias("roll_m"),
        F.when(F.col("_j") >= 1, F.col("roll_m")).cast(SUM_DEC).alias("win_m"),
        F.col("cat").cast("int").alias("cat"),
        "weight",
        F.when(F.col("_j") >= 1, F.when(F.col("weight") >= min_votes, 1).otherwise(0))
        .cast("int")
        .alias("cat2"),
    )


def rolling_windows(windows: DataFrame) -> DataFrame:
    """Every n-th point with its n-step distance: the trusted-zone table."""
    return windows.select(
        "_ref", "tot_s", F.col("roll_m").cast("double").alias("dist_m"), "tot_m"
    )


def window_classes(windows: DataFrame) -> DataFrame:
    """Windows (rows after the start) with their distance and class."""
    return windows.filter(F.col("tot_s") > 0).select(
        "_ref", "tot_s", "tot_m", F.col("win_m").cast("double").alias("win_m"), "cat"
    )


def smoothed_classes(windows: DataFrame) -> DataFrame:
    """Windows with the trailing vote ``weight`` and smoothed class ``cat2``."""
    return windows.filter(F.col("tot_s") > 0).select(
        "_ref",
        "tot_s",
        "tot_m",
        F.col("win_m").cast("double").alias("win_m"),
        "cat",
        "weight",
        "cat2",
    )


def interval_report(windows: DataFrame, n: int = 3) -> DataFrame:
    """Per ``(_ref, cat2)``: distance rounded half-up to 2 decimals, time and pace."""
    agg = (
        windows.filter(F.col("tot_s") > 0)
        .groupBy("_ref", "cat2")
        .agg(
            F.round(F.sum("win_m"), 2).alias("_dist"),
            (F.count(F.lit(1)) * n).cast("long").alias("time_s"),
        )
    )
    return agg.select(
        "_ref",
        "cat2",
        F.col("_dist").cast("double").alias("dist_m"),
        "time_s",
        format_pace(F.col("_dist"), F.col("time_s")).alias("pace_min_km"),
    )


def _merged_runs(rows: DataFrame, group: list[str]) -> DataFrame:
    """One row per longest run of consecutive rows of equal ``cat2`` within each group, in ``tot_s`` order.

    ``_run`` numbers the runs of a group from 1.
    """
    w = Window.partitionBy(*group).orderBy("tot_s")
    starts = (F.row_number().over(w) == 1) | ~F.col("cat2").eqNullSafe(F.lag("cat2").over(w))
    return (
        rows.withColumn("_starts", starts.cast("int"))
        .withColumn("_run", F.sum("_starts").over(w.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy(*group, "_run")
        .agg(
            F.first("cat2").alias("cat2"),
            F.max("tot_s").alias("tot_s"),
            F.max_by("time", "tot_s").alias("time"),
            F.sum("win_m").alias("win_m"),
            F.sum("_hr_sum").alias("_hr_sum"),
            F.sum("_hr_count").alias("_hr_count"),
        )
    )


def interval_stretches(
    profile: DataFrame, windows: DataFrame, n: int = 3, block_windows: int = BLOCK_WINDOWS
) -> DataFrame:
    """Every fast and slow stretch of a track in order: its start, distance, pace and heart rate.

    A stretch is a longest run of consecutive windows with equal ``cat2``. Runs are found within
    blocks of windows first and joined across blocks afterwards, so only rows of whole runs, not
    windows, are ordered along a track. ``avg_hr`` covers the stretch's points after its first
    one and is NULL without heart rates.
    """
    heart_rate = F.col("extensions.TrackPointExtension.hr")
    ends = profile.groupBy("_ref", (F.ceil(F.col("tot_s") / n) * n).cast("int").alias("tot_s")).agg(
        F.max("time").alias("time"),
        F.sum(heart_rate).alias("_hr_sum"),
        F.count(heart_rate).alias("_hr_count"),
    )
    block = F.floor(F.col("tot_s") / (n * block_windows))
    rows = windows.select("_ref", "tot_s", "win_m", "cat2").join(ends, ["_ref", "tot_s"]).withColumn("_block", block)
    # The track's first point is a run of its own, number 1, and gives the first stretch its start.
    runs = _merged_runs(_merged_runs(rows, ["_ref", "_block"]).drop("_run", "_block"), ["_ref"])
    w = Window.partitionBy("_ref").orderBy("_run")
    dist = F.round("win_m", 2)
    time_s = (F.col("tot_s") - F.col("from_s")).cast("long")
    return (
        runs.withColumn("from_s", F.lag("tot_s").over(w))
        .withColumn("started_at", F.lag("time").over(w))
        .filter(F.col("_run") > 1)
        .select(
            "_ref",
            (F.col("_run") - 1).cast("int").alias("stretch_no"),
            "cat2",
            "from_s",
            F.col("tot_s").alias("to_s"),
            "started_at",
            dist.cast("double").alias("dist_m"),
            time_s.alias("time_s"),
            format_pace(dist, time_s).alias("pace_min_km"),
            F.try_divide("_hr_sum", "_hr_count").alias("avg_hr"),
        )
    )


def report_head(report: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` report rows in ``(_ref, cat2)`` order, numbered from 1."""
    top = report.orderBy("_ref", "cat2").limit(n)
    w = Window.orderBy("_ref", "cat2")
    return top.select(
        F.row_number().over(w).cast("int").alias("position"),
        "_ref",
        "cat2",
        "dist_m",
        "time_s",
        "pace_min_km",
    )
