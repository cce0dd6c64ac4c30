"""Fast and slow parts of a track, learned from the track's own speeds.

A fixed threshold calls a window fast when it beats the mean speed, so one noisy window can flip and
a short recovery lifts or lowers every class. Here each track gets a hidden Markov model of two
states, slow and fast, with a typical speed each, a common spread and the chance to change state from
one window to the next. The classes are those of the most likely sequence of states.

*Learning* needs only how often a speed follows another. Speeds are counted in steps of a twentieth of
the track's mean, so a track of any length gives a table of bounded size, and expectation maximisation
runs on that table.

*Classifying* uses that only the lead of the fast state over the slow one matters. From window to window the
lead grows by the window's evidence and is held between two bounds, beyond which the state is certain;
between them a window has the state of the next one. Held sums chain: a block of windows turns any lead
into ``min(max(lead + total, low), high)``, so blocks are worked out apart from each other and only
one row per block is ordered along a track.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trailstat.operators.tracks import BLOCK_WINDOWS, SUM_DEC, blocked_windows, interval_report

# Executors get the functions below by value and need only numpy, pandas and pyarrow.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

STEPS_PER_MEAN = 20
TOP_STEP = 4 * STEPS_PER_MEAN  # faster windows count as this fast

MODEL = "_ref string, slow double, fast double, spread double, to_fast double, to_slow double, two_speeds boolean"
MODEL_COLUMNS = [column.split()[0] for column in MODEL.split(", ")]
TRACKS_AT_ONCE = 256


def speed_windows(profile: DataFrame, n: int = 3, block_windows: int = BLOCK_WINDOWS) -> DataFrame:
    """Every n-th point with the distance since the one before, its speed step and that of the window before."""
    w = Window.partitionBy("_ref", "_block").orderBy("_j")
    win = F.col("tot_m") - F.lag("tot_m").over(w)
    share = F.try_divide(F.col("win_m").cast("double") * F.col("max_tot_s"), F.col("max_tot_m").cast("double") * n)
    step = F.least(F.floor(F.coalesce(share, F.lit(0.0)) * STEPS_PER_MEAN), F.lit(TOP_STEP)).cast("int")
    return (
        blocked_windows(profile, n, 2, block_windows)
        .withColumn("win_m", F.when(F.col("_j") > 0, win))
        .withColumn("_step", F.when(F.col("win_m").isNotNull(), step))
        .withColumn("_before", F.lag("_step").over(w))
        .filter("_own")
        .select("_ref", "_block", "tot_s", "tot_m", "win_m", "_step", "_before",
                (F.col("max_tot_m") / F.col("max_tot_s")).cast("double").alias("_mean"))
    )


def learn_speeds(bounds: np.ndarray, first: np.ndarray, second: np.ndarray, times: np.ndarray, min_gap: float) -> list[np.ndarray]:
    """slow, fast, spread, to_fast, to_slow and two_speeds of many tracks from their counts of adjacent speed steps.

    Track i has the counts from ``bounds[i]`` to ``bounds[i + 1]``. Two speeds are found if they are at
    least ``min_gap`` apart and explain the counts better than one speed by more than their three
    further parameters are worth. All tracks are worked on at once, until each has settled.
    """
    steps, tracks, least = TOP_STEP + 1, len(bounds) - 1, 1.0 / STEPS_PER_MEAN
    speed = (np.arange(steps) + 0.5) / STEPS_PER_MEAN
    sizes = np.diff(bounds)
    # Sums over pairs are kept in tables of one row per track and one column per speed.
    row = np.repeat(np.arange(tracks) * steps, sizes)
    first, second = row + first, row + second

    def table(places: np.ndarray, values: np.ndarray) -> np.ndarray:
        return np.bincount(places, values, len(sizes) * steps).reshape(-1, steps)

    seen = table(first, times) + table(second, times)
    total = seen.sum(axis=1) / 2
    mean = seen @ speed / total / 2
    squares = (seen * (speed - mean[:, None]) ** 2).sum(axis=1)
    alone = np.maximum(np.sqrt(squares / total / 2), least)
    single = -squares / alone**2 / 2 - 2 * total * np.log(alone)

    speeds, spread = np.stack([mean - alone, mean + alone]), alone.copy()
    moves = np.tile(np.array([[0.45, 0.05], [0.05, 0.45]])[:, :, None], tracks)  # share of each pair of states
    likelihood, going = np.zeros(tracks), np.arange(tracks)
    for turn in range(500):
        # How well each state explains each speed, relative to the better one.
        fit = -0.5 * ((speed - speeds[:, going, None]) / spread[going, None]) ** 2 - np.log(spread[going, None])
        top = fit.max(axis=0)
        fit = np.exp(fit - top)
        move = moves[:, :, going, None]
        onward = move[:, 0] * fit[0] + move[:, 1] * fit[1]
        before = [fit[i].ravel()[first] for i in (0, 1)]
        after = [onward[i].ravel()[second] for i in (0, 1)]
        every = before[0] * after[0] + before[1] * after[1]
        share = times / every
        came = np.stack([table(second, share * before[i]) for i in (0, 1)])
        held = fit * np.stack([table(first, share * after[i]) for i in (0, 1)])
        held += fit * (move[0] * came[0] + move[1] * came[1])
        pairs = move[..., 0] * np.einsum("itk,jtk->ijt", came, fit)
        moves[:, :, going] = (pairs + 0.5) / (total[going] + 2.0)
        found = held @ speed / np.maximum(held.sum(axis=2), 1e-12)
        apart = (held * (speed - found[:, :, None]) ** 2).sum(axis=(0, 2))
        spread[going] = np.maximum(np.sqrt(apart / total[going] / 2), least)
        moving = np.abs(found - speeds[:, going]).max(axis=0) >= 1e-7
        speeds[:, going] = found
        if moving.all() and turn < 499:
            continue
        likelihood[going] = table(first, times * np.log(every)).sum(axis=1) + (seen * top).sum(axis=1)
        if not moving.any():
            break
        # Go on with the tracks that have not settled.
        stay, rank = np.repeat(moving, sizes), np.cumsum(moving) - 1
        shift = np.repeat((np.arange(len(sizes)) - rank) * steps, sizes)[stay]
        first, second, times = first[stay] - shift, second[stay] - shift, times[stay]
        going, sizes, seen = going[moving], sizes[moving], seen[moving]

    turned = speeds[0] > speeds[1]
    speeds, moves = np.where(turned, speeds[::-1], speeds), np.where(turned, moves[::-1, ::-1], moves)
    two = (speeds[1] - speeds[0] >= min_gap) & (likelihood - single > 3 * np.log(total + 1))
    to_fast, to_slow = moves[0, 1] / moves[0].sum(axis=0), moves[1, 0] / moves[1].sum(axis=0)
    # States that change more often than they stay are noise, not parts of a session.
    return [*speeds, spread, to_fast, to_slow, two & (to_fast < 0.5) & (to_slow < 0.5)]


def speed_models(windows: DataFrame, min_gap: float = 0.2) -> DataFrame:
    """The model of each track with two windows or more; speeds are shares of the track's mean speed."""

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), TRACKS_AT_ONCE):
                part = batch.slice(start, TRACKS_AT_ONCE)
                counts = part.column(1).flatten()
                bounds = np.append(0, np.cumsum(pc.list_value_length(part.column(1)).to_numpy()))
                first, second, times = (column.to_numpy() for column in counts.flatten())
                models = learn_speeds(bounds, first, second, times.astype(float), min_gap)
                yield pa.RecordBatch.from_arrays([part.column(0), *map(pa.array, models)], names=MODEL_COLUMNS)

    pairs = windows.filter(F.col("_before").isNotNull()).groupBy("_ref", "_before", "_step").count()
    # A track has at most (TOP_STEP + 1) ** 2 different pairs.
    counts = F.sort_array(F.collect_list(F.struct("_before", "_step", "count")))
    return pairs.groupBy("_ref").agg(counts.alias("counts")).mapInArrow(learn, MODEL)


def _walk_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Add the steps of each block up to each window: plain, and held from its lowest and its highest lead.

    Windows come in order of track, block and time; a block may go on in the next batch.
    """
    block, total, low, high = None, 0.0, 0.0, 0.0
    for rows in batches:
        sums = []
        for ref, number, gain, slow, fast in zip(*(rows[c].tolist() for c in ("_ref", "_block", "_gain", "_slow", "_fast"))):
            if (ref, number) != block:
                block, total, low, high = (ref, number), 0.0, slow, fast
            total += gain
            low, high = min(max(low + gain, slow), fast), min(max(high + gain, slow), fast)
            sums.append((total, low, high))
        rows["_total"], rows["_low"], rows["_high"] = np.array(sums).reshape(-1, 3).T
        yield rows


def _walk_tracks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The lead before and after each block; blocks come in order, and a track may go on in the next batch."""
    track, lead = None, 0.0
    for rows in batches:
        leads = []
        for ref, start, total, low, high in zip(*(rows[c].tolist() for c in ("_ref", "_start", "_total", "_low", "_high"))):
            if ref != track:
                track, lead = ref, start
            entry, lead = lead, min(max(lead + total, low), high)
            leads.append((entry, lead))
        entries, exits = np.array(leads).reshape(-1, 2).T
        yield pd.DataFrame({"_ref": rows["_ref"], "_block": rows["_block"], "_entry": entries, "_exit": exits})


def classify_windows(windows: DataFrame, models: DataFrame) -> DataFrame:
    """``windows`` with ``cat2``: 1 in the fast state, 0 in the slow one, NULL at the start of a track.

    Tracks of one speed, or with a single window, are slow throughout. The walks along the blocks are
    stored once, under the checkpoint folder.
    """
    stay_slow, stay_fast = F.log(1 - F.col("to_fast")), F.log(1 - F.col("to_slow"))
    speed = (F.col("_step") + 0.5) / STEPS_PER_MEAN
    evidence = (F.col("fast") - F.col("slow")) * (speed - (F.col("fast") + F.col("slow")) / 2) / F.col("spread") ** 2
    surely_slow, surely_fast = F.log("to_fast") - stay_fast, stay_slow - F.log("to_slow")
    start = F.greatest(F.least(F.log("to_fast") - F.log("to_slow"), surely_fast), surely_slow)
    rows = windows.join(models.filter("two_speeds"), "_ref", "left").select(
        "_ref", "_block", "tot_s", F.col("tot_m").cast("double").alias("tot_m"),
        (F.col("win_m") * 10_000).cast("long").alias("_win"),
        F.coalesce(evidence + stay_fast - stay_slow, F.lit(0.0)).alias("_gain"),
        F.coalesce(surely_slow, F.lit(-1.0)).alias("_slow"),
        F.coalesce(surely_fast, F.lit(1.0)).alias("_fast"),
        F.coalesce(start, F.lit(-1.0)).alias("_start"),
    )
    schema = ", ".join(f"{name} {kind}" for name, kind in rows.dtypes) + ", _total double, _low double, _high double"
    ordered = rows.repartition("_ref", "_block").sortWithinPartitions("_ref", "_block", "tot_s")
    walked = ordered.mapInPandas(_walk_blocks, schema).checkpoint(eager=True)

    last = F.max_by(F.struct("_start", "_total", "_low", "_high"), "tot_s").alias("_last")
    blocks = walked.groupBy("_ref", "_block").agg(last).select("_ref", "_block", "_last.*")
    ordered = blocks.repartition("_ref").sortWithinPartitions("_ref", "_block")
    leads = ordered.mapInPandas(_walk_tracks, "_ref string, _block long, _entry double, _exit double")
    last_exit = F.max_by("_exit", "_block").over(Window.partitionBy("_ref"))
    entries = leads.select("_ref", "_block", "_entry", (last_exit > 0).cast("int").alias("_end"))
    lead = F.greatest(F.least(F.col("_entry") + F.col("_total"), F.col("_high")), F.col("_low"))
    sure = walked.join(entries, ["_ref", "_block"]).withColumn("_lead", lead).withColumn(
        "_sure", F.when(F.col("_lead") >= F.col("_fast"), 1).when(F.col("_lead") <= F.col("_slow"), 0)
    )

    # A window that is not sure has the state of the next sure one, which may lie in a later block.
    backwards = Window.partitionBy("_ref").orderBy(F.desc("_block")).rowsBetween(Window.unboundedPreceding, -1)
    firsts = sure.groupBy("_ref", "_block").agg(
        F.min_by("_sure", F.when(F.col("_sure").isNotNull(), F.col("tot_s"))).alias("_first")
    )
    later = firsts.select("_ref", "_block", F.last("_first", ignorenulls=True).over(backwards).alias("_later"))
    inside = Window.partitionBy("_ref", "_block").orderBy(F.desc("tot_s")).rowsBetween(Window.unboundedPreceding, 0)
    state = F.coalesce(F.last("_sure", ignorenulls=True).over(inside), F.col("_later"), F.col("_end"))
    return sure.join(later, ["_ref", "_block"]).select(
        "_ref", "tot_s", "tot_m", (F.col("_win").cast("decimal(24,0)") / 10_000).cast(SUM_DEC).alias("win_m"),
        F.when(F.col("tot_s") > 0, state).cast("int").alias("cat2"),
    )


def learned_report(profile: DataFrame, n: int = 3, min_gap: float = 0.2, block_windows: int = BLOCK_WINDOWS) -> DataFrame:
    """The interval report by learned classes, with the typical speed of each class in ``typical_m_s``.

    ``profile`` is read twice. The typical speed is NULL for tracks of one speed.
    """
    windows = speed_windows(profile, n, block_windows)
    models = speed_models(windows, min_gap).checkpoint(eager=True)
    means = windows.groupBy("_ref").agg(F.max("_mean").alias("_mean"))
    typical = F.when(F.col("two_speeds"), F.when(F.col("cat2") == 1, F.col("fast")).otherwise(F.col("slow")))
    return (
        interval_report(classify_windows(windows, models), n)
        .join(means, "_ref")
        .join(models, "_ref", "left")
        .select("_ref", "cat2", "dist_m", "time_s", "pace_min_km", (typical * F.col("_mean")).alias("typical_m_s"))
    )
