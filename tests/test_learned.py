"""Learned interval classes: planted sessions are found, and the classes are those of the most likely path."""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np
from pyspark.sql import functions as F

from landed_tables import tables_dir
from trailstat.operators import learned
from trailstat.operators import tracks as ops
from trailstat.plans import tracks as jobs
from trailstat.schemas import GPX_POINTS

METRES_PER_DEGREE = math.radians(1) * 6371008.3


def track(name, speeds):
    """A made-up track due north: one point a second, at the given speeds in m/s."""
    lat, start = 48.0, dt.datetime(2020, 6, 1, 10)
    rows = [(name, 0, lat, 7.0, None, start, None)]
    for second, speed in enumerate(speeds, start=1):
        lat += speed / METRES_PER_DEGREE
        rows.append((name, 0, lat, 7.0, None, start + dt.timedelta(seconds=second), None))
    return rows


def sessions(spark):
    """An interval session, a steady run and very short tracks, with made-up noise."""
    noise = random.Random(5)
    plan = ([2.5] * 180 + [4.5] * 120) * 5
    rows = track("intervals.gpx", [noise.gauss(speed, 0.8) for speed in plan])
    rows += track("steady.gpx", [noise.gauss(3.0, 0.8) for _ in range(1500)])
    rows += track("still.gpx", [0.0] * 30) + track("one window.gpx", [3.0] * 3) + track("point.gpx", [])
    points = spark.createDataFrame(rows, GPX_POINTS)
    return ops.point_profile(points, "haversine").checkpoint(), plan


def most_likely(steps, model):
    """The most likely states by comparing both states at every window of the whole track."""
    stay = [[math.log(1 - model.to_fast), math.log(model.to_fast)], [math.log(model.to_slow), math.log(1 - model.to_slow)]]
    score, back = [math.log(model.to_slow), math.log(model.to_fast)], []
    for step in steps:
        speed = (step + 0.5) / learned.STEPS_PER_MEAN
        best = [max((score[i] + stay[i][j], i) for i in (0, 1)) for j in (0, 1)]
        back.append([i for _, i in best])
        score = [best[j][0] - ((speed - (model.slow, model.fast)[j]) / model.spread) ** 2 / 2 for j in (0, 1)]
    states = [int(score[1] > score[0])]
    for choice in reversed(back[1:]):
        states.append(choice[states[-1]])
    return states[::-1]


def classes_of(windows, models):
    found = {}
    for r in learned.classify_windows(windows, models).filter("tot_s > 0").orderBy("_ref", "tot_s").collect():
        found.setdefault(r["_ref"], []).append(r["cat2"])
    return found


def test_planted_sessions_are_found(spark):
    profile, plan = sessions(spark)
    windows = learned.speed_windows(profile)
    models = learned.speed_models(windows)
    found = classes_of(windows, models)
    truth = [int(plan[end - 1] > 3) for end in range(3, len(plan) + 1, 3)]
    assert sum(a == b for a, b in zip(found["intervals.gpx"], truth, strict=True)) > 0.97 * len(truth)
    assert sum(a != b for a, b in zip(found["intervals.gpx"], found["intervals.gpx"][1:])) == 9
    assert not any(found["steady.gpx"] + found["still.gpx"] + found["one window.gpx"]) and len(found) == 4
    report = {(r["_ref"], r["cat2"]): r["typical_m_s"] for r in learned.learned_report(profile).collect()}
    assert abs(report["intervals.gpx", 0] - 2.5) < 0.15 and abs(report["intervals.gpx", 1] - 4.5) < 0.15
    assert report["steady.gpx", 0] is None


def test_classes_are_the_most_likely_path_whatever_the_blocks(spark):
    landed = ops.point_profile(jobs._points(spark, tables_dir("sf0.001"))).checkpoint()
    for profile in (sessions(spark)[0], landed):
        whole = learned.speed_windows(profile)
        # Without a least gap more tracks get two speeds, weakly told apart.
        models = learned.speed_models(whole, min_gap=0.0).checkpoint()
        steps = {}
        for r in whole.filter("tot_s > 0").orderBy("_ref", "tot_s").collect():
            steps.setdefault(r["_ref"], []).append(r["_step"])
        expected = {name: [0] * len(s) for name, s in steps.items()}
        for model in models.filter("two_speeds").collect():
            expected[model["_ref"]] = most_likely(steps[model["_ref"]], model)
        assert any(map(any, expected.values()))
        assert classes_of(whole, models) == expected
        assert classes_of(learned.speed_windows(profile, block_windows=5), models) == expected


def test_tracks_are_fitted_together():
    """Many tracks take few calls, and each gets the model that it gets alone."""
    rng = np.random.default_rng(3)
    tracks = [rng.integers(5, 40, (2, size)) for size in rng.integers(1, 60, 300)]
    times = [rng.integers(1, 9, pairs.shape[1]).astype(float) for pairs in tracks]
    bounds = np.append(0, np.cumsum([len(t) for t in times]))
    together = np.array(learned.learn_speeds(bounds, *np.concatenate(tracks, axis=1), np.concatenate(times), 0.2), float)
    for i in range(0, 300, 30):
        alone = learned.learn_speeds(np.array([0, len(times[i])]), *tracks[i], times[i], 0.2)
        assert np.allclose(together[:, i], np.array(alone, float)[:, 0], atol=1e-6)


def test_report_covers_every_window_of_the_fixed_report(spark):
    def times(report):
        return {r["_ref"]: r["t"] for r in report.groupBy("_ref").agg(F.sum("time_s").alias("t")).collect()}

    for tables in ("sf0.001", "odd"):
        folder = tables_dir(tables)
        assert times(jobs.track_intervals_learned(spark, folder)) == times(jobs.track_interval_report_haversine(spark, folder))
