"""Ride and power jobs: DataFrame tables against their SQL statements and worked examples."""

from __future__ import annotations

import datetime as dt
import itertools
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows, duck_rows, rows_of
from landed_tables import data_root, duck_for, tables_dir
from trailstat.operators import efforts as eops
from trailstat.operators import fitting
from trailstat.operators import power as pops
from trailstat.plans import power as pjobs

SQL_TABLES = [
    (pjobs, "analysis_efforts", pjobs.ANALYSIS_EFFORTS_SQL, 9),
    (pjobs, "grade_band", pjobs.GRADE_BAND_SQL, 9),
    (pjobs, "drop_weak_climbs", pjobs.DROP_WEAK_CLIMBS_SQL, 9),
    (pjobs, "effort_categories", pjobs.EFFORT_CATEGORIES_SQL, 9),
    (pjobs, "value_ranges", pjobs.VALUE_RANGES_SQL, 9),
    (pjobs, "power_distribution", pjobs.POWER_DISTRIBUTION_SQL, 9),
    (pjobs, "power_distribution_by_category", pjobs.POWER_DISTRIBUTION_BY_CATEGORY_SQL, 9),
    (pjobs, "athlete_power_distribution", pjobs.ATHLETE_POWER_DISTRIBUTION_SQL, 9),
    (pjobs, "power_outliers", pjobs.POWER_OUTLIERS_SQL, 9),
    (pjobs, "best_efforts", pjobs.BEST_EFFORTS_SQL, 9),
    (pjobs, "athlete_form_trend", pjobs.ATHLETE_FORM_TREND_SQL, 7),
    (pjobs, "ride_effort_stretches", pjobs.RIDE_EFFORT_STRETCHES_SQL, 9),
    (pjobs, "log_fit", pjobs.LOG_FIT_SQL, 7),
    (pjobs, "log_curve", pjobs.LOG_CURVE_SQL, 7),
]


@pytest.mark.parametrize("mod,name,sql,digits", SQL_TABLES, ids=[t[1] for t in SQL_TABLES])
def test_table_matches_sql(spark, duck, mod, name, sql, digits):
    actual = rows_of(getattr(mod, name)(spark, tables_dir()), digits)
    assert_same_rows(actual, duck_rows(duck, sql, digits))


def test_power_tables_on_odd_data(spark, duck_odd):
    odd = os.path.join(data_root(), "odd")
    for name, sql in [
        ("power_distribution_by_category", pjobs.POWER_DISTRIBUTION_BY_CATEGORY_SQL),
        ("analysis_efforts", pjobs.ANALYSIS_EFFORTS_SQL),
    ]:
        assert_same_rows(rows_of(getattr(pjobs, name)(spark, odd)), duck_rows(duck_odd, sql))


def test_malformed_bound_is_an_error(spark):
    acts = spark.read.parquet(os.path.join(tables_dir(), "activities.parquet"))
    for bound in ("2020-13-01", "20200101", "2020-W01-1", "2020-01-01 ", ""):
        with pytest.raises(ValueError):
            eops.activities_between(acts, after=bound)


def test_summary_dates_of_odd_names(spark):
    texts = [(1, "Name: Lunch\nride home\nDate: 2020-06-01 10:00:00\nDist: 1.00 km"), (2, "Name: x\nDate: None\nDist: 1.00 km"),
             (3, "Name: a\nDate: 1999-01-01 00:00:00\nDate: 2020-06-02 10:00:00\nDist: 1.00 km")]
    found = eops.summary_dates(spark.createDataFrame(texts, "activity_id long, value string")).collect()
    assert [str(r["activity_date"]) for r in found] == ["2020-06-01", "None", "2020-06-02"]


def test_filters_examples(spark):
    rides = spark.createDataFrame(
        [("Ride", "Gravel"), ("Ride", "gravel"), ("Ride", None), ("Run", "Lunch"), ("Ride", "Gravel ")],
        "type string, name string",
    )
    kept = sorted((r["name"] or "") for r in eops.road_rides(rides).collect())
    assert kept == ["", "Gravel ", "gravel"]
    grades = spark.createDataFrame([(-3.0,), (-2.9,), (23.9,), (24.0,), (None,)], "avg_grade double")
    assert sorted(r[0] for r in pops.grade_band(grades).collect()) == [-2.9, 23.9]
    weak = spark.createDataFrame(
        [(6.9, 50.0), (7.0, 100.0), (7.0, 101.0), (5.0, None), (8.0, float("nan")), (None, 150.0)],
        "avg_grade double, avg_power double",
    )
    kept = [(r[0], r[1]) for r in pops.drop_weak_climbs(weak).collect()]
    assert kept == [(6.9, 50.0), (7.0, 101.0), (5.0, None), (None, 150.0)]
    cats = spark.createDataFrame([(119,), (120,), (None,)], "duration_s long")
    assert [r[0] for r in cats.select(pops.effort_category(F.col("duration_s"))).collect()] == [
        "anaerobic", "aerobic", "aerobic"]
    buckets = spark.createDataFrame([(0.5,), (1.5,), (2.5,), (-0.4,)], "g double")
    assert [r[0] for r in buckets.select(pops.grade_bucket(F.col("g"))).collect()] == [0, 2, 2, 0]


def test_box_example(spark):
    df = spark.createDataFrame([(1, float(p)) for p in (100, 110, 120, 130, 140, 400)], "g int, avg_power double")
    row = pops.box_stats(df, ["g"]).first()
    assert (row["q1"], row["median"], row["q3"]) == (112.5, 125.0, 137.5)
    assert (row["whisker_low"], row["whisker_high"]) == (100.0, 140.0)
    out = pops.outliers(df, pops.box_stats(df, ["g"]), ["g"]).collect()
    assert [r["avg_power"] for r in out] == [400.0]


def test_approximate_quartiles_within_rank_error(spark):
    exact = {(r[0], r[1]): r for r in pjobs.power_distribution_by_category(spark, tables_dir()).collect()}
    approx = pjobs.power_distribution_approx(spark, tables_dir()).collect()
    assert len(exact) == len(approx)
    for r in approx:
        e = exact[(r[0], r[1])]
        assert r["n"] == e["n"]
        for c in ("q1", "median", "q3"):
            assert abs(r[c] - e[c]) <= max(1.0, 0.05 * abs(e[c])) or r["n"] < 10


def test_linear_example(spark):
    df = spark.createDataFrame([(1, 0.0, 100.0), (1, 1.0, 110.0), (1, 2.0, 120.0), (1, 3.0, None)],
                               "g int, x double, y double")
    row = fitting.linear_trend(df, "x", "y", ["g"]).first()
    assert row["n"] == 3 and abs(row["slope"] - 10) < 1e-9 and abs(row["intercept"] - 100) < 1e-9


def test_polynomial_recovers_cubic(spark):
    xs = np.arange(-4, 21, dtype=float)
    ys = 150 + 12 * xs - 0.5 * xs**2 + 0.01 * xs**3
    df = spark.createDataFrame([("a", float(x), float(y)) for x, y in zip(xs, ys)], "c string, x double, y double")
    fits = {r["degree"]: r for r in fitting.polynomial_fit(df, "x", "y", ["c"]).collect()}
    assert np.allclose(fits[3]["coefs"], [150, 12, -0.5, 0.01], atol=1e-6)
    assert fits[3]["n"] == 25
    for d in (1, 2):
        assert np.allclose(fits[d]["coefs"], np.polynomial.polynomial.polyfit(xs, ys, d), atol=1e-6)


def test_polynomial_matches_numpy_on_tables(spark):
    rows = pjobs.analysis_of(spark, tables_dir()).filter(F.col("avg_power").isNotNull()).select(
        "category", "avg_grade", "avg_power").collect()
    for r in pjobs.polynomial_fit(spark, tables_dir()).collect():
        xs = np.array([q[1] for q in rows if q[0] == r["category"]])
        ys = np.array([q[2] for q in rows if q[0] == r["category"]])
        assert r["n"] == len(xs)
        expected = np.polynomial.polynomial.polyfit(xs, ys, r["degree"])
        grid = np.arange(xs.min(), xs.max(), 0.1)
        got = np.polynomial.polynomial.polyval(grid, r["coefs"])
        want = np.polynomial.polynomial.polyval(grid, expected)
        assert np.allclose(got, want, rtol=1e-6, atol=1e-6)


def test_polynomial_needs_distinct_grades(spark):
    df = spark.createDataFrame([("a", 1.0, 2.0), ("a", 1.0, 3.0), ("a", 2.0, 5.0)], "c string, x double, y double")
    fits = {r["degree"]: r["coefs"] for r in fitting.polynomial_fit(df, "x", "y", ["c"]).collect()}
    assert fits[1] is not None and fits[2] is None and fits[3] is None


def test_polynomial_curve_grid(spark):
    rows = pjobs.analysis_of(spark, tables_dir()).filter(F.col("avg_power").isNotNull())
    curve = pjobs.polynomial_curve(spark, tables_dir())
    rng = {r[0]: (r[1], r[2]) for r in rows.groupBy("category").agg(F.min("avg_grade"), F.max("avg_grade")).collect()}
    for (cat, deg), n in {(r[0], r[1]): r[2] for r in curve.groupBy("category", "degree").count().collect()}.items():
        lo, hi = rng[cat]
        assert n == len(np.arange(lo, hi, 0.1))


def test_log_example(spark):
    xs = np.arange(-4, 21, dtype=float)
    df = spark.createDataFrame([("a", float(x), float(120 + 60 * np.log(x + 5))) for x in xs],
                               "c string, x double, y double")
    r = fitting.log_fit(df, "x", "y", ["c"]).first()
    assert abs(r["a"] - 120) < 1e-6 and abs(r["b"] - 60) < 1e-6 and r["x_min"] == -4


def test_logistic_recovers_parameters(spark):
    xs = np.arange(-4, 21, dtype=float)
    ys = 200 / (1 + np.exp(-0.5 * (xs - 4))) + 100
    df = spark.createDataFrame([("a", float(x), float(y)) for x, y in zip(xs, ys)], "c string, x double, y double")
    r = fitting.logistic_fit(df, "x", "y", ["c"]).first()
    assert r["converged"]
    assert np.allclose([r["amplitude"], r["x0"], r["k"], r["offset"]], [200, 4, 0.5, 100], atol=1e-3)


def test_logistic_on_tables_is_a_least_squares_optimum(spark):
    best = pjobs._best(spark, tables_dir()).filter(F.col("best_power").isNotNull()).collect()
    for r in pjobs.logistic_fit(spark, tables_dir()).collect():
        xs = np.array([b[1] for b in best if b[0] == r["category"]])
        ys = np.array([b[2] for b in best if b[0] == r["category"]])
        p = np.array([r["amplitude"], r["x0"], r["k"], r["offset"]])
        sse = np.sum((fitting.logistic(xs, *p) - ys) ** 2)
        assert abs(sse - r["sse"]) <= 1e-6 * max(1.0, sse) and r["k"] > 0
        # No small move of a parameter lowers the SSE noticeably.
        for i in range(4):
            for h in (1e-3, -1e-3):
                q = p.copy()
                q[i] += h * max(1.0, abs(q[i]))
                assert np.sum((fitting.logistic(xs, *q) - ys) ** 2) >= sse * (1 - 1e-4)


def test_logistic_curve_uses_shared_grid(spark):
    curve = pjobs.logistic_curve(spark, tables_dir())
    vr = pjobs.value_ranges(spark, tables_dir()).first()
    xs = sorted({round(r["x"], 9) for r in curve.collect()})
    assert len(xs) == 100
    assert abs(xs[0] - vr["min_grade"]) < 1e-9 and abs(xs[-1] - vr["max_grade"]) < 1e-9


@pytest.mark.parametrize("n", [3, 4, 5])
def test_band_of_small_groups_matches_all_resamples(n):
    """With few pairs every possible resample can be listed."""
    rng = np.random.default_rng(n)
    x, y = np.arange(n) + rng.random(n), 100 + 10 * np.arange(n) + 5 * rng.normal(size=n)
    band = fitting.resampled_band(x, y, 20_000, 95.0, 5, 3, "a")
    lines = [np.polyfit(x[list(d)], y[list(d)], 1) for d in itertools.product(range(n), repeat=n) if len(set(d)) > 1]
    for grid, _, lower, upper in band:
        values = np.array([np.polyval(line, grid) for line in lines])
        assert (values < lower - 1e-6).mean() <= 0.03 and (values <= lower + 1e-6).mean() >= 0.02
        assert (values > upper + 1e-6).mean() <= 0.03 and (values >= upper - 1e-6).mean() >= 0.02


def test_power_report_returns_every_result(spark):
    report = pjobs.ride_power_report(spark, tables_dir())
    names = {r["result"] for r in report.select("result").distinct().collect()}
    assert {"power_distribution", "polynomial_curve", "logistic_curve", "power_outliers"} <= names
    boxes = pjobs.power_distribution(spark, tables_dir())
    assert rows_of(report.filter("result = 'power_distribution'").select(*boxes.columns)) == rows_of(boxes)


def test_model_comparison(spark):
    rows = {(r["category"], r["model"]): r for r in pjobs.effort_model_comparison(spark, tables_dir()).collect()}
    fits = {r["category"]: r for r in pjobs.logistic_fit(spark, tables_dir()).collect()}
    assert len(rows) == 5 * len(fits)
    for category, fit in fits.items():
        found = rows[category, "logistic"]
        assert found["n"] == fit["n"] and np.isclose(found["rmse"] ** 2 * fit["n"], fit["sse"])
        r2 = [rows[category, f"degree {d}"]["r2"] for d in (1, 2, 3)]
        assert 0 <= r2[0] <= r2[1] <= r2[2] <= 1


def test_personal_records(spark):
    # Made-up efforts: one is listed twice, one ties with the record, one has no date.
    times = [(1, "2020-01-01", 300), (2, "2020-01-02", 310), (3, "2020-01-03", 290), (3, "2020-01-03", 290),
             (4, "2020-01-04", 290), (5, "2020-01-05", 280), (6, None, 1)]
    efforts = spark.createDataFrame([(7, 8, *t) for t in times], "athlete_id long, segment_id long, effort_id long, date string, duration_s long")
    found = eops.personal_records(efforts.withColumn("date", F.col("date").cast("timestamp_ntz"))).orderBy("record_no").collect()
    assert [(r["record_no"], r["effort_id"], r["duration_s"], r["gain_s"]) for r in found] == [(1, 1, 300, None), (2, 3, 290, 10), (3, 5, 280, 10)]


def test_summaries_read_back(spark):
    # Made-up rides: names with line breaks, outer spaces and a false date line; missing values.
    rows = [(1, " Lunch\nDate: 2001-01-01 \nhome ", "2020-06-01 10:00:00", 12.345678, 10.0, 93605, 25.0, None),
            (2, None, None, 0.0, 0.0, 0, 0.0, 199.96)]
    summary = spark.createDataFrame(
        rows, "activity_id long, name string, date string, dist_km double, elevation_m double, moving_time_s long, speed_kmh double, power_w double"
    ).withColumn("date", F.col("date").cast("timestamp_ntz"))
    found = eops.read_summaries(eops.summary_text(summary))
    first, second = found.orderBy("activity_id").collect()
    assert (first["name"], first["dist_km"], first["moving_time_s"], first["power_w"]) == (rows[0][1], 12.35, 93605, None)
    assert (second["name"], second["date"], second["power_w"]) == (None, None, 200.0)
    assert eops.summary_differences(found, summary).count() == 0
    assert eops.summary_differences(found, summary.withColumn("name", F.lit("other"))).count() == 2


def test_athlete_polynomials_match_numpy(spark):
    rows = pjobs.with_athlete(spark, tables_dir(), pjobs.analysis_of(spark, tables_dir())).filter(
        F.col("avg_power").isNotNull()).select("athlete_id", "category", "avg_grade", "avg_power").collect()
    groups = {}
    for r in rows:
        groups.setdefault((r[0], r[1]), []).append((r[2], r[3]))
    fits = pjobs.athlete_polynomial_fit(spark, tables_dir()).collect()
    assert len(fits) == 3 * len(groups)
    for f in fits:
        pts = groups[(f["athlete_id"], f["category"])]
        xs = np.array([p[0] for p in pts])
        ys = np.array([p[1] for p in pts])
        assert f["n"] == len(xs)
        if len(set(xs)) < f["degree"] + 1:
            assert f["coefs"] is None
            continue
        grid = np.linspace(xs.min(), xs.max(), 20)
        want = np.polynomial.polynomial.polyval(grid, np.polynomial.polynomial.polyfit(xs, ys, f["degree"]))
        got = np.polynomial.polynomial.polyval(grid, f["coefs"])
        assert np.allclose(got, want, rtol=1e-6, atol=1e-5)


def test_overlapping_efforts_are_merged(spark):
    places = [(0, 100), (50, 80), (100, 120), (121, 130), (200, 190), (140, 150), (140, 150), (140, 150)]
    rows = [(1, n, *place) for n, place in enumerate(places)]
    efforts = spark.createDataFrame(rows, "activity_id long, effort_id long, start_index int, end_index int")
    assert [tuple(r)[1:] for r in eops.effort_stretches(efforts).orderBy("stretch_no").collect()] == [
        (1, 0, 120, 3, 32), (2, 121, 130, 1, 0), (3, 140, 150, 3, 11)
    ]


def test_form_is_compared_at_equal_grade(spark):
    may, june = dt.datetime(2020, 5, 3), dt.datetime(2020, 6, 30, 23)
    rows = [(1, may, 0.0, 100.0), (1, may, 10.0, 200.0), (1, june, 10.0, 210.0), (2, may, 3.0, 90.0), (2, june, 3.0, 110.0), (2, june, 3.0, None)]
    efforts = spark.createDataFrame(rows, "athlete_id long, date timestamp, avg_grade double, avg_power double")
    found = [tuple(r) for r in pops.form_trend(efforts, ["athlete_id"]).orderBy("athlete_id", "month").collect()]
    assert found == [
        (1, dt.date(2020, 5, 1), 2, 150.0, pytest.approx(167.5)), (1, dt.date(2020, 6, 1), 1, 210.0, pytest.approx(175.0)),
        (2, dt.date(2020, 5, 1), 1, 90.0, 90.0), (2, dt.date(2020, 6, 1), 1, 110.0, 110.0),
    ]
