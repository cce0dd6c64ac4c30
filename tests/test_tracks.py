"""Track jobs: the DataFrame tables against their SQL statements, worked examples and laws."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows, duck_rows, rows_of
from landed_tables import tables_dir
from trailstat.functions import distance_m, format_pace
from trailstat.operators import tracks as ops
from trailstat.plans import tracks as jobs
from trailstat.schemas import GPX_POINTS
from trailstat.sources.zones import read_zone

SQL_TABLES = [
    ("track_raw_ingest", jobs.TRACK_RAW_INGEST_SQL),
    ("track_point_counts", jobs.TRACK_POINT_COUNTS_SQL),
    ("track_ingest_rejects", jobs.TRACK_INGEST_REJECTS_SQL),
    ("track_heatmap", jobs.TRACK_HEATMAP_SQL),
]


@pytest.mark.parametrize("name,sql", SQL_TABLES, ids=[n for n, _ in SQL_TABLES])
def test_table_matches_sql(spark, duck, name, sql):
    assert_same_rows(rows_of(getattr(jobs, name)(spark, tables_dir())), duck_rows(duck, sql))


def step_m(a, b, method):
    """Length of one step, to 0.1 mm, from the stated formulas."""
    lat1, lon1, lat2, lon2 = (math.radians(v) for v in (a["_lat"], a["_lon"], b["_lat"], b["_lon"]))
    across = lat2 - lat1 if method == "legacy" else lon2 - lon1
    radius = 6371008.3 if method == "haversine" else 7042000.0 if a["_lon"] < 7.13 else 8946000.0
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin(across / 2) ** 2
    return round(2 * radius * math.atan2(math.sqrt(h), math.sqrt(1 - h)), 4)


def walk(points, method="legacy"):
    """One track read point by point: running distances and its three-second windows."""
    running = [0.0]
    for a, b in zip(points, points[1:]):
        running.append(running[-1] + step_m(a, b, method))
    windows = []
    if len(points) > 1:
        last = len(points) - 1
        fast_from = 3 * (0.1 + running[-1] / last)
        for end in range(3, last + 1, 3):
            length = running[end] - running[end - 3]
            windows.append([end, length, int(length > fast_from)])
        for k, window in enumerate(windows):
            votes = sum(w[2] for w in windows[max(0, k - 6):k + 1])
            window.append(int(votes > 3))
    return running, windows


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_tables_match_a_walk_along_each_track(spark, tables):
    folder = tables_dir(tables)
    tracks = {}
    for row in ops.index_points(jobs._points(spark, folder)).orderBy("_ref", "tot_s").collect():
        tracks.setdefault(row["_ref"], []).append(row)
    walks = {name: walk(points) for name, points in tracks.items()}

    running = {(r["_ref"], r["tot_s"]): r["tot_m"] for r in jobs.track_cumulative_distance(spark, folder).collect()}
    assert running == {
        (name, k): pytest.approx(total, abs=0.01) for name, (totals, _) in walks.items() if len(totals) > 1 for k, total in enumerate(totals)
    }
    totals = {r["_ref"]: (r["max_tot_s"], r["max_tot_m"]) for r in jobs.track_summary(spark, folder).collect()}
    assert totals == {n: (len(t) - 1, pytest.approx(t[-1], abs=0.01)) for n, (t, _) in walks.items() if len(t) > 1}
    classes = {(r["_ref"], r["tot_s"]): (r["win_m"], r["cat"], r["cat2"]) for r in jobs.track_smoothed_classes(spark, folder).collect()}
    assert classes == {
        (name, end): (pytest.approx(length, abs=0.01), cat, cat2) for name, (_, windows) in walks.items() for end, length, cat, cat2 in windows
    }
    report = {(r["_ref"], r["cat2"]): (r["dist_m"], r["time_s"]) for r in jobs.track_interval_report(spark, folder).collect()}
    expected = {}
    for name, (_, windows) in walks.items():
        for _, length, _, cat2 in windows:
            dist, time = expected.get((name, cat2), (0.0, 0))
            expected[name, cat2] = dist + length, time + 3
    assert report == {k: (pytest.approx(d, abs=0.02), t) for k, (d, t) in expected.items()}


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_single_tables_match_a_walk_along_each_track(spark, tables):
    folder = tables_dir(tables)
    tracks = {}
    for row in ops.index_points(jobs._points(spark, folder)).orderBy("_ref", "tot_s").collect():
        tracks.setdefault(row["_ref"], []).append(row)

    def near(value):
        return pytest.approx(value, abs=0.01)

    for method, name in (("legacy", "track_step_distances"), ("haversine", "track_step_distances_haversine")):
        found = {(r["_ref"], r["tot_s"]): r["dist_m"] for r in getattr(jobs, name)(spark, folder).collect()}
        assert found == {
            (ref, k): near(step_m(a, b, method)) for ref, p in tracks.items() for k, (a, b) in enumerate(zip(p, p[1:]), start=1)
        }
    walks = {ref: walk(points) for ref, points in tracks.items() if len(points) > 1}
    totals = {r["_ref"]: r["dist_m"] for r in jobs.track_total_distance(spark, folder).collect()}
    assert totals == {ref: near(running[-1]) for ref, (running, _) in walks.items()}
    rolling = {(r["_ref"], r["tot_s"]): (r["dist_m"], r["tot_m"]) for r in jobs.track_rolling_windows(spark, folder).collect()}
    assert rolling == {
        (ref, k): (near(running[k] - running[max(k - 3, 0)]), near(running[k]))
        for ref, (running, _) in walks.items() for k in range(0, len(running), 3)
    }
    classes = {(r["_ref"], r["tot_s"]): (r["win_m"], r["cat"]) for r in jobs.track_window_classes(spark, folder).collect()}
    assert classes == {(ref, end): (near(length), cat) for ref, (_, windows) in walks.items() for end, length, cat, _ in windows}

    def report(method):
        sums = {}
        for ref, points in tracks.items():
            for _, length, _, cat2 in walk(points, method)[1]:
                dist, time = sums.get((ref, cat2), (0.0, 0))
                sums[ref, cat2] = dist + length, time + 3
        return sums

    found = {(r["_ref"], r["cat2"]): (r["dist_m"], r["time_s"]) for r in jobs.track_interval_report_haversine(spark, folder).collect()}
    assert found == {key: (pytest.approx(dist, abs=0.02), time) for key, (dist, time) in report("haversine").items()}
    head = [(r["position"], r["_ref"], r["cat2"], r["time_s"]) for r in jobs.track_report_head(spark, folder).orderBy("position").collect()]
    expected = report("legacy")
    assert head == [(k, *key, expected[key][1]) for k, key in enumerate(sorted(expected)[:20], start=1)]


def test_heatmap_adds_up_and_leaves_out_points_beyond_the_map(spark):
    rows = _track(spark, "a.gpx", [48.0123, 48.0123, 85.06], lon=7.2041) + _track(spark, "b.gpx", [48.0123], lon=7.2041)
    rows += _track(spark, "c.gpx", [10.0], lon=180.0)
    found = {(r["zoom"], r["x"], r["y"]): (r["tracks"], r["points"]) for r in ops.heatmap(spark.createDataFrame(rows, GPX_POINTS)).collect()}
    assert len(found) == 4 and set(found.values()) == {(2, 3)}
    assert (12, 2129, 1423) in found


def test_whole_job_writes_zones_and_replaces_them(spark, scratch):
    root = f"{scratch}/tracks-job"
    points = jobs._points(spark, tables_dir("sf0.001"))
    first = jobs.run_interval_report(spark, points, root)
    counts = {name: first[name].count() for name in ("track_points", "track_report", "track_windows")}
    assert all(counts.values()) and spark.sql("SELECT * FROM track_smoothed_classes").count() > 0
    again = jobs.run_interval_report(spark, points, root)
    assert {name: again[name].count() for name in counts} == counts
    rejected = read_zone(spark, jobs.TrackZones(root).rejects).count()
    kept = ops.index_points(points).count()
    repeats = points.filter("file_name LIKE '%.gpx' AND time IS NOT NULL").count() - kept
    assert points.count() == kept + rejected + repeats and repeats >= 0


def test_file_names_are_kept_exactly(spark, scratch):
    names = [" lead.gpx", "line\nbreak.gpx", 'quo"te, comma .gpx']
    rows = [row for name in names for row in _track(spark, name, [48.0 + i / 1e4 for i in range(9)])]
    root = f"{scratch}/tracks-names"
    out = jobs.run_interval_report(spark, spark.createDataFrame(rows, GPX_POINTS), root)
    assert {r["_ref"] for r in out["track_report"].collect()} == set(names)
    options = {"multiLine": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    assert {r[0] for r in spark.read.options(**options).csv(jobs.TrackZones(root).refined).collect()} == set(names)


DIST_CASES = [
    ((48.0, 7.1, 48.0001, 7.1), 14.7883, 11.1195),
    ((48.0, 7.13, 48.0001, 7.13), 18.7867, 11.1195),
    ((48.0, 7.1, 48.0, 7.1001), 0.0, 7.4404),
    ((48.0, 7.1, 48.0, 7.1), 0.0, 0.0),
]


@pytest.mark.parametrize("coords,legacy,haversine", DIST_CASES)
def test_distance_examples(spark, coords, legacy, haversine):
    df = spark.createDataFrame([coords], "a double, b double, c double, d double")
    args = [F.col(c) for c in "abcd"]
    row = df.select(
        distance_m(*args, method="legacy").cast("double"),
        distance_m(*args, method="haversine").cast("double"),
    ).first()
    assert (row[0], row[1]) == (legacy, haversine)


def test_pace_examples(spark):
    df = spark.createDataFrame([(1000.0, 300), (1000.0, 306), (0.0, 3)], "d double, t long")
    got = [r[0] for r in df.select(format_pace(F.col("d"), F.col("t"))).collect()]
    assert got == ["4:59", "5:05", "50000:00"]


def _track(spark, name, lats, lon=7.0, start=None):
    start = start or dt.datetime(2020, 6, 1, 10, 0, 0)
    rows = [
        (name, 0, lat, lon, None, start + dt.timedelta(seconds=i), None)
        for i, lat in enumerate(lats)
    ]
    return rows


def _lats_for_steps(steps_m, radius=7042000.0):
    """Latitudes whose legacy steps (west radius) have the given lengths, up to rounding."""
    import math

    lats = [48.0]
    for s in steps_m:
        # For small steps the legacy distance is close to R * dphi * sqrt(1 + cos^2 phi).
        phi = math.radians(lats[-1])
        dphi = s / (radius * math.sqrt(1 + math.cos(phi) ** 2))
        lats.append(lats[-1] + math.degrees(dphi))
    return lats


def test_interval_example_shape(spark):
    """A 62-point track: 30 short steps, 30 long steps and one extra step."""
    steps = [2.0] * 30 + [4.0] * 30 + [3.0]
    rows = _track(spark, "intervals.gpx", _lats_for_steps(steps))
    pts = spark.createDataFrame(rows, GPX_POINTS)
    windows = ops.window_table(ops.point_profile(pts))
    report = {r["cat2"]: r for r in ops.interval_report(windows).collect()}
    assert report[0]["time_s"] == 39 and report[1]["time_s"] == 21
    assert abs(report[0]["dist_m"] - 96.0) < 0.01 and abs(report[1]["dist_m"] - 84.0) < 0.01
    first_fast = (
        windows.filter(F.col("cat2") == 1).agg(F.min("tot_s")).first()[0]
    )
    assert first_fast == 42


def test_short_tracks(spark):
    rows = (
        _track(spark, "one.gpx", [48.0])
        + _track(spark, "three.gpx", [48.0, 48.0001, 48.0002])
        + _track(spark, "four.gpx", [48.0, 48.0001, 48.0002, 48.0003])
    )
    pts = spark.createDataFrame(rows, GPX_POINTS)
    report = ops.interval_report(ops.window_table(ops.point_profile(pts))).collect()
    assert [(r["_ref"], r["cat2"], r["time_s"]) for r in report] == [("four.gpx", 0, 3)]
    counts = {r["_ref"]: r["count"] for r in ops.point_counts(pts).collect()}
    assert counts == {"one.gpx": 1, "three.gpx": 3, "four.gpx": 4}
    assert ops.total_distance(ops.track_totals(pts)).count() == 2


def stretches_of(windows, points):
    """Runs of equal class read window by window, with the start time and heart rates of their points."""
    found = []
    for end, length, _, cat2 in windows:
        if not found or found[-1][0] != cat2:
            found.append([cat2, end - 3, end, 0.0])
        found[-1][2] = end
        found[-1][3] += length
    result = []
    for number, (cat2, start, end, dist) in enumerate(found, start=1):
        rates = [p["extensions"]["TrackPointExtension"]["hr"] for p in points[start + 1:end + 1]
                 if p["extensions"] and p["extensions"]["TrackPointExtension"]]
        rates = [rate for rate in rates if rate is not None]
        mean = pytest.approx(sum(rates) / len(rates)) if rates else None
        result.append((number, cat2, start, end, points[start]["time"], pytest.approx(dist, abs=0.02), end - start, mean))
    return result


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_stretches_match_a_walk_along_each_track(spark, tables):
    points = {}
    for row in ops.index_points(jobs._points(spark, tables_dir(tables))).orderBy("_ref", "tot_s").collect():
        points.setdefault(row["_ref"], []).append(row)
    expected = {name: stretches_of(walk(track)[1], track) for name, track in points.items() if len(track) > 3}
    profile = ops.point_profile(jobs._points(spark, tables_dir(tables))).checkpoint()
    for block_windows in (ops.BLOCK_WINDOWS, 9):
        found = {}
        rows = ops.interval_stretches(profile, ops.window_table(profile), block_windows=block_windows)
        for r in rows.orderBy("_ref", "stretch_no").collect():
            found.setdefault(r["_ref"], []).append(
                (r["stretch_no"], r["cat2"], r["from_s"], r["to_s"], r["started_at"], r["dist_m"], r["time_s"], r["avg_hr"]))
        assert found == expected


def test_chunks_and_blocks_do_not_change_results(spark):
    """Small chunks and blocks split every track; the tables must not change."""
    pts = jobs._points(spark, tables_dir("sf0.001"))
    base = ops.point_profile(pts)
    split = ops.point_profile(pts, chunk_seconds=7, group_chunks=3)
    cols = ["_ref", "tot_s", "dist_m", "tot_m", "max_tot_s", "max_tot_m"]
    assert rows_of(base.select(*cols)) == rows_of(split.select(*cols))
    w1 = rows_of(ops.window_table(base))
    w2 = rows_of(ops.window_table(split, block_windows=7))
    assert w1 == w2


def test_ordering_rules(spark):
    """Equal times are ordered by the tie-breakers; exact repeats count once; late rows and
    several segments form one track; non-.gpx files are rejected."""
    t = dt.datetime(2020, 6, 1, 10, 0, 0)
    ext = {"TrackPointExtension": {"hr": 120, "cad": None}}
    rows = [
        ("a b+c.gpx", 1, 48.0002, 7.0, 1.0, t + dt.timedelta(seconds=2), None),
        ("a b+c.gpx", 0, 48.0001, 7.0, None, t, ext),
        ("a b+c.gpx", 0, 48.0000, 7.0, None, t, None),
        ("a b+c.gpx", 0, 48.0000, 7.0, None, t, None),
        ("a b+c.gpx", 2, 48.0003, 7.0, 1.0, t - dt.timedelta(hours=3), None),
        ("x.GPX", 0, 48.0, 7.0, None, t, None),
        ("y.gpx", 0, 48.0, 7.0, None, None, None),
    ]
    pts = spark.createDataFrame(rows, GPX_POINTS)
    raw = ops.index_points(pts).orderBy("tot_s").collect()
    assert [(r["_ref"], r["tot_s"], r["_lat"]) for r in raw] == [
        ("a b+c.gpx", 0, 48.0003),
        ("a b+c.gpx", 1, 48.0),
        ("a b+c.gpx", 2, 48.0001),
        ("a b+c.gpx", 3, 48.0002),
    ]
    rejects = sorted(tuple(r) for r in ops.ingest_rejects(pts).collect())
    assert rejects == [("x.GPX", "not_gpx", 1), ("y.gpx", "no_time", 1)]
