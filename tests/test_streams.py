"""Stored tables that change while rows keep arriving: what a stop or a late row does to them."""

from __future__ import annotations

import datetime as dt

import pytest
from compare import rows_of

from trailstat.operators import tracks as track_ops
from trailstat.schemas import GPX_POINTS
from trailstat.sources.current import CurrentTable
from trailstat.sources.zones import read_zone, write_zone
from trailstat.streaming import jobs


class Stopped(Exception):
    pass


def test_a_stop_before_the_switch_leaves_the_old_table(spark, tmp_path, monkeypatch):
    table = CurrentTable(spark, str(tmp_path / "t"), spark.range(0).schema)
    assert table.read().count() == 0
    table.replace(spark.range(3))
    with monkeypatch.context() as patch:
        patch.setattr(CurrentTable, "_switch", lambda *_: (_ for _ in ()).throw(Stopped))
        with pytest.raises(Stopped):
            table.replace(table.read().selectExpr("id + 100 AS id"))
        assert sorted(r.id for r in table.read().collect()) == [0, 1, 2]
    table.replace(table.read().selectExpr("id + 100 AS id"))
    assert sorted(r.id for r in table.read().collect()) == [100, 101, 102]


def test_a_write_that_fails_half_way_leaves_the_old_zone(spark, tmp_path):
    path = str(tmp_path / "zone")
    write_zone(spark.range(10), path)
    broken = spark.range(0, 100, 1, 10).selectExpr("if(id = 95, raise_error('broken'), id) AS id")
    with pytest.raises(Exception, match="broken"):
        write_zone(broken, path)
    assert read_zone(spark, path).count() == 10


def test_parts_are_replaced_alone_and_together(spark, tmp_path, monkeypatch):
    table = CurrentTable(spark, str(tmp_path / "t"), spark.createDataFrame([], "v string").schema)
    table.replace_parts(spark.createDataFrame([(0, "a"), (1, "b"), (2, "c")], "part int, v string"), "part")
    untouched = table.folders({1})
    new = spark.createDataFrame([(0, "A"), (2, "C"), (3, "D")], "part int, v string")
    with monkeypatch.context() as patch:
        patch.setattr(CurrentTable, "_switch", lambda *_: (_ for _ in ()).throw(Stopped))
        with pytest.raises(Stopped):
            table.replace_parts(new, "part")
        assert sorted(r.v for r in table.read().collect()) == ["a", "b", "c"]
    table.replace_parts(new, "part")
    assert sorted(r.v for r in table.read().collect()) == ["A", "C", "D", "b"]
    assert table.folders({1}) == untouched and [r.v for r in table.read({2}).collect()] == ["C"]


def made_up_points(spark):
    """Two tracks over four hours with a repeated point, and files that are no tracks."""
    start = dt.datetime(2024, 5, 1, 8)
    rows = [(f"{name}.gpx", 0, 48 + step * 1e-4, 7.1 + step * step * 1e-7, 200.0, start + dt.timedelta(seconds=40 * step), None)
            for name, steps in (("a", 360), ("b", 25)) for step in range(steps)]
    rows += [rows[3], ("c.txt", 0, 1.0, 1.0, None, start, None), ("a.gpx", 0, 1.0, 1.0, None, None, None)]
    return rows, lambda some: spark.createDataFrame(some, GPX_POINTS)


def test_a_late_point_rewrites_its_own_hour(spark, tmp_path):
    rows, points = made_up_points(spark)
    root, late = str(tmp_path), rows.pop(100)
    jobs.track_batch(spark, points(rows), 0, root, report=True)
    jobs.track_batch(spark, points([late]), 1, root, report=True)
    stored = spark.read.parquet(f"{root}/points").filter("batch = 1")
    hour = late[5].replace(minute=0, second=0)
    assert {(r._ref, r.time.replace(minute=0, second=0)) for r in stored.collect()} == {("a.gpx", hour)}
    everything = points([*rows, late])
    assert rows_of(jobs.read_raw_zone(spark, root)) == rows_of(track_ops.index_points(everything))
    report = track_ops.interval_report(track_ops.window_table(track_ops.point_profile(everything)))
    assert rows_of(jobs.read_report(spark, root)) == rows_of(report) != []


def test_a_repeated_batch_changes_nothing(spark, tmp_path):
    rows, points = made_up_points(spark)
    for number, some in [(0, rows[::2]), (1, rows[1::2]), (1, rows[1::2]), (2, rows[:50]), (3, rows[-2:])]:
        jobs.track_batch(spark, points(some), number, str(tmp_path), report=False)
    assert rows_of(jobs.read_raw_zone(spark, str(tmp_path))) == rows_of(track_ops.index_points(points(rows)))
    assert jobs.read_report(spark, str(tmp_path)).count() == 0
