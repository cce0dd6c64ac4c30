"""Readers and writers: GPX XML files, landed JSON, zones and keyed writes, as round trips."""

from __future__ import annotations

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from trailstat.operators import tracks as ops
from trailstat.operators.tables import ordered_preview, union_tables
from trailstat.sources.gpx import gpx_points
from trailstat.sources.tables import read_corpus, read_landed_json, read_stopword_file
from trailstat.sources.zones import KEY_PARTS, read_gpx_files, write_by_hash, write_by_key, write_text

# A made-up two-segment GPX track with the Garmin extension namespace.
GPX = """<?xml version="1.0" encoding="UTF-8"?>
<gpx xmlns="http://www.topografix.com/GPX/1/1"
     xmlns:gpxtpx="http://www.garmin.com/xmlschemas/TrackPointExtension/v1">
  <trk><trkseg>
    <trkpt lat="48.0000" lon="7.10">
      <ele>140.5</ele><time>2020-06-01T10:00:00Z</time>
      <extensions><gpxtpx:TrackPointExtension><gpxtpx:hr>120</gpxtpx:hr></gpxtpx:TrackPointExtension></extensions>
    </trkpt>
    <trkpt lat="48.0001" lon="7.10"><ele>140.7</ele><time>2020-06-01T10:00:01Z</time></trkpt>
  </trkseg><trkseg>
    <trkpt lat="48.0002" lon="7.10"><time>2020-06-01T10:00:02Z</time></trkpt>
  </trkseg></trk>
</gpx>
"""


def test_gpx_folder_round_trip(spark, tmp_path):
    folder = tmp_path / "landing"
    folder.mkdir()
    (folder / "morning run+1 é.gpx").write_text(GPX)
    (folder / "copy.GPX").write_text(GPX)
    rows = read_gpx_files(spark, str(folder))
    assert {r["file_name"] for r in rows.collect()} == {"morning run+1 é.gpx"}
    raw = ops.index_points(rows).orderBy("tot_s").collect()
    assert [(r["tot_s"], r["_lat"], r["ele"]) for r in raw] == [(0, 48.0, 140.5), (1, 48.0001, 140.7), (2, 48.0002, None)]
    assert raw[0]["extensions"]["TrackPointExtension"]["hr"] == 120
    assert raw[0]["time"] == dt.datetime(2020, 6, 1, 10, 0, 0)


def test_landed_json(spark, tmp_path):
    # Made-up API records: one activity with a nested effort list and an unknown field.
    rec = {"id": 1, "athlete_id": 2, "name": "Ride", "type": "Ride", "start_date": "2020-06-01T10:00:00Z",
           "start_date_local": "2020-06-01T12:00:00Z", "segment_efforts": [{"id": 9, "distance": 12.5}],
           "fetched_at": "2020-06-02T00:00:00Z", "unknown": True}
    path = tmp_path / "acts.json"
    path.write_text(json.dumps(rec) + "\n")
    df = read_landed_json(spark, str(path), "activities")
    row = df.first()
    assert row["segment_efforts"][0]["distance"] == 12.5 and row["average_watts"] is None
    assert row["start_date"] == dt.datetime(2020, 6, 1, 10, 0, 0)


def test_keyed_write_replaces_only_written_keys(spark, tmp_path):
    path = str(tmp_path / "by_key")
    a = spark.createDataFrame([(1, "x"), (2, "y")], "k long, v string")
    write_by_key(a, path, "k")
    write_by_key(spark.createDataFrame([(2, "z")], "k long, v string"), path, "k")
    got = sorted((r["k"], r["v"]) for r in spark.read.parquet(path).collect())
    assert got == [(1, "x"), (2, "z")]


def test_many_keys_share_files(spark, tmp_path):
    """A text for each of 1,000 keys: few files, and a second write replaces only its own keys."""
    path = str(tmp_path / "by_hash")
    first = spark.range(1000).select(F.col("id").alias("k"), F.concat(F.lit(" a\r\n\"é"), "id").alias("v"))
    write_by_hash(first.unionByName(first.limit(0).union(spark.sql("SELECT NULL, 'none'"))), path, "k", form="json")
    second = spark.createDataFrame([(2, "z"), (2, "y"), (1000, "new"), (None, "other")], "k long, v string")
    stored = write_by_hash(second, path, "k", form="json")
    expected = [(k, f' a\r\n"é{k}') for k in range(1000) if k != 2] + [tuple(r) for r in second.collect()]
    assert sorted(map(tuple, stored.collect()), key=str) == sorted(expected, key=str)
    assert len(stored.inputFiles()) <= KEY_PARTS
    assert write_by_hash(first.limit(0), str(tmp_path / "empty"), "k").count() == 0


def test_text_readers(spark, tmp_path):
    corpus = str(tmp_path / "corpus")
    write_text(spark.createDataFrame([("one post",), ("two",)], "value string"), corpus)
    assert sorted(r[0] for r in read_corpus(spark, corpus).collect()) == ["one post", "two"]
    stop = tmp_path / "stop"
    stop.mkdir()
    (stop / "custom.txt").write_text("a, b,\nC,,")
    row = read_stopword_file(spark, str(stop)).first()
    assert row["list_name"] == "custom.txt" and row["content"] == "a, b,\nC,,"


def test_union_and_preview(spark):
    a = spark.createDataFrame([(1, "a")], "k int, v string")
    b = spark.createDataFrame([(1, "a"), (0, None)], "k int, v string")
    u = union_tables(a, b)
    assert u.count() == 3
    prev = [(r["position"], r["k"]) for r in ordered_preview(u, ["k", "v"], 2).collect()]
    assert prev == [(1, 0), (2, 1)]


def test_points_of_gpx_text(spark):
    # Made-up files: prefixes, quotes, hidden points, an empty point and one that breaks off.
    whole = """<gpx><wpt lat="9" lon="9"/><!-- <trkpt lat="8" lon="8"/> --><trk><trkseg>
      <trkpt lon='7.5' lat='48.1'><ele>200.5</ele><time>2020-01-01T10:00:00+02:00</time><extensions>
        <ns3:TrackPointExtension><ns3:hr>120</ns3:hr></ns3:TrackPointExtension></extensions></trkpt>
      <trkpt lat="1" lon="2"/><desc><![CDATA[<trkpt lat="8" lon="8"/>]]></desc>
      <trkpt lat="x" lon="3"><ele></ele><time> 2020-01-01T10:00:00.500 </time></trkpt><trkpt lat="5" lon="6"><ele>1</ele>"""
    files = spark.createDataFrame([("a+b %20.gpx", whole), ("c.GPX", whole), ("d.gpx", "")], "file_name string, content string")
    found = gpx_points(files).select("file_name", "_lat", "_lon", "ele", F.date_format("time", "HH:mm:ss.SSS"), "extensions.TrackPointExtension.hr").collect()
    assert [tuple(r) for r in found] == [
        ("a+b %20.gpx", 48.1, 7.5, 200.5, "08:00:00.000", 120), ("a+b %20.gpx", 1.0, 2.0, None, None, None),
        ("a+b %20.gpx", None, 3.0, None, "10:00:00.500", None)]


def test_altitude_and_time_are_those_of_the_point_itself(spark):
    # Made-up points whose extensions hold elements of the same names.
    other = "<extensions><x:ele>9</x:ele><x:time>2001-01-01T00:00:00Z</x:time></extensions>"
    text = f"""<trkpt lat="1" lon="1">{other}<ele>5</ele><time>2020-01-01T10:00:00Z</time></trkpt>
      <trkpt lat="2" lon="2">{other}</trkpt><trkpt lat="3" lon="3"><extensions/><ele>7</ele></trkpt>"""
    files = spark.createDataFrame([("a.gpx", text)], "file_name string, content string")
    found = gpx_points(files).select("_lat", "ele", F.year("time")).collect()
    assert [tuple(r) for r in found] == [(1.0, 5.0, 2020), (2.0, None, None), (3.0, 7.0, None)]
