"""Track points from GPX documents held as text, one file per row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Comments and CDATA blocks; a ``<trkpt>`` inside them is no point.
HIDDEN = r"(?s)<!--.*?(?:-->|\z)|<!\[CDATA\[.*?(?:\]\]>|\z)"
# A whole point, either empty or up to its end tag; a point that breaks off does not match.
POINT = r"""(?s)<trkpt(?=[\s/>])(?:[^>"']|"[^"]*"|'[^']*')*+(?:(?<=/)>|(?<!/)>.*?</trkpt\s*>)"""
SENSORS = r"(?s)<(?:[\w.-]+:)?TrackPointExtension\b[^>]*>(.*?)</(?:[\w.-]+:)?TrackPointExtension\s*>"

# What devices add to a point; it may hold elements named like the point's own.
ADDED = r"(?s)<((?:[\w.-]+:)?extensions)\b[^>]*?(?:/>|>.*?</\1\s*>)"


def _attribute(point: Column, name: str) -> Column:
    return F.regexp_extract(point, rf"""^<trkpt[^>]*?\s{name}\s*=\s*["']([^"']*)["']""", 1)


def _element(xml: Column, name: str) -> Column:
    return F.trim(F.regexp_replace(F.regexp_extract(xml, rf"<(?:[\w.-]+:)?{name}(?:\s[^>]*)?>([^<]*)</", 1), r"\s+", " "))


def gpx_points(files: DataFrame) -> DataFrame:
    """One row per track point of the rows ``(file_name, content)`` whose name ends in ``.gpx``.

    Points of all tracks and segments count, repeats included; way points and route points do not.
    Missing or unreadable values are NULL, and so is ``extensions`` without heart rate and cadence.
    A time without an offset is UTC. A file that breaks off gives the points before the break.
    """
    visible = F.regexp_replace("content", HIDDEN, "")
    points = files.filter(F.col("file_name").endswith(".gpx")).select(
        "file_name", F.explode(F.regexp_extract_all(visible, F.lit(POINT), F.lit(0))).alias("point")
    )
    point = F.col("point")
    own = F.regexp_replace(point, ADDED, "")
    parts = points.select(
        "file_name",
        _attribute(point, "lat").try_cast("double").alias("_lat"),
        _attribute(point, "lon").try_cast("double").alias("_lon"),
        _element(own, "ele").try_cast("double").alias("ele"),
        _element(own, "time").try_cast("timestamp").alias("time"),
        F.regexp_extract(point, SENSORS, 1).alias("sensors"),
    )
    hr, cad = (_element(F.col("sensors"), name).try_cast("int").alias(name) for name in ("hr", "cad"))
    sensors = F.struct(F.struct(hr, cad).alias("TrackPointExtension"))
    return parts.select(
        "file_name", "_lat", "_lon", "ele", "time",
        F.when(hr.isNotNull() | cad.isNotNull(), sensors).alias("extensions"),
    )
