"""Declared schemas of every landed table; no reader infers a schema."""

from __future__ import annotations

from pyspark.sql import types as T

EXTENSIONS = T.StructType(
    [
        T.StructField(
            "TrackPointExtension",
            T.StructType(
                [T.StructField("hr", T.IntegerType()), T.StructField("cad", T.IntegerType())]
            ),
        )
    ]
)

# One row per GPX track point, tagged with the landed file it came from.
GPX_POINTS = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("trkseg", T.IntegerType()),
        T.StructField("_lat", T.DoubleType()),
        T.StructField("_lon", T.DoubleType()),
        T.StructField("ele", T.DoubleType()),
        T.StructField("time", T.TimestampType()),
        T.StructField("extensions", EXTENSIONS),
    ]
)

# A GPX <trkpt> element as the XML reader returns it: attributes become _lat and _lon.
GPX_TRKPT = T.StructType(
    [
        T.StructField("_lat", T.DoubleType()),
        T.StructField("_lon", T.DoubleType()),
        T.StructField("ele", T.DoubleType()),
        T.StructField("time", T.TimestampType()),
        T.StructField("extensions", EXTENSIONS),
    ]
)

LISTED_EFFORT = T.StructType(
    [T.StructField("id", T.LongType()), T.StructField("distance", T.DoubleType())]
)

ACTIVITIES = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("athlete_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("start_date", T.TimestampType()),
        T.StructField("start_date_local", T.StringType()),
        T.StructField("distance", T.DoubleType()),
        T.StructField("total_elevation_gain", T.DoubleType()),
        T.StructField("moving_time", T.LongType()),
        T.StructField("elapsed_time", T.LongType()),
        T.StructField("average_speed", T.DoubleType()),
        T.StructField("average_watts", T.DoubleType()),
        T.StructField("segment_efforts", T.ArrayType(LISTED_EFFORT)),
        T.StructField("fetched_at", T.TimestampType()),
    ]
)

EFFORT_DETAILS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("activity_id", T.LongType()),
        T.StructField("segment_id", T.LongType()),
        T.StructField("start_index", T.IntegerType()),
        T.StructField("end_index", T.IntegerType()),
        T.StructField("start_date_local", T.StringType()),
        T.StructField("elapsed_time", T.LongType()),
        T.StructField("average_watts", T.DoubleType()),
        T.StructField("fetched_at", T.TimestampType()),
    ]
)

SEGMENTS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("activity_type", T.StringType()),
        T.StructField("distance", T.DoubleType()),
        T.StructField("average_grade", T.DoubleType()),
        T.StructField("elevation_high", T.DoubleType()),
        T.StructField("climb_category", T.IntegerType()),
    ]
)

LISTING_ITEM = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("published", T.StringType()),
        T.StructField("updated", T.StringType()),
        T.StructField("selfLink", T.StringType()),
    ]
)

POST_LISTINGS = T.StructType(
    [
        T.StructField("blog_id", T.LongType()),
        T.StructField("page_token", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("items", T.ArrayType(LISTING_ITEM)),
    ]
)

POST_BODIES = T.StructType(
    [
        T.StructField("selfLink", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("content", T.StringType()),
    ]
)

STOPWORD_LISTS = T.StructType(
    [T.StructField("list_name", T.StringType()), T.StructField("content", T.StringType())]
)

# The stored effort table: one row per segment effort of a ride.
EFFORTS = T.StructType(
    [
        T.StructField("activity_id", T.LongType()),
        T.StructField("effort_id", T.LongType()),
        T.StructField("segment_id", T.LongType()),
        T.StructField("start_index", T.IntegerType()),
        T.StructField("end_index", T.IntegerType()),
        T.StructField("dist", T.DoubleType()),
        T.StructField("avg_grade", T.DoubleType()),
        T.StructField("date", T.TimestampNTZType()),
        T.StructField("avg_power", T.DoubleType()),
        T.StructField("duration_s", T.LongType()),
    ]
)

GPX_FILES = T.StructType([T.StructField("file_name", T.StringType()), T.StructField("content", T.StringType())])

TABLES = {
    "gpx_files": GPX_FILES,
    "gpx_points": GPX_POINTS,
    "activities": ACTIVITIES,
    "effort_details": EFFORT_DETAILS,
    "segments": SEGMENTS,
    "post_listings": POST_LISTINGS,
    "post_bodies": POST_BODIES,
    "stopword_lists": STOPWORD_LISTS,
}
