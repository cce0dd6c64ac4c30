"""Laws the tables obey whatever the input order and partitioning."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from compare import rows_of
from landed_tables import tables_dir
from trailstat.operators import posts as pops
from trailstat.operators import tracks as ops
from trailstat.plans import posts as pjobs
from trailstat.plans import tracks as jobs


def _shuffled(df, n):
    return df.repartition(n, F.xxhash64(*df.columns, F.lit(n)))


def test_track_tables_do_not_depend_on_input_layout(spark):
    pts = jobs._points(spark, tables_dir("sf0.001"))
    base = rows_of(ops.interval_report(ops.window_table(ops.point_profile(pts))))
    for n in (1, 7):
        other = _shuffled(pts, n)
        assert rows_of(ops.interval_report(ops.window_table(ops.point_profile(other)))) == base


def test_running_distance_never_decreases_and_report_times_add_up(spark):
    pts = jobs._points(spark, tables_dir())
    profile = ops.point_profile(pts)
    w = Window.partitionBy("_ref").orderBy("tot_s")
    drops = profile.withColumn("_prev", F.lag("tot_m").over(w)).filter(F.col("tot_m") < F.col("_prev"))
    assert drops.count() == 0
    report = ops.interval_report(ops.window_table(profile)).groupBy("_ref").agg(F.sum("time_s").alias("t"))
    counts = ops.point_counts(pts).filter(F.col("count") >= 4).select(
        "_ref", (F.floor((F.col("count") - 1) / 3) * 3).alias("t")
    )
    assert rows_of(report) == rows_of(counts)


def test_weekly_counts_add_up_to_numbered_posts(spark):
    stats = pjobs._stats(spark, tables_dir())
    weekly = pops.posts_per_week(stats).groupBy("blog_id").agg(F.sum("posts").alias("n"))
    numbered = stats.filter(F.col("num").isNotNull()).groupBy("blog_id").agg(F.count(F.lit(1)).alias("n"))
    assert rows_of(weekly) == rows_of(numbered)
