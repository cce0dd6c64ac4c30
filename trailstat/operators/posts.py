"""Blog post operators: current listing entries, bodies, statistics and weekly cadence."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailstat.functions.text import html_to_text, post_number, post_number_value, published_utc, word_count
from trailstat.operators.ordering import dense_positions
from trailstat.operators.versions import latest_version


def listing_items(listings: DataFrame) -> DataFrame:
    """One row per post id: its entry from the most recently fetched listing page."""
    items = listings.select(
        "blog_id", "fetched_at", F.explode("items").alias("it")
    ).select(
        "blog_id",
        F.col("it.id").alias("post_id"),
        F.col("it.title").alias("title"),
        F.col("it.published").alias("published"),
        F.col("it.updated").alias("updated"),
        F.col("it.selfLink").alias("selfLink"),
        "fetched_at",
    )
    return latest_version(items, "post_id").drop("fetched_at")


def attach_bodies(items: DataFrame, bodies: DataFrame) -> DataFrame:
    """Each listed post with its latest landed body; posts without one, or whose latest body is
    NULL, drop out. Title and publication time come from the listing."""
    latest = latest_version(bodies, "selfLink").filter(F.col("content").isNotNull())
    return items.join(latest.select("selfLink", "content"), "selfLink").select(
        "blog_id", "post_id", "selfLink", "title", "published", "content"
    )


def post_text(posts: DataFrame) -> DataFrame:
    return posts.select("post_id", html_to_text(F.col("content")).alias("text"))


def post_stats(posts: DataFrame, *extra: str, text: Column | None = None) -> DataFrame:
    """Per post: its number, UTC publication time and word count, and the ``extra`` columns as they are.

    ``text`` is the plain text if it is known; otherwise the HTML body is read.
    """
    text = html_to_text(F.col("content")) if text is None else text
    return posts.select(
        "blog_id",
        "post_id",
        post_number(F.col("title")).alias("num"),
        published_utc(F.col("published")).alias("date"),
        word_count(text).alias("wc"),
        *extra,
    )


def post_lengths(stats: DataFrame) -> DataFrame:
    """Word counts per blog in post-number order (as text, NULL first), then post id."""
    ranked = dense_positions(stats, ["blog_id"], ["num", "post_id"])
    return ranked.select("blog_id", "position", "post_id", "num", "wc")


def week_ending_monday(ts) -> F.Column:
    """The Monday on or after the UTC date: weeks run Tuesday to Monday."""
    return F.next_day(F.date_sub(F.to_date(ts), 1), "Mon")


def posts_per_week(stats: DataFrame) -> DataFrame:
    """Posts with a number per blog and week, including the empty weeks between the blog's first
    and last week with posts."""
    numbered = stats.filter(F.col("num").isNotNull() & F.col("date").isNotNull())
    weekly = numbered.groupBy("blog_id", week_ending_monday(F.col("date")).alias("week_end")).agg(
        F.count(F.lit(1)).alias("posts")
    )
    span = weekly.groupBy("blog_id").agg(F.min("week_end").alias("lo"), F.max("week_end").alias("hi"))
    weeks = span.select(
        "blog_id", F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 7 DAYS"))).alias("week_end")
    )
    return weeks.join(weekly, ["blog_id", "week_end"], "left").select(
        "blog_id", "week_end", F.coalesce(F.col("posts"), F.lit(0)).cast("long").alias("posts")
    )


def iso_weeks(stats: DataFrame) -> DataFrame:
    return stats.select("post_id", "date", F.weekofyear("date").cast("int").alias("iso_week"))


def number_range(stats: DataFrame) -> DataFrame:
    """Smallest and largest post number per blog, with counts of posts and numbered posts."""
    n = post_number_value(F.col("num"))
    return stats.groupBy("blog_id").agg(
        F.min(n).alias("min_num"),
        F.max(n).alias("max_num"),
        F.count(F.lit(1)).alias("posts"),
        F.count(n).alias("numbered"),
    )
