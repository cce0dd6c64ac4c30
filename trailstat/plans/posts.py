"""Blog jobs: landed listing pages and HTML bodies to post statistics, cadence and top terms.

``run_blog_extract`` stores post statistics per blog (a rerun replaces only the blogs it writes)
and the text corpus; ``run_blog_report`` writes the lengths, weekly counts and weighted top
terms of each blog. The other functions are the single tables, computed lazily from a folder of
landed tables.
"""

from __future__ import annotations

from dataclasses import dataclass
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailstat.functions.text import html_to_text
from trailstat.operators import posts as ops
from trailstat.operators import terms
from trailstat.plans.sqltext import load_blocks, with_chain
from trailstat.session import job, work_dir
from trailstat.sources.tables import read_table
from trailstat.sources.zones import gathered, named_results, write_by_key, write_text, write_zone


@dataclass(frozen=True)
class BlogInputs:
    listings: DataFrame
    bodies: DataFrame
    stopword_lists: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, tables: str) -> "BlogInputs":
        return cls(
            read_table(spark, tables, "post_listings"),
            read_table(spark, tables, "post_bodies"),
            read_table(spark, tables, "stopword_lists"),
        )

    def posts(self) -> DataFrame:
        """Current posts with their latest body."""
        return ops.attach_bodies(ops.listing_items(self.listings), self.bodies)

    def stopwords(self) -> DataFrame:
        return terms.stopword_set(self.stopword_lists)


def run_blog_extract(spark: SparkSession, inputs: BlogInputs, root: str) -> DataFrame:
    """Write post statistics partitioned by blog and the corpus (one line of text per post);
    return the stored statistics."""
    posts = inputs.posts()
    stats = ops.post_stats(posts)
    write_by_key(gathered(stats, "blog_id"), f"{root}/post_stats", "blog_id")
    write_text(ops.post_text(posts).select(F.col("text").alias("value")), f"{root}/corpus")
    return read_post_stats(spark, f"{root}/post_stats")


def read_post_stats(spark: SparkSession, path: str) -> DataFrame:
    df = spark.read.schema("post_id string, num string, date timestamp, wc int, blog_id bigint").parquet(path)
    return df.select("blog_id", "post_id", "num", "date", "wc")


def _checkpointed(df: DataFrame) -> DataFrame:
    return df.checkpoint(eager=True)


def final_terms(word_lists: DataFrame, stopwords: DataFrame) -> DataFrame:
    """Per blog, the terms of the word cloud with their counts; tables of counts are stored once."""
    return terms.collocations(word_lists, stopwords, materialize=_checkpointed)


def store_corpus(spark: SparkSession, posts: DataFrame, path: str) -> DataFrame:
    """Write the plain text of every post with its listing entry, and read it back."""
    text = html_to_text(F.col("content")).alias("text")
    return write_zone(posts.select("blog_id", "post_id", "title", "published", text), path)


def run_blog_report(spark: SparkSession, inputs: BlogInputs, root: str) -> DataFrame:
    """Post lengths, weekly counts, number ranges and weighted top terms of every blog, written under
    ``root`` from the stored corpus. Returns the rows of all of them, named by ``result``; columns
    that a result lacks are NULL."""
    corpus = store_corpus(spark, inputs.posts(), f"{root}/corpus")
    stats = ops.post_stats(corpus, text=F.col("text")).checkpoint(eager=True)
    outputs = {
        "post_lengths": ops.post_lengths(stats),
        "posts_per_week": ops.posts_per_week(stats),
        "post_number_range": ops.number_range(stats),
        "top_terms": terms.top_terms(final_terms(terms.post_words(corpus, F.col("text")), inputs.stopwords())),
    }
    for name, df in outputs.items():
        write_zone(df, f"{root}/{name}")
    return named_results(spark, root, list(outputs))


# --------------------------------------------------------------------------------------------
# Job functions over a folder of landed tables
# --------------------------------------------------------------------------------------------

@job
def post_listing_items(spark: SparkSession, tables: str) -> DataFrame:
    return ops.listing_items(read_table(spark, tables, "post_listings"))


@job
def attach_post_bodies(spark: SparkSession, tables: str) -> DataFrame:
    return BlogInputs.read(spark, tables).posts()


@job
def post_text(spark: SparkSession, tables: str) -> DataFrame:
    return ops.post_text(BlogInputs.read(spark, tables).posts())


@job
def blog_stats_extract(spark: SparkSession, tables: str) -> DataFrame:
    return run_blog_extract(spark, BlogInputs.read(spark, tables), work_dir(spark, "blog_stats_extract", fresh=True))


def _stats(spark: SparkSession, tables: str) -> DataFrame:
    return ops.post_stats(BlogInputs.read(spark, tables).posts())


@job
def post_lengths(spark: SparkSession, tables: str) -> DataFrame:
    return ops.post_lengths(_stats(spark, tables))


@job
def posts_per_week(spark: SparkSession, tables: str) -> DataFrame:
    return ops.posts_per_week(_stats(spark, tables))


@job
def post_iso_weeks(spark: SparkSession, tables: str) -> DataFrame:
    return ops.iso_weeks(_stats(spark, tables))


@job
def post_number_range(spark: SparkSession, tables: str) -> DataFrame:
    return ops.number_range(_stats(spark, tables))


@job
def stopword_set(spark: SparkSession, tables: str) -> DataFrame:
    return terms.stopword_set(read_table(spark, tables, "stopword_lists"))


@job
def remove_stopwords(spark: SparkSession, tables: str) -> DataFrame:
    i = BlogInputs.read(spark, tables)
    kept = terms.remove_stopwords(terms.post_words(i.posts()), i.stopwords())
    return kept.select("post_id", "position", "word")


@job
def term_frequencies(spark: SparkSession, tables: str) -> DataFrame:
    i = BlogInputs.read(spark, tables)
    return terms.term_frequencies(terms.remove_stopwords(terms.post_words(i.posts()), i.stopwords()))


@job
def merge_term_variants(spark: SparkSession, tables: str) -> DataFrame:
    return terms.merge_term_variants(term_frequencies(spark, tables))


@job
def collocations(spark: SparkSession, tables: str) -> DataFrame:
    i = BlogInputs.read(spark, tables)
    return final_terms(terms.post_words(i.posts()), i.stopwords())


@job
def top_terms(spark: SparkSession, tables: str) -> DataFrame:
    return terms.top_terms(collocations(spark, tables))


@job
def post_keywords(spark: SparkSession, tables: str) -> DataFrame:
    """Five keywords per post as tag suggestions, from the stored corpus."""
    i = BlogInputs.read(spark, tables)
    corpus = store_corpus(spark, i.posts(), work_dir(spark, "post_keywords", fresh=True) + "/corpus")
    return terms.keywords(terms.post_words(corpus, F.col("text")), i.stopwords(), materialize=_checkpointed)


@job
def blog_report(spark: SparkSession, tables: str) -> DataFrame:
    return run_blog_report(spark, BlogInputs.read(spark, tables), work_dir(spark, "blog_report", fresh=True))


# --------------------------------------------------------------------------------------------
# The same tables stated in SQL over the landed tables
# --------------------------------------------------------------------------------------------

POST_BLOCKS = load_blocks(Path(__file__).with_name("post_tables.sql"))


def post_sql(final: str) -> str:
    """``final`` over every named blog table as a common table expression."""
    return with_chain(POST_BLOCKS, list(POST_BLOCKS), final)


POST_LISTING_ITEMS_SQL = post_sql("SELECT * FROM items")
ATTACH_POST_BODIES_SQL = post_sql("SELECT * FROM posts")
POST_TEXT_SQL = post_sql("SELECT post_id, text FROM texts")
BLOG_STATS_EXTRACT_SQL = post_sql("SELECT * FROM stats")
POST_LENGTHS_SQL = post_sql(
    """SELECT blog_id, CAST(row_number() OVER (PARTITION BY blog_id ORDER BY num NULLS FIRST, post_id) AS INTEGER)
              AS position, post_id, num, wc
       FROM stats"""
)
POSTS_PER_WEEK_SQL = post_sql(
    """SELECT w.blog_id, w.week_end, CAST(coalesce(c.posts, 0) AS BIGINT) AS posts
       FROM (SELECT blog_id, CAST(unnest(generate_series(min(week_end), max(week_end), INTERVAL 7 DAY)) AS DATE)
                    AS week_end
             FROM (SELECT blog_id, d + CAST((8 - isodow(d)) % 7 AS INTEGER) AS week_end
                   FROM (SELECT blog_id, CAST(date AS DATE) AS d FROM stats
                         WHERE num IS NOT NULL AND date IS NOT NULL) s) wk
             GROUP BY blog_id) w
       LEFT JOIN (SELECT blog_id, week_end, count(*) AS posts
                  FROM (SELECT blog_id, d + CAST((8 - isodow(d)) % 7 AS INTEGER) AS week_end
                        FROM (SELECT blog_id, CAST(date AS DATE) AS d FROM stats
                              WHERE num IS NOT NULL AND date IS NOT NULL) s) wk
                  GROUP BY blog_id, week_end) c
         ON w.blog_id = c.blog_id AND w.week_end = c.week_end"""
)
POST_ISO_WEEKS_SQL = post_sql("SELECT post_id, date, CAST(week(date) AS INTEGER) AS iso_week FROM stats")
POST_NUMBER_RANGE_SQL = post_sql(
    """SELECT blog_id, min(v) AS min_num, max(v) AS max_num, count(*) AS posts, count(v) AS numbered
       FROM (SELECT blog_id, CASE WHEN regexp_full_match(trim(num), '[+-]?[0-9]+')
                                  THEN TRY_CAST(trim(num) AS INTEGER) END AS v FROM stats) s
       GROUP BY blog_id"""
)
STOPWORD_SET_SQL = post_sql("SELECT word FROM stop")
REMOVE_STOPWORDS_SQL = post_sql("SELECT post_id, position, word FROM kept")
TERM_FREQUENCIES_SQL = post_sql("SELECT * FROM tf")
MERGE_TERM_VARIANTS_SQL = post_sql("SELECT blog_id, term, count FROM merged")
