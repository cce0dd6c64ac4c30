"""The corpus operators applied to whole tables, with production settings.

Each function takes the session and the folder of tables and returns one row per input row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailstat.llm import (
    exact_copies,
    licences,
    main_text,
    mixture,
    near_copies,
    near_vectors,
    packing,
    personal_data,
    quality,
    shards,
    toxicity,
)
from trailstat.llm.labelled import fold, label_sample
from trailstat.session import job
from trailstat.sources.tables import table_path

SHARDS = 24
TOXIC_FROM = 0.3


def read(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables, name))


@job
def exact_copy_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Every document with the copy that stays, the size of its group and its digest."""
    found = exact_copies.find_copies(read(spark, tables, "documents"))
    return found.select(
        F.col("id").alias("doc_id"), "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256")
    )


@job
def balanced_shards(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's shard and place in it; row counts of shards differ by at most one."""
    placed = shards.shard_documents(read(spark, tables, "documents"), SHARDS)
    return placed.select(
        F.col("id").alias("doc_id"), "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "home_shard",
    )


@job
def source_mixture(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's words and how many of them, repeats included, the mix takes."""
    rows, plan = mixture.plan_mix(read(spark, tables, "documents"))
    plan = plan.withColumnRenamed("source", "_source")
    taken = F.col("size") * mixture.copies(F.col("times"), F.col("below"), F.col("hash"))
    return rows.join(plan, F.col("source").eqNullSafe(F.col("_source"))).select(
        F.col("id").alias("doc_id"), "size", "source_size", "target", taken.alias("taken"), "source"
    )


@job
def near_copy_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Every document with its number of shingles and its group of near copies."""
    found = near_copies.near_copies(read(spark, tables, "documents"), percent=85)
    return found.select(
        F.col("id").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"),
        (F.col("id") == F.col("component")).alias("kept"),
    )


@job
def packed_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """Every piece of every document with its sequence of at most 1,024 tokens and place in it."""
    packed = packing.pack_documents(read(spark, tables, "documents"))
    return packed.select(
        F.col("id").alias("doc_id"), "piece", "start", F.col("length").cast("long").alias("length"), "ids_crc32",
        "sequence_id", "offset",
    )


@job
def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's toxicity; labels of the held-out fold are not learnt from."""
    docs, labels = read(spark, tables, "documents"), read(spark, tables, "labels")
    held_out = fold(F.col("doc_id")) == 2
    score = toxicity.toxicity_scorer(
        docs, label_sample(labels.filter(~held_out), F.col("toxic"), toxicity.LABELLED_ROWS)
    )
    return docs.select("doc_id", held_out.alias("held_out"), score(F.col("text")).alias("score")).withColumn(
        "predicted", (F.col("score") >= TOXIC_FROM).cast("int")
    )


@job
def near_vector_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Every vector with its number of near copies (cosine 0.95 or more) and its group."""
    found = near_vectors.near_vectors(read(spark, tables, "embeddings"), threshold=0.95)
    return found.select(
        F.col("id").alias("vec_id"), "n_links", F.col("component").alias("component_id"),
        (F.col("id") == F.col("component")).alias("kept"),
    )


@job
def licence_matches(spark: SparkSession, tables: str) -> DataFrame:
    """Every licence text found in a document, with its coverage and span."""
    return licences.find_licences(read(spark, tables, "documents")).withColumnRenamed("id", "doc_id")


@job
def page_main_text(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of every web page."""
    found = main_text.extract_main_text(read(spark, tables, "pages"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


@job
def quality_grades(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's expected grade, and whether it is more likely than not above the lowest.

    Rated texts have grade 0 if their quality is low, 1 if they are well written but toxic, else 2.
    """
    labels = read(spark, tables, "labels")
    grade = F.when(F.col("quality") == 0, 0).when(F.col("toxic") == 1, 1).when(F.col("quality") == 1, 2)
    ratings = label_sample(labels, grade, quality.RATED_ROWS)
    graded = quality.grade_documents(read(spark, tables, "documents").select("doc_id", "text"), ratings)
    return graded.select("doc_id", "expected_grade", "tail", (F.col("tail") >= 0.5).alias("kept"))


@job
def personal_data_spans(spark: SparkSession, tables: str) -> DataFrame:
    """Personal data in every document: counts and digest of the strict spans, and all spans as text."""
    found = personal_data.find_personal_data(read(spark, tables, "documents"))
    strict = F.filter("spans", lambda span: span.strict)
    kinds = F.transform(strict, lambda span: span.kind)
    counts = [
        (F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in personal_data.KINDS
    ]
    return found.select(
        F.col("id").alias("doc_id"), *counts, F.sha2(personal_data.listed_spans(strict), 256).alias("base_sha256"),
        personal_data.listed_spans(F.col("spans")).alias("spans"),
    )
