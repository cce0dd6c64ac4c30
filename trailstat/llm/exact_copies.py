"""Exact duplicate removal by a keyed stream state.

Fingerprints of documents land in a folder that a streaming query reads. Its state, kept on disk
by RocksDB and never expired, holds for every text digest the row that stays (its identifier and
the file that holds its text) and the number of rows seen. Rows that share a digest are then
compared byte by byte with the row that stays; a digest shared by different texts is split by the
texts themselves.

Two texts are equal if they are identical once every run of ``[\\x20\\x09-\\x0D]`` is one space; a
null text counts as empty. Of equal texts the row with the smallest identifier stays, null
identifiers last; of rows that also repeat the identifier exactly one stays. An empty table gives
an empty result. Only the identifier and text columns are read, so other columns may have any name.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trailstat.llm.tables import small, stored
from trailstat.session import work_dir

# The state lives on disk, and its stores are closed as soon as their part of a batch is saved.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.unloadOnCommit": "true",
}


def normal_text(text: Column) -> Column:
    """The text with every run of white space as one space; null becomes empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def _first_rows(spark: SparkSession, landing: str, base: str) -> DataFrame:
    """Run the landed fingerprints through the keyed state; one row per digest."""
    rows = spark.readStream.schema(spark.read.parquet(landing).schema).parquet(landing)
    order = F.struct(F.col("id").isNull().alias("no_id"), "id", "row", "file")
    groups = rows.groupBy("digest").agg(F.min(order).alias("keep"), F.count("*").alias("group_size"))
    written: list[str] = []

    def save(batch: DataFrame, number: int) -> None:
        batch.write.mode("overwrite").parquet(f"{base}/groups/{number}")
        written.append(f"{base}/groups/{number}")

    before = {key: spark.conf.get(key, None) for key in STATE_SETTINGS}
    for key, value in STATE_SETTINGS.items():
        spark.conf.set(key, value)
    try:
        query = (
            groups.writeStream.outputMode("complete")
            .option("checkpointLocation", f"{base}/state")
            .trigger(availableNow=True)
            .foreachBatch(save)
            .start()
        )
        query.awaitTermination()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value) if value is not None else spark.conf.unset(key)
    return spark.read.parquet(written[-1])


def find_copies(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    digest: Callable[[Column], Column] = sha256,
) -> DataFrame:
    """One row per row of ``docs``: id, digest, keep_id, keep_file, group_size and kept."""
    spark = docs.sparkSession
    base = work_dir(spark, "exact_copies", fresh=True)
    texts = docs.select(
        F.col(id_col).alias("id"), normal_text(F.col(text_col)).alias("text"), F.input_file_name().alias("file")
    ).withColumn("digest", digest(F.col("text")))
    landing = f"{base}/fingerprints"
    texts.select("id", "digest", "file", F.monotonically_increasing_id().alias("row")).write.parquet(landing)
    firsts = _first_rows(spark, landing, base)

    repeated = firsts.filter("group_size > 1").select("digest", "keep")
    hits = stored(texts.join(small(repeated), "digest"), "exact_copies_hits")
    stay = hits.filter(F.col("id").eqNullSafe(F.col("keep.id")) & (F.col("file") == F.col("keep.file")))
    stay = stored(stay.groupBy("digest").agg(F.min("text").alias("stay_text")), "exact_copies_texts")
    differing = hits.join(stay, "digest").filter(F.col("text") != F.col("stay_text"))
    shared = stored(differing.select("digest").distinct(), "exact_copies_shared_digests")

    rows = spark.read.parquet(landing)
    if shared.isEmpty():
        return _marked(rows.join(firsts, "digest"))
    split = (
        texts.join(shared, "digest", "left_semi")
        .withColumn("row", F.monotonically_increasing_id())
        .withColumn("place", F.struct(F.col("id").isNull().alias("no_id"), "id", "row", "file"))
    )
    split = stored(split, "exact_copies_split")
    same_text = split.groupBy("digest", "text").agg(F.min("place").alias("keep"), F.count("*").alias("group_size"))
    return _marked(rows.join(shared, "digest", "left_anti").join(firsts, "digest")).unionByName(
        _marked(split.join(same_text, ["digest", "text"]))
    )


def _marked(rows: DataFrame) -> DataFrame:
    return rows.select(
        "id",
        "digest",
        F.col("keep.id").alias("keep_id"),
        F.col("keep.file").alias("keep_file"),
        "group_size",
        (F.col("row") == F.col("keep.row")).alias("kept"),
    )


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of every group of equal texts, all columns unchanged."""
    def named(identifier: Column, digest: Column) -> Column:
        return F.concat_ws(":", digest, identifier.cast("string"))

    rows = stored(
        find_copies(docs, id_col, text_col).select(named(F.col("id"), F.col("digest")).alias("copy"), "kept"),
        "exact_copies_rows",
    )
    dropped = stored(rows.filter(~F.col("kept")).select("copy").distinct(), "exact_copies_dropped")
    both = stored(rows.filter("kept").join(dropped, "copy", "left_semi").select("copy"), "exact_copies_both")
    # Whole rows travel in one column, so theirs may have any name.
    copy = named(F.col(id_col), sha256(normal_text(F.col(text_col))))
    keyed = docs.select(F.struct("*").alias("row"), copy.alias("copy"))
    result = keyed.join(small(dropped), "copy", "left_anti")
    if not both.isEmpty():  # rows repeating identifier and text: one of them stays
        one = Window.partitionBy("copy").orderBy(F.monotonically_increasing_id())
        again = keyed.join(small(both), "copy", "left_semi").withColumn("nth", F.row_number().over(one))
        result = result.unionByName(again.filter("nth = 1").drop("nth"))
    return result.select("row.*")
