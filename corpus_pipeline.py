"""Builds a training corpus from raw documents, stage by stage.

``STAGES`` lists the stages in order. Each takes (spark, docs, tables) and returns the documents
that the next one works on; the last returns the packed sequences. ``run`` applies them to the
table of documents and stores the result of each stage, so that a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailstat.llm.exact_copies import drop_copies
from trailstat.llm.labelled import label_sample
from trailstat.llm.mixture import mix_documents
from trailstat.llm.near_copies import drop_near_copies
from trailstat.llm.packing import pack_documents
from trailstat.llm.queries import TOXIC_FROM, read
from trailstat.llm.tables import stored
from trailstat.llm.toxicity import LABELLED_ROWS, toxicity_scorer


def drop_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents whose toxicity score stays below the limit."""
    labels = label_sample(read(spark, tables, "labels"), F.col("toxic"), LABELLED_ROWS)
    score = toxicity_scorer(docs, labels)
    return docs.filter(score(F.col("text")) < TOXIC_FROM)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of every group of equal texts."""
    return drop_copies(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of every group of near copies (similarity of 0.8 or more)."""
    return drop_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents taken, or repeated, so that sources reach their target shares."""
    return mix_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Token pieces, each with its tokens and its place in sequences of 1,024 tokens."""
    return pack_documents(docs, with_tokens=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_duplicates),
    ("source mixture", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """The packed sequences of the documents under ``tables``."""
    docs = read(spark, tables, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables), f"corpus_{name.replace(' ', '_')}")
    return docs
