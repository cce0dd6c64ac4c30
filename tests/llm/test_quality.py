import random

from odd_documents import SCHEMA, odd_documents, sentence
from pyspark.sql import functions as F

from trailstat.llm.labelled import label_sample
from trailstat.llm.quality import grade_documents


def rated(n=360):
    """Made-up texts of three grades: shouting, half shouting, plain."""
    rng = random.Random(8)
    rows = []
    for i in range(n):
        words = sentence(rng, 60).split()
        grade = i % 3
        for k in range((2 - grade) * 30):
            words[k] = words[k].upper() + "!!"
        rng.shuffle(words)
        rows.append((i, " ".join(words), grade))
    return rows


def test_held_out_grades(spark):
    rows = rated()
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    ratings = spark.createDataFrame([(i, g) for i, _, g in rows if i < 240], "doc_id long, grade int")
    found = {r.doc_id: r for r in grade_documents(docs, label_sample(ratings, F.col("grade"), 1000)).collect()}
    held = [(found[i], g) for i, _, g in rows if i >= 240]
    assert sum(round(r.expected_grade) == g for r, g in held) >= 0.9 * len(held)
    assert sum((r.tail >= 0.5) == (g >= 1) for r, g in held) >= 0.9 * len(held)


def test_odd_rows(spark):
    docs = spark.createDataFrame(odd_documents(), SCHEMA)
    ratings = docs.select("doc_id", (F.col("doc_id") % 3).alias("grade"))
    found = grade_documents(docs, label_sample(ratings, F.col("grade"), 1000))
    assert found.columns == [*docs.columns, "expected_grade", "tail"]
    assert all(0 <= r.tail <= 1 and 0 <= r.expected_grade <= 2 for r in found.collect())
    none = label_sample(spark.createDataFrame([], "doc_id long, grade int"), F.col("grade"), 10)
    assert {r.expected_grade for r in grade_documents(docs, none).collect()} == {0.0}
    assert grade_documents(spark.createDataFrame([], SCHEMA), none).count() == 0
