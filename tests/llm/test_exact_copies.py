import hashlib
import re
from collections import defaultdict

from odd_documents import SCHEMA, odd_documents
from pyspark.sql import functions as F

from trailstat.llm.exact_copies import drop_copies, find_copies


def normal(text):
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


def expected(rows):
    groups = defaultdict(list)
    for row in rows:
        groups[normal(row[1])].append(row[0])
    return sorted(
        (str(i), str(min((x for x in ids if x is not None), default=None)), len(ids), hashlib.sha256(text.encode()).hexdigest())
        for text, ids in groups.items()
        for i in ids
    )


def test_groups_equal_texts(spark):
    rows = odd_documents()
    found = find_copies(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((str(r.id), str(r.keep_id), r.group_size, r.digest) for r in found) == expected(rows)
    assert sum(r.kept for r in found) == len({normal(r[1]) for r in rows})


def test_texts_that_share_a_digest_stay_apart(spark):
    rows = odd_documents()
    found = find_copies(spark.createDataFrame(rows, SCHEMA), digest=lambda text: F.length(text).cast("string")).collect()
    assert sorted((str(r.id), str(r.keep_id), r.group_size) for r in found) == sorted(e[:3] for e in expected(rows))


def test_dropping_copies_keeps_one_row_of_each_text(spark):
    rows = odd_documents()
    docs = spark.createDataFrame(rows, SCHEMA)
    kept = drop_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(normal(r.text) for r in kept.collect()) == sorted({normal(r[1]) for r in rows})


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert find_copies(docs).count() == 0
    assert drop_copies(docs).count() == 0
