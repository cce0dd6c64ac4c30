import zlib

import numpy as np
from odd_documents import SCHEMA, odd_documents
from pyspark.sql import functions as F

import corpus_pipeline
from trailstat.llm.exact_copies import drop_copies
from trailstat.llm.mixture import mix_documents
from trailstat.llm.near_copies import drop_near_copies


def test_all_stages_on_odd_documents(spark, tmp_path):
    tables = str(tmp_path)
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame([r[:5] for r in odd_documents()], schema).write.parquet(f"{tables}/documents.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(30)], "doc_id long, quality int, toxic int").write.parquet(f"{tables}/labels.parquet")
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, tables)
        assert kept.columns == docs.columns
    packed = corpus_pipeline.run(spark, tables).collect()
    assert packed and max(r.offset + r.length for r in packed) <= 1024
    assert all(len(r.tokens) == r.length and r.ids_crc32 == zlib.crc32(np.array(r.tokens, "<u4").tobytes()) for r in packed)


def test_stages_keep_columns_of_any_name(spark):
    docs = spark.createDataFrame(odd_documents(), SCHEMA).withColumns(
        {name: F.lit(name) for name in ("_source", "_copy", "_dropped", "_score", "row", "copy", "copies", "times", "hash", "below")}
    )
    for stage in (drop_copies, drop_near_copies, mix_documents):
        result = stage(docs)
        assert result.columns == docs.columns
        assert 0 < result.filter("_source = '_source' AND _copy = '_copy' AND copies = 'copies'").count() == result.count()
