import zlib
from collections import Counter, defaultdict

from odd_documents import SCHEMA, odd_documents

from trailstat.llm.shards import assign_shards, shard_documents, write_shards


def test_counts_differ_by_one_and_slots_have_no_gaps(spark):
    rows = odd_documents()
    found = shard_documents(spark.createDataFrame(rows, SCHEMA), 7).collect()
    assert Counter((r.id, r.size, r.text_crc32) for r in found) == Counter(
        (r[0], len((r[1] or "").encode()) + 8, zlib.crc32((r[1] or "").encode())) for r in rows
    )
    slots = defaultdict(list)
    for r in found:
        slots[r.shard].append(r.slot)
    assert set(slots) == set(range(7))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1


def test_one_more_shard_moves_few_rows(spark):
    rows = spark.range(20_000).withColumnRenamed("id", "key")
    before = {r.key: (r.shard, r.home_shard) for r in assign_shards(rows, ["key"], 12).collect()}
    after = {r.key: (r.shard, r.home_shard) for r in assign_shards(rows, ["key"], 13).collect()}
    at_home = sum(shard == home for shard, home in before.values())
    homes_moved = [k for k in before if before[k][1] != after[k][1]]
    assert at_home > 0.85 * len(before)
    assert all(after[k][1] == 12 for k in homes_moved)
    assert sum(before[k][0] != after[k][0] for k in before) < 0.4 * len(before)


def test_empty_table(spark):
    assert shard_documents(spark.createDataFrame([], SCHEMA), 24).count() == 0


def test_shards_hold_every_document_in_files_of_limited_size(spark, tmp_path):
    rows = odd_documents()
    found = write_shards(spark.createDataFrame(rows, SCHEMA), 3, str(tmp_path / "shards"), file_rows=10).collect()
    assert Counter(tuple(r.document) for r in found) == Counter(rows)
    for shard in range(3):
        assert len(list((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))) >= len(rows) // 3 // 10
