"""Balanced shards by consistent hashing with bounded loads.

Every shard owns several points of a ring of cells. A row's cell follows from a hash of its key,
and its home is the shard of the next point clockwise. Each shard holds at most its share of the
rows; rows of a full shard continue clockwise to the next shard with room. The shares add up to
the number of rows, so row counts of any two shards differ by at most one, while most rows stay at
home and a new shard moves few of them.

Only counts per cell (a fixed number) are looked at as a whole; rows are numbered within their
cell. Null keys and repeated rows are placed like others; an empty table gives an empty result.
"""

from __future__ import annotations

import zlib
from collections import defaultdict

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trailstat.session import work_dir

RING_CELLS = 1 << 14
POINTS_PER_SHARD = 64
FILE_ROWS = 10_000


def ring_owners(shards: int, points: int = POINTS_PER_SHARD, cells: int = RING_CELLS) -> list[int]:
    """For each ring cell the shard that owns the next point clockwise."""
    taken: dict[int, int] = {}
    for shard in range(shards):
        for point in range(points):
            cell = zlib.crc32(f"{shard}/{point}".encode()) % cells
            while cell in taken:
                cell = (cell + 1) % cells
            taken[cell] = shard
    owners, owner = [0] * cells, taken[min(taken)]
    for cell in reversed(range(cells)):
        owner = taken.get(cell, owner)
        owners[cell] = owner
    return owners


def place_cells(counts: dict[int, int], owners: list[int], shards: int) -> list[tuple[int, int, int, int, int]]:
    """Runs (cell, first row, end row, shard, first slot) that fill the shards to their share.

    Rows fill their home first, in ring order; what overflows then continues clockwise.
    """
    total = sum(counts.values())
    room = [total // shards + (shard < total % shards) for shard in range(shards)]
    filled = [0] * shards
    runs, over = [], []

    def put(cell: int, first: int, end: int, shard: int) -> int:
        n = min(end - first, room[shard])
        if n:
            runs.append((cell, first, first + n, shard, filled[shard]))
            room[shard] -= n
            filled[shard] += n
        return first + n

    for cell in sorted(counts):
        first = put(cell, 0, counts[cell], owners[cell])
        if first < counts[cell]:
            over.append((cell, first))
    for cell, first in over:
        step = cell
        while first < counts[cell]:
            step = (step + 1) % len(owners)
            first = put(cell, first, counts[cell], owners[step])
    return runs


def bundle_cells(counts: dict[int, int], owners: list[int], rows: int) -> list[tuple[int, int, int]]:
    """(cell, home shard, bundle): cells of one home in ring order, gathered until a bundle has ``rows`` rows."""
    bundle, held, bundles = defaultdict(int), defaultdict(int), []
    for cell in sorted(counts):
        home = owners[cell]
        if held[home] >= rows:
            bundle[home] += 1
            held[home] = 0
        held[home] += counts[cell]
        bundles.append((cell, home, bundle[home]))
    return bundles


def assign_shards(
    docs: DataFrame, key: list[str], shards: int, cells: int = RING_CELLS, bundle_rows: int = FILE_ROWS
) -> DataFrame:
    """``docs`` with shard, slot (from 0 without gaps in each shard) and home_shard.

    ``key`` names the columns that place a row on the ring. ``docs`` is read twice and shuffled once:
    a task gets bundles of some ``bundle_rows`` rows with the same home, so what it writes by shard
    makes few files.
    """
    spark = docs.sparkSession
    rows = docs.withColumn("_cell", F.pmod(F.xxhash64(*key), F.lit(cells)).cast("int"))
    counts = {r["_cell"]: r["count"] for r in rows.groupBy("_cell").count().collect()}  # at most `cells` rows
    owners = ring_owners(shards, cells=cells)
    homes = spark.createDataFrame(bundle_cells(counts, owners, bundle_rows), "_cell int, home_shard int, _bundle int")
    runs = spark.createDataFrame(
        place_cells(counts, owners, shards), "_cell int, _from long, _to long, shard int, _slot long"
    )
    together = rows.join(F.broadcast(homes), "_cell").repartition("home_shard", "_bundle")
    # The bundle is part of the window's key, so the rows need no second shuffle to be numbered.
    inside = Window.partitionBy("home_shard", "_bundle", "_cell").orderBy(F.xxhash64(*key), *key)
    placed = together.withColumn("_nth", F.row_number().over(inside) - 1).join(F.broadcast(runs), "_cell")
    return (
        placed.filter((F.col("_nth") >= F.col("_from")) & (F.col("_nth") < F.col("_to")))
        .withColumn("slot", F.col("_slot") + F.col("_nth") - F.col("_from"))
        .drop("_cell", "_bundle", "_nth", "_from", "_to", "_slot")
    )


def write_shards(
    docs: DataFrame, shards: int, path: str, id_col: str = "doc_id", text_col: str = "text", file_rows: int = FILE_ROWS
) -> DataFrame:
    """Store ``docs`` under a new folder ``path``, one folder per shard, and return the stored rows.

    A row has its id, the size (UTF-8 bytes of the text and 8) and CRC-32 of its text, its place, and
    all columns of the document in ``document``. Files hold at most ``file_rows`` rows.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(
        F.col(id_col).alias("id"),
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.struct(*(F.col(f"`{name}`") for name in docs.columns)).alias("document"),
    )
    placed = assign_shards(rows, ["id", "text_crc32", "size"], shards, bundle_rows=file_rows)
    placed.write.partitionBy("shard").option("maxRecordsPerFile", file_rows).parquet(path)
    return docs.sparkSession.read.schema(placed.schema).parquet(path)


def shard_documents(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The places of ``docs`` in shards that are written to the shared working folder."""
    return write_shards(docs, shards, work_dir(docs.sparkSession, "shards", fresh=True), id_col, text_col).drop("document")
