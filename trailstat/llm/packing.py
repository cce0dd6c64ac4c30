"""Best-fit packing of tokenised documents into sequences of a fixed length.

Documents are cut into pieces only if they are longer than a sequence. Pieces are placed longest
first, in bulk: all pieces of one length go to their successors, the smallest gaps that hold them;
ranks decide which piece takes which gap, the gaps shrink, and the step repeats until the length is
used up. Pieces of equal length are interchangeable, and so are gaps of equal size, so the steps
run on runs of them: at most one length class per token of a sequence, however many documents
there are. Pieces get their rank within their length while they are made: each task numbers its own, and
a small table of counts per task gives the first number. So no piece is moved or sorted with its tokens.

A null or empty text is one piece of just the end token. Repeated rows are packed each on its own.
An empty table gives an empty result.
"""

from __future__ import annotations

import base64
import heapq
import os
import re
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trailstat.llm.tables import small, stored

# Split pattern of the byte-level vocabulary, written with possessive repeats.
SPLIT = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""

# Tokens of the vocabulary that a text may spell out.
SPECIAL = {"<|endoftext|>": 50256}

# White space as the split pattern sees it. Before a word, the pattern takes a run but for its last character.
SPACES = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
LONG_RUN = re.compile(rf"(?<![{SPACES}])[{SPACES}]{{50000,}}+(?!\Z)")

_encoders: dict = {}


def encoder(path: str):
    """Byte-level BPE encoder of a rank file, loaded once per process."""
    if path not in _encoders:
        import tiktoken

        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        _encoders[path] = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=SPECIAL)
    return _encoders[path]


def encode(path: str, text: str) -> list[int]:
    """Token ids of a text. It is cut where the pattern would cut it anyway at the end of very long runs
    of white space, which the pattern matcher cannot search in one piece."""
    cuts = [0, *(run.end() - 1 for run in LONG_RUN.finditer(text)), len(text)] if len(text) > 50_000 else [0, len(text)]
    find = encoder(path).encode
    return [token for a, b in zip(cuts, cuts[1:]) for token in find(text[a:b], allowed_special="all")]


def cut(n: int, length: int) -> list[int]:
    """Starts of the pieces of ``n`` tokens; only the first piece may be shorter than ``length``."""
    return [0, *range(n % length or length, n, length)]


def tokenised_pieces(
    docs: DataFrame, vocabulary: str, length: int, end_token: int, id_col: str, text_col: str, with_tokens: bool = False
) -> DataFrame:
    """One row per piece: id, piece, start, length, ids_crc32, its task and number there among pieces
    of its length and, if asked for, its tokens."""
    schema = pa.schema([("id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int32()),
                        ("ids_crc32", pa.int64()), ("task", pa.int32()), ("nth", pa.int64())]
                       + [("tokens", pa.list_(pa.int32()))] * with_tokens)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, made = TaskContext.get().partitionId(), Counter()
        for batch in batches:
            rows = []
            for identifier, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.array([*encode(vocabulary, text.as_py() or ""), end_token], dtype="<u4")
                starts = cut(len(ids), length)
                for piece, (start, end) in enumerate(zip(starts, [*starts[1:], len(ids)])):
                    part = ids[start:end]
                    row = (identifier, piece, start, end - start, zlib.crc32(part.tobytes()), task, made[end - start])
                    made[end - start] += 1
                    rows.append((*row, part.astype(np.int32)) if with_tokens else row)
                if len(rows) >= 5000:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)
                    rows = []
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)

    columns = "id long, piece int, start long, length int, ids_crc32 long, task int, nth long" + ", tokens array<int>" * with_tokens
    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInArrow(run, columns)


def place_lengths(counts: dict[int, int], length: int) -> list[tuple[int, int, int, int, int]]:
    """Best fit by runs: (piece length, first rank, end rank, first sequence, offset).

    Gaps are kept as runs of consecutive sequences with equal room, by room.
    """
    gaps: dict[int, list[tuple[int, int]]] = defaultdict(list)
    runs, sequences = [], 0
    for size in sorted(counts, reverse=True):
        rooms = [room for room, held in gaps.items() if room >= size and held]
        heapq.heapify(rooms)
        rank, count = 0, counts[size]
        while rank < count:
            while rooms and not gaps[rooms[0]]:
                heapq.heappop(rooms)
            if not rooms:
                per_sequence = length // size
                fresh = -(-(count - rank) // per_sequence)
                gaps[length].append((sequences, fresh))
                sequences += fresh
                heapq.heappush(rooms, length)
            room = rooms[0]
            first, held = gaps[room].pop()
            # A gap that has taken a piece is the smallest, so it is filled before the next one is used.
            each = room // size
            used, pieces = min(held, (count - rank) // each), each
            if not used:
                used, pieces = 1, count - rank
            for k in range(pieces):
                runs.append((size, rank, rank + used, first, length - room + k * size))
                rank += used
            if held > used:
                gaps[room].append((first + used, held - used))
            if room > pieces * size:
                gaps[room - pieces * size].append((first, used))
    return runs


def pack(pieces: DataFrame, length: int) -> DataFrame:
    """Add sequence_id and offset to a stored table of pieces from ``tokenised_pieces``."""
    made = stored(pieces.groupBy("length", "task").agg(F.count("*").alias("made")), "packing_counts")
    counts = {r["length"]: r["made"] for r in made.groupBy("length").agg(F.sum("made").alias("made")).collect()}  # at most `length` rows
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    firsts = made.select("length", "task", F.coalesce(F.sum("made").over(before), F.lit(0)).alias("_before"))
    plan = pieces.sparkSession.createDataFrame(
        place_lengths(counts, length), "length int, _from long, _to long, _first long, offset long"
    )
    ranked = pieces.join(small(stored(firsts, "packing_firsts")), ["length", "task"])
    placed = ranked.withColumn("place", F.col("_before") + F.col("nth")).join(F.broadcast(plan), "length")
    return (
        placed.filter((F.col("place") >= F.col("_from")) & (F.col("place") < F.col("_to")))
        .withColumn("sequence_id", F.col("_first") + F.col("place") - F.col("_from"))
        .drop("place", "task", "nth", "_before", "_from", "_to", "_first")
    )


def pack_documents(
    docs: DataFrame,
    vocabulary: str | None = None,
    length: int = 1024,
    end_token: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
    with_tokens: bool = False,
) -> DataFrame:
    """Pieces of all documents with their sequence and place in it.

    ``vocabulary`` is a rank file that executors can read; by default ``byte_bpe_50k.tiktoken`` in
    the folder that the environment variable TOKENIZER_DIR names.
    """
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    pieces = tokenised_pieces(docs, vocabulary, length, end_token, id_col, text_col, with_tokens)
    return pack(stored(pieces, "packing_pieces"), length)
