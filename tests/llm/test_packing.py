import os
import random
import zlib
from collections import defaultdict

import numpy as np
from odd_documents import SCHEMA, odd_documents
from tokenizers import Tokenizer

from trailstat.llm.packing import cut, encode, pack_documents, place_lengths


def test_round_trip_of_all_tokens(spark):
    rows = odd_documents()
    rows.append((9001, "spelt out  <|endoftext|>  twice<|endoftext|>", *rows[0][2:]))
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    found = pack_documents(spark.createDataFrame(rows, SCHEMA), length=256, with_tokens=True).collect()
    texts = {r[0]: r[1] or "" for r in rows}
    by_piece, sequences = defaultdict(list), defaultdict(list)
    for r in found:
        assert len(r.tokens) == r.length <= 256
        assert r.ids_crc32 == zlib.crc32(np.array(r.tokens, "<u4").tobytes())
        by_piece[r.id, r.piece].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, text in texts.items():
        ids = tokenizer.encode(text, add_special_tokens=False).ids + [2]
        starts = cut(len(ids), 256)
        assert [by_piece[i, p][0].start for p in range(len(starts))] == starts
        assert sum((by_piece[i, p][0].tokens for p in range(len(starts))), []) == ids
    for held in sequences.values():
        end = 0
        for offset, length in sorted(held):
            assert offset == end
            end += length
        assert end <= 256
    assert len(sequences) <= 1.03 * sum(r.length for r in found) / 256 + 1


def test_very_long_white_space():
    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    for space in (" ", "\t", "\n", " \u3000"):
        for text in (f"a{space * 1_000_000}b c", f"{space * 60_000}\x1c{space * 60_000}", f"a {space * 50_000} b{space * 50_001}é"):
            got = encode(os.path.join(folder, "byte_bpe_50k.tiktoken"), text)
            assert got == tokenizer.encode(text, add_special_tokens=False).ids


def test_as_many_sequences_as_plain_best_fit():
    rng = random.Random(8)
    for _ in range(200):
        sizes = sorted((rng.randrange(1, 33) for _ in range(rng.randrange(1, 60))), reverse=True)
        rooms: list[int] = []
        for size in sizes:
            fitting = [room for room in rooms if room >= size]
            if fitting:
                rooms.remove(min(fitting))
            rooms.append((min(fitting) if fitting else 32) - size)
        runs = place_lengths({size: sizes.count(size) for size in sizes}, 32)
        assert len({first + k for _, a, b, first, _ in runs for k in range(b - a)}) == len(rooms)


def test_only_the_first_piece_may_be_shorter():
    assert cut(10, 4) == [0, 2, 6]
    assert cut(8, 4) == [0, 4]
    assert cut(3, 4) == [0]


def test_runs_place_every_piece_once():
    rng = random.Random(3)
    counts = {length: rng.randrange(1, 50) for length in rng.sample(range(1, 65), 40)}
    room = defaultdict(list)
    for size, first, end, sequence, offset in place_lengths(counts, 64):
        for k in range(end - first):
            room[sequence + k].append((offset, size))
    assert sum(map(len, room.values())) == sum(counts.values())
    for held in room.values():
        held.sort()
        assert held[0][0] == 0 and all(a + n == b for (a, n), (b, _) in zip(held, held[1:]))
        assert sum(held[-1]) <= 64


def test_a_gap_is_filled_before_the_next_of_its_size():
    runs = place_lengths({600: 2, 200: 2, 141: 3}, 1024)
    assert {first + k for _, start, end, first, _ in runs for k in range(end - start)} == {0, 1}


def test_empty_table(spark):
    assert pack_documents(spark.createDataFrame([], SCHEMA)).count() == 0
