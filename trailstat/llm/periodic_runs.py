"""Runs of repeating words inside documents, and the texts with the repeats taken out.

A run is a stretch of words with a period q (words q apart are identical) that holds the period at
least ``repeats`` times, is at least ``shortest`` words long and cannot be extended by the word
before or after it. Its period is the smallest one it has.

Runs are found on a grid: a run of period q agrees with itself, shifted by q, over at least
(``repeats`` - 1) * q words, so one of the positions 0, (repeats - 1) * q, 2 * (repeats - 1) * q, ...
lies inside. For each grid position two longest-common-extension queries give the ends of the run;
over all periods the grid has n * log(n) positions. The queries are answered from the suffixes at the positions of
a difference cover only: for any two positions there is a small shift that brings both onto the
cover, so a few words are compared one by one and a range minimum gives the rest.

Documents are worked on in slices of about ``SLICE_BYTES`` of text (a longer document is a slice of
its own), so a task holds one slice at a time. A null or empty text has no words and no runs. Every
row is worked on by itself, so repeated rows give equal results; an empty table gives an empty
result. Only the identifier and text columns are read, so other columns may have any name.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLICE_BYTES = 1 << 20
GRID_POINTS = 1 << 20  # grid positions looked at in one step

# Every difference modulo CYCLE is one between two members of COVER.
CYCLE = 13
COVER = [0, 1, 3, 9]


def _shifts() -> np.ndarray:
    """For each pair of residues the smallest shift that brings both into the cover."""
    inside = np.isin(np.arange(CYCLE), COVER)
    a, b, shift = np.ogrid[:CYCLE, :CYCLE, :CYCLE]
    return (inside[(a + shift) % CYCLE] & inside[(b + shift) % CYCLE]).argmax(axis=2)


SHIFTS = _shifts()


class Extensions:
    """Longest common extensions of a sequence of word codes.

    ``codes`` are whole numbers from 0 on, below ``free``; queries take positions 0 to ``len(codes)``.
    """

    def __init__(self, codes: np.ndarray, free: int):
        # Codes that occur once end every suffix, so no comparison runs over the end.
        self.codes = np.concatenate([codes, free + np.arange(2 * CYCLE)])
        places = np.arange(len(codes) + CYCLE)
        self.places = places[np.isin(places % CYCLE, COVER)]
        self.sample = np.full(len(self.codes) + 1, len(self.places), dtype=np.int64)
        self.sample[self.places] = np.arange(len(self.places))
        self._rank(free + 2 * CYCLE)

    def _rank(self, codes_end: int) -> None:
        """Sort the sampled suffixes and keep the range minima of their common prefixes."""
        count = len(self.places)
        ranks = np.zeros(count, dtype=np.int64)
        for k in range(CYCLE):
            ranks = np.unique(ranks * codes_end + self.codes[self.places + k], return_inverse=True)[1]
        levels, span = [], CYCLE
        while True:
            levels.append((span, np.append(ranks, -1)))
            if ranks.max() + 1 == count:
                break
            after = levels[-1][1][self._sampled(self.places + span)] + 1
            ranks = np.unique(ranks * (count + 1) + after, return_inverse=True)[1]
            span *= 2
        self.rank = ranks
        order = np.argsort(ranks)
        left, right = self.places[order[:-1]], self.places[order[1:]]
        common = np.zeros(len(left), dtype=np.int64)
        for span, ranks in reversed(levels):
            one, other = ranks[self._sampled(left + common)], ranks[self._sampled(right + common)]
            common[(one == other) & (one >= 0)] += span
        common += self._compare(left + common, right + common, np.full(len(left), CYCLE))[0]
        self.minima = [common.astype(np.int32)]
        while 2 << (len(self.minima) - 1) <= len(common):
            half, last = 1 << (len(self.minima) - 1), self.minima[-1]
            self.minima.append(np.minimum(last[:-half], last[half:]))

    def _sampled(self, places: np.ndarray) -> np.ndarray:
        return self.sample[np.minimum(places, len(self.codes))]

    def _compare(self, i: np.ndarray, j: np.ndarray, most: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Equal words from i and j on, up to ``most``, and whether all of these are equal."""
        equal, same = most.copy(), np.ones(len(i), dtype=bool)
        going = np.arange(len(i))
        for k in range(CYCLE):
            going = going[most[going] > k]
            if not len(going):
                break
            differ = self.codes[i[going] + k] != self.codes[j[going] + k]
            equal[going[differ]] = k
            same[going[differ]] = False
            going = going[~differ]
        return equal, same

    def __call__(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """Number of equal words from positions ``i`` and ``j`` (never equal) on."""
        length, same = self._compare(i, j, SHIFTS[i % CYCLE, j % CYCLE])
        a = self.rank[self.sample[i[same] + length[same]]]
        b = self.rank[self.sample[j[same] + length[same]]]
        low, high = np.minimum(a, b), np.maximum(a, b)
        level = np.frexp(high - low)[1] - 1
        least = np.zeros(len(low), dtype=np.int64)
        for k in np.unique(level):
            at = level == k
            least[at] = np.minimum(self.minima[k][low[at]], self.minima[k][high[at] - (1 << int(k))])
        length[same] += least
        return length


def _grid(words: int, longest: int, repeats: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(position, period) of every grid point, in blocks of about GRID_POINTS."""
    periods = np.arange(1, longest // repeats + 1)
    steps = (repeats - 1) * periods
    counts = -(-(words - periods) // steps)
    ends = np.cumsum(counts)
    first = 0
    while first < len(periods):
        last = max(first + 1, int(np.searchsorted(ends, ends[first] - counts[first] + GRID_POINTS)))
        number = counts[first:last]
        nth = np.arange(number.sum()) - np.repeat(np.cumsum(number) - number, number)
        yield nth * np.repeat(steps[first:last], number), np.repeat(periods[first:last], number)
        first = last


def runs_of_words(documents: list[list[bytes]], shortest: int, repeats: int) -> np.ndarray:
    """Rows (document, start, length, period) of all runs, by document, start and period."""
    longest = max(map(len, documents), default=0)
    if longest < max(shortest, repeats):
        return np.zeros((0, 4), dtype=np.int64)
    numbers: dict[bytes, int] = {}
    words = np.array([numbers.setdefault(word, len(numbers)) for text in documents for word in text])
    # A code of its own after each document keeps runs from crossing into the next one.
    ends = np.cumsum([len(text) for text in documents])
    codes = np.insert(words, ends, len(numbers) + np.arange(len(documents)))
    firsts = np.concatenate([[0], ends[:-1] + np.arange(1, len(documents))])
    n, free = len(codes), len(numbers) + len(documents)
    ahead, back = Extensions(codes, free), Extensions(codes[::-1], free)

    found = [np.zeros((0, 3), dtype=np.int64)]
    for place, period in _grid(n, longest, repeats):
        equal = codes[place] == codes[place + period]
        place, period = place[equal], period[equal]
        start = place - back(n - place, n - place - period)
        end = place + period + ahead(place, place + period)
        whole = end - start >= np.maximum(shortest, repeats * period)
        found.append(np.unique(np.stack([start, end, period], axis=1)[whole], axis=0))
    start, end, period = np.unique(np.concatenate(found), axis=0).T
    # A stretch is also found by the multiples of its period; the smallest comes first.
    new = np.ones(len(start), dtype=bool)
    new[1:] = (start[1:] != start[:-1]) | (end[1:] != end[:-1])
    start, end, period = start[new], end[new], period[new]
    document = np.searchsorted(firsts, start, side="right") - 1
    runs = np.stack([document, start - firsts[document], end - start, period], axis=1)
    return runs[np.lexsort((period, runs[:, 1], document))]


def without_repeats(words: list[bytes], runs: np.ndarray) -> list[bytes]:
    """The words left when every run (start, length, period) keeps its first period only."""
    cover = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(cover, runs[:, 0] + runs[:, 2], 1)
    np.add.at(cover, runs[:, 0] + runs[:, 1], -1)
    return [words[i] for i in np.flatnonzero(np.cumsum(cover[:-1]) == 0)]


def find_runs(
    docs: DataFrame, shortest: int = 6, repeats: int = 4, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per row of ``docs``: id, its runs by start and period, and the collapsed text.

    Words are runs of characters outside ``[\\x20\\x09-\\x0D]``, numbered from 0. The collapsed text
    holds the words that no run repeats, joined by one space.
    """
    run_type = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])

    def work(ids: list[pa.Scalar], texts: list[str | None]) -> pa.RecordBatch:
        documents = [(text or "").encode().split() for text in texts]
        runs = runs_of_words(documents, shortest, repeats)
        bounds = np.searchsorted(runs[:, 0], np.arange(len(documents) + 1))
        kept = [
            b" ".join(without_repeats(words, runs[a:b, 1:]) if b > a else words).decode()
            for words, a, b in zip(documents, bounds, bounds[1:])
        ]
        rows = pa.StructArray.from_arrays([pa.array(runs[:, k]) for k in (1, 2, 3)], fields=list(run_type))
        return pa.RecordBatch.from_arrays(
            [ids, pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), rows), pa.array(kept, pa.string())],
            names=["id", "runs", "collapsed"],
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first, held, texts = 0, 0, []
            for row, text in enumerate(batch.column(1)):
                texts.append(text.as_py())
                held += len(texts[-1] or "")
                if held >= SLICE_BYTES or row + 1 == batch.num_rows:
                    yield work(batch.column(0)[first:row + 1], texts)
                    first, held, texts = row + 1, 0, []

    id_type = docs.select(id_col).schema[0].dataType.simpleString()
    schema = f"id {id_type}, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string"
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(run, schema)


def run_digests(found: DataFrame) -> DataFrame:
    """Per document the number of runs, its longest run and digests of all runs and of the collapsed text.

    Of runs with the greatest length the one with the smallest start, then period, is given;
    without runs its columns are null. ``exponent_milli`` is a thousand times how often the period fits in.
    """
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r.length, -r.start, -r.period)))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    return found.withColumn("top", longest).select(
        "id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("top.col2")).alias("start"),
        F.col("top.length").alias("length"),
        (-F.col("top.col3")).alias("period"),
        F.expr("1000 * top.length div -top.col3").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
