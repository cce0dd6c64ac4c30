"""Finding licence texts inside documents.

All runs of three words of the templates form an inverted index, and the pairs of words of short
templates too, in which one changed word can break every longer run. Every run of every document is
looked up in it. What a document shares with a template are stretches of equal words; stretches that
follow each other in both are joined, however many words were added, changed or left out between
them, as long as they have more words than the gap costs. The words between joined stretches are
compared one by one, and the match is reported if it covers enough of the template.

Words are letters and digits; case and punctuation are ignored. Of matches that overlap, the one with
the most matched words is reported. Null and empty texts match nothing, a
template that occurs twice gives two rows, and repeated rows are reported each.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailstat.llm.hashed_words import LOWER, mix, word_hashes
from trailstat.llm.licence_texts import TEMPLATES

RUN = 3
SHORT = 12  # words of a template whose pairs are indexed
GAP = 0.5  # cost of a word that only one side has

_BETWEEN = np.ones(256, dtype=bool)
_BETWEEN[[*b"0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ", *range(128, 256)]] = False
_FACTOR = np.uint64(0xD6E8FEB86659FD93)


def runs(hashes: np.ndarray, size: int = RUN) -> np.ndarray:
    """Hashes of all runs of ``size`` words."""
    found = hashes[:max(0, len(hashes) - size + 1)]
    for step in range(1, size):
        found = mix(found * _FACTOR + hashes[step:step + len(found)])
    return found


def stretches(hits: np.ndarray, size: int) -> np.ndarray:
    """Join hits (place in text, place in template) on one diagonal to rows (text, template, words)."""
    hits = hits[np.lexsort((hits[:, 0], hits[:, 0] - hits[:, 1]))]
    new = np.ones(len(hits), dtype=bool)
    new[1:] = (np.diff(hits[:, 0]) > size) | (np.diff(hits[:, 0] - hits[:, 1]) != 0)
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(hits)) - 1
    found = np.column_stack([hits[first], hits[last, 0] + size - hits[first, 0]])
    return found[np.lexsort((found[:, 1], found[:, 0]))]


def chains(found: np.ndarray, words: int) -> list[list[int]]:
    """Stretches joined in the order of text and template, the best chain first; each is used once."""
    text, template, length = found.T
    score, before = length.astype(float), np.full(len(found), -1)
    low = np.searchsorted(text, text - 4 * words)  # a longer gap costs more than the template has words
    for k in range(1, len(found)):
        earlier = slice(low[k], k)
        apart = np.stack([text[k] - text[earlier] - length[earlier], template[k] - template[earlier] - length[earlier]])
        shared = np.maximum(-apart.min(axis=0), 0) if apart.size else apart[0]
        gain = score[earlier] - shared - GAP * np.abs(apart[0] - apart[1])
        gain[(shared >= length[k]) | (template[earlier] >= template[k])] = 0
        if len(gain) and gain.max() > 0:
            before[k] = low[k] + int(gain.argmax())
            score[k] += gain.max()
    used, result = np.zeros(len(found), dtype=bool), []
    for k in np.argsort(-score, kind="stable").tolist():
        chain = []
        while k >= 0 and not used[k]:
            used[k] = True
            chain.append(k)
            k = int(before[k])
        if chain:
            result.append(chain[::-1])
    return result


def common(a: np.ndarray, b: np.ndarray) -> int:
    """Length of the longest common subsequence."""
    row = np.zeros(len(b) + 1, dtype=np.int64)
    for word in a if len(b) else ():
        row[1:] = np.maximum.accumulate(np.maximum(row[1:], row[:-1] + (b == word)))
    return int(row[-1])


def extend(a: np.ndarray, b: np.ndarray) -> tuple[int, int]:
    """How many words two texts go on together, and how many of them are equal; a changed word costs GAP."""
    n = min(len(a), len(b))
    equal = a[:n] == b[:n]
    score = np.cumsum(np.where(equal, 1, -GAP))
    if not n or score.max() <= 0:
        return 0, 0
    end = int(score.argmax()) + 1
    return end, int(equal[:end].sum())


def measure(template: np.ndarray, text: np.ndarray, chain: np.ndarray) -> tuple[int, int, int]:
    """Matched words, and start and end in ``text``, of a chain of stretches."""
    at, place, length = chain[0].tolist()
    more, matched = extend(template[:place][::-1], text[max(0, at - place):at][::-1])
    start, matched, at, place = at - more, matched + length, at + length, place + length
    for next_at, next_place, length in chain[1:].tolist():
        skip = max(at - next_at, place - next_place, 0)
        matched += common(template[place:next_place + skip], text[at:next_at + skip]) + length - skip
        at, place = next_at + length, next_place + length
    more, equal = extend(template[place:], text[at:at + len(template) - place])
    return matched + equal, start, at + more


class Index:
    """The templates' runs of words and where they stand."""

    def __init__(self, templates: Mapping[str, str]):
        self.names = list(templates)
        self.words = [
            np.concatenate([w.hashes for w in word_hashes(pa.array([t]), LOWER, _BETWEEN)]) for t in templates.values()
        ]
        self.size = [RUN - 1 if RUN < len(words) <= SHORT else min(RUN, len(words)) for words in self.words]
        self.places: dict[int, dict[int, list[tuple[int, int]]]] = {size: defaultdict(list) for size in set(self.size)}
        for k, (words, size) in enumerate(zip(self.words, self.size)):
            for at, run in enumerate(runs(words, size).tolist()):
                self.places[size][run].append((k, at))
        self.keys = {size: np.array(sorted(places), dtype=np.uint64) for size, places in self.places.items()}
        self.low = {size: np.zeros(1 << 16, dtype=bool) for size in self.keys}
        for size, keys in self.keys.items():
            self.low[size][keys & np.uint64(0xFFFF)] = True

    def hits(self, words: np.ndarray, bounds: np.ndarray) -> dict[tuple[int, int], list[tuple[int, int]]]:
        """By document and template, the places in the document and in the template of equal runs."""
        found = defaultdict(list)
        for size, keys in self.keys.items():
            hashes = runs(words, size)
            at = np.flatnonzero(self.low[size][hashes & np.uint64(0xFFFF)])
            at = at[np.isin(hashes[at], keys)]
            docs = np.searchsorted(bounds, at, side="right") - 1
            inside = at + size <= bounds[docs + 1]
            for place, d in zip(at[inside].tolist(), docs[inside].tolist()):
                for template, offset in self.places[size][int(hashes[place])]:
                    found[d, template].append((place - int(bounds[d]), offset))
        return found

    def matches(self, template: int, text: np.ndarray, hits: list[tuple[int, int]], coverage: float) -> Iterator[tuple[int, int, int]]:
        """Matched words, start and end of every place where ``text`` covers enough of a template."""
        expected, size = self.words[template], self.size[template]
        # Even if changed words lie as badly as they can, runs hold this share of the template.
        least = (2 * coverage - 1) / 2 * len(expected)
        if len({offset for _, offset in hits}) * size < least:
            return
        found = stretches(np.array(hits), size)
        taken: list[tuple[int, int]] = []
        for chain in chains(found, len(expected)):
            if found[chain, 2].sum() < least:
                continue
            matched, start, end = measure(expected, text, found[chain])
            if matched >= coverage * len(expected) and all(end <= a or b <= start for a, b in taken):
                taken.append((start, end))
                yield matched, start, end


def without_overlaps(matches: list[tuple]) -> list[tuple]:
    """Of matches (matched words, coverage, template, document, from, up to) that overlap, the best."""
    kept: list[tuple] = []
    for match in sorted(matches, key=lambda m: (-m[0], -m[1], m[2])):
        if all(match[5] <= other[4] or other[5] <= match[4] for other in kept):
            kept.append(match)
    return sorted(kept, key=lambda m: m[4])


def find_licences(
    docs: DataFrame, templates: Mapping[str, str] = TEMPLATES, coverage: float = 0.8, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per match: id, licence, coverage, the words it spans (from, up to) and its text."""
    index = Index(templates)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for words in word_hashes(batch.column(1), LOWER, _BETWEEN):
                matches = defaultdict(list)
                for (d, template), hits in index.hits(words.hashes, words.bounds).items():
                    text = words.hashes[words.bounds[d]:words.bounds[d + 1]]
                    for matched, first, last in index.matches(template, text, hits, coverage):
                        matches[d].append((matched, matched / len(index.words[template]), template, d, first, last))
                for d, own in matches.items():
                    text, start = batch.column(1)[words.first + d].as_py().encode(), words.bounds[d]
                    for _, share, template, _, first, last in without_overlaps(own):
                        span = slice(words.starts[start + first] - words.offsets[d], words.ends[start + last - 1] - words.offsets[d])
                        found.append((batch.column(0)[words.first + d].as_py(), index.names[template], share, first, last,
                                      text[span].decode(errors="replace")))
            if found:
                types = [pa.int64(), pa.string(), pa.float64(), pa.int32(), pa.int32(), pa.string()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*found), types)],
                    names=["id", "licence", "coverage", "first_word", "end_word", "matched_text"],
                )

    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInArrow(
        run, "id long, licence string, coverage double, first_word int, end_word int, matched_text string"
    )
