"""Toxicity scores from class-conditional Kneser-Ney models.

Each class (toxic and ordinary labelled texts) has a model of words given the word before, with
absolute discounting, so that an expression of ordinary words has evidence of its own. What the
discount frees backs off to the class's model of single words, then to that of word beginnings, and
from there to counts shared by both classes: after how many different words a word stands, over all documents. So a
word that a class has hardly seen costs both classes the same, and only well-attested expressions
speak for one of them. A document's score compares its two log-likelihoods, normalised by its
length, and a logistic curve fitted on the labelled texts turns the comparison into a probability.

Labels come from a bounded sample (``rows``, 20,000 by default), and so do the words that can tell the
classes apart: those that a class holds more often than the discount. The different predecessors of
these words are counted over every document. All other words cost both classes the same, so one
total for the others of each beginning, and one for the rest, complete the shared distribution.
Null, empty and blank texts get the score of an even comparison. With labels of one class only, every
score is the share of toxic labels (0.5 without labels).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailstat.llm.hashed_words import Words, mix, word_hashes
from trailstat.llm.tables import stored

DISCOUNT = 3.0
MARKED = 1.6  # a word five times as likely under one class speaks for it
LABELLED_ROWS = 20_000
FEATURES = ["mean", "root", "marked", "word_mean", "word_root", "word_marked"]
BLOCK_BITS = 12
HELD_PAIRS = 1 << 22
TOTAL, WORD, STEM, PAIR = range(4)
_FACTOR = np.uint64(0xD6E8FEB86659FD93)


def word_pairs(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the word before each word, 0 at the start of a text, and of both together."""
    before = np.roll(words.hashes, 1)
    before[words.bounds[:-1][words.bounds[:-1] < len(before)]] = 0
    return before, mix(before * _FACTOR + words.hashes)


class Keys:
    """Sorted hashes and where a hash stands among them; ``len(keys)`` stands for all others."""

    def __init__(self, hashes: np.ndarray):
        self.hashes = np.append(np.sort(hashes), np.uint64(2**64 - 1))

    def __len__(self) -> int:
        return len(self.hashes) - 1

    def find(self, hashes: np.ndarray) -> np.ndarray:
        at = np.searchsorted(self.hashes, hashes)
        return np.where(self.hashes[at] == hashes, at, len(self))


def sample_counts(sample: DataFrame) -> DataFrame:
    """(kind, key, parent, ordinary, toxic): how often each class of ``sample`` (text, _label) holds a word,
    a beginning of words or a pair of adjacent words, if one does more often than DISCOUNT, and the
    number of its words. The parent of a word is its beginning, that of a pair its first word."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = batch.column(1).to_numpy(zero_copy_only=False)
            for words in word_hashes(batch.column(0)):
                length = np.diff(words.bounds)
                toxic = np.repeat(labels[words.first:words.first + len(length)], length)
                stems, (before, pairs) = words.stems(), word_pairs(words)
                inner = before != 0
                for kind, keys, parents, counted in (
                    (TOTAL, np.zeros_like(stems), stems, toxic), (WORD, words.hashes, stems, toxic),
                    (STEM, stems, stems, toxic), (PAIR, pairs[inner], before[inner], toxic[inner]),
                ):
                    keys, first, where = np.unique(keys, return_index=True, return_inverse=True)
                    counts = [np.bincount(where[counted == c], minlength=len(keys)) for c in (0, 1)]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(keys), kind, np.int32)), pa.array(keys.view(np.int64)),
                         pa.array(parents[first].view(np.int64)), *map(pa.array, counts)],
                        names=["kind", "key", "parent", "ordinary", "toxic"],
                    )

    parts = sample.mapInArrow(run, "kind int, key long, parent long, ordinary long, toxic long")
    sums = parts.groupBy("kind", "key").agg(
        F.min("parent").alias("parent"), F.sum("ordinary").alias("ordinary"), F.sum("toxic").alias("toxic")
    )
    return sums.filter((F.col("kind") == TOTAL) | (F.greatest("ordinary", "toxic") > DISCOUNT))


def packed_steps(values: np.ndarray) -> bytes:
    """Sorted values as the steps between them: all first bytes, then all second ones and so on.

    The upper bytes of small steps are runs of zeros, which Spark's compression of shuffled data removes.
    """
    steps = np.append(values[:1], np.diff(values)).astype("<u8")
    return steps.view(np.uint8).reshape(-1, 8).T.tobytes()


def unpacked_steps(data: bytes) -> np.ndarray:
    """The values that ``packed_steps`` packed."""
    steps = np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T)
    return np.cumsum(steps.view("<u8").ravel(), dtype=np.uint64)


def corpus_contexts(texts: DataFrame, words: Keys, stems: Keys) -> DataFrame:
    """(unit, contexts): the number of different pairs of a word and the word before it.

    Units are the ``words``, then for each of ``stems`` all other words that begin so, then the rest.
    Every task sends its different pairs once, in blocks of their hashes, so that a word with any number
    of predecessors is spread over all blocks. A unit of one word needs only the hash of the word before
    it, which pairs of the same first word share: sorted, they lie close together, and the small steps
    between them are what is sent.
    """
    bits = (len(words) + len(stems)).bit_length()
    unit_mask = np.uint64((1 << bits) - 1)
    known = texts.sparkSession.sparkContext.broadcast((words, stems))

    def packed(held: list[np.ndarray]) -> pa.RecordBatch:
        # Sorted in place: this is the largest thing a task holds.
        pairs = np.concatenate(held)
        held.clear()
        pairs.sort()
        pairs = pairs[np.append(True, pairs[1:] != pairs[:-1])]
        edges = np.arange(1, 1 << BLOCK_BITS, dtype=np.uint64) << np.uint64(64 - BLOCK_BITS)
        ends = np.concatenate([[0], np.searchsorted(pairs, edges), [len(pairs)]])
        blocks = np.flatnonzero(np.diff(ends))
        parts = [packed_steps(pairs[ends[block]:ends[block + 1]]) for block in blocks]
        return pa.RecordBatch.from_arrays(
            [pa.array(blocks.astype(np.int32)), pa.array(parts, pa.binary())], names=["block", "pairs"]
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, stems = known.value
        held: list[np.ndarray] = []
        for batch in batches:
            for found in word_hashes(batch.column(0)):
                if not len(found.hashes):
                    continue
                unit = words.find(found.hashes)
                other = unit == len(words)
                unit[other] += stems.find(found.stems()[other])
                before, pair = word_pairs(found)
                held.append(np.where(other, pair, before) & ~unit_mask | unit.astype(np.uint64))
                if sum(map(len, held)) >= HELD_PAIRS:
                    yield packed(held)
        if held:
            yield packed(held)

    def count(block: pa.Table) -> pa.Table:
        pairs = np.unique(np.concatenate([unpacked_steps(part) for part in block["pairs"].to_pylist()]))
        units, contexts = np.unique(pairs & unit_mask, return_counts=True)
        return pa.table({"unit": units.astype(np.int32), "contexts": contexts.astype(np.int64)})

    blocks = texts.select("text").mapInArrow(run, "block int, pairs binary").groupBy("block")
    return blocks.applyInArrow(count, "unit int, contexts long").groupBy("unit").agg(F.sum("contexts").alias("contexts"))


class Model:
    """Class counts, index 1 the toxic class, and the shared distribution they back off to.

    Both are kept by place among the known words and beginnings; the last place stands for all others.
    """

    def __init__(self, sample: pa.Table):
        column = {name: sample[name].to_numpy() for name in sample.column_names}
        both = np.stack([column["ordinary"], column["toxic"]]).astype(float)
        self.total = np.maximum(both[:, column["kind"] == TOTAL].sum(axis=1), 1.0)
        self.keys, self.counts, parents = [], [], []
        for kind in (WORD, STEM, PAIR):
            own = np.flatnonzero(column["kind"] == kind)
            own = own[np.argsort(column["key"][own].view(np.uint64))]
            self.keys.append(Keys(column["key"][own].view(np.uint64)))
            self.counts.append(np.column_stack([both[:, own], np.zeros(2)]))
            parents.append(column["parent"][own].view(np.uint64))
        kept = [self.kept(counts) for counts in self.counts]
        self.free = [np.maximum(1 - held.sum(axis=1) / self.total, 1e-6) for held in kept[:2]]
        self.stem_of = self.keys[1].find(parents[0])
        first = self.keys[0].find(parents[2])
        self.followed = np.stack([np.bincount(first, held[:-1], len(self.keys[0]) + 1) for held in kept[2]])
        self.shared: list[np.ndarray] = []

    @staticmethod
    def kept(counts: np.ndarray) -> np.ndarray:
        return np.maximum(counts - DISCOUNT, 0)

    def share(self, contexts: pa.Table) -> None:
        """Set the shared distribution from the result of ``corpus_contexts``."""
        words, stems = map(len, self.keys[:2])
        found = np.zeros(words + stems + 1)
        found[contexts["unit"].to_numpy()] = contexts["contexts"].to_numpy()
        begins = found[words:] + np.bincount(self.stem_of, found[:words], stems + 1)
        # What no class holds costs both the same, whatever its share.
        self.shared = [np.append(np.maximum(n, 1) / max(found.sum(), 1), 1) for n in (found[:words], begins[:-1])]

    def log_likelihood(self, c: int, places: list[np.ndarray], own: list[np.ndarray]) -> np.ndarray:
        """Per word under class ``c``, after the word before it and alone, both relative to its share
        and without the counts ``own`` of the text itself.

        ``places`` are those of the word, its beginning, its pair with the word before, and the word
        before; the last of ``own`` is what the text adds to the pairs kept after that word.
        """
        word, stem, pair, before = places
        begins = self.kept(self.counts[1][c][stem] - own[1]) / self.total[c] / self.shared[1][stem] + self.free[1][c]
        whole = self.kept(self.counts[0][c][word] - own[0]) / self.total[c] / self.shared[0][word]
        single = whole + self.free[0][c] * begins
        times = np.maximum(self.counts[0][c][before] - own[3], 1)
        after = self.kept(self.counts[2][c][pair] - own[2]) / times
        free = np.clip(1 - (self.followed[c][before] - own[4]) / times, 1e-6, 1)
        return np.log([after / self.shared[0][word] + free * single, single])

    def own_counts(self, c: int, row: np.ndarray, places: list[np.ndarray]) -> list[np.ndarray]:
        """What each text (``row`` per word) adds to the counts that ``log_likelihood`` uses for its words."""
        word, stem, pair, before = places
        own = []
        for keys, at in zip(self.keys, places):
            _, first, where, counts = np.unique(
                row * (len(keys) + 1) + at, return_index=True, return_inverse=True, return_counts=True
            )
            own.append(counts[where])
        # ``first`` has each different pair of a text once.
        held = self.counts[2][c][pair[first]]
        less = self.kept(held) - self.kept(held - counts)
        size = len(self.keys[0]) + 1
        texts_words, where = np.unique(np.concatenate([row * size + word, row * size + before]), return_inverse=True)
        times = np.bincount(where[:len(row)], minlength=len(texts_words))
        follow = np.bincount(where[len(row):][first], less, len(texts_words))
        return [*own, times[where[len(row):]], follow[where[len(row):]]]

    def compare(self, texts: pa.Array, labels: np.ndarray | None = None) -> np.ndarray:
        """Per text, the difference of its log-likelihoods over its length, then how far marked
        words exceed MARKED, over the root of the length and over the length; the same for single words.

        Texts that the model has counted pass their labels, and are compared with the others only.
        """
        result = np.zeros((len(texts), len(FEATURES)))
        for words in word_hashes(texts):
            before, pairs = word_pairs(words)
            hashes = (words.hashes, words.stems(), pairs, before)
            places = [keys.find(found) for keys, found in zip([*self.keys, self.keys[0]], hashes)]
            length = np.diff(words.bounds)
            own: list[list] = [[0] * 5, [0] * 5]
            if labels is not None and len(before):
                row = np.repeat(np.arange(len(length)), length)
                for c in (0, 1):
                    mine = labels[words.first + row] == c
                    own[c] = [np.where(mine, counts, 0) for counts in self.own_counts(c, row, places)]
            marks = self.log_likelihood(1, places, own[1]) - self.log_likelihood(0, places, own[0])
            length = np.maximum(length, 1)
            scale = np.stack([length, np.sqrt(length), length]) / [[10], [1], [10]]
            for k, mark in enumerate(marks):
                over = np.maximum(mark - MARKED, 0)
                sums = np.concatenate([np.zeros((3, 1)), np.cumsum([mark, over, over], axis=1)], axis=1)
                total = sums[:, words.bounds[1:]] - sums[:, words.bounds[:-1]]
                result[words.first:words.first + len(length), 3 * k:3 * k + 3] = (total / scale).T
        return result


def fit_logistic(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Intercept and weights by Newton steps with a small ridge.

    A step that would make the fit worse is halved until it does not: on well separated texts whole
    steps overshoot, and the weights would end anywhere.
    """
    x = np.column_stack([np.ones(len(features)), features])
    ridge = np.append(1e-6, np.full(x.shape[1] - 1, 1e-2 * max(len(x) / 1000, 1)))

    def loss(weights: np.ndarray) -> float:
        z = x @ weights
        return float(np.logaddexp(0, z).sum() - labels @ z + (ridge * weights**2).sum() / 2)

    weights = np.zeros(x.shape[1])
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (labels - p) - ridge * weights
        curve = (x * (p * (1 - p))[:, None]).T @ x + np.diag(ridge + 1e-9)
        step, before = np.linalg.solve(curve, slope), loss(weights)
        while loss(weights + step) > before and np.abs(step).max() > 1e-9:
            step /= 2
        weights += step
        if np.abs(step).max() < 1e-7:
            break
    return weights


def toxicity_scorer(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text"):
    """Fit on ``docs`` and ``labels`` (a stored table of _label_id and _label, see ``label_sample``).

    Returns a function from a text column to its score between 0 and 1.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(text_col).alias("text"), F.col(id_col).alias("_label_id"))
    labelled = F.broadcast(labels)  # bounded by the size of the sample
    sample = stored(texts.join(labelled, "_label_id").select("text", "_label"), "toxicity_sample")
    fitted = Model(sample_counts(sample).toArrow())
    contexts = stored(corpus_contexts(texts, *fitted.keys[:2]), "toxicity_contexts")
    fitted.share(contexts.toArrow())  # a row per known word or beginning of the sample
    model = spark.sparkContext.broadcast(fitted)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = model.value.compare(batch.column(0), batch.column(1).to_numpy(zero_copy_only=False))
            yield pa.RecordBatch.from_arrays([*map(pa.array, found.T), batch.column(1)], names=[*FEATURES, "label"])

    known = sample.mapInArrow(features, " double, ".join(FEATURES) + " double, label int").toArrow()
    toxic = known["label"].to_numpy().astype(float)
    if len(set(toxic)) < 2:
        share = float(toxic.mean()) if len(toxic) else 0.5
        return lambda text: F.lit(share)
    weights = fit_logistic(np.column_stack([known[name].to_numpy() for name in FEATURES]), toxic)

    @F.arrow_udf("double")
    def score(text: pa.Array) -> pa.Array:
        z = weights[0] + model.value.compare(text) @ weights[1:]
        return pa.array(1 / (1 + np.exp(-np.clip(z, -30, 30))))

    def scored(text: Column) -> Column:
        return score(F.coalesce(text, F.lit("")))

    return scored
