"""Quality grades by ordinal cumulative-link regression on hashed text.

One weight vector is shared by all grades; ordered thresholds cut its score into grades, so that
P(grade >= k) = logistic(score - threshold k). A text's features are the shares of its word beginnings, of the shapes of
its word ends (capitals, digits, signs) and of words that repeat one of the words before, each hashed into a fixed number
of cells. The fit runs on a bounded sample of rated texts (``RATED_ROWS``); every text is scored.

Null and empty texts have no features and get the score 0. Without ratings, or with one grade only,
all texts get that grade (0 without ratings).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailstat.llm.hashed_words import AS_IS, mix, word_hashes

CELLS = 1 << 16
RATED_ROWS = 10_000
STEPS = 200

_SHAPE = AS_IS.copy()
_SHAPE[48:58] = ord("0")
_SHAPE[65:91] = ord("A")
_SHAPE[97:123] = ord("a")
_SHAPE[128:] = ord("a")


def features(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Per text its position, its cells and their shares."""
    mask = np.uint64(CELLS - 1)
    for words, shapes in zip(word_hashes(texts), word_hashes(texts, _SHAPE)):
        stems = words.stems()
        ends = mix(shapes.part(np.maximum(shapes.starts, shapes.ends - 3), shapes.ends) + np.uint64(1))
        for i in range(len(words.bounds) - 1):
            span = slice(words.bounds[i], words.bounds[i + 1])
            own = words.hashes[span]
            if not len(own):
                continue
            again = [int((own[gap:] == own[:-gap]).sum()) for gap in (1, 2, 3)]
            again.append(len(own) - len(np.unique(own)))
            cells, counts = np.unique((np.concatenate([stems[span], ends[span]]) & mask).astype(np.int64), return_counts=True)
            yield (words.first + i, np.concatenate([cells, CELLS + np.arange(4)]),
                   np.concatenate([np.sqrt(counts / len(own)), np.sqrt(np.array(again) / len(own))]))


def fit_ordinal(rows: np.ndarray, cells: np.ndarray, values: np.ndarray, grades: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Weights and ordered thresholds by gradient steps on the likelihood (Adam, small ridge).

    ``rows``, ``cells`` and ``values`` are the non-zero features, sorted by row.
    """
    levels, n = int(grades.max()), len(grades)
    reached = np.array([(grades >= k).mean() for k in range(1, levels + 1)]).clip(1e-3, 1 - 1e-3)
    cuts = np.maximum.accumulate(-np.log(reached / (1 - reached)) + 1e-3 * np.arange(levels))
    free = np.concatenate([np.zeros(CELLS + 4), cuts[:1], np.log(np.diff(cuts) + 1e-3)])
    mean, square = np.zeros_like(free), np.zeros_like(free)

    def tail(z: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(z, -30, 30)))

    for step in range(1, STEPS + 1):
        weights, gaps = free[:CELLS + 4], np.exp(free[CELLS + 5:])
        cuts = free[CELLS + 4] + np.concatenate([[0.0], np.cumsum(gaps)])
        score = np.bincount(rows, values * weights[cells], minlength=n)
        above = np.column_stack([np.ones(n), tail(score[:, None] - cuts), np.zeros(n)])  # P(grade >= k)
        each = np.arange(n)
        upper, lower = above[each, grades], above[each, grades + 1]
        chance = np.maximum(upper - lower, 1e-9)
        by_upper, by_lower = upper * (1 - upper) / chance, lower * (1 - lower) / chance
        slope = by_upper - by_lower
        by_cut = np.array([by_lower[grades == k - 1].sum() - by_upper[grades == k].sum() for k in range(1, levels + 1)])
        change = np.concatenate([
            np.bincount(cells, values * slope[rows], minlength=CELLS + 4) - 0.02 * weights,
            [by_cut.sum()], gaps * np.array([by_cut[k:].sum() for k in range(1, levels)]),
        ]) / n
        mean = 0.9 * mean + 0.1 * change
        square = 0.99 * square + 0.01 * change**2
        free += 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-6)
    return free[:CELLS + 4], free[CELLS + 4] + np.concatenate([[0.0], np.cumsum(np.exp(free[CELLS + 5:]))])


def grade_documents(docs: DataFrame, ratings: DataFrame, at_least: int = 1, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with expected_grade and tail, the probability of a grade of ``at_least``.

    ``ratings`` is a stored sample of _label_id and _label (grades from 0), see ``label_sample``.
    """
    def rated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grades = batch.column(1).to_pylist()
            rows = [(grades[i], cells.astype(np.int32), values) for i, cells, values in features(batch.column(0))]
            if rows:
                types = [pa.int32(), pa.list_(pa.int32()), pa.list_(pa.float64())]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=["grade", "cells", "shares"])

    texts = docs.select(F.col(text_col).alias("text"), F.col(id_col).alias("_label_id"))
    sample = texts.join(F.broadcast(ratings), "_label_id").select("text", "_label")  # bounded by the size of the sample
    known = sample.mapInArrow(rated, "grade int, cells array<int>, shares array<double>").toArrow().combine_chunks()
    grades = known["grade"].to_numpy().astype(int)
    if len(set(grades)) < 2:
        grade = int(grades[0]) if len(grades) else 0
        return docs.withColumn("expected_grade", F.lit(float(grade))).withColumn("tail", F.lit(float(grade >= at_least)))
    cells = known["cells"].combine_chunks()
    weights, cuts = fit_ordinal(
        np.repeat(np.arange(len(grades)), np.diff(cells.offsets.to_numpy())),
        cells.flatten().to_numpy(), known["shares"].combine_chunks().flatten().to_numpy(), grades,
    )
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    @F.arrow_udf("double")
    def score(text: pa.Array) -> pa.Array:
        result = np.zeros(len(text))
        for i, own, shares in features(text):
            result[i] = shares @ shared.value[own]
        return pa.array(result)

    tails = [1 / (1 + F.exp(F.lit(float(cut)) - F.col("_score"))) for cut in cuts]
    return (
        docs.withColumn("_score", score(F.coalesce(F.col(text_col), F.lit(""))))
        .withColumn("expected_grade", sum(tails[1:], tails[0]))
        .withColumn("tail", tails[at_least - 1])
        .drop("_score")
    )
