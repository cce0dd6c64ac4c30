"""Grouped curve fits of power on grade, one Spark job for any number of groups.

Closed-form fits reduce each group to a handful of sums with map-side combine, so a large group
costs no more memory than a small one. The polynomial solve and the iterative logistic fit run
on those per-group summaries (one small row or one small frame per group) in pandas.
"""

from __future__ import annotations

import math
import sys
import zlib
from collections.abc import Sequence
from functools import reduce

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The per-group solvers below run in Python workers. Shipping this module's functions by value
# means executors need only numpy and pandas, not this package on their import path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_POWER_SUMS = 7  # sums of t^0 .. t^6 serve polynomials up to degree 3


# --------------------------------------------------------------------------------------------
# Grids
# --------------------------------------------------------------------------------------------

def linear_grid(lo: Column, hi: Column, num: int = 100) -> Column:
    """``num`` evenly spaced values from ``lo`` to ``hi``, both included."""
    if num == 1:
        return F.array(lo)
    return F.transform(F.sequence(F.lit(0), F.lit(num - 1)), lambda i: lo + i * (hi - lo) / (num - 1))


def step_count(lo: Column, hi: Column, step: float) -> Column:
    """Number of values ``lo + i * step`` below ``hi``: ``ceil((hi - lo) / step)``, at least 0."""
    return F.greatest(F.ceil((hi - lo) / F.lit(step)), F.lit(0)).cast("int")


def step_grid(lo: Column, hi: Column, step: float = 0.1) -> Column:
    """``lo + i * step`` for ``i`` below ``ceil((hi − lo) / step)``; empty when ``hi <= lo``."""
    n = step_count(lo, hi, step)
    return F.when(
        n > 0, F.transform(F.sequence(F.lit(0), n - 1), lambda i: lo + i * F.lit(step))
    ).otherwise(F.array().cast("array<double>"))


def horner(coefs: Column, x: Column) -> Column:
    """The polynomial with coefficients from the constant term upwards, evaluated at ``x``."""
    return F.aggregate(F.reverse(coefs), F.lit(0.0), lambda acc, c: acc * x + c)


# --------------------------------------------------------------------------------------------
# Linear trend and its bootstrap band
# --------------------------------------------------------------------------------------------

def linear_trend(df: DataFrame, x: str, y: str, by: Sequence[str]) -> DataFrame:
    """Least-squares line ``y = intercept + slope * x`` per group over non-NULL pairs.

    ``n`` counts the pairs; slope and intercept are NULL with fewer than two distinct x.
    """
    by = list(by)
    pairs = df.filter(F.col(x).isNotNull() & F.col(y).isNotNull())
    agg = pairs.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.regr_slope(y, x).alias("_slope"),
        F.regr_intercept(y, x).alias("_icpt"),
        (F.min(x) < F.max(x)).alias("_varies"),
    )
    return agg.select(
        *by,
        "n",
        F.when(F.col("_varies"), F.col("_slope")).alias("slope"),
        F.when(F.col("_varies"), F.col("_icpt")).alias("intercept"),
    )


def trend_band(
    df: DataFrame,
    x: str,
    y: str,
    by: Sequence[str],
    key: str,
    n_boot: int = 1000,
    ci: float = 95.0,
    num: int = 100,
    seed: int = 0,
    min_pairs: int = 3,
) -> DataFrame:
    """Bootstrap confidence band of the least-squares line per group.

    Each of ``n_boot`` replicates draws the group's n pairs n times with replacement; replicates with
    one distinct x are skipped. On a grid of ``num`` points across the group's x range,
    ``lower``/``upper`` are the percentiles of the replicate lines at each point and ``fit`` is the
    line of the original pairs. Groups need ``min_pairs`` pairs and distinct x values.

    The pairs are shuffled once by group (a ride has a bounded number of efforts) and all resamples
    are drawn there. The generator is seeded by ``seed`` and the group, and pairs are ordered by
    ``key``, so reruns are equal.
    """
    by = list(by)
    pairs = df.filter(F.col(x).isNotNull() & F.col(y).isNotNull()).select(*by, key, x, y)
    values = [T.StructField(name, T.DoubleType()) for name in ("x", "fit", "lower", "upper")]
    schema = T.StructType([pairs.schema[name] for name in by] + [T.StructField("i", T.IntegerType()), *values])

    def band(group: tuple, frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values([key, x, y])
        found = resampled_band(
            frame[x].to_numpy(float), frame[y].to_numpy(float), n_boot, ci, num, min_pairs, f"{seed}/{group}"
        )
        return pd.DataFrame({**{name: [value] * len(found) for name, value in zip(by, group)},
                             "i": np.arange(len(found), dtype="int32"), **dict(zip(("x", "fit", "lower", "upper"), found.T))})

    return pairs.groupBy(*by).applyInPandas(band, schema)


def resampled_band(
    x: np.ndarray, y: np.ndarray, n_boot: int, ci: float, num: int, min_pairs: int, seed: str
) -> np.ndarray:
    """Grid, line, lower and upper bound of one group's band; no rows for too few pairs."""
    n = len(x)
    if n < min_pairs or len(np.unique(x)) < min_pairs:
        return np.zeros((0, 4))
    centre = x.mean()
    t = x - centre
    # How often each replicate draws each pair.
    times = np.random.default_rng(zlib.crc32(seed.encode())).multinomial(n, np.full(n, 1 / n), size=n_boot)
    lines = np.vstack([np.ones((1, n)), times[((times > 0) * (x != x[times.argmax(axis=1)][:, None])).any(axis=1)]])
    st, sy, stt, sty = (lines @ v for v in (t, y, t * t, t * y))
    slope = (n * sty - st * sy) / (n * stt - st * st)
    grid = x.min() + np.arange(num) * (x.max() - x.min()) / max(num - 1, 1)
    values = ((sy - slope * st) / n)[:, None] + slope[:, None] * (grid - centre)
    tail = (100.0 - ci) / 2.0
    lower, upper = np.percentile(values[1:], [tail, 100.0 - tail], axis=0)
    return np.column_stack([grid, values[0], np.minimum(lower, values[0]), np.maximum(upper, values[0])])


# --------------------------------------------------------------------------------------------
# Polynomials
# --------------------------------------------------------------------------------------------

def _solve_polynomials(moments: pd.Series, rhs: pd.Series, centre: pd.Series, scale: pd.Series,
                       degree: pd.Series) -> pd.Series:
    """Least squares from power sums of t = (x − centre) / scale, returned in powers of x."""
    out = []
    for m, b, c, s, d in zip(moments, rhs, centre, scale, degree):
        d = int(d)
        m = np.asarray(m, dtype=float)
        a = np.array([[m[i + j] for j in range(d + 1)] for i in range(d + 1)])
        coef_t, *_ = np.linalg.lstsq(a, np.asarray(b[: d + 1], dtype=float), rcond=None)
        # p(x) = sum_k a_k ((x - c) / s)^k, expanded into powers of x.
        coef_x = np.zeros(d + 1)
        for k, ak in enumerate(coef_t):
            for j in range(k + 1):
                coef_x[j] += ak * math.comb(k, j) * (-c) ** (k - j) / s**k
        out.append(coef_x.tolist())
    return pd.Series(out)


solve_polynomials = F.pandas_udf(_solve_polynomials, T.ArrayType(T.DoubleType()))


def polynomial_fit(
    df: DataFrame, x: str, y: str, by: Sequence[str], degrees: Sequence[int] = (1, 2, 3)
) -> DataFrame:
    """Least-squares polynomials of ``y`` in ``x`` per group and degree.

    The rows are first reduced to one row per (group, distinct x) with count and sum of y,
    then to power sums on centred and scaled x, which keeps the normal equations well
    conditioned. ``coefs`` run from the constant term upwards and are NULL when the group has
    fewer than degree + 1 distinct x; ``n`` counts the rows used.
    """
    by = list(by)
    pairs = df.filter(F.col(x).isNotNull() & F.col(y).isNotNull())
    per_x = pairs.groupBy(*by, F.col(x).alias("_x")).agg(
        F.count(F.lit(1)).cast("double").alias("_c"), F.sum(y).alias("_sy")
    )
    span = per_x.groupBy(*by).agg(
        F.min("_x").alias("_lo"), F.max("_x").alias("_hi"), F.count(F.lit(1)).alias("_nx"),
        F.sum("_c").cast("long").alias("n"),
    ).select(
        *by, "n", "_nx", "_lo", "_hi",
        ((F.col("_lo") + F.col("_hi")) / 2.0).alias("_centre"),
        F.when(F.col("_hi") > F.col("_lo"), (F.col("_hi") - F.col("_lo")) / 2.0).otherwise(1.0).alias("_scale"),
    )
    t = (F.col("_x") - F.col("_centre")) / F.col("_scale")
    sums = per_x.join(span, by).groupBy(*by, "n", "_nx", "_centre", "_scale").agg(
        F.array(*[F.sum(F.col("_c") * F.pow(t, k)) for k in range(MAX_POWER_SUMS)]).alias("_m"),
        F.array(*[F.sum(F.col("_sy") * F.pow(t, k)) for k in range(4)]).alias("_b"),
    )
    per_degree = sums.select("*", F.explode(F.array(*[F.lit(d) for d in degrees])).alias("degree"))
    coefs = solve_polynomials(F.col("_m"), F.col("_b"), F.col("_centre"), F.col("_scale"), F.col("degree"))
    return per_degree.select(
        *by,
        F.col("degree").cast("int").alias("degree"),
        "n",
        F.when(F.col("_nx") >= F.col("degree") + 1, coefs).alias("coefs"),
    )


def fitted_range(df: DataFrame, x: str, y: str, by: Sequence[str]) -> DataFrame:
    """Smallest and largest ``x`` of the pairs a fit uses."""
    pairs = df.filter(F.col(x).isNotNull() & F.col(y).isNotNull())
    return pairs.groupBy(*by).agg(F.min(x).alias("lo"), F.max(x).alias("hi"))


def polynomial_curve(models: DataFrame, ranges: DataFrame, by: Sequence[str], step: float = 0.1) -> DataFrame:
    """Each fitted polynomial on its group's own grid ``lo + step * i`` (upper end excluded)."""
    by = list(by)
    m = models.filter(F.col("coefs").isNotNull()).join(ranges, by)
    return m.select(
        *by, "degree", "coefs", F.posexplode(step_grid(F.col("lo"), F.col("hi"), step)).alias("i", "x")
    ).select(*by, "degree", F.col("i").cast("int").alias("i"), "x", horner(F.col("coefs"), F.col("x")).alias("y_hat"))


# --------------------------------------------------------------------------------------------
# Logarithmic fit
# --------------------------------------------------------------------------------------------

def log_fit(df: DataFrame, x: str, y: str, by: Sequence[str]) -> DataFrame:
    """``y = a + b * ln(x − x_min + 1)`` per group, ``x_min`` the group's smallest x."""
    by = list(by)
    pairs = df.filter(F.col(x).isNotNull() & F.col(y).isNotNull())
    mins = pairs.groupBy(*by).agg(F.min(x).alias("x_min"))
    u = F.log(F.col(x) - F.col("x_min") + 1.0)
    fit = pairs.join(mins, by).withColumn("_u", u)
    agg = fit.groupBy(*by, "x_min").agg(
        F.count(F.lit(1)).alias("n"),
        F.regr_intercept(y, "_u").alias("_a"),
        F.regr_slope(y, "_u").alias("_b"),
        (F.min(x) < F.max(x)).alias("_varies"),
    )
    return agg.select(
        *by, "n", "x_min",
        F.when(F.col("_varies"), F.col("_a")).alias("a"),
        F.when(F.col("_varies"), F.col("_b")).alias("b"),
    )


def log_curve(df: DataFrame, models: DataFrame, x: str, y: str, by: Sequence[str]) -> DataFrame:
    """The logarithmic fit evaluated at each observed ``x`` of its group."""
    by = list(by)
    m = models.filter(F.col("a").isNotNull() & F.col("b").isNotNull())
    rows = df.filter(F.col(x).isNotNull() & F.col(y).isNotNull()).join(m, by)
    return rows.select(
        *by, x, (F.col("a") + F.col("b") * F.log(F.col(x) - F.col("x_min") + 1.0)).alias("y_hat")
    )


# --------------------------------------------------------------------------------------------
# Logistic fit
# --------------------------------------------------------------------------------------------

def logistic(x: np.ndarray, amplitude: float, x0: float, k: float, offset: float) -> np.ndarray:
    """``amplitude / (1 + exp(−k (x − x0))) + offset``."""
    z = np.clip(-k * (x - x0), -700.0, 700.0)
    return amplitude / (1.0 + np.exp(z)) + offset


def levenberg_marquardt(
    x: np.ndarray, y: np.ndarray, p0: np.ndarray, max_iter: int = 5000,
    ftol: float = 1.5e-8, xtol: float = 1.5e-8,
) -> tuple[np.ndarray, float, bool]:
    """Least squares of the logistic curve from ``p0``; returns parameters, SSE and whether the
    relative reduction of SSE or of the step fell below its tolerance."""
    p = p0.astype(float).copy()

    def residual(q):
        return logistic(x, *q) - y

    def jacobian(q):
        amp, x0, k, _ = q
        z = np.clip(-k * (x - x0), -700.0, 700.0)
        e = np.exp(z)
        s = 1.0 / (1.0 + e)
        ds = s * s * e  # derivative of s with respect to -z
        return np.column_stack([s, amp * ds * (-k), amp * ds * (x - x0), np.ones_like(x)])

    r = residual(p)
    sse = float(r @ r)
    lam = 1e-3
    for _ in range(max_iter):
        j = jacobian(p)
        g = j.T @ r
        h = j.T @ j
        improved = False
        while lam < 1e16:
            step = np.linalg.lstsq(h + lam * np.diag(np.maximum(np.diag(h), 1e-12)), -g, rcond=None)[0]
            cand = p + step
            rc = residual(cand)
            sse_c = float(rc @ rc)
            if np.isfinite(sse_c) and sse_c <= sse:
                improved = True
                break
            lam *= 10.0
        if not improved:
            return p, sse, False
        rel_f = (sse - sse_c) / max(sse, 1e-300)
        rel_x = np.linalg.norm(step) / (np.linalg.norm(p) + xtol)
        p, r, sse = cand, rc, sse_c
        lam = max(lam / 10.0, 1e-12)
        if rel_f <= ftol or rel_x <= xtol:
            return p, sse, True
    return p, sse, False


LOGISTIC_FIELDS = ["n", "amplitude", "x0", "k", "offset", "sse", "converged"]


def _logistic_group(keys: tuple, frame: pd.DataFrame, by: list[str]) -> pd.DataFrame:
    frame = frame.sort_values(["_x", "_y"])
    x = frame["_x"].to_numpy(dtype=float)
    y = frame["_y"].to_numpy(dtype=float)
    p0 = np.array([y.max() - y.min(), 0.0, 0.1, y.min()])
    try:
        p, sse, ok = levenberg_marquardt(x, y, p0)
    except np.linalg.LinAlgError:
        p, sse, ok = p0, float(np.sum((logistic(x, *p0) - y) ** 2)), False
    amp, x0, k, off = p
    if k < 0:
        amp, k, off = -amp, -k, off + amp
    row = dict(zip(by, keys))
    row.update(n=len(x), amplitude=amp, x0=x0, k=k, offset=off, sse=sse, converged=bool(ok))
    return pd.DataFrame([row])


def logistic_fit(df: DataFrame, x: str, y: str, by: Sequence[str]) -> DataFrame:
    """Iterative least squares of ``amplitude / (1 + exp(−k (x − x0))) + offset`` per group.

    Starts at amplitude = max y − min y, x0 = 0, k = 0.1, offset = min y, and reports k > 0
    (the mirrored parameters describe the same curve). ``converged`` tells whether the
    iteration met its tolerance; a group that fails still gives a row. Meant for reduced
    inputs such as best efforts, whose size per group is bounded by its distinct x values.
    """
    by = list(by)
    pairs = df.filter(F.col(x).isNotNull() & F.col(y).isNotNull()).select(
        *by, F.col(x).cast("double").alias("_x"), F.col(y).cast("double").alias("_y")
    )
    key_fields = [f for f in pairs.schema.fields if f.name in by]
    schema = T.StructType(
        key_fields
        + [
            T.StructField("n", T.LongType()),
            T.StructField("amplitude", T.DoubleType()),
            T.StructField("x0", T.DoubleType()),
            T.StructField("k", T.DoubleType()),
            T.StructField("offset", T.DoubleType()),
            T.StructField("sse", T.DoubleType()),
            T.StructField("converged", T.BooleanType()),
        ]
    )
    return pairs.groupBy(*by).applyInPandas(lambda k, f: _logistic_group(k, f, by), schema)


def logistic_curve(models: DataFrame, lo: Column, hi: Column, by: Sequence[str], num: int = 100) -> DataFrame:
    """Each logistic fit on the grid of ``num`` points from ``lo`` to ``hi`` (columns of
    ``models``)."""
    by = list(by)
    g = models.select(*by, "amplitude", "x0", "k", "offset", F.posexplode(linear_grid(lo, hi, num)).alias("i", "x"))
    y_hat = F.col("amplitude") / (1.0 + F.exp(-F.col("k") * (F.col("x") - F.col("x0")))) + F.col("offset")
    return g.select(*by, F.col("i").cast("int").alias("i"), "x", y_hat.alias("y_hat"))


def model_comparison(df: DataFrame, best: DataFrame, x: str, y: str, best_y: str, by: Sequence[str]) -> DataFrame:
    """How well each curve explains ``y``: one row per group and model with n, rmse and r2.

    The polynomials of degree 1 to 3 are fitted to all rows, the logarithmic and the logistic curve
    to the rows of ``best``. A model that could not be fitted has NULL errors.
    """
    at = F.col("_x")
    logs, logistics = log_fit(best, x, best_y, by), logistic_fit(best, x, best_y, by)
    polynomials = polynomial_fit(df, x, y, by)
    curve = F.col("amplitude") / (1 + F.exp(-F.col("k") * (at - F.col("x0")))) + F.col("offset")
    fits = [
        (df, y, polynomials.withColumn("model", F.concat(F.lit("degree "), F.col("degree").cast("string"))), horner(F.col("coefs"), at)),
        (best, best_y, logs.withColumn("model", F.lit("logarithmic")), F.col("a") + F.col("b") * F.log(at - F.col("x_min") + 1)),
        (best, best_y, logistics.withColumn("model", F.lit("logistic")), curve),
    ]

    def errors(points: DataFrame, value: str, models: DataFrame, fitted: Column) -> DataFrame:
        pairs = points.filter(F.col(value).isNotNull()).select(*by, F.col(x).alias("_x"), F.col(value).alias("_y"))
        miss = F.col("_y") - fitted
        return pairs.join(models.drop("n"), list(by)).groupBy(*by, "model").agg(
            F.count(F.lit(1)).alias("n"), F.sum(miss * miss).alias("_sse"),
            F.when(F.min("_y") < F.max("_y"), F.var_pop("_y") * F.count(F.lit(1))).alias("_sst"),
        )

    found = reduce(DataFrame.unionByName, (errors(*fit) for fit in fits))
    names = F.array(*map(F.lit, ("degree 1", "degree 2", "degree 3", "logarithmic", "logistic")))
    return df.select(*by).distinct().withColumn("model", F.explode(names)).join(found, [*by, "model"], "left").select(
        *by, "model", F.coalesce("n", F.lit(0)).alias("n"),
        F.sqrt(F.col("_sse") / F.col("n")).alias("rmse"), (1 - F.col("_sse") / F.col("_sst")).alias("r2"),
    )
