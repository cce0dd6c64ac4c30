"""Power-by-grade analysis: effort filters, categories, ranges and box-plot statistics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def clean_power(col: Column) -> Column:
    """Power with NaN read as missing."""
    return F.when(F.isnan(col), F.lit(None).cast("double")).otherwise(col)


def grade_band(efforts: DataFrame, lo: float = -3.0, hi: float = 24.0) -> DataFrame:
    """Efforts with ``lo < avg_grade < hi`` (both strict; NULL grades drop out)."""
    return efforts.filter((F.col("avg_grade") > lo) & (F.col("avg_grade") < hi))


def drop_weak_climbs(efforts: DataFrame, grade: float = 7.0, watts: float = 100.0) -> DataFrame:
    """Keep efforts with ``avg_grade < grade`` or ``avg_power > watts``; a NULL or NaN value
    fails its own test."""
    low_grade = F.coalesce(F.col("avg_grade") < grade, F.lit(False))
    strong = F.coalesce(clean_power(F.col("avg_power")) > watts, F.lit(False))
    return efforts.filter(low_grade | strong)


def effort_category(duration_s: Column, threshold_s: int = 120) -> Column:
    """``anaerobic`` below the threshold, otherwise (also when unknown) ``aerobic``."""
    return F.when(duration_s < threshold_s, F.lit("anaerobic")).otherwise(F.lit("aerobic"))


def analysis_efforts(
    efforts: DataFrame,
    lo: float = -5.0,
    hi: float = 25.0,
    grade: float = 7.0,
    watts: float = 100.0,
    threshold_s: int = 120,
) -> DataFrame:
    """Efforts kept for the analysis, with their ``category``."""
    kept = drop_weak_climbs(grade_band(efforts, lo, hi), grade, watts)
    return kept.withColumn("category", effort_category(F.col("duration_s"), threshold_s))


def value_ranges(efforts: DataFrame) -> DataFrame:
    """Overall smallest and largest grade and power."""
    return efforts.agg(
        F.min("avg_grade").alias("min_grade"),
        F.max("avg_grade").alias("max_grade"),
        F.min("avg_power").alias("min_power"),
        F.max("avg_power").alias("max_power"),
    )


def grade_bucket(grade: Column) -> Column:
    """Whole-number grade, rounded half to even."""
    return F.bround(grade, 0).cast("int")


def box_stats(
    df: DataFrame,
    by: Sequence[str],
    value: str = "avg_power",
    approx: bool = False,
    accuracy: int = 10000,
    bounded_groups: bool = False,
) -> DataFrame:
    """Box-plot statistics of ``value`` per group ``by``.

    Quartiles interpolate linearly at position p·(n − 1); with ``approx`` they come from a
    mergeable sketch whose rank error is at most n / ``accuracy``. Whiskers are the most extreme
    values within 1.5 IQR of the box, never inside it. Both passes are aggregations with
    map-side combine; the exact quartiles keep one count per distinct value of a group.
    ``bounded_groups`` states that the number of groups has a fixed bound (for example
    categories times whole grades inside the grade band), so the per-group table is broadcast.
    """
    by = list(by)
    rows = df.filter(F.col(value).isNotNull())
    probs = F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))
    q = (
        F.percentile_approx(value, probs, accuracy)
        if approx
        else F.percentile(F.col(value), probs)
    )
    quart = rows.groupBy(*by).agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        *by,
        "n",
        F.col("_q")[0].cast("double").alias("q1"),
        F.col("_q")[1].cast("double").alias("median"),
        F.col("_q")[2].cast("double").alias("q3"),
    )
    fences = quart.select(
        *by,
        (F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))).alias("_lo"),
        (F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))).alias("_hi"),
    )
    side = F.broadcast(fences) if bounded_groups else fences
    reach = rows.join(side, by).groupBy(*by).agg(
        F.min(F.when(F.col(value) >= F.col("_lo"), F.col(value))).alias("_wl"),
        F.max(F.when(F.col(value) <= F.col("_hi"), F.col(value))).alias("_wh"),
    )
    return quart.join(reach, by).select(
        *by,
        "n",
        "q1",
        "median",
        "q3",
        F.least(F.col("q1"), F.col("_wl")).alias("whisker_low"),
        F.greatest(F.col("q3"), F.col("_wh")).alias("whisker_high"),
    )


def outliers(
    df: DataFrame, stats: DataFrame, by: Sequence[str], value: str = "avg_power",
    bounded_groups: bool = False,
) -> DataFrame:
    """Rows whose ``value`` lies beyond the whiskers of their group."""
    by = list(by)
    w = stats.select(*by, "whisker_low", "whisker_high")
    side = F.broadcast(w) if bounded_groups else w
    return (
        df.filter(F.col(value).isNotNull())
        .join(side, by)
        .filter((F.col(value) < F.col("whisker_low")) | (F.col(value) > F.col("whisker_high")))
    )


def best_efforts(efforts: DataFrame, by: Sequence[str] = ("category", "avg_grade")) -> DataFrame:
    """Largest power per category and exact grade."""
    return efforts.groupBy(*by).agg(F.max("avg_power").alias("best_power"))


def attach_single_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Add the columns of a one-row table (such as ``value_ranges``) to every row of ``df``.

    An equi-join on a constant key against a table of exactly one row: the broadcast side has a
    fixed size of one row, and no row of ``df`` is repeated.
    """
    key = "_one_row"
    return df.withColumn(key, F.lit(0)).join(
        F.broadcast(one_row.withColumn(key, F.lit(0))), key
    ).drop(key)


def power_by_grade(efforts: DataFrame, category: str | None = None) -> DataFrame:
    """The (grade, power) points behind the scatter and bar charts, optionally of one category;
    equal grades stay separate rows."""
    rows = efforts if category is None else efforts.filter(F.col("category") == category)
    return rows.select("avg_grade", "avg_power")


def form_trend(efforts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Mean power of each month, as ridden and at equal grade, per group.

    A group's least-squares line of power on grade tells what a grade costs. ``form_w`` is the group's
    mean power plus the month's mean distance from that line, so a month of steep climbs does not
    look stronger than it was. Efforts are summed up once per month; the line follows from the months.
    """
    x, y = F.col("avg_grade"), F.col("avg_power")
    months = efforts.filter(y.isNotNull()).groupBy(*by, F.trunc("date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(x).alias("_x"), F.avg(y).alias("power_w"),
        (F.covar_pop(x, y) * F.count(F.lit(1))).alias("_xy"), (F.var_pop(x) * F.count(F.lit(1))).alias("_xx"),
        F.min(x).alias("_low"), F.max(x).alias("_high"),
    )
    group = Window.partitionBy(*by)
    total = F.sum("n").over(group)
    centred = months.withColumn("_mx", F.sum(F.col("n") * F.col("_x")).over(group) / total).withColumn(
        "_my", F.sum(F.col("n") * F.col("power_w")).over(group) / total
    )
    dx, dy = F.col("_x") - F.col("_mx"), F.col("power_w") - F.col("_my")
    slope = F.when(
        F.min("_low").over(group) < F.max("_high").over(group),
        F.sum(F.col("_xy") + F.col("n") * dx * dy).over(group) / F.sum(F.col("_xx") + F.col("n") * dx * dx).over(group),
    ).otherwise(0.0)
    return centred.select(*by, "month", "n", "power_w", (F.col("power_w") - slope * dx).alias("form_w"))
