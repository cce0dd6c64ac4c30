"""Power-by-grade analysis jobs over the stored effort table.

The analysis reads the effort table of road rides, keeps efforts inside the grade band, drops
implausibly weak climbs and labels each effort aerobic or anaerobic; distributions, best efforts
and curve fits follow. Each job function takes the session and the folder of landed tables and
derives the effort table from them lazily.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailstat.operators import efforts as eops
from trailstat.operators import fitting
from trailstat.operators import power as ops
from trailstat.plans.rides import RideInputs, read_efforts, ride_efforts, ride_sql
from trailstat.session import job, work_dir
from trailstat.sources.tables import read_table
from trailstat.sources.zones import named_results, write_zone

CAT = ["category"]
X, Y = "avg_grade", "avg_power"


@job
def efforts_of(spark: SparkSession, tables: str) -> DataFrame:
    return ride_efforts(RideInputs.read(spark, tables))


@job
def analysis_of(spark: SparkSession, tables: str) -> DataFrame:
    return ops.analysis_efforts(efforts_of(spark, tables))


def with_athlete(spark: SparkSession, tables: str, efforts: DataFrame) -> DataFrame:
    """Attach each effort's athlete from its current activity."""
    owners = eops.current_activities(read_table(spark, tables, "activities")).select(
        F.col("id").alias("activity_id"), "athlete_id"
    )
    return efforts.join(owners, "activity_id")


def bucketed(df: DataFrame) -> DataFrame:
    return df.filter(F.col(Y).isNotNull()).withColumn("grade_bucket", ops.grade_bucket(F.col(X)))


@job
def analysis_efforts(spark: SparkSession, tables: str) -> DataFrame:
    return analysis_of(spark, tables).select(
        "effort_id", "activity_id", X, Y, "duration_s", "category"
    )


@job
def grade_band(spark: SparkSession, tables: str) -> DataFrame:
    return ops.grade_band(efforts_of(spark, tables)).select("effort_id", "activity_id", X, Y)


@job
def drop_weak_climbs(spark: SparkSession, tables: str) -> DataFrame:
    return ops.drop_weak_climbs(efforts_of(spark, tables)).select("effort_id", X, Y)


@job
def effort_categories(spark: SparkSession, tables: str) -> DataFrame:
    return efforts_of(spark, tables).select(
        "effort_id", "duration_s", ops.effort_category(F.col("duration_s")).alias("category")
    )


@job
def value_ranges(spark: SparkSession, tables: str) -> DataFrame:
    return ops.value_ranges(analysis_of(spark, tables))


@job
def power_distribution(spark: SparkSession, tables: str) -> DataFrame:
    return ops.box_stats(bucketed(analysis_of(spark, tables)), ["grade_bucket"], bounded_groups=True)


@job
def power_distribution_by_category(spark: SparkSession, tables: str) -> DataFrame:
    return ops.box_stats(
        bucketed(analysis_of(spark, tables)), ["category", "grade_bucket"], bounded_groups=True
    )


@job
def power_distribution_approx(spark: SparkSession, tables: str) -> DataFrame:
    return ops.box_stats(
        bucketed(analysis_of(spark, tables)), ["category", "grade_bucket"], approx=True,
        bounded_groups=True,
    )


@job
def power_outliers(spark: SparkSession, tables: str) -> DataFrame:
    rows = bucketed(analysis_of(spark, tables))
    by = ["category", "grade_bucket"]
    stats = ops.box_stats(rows, by, bounded_groups=True)
    return ops.outliers(rows, stats, by, bounded_groups=True).select(
        "effort_id", "category", "grade_bucket", Y
    )


@job
def athlete_power_distribution(spark: SparkSession, tables: str) -> DataFrame:
    rows = bucketed(with_athlete(spark, tables, analysis_of(spark, tables)))
    return ops.box_stats(rows, ["athlete_id", "category", "grade_bucket"])


@job
def best_efforts(spark: SparkSession, tables: str) -> DataFrame:
    return ops.best_efforts(analysis_of(spark, tables))


@job
def polynomial_fit(spark: SparkSession, tables: str) -> DataFrame:
    return fitting.polynomial_fit(analysis_of(spark, tables), X, Y, CAT)


@job
def athlete_polynomial_fit(spark: SparkSession, tables: str) -> DataFrame:
    rows = with_athlete(spark, tables, analysis_of(spark, tables))
    return fitting.polynomial_fit(rows, X, Y, ["athlete_id", "category"])


@job
def polynomial_curve(spark: SparkSession, tables: str) -> DataFrame:
    rows = analysis_of(spark, tables)
    models = fitting.polynomial_fit(rows, X, Y, CAT)
    return fitting.polynomial_curve(models, fitting.fitted_range(rows, X, Y, CAT), CAT)


def _best(spark: SparkSession, tables: str) -> DataFrame:
    return ops.best_efforts(analysis_of(spark, tables))


@job
def log_fit(spark: SparkSession, tables: str) -> DataFrame:
    return fitting.log_fit(_best(spark, tables), X, "best_power", CAT)


@job
def log_curve(spark: SparkSession, tables: str) -> DataFrame:
    best = _best(spark, tables)
    models = fitting.log_fit(best, X, "best_power", CAT)
    return fitting.log_curve(best, models, X, "best_power", CAT)


@job
def logistic_fit(spark: SparkSession, tables: str) -> DataFrame:
    return fitting.logistic_fit(_best(spark, tables), X, "best_power", CAT)


@job
def logistic_curve(spark: SparkSession, tables: str) -> DataFrame:
    rows = analysis_of(spark, tables)
    models = fitting.logistic_fit(ops.best_efforts(rows), X, "best_power", CAT)
    with_range = ops.attach_single_row(models, ops.value_ranges(rows).select("min_grade", "max_grade"))
    return fitting.logistic_curve(with_range, F.col("min_grade"), F.col("max_grade"), CAT)


def run_power_report(spark: SparkSession, efforts: DataFrame, root: str) -> DataFrame:
    """The whole analysis over a stored effort table: every distribution, fit and curve is
    written under ``root``. Returns the rows of all of them but the efforts, named by ``result``;
    columns that a result lacks are NULL."""
    rows = ops.analysis_efforts(efforts)
    rows = rows.checkpoint(eager=True)
    by = ["category", "grade_bucket"]
    b = bucketed(rows)
    best = ops.best_efforts(rows)
    poly = fitting.polynomial_fit(rows, X, Y, CAT)
    logm = fitting.log_fit(best, X, "best_power", CAT)
    logi = fitting.logistic_fit(best, X, "best_power", CAT)
    ranges = ops.value_ranges(rows)
    tables = {
        "analysis_efforts": rows,
        "value_ranges": ranges,
        "power_distribution": ops.box_stats(b, ["grade_bucket"], bounded_groups=True),
        "power_distribution_by_category": ops.box_stats(b, by, bounded_groups=True),
        "best_efforts": best,
        "polynomial_fit": poly,
        "polynomial_curve": fitting.polynomial_curve(poly, fitting.fitted_range(rows, X, Y, CAT), CAT),
        "log_fit": logm,
        "log_curve": fitting.log_curve(best, logm, X, "best_power", CAT),
        "logistic_fit": logi,
        "logistic_curve": fitting.logistic_curve(
            ops.attach_single_row(logi, ranges.select("min_grade", "max_grade")),
            F.col("min_grade"), F.col("max_grade"), CAT,
        ),
    }
    tables["power_outliers"] = ops.outliers(b, tables["power_distribution_by_category"], by, bounded_groups=True)
    for name, df in tables.items():
        write_zone(df, f"{root}/{name}")
    return named_results(spark, root, [name for name in tables if name != "analysis_efforts"])


def stored_efforts(spark: SparkSession, tables: str, root: str) -> DataFrame:
    """The effort table, stored under ``root`` and read back."""
    return write_zone(efforts_of(spark, tables), f"{root}/efforts")


@job
def ride_power_report(spark: SparkSession, tables: str) -> DataFrame:
    """Every distribution, fit and curve of the stored efforts."""
    root = work_dir(spark, "ride_power_report", fresh=True)
    return run_power_report(spark, stored_efforts(spark, tables, root), f"{root}/report")


@job
def effort_model_comparison(spark: SparkSession, tables: str) -> DataFrame:
    """How well each fitted curve explains power, per effort category."""
    root = work_dir(spark, "effort_model_comparison", fresh=True)
    rows = ops.analysis_efforts(stored_efforts(spark, tables, root))
    return fitting.model_comparison(rows, ops.best_efforts(rows), X, Y, "best_power", CAT)


@job
def athlete_form_trend(spark: SparkSession, tables: str) -> DataFrame:
    """Each athlete's power from month to month at equal grade, per effort category."""
    return ops.form_trend(with_athlete(spark, tables, analysis_of(spark, tables)), ["athlete_id", *CAT])


@job
def ride_effort_stretches(spark: SparkSession, tables: str) -> DataFrame:
    """Where in each ride its segment efforts lie, and how much of the ride several of them cover."""
    return eops.effort_stretches(efforts_of(spark, tables))


@job
def athlete_segment_records(spark: SparkSession, tables: str) -> DataFrame:
    """Each athlete's personal records on every segment of their road rides."""
    return eops.personal_records(with_athlete(spark, tables, efforts_of(spark, tables)))


# --------------------------------------------------------------------------------------------
# The same tables stated in SQL over the landed tables
# --------------------------------------------------------------------------------------------

def box_sql(source: str, keys: str) -> str:
    """Box statistics of avg_power per ``keys`` over the named table ``source``."""
    return ride_sql(
        f"""SELECT {keys}, n, q1, median, q3,
                   least(q1, min(CASE WHEN avg_power >= q1 - 1.5 * (q3 - q1) THEN avg_power END)) AS whisker_low,
                   greatest(q3, max(CASE WHEN avg_power <= q3 + 1.5 * (q3 - q1) THEN avg_power END)) AS whisker_high
            FROM {source} JOIN (SELECT {keys}, count(*) AS n,
                                       quantile_cont(avg_power, 0.25) AS q1,
                                       quantile_cont(avg_power, 0.5) AS median,
                                       quantile_cont(avg_power, 0.75) AS q3
                                FROM {source} GROUP BY {keys}) q USING ({keys})
            GROUP BY {keys}, n, q1, median, q3"""
    )


ANALYSIS_EFFORTS_SQL = ride_sql(
    "SELECT effort_id, activity_id, avg_grade, avg_power, duration_s, category FROM analysis"
)
GRADE_BAND_SQL = ride_sql(
    """SELECT effort_id, activity_id, avg_grade, avg_power FROM ride_efforts
       WHERE avg_grade > -3 AND avg_grade < 24"""
)
DROP_WEAK_CLIMBS_SQL = ride_sql(
    """SELECT effort_id, avg_grade, avg_power FROM ride_efforts
       WHERE coalesce(avg_grade < 7, false) OR coalesce(avg_power > 100, false)"""
)
EFFORT_CATEGORIES_SQL = ride_sql(
    """SELECT effort_id, duration_s, CASE WHEN duration_s < 120 THEN 'anaerobic' ELSE 'aerobic' END AS category
       FROM ride_efforts"""
)
VALUE_RANGES_SQL = ride_sql(
    """SELECT min(avg_grade) AS min_grade, max(avg_grade) AS max_grade,
              min(avg_power) AS min_power, max(avg_power) AS max_power FROM analysis"""
)
POWER_DISTRIBUTION_SQL = box_sql("bucketed", "grade_bucket")
POWER_DISTRIBUTION_BY_CATEGORY_SQL = box_sql("bucketed", "category, grade_bucket")
ATHLETE_POWER_DISTRIBUTION_SQL = box_sql("owners", "athlete_id, category, grade_bucket")
POWER_OUTLIERS_SQL = ride_sql(
    f"""SELECT b.effort_id, b.category, b.grade_bucket, b.avg_power
        FROM bucketed b JOIN ({POWER_DISTRIBUTION_BY_CATEGORY_SQL}) s
          ON b.category = s.category AND b.grade_bucket = s.grade_bucket
        WHERE b.avg_power < s.whisker_low OR b.avg_power > s.whisker_high"""
)
ATHLETE_FORM_TREND_SQL = ride_sql(
    """, rated AS (
         SELECT a.athlete_id, e.category, CAST(date_trunc('month', e.date) AS DATE) AS month, e.avg_grade, e.avg_power
         FROM analysis e JOIN cur_act a ON e.activity_id = a.id WHERE e.avg_power IS NOT NULL),
       lines AS (
         SELECT athlete_id, category, avg(avg_power) AS mean_w,
                CASE WHEN min(avg_grade) < max(avg_grade) THEN regr_slope(avg_power, avg_grade) ELSE 0 END AS slope,
                CASE WHEN min(avg_grade) < max(avg_grade) THEN regr_intercept(avg_power, avg_grade) ELSE avg(avg_power) END AS base
         FROM rated GROUP BY athlete_id, category)
       SELECT athlete_id, category, month, count(*) AS n, avg(avg_power) AS power_w,
              any_value(mean_w) + avg(avg_power - (base + slope * avg_grade)) AS form_w
       FROM rated JOIN lines USING (athlete_id, category)
       GROUP BY athlete_id, category, month"""
)
RIDE_EFFORT_STRETCHES_SQL = ride_sql(
    """, positions AS (
         SELECT activity_id, position, count(*) AS times
         FROM (SELECT activity_id, unnest(generate_series(start_index, end_index)) AS position FROM ride_efforts)
         GROUP BY activity_id, position),
       -- Two efforts that only touch (one ends at 120, the next starts at 121) are two stretches, so a
       -- position belongs with the next one only if an effort covers both.
       joined AS (
         SELECT DISTINCT activity_id, unnest(generate_series(start_index + 1, end_index)) AS position
         FROM ride_efforts WHERE end_index > start_index),
       numbered AS (
         SELECT p.*, sum(CASE WHEN j.position IS NULL THEN 1 ELSE 0 END)
                     OVER (PARTITION BY p.activity_id ORDER BY p.position) AS stretch_no
         FROM positions p LEFT JOIN joined j ON p.activity_id = j.activity_id AND p.position = j.position),
       starts AS (
         SELECT activity_id, start_index AS position, count(*) AS started
         FROM ride_efforts WHERE end_index >= start_index GROUP BY activity_id, start_index)
       SELECT n.activity_id, CAST(stretch_no AS INTEGER) AS stretch_no, CAST(min(n.position) AS INTEGER) AS from_index,
              CAST(max(n.position) AS INTEGER) AS to_index, CAST(sum(coalesce(started, 0)) AS BIGINT) AS efforts,
              count(*) FILTER (times > 1) AS shared
       FROM numbered n LEFT JOIN starts s ON n.activity_id = s.activity_id AND n.position = s.position
       GROUP BY n.activity_id, stretch_no"""
)
BEST_EFFORTS_SQL = ride_sql("SELECT * FROM best")
LOG_FIT_SQL = ride_sql(
    """SELECT category, count(*) AS n, min(x_min) AS x_min,
              CASE WHEN min(avg_grade) < max(avg_grade) THEN regr_intercept(best_power, ln(avg_grade - x_min + 1)) END AS a,
              CASE WHEN min(avg_grade) < max(avg_grade) THEN regr_slope(best_power, ln(avg_grade - x_min + 1)) END AS b
       FROM (SELECT *, min(avg_grade) OVER (PARTITION BY category) AS x_min
             FROM best WHERE best_power IS NOT NULL) p
       GROUP BY category"""
)
LOG_CURVE_SQL = ride_sql(
    f"""SELECT b.category, b.avg_grade, m.a + m.b * ln(b.avg_grade - m.x_min + 1) AS y_hat
        FROM best b JOIN ({LOG_FIT_SQL}) m ON b.category = m.category
        WHERE b.best_power IS NOT NULL AND m.a IS NOT NULL AND m.b IS NOT NULL"""
)
