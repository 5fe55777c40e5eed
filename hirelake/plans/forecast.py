"""Forecast of weekly job openings per department.

The expected number is an exponentially weighted mean of past weeks. How fast old
weeks lose weight is chosen per department: each half-life forecasts earlier
stretches of the same length from what was known then, and the one with the
smallest error there is used. All sums are built in one pass over the jobs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.config import RunParams
from hirelake.operators.lineage import staged
from hirelake.plans.star import Star
from hirelake.plans.warehouse import DEFAULT, star

HALF_LIVES = (6, 13, 26, 52, 104)
BACKTESTS = 8
WEEKS = 8
FIRST_WEEK = dt.date(2026, 5, 4)


def _expected(start: int, half_life: int) -> Column:
    """The weighted mean of the weeks before week ``start``, those without
    openings included, from the department's first one on."""
    decay = 0.5 ** (1 / half_life)
    known = F.col("week") < start
    weighted = F.sum(F.when(known, F.col("n") * F.pow(F.lit(decay), F.lit(start - 1) - F.col("week"))))
    weights = (1 - F.pow(F.lit(decay), F.lit(start) - F.min("week"))) / (1 - decay)
    return F.coalesce(F.when(F.min("week") < start, weighted / weights), F.lit(0.0))


def forecast_weeks(openings: DataFrame, first_week: dt.date, weeks: int = WEEKS) -> DataFrame:
    """Forecast each group's openings for ``weeks`` weeks from ``first_week``.

    ``openings`` has ``name`` (NULL is a group) and ``day``, one row per job. Only jobs
    opened before ``first_week`` are learnt from; groups without any give no rows.
    Returns ``name``, ``week_start``, ``n_opened`` (what happened) and
    ``forecast_opened``.
    """
    week = F.floor(F.datediff("day", F.lit(first_week)) / 7).cast("int")
    weekly = openings.where("day is not null").groupBy("name", week.alias("week")).agg(F.count(F.lit(1)).alias("n"))
    weekly = staged(weekly.where(F.col("week") < weeks), "weekly-openings")
    starts = [-weeks * i for i in range(BACKTESTS + 1)]
    expected = F.array(*[F.struct(F.lit(s).alias("start"), F.array(*[_expected(s, h) for h in HALF_LIVES]).alias("means")) for s in starts])
    models = weekly.groupBy("name").agg(expected.alias("expected"), F.min("week").alias("first")).where("first < 0")
    ahead = models.select("name", F.explode("expected").alias("e")).select("name", "e.*")
    ahead = ahead.withColumn("week", F.explode(F.sequence(F.col("start"), F.col("start") + weeks - 1)))
    seen = weekly.select(F.col("name").alias("seen_name"), F.col("week").alias("seen_week"), "n")
    judged = ahead.join(seen, F.col("name").eqNullSafe(F.col("seen_name")) & (F.col("week") == F.col("seen_week")), "left")
    judged = judged.withColumn("n", F.coalesce("n", F.lit(0)))

    past = F.col("start") < 0
    errors = [F.sum(F.when(past, F.abs(F.col("means")[i] - F.col("n")))) for i in range(len(HALF_LIVES))]
    # Of equal errors, the first one counts.
    coming = F.collect_list(F.when(~past, F.struct("week", "n", "means"))).alias("coming")
    chosen = judged.groupBy("name").agg(F.array(*errors).alias("errors"), coming)
    best = F.array_position("errors", F.array_min("errors")).cast("int")
    rows = chosen.select("name", best.alias("best"), F.explode("coming").alias("c"))
    start = F.date_add(F.lit(first_week), F.col("c.week") * 7)
    return rows.select("name", start.alias("week_start"), F.col("c.n").alias("n_opened"), F.element_at("c.means", F.col("best")).alias("forecast_opened"))


def openings_forecast(
    spark: SparkSession, data_dir: str, params: RunParams = DEFAULT, first_week: dt.date = FIRST_WEEK, source: Star | None = None
) -> DataFrame:
    """Each department's expected openings in the eight weeks from ``first_week``,
    a Monday, beside the jobs that were opened."""
    s = source or star(spark, data_dir, params, keys=("department",))
    day = F.to_date(F.col("open_date_id").cast("string"), "yyyyMMdd")
    return forecast_weeks(s.with_names().select(F.col("dept_name").alias("name"), day.alias("day")), first_week).withColumnRenamed("name", "dept_name")
