"""Hiring metrics over the job fact: fill measures, trends, percentiles,
backlog and openings reports. Each entry point takes ``(spark, data_dir)``.

The fact and its dimensions are small aggregates' inputs here: every report
groups the fact by a handful of low-cardinality keys, so the shuffles carry
partially aggregated rows only. Dimension joins broadcast the dimension after
its row count has been checked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hirelake.config import RunParams
from hirelake.functions.dates import key_month, key_year
from hirelake.operators.measures import fill_measures
from hirelake.plans.star import Star
from hirelake.plans.warehouse import DEFAULT, join_date_roles, star

AGE_BUCKETS = (("<0", None, -1), ("0-30", 0, 30), ("31-60", 31, 60), ("61-90", 61, 90), ("91-180", 91, 180), (">180", 181, None))


def _open_parts(df: DataFrame) -> DataFrame:
    return df.withColumn("open_year", key_year("open_date_id")).withColumn("open_month", key_month("open_date_id"))


def avg_time_to_fill(
    spark: SparkSession, data_dir: str, params: RunParams = DEFAULT, source: Star | None = None
) -> DataFrame:
    """The fill measures over all jobs, one row."""
    return (source or star(spark, data_dir, params, keys=())).fact.agg(*fill_measures())


def _measures_by(s: Star, dim: str, name_col: str) -> DataFrame:
    return s.with_names(keys=(dim,)).groupBy(name_col).agg(*fill_measures())


def time_to_fill_by_department(
    spark: SparkSession, data_dir: str, params: RunParams = DEFAULT, source: Star | None = None
) -> DataFrame:
    """The fill measures per department name, NULL as its own group."""
    return _measures_by(source or star(spark, data_dir, params, keys=("department",)), "department", "dept_name")


def time_to_fill_by_company(
    spark: SparkSession, data_dir: str, params: RunParams = DEFAULT, source: Star | None = None
) -> DataFrame:
    """The fill measures per company name, NULL as its own group."""
    return _measures_by(source or star(spark, data_dir, params, keys=("company",)), "company", "company_name")


def time_to_fill_by_location(
    spark: SparkSession, data_dir: str, params: RunParams = DEFAULT, source: Star | None = None
) -> DataFrame:
    """The fill measures per location name, NULL as its own group."""
    return _measures_by(source or star(spark, data_dir, params, keys=("location",)), "location", "loc_name")


def _trend(s: Star, dim: str, name_col: str) -> DataFrame:
    rows = _open_parts(s.with_names(keys=(dim,)))
    return rows.groupBy(name_col, "open_year", "open_month").agg(*fill_measures())


def department_trend(
    spark: SparkSession, data_dir: str, params: RunParams = DEFAULT, source: Star | None = None
) -> DataFrame:
    """Hiring trend: the fill measures per department and month opened."""
    return _trend(source or star(spark, data_dir, params, keys=("department",)), "department", "dept_name")


def location_trend(
    spark: SparkSession, data_dir: str, params: RunParams = DEFAULT, source: Star | None = None
) -> DataFrame:
    """Hiring trend: the fill measures per location and month opened."""
    return _trend(source or star(spark, data_dir, params, keys=("location",)), "location", "loc_name")


def time_to_fill_percentiles(
    spark: SparkSession, data_dir: str, params: RunParams = DEFAULT, source: Star | None = None
) -> DataFrame:
    """Exact median and 90th percentile of completed durations per department.

    ``percentile`` interpolates linearly between closest ranks; its buffer
    holds one entry per distinct value, and durations are whole days, so a
    large department costs little memory.
    """
    s = source or star(spark, data_dir, params, keys=("department",))
    closed = s.with_names(s.fact.where(F.col("duration_days").isNotNull()), ("department",))
    return closed.groupBy("dept_name").agg(
        F.count(F.lit(1)).alias("n_closed"),
        F.percentile("duration_days", F.lit(0.5)).alias("p50_duration_days"),
        F.percentile("duration_days", F.lit(0.9)).alias("p90_duration_days"),
        F.min("duration_days").alias("min_duration_days"),
        F.max("duration_days").alias("max_duration_days"),
    )


def fill_cohorts(
    spark: SparkSession, data_dir: str, params: RunParams = DEFAULT, source: Star | None = None
) -> DataFrame:
    """Per month opened: jobs opened and jobs closed within 30, 60 and 90 days."""
    fact = _open_parts((source or star(spark, data_dir, params, keys=())).fact.where(F.col("open_date_id").isNotNull()))
    d = F.col("duration_days")

    def within(n: int):
        return F.count(F.when((d >= 0) & (d <= n), 1))

    out = fact.groupBy("open_year", "open_month").agg(
        F.count(F.lit(1)).alias("n_opened"),
        within(30).alias("n_closed_30"),
        within(60).alias("n_closed_60"),
        within(90).alias("n_closed_90"),
    )
    return out.withColumn("share_closed_90", (F.col("n_closed_90") / F.col("n_opened")).cast("double"))


def open_jobs_daily(
    spark: SparkSession, data_dir: str, params: RunParams = DEFAULT, source: Star | None = None
) -> DataFrame:
    """Open-job backlog per calendar day, by a sweep over daily events.

    A job adds one to the backlog from its open day and leaves it on the day
    it closes (never before its open day), so the backlog is a running sum of
    daily deltas over the calendar. There is no join of days with jobs: each
    job produces at most two events, and the per-day sums are small.
    """
    s = source or star(spark, data_dir, params, keys=())
    silver = s.silver
    open_day = F.to_date("open_date")
    close_day = F.to_date("close_date")
    leave_day = F.greatest(open_day, close_day)
    events = silver.select(
        F.explode(
            F.array(
                F.struct(open_day.alias("day"), F.lit(1).alias("delta"), F.lit(1).alias("opened"), F.lit(0).alias("closed")),
                F.struct(
                    F.when(F.col("open_date").isNotNull() & F.col("close_date").isNotNull(), leave_day).alias("day"),
                    F.lit(-1).alias("delta"),
                    F.lit(0).alias("opened"),
                    F.lit(0).alias("closed"),
                ),
                F.struct(close_day.alias("day"), F.lit(0).alias("delta"), F.lit(0).alias("opened"), F.lit(1).alias("closed")),
            )
        ).alias("e")
    ).select("e.*").where(F.col("day").isNotNull())
    daily = events.groupBy("day").agg(
        F.sum("delta").alias("delta"), F.sum("opened").alias("n_opened"), F.sum("closed").alias("n_closed")
    )
    days = s.dim_date.select("date_full")
    joined = days.join(F.broadcast(daily), days.date_full == daily.day, "left")
    running = Window.orderBy("date_full").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return joined.select(
        "date_full",
        F.sum(F.coalesce("delta", F.lit(0))).over(running).cast("long").alias("n_open"),
        F.coalesce("n_opened", F.lit(0)).cast("long").alias("n_opened"),
        F.coalesce("n_closed", F.lit(0)).cast("long").alias("n_closed"),
    )


def _age_bucket(age):
    expr = None
    for label, lo, hi in AGE_BUCKETS:
        cond = (age >= lo) if hi is None else (age <= hi) if lo is None else ((age >= lo) & (age <= hi))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def open_age_buckets(
    spark: SparkSession, data_dir: str, params: RunParams = DEFAULT, source: Star | None = None
) -> DataFrame:
    """Open jobs on the as-of date by age bucket and department."""
    s = source or star(spark, data_dir, params, keys=("department",))
    open_jobs = s.fact.where((F.col("job_status") == "Open") & F.col("open_date_id").isNotNull())
    rows = s.with_names(open_jobs, ("department",)).withColumn("age_bucket", _age_bucket(F.col("time_to_fill_days")))
    return rows.groupBy("dept_name", "age_bucket").agg(F.count(F.lit(1)).alias("n_jobs"))


def weekly_openings(
    spark: SparkSession, data_dir: str, params: RunParams = DEFAULT, source: Star | None = None
) -> DataFrame:
    """Jobs opened per ISO week, keyed by ISO week-year and week number."""
    fact = (source or star(spark, data_dir, params, keys=())).fact.where(F.col("open_date_id").isNotNull())
    day = F.to_date(F.col("open_date_id").cast("string"), "yyyyMMdd")
    rows = fact.select(
        F.extract(F.lit("YEAROFWEEK"), day).cast("int").alias("iso_year"),
        F.weekofyear(day).alias("iso_week"),
        "job_status",
    )
    return rows.groupBy("iso_year", "iso_week").agg(
        F.count(F.lit(1)).alias("n_opened"), F.count(F.when(F.col("job_status") == "Closed", 1)).alias("n_closed")
    )


def _opened_by(s: Star, dim: str, name_col: str, *parts: str) -> DataFrame:
    fact = _open_parts(s.fact.where(F.col("open_date_id").isNotNull()))
    return s.with_names(fact, (dim,)).groupBy(name_col, *parts).agg(F.count(F.lit(1)).alias("n_opened"))


def openings_year_over_year(
    spark: SparkSession, data_dir: str, params: RunParams = DEFAULT, source: Star | None = None
) -> DataFrame:
    """Jobs opened per department and year beside the previous year's count."""
    yearly = _opened_by(source or star(spark, data_dir, params, keys=("department",)), "department", "dept_name", "open_year")
    w = Window.partitionBy("dept_name").orderBy("open_year")
    prev_year = F.lag("open_year").over(w)
    prev = F.when(prev_year == F.col("open_year") - 1, F.lag("n_opened").over(w))
    out = yearly.withColumn("prev_year_opened", prev.cast("long"))
    return out.withColumn("change", (F.col("n_opened") - F.col("prev_year_opened")).cast("long"))


def monthly_openings_running_total(
    spark: SparkSession, data_dir: str, params: RunParams = DEFAULT, source: Star | None = None
) -> DataFrame:
    """Jobs opened per department and month with the department's running total."""
    monthly = _opened_by(source or star(spark, data_dir, params, keys=("department",)), "department", "dept_name", "open_year", "open_month")
    w = Window.partitionBy("dept_name").orderBy("open_year", "open_month").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return monthly.withColumn("cumulative_opened", F.sum("n_opened").over(w).cast("long"))


def company_hiring_rank(
    spark: SparkSession, data_dir: str, params: RunParams = DEFAULT, source: Star | None = None
) -> DataFrame:
    """Companies ranked by jobs opened in each year; ties share a rank.

    Ranks come from the number of companies per year and count, so no task
    holds all companies of a year.
    """
    yearly = _opened_by(source or star(spark, data_dir, params, keys=("company",)), "company", "company_name", "open_year")
    tied = yearly.groupBy("open_year", "n_opened").agg(F.count(F.lit(1)).alias("n"))
    larger = Window.partitionBy("open_year").orderBy(F.col("n_opened").desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = tied.select("open_year", "n_opened", (1 + F.coalesce(F.sum("n").over(larger), F.lit(0))).cast("int").alias("hiring_rank"))
    return yearly.join(ranks, ["open_year", "n_opened"]).select("open_year", "company_name", "n_opened", "hiring_rank")


def top_titles(
    spark: SparkSession, data_dir: str, params: RunParams = DEFAULT, k: int = 20, source: Star | None = None
) -> DataFrame:
    """The ``k`` most frequent normalised titles, ties at the cut kept.

    The cut is the k-th largest count, found with a distributed top-k. The
    counts above it, at most ``k`` titles, give every rank, so no task ever
    sorts all tied titles.
    """
    s = source or star(spark, data_dir, params, keys=("title",))
    counts = (
        s.fact.where(F.col("title_id").isNotNull())
        .groupBy("title_id")
        .agg(F.count(F.lit(1)).alias("n_jobs"))
    )
    top = counts.orderBy(F.col("n_jobs").desc()).limit(k)
    rank = F.rank().over(Window.orderBy(F.col("n_jobs").desc()))
    ranks = top.select("n_jobs", rank.cast("int").alias("title_rank")).distinct()
    return s.with_names(counts.join(F.broadcast(ranks), "n_jobs"), ("title",)).select("title_name", "n_jobs", "title_rank")


def weekend_openings_share(
    spark: SparkSession, data_dir: str, params: RunParams = DEFAULT, source: Star | None = None
) -> DataFrame:
    """Share of jobs per department opened on a weekend day of the calendar."""
    s = source or star(spark, data_dir, params, keys=("department",))
    dated = join_date_roles(s.fact, s.dim_date).where(F.col("open_is_weekend").isNotNull())
    out = s.with_names(dated, ("department",)).groupBy("dept_name").agg(
        F.count(F.lit(1)).alias("n_opened"), F.count(F.when(F.col("open_is_weekend"), 1)).alias("n_weekend")
    )
    return out.withColumn("weekend_share", (F.col("n_weekend") / F.col("n_opened")).cast("double"))


def time_to_fill_survival(
    spark: SparkSession, data_dir: str, params: RunParams = DEFAULT, source: Star | None = None
) -> DataFrame:
    """Share of jobs still unfilled by days since opening, per department (the
    Kaplan-Meier estimate). Open jobs count for as long as they have been open."""
    s = source or star(spark, data_dir, params, keys=("department",))
    dated = s.fact.where(F.col("open_date_id").isNotNull() & (F.col("time_to_fill_days") >= 0))
    days = s.with_names(dated).groupBy("dept_name", F.col("time_to_fill_days").cast("int").alias("days_open"))
    days = days.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("job_status") == "Closed").alias("n_filled"))
    # One row per department and day from here on.
    by_day = Window.partitionBy("dept_name").orderBy("days_open")
    longer = Window.partitionBy("dept_name").orderBy(F.col("days_open").desc())
    days = days.withColumn("n_at_risk", F.sum("n").over(longer))
    # Only a department's last day can have all jobs at risk filled.
    left = 1 - F.col("n_filled") / F.col("n_at_risk")
    share = F.when(left == 0, 0.0).otherwise(F.exp(F.sum(F.ln(left)).over(by_day)))
    return days.withColumn("share_unfilled", share).where("n_filled > 0").select(
        "dept_name", "days_open", "n_at_risk", "n_filled", "share_unfilled"
    )


CUBE = ("dept_name", "loc_name", "company_name", "open_year")


def hiring_cube(spark: SparkSession, data_dir: str, params: RunParams = DEFAULT, source: Star | None = None) -> DataFrame:
    """The fill measures for every combination of department, location, company
    and year opened, with all subtotals and the grand total.

    ``grouped_by`` names a row's columns and so tells a missing name from a
    subtotal. Jobs are first reduced to one row of sums per full combination;
    only these are grouped sixteen times, and means are taken over jobs.
    """
    s = source or star(spark, data_dir, params, keys=("department", "location", "company"))
    jobs = _open_parts(s.with_names(keys=("department", "location", "company")))
    filled = F.when(F.col("open_date_id").isNotNull(), F.col("time_to_fill_days"))
    sums = [F.sum(filled).alias("filled"), F.count(filled).alias("n_filled"), F.sum("duration_days").alias("duration"), F.count("duration_days").alias("n_duration")]
    counts = ("n_jobs", "n_open", "n_closed", "n_missing_open_date")
    cells = jobs.groupBy(*CUBE).agg(*fill_measures(), *sums).drop("avg_time_to_fill_days", "avg_duration_days")
    names = F.concat_ws(",", *[F.when(F.grouping(c) == 0, c) for c in CUBE])
    return cells.cube(*CUBE).agg(
        names.alias("grouped_by"),
        *[F.sum(c).alias(c) for c in counts],
        F.try_divide(F.sum("filled"), F.sum("n_filled")).alias("avg_time_to_fill_days"),
        F.try_divide(F.sum("duration"), F.sum("n_duration")).alias("avg_duration_days"),
    ).select("grouped_by", *CUBE, *counts, "avg_time_to_fill_days", "avg_duration_days")
