"""Approximate reports, audit sampling and requisition grouping.

Approximate aggregates (HyperLogLog++ distinct counts, Greenwald-Khanna
quantiles) keep a fixed-size buffer per group, so a group holding a third of
all rows costs no more memory than a small one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.config import RunParams
from hirelake.functions.text import sql_initcap, url_stem
from hirelake.operators.components import connected_components
from hirelake.plans.star import Star
from hirelake.plans.warehouse import DEFAULT, history_scan, star


def approx_distinct_titles(
    spark: SparkSession, data_dir: str, params: RunParams = DEFAULT, rsd: float = 0.01, source: Star | None = None
) -> DataFrame:
    """Per company: exact job count and an estimate of its distinct titles."""
    s = source or star(spark, data_dir, params, keys=("company", "title"))
    rows = s.with_names(keys=("company",))
    return rows.groupBy("company_name").agg(
        F.count(F.lit(1)).alias("n_jobs"),
        F.approx_count_distinct("title_id", rsd).cast("long").alias("approx_titles"),
    )


def approx_time_to_fill_quantiles(
    spark: SparkSession,
    data_dir: str,
    params: RunParams = DEFAULT,
    accuracy: int = 10_000,
    source: Star | None = None,
) -> DataFrame:
    """Per department: completed jobs and approximate 50th, 90th and 99th
    percentiles of duration, each a duration that occurs, with rank error of
    at most ``1 / accuracy``."""
    s = source or star(spark, data_dir, params, keys=("department",))
    closed = s.with_names(s.fact.where(F.col("duration_days").isNotNull()), ("department",))
    q = F.percentile_approx("duration_days", [0.5, 0.9, 0.99], accuracy)
    out = closed.groupBy("dept_name").agg(F.count(F.lit(1)).alias("n_closed"), q.alias("__q"))
    return out.select(
        "dept_name",
        "n_closed",
        F.col("__q")[0].alias("q50"),
        F.col("__q")[1].alias("q90"),
        F.col("__q")[2].alias("q99"),
    )


def approx_top_companies(spark: SparkSession, data_dir: str, min_share: float = 0.01) -> DataFrame:
    """Companies holding at least ``min_share`` of history lines with a name.

    One scan with map-side combined counts: each task ships one row per
    company it saw, so even a company on a third of all lines adds no skew.
    The share threshold sits between the reporting bounds (1.5% always in,
    0.5% always out).
    """
    names = history_scan(spark, data_dir).select(sql_initcap("company_name").alias("company_name")).where(
        F.col("company_name").isNotNull()
    )
    counts = names.groupBy("company_name").agg(F.count(F.lit(1)).alias("approx_lines"))
    total = names.select(F.count(F.lit(1))).scalar()
    return counts.where(F.col("approx_lines") >= F.lit(min_share) * total)


def audit_sample(
    spark: SparkSession,
    data_dir: str,
    params: RunParams = DEFAULT,
    fraction: float = 0.01,
    seed: int = 20260701,
    source: Star | None = None,
) -> DataFrame:
    """About ``fraction`` of silver jobs from every department, for review.

    Each job is drawn independently by a seeded hash of its id, so every
    department (NULL included) is sampled at the same rate, reruns give the
    same sample whatever the partitioning, and no job appears twice.
    """
    silver = (source or star(spark, data_dir, params, keys=())).silver
    scale = 1_000_000
    draw = F.pmod(F.xxhash64(F.col("job_id"), F.lit(seed)), F.lit(scale))
    return silver.where(draw < F.lit(int(fraction * scale))).select("job_id", "department", "title", "time_to_fill_days")


def requisition_groups(
    spark: SparkSession, data_dir: str, params: RunParams = DEFAULT, source: Star | None = None
) -> DataFrame:
    """Group jobs of one requisition: jobs sharing an internal job id or a
    posting URL without its query string are linked, transitively.

    The shared values act as keys of a bipartite graph, so a requisition
    number shared by thousands of postings adds one edge per posting rather
    than a pair per two postings.
    """
    silver = (source or star(spark, data_dir, params, keys=())).silver
    nodes = silver.select(F.col("job_id").alias("node"))
    edges = silver.select(
        F.col("job_id").alias("node"),
        F.explode(
            F.array(
                F.concat(F.lit("iid:"), F.col("internal_job_id").cast("string")),
                F.concat(F.lit("url:"), url_stem("absolute_url")),
            )
        ).alias("key"),
    )
    labels = connected_components(nodes, edges)
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, "component").select(
        F.col("node").alias("job_id"), F.col("component").alias("group_id"), "group_size"
    )


def requisition_fill_summary(
    spark: SparkSession, data_dir: str, params: RunParams = DEFAULT, source: Star | None = None
) -> DataFrame:
    """Per requisition group: postings, open and closed postings, first open
    and last close, and the time to fill the requisition counting reposts.

    ``requisition_fill_days`` runs from the group's first open date to its
    last close date in whole days. It is NULL while any posting is still open
    or when no posting has an open date. A group shared by a third of all
    jobs is reduced map-side like any other.
    """
    s = source or star(spark, data_dir, params, keys=())
    groups = requisition_groups(spark, data_dir, params, source=s)
    jobs = s.silver.select("job_id", "open_date", "close_date").join(groups, "job_id")
    summary = jobs.groupBy("group_id").agg(
        F.count(F.lit(1)).alias("n_postings"),
        F.count(F.when(F.col("close_date").isNull(), 1)).alias("n_open"),
        F.count("close_date").alias("n_closed"),
        F.min("open_date").alias("first_open_date"),
        F.max("close_date").alias("last_close_date"),
    )
    filled = (F.col("n_open") == 0) & F.col("first_open_date").isNotNull()
    return summary.withColumn(
        "requisition_fill_days",
        F.when(filled, F.timestamp_diff("DAY", F.col("first_open_date"), F.col("last_close_date")).cast("double")),
    )
