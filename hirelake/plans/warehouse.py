"""Entry points of the daily load, each taking ``(spark, data_dir)``.

``data_dir`` holds the landed tables as ``<name>.parquet``: ``history_rows``
(the history export), ``feed_payloads`` (landed listing-API responses),
``job_boards`` (the board registry) and ``landed_jobs`` (bronze rows of
earlier daily loads). Jobs that store a table write it under the session's
warehouse folder and return the stored table read back.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from hirelake.config import RunParams, prepare_session
from hirelake.operators.lineage import staged
from hirelake.plans.ingest import clean_history_rows, current_jobs, merge_bronze, silver_jobs
from hirelake.plans.star import NAME_DIMENSIONS, Star, build_star, calendar_bounds, calendar_dimension
from hirelake.schemas import BRONZE, CLEAN_HISTORY, CURRENT_JOBS, DIM_DATE, SILVER, conform
from hirelake.sources.feed import job_elements, parse_payloads
from hirelake.sources.history import history_scan as scan_history_rows
from hirelake.sources.history import read_history_export
from hirelake.sources.store import materialize_table, materialize_view
from hirelake.sources.tables import read_feed_payloads, read_job_boards, read_table, spread

DEFAULT = RunParams()
LOG = logging.getLogger("hirelake.warehouse")


def history_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The history export in file order, NA text as NULL, all fields as text."""
    prepare_session(spark)
    return scan_history_rows(spread(read_table(spark, data_dir, "history_rows")))


def clean_history(spark: SparkSession, data_dir: str, params: RunParams = DEFAULT) -> DataFrame:
    """The cleaned history export: typed dates, the first line per job id,
    incomplete lines dropped, department and location standardised, batch stamp."""
    prepare_session(spark)
    return conform(clean_history_rows(history_scan(spark, data_dir), params), CLEAN_HISTORY)


def clean_history_export(spark: SparkSession, path: str, params: RunParams = DEFAULT, multi_line: bool = True) -> DataFrame:
    """Clean the history straight from its CSV export under ``path``.

    As :func:`clean_history`, with ``record_no``, the record's position in the
    export. The numbers of records read and kept are logged.
    """
    prepare_session(spark)
    scan = scan_history_rows(read_history_export(spark, path, multi_line))
    read, kept = Observation("records_read"), Observation("records_kept")
    cleaned = clean_history_rows(scan.observe(read, F.count(F.lit(1)).alias("n")), params)
    cleaned = conform(cleaned, CLEAN_HISTORY).withColumnRenamed("line_no", "record_no")
    cleaned = staged(cleaned.observe(kept, F.count(F.lit(1)).alias("n")), "clean-history-export")
    LOG.info("history records read %s, kept %s", read.get.get("n"), kept.get.get("n"))
    return cleaned


def feed_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every job element of every parsed payload, with payload, board and position."""
    prepare_session(spark)
    elements = job_elements(parse_payloads(read_feed_payloads(spark, data_dir)))
    return elements.select(
        F.col("payload_id").cast("long").alias("payload_id"),
        F.col("board_id").cast("long").alias("board_id"),
        "fetched_at",
        "position",
        F.col("id").cast("string").alias("job_id"),
        F.col("internal_job_id").cast("long").alias("internal_job_id"),
        "title",
        "first_published",
        F.transform("departments", lambda d: d.getField("name")).alias("department_names"),
        F.col("location").getField("name").alias("location_name"),
        "has_company_key",
        "company_name",
    )


def _current_jobs(spark: SparkSession, data_dir: str, params: RunParams) -> DataFrame:
    return current_jobs(read_feed_payloads(spark, data_dir), read_job_boards(spark, data_dir), params)


def ingest_current_jobs(spark: SparkSession, data_dir: str, params: RunParams = DEFAULT) -> DataFrame:
    """Each board's current listing as one row per listed job."""
    prepare_session(spark)
    return conform(_current_jobs(spark, data_dir, params), CURRENT_JOBS)


def bronze_rows(spark: SparkSession, data_dir: str, params: RunParams = DEFAULT) -> DataFrame:
    """Merged, typed bronze rows, not stored."""
    prepare_session(spark)
    current = _current_jobs(spark, data_dir, params)
    cleaned = clean_history_rows(history_scan(spark, data_dir), params)
    return merge_bronze(current, cleaned)


def silver_rows(spark: SparkSession, data_dir: str, params: RunParams = DEFAULT) -> DataFrame:
    """Silver rows (bronze rows with a job id, time to fill and the missing-open-date flag), not stored."""
    return conform(silver_jobs(bronze_rows(spark, data_dir, params), params), SILVER)


def star(
    spark: SparkSession,
    data_dir: str,
    params: RunParams = DEFAULT,
    normalize_all_keys: bool = False,
    keys: tuple[str, ...] = tuple(NAME_DIMENSIONS),
) -> Star:
    """Build silver, the dimensions in ``keys`` and the fact for analysis,
    without storing them. With all dimensions, the returned ``Star`` serves
    every report as its ``source``."""
    return build_star(silver_rows(spark, data_dir, params), params, normalize_all_keys, keys)


def load_bronze(spark: SparkSession, data_dir: str, params: RunParams = DEFAULT, root: str | None = None) -> DataFrame:
    """Replace ``bronze.jobs_raw`` with today's merged feed and history."""
    return materialize_table(conform(bronze_rows(spark, data_dir, params), BRONZE), "bronze", "jobs_raw", root)


def build_silver(spark: SparkSession, data_dir: str, params: RunParams = DEFAULT, root: str | None = None) -> DataFrame:
    """Write ``silver.jobs_silver``."""
    return materialize_table(silver_rows(spark, data_dir, params), "silver", "jobs_silver", root)


def _dimension(spark, data_dir, key: str, table: str, params: RunParams, root) -> DataFrame:
    s = star(spark, data_dir, params, keys=(key,))
    return materialize_table(s.dim(key), "gold", table, root)


def dim_company(spark: SparkSession, data_dir: str, params: RunParams = DEFAULT, root: str | None = None) -> DataFrame:
    """Write ``gold.dim_company``: normalised company names numbered in name order."""
    return _dimension(spark, data_dir, "company", "dim_company", params, root)


def dim_department(spark: SparkSession, data_dir: str, params: RunParams = DEFAULT, root: str | None = None) -> DataFrame:
    """Write ``gold.dim_department``."""
    return _dimension(spark, data_dir, "department", "dim_department", params, root)


def dim_location(spark: SparkSession, data_dir: str, params: RunParams = DEFAULT, root: str | None = None) -> DataFrame:
    """Write ``gold.dim_location``."""
    return _dimension(spark, data_dir, "location", "dim_location", params, root)


def dim_title(spark: SparkSession, data_dir: str, params: RunParams = DEFAULT, root: str | None = None) -> DataFrame:
    """Write ``gold.dim_title``."""
    return _dimension(spark, data_dir, "title", "dim_title", params, root)


def dim_date(spark: SparkSession, data_dir: str, params: RunParams = DEFAULT, root: str | None = None) -> DataFrame:
    """Write ``gold.dim_date``, one row per day of the jobs' span, in date order."""
    silver = silver_rows(spark, data_dir, params)
    stored = materialize_table(calendar_dimension(silver, params), "gold", "dim_date", root)
    return stored.orderBy("date_id")


def fiscal_calendar_july(spark: SparkSession, data_dir: str, params: RunParams = DEFAULT) -> DataFrame:
    """The calendar with fiscal years starting on 1 July, named by their end year."""
    silver = silver_rows(spark, data_dir, params)
    return calendar_dimension(silver, params, fiscal_start_month=7)


def date_bounds(spark: SparkSession, data_dir: str, params: RunParams = DEFAULT) -> DataFrame:
    """The calendar's first and last day and its length in days."""
    bounds = calendar_bounds(silver_rows(spark, data_dir, params), params)
    span = F.when(
        F.col("first_day").isNotNull() & F.col("last_day").isNotNull() & (F.col("last_day") >= F.col("first_day")),
        F.datediff("last_day", "first_day") + 1,
    ).otherwise(0)
    return bounds.select("first_day", "last_day", span.cast("long").alias("n_days"))


def fact_jobs(spark: SparkSession, data_dir: str, params: RunParams = DEFAULT, root: str | None = None) -> DataFrame:
    """Write ``gold.fact_jobs``."""
    return materialize_table(star(spark, data_dir, params).fact, "gold", "fact_jobs", root)


def fact_jobs_normalized(spark: SparkSession, data_dir: str, params: RunParams = DEFAULT) -> DataFrame:
    """The fact with department and location also matched after normalisation."""
    return star(spark, data_dir, params, normalize_all_keys=True).fact


def fact_with_dates(spark: SparkSession, data_dir: str, params: RunParams = DEFAULT) -> DataFrame:
    """Fact rows with calendar attributes of their open and close dates."""
    s = star(spark, data_dir, params)
    return join_date_roles(s.fact, s.dim_date)


def join_date_roles(fact: DataFrame, calendar: DataFrame) -> DataFrame:
    """Join the calendar twice, as open date and as close date.

    The calendar holds one row per day of a bounded span, so both sides are
    broadcast; a key outside the span gives NULL attributes.
    """
    attrs = ("calendar_year", "calendar_month", "month_name", "is_weekend")
    out = fact
    for role in ("open", "close"):
        side = calendar.select(
            F.col("date_id").alias(f"{role}_date_id"), *[F.col(a).alias(f"{role}_{a}") for a in attrs]
        )
        out = out.join(F.broadcast(side), f"{role}_date_id", "left")
    return out.select(*fact.columns, *[f"{r}_{a}" for r in ("open", "close") for a in attrs])


def store_layers(
    jobs: DataFrame, params: RunParams, store: Callable[[DataFrame, str, str], DataFrame], known: DataFrame | None = None
) -> None:
    """Derive silver, the dimensions, the calendar and the fact from bronze rows.

    ``store(df, layer, name)`` keeps each table and returns it read back; the next
    one derives from that. ``known`` names keep their ids.
    """
    silver = store(conform(silver_jobs(jobs, params), SILVER), "silver", "jobs_silver")
    s = build_star(silver, params, stored=True, known=known)
    for key in NAME_DIMENSIONS:
        store(s.dim(key), "gold", f"dim_{key}")
    store(conform(s.dim_date, DIM_DATE), "gold", "dim_date")
    store(s.fact, "gold", "fact_jobs")


def build_warehouse(
    spark: SparkSession, data_dir: str, params: RunParams = DEFAULT, root: str | None = None, register: bool = True
) -> DataFrame:
    """Daily full refresh: bronze, silver, five dimensions and the fact, stored.

    Each step reads the table the previous step stored, so lineage is cut at
    every layer and a failure stops the run before any later table is touched.
    Returns one row per stored table with its row count.
    """
    prepare_session(spark)
    counts: list[tuple[str, int]] = []

    def store(df: DataFrame, layer: str, name: str) -> DataFrame:
        stored = materialize_table(df, layer, name, root, register=register)
        counts.append((f"{layer}.{name}", stored.count()))
        return stored

    # Lines read and kept by the history cleaning, and listings flattened,
    # are counted while bronze is written, for the run log.
    read_obs, kept_obs, listed_obs = Observation("lines_read"), Observation("lines_kept"), Observation("listings")
    scan = history_scan(spark, data_dir).observe(read_obs, F.count(F.lit(1)).alias("n"))
    cleaned = clean_history_rows(scan, params).observe(kept_obs, F.count(F.lit(1)).alias("n"))
    current = _current_jobs(spark, data_dir, params).observe(listed_obs, F.count(F.lit(1)).alias("n"))
    bronze = store(conform(merge_bronze(current, cleaned), BRONZE), "bronze", "jobs_raw")
    LOG.info(
        "history lines read %s, kept %s; current listings %s",
        read_obs.get.get("n"),
        kept_obs.get.get("n"),
        listed_obs.get.get("n"),
    )
    store_layers(bronze, params, store)
    return spark.createDataFrame(counts, "table_name string, row_count long")


# A date key is a yyyymmdd integer.
JOB_DETAILS = """SELECT f.job_id, t.title_name, d.dept_name, l.loc_name, c.company_name,
  make_date(f.open_date_id div 10000, f.open_date_id div 100 % 100, f.open_date_id % 100) AS open_date,
  make_date(f.close_date_id div 10000, f.close_date_id div 100 % 100, f.close_date_id % 100) AS close_date,
  f.job_status, f.time_to_fill_days, f.duration_days
FROM gold.fact_jobs f
LEFT JOIN gold.dim_title t ON f.title_id = t.title_id
LEFT JOIN gold.dim_department d ON f.dept_id = d.dept_id
LEFT JOIN gold.dim_location l ON f.loc_id = l.loc_id
LEFT JOIN gold.dim_company c ON f.company_id = c.company_id"""


def job_details_view(spark: SparkSession, data_dir: str, params: RunParams = DEFAULT, root: str | None = None) -> DataFrame:
    """Build the warehouse and the view ``gold.job_details``, which shows the
    fact with names and dates in place of keys and follows later rebuilds."""
    build_warehouse(spark, data_dir, params, root)
    return materialize_view(spark, JOB_DETAILS, "gold", "job_details")
