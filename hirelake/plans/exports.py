"""Exports of warehouse data: a partitioned fact table, the staging CSV of the
cleaned history, and bronze jobs in an external database."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.config import RunParams, prepare_session, scratch_dir
from hirelake.functions.dates import key_month, key_year
from hirelake.schemas import BRONZE, CLEAN_HISTORY, FACT, conform
from hirelake.sources.csv import csv_scan, csv_sink
from hirelake.sources.jdbc import jdbc_scan, jdbc_sink
from hirelake.sources.store import materialize_table
from hirelake.plans.warehouse import DEFAULT, bronze_rows, clean_history, star


def partitioned_fact(fact: DataFrame) -> DataFrame:
    """Fact rows with ``open_year`` and ``open_month`` from ``open_date_id``."""
    return fact.select(
        *FACT.fieldNames(),
        key_year("open_date_id").alias("open_year"),
        key_month("open_date_id").alias("open_month"),
    )


def partitioned_fact_export(
    spark: SparkSession, data_dir: str, params: RunParams = DEFAULT, root: str | None = None
) -> DataFrame:
    """Store the fact as ``gold.fact_jobs_by_month``, partitioned by the year and
    month a job opened, replacing earlier contents, and read it back.

    Rows are clustered by the partition columns before the write so each
    task writes few files, and large months are split over several tasks.
    Readers filtering on a month prune the rest.
    """
    rows = partitioned_fact(star(spark, data_dir, params).fact)
    clustered = rows.hint("rebalance", "open_year", "open_month")
    stored = materialize_table(clustered, "gold", "fact_jobs_by_month", root, partition_by=("open_year", "open_month"))
    return stored.select(*FACT.fieldNames(), F.col("open_year").cast("int"), F.col("open_month").cast("int"))


def export_history_csv(spark: SparkSession, data_dir: str, params: RunParams = DEFAULT, path: str | None = None) -> DataFrame:
    """Write the cleaned history as header CSV files, replacing earlier output,
    and read them back as text (empty fields read back as NULL)."""
    target = path or scratch_dir(spark, "history-csv")
    cleaned = clean_history(spark, data_dir, params)
    csv_sink(cleaned, target)
    return csv_scan(spark, target, CLEAN_HISTORY.fieldNames())


def export_bronze_jdbc(
    spark: SparkSession,
    data_dir: str,
    url: str,
    table: str = "jobs_raw",
    mode: str = "overwrite",
    properties: dict | None = None,
    params: RunParams = DEFAULT,
) -> DataFrame:
    """Write bronze jobs to ``table`` at ``url`` with declared column types and
    read the table back."""
    prepare_session(spark)
    bronze = conform(bronze_rows(spark, data_dir, params), BRONZE)
    jdbc_sink(bronze, url, table, mode, properties=properties)
    back = jdbc_scan(spark, url, table, properties)
    return back.select(*[F.col(f.name.upper()).cast(f.dataType).alias(f.name) for f in BRONZE.fields])
