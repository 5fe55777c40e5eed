"""The accumulated landed table: appends, upserts, latest state and type-2
versions of every job.

Plain Parquet tables have no MERGE, so an upsert writes the merged table to a
staging folder first and then replaces the table from it; a failure between
the two steps leaves the staging copy to retry from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hirelake.config import prepare_session
from hirelake.operators.dedup import latest_by
from hirelake.operators.lineage import reliable_checkpoint
from hirelake.schemas import BRONZE, BRONZE_COLUMNS, conform
from hirelake.sources.store import append_table, read_if_exists, replace_table
from hirelake.sources.tables import read_landed_jobs

TRACKED = ("title", "department", "location", "company_name", "open_date", "close_date")


def latest_state(landed: DataFrame) -> DataFrame:
    """One row per non-NULL job id: the row with the latest ``ingested_at``,
    ties between different rows going to the greatest row in column order
    (NULL lowest, text in binary order), plus load counts."""
    return latest_by(
        landed,
        "job_id",
        ["ingested_at", *BRONZE_COLUMNS],
        [F.count(F.lit(1)).alias("n_loads"), F.min("ingested_at").alias("first_ingested_at")],
    )


def latest_job_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current state of every job of the landed table, with its load counts."""
    prepare_session(spark)
    return latest_state(read_landed_jobs(spark, data_dir))


def versions(landed: DataFrame) -> DataFrame:
    """Type-2 versions: a new version starts whenever a tracked value differs
    from the previous load of the job (NULL equal to NULL)."""
    rows = landed.where(F.col("job_id").isNotNull())
    order = [F.col("ingested_at")] + [F.col(c).asc_nulls_first() for c in BRONZE_COLUMNS]
    w = Window.partitionBy("job_id").orderBy(*order)
    changed = F.lit(False)
    for c in TRACKED:
        changed = changed | ~F.col(c).eqNullSafe(F.lag(c).over(w))
    starts = rows.withColumn("__start", F.when(F.row_number().over(w) == 1, True).otherwise(changed))
    numbered = starts.withColumn(
        "version", F.sum(F.col("__start").cast("int")).over(w.rowsBetween(Window.unboundedPreceding, 0))
    )
    grouped = numbered.groupBy("job_id", "version").agg(
        F.min(F.struct(*TRACKED)).alias("__v"),
        F.min("ingested_at").alias("valid_from"),
        F.count(F.lit(1)).alias("n_loads"),
    )
    nxt = Window.partitionBy("job_id").orderBy("version")
    out = grouped.withColumn("valid_to", F.lead("valid_from").over(nxt))
    return out.select(
        "job_id",
        F.col("version").cast("int"),
        *[F.col(f"__v.{c}").alias(c) for c in TRACKED],
        "valid_from",
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
        "n_loads",
    )


def job_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type-2 history of every landed job."""
    prepare_session(spark)
    return versions(read_landed_jobs(spark, data_dir))


def append_batch(batch: DataFrame, table_path: str) -> DataFrame:
    """Append every batch row to the landed table, duplicates kept, and return
    the table afterwards."""
    append_table(conform(batch, BRONZE), table_path)
    return batch.sparkSession.read.parquet(table_path)


def append_new_keys(batch: DataFrame, table_path: str) -> DataFrame:
    """Append only batch rows whose job id the landed table has never held.

    The new rows are checkpointed before the append so the result is exactly
    what was appended, and a rerun right after finds nothing new.
    """
    spark = batch.sparkSession
    existing = read_if_exists(spark, table_path, BRONZE)
    new = conform(batch, BRONZE).where(F.col("job_id").isNotNull())
    if existing is not None:
        new = new.join(existing.select("job_id").where(F.col("job_id").isNotNull()).distinct(), "job_id", "left_anti")
    new = reliable_checkpoint(new)
    append_table(new, table_path)
    return new


def upsert(batch: DataFrame, table_path: str) -> DataFrame:
    """Merge the batch into the landed table: one row per non-NULL job id, the
    batch row when the batch has the id, else the table's latest row. The
    merged table replaces the landed table and is returned."""
    spark = batch.sparkSession
    existing = read_if_exists(spark, table_path, BRONZE)
    incoming = conform(batch, BRONZE).where(F.col("job_id").isNotNull())
    merged = incoming
    if existing is not None:
        kept = latest_state(existing).select(*BRONZE_COLUMNS).join(incoming.select("job_id"), "job_id", "left_anti")
        merged = incoming.unionByName(kept)
    replace_table(merged, table_path)
    return spark.read.parquet(table_path)
