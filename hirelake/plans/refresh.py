"""Daily changes to a warehouse that exists: a refresh that keeps stored keys
valid, and a comparison that shows what a refresh changes."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.config import RunParams, prepare_session, warehouse_root
from hirelake.operators.lineage import staged
from hirelake.plans.landed import latest_state
from hirelake.plans.star import NAME_DIMENSIONS
from hirelake.plans.warehouse import DEFAULT, bronze_rows, store_layers
from hirelake.schemas import BRONZE, BRONZE_COLUMNS, conform
from hirelake.sources.store import layer_path, materialize_table
from hirelake.sources.tables import read_landed_jobs

COMPARED = tuple(c for c in BRONZE_COLUMNS if c not in ("job_id", "ingested_at"))


def start_warehouse(jobs: DataFrame, params: RunParams = DEFAULT, root: str | None = None) -> DataFrame:
    """Store a first warehouse over ``jobs`` (bronze rows, one per job id) and
    return its fact. Names are numbered in order."""
    return _store(conform(jobs, BRONZE), params, root or warehouse_root(jobs.sparkSession), None)


def refresh_warehouse(batch: DataFrame, params: RunParams = DEFAULT, root: str | None = None) -> DataFrame:
    """Merge a batch of bronze rows into the stored warehouse and return its fact.

    A job in the batch takes the whole batch row; all others stay, and open ones
    age to ``params.as_of``. Names that a dimension lacks get its next free ids and
    no stored id ever changes, so keys held elsewhere stay valid. The same batch
    changes nothing when it runs again, also after a run that failed half-way.
    """
    spark = batch.sparkSession
    root = root or warehouse_root(spark)
    incoming = staged(conform(batch, BRONZE).where("job_id is not null"), "refresh-batch")
    stored = spark.read.parquet(layer_path(root, "silver", "jobs_silver")).select(*BRONZE_COLUMNS)
    merged = incoming.unionByName(stored.join(incoming.select("job_id"), "job_id", "left_anti"))
    return _store(merged, params, root, stored_names(spark, root))


def stored_names(spark: SparkSession, root: str) -> DataFrame:
    """The names of all four dimensions with their ids."""
    tables = [
        spark.read.parquet(layer_path(root, "gold", f"dim_{field}")).select(F.lit(field).alias("field"), F.col(name).alias("name"), F.col(key).alias("id"))
        for field, (_, key, name) in NAME_DIMENSIONS.items()
    ]
    return reduce(DataFrame.unionByName, tables)


def _store(jobs: DataFrame, params: RunParams, root: str, known: DataFrame | None) -> DataFrame:
    store_layers(jobs, params, lambda df, layer, name: materialize_table(df, layer, name, root), known)
    return jobs.sparkSession.read.parquet(layer_path(root, "gold", "fact_jobs"))


def state_diff(old: DataFrame, new: DataFrame) -> DataFrame:
    """Compare two tables of bronze rows, one per job id, job by job.

    Returns a row for each job that is ``added``, ``forgotten`` or ``changed``, with
    the names of the columns that differ. Text compares exactly, dates by day, as
    most sources only know the day, and NULL equals NULL. ``reopened`` marks changed
    jobs that lost their close date. Rows without a job id are left out.
    """
    value = lambda c: F.col(c).cast("date") if c.endswith("_date") else F.col(c)
    side = lambda df, name: df.where("job_id is not null").select("job_id", F.struct(*[value(c).alias(c) for c in COMPARED]).alias(name))
    both = side(old, "old").join(side(new, "new"), "job_id", "full")
    differing = [F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), c) for c in COMPARED]
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "forgotten").otherwise("changed")
    columns = F.when(change == "changed", F.array_compact(F.array(*differing))).otherwise(F.array().cast("array<string>"))
    rows = both.select("job_id", change.alias("change"), columns.alias("changed_columns"), "old", "new")
    reopened = (F.col("change") == "changed") & F.col("old.close_date").isNotNull() & F.col("new.close_date").isNull()
    rows = rows.where((F.col("change") != "changed") | (F.size("changed_columns") > 0))
    return rows.select("job_id", "change", "changed_columns", reopened.alias("reopened"))


def refresh_diff(spark: SparkSession, data_dir: str, params: RunParams = DEFAULT) -> DataFrame:
    """What today's bronze rows change against each job's last loaded state."""
    prepare_session(spark)
    return state_diff(latest_state(read_landed_jobs(spark, data_dir)), bronze_rows(spark, data_dir, params))
