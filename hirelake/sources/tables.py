"""Reading the landed input tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

INPUT_TABLES = ("history_rows", "feed_payloads", "job_boards", "landed_jobs")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one landed table stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(data_dir, name))


# Inputs read in fewer splits than this are small by construction (each split
# is at most one file block), so spreading them across the cores is cheap.
FEW_SPLITS = 16


def spread(df: DataFrame) -> DataFrame:
    """Spread an input that arrives in very few splits across the cores.

    A landed file with a single row group is read by one task; parsing large
    JSON bodies or title-casing text in that one task would leave the other
    cores idle. Only inputs with fewer than ``FEW_SPLITS`` splits are
    repartitioned; anything larger already runs in parallel and is never
    reshuffled.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    splits = df.rdd.getNumPartitions()
    if splits < min(cores, FEW_SPLITS):
        return df.repartition(cores)
    return df


def read_feed_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed API responses with wall-clock (UTC) timestamps."""
    df = spread(read_table(spark, data_dir, "feed_payloads"))
    return df.select(
        "payload_id",
        "board_id",
        F.col("fetched_at").cast("timestamp_ntz").alias("fetched_at"),
        F.col("landed_at").cast("timestamp_ntz").alias("landed_at"),
        F.col("http_status").cast("int").alias("http_status"),
        "body",
    )


def read_job_boards(spark: SparkSession, data_dir: str) -> DataFrame:
    df = read_table(spark, data_dir, "job_boards")
    return df.select(
        "board_id",
        "board_token",
        "default_company",
        "time_zone",
        F.col("created_at").cast("timestamp_ntz").alias("created_at"),
    )


def read_landed_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    from hirelake.schemas import BRONZE, conform

    return conform(read_table(spark, data_dir, "landed_jobs"), BRONZE)
