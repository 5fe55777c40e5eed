"""Writing bronze jobs to an external relational database over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Declared column types of the database table, in Spark DDL that each JDBC
# dialect maps to its own types: double precision and timestamps. Text
# columns take the dialect's variable-length text type (TEXT, CLOB, ...), which
# also binds NULL strings correctly on every dialect.
BRONZE_COLUMN_TYPES = "internal_job_id DOUBLE, open_date TIMESTAMP, close_date TIMESTAMP, ingested_at TIMESTAMP"


def jdbc_sink(
    df: DataFrame,
    url: str,
    table: str,
    mode: str = "overwrite",
    column_types: str = BRONZE_COLUMN_TYPES,
    properties: dict | None = None,
) -> None:
    """Write ``df`` to ``table``. ``overwrite`` drops and recreates the table
    with ``column_types``; ``append`` adds the rows and keeps duplicates.
    Credentials travel in ``properties`` and are never stored with the data."""
    if mode not in ("overwrite", "append"):
        raise ValueError(f"unsupported mode {mode!r}; use 'overwrite' or 'append'")
    writer = df.write.mode(mode).option("createTableColumnTypes", column_types)
    if mode == "overwrite":
        writer = writer.option("truncate", False)
    writer.jdbc(url, table, mode=mode, properties=dict(properties or {}))


def jdbc_scan(spark: SparkSession, url: str, table: str, properties: dict | None = None) -> DataFrame:
    """Read a database table; TIMESTAMP columns come back without a time zone."""
    return (
        spark.read.format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .option("preferTimestampNTZ", True)
        .options(**dict(properties or {}))
        .load()
    )
