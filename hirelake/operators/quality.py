"""Declarative data tests: not-null and uniqueness."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows where ``column`` is NULL; the test passes when none come back."""
    return df.where(F.col(column).isNull())


def check_unique(df: DataFrame, column: str, count_name: str = "n_rows") -> DataFrame:
    """Each non-NULL value held by more than one row, with its row count."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias(count_name))
        .where(F.col(count_name) > 1)
    )


def test_results(df: DataFrame, table_name: str, column: str, tests: tuple[str, ...]) -> DataFrame:
    """One row per requested test with its failure count, from one grouped pass.

    ``not_null`` counts NULL rows; ``unique`` counts distinct non-NULL values
    held by more than one row.
    """
    per_value = df.groupBy(column).agg(F.count(F.lit(1)).alias("__n"))
    totals = per_value.agg(
        F.coalesce(F.sum(F.when(F.col(column).isNull(), F.col("__n"))), F.lit(0)).cast("long").alias("not_null"),
        F.count(F.when(F.col(column).isNotNull() & (F.col("__n") > 1), 1)).cast("long").alias("unique"),
    )
    rows = [
        totals.select(
            F.lit(table_name).alias("table_name"),
            F.lit(column).alias("column_name"),
            F.lit(t).alias("test_name"),
            F.col(t).alias("failures"),
        )
        for t in tests
    ]
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out.withColumn("passed", F.col("failures") == 0)
