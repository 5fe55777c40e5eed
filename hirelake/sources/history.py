"""The history export: one row per CSV line, every field as text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hirelake.functions.text import na_to_null
from hirelake.operators.lineage import staged
from hirelake.schemas import HISTORY_FIELDS
from hirelake.sources.csv import csv_scan


def history_scan(raw: DataFrame) -> DataFrame:
    """Lines in file order with NA text turned into NULL.

    ``raw`` has ``line_no`` (file order) and the CSV fields as text; empty
    fields and NA tokens become NULL exactly as the export's CSV reader treats
    them, and all other text is kept unchanged (no trimming).
    """
    return raw.select(
        F.col("line_no").cast("long").alias("line_no"),
        *[na_to_null(F.col(c).cast("string")).alias(c) for c in HISTORY_FIELDS],
    )


def read_history_export(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """Read the export's CSV files as ``line_no`` and the fields as text.

    ``line_no`` numbers the records from 1 over all files in the order of their
    paths, headers aside. See :func:`csv_scan` for ``multi_line``.
    """
    rows = staged(csv_scan(spark, path, list(HISTORY_FIELDS), with_source_order=True, multi_line=multi_line), "history-export")
    rows = rows.select("*", "src_order.*").drop("src_order")
    # One row per file, or per split of a large file.
    splits = rows.groupBy("file", "split").agg(F.min("row").alias("first_row"), F.count(F.lit(1)).alias("n"))
    earlier = F.sum("n").over(Window.orderBy("file", "split")) - F.col("n")
    splits = splits.select("file", "split", (earlier - F.col("first_row") + 1).alias("shift"))
    line_no = F.col("row") + F.col("shift")
    return rows.join(splits, ["file", "split"]).select(line_no.alias("line_no"), *HISTORY_FIELDS)
