"""Header CSV files as written and read by the staging hop between steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

TIMESTAMP_TEXT = "yyyy-MM-dd HH:mm:ss"


def csv_sink(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with header CSV files, one per partition, no index.

    Fields holding a separator, quote or line break are quoted with doubled
    quotes; leading and trailing spaces are kept; timestamps are written as
    ``yyyy-MM-dd HH:mm:ss`` and NULL and empty text both as an empty field.
    """
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", "")
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampFormat", TIMESTAMP_TEXT)
        .option("timestampNTZFormat", TIMESTAMP_TEXT)
        .csv(path)
    )


def csv_scan(
    spark: SparkSession,
    path: str,
    columns: list[str],
    na_values: tuple[str, ...] = ("",),
    with_source_order: bool = False,
    multi_line: bool = True,
) -> DataFrame:
    """Read header CSV files with every field as text.

    Fields are bound by name through the header, which all files share. Missing
    trailing fields, empty fields and the ``na_values`` tokens become NULL.
    Quoted line breaks need ``multi_line``, with which one task reads a whole
    file; without it, large files are split.
    With ``with_source_order`` a ``src_order`` column records file order as
    (file path, split start, position within the split), so "first line"
    rules can be applied after the rows have been shuffled.
    """
    options = {
        "header": True,
        "quote": '"',
        "escape": '"',
        "multiLine": multi_line,
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
        "recursiveFileLookup": True,
    }
    # Spark binds a given schema by position, so it has to follow the header.
    header = spark.read.options(**options).csv(path).columns or columns
    schema = StructType([StructField(c, StringType(), True) for c in header])
    df = spark.read.options(**options, enforceSchema=False).schema(schema).csv(path)
    cols = [F.when(~F.col(c).isin(*na_values), F.col(c)).alias(c) for c in columns]
    if with_source_order:
        order = F.struct(
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.file_block_start").alias("split"),
            F.monotonically_increasing_id().alias("row"),
        )
        cols.append(order.alias("src_order"))
    return df.select(*cols)
