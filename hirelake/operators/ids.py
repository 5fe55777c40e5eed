"""Dense surrogate keys numbered in sort order, without a single-task window."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.operators.lineage import reliable_checkpoint

_ROW_BITS = 33  # monotonically_increasing_id packs (partition << 33) + row


def sequential_ids_by(df: DataFrame, group_col: str, order_col: str, id_col: str) -> tuple[DataFrame, dict]:
    """Number the rows of each ``group_col`` group 1..n in ascending
    ``order_col`` (binary order for text).

    Rows are range-partitioned on (group, order) and sorted within
    partitions, so no task sorts more than its own range. A reliable
    checkpoint fixes that layout. Then each (partition, group) block's size
    and first row give its offset. Only those block statistics reach the
    driver (one row per partition and group), and the offsets table built
    from them is broadcast. Returns the numbered rows and each group's count.
    """
    ranged = df.repartitionByRange(group_col, order_col).sortWithinPartitions(group_col, order_col)
    tagged = reliable_checkpoint(ranged.withColumn("__mid", F.monotonically_increasing_id()))
    tagged = tagged.withColumn("__part", F.shiftright("__mid", _ROW_BITS)).withColumn(
        "__row", F.col("__mid").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    )
    blocks = (
        tagged.groupBy("__part", group_col)
        .agg(F.count(F.lit(1)).alias("__n"), F.min("__row").alias("__first"))
        .collect()
    )
    totals: dict = {}
    offsets = []
    for b in sorted(blocks, key=lambda r: int(r["__part"])):
        group = b[group_col]
        start = totals.get(group, 0)
        offsets.append((group, int(b["__part"]), start - int(b["__first"])))
        totals[group] = start + int(b["__n"])
    spark = df.sparkSession
    group_type = df.schema[group_col].dataType.simpleString()
    offsets_df = spark.createDataFrame(offsets, f"{group_col} {group_type}, __part long, __shift long")
    numbered = tagged.join(F.broadcast(offsets_df), [group_col, "__part"]).select(
        (F.col("__shift") + F.col("__row") + 1).cast("long").alias(id_col),
        *[c for c in df.columns],
    )
    return numbered, totals


def sequential_ids(df: DataFrame, order_col: str, id_col: str) -> tuple[DataFrame, int]:
    """Number the rows of ``df`` 1..n in ascending ``order_col``; returns the
    numbered rows and their count."""
    grouped = df.withColumn("__group", F.lit(0))
    numbered, totals = sequential_ids_by(grouped, "__group", order_col, id_col)
    return numbered.drop("__group"), totals.get(0, 0)
