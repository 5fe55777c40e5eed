"""Keeping one row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """Keep the first row of each key group in ``order``; NULL keys form one group.

    Planned as a window group limit: a partial top-1 runs before the shuffle,
    so even a key holding a third of all rows sends one row per map task.
    """
    rn = "__rn"
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rn, F.row_number().over(w)).where(F.col(rn) == 1).drop(rn)


def latest_by(df: DataFrame, key: str, order_cols: Sequence[str], extra_aggs: Sequence[Column] = ()) -> DataFrame:
    """One row per non-NULL ``key``: the row that is greatest comparing
    ``order_cols`` in order (NULL lowest, text in binary order).

    A single hash-partitioned aggregation with partial aggregation, so a hot
    key is reduced map-side before the shuffle.
    """
    cols = [c for c in df.columns]
    best = F.max(F.struct(*[F.col(c).alias(f"__o{i}") for i, c in enumerate(order_cols)], F.struct(*cols).alias("__row")))
    agg = df.where(F.col(key).isNotNull()).groupBy(key).agg(best.alias("__best"), *extra_aggs)
    extra_names = [a for a in agg.columns if a not in (key, "__best")]
    return agg.select(*[F.col(f"__best.__row.{c}").alias(c) for c in cols], *extra_names)


def merge_by_priority(sources: Sequence[DataFrame], key: str, order: Sequence[str]) -> DataFrame:
    """Stack ``sources`` by column name and keep one row per ``key``: the row
    of the earliest source, then the lowest ``order`` values within it. A
    winning row is taken whole. NULL keys form one group. Columns missing
    from a source are filled with NULL.
    """
    stacked = None
    for rank, df in enumerate(sources):
        tagged = df.withColumn("__src", F.lit(rank))
        stacked = tagged if stacked is None else stacked.unionByName(tagged, allowMissingColumns=True)
    return keep_first(stacked, [key], ["__src", *order]).drop("__src")
