"""A fixed-size filter for keys that have a partner in another table.

One bit stands for every possible leading part of a hashed key. The filter
takes 2 MB however many keys it holds, so it can be sent to every task. It
lets some keys through without a partner, never the reverse, so a join must
follow.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.operators.lineage import staged

BITS = 24


def bit_filter(keys: DataFrame, column: str) -> np.ndarray:
    """Build the filter over a column of well-mixed 64-bit keys."""
    slot = F.shiftrightunsigned(column, 64 - BITS)
    bit = F.expr(f"shiftleft(1L, cast(shiftrightunsigned({column}, {64 - BITS}) & 63 as int))")
    found = keys.groupBy(F.shiftright(slot, 6).cast("int").alias("cell")).agg(F.bit_or(bit).alias("bits"))
    found = found.where("cell is not null").toPandas()
    cells = np.zeros(1 << (BITS - 6), np.int64)
    cells[found["cell"].to_numpy(dtype=np.int64)] = found["bits"].to_numpy(dtype=np.int64)
    return cells.view(np.uint64)


def may_match(cells: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which unsigned 64-bit keys can be among those of the filter."""
    slot = keys >> np.uint64(64 - BITS)
    return (cells[(slot >> np.uint64(6)).astype(np.int64)] >> (slot & np.uint64(63))) & np.uint64(1) == 1


def split_by_key(rows: DataFrame, key: F.Column, keys: DataFrame, column: str) -> tuple[DataFrame, DataFrame]:
    """Split rows into those that can have a partner among ``keys``, which a
    join must confirm, and those that surely have none. Long texts of rows
    without a partner are thus never shuffled."""
    cells = rows.sparkSession.sparkContext.broadcast(bit_filter(keys, column))

    @F.pandas_udf("boolean")
    def test(found: pd.Series) -> pd.Series:
        return pd.Series(may_match(cells.value, found.to_numpy(np.int64).view(np.uint64)))

    return rows.where(test(key)), rows.where(~test(key))


def without_ids(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """The documents whose ``doc_id`` is not among ``ids``. Documents without
    an id stay."""
    ids = staged(ids.select("doc_id").distinct(), "dropped-ids")
    maybe, kept = split_by_key(documents, F.xxhash64("doc_id"), ids.select(F.xxhash64("doc_id").alias("key")), "key")
    return maybe.join(ids, "doc_id", "left_anti").select(*documents.columns).union(kept)
