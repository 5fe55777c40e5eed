"""Cutting lineage with reliable checkpoints in the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from hirelake.config import checkpoint_root, scratch_dir


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in ``spark.checkpoint.dir`` and cut its lineage.

    Unlike a cache, the checkpoint survives the loss of the executors that
    computed it, and its partition layout is fixed, which the id assignment in
    :func:`hirelake.operators.ids.sequential_ids` relies on.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def staged(df: DataFrame, name: str) -> DataFrame:
    """Store ``df`` as Parquet in the shared checkpoint folder and read it back.

    The copy survives lost executors and is computed once. Later reads take
    only the columns they need, and the planner knows the table's real size
    when it chooses between a broadcast and a shuffle. Each call writes a new
    folder, which is kept because the returned frame reads it lazily.
    """
    path = scratch_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def checkpoint_with_counts(df: DataFrame, counts: dict) -> tuple[DataFrame, dict]:
    """Checkpoint ``df`` and, in the same pass, count the rows matching each
    named condition of ``counts`` (a dict of name -> boolean Column)."""
    from pyspark.sql import Observation
    from pyspark.sql import functions as F

    observation = Observation()
    observed = df.observe(observation, *[F.count_if(cond).alias(name) for name, cond in counts.items()])
    materialized = reliable_checkpoint(observed)
    values = observation.get
    return materialized, {name: int(values.get(name) or 0) for name in counts}
