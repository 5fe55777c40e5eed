"""Run parameters and session preparation shared by every job."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession

# The pinned clock of the reproducible daily run: reports built with the
# defaults are stable from one day to the next. Pass other values for a live run.
DEFAULT_AS_OF = dt.date(2026, 7, 1)
DEFAULT_AT = dt.datetime(2026, 7, 1, 6, 0, 0)


@dataclass(frozen=True)
class RunParams:
    """Clock values resolved once per run and passed down as literals.

    ``as_of`` is the day whose midnight counts as "today" for open jobs;
    ``at`` is the batch stamp written to ``ingested_at`` and the cut-off for
    the feed's current listing.
    """

    as_of: dt.date = DEFAULT_AS_OF
    at: dt.datetime = DEFAULT_AT
    max_broadcast_rows: int = 1_000_000

    @property
    def today(self) -> dt.datetime:
        return dt.datetime.combine(self.as_of, dt.time())


def prepare_session(spark: SparkSession) -> SparkSession:
    """Pin the session clock to UTC, accept JSON objects that repeat a key, and
    make sure checkpoints have a home.

    Every timestamp in the warehouse is a UTC wall-clock value, and parsing of
    offsets such as ``+02:00`` converts through the session time zone.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    checkpoint_root(spark)
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder named by ``spark.checkpoint.dir``.

    The folder must be on storage every executor can reach. Only a local-mode
    session without the setting gets a fresh private folder of its own.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not configured:
        if not _is_local(spark):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at shared storage "
                "(HDFS, S3, ...) reachable by every executor"
            )
        configured = tempfile.mkdtemp(prefix="hirelake-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_dir(spark: SparkSession, *parts: str, unique: bool = True) -> str:
    """A folder for intermediate tables under the shared checkpoint root."""
    root = checkpoint_root(spark).rstrip("/")
    pieces = ["hirelake", *parts]
    if unique:
        pieces.append(uuid.uuid4().hex)
    return "/".join([root, *pieces])


def warehouse_root(spark: SparkSession) -> str:
    """Default home of stored layers: the session's ``spark.sql.warehouse.dir``."""
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


# Session settings for large runs, applied only where the cluster leaves them
# unset: adaptive execution coalesces small shuffle partitions and splits
# skewed ones, and partitions aim at a few hundred megabytes each.
SCALE_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256MB",
    "spark.sql.files.maxPartitionBytes": "256MB",
    "spark.sql.session.timeZone": "UTC",
}


def apply_scale_defaults(spark: SparkSession) -> dict:
    """Set each of ``SCALE_DEFAULTS`` the session does not already set; returns
    what was set."""
    applied = {}
    for key, value in SCALE_DEFAULTS.items():
        if spark.conf.get(key, None) is None or key == "spark.sql.session.timeZone":
            spark.conf.set(key, value)
            applied[key] = value
    return applied
