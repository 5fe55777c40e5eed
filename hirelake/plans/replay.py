"""Jobs over every payload that ever landed: the daily loads of past days, a job
table that closes feed jobs when they leave their board's listing, and the log
of changes from each listing to the next."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hirelake.config import RunParams, prepare_session, warehouse_root
from hirelake.functions.dates import ntz, whole_days
from hirelake.functions.text import na_to_null
from hirelake.operators.lineage import staged
from hirelake.plans.feed_reports import listing_times
from hirelake.plans.ingest import clean_history_rows, flatten_jobs, typed_bronze
from hirelake.plans.warehouse import DEFAULT, history_scan
from hirelake.schemas import BRONZE_COLUMNS, CURRENT_JOBS
from hirelake.sources.feed import element_rows, explode_elements, is_valid, parse_payloads, typed_payloads
from hirelake.sources.store import layer_path, materialize_table, read_if_exists, register_table, replace_table
from hirelake.sources.tables import read_feed_payloads, read_job_boards

# What an employer can edit in a listed job, in the order changes name it.
LISTED_FIELDS = ("internal_job_id", "absolute_url", "title", "department", "location", "company_name", "open_date")


def _valid_payloads(spark: SparkSession, data_dir: str, at: dt.datetime) -> DataFrame:
    """All valid payloads fetched up to ``at``, parsed once and stored typed."""
    prepare_session(spark)
    fetched = read_feed_payloads(spark, data_dir).where(F.col("fetched_at") <= ntz(at))
    return staged(typed_payloads(parse_payloads(fetched)).where(is_valid()), "valid-payloads")


def listing_days(payloads: DataFrame, first: dt.date | None, at: dt.datetime) -> DataFrame:
    """The payload that each board's load used on every day (``load_date``) from
    ``first``, or the earliest fetch, to the day of ``at``.

    A load runs at the time of day of ``at`` and uses the board's latest payload
    fetched by then. Each payload thus covers the days up to the one before its
    successor's first.
    """
    since_midnight = F.expr(f"INTERVAL '{(at - dt.datetime.combine(at.date(), dt.time())).total_seconds():.6f}' SECOND")
    # The first load at or after the fetch.
    load_day = F.to_date(F.col("fetched_at") - since_midnight + F.expr("INTERVAL 1 DAY") - F.expr("INTERVAL '0.000001' SECOND"))
    latest = F.max(F.struct("fetched_at", "payload_id")).alias("latest")
    used = payloads.select("board_id", "fetched_at", "payload_id", load_day.alias("low")).groupBy("board_id", "low").agg(latest)
    following = F.lead("low").over(Window.partitionBy("board_id").orderBy("low"))
    high = F.coalesce(F.date_sub(following, 1), F.lit(at.date()))
    low = F.greatest("low", F.lit(first)) if first else F.col("low")
    spans = used.select(F.col("latest.payload_id").alias("payload_id"), low.alias("low"), high.alias("high")).where("low <= high")
    return spans.select("payload_id", F.explode(F.sequence("low", "high")).alias("load_date"))


def backfill_daily_loads(
    spark: SparkSession,
    data_dir: str,
    params: RunParams = DEFAULT,
    first: dt.date | None = None,
    root: str | None = None,
) -> DataFrame:
    """Replay the feed load of every past day into ``bronze.daily_loads``.

    Each day holds the listings that a load at that day's run time would have
    seen, however late they landed. With ``first``, only the days from there to
    the day of ``params.at`` are replaced; all others stay as they are. Returns
    the whole stored table.
    """
    payloads = _valid_payloads(spark, data_dir, params.at)
    boards = read_job_boards(spark, data_dir)
    jobs = flatten_jobs(explode_elements(payloads), boards, params.at, boards.count(), params.max_broadcast_rows)
    days = listing_days(payloads, first, params.at)
    loads = jobs.join(days, "payload_id")
    loaded_at = F.col("load_date").cast("timestamp_ntz") + (ntz(params.at) - ntz(params.at.date()))
    loads = loads.withColumn("ingested_at", loaded_at)
    age = whole_days("fetched_at", "ingested_at").cast("int").alias("listing_age_days")
    listed = [c for c in CURRENT_JOBS.fieldNames() if c not in ("payload_id", "position")]
    rows = loads.select("load_date", "payload_id", "position", "board_id", age, *listed)
    clustered = rows.hint("rebalance", "load_date")
    if first is None:
        stored = materialize_table(clustered, "bronze", "daily_loads", root, partition_by=("load_date",))
    else:
        path = layer_path(root or warehouse_root(spark), "bronze", "daily_loads")
        with_jobs = payloads.where("size(elements) > 0").select("payload_id").join(days, "payload_id").select("load_date")
        before = read_if_exists(spark, path)
        in_range = F.col("load_date").between(F.lit(first), F.lit(params.at.date()))
        if before is None or before.where(in_range).join(with_jobs, "load_date", "left_anti").isEmpty():
            writer = clustered.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            writer.partitionBy("load_date").parquet(path)
        else:  # An overwrite of partitions can't clear a day that lost all its jobs.
            kept = before.where(~in_range).select(*rows.columns)
            replace_table(kept.unionByName(rows).hint("rebalance", "load_date"), path, ("load_date",))
        register_table(spark, "bronze", "daily_loads", path)
        stored = spark.read.parquet(path)
    return stored.select(*rows.columns)


def build_lifetime_jobs(spark: SparkSession, data_dir: str, params: RunParams = DEFAULT, root: str | None = None) -> DataFrame:
    """Write ``bronze.jobs_lifetime``: every job that the feed or the history
    ever had.

    A feed job keeps its last listed state. It is open while its board still
    lists it; then it takes the history's close date, or else the time of the
    first fetch without it. ``close_source`` tells which.
    """
    payloads = _valid_payloads(spark, data_dir, params.at)
    boards = read_job_boards(spark, data_dir)
    jobs = flatten_jobs(element_rows(payloads), boards, params.at, boards.count(), params.max_broadcast_rows)
    order = F.struct("fetched_at", "payload_id", -F.col("position"))
    last = jobs.where("job_id is not null").groupBy("job_id").agg(F.max_by(F.struct(*jobs.columns), order).alias("last")).select("last.*")
    successors = listing_times(payloads.select("payload_id", "board_id", "fetched_at").distinct()).select("payload_id", "next_payload_at")
    feed = last.join(successors, "payload_id").select(*typed_bronze(), "next_payload_at", F.lit(True).alias("in_feed"))
    history = clean_history_rows(history_scan(spark, data_dir), params).withColumn("job_id", na_to_null("job_id"))
    history = history.where("job_id is not null").select(*typed_bronze())
    both = feed.alias("f").join(history.alias("h"), "job_id", "full")
    in_feed, delisted = F.col("in_feed").isNotNull(), F.col("next_payload_at").isNotNull()
    closed = F.when(in_feed & ~delisted, None).otherwise(F.coalesce("h.close_date", "next_payload_at"))
    source = F.when(closed.isNotNull(), F.when(F.col("h.close_date").isNotNull(), "history").otherwise("feed"))
    kept = {c: F.when(in_feed, F.col(f"f.{c}")).otherwise(F.col(f"h.{c}")) for c in BRONZE_COLUMNS[1:]} | {"close_date": closed}
    rows = both.select("job_id", *[c.alias(name) for name, c in kept.items()], source.alias("close_source"))
    return materialize_table(rows, "bronze", "jobs_lifetime", root)


def changes_between(jobs: DataFrame, payloads: DataFrame) -> DataFrame:
    """Compare each payload's jobs with those of its board's previous payload.

    ``payloads`` has one row per payload (``payload_id``, ``board_id``,
    ``fetched_at``), ``jobs`` one per listed job (``payload_id``, ``position``,
    ``job_id`` and ``LISTED_FIELDS``). Jobs without an id are left out; of those
    that share one, the first counts. A board's first payload follows on an
    empty listing.

    Every job is sent to its own payload and to the next one, where both states
    meet. A group thus has two listings of one job, however large a board is.
    """
    itself = F.struct("payload_id", "board_id", "fetched_at")
    following = F.lead(itself).over(Window.partitionBy("board_id").orderBy("fetched_at", "payload_id"))
    side = lambda at, is_new: F.struct(at.alias("at"), F.lit(is_new).alias("is_new"))
    compared = payloads.select("payload_id", F.array(side(itself, True), side(following, False)).alias("sides"))
    state = F.struct("position", *LISTED_FIELDS)
    seen = jobs.where("job_id is not null").select("payload_id", "job_id", state.alias("state")).join(compared, "payload_id")
    seen = seen.select("job_id", "state", F.explode("sides").alias("side")).where("side.at is not null")
    pairs = seen.groupBy("side.at", "job_id").agg(
        F.min(F.when(F.col("side.is_new"), F.col("state"))).alias("new"),
        F.min(F.when(~F.col("side.is_new"), F.col("state"))).alias("old"),
    )
    differing = F.array_compact(F.array(*[F.when(~F.col(f"new.{c}").eqNullSafe(F.col(f"old.{c}")), F.lit(c)) for c in LISTED_FIELDS]))
    in_both = F.col("new").isNotNull() & F.col("old").isNotNull()
    changes = pairs.select(
        "at.payload_id",
        "job_id",
        "at.board_id",
        "at.fetched_at",
        F.when(F.col("old").isNull(), "listed").when(F.col("new").isNull(), "delisted").otherwise("changed").alias("change"),
        F.when(in_both, differing).otherwise(F.array().cast("array<string>")).alias("changed_fields"),
    )
    return changes.where("change <> 'changed' or size(changed_fields) > 0")


def listing_changes(spark: SparkSession, data_dir: str, params: RunParams = DEFAULT) -> DataFrame:
    """Jobs listed, changed and delisted from each board's listing to the next,
    for systems that follow job boards without reading whole listings."""
    payloads = _valid_payloads(spark, data_dir, params.at)
    boards = read_job_boards(spark, data_dir)
    jobs = flatten_jobs(element_rows(payloads), boards, params.at, boards.count(), params.max_broadcast_rows)
    return changes_between(jobs, payloads.select("payload_id", "board_id", "fetched_at").distinct())
