"""Continuous processing of landed feed payloads with Structured Streaming.

Payload files are read as a file stream. Each micro-batch is handled by a
``foreachBatch`` function whose writes are idempotent, so a batch replayed
after a crash (Spark replays the last uncommitted batch from its checkpoint)
changes nothing it had already written:

* the feed bronze sink is its own registry of ingested payloads: a payload
  whose id is already there is skipped, so repeated landings add nothing.
  Sinks are partitioned by fetch day, and a batch reads only its own days;
* listing counts and the upserted listing table are recomputed, for the days
  or jobs a batch touches, from an append-only log that is deduplicated the
  same way, then swapped in with a staged dynamic partition overwrite.

Progress lives in a checkpoint folder under ``spark.checkpoint.dir``; a
stopped stream resumes from it with the files that landed since.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.config import RunParams, prepare_session, scratch_dir
from hirelake.plans.ingest import flatten_jobs
from hirelake.schemas import FEED_PAYLOADS
from hirelake.sources.feed import body_length, explode_elements, is_valid, parse_payloads, typed_payloads
from hirelake.sources.store import read_if_exists

INGEST_COLUMNS = (
    "payload_id",
    "position",
    "board_id",
    "fetched_at",
    "job_id",
    "internal_job_id",
    "absolute_url",
    "title",
    "department",
    "location",
    "company_name",
    "open_date",
    "close_date",
    "ingested_at",
)
QUARANTINE_COLUMNS = ("payload_id", "board_id", "fetched_at", "http_status", "reason", "body_length")


def payload_stream(spark: SparkSession, source_dir: str, pattern: str = "*.parquet", max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed payloads of ``source_dir`` as a stream, in landing order. What
    matches ``pattern`` may be a file or a table folder holding part files."""
    reader = spark.readStream.schema(FEED_PAYLOADS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{source_dir.rstrip('/')}/{pattern}")


def run_available(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Process every file available now, then stop; progress is checkpointed."""
    query = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def fetch_day() -> Column:
    return F.to_date("fetched_at").alias("fetch_day")


def of_batch_days(typed: DataFrame) -> Column:
    """Condition on ``fetch_day`` for the fetch days of a batch, as literals, so
    that a table partitioned by it reads these days only. Landings of a payload
    share their fetch time."""
    days = [row.fetch_day for row in typed.select(fetch_day()).distinct().collect()]
    return F.col("fetch_day").isin([d for d in days if d is not None]) | (F.lit(None in days) & F.col("fetch_day").isNull())


def _unseen(batch: DataFrame, registry_path: str, own_days: Column) -> DataFrame:
    seen = read_if_exists(batch.sparkSession, registry_path)
    if seen is None:
        return batch
    return batch.join(seen.where(own_days).select("payload_id").distinct(), "payload_id", "left_anti")


BATCH_KEEP = ("board_id", "fetched_at", "http_status", "landed_at", "body_length")


def typed_batch(batch: DataFrame) -> DataFrame:
    """Parse a micro-batch once into a small persisted frame: one row per
    landed payload row with its reason and typed job elements, bodies dropped.
    Every output of the batch derives from it; callers unpersist it."""
    parsed = parse_payloads(batch).withColumn("body_length", body_length())
    return typed_payloads(parsed, BATCH_KEEP).persist()


def _swap_partitions(df: DataFrame, table_path: str, partition_col: str, staging_path: str) -> None:
    """Replace the partitions of ``table_path`` present in ``df``.

    ``df`` may read the table it replaces, so it is first written to a
    staging folder, which is then written over the table with dynamic
    partition overwrite.
    """
    spark = df.sparkSession
    df.write.mode("overwrite").parquet(staging_path)
    staged = spark.read.parquet(staging_path)
    (
        staged.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_col)
        .parquet(table_path)
    )


class FeedIngest:
    """foreachBatch handler appending each new valid payload's job elements to
    the feed bronze table and each new invalid payload to the quarantine."""

    def __init__(self, boards: DataFrame, table_path: str, quarantine_path: str, params: RunParams = RunParams()):
        self.boards = boards
        self.table_path = table_path
        self.quarantine_path = quarantine_path
        self.params = params

    def rows(self, typed: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Feed bronze rows and quarantine rows of the payloads in ``typed``
        (see :func:`typed_batch`) that neither table holds yet."""
        own_days = of_batch_days(typed)
        fresh = _unseen(_unseen(typed, self.table_path, own_days), self.quarantine_path, own_days)
        landing = fresh.groupBy("payload_id").agg(F.min("landed_at").alias("first_landed_at"))
        elements = explode_elements(fresh, ("board_id", "fetched_at")).join(landing, "payload_id")
        n_boards = self.boards.count()
        rows = flatten_jobs(
            elements, self.boards, self.params.at, n_boards, self.params.max_broadcast_rows, F.col("first_landed_at")
        ).select(*INGEST_COLUMNS)
        rejected = (
            fresh.where(F.col("reason").isNotNull())
            .select("payload_id", "board_id", "fetched_at", "http_status", "reason", "body_length")
            .dropDuplicates(["payload_id"])
        )
        return rows, rejected

    def write(self, typed: DataFrame) -> None:
        rows, rejected = self.rows(typed)
        for new, path in ((rows, self.table_path), (rejected, self.quarantine_path)):
            new.withColumn("fetch_day", fetch_day()).write.mode("append").partitionBy("fetch_day").parquet(path)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        typed = typed_batch(batch)
        try:
            self.write(typed)
        finally:
            typed.unpersist()


def streaming_feed_ingest(spark: SparkSession, data_dir: str, params: RunParams = RunParams(), state_dir: str | None = None) -> DataFrame:
    """Flatten landed payloads into a feed bronze table as they arrive, each
    payload once, and return the table after all available payloads."""
    prepare_session(spark)
    state = state_dir or scratch_dir(spark, "streaming-feed-ingest")
    from hirelake.sources.tables import read_job_boards

    handler = FeedIngest(read_job_boards(spark, data_dir), f"{state}/feed_bronze", f"{state}/quarantine", params)
    run_available(payload_stream(spark, data_dir, "feed_payloads*.parquet"), handler, f"{state}/checkpoint")
    table = read_if_exists(spark, handler.table_path, ingest_schema())
    return spark.createDataFrame([], ingest_schema()) if table is None else table.select(*INGEST_COLUMNS)


class ListingCounts:
    """foreachBatch handler keeping per (board, fetch day) listing counts.

    New valid payloads are appended to a listing log partitioned by fetch
    day: one row per job element, and one marker row for a valid payload with
    an empty listing. Every fetch day the batch touches is then recounted
    from the log and swapped into the result table. Late payloads update
    their fetch day like any other.
    """

    def __init__(self, log_path: str, result_path: str, staging_root: str):
        self.log_path = log_path
        self.result_path = result_path
        self.staging_root = staging_root

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        typed = typed_batch(batch)
        try:
            own_days = of_batch_days(typed)
            valid = _unseen(typed, self.log_path, own_days).where(is_valid())
            elements = explode_elements(valid, ("board_id", "fetched_at")).select(
                "payload_id", "board_id", fetch_day(), "position", F.col("id").cast("string").alias("job_id")
            )
            markers = valid.select(
                "payload_id",
                "board_id",
                fetch_day(),
                F.lit(None).cast("int").alias("position"),
                F.lit(None).cast("string").alias("job_id"),
            ).dropDuplicates(["payload_id"])
            elements.unionByName(markers).write.mode("append").partitionBy("fetch_day").parquet(self.log_path)
            # Every day of the batch is recounted, including days of payloads
            # already logged, so a replayed batch still refreshes its days.
            counts = (
                spark.read.parquet(self.log_path)
                .where(own_days)
                .groupBy("board_id", "fetch_day")
                .agg(
                    F.count_distinct("payload_id").alias("n_payloads"),
                    F.count("position").alias("n_listings"),
                    F.count_distinct("job_id").alias("n_distinct_jobs"),
                )
            )
            _swap_partitions(counts, self.result_path, "fetch_day", f"{self.staging_root}/batch={batch_id}")
        finally:
            typed.unpersist()


def streaming_listing_counts(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Listing counts per board and fetch day, kept current as payloads land."""
    prepare_session(spark)
    state = state_dir or scratch_dir(spark, "streaming-listing-counts")
    handler = ListingCounts(f"{state}/listing_log", f"{state}/listing_counts", f"{state}/staging")
    run_available(payload_stream(spark, data_dir, "feed_payloads*.parquet"), handler, f"{state}/checkpoint")
    result = read_if_exists(spark, handler.result_path)
    if result is None:
        return spark.createDataFrame([], "board_id long, fetch_day date, n_payloads long, n_listings long, n_distinct_jobs long")
    return result.select("board_id", "fetch_day", "n_payloads", "n_listings", "n_distinct_jobs")


def best_listing(candidates: DataFrame) -> DataFrame:
    """Per job id: the candidate from the latest fetch (ties: larger payload
    id, then lower position), the earliest fetch and the distinct payloads."""
    order = F.struct(F.col("fetched_at"), F.col("payload_id"), (-F.col("position")).alias("neg_position"))
    best = F.max_by(F.struct(*INGEST_COLUMNS), order)
    agg = candidates.groupBy("job_id").agg(
        best.alias("__best"),
        F.min("fetched_at").alias("first_seen"),
        F.count_distinct("payload_id").alias("n_snapshots"),
    )
    return agg.select("job_id", *[F.col(f"__best.{c}").alias(c) for c in INGEST_COLUMNS if c != "job_id"], "first_seen", "n_snapshots")


class ListingUpsert:
    """foreachBatch handler keeping each listed job's latest known state.

    New valid payloads' elements go to the snapshot log through the feed
    ingest handler. Jobs the batch touches are then recomputed from the log
    and merged into their hash buckets of the listing table, whose number
    ``n_buckets`` is fixed once the table exists.
    """

    def __init__(self, ingest: FeedIngest, listing_path: str, staging_root: str, n_buckets: int = 16):
        self.n_buckets = n_buckets
        self.ingest = ingest
        self.listing_path = listing_path
        self.staging_root = staging_root

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        typed = typed_batch(batch)
        try:
            self.ingest.write(typed)
            # Jobs of every valid payload in the batch, already logged or not,
            # so a replayed batch still refreshes them.
            touched_jobs = (
                explode_elements(typed.where(is_valid()), ("board_id", "fetched_at"))
                .select(F.col("id").cast("string").alias("job_id"))
                .where(F.col("job_id").isNotNull())
                .distinct()
            )
            log = spark.read.schema(ingest_schema()).parquet(self.ingest.table_path).select(*INGEST_COLUMNS)
            fresh = best_listing(log.join(touched_jobs, "job_id", "left_semi")).withColumn(
                "bucket", F.pmod(F.xxhash64("job_id"), F.lit(self.n_buckets)).cast("int")
            )
            current = read_if_exists(spark, self.listing_path)
            merged = fresh
            if current is not None:
                buckets = fresh.select("bucket").distinct()
                kept = current.join(F.broadcast(buckets), "bucket", "left_semi").join(
                    fresh.select("job_id"), "job_id", "left_anti"
                )
                merged = fresh.unionByName(kept.select(*fresh.columns))
            _swap_partitions(merged, self.listing_path, "bucket", f"{self.staging_root}/batch={batch_id}")
        finally:
            typed.unpersist()


def streaming_upsert_listings(
    spark: SparkSession, data_dir: str, params: RunParams = RunParams(), state_dir: str | None = None
) -> DataFrame:
    """Upsert every listed job's latest known state as payloads land."""
    prepare_session(spark)
    state = state_dir or scratch_dir(spark, "streaming-upsert-listings")
    from hirelake.sources.tables import read_job_boards

    ingest = FeedIngest(read_job_boards(spark, data_dir), f"{state}/snapshots", f"{state}/quarantine", params)
    handler = ListingUpsert(ingest, f"{state}/listings", f"{state}/staging")
    run_available(payload_stream(spark, data_dir, "feed_payloads*.parquet"), handler, f"{state}/checkpoint")
    listings = read_if_exists(spark, handler.listing_path)
    columns = ("job_id", "payload_id", "position", "board_id", "fetched_at", "internal_job_id", "absolute_url", "title",
               "department", "location", "company_name", "open_date", "close_date", "ingested_at", "first_seen", "n_snapshots")
    if listings is None:
        return spark.createDataFrame([], best_listing(spark.createDataFrame([], ingest_schema())).schema).select(*columns)
    return listings.select(*columns)


def ingest_schema() -> str:
    return (
        "payload_id long, position int, board_id long, fetched_at timestamp_ntz, job_id string, internal_job_id double, "
        "absolute_url string, title string, department string, location string, company_name string, "
        "open_date timestamp_ntz, close_date timestamp_ntz, ingested_at timestamp_ntz"
    )


def hourly_fetches(stream: DataFrame, watermark: str = "2 days") -> DataFrame:
    """Fetched payloads per board and fetch hour, with a watermark on fetch time.

    Repeated landings inside the watermark count once; a payload landing
    after the watermark has passed its fetch hour is dropped, and each hour's
    count is emitted once the watermark closes it.
    """
    # Watermarks need a zoned timestamp; the session zone is UTC, so the
    # wall-clock values are unchanged.
    timed = stream.withColumn("fetched_at", F.col("fetched_at").cast("timestamp"))
    deduped = timed.withWatermark("fetched_at", watermark).dropDuplicatesWithinWatermark(["payload_id"])
    counts = deduped.groupBy("board_id", F.window("fetched_at", "1 hour").alias("hour")).agg(
        F.count(F.lit(1)).alias("n_fetches")
    )
    return counts.select(
        "board_id",
        F.col("hour.start").cast("timestamp_ntz").alias("hour_start"),
        F.col("hour.end").cast("timestamp_ntz").alias("hour_end"),
        "n_fetches",
    )


def streaming_hourly_fetches_watermarked(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Hourly fetch counts per board, emitted in append mode as the two-day
    watermark on fetch time closes each hour."""
    prepare_session(spark)
    state = state_dir or scratch_dir(spark, "streaming-hourly-fetches")
    out = f"{state}/hourly_fetches"
    query = (
        hourly_fetches(payload_stream(spark, data_dir, "feed_payloads*.parquet"))
        .writeStream.outputMode("append")
        .format("parquet")
        .option("path", out)
        .option("checkpointLocation", f"{state}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    # The schema is given because there are no files until an hour has closed.
    return spark.read.schema("board_id long, hour_start timestamp_ntz, hour_end timestamp_ntz, n_fetches long").parquet(out)


