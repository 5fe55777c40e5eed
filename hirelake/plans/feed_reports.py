"""Reports on the landed feed: listing spans, reopened and stale jobs, overlap
with history, landing latency and board freshness. Entry points take
``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hirelake.config import RunParams, prepare_session
from hirelake.functions.dates import ntz, seconds_between
from hirelake.operators.dedup import keep_first
from hirelake.operators.ids import sequential_ids_by
from hirelake.operators.lineage import staged
from hirelake.plans.ingest import clean_history_rows
from hirelake.plans.warehouse import DEFAULT, _current_jobs, history_scan, star
from hirelake.sources.feed import is_valid, job_ids, parse_payloads, payload_summary
from hirelake.sources.tables import read_feed_payloads, read_job_boards


def listing_times(payloads: DataFrame) -> DataFrame:
    """Add to each valid payload ``next_fetch``, its board's next later fetch
    time, ``next_payload_at``, the fetch time of the next payload (of the same
    time, the one with the next id), and ``is_current``, whether it is the
    board's current listing.

    Only the distinct fetch times of a board are put in order.
    """
    times = payloads.groupBy("board_id", "fetched_at").agg(F.max("payload_id").alias("__newest"))
    following = F.lead("fetched_at").over(Window.partitionBy("board_id").orderBy("fetched_at"))
    times = times.withColumn("next_fetch", following)
    is_newest = F.col("payload_id").eqNullSafe(F.col("__newest"))
    timed = payloads.join(times, ["board_id", "fetched_at"], "left")
    timed = timed.withColumn("next_payload_at", F.when(is_newest, F.col("next_fetch")).otherwise(F.col("fetched_at")))
    return timed.withColumn("is_current", F.col("next_fetch").isNull() & is_newest).drop("__newest")


def job_listing_spans(spark: SparkSession, data_dir: str, params: RunParams = DEFAULT) -> DataFrame:
    """First and last listing, snapshots, current listing and delisting time
    of every (board, job) in valid payloads fetched up to ``at``."""
    prepare_session(spark)
    parsed = parse_payloads(read_feed_payloads(spark, data_dir)).where(is_valid() & (F.col("fetched_at") <= ntz(params.at)))
    # One parse of every body, of which only the distinct job ids are kept.
    listed = parsed.select("payload_id", "board_id", "fetched_at", F.array_distinct(job_ids()).alias("ids"))
    listed = listing_times(staged(listed.dropDuplicates(["payload_id"]), "listed-ids"))
    spans = listed.withColumn("job_id", F.explode("ids")).groupBy("board_id", "job_id")
    return spans.agg(
        F.min("fetched_at").alias("first_seen"),
        F.max("fetched_at").alias("last_seen"),
        F.count(F.lit(1)).alias("n_snapshots"),
        F.bool_or("is_current").alias("listed_now"),
        F.max_by("next_fetch", "fetched_at").alias("delisted_at"),
    ).withColumn("job_id", F.col("job_id").cast("string"))


def reopened_jobs(spark: SparkSession, data_dir: str, params: RunParams = DEFAULT) -> DataFrame:
    """Jobs closed in the cleaned history that the current feed still lists."""
    prepare_session(spark)
    closed = clean_history_rows(history_scan(spark, data_dir), params).where(F.col("close_date").isNotNull())
    feed = keep_first(
        _current_jobs(spark, data_dir, params).where(F.col("job_id").isNotNull()), ["job_id"], ["position", "payload_id"]
    )
    return closed.join(feed.select("job_id", F.col("open_date").alias("feed_open_date"), "board_id"), "job_id").select(
        "job_id",
        F.col("open_date").alias("history_open_date"),
        F.col("close_date").alias("history_close_date"),
        "feed_open_date",
        "board_id",
    )


def stale_open_jobs(spark: SparkSession, data_dir: str, params: RunParams = DEFAULT, threshold_days: int = 180) -> DataFrame:
    """Open jobs at least ``threshold_days`` old that the current feed no longer lists."""
    s = star(spark, data_dir, params, keys=("company",))
    old = s.fact.where(
        (F.col("job_status") == "Open") & F.col("open_date_id").isNotNull() & (F.col("time_to_fill_days") >= threshold_days)
    )
    listed = _current_jobs(spark, data_dir, params).where(F.col("job_id").isNotNull()).select("job_id")
    return old.join(listed, "job_id", "left_anti").select(
        "job_id", "open_date_id", F.col("time_to_fill_days").alias("age_days"), "company_id"
    )


def feed_history_overlap(spark: SparkSession, data_dir: str, params: RunParams = DEFAULT) -> DataFrame:
    """Distinct job ids in both the current feed and the cleaned history, in
    one only, and the row counts of each, from one grouped pass."""
    prepare_session(spark)
    feed = _current_jobs(spark, data_dir, params)
    history = clean_history_rows(history_scan(spark, data_dir), params)
    ids = feed.select("job_id", F.lit(1).alias("f"), F.lit(0).alias("h")).unionByName(
        history.select("job_id", F.lit(0).alias("f"), F.lit(1).alias("h"))
    )
    per_id = ids.where(F.col("job_id").isNotNull()).groupBy("job_id").agg(F.max("f").alias("f"), F.max("h").alias("h"))
    overlap = per_id.agg(
        F.count(F.when((F.col("f") == 1) & (F.col("h") == 1), 1)).alias("n_both"),
        F.count(F.when((F.col("f") == 1) & (F.col("h") == 0), 1)).alias("n_feed_only"),
        F.count(F.when((F.col("f") == 0) & (F.col("h") == 1), 1)).alias("n_history_only"),
    )
    return overlap.select(
        "*",
        feed.select(F.count(F.lit(1))).scalar().alias("n_feed_rows"),
        history.select(F.count(F.lit(1))).scalar().alias("n_history_rows"),
    )


def feed_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch-to-landing delay per board with exact percentiles and late landings.

    Delays are numbered in order per board by range partitions, and only the
    two next to each percentile are gathered, however many payloads a board has.
    """
    prepare_session(spark)
    payloads = read_feed_payloads(spark, data_dir).groupBy("payload_id").agg(
        F.min("board_id").alias("board_id"), F.min("fetched_at").alias("fetched_at"), F.min("landed_at").alias("landed_at")
    )
    # As a struct, a missing board id is a group like any other.
    delays = staged(payloads.select(F.struct("board_id").alias("board"), seconds_between("fetched_at", "landed_at").alias("delay")), "delays")
    stats = delays.groupBy("board").agg(
        F.count(F.lit(1)).alias("n_payloads"),
        F.count("delay").alias("n"),
        F.max("delay").alias("max_delay_s"),
        F.count(F.when(F.col("delay") > 86_400, 1)).alias("n_late"),
    )
    ordered, _ = sequential_ids_by(delays.where("delay is not null"), "board", "delay", "place")
    shares = {"p50_delay_s": 0.5, "p95_delay_s": 0.95}
    # A delay's weight in a percentile falls from 1 to 0 within one place of it.
    weights = {name: 1 - F.abs(F.col("place") - 1 - share * (F.col("n") - 1)) for name, share in shares.items()}
    near = ordered.join(stats.select("board", "n"), "board").where(F.greatest(*weights.values()) > 0)
    found = near.groupBy("board").agg(*[F.sum(F.when(w > 0, w * F.col("delay"))).alias(name) for name, w in weights.items()])
    return stats.join(found, "board", "left").select("board.board_id", "n_payloads", *shares, "max_delay_s", "n_late")


def board_freshness(spark: SparkSession, data_dir: str, params: RunParams = DEFAULT) -> DataFrame:
    """Per registered board: latest good fetch, fetch and failure counts, and
    whole hours since the latest good fetch."""
    prepare_session(spark)
    summary = payload_summary(parse_payloads(read_feed_payloads(spark, data_dir)))
    good = F.col("reason").isNull()
    stats = summary.groupBy("board_id").agg(
        F.max(F.when(good, F.col("fetched_at"))).alias("last_good_fetch"),
        F.count(F.lit(1)).alias("n_fetches"),
        F.count(F.when(~good, 1)).alias("n_failed"),
    )
    boards = read_job_boards(spark, data_dir).select("board_id", "board_token")
    out = boards.join(stats, "board_id", "left")
    return out.select(
        "board_id",
        "board_token",
        "last_good_fetch",
        F.coalesce("n_fetches", F.lit(0)).cast("long").alias("n_fetches"),
        F.coalesce("n_failed", F.lit(0)).cast("long").alias("n_failed"),
        F.timestamp_diff("HOUR", F.col("last_good_fetch"), ntz(params.at)).cast("long").alias("hours_since_good"),
    )


def board_listing_churn(spark: SparkSession, data_dir: str, params: RunParams = DEFAULT) -> DataFrame:
    """Per board and ISO week: jobs that first appeared in the board's listing,
    jobs that dropped out of it, and the net change, from the listing spans.

    Each span contributes at most two events, so the weekly counts are one
    grouped aggregation with partial aggregation, whatever the board's size.
    """
    spans = job_listing_spans(spark, data_dir, params)
    events = spans.select(
        "board_id",
        F.explode(
            F.array(
                F.struct(F.col("first_seen").alias("at"), F.lit(1).alias("added"), F.lit(0).alias("removed")),
                F.struct(F.col("delisted_at").alias("at"), F.lit(0).alias("added"), F.lit(1).alias("removed")),
            )
        ).alias("e"),
    ).select("board_id", "e.*").where(F.col("at").isNotNull())
    day = F.to_date("at")
    weekly = events.groupBy(
        "board_id",
        F.extract(F.lit("YEAROFWEEK"), day).cast("int").alias("iso_year"),
        F.weekofyear(day).alias("iso_week"),
    ).agg(F.sum("added").cast("long").alias("n_added"), F.sum("removed").cast("long").alias("n_removed"))
    return weekly.withColumn("net_change", F.col("n_added") - F.col("n_removed"))


def unusual_counts(payloads: DataFrame, days: int = 28, least: int = 3, factor: float = 2.0) -> DataFrame:
    """Compare each payload's ``n_jobs`` with the median of its board's payloads
    fetched in the ``days`` before, if there are at least ``least``.

    ``alert`` is ``drop`` below a ``factor``-th of the median and ``jump`` above
    ``factor`` times it. Payloads of one fetch time do not count for each other.
    A board's fetches are dealt into stretches of ``days``; each row also goes to
    the next stretch, where it only counts as past, so no task sorts a whole board.
    """
    span = days * 86_400_000_000
    timed = payloads.withColumn("micros", F.unix_micros(F.col("fetched_at").cast("timestamp")))
    own = F.floor(F.col("micros") / span)
    timed = timed.withColumn("own", own).withColumn("stretch", F.explode(F.array(own, own + 1)))
    past = Window.partitionBy("board_id", "stretch").orderBy("micros").rangeBetween(-span, -1)
    timed = timed.withColumn("usual_jobs", F.when(F.count("n_jobs").over(past) >= least, F.percentile("n_jobs", F.lit(0.5)).over(past)))
    alert = F.when(F.col("n_jobs") * factor < F.col("usual_jobs"), "drop").when(F.col("n_jobs") > F.col("usual_jobs") * factor, "jump")
    return timed.where("own = stretch").select("payload_id", "board_id", "fetched_at", "n_jobs", "usual_jobs", alert.alias("alert"))


def row_count_alerts(spark: SparkSession, data_dir: str, params: RunParams = DEFAULT) -> DataFrame:
    """Every usable listing with its job count, the board's usual one, and an
    alert when they are far apart."""
    prepare_session(spark)
    fetched = read_feed_payloads(spark, data_dir).where(F.col("fetched_at") <= ntz(params.at))
    listings = payload_summary(parse_payloads(fetched)).where(is_valid())
    listings = listings.select("payload_id", "board_id", "fetched_at", F.col("n_distinct_ids").alias("n_jobs"))
    # Stored, so that bodies are parsed once however the window is computed.
    return unusual_counts(staged(listings, "listing-counts"))
