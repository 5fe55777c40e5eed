"""From landed inputs to bronze and silver.

* the feed's current listing per board, flattened to one row per job;
* the cleaned history export;
* bronze: feed and history merged, one row per job id, the feed row winning;
* silver: bronze rows with a job id, their age or time to fill, and a flag.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirelake.config import RunParams
from hirelake.functions.dates import MISSING_OPEN_DATE, ntz, parse_timestamp, whole_days
from hirelake.functions.text import clean_job_id, na_to_null, python_title
from hirelake.operators.dedup import keep_first, merge_by_priority
from hirelake.operators.joins import bounded_broadcast
from hirelake.operators.lineage import checkpoint_with_counts, reliable_checkpoint
from hirelake.schemas import BRONZE, BRONZE_TEXT_COLUMNS
from hirelake.sources.feed import explode_elements, is_valid, parse_payloads, typed_payloads


# Text that is a decimal number.
NUMBER = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def current_payloads(validity: DataFrame, at) -> DataFrame:
    """Each board's current listing: its valid payload with the latest
    ``fetched_at`` not after ``at``, ties going to the larger payload_id."""
    candidates = validity.where(is_valid() & (F.col("fetched_at") <= ntz(at)))
    return keep_first(candidates, ["board_id"], [F.col("fetched_at").desc(), F.col("payload_id").desc()]).select(
        "payload_id", "board_id", "fetched_at"
    )


def flatten_jobs(
    elements: DataFrame, boards: DataFrame, at, n_boards: int, max_rows: int, ingested_at: Column | None = None
) -> DataFrame:
    """Job elements to bronze-shaped columns.

    The company default of the board applies only when the job object has no
    ``company_name`` key; an explicit null stays NULL. Text is not trimmed.
    """
    defaults = bounded_broadcast(boards.select("board_id", "default_company"), n_boards, max_rows)
    joined = elements.join(defaults, "board_id", "left")
    first_department = F.try_element_at(F.col("departments"), F.lit(1)).getField("name")
    return joined.select(
        F.col("id").cast("string").alias("job_id"),
        F.col("internal_job_id").cast("double").alias("internal_job_id"),
        "absolute_url",
        "title",
        first_department.alias("department"),
        F.col("location").getField("name").alias("location"),
        F.when(F.col("has_company_key"), F.col("company_name")).otherwise(F.col("default_company")).alias("company_name"),
        parse_timestamp("first_published").alias("open_date"),
        F.lit(None).cast("timestamp_ntz").alias("close_date"),
        (ntz(at) if ingested_at is None else ingested_at).alias("ingested_at"),
        F.col("payload_id").cast("long").alias("payload_id"),
        F.col("position").cast("int").alias("position"),
        "board_id",
        "fetched_at",
    )


def current_listings(payloads: DataFrame, at, max_broadcast_rows: int, newest: int = 3) -> DataFrame:
    """Typed rows (see :func:`typed_payloads`) of each board's current listing.

    Fetches are ranked on their narrow columns, and only each board's newest
    ones are parsed. Boards without a valid payload among them go on to twice
    as many older ones, until every board has one or none is left. Bodies are
    filtered by payload id where they are read, never shuffled.
    """
    fetched = payloads.where((F.col("http_status") == 200) & (F.col("fetched_at") <= ntz(at)))
    fetched = fetched.select("payload_id", "board_id", "fetched_at").distinct()
    latest_first = Window.partitionBy("board_id").orderBy(F.col("fetched_at").desc(), F.col("payload_id").desc())
    ranked = fetched.withColumn("rank", F.row_number().over(latest_first))
    found, low, high = None, 0, newest
    while True:
        batch = ranked.where(F.col("rank") <= high).where(F.col("rank") > low)
        if found is not None:
            batch = batch.join(found.select("board_id").distinct(), "board_id", "left_anti")
        batch, seen = checkpoint_with_counts(batch.select("payload_id"), {"n": F.lit(True)})
        if found is not None and not seen["n"]:
            return found
        ids = bounded_broadcast(batch, seen["n"], max_broadcast_rows)
        typed = typed_payloads(parse_payloads(payloads.join(ids, "payload_id", "left_semi"))).where(is_valid())
        typed = reliable_checkpoint(typed)
        chosen = current_payloads(typed.select("payload_id", "board_id", "fetched_at", "reason").distinct(), at)
        listed = typed.join(chosen.select("payload_id"), "payload_id", "left_semi")
        found = listed if found is None else found.unionByName(listed)
        low, high = high, high + 2 * (high - low)


def current_jobs(payloads: DataFrame, boards: DataFrame, params: RunParams = RunParams()) -> DataFrame:
    """Flatten each board's current listing into one row per listed job.

    Repeated landings of a payload count once; elements repeated within it
    stay. Includes ``board_id`` and ``fetched_at`` beside the listed columns.
    """
    elements = explode_elements(current_listings(payloads, params.at, params.max_broadcast_rows))
    return flatten_jobs(elements, boards, params.at, boards.count(), params.max_broadcast_rows)


def clean_history_rows(scan: DataFrame, params: RunParams = RunParams()) -> DataFrame:
    """Clean the history export.

    The job id is trimmed and loses one trailing '.0'; dates are parsed with
    the accepted formats (other text becomes NULL, the line stays). The first
    line of each job id is kept, all NULL ids forming one group, and only
    then are lines without a title, department or location dropped, so a job
    whose first line is incomplete vanishes. Department and location are
    stripped and title-cased over letter runs.
    """
    typed = scan.select(
        "line_no",
        clean_job_id("job_id").alias("job_id"),
        "internal_job_id",
        "absolute_url",
        "title",
        "department",
        "location",
        "company_name",
        parse_timestamp("open_date").alias("open_date"),
        parse_timestamp("close_date").alias("close_date"),
    )
    first = keep_first(typed, ["job_id"], ["line_no"])
    complete = first.where(F.col("title").isNotNull() & F.col("department").isNotNull() & F.col("location").isNotNull())
    return complete.select(
        "line_no",
        "job_id",
        "internal_job_id",
        "absolute_url",
        "title",
        python_title("department").alias("department"),
        python_title("location").alias("location"),
        "company_name",
        "open_date",
        "close_date",
        ntz(params.at).alias("ingested_at"),
    )


def typed_bronze() -> list[Column]:
    """The ten bronze columns in their declared types; empty and NA text is NULL."""
    cols = []
    for f in BRONZE.fields:
        c = F.col(f.name)
        if f.name in BRONZE_TEXT_COLUMNS or f.name == "internal_job_id":
            c = na_to_null(c.cast("string"))
        if f.name == "internal_job_id":
            # A cast alone would take Java's type suffixes, as in 12d.
            c = F.when(c.rlike(NUMBER), c.try_cast("double"))
        cols.append(c.cast(f.dataType).alias(f.name))
    return cols


def merge_bronze(current: DataFrame, cleaned: DataFrame) -> DataFrame:
    """Stack feed rows (by position) before history rows (by line number) and
    keep the first row of each job id; a listed job takes its whole feed row.
    Empty, NA and NULL ids form one group. Empty and NA text becomes NULL and
    the ten bronze columns take their declared types."""
    feed = current.select(
        "job_id",
        F.col("internal_job_id").cast("string").alias("internal_job_id"),
        *BRONZE.fieldNames()[2:],
        F.col("position").cast("long").alias("__o1"),
        F.col("payload_id").cast("long").alias("__o2"),
    )
    history = cleaned.select(
        *BRONZE.fieldNames(),
        F.col("line_no").cast("long").alias("__o1"),
        F.lit(0).cast("long").alias("__o2"),
    )
    feed, history = (rows.withColumn("job_id", na_to_null("job_id")) for rows in (feed, history))
    return merge_by_priority([feed, history], "job_id", ["__o1", "__o2"]).select(*typed_bronze())


def silver_jobs(bronze: DataFrame, params: RunParams = RunParams()) -> DataFrame:
    """Bronze rows with a job id, plus ``time_to_fill_days`` (whole days from
    the open date, or 1900-01-01, to the close date, or today) and
    ``is_open_date_missing``."""
    start = F.coalesce(F.col("open_date"), ntz(MISSING_OPEN_DATE))
    end = F.coalesce(F.col("close_date"), ntz(params.today))
    return bronze.where(F.col("job_id").isNotNull()).select(
        *BRONZE.fieldNames(),
        whole_days(start, end).alias("time_to_fill_days"),
        F.col("open_date").isNull().alias("is_open_date_missing"),
    )
