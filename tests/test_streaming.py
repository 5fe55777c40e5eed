"""Streaming jobs: final results against the whole table read at once, and
resumption after stops with payloads landing in between."""

import datetime as dt
import os
import tempfile

import pytest

from hirelake.schemas import FEED_PAYLOADS
from hirelake.streaming import feed_stream as FS
from hirelake.streaming import feed_stream_sql as FSQ
from tests.support import assert_same_rows, data_dir, duck, spark_rows, sql_rows

CASES = [
    ("streaming_feed_ingest", FS.streaming_feed_ingest, FSQ.STREAMING_FEED_INGEST_SQL),
    ("streaming_listing_counts", FS.streaming_listing_counts, FSQ.STREAMING_LISTING_COUNTS_SQL),
    ("streaming_upsert_listings", FS.streaming_upsert_listings, FSQ.STREAMING_UPSERT_LISTINGS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_one_run_matches_reference(spark, scale, name, job, sql):
    actual = spark_rows(job(spark, data_dir(scale)))
    assert_same_rows(actual, sql_rows(duck(scale), sql), f"{name}@{scale}")


def _landing_folder(spark, scale, n_parts):
    """Split the landed payloads into landing-ordered files, returned in order,
    plus a folder holding the board registry."""
    src = data_dir(scale)
    folder = tempfile.mkdtemp(prefix="landing-")
    spark.read.parquet(f"{src}/job_boards.parquet").write.parquet(f"{folder}/job_boards.parquet")
    rows = spark.read.parquet(f"{src}/feed_payloads.parquet").orderBy("landed_at", "payload_id").collect()
    size = -(-len(rows) // n_parts)
    parts = [rows[i:i + size] for i in range(0, len(rows), size)]
    schema = spark.read.parquet(f"{src}/feed_payloads.parquet").schema
    staged = []
    for i, part in enumerate(parts):
        path = f"{folder}/staged_{i:03d}"
        spark.createDataFrame(part, schema).coalesce(1).write.parquet(path)
        staged.append(path)
    return folder, staged


def _land(folder, staged_path, index):
    name = [f for f in os.listdir(staged_path) if f.endswith(".parquet")][0]
    os.rename(os.path.join(staged_path, name), os.path.join(folder, f"feed_payloads_{index:03d}.parquet"))


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_resumes_after_stops(spark, name, job, sql):
    folder, staged = _landing_folder(spark, "sf0.01", 3)
    state = tempfile.mkdtemp(prefix="stream-state-")
    for i, path in enumerate(staged):
        _land(folder, path, i)
        result = job(spark, folder, state_dir=state)
    rerun = spark_rows(job(spark, folder, state_dir=state))
    assert_same_rows(spark_rows(result), sql_rows(duck("sf0.01"), sql), name)
    assert rerun == spark_rows(result)


def _made_up_feed(spark, folder, fetches):
    """Write a made-up board and one payload with one job per fetch time, the
    payloads as a table folder of several part files."""
    board = [(1, "acme", "Acme", "UTC", fetches[0])] if fetches else []
    spark.createDataFrame(
        board, "board_id long, board_token string, default_company string, time_zone string, created_at timestamp_ntz"
    ).write.parquet(f"{folder}/job_boards.parquet")
    if fetches:
        payloads = [(i, 1, t, t, 200, '{"jobs":[{"id":%d}],"meta":{"total":1}}' % (10 + i)) for i, t in enumerate(fetches)]
        spark.createDataFrame(payloads, FEED_PAYLOADS).repartition(2).write.parquet(f"{folder}/feed_payloads.parquet")


def test_payloads_stored_as_a_table_folder_are_read(spark, tmp_path):
    folder = str(tmp_path)
    _made_up_feed(spark, folder, [dt.datetime(2025, 1, day) for day in (1, 2, 3)])
    ingested = FS.streaming_feed_ingest(spark, folder).select("payload_id", "job_id").collect()
    assert sorted(map(tuple, ingested)) == [(0, "10"), (1, "11"), (2, "12")]
    assert sum(r["n_listings"] for r in FS.streaming_listing_counts(spark, folder).collect()) == 3
    assert sorted(r["job_id"] for r in FS.streaming_upsert_listings(spark, folder).collect()) == ["10", "11", "12"]


def test_ingest_without_payloads_is_empty(spark, tmp_path):
    _made_up_feed(spark, str(tmp_path), [])
    result = FS.streaming_feed_ingest(spark, str(tmp_path))
    assert tuple(result.columns) == FS.INGEST_COLUMNS
    assert result.collect() == []


def test_hourly_fetches_counts_closed_hours(spark):
    out = FS.streaming_hourly_fetches_watermarked(spark, data_dir("sf0.01")).collect()
    expected = dict(
        ((b, h), n)
        for b, h, n in duck("sf0.01").execute(
            "SELECT board_id, time_bucket(INTERVAL 1 HOUR, fetched_at) AS h, count(DISTINCT payload_id) FROM feed_payloads GROUP BY ALL"
        ).fetchall()
    )
    assert out, "no hour was closed by the watermark"
    for r in out:
        assert r["n_fetches"] == expected[(r["board_id"], r["hour_start"])]


def test_hourly_fetches_of_a_table_folder(spark, tmp_path):
    folder, first = str(tmp_path), dt.datetime(2025, 1, 1)
    _made_up_feed(spark, folder, [first, first + dt.timedelta(minutes=5), dt.datetime(2025, 1, 9)])
    out = FS.streaming_hourly_fetches_watermarked(spark, folder).collect()
    assert [(r["board_id"], r["hour_start"], r["n_fetches"]) for r in out] == [(1, first, 2)]


@pytest.mark.parametrize("days", [[], [1, 2]], ids=["no payloads", "no hour closed"])
def test_hourly_fetches_before_any_hour_has_closed(spark, tmp_path, days):
    _made_up_feed(spark, str(tmp_path), [dt.datetime(2025, 1, day) for day in days])
    out = FS.streaming_hourly_fetches_watermarked(spark, str(tmp_path))
    assert out.columns == ["board_id", "hour_start", "hour_end", "n_fetches"]
    assert out.collect() == []


def test_hourly_fetches_drop_late_landings(spark, tmp_path):
    # Made-up fetches: two in the first hour of day 1, then a fetch two days
    # later that moves the watermark past that hour.
    folder = str(tmp_path / "landing")
    os.makedirs(folder)
    schema = spark.read.parquet(f"{data_dir('sf0.01')}/feed_payloads.parquet").schema
    d1, d3, d5 = dt.datetime(2025, 1, 1), dt.datetime(2025, 1, 3), dt.datetime(2025, 1, 5)

    def land(index, rows):
        staged = str(tmp_path / f"staged_{index}")
        spark.createDataFrame(
            [(p, 1, t, t + dt.timedelta(minutes=1), 200, '{"jobs":[]}') for p, t in rows], schema
        ).coalesce(1).write.parquet(staged)
        _land(folder, staged, index)

    state = str(tmp_path / "state")
    land(0, [(1, d1 + dt.timedelta(minutes=10)), (2, d1 + dt.timedelta(minutes=20)), (3, d3 + dt.timedelta(hours=5))])
    first = FS.streaming_hourly_fetches_watermarked(spark, folder, state_dir=state).collect()
    assert [(r["hour_start"], r["n_fetches"]) for r in first] == [(d1, 2)]
    # A fetch of day 1 landing after the watermark passed its hour is dropped.
    land(1, [(4, d1 + dt.timedelta(minutes=30)), (5, d5)])
    second = FS.streaming_hourly_fetches_watermarked(spark, folder, state_dir=state).collect()
    assert sorted((r["hour_start"], r["n_fetches"]) for r in second) == [(d1, 2)]


def test_batches_read_only_their_own_days(spark, tmp_path, capsys):
    batch = spark.createDataFrame([(1, dt.datetime(2025, 1, 2, 6)), (2, None)], "payload_id long, fetched_at timestamp_ntz")
    path = str(tmp_path / "sink")
    earlier = [(1, dt.date(2025, 1, 2)), (2, None), (3, dt.date(2025, 1, 1))]
    spark.createDataFrame(earlier, "payload_id long, fetch_day date").write.partitionBy("fetch_day").parquet(path)
    seen = spark.read.parquet(path).where(FS.of_batch_days(batch))
    assert sorted(r["payload_id"] for r in seen.collect()) == [1, 2]
    seen.explain("formatted")
    assert "PartitionFilters: [" in capsys.readouterr().out
