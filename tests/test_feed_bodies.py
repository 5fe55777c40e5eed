"""Hand-worked payload bodies, the newest-first search and table replacement."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from hirelake.config import prepare_session
from hirelake.operators.joins import bounded_broadcast
from hirelake.plans.ingest import current_listings
from hirelake.sources.feed import parse_payloads
from hirelake.sources.store import replace_table

# Invented bodies with the reason for which each is rejected.
BODIES = [
    ('{"jobs":[{"id":1}]}', 200, None),
    ('  {"jobs":[{"id":1}]}\n', 200, None),
    ('{"jobs":[{"id":1}],"a":1,"a":2}', 200, None),
    ('{"jobs":[{"id":1}]} {"jobs":[]}', 200, "bad_json"),
    ('{"jobs":[{"id":1}]}}', 200, "bad_json"),
    ('{"jobs":[{"id":1}]},{}', 200, "bad_json"),
    ('{"jobs":[{"id":1}]}]', 200, "bad_json"),
    ('{"jobs":[{"id":1}]}] x', 200, "bad_json"),
    ('{"jobs":[{"id":1}]}, "x"] ', 200, "bad_json"),
    ('{"jobs":[{"id":1', 200, "bad_json"),
    ("5 x", 200, "bad_json"),
    ("5", 200, "no_jobs"),
    ("[1]", 200, "no_jobs"),
    ('{"jobs":[]}', 200, "empty"),
    ("   ", 200, "bad_json"),
    ("", 200, "no_body"),
    ('{"jobs":[{"id":1}]}', None, "http_error"),
]


def test_only_complete_json_is_accepted(spark):
    prepare_session(spark)
    rows = [(i, b, s) for i, (b, s, _) in enumerate(BODIES)]
    parsed = parse_payloads(spark.createDataFrame(rows, "payload_id long, body string, http_status int"))
    assert {r.payload_id: r.reason for r in parsed.collect()} == {i: r for i, (_, _, r) in enumerate(BODIES)}


def test_newest_payloads_are_all_invalid(spark):
    prepare_session(spark)
    day = lambda n: dt.datetime(2026, 1, 1) + dt.timedelta(days=n)
    good, bad = '{"jobs":[{"id":1}]}', '{"jobs":'
    rows = [(n, 1, day(n), 200, good if n < 3 else bad) for n in range(20)]
    rows += [(100, 2, day(0), 200, bad), (101, 3, day(0), 200, good), (101, 3, day(0), 200, good), (102, 3, day(9), 200, good)]
    payloads = spark.createDataFrame(rows, "payload_id long, board_id long, fetched_at timestamp_ntz, http_status int, body string")
    found = current_listings(payloads, day(8), 1000).select("payload_id").distinct().collect()
    assert sorted(r.payload_id for r in found) == [2, 101]


def test_failed_replacement_keeps_the_old_rows(spark, tmp_path):
    path = str(tmp_path / "table")
    replace_table(spark.range(5), path)
    with pytest.raises(Exception):
        replace_table(spark.range(9).select(F.raise_error(F.lit("made-up failure")).cast("long").alias("id")), path)
    assert spark.read.parquet(path).count() == 5
    replace_table(spark.read.parquet(path).where("id > 1"), path)
    assert sorted(r.id for r in spark.read.parquet(path).collect()) == [2, 3, 4]


def test_bodies_are_never_shuffled(spark):
    """Only payload ids reach an exchange when the current listing is picked."""
    prepare_session(spark)
    rows = [(n, n % 3, dt.datetime(2026, 1, 1), 200, '{"jobs":[]}') for n in range(9)]
    payloads = spark.createDataFrame(rows, "payload_id long, board_id long, fetched_at timestamp_ntz, http_status int, body string")
    ids = spark.range(3).withColumnRenamed("id", "payload_id")
    picked = parse_payloads(payloads.join(bounded_broadcast(ids, 3, 10), "payload_id", "left_semi"))
    plan = picked._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan and "hashpartitioning" not in plan
