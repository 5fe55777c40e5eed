"""Feed reports and landed-table analyses against their reference SQL."""

import pytest

from hirelake.plans import feed_reports as FR
from hirelake.plans import feed_reports_sql as FS
from hirelake.plans import landed as L
from tests.support import assert_same_rows, data_dir, duck, spark_rows, sql_rows

CASES = [
    ("job_listing_spans", FR.job_listing_spans, FS.JOB_LISTING_SPANS_SQL),
    ("reopened_jobs", FR.reopened_jobs, FS.REOPENED_JOBS_SQL),
    ("stale_open_jobs", FR.stale_open_jobs, FS.STALE_OPEN_JOBS_SQL),
    ("feed_history_overlap", FR.feed_history_overlap, FS.FEED_HISTORY_OVERLAP_SQL),
    ("feed_latency", FR.feed_latency, FS.FEED_LATENCY_SQL),
    ("board_freshness", FR.board_freshness, FS.BOARD_FRESHNESS_SQL),
    ("board_listing_churn", FR.board_listing_churn, FS.BOARD_LISTING_CHURN_SQL),
    ("latest_job_state", L.latest_job_state, FS.LATEST_JOB_STATE_SQL),
    ("job_versions", L.job_versions, FS.JOB_VERSIONS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference(spark, scale, name, job, sql):
    actual = spark_rows(job(spark, data_dir(scale)))
    expected = sql_rows(duck(scale), sql)
    assert_same_rows(actual, expected, f"{name}@{scale}")


def test_listing_times_by_hand(spark):
    """The next later fetch skips payloads of the same time, and of those the
    larger id is the current listing."""
    import datetime as dt

    t = dt.datetime
    payloads = spark.createDataFrame(
        [(1, 1, t(2025, 1, 2)), (2, 1, t(2025, 1, 3)), (3, 1, t(2025, 1, 3)), (4, 1, t(2025, 1, 5)), (5, 1, t(2025, 1, 5)), (6, 2, t(2025, 1, 1))],
        "payload_id long, board_id long, fetched_at timestamp_ntz",
    )
    found = {r["payload_id"]: (r["next_fetch"], r["is_current"]) for r in FR.listing_times(payloads).collect()}
    assert found == {
        1: (t(2025, 1, 3), False),
        2: (t(2025, 1, 5), False),
        3: (t(2025, 1, 5), False),
        4: (None, False),
        5: (None, True),
        6: (None, True),
    }

