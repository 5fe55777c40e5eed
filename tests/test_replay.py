"""Past daily loads, lifetime jobs, the details view and survival shares,
against their reference SQL and on hand-worked cases."""

import datetime as dt

import pytest

from hirelake.config import RunParams
from hirelake.plans import metrics, metrics_sql, replay, replay_sql, warehouse
from tests.support import assert_same_rows, data_dir, duck, spark_rows, sql_rows

CASES = [
    ("backfill_daily_loads", replay.backfill_daily_loads, replay_sql.BACKFILL_DAILY_LOADS_SQL),
    ("listing_changes", replay.listing_changes, replay_sql.LISTING_CHANGES_SQL),
    ("build_lifetime_jobs", replay.build_lifetime_jobs, replay_sql.BUILD_LIFETIME_JOBS_SQL),
    ("job_details_view", warehouse.job_details_view, metrics_sql.JOB_DETAILS_SQL),
    ("time_to_fill_survival", metrics.time_to_fill_survival, metrics_sql.TIME_TO_FILL_SURVIVAL_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference(spark, scale, name, job, sql):
    assert_same_rows(spark_rows(job(spark, data_dir(scale))), sql_rows(duck(scale), sql), f"{name}@{scale}")


def test_listing_days_by_hand(spark):
    """A fetch at run time counts that day, one just after it the next day."""
    t = dt.datetime
    payloads = spark.createDataFrame(
        [(1, 1, t(2026, 6, 27, 6)), (2, 1, t(2026, 6, 29, 6, 0, 0, 1)), (3, 1, t(2026, 6, 29, 7)), (4, 2, t(2026, 7, 1, 5))],
        "payload_id long, board_id long, fetched_at timestamp_ntz",
    )
    found = replay.listing_days(payloads, None, t(2026, 7, 1, 6)).collect()
    days = {(r["payload_id"], r["load_date"].isoformat()) for r in found}
    first = {(1, "2026-06-27"), (1, "2026-06-28"), (1, "2026-06-29")}
    assert days == first | {(3, "2026-06-30"), (3, "2026-07-01"), (4, "2026-07-01")}


def test_backfill_of_a_range_leaves_other_days(spark, tmp_path):
    """Days up to a run's own stay when an earlier range is replayed."""
    source, root = data_dir("sf0.001"), str(tmp_path)
    whole = spark_rows(replay.backfill_daily_loads(spark, source, root=root))
    earlier = RunParams(at=dt.datetime(2026, 6, 20, 6))
    again = replay.backfill_daily_loads(spark, source, earlier, first=dt.date(2026, 6, 10), root=root)
    assert spark_rows(again) == whole


def test_replayed_days_without_jobs_are_cleared(spark, tmp_path):
    """An empty listing that landed late clears its days and leaves earlier ones."""
    source, root, t = str(tmp_path / "in"), str(tmp_path / "out"), dt.datetime
    listings = [(1, 1, t(2026, 6, 1, 5), t(2026, 6, 1, 5), 200, '{"jobs":[{"id":7}]}'), (2, 1, t(2026, 6, 3, 5), t(2026, 6, 9), 200, '{"jobs":[]}')]
    columns = "payload_id long, board_id long, fetched_at timestamp_ntz, landed_at timestamp_ntz, http_status int, body string"
    board = [(1, "made-up", "Made-up Company", "UTC", t(2026, 1, 1))]
    boards = spark.createDataFrame(board, "board_id long, board_token string, default_company string, time_zone string, created_at timestamp_ntz")
    boards.write.parquet(f"{source}/job_boards.parquet")
    params = RunParams(at=t(2026, 6, 5, 6))

    def days(n_landed, first=None):
        spark.createDataFrame(listings[:n_landed], columns).write.mode("overwrite").parquet(f"{source}/feed_payloads.parquet")
        loads = replay.backfill_daily_loads(spark, source, params, first=first, root=root)
        return sorted(r["load_date"].day for r in loads.select("load_date").collect())

    assert days(1) == [1, 2, 3, 4, 5]
    assert days(2, first=dt.date(2026, 6, 2)) == [1, 2]
    assert days(2) == [1, 2]


def test_changes_by_hand(spark):
    """A job is listed, edited, taken down and listed again; a job without an id
    and the second of two with one id don't count."""
    t = dt.datetime(2026, 6, 1)
    payloads = spark.createDataFrame(
        [(n, 1, t + dt.timedelta(days=n)) for n in (1, 2, 3, 4)] + [(5, 2, t)], "payload_id long, board_id long, fetched_at timestamp_ntz"
    )
    rows = [(1, 0, "a", "Nurse", "X"), (2, 0, "a", "Senior Nurse", None), (2, 1, "a", "Nurse", "X"), (2, 2, None, "Cook", "X"), (4, 3, "a", "Nurse", "X"), (5, 0, "a", "Nurse", "X")]
    jobs = spark.createDataFrame(rows, "payload_id long, position int, job_id string, title string, location string")
    jobs = jobs.selectExpr("*", "1D AS internal_job_id", "'u' AS absolute_url", "'D' AS department", "'C' AS company_name", "timestamp_ntz'2026-05-01' AS open_date")
    found = {(r["payload_id"], r["job_id"]): (r["board_id"], r["change"], r["changed_fields"]) for r in replay.changes_between(jobs, payloads).collect()}
    assert found == {
        (1, "a"): (1, "listed", []),
        (2, "a"): (1, "changed", ["title", "location"]),
        (3, "a"): (1, "delisted", []),
        (4, "a"): (1, "listed", []),
        (5, "a"): (2, "listed", []),
    }


def test_details_view_follows_rebuilds(spark, tmp_path):
    source = data_dir("odd")
    view = "SELECT job_id, time_to_fill_days FROM gold.job_details"
    warehouse.job_details_view(spark, source, root=str(tmp_path / "a"))
    before = spark_rows(spark.sql(view))
    later = RunParams(as_of=dt.date(2026, 7, 11))
    stored = warehouse.build_warehouse(spark, source, later, root=str(tmp_path / "b"))
    assert stored.count() and spark_rows(spark.sql(view)) != before
