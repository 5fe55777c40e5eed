"""The warehouse jobs against their reference SQL, row for row, on the small
scale and on the copy with nulls, repeated rows and repeated keys."""

import pytest

from hirelake.plans import metrics as M
from hirelake.plans import metrics_sql as MS
from hirelake.plans import warehouse as W
from hirelake.plans import warehouse_sql as S
from tests.support import assert_same_rows, data_dir, duck, spark_rows, sql_rows

CASES = [
    ("history_scan", W.history_scan, S.HISTORY_SCAN_SQL),
    ("clean_history", W.clean_history, S.CLEAN_HISTORY_SQL),
    ("feed_scan", W.feed_scan, S.FEED_SCAN_SQL),
    ("ingest_current_jobs", W.ingest_current_jobs, S.INGEST_CURRENT_JOBS_SQL),
    ("load_bronze", W.load_bronze, S.LOAD_BRONZE_SQL),
    ("build_silver", W.build_silver, S.BUILD_SILVER_SQL),
    ("dim_title", W.dim_title, S.DIM_TITLE_SQL),
    ("dim_company", W.dim_company, S.DIM_COMPANY_SQL),
    ("dim_department", W.dim_department, S.DIM_DEPARTMENT_SQL),
    ("dim_location", W.dim_location, S.DIM_LOCATION_SQL),
    ("dim_date", W.dim_date, S.DIM_DATE_SQL),
    ("fact_jobs", W.fact_jobs, S.FACT_JOBS_SQL),
    ("date_bounds", W.date_bounds, S.DATE_BOUNDS_SQL),
    ("build_warehouse", W.build_warehouse, S.BUILD_WAREHOUSE_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference(spark, scale, name, job, sql):
    actual = spark_rows(job(spark, data_dir(scale)))
    expected = sql_rows(duck(scale), sql)
    assert_same_rows(actual, expected, f"{name}@{scale}")


METRIC_CASES = [
    ("avg_time_to_fill", M.avg_time_to_fill, MS.AVG_TIME_TO_FILL_SQL),
    ("time_to_fill_by_department", M.time_to_fill_by_department, MS.TIME_TO_FILL_BY_DEPARTMENT_SQL),
    ("time_to_fill_by_company", M.time_to_fill_by_company, MS.TIME_TO_FILL_BY_COMPANY_SQL),
    ("time_to_fill_by_location", M.time_to_fill_by_location, MS.TIME_TO_FILL_BY_LOCATION_SQL),
    ("department_trend", M.department_trend, MS.DEPARTMENT_TREND_SQL),
    ("location_trend", M.location_trend, MS.LOCATION_TREND_SQL),
    ("time_to_fill_percentiles", M.time_to_fill_percentiles, MS.TIME_TO_FILL_PERCENTILES_SQL),
    ("fill_cohorts", M.fill_cohorts, MS.FILL_COHORTS_SQL),
    ("open_jobs_daily", M.open_jobs_daily, MS.OPEN_JOBS_DAILY_SQL),
    ("open_age_buckets", M.open_age_buckets, MS.OPEN_AGE_BUCKETS_SQL),
    ("weekly_openings", M.weekly_openings, MS.WEEKLY_OPENINGS_SQL),
    ("openings_year_over_year", M.openings_year_over_year, MS.OPENINGS_YEAR_OVER_YEAR_SQL),
    ("monthly_openings_running_total", M.monthly_openings_running_total, MS.MONTHLY_OPENINGS_RUNNING_TOTAL_SQL),
    ("company_hiring_rank", M.company_hiring_rank, MS.COMPANY_HIRING_RANK_SQL),
    ("top_titles", M.top_titles, MS.TOP_TITLES_SQL),
    ("weekend_openings_share", M.weekend_openings_share, MS.WEEKEND_OPENINGS_SHARE_SQL),
    ("fact_with_dates", W.fact_with_dates, MS.FACT_WITH_DATES_SQL),
    ("fact_jobs_normalized", W.fact_jobs_normalized, MS.FACT_JOBS_NORMALIZED_SQL),
    ("fiscal_calendar_july", W.fiscal_calendar_july, MS.FISCAL_CALENDAR_JULY_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", METRIC_CASES, ids=[c[0] for c in METRIC_CASES])
def test_metrics_match_reference(spark, scale, name, job, sql):
    actual = spark_rows(job(spark, data_dir(scale)))
    expected = sql_rows(duck(scale), sql)
    assert_same_rows(actual, expected, f"{name}@{scale}")
