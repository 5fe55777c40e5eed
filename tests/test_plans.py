"""Plan checks: jobs stay JVM-side, never build Cartesian products, and keep
their skew-safe shapes."""

import contextlib
import io

import pytest

from pyspark.sql import functions as F

from hirelake.plans import analytics, audits, exports, feed_reports, landed, metrics, models, warehouse
from tests.support import data_dir

JOBS = {
    "history_scan": warehouse.history_scan,
    "clean_history": warehouse.clean_history,
    "feed_scan": warehouse.feed_scan,
    "ingest_current_jobs": warehouse.ingest_current_jobs,
    "fact_jobs_normalized": warehouse.fact_jobs_normalized,
    "fact_with_dates": warehouse.fact_with_dates,
    "date_bounds": warehouse.date_bounds,
    "avg_time_to_fill": metrics.avg_time_to_fill,
    "department_trend": metrics.department_trend,
    "time_to_fill_percentiles": metrics.time_to_fill_percentiles,
    "open_jobs_daily": metrics.open_jobs_daily,
    "weekly_openings": metrics.weekly_openings,
    "openings_year_over_year": metrics.openings_year_over_year,
    "company_hiring_rank": metrics.company_hiring_rank,
    "top_titles": metrics.top_titles,
    "weekend_openings_share": metrics.weekend_openings_share,
    "column_profile": audits.column_profile,
    "stage_row_counts": audits.stage_row_counts,
    "lookup_misses": audits.lookup_misses,
    "duplicate_history_ids": audits.duplicate_history_ids,
    "label_variants": audits.label_variants,
    "unparseable_dates": audits.unparseable_dates,
    "payload_job_counts": audits.payload_job_counts,
    "feed_field_profile": audits.feed_field_profile,
    "job_listing_spans": feed_reports.job_listing_spans,
    "reopened_jobs": feed_reports.reopened_jobs,
    "stale_open_jobs": feed_reports.stale_open_jobs,
    "feed_history_overlap": feed_reports.feed_history_overlap,
    "feed_latency": feed_reports.feed_latency,
    "board_freshness": feed_reports.board_freshness,
    "latest_job_state": landed.latest_job_state,
    "job_versions": landed.job_versions,
    "approx_distinct_titles": analytics.approx_distinct_titles,
    "approx_time_to_fill_quantiles": analytics.approx_time_to_fill_quantiles,
    "approx_top_companies": analytics.approx_top_companies,
    "audit_sample": analytics.audit_sample,
    "requisition_groups": analytics.requisition_groups,
    "department_imputation": models.department_imputation,
    "partitioned_fact_export": exports.partitioned_fact_export,
}

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "PythonUDF")


def plan_text(df) -> str:
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain(mode="formatted")
    return buffer.getvalue()


@pytest.mark.parametrize("name", sorted(JOBS))
def test_plan_is_jvm_side_without_cartesian_products(spark, name):
    text = plan_text(JOBS[name](spark, data_dir("sf0.001")))
    for marker in FORBIDDEN:
        assert marker not in text, f"{name}: {marker} in plan"


def test_keep_first_limits_before_the_shuffle(spark):
    text = plan_text(warehouse.clean_history(spark, data_dir("sf0.001")))
    assert "WindowGroupLimit" in text
    assert text.index("WindowGroupLimit") != text.rindex("WindowGroupLimit"), "expected a partial and a final limit"


def test_scans_prune_columns_and_push_filters(spark):
    latency = plan_text(feed_reports.feed_latency(spark, data_dir("sf0.001")))
    assert "body" not in latency.split("ReadSchema:")[1].split("\n")[0]
    not_null = plan_text(audits.check_not_null(spark, data_dir("sf0.001")))
    assert "PushedFilters: [IsNull(job_id)]" in not_null


def test_column_profile_groups_one_column_at_a_time(spark):
    """An Expand would copy each row, as wide as the table, once per column."""
    assert "Expand" not in plan_text(audits.column_profile(spark, data_dir("sf0.001")))


def test_column_profile_of_missing_and_repeated_values(spark):
    rows = spark.createDataFrame([("é", 0.0, None), ("abc", -0.0, None), (None, 1.5, None), ("abc", None, None)], "a string, b double, c string")
    expected = {("a", 4, 1, 2, 1, 3), ("b", 4, 1, 2, None, None), ("c", 4, 4, 0, None, None)}
    assert {tuple(r) for r in audits.profile_columns(rows).collect()} == expected
    assert {tuple(r)[1:4] for r in audits.profile_columns(rows.where("false")).collect()} == {(0, 0, 0)}


def test_fact_lookups_do_not_shuffle_the_fact(spark):
    source = warehouse.star(spark, data_dir("sf0.001"))  # looks up all four dimensions
    text = plan_text(metrics.time_to_fill_by_department(spark, data_dir("sf0.001"), source=source))
    assert "SortMergeJoin" not in text
    assert text.count("BroadcastHashJoin LeftOuter") == 5


def test_missing_ids_merge_into_one_bronze_row(spark):
    """An id of NA text counts as missing before the first row of each id is kept."""
    from hirelake.plans.ingest import merge_bronze
    from hirelake.schemas import BRONZE

    # Made-up history lines: ids NULL, NA and a real one.
    lines = spark.createDataFrame([(1, "NA", "first"), (2, None, "second"), (3, "7", "third")], "line_no long, job_id string, title string")
    history = lines.select("line_no", *[c if c in lines.columns else F.lit(None).cast("string").alias(c) for c in BRONZE.fieldNames()])
    feed = history.withColumns({"position": F.lit(0), "payload_id": F.lit(0)}).where("false")
    assert {(r["job_id"], r["title"]) for r in merge_bronze(feed, history).collect()} == {(None, "first"), ("7", "third")}


def test_overall_measures_need_no_dimension(spark):
    """A report over all jobs builds no name dimension and joins nothing."""
    from hirelake.plans.warehouse import star

    overall = star(spark, data_dir("sf0.001"), keys=())
    assert overall.dims == {}
    assert "Join" not in overall.fact._jdf.queryExecution().optimizedPlan().toString()
