"""Data tests, profiles and quarantines against their reference SQL."""

import pytest

from hirelake.plans import audits as A
from hirelake.plans import audits_sql as AS
from tests.support import assert_same_rows, data_dir, duck, spark_rows, sql_rows

CASES = [
    ("check_not_null", A.check_not_null, AS.CHECK_NOT_NULL_SQL),
    ("check_unique", A.check_unique, AS.CHECK_UNIQUE_SQL),
    ("quality_report", A.quality_report, AS.QUALITY_REPORT_SQL),
    ("column_profile", A.column_profile, AS.COLUMN_PROFILE_SQL),
    ("stage_row_counts", A.stage_row_counts, AS.STAGE_ROW_COUNTS_SQL),
    ("lookup_misses", A.lookup_misses, AS.LOOKUP_MISSES_SQL),
    ("duplicate_history_ids", A.duplicate_history_ids, AS.DUPLICATE_HISTORY_IDS_SQL),
    ("label_variants", A.label_variants, AS.LABEL_VARIANTS_SQL),
    ("unparseable_dates", A.unparseable_dates, AS.UNPARSEABLE_DATES_SQL),
    ("history_quarantine", A.history_quarantine, AS.HISTORY_QUARANTINE_SQL),
    ("feed_quarantine", A.feed_quarantine, AS.FEED_QUARANTINE_SQL),
    ("payload_job_counts", A.payload_job_counts, AS.PAYLOAD_JOB_COUNTS_SQL),
    ("feed_field_profile", A.feed_field_profile, AS.FEED_FIELD_PROFILE_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference(spark, scale, name, job, sql):
    actual = spark_rows(job(spark, data_dir(scale)))
    expected = sql_rows(duck(scale), sql)
    assert_same_rows(actual, expected, f"{name}@{scale}")
