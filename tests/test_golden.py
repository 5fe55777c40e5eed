"""A small hand-worked warehouse: every rule of the load on a dozen rows.

The history lines and the feed payload below are made up for the test; the
expected tables were worked out by hand from the rules.
"""

import csv
import datetime as dt
import io
import json

import pytest

from hirelake.config import RunParams
from hirelake.plans import audits, metrics, warehouse

HISTORY_CSV = '''job_id,internal_job_id,absolute_url,title,department,location,company_name,open_date,close_date
101,9001.0,https://jobs.example/101,data engineer, engineering ,south africa,Acme,2024-12-01,2024-12-31
101,9001.0,https://jobs.example/101,Duplicate,Sales,Netherlands,Acme,2024-12-02,
102,9002.0,https://jobs.example/102,N/A,Sales,Netherlands,Acme,2024-12-03,2024-12-10
102,9002.0,https://jobs.example/102,Complete Copy,Sales,Netherlands,Acme,2024-12-03,2024-12-10
103,,https://jobs.example/103,full-stack DEV,r&d,cape town/remote, acme ,2024-12-20,
104,9004.0,https://jobs.example/104,"Account Exec, ""Key""",b2b sales,NETHERLANDS,Acme,2024-12-05,2024-12-02
105,9005.0,https://jobs.example/105,Data Engineer,Sales,Netherlands,Acme,not a date,2024-12-15
106.0,9006.0,https://jobs.example/106,Old Title,Sales,Netherlands,Acme,2024-11-01,2024-11-20
107,9007.0,https://jobs.example/107,Designer,"  ",Netherlands,,2024-12-10,2024-13-40
,9008.0,https://jobs.example/a,No Id,Sales,Netherlands,Acme,2024-12-11,
,9009.0,https://jobs.example/b,No Id Either,Sales,Netherlands,Acme,2024-12-12,
'''

FEED = {
    "jobs": [
        {"id": 106, "internal_job_id": 9006, "absolute_url": "https://jobs.example/106", "title": "Designer",
         "departments": [{"name": "Product"}, {"name": "Sales"}], "location": {"name": "Netherlands"},
         "company_name": "Acme", "first_published": "2025-01-02T22:30:00-05:00"},
        {"id": 201, "internal_job_id": 9201, "absolute_url": "https://jobs.example/201", "title": "Support Lead",
         "departments": [{"name": "IT"}], "location": {"name": "South Africa"},
         "first_published": "2025-01-09T13:00:00-05:00"},
        {"id": 202, "title": "Recruiter", "departments": [], "company_name": None},
    ]
}

PARAMS = RunParams(as_of=dt.date(2025, 1, 10), at=dt.datetime(2025, 1, 10, 6, 0, 0))

EXPECTED_FACT = [
    ("101", 9001.0, 2, 2, 3, 1, 20241201, 20241231, "Closed", 30.0, 30.0),
    ("103", None, 4, 5, 1, 1, 20241220, None, "Open", 21.0, None),
    ("104", 9004.0, 1, None, 2, 1, 20241205, 20241202, "Closed", -3.0, -3.0),
    ("105", 9005.0, 2, 6, 2, 1, None, 20241215, "Closed", 45639.0, None),
    ("106", 9006.0, 3, 4, 2, 1, 20250103, None, "Open", 6.0, None),
    ("107", 9007.0, 3, None, 2, None, 20241210, None, "Open", 31.0, None),
    ("201", 9201.0, 6, None, 3, 2, 20250109, None, "Open", 0.0, None),
    ("202", None, 5, None, None, None, None, None, "Open", 45665.0, None),
]


@pytest.fixture(scope="module")
def golden_dir(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("golden"))
    lines = list(csv.reader(io.StringIO(HISTORY_CSV)))
    header, body = lines[0], lines[1:]
    rows = [(i + 1, "export.csv", *fields, None) for i, fields in enumerate(body)]
    schema = "line_no long, source_file string, " + ", ".join(f"{c} string" for c in header) + ", employment_type string"
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/history_rows.parquet")
    payload = [(1, 1, dt.datetime(2025, 1, 10, 5, 0), dt.datetime(2025, 1, 10, 5, 1), 200, json.dumps(FEED))]
    spark.createDataFrame(
        payload, "payload_id long, board_id long, fetched_at timestamp_ntz, landed_at timestamp_ntz, http_status int, body string"
    ).write.parquet(f"{folder}/feed_payloads.parquet")
    spark.createDataFrame(
        [(1, "example", "Example Co", "UTC", dt.datetime(2020, 1, 1))],
        "board_id long, board_token string, default_company string, time_zone string, created_at timestamp_ntz",
    ).write.parquet(f"{folder}/job_boards.parquet")
    return folder


def test_row_counts(spark, golden_dir):
    assert warehouse.ingest_current_jobs(spark, golden_dir, PARAMS).count() == 3
    assert warehouse.clean_history(spark, golden_dir, PARAMS).count() == 7
    assert warehouse.bronze_rows(spark, golden_dir, PARAMS).count() == 9
    s = warehouse.star(spark, golden_dir, PARAMS)
    assert s.silver.count() == 8
    assert s.fact.count() == 8
    assert s.dim_date.count() == 41
    days = [r[0] for r in s.dim_date.select("date_full").collect()]
    assert days == sorted(days) and days[0] == dt.date(2024, 12, 1) and days[-1] == dt.date(2025, 1, 10)


def test_dimension_members(spark, golden_dir):
    s = warehouse.star(spark, golden_dir, PARAMS)

    def names(key):
        d = s.dims[key]
        return [r[1] for r in s.dim(key).orderBy(d.id_col).collect()]

    assert names("title") == ['Account Exec, "Key"', "Data Engineer", "Designer", "Full-Stack Dev", "Recruiter", "Support Lead"]
    assert names("department") == ["B2b Sales", "Engineering", "It", "Product", "R&D", "Sales"]
    assert names("location") == ["Cape Town/Remote", "Netherlands", "South Africa"]
    assert names("company") == ["Acme", "Example Co"]


def test_fact_rows(spark, golden_dir):
    fact = warehouse.star(spark, golden_dir, PARAMS).fact
    got = sorted(tuple(r) for r in fact.collect())
    assert got == sorted(EXPECTED_FACT)
    assert "102" not in {r[0] for r in got}


def test_overall_measures(spark, golden_dir):
    r = metrics.avg_time_to_fill(spark, golden_dir, PARAMS).first()
    assert (r["n_jobs"], r["n_open"], r["n_closed"], r["n_missing_open_date"]) == (8, 5, 3, 2)
    assert r["avg_time_to_fill_days"] == pytest.approx(85 / 6)
    assert r["avg_duration_days"] == pytest.approx(13.5)


def test_quality_report_flags_the_null_bronze_id(spark, golden_dir, tmp_path):
    report = audits.quality_report(spark, golden_dir, PARAMS, root=str(tmp_path / "wh")).collect()
    assert len(report) == 15
    failing = [(r["table_name"], r["test_name"], r["failures"]) for r in report if not r["passed"]]
    assert failing == [("bronze.jobs_raw", "not_null", 1)]


def test_rebuild_is_stable(spark, golden_dir, tmp_path):
    root = str(tmp_path / "wh")
    first = sorted(map(tuple, warehouse.build_warehouse(spark, golden_dir, PARAMS, root).collect()))
    again = sorted(map(tuple, warehouse.build_warehouse(spark, golden_dir, PARAMS, root).collect()))
    assert first == again
    assert dict(first)["gold.fact_jobs"] == 8
