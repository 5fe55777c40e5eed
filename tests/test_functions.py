"""Column expressions and operators on small hand-built rows, odd ones included."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from hirelake.functions.dates import parse_timestamp, whole_days
from hirelake.functions.text import clean_job_id, na_to_null, python_title, sql_initcap, url_stem
from hirelake.operators.calendar import calendar_attributes, date_spine
from hirelake.operators.dedup import keep_first, latest_by, merge_by_priority
from hirelake.operators.ids import sequential_ids, sequential_ids_by
from hirelake.sources.feed import job_elements, parse_payloads, payload_summary
from tests.support import normalized


def one_col(spark, values, kind="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {kind}")


def test_title_case_rules(spark):
    values = ["r&d", "full-stack DEV", "b2b sales", "3rd line", "  São paulo\t", "　x", None, "", "   "]
    rows = one_col(spark, values).select(python_title("v"), sql_initcap("v")).collect()
    assert [tuple(r) for r in rows] == [
        ("R&D", "R&D"),
        ("Full-Stack Dev", "Full-Stack Dev"),
        ("B2B Sales", "B2b Sales"),
        ("3Rd Line", "3rd Line"),
        ("São Paulo", "São Paulo\t"),
        ("X", "　X"),
        (None, None),
        ("", ""),
        ("", ""),
    ]


def test_whole_days_truncate_toward_zero(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2024, 1, 1, 18), dt.datetime(2024, 1, 3))], "a timestamp_ntz, b timestamp_ntz"
    )
    assert tuple(df.select(whole_days("a", "b"), whole_days("b", "a")).first()) == (1.0, -1.0)


def test_timestamp_formats_are_strict(spark):
    values = ["2019-02-14", "2019-02-14 01:41:35", "2019-02-14T01:41:35.5+02:00", "2019-02-14T01:41:35Z",
              "2019-02-14 ", "2019-2-4", "14/02/2019", "2019/02/14", "45000", "12:30", "2024-13-40", "TBD",
              "2019-02-14T01:41+02:00", None]
    got = [r[0] for r in one_col(spark, values).select(parse_timestamp("v")).collect()]
    assert got[:4] == [
        dt.datetime(2019, 2, 14),
        dt.datetime(2019, 2, 14, 1, 41, 35),
        dt.datetime(2019, 2, 13, 23, 41, 35, 500000),
        dt.datetime(2019, 2, 14, 1, 41, 35),
    ]
    assert got[4:] == [None] * 10


def test_na_tokens_match_exactly(spark):
    values = ["NA", " NA", "Null", "null", "", "-", "n.a.", "unknown", "  ", "NaN", None]
    got = [r[0] for r in one_col(spark, values).select(na_to_null("v")).collect()]
    assert got == [None, " NA", "Null", None, None, "-", "n.a.", "unknown", "  ", None, None]


def test_job_ids_and_urls(spark):
    ids = [r[0] for r in one_col(spark, [" 101 ", "106.0", "107.0.0", ".0", "", None]).select(clean_job_id("v")).collect()]
    assert ids == ["101", "106", "107.0", None, None, None]
    stems = [r[0] for r in one_col(spark, ["a/b?x=1?y", "a/b", "?q"]).select(url_stem("v")).collect()]
    assert stems == ["a/b", "a/b", ""]


def test_payload_edge_cases(spark):
    # Made-up payload bodies covering every quarantine reason and odd job objects.
    bodies = [
        (1, 200, '{"jobs":[{"id":5,"company_name":null,"departments":[],"location":null},'
                 '{"id":6,"departments":[{"id":1},{"name":"B"}],"location":{"name":null}},{"id":5}],"meta":{"total":3}}'),
        (2, 200, '{"jobs":[]}'),
        (3, 200, '{"meta":{}}'),
        (4, 200, '{"jobs":[{"id":1}'),
        (5, 200, ""),
        (6, 504, None),
        (7, 200, "[1, 2]"),
        (8, 200, '{"jobs":[{"id":1}]} trailing text'),
        (9, 200, ' {"jobs":[]}\n'),
        (1, 200, '{"jobs":[{"id":5,"company_name":null,"departments":[],"location":null},'
                 '{"id":6,"departments":[{"id":1},{"name":"B"}],"location":{"name":null}},{"id":5}],"meta":{"total":3}}'),
    ]
    df = spark.createDataFrame(
        [(p, 1, dt.datetime(2025, 1, 1), dt.datetime(2025, 1, 1), s, b) for p, s, b in bodies],
        "payload_id long, board_id long, fetched_at timestamp_ntz, landed_at timestamp_ntz, http_status int, body string",
    )
    parsed = parse_payloads(df)
    summary = {r["payload_id"]: r for r in payload_summary(parsed).collect()}
    assert {p: r["reason"] for p, r in summary.items()} == {
        1: None, 2: "empty", 3: "no_jobs", 4: "bad_json", 5: "no_body", 6: "http_error", 7: "no_jobs",
        8: "bad_json", 9: "empty",
    }
    assert (summary[1]["n_jobs"], summary[1]["n_distinct_ids"], summary[1]["n_landings"], summary[1]["declared_total"]) == (3, 2, 2, 3)
    elements = {r["position"]: r for r in job_elements(parsed).collect()}
    assert sorted(elements) == [0, 1, 2]
    assert elements[0]["has_company_key"] and elements[0]["company_name"] is None
    assert not elements[2]["has_company_key"]
    assert elements[0]["departments"] == [] and elements[0]["location"] is None
    assert [d["name"] for d in elements[1]["departments"]] == [None, "B"]


def test_calendar_attributes(spark):
    bounds = spark.createDataFrame([(dt.date(2024, 12, 28), dt.date(2025, 1, 1))], "first_day date, last_day date")
    cal = {r["date_full"]: r for r in calendar_attributes(date_spine(bounds), 7).collect()}
    assert len(cal) == 5
    mon = cal[dt.date(2024, 12, 30)]
    assert (mon["calendar_year"], mon["calendar_week"], mon["day_name"], mon["is_weekend"]) == (2024, 1, "Monday   ", False)
    assert cal[dt.date(2024, 12, 29)]["is_weekend"] and cal[dt.date(2024, 12, 28)]["is_weekend"]
    assert (mon["fiscal_year"], mon["fiscal_quarter"]) == (2025, 2)
    assert (cal[dt.date(2025, 1, 1)]["fiscal_year"], cal[dt.date(2025, 1, 1)]["fiscal_quarter"]) == (2025, 3)
    assert cal[dt.date(2025, 1, 1)]["month_name"] == "January  "
    reversed_bounds = spark.createDataFrame([(dt.date(2025, 1, 2), dt.date(2025, 1, 1)), (None, None)], "first_day date, last_day date")
    assert date_spine(reversed_bounds).count() == 0


def test_sequential_ids_are_dense_in_binary_order(spark):
    names = ["b", "a", "B", "é", "ab", "Z", "", "zz"] * 1
    df = spark.createDataFrame([(n,) for n in names], "name string").repartition(5)
    numbered, n = sequential_ids(df, "name", "id")
    got = sorted((r["id"], r["name"]) for r in numbered.collect())
    assert n == len(names)
    assert [name for _, name in got] == sorted(names, key=lambda s: s.encode())
    assert [i for i, _ in got] == list(range(1, len(names) + 1))
    grouped, totals = sequential_ids_by(
        spark.createDataFrame([("x", "b"), ("x", "a"), ("y", "c"), ("y", "a")], "g string, name string"), "g", "name", "id"
    )
    assert sorted(tuple(r) for r in grouped.collect()) == [(1, "x", "a"), (1, "y", "a"), (2, "x", "b"), (2, "y", "c")]
    assert totals == {"x": 2, "y": 2}
    empty, count = sequential_ids(spark.createDataFrame([], "name string"), "name", "id")
    assert count == 0 and empty.count() == 0


def test_merge_by_priority_takes_whole_rows(spark):
    feed = spark.createDataFrame([("1", None, 0), ("2", None, 1)], "job_id string, close_date string, pos int")
    history = spark.createDataFrame([("1", "2024-01-01", 5), ("3", "2024-02-01", 6), (None, "x", 7), (None, "y", 8)],
                                    "job_id string, close_date string, pos int")
    got = normalized(merge_by_priority([feed, history], "job_id", ["pos"]).collect())
    assert got == normalized([(None, "x", 7), ("1", None, 0), ("2", None, 1), ("3", "2024-02-01", 6)])


def test_keep_first_and_latest_by(spark):
    df = spark.createDataFrame([("a", 3, "x"), ("a", 1, "y"), (None, 2, "z"), (None, 1, "w")], "k string, o int, v string")
    assert normalized(keep_first(df, ["k"], ["o"]).collect()) == normalized([(None, 1, "w"), ("a", 1, "y")])
    latest = latest_by(df, "k", ["o", "v"], [F.count(F.lit(1)).alias("n")]).collect()
    assert [tuple(r) for r in latest] == [("a", 3, "x", 2)]


@pytest.mark.parametrize("values", [[], [None, None]])
def test_empty_and_all_null_inputs(spark, values):
    df = one_col(spark, values)
    assert df.select(python_title("v"), sql_initcap("v"), parse_timestamp("v")).where(F.col("v").isNotNull()).count() == 0


def test_history_rejections_with_hot_null_and_repeated_ids(spark):
    from hirelake.plans.audits import history_rejections
    from hirelake.sources.history import history_scan

    # Made-up export lines: most have no id, one id repeats many times, some lack a title.
    rows = []
    for n in range(1, 61):
        job = None if n % 3 else ("7" if n % 2 else f"{n}.0")
        title = None if n % 7 == 0 else "t"
        rows.append((n, "x.csv", job, None, None, title, "d", "l", None, None, None, None))
    schema = "line_no long, source_file string, " + ", ".join(
        f"{c} string" for c in ("job_id", "internal_job_id", "absolute_url", "title", "department", "location",
                                "company_name", "open_date", "close_date", "employment_type")
    )
    got = normalized(history_rejections(history_scan(spark.createDataFrame(rows, schema))).collect())
    first = {}
    for n, _, job, *_ in rows:
        key = job[:-2] if job and job.endswith(".0") else job
        first.setdefault(key, n)
    expected = []
    for n, _, job, _, _, title, *_ in rows:
        key = job[:-2] if job and job.endswith(".0") else job
        if first[key] != n:
            expected.append((n, key, "duplicate_id", first[key]))
        elif title is None:
            expected.append((n, key, "missing_field", None))
    assert got == normalized(expected)
