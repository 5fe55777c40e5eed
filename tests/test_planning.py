"""Forecasts, the summary cube, listing alerts and company aliases."""

import datetime as dt
import itertools
import random

import pytest
from pyspark.sql import functions as F

from hirelake.config import prepare_session
from hirelake.plans import aliases as A
from hirelake.plans import feed_reports as FR
from hirelake.plans import feed_reports_sql as FS
from hirelake.plans import forecast as O
from hirelake.plans import metrics as M
from hirelake.plans import metrics_sql as MS
from tests.support import assert_same_rows, data_dir, duck, spark_rows, sql_rows

MONDAY = dt.date(2026, 5, 4)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", [(M.hiring_cube, MS.HIRING_CUBE_SQL), (FR.row_count_alerts, FS.ROW_COUNT_ALERTS_SQL)], ids=["cube", "alerts"])
def test_matches_reference(spark, scale, job, sql):
    assert_same_rows(spark_rows(job(spark, data_dir(scale))), sql_rows(duck(scale), sql), scale)


def test_forecast_follows_a_new_level_and_a_steady_mean(spark):
    """Made-up openings: one group doubled half a year ago, one wavers around a
    mean, one is new, and one only opens jobs after the first week."""
    draw, rows = random.Random(4), []
    for week in range(-150, 8):
        day = MONDAY + dt.timedelta(7 * week + 2)
        rows += [("grown", day)] * (40 if week >= -26 else 10)
        rows += [(None, day)] * draw.choice([4, 5, 6])
        rows += [("new", day)] * (3 if week >= -4 else 0)
        rows += [("later", day)] * (week >= 0)
    found = O.forecast_weeks(spark.createDataFrame(rows + [("grown", None)], "name string, day date"), MONDAY).collect()
    assert len(found) == 24 and {r["week_start"] for r in found} == {MONDAY + dt.timedelta(7 * i) for i in range(8)}
    forecasts = {r["name"]: r["forecast_opened"] for r in found}
    assert forecasts.keys() == {"grown", None, "new"}
    assert 37 < forecasts["grown"] <= 40 and 4.5 < forecasts[None] < 5.5 and forecasts["new"] == pytest.approx(3)
    assert {r["n_opened"] for r in found if r["name"] == "grown"} == {40}


def test_forecast_learns_nothing_from_later_jobs(spark):
    before = [("a", MONDAY - dt.timedelta(days)) for days in range(1, 300, 3)]
    after = [("a", MONDAY + dt.timedelta(days)) for days in range(50)] * 9
    forecast = lambda rows: {round(r["forecast_opened"], 9) for r in O.forecast_weeks(spark.createDataFrame(rows, "name string, day date"), MONDAY).collect()}
    assert forecast(before) == forecast(before + after)


def test_forecast_is_no_worse_than_the_last_year(spark):
    star = M.star(spark, data_dir("sf0.1"), keys=("department",))
    found = O.openings_forecast(spark, data_dir("sf0.1"), source=star)
    opened = star.with_names().where(F.col("open_date_id").between(20250505, 20260503)).groupBy("dept_name").count()
    usual = {r["dept_name"]: r["count"] / 52 for r in opened.collect()}
    rows = found.collect()
    error = sum(abs(r["forecast_opened"] - r["n_opened"]) for r in rows)
    assert len(rows) == 8 * len({r["dept_name"] for r in rows})
    assert error <= 1.05 * sum(abs(usual.get(r["dept_name"], 0) - r["n_opened"]) for r in rows)


def test_drops_are_found_and_boards_do_not_mix(spark):
    """A made-up board with a weekly pattern, one cut listing and one double one."""
    prepare_session(spark)
    start = dt.datetime(2026, 1, 1, 6)
    usual = [(i, 1, start + dt.timedelta(i), 70 if i % 7 in (5, 6) else 100) for i in range(90)]
    odd = {60: 20, 75: 250}
    rows = [(i, board, at, odd.get(i, n)) for i, board, at, n in usual] + [(1000 + i, 2, start + dt.timedelta(i), 3) for i in range(2)]
    found = FR.unusual_counts(spark.createDataFrame(rows, "payload_id long, board_id long, fetched_at timestamp_ntz, n_jobs long")).collect()
    assert len(found) == len(rows)
    assert {r["payload_id"]: r["alert"] for r in found if r["alert"]} == {60: "drop", 75: "jump"}
    assert all(r["usual_jobs"] is None for r in found if r["board_id"] == 2 or r["payload_id"] < 3)


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a):
        row, last = [i + 1], row
        for j, y in enumerate(b):
            row.append(min(last[j] + (x != y), last[j + 1] + 1, row[j] + 1))
    return row[-1]


def test_aliases_match_a_comparison_of_all_pairs(spark):
    """Made-up company names with small spelling differences."""
    draw, names = random.Random(8), {"Acme Inc.", "ACME, Incorporated", "Acme", "Company", "Co. Ltd", "", "Müller GmbH", "Muller GmbH", "Coca Cola", "x" * 300, "x" * 290 + "y"}
    for _ in range(25):
        name = "".join(draw.choice("abcé ") for _ in range(draw.randrange(8, 45)))
        for _ in range(6):
            names.add(name + draw.choice(["", " Ltd", " Corp. ", "!"]))
            at = draw.randrange(len(name))
            name = name[:at] + draw.choice(["", "q", "qz"]) + name[at + draw.randrange(2) :]
    table = spark.createDataFrame([(n,) for n in names] + [(None,), ("Acme",)], "name string")
    core = {r["name"]: r["core"] for r in table.select("name", A.name_core("name").alias("core")).collect()}
    assert [core[n] for n in ("Acme Inc.", "ACME, Incorporated", "Company", "Co. Ltd", "Coca Cola")] == ["acme", "acme", "", "", "cocacola"]
    expected = set()
    for a, b in itertools.combinations(sorted(names, key=str.encode), 2):
        if core[a] and core[b] and (d := distance(core[a], core[b])) <= max(len(core[a]), len(core[b])) // 10:
            expected.add((a, b, d))
    found = [tuple(r) for r in A.alias_pairs(table).collect()]
    assert len(found) == len(set(found)) and set(found) == expected and len({d for _, _, d in expected}) > 2
