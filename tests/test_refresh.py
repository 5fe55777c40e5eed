"""Refreshing a warehouse that exists, and showing what a refresh changes."""

import datetime as dt

import pytest

from hirelake.config import RunParams, prepare_session
from hirelake.plans import refresh as R
from hirelake.plans import refresh_sql as S
from hirelake.schemas import BRONZE
from hirelake.sources.store import layer_path
from tests.support import assert_same_rows, data_dir, duck, spark_rows, sql_rows

DAY = dt.datetime(2026, 6, 1)


def job(job_id, title="Nurse", department="Care", close=None, opened=DAY, company="Acme", number=None, url="u"):
    """A made-up bronze row."""
    return (job_id, number, url, title, department, "Oslo", company, opened, close, DAY)


def table(spark, root, layer, name):
    return spark_rows(spark.read.parquet(layer_path(root, layer, name)))


def test_refresh_keeps_ids_and_adds_new_names_behind(spark, tmp_path):
    prepare_session(spark)
    root = str(tmp_path)
    first = [job("1", "baker"), job("2", "nurse", close=DAY + dt.timedelta(3)), job("3", "Cook", company=None)]
    R.start_warehouse(spark.createDataFrame(first, BRONZE), root=root)
    assert table(spark, root, "gold", "dim_title") == [(1, "Baker"), (2, "Cook"), (3, "Nurse")]
    # Job 1 changes its title, so no job is a baker any more; two titles are new.
    batch = spark.createDataFrame([job("1", "Zoologist"), job("4", "Actor", "Stage"), job(None, "Ghost")], BRONZE)
    later = RunParams(as_of=dt.date(2026, 7, 11))
    fact = R.refresh_warehouse(batch, later, root)
    assert table(spark, root, "gold", "dim_title") == [(1, "Baker"), (2, "Cook"), (3, "Nurse"), (4, "Actor"), (5, "Zoologist")]
    assert table(spark, root, "gold", "dim_department") == [(1, "Care"), (2, "Stage")]
    found = {r["job_id"]: (r["title_id"], r["job_status"], r["time_to_fill_days"]) for r in fact.collect()}
    # The open jobs age to the new day, whether or not the batch has them.
    assert found == {"1": (5, "Open", 40.0), "2": (3, "Closed", 3.0), "3": (2, "Open", 40.0), "4": (4, "Open", 40.0)}
    names = ("dim_title", "dim_department", "dim_location", "dim_company", "dim_date", "fact_jobs")
    before = [table(spark, root, "gold", name) for name in names]
    R.refresh_warehouse(batch, later, root)
    assert [table(spark, root, "gold", name) for name in names] == before


def test_refresh_of_an_empty_warehouse_with_an_empty_batch(spark, tmp_path):
    prepare_session(spark)
    none = spark.createDataFrame([], BRONZE)
    assert R.start_warehouse(none, root=str(tmp_path)).count() == 0
    assert R.refresh_warehouse(none, root=str(tmp_path)).count() == 0
    assert R.refresh_warehouse(spark.createDataFrame([job("1")], BRONZE), root=str(tmp_path)).first()["title_id"] == 1


def test_each_kind_of_change(spark):
    noon, closed = dt.timedelta(hours=12), DAY + dt.timedelta(9)
    old = [job("same"), job("gone"), job("time", opened=DAY), job("text", "Nurse"), job("open again", close=closed), job("null", number=None), job(None)]
    new = [job("same"), job("new"), job("time", opened=DAY + noon), job("text", "nurse", url=None), job("open again"), job("null", number=3.0), job(None, "x")]
    found = R.state_diff(spark.createDataFrame(old, BRONZE), spark.createDataFrame(new, BRONZE))
    assert {r["job_id"]: (r["change"], r["changed_columns"], r["reopened"]) for r in found.collect()} == {
        "gone": ("forgotten", [], False),
        "new": ("added", [], False),
        "text": ("changed", ["absolute_url", "title"], False),
        "open again": ("changed", ["close_date"], True),
        "null": ("changed", ["internal_job_id"], False),
    }


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_diff_matches_reference(spark, scale):
    assert_same_rows(spark_rows(R.refresh_diff(spark, data_dir(scale))), sql_rows(duck(scale), S.REFRESH_DIFF_SQL), scale)
