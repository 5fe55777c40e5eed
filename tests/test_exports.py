"""Exports read back against their reference SQL, and the writers' options."""

import pytest

from hirelake.plans import exports as X
from hirelake.plans import exports_sql as XS
from tests.support import assert_same_rows, data_dir, duck, spark_rows, sql_rows


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_partitioned_fact_export(spark, scale):
    actual = spark_rows(X.partitioned_fact_export(spark, data_dir(scale)))
    assert_same_rows(actual, sql_rows(duck(scale), XS.PARTITIONED_FACT_EXPORT_SQL), "partitioned_fact_export")


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_export_history_csv_round_trip(spark, scale):
    actual = spark_rows(X.export_history_csv(spark, data_dir(scale)))
    assert_same_rows(actual, sql_rows(duck(scale), XS.EXPORT_HISTORY_CSV_SQL), "export_history_csv")


def test_csv_keeps_spaces_quotes_and_line_breaks(spark, tmp_path):
    from hirelake.sources.csv import csv_scan, csv_sink

    # Made-up rows for the test: separators, quotes, line breaks and padding.
    rows = [("1", ' padded ', 'say "hi", twice'), ("2", "", "line\nbreak"), ("3", None, "plain")]
    df = spark.createDataFrame(rows, "a string, b string, c string")
    path = str(tmp_path / "out")
    csv_sink(df, path)
    back = sorted(csv_scan(spark, path, ["a", "b", "c"]).collect())
    assert [tuple(r) for r in back] == [("1", " padded ", 'say "hi", twice'), ("2", None, "line\nbreak"), ("3", None, "plain")]


def test_partitioned_export_rerun_leaves_same_table(spark):
    sf = data_dir("sf0.001")
    once = spark_rows(X.partitioned_fact_export(spark, sf))
    twice = spark_rows(X.partitioned_fact_export(spark, sf))
    assert once == twice


def test_csv_scan_records_file_order(spark, tmp_path):
    from hirelake.operators.dedup import keep_first
    from hirelake.sources.csv import csv_scan

    # Made-up export: job 7 is written twice; the first line in file order wins.
    path = tmp_path / "export.csv"
    path.write_text("job_id,title\n7,first\n8,other\n7,second\n,no id\n")
    rows = csv_scan(spark, str(path), ["job_id", "title"], na_values=("", "NA"), with_source_order=True)
    firsts = keep_first(rows, ["job_id"], ["src_order"]).select("job_id", "title").collect()
    assert sorted((r[0] or "", r[1]) for r in firsts) == [("", "no id"), ("7", "first"), ("8", "other")]


def test_history_export_by_hand(spark, tmp_path):
    """Columns are found by name, records counted over all files, short records
    filled with NULL and quoted line breaks kept. The rows are made up."""
    from hirelake.schemas import HISTORY_FIELDS
    from hirelake.sources.history import read_history_export

    header = ",".join(reversed(HISTORY_FIELDS[:8])) + "," + ",".join(HISTORY_FIELDS[8:])
    (tmp_path / "a.csv").write_text(f'{header}\n2024-01-02,Acme,Oslo,Ops,"Cook,\n""head""",,,1\n,,,,Baker,,, 2 ,2024-02-03,full\n')
    (tmp_path / "b.csv").write_text(f"{header}\n,,,,Driver,,,3\n")
    rows = read_history_export(spark, str(tmp_path)).orderBy("line_no").select("line_no", "job_id", "title", "open_date", "close_date").collect()
    assert [tuple(r) for r in rows] == [
        (1, "1", 'Cook,\n"head"', "2024-01-02", None),
        (2, " 2 ", "Baker", None, "2024-02-03"),
        (3, "3", "Driver", None, None),
    ]
