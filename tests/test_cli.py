"""The command-line runner finds jobs and writes their results."""

import pytest

from hirelake.__main__ import find_job, main
from hirelake.plans import metrics
from tests.support import data_dir, spark_rows


def test_find_job():
    assert find_job("avg_time_to_fill") is metrics.avg_time_to_fill
    with pytest.raises(SystemExit):
        find_job("no_such_job")
    with pytest.raises(SystemExit):
        find_job("keep_first")


def test_run_writes_output(spark, tmp_path):
    out = str(tmp_path / "report")
    main(["avg_time_to_fill", data_dir("sf0.001"), "--output", out, "--as-of", "2026-07-01"])
    assert spark_rows(spark.read.parquet(out)) == spark_rows(metrics.avg_time_to_fill(spark, data_dir("sf0.001")))


def test_scale_defaults_fill_only_unset_options(spark):
    from hirelake.config import SCALE_DEFAULTS, apply_scale_defaults

    key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(key, None)
    spark.conf.set(key, "64MB")
    try:
        applied = apply_scale_defaults(spark)
        assert spark.conf.get(key) == "64MB"
        assert key not in applied
        assert spark.conf.get("spark.sql.session.timeZone") == SCALE_DEFAULTS["spark.sql.session.timeZone"]
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)
