"""Reports read from the stored warehouse equal the same reports built from
the raw inputs."""

import pytest

from hirelake.plans import metrics, warehouse
from hirelake.plans.star import load_star
from tests.support import data_dir, spark_rows


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("warehouse"))
    warehouse.build_warehouse(spark, data_dir("sf0.01"), root=root)
    return load_star(spark, root)


@pytest.mark.parametrize(
    "report",
    [
        metrics.avg_time_to_fill,
        metrics.department_trend,
        metrics.open_jobs_daily,
        metrics.top_titles,
        metrics.weekend_openings_share,
        metrics.time_to_fill_percentiles,
    ],
    ids=lambda f: f.__name__,
)
def test_report_from_stored_star(spark, stored, report):
    sf = data_dir("sf0.01")
    assert spark_rows(report(spark, sf, source=stored)) == spark_rows(report(spark, sf))
