"""Invariants: results do not depend on partitioning, the fact has one row per
silver job, and ids are dense."""

import pytest

from hirelake.operators.components import link_components
from hirelake.plans import warehouse
from tests.support import data_dir, spark_rows


@pytest.fixture
def partitions(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    yield lambda n: spark.conf.set("spark.sql.shuffle.partitions", str(n))
    spark.conf.set("spark.sql.shuffle.partitions", before)


def test_results_survive_repartitioning(spark, partitions):
    sf = data_dir("odd")
    outputs = []
    for n in (3, 17):
        partitions(n)
        s = warehouse.star(spark, sf)
        outputs.append((spark_rows(s.fact), spark_rows(s.dim("title")), spark_rows(warehouse.bronze_rows(spark, sf))))
    assert outputs[0] == outputs[1]


def test_fact_matches_silver_and_ids_are_dense(spark):
    s = warehouse.star(spark, data_dir("odd"))
    assert s.fact.count() == s.silver.count()
    assert s.fact.select("job_id").distinct().count() == s.fact.count()
    for key, d in s.dims.items():
        ids = sorted(r[0] for r in d.table.select(d.id_col).collect())
        assert ids == list(range(1, d.n_rows + 1)), key


def test_long_chain_is_one_component(spark):
    """A chain of 1,000 links contracts to its smallest node."""
    chain = spark.range(1000).selectExpr("id + 1 as a", "id as b")
    other = spark.createDataFrame([(5000, 5001), (5001, 5001), (None, 5002)], "a long, b long")
    got = {r["node"]: r["component"] for r in link_components(chain.union(other)).collect()}
    assert got == {**{n: 0 for n in range(1001)}, 5000: 5000, 5001: 5000}
