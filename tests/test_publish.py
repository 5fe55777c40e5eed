"""Publishing builds: refused ones change nothing, and versions never mix."""

from hirelake.plans import publish as P
from hirelake.plans.audits import DECLARED_TESTS
from hirelake.sources.store import layer_path


def build(spark, root, ids, broken=None):
    """A made-up build whose tables hold ``ids``; table ``broken`` has a NULL id too."""
    version = P.new_version(spark, root)
    for layer, name, column, _ in DECLARED_TESTS:
        rows = [(i,) for i in ids] + ([(None,)] if name == broken else [])
        spark.createDataFrame(rows, f"{column} long").write.parquet(layer_path(version.path, layer, name))
    return version


def ids(version):
    return {tuple(sorted(r[0] for r in version.table(layer, name).collect() if r[0])) for layer, name, _, _ in DECLARED_TESTS}


def test_only_good_builds_are_published(spark, tmp_path):
    root = str(tmp_path)
    assert P.published_version(spark, root) is None
    assert not P.publish(build(spark, root, [1], broken="dim_title"))[0]
    assert P.published_version(spark, root) is None

    assert P.publish(build(spark, root, [1, 2]))[0]
    opened = P.published_version(spark, root)
    passed, results = P.publish(build(spark, root, [3], broken="fact_jobs"))
    assert not passed and P.published_version(spark, root) == opened
    failed = [(r["table_name"], r["test_name"], r["failures"]) for r in results.collect() if not r["passed"]]
    assert failed == [("gold.fact_jobs", "not_null", 1)] and results.count() == 15
    assert not P.publish(build(spark, root, [3, 3]))[0]

    # A bronze row without an id is reported and blocks nothing.
    passed, results = P.publish(build(spark, root, [4], broken="jobs_raw"))
    assert passed and [r["table_name"] for r in results.collect() if not r["passed"]] == ["bronze.jobs_raw"]
    assert ids(P.published_version(spark, root)) == {(4,)} and ids(opened) == {(1, 2)}
