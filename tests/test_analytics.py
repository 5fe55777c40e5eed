"""Approximate reports, sampling, requisition grouping and models, checked
against exact answers, brute force or held-out accuracy."""

import math

import numpy as np
import pytest

from hirelake.operators.components import connected_components
from hirelake.plans import analytics as A
from hirelake.plans import metrics_sql as MS
from hirelake.plans import models as M
from hirelake.plans import warehouse as W
from hirelake.plans import warehouse_sql as S
from tests.support import data_dir, duck

SCALE = "sf0.01"


def test_approx_distinct_titles_within_error(spark):
    approx = {r["company_name"]: (r["n_jobs"], r["approx_titles"]) for r in A.approx_distinct_titles(spark, data_dir(SCALE)).collect()}
    exact = dict(
        ((name, (n, t)) for name, n, t in duck(SCALE).execute(
            S.CORE_CTES + "SELECT c.company_name, count(*), count(DISTINCT title_id) FROM fact_jobs f "
            "LEFT JOIN dim_company c USING (company_id) GROUP BY 1").fetchall())
    )
    assert set(approx) == set(exact)
    errors = []
    for name, (n, t) in exact.items():
        assert approx[name][0] == n
        errors.append(abs(approx[name][1] - t) / max(t, 1))
    assert max(errors) <= 0.15
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_approx_quantiles_rank_error(spark):
    got = {r["dept_name"]: r for r in A.approx_time_to_fill_quantiles(spark, data_dir(SCALE)).collect()}
    con = duck(SCALE)
    values = {}
    for dept, d in con.execute(
        S.CORE_CTES + "SELECT d.dept_name, f.duration_days FROM fact_jobs f LEFT JOIN dim_department d USING (dept_id) "
        "WHERE duration_days IS NOT NULL").fetchall():
        values.setdefault(dept, []).append(d)
    assert set(got) == set(values)
    for dept, xs in values.items():
        xs = sorted(xs)
        assert got[dept]["n_closed"] == len(xs)
        for col, p in (("q50", 0.5), ("q90", 0.9), ("q99", 0.99)):
            v = got[dept][col]
            assert v in xs
            at_or_below = sum(x <= v for x in xs) / len(xs)
            below = sum(x < v for x in xs) / len(xs)
            # the returned value covers rank p within 1% on either side
            assert below - 0.01 <= p <= at_or_below + 0.01 or abs(at_or_below - p) <= 0.01


def test_approx_top_companies_bounds(spark):
    got = {r["company_name"]: r["approx_lines"] for r in A.approx_top_companies(spark, data_dir(SCALE)).collect()}
    from hirelake.plans.warehouse_sql import HISTORY_CTES, initcap

    rows = duck(SCALE).execute(
        f"WITH {HISTORY_CTES} SELECT {initcap('company_name')} AS c, count(*) FROM history_scan WHERE company_name IS NOT NULL GROUP BY 1"
    ).fetchall()
    total = sum(n for _, n in rows)
    for name, n in rows:
        share = n / total
        if share >= 0.015:
            assert name in got and abs(got[name] - n) <= 0.1 * n
        if share < 0.005:
            assert name not in got


def test_audit_sample_strata_and_rerun(spark):
    sf = data_dir(SCALE)
    sample = A.audit_sample(spark, sf).collect()
    again = A.audit_sample(spark, sf).collect()
    assert sorted(map(tuple, sample)) == sorted(map(tuple, again))
    ids = [r["job_id"] for r in sample]
    assert len(ids) == len(set(ids))
    strata = {}
    for r in W.silver_rows(spark, sf).select("department").collect():
        strata[r[0]] = strata.get(r[0], 0) + 1
    picked = {}
    for r in sample:
        picked[r["department"]] = picked.get(r["department"], 0) + 1
    for dept, n in strata.items():
        k = picked.get(dept, 0)
        assert abs(k - n * 0.01) <= 4 * math.sqrt(n * 0.01 * 0.99) + 1, (dept, n, k)


def _union_find(pairs, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: (min(g), len(g)) for g in groups.values() for n in g}


def test_requisition_groups_match_union_find(spark):
    sf = data_dir(SCALE)
    got = {r["job_id"]: (r["group_id"], r["group_size"]) for r in A.requisition_groups(spark, sf).collect()}
    silver = W.silver_rows(spark, sf).select("job_id", "internal_job_id", "absolute_url").collect()
    by_key = {}
    for job, iid, url in silver:
        if iid is not None:
            by_key.setdefault(("iid", iid), []).append(job)
        if url is not None:
            by_key.setdefault(("url", url.split("?", 1)[0]), []).append(job)
    pairs = [(jobs[0], j) for jobs in by_key.values() for j in jobs[1:]]
    expected = _union_find(pairs, [r[0] for r in silver])
    assert got == expected
    assert any(size > 1 for _, size in got.values())


def test_components_chain_and_hot_key(spark):
    # Made-up graph: a chain a-b-c-d through distinct keys, and one key shared by many nodes.
    edges = [("a", "k1"), ("b", "k1"), ("b", "k2"), ("c", "k2"), ("c", "k3"), ("d", "k3")]
    edges += [(f"n{i:03d}", "hot") for i in range(50)] + [("z", None)]
    nodes = spark.createDataFrame([(n,) for n in {e[0] for e in edges}], "node string")
    out = connected_components(nodes, spark.createDataFrame(edges, "node string, key string"))
    labels = dict(out.collect())
    assert {labels[n] for n in "abcd"} == {"a"}
    assert {labels[f"n{i:03d}"] for i in range(50)} == {"n000"}
    assert labels["z"] == "z"


def test_ridge_matches_closed_form(spark):
    s = W.star(spark, data_dir(SCALE))
    rows = M.ridge_training_rows(s)
    got = {r["feature"]: r["coefficient"] for r in M.fit_ridge(rows).collect()}
    data = rows.collect()
    depts = sorted({r["dept_name"] for r in data})
    locs = sorted({r["loc_name"] for r in data})
    names = [f"dept={d}" for d in depts[1:]] + [f"loc={v}" for v in locs[1:]] + [f"month={m}" for m in range(2, 13)]
    x = np.array(
        [[1.0 if r["dept_name"] == d else 0.0 for d in depts[1:]]
         + [1.0 if r["loc_name"] == v else 0.0 for v in locs[1:]]
         + [1.0 if r["open_month"] == m else 0.0 for m in range(2, 13)] for r in data]
    )
    y = np.array([r["duration_days"] for r in data])
    design = np.hstack([np.ones((len(y), 1)), x])
    penalty = np.eye(design.shape[1])
    penalty[0, 0] = 0.0
    beta = np.linalg.solve(design.T @ design + penalty, design.T @ y)
    expected = dict(zip(["intercept"] + names, beta))
    assert set(got) == set(expected)
    for k, v in expected.items():
        assert got[k] == pytest.approx(v, rel=1e-4, abs=1e-4), k


def test_department_classifier_held_out_accuracy(spark):
    # Made-up titles whose words reveal the department, with some noise words.
    import random

    rng = random.Random(7)
    vocab = {"Engineering": ["backend", "platform", "developer"], "Sales": ["account", "executive", "quota"], "Finance": ["ledger", "analyst", "audit"]}
    noise = ["senior", "junior", "lead", "remote"]
    rows = [
        (f"j{i}", " ".join(rng.sample(vocab[d], 2) + rng.sample(noise, 1)), d)
        for i in range(600)
        for d in [rng.choice(sorted(vocab))]
    ]
    df = spark.createDataFrame(rows, "job_id string, title string, dept_name string")
    train, test = df.where("cast(substr(job_id, 2) as int) % 5 <> 0"), df.where("cast(substr(job_id, 2) as int) % 5 = 0")
    model, labels = M.department_classifier(train)
    scored = M.predict_departments(model, labels, test.withColumnRenamed("dept_name", "truth")).collect()
    accuracy = sum(r["predicted_department"] == r["truth"] for r in scored) / len(scored)
    assert accuracy > 0.95


def test_department_imputation_covers_unmatched_jobs(spark):
    sf = data_dir(SCALE)
    out = M.department_imputation(spark, sf)
    n_unmatched = duck(SCALE).execute(
        MS.CORE_CTES + "SELECT count(*) FROM fact_jobs f JOIN silver s USING (job_id) WHERE f.dept_id IS NULL"
    ).fetchall()[0][0]
    rows = out.collect()
    assert len(rows) == n_unmatched
    assert all(r["predicted_department"] is not None and 0 < r["confidence"] <= 1 for r in rows)


def test_untitled_jobs_get_the_usual_department(spark):
    # Made-up jobs: three of five known ones are in Sales.
    known = [("1", "seller", "Sales"), ("2", "seller", "Sales"), ("3", None, "Sales"), ("4", "coder", "It"), ("5", "coder", "It")]
    known = spark.createDataFrame(known, "job_id string, title string, dept_name string")
    unknown = spark.createDataFrame([("6", None, None), ("7", "coder", "IT")], "job_id string, title string, department string")
    found = {r["job_id"]: (r["predicted_department"], r["confidence"]) for r in M.impute_departments(known, unknown).collect()}
    assert found["6"] == ("Sales", 0.6)
    assert found["7"][0] == "It"


def test_requisition_fill_summary_matches_brute_force(spark):
    sf = data_dir(SCALE)
    got = {r["group_id"]: r for r in A.requisition_fill_summary(spark, sf).collect()}
    silver = W.silver_rows(spark, sf).select("job_id", "internal_job_id", "absolute_url", "open_date", "close_date").collect()
    by_key = {}
    for job, iid, url, _, _ in silver:
        if iid is not None:
            by_key.setdefault(("iid", iid), []).append(job)
        if url is not None:
            by_key.setdefault(("url", url.split("?", 1)[0]), []).append(job)
    groups = _union_find([(jobs[0], j) for jobs in by_key.values() for j in jobs[1:]], [r[0] for r in silver])
    members = {}
    for job, _, _, opened, closed in silver:
        members.setdefault(groups[job][0], []).append((opened, closed))
    assert set(got) == set(members)
    for group, rows in members.items():
        r = got[group]
        opens = [o for o, _ in rows if o is not None]
        closes = [c for _, c in rows if c is not None]
        assert (r["n_postings"], r["n_closed"], r["n_open"]) == (len(rows), len(closes), len(rows) - len(closes))
        assert r["first_open_date"] == (min(opens) if opens else None)
        assert r["last_close_date"] == (max(closes) if closes else None)
        if len(closes) == len(rows) and opens:
            span = max(closes) - min(opens)
            days = span.days if span.total_seconds() >= 0 else -((-span).days)
            assert r["requisition_fill_days"] == days
        else:
            assert r["requisition_fill_days"] is None


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_requisition_reports_match_reference(spark, scale):
    from hirelake.plans import analytics_sql as AQ
    from tests.support import assert_same_rows, spark_rows, sql_rows

    sf = data_dir(scale)
    con = duck(scale)
    assert_same_rows(spark_rows(A.requisition_groups(spark, sf)), sql_rows(con, AQ.REQUISITION_GROUPS_SQL), "groups")
    assert_same_rows(
        spark_rows(A.requisition_fill_summary(spark, sf)), sql_rows(con, AQ.REQUISITION_FILL_SUMMARY_SQL), "summary"
    )
