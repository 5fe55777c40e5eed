"""Repeated passages and source mixing on made rows."""

import random

from pyspark.sql import functions as F

from hirelake.llm import repeated_passages as passages_module
from hirelake.llm.mixing import leaf_budgets, mix_sources
from hirelake.llm.repeated_passages import document_key, drop_repeats, repeated_passages
from hirelake.sources.tables import read_table
from tests.support import data_dir


def test_passages_with_small_changes(spark):
    rng = random.Random(5)
    words = lambda n: [f"w{rng.randrange(10**6)}" for _ in range(n)]
    shared = words(80)
    changed = shared[:40] + ["new"] + shared[41:]
    texts = [words(100) + shared + words(30), words(10) + changed + words(200), words(150), words(20) + shared[:45] + words(20), None, "", shared]
    rows = [(i, " ".join(t) if t else t) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows + [(2, rows[2][1])], "doc_id long, text string").selectExpr("*", "length(text) as n_chars", "1 as doc", "2 as spans")
    ids = {r[0]: r[1] for r in df.select(document_key(), "doc_id").collect()}
    found = repeated_passages(df).collect()
    assert {ids[r.doc] for r in found} | {ids[r.first_doc] for r in found} == {0, 1, 6}
    assert all(78 <= r.end - r.start <= 81 for r in found)
    out = {r.doc_id: r for r in drop_repeats(df).collect()}
    sizes = {i: len((out[i].text or "").split()) for i in range(7)}
    assert sum(sizes[i] for i in (0, 1, 6)) == 130 + 210 + 80  # one copy stays
    assert [out[i].text for i in (2, 3, 4, 5)] == [rows[i][1] for i in (2, 3, 4, 5)]
    assert all(r.n_chars == len(r.text) for r in out.values() if r.text is not None)
    assert drop_repeats(df.limit(0)).count() == 0


def test_passages_with_a_change_every_few_words(spark):
    rng = random.Random(11)
    words = lambda n: [f"w{rng.randrange(10**6)}" for _ in range(n)]
    rows = []
    for step in range(8, 21):
        shared = words(400)
        edited = [f"new{i}" if i % step == step - 1 else w for i, w in enumerate(shared)]
        rows += [(2 * step, " ".join(words(30) + shared + words(30))), (2 * step + 1, " ".join(words(50) + edited + words(10)))]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    ids = {r[0]: r[1] for r in df.select(document_key(), "doc_id").collect()}
    found = {}
    for r in repeated_passages(df).collect():
        assert ids[r.doc] // 2 == ids[r.first_doc] // 2
        found[ids[r.doc] // 2] = found.get(ids[r.doc] // 2, 0) + r.end - r.start
    assert sorted(found) == list(range(8, 21)) and min(found.values()) >= 380


def test_shortage_goes_to_siblings_first(spark):
    leaves = [("a", "en", "s1", 10), ("a", "en", "s2", 1000), ("a", "de", "s1", 1000), ("b", "en", "s3", 20), ("b", "de", "s3", 20)]
    df = spark.createDataFrame(leaves, "domain string, language string, source string, tokens long")
    got = {(r.domain, r.language, r.source): r.budget for r in leaf_budgets(df, 400, {"language": {"en": 3.0}}).collect()}
    # Domain b has room for 80 only; within a, en gets three quarters of 320.
    expected = {("a", "en", "s1"): 20, ("a", "en", "s2"): 220, ("a", "de", "s1"): 80, ("b", "en", "s3"): 40, ("b", "de", "s3"): 40}
    assert {k: round(v, 6) for k, v in got.items()} == expected


def test_mix_meets_budgets(spark):
    rows = [(i, "w " * (1 + i % 7), "en" if i % 3 else None, f"s{i % 4}", 9) for i in range(4000)] + [(None, None, None, None, 9), (5, "", "en", "s1", 9)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, epochs int")
    out = mix_sources(df, F.lit("all"), 0.5, {})
    assert out.columns == ["doc_id", "text", "lang", "source", "epochs"]
    total, used = sum(1 + i % 7 for i in range(4000)), sum(len(r.text.split()) * r.epochs for r in out.collect())
    assert total / 2 <= used <= total / 2 + 8 * 7
    assert mix_sources(df.limit(0), F.lit("all"), 0.5, {}).count() == 0


def test_pairs_with_few_seeds_keep_all_their_passages(spark, monkeypatch):
    """Judging pairs by the words around few seeds first loses no passage."""
    documents = read_table(spark, data_dir("sf0.01"), "documents")
    columns = ["doc", "first_doc", "start", "end", "first_start", "first_end"]
    found = sorted(map(tuple, repeated_passages(documents).select(*columns).collect()))
    monkeypatch.setattr(passages_module, "FEW_SEEDS", 0)
    whole = sorted(map(tuple, repeated_passages(documents).select(*columns).collect()))
    assert found == whole and len(found) > 50
