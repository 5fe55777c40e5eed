"""The corpus manifest against a tree built in plain Python."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from hirelake.llm import manifest as M

SCHEMA = "doc_id long, source string, lang string, n_chars int, text string, tree string, node string"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(row):
    parts = [None if v is None else str(v) for v in row[:5]]
    return sha("".join("-" if p is None else f"{len(p.encode())}:{p}" for p in parts))


def climb(nodes, fanout):
    """The root, and each node's siblings level by level."""
    paths, members = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = range(0, len(nodes), fanout)
        for low in runs:
            for own in range(low, min(low + fanout, len(nodes))):
                beside = "".join(nodes[low:own]) + "".join(nodes[own + 1 : low + fanout])
                for i in members[own]:
                    paths[i].append(beside)
        members = [sum(members[low : low + fanout], []) for low in runs]
        nodes = [sha("".join(nodes[low : low + fanout])) for low in runs]
    return nodes[0], ["".join(path) for path in paths]


def plain_manifest(rows, fanout):
    langs = sorted({r[2] for r in rows}, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = {}
    for lang in langs:
        own = sorted((r for r in rows if r[2] == lang), key=lambda r: (r[0] is not None, r[0] or 0, leaf(r)))
        trees[lang] = own, *climb([leaf(r) for r in own], fanout)
    root, above = climb([trees[lang][1] for lang in langs], fanout)
    return sorted(
        (str(r[0]), leaf(r), trees[lang][1], root, sha(path + up))
        for lang, up in zip(langs, above)
        for r, path in zip(trees[lang][0], trees[lang][2])
    )


def made_up_rows():
    """Made-up documents: one language has most rows, one has a single row."""
    draw = random.Random(3)
    rows = [(i, draw.choice(["a", None, "b:"]), draw.choice(["en"] * 6 + ["", None, "fr"]), draw.choice([None, 7]), f"té{i}") for i in range(150)]
    rows += [(200, "a", "zz", 1, None), (None, None, None, None, None), (3, "a", "en", 1, ""), (3, "a", "en", 1, ""), (9, "a", "en", 1, "w " * 300_000)]
    return [(*row, "clash", "clash") for row in rows]


@pytest.mark.parametrize("fanout,span", [(2, 1024), (2, 8), (3, 9)])
def test_matches_plain_tree(spark, monkeypatch, fanout, span):
    monkeypatch.setattr(M, "SPAN", span)
    rows = made_up_rows()
    found = M.build_manifest(spark.createDataFrame(rows, SCHEMA), fanout)
    found = found.select(F.coalesce(F.col("doc_id").cast("string"), F.lit("None")), "leaf", "subroot", "root", M.proof_hash(F.col("path")))
    assert sorted(map(tuple, found.collect())) == plain_manifest(rows, fanout)


def test_only_changed_documents_fail_the_proof(spark):
    documents = spark.createDataFrame(made_up_rows(), SCHEMA)
    changed = F.when(F.col("doc_id") % 10 == 3, F.concat("text", F.lit("!"))).otherwise(F.col("text"))
    received = documents.withColumn("received", M.row_hash(*map(F.col, M.FIELDS[:4]), changed))
    checked = M.check_documents(M.build_manifest(received, keep=["received"]), "received").collect()
    assert len(checked) == documents.count()
    assert all(row["verified"] == ((row["doc_id"] or 0) % 10 != 3) for row in checked)


def test_one_document_and_none(spark):
    documents = spark.createDataFrame(made_up_rows()[:1], SCHEMA)
    row = M.build_manifest(documents).first()
    assert row["leaf"] == row["subroot"] == row["root"] and row["path"] == []
    assert M.build_manifest(documents.limit(0)).count() == 0
