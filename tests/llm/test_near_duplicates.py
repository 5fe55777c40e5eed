"""Near-duplicate groups against a comparison of all pairs."""

import random
import re

from hirelake.llm import near_duplicates as near_duplicates_module
from hirelake.llm.near_duplicates import document_groups, near_duplicates
from tests.support import data_dir


def shingles(text):
    w = [re.sub("[A-Z]", lambda m: m[0].lower(), x) for x in re.findall(r"[^\x20\x09-\x0D]+", text or "")]
    return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def brute_force(rows):
    """Expected (doc_id, n_shingles, component) by comparing every two rows."""
    sets = [(d, shingles(t)) for d, t in rows]
    label = {d: d for d, _ in sets}

    def root(d):
        while label[d] != d:
            d = label[d]
        return d

    for i, (a, x) in enumerate(sets):
        for b, y in sets[:i]:
            shared = len(x & y)
            if shared and 100 * shared >= 75 * len(x | y):
                low, high = sorted((root(a), root(b)))
                label[high] = low
    return sorted((d, len(s), root(d)) for d, s in sets)


def rows_of(df):
    return sorted((r.doc_id, r.n_shingles, r.component_id) for r in df.collect())


def test_copies_with_edits(spark):
    # Invented texts: copies with up to a few changed words chain into groups.
    rng = random.Random(3)
    rows = [(1000, None), (1001, ""), (1002, " \n"), (1003, "Two words"), (1004, "two  WORDS"), (1005, "five words are in here")]
    for base in range(12):
        words = [f"w{rng.randrange(500)}" for _ in range(rng.choice([6, 30, 90, 400]))]
        for _ in range(25):
            copy = list(words)
            for _ in range(rng.randrange(0, max(2, len(words) // 20))):
                copy[rng.randrange(len(copy))] = f"x{rng.randrange(10**6)}"
            rows.append((len(rows), " ".join(copy)))
    df = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as node", "2 as kept")
    assert rows_of(near_duplicates(df)) == brute_force(rows)
    assert near_duplicates(df.limit(0)).count() == 0
    odd = spark.createDataFrame([(1, "a b c d e f"), (1, "a b c d e f"), (None, "a b c d e f"), (None, "other words"), (2, None)], "doc_id long, text string")
    got = sorted(((r.doc_id, r.component_id, r.kept) for r in near_duplicates(odd).collect()), key=str)
    assert got == [(1, 1, True), (1, 1, True), (2, 2, True), (None, 1, False), (None, None, True)]


def test_landed_documents(spark):
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet").collect()]
    assert rows_of(document_groups(spark, data_dir("sf0.01"))) == brute_force(rows)


def test_many_short_documents_are_dealt_into_small_blocks(spark, monkeypatch):
    # Invented six-word texts that share five words: few shingles, many documents.
    monkeypatch.setattr(near_duplicates_module, "BLOCK_DOCUMENTS", 20)
    rng = random.Random(9)
    rows = [(i, f"same five words as w{rng.randrange(300)}") for i in range(150)]
    rows += [(150 + i, " ".join([f"x{j}" for j in range(30)] + ["end"] * (i % 3))) for i in range(60)]
    sizes = near_duplicates_module._blocks(spark.createDataFrame([(i, 0, 2) for i in range(150)], "node long, pivot long, n_shingles long"))
    assert max(r["count"] for r in sizes.groupBy("low", "high").count().collect()) < 60
    assert rows_of(near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))) == brute_force(rows)
