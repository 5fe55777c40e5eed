"""Source divergence against plain counts, and its perfect hash."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from hirelake.llm import divergence as D


def plain_divergence(rows, top):
    rows = [tuple(v or "" for v in row) for row in rows]
    terms = [re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text)) for _, _, text in rows]
    found, counts = defaultdict(Counter), defaultdict(Counter)
    for (lang, _, _), own in zip(rows, terms):
        found[lang].update(set(own))
    kept = {lang: {t for t, n in c.items() if n >= 3} for lang, c in found.items()}
    for (lang, source, _), own in zip(rows, terms):
        counts[lang, source].update(t for t in own if t in kept[lang])
        counts[lang, None].update(t for t in own if t in kept[lang])
    share = lambda group, t: 1 + 10**9 * (counts[group][t] + 1) // (sum(counts[group].values()) + len(kept[group[0]]))
    out = []
    for lang, source in {(lang, source) for lang, source, _ in rows}:
        def ranked(part, values, limit=None):
            order = sorted(values.items(), key=lambda kv: (-kv[1], kv[0].encode()))[:limit]
            out.extend((lang, source, part, item, value, i + 1) for i, (item, value) in enumerate(order))

        difference = lambda p, q: (p - q) ** 2 // q
        others = {s for l, s, _ in rows if l == lang and s != source}
        ranked("pair", {s: sum(difference(share((lang, source), t), share((lang, s), t)) for t in kept[lang]) for s in others})
        usual = {t: (share((lang, source), t), share((lang, None), t)) for t in kept[lang] if counts[lang, source][t]}
        ranked("term", {t: difference(p, q) for t, (p, q) in usual.items() if p > q}, top)
    return sorted(out)


def made_up_rows():
    """Made-up texts in which each source prefers its own words."""
    draw = random.Random(11)
    rows = []
    for i in range(240):
        source = draw.choice(["a", "b", "c", None, "Ünï"])
        words = [f"{draw.choice('abcdefgh')}{draw.choice('xyzé')}{chr(97 + draw.randrange(8))}" for _ in range(draw.randrange(60))]
        rows.append((draw.choice(["en"] * 5 + ["de", None]), source, " ".join(words + [f"Only{source}", "1", "x-y"])))
    rows += [("fr", "a", "rare words"), ("fr", "b", None), ("it", "a", ""), ("en", "a", "long " * 200_000)]
    return rows + rows[:3]


@pytest.mark.parametrize("limits", [{}, {"SHARD_TERMS": 40, "ROUND_TERMS": 90, "HELD_SLOTS": 100, "BLOCK_CELLS": 100}])
def test_matches_plain_counts(spark, monkeypatch, limits):
    monkeypatch.setattr(D, "TOP_TERMS", 20)
    for name, value in limits.items():
        monkeypatch.setattr(D, name, value)
    rows = made_up_rows()
    documents = spark.createDataFrame([(*row, 1, 2) for row in rows], "lang string, source string, text string, n int, slot int")
    assert sorted(map(tuple, D.source_divergence(documents).collect())) == plain_divergence(rows, 20)


def test_no_documents(spark):
    assert D.source_divergence(spark.createDataFrame([], "lang string, source string, text string")).count() == 0


def test_perfect_hash_numbers_its_keys_without_gaps():
    keys = np.random.default_rng(2).integers(0, 2**63, 50_000).astype(np.uint64)
    levels = D.hash_levels(keys)
    assert sorted(D.hash_slots(levels, keys)) == list(range(len(keys)))
    assert sum(bits.nbytes * 8 for bits in levels) < 6 * len(keys)


def test_terms_with_equal_keys_and_foreign_terms():
    table = pa.table({"key": pa.array([5, 5, 9, 11]), "term": ["one", "two", "three", "four"]})
    row = D._build_shard((pa.scalar("en"), pa.scalar(0)), table)
    levels = [np.frombuffer(bits, "<u8") for bits in row["levels"][0].as_py()]
    shard = D.Shard(100, levels, row["terms"][0].values)
    found = shard.find(pa.array(["one", "two", "three", "four", "five", "six"]), np.array([5, 5, 9, 11, 9, 77], np.uint64))
    assert sorted(found[:4]) == [100, 101, 102, 103] and found[4:].tolist() == [-1, -1]
