"""Fingerprints and their groups against a plain comparison of all pairs."""

import random
import re

import numpy as np
import xxhash
from pyspark.sql import functions as F

from hirelake.llm import fingerprints as P


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    runs = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(run.encode(), seed=42) for run in runs]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_groups(rows):
    prints = [plain_fingerprint(text) for _, text in rows]
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 4:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    smallest = {}
    for (doc_id, _), g in zip(rows, group):
        smallest[g] = min(smallest.get(g, doc_id), doc_id)
    return sorted((doc_id, f"{p:016x}", smallest[g]) for (doc_id, _), p, g in zip(rows, prints, group))


def made_up_texts():
    """Made-up texts: near copies that chain, equal ones, and odd ones."""
    draw = random.Random(5)
    texts = [None, "", " \t\n", "One", "one", "two words", "Ünïcode stays ONE word", "a\x0bb\x0cc\rd"]
    for _ in range(12):
        words = [f"w{draw.randrange(5000)}" for _ in range(400)]
        for _ in range(5):
            texts.append(("  " if draw.random() < 0.3 else " ").join(words))
            words[draw.randrange(400)] = "Changed"
    return texts + texts[-3:]


def test_groups_match_all_pairs(spark, monkeypatch):
    rows = list(enumerate(made_up_texts()))
    documents = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id int, text string, component_id string")
    expected = plain_groups(rows)
    assert len({c for _, _, c in expected}) < len(rows) - 20
    assert sorted(map(tuple, P.fingerprint_groups(documents).collect())) == expected
    # Small tiles: several for each number of set bits, compared in strips.
    monkeypatch.setattr(P, "TILE", 2)
    assert sorted(map(tuple, P.fingerprint_groups(documents).collect())) == expected


def test_tiles_bring_close_fingerprints_together(spark, monkeypatch):
    monkeypatch.setattr(P, "TILE", 50)
    draw = random.Random(1)
    values = {0, 2**64 - 1} | {draw.getrandbits(64) for _ in range(300)}
    for value in list(values):
        values.add(value ^ (1 << draw.randrange(64)) ^ (1 << draw.randrange(64)) ^ 1 ^ (1 << 63))
    signed = [v - 2**64 if v >= 2**63 else v for v in values]
    pairs = P._tile_pairs(spark.createDataFrame([(v,) for v in signed], "print long")).collect()
    tasks = {}
    for row in pairs:
        tasks.setdefault(row["print"], set()).add((row["low"], row["high"]))
    for a in signed:
        for b in signed:
            if ((a ^ b) % 2**64).bit_count() <= 4:
                assert tasks[a] & tasks[b]


def test_labels_merge_along_chains():
    label = P.merge_labels(np.arange(6), np.array([5, 3, 4]), np.array([4, 2, 3]))
    assert label.tolist() == [0, 1, 2, 2, 2, 2]


def test_long_texts_null_ids_and_no_rows(spark):
    long_text = " ".join(f"w{i}" for i in range(70_000))
    documents = spark.createDataFrame([(None, long_text), (7, long_text), (7, long_text), (None, "alone here")], "doc_id long, text string")
    found = P.fingerprint_groups(documents)
    same = f"{plain_fingerprint(long_text):016x}"
    assert sorted(map(tuple, found.where(F.col("fingerprint") == same).collect()), key=str) == [(7, same, 7), (7, same, 7), (None, same, 7)]
    assert found.where("doc_id is null and component_id is null").count() == 1
    assert P.fingerprint_groups(documents.limit(0)).count() == 0
