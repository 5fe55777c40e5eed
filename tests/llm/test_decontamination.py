"""Decontamination against a brute-force search for every window."""

import hashlib
import re

from hirelake.llm.decontamination import document_contamination, mark_contamination
from tests.support import data_dir

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return WORD.findall(folded)


def brute_force(documents, benchmark):
    windows = {}
    for item, text in benchmark:
        w = words(text)
        size = min(13, len(w))
        for i in range(len(w) - size + 1) if w else ():
            windows.setdefault(tuple(w[i : i + size]), set()).add(item)
    sizes = {len(w) for w in windows}
    out = []
    for doc_id, text in documents:
        w, hit, items = words(text), set(), set()
        for size in sizes:
            for i in range(len(w) - size + 1):
                if tuple(w[i : i + size]) in windows:
                    hit.update(range(i, i + size))
                    items |= windows[tuple(w[i : i + size])]
        out.append((doc_id, len(w), len(hit), sorted(str(i) for i in items if i is not None)))
    return sorted(out, key=str)


def test_made_up_rows(spark):
    # Invented texts: short, empty, repeated and missing items and documents.
    item = " ".join(f"w{i}" for i in range(30))
    benchmark = [(1, item), (2, "Just Four short words"), (3, ""), (4, None), (5, item), (None, "no id here at all"), (10, "x")]
    documents = [
        (1, "a b " + " ".join(f"W{i}," for i in range(5, 20)) + " c"),
        (2, " ".join(f"w{i}" for i in range(12))),
        (3, "so just four SHORT words, just four short words; x"),
        (4, None), (5, ""), (6, "!!"), (7, item + " é " + item), (7, "no id here at all"), (None, item),
        (8, "x " * 50_000),
    ]
    docs = spark.createDataFrame([(*d, "en") for d in documents], "doc_id long, text string, item_id string")
    bench = spark.createDataFrame([(*b, 1) for b in benchmark], "item_id long, text string, doc_id int")
    got = mark_contamination(docs, bench).collect()
    assert sorted(((r.doc_id, r.n_words, r.n_hit, r.item_ids) for r in got), key=str) == brute_force(documents, benchmark)
    assert mark_contamination(docs, bench.limit(0)).where("n_hit > 0").count() == 0
    assert mark_contamination(docs.limit(0), bench).count() == 0


def test_very_many_hit_ranges(spark):
    # Every other word is an item of one word, so no two hit ranges touch.
    docs = spark.createDataFrame([(1, "hit miss " * 100_000), (2, "miss hit hit"), (3, "miss")], "doc_id long, text string")
    bench = spark.createDataFrame([(1, "hit")], "item_id long, text string")
    got = {r.doc_id: r for r in mark_contamination(docs, bench).collect()}
    assert [(s.start, s.end) for s in got[1].spans] == [(i, i + 1) for i in range(0, 200_000, 2)]
    assert [(s.start, s.end) for s in got[2].spans] == [(1, 3)] and got[3].spans == []


def test_landed_documents(spark):
    read = lambda t: spark.read.parquet(f"{data_dir('sf0.01')}/{t}.parquet")
    expected = brute_force(read("documents").select("doc_id", "text").collect(), read("benchmark").select("item_id", "text").collect())
    got = document_contamination(spark, data_dir("sf0.01")).collect()
    digest = lambda items: hashlib.sha256(",".join(items).encode()).hexdigest()
    assert sorted(((r.doc_id, r.n_words, r.n_hit, r.n_items, r.items_sha256) for r in got), key=str) == [
        (d, n, h, len(i), digest(i)) for d, n, h, i in expected
    ]
    assert any(r.contaminated for r in got)
