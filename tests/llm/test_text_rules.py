"""Quality counts, licence phrases and toxicity scores against plain Python."""

import re

from hirelake.llm.licences import licence_notices
from hirelake.llm.quality import quality_rules
from hirelake.llm.toxicity import document_toxicity, toxicity_scores
from tests.support import data_dir

WORD = re.compile(r"[^\x20\x09-\x0D]+")

# Invented texts, with missing, empty and very long ones and clashing columns.
TEXTS = [None, "", " \n\t", "one", "a b c a b c a b c", "x | y\nx | y\n\nx | y", "é ü ß #$ <b>\r\nÉ", "lorem ipsum " * 30_000, "Z" * 99]


def rule_counts(text):
    text = text or ""
    words, lines, windows = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)], {}
    for i in range(len(words) - 2):
        windows.setdefault(tuple(words[i : i + 3]), []).append(i)
    repeated = {i + k for at in windows.values() if len(at) > 1 for i in at for k in range(3)}
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)


def frames(spark):
    docs = spark.createDataFrame([(i, t, 0.5, "k") for i, t in enumerate(TEXTS)], "doc_id long, text string, score double, kind string")
    labels = spark.createDataFrame([(i, i % 2, i % 2, None) for i in range(20)] + [(None, None, None, None)], "doc_id long, quality int, toxic int, text string")
    return docs, labels


def test_quality_counts(spark):
    docs, labels = frames(spark)
    for known in (labels, labels.limit(0)):
        got = {r.doc_id: r for r in quality_rules(docs, known).collect()}
        for i, text in enumerate(TEXTS):
            r, n = got[i], rule_counts(text)
            assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == n
            assert r.base_failed == (n[0] < 50 or 100 * n[4] > 50 * n[0])
            assert not (r.kept and r.base_failed)
    assert quality_rules(docs.limit(0), labels).count() == 0


def test_licence_phrases_and_typing_errors(spark):
    # Invented notices; the third has two typing errors.
    texts = [None, "", "CC-BY cc by, cc/BY", "x Releazed under the MIT Licence.", "all rights. Reserved General Public License", "every right is reserved"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in licence_notices(docs).collect()}
    assert [(got[i].n_words, got[i].places, got[i].phrases) for i in range(6)] == [
        (0, [], []), (0, [], []), (6, [0, 2, 4], ["cc-by"]), (6, [], []), (6, [0, 3], ["gpl", "reserved"]), (4, [], []),
    ]
    assert [(n.label, n.first_word, n.last_word, n.errors) for n in got[3].notices] == [("mit", 1, 5, 2)]
    assert not got[5].notices


def test_errors_never_name_another_licence(spark):
    # Invented notices; the last three have typing errors.
    texts = {
        "released under the gpl license": ["gpl"], "Released under the BSD license.": ["bsd"], "released under the isc license": ["isc"],
        "released under the mpl license": ["mpl"], "licensed under cc nc": [], "creative commons noncommercial": [], "released under the xyz license": [],
        "licenced under the MIT licence": ["mit"], "Licensed under the Apche License": ["apache"], "released undr the gpl licence": ["gpl"],
    }
    docs = spark.createDataFrame([(t, t, 1, "x") for t in texts] * 2, "doc_id string, text string, places int, notices string")
    got = [(r.doc_id, sorted({n.label for n in r.notices})) for r in licence_notices(docs).collect()]
    assert sorted(got) == sorted([*texts.items()] * 2)
    assert licence_notices(docs.limit(0)).count() == 0


def test_places_in_a_very_long_text(spark):
    # Each phrase is counted from the start of the text, which took minutes when done anew for every phrase.
    docs = spark.createDataFrame([(1, "cc by x " * 300_000)], "doc_id long, text string")
    got = licence_notices(docs).selectExpr("n_words", "size(places) n", "array_max(places) last").first()
    assert tuple(got) == (900_000, 300_000, 899_997)


def test_toxicity_on_held_out_labels(spark):
    scores = document_toxicity(spark, data_dir("sf0.1")).where("held_out")
    labels = spark.read.parquet(f"{data_dir('sf0.1')}/labels.parquet")
    rows = scores.join(labels, "doc_id").select("toxic", "predicted").collect()
    toxic, clean = ([r.predicted for r in rows if r.toxic == t] for t in (1, 0))
    assert sum(toxic) > 0.8 * len(toxic) and sum(clean) < 0.05 * len(clean)


def test_toxicity_of_odd_rows(spark):
    docs, labels = frames(spark)
    for known in (labels, labels.limit(0)):
        got = toxicity_scores(docs, known).collect()
        assert len(got) == len(TEXTS) and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in got)
    assert toxicity_scores(docs.limit(0), labels).count() == 0
