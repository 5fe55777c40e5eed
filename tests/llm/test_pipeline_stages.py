"""Stages of the corpus pipeline that drop documents or cut their texts."""

from hirelake.llm.bit_filter import without_ids
from hirelake.llm.repeated_passages import drop_repeats
from hirelake.llm.toxicity import drop_toxic, toxicity_scores

SCHEMA = "doc_id long, text string, score double, n_chars int"


def test_toxic_documents_go_and_all_others_stay_as_they_are(spark):
    """Made-up texts in which one word marks the toxic ones."""
    rows = [(i, f"{'grawlix' if i % 4 == 0 else 'friendly'} words about topic {i % 17} and {i % 5}", 0.9, i) for i in range(400)]
    rows += [(1000, None, None, None), (None, "friendly words", 1.0, 3), (1001, "", 0.0, 0), (1, rows[1][1], 0.9, 1)]
    documents = spark.createDataFrame(rows, SCHEMA)
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(200)], "doc_id long, toxic int")
    kept = sorted(map(tuple, drop_toxic(documents, labels).collect()), key=str)
    assert kept == sorted((r for r in rows if "grawlix" not in (r[1] or "")), key=str)
    flagged = toxicity_scores(documents, labels).where("predicted = 1").count()
    assert len(kept) + flagged == len(rows)


def test_dropping_ids_keeps_rows_without_one(spark):
    documents = spark.createDataFrame([(i, f"t{i}", None, i) for i in range(50)] + [(None, "x", None, 1), (7, "again", None, 1)], SCHEMA)
    kept = without_ids(documents, spark.createDataFrame([(7,), (8,), (99,)], "doc_id long"))
    assert kept.count() == 49 and kept.where("doc_id in (7, 8)").count() == 0 and kept.where("doc_id is null").count() == 1


def test_a_repeated_passage_is_cut_once(spark):
    """Made-up documents that share sixty words."""
    shared = " ".join(f"shared{i}" for i in range(60))
    rows = [(i, f"first{i} {shared} last{i}", None, 0) for i in range(3)] + [(9, None, None, None), (10, "nothing in common", None, 17)]
    found = {r["doc_id"]: r for r in drop_repeats(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert sum(shared in (found[i]["text"]) for i in range(3)) == 1
    assert all(found[i]["text"].startswith(f"first{i}") and found[i]["text"].endswith(f"last{i}") for i in range(3))
    assert found[9]["text"] is None and found[10]["text"] == "nothing in common"
