"""Quality rules with an isolation forest over their statistics.

Two fixed rules reject very short and very repetitive texts. For the rest, an
isolation forest splits rule statistics at random: texts with unusual
statistics end up alone after few splits. Labelled documents set the score
above which a text is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.llm.words import WHITE_SPACE, run_hashes, split_words, text_parts
from hirelake.operators.lineage import staged
from hirelake.sources.tables import read_table

MIN_WORDS = 50
MAX_REPEATED = 50  # per cent of the words
FIT_ROWS = 8192  # labelled documents that the forest is grown from, at most
TREES = 100
TREE_ROWS = 256
GOOD_LOSS = 0.01  # share of documents labelled good that may be rejected
SYMBOLS = b"#*$%&|<>"

STATISTICS = ("word_length", "symbols", "capitals", "repeats")
_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals")


def _repeated_words(grams: np.ndarray) -> int:
    """Words covered by 3-word windows that occur twice or more."""
    _, at, counts = np.unique(grams, return_inverse=True, return_counts=True)
    covered = np.zeros(len(grams) + 2, bool)
    for i in range(3):
        covered[i : i + len(grams)] |= counts[at] > 1
    return int(covered.sum())


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in text_parts(batches, "text"):
        words = split_words(part["text"], WHITE_SPACE, fold=False)
        ends = np.cumsum(np.diff(np.frombuffer(part["text"].buffers()[1], np.int64)[part["text"].offset :][: len(part) + 1]))

        def count(bytes_of_interest: bytes) -> np.ndarray:
            wanted = np.zeros(256, bool)
            wanted[list(bytes_of_interest)] = True
            sums = np.concatenate([[0], np.cumsum(wanted[words.data])])
            return np.diff(sums[ends], prepend=0)

        grams = run_hashes(words.hashes, 3)
        repeats = [_repeated_words(grams[a : b - 2]) if b - a > 3 else 0 for a, b in zip(words.bounds[:-1], words.bounds[1:])]
        lines = [[x for x in t.split(b"\n") if x.strip()] for t in part["text"].cast(pa.large_binary()).to_pylist()]
        # Bytes 0x80 to 0xBF continue a character.
        starts_character = bytes(b for b in range(256) if b not in WHITE_SPACE and not 0x80 <= b < 0xC0)
        columns = [
            words.counts,
            count(starts_character),
            count(SYMBOLS),
            np.array([len(x) - len(set(x)) for x in lines], np.int64),
            np.array(repeats, np.int64),
            count(bytes(range(65, 91))),
        ]
        yield pa.RecordBatch.from_arrays([part["doc_id"], *map(pa.array, columns)], names=["doc_id", *_COUNTS])


def _statistics() -> list:
    """Shares between 0 and 1 (mean word length aside); 0 for empty texts."""
    ratio = lambda a, b: F.coalesce(F.try_divide(F.col(a), F.col(b)), F.lit(0.0))
    pairs = (("word_chars", "n_words"), ("n_symbols", "word_chars"), ("n_capitals", "word_chars"), ("n_repeat_words", "n_words"))
    return [ratio(a, b).alias(name) for name, (a, b) in zip(STATISTICS, pairs)]


def grow_forest(rows: np.ndarray, seed: int = 7) -> list[tuple]:
    """Grow isolation trees over samples of ``rows``. A tree is five arrays by
    node: feature (-1 at a leaf), split, left and right child, path length."""
    rng = np.random.default_rng(seed)
    n = min(TREE_ROWS, len(rows))
    return [_grow_tree(rows[rng.choice(len(rows), n, replace=False)], rng) for _ in range(TREES)]


def _mean_path(n: int) -> float:
    """Mean depth at which a random binary tree of ``n`` rows isolates a row."""
    return 2 * (np.log(n - 1) + np.euler_gamma) - 2 * (n - 1) / n if n > 2 else float(n == 2)


def _grow_tree(rows: np.ndarray, rng: np.random.Generator) -> tuple:
    nodes, open_nodes, limit = [], [(rows, 0, -1, 0)], int(np.ceil(np.log2(max(2, len(rows)))))
    while open_nodes:
        own, depth, parent, side = open_nodes.pop()
        if parent >= 0:
            nodes[parent][2 + side] = len(nodes)
        low, high = own.min(axis=0), own.max(axis=0)
        free = np.flatnonzero(high > low)
        if depth >= limit or not len(free):
            nodes.append([-1, 0.0, 0, 0, depth + _mean_path(len(own))])
            continue
        feature = rng.choice(free)
        split = rng.uniform(low[feature], high[feature])
        below = own[:, feature] <= split
        open_nodes += [(own[~below], depth + 1, len(nodes), 1), (own[below], depth + 1, len(nodes), 0)]
        nodes.append([feature, split, 0, 0, 0.0])
    return tuple(np.array(c) for c in zip(*nodes))


def anomaly(forest: list[tuple], rows: np.ndarray) -> np.ndarray:
    """Anomaly score of each row, between 0 (usual) and 1 (isolated at once)."""
    total = np.zeros(len(rows))
    for feature, split, left, right, path in forest:
        at = np.zeros(len(rows), np.int64)
        while (inner := feature[at] >= 0).any():
            below = rows[np.arange(len(rows)), feature[at]] <= split[at]
            at = np.where(inner, np.where(below, left[at], right[at]), at)
        total += path[at]
    return 2.0 ** (-total / len(forest) / max(_mean_path(TREE_ROWS), 1e-9))


def _threshold(scored: DataFrame) -> float:
    """The lowest score that rejects at most ``GOOD_LOSS`` of the documents
    labelled good, from a histogram over all labelled documents."""
    cells = scored.groupBy(F.floor(F.col("score") * 1000).alias("cell"))
    counts = cells.agg(F.count_if(F.col("quality") == 1).alias("good"), F.count_if(F.col("quality") == 0).alias("bad")).toPandas()
    counts = counts.sort_values("cell", ascending=False)
    if not counts["good"].sum() or not counts["bad"].sum():
        return 1.0
    allowed = counts[counts["good"].cumsum() <= GOOD_LOSS * counts["good"].sum()]
    return float(allowed["cell"].min()) / 1000 if len(allowed) else 1.0


def quality_rules(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Measure every document and decide whether to keep it.

    ``documents`` needs ``doc_id`` and ``text``; ``labels`` has ``doc_id`` and
    ``quality`` (1 good, 0 bad). Returns one row per document: ``doc_id``, the
    counts, ``base_failed``, ``score`` (0 to 1, higher is more unusual) and
    ``kept``. NULL and empty texts have no words and fail the base rules.
    Without labels of both kinds only the base rules decide. Of rows that
    repeat a ``doc_id`` in ``labels`` each counts.
    """
    id_type = documents.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, " + ", ".join(f"{c} bigint" for c in _COUNTS)
    measured = documents.select("doc_id", "text").mapInArrow(_measure, schema)
    failed = F.expr(f"n_words < {MIN_WORDS} or 100 * n_repeat_words > {MAX_REPEATED} * n_words")
    measured = staged(measured.select("*", *_statistics(), failed.alias("base_failed")), "text-statistics")
    known = labels.select("doc_id", "quality").where("quality in (0, 1)")
    labelled = staged(measured.join(known, "doc_id").select("doc_id", "quality", "base_failed", *STATISTICS), "labelled-statistics")
    sample = labelled.orderBy(F.xxhash64("doc_id"), *STATISTICS).limit(FIT_ROWS).toPandas()
    forest = grow_forest(sample[list(STATISTICS)].to_numpy(float)) if len(sample) > 1 else None

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.column_stack([batch[c].to_numpy(zero_copy_only=False) for c in STATISTICS])
            scores = anomaly(forest, rows) if forest else np.zeros(len(rows))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)], names=[*batch.schema.names, "score"])

    with_score = lambda df: df.mapInArrow(score, ", ".join(f"{n} {t}" for n, t in df.dtypes) + ", score double")
    limit = _threshold(with_score(labelled.where("not base_failed")))
    return (
        with_score(measured)
        .withColumn("kept", ~F.col("base_failed") & (F.col("score") < limit))
        .select("doc_id", *_COUNTS[:5], "base_failed", "kept", "score")
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule counts and the keep decision of every document."""
    return quality_rules(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
