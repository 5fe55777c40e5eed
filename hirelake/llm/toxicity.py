"""Toxicity scores learnt from confirmed toxic texts and unlabelled ones.

Only few texts are confirmed as toxic, and unlabelled text holds toxic texts
too, so it can't serve as a clean negative class. The classifier minimises a
non-negative positive-unlabelled risk: the loss of unlabelled texts as
negatives, less the part that the toxic ones among them add by the class
prior, and never below zero.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.llm.words import NOT_ALPHANUMERIC, lists, mix, split_words, text_parts
from hirelake.sources.tables import read_table

FIT_TOXIC = 2000  # confirmed toxic texts to learn from, at most
FIT_UNLABELLED = 6000  # unlabelled texts to learn from, at most
FIT_CLEAN = 3000  # texts labelled clean to calibrate with, at most
CUT = 0.3
FEATURE_BITS = 20
PREFIXES = (4, 5, 6, 7, 8)  # bytes; word beginnings catch inflected forms
MIN_TEXTS = 3  # toxic texts that a feature must occur in
MIN_SHARE = 0.015  # share of the toxic texts that a feature must occur in
MIN_EXCESS = 4.0  # standard errors by which it must be more common there
STEPS = 300
PENALTY = 1e-3


def text_features(texts: pa.Array, wanted: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashed words and word beginnings of each text, as parallel
    arrays of text numbers (ascending) and features. ``wanted`` flags the
    features to return."""
    words = split_words(texts, NOT_ALPHANUMERIC, fold=True)
    text = np.repeat(np.arange(len(texts), dtype=np.int64), words.counts)
    codes = [words.hashes]
    prefix, length = np.zeros(len(words.starts), np.uint64), words.ends - words.starts
    fold = np.arange(256, dtype=np.uint64)
    fold[65:91] += np.uint64(32)
    for i in range(max(PREFIXES)):
        in_word = length > i
        letters = fold[words.data[np.where(in_word, words.starts + i, 0)]] if len(words.data) else prefix
        prefix = np.where(in_word, prefix * np.uint64(0x100000001B3) + letters + np.uint64(1), np.uint64(0))
        if i + 1 in PREFIXES:
            codes.append(np.where(in_word, mix(prefix), np.uint64(0)))
    found = []
    for code in codes:
        feature = (code >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)
        keep = code != 0 if wanted is None else (code != 0) & wanted[feature]
        found.append((text[keep] << FEATURE_BITS) | feature[keep])
    pairs = np.unique(np.concatenate(found))
    return pairs >> FEATURE_BITS, pairs & ((1 << FEATURE_BITS) - 1)


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in text_parts(batches, "text"):
        text, feature = text_features(part["text"])
        column = lists(feature.astype(np.int32), np.bincount(text, minlength=len(part)))
        yield pa.RecordBatch.from_arrays([part["kind"], column], names=["kind", "features"])


def fit(toxic: list[np.ndarray], unlabelled: list[np.ndarray], prior: float) -> tuple[np.ndarray, float]:
    """Weights by feature and the intercept of a logistic model that minimises
    the non-negative positive-unlabelled risk. ``prior`` is the expected share
    of toxic texts among the unlabelled."""
    weights = np.zeros(1 << FEATURE_BITS, np.float32)
    base = float(np.log(prior / (1 - prior)))
    if not toxic or not unlabelled:
        return weights, base
    common = np.bincount(np.concatenate(toxic), minlength=len(weights))
    usual = (np.bincount(np.concatenate(unlabelled), minlength=len(weights)) + 1) / (len(unlabelled) + 1)
    excess = (common / len(toxic) - usual) / np.sqrt(usual / len(toxic))
    used = np.flatnonzero((common >= max(MIN_TEXTS, MIN_SHARE * len(toxic))) & (excess >= MIN_EXCESS))
    column = np.full(len(weights), -1)
    column[used] = np.arange(len(used))
    texts = toxic + unlabelled
    rows = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    columns = column[np.concatenate(texts)]
    rows, columns = rows[columns >= 0], columns[columns >= 0]
    positive = np.arange(len(texts)) < len(toxic)
    w, b = np.zeros(len(used) + 1), base
    w[-1] = b
    first, second = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, STEPS + 1):
        p = 1 / (1 + np.exp(-(np.bincount(rows, w[columns], len(texts)) + w[-1])))
        loss = -np.log(np.maximum(1 - p, 1e-12))  # as a negative
        negative_risk = loss[~positive].mean() - prior * loss[positive].mean()
        slope = np.where(positive, -prior * p / len(toxic), p / len(unlabelled))
        if negative_risk >= 0:
            slope += np.where(positive, prior * (p - 1) / len(toxic), 0)
        else:  # the model fits chance: step back
            slope = -slope
        gradient = np.append(np.bincount(columns, slope[rows], len(used)), slope.sum()) + PENALTY * w
        first, second = 0.9 * first + 0.1 * gradient, 0.999 * second + 0.001 * gradient**2
        w -= 0.05 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    weights[used] = w[:-1]
    return weights, float(w[-1])


def calibrate(logits: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Slope and intercept that turn logits into probabilities, fitted to
    labelled texts by logistic regression with one pseudo-count per class."""
    if not len(toxic) or not toxic.any() or toxic.all():
        return 1.0, 0.0
    n = toxic.sum()
    target = np.where(toxic, (n + 1) / (n + 2), 1 / (len(toxic) - n + 2))
    rows, w = np.column_stack([logits, np.ones(len(logits))]), np.array([1.0, 0.0])
    for _ in range(30):
        p = 1 / (1 + np.exp(-rows @ w))
        curve = (rows * (p * (1 - p))[:, None]).T @ rows + 1e-3 * np.eye(2)
        w += np.clip(np.linalg.solve(curve, rows.T @ (target - p)), -1, 1)
    return float(w[0]), float(w[1])


def held_out(doc_id: str = "doc_id") -> F.Column:
    """A fixed quarter of all documents, whose labels are never learnt from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def toxicity_scores(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every text: ``doc_id``, ``held_out``, ``score`` (0 to 1, higher is
    likelier toxic) and ``predicted`` (1 from ``CUT`` on).

    ``documents`` needs ``doc_id`` and ``text``; ``labels`` has ``doc_id`` and
    ``toxic`` (1 confirmed toxic). Only the text is an input of the score; NULL
    and empty texts get the score of a text without known words. Without
    confirmed toxic texts every text gets the prior.
    """
    scores = documents.select("doc_id", "text").mapInArrow(
        text_scorer(documents, labels), f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, score double"
    )
    return scores.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= CUT).cast("int").alias("predicted"))


def text_scorer(documents: DataFrame, labels: DataFrame):
    """Learn from ``documents`` and ``labels``, and return a function for
    ``mapInArrow`` that replaces the last column, ``text``, by its ``score``."""
    known = labels.where(~held_out()).where("toxic in (0, 1)").select("doc_id", "toxic")
    shares = known.agg(F.avg("toxic"), F.count(F.lit(1))).first()
    prior = min(0.5, max(0.001, shares[0] or 0.0))
    texts = documents.select("doc_id", "text").where(~held_out() & F.col("text").isNotNull())
    order = [F.xxhash64("doc_id", F.lit("fit")), "doc_id"]
    unlabelled = texts.select("doc_id").join(known, "doc_id", "left_anti").orderBy(*order).limit(FIT_UNLABELLED)
    chosen = (
        known.where("toxic = 1").select("doc_id", F.lit("toxic").alias("kind")).orderBy(*order).limit(FIT_TOXIC)
        .union(known.where("toxic = 0").select("doc_id", F.lit("clean")).orderBy(*order).limit(FIT_CLEAN))
        .union(unlabelled.select("doc_id", F.lit("unlabelled")))
    )
    sample = texts.join(F.broadcast(chosen), "doc_id").select("kind", "text")
    sample = sample.mapInArrow(_features, "kind string, features array<int>").toArrow()
    kinds = np.array(sample["kind"].to_pylist(), dtype=str)
    features = list(sample["features"].combine_chunks().to_numpy(zero_copy_only=False)) if len(sample) else []
    of = lambda kind: [features[i] for i in np.flatnonzero(kinds == kind)]
    weights, base = fit(of("toxic"), of("unlabelled"), prior)
    labelled = of("toxic") + of("clean")
    logits = np.array([base + weights[f].sum() for f in labelled])
    slope, shift = calibrate(logits, np.arange(len(labelled)) < len(of("toxic")))
    weights, base = weights * np.float32(slope), base * slope + shift
    model = documents.sparkSession.sparkContext.broadcast((weights, weights != 0, base))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, wanted, base = model.value
        for part in text_parts(batches, "text"):
            text, feature = text_features(part["text"], wanted)
            logit = base + np.bincount(text, weights[feature], len(part))
            scores = pa.array(1 / (1 + np.exp(-logit)))
            yield pa.RecordBatch.from_arrays([*part.columns[:-1], scores], names=[*part.schema.names[:-1], "score"])

    return score


def drop_toxic(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that score below ``CUT``, with all their columns."""
    scorer = text_scorer(documents, labels)

    # Only the text goes to Python, and only its score comes back.
    @F.arrow_udf("double")
    def score(text: pa.Array) -> pa.Array:
        parts = [part["score"] for part in scorer(iter([pa.record_batch([text], names=["text"])]))]
        return pa.concat_arrays(parts) if parts else pa.array([], pa.float64())

    return documents.where(score("text") < CUT)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document."""
    return toxicity_scores(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
