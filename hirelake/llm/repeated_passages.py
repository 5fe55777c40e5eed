"""Passages that repeat across documents, also with small changes.

Documents share k-mer seeds where they repeat each other. Every seed links its
document to the first one that has it. Seeds that lie in the same order in both
are chained, with a cost for gaps, and the words along each chain are aligned
to find where the passage starts and ends.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from difflib import SequenceMatcher

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.config import scratch_dir
from hirelake.llm.bit_filter import bit_filter, may_match, split_by_key
from hirelake.llm.decontamination import winnow
from hirelake.llm.words import NOT_ALPHANUMERIC, lists, run_hashes, signed, split_words, text_parts
from hirelake.operators.lineage import staged
from hirelake.sources.tables import read_table

MIN_WORDS = 50  # a passage has more words than this
SEED_WINDOW = 16  # equal runs of so many words always share a seed
SEED = 6  # words in a seed
GAP_COST = 0.1  # per word between two seeds, in either document
MAX_GAP = 20  # words between aligned runs of one passage
MIN_RUN = 5  # equal words that let a passage go on after a change
MIN_EQUAL = 0.8  # share of a passage's words that are equal
FEW_SEEDS = 3  # pairs with so few seeds are first judged by the words around them
AROUND = 2 * MIN_WORDS + MAX_GAP  # words on each side of a seed for that


def chains(x: np.ndarray, y: np.ndarray) -> list[np.ndarray]:
    """Chain matches that rise in both documents.

    ``x`` and ``y`` are the places of each match, with ``x`` ascending. A chain
    scores ``SEED`` words per match less ``GAP_COST`` per word between matches.
    A Fenwick tree over ``y`` yields the best earlier match to continue. The
    matches of each chain are returned, the best chain first.
    """
    rank = np.unique(y, return_inverse=True)[1] + 1
    size = int(rank.max()) + 1
    tree, score, previous = [(-np.inf, -1)] * size, np.zeros(len(x)), np.full(len(x), -1)
    at = 0
    while at < len(x):
        to = at
        while to < len(x) and x[to] == x[at]:  # matches of one place can't follow each other
            best, i = (-np.inf, -1), int(rank[to]) - 1
            while i > 0:
                best = max(best, tree[i])
                i -= i & -i
            gain = best[0] - GAP_COST * float(x[to] + y[to])
            score[to], previous[to] = SEED + max(0.0, gain), best[1] if gain > 0 else -1
            to += 1
        for j in range(at, to):
            entry, i = (score[j] + GAP_COST * float(x[j] + y[j]), j), int(rank[j])
            while i < size:
                tree[i] = max(tree[i], entry)
                i += i & -i
        at = to
    used, found = np.zeros(len(x), bool), []
    for end in np.argsort(-score, kind="stable"):
        chain = []
        while end >= 0 and not used[end]:
            used[end] = True
            chain.append(end)
            end = previous[end]
        if chain:
            found.append(np.array(chain[::-1]))
    return found


def _equal_run(a: np.ndarray, b: np.ndarray) -> int:
    """How many first words are equal."""
    n = min(len(a), len(b))
    differ = np.flatnonzero(a[:n] != b[:n])
    return int(differ[0]) if len(differ) else n


def _runs_beyond(a: np.ndarray, b: np.ndarray, i: int, j: int) -> list[list[int]]:
    """Equal runs that go on after places ``i`` and ``j``, across small changes.
    Their seeds may have led to another document."""
    runs = []
    while True:
        near = a[i : i + 2 * MAX_GAP].tolist(), b[j : j + 2 * MAX_GAP].tolist()
        best = SequenceMatcher(None, *near, autojunk=False).find_longest_match()
        if best.size < MIN_RUN:
            return runs
        i, j = i + best.a, j + best.b
        runs.append([i, j, _equal_run(a[i:], b[j:])])
        i, j = i + runs[-1][2], j + runs[-1][2]


def _runs_before(a: np.ndarray, b: np.ndarray, i: int, j: int, low: tuple[int, int]) -> list[list[int]]:
    """The same towards the start, down to the places ``low``."""
    found = _runs_beyond(a[low[0] : i][::-1], b[low[1] : j][::-1], 0, 0)
    return [[i - x - n, j - y - n, n] for x, y, n in reversed(found)]


def align(a: np.ndarray, b: np.ndarray, x: np.ndarray, y: np.ndarray, min_equal: float = MIN_EQUAL) -> list[tuple[int, int, int, int]]:
    """Align word arrays along one chain of matches. Returns the passages as
    (start, end) in ``a`` and in ``b``."""
    runs: list[list[int]] = []  # equal runs: start in a, start in b, length
    for i, j in zip(x.tolist(), y.tolist()):
        if runs and i < runs[-1][0] + runs[-1][2]:
            continue  # inside the run before
        low = (runs[-1][0] + runs[-1][2], runs[-1][1] + runs[-1][2]) if runs else (0, 0)
        if j < low[1]:
            continue
        back = 0
        while i - back > low[0] and j - back > low[1] and a[i - back - 1] == b[j - back - 1]:
            back += 1
        ahead = _equal_run(a[i:], b[j:])
        gap = (i - back - low[0], j - back - low[1])
        if runs and 0 < min(gap) and max(gap) <= MAX_GAP:
            inner = SequenceMatcher(None, a[low[0] : i - back].tolist(), b[low[1] : j - back].tolist(), autojunk=False)
            runs += [[low[0] + m.a, low[1] + m.b, m.size] for m in inner.get_matching_blocks() if m.size]
        elif runs and min(gap) > 0:  # edited words may hold no seed for long, so go on from both sides
            runs += _runs_beyond(a[: i - back], b[: j - back], *low)
            runs += _runs_before(a, b, i - back, j - back, (runs[-1][0] + runs[-1][2], runs[-1][1] + runs[-1][2]))
        runs.append([i - back, j - back, back + ahead])
    i, j, n = runs[-1]
    runs += _runs_beyond(a, b, i + n, j + n)
    i, j, _ = runs[0]
    runs = _runs_before(a, b, i, j, (0, 0)) + runs
    found, first = [], 0
    for k in range(1, len(runs) + 1):
        if k < len(runs) and max(runs[k][0] - runs[k - 1][0], runs[k][1] - runs[k - 1][1]) - runs[k - 1][2] <= MAX_GAP:
            continue
        part, last = runs[first:k], runs[k - 1]
        start, end = part[0][0], last[0] + last[2]
        if end - start > MIN_WORDS and sum(r[2] for r in part) >= min_equal * (end - start):
            found.append((start, end, part[0][1], last[1] + last[2]))
        first = k
    return found


def _seeds(documents: DataFrame, shared: Broadcast | None = None) -> DataFrame:
    """Seeds of every document, or those that the filter ``shared`` lets pass."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_parts(batches, "text"):
            words = split_words(part["text"], NOT_ALPHANUMERIC, fold=True)
            at = winnow(words, SEED_WINDOW, SEED)
            seeds = run_hashes(words.hashes, SEED)[at]
            if shared:
                found = may_match(shared.value, seeds)
                at, seeds = at[found], seeds[found]
            row = np.searchsorted(words.bounds, at, "right") - 1
            columns = [signed(seeds), part["doc"].to_numpy()[row], (at - words.bounds[row]).astype(np.int32)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["seed", "doc", "at"])

    return documents.mapInArrow(scan, "seed bigint, doc bigint, at int")


def _passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = []
        for i in range(len(batch)):
            seeds = batch["seeds"][i].values
            x, y = seeds.field("at").to_numpy(), seeds.field("first_at").to_numpy()
            order = np.lexsort((y, x))
            a, b = (batch[c][i].values.to_numpy() for c in ("words", "first_words"))
            x, y, own = x[order], y[order], []
            for chain in chains(x, y):
                # A weaker chain within a passage that is already found adds nothing.
                if not any(p[0] <= x[chain[0]] and x[chain[-1]] < p[1] for p in own):
                    own += align(a, b, x[chain], y[chain])
            found += [(i, *p) for p in sorted(set(own))]
        rows = np.array(found, np.int32).reshape(-1, 5)
        ids = [batch[c].take(pa.array(rows[:, 0])) for c in ("doc", "first_doc")]
        yield pa.RecordBatch.from_arrays([*ids, *(pa.array(rows[:, k]) for k in range(1, 5))], names=["doc", "first_doc", "start", "end", "first_start", "first_end"])


def _promising(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs in which something longer than ``MIN_WORDS`` goes on around a seed,
    however many of its words are equal."""
    for batch in batches:
        at, first_at = batch["at"].to_numpy(), batch["first_at"].to_numpy()
        keep = np.zeros(len(batch), bool)
        for i in range(len(batch)):
            a, b = (batch[c][i].values.to_numpy() for c in ("words", "first_words"))
            keep[i] = bool(align(a, b, at[i : i + 1], first_at[i : i + 1], min_equal=0))
        yield batch.select(["doc", "first_doc"]).filter(pa.array(keep))


def _bucketed(rows: DataFrame, key: str, name: str) -> DataFrame:
    """Store ``rows`` in buckets by ``key``: joins on it then shuffle the other side
    only, however often they are made."""
    spark, table = rows.sparkSession, f"{name}_{uuid.uuid4().hex}"
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    writer = rows.repartition(n, key).write.bucketBy(n, key).sortBy(key)
    writer.option("path", scratch_dir(spark, name)).saveAsTable(table)
    return spark.table(table)


def document_key(doc_id: str = "doc_id", text: str = "text") -> F.Column:
    """Names a document by its id and text; equal rows are one document."""
    return F.xxhash64(doc_id, text)


def repeated_passages(documents: DataFrame) -> DataFrame:
    """Find passages of more than ``MIN_WORDS`` words that an earlier document
    has too.

    ``documents`` needs ``doc_id`` and ``text``. Documents are ordered by
    :func:`document_key`. Words are runs of letters and digits, A-Z folded.
    Returns one row per passage: ``doc`` and ``first_doc`` (keys), and
    ``start``, ``end``, ``first_start`` and ``first_end`` (words from 0, end
    excluded). Repetition within one document is not reported, and NULL and
    empty texts have no passage.
    """
    spark = documents.sparkSession
    keyed = documents.select(document_key().alias("doc"), "text").where("text is not null")
    # One row per seed: the first document with it, however many have it.
    first = _seeds(keyed).groupBy("seed").agg(F.min(F.struct("doc", "at")).alias("first"), F.max("doc").alias("last"))
    first = first.where("last > first.doc").select("seed", F.col("first.doc").alias("first_doc"), F.col("first.at").alias("first_at"))
    first = staged(first, "passage-seeds")
    shared = _seeds(keyed, spark.sparkContext.broadcast(bit_filter(first, "seed"))).join(first, "seed")
    pairs = shared.where("doc <> first_doc").groupBy("doc", "first_doc")
    pairs = pairs.agg(F.collect_list(F.struct("at", "first_at")).alias("seeds"))
    pairs = staged(pairs, "passage-pairs")
    wanted = spark.sparkContext.broadcast(bit_filter(pairs.select("doc").union(pairs.select("first_doc")), "doc"))

    def words_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_parts(batches, "text"):
            part = part.filter(pa.array(may_match(wanted.value, part["doc"].to_numpy().view(np.uint64))))
            if len(part):
                words = split_words(part["text"], NOT_ALPHANUMERIC, fold=True)
                column = lists(signed(words.hashes).astype(np.int32), words.counts)
                yield pa.RecordBatch.from_arrays([part["doc"], column], names=["doc", "words"])

    words = keyed.mapInArrow(words_of, "doc bigint, words array<int>").dropDuplicates(["doc"])
    words = _bucketed(words, "doc", "passage_words")
    first_words = words.select(F.col("doc").alias("first_doc"), F.col("words").alias("first_words"))
    # Most pairs share a few seeds by chance. Only the words around these are sent;
    # whole texts go with pairs that can hold a passage.
    few = F.size("seeds") <= FEW_SEEDS
    near = pairs.where(few).select("doc", "first_doc", F.inline("seeds"))
    for texts, side, place in ((words, "words", "at"), (first_words, "first_words", "first_at")):
        low = F.greatest(F.col(place) - AROUND, F.lit(0))
        cut = F.slice(side, low + 1, F.lit(2 * AROUND + SEED))
        near = near.hint("merge").join(texts, texts.columns[0]).withColumns({side: cut, place: F.col(place) - low})
    promising = staged(near.mapInArrow(_promising, "doc bigint, first_doc bigint").distinct(), "passage-promising")
    whole = pairs.where(~few).unionByName(pairs.where(few).join(promising, ["doc", "first_doc"], "left_semi"))
    # Both sides grow with the corpus, so neither is broadcast at any size.
    both = whole.hint("merge").join(words, "doc").hint("merge").join(first_words, "first_doc")
    return both.mapInArrow(_passages, "doc bigint, first_doc bigint, start int, end int, first_start int, first_end int")


def drop_repeats(documents: DataFrame) -> DataFrame:
    """Cut every passage that an earlier document has from the later ones.

    All columns are kept. A text that is one repeated passage becomes empty.
    ``n_chars``, where there is one, is set to the new length.
    """
    spans = staged(repeated_passages(documents).groupBy("doc").agg(F.collect_list(F.struct("start", "end")).alias("spans")), "passage-cuts")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_parts(batches, "text"):
            words, texts = split_words(part["text"], NOT_ALPHANUMERIC, fold=True), part["text"].cast(pa.large_binary()).to_pylist()
            offset = np.concatenate([[0], np.cumsum([len(t) for t in texts])])
            for i, found in enumerate(part["spans"].to_pylist()):
                text, rest, at = texts[i], [], 0
                for span in sorted(found, key=lambda s: s["start"]):  # spans may overlap
                    low = words.starts[words.bounds[i] + span["start"]] - offset[i]
                    rest.append(text[at : max(at, low)])
                    at = max(at, int(words.ends[words.bounds[i] + span["end"] - 1] - offset[i]))
                texts[i] = b"".join([*rest, text[at:]])
            yield pa.RecordBatch.from_arrays([part["row"], pa.array([t.decode() for t in texts], pa.string())], names=["row", "text"])

    # Only documents that can have a passage to cut are joined with the spans.
    rows = documents.select(F.struct("*").alias("row"), document_key().alias("doc"), "text")
    row_type = rows.schema["row"].dataType.simpleString()
    maybe, untouched = split_by_key(rows, F.col("doc"), spans, "doc")
    maybe = maybe.join(spans, "doc", "left").select("row", "text", "spans")
    changed = maybe.where("spans is not null").mapInArrow(cut, f"row {row_type}, text string")
    new = {"text": F.col("text"), "n_chars": F.length("text").cast(documents.schema["n_chars"].dataType) if "n_chars" in documents.columns else None}
    changed = changed.select(*[new.get(c, F.col("row")[c]).alias(c) for c in documents.columns])
    return untouched.select("row.*").union(maybe.where("spans is null").select("row.*")).union(changed)


def document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every repeated passage with both documents' ids and its place in each."""
    documents = read_table(spark, data_dir, "documents")
    ids = documents.select(document_key().alias("doc"), "doc_id").distinct()
    found = staged(repeated_passages(documents), "passages")
    found = found.join(ids, "doc").join(ids.select(F.col("doc").alias("first_doc"), F.col("doc_id").alias("first_doc_id")), "first_doc")
    return found.select("doc_id", "start", "end", "first_doc_id", "first_start", "first_end")
