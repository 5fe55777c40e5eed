"""Benchmark decontamination by winnowed fingerprints.

Text that a benchmark contains must not be trained on. A window is a run of
13 consecutive benchmark words (a shorter item is one window). Winnowing keeps
the smallest k-gram hash of every window, in documents and benchmark alike, so
equal windows always keep an equal fingerprint. A join on fingerprints finds
the candidates, and the words around both confirm or reject every window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.llm.bit_filter import bit_filter, may_match
from hirelake.llm.words import NOT_ALPHANUMERIC, Words, lists, mix, run_hashes, signed, split_words, text_parts
from hirelake.operators.lineage import staged
from hirelake.sources.tables import read_table

WINDOW = 13
GRAM = 5

_SPANS = "array<struct<start:int,end:int>>"
_SEEDS = "array<struct<key:bigint,at:int,size:int,around:array<bigint>>>"
_SEED_TYPE = pa.list_(
    pa.struct([("key", pa.int64()), ("at", pa.int32()), ("size", pa.int32()), ("around", pa.list_(pa.int64()))])
)


def winnow(words: Words, window: int, gram: int = GRAM) -> np.ndarray:
    """Positions of the ``gram``-word runs that are smallest in some window of ``window``
    words of one text; ties are all kept, so equal windows agree."""
    gram = min(gram, window)
    grams, total = run_hashes(words.hashes, gram), len(words.hashes)
    left = np.repeat(words.bounds[1:], words.counts) - np.arange(total)  # words from here to the text's end
    whole = left[: max(0, total - window + 1)] >= window
    if not whole.any():
        return np.zeros(0, np.int64)
    smallest = grams[: len(whole)].copy()
    for i in range(1, window - gram + 1):
        np.minimum(smallest, grams[i : i + len(whole)], out=smallest)
    kept = np.zeros(len(grams), bool)
    for i in range(window - gram + 1):
        kept[i : i + len(whole)] |= whole & (grams[i : i + len(whole)] == smallest)
    return np.flatnonzero(kept)


def _seeds(words: Words, window: int, outside: int, known: np.ndarray | None = None) -> tuple:
    """Fingerprints of all windows of one size: row, key, place and the words
    around it. ``outside`` fills places beyond the text; ``known`` is a bit
    filter of keys that can match."""
    gram = min(GRAM, window)
    at = winnow(words, window)
    keys = mix(run_hashes(words.hashes, gram)[at] + np.uint64(window))
    if known is not None:
        hit = may_match(known, keys)
        at, keys = at[hit], keys[hit]
    row = np.searchsorted(words.bounds, at, "right") - 1
    places = at[:, None] + np.arange(gram - window, window)
    valid = (places >= words.bounds[row][:, None]) & (places < words.bounds[row + 1][:, None])
    around = np.where(valid, signed(words.hashes)[np.clip(places, 0, len(words.hashes) - 1)], outside) if len(at) else places
    return row, keys, at - words.bounds[row], np.full(len(at), window), around


def _seed_column(words: Words, windows: list[int], outside: int, known: np.ndarray | None = None) -> pa.Array:
    if not windows:
        return pa.array([[]] * len(words.counts), _SEED_TYPE)
    found = [_seeds(words, w, outside, known) for w in windows]
    rows = np.concatenate([f[0] for f in found])
    order = np.argsort(rows, kind="stable")
    around = [a for f in found for a in f[4]]
    column = pa.StructArray.from_arrays(
        [
            pa.array(signed(np.concatenate([f[1] for f in found])[order])),
            pa.array(np.concatenate([f[2] for f in found])[order].astype(np.int32)),
            pa.array(np.concatenate([f[3] for f in found])[order].astype(np.int32)),
            pa.array([around[i] for i in order], pa.list_(pa.int64())),
        ],
        names=["key", "at", "size", "around"],
    )
    offsets = np.concatenate([[0], np.cumsum(np.bincount(rows, minlength=len(words.counts)))])
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), column)


def _item_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in text_parts(batches, "text"):
        words = split_words(part["text"], NOT_ALPHANUMERIC, fold=True)
        for i in range(len(part)):
            low, high = words.bounds[i], words.bounds[i + 1]
            one = words._replace(hashes=words.hashes[low:high], bounds=np.array([0, high - low]))
            seeds = _seed_column(one, [min(WINDOW, int(high - low))] if high > low else [], -1)
            yield pa.RecordBatch.from_arrays([part["item_id"].slice(i, 1), seeds], names=["item_id", "seeds"])


def _merge_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sort the word ranges of each row and unite those that touch or overlap."""
    for batch in batches:
        ranges = batch["spans"]
        start, end = (ranges.flatten().field(i).to_numpy().astype(np.int64) for i in (0, 1))
        row = np.repeat(np.arange(len(batch)), pc.list_value_length(ranges).to_numpy())
        # Apart from each other on one line, all rows are merged in one pass.
        shift = row * (end.max(initial=0) + 1)
        order = np.argsort(start + shift)
        start, reach = (start + shift)[order], np.maximum.accumulate((end + shift)[order])
        first = np.flatnonzero(np.append(True, start[1:] > reach[:-1])[: len(start)])
        last = np.append(first[1:], len(start))[: len(first)] - 1
        shift = shift[first]
        merged = [pa.array((x - shift).astype(np.int32)) for x in (start[first], reach[last])]
        offsets = np.append(0, np.cumsum(np.bincount(row[first], minlength=len(batch)))).astype(np.int32)
        spans = pa.ListArray.from_arrays(pa.array(offsets), pa.StructArray.from_arrays(merged, names=["start", "end"]))
        yield pa.RecordBatch.from_arrays([batch["row"], spans], names=["row", "spans"])


def mark_contamination(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Count the words of every document that lie in a benchmark window.

    ``documents`` needs ``doc_id`` and ``text``, ``benchmark`` ``item_id`` and
    ``text``. Words are runs of letters and digits, A-Z folded; NULL and empty
    texts have none. Returns one row per document: ``doc_id``, ``n_words``,
    ``n_hit``, ``item_ids`` (sorted as strings) and ``spans``, the hit word
    ranges as (start, end), end excluded. Items without words never match;
    items without an id mark words but are not listed. Rows with equal
    ``doc_id`` are separate documents.
    """
    spark = documents.sparkSession
    items = staged(
        benchmark.select("item_id", "text")
        .mapInArrow(_item_seeds, f"item_id {benchmark.schema['item_id'].dataType.simpleString()}, seeds {_SEEDS}")
        .select("item_id", F.inline("seeds")),
        "benchmark-seeds",
    )
    windows = sorted(r["size"] for r in items.select("size").distinct().collect())
    known = spark.sparkContext.broadcast(bit_filter(items, "key"))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_parts(batches, "text"):
            words = split_words(part["text"], NOT_ALPHANUMERIC, fold=True)
            seeds = _seed_column(words, windows, 0, known.value)
            yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(words.counts), seeds], names=["doc_id", "n_words", "seeds"])

    id_type = documents.schema["doc_id"].dataType.simpleString()
    marked = documents.select("doc_id", "text").mapInArrow(scan, f"doc_id {id_type}, n_words bigint, seeds {_SEEDS}")
    marked = staged(marked.withColumn("row", F.monotonically_increasing_id()), "document-seeds")
    # A window that holds the fingerprint starts up to size - gram words before it.
    equal = F.expr(
        f"filter(sequence(0, size - least(size, {GRAM})), i -> slice(d.around, i + 1, size) = slice(b.around, i + 1, size))"
    )
    hits = (
        marked.select("row", F.inline("seeds"))
        .alias("d")
        .join(items.withColumnRenamed("size", "item_size").alias("b"), F.expr("d.key = b.key and d.size = b.item_size"))
        .select("row", "item_id", "size", (F.col("d.at") - F.col("size") + F.least("size", F.lit(GRAM))).alias("first"), equal.alias("windows"))
        .where("size(windows) > 0")
        .select("row", "item_id", F.expr("transform(windows, i -> struct(first + i as start, first + i + size as end))").alias("windows"))
    )
    # The windows of a document are at most as many as its words, for each window size.
    spans = hits.select("row", F.explode("windows").alias("w")).groupBy("row").agg(F.collect_set("w").alias("spans"))
    spans = spans.mapInArrow(_merge_ranges, f"row bigint, spans {_SPANS}")
    found = hits.groupBy("row").agg(F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("item_ids"))
    return (
        marked.select("row", "doc_id", "n_words")
        .join(spans, "row", "left")
        .join(found, "row", "left")
        .select(
            "doc_id",
            "n_words",
            F.expr("aggregate(coalesce(spans, array()), 0L, (n, s) -> n + s.end - s.start)").alias("n_hit"),
            F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
            F.coalesce("spans", F.array().cast(_SPANS)).alias("spans"),
        )
    )


def contaminated(n_hit: str = "n_hit", n_words: str = "n_words") -> F.Column:
    """A document is contaminated when a twentieth of its words are hit."""
    return (F.col(n_hit) > 0) & (20 * F.col(n_hit) >= F.col(n_words))


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contamination of every document: word counts, the number of benchmark
    items found, a digest of their ids, and the verdict."""
    marked = mark_contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return marked.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"),
        contaminated().alias("contaminated"),
    )
