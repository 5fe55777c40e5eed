"""Near-duplicate documents by bottom-k sketches.

Two documents are linked when the Jaccard similarity of their sets of 5-word
shingles is at least 0.75. One hash function orders all shingles, and a
document's sketch is its smallest ``SKETCH`` values. Inverted lists of the
retained values find documents that can be linked, the sketch of a pair's
union estimates its similarity, and full sets confirm every link.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.llm.bit_filter import bit_filter, may_match
from hirelake.llm.words import WHITE_SPACE, Words, lists, mix, run_hashes, signed, split_words, text_parts
from hirelake.operators.components import link_components
from hirelake.operators.lineage import staged
from hirelake.sources.tables import read_table

SHINGLE = 5
SKETCH = 64
# Linked documents share at least 48 of 64 retained values on average. Fewer
# than 26 (40 %) is over six standard deviations away, one pair in ten billion.
SURE_SHARE = 0.4
# A task holds two blocks and a matrix of all pairs of their documents.
BLOCK_SHINGLES = 250_000
BLOCK_DOCUMENTS = 1_000


def shingle_sets(words: Words) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of every text. A text of fewer than
    five words has one shingle, an empty one none."""
    runs, sets = run_hashes(words.hashes, SHINGLE), []
    for low, high in zip(words.bounds[:-1], words.bounds[1:]):
        size = high - low
        own = runs[low : high - SHINGLE + 1] if size >= SHINGLE else run_hashes(words.hashes[low:high], size) if size else runs[:0]
        sets.append(np.unique(own))
    return sets


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in text_parts(batches, "text"):
        sets = shingle_sets(split_words(part["text"], WHITE_SPACE, fold=True))
        kept = [s[:SKETCH] for s in sets]
        # Two independent sums tell equal sets from all others.
        signature = [s.sum().tobytes() + mix(s).sum().tobytes() if len(s) else None for s in sets]
        columns = [part["doc_id"], pa.array([len(s) for s in sets], pa.int64()), pa.array(signature, pa.binary())]
        sketch = lists(signed(np.concatenate(kept)), [len(k) for k in kept])
        yield pa.RecordBatch.from_arrays([*columns, sketch], names=["doc_id", "n_shingles", "signature", "sketch"])


def _candidate_groups(classes: DataFrame) -> DataFrame:
    """Groups (``pivot``, ``node``) such that linked nodes share a group.

    Every retained value has an inverted list, named by its smallest node.
    A node leaves the lists of its most common values: as linked nodes share
    more values than are left out, they still meet in a list of their rarest
    shared value. Passages that many documents quote thus form no group.
    """
    postings = classes.select("node", "n_shingles", F.explode("sketch").alias("value"))
    shared = postings.groupBy("value").agg(F.count(F.lit(1)).alias("n"), F.min("node").alias("pivot")).where("n > 1")
    by_node = postings.join(shared, "value").groupBy("node", "n_shingles")
    by_node = by_node.agg(F.array_sort(F.collect_list(F.struct("n", "value", "pivot"))).alias("found"))
    dropped = F.floor(SURE_SHARE * F.least("n_shingles", F.lit(SKETCH)))
    rarest = F.slice("found", 1, F.greatest(F.lit(0), F.size("found") - dropped).cast("int"))
    return by_node.select("node", "n_shingles", F.explode(F.array_distinct(rarest["pivot"])).alias("pivot"))


def _union_estimate(sets: list[np.ndarray]) -> np.ndarray:
    """Which pairs can be linked, by the sketch of their union: values up to
    the smaller of both sketches' largest ones are known for both sets."""
    sketches = [s[:SKETCH] for s in sets]
    top = np.array([k[-1] if len(s) > SKETCH else np.uint64(2**64 - 1) for k, s in zip(sketches, sets)])
    known = np.array([np.searchsorted(k, np.minimum(top, t), "right") for k, t in zip(sketches, top)])
    shared = _overlaps(sketches)
    union = known + known.T - shared
    return shared >= union * (0.75 - 6 * np.sqrt(0.75 * 0.25 / np.maximum(union, 1)))


def _overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of all pairwise intersections, as products of 0/1 matrices over
    slices of the values that occur more than once."""
    rows = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    rank = np.cumsum(counts > 1) - 1
    keep = counts[column] > 1
    rows, column = rows[keep], rank[column[keep]]
    order = np.argsort(column, kind="stable")
    rows, column = rows[order], column[order]
    total, width = np.zeros((len(sets), len(sets)), np.float32), max(64, 4_000_000 // len(sets))
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, [low, low + width])
        part = np.zeros((len(sets), min(width, int(column[-1]) + 1 - low)), np.float32)
        part[rows[a:b], column[a:b] - low] = 1
        total += part @ part.T
    return total


def _links(key: tuple, table: pa.Table) -> pa.Table:
    """Link each node of a block to the smallest node it reaches within it."""
    sets = [np.asarray(s) for s in table["shingles"].combine_chunks().to_numpy(zero_copy_only=False)]
    sets, nodes = [s.view(np.uint64) for s in sets], table["node"].to_numpy()
    able = _union_estimate(sets)
    np.fill_diagonal(able, False)
    at = np.flatnonzero(able.any(axis=1))
    if not len(at):
        return pa.table({"a": nodes[:0], "b": nodes[:0]})
    nodes, sets = nodes[at], [sets[i] for i in at]
    sizes, shared = np.array([len(s) for s in sets], np.float64), _overlaps(sets).astype(np.float64)
    linked = 100 * shared >= 75 * (sizes[:, None] + sizes - shared)
    np.fill_diagonal(linked, True)
    reach, before = nodes, None
    while before is None or (reach != before).any():
        before = reach
        reach = np.where(linked, before, np.iinfo(np.int64).max).min(axis=1)
    return pa.table({"a": nodes[reach != nodes], "b": reach[reach != nodes]})


def _blocks(groups: DataFrame) -> DataFrame:
    """Split groups into blocks of bounded size and pair the blocks, so that
    any two nodes of a group meet in a task of bounded size."""
    sizes = groups.groupBy("pivot").agg(F.count(F.lit(1)).alias("n"), F.sum("n_shingles").alias("total")).where("n > 1")
    n_blocks = F.ceil(F.greatest(F.col("total") / BLOCK_SHINGLES, F.col("n") / BLOCK_DOCUMENTS)).cast("int")
    split = groups.join(sizes, "pivot").withColumn("blocks", n_blocks).withColumn("own", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
    others = F.expr("if(blocks = 1, array(0), filter(sequence(0, blocks - 1), i -> i <> own))")
    pairs = split.withColumn("other", F.explode(others))
    return pairs.select("node", "pivot", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))


def near_duplicates(documents: DataFrame) -> DataFrame:
    """Group documents that are linked, directly or through others.

    ``documents`` needs ``doc_id`` and ``text``. Words are separated by white
    space, with A-Z folded. Returns one row per document: ``doc_id``,
    ``n_shingles``, ``component_id`` (the smallest ``doc_id`` of its group)
    and ``kept`` (whether it is that document). NULL, empty and blank texts
    are linked with nothing and kept. Rows with equal ``doc_id`` count as one
    document; rows without one are kept unless they repeat another text.
    """
    spark = documents.sparkSession
    id_type = documents.schema["doc_id"].dataType.simpleString()
    sketches = documents.select("doc_id", "text").mapInArrow(
        _sketches, f"doc_id {id_type}, n_shingles bigint, signature binary, sketch array<bigint>"
    )
    sketches = staged(sketches, "sketches")
    # Documents with equal sets are one node, named by the smallest of them.
    classes = sketches.where("n_shingles > 0").groupBy("signature", "n_shingles")
    classes = staged(classes.agg(F.min("doc_id").cast("bigint").alias("node"), F.any_value("sketch").alias("sketch")), "classes")
    blocks = staged(_blocks(staged(_candidate_groups(classes.where("node is not null")), "groups")), "blocks")
    wanted = spark.sparkContext.broadcast(bit_filter(blocks.select(F.xxhash64("node").alias("key")), "key"))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_parts(batches, "text"):
            part = part.filter(pa.array(may_match(wanted.value, part["key"].to_numpy().view(np.uint64))))
            if len(part):
                found = shingle_sets(split_words(part["text"], WHITE_SPACE, fold=True))
                column = lists(signed(np.concatenate(found)), [len(s) for s in found])
                yield pa.RecordBatch.from_arrays([part["node"], column], names=["node", "shingles"])

    full = documents.select(F.col("doc_id").cast("bigint").alias("node"), "text").where("node is not null")
    full = full.withColumn("key", F.xxhash64("node")).mapInArrow(sets, "node bigint, shingles array<bigint>")
    links = blocks.join(full, "node").groupBy("pivot", "low", "high").applyInArrow(_links, "a bigint, b bigint")
    labels = link_components(links)
    named = classes.select("signature", "node").join(labels, "node", "left")
    named = named.select("signature", F.coalesce("component", "node").alias("component"))
    grouped = sketches.select("doc_id", "n_shingles", "signature").join(named, "signature", "left")
    component = F.coalesce("component", "doc_id").cast(id_type)
    return grouped.select("doc_id", "n_shingles", component.alias("component_id")).withColumn("kept", F.expr("doc_id <=> component_id"))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates(read_table(spark, data_dir, "documents"))
