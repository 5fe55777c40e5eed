"""Near-duplicate documents by 64-bit fingerprints, all compared exactly.

Every run of four words votes on each bit of its text's fingerprint, so texts
that share most runs differ in few bits. Fingerprints are dealt into tiles by
their number of set bits. Two fingerprints whose numbers of set bits differ by
more than the radius also differ in more bits than that, so only tiles with
close numbers are compared; numpy then compares all their members. The work
still grows with the square of the distinct fingerprints.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.llm.words import WHITE_SPACE, signed, text_parts
from hirelake.operators.components import link_components
from hirelake.operators.lineage import staged
from hirelake.sources.tables import read_table

SHINGLE = 4
SEED = 42
RADIUS = 4
TILE = 1 << 17
BITS = 64

_SPACE = ord(" ")
_PLAIN = bytes.maketrans(string.ascii_uppercase.encode() + WHITE_SPACE, string.ascii_lowercase.encode() + b" " * len(WHITE_SPACE))
_STEP = 1 << 16
_CELLS = 1 << 18
_PENDING = 1 << 22


def fingerprint(text: bytes) -> int:
    """The fingerprint of a UTF-8 text, 0 if it has no words."""
    data = np.frombuffer(text.translate(_PLAIN) + b" ", np.uint8)
    # One space stays after each word.
    inside = data != _SPACE
    inside[1:] |= inside[:-1]
    data = data[inside]
    ends = np.flatnonzero(data == _SPACE).tolist()
    if not ends:
        return 0
    joined, starts = data.tobytes(), [0, *[end + 1 for end in ends[:-1]]]
    ends = ends[min(SHINGLE, len(ends)) - 1 :]
    votes = np.zeros(BITS, np.int64)
    for low in range(0, len(ends), _STEP):
        runs = [joined[a:b] for a, b in zip(starts[low : low + _STEP], ends[low : low + _STEP])]
        hashes = np.array([xxhash.xxh64_intdigest(run, SEED) for run in runs], "<u8")
        votes += np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, BITS).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(ends), bitorder="little").view("<u8")[0])


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in text_parts(batches, "text"):
        prints = np.array([fingerprint(text.as_py()) for text in part["text"].cast(pa.large_binary())], np.uint64)
        yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(signed(prints))], names=["doc_id", "print"])


def _tile_pairs(prints: DataFrame) -> DataFrame:
    """Every fingerprint once for each pair of tiles that it is compared in.

    Tiles hold fingerprints with equally many set bits, about ``TILE`` of them.
    """
    ones = F.bit_count("print").cast("int")
    sizes = dict(prints.groupBy(ones).count().collect())
    n_tiles = F.array(*[F.lit(-(-sizes.get(n, 0) // TILE)) for n in range(BITS + 1)])
    tile = lambda n, part: n.cast("long") * (1 << 32) + part
    own = prints.withColumn("n", ones).withColumn("tile", tile(F.col("n"), F.pmod(F.xxhash64("print"), F.get(n_tiles, F.col("n")))))
    near = F.sequence(F.greatest(F.col("n") - RADIUS, F.lit(0)), F.least(F.col("n") + RADIUS, F.lit(BITS)))
    own = own.withColumn("m", F.explode(near)).withColumn("parts", F.get(n_tiles, F.col("m"))).where("parts > 0")
    others = F.sequence(tile(F.col("m"), F.lit(0)), tile(F.col("m"), F.col("parts") - 1))
    paired = own.select("print", "tile", F.explode(others).alias("other"))
    return paired.select("print", "tile", F.least("tile", "other").alias("low"), F.greatest("tile", "other").alias("high"))


def merge_labels(label: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Give rows that the links ``i`` to ``j`` connect their smallest label.

    ``label`` names the representative row of every row.
    """
    while True:
        low, high = np.minimum(label[i], label[j]), np.maximum(label[i], label[j])
        apart = low < high
        if not apart.any():
            return label
        np.minimum.at(label, high[apart], low[apart])
        while (label[label] != label).any():
            label = label[label]


def _links(key: tuple, table: pa.Table) -> pa.Table:
    """Link each fingerprint of two tiles to one that it reaches within them."""
    prints, tile = table["print"].to_numpy(), table["tile"].to_numpy()
    a, b = (np.flatnonzero(tile == side.as_py()) for side in key)
    label, found, pending = np.arange(len(prints)), [], 0
    step = max(1, _CELLS // max(1, len(b)))
    for low in range(0, len(a), step):
        rows = a[low : low + step]
        near = np.flatnonzero(np.bitwise_count((prints[rows, None] ^ prints[b]).view(np.uint64)) <= RADIUS)
        found.append((rows[near // len(b)], b[near % len(b)]) if len(near) else (near, near))
        pending += len(near)
        if pending > _PENDING or low + step >= len(a):
            label = merge_labels(label, *map(np.concatenate, zip(*found)))
            found, pending = [], 0
    moved = label != np.arange(len(label))
    return pa.table({"a": prints[moved], "b": prints[label[moved]]})


def fingerprint_groups(documents: DataFrame) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    ``documents`` needs ``doc_id`` and ``text``; words are separated by white
    space, with A-Z folded. Fingerprints are linked when at most ``RADIUS`` bits
    differ. Returns one row per row: ``doc_id``, ``fingerprint`` (16 hex digits)
    and ``component_id``, the smallest ``doc_id`` of its group. NULL, empty and
    blank texts have fingerprint zero and are linked like any other. Rows
    without ``doc_id`` get their group's smallest one, NULL if it has none.
    """
    id_type = documents.schema["doc_id"].dataType.simpleString()
    prints = staged(documents.select("doc_id", "text").mapInArrow(_fingerprints, f"doc_id {id_type}, print bigint"), "fingerprints")
    classes = staged(prints.groupBy("print").agg(F.min("doc_id").alias("first_id")), "fingerprint-classes")
    links = _tile_pairs(classes.select("print")).groupBy("low", "high").applyInArrow(_links, "a bigint, b bigint")
    grouped = classes.join(link_components(links).withColumnRenamed("node", "print"), "print", "left")
    grouped = grouped.withColumn("component", F.coalesce("component", "print"))
    first = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = grouped.join(first, "component").select("print", "component_id")
    return prints.join(named, "print").select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fingerprint and the group of near copies of every document."""
    return fingerprint_groups(read_table(spark, data_dir, "documents"))
