"""How far the sources of a language differ in the words they use.

A first pass finds each language's terms that occur in enough documents. They
are dealt into shards, and each shard gets a minimal perfect hash: bit arrays
that map its terms to the numbers from 0 without gaps. A second pass counts
every source's terms in dense arrays indexed by these numbers. As a perfect hash
also maps foreign words to some number, the term stored there is compared.

Shards are sent to all tasks in rounds of bounded size; a vocabulary beyond
``ROUND_TERMS`` costs another pass over the texts.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hirelake.llm.words import lists, mix, split_words, text_parts
from hirelake.operators.lineage import staged
from hirelake.sources.tables import read_table

MIN_DOCUMENTS = 3
SCALE = 1_000_000_000
TOP_TERMS = 200
SHARD_TERMS = 1 << 16
ROUND_TERMS = 1 << 22
# Counts that a task holds before it hands them on, and that a task compares.
HELD_SLOTS = 1 << 23
BLOCK_CELLS = 1 << 22

# Separators: every ASCII character but letters.
NOT_LETTERS = bytes([*range(0x00, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])
_FOLDED = np.frombuffer(bytes.maketrans(string.ascii_uppercase.encode(), string.ascii_lowercase.encode()), np.uint8)
_LETTER = ~np.isin(np.arange(256), list(NOT_LETTERS))
_MAX_LEVELS = 48


def split_terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The distinct terms of some texts, each occurrence's index among them, and
    the bounds of every text's occurrences."""
    words = split_words(texts, NOT_LETTERS, fold=True)
    offsets = np.concatenate([[0], np.cumsum(words.ends - words.starts)])
    letters = _FOLDED[words.data[_LETTER[words.data]]]
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(letters)]
    terms = pa.Array.from_buffers(pa.large_string(), len(words.starts), buffers).dictionary_encode()
    return terms.dictionary.cast(pa.string()), terms.indices.to_numpy().astype(np.int64), words.bounds


def _document_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per language and term, in how many texts of a part it occurs."""
    for part in text_parts(batches, "text"):
        terms, codes, bounds = split_terms(part["text"])
        lang, n = part["lang"].dictionary_encode(), max(1, len(terms))
        found = np.unique(np.repeat(np.arange(len(part)), np.diff(bounds)) * n + codes)
        found, counts = np.unique(lang.indices.to_numpy()[found // n] * n + found % n, return_counts=True)
        columns = [lang.dictionary.take(pa.array(found // n)), terms.take(pa.array(found % n)), pa.array(counts)]
        yield pa.RecordBatch.from_arrays(columns, names=["lang", "term", "n"])


def hash_levels(keys: np.ndarray) -> list[np.ndarray]:
    """A minimal perfect hash of distinct 64-bit keys.

    Each level is a bit array twice as long as the keys that are left. A key that
    is alone in its cell sets that bit; the others go on to the next level.
    """
    levels = []
    while len(keys) and len(levels) < _MAX_LEVELS:
        size = -(-2 * len(keys) // 64) * 64
        cells = _cells(keys, len(levels), size)
        counts = np.bincount(cells, minlength=size)
        levels.append(np.packbits(counts == 1, bitorder="little").view("<u8"))
        keys = keys[counts[cells] > 1]
    return levels


def _cells(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    return (mix(keys + np.uint64(level + 1)) % np.uint64(size)).astype(np.int64)


def hash_slots(levels: list[np.ndarray], keys: np.ndarray) -> np.ndarray:
    """The number of each key: how many bits are set before its own. Keys of the
    hash get distinct numbers without gaps, other keys any number or -1."""
    slots, left, before = np.full(len(keys), -1), np.arange(len(keys)), 0
    for level, bits in enumerate(levels):
        ones = np.concatenate([[0], np.cumsum(np.bitwise_count(bits), dtype=np.int64)])
        cells = _cells(keys[left], level, 64 * len(bits))
        word, mask = bits[cells >> 6], np.uint64(1) << (cells & 63).astype(np.uint64)
        hit = word & mask != 0
        slots[left[hit]] = before + ones[cells[hit] >> 6] + np.bitwise_count(word[hit] & (mask[hit] - np.uint64(1)))
        left, before = left[~hit], before + int(ones[-1])
    return slots


class Shard(NamedTuple):
    """Part of a language's vocabulary; ``first`` is the number of its first term."""

    first: int
    levels: list[np.ndarray]
    terms: pa.Array

    def find(self, terms: pa.Array, keys: np.ndarray) -> np.ndarray:
        """The numbers of ``terms`` in the vocabulary, -1 for those not in it."""
        slots = hash_slots(self.levels, keys)
        stored = self.terms.take(pa.array(np.maximum(slots, 0)))
        slots[~pc.equal(stored, terms).to_numpy(zero_copy_only=False)] = -1
        # Terms with equal keys have no cell of their own and are stored last.
        placed = sum(int(np.bitwise_count(bits).sum()) for bits in self.levels)
        if placed < len(self.terms):
            rest = pc.index_in(terms, value_set=self.terms.slice(placed)).to_numpy(zero_copy_only=False)
            slots = np.where(np.isnan(rest), slots, placed + np.nan_to_num(rest)).astype(np.int64)
        return np.where(slots < 0, -1, slots + self.first)


def _build_shard(key: tuple, table: pa.Table) -> pa.Table:
    keys, terms = table["key"].to_numpy().view(np.uint64), table["term"].combine_chunks()
    levels = hash_levels(keys)
    slots = hash_slots(levels, keys)
    order = np.argsort(np.where(slots < 0, len(slots), slots), kind="stable")
    return pa.table(
        {
            "lang": pa.array([key[0].as_py()]),
            "shard": pa.array([key[1].as_py()]),
            "n": pa.array([len(keys)]),
            "levels": pa.array([[bits.tobytes() for bits in levels]]),
            "terms": lists(terms.take(pa.array(order)), np.array([len(keys)])),
        }
    )


def build_vocabulary(texts: DataFrame) -> DataFrame:
    """Each language's terms that at least ``MIN_DOCUMENTS`` of its texts have, in
    shards with their perfect hash. ``first`` and ``n_shards`` place a shard."""
    counted = texts.select("lang", "text").mapInArrow(_document_counts, "lang string, term string, n bigint")
    kept = counted.groupBy("lang", "term").agg(F.sum("n").alias("n")).where(F.col("n") >= MIN_DOCUMENTS)
    kept = staged(kept.select("lang", "term", F.xxhash64("term").alias("key")), "terms")
    sizes = kept.groupBy("lang").agg(F.ceil(F.count(F.lit(1)) / SHARD_TERMS).alias("n_shards"))
    dealt = kept.join(sizes, "lang").withColumn("shard", F.pmod("key", "n_shards"))
    shards = dealt.groupBy("lang", "shard").applyInArrow(_build_shard, "lang string, shard bigint, n bigint, levels array<binary>, terms array<string>")
    shards = staged(shards, "term-shards")
    lang = Window.partitionBy("lang")
    before = F.sum("n").over(lang.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1))
    places = shards.select("lang", "shard", F.coalesce(before, F.lit(0)).alias("first"))
    return shards.join(places, ["lang", "shard"]).join(sizes, "lang")


def _counter(shards: pa.Table) -> Callable:
    """Count the terms of some shards per language and source."""
    vocabulary: dict[str, tuple[int, dict[int, Shard]]] = {}
    for row in range(len(shards)):
        cell = {name: shards[name][row] for name in shards.column_names}
        levels = [np.frombuffer(bits.as_py(), "<u8") for bits in cell["levels"]]
        found = vocabulary.setdefault(cell["lang"].as_py(), (cell["n_shards"].as_py(), {}))[1]
        found[cell["shard"].as_py()] = Shard(cell["first"].as_py(), levels, cell["terms"].values)

    def numbers(lang: str, terms: pa.Array, keys: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """The numbers of a language's occurrences, -1 for terms of no shard here."""
        n_shards, own = vocabulary[lang]
        used = np.zeros(len(terms), bool)
        used[codes] = True
        dealt, slots = keys.view(np.int64) % n_shards, np.full(len(terms), -1)
        for number, shard in own.items():
            at = np.flatnonzero(used & (dealt == number))
            slots[at] = shard.find(terms.take(pa.array(at)), keys[at])
        return slots[codes]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        low = {lang: min(shard.first for shard in own.values()) for lang, (_, own) in vocabulary.items()}
        size = {lang: max(shard.first + len(shard.terms) for shard in own.values()) - low[lang] for lang, (_, own) in vocabulary.items()}
        held: dict[tuple[str, str], np.ndarray] = {}
        for part in text_parts(batches, "text"):
            part = part.sort_by([("lang", "ascending"), ("source", "ascending")])
            terms, codes, bounds = split_terms(part["text"])
            keys = np.array([xxhash.xxh64_intdigest(term.as_buffer(), 42) for term in terms], np.uint64)
            langs, sources = part["lang"].to_pylist(), part["source"].to_pylist()
            for lang, rows in groupby(range(len(part)), langs.__getitem__):
                rows = list(rows)
                if lang not in vocabulary:
                    continue
                start = bounds[rows[0]]
                slots = numbers(lang, terms, keys, codes[start : bounds[rows[-1] + 1]])
                for source, own in groupby(rows, sources.__getitem__):
                    own = list(own)
                    if (lang, source) not in held:
                        if held and sum(map(len, held.values())) + size[lang] > HELD_SLOTS:
                            yield from _emit(held, low)
                            held = {}
                        held[lang, source] = np.zeros(size[lang], np.int64)
                    found = slots[bounds[own[0]] - start : bounds[own[-1] + 1] - start]
                    np.add.at(held[lang, source], found[found >= 0] - low[lang], 1)
        yield from _emit(held, low)

    return count


def _emit(held: dict[tuple[str, str], np.ndarray], low: dict[str, int]) -> Iterator[pa.RecordBatch]:
    for (lang, source), counts in held.items():
        slots = np.flatnonzero(counts)
        names = [pa.repeat(lang, len(slots)), pa.repeat(source, len(slots))]
        yield pa.RecordBatch.from_arrays([*names, pa.array(slots + low[lang]), pa.array(counts[slots])], names=["lang", "source", "slot", "n"])


def count_terms(texts: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """How often each source uses each term: ``lang``, ``source``, ``slot`` and ``n``."""
    sizes = vocabulary.select("lang", "shard", "n").orderBy("lang", "shard").collect()
    rounds, total = [[]], 0
    for row in sizes:
        if rounds[-1] and total + row["n"] > ROUND_TERMS:
            rounds.append([])
            total = 0
        rounds[-1].append((row["lang"], row["shard"]))
        total += row["n"]
    schema = "lang string, source string, slot bigint, n bigint"
    counts = texts.sparkSession.createDataFrame([], schema)
    for dealt in filter(None, rounds):
        here = vocabulary.join(texts.sparkSession.createDataFrame(dealt, "lang string, shard bigint"), ["lang", "shard"])
        shards = texts.sparkSession.sparkContext.broadcast(here.toArrow())
        counts = counts.union(texts.mapInArrow(lambda batches, shards=shards: _counter(shards.value)(batches), schema))
    return staged(counts.groupBy("lang", "source", "slot").agg(F.sum("n").alias("n")), "term-counts")


def _share(n: str, total: str, terms: str) -> Column:
    """A term's smoothed share in billionths, rounded down, plus one."""
    return F.expr(f"1 + cast({SCALE} * cast({n} + 1 as decimal(20, 0)) as decimal(38, 0)) div nullif({total} + {terms}, 0)")


def _pair_sums(key: tuple, table: pa.Table) -> pa.Table:
    """Sum the differences of every two sources over a block of terms. Rows
    without a slot give a source's share of the terms that it lacks."""
    sources = table["source"].combine_chunks().dictionary_encode()
    names, codes = sources.dictionary, sources.indices.to_numpy()
    slots, shares = (table[name].fill_null(-1).to_numpy() for name in ("slot", "share"))
    counted = slots >= 0
    _, columns = np.unique(slots[counted], return_inverse=True)
    base = np.zeros(len(names), np.int64)
    base[codes[~counted]] = shares[~counted]
    grid = np.repeat(base[:, None], columns.max(initial=-1) + 1, axis=1)
    grid[codes[counted], columns] = shares[counted]
    sums = np.array([((own - grid) ** 2 // grid).sum(axis=1) for own in grid], np.int64)
    a, b = np.nonzero(~np.eye(len(names), dtype=bool))
    lang = pa.repeat(key[0].as_py(), len(a)).cast(pa.string())
    return pa.table({"lang": lang, "source": names.take(pa.array(a)), "item": names.take(pa.array(b)), "value": pa.array(sums[a, b])})


def source_divergence(documents: DataFrame) -> DataFrame:
    """Compare the word use of the sources within each language.

    ``documents`` needs ``lang``, ``source`` and ``text``; NULL counts as empty.
    With ``p`` a source's and ``q`` another's smoothed share of a term, in
    billionths, the term's difference is ``(p - q) ** 2 / q``, rounded down. Rows of
    part ``pair`` have the sum over all terms for each other source of the
    language, 0 for a language without terms. Rows of part ``term`` have a source's
    ``TOP_TERMS`` terms that exceed their share in the whole language by most. ``rank``
    orders both by value, ties by name. Repeated rows are documents of their own.
    """
    texts = documents.select(*[F.coalesce(name, F.lit("")).alias(name) for name in ("lang", "source", "text")])
    vocabulary = build_vocabulary(texts)
    counts = count_terms(texts, vocabulary)
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    sizes = vocabulary.groupBy("lang").agg(F.sum("n").alias("terms"))
    groups = texts.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(sizes, "lang", "left")
    groups = staged(groups.fillna(0, ["total", "terms"]), "source-totals")
    widths = groups.groupBy("lang").agg(F.greatest(F.lit(1), F.floor(F.lit(BLOCK_CELLS) / F.count(F.lit(1)))).alias("width"))
    groups = groups.join(widths, "lang")

    shares = counts.join(groups, ["lang", "source"]).withColumn("share", _share("n", "total", "terms"))
    blocks = F.explode(F.expr("sequence(0, greatest(0, terms - 1) div width)"))
    lacking = groups.select("lang", "source", blocks.alias("block"), F.lit(None).cast("long").alias("slot"), _share("0", "total", "terms").alias("share"))
    cells = shares.select("lang", "source", F.expr("slot div width").alias("block"), "slot", "share").union(lacking)
    pairs = cells.groupBy("lang", "block").applyInArrow(_pair_sums, "lang string, source string, item string, value bigint")
    pairs = pairs.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))

    named = vocabulary.select("lang", "first", F.posexplode("terms").alias("at", "item")).select("lang", (F.col("first") + F.col("at")).alias("slot"), "item")
    whole = groups.groupBy("lang", "terms").agg(F.sum("total").alias("total"))
    usual = counts.groupBy("lang", "slot").agg(F.sum("n").alias("n")).join(whole, "lang").join(named, ["lang", "slot"])
    usual = usual.select("lang", "slot", "item", _share("n", "total", "terms").alias("usual"))
    over = shares.join(usual, ["lang", "slot"]).where("share > usual")
    over = over.select("lang", "source", "item", F.expr("(share - usual) * (share - usual) div usual").alias("value"))

    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    pairs = pairs.select("lang", "source", F.lit("pair").alias("part"), "item", "value", rank.alias("rank"))
    over = over.select("lang", "source", F.lit("term").alias("part"), "item", "value", rank.alias("rank"))
    return pairs.union(over.where(F.col("rank") <= TOP_TERMS))


def corpus_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the sources of all documents differ in their words."""
    return source_divergence(read_table(spark, data_dir, "documents"))
