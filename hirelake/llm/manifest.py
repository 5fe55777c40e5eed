"""A hash tree over a corpus, which proves that a document belongs to it.

Each document is a leaf of its language's tree, and the languages' roots are the
leaves of a last tree. A manifest row holds the hashes beside the path from the
document to the root. Whoever knows only the root can thus check one document.

A parent's children are spread into one column per slot by conditional
aggregates. Joined, these columns give the parent's hash; without a document's
own slot they give the siblings on its path. Nodes are dealt by position, so
several levels are built after one shuffle and no task holds a whole language.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirelake.operators.lineage import staged

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
FANOUT = 2
# Leaves below one node that a task may hold at once.
SPAN = 1024

_ROW_BITS = 33  # monotonically_increasing_id packs (partition << 33) + row


def row_hash(*values: Column) -> Column:
    """SHA-256 over the values as text, each led by its length in bytes, so that
    no two rows give the same input. NULL is a lone hyphen."""
    texts = [value.cast("string") for value in values]
    sized = [F.concat(F.octet_length(text).cast("string"), F.lit(":"), text) for text in texts]
    return F.sha2(F.concat(*[F.coalesce(part, F.lit("-")) for part in sized]), 256)


def _numbered(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add each row's position ``at`` within its ``tree``, from 0 in ``order``,
    and the tree's number of rows ``n``. No task sorts a whole tree."""
    ranged = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    placed = staged(ranged.withColumn("row", F.monotonically_increasing_id()), "manifest-order")
    placed = placed.withColumn("part", F.shiftright("row", _ROW_BITS))
    parts = placed.groupBy("tree", "part").agg(F.count(F.lit(1)).alias("size"), F.min("row").alias("first"))
    tree = Window.partitionBy("tree")
    before = F.sum("size").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    parts = parts.select("tree", "part", (F.coalesce(before, F.lit(0)) - F.col("first")).alias("shift"), F.sum("size").over(tree).alias("n"))
    return placed.join(parts, ["tree", "part"]).withColumn("at", F.col("row") + F.col("shift")).drop("row", "part", "shift")


def _climb(nodes: DataFrame, fanout: int, largest: int) -> DataFrame:
    """Add every node's ``path`` to the ``top`` of its tree.

    ``nodes`` has ``tree``, ``at``, ``n`` and ``node`` (a hash); ``largest`` is the
    greatest ``n``. A path has the hashes ``before`` and ``after`` the own slot for
    each level. A level of one node is the top and gets no parent.
    """
    levels = max(1, next(k for k in range(1, 64) if fanout ** (k + 1) > SPAN))
    span = fanout**levels
    rows = nodes.withColumn("block", F.expr(f"at div {span}")).repartition("tree", "block")
    rows = rows.withColumn("top", F.col("node")).withColumn("left", F.col("n"))
    for level in range(levels):
        slot = F.expr(f"at div {fanout**level}L % {fanout}")
        siblings = Window.partitionBy("tree", "block", F.expr(f"at div {fanout ** (level + 1)}L"))
        names = [f"slot{i}" for i in range(fanout)]
        rows = rows.select("*", *[F.max(F.when(slot == i, F.col("top"))).over(siblings).alias(name) for i, name in enumerate(names)])
        before = F.concat_ws("", *[F.when(slot > i, F.col(name)) for i, name in enumerate(names)])
        after = F.concat_ws("", *[F.when(slot < i, F.col(name)) for i, name in enumerate(names)])
        beside = F.when(F.col("left") > 1, F.struct(before.alias("before"), after.alias("after")))
        parent = F.when(F.col("left") > 1, F.sha2(F.concat_ws("", *names), 256)).otherwise(F.col("top"))
        rows = rows.withColumns({f"level{level}": beside, "top": parent, "left": F.ceil(F.col("left") / fanout)}).drop(*names)
    path = F.array_compact(F.array(*[f"level{level}" for level in range(levels)]))
    rows = rows.withColumn("path", path).select(*nodes.columns, "block", "top", "path")
    if largest <= span:
        return rows.drop("block")
    rows = staged(rows, "manifest-paths")
    above = rows.where(f"at % {span} = 0").select("tree", F.col("block").alias("at"), F.ceil(F.col("n") / span).alias("n"), F.col("top").alias("node"))
    above = _climb(above, fanout, -(-largest // span)).select("tree", F.col("at").alias("block"), F.col("top").alias("peak"), F.col("path").alias("rest"))
    return rows.join(above, ["tree", "block"]).select(*nodes.columns, F.col("peak").alias("top"), F.concat("path", "rest").alias("path"))


def build_manifest(documents: DataFrame, fanout: int = FANOUT, keep: Sequence[str] = ()) -> DataFrame:
    """One row per document with its ``leaf``, its language's ``subroot``, the
    ``root`` of all and the ``path`` between.

    ``documents`` needs the columns ``FIELDS``; each may be NULL. A language's
    leaves are in ``doc_id`` order, languages in byte order, NULL first. Every
    ``fanout`` consecutive nodes get a parent until one is left; a lone leaf is
    its own root. Documents with equal ``doc_id`` are leaves of their own, in the
    order of their hashes. Columns named in ``keep`` are carried along; other ones
    are ignored. A table without rows has no root and gives no rows.
    """
    tree = F.coalesce(F.concat(F.lit("="), "lang"), F.lit(""))
    kept = F.struct(F.lit(0).alias("none"), *keep)
    leaves = staged(documents.select(tree.alias("tree"), "doc_id", row_hash(*map(F.col, FIELDS)).alias("node"), kept.alias("kept")), "manifest-leaves")
    largest = leaves.groupBy("tree").count().agg(F.max("count"), F.count(F.lit(1))).first()
    paths = _climb(_numbered(leaves, ["doc_id", "node"]), fanout, largest[0] or 0)
    paths = staged(paths, "manifest-languages")
    subroots = paths.where("at = 0").select(F.lit(0).alias("tree"), F.col("tree").alias("lang"), F.col("top").alias("node"))
    above = _climb(_numbered(subroots, ["lang"]), fanout, largest[1])
    above = above.select(F.col("lang").alias("tree"), F.col("top").alias("root"), F.col("path").alias("rest"))
    return paths.join(above, "tree").select(
        "doc_id",
        F.col("node").alias("leaf"),
        F.col("top").alias("subroot"),
        "root",
        F.concat("path", "rest").alias("path"),
        *[F.col("kept")[name].alias(name) for name in keep],
    )


def fold(leaf: Column, path: Column) -> Column:
    """The root that a leaf leads to along a path."""
    return F.aggregate(path, leaf, lambda node, level: F.sha2(F.concat(level["before"], node, level["after"]), 256))


def proof_hash(path: Column) -> Column:
    """One hash over all siblings of a path, from the leaf to the root."""
    return F.sha2(F.array_join(F.transform(path, lambda level: F.concat(level["before"], level["after"])), ""), 256)


def check_documents(manifest: DataFrame, received: str) -> DataFrame:
    """Prove documents against a manifest that kept the column ``received``: the
    :func:`row_hash` of each document as it arrived. Adds ``folded_root`` and
    ``verified``; a NULL hash is not verified."""
    return manifest.withColumn("folded_root", fold(F.col(received), F.col("path"))).withColumn("verified", F.expr("folded_root <=> root"))
