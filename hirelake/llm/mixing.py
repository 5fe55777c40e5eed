"""Mixing sources to target weights under a token budget.

Documents hang in a tree of domain, language and source. The budget is handed
down by weight. A branch that holds less than its share passes the shortage to
its siblings first, and only a family that is short as a whole passes it up.
Each source then fills its budget with whole seeded epochs and a prefix of one
more.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from hirelake.operators.lineage import staged
from hirelake.sources.tables import read_table

LEVELS = ("domain", "language", "source")
MAX_EPOCHS = 2
BUDGET_SHARE = 0.5  # of all tokens there are
SEED = 11
# Weights of tree branches relative to their siblings; others weigh 1.
WEIGHTS = {"language": {"en": 3.0}}
_SPLITS = 1 << 16


def numbered_domain(source: str = "source") -> F.Column:
    """Domain of a source whose name ends in a number: eight numbers share one."""
    number = F.regexp_extract(F.col(source), r"(\d+)$", 1)
    return F.when(number != "", F.concat(F.lit("domain"), F.floor(number.cast("double") / 8).cast("string"))).otherwise("other")


def share_out(rows: DataFrame, key: list[str]) -> DataFrame:
    """Split each parent's ``budget`` among its children by ``weight``, none
    above its ``room``; ``key`` names the parent: children that fill up leave the rest to the others.

    Children are taken by room per unit of weight. The level at which the
    remaining budget is spread is right from the first child that can hold it.
    """
    order = W.partitionBy(*key).orderBy(F.col("room") / F.col("weight"), *[c for c in rows.columns if c in LEVELS])
    before = order.rowsBetween(W.unboundedPreceding, -1)
    level = (F.col("budget") - F.coalesce(F.sum("room").over(before), F.lit(0.0))) / F.sum("weight").over(
        order.rowsBetween(0, W.unboundedFollowing)
    )
    rows = rows.withColumn("level", level).withColumn("holds", F.col("level") * F.col("weight") <= F.col("room"))
    spread = F.min(F.when(F.col("holds"), F.struct(F.col("room") / F.col("weight"), "level"))).over(W.partitionBy(*key))
    share = F.coalesce(spread["level"] * F.col("weight"), F.col("room"))
    return rows.withColumn("budget", F.least("room", share)).drop("level", "holds")


def leaf_budgets(leaves: DataFrame, budget: float, weights: Mapping[str, Mapping[str, float]]) -> DataFrame:
    """Budget of every leaf. ``leaves`` has the columns of ``LEVELS`` and
    ``tokens``; a leaf has room for ``MAX_EPOCHS`` times its tokens."""
    rows = leaves.withColumn("room", F.col("tokens") * float(MAX_EPOCHS))
    given = None
    for depth, name in enumerate(LEVELS):
        known = weights.get(name, {})
        weight = F.coalesce(F.create_map(*[F.lit(x) for kv in known.items() for x in kv])[F.col(name)], F.lit(1.0)) if known else F.lit(1.0)
        path = list(LEVELS[: depth + 1])
        children = rows.groupBy(*path).agg(F.sum("room").alias("room")).withColumn("weight", weight)
        children = children.join(given, path[:-1]) if given else children.withColumn("budget", F.lit(float(budget)))
        given = share_out(children, path[:-1]).select(*path, "budget")
    return leaves.join(given, list(LEVELS))


def mix_sources(documents: DataFrame, domain: F.Column, budget_share: float, weights: Mapping[str, Mapping[str, float]]) -> DataFrame:
    """Select documents so that sources meet their target weights.

    ``documents`` needs ``doc_id``, ``text``, ``lang`` and ``source``; all its
    columns are kept, and ``epochs`` is added: how often the document is in the
    mix. Documents that aren't are left out, as are those without words. NULL
    names form a branch of their own. The document that crosses a source's
    budget is the last one taken, so a source exceeds it by less than one
    document (with repeated ids, by less than all rows of one id).
    """
    leaf = {"domain": domain, "language": F.coalesce("lang", F.lit("")), "source": F.coalesce("source", F.lit(""))}
    tokens = F.coalesce(F.regexp_count("text", F.lit(r"[^ \t-\r]+")), F.lit(0)).cast("long").alias("tokens")
    # A seeded place in the order of every epoch, between 0 and 2**62.
    place = lambda epoch: F.shiftrightunsigned(F.xxhash64(F.lit(SEED), epoch, "doc_id"), 2)
    sized = staged(documents.select("doc_id", *[c.alias(n) for n, c in leaf.items()], tokens).where("tokens > 0"), "mix-tokens")
    leaves = staged(sized.groupBy(*LEVELS).agg(F.sum("tokens").alias("tokens")), "mix-leaves")
    total = leaves.agg(F.sum("tokens")).first()[0] or 0
    budgets = leaf_budgets(leaves, total * budget_share, weights).withColumnRenamed("tokens", "available")
    budgets = budgets.withColumn("epochs", F.floor(F.col("budget") / F.col("available")))
    budgets = staged(budgets.withColumn("rest", F.col("budget") - F.col("epochs") * F.col("available")), "mix-budgets")
    # Find each source's last place in two steps: sums over equal slices of the
    # order, then the documents of the one slice in which the budget ends.
    placed = sized.join(budgets, list(LEVELS)).withColumn("place", place(F.col("epochs")))
    placed = placed.withColumn("slice", F.floor(F.col("place") / ((1 << 62) // _SPLITS)))
    slices = placed.groupBy(*LEVELS, "rest", "slice").agg(F.sum("tokens").alias("tokens"))
    running = W.partitionBy(*LEVELS).orderBy("slice").rowsBetween(W.unboundedPreceding, -1)
    slices = slices.withColumn("before", F.coalesce(F.sum("tokens").over(running), F.lit(0)))
    ends = slices.where("before < rest and before + tokens >= rest").select(*LEVELS, "slice", "before")
    within = W.partitionBy(*LEVELS).orderBy("place").rangeBetween(W.unboundedPreceding, -1)
    last = placed.join(ends, [*LEVELS, "slice"]).withColumn("sum", F.col("before") + F.coalesce(F.sum("tokens").over(within), F.lit(0)))
    last = last.where("sum < rest").groupBy(*LEVELS).agg(F.max("place").alias("last"))
    # Rounding may leave a rest of all tokens: then every place is within it.
    whole = F.when(F.col("rest") > 0, F.lit((1 << 63) - 1)).otherwise(-1)
    cuts = staged(budgets.join(last, list(LEVELS), "left").select(*LEVELS, "epochs", F.coalesce("last", whole).alias("last")), "mix-cuts")
    cuts = cuts.select(F.struct(*LEVELS).alias("mix_leaf"), F.struct("epochs", "last").alias("mix_cut"))
    rows = documents.select(F.struct("*").alias("mix_row"), "doc_id", F.struct(*[c.alias(n) for n, c in leaf.items()]).alias("mix_leaf"), tokens)
    rows = rows.where("tokens > 0").join(cuts, "mix_leaf")
    epochs = F.col("mix_cut.epochs") + (place(F.col("mix_cut.epochs")) <= F.col("mix_cut.last")).cast("long")
    chosen = rows.select("mix_row", epochs.cast("int").alias("mix_epochs")).where("mix_epochs > 0")
    kept = [F.col("mix_row")[c].alias(c) for c in documents.columns if c != "epochs"]
    return chosen.select(*kept, F.col("mix_epochs").alias("epochs"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents of the mix and how often each is in it."""
    mixed = mix_sources(read_table(spark, data_dir, "documents"), numbered_domain(), BUDGET_SHARE, WEIGHTS)
    return mixed.select("doc_id", "lang", "source", "epochs")
