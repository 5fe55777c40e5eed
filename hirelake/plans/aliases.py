"""Company names that may be one company spelt differently."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.config import RunParams
from hirelake.functions.text import UNICODE_SPACE_CLASS as SPACE
from hirelake.functions.text import WORD_RUN, as_col
from hirelake.operators.lineage import staged
from hirelake.plans.star import Star
from hirelake.plans.warehouse import DEFAULT, star

LEGAL_FORMS = ("inc", "incorporated", "ltd", "limited", "llc", "corp", "corporation", "co", "company", "gmbh", "bv")

# One edit is allowed for every ten characters. Cut into one piece more than the
# edits allowed, a core of at least ten characters has pieces of 5 to 10.
EDIT_SPAN = 10
PIECES = (5, 10)


def name_core(name: Column | str, legal_forms: Sequence[str] = LEGAL_FORMS) -> Column:
    """A name in lower case without punctuation, closing legal forms and space."""
    plain = F.regexp_replace(F.lower(as_col(name)), f"(?!{SPACE})[^{WORD_RUN}]", "")
    forms = "|".join(map(re.escape, legal_forms))
    bare = F.regexp_replace(plain, f"((^|{SPACE}+)({forms}))+{SPACE}*$", "")
    return F.regexp_replace(bare, f"{SPACE}+", "")


def close_cores(cores: DataFrame) -> DataFrame:
    """All pairs of different cores within one edit per ten characters of the
    longer one, as ``a``, ``b`` (the longer, or one of equal length) and ``distance``.

    With k edits allowed, one of k + 1 pieces of the longer core is whole in the
    other, at most k places away. So pieces are joined with the parts of all cores,
    and only cores that share one are compared.
    """
    size = F.length("core")
    longer = cores.withColumn("size", size).withColumn("edits", F.expr(f"cast(size div {EDIT_SPAN} as int)")).where("edits > 0")
    cut = "transform(sequence(0, edits), i -> struct(cast(i * size div (edits + 1) as int) as low, cast((i + 1) * size div (edits + 1) as int) as high))"
    pieces = longer.withColumn("cut", F.explode(F.expr(cut)))
    pieces = pieces.select(F.col("core").alias("b"), "size", "edits", F.col("cut.low").alias("piece_at"), F.expr("substring(core, cut.low + 1, cut.high - cut.low)").alias("piece"))
    parts = cores.where(size >= PIECES[0]).withColumn("width", F.explode(F.sequence(F.lit(PIECES[0]), F.least(size, F.lit(PIECES[1])))))
    parts = parts.withColumn("at", F.explode(F.sequence(F.lit(0), size - F.col("width"))))
    parts = parts.select(F.col("core").alias("a"), "at", F.expr("substring(core, at + 1, width)").alias("piece"))
    near = (F.abs(F.col("at") - F.col("piece_at")) <= F.col("edits")) & F.length("a").between(F.col("size") - F.col("edits"), F.col("size"))
    # Of two cores with equal length, each would find the other.
    once = (F.length("a") < F.col("size")) | (F.col("a") < F.col("b"))
    found = parts.join(pieces, "piece").where(near & once).select("a", "b", "edits").distinct()
    found = found.withColumn("distance", F.levenshtein("a", "b"))
    return found.where("distance <= edits").select("a", "b", "distance")


def alias_pairs(names: DataFrame, legal_forms: Sequence[str] = LEGAL_FORMS) -> DataFrame:
    """Pairs of different ``name`` values whose cores differ in at most one edit per
    ten characters: ``name_a`` (the smaller), ``name_b`` and ``distance``. NULL names and
    those with an empty core have no pairs."""
    named = staged(names.select("name", name_core("name", legal_forms).alias("core")).where("core <> ''").distinct(), "name-cores")
    a, b = (named.select(F.col("name").alias(f"name_{side}"), F.col("core").alias(side)) for side in "ab")
    same = a.join(b, F.col("a") == F.col("b")).where("name_a < name_b").select("name_a", "name_b", F.lit(0).alias("distance"))
    close = close_cores(named.select("core").distinct()).join(a, "a").join(b, "b")
    return same.union(close.select(F.least("name_a", "name_b"), F.greatest("name_a", "name_b"), "distance"))


def company_aliases(spark: SparkSession, data_dir: str, params: RunParams = DEFAULT, source: Star | None = None) -> DataFrame:
    """Company names to confirm and merge, as they may be one company."""
    companies = (source or star(spark, data_dir, params, keys=("company",))).dim("company")
    return alias_pairs(companies.select(F.col("company_name").alias("name")))
