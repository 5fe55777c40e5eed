"""URL filters whose lists change over time.

A page must be judged by the lists as they were when it was fetched. List
entries are dated; each stays in force until the next entry for the same
domain. Entries and fetch times of a domain are put in one order, in which the
last entry is carried forward. That is done by the hour, so neither a domain
with very many entries nor one with very many captures lands in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W


def url_host(url: F.Column | str) -> F.Column:
    """Host name of a URL in lower case, without user, port or final dot; NULL
    if it has none."""
    found = F.regexp_extract(F.lower(url), r"^\s*[a-z][a-z0-9+.\-]*://(?:[^/?#@]*@)?([^/?#:\s]+?)\.?(?::\d*)?(?:[/?#\s]|$)", 1)
    return F.nullif(found, F.lit(""))


def entries_in_force(asked: DataFrame, entries: DataFrame) -> DataFrame:
    """Add to ``asked`` (``domain``, ``host``, ``fetched_at``) the domain's last
    entry until then as ``entry`` (``listed_at`` and ``action``), or NULL.

    ``entries`` has ``domain``, ``action`` ("block", "allow" or "remove") and
    ``listed_at``. Of entries at the same moment the first in the order allow,
    block, remove holds. Entries without domain or date are left out.
    """
    known = entries.where("domain is not null and listed_at is not null")
    known = known.groupBy(F.lower("domain").alias("domain"), "listed_at").agg(F.min("action").alias("action"))
    known = known.select("domain", F.lit(None).cast("string").alias("host"), F.col("listed_at").alias("fetched_at"), F.struct("listed_at", "action").alias("entry"))
    events = known.unionByName(asked, allowMissingColumns=True).withColumn("hour", F.date_trunc("hour", "fetched_at"))
    # Every hour starts with the last entry of the hours before it.
    hours = events.groupBy("domain", "hour").agg(F.max("entry").alias("entry"))
    before = W.partitionBy("domain").orderBy("hour").rowsBetween(W.unboundedPreceding, -1)
    carried = hours.withColumn("entry", F.last("entry", ignorenulls=True).over(before)).where("entry is not null")
    carried = carried.select("domain", F.lit(None).cast("string").alias("host"), F.col("entry.listed_at").alias("fetched_at"), "entry", "hour")
    until_now = W.partitionBy("domain", "hour").orderBy("fetched_at", F.col("host").asc_nulls_first()).rowsBetween(W.unboundedPreceding, 0)
    found = events.unionByName(carried).withColumn("entry", F.last("entry", ignorenulls=True).over(until_now))
    return found.where("host is not null").drop("hour")


def filter_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Judge every capture by the entries in force when it was fetched.

    ``captures`` has ``url``, ``fetched_at`` and any other columns, which are
    kept unless they are named like the new ones: ``host``, ``domain`` (of the
    entry that decides), ``listed_at`` and ``blocked``. An entry covers its
    domain and all hosts below it; the longest domain decides. Captures
    without a host, a date or an entry are not blocked.
    """
    pages = captures.drop("host", "domain", "listed_at", "blocked").withColumn("host", url_host("url"))
    # A host has one domain per dot, of which only listed ones are looked up.
    labels = F.split("host", r"\.")
    above = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    moments = pages.select("host", "fetched_at").where("host is not null and fetched_at is not null").distinct()
    hosts = moments.select("host").distinct().select("host", F.explode(above).alias("domain"))
    covered = hosts.join(entries.select(F.lower("domain").alias("domain")).distinct(), "domain")
    found = entries_in_force(moments.join(covered, "host"), entries).where("entry.action in ('block', 'allow')")
    judged = found.groupBy("host", "fetched_at").agg(F.max(F.struct(F.length("domain").alias("size"), "domain", "entry")).alias("best"))
    judged = judged.select(
        "host",
        "fetched_at",
        F.col("best.domain").alias("domain"),
        F.col("best.entry.listed_at").alias("listed_at"),
        (F.col("best.entry.action") == "block").alias("blocked"),
    )
    judged = pages.join(judged, ["host", "fetched_at"], "left")
    return judged.select(*pages.columns, "domain", "listed_at", F.coalesce("blocked", F.lit(False)).alias("blocked"))
