"""Skills that employers ask for, from the advert texts of the feed."""

from __future__ import annotations

import html
import re
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from hirelake.config import RunParams, prepare_session
from hirelake.functions.dates import ntz, parse_timestamp
from hirelake.operators.joins import bounded_broadcast
from hirelake.operators.lineage import checkpoint_with_counts
from hirelake.plans.warehouse import DEFAULT
from hirelake.sources.feed import is_valid, job_ids, parse_payloads
from hirelake.sources.tables import read_feed_payloads

SKILLS = ("python", "sql", "streaming", "apis", "cloud platforms", "machine learning")


@F.pandas_udf(StringType())
def decode_entities(texts: pd.Series) -> pd.Series:
    """Replace HTML character references by their characters."""
    return texts.map(html.unescape, na_action="ignore")


def names_skill(text: Column, skill: str) -> Column:
    """Whether ``text`` has the words of ``skill`` in a row, in any case and not
    as part of a longer word. NULL names nothing."""
    words = r"\p{IsWhite_Space}+".join(re.escape(word) for word in skill.split())
    return F.coalesce(text.rlike(rf"(?iu)(?<![\p{{L}}\p{{Nd}}]){words}(?![\p{{L}}\p{{Nd}}])"), F.lit(False))


def latest_adverts(payloads: DataFrame, at, max_broadcast_rows: int) -> DataFrame:
    """``job_id``, ``title``, ``content`` and ``open_date`` of every job that was
    ever listed, from its latest listing; once per landing of that listing.

    The latest place of each job is found from ids alone. Advert texts are then
    read from those places only, not from every listing that repeats them.
    """
    fetched = payloads.where(F.col("fetched_at") <= ntz(at))
    listed = parse_payloads(fetched).where(is_valid()).select("payload_id", "fetched_at", F.posexplode(job_ids()).alias("position", "job_id"))
    place = F.struct("fetched_at", "payload_id", (-F.col("position")).alias("back"))
    last = listed.where("job_id is not null").groupBy("job_id").agg(F.max(place).alias("last"))
    places = last.groupBy("last.payload_id").agg(F.collect_list(-F.col("last.back")).alias("positions"))
    places, seen = checkpoint_with_counts(places, {"n": F.lit(True)})
    chosen = parse_payloads(fetched.join(bounded_broadcast(places, seen["n"], max_broadcast_rows), "payload_id"))
    field = lambda job, name, kind="string": F.try_variant_get(job, f"$.{name}", kind).alias(name)
    advert = lambda job: F.struct(field(job, "id", "bigint"), field(job, "title"), field(job, "content"), field(job, "first_published"))
    adverts = chosen.select(F.explode_outer(F.transform("positions", lambda at: advert(F.get("jobs", at)))).alias("job"))
    return adverts.select(F.col("job.id").alias("job_id"), "job.title", "job.content", parse_timestamp("job.first_published").alias("open_date"))


def skill_shares(adverts: DataFrame, skills: Sequence[str]) -> DataFrame:
    """Share of jobs that name each skill in their title or advert, by the month
    in which they opened. ``content`` is HTML whose markup is itself escaped."""
    advert = decode_entities(F.regexp_replace(decode_entities("content"), "<[^>]*>", " "))
    texts = adverts.select("job_id", "title", advert.alias("advert"), F.trunc("open_date", "month").alias("open_month"))
    named = [(names_skill(F.col("title"), s) | names_skill(F.col("advert"), s)).alias(f"named_{i}") for i, s in enumerate(skills)]
    jobs = texts.select("job_id", "open_month", *named).dropDuplicates(["job_id"])
    counts = [F.struct(F.lit(s).alias("skill"), F.count_if(f"named_{i}").alias("n_naming")) for i, s in enumerate(skills)]
    months = jobs.groupBy("open_month").agg(F.count(F.lit(1)).alias("n_jobs"), F.array(*counts).alias("found"))
    rows = months.select("open_month", "n_jobs", F.inline("found"))
    return rows.select("skill", "open_month", "n_jobs", "n_naming", (F.col("n_naming") / F.col("n_jobs")).alias("share"))


def skill_demand(spark: SparkSession, data_dir: str, params: RunParams = DEFAULT, skills: Sequence[str] = SKILLS) -> DataFrame:
    """Share of jobs that ask for each of ``skills``, by the month they opened."""
    prepare_session(spark)
    adverts = latest_adverts(read_feed_payloads(spark, data_dir), params.at, params.max_broadcast_rows)
    return skill_shares(adverts, skills)
