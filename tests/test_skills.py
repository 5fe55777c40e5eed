"""Skill demand against a plain Python version, and on hand-worked texts."""

import datetime as dt
import html
import json
import re
from collections import Counter

import pytest

from hirelake.config import DEFAULT_AT
from hirelake.plans import skills
from tests.support import data_dir, duck


def plain_counts(scale):
    """Jobs, and jobs naming each skill, over all months."""
    sql = "SELECT DISTINCT payload_id, fetched_at, body FROM feed_payloads WHERE http_status = 200 AND fetched_at <= ? ORDER BY fetched_at, payload_id"
    latest = {}
    for _, _, body in duck(scale).execute(sql, [DEFAULT_AT]).fetchall():
        try:
            doc = json.loads(body or "")
        except ValueError:
            continue
        listed = doc.get("jobs") if isinstance(doc, dict) else None
        for job in reversed(listed if isinstance(listed, list) else []):
            if job.get("id") is not None:
                latest[job["id"]] = job
    found = Counter()
    for job in latest.values():
        advert = html.unescape(re.sub("<[^>]*>", " ", html.unescape(job.get("content") or "")))
        for skill in skills.SKILLS:
            pattern = r"(?<![^\W_])" + r"\s+".join(skill.split()) + r"(?![^\W_])"
            found[skill] += any(re.search(pattern, text, re.I) for text in (job.get("title") or "", advert))
    return len(latest), dict(found)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_matches_plain_version(spark, scale):
    rows = skills.skill_demand(spark, data_dir(scale)).collect()
    n_jobs, found = plain_counts(scale)
    assert n_jobs and sum(found.values())
    for skill in skills.SKILLS:
        own = [r for r in rows if r["skill"] == skill]
        assert (sum(r["n_jobs"] for r in own), sum(r["n_naming"] for r in own)) == (n_jobs, found[skill])
    assert len({(r["skill"], r["open_month"]) for r in rows}) == len(rows)


def test_shares_by_hand(spark):
    """Made-up adverts: markup parts words, and longer words don't count."""
    may, none = dt.datetime(2026, 5, 9), None
    adverts = [
        (1, "Cook", "&lt;p&gt;Machine&lt;/p&gt;&lt;p&gt;learning&amp;nbsp;&lt;/p&gt;", may),
        (1, "Cook", "&lt;p&gt;Machine&lt;/p&gt;&lt;p&gt;learning&amp;nbsp;&lt;/p&gt;", may),  # landed twice
        (2, "MySQL admin", "machine-learning", may),
        (3, "SQL/Machine Learning", none, may),
        (4, none, none, none),
    ]
    frame = spark.createDataFrame(adverts, "job_id long, title string, content string, open_date timestamp_ntz")
    found = {tuple(r) for r in skills.skill_shares(frame, ["sql", "machine learning"]).collect()}
    month = dt.date(2026, 5, 1)
    assert found == {("sql", month, 3, 1, 1 / 3), ("machine learning", month, 3, 2, 2 / 3), ("sql", none, 1, 0, 0.0), ("machine learning", none, 1, 0, 0.0)}
