"""Reference SQL (DuckDB) for the requisition reports: groups as the
reachability closure of shared requisition numbers and posting URLs."""

from hirelake.plans.warehouse_sql import CORE_CTES, days

_GROUP_CTES = """,
job_keys AS (
  SELECT job_id, 'iid:' || CAST(internal_job_id AS VARCHAR) AS k FROM silver WHERE internal_job_id IS NOT NULL
  UNION SELECT job_id, 'url:' || split_part(absolute_url, '?', 1) FROM silver WHERE absolute_url IS NOT NULL
),
linked AS (SELECT DISTINCT a.job_id AS a, b.job_id AS b FROM job_keys a JOIN job_keys b USING (k)),
reach(job_id, other) AS (
  SELECT job_id, job_id FROM silver
  UNION
  SELECT r.job_id, l.b FROM reach r JOIN linked l ON r.other = l.a
),
groups AS (SELECT job_id, min(other) AS group_id, count(DISTINCT other) AS group_size FROM reach GROUP BY job_id)
"""

_RECURSIVE_CTES = CORE_CTES.replace("WITH ", "WITH RECURSIVE ", 1)

REQUISITION_GROUPS_SQL = _RECURSIVE_CTES + _GROUP_CTES + "SELECT job_id, group_id, group_size FROM groups"

REQUISITION_FILL_SUMMARY_SQL = _RECURSIVE_CTES + _GROUP_CTES + f"""SELECT group_id, count(*) AS n_postings,
  count(*) FILTER (WHERE close_date IS NULL) AS n_open, count(close_date) AS n_closed,
  min(open_date) AS first_open_date, max(close_date) AS last_close_date,
  CASE WHEN count(*) FILTER (WHERE close_date IS NULL) = 0 AND min(open_date) IS NOT NULL
       THEN {days("min(open_date)", "max(close_date)")} END AS requisition_fill_days
FROM silver JOIN groups USING (job_id) GROUP BY group_id"""
