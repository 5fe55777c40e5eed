"""Reference SQL (DuckDB) for changes to a warehouse that exists."""

from hirelake.plans.warehouse_sql import CORE_CTES, TODAY, days, initcap, key
from hirelake.schemas import BRONZE_COLUMNS

_ORDER = ", ".join(f"{c} DESC NULLS LAST" for c in ("ingested_at", *BRONZE_COLUMNS))

_LATEST = f"""latest AS (SELECT * FROM landed_jobs WHERE job_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY {_ORDER}) = 1)"""


def _names(alias: str, column: str) -> str:
    """Names of the stored jobs in order, then those that only the merged jobs have."""
    return f"""{alias} AS (SELECT row_number() OVER (ORDER BY is_new, name) AS id, name FROM (
  SELECT name, bool_and(new) AS is_new FROM (
    SELECT {initcap(column)} AS name, false AS new FROM latest UNION ALL SELECT {initcap(column)}, true FROM merged)
  WHERE name IS NOT NULL GROUP BY name))"""


INCREMENTAL_REFRESH_SQL = CORE_CTES + f""", {_LATEST},
merged AS (SELECT {", ".join(BRONZE_COLUMNS)} FROM bronze WHERE job_id IS NOT NULL
  UNION ALL SELECT {", ".join(BRONZE_COLUMNS)} FROM latest WHERE job_id NOT IN (SELECT job_id FROM bronze WHERE job_id IS NOT NULL)),
{_names("titles", "title")}, {_names("departments", "department")}, {_names("locations", "location")}, {_names("companies", "company_name")}
SELECT job_id, internal_job_id, t.id AS title_id, d.id AS dept_id, l.id AS loc_id, c.id AS company_id,
  {key("open_date")} AS open_date_id, {key("close_date")} AS close_date_id,
  CASE WHEN close_date IS NOT NULL THEN 'Closed' ELSE 'Open' END AS job_status,
  {days("coalesce(open_date, TIMESTAMP '1900-01-01')", f"coalesce(close_date, {TODAY})")} AS time_to_fill_days,
  {days("open_date", "close_date")} AS duration_days
FROM merged m
LEFT JOIN titles t ON t.name = {initcap("m.title")}
LEFT JOIN departments d ON d.name = m.department
LEFT JOIN locations l ON l.name = m.location
LEFT JOIN companies c ON c.name = {initcap("m.company_name")}"""

_COMPARED = [c for c in BRONZE_COLUMNS if c not in ("job_id", "ingested_at")]


def _differs(c: str) -> str:
    kind = "DATE" if c.endswith("_date") else "VARCHAR" if c != "internal_job_id" else "DOUBLE"
    return f"CASE WHEN CAST(o.{c} AS {kind}) IS DISTINCT FROM CAST(n.{c} AS {kind}) THEN '{c}' END"


REFRESH_DIFF_SQL = CORE_CTES + f""", {_LATEST},
both_states AS (SELECT coalesce(o.job_id, n.job_id) AS job_id,
  CASE WHEN o.job_id IS NULL THEN 'added' WHEN n.job_id IS NULL THEN 'forgotten' ELSE 'changed' END AS change,
  [{", ".join(map(_differs, _COMPARED))}] AS found,
  o.close_date IS NOT NULL AND n.close_date IS NULL AS lost_close
  FROM latest o FULL JOIN (SELECT * FROM bronze WHERE job_id IS NOT NULL) n ON o.job_id = n.job_id)
SELECT job_id, change, CASE WHEN change = 'changed' THEN list_filter(found, lambda c: c IS NOT NULL) ELSE [] END AS changed_columns,
  change = 'changed' AND lost_close AS reopened
FROM both_states WHERE change <> 'changed' OR len(list_filter(found, lambda c: c IS NOT NULL)) > 0"""
