"""Reference SQL (DuckDB) for the exports read back."""

from hirelake.plans.warehouse_sql import CORE_CTES, HISTORY_CTES

PARTITIONED_FACT_EXPORT_SQL = CORE_CTES + """SELECT *, CAST(open_date_id // 10000 AS INTEGER) AS open_year,
  CAST(open_date_id // 100 % 100 AS INTEGER) AS open_month FROM fact_jobs"""


def _text(c: str) -> str:
    return f"nullif(CAST({c} AS VARCHAR), '')"


def _ts(c: str) -> str:
    return f"strftime({c}, '%Y-%m-%d %H:%M:%S')"


EXPORT_HISTORY_CSV_SQL = f"""WITH {HISTORY_CTES}
SELECT CAST(line_no AS VARCHAR) AS line_no, {_text("job_id")} AS job_id, {_text("internal_job_id")} AS internal_job_id,
  {_text("absolute_url")} AS absolute_url, {_text("title")} AS title, {_text("department")} AS department,
  {_text("location")} AS location, {_text("company_name")} AS company_name, {_ts("open_date")} AS open_date,
  {_ts("close_date")} AS close_date, {_ts("ingested_at")} AS ingested_at
FROM clean_history"""
