"""Reference SQL (DuckDB) for the data-quality tests, profiles and quarantines."""

from hirelake.plans.warehouse_sql import CORE_CTES, FEED_CTES, HISTORY_CTES, initcap, py_title, ts

CHECK_NOT_NULL_SQL = "SELECT * FROM landed_jobs WHERE job_id IS NULL"

CHECK_UNIQUE_SQL = "SELECT job_id, count(*) AS n_rows FROM landed_jobs WHERE job_id IS NOT NULL GROUP BY job_id HAVING count(*) > 1"

_TESTS = (
    ("bronze.jobs_raw", "bronze", "job_id", ("not_null",)),
    ("silver.jobs_silver", "silver", "job_id", ("not_null", "unique")),
    ("gold.fact_jobs", "fact_jobs", "job_id", ("not_null", "unique")),
    ("gold.dim_company", "dim_company", "company_id", ("not_null", "unique")),
    ("gold.dim_department", "dim_department", "dept_id", ("not_null", "unique")),
    ("gold.dim_location", "dim_location", "loc_id", ("not_null", "unique")),
    ("gold.dim_title", "dim_title", "title_id", ("not_null", "unique")),
    ("gold.dim_date", "dim_date", "date_id", ("not_null", "unique")),
)


def _test(table: str, cte: str, column: str, test: str) -> str:
    if test == "not_null":
        failures = f"(SELECT count(*) FROM {cte} WHERE {column} IS NULL)"
    else:
        failures = f"(SELECT count(*) FROM (SELECT {column} FROM {cte} WHERE {column} IS NOT NULL GROUP BY 1 HAVING count(*) > 1))"
    return f"SELECT '{table}' AS table_name, '{column}' AS column_name, '{test}' AS test_name, {failures} AS failures"


QUALITY_REPORT_SQL = CORE_CTES + "SELECT *, failures = 0 AS passed FROM (\n" + "\nUNION ALL\n".join(
    _test(t, c, col, test) for t, c, col, tests in _TESTS for test in tests
) + "\n)"

_BRONZE_COLS = (
    ("job_id", True), ("internal_job_id", False), ("absolute_url", True), ("title", True), ("department", True),
    ("location", True), ("company_name", True), ("open_date", False), ("close_date", False), ("ingested_at", False),
)

COLUMN_PROFILE_SQL = CORE_CTES + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) AS n_rows, count(*) - count({c}) AS n_null, count(DISTINCT {c}) AS n_distinct, "
    + (f"CAST(min(length({c})) AS INTEGER) AS min_length, CAST(max(length({c})) AS INTEGER) AS max_length" if text
       else "CAST(NULL AS INTEGER) AS min_length, CAST(NULL AS INTEGER) AS max_length")
    + " FROM bronze"
    for c, text in _BRONZE_COLS
)

STAGE_ROW_COUNTS_SQL = CORE_CTES + """SELECT 'feed_fetched' AS stage, count(*) AS n_rows FROM current_jobs
UNION ALL SELECT 'history_raw', count(*) FROM history_rows
UNION ALL SELECT 'history_cleaned', count(*) FROM clean_history
UNION ALL SELECT 'bronze', count(*) FROM bronze
UNION ALL SELECT 'silver', count(*) FROM silver
UNION ALL SELECT 'fact', count(*) FROM fact_jobs"""

LOOKUP_MISSES_SQL = CORE_CTES + f"""SELECT 'department' AS field, s.department AS raw_value, {initcap("s.department")} AS normalized, count(*) AS n_jobs
FROM silver s JOIN fact_jobs f USING (job_id) WHERE s.department IS NOT NULL AND f.dept_id IS NULL GROUP BY s.department
UNION ALL
SELECT 'location', s.location, {initcap("s.location")}, count(*)
FROM silver s JOIN fact_jobs f USING (job_id) WHERE s.location IS NOT NULL AND f.loc_id IS NULL GROUP BY s.location"""

DUPLICATE_HISTORY_IDS_SQL = f"""WITH {HISTORY_CTES},
lines AS (SELECT nullif(regexp_replace(trim(job_id, ' '), '\\.0$', ''), '') AS cid, * FROM history_scan)
SELECT cid AS job_id, count(*) AS n_lines,
  count(DISTINCT (internal_job_id, absolute_url, title, department, location, company_name, open_date, close_date, employment_type)) AS n_versions,
  min(line_no) AS first_line_no, max(line_no) AS last_line_no,
  arg_min(title IS NULL OR department IS NULL OR location IS NULL, line_no) AS first_incomplete
FROM lines WHERE cid IS NOT NULL GROUP BY cid HAVING count(*) >= 2"""

LABEL_VARIANTS_SQL = f"""WITH {HISTORY_CTES},
raw AS (
  SELECT 'department' AS field, department AS raw_value, {py_title("department")} AS standard FROM history_scan WHERE department IS NOT NULL
  UNION ALL SELECT 'location', location, {py_title("location")} FROM history_scan WHERE location IS NOT NULL
  UNION ALL SELECT 'title', title, {initcap("title")} FROM history_scan WHERE title IS NOT NULL
  UNION ALL SELECT 'company_name', company_name, {initcap("company_name")} FROM history_scan WHERE company_name IS NOT NULL
),
counts AS (SELECT field, raw_value, standard, count(*) AS n_lines FROM raw GROUP BY ALL)
SELECT field, raw_value, standard, n_lines, count(*) OVER (PARTITION BY field, standard) AS n_variants FROM counts"""

UNPARSEABLE_DATES_SQL = f"""WITH {HISTORY_CTES},
v AS (SELECT line_no, 'open_date' AS field, open_date AS raw_value FROM history_scan
      UNION ALL SELECT line_no, 'close_date', close_date FROM history_scan)
SELECT field, raw_value, count(*) AS n_lines, min(line_no) AS first_line_no
FROM v WHERE raw_value IS NOT NULL AND {ts("raw_value")} IS NULL GROUP BY field, raw_value"""

HISTORY_QUARANTINE_SQL = f"""WITH {HISTORY_CTES},
firsts AS (SELECT job_id, min(line_no) AS kept FROM history_typed GROUP BY job_id)
SELECT h.line_no, h.job_id,
  CASE WHEN h.line_no <> f.kept THEN 'duplicate_id' ELSE 'missing_field' END AS reason,
  CASE WHEN h.line_no <> f.kept THEN f.kept END AS kept_line_no
FROM history_typed h JOIN firsts f ON h.job_id IS NOT DISTINCT FROM f.job_id
WHERE h.line_no <> f.kept OR h.title IS NULL OR h.department IS NULL OR h.location IS NULL"""

FEED_QUARANTINE_SQL = f"""WITH {FEED_CTES}
SELECT payload_id, board_id, fetched_at, http_status, reason, CAST(length(body) AS INTEGER) AS body_length
FROM payload_docs WHERE reason IS NOT NULL"""

PAYLOAD_JOB_COUNTS_SQL = f"""WITH {FEED_CTES},
ids AS (SELECT payload_id, count(*) AS n_jobs, count(DISTINCT TRY_CAST(json_extract_string(element, '$.id') AS BIGINT)) AS n_ids
        FROM feed_elements GROUP BY payload_id)
SELECT p.payload_id, p.board_id, p.fetched_at, p.http_status,
  (p.reason IS NULL OR p.reason = 'empty') AS parsed,
  coalesce(i.n_jobs, 0) AS n_jobs, coalesce(i.n_ids, 0) AS n_distinct_ids,
  CASE WHEN p.reason IS NULL OR p.reason = 'empty'
       THEN TRY_CAST(json_extract_string(CASE WHEN json_valid(p.body) THEN p.body END, '$.meta.total') AS BIGINT) END AS declared_total,
  p.n_landings
FROM payload_docs p LEFT JOIN ids i USING (payload_id)"""

FEED_FIELD_PROFILE_SQL = f"""WITH {FEED_CTES},
keyed AS (SELECT payload_id, position, element, unnest(json_keys(element)) AS field FROM feed_elements),
typed AS (
  SELECT field, json_type(element, '$."' || field || '"') AS t FROM keyed
)
SELECT field, count(*) AS n_present, count(*) FILTER (WHERE t = 'NULL') AS n_null,
  (SELECT count(*) FROM feed_elements) AS n_elements,
  list_sort(list_distinct(list(CASE WHEN t = 'OBJECT' THEN 'object' WHEN t = 'ARRAY' THEN 'array'
      WHEN t = 'VARCHAR' THEN 'string' WHEN t = 'BOOLEAN' THEN 'boolean' WHEN t = 'NULL' THEN NULL ELSE 'number' END))) AS json_types
FROM typed GROUP BY field"""
