"""Reference SQL (DuckDB) stating what the warehouse jobs return.

Each ``*_SQL`` constant is a complete query over the landed tables registered
as views under their names (``history_rows``, ``feed_payloads``,
``job_boards``, ``landed_jobs``), written independently of the Spark code so
the two can be compared row by row. Parameters are those of the pinned daily
run: as_of 2026-07-01, at 2026-07-01 06:00:00, UTC.
"""

from hirelake.functions.text import NA_TOKENS

AT = "TIMESTAMP '2026-07-01 06:00:00'"
TODAY = "TIMESTAMP '2026-07-01 00:00:00'"
_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in NA_TOKENS)
_SPACE = r"[\pZ\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}]"


def na(x: str) -> str:
    return f"CASE WHEN {x} IN ({_TOKENS}) THEN NULL ELSE {x} END"


def ts(x: str) -> str:
    d = r"\d{4}-\d{2}-\d{2}"
    t = r"[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?"
    naive = f"replace({x}, 'T', ' ')"
    zoned = f"replace(replace({x}, 'T', ' '), 'Z', '+00:00')"
    return (
        f"(CASE WHEN regexp_full_match({x}, '{d}') THEN try_strptime({x}, '%Y-%m-%d') "
        f"WHEN regexp_full_match({x}, '{d}{t}') THEN try_strptime({naive}, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M:%S.%f']) "
        f"WHEN regexp_full_match({x}, '{d}{t}([+-]\\d{{2}}:\\d{{2}}|Z)') THEN "
        f"timezone('UTC', try_strptime({zoned}, ['%Y-%m-%d %H:%M:%S%z', '%Y-%m-%d %H:%M:%S.%f%z'])) END)"
    )


def _runs(x: str, cls: str) -> str:
    return (
        f"(CASE WHEN {x} IS NULL THEN NULL ELSE coalesce(list_aggr(list_transform("
        f"regexp_extract_all({x}, '([{cls}]+|[^{cls}]+)'), lambda w: CASE WHEN regexp_matches(w, '^[{cls}]') "
        f"THEN upper(substring(w, 1, 1)) || lower(substring(w, 2)) ELSE w END), 'string_agg', ''), '') END)"
    )


def py_title(x: str) -> str:
    stripped = f"regexp_replace({x}, '^{_SPACE}+|{_SPACE}+$', '', 'g')"
    return _runs(stripped, r"\p{L}")


def initcap(x: str) -> str:
    return _runs(f"trim({x}, ' ')", r"\p{L}\p{Nd}")


def days(a: str, b: str) -> str:
    return f"CAST(date_sub('day', {a}, {b}) AS DOUBLE)"


def key(x: str) -> str:
    return f"CAST(strftime({x}, '%Y%m%d') AS INTEGER)"


_FIELDS = ("job_id", "internal_job_id", "absolute_url", "title", "department", "location",
           "company_name", "open_date", "close_date", "employment_type")

HISTORY_CTES = f"""
history_scan AS (
  SELECT line_no, {", ".join(f"{na(c)} AS {c}" for c in _FIELDS)} FROM history_rows
),
history_typed AS (
  SELECT line_no, nullif(regexp_replace(trim(job_id, ' '), '\\.0$', ''), '') AS job_id,
         internal_job_id, absolute_url, title, department, location, company_name,
         {ts("open_date")} AS open_date, {ts("close_date")} AS close_date
  FROM history_scan
),
history_first AS (
  SELECT * FROM history_typed QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY line_no) = 1
),
clean_history AS (
  SELECT line_no, job_id, internal_job_id, absolute_url, title,
         {py_title("department")} AS department, {py_title("location")} AS location,
         company_name, open_date, close_date, {AT} AS ingested_at
  FROM history_first
  WHERE title IS NOT NULL AND department IS NOT NULL AND location IS NOT NULL
)"""

FEED_CTES = f"""
payloads AS (
  SELECT payload_id, min(board_id) AS board_id, min(fetched_at) AS fetched_at,
         min(landed_at) AS landed_at, min(http_status) AS http_status, min(body) AS body,
         count(*) AS n_landings
  FROM feed_payloads GROUP BY payload_id
),
payload_docs AS (
  SELECT *,
    CASE WHEN http_status IS DISTINCT FROM 200 THEN 'http_error'
         WHEN body IS NULL OR length(body) = 0 THEN 'no_body'
         WHEN NOT json_valid(body) THEN 'bad_json'
         WHEN json_type(body::JSON) <> 'OBJECT' OR coalesce(json_type(body::JSON, '$.jobs'), '') <> 'ARRAY' THEN 'no_jobs'
         WHEN json_array_length(body::JSON, '$.jobs') = 0 THEN 'empty' END AS reason
  FROM payloads
),
payload_jobs AS (
  SELECT *, json_extract(body::JSON, '$.jobs[*]') AS job_list
  FROM payload_docs WHERE reason IS NULL
),
feed_elements AS (
  SELECT payload_id, board_id, fetched_at, landed_at,
         unnest(job_list) AS element, CAST(unnest(range(len(job_list))) AS INTEGER) AS position
  FROM payload_jobs
),
current_payload AS (
  SELECT payload_id, board_id FROM payload_docs
  WHERE (reason IS NULL OR reason = 'empty') AND fetched_at <= {AT}
  QUALIFY row_number() OVER (PARTITION BY board_id ORDER BY fetched_at DESC, payload_id DESC) = 1
),
flat_elements AS (
  SELECT e.payload_id, e.board_id, e.fetched_at, e.landed_at, e.position,
         CAST(TRY_CAST(json_extract_string(e.element, '$.id') AS BIGINT) AS VARCHAR) AS job_id,
         CAST(TRY_CAST(json_extract_string(e.element, '$.internal_job_id') AS BIGINT) AS DOUBLE) AS internal_job_id,
         json_extract_string(e.element, '$.absolute_url') AS absolute_url,
         json_extract_string(e.element, '$.title') AS title,
         json_extract_string(e.element, '$.departments[0].name') AS department,
         json_extract_string(e.element, '$.location.name') AS location,
         CASE WHEN list_contains(json_keys(e.element), 'company_name')
              THEN json_extract_string(e.element, '$.company_name') ELSE b.default_company END AS company_name,
         {ts("json_extract_string(e.element, '$.first_published')")} AS open_date
  FROM feed_elements e LEFT JOIN job_boards b ON e.board_id = b.board_id
),
current_jobs AS (
  SELECT f.job_id, f.internal_job_id, f.absolute_url, f.title, f.department, f.location, f.company_name,
         f.open_date, CAST(NULL AS TIMESTAMP) AS close_date, {AT} AS ingested_at, f.payload_id, f.position, f.board_id
  FROM flat_elements f JOIN current_payload c ON f.payload_id = c.payload_id
)"""

_BRONZE_TEXT = ("job_id", "absolute_url", "title", "department", "location", "company_name")

CORE_CTES = f"""WITH {HISTORY_CTES},
{FEED_CTES},
stacked AS (
  SELECT job_id, CAST(internal_job_id AS VARCHAR) AS internal_job_id, absolute_url, title, department, location,
         company_name, open_date, close_date, ingested_at, 0 AS src, CAST(position AS BIGINT) AS o1, payload_id AS o2
  FROM current_jobs
  UNION ALL
  SELECT job_id, internal_job_id, absolute_url, title, department, location, company_name, open_date, close_date,
         ingested_at, 1, line_no, 0 FROM clean_history
),
bronze AS (
  SELECT {na("job_id")} AS job_id, TRY_CAST({na("internal_job_id")} AS DOUBLE) AS internal_job_id,
         {", ".join(f"{na(c)} AS {c}" for c in _BRONZE_TEXT[1:])},
         open_date, close_date, ingested_at
  FROM stacked QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY src, o1, o2) = 1
),
silver AS (
  SELECT *, {days("coalesce(open_date, TIMESTAMP '1900-01-01')", f"coalesce(close_date, {TODAY})")} AS time_to_fill_days,
         open_date IS NULL AS is_open_date_missing
  FROM bronze WHERE job_id IS NOT NULL
),
dim_title AS (
  SELECT row_number() OVER (ORDER BY title_name) AS title_id, title_name
  FROM (SELECT DISTINCT {initcap("title")} AS title_name FROM silver WHERE title IS NOT NULL)
),
dim_company AS (
  SELECT row_number() OVER (ORDER BY company_name) AS company_id, company_name
  FROM (SELECT DISTINCT {initcap("company_name")} AS company_name FROM silver WHERE company_name IS NOT NULL)
),
dim_department AS (
  SELECT row_number() OVER (ORDER BY dept_name) AS dept_id, dept_name
  FROM (SELECT DISTINCT {initcap("department")} AS dept_name FROM silver WHERE department IS NOT NULL)
),
dim_location AS (
  SELECT row_number() OVER (ORDER BY loc_name) AS loc_id, loc_name
  FROM (SELECT DISTINCT {initcap("location")} AS loc_name FROM silver WHERE location IS NOT NULL)
),
date_bounds AS (
  SELECT CAST(min(open_date) AS DATE) AS first_day, CAST(max(coalesce(close_date, {TODAY})) AS DATE) AS last_day FROM silver
),
calendar_days AS (
  SELECT CAST(unnest(generate_series(first_day, last_day, INTERVAL 1 DAY)) AS DATE) AS d
  FROM date_bounds WHERE first_day <= last_day
),
dim_date AS (
  SELECT {key("d")} AS date_id, d AS date_full, CAST(year(d) AS INTEGER) AS calendar_year,
         CAST(quarter(d) AS INTEGER) AS calendar_quarter, CAST(month(d) AS INTEGER) AS calendar_month,
         rpad(monthname(d), 9, ' ') AS month_name, CAST(weekofyear(d) AS INTEGER) AS calendar_week,
         CAST(day(d) AS INTEGER) AS calendar_day, rpad(dayname(d), 9, ' ') AS day_name,
         CAST(dayofyear(d) AS INTEGER) AS day_of_year, dayofweek(d) IN (0, 6) AS is_weekend,
         dayofweek(d) NOT IN (0, 6) AS is_weekday, CAST(year(d) AS INTEGER) AS fiscal_year,
         CAST(quarter(d) AS INTEGER) AS fiscal_quarter
  FROM calendar_days
),
fact_jobs AS (
  SELECT s.job_id, s.internal_job_id, t.title_id, d.dept_id, l.loc_id, c.company_id,
         {key("s.open_date")} AS open_date_id, {key("s.close_date")} AS close_date_id,
         CASE WHEN s.close_date IS NOT NULL THEN 'Closed' ELSE 'Open' END AS job_status,
         s.time_to_fill_days,
         CASE WHEN s.close_date IS NOT NULL AND s.open_date IS NOT NULL THEN {days("s.open_date", "s.close_date")} END AS duration_days
  FROM silver s
  LEFT JOIN dim_title t ON {initcap("s.title")} = t.title_name
  LEFT JOIN dim_department d ON s.department = d.dept_name
  LEFT JOIN dim_location l ON s.location = l.loc_name
  LEFT JOIN dim_company c ON {initcap("s.company_name")} = c.company_name
)
"""

HISTORY_SCAN_SQL = f"WITH {HISTORY_CTES}\nSELECT * FROM history_scan"
CLEAN_HISTORY_SQL = f"WITH {HISTORY_CTES}\nSELECT * FROM clean_history"
INGEST_CURRENT_JOBS_SQL = f"WITH {FEED_CTES}\nSELECT * EXCLUDE (board_id) FROM current_jobs"
LOAD_BRONZE_SQL = CORE_CTES + "SELECT * FROM bronze"
BUILD_SILVER_SQL = CORE_CTES + "SELECT * FROM silver"
DIM_TITLE_SQL = CORE_CTES + "SELECT * FROM dim_title"
DIM_COMPANY_SQL = CORE_CTES + "SELECT * FROM dim_company"
DIM_DEPARTMENT_SQL = CORE_CTES + "SELECT * FROM dim_department"
DIM_LOCATION_SQL = CORE_CTES + "SELECT * FROM dim_location"
DIM_DATE_SQL = CORE_CTES + "SELECT * FROM dim_date ORDER BY date_id"
FACT_JOBS_SQL = CORE_CTES + "SELECT * FROM fact_jobs"
DATE_BOUNDS_SQL = CORE_CTES + (
    "SELECT first_day, last_day, CAST(CASE WHEN last_day >= first_day THEN last_day - first_day + 1 ELSE 0 END "
    "AS BIGINT) AS n_days FROM date_bounds"
)
FEED_SCAN_SQL = f"""WITH {FEED_CTES}
SELECT e.payload_id, e.board_id, e.fetched_at, e.position,
       CAST(TRY_CAST(json_extract_string(e.element, '$.id') AS BIGINT) AS VARCHAR) AS job_id,
       TRY_CAST(json_extract_string(e.element, '$.internal_job_id') AS BIGINT) AS internal_job_id,
       json_extract_string(e.element, '$.title') AS title,
       json_extract_string(e.element, '$.first_published') AS first_published,
       CASE WHEN json_type(e.element, '$.departments') = 'ARRAY'
            THEN list_transform(json_extract(e.element, '$.departments[*]'), lambda d: json_extract_string(d, '$.name'))
       END AS department_names,
       json_extract_string(e.element, '$.location.name') AS location_name,
       list_contains(json_keys(e.element), 'company_name') AS has_company_key,
       json_extract_string(e.element, '$.company_name') AS company_name
FROM feed_elements e"""

BUILD_WAREHOUSE_SQL = CORE_CTES + """SELECT 'bronze.jobs_raw' AS table_name, count(*) AS row_count FROM bronze
UNION ALL SELECT 'silver.jobs_silver', count(*) FROM silver
UNION ALL SELECT 'gold.dim_company', count(*) FROM dim_company
UNION ALL SELECT 'gold.dim_department', count(*) FROM dim_department
UNION ALL SELECT 'gold.dim_location', count(*) FROM dim_location
UNION ALL SELECT 'gold.dim_title', count(*) FROM dim_title
UNION ALL SELECT 'gold.dim_date', count(*) FROM dim_date
UNION ALL SELECT 'gold.fact_jobs', count(*) FROM fact_jobs"""
