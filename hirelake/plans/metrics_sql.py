"""Reference SQL (DuckDB) for the hiring metrics, over the warehouse chain of
:mod:`hirelake.plans.warehouse_sql`."""

from hirelake.plans.warehouse_sql import CORE_CTES, initcap

_MEASURES = """count(*) AS n_jobs,
  count(*) FILTER (WHERE job_status = 'Open') AS n_open,
  count(*) FILTER (WHERE job_status = 'Closed') AS n_closed,
  count(*) FILTER (WHERE open_date_id IS NULL) AS n_missing_open_date,
  avg(time_to_fill_days) FILTER (WHERE open_date_id IS NOT NULL) AS avg_time_to_fill_days,
  avg(duration_days) AS avg_duration_days"""

_OPEN_PARTS = "CAST(open_date_id // 10000 AS INTEGER) AS open_year, CAST(open_date_id // 100 % 100 AS INTEGER) AS open_month"

AVG_TIME_TO_FILL_SQL = CORE_CTES + f"SELECT {_MEASURES} FROM fact_jobs"

TIME_TO_FILL_BY_DEPARTMENT_SQL = CORE_CTES + f"""SELECT d.dept_name, {_MEASURES}
FROM fact_jobs f LEFT JOIN dim_department d USING (dept_id) GROUP BY d.dept_name"""

TIME_TO_FILL_BY_COMPANY_SQL = CORE_CTES + f"""SELECT c.company_name, {_MEASURES}
FROM fact_jobs f LEFT JOIN dim_company c USING (company_id) GROUP BY c.company_name"""

TIME_TO_FILL_BY_LOCATION_SQL = CORE_CTES + f"""SELECT l.loc_name, {_MEASURES}
FROM fact_jobs f LEFT JOIN dim_location l USING (loc_id) GROUP BY l.loc_name"""

DEPARTMENT_TREND_SQL = CORE_CTES + f"""SELECT dept_name, open_year, open_month, {_MEASURES}
FROM (SELECT f.*, d.dept_name, {_OPEN_PARTS} FROM fact_jobs f LEFT JOIN dim_department d USING (dept_id))
GROUP BY dept_name, open_year, open_month"""

LOCATION_TREND_SQL = CORE_CTES + f"""SELECT loc_name, open_year, open_month, {_MEASURES}
FROM (SELECT f.*, l.loc_name, {_OPEN_PARTS} FROM fact_jobs f LEFT JOIN dim_location l USING (loc_id))
GROUP BY loc_name, open_year, open_month"""

TIME_TO_FILL_PERCENTILES_SQL = CORE_CTES + """SELECT d.dept_name, count(*) AS n_closed,
  quantile_cont(duration_days, 0.5) AS p50_duration_days, quantile_cont(duration_days, 0.9) AS p90_duration_days,
  min(duration_days) AS min_duration_days, max(duration_days) AS max_duration_days
FROM fact_jobs f LEFT JOIN dim_department d USING (dept_id) WHERE duration_days IS NOT NULL GROUP BY d.dept_name"""

FILL_COHORTS_SQL = CORE_CTES + f"""SELECT open_year, open_month, count(*) AS n_opened,
  count(*) FILTER (WHERE duration_days BETWEEN 0 AND 30) AS n_closed_30,
  count(*) FILTER (WHERE duration_days BETWEEN 0 AND 60) AS n_closed_60,
  count(*) FILTER (WHERE duration_days BETWEEN 0 AND 90) AS n_closed_90,
  CAST(count(*) FILTER (WHERE duration_days BETWEEN 0 AND 90) AS DOUBLE) / count(*) AS share_closed_90
FROM (SELECT *, {_OPEN_PARTS} FROM fact_jobs WHERE open_date_id IS NOT NULL) GROUP BY open_year, open_month"""

# Brute force on purpose: every calendar day against every job.
OPEN_JOBS_DAILY_SQL = CORE_CTES + """SELECT c.date_full,
  (SELECT count(*) FROM silver s WHERE s.open_date < c.date_full + INTERVAL 1 DAY
     AND (s.close_date IS NULL OR s.close_date >= c.date_full + INTERVAL 1 DAY)) AS n_open,
  (SELECT count(*) FROM silver s WHERE CAST(s.open_date AS DATE) = c.date_full) AS n_opened,
  (SELECT count(*) FROM silver s WHERE CAST(s.close_date AS DATE) = c.date_full) AS n_closed
FROM dim_date c"""

OPEN_AGE_BUCKETS_SQL = CORE_CTES + """SELECT d.dept_name,
  CASE WHEN time_to_fill_days < 0 THEN '<0' WHEN time_to_fill_days <= 30 THEN '0-30'
       WHEN time_to_fill_days <= 60 THEN '31-60' WHEN time_to_fill_days <= 90 THEN '61-90'
       WHEN time_to_fill_days <= 180 THEN '91-180' ELSE '>180' END AS age_bucket,
  count(*) AS n_jobs
FROM fact_jobs f LEFT JOIN dim_department d USING (dept_id)
WHERE job_status = 'Open' AND open_date_id IS NOT NULL GROUP BY ALL"""

WEEKLY_OPENINGS_SQL = CORE_CTES + """SELECT CAST(isoyear(day) AS INTEGER) AS iso_year, CAST(weekofyear(day) AS INTEGER) AS iso_week,
  count(*) AS n_opened, count(*) FILTER (WHERE job_status = 'Closed') AS n_closed
FROM (SELECT *, strptime(CAST(open_date_id AS VARCHAR), '%Y%m%d') AS day FROM fact_jobs WHERE open_date_id IS NOT NULL)
GROUP BY ALL"""

_YEARLY = f"""yearly AS (SELECT d.dept_name, CAST(open_date_id // 10000 AS INTEGER) AS open_year, count(*) AS n_opened
  FROM fact_jobs f LEFT JOIN dim_department d USING (dept_id) WHERE open_date_id IS NOT NULL GROUP BY ALL)"""

OPENINGS_YEAR_OVER_YEAR_SQL = CORE_CTES + f""", {_YEARLY}
SELECT y.dept_name, y.open_year, y.n_opened, p.n_opened AS prev_year_opened, y.n_opened - p.n_opened AS change
FROM yearly y LEFT JOIN yearly p ON y.dept_name IS NOT DISTINCT FROM p.dept_name AND p.open_year = y.open_year - 1"""

MONTHLY_OPENINGS_RUNNING_TOTAL_SQL = CORE_CTES + f"""SELECT dept_name, open_year, open_month, n_opened,
  CAST(sum(n_opened) OVER (PARTITION BY dept_name ORDER BY open_year, open_month) AS BIGINT) AS cumulative_opened
FROM (SELECT d.dept_name, {_OPEN_PARTS}, count(*) AS n_opened
      FROM fact_jobs f LEFT JOIN dim_department d USING (dept_id) WHERE open_date_id IS NOT NULL GROUP BY ALL)"""

COMPANY_HIRING_RANK_SQL = CORE_CTES + """SELECT open_year, company_name, n_opened,
  CAST(rank() OVER (PARTITION BY open_year ORDER BY n_opened DESC) AS INTEGER) AS hiring_rank
FROM (SELECT CAST(open_date_id // 10000 AS INTEGER) AS open_year, c.company_name, count(*) AS n_opened
      FROM fact_jobs f LEFT JOIN dim_company c USING (company_id) WHERE open_date_id IS NOT NULL GROUP BY ALL)"""

TOP_TITLES_SQL = CORE_CTES + """SELECT title_name, n_jobs, title_rank FROM (
  SELECT t.title_name, count(*) AS n_jobs, CAST(rank() OVER (ORDER BY count(*) DESC) AS INTEGER) AS title_rank
  FROM fact_jobs f JOIN dim_title t USING (title_id) GROUP BY t.title_name) WHERE title_rank <= 20"""

_WITH_DATES = """fact_with_dates AS (
  SELECT f.*, o.calendar_year AS open_calendar_year, o.calendar_month AS open_calendar_month,
         o.month_name AS open_month_name, o.is_weekend AS open_is_weekend,
         c.calendar_year AS close_calendar_year, c.calendar_month AS close_calendar_month,
         c.month_name AS close_month_name, c.is_weekend AS close_is_weekend
  FROM fact_jobs f LEFT JOIN dim_date o ON f.open_date_id = o.date_id LEFT JOIN dim_date c ON f.close_date_id = c.date_id)"""

FACT_WITH_DATES_SQL = CORE_CTES + f", {_WITH_DATES}\nSELECT * FROM fact_with_dates"

WEEKEND_OPENINGS_SHARE_SQL = CORE_CTES + f""", {_WITH_DATES}
SELECT d.dept_name, count(*) AS n_opened, count(*) FILTER (WHERE open_is_weekend) AS n_weekend,
  CAST(count(*) FILTER (WHERE open_is_weekend) AS DOUBLE) / count(*) AS weekend_share
FROM fact_with_dates f LEFT JOIN dim_department d USING (dept_id) WHERE open_is_weekend IS NOT NULL GROUP BY d.dept_name"""

FACT_JOBS_NORMALIZED_SQL = CORE_CTES + f"""SELECT f.job_id, f.internal_job_id, f.title_id, d.dept_id, l.loc_id, f.company_id,
  f.open_date_id, f.close_date_id, f.job_status, f.time_to_fill_days, f.duration_days
FROM fact_jobs f JOIN silver s USING (job_id)
LEFT JOIN dim_department d ON {initcap("s.department")} = d.dept_name
LEFT JOIN dim_location l ON {initcap("s.location")} = l.loc_name"""

FISCAL_CALENDAR_JULY_SQL = CORE_CTES + """SELECT * REPLACE (
  CAST(CASE WHEN calendar_month >= 7 THEN calendar_year + 1 ELSE calendar_year END AS INTEGER) AS fiscal_year,
  CAST(CASE WHEN calendar_month >= 7 THEN (calendar_month - 7) // 3 + 1 ELSE (calendar_month - 1) // 3 + 3 END AS INTEGER) AS fiscal_quarter)
FROM dim_date"""

TIME_TO_FILL_SURVIVAL_SQL = CORE_CTES + """, j AS (
  SELECT d.dept_name, CAST(time_to_fill_days AS INTEGER) AS days_open, job_status FROM fact_jobs LEFT JOIN dim_department d USING (dept_id)
  WHERE open_date_id IS NOT NULL AND time_to_fill_days >= 0),
filled AS (SELECT dept_name, days_open, count(*) AS n_filled FROM j WHERE job_status = 'Closed' GROUP BY ALL),
risk AS (
  SELECT f.dept_name, f.days_open, count(*) AS n_at_risk, any_value(f.n_filled) AS n_filled
  FROM filled f JOIN j ON f.dept_name IS NOT DISTINCT FROM j.dept_name AND j.days_open >= f.days_open GROUP BY f.dept_name, f.days_open)
SELECT *, product(1 - n_filled / n_at_risk) OVER (PARTITION BY dept_name ORDER BY days_open) AS share_unfilled FROM risk"""

JOB_DETAILS_SQL = CORE_CTES + """SELECT f.job_id, t.title_name, d.dept_name, l.loc_name, c.company_name,
  CAST(strptime(lpad(CAST(open_date_id AS VARCHAR), 8, '0'), '%Y%m%d') AS DATE) AS open_date,
  CAST(strptime(lpad(CAST(close_date_id AS VARCHAR), 8, '0'), '%Y%m%d') AS DATE) AS close_date,
  job_status, time_to_fill_days, duration_days
FROM fact_jobs f LEFT JOIN dim_title t USING (title_id) LEFT JOIN dim_department d USING (dept_id)
LEFT JOIN dim_location l USING (loc_id) LEFT JOIN dim_company c USING (company_id)"""

_CUBE = "dept_name, loc_name, company_name, open_year"

HIRING_CUBE_SQL = CORE_CTES + f"""SELECT concat_ws(',', {", ".join(f"CASE WHEN grouping({c}) = 0 THEN '{c}' END" for c in _CUBE.split(", "))}) AS grouped_by,
  {_CUBE}, {_MEASURES}
FROM (SELECT f.*, d.dept_name, l.loc_name, c.company_name, {_OPEN_PARTS} FROM fact_jobs f
  LEFT JOIN dim_department d USING (dept_id) LEFT JOIN dim_location l USING (loc_id) LEFT JOIN dim_company c USING (company_id))
GROUP BY CUBE ({_CUBE})"""
