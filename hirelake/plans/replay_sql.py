"""Reference SQL (DuckDB) for the jobs over every landed payload."""

from hirelake.plans.warehouse_sql import AT, CORE_CTES, FEED_CTES, na

BACKFILL_DAILY_LOADS_SQL = f"""WITH {FEED_CTES},
valid AS (SELECT payload_id, board_id, fetched_at FROM payload_docs
          WHERE (reason IS NULL OR reason = 'empty') AND fetched_at <= {AT}),
loads AS (SELECT CAST(unnest(generate_series(CAST(min(fetched_at) AS DATE), CAST({AT} AS DATE), INTERVAL 1 DAY)) AS DATE) AS load_date FROM valid),
used AS (SELECT load_date, payload_id FROM loads JOIN valid ON fetched_at <= load_date + INTERVAL 6 HOUR
         QUALIFY row_number() OVER (PARTITION BY load_date, board_id ORDER BY fetched_at DESC, payload_id DESC) = 1)
SELECT load_date, payload_id, position, board_id,
       CAST(epoch_us(load_date + INTERVAL 6 HOUR - fetched_at) // 86400000000 AS INTEGER) AS listing_age_days,
       job_id, internal_job_id, absolute_url, title, department, location, company_name, open_date,
       CAST(NULL AS TIMESTAMP) AS close_date, load_date + INTERVAL 6 HOUR AS ingested_at
FROM used JOIN flat_elements USING (payload_id)"""

_TEXT = ("absolute_url", "title", "department", "location", "company_name")
_KEPT = ("internal_job_id", *_TEXT, "open_date")

BUILD_LIFETIME_JOBS_SQL = CORE_CTES + f""", valid AS (
  SELECT payload_id, lead(fetched_at) OVER (PARTITION BY board_id ORDER BY fetched_at, payload_id) AS next_at
  FROM payload_docs WHERE (reason IS NULL OR reason = 'empty') AND fetched_at <= {AT}),
f AS (
  SELECT job_id, internal_job_id, {", ".join(f"{na(c)} AS {c}" for c in _TEXT)}, open_date, next_at
  FROM flat_elements JOIN valid USING (payload_id) WHERE job_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY fetched_at DESC, payload_id DESC, position) = 1),
h AS (
  SELECT {na("job_id")} AS job_id, TRY_CAST({na("internal_job_id")} AS DOUBLE) AS internal_job_id,
         {", ".join(f"{na(c)} AS {c}" for c in _TEXT)}, open_date, close_date
  FROM clean_history WHERE {na("job_id")} IS NOT NULL)
SELECT coalesce(f.job_id, h.job_id) AS job_id,
       {", ".join(f"CASE WHEN f.job_id IS NOT NULL THEN f.{c} ELSE h.{c} END AS {c}" for c in _KEPT)},
       CASE WHEN f.job_id IS NULL THEN h.close_date WHEN next_at IS NOT NULL THEN coalesce(h.close_date, next_at) END AS close_date,
       {AT} AS ingested_at,
       CASE WHEN f.job_id IS NOT NULL AND next_at IS NULL THEN NULL WHEN h.close_date IS NOT NULL THEN 'history'
            WHEN next_at IS NOT NULL THEN 'feed' END AS close_source
FROM f FULL JOIN h ON f.job_id = h.job_id"""


_CHANGED = ", ".join(f"CASE WHEN n.{c} IS DISTINCT FROM o.{c} THEN '{c}' END" for c in _KEPT)

LISTING_CHANGES_SQL = f"""WITH {FEED_CTES},
valid AS (
  SELECT payload_id, board_id, fetched_at,
         lag(payload_id) OVER (PARTITION BY board_id ORDER BY fetched_at, payload_id) AS previous
  FROM payload_docs WHERE (reason IS NULL OR reason = 'empty') AND fetched_at <= {AT}),
jobs AS (
  SELECT * FROM flat_elements WHERE job_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY payload_id, job_id ORDER BY position) = 1),
n AS (SELECT v.payload_id AS at, jobs.* FROM valid v JOIN jobs USING (payload_id)),
o AS (SELECT v.payload_id AS at, jobs.* FROM valid v JOIN jobs ON jobs.payload_id = v.previous),
pairs AS (
  SELECT coalesce(n.at, o.at) AS payload_id, coalesce(n.job_id, o.job_id) AS job_id,
         CASE WHEN o.at IS NULL THEN 'listed' WHEN n.at IS NULL THEN 'delisted' ELSE 'changed' END AS change,
         CASE WHEN n.at IS NULL OR o.at IS NULL THEN []
              ELSE list_filter([{_CHANGED}], lambda f: f IS NOT NULL) END AS changed_fields
  FROM n FULL JOIN o ON n.at = o.at AND n.job_id = o.job_id)
SELECT payload_id, job_id, board_id, fetched_at, change, changed_fields
FROM pairs JOIN valid USING (payload_id) WHERE change <> 'changed' OR len(changed_fields) > 0"""
