"""Reference SQL (DuckDB) for the feed reports and the landed-table analyses."""

from hirelake.plans.warehouse_sql import AT, CORE_CTES, FEED_CTES

JOB_LISTING_SPANS_SQL = f"""WITH {FEED_CTES},
valid AS (SELECT payload_id, board_id, fetched_at FROM payload_docs
          WHERE (reason IS NULL OR reason = 'empty') AND fetched_at <= {AT}),
listings AS (SELECT f.board_id, f.job_id, f.payload_id, f.fetched_at FROM flat_elements f JOIN valid v USING (payload_id)),
spans AS (SELECT board_id, job_id, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen,
                 count(DISTINCT payload_id) AS n_snapshots FROM listings GROUP BY board_id, job_id),
now_listed AS (SELECT DISTINCT l.board_id, l.job_id FROM listings l JOIN current_payload c USING (payload_id))
SELECT s.board_id, s.job_id, s.first_seen, s.last_seen, s.n_snapshots,
  EXISTS (SELECT 1 FROM now_listed n WHERE n.board_id = s.board_id AND n.job_id IS NOT DISTINCT FROM s.job_id) AS listed_now,
  (SELECT min(v.fetched_at) FROM valid v WHERE v.board_id = s.board_id AND v.fetched_at > s.last_seen) AS delisted_at
FROM spans s"""

REOPENED_JOBS_SQL = CORE_CTES + """SELECT h.job_id, h.open_date AS history_open_date, h.close_date AS history_close_date,
  f.open_date AS feed_open_date, f.board_id
FROM clean_history h
JOIN (SELECT * FROM current_jobs WHERE job_id IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY position, payload_id) = 1) f USING (job_id)
WHERE h.close_date IS NOT NULL"""

STALE_OPEN_JOBS_SQL = CORE_CTES + """SELECT job_id, open_date_id, time_to_fill_days AS age_days, company_id FROM fact_jobs
WHERE job_status = 'Open' AND open_date_id IS NOT NULL AND time_to_fill_days >= 180
  AND job_id NOT IN (SELECT job_id FROM current_jobs WHERE job_id IS NOT NULL)"""

FEED_HISTORY_OVERLAP_SQL = CORE_CTES + """, f AS (SELECT DISTINCT job_id FROM current_jobs WHERE job_id IS NOT NULL),
h AS (SELECT DISTINCT job_id FROM clean_history WHERE job_id IS NOT NULL)
SELECT (SELECT count(*) FROM f JOIN h USING (job_id)) AS n_both,
  (SELECT count(*) FROM f WHERE job_id NOT IN (SELECT job_id FROM h)) AS n_feed_only,
  (SELECT count(*) FROM h WHERE job_id NOT IN (SELECT job_id FROM f)) AS n_history_only,
  (SELECT count(*) FROM current_jobs) AS n_feed_rows, (SELECT count(*) FROM clean_history) AS n_history_rows"""

FEED_LATENCY_SQL = """WITH p AS (SELECT payload_id, min(board_id) AS board_id,
    (epoch_us(min(landed_at)) - epoch_us(min(fetched_at))) / 1e6 AS delay FROM feed_payloads GROUP BY payload_id)
SELECT board_id, count(*) AS n_payloads, quantile_cont(delay, 0.5) AS p50_delay_s, quantile_cont(delay, 0.95) AS p95_delay_s,
  max(delay) AS max_delay_s, count(*) FILTER (WHERE delay > 86400) AS n_late FROM p GROUP BY board_id"""

BOARD_FRESHNESS_SQL = f"""WITH {FEED_CTES},
stats AS (SELECT board_id, max(fetched_at) FILTER (WHERE reason IS NULL) AS last_good_fetch,
                 count(*) AS n_fetches, count(*) FILTER (WHERE reason IS NOT NULL) AS n_failed
          FROM payload_docs GROUP BY board_id)
SELECT b.board_id, b.board_token, s.last_good_fetch, coalesce(s.n_fetches, 0) AS n_fetches, coalesce(s.n_failed, 0) AS n_failed,
  CAST(date_sub('hour', s.last_good_fetch, {AT}) AS BIGINT) AS hours_since_good
FROM job_boards b LEFT JOIN stats s USING (board_id)"""

_COLS = "job_id, internal_job_id, absolute_url, title, department, location, company_name, open_date, close_date, ingested_at"

LATEST_JOB_STATE_SQL = f"""SELECT {_COLS}, n_loads, first_ingested_at FROM (
  SELECT *, count(*) OVER (PARTITION BY job_id) AS n_loads, min(ingested_at) OVER (PARTITION BY job_id) AS first_ingested_at,
    row_number() OVER (PARTITION BY job_id ORDER BY ingested_at DESC, {", ".join(c + " DESC NULLS LAST" for c in _COLS.split(", "))}) AS rn
  FROM landed_jobs WHERE job_id IS NOT NULL) WHERE rn = 1"""

_TRACKED = ("title", "department", "location", "company_name", "open_date", "close_date")
_ORDER = "ingested_at, " + ", ".join(c + " ASC NULLS FIRST" for c in _COLS.split(", "))

JOB_VERSIONS_SQL = f"""WITH ordered AS (
  SELECT *, row_number() OVER (PARTITION BY job_id ORDER BY {_ORDER}) AS rn FROM landed_jobs WHERE job_id IS NOT NULL),
marked AS (
  SELECT o.*, CASE WHEN p.rn IS NULL OR {" OR ".join(f"o.{c} IS DISTINCT FROM p.{c}" for c in _TRACKED)} THEN 1 ELSE 0 END AS starts
  FROM ordered o LEFT JOIN ordered p ON p.job_id = o.job_id AND p.rn = o.rn - 1),
numbered AS (SELECT *, sum(starts) OVER (PARTITION BY job_id ORDER BY rn) AS version FROM marked),
v AS (SELECT job_id, CAST(version AS INTEGER) AS version, {", ".join(f"arg_min({c}, rn) AS {c}" for c in _TRACKED)},
        min(ingested_at) AS valid_from, count(*) AS n_loads FROM numbered GROUP BY job_id, version)
SELECT job_id, version, {", ".join(_TRACKED)}, valid_from,
  lead(valid_from) OVER (PARTITION BY job_id ORDER BY version) AS valid_to,
  lead(valid_from) OVER (PARTITION BY job_id ORDER BY version) IS NULL AS is_current, n_loads FROM v"""

BOARD_LISTING_CHURN_SQL = f"""WITH spans_out AS ({JOB_LISTING_SPANS_SQL}),
events AS (
  SELECT board_id, first_seen AS ts, 1 AS added, 0 AS removed FROM spans_out
  UNION ALL SELECT board_id, delisted_at, 0, 1 FROM spans_out WHERE delisted_at IS NOT NULL
)
SELECT board_id, CAST(isoyear(ts) AS INTEGER) AS iso_year, CAST(weekofyear(ts) AS INTEGER) AS iso_week,
  CAST(sum(added) AS BIGINT) AS n_added, CAST(sum(removed) AS BIGINT) AS n_removed,
  CAST(sum(added) - sum(removed) AS BIGINT) AS net_change
FROM events GROUP BY ALL"""

# Brute force on purpose: every listing against all others of its board.
ROW_COUNT_ALERTS_SQL = f"""WITH {FEED_CTES},
listing AS (SELECT p.payload_id, p.board_id, p.fetched_at, count(DISTINCT f.job_id) AS n_jobs
  FROM payload_docs p LEFT JOIN flat_elements f ON f.payload_id = p.payload_id
  WHERE (reason IS NULL OR reason = 'empty') AND p.fetched_at <= {AT} GROUP BY ALL),
usual AS (SELECT a.payload_id, a.board_id, a.fetched_at, a.n_jobs,
    CASE WHEN count(b.payload_id) >= 3 THEN median(b.n_jobs) END AS usual_jobs
  FROM listing a LEFT JOIN listing b
    ON b.board_id = a.board_id AND b.fetched_at < a.fetched_at AND b.fetched_at >= a.fetched_at - INTERVAL 28 DAY
  GROUP BY ALL)
SELECT *, CASE WHEN n_jobs < usual_jobs / 2 THEN 'drop' WHEN n_jobs > usual_jobs * 2 THEN 'jump' END AS alert FROM usual"""
