"""Reference SQL (DuckDB) for the final results of the streaming jobs, stated
over the whole payload table read at once."""

from hirelake.plans.warehouse_sql import FEED_CTES

STREAMING_FEED_INGEST_SQL = f"""WITH {FEED_CTES}
SELECT payload_id, position, board_id, fetched_at, job_id, internal_job_id, absolute_url, title, department,
  location, company_name, open_date, CAST(NULL AS TIMESTAMP) AS close_date, landed_at AS ingested_at
FROM flat_elements"""

STREAMING_LISTING_COUNTS_SQL = f"""WITH {FEED_CTES},
valid AS (SELECT payload_id, board_id, CAST(fetched_at AS DATE) AS fetch_day FROM payload_docs WHERE reason IS NULL OR reason = 'empty')
SELECT v.board_id, v.fetch_day, count(DISTINCT v.payload_id) AS n_payloads, count(f.position) AS n_listings,
  count(DISTINCT f.job_id) AS n_distinct_jobs
FROM valid v LEFT JOIN flat_elements f USING (payload_id) GROUP BY v.board_id, v.fetch_day"""

STREAMING_UPSERT_LISTINGS_SQL = f"""WITH {FEED_CTES},
cand AS (SELECT * FROM flat_elements WHERE job_id IS NOT NULL)
SELECT job_id, payload_id, position, board_id, fetched_at, internal_job_id, absolute_url, title, department, location,
  company_name, open_date, CAST(NULL AS TIMESTAMP) AS close_date, landed_at AS ingested_at, first_seen, n_snapshots
FROM (SELECT *, min(fetched_at) OVER (PARTITION BY job_id) AS first_seen,
        count(DISTINCT payload_id) OVER (PARTITION BY job_id) AS n_snapshots,
        row_number() OVER (PARTITION BY job_id ORDER BY fetched_at DESC, payload_id DESC, position) AS rn
      FROM cand) WHERE rn = 1"""
