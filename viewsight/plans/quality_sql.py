"""Reference SQL (DuckDB dialect) for the feed-health reports."""

from viewsight.plans.viewing_sql import VIEW_DOCS

DEDUPE_VIEW_LOGS = VIEW_DOCS + """
SELECT doc_id, contract, mac, app_name, total_duration, log_date, ingested_at FROM (
  SELECT DISTINCT ON (_id) _id AS doc_id, _source.Contract AS contract, _source.Mac AS mac,
         _source.AppName AS app_name, _source.TotalDuration AS total_duration, log_date, ingested_at
  FROM view_logs
)
"""

QUARANTINE_VIEW_ROWS = VIEW_DOCS + """
SELECT doc_id, contract, app_name, total_duration, log_date,
  CASE WHEN contract IS NULL THEN 'null_contract'
       WHEN contract = '0' THEN 'placeholder_contract'
       WHEN type = 'Error' THEN 'unmapped_app'
       WHEN total_duration IS NULL THEN 'null_duration'
       WHEN total_duration < 0 THEN 'negative_duration' END AS reason
FROM typed
WHERE doc_id NOT IN (SELECT doc_id FROM clean)
"""

QUARANTINE_SEARCH_ROWS = """
SELECT * FROM (
  SELECT DISTINCT ON (eventID) eventID AS event_id, user_id, keyword, datetime AS event_time,
    CASE WHEN category IS DISTINCT FROM 'enter' THEN 'not_enter'
         WHEN user_id IS NULL THEN 'null_user'
         WHEN keyword IS NULL THEN 'null_keyword'
         WHEN CAST(datetime AS DATE) NOT BETWEEN DATE '2024-06-01' AND DATE '2024-07-31'
           THEN 'outside_periods' END AS reason
  FROM search_logs
) WHERE reason IS NOT NULL
"""

UNMAPPED_APPS = VIEW_DOCS + """
SELECT app_name, CAST(COUNT(*) AS BIGINT) AS n_records,
  CAST(COUNT(DISTINCT CASE WHEN contract IS NOT NULL AND contract <> '0' THEN contract END) AS BIGINT)
    AS n_contracts
FROM typed WHERE type = 'Error' GROUP BY app_name
"""

LATE_ROWS_REPORT = VIEW_DOCS + """
SELECT 'view_logs' AS source, log_date AS day, CAST(COUNT(*) AS BIGINT) AS n_rows,
  CAST(COUNT(*) FILTER (WHERE ingested_at >= CAST(log_date + INTERVAL 2 DAY AS TIMESTAMP)) AS BIGINT)
    AS n_late
FROM docs GROUP BY log_date
UNION ALL
SELECT 'search_logs', CAST(event_time AS DATE), CAST(COUNT(*) AS BIGINT),
  CAST(COUNT(*) FILTER (WHERE log_date > CAST(event_time AS DATE)) AS BIGINT)
FROM (SELECT DISTINCT ON (eventID) datetime AS event_time, log_date FROM search_logs)
GROUP BY CAST(event_time AS DATE)
"""

DAILY_QUALITY_SUMMARY = VIEW_DOCS + """
SELECT r.log_date, r.n_rows, d.n_docs, r.n_rows - d.n_docs AS n_repeats,
  d.n_null_contract, d.n_placeholder, d.n_unmapped_app, d.n_null_duration, d.n_negative_duration
FROM (SELECT log_date, CAST(COUNT(*) AS BIGINT) AS n_rows FROM raw GROUP BY log_date) r
JOIN (
  SELECT log_date, CAST(COUNT(*) AS BIGINT) AS n_docs,
    CAST(COUNT(*) FILTER (WHERE contract IS NULL) AS BIGINT) AS n_null_contract,
    CAST(COUNT(*) FILTER (WHERE contract = '0') AS BIGINT) AS n_placeholder,
    CAST(COUNT(*) FILTER (WHERE type = 'Error') AS BIGINT) AS n_unmapped_app,
    CAST(COUNT(*) FILTER (WHERE total_duration IS NULL) AS BIGINT) AS n_null_duration,
    CAST(COUNT(*) FILTER (WHERE total_duration < 0) AS BIGINT) AS n_negative_duration
  FROM typed GROUP BY log_date
) d ON d.log_date = r.log_date
"""
