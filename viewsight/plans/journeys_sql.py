"""Reference SQL (DuckDB dialect) for the queries that follow users step by step."""

HOUSEHOLD_INTERESTS = """
WITH kept AS (
  SELECT DISTINCT ON (eventID) eventID, user_id, keyword, datetime,
    CASE WHEN CAST(datetime AS DATE) <= DATE '2024-06-30' THEN 'p1' ELSE 'p2' END AS period
  FROM search_logs
  WHERE category = 'enter' AND user_id IS NOT NULL AND keyword IS NOT NULL
    AND CAST(datetime AS DATE) BETWEEN DATE '2024-06-01' AND DATE '2024-07-31'
), placed AS (
  SELECT k.*, (
    SELECT l.contract FROM contract_users l
    WHERE l.user_id = k.user_id AND l.contract IS NOT NULL AND l.linked_at <= k.datetime
    ORDER BY l.linked_at DESC, l.contract LIMIT 1
  ) AS contract
  FROM kept k
), genre AS (
  SELECT keyword, MIN(Category) AS category FROM keyword_genres WHERE Category IS NOT NULL GROUP BY keyword
)
SELECT p.contract, p.period, COALESCE(g.category, 'Other') AS category,
  COUNT(*) AS n_searches, COUNT(DISTINCT p.user_id) AS n_users
FROM placed p LEFT JOIN genre g ON g.keyword = p.keyword
WHERE p.contract IS NOT NULL
GROUP BY ALL
"""

SEARCH_SESSIONS = """
WITH events AS (
  SELECT DISTINCT ON (eventID) eventID, user_id, datetime, keyword, category FROM search_logs WHERE user_id IS NOT NULL
), steps AS (
  SELECT *, CASE WHEN datetime - lag(datetime) OVER w <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS opens
  FROM events WINDOW w AS (PARTITION BY user_id ORDER BY datetime, eventID)
), numbered AS (
  SELECT *, SUM(opens) OVER (PARTITION BY user_id ORDER BY datetime, eventID ROWS UNBOUNDED PRECEDING) AS visit FROM steps
)
SELECT user_id, MIN(datetime) AS session_start, MAX(datetime) AS session_end, COUNT(*) AS n_events,
  COUNT(*) FILTER (WHERE category = 'enter' AND keyword IS NOT NULL) AS n_searches,
  COUNT(DISTINCT keyword) FILTER (WHERE category = 'enter') AS n_keywords,
  COUNT(*) FILTER (WHERE category = 'quit') AS n_quits
FROM numbered GROUP BY user_id, visit
"""

PEAK_SEARCH_RATE = """
WITH kept AS (
  SELECT DISTINCT ON (eventID) user_id, datetime FROM search_logs
  WHERE category = 'enter' AND user_id IS NOT NULL AND keyword IS NOT NULL
), spans AS (
  SELECT user_id, datetime, COUNT(*) OVER (
    PARTITION BY user_id ORDER BY datetime RANGE BETWEEN CURRENT ROW AND INTERVAL '59 minutes 59.999999 seconds' FOLLOWING
  ) AS n FROM kept
)
SELECT user_id, COUNT(*) AS n_searches, MAX(n) AS n_peak, arg_min(datetime, (-n, datetime)) AS peak_start
FROM spans GROUP BY user_id
"""
