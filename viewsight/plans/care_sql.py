"""Reference SQL (DuckDB dialect) for the reminder list of customer care."""

from viewsight.plans.customer_sql import CUSTOMER_360_CHAIN

# Each contract's user is compared with every title, which only suits small tables.
REMINDERS = CUSTOMER_360_CHAIN + """
, members AS (
  SELECT t.contract, l.user_id, COALESCE((SELECT SUM(n_searches) FROM counts c WHERE c.user_id = l.user_id), 0) AS n
  FROM tiered t JOIN links l ON l.contract = t.contract WHERE t.engagement_tier = 'low'
), chosen AS (
  SELECT m.contract, m.user_id, NULLIF(f.category, 'Other') AS wanted
  FROM (SELECT * FROM members QUALIFY row_number() OVER (PARTITION BY contract ORDER BY n DESC, user_id) = 1) m
  LEFT JOIN fav_genre f ON f.user_id = m.user_id AND f.period = 'p2'
), titles AS (
  SELECT k.keyword, k.n_searches, g.category FROM period_keywords k JOIN genre g ON g.keyword = k.keyword WHERE k.period = 'p2'
), fitting AS (
  SELECT c.contract, t.keyword FROM chosen c JOIN titles t ON c.wanted IS NULL OR c.wanted = t.category
  WHERE NOT EXISTS (SELECT 1 FROM counts s WHERE s.user_id = c.user_id AND s.keyword = t.keyword)
  QUALIFY row_number() OVER (PARTITION BY c.contract ORDER BY t.n_searches DESC, t.keyword) = 1
)
SELECT t.contract, CASE WHEN c.user_id IS NULL THEN 'call' ELSE 'message' END AS channel, c.user_id, f.keyword
FROM tiered t LEFT JOIN chosen c ON c.contract = t.contract LEFT JOIN fitting f ON f.contract = t.contract
WHERE t.engagement_tier = 'low'
"""
