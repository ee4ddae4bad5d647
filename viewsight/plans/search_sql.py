"""Reference SQL (DuckDB dialect) stating what each search query returns.

Statements read the raw tables ``search_logs`` and ``keyword_genres``; tests compare them
with the Spark plans row for row.
"""

# Shared steps: keep submitted searches once each, assign the two months, count keywords.
SEARCH_KEPT = """
WITH searches_clean AS (
  SELECT DISTINCT ON (eventID) eventID AS event_id, user_id, keyword, datetime AS event_time
  FROM search_logs
  WHERE category = 'enter' AND user_id IS NOT NULL AND keyword IS NOT NULL
), kept AS (
  SELECT event_id, user_id, keyword,
    CASE WHEN CAST(event_time AS DATE) BETWEEN DATE '2024-06-01' AND DATE '2024-06-30' THEN 'p1'
         WHEN CAST(event_time AS DATE) BETWEEN DATE '2024-07-01' AND DATE '2024-07-31' THEN 'p2'
    END AS period
  FROM searches_clean
  WHERE CAST(event_time AS DATE) BETWEEN DATE '2024-06-01' AND DATE '2024-07-31'
), counts AS (
  SELECT period, user_id, keyword, CAST(COUNT(*) AS BIGINT) AS n_searches
  FROM kept GROUP BY period, user_id, keyword
), fav AS (
  SELECT period, user_id, keyword AS most_searched, n_searches FROM counts
  QUALIFY row_number() OVER (PARTITION BY period, user_id ORDER BY n_searches DESC, keyword) = 1
), ties AS (
  SELECT period, user_id, keyword AS most_searched, n_searches FROM counts
  QUALIFY n_searches = max(n_searches) OVER (PARTITION BY period, user_id)
), genre AS (
  SELECT keyword, MIN(Category) AS category FROM keyword_genres
  WHERE Category IS NOT NULL GROUP BY keyword
), fav_genre AS (
  SELECT f.period, f.user_id, f.most_searched, COALESCE(g.category, 'Other') AS category
  FROM fav f LEFT JOIN genre g ON g.keyword = f.most_searched
), per_user AS (
  SELECT user_id,
    MAX(most_searched) FILTER (WHERE period = 'p1') AS most_searched_p1,
    MAX(most_searched) FILTER (WHERE period = 'p2') AS most_searched_p2,
    MAX(category) FILTER (WHERE period = 'p1') AS category_p1,
    MAX(category) FILTER (WHERE period = 'p2') AS category_p2
  FROM fav_genre GROUP BY user_id
), change AS (
  SELECT *, COALESCE(category_p1, 'Other') AS c1, COALESCE(category_p2, 'Other') AS c2
  FROM per_user
), all_genres AS (
  SELECT DISTINCT t.period, t.user_id, COALESCE(k.Category, 'Other') AS category
  FROM ties t LEFT JOIN keyword_genres k ON k.keyword = t.most_searched
), search_profile AS (
  SELECT user_id, most_searched_p1, most_searched_p2, category_p1, category_p2,
    CASE WHEN c1 <> c2 THEN 'Changed' ELSE 'Unchanged' END AS behavior_change,
    CASE WHEN c1 <> c2 THEN c1 || '>' || c2 ELSE 'Unchanged' END AS change_detail
  FROM change
), period_keywords AS (
  SELECT period, keyword, CAST(COUNT(*) AS BIGINT) AS n_searches,
         CAST(COUNT(DISTINCT user_id) AS BIGINT) AS n_users
  FROM kept GROUP BY period, keyword
)
"""

CLEAN_SEARCH = SEARCH_KEPT + "SELECT * FROM searches_clean"

SEARCH_PERIODS = SEARCH_KEPT + "SELECT event_id, user_id, keyword, period FROM kept"

MOST_SEARCHED = SEARCH_KEPT + "SELECT * FROM fav"

MOST_SEARCHED_TIES = SEARCH_KEPT + "SELECT * FROM ties"

SEARCH_CATEGORY = SEARCH_KEPT + "SELECT period, user_id, category FROM fav_genre"

SEARCH_CATEGORY_ALL = SEARCH_KEPT + "SELECT * FROM all_genres"

BEHAVIOR_CHANGE = SEARCH_KEPT + """
SELECT user_id,
  CASE WHEN c1 <> c2 THEN 'Changed' ELSE 'Unchanged' END AS behavior_change,
  CASE WHEN c1 <> c2 THEN c1 || '>' || c2 ELSE 'Unchanged' END AS change_detail
FROM change
"""

BEHAVIOR_CHANGE_TIES = SEARCH_KEPT + """
, pairs AS (
  SELECT COALESCE(a.user_id, b.user_id) AS user_id,
         COALESCE(a.category, 'Other') AS category_p1, COALESCE(b.category, 'Other') AS category_p2
  FROM (SELECT * FROM all_genres WHERE period = 'p1') a
  FULL OUTER JOIN (SELECT * FROM all_genres WHERE period = 'p2') b ON a.user_id = b.user_id
)
SELECT user_id, category_p1, category_p2,
  CASE WHEN category_p1 <> category_p2 THEN 'Changed' ELSE 'Unchanged' END AS behavior_change,
  CASE WHEN category_p1 <> category_p2 THEN category_p1 || '>' || category_p2 ELSE 'Unchanged' END
    AS change_detail
FROM pairs
"""

SEARCH_PROFILE = SEARCH_KEPT + "SELECT * FROM search_profile"

TRENDING = SEARCH_KEPT + """
SELECT period, CAST(rank AS INTEGER) AS rank, keyword, n_searches FROM (
  SELECT period, keyword, n_searches,
    row_number() OVER (PARTITION BY period ORDER BY n_searches DESC, keyword) AS rank
  FROM period_keywords
) WHERE rank <= 10
"""

TRENDING_DISTINCT_USERS = SEARCH_KEPT + """
SELECT period, CAST(rank AS INTEGER) AS rank, keyword, n_users FROM (
  SELECT period, keyword, n_users,
    row_number() OVER (PARTITION BY period ORDER BY n_users DESC, keyword) AS rank
  FROM period_keywords
) WHERE rank <= 10
"""

TRENDING_MOVERS = SEARCH_KEPT + """
, ranked AS (
  SELECT period, keyword, n_searches,
    row_number() OVER (PARTITION BY period ORDER BY n_searches DESC, keyword) AS rnk
  FROM period_keywords
)
SELECT b.keyword, CAST(b.rnk AS INTEGER) AS rank_p2, CAST(a.rnk AS INTEGER) AS rank_p1,
  CAST(a.rnk - b.rnk AS INTEGER) AS rank_change,
  COALESCE(a.n_searches, 0) AS n_p1, b.n_searches AS n_p2
FROM (SELECT * FROM ranked WHERE period = 'p2' AND rnk <= 10) b
LEFT JOIN (SELECT * FROM ranked WHERE period = 'p1') a ON a.keyword = b.keyword
"""

GENRE_TRANSITION_MATRIX = SEARCH_KEPT + """
SELECT c1 AS category_p1, c2 AS category_p2, CAST(COUNT(*) AS BIGINT) AS n_users
FROM change GROUP BY c1, c2
"""

GENRE_SHARE_BY_PERIOD = SEARCH_KEPT + """
SELECT period, category, CAST(COUNT(*) AS BIGINT) AS n_users,
  COUNT(*) / SUM(COUNT(*)) OVER (PARTITION BY period) AS share
FROM fav_genre GROUP BY period, category
"""

GENRE_TRENDING = SEARCH_KEPT + """
SELECT period,
  CAST(row_number() OVER (PARTITION BY period ORDER BY n_searches DESC, category) AS INTEGER) AS rank,
  category, n_searches, n_searches / SUM(n_searches) OVER (PARTITION BY period) AS share
FROM (
  SELECT k.period, COALESCE(g.category, 'Other') AS category, CAST(COUNT(*) AS BIGINT) AS n_searches
  FROM kept k LEFT JOIN genre g ON g.keyword = k.keyword
  GROUP BY k.period, COALESCE(g.category, 'Other')
)
"""

PLATFORM_SEARCH_SHARE = """
WITH events AS (
  SELECT DISTINCT ON (eventID) user_id, platform, CAST(datetime AS DATE) AS day
  FROM search_logs
  WHERE category = 'enter' AND user_id IS NOT NULL AND keyword IS NOT NULL
    AND CAST(datetime AS DATE) BETWEEN DATE '2024-06-01' AND DATE '2024-07-31'
), periods AS (
  SELECT CASE WHEN day <= DATE '2024-06-30' THEN 'p1' ELSE 'p2' END AS period, user_id, platform
  FROM events
)
SELECT period, platform, CAST(COUNT(*) AS BIGINT) AS n_searches,
  CAST(COUNT(DISTINCT user_id) AS BIGINT) AS n_users,
  COUNT(*) / SUM(COUNT(*)) OVER (PARTITION BY period) AS share
FROM periods GROUP BY period, platform
"""

USER_KEYWORD_DIVERSITY = SEARCH_KEPT + """
SELECT period, user_id, CAST(COUNT(*) AS BIGINT) AS n_searches,
       CAST(COUNT(DISTINCT keyword) AS BIGINT) AS n_keywords
FROM kept GROUP BY period, user_id
"""

PERIOD_PRESENCE = SEARCH_KEPT + """
SELECT presence, CAST(COUNT(*) AS BIGINT) AS n_users FROM (
  SELECT user_id,
    CASE WHEN bool_or(period = 'p1') AND bool_or(period = 'p2') THEN 'both'
         WHEN bool_or(period = 'p1') THEN 'p1_only' ELSE 'p2_only' END AS presence
  FROM kept GROUP BY user_id
) GROUP BY presence
"""

KEYWORD_TRANSITION_COUNTS = SEARCH_KEPT + """
SELECT most_searched_p1 AS keyword_p1, most_searched_p2 AS keyword_p2,
       CAST(COUNT(*) AS BIGINT) AS n_users
FROM per_user WHERE most_searched_p1 IS NOT NULL AND most_searched_p2 IS NOT NULL
GROUP BY most_searched_p1, most_searched_p2
"""

UNMAPPED_KEYWORDS = SEARCH_KEPT + """
SELECT keyword, CAST(COUNT(*) AS BIGINT) AS n_searches, CAST(COUNT(DISTINCT user_id) AS BIGINT) AS n_users
FROM kept WHERE keyword NOT IN (SELECT keyword FROM keyword_genres)
GROUP BY keyword
"""

DICTIONARY_CONFLICTS = """
SELECT keyword, list_sort(list(DISTINCT Category) FILTER (WHERE Category IS NOT NULL)) AS categories,
       CAST(COUNT(*) AS BIGINT) AS n_lines
FROM keyword_genres GROUP BY keyword
HAVING COUNT(DISTINCT Category) >= 2
"""

HOURLY_KEYWORD_COUNTS = SEARCH_KEPT + """
SELECT date_trunc('hour', event_time) AS window_start, keyword, CAST(COUNT(*) AS BIGINT) AS n_searches
FROM searches_clean GROUP BY 1, 2
"""
