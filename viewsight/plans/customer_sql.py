"""Reference SQL (DuckDB dialect) for the identity links and the customer 360 table."""

from viewsight.plans.search_sql import SEARCH_KEPT
from viewsight.plans.viewing_sql import VIEW_DOCS

IDENTITY_LINKS = """
SELECT user_id, contract, linked_at, link_source FROM contract_users
WHERE contract IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY linked_at DESC, contract, link_source) = 1
"""


def _join_chains(first: str, second: str) -> str:
    """One WITH list made of two: the second's CTEs follow the first's."""
    return first.rstrip() + ",\n" + second.strip()[len("WITH "):]


# Both profile chains, then the current link of each user and the three kinds of rows.
CUSTOMER_360_CHAIN = _join_chains(VIEW_DOCS, SEARCH_KEPT) + """
, links AS (""" + IDENTITY_LINKS + """)
, users AS (
  SELECT s.*, l.contract AS link FROM search_profile s LEFT JOIN links l ON l.user_id = s.user_id
), c360 AS (
  SELECT v.contract, u.user_id,
    v.dur_entertainment, v.dur_movie, v.dur_kids, v.dur_sport, v.dur_tv, v.most_watched,
    v.usage_band, v.active_days, v.engagement_tier, v.taste,
    u.most_searched_p1, u.most_searched_p2, u.category_p1, u.category_p2,
    u.behavior_change, u.change_detail
  FROM viewing_profile v
  FULL OUTER JOIN (SELECT * FROM users WHERE link IS NOT NULL) u ON v.contract = u.link
  UNION ALL
  SELECT NULL, user_id, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL,
    most_searched_p1, most_searched_p2, category_p1, category_p2, behavior_change, change_detail
  FROM users WHERE link IS NULL
), trend AS (
  SELECT period, keyword, n_searches,
    row_number() OVER (PARTITION BY period ORDER BY n_searches DESC, keyword) AS rnk
  FROM period_keywords
), lists AS (
  SELECT
    COALESCE(list(keyword ORDER BY rnk) FILTER (WHERE period = 'p1' AND rnk <= 10), []) AS top10_p1,
    COALESCE(list(n_searches ORDER BY rnk) FILTER (WHERE period = 'p1' AND rnk <= 10), []) AS top10_p1_counts,
    COALESCE(list(keyword ORDER BY rnk) FILTER (WHERE period = 'p2' AND rnk <= 10), []) AS top10_p2,
    COALESCE(list(n_searches ORDER BY rnk) FILTER (WHERE period = 'p2' AND rnk <= 10), []) AS top10_p2_counts
  FROM trend
)
"""

CUSTOMER_360 = CUSTOMER_360_CHAIN + "SELECT * FROM c360"

ATTACH_TRENDING = CUSTOMER_360_CHAIN + "SELECT c360.*, lists.* FROM c360, lists"
