"""Reference SQL (DuckDB dialect) stating what each viewing query returns.

Each statement reads the raw table ``view_logs`` and is written for clarity, not speed;
tests run it next to the Spark plan and compare the results row for row.
"""

# Shared steps: flatten the envelope, type every record, keep each document once.
VIEW_DOCS = """
WITH raw AS (
  SELECT _id AS doc_id, _source.Contract AS contract, _source.AppName AS app_name,
         _source.TotalDuration AS total_duration, log_date, ingested_at
  FROM view_logs
), docs AS (
  SELECT DISTINCT ON (doc_id) * FROM raw
), typed AS (
  SELECT *,
    CASE
      WHEN app_name IN ('RELAX') THEN 'Giải_Trí'
      WHEN app_name IN ('VOD_RES', 'FIMS', 'BHD', 'DANET') THEN 'Phim_Truyện'
      WHEN app_name IN ('CHILD') THEN 'Thiếu_Nhi'
      WHEN app_name IN ('SPORT') THEN 'Thể_Thao'
      WHEN app_name IN ('CHANNEL', 'DSHD', 'KPLUS', 'KPlus') THEN 'Truyền_Hình'
      ELSE 'Error'
    END AS type
  FROM docs
), clean AS (
  SELECT doc_id, contract, type, total_duration, log_date FROM typed
  WHERE type <> 'Error' AND contract IS NOT NULL AND contract <> '0'
    AND total_duration IS NOT NULL AND total_duration >= 0
), lenient AS (
  SELECT doc_id, contract, type, total_duration, log_date FROM typed
  WHERE type <> 'Error' AND (total_duration >= 0 OR contract <> '0')
), usage AS (
  SELECT contract, type, CAST(SUM(total_duration) AS BIGINT) AS total_duration
  FROM clean GROUP BY contract, type
), matrix AS (
  SELECT contract,
    CAST(SUM(total_duration) FILTER (WHERE type = 'Giải_Trí') AS BIGINT) AS dur_entertainment,
    CAST(SUM(total_duration) FILTER (WHERE type = 'Phim_Truyện') AS BIGINT) AS dur_movie,
    CAST(SUM(total_duration) FILTER (WHERE type = 'Thiếu_Nhi') AS BIGINT) AS dur_kids,
    CAST(SUM(total_duration) FILTER (WHERE type = 'Thể_Thao') AS BIGINT) AS dur_sport,
    CAST(SUM(total_duration) FILTER (WHERE type = 'Truyền_Hình') AS BIGINT) AS dur_tv,
    CAST(SUM(total_duration) AS BIGINT) AS total_duration
  FROM clean GROUP BY contract
), ranked_totals AS (
  SELECT total_duration, row_number() OVER (ORDER BY total_duration) AS pos,
         count(*) OVER () AS n
  FROM matrix
), bounds AS (
  SELECT CAST(MAX(total_duration) FILTER (WHERE pos = ceil(0.25 * n)) AS DOUBLE) AS q1,
         CAST(MAX(total_duration) FILTER (WHERE pos = ceil(0.75 * n)) AS DOUBLE) AS q3,
         CAST(COUNT(*) AS BIGINT) AS n_contracts
  FROM ranked_totals
), banded AS (
  SELECT m.*, CASE WHEN m.total_duration < b.q1 THEN 'lower'
                   WHEN m.total_duration > b.q3 THEN 'upper' ELSE 'middle' END AS usage_band
  FROM matrix m, bounds b
), days AS (
  SELECT contract, CAST(COUNT(DISTINCT log_date) AS INTEGER) AS active_days
  FROM raw WHERE contract IS NOT NULL AND contract <> '0' GROUP BY contract
), tiered AS (
  SELECT d.contract, b.usage_band, d.active_days,
    CASE
      WHEN b.usage_band = 'lower' AND d.active_days <= 15 THEN 'low'
      WHEN b.usage_band = 'lower' AND d.active_days > 15 THEN 'medium'
      WHEN b.usage_band IN ('middle', 'upper') AND d.active_days <= 10 THEN 'medium'
      WHEN b.usage_band IN ('middle', 'upper') AND d.active_days > 10 THEN 'high'
    END AS engagement_tier
  FROM days d LEFT JOIN banded b ON b.contract = d.contract
), lenient_usage AS (
  SELECT contract, type, CAST(SUM(total_duration) AS BIGINT) AS total_duration
  FROM lenient GROUP BY contract, type
), lenient_ranked AS (
  SELECT total_duration, row_number() OVER (ORDER BY total_duration) AS pos,
         count(*) OVER () AS n
  FROM lenient_usage WHERE total_duration IS NOT NULL
), lenient_bounds AS (
  SELECT MAX(total_duration) FILTER (WHERE pos = ceil(0.25 * n)) AS q1,
         MAX(total_duration) FILTER (WHERE pos = ceil(0.75 * n)) AS q3
  FROM lenient_ranked
), lenient_bands AS (
  SELECT u.contract, u.type, u.total_duration,
    CASE WHEN u.total_duration < b.q1 THEN 'lower'
         WHEN u.total_duration > b.q3 THEN 'upper' ELSE 'middle' END AS usage_band
  FROM lenient_usage u, lenient_bounds b
), viewing_profile AS (
  SELECT d.contract, b.dur_entertainment, b.dur_movie, b.dur_kids, b.dur_sport, b.dur_tv,
    mw.type AS most_watched, t.usage_band, d.active_days, t.engagement_tier,
    CASE WHEN b.contract IS NOT NULL THEN concat_ws(', ',
      CASE WHEN b.dur_entertainment IS NOT NULL THEN 'G.Trí' END,
      CASE WHEN b.dur_movie IS NOT NULL THEN 'P.Truyện' END,
      CASE WHEN b.dur_kids IS NOT NULL THEN 'T.Nhi' END,
      CASE WHEN b.dur_sport IS NOT NULL THEN 'T.Thao' END,
      CASE WHEN b.dur_tv IS NOT NULL THEN 'T.Hình' END) END AS taste
  FROM days d
  LEFT JOIN banded b ON b.contract = d.contract
  LEFT JOIN tiered t ON t.contract = d.contract
  LEFT JOIN (
    SELECT contract, type FROM usage
    QUALIFY row_number() OVER (PARTITION BY contract ORDER BY total_duration DESC, type) = 1
  ) mw ON mw.contract = d.contract
)
"""

CLASSIFY_APPS = VIEW_DOCS + """
SELECT app_name, any_value(type) AS type, CAST(COUNT(*) AS BIGINT) AS n_records
FROM typed GROUP BY app_name
"""

CLEAN_VIEWING = VIEW_DOCS + "SELECT * FROM clean"

CLEAN_VIEWING_LENIENT = VIEW_DOCS + "SELECT * FROM lenient"

USAGE_BY_TYPE = VIEW_DOCS + "SELECT * FROM usage"

MOST_WATCHED = VIEW_DOCS + """
SELECT contract, type AS most_watched, total_duration FROM usage
QUALIFY row_number() OVER (PARTITION BY contract ORDER BY total_duration DESC, type) = 1
"""

MOST_WATCHED_TIES = VIEW_DOCS + """
SELECT contract, type AS most_watched, total_duration FROM usage
QUALIFY total_duration = max(total_duration) OVER (PARTITION BY contract)
"""

USAGE_MATRIX = VIEW_DOCS + """
SELECT contract, dur_entertainment, dur_movie, dur_kids, dur_sport, dur_tv FROM matrix
"""

TASTE = VIEW_DOCS + """
SELECT contract, concat_ws(', ',
  CASE WHEN dur_entertainment IS NOT NULL THEN 'G.Trí' END,
  CASE WHEN dur_movie IS NOT NULL THEN 'P.Truyện' END,
  CASE WHEN dur_kids IS NOT NULL THEN 'T.Nhi' END,
  CASE WHEN dur_sport IS NOT NULL THEN 'T.Thao' END,
  CASE WHEN dur_tv IS NOT NULL THEN 'T.Hình' END) AS taste
FROM matrix
"""

QUARTILE_BOUNDS = VIEW_DOCS + "SELECT q1, q3, n_contracts FROM bounds"

USAGE_BAND = VIEW_DOCS + "SELECT contract, total_duration, usage_band FROM banded"

USAGE_BAND_BY_TYPE = VIEW_DOCS + "SELECT * FROM lenient_bands"

ACTIVE_DAYS = VIEW_DOCS + "SELECT * FROM days"

ENGAGEMENT_TIER = VIEW_DOCS + "SELECT * FROM tiered"

ENGAGEMENT_TIER_BY_TYPE = VIEW_DOCS + """
SELECT COALESCE(bt.contract, d.contract) AS contract, bt.type, bt.usage_band, d.active_days,
  CASE
    WHEN bt.usage_band = 'lower' AND d.active_days <= 15 THEN 'low'
    WHEN bt.usage_band = 'lower' AND d.active_days > 15 THEN 'medium'
    WHEN bt.usage_band IN ('middle', 'upper') AND d.active_days <= 10 THEN 'medium'
    WHEN bt.usage_band IN ('middle', 'upper') AND d.active_days > 10 THEN 'high'
  END AS engagement_tier
FROM lenient_bands bt FULL OUTER JOIN days d ON bt.contract = d.contract
"""

VIEWING_PROFILE = VIEW_DOCS + "SELECT * FROM viewing_profile"

DAILY_USAGE_BY_TYPE = VIEW_DOCS + """
SELECT log_date, type, CAST(SUM(total_duration) AS BIGINT) AS total_duration,
       CAST(COUNT(DISTINCT contract) AS BIGINT) AS n_contracts
FROM clean GROUP BY log_date, type
"""

APP_USAGE_SUMMARY = VIEW_DOCS + """
SELECT app_name, any_value(type) AS type, CAST(COUNT(*) AS BIGINT) AS n_records,
  CAST(COUNT(DISTINCT CASE WHEN contract IS NOT NULL AND contract <> '0' THEN contract END) AS BIGINT)
    AS n_contracts,
  CAST(SUM(total_duration) AS BIGINT) AS total_duration
FROM typed GROUP BY app_name
"""

TOP_CONTRACTS_BY_USAGE = VIEW_DOCS + """
SELECT CAST(row_number() OVER (ORDER BY total_duration DESC, contract) AS INTEGER) AS rank,
       contract, total_duration
FROM matrix
ORDER BY total_duration DESC, contract
LIMIT 100
"""

BAND_TIER_CROSSTAB = VIEW_DOCS + """
SELECT usage_band, engagement_tier, CAST(COUNT(*) AS BIGINT) AS n_contracts
FROM tiered GROUP BY usage_band, engagement_tier
"""

CONTRACT_FIRST_LAST_SEEN = VIEW_DOCS + """
SELECT contract, MIN(log_date) AS first_day, MAX(log_date) AS last_day,
       CAST(COUNT(DISTINCT doc_id) AS BIGINT) AS n_records
FROM raw WHERE contract IS NOT NULL AND contract <> '0' GROUP BY contract
"""

VIEWING_PROFILE_BY_MONTH = VIEW_DOCS + "SELECT *, '2024-04' AS month FROM viewing_profile"

FADING_CONTRACTS = VIEW_DOCS + """, month_days AS (
  SELECT contract,
    CAST(COUNT(DISTINCT log_date) FILTER (WHERE log_date <= DATE '2024-04-15') AS INTEGER)
      AS days_first_half,
    CAST(COUNT(DISTINCT log_date) FILTER (WHERE log_date > DATE '2024-04-15') AS INTEGER)
      AS days_second_half,
    MAX(log_date) AS last_day,
    CAST(SUM(total_duration) FILTER (WHERE type <> 'Error' AND total_duration >= 0) AS BIGINT)
      AS total_duration
  FROM typed
  WHERE log_date BETWEEN DATE '2024-04-01' AND DATE '2024-04-30'
    AND contract IS NOT NULL AND contract <> '0'
  GROUP BY contract
), month_ranked AS (
  SELECT total_duration, row_number() OVER (ORDER BY total_duration) AS pos,
         count(*) OVER () AS n
  FROM month_days WHERE total_duration IS NOT NULL
), month_bounds AS (
  SELECT MAX(total_duration) FILTER (WHERE pos = ceil(0.25 * n)) AS q1,
         MAX(total_duration) FILTER (WHERE pos = ceil(0.75 * n)) AS q3
  FROM month_ranked
)
SELECT d.contract, d.days_first_half, d.last_day, d.total_duration,
  CASE WHEN d.total_duration IS NULL THEN NULL
       WHEN d.total_duration < b.q1 THEN 'lower'
       WHEN d.total_duration > b.q3 THEN 'upper' ELSE 'middle' END AS usage_band
FROM month_days d, month_bounds b
WHERE d.days_first_half > 0 AND d.days_second_half = 0
"""

UNBOUND_VIEWING = VIEW_DOCS + """, boxes AS (
  SELECT _source.Mac AS mac, _source.Contract AS contract, log_date FROM view_logs
  WHERE _source.Contract IS NOT NULL AND _source.Contract <> '0'
), unbound AS (
  SELECT DISTINCT ON (t.doc_id) t.*, v._source.Mac AS mac FROM typed t JOIN view_logs v ON v._id = t.doc_id
  WHERE t.type <> 'Error' AND t.total_duration >= 0 AND COALESCE(t.contract, '0') = '0'
)
SELECT doc_id, (
    SELECT b.contract FROM boxes b WHERE b.mac = u.mac AND b.log_date >= u.log_date
    ORDER BY b.log_date, b.contract LIMIT 1
  ) AS contract, type, total_duration, log_date
FROM unbound u
"""

ENGAGEMENT_HISTORY = VIEW_DOCS + """, calendar AS (
  SELECT CAST(d AS DATE) AS day FROM generate_series(DATE '2024-04-01', DATE '2024-04-30', INTERVAL 1 DAY) t(d)
), daily AS (
  SELECT t.contract, t.log_date, COUNT(*) AS n, SUM(c.total_duration) AS total
  FROM typed t LEFT JOIN clean c ON c.doc_id = t.doc_id
  WHERE t.contract IS NOT NULL AND t.contract <> '0' AND t.log_date BETWEEN DATE '2024-04-01' AND DATE '2024-04-30'
  GROUP BY ALL
), so_far AS (
  SELECT k.day, d.contract, COUNT(*) AS days, SUM(d.total) AS total
  FROM calendar k JOIN daily d ON d.log_date <= k.day GROUP BY ALL
), day_bounds AS (
  SELECT day, MAX(total) FILTER (WHERE pos = ceil(0.25 * n)) AS q1, MAX(total) FILTER (WHERE pos = ceil(0.75 * n)) AS q3
  FROM (SELECT day, total, row_number() OVER (PARTITION BY day ORDER BY total) AS pos, COUNT(*) OVER (PARTITION BY day) AS n
        FROM so_far WHERE total IS NOT NULL) GROUP BY day
), day_bands AS (
  SELECT s.*, CASE WHEN s.total IS NULL THEN NULL WHEN s.total < b.q1 THEN 'lower'
    WHEN s.total > b.q3 THEN 'upper' ELSE 'middle' END AS band
  FROM so_far s LEFT JOIN day_bounds b USING (day)
), states AS (
  SELECT *, CASE WHEN band = 'lower' THEN CASE WHEN days <= 15 THEN 'low' ELSE 'medium' END
    WHEN band IS NOT NULL THEN CASE WHEN days <= 10 THEN 'medium' ELSE 'high' END END AS tier
  FROM day_bands
), runs AS (
  SELECT *, row_number() OVER (PARTITION BY contract ORDER BY day)
    - row_number() OVER (PARTITION BY contract, band, tier ORDER BY day) AS run FROM states
)
SELECT contract, MIN(day) AS valid_from, NULLIF(MAX(day), DATE '2024-04-30') AS valid_to,
  band AS usage_band, tier AS engagement_tier
FROM runs GROUP BY contract, band, tier, run
"""
