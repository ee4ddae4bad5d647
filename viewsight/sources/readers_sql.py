"""Reference SQL (DuckDB dialect) for the readers: the flat columns each one returns."""

READ_VIEW_LOGS = """
SELECT _id AS doc_id, _source.Contract AS contract, _source.Mac AS mac, _source.AppName AS app_name,
       _source.TotalDuration AS total_duration, log_date, ingested_at
FROM view_logs
"""

READ_SEARCH_LOGS = """
SELECT eventID AS event_id, datetime AS event_time, user_id, keyword, category AS action, platform,
       networkType AS network_type, userPlans AS user_plans, log_date
FROM search_logs
"""

READ_KEYWORD_DICTIONARY = "SELECT keyword, Category AS category FROM keyword_genres"
