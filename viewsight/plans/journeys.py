"""What users do one step after another: visits to the search box, rewritten searches, and the
household that a search belonged to when it was made.

Scale notes. These questions need each user's events in order, and one automated account can hold
a large share of them. ``operators.timeline`` cuts such a timeline into hours, so no task sorts
all events of one user.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewsight.config import DEFAULT, AnalysisConfig
from viewsight.functions import columns as C
from viewsight.operators.dedupe import drop_copies
from viewsight.operators.timeline import hour_of, in_hours, last_known
from viewsight.plans.search import clean_search, dictionary_genre, in_periods, lookup_genre, with_normalized_keywords
from viewsight.sources.readers import contract_users_at, keyword_dictionary_at, search_logs_at, zoned_timestamps

#: Events further apart belong to different visits.
GAP = "INTERVAL '30' MINUTE"


def household_interests(
    searches: DataFrame, dictionary: DataFrame, links: DataFrame, config: AnalysisConfig = DEFAULT
) -> DataFrame:
    """Searches and searching users per contract, period and genre.

    Each search counts for the contract its user was linked to at that moment: the latest link at
    or before it, ties to the smallest contract. Searches before a user's first link are left out.
    """
    period = C.period_of(F.to_date("event_time"), config.periods)
    kept = clean_search(searches.where(in_periods(config))).withColumn("period", period).where("period is not null")
    moves = (
        links.where("contract is not null and user_id is not null and linked_at is not null")
        .groupBy("user_id", F.col("linked_at").alias("event_time"))
        .agg(F.min("contract").alias("moved_to"))
    )
    # Users without any link would only be carried along.
    linked = kept.join(moves.select("user_id").distinct(), "user_id", "left_semi")
    timeline = moves.withColumn("is_search", F.lit(False)).unionByName(
        linked.select("user_id", "event_time", "keyword", "period", F.lit(True).alias("is_search")), allowMissingColumns=True
    )
    placed = last_known(timeline, "user_id", "event_time", F.col("moved_to"), "contract", ["is_search"])
    counts = (
        placed.where("is_search and contract is not null")
        .groupBy("contract", "period", "user_id", "keyword")
        .agg(F.count("*").alias("n"))
    )
    return (
        lookup_genre(counts, "keyword", dictionary_genre(dictionary), "category")
        .groupBy("contract", "period", "category")
        .agg(F.sum("n").alias("n_searches"), F.count_distinct("user_id").alias("n_users"))
    )


def search_sessions(searches: DataFrame) -> DataFrame:
    """Visits of each user: events that follow one another by at most 30 minutes.

    All events of a user count, whatever their kind. Per visit: first and last event, events,
    submitted searches with their distinct keywords, and closings of the search box.
    """
    events = searches.where("user_id is not null").select("event_id", "user_id", "event_time", "keyword", "action")
    events = drop_copies(in_hours(events, "user_id", "event_time"), "event_id")
    searched = (F.col("action") == "enter") & F.col("keyword").isNotNull()
    events = events.select(
        "user_id", "event_time", "_hour", F.when(searched, F.col("keyword")).alias("searched"), (F.col("action") == "quit").alias("is_quit")
    )
    events = last_known(events, "user_id", "event_time", F.col("event_time"), "_before", before=True).drop("_hour")
    opens = F.col("_before").isNull() | (F.col("event_time") - F.col("_before") > F.expr(GAP))
    start = F.when(opens, F.col("event_time"))
    # Of events at one moment, the one that opens a visit has the earliest event before it.
    visits = last_known(events, "user_id", "event_time", start, "session_start", ["_before"])
    return visits.groupBy("user_id", "session_start").agg(
        F.max("event_time").alias("session_end"),
        F.count("*").alias("n_events"),
        F.count("searched").alias("n_searches"),
        F.count_distinct("searched").alias("n_keywords"),
        F.count_if("is_quit").alias("n_quits"),
    )


def search_reformulations(searches: DataFrame) -> DataFrame:
    """What users search for next, within 30 minutes, when they search for something else.

    Keywords are normalised, so only a search for other text counts as a change. Per pair of
    keywords: changes, users who made them, and all searches of the first keyword.
    """
    kept = with_normalized_keywords(clean_search(searches))
    previous = F.struct("event_time", "keyword")
    steps = last_known(kept, "user_id", "event_time", previous, "_before", ["event_id"], before=True)
    soon = F.col("event_time") - F.col("_before.event_time") <= F.expr(GAP)
    changes = (
        steps.where(soon & (F.col("_before.keyword") != F.col("keyword")))
        .groupBy(F.col("_before.keyword").alias("keyword_from"), F.col("keyword").alias("keyword_to"))
        .agg(F.count("*").alias("n_changes"), F.count_distinct("user_id").alias("n_users"))
    )
    totals = kept.groupBy(F.col("keyword").alias("keyword_from")).agg(F.count("*").alias("n_from"))
    return changes.join(totals, "keyword_from").select("keyword_from", "keyword_to", "n_changes", "n_users", "n_from")


def peak_search_rate(searches: DataFrame) -> DataFrame:
    """The most searches each user made within any 60 minutes, to find automated accounts.

    A span starts at a search and ends before the moment 60 minutes later. Per user: searches in
    all, the most in one span, and the start of the earliest span that holds so many.
    """
    moments = clean_search(searches).groupBy("user_id", "event_time").agg(F.count("*").alias("n"))
    # A span reaches into the next clock hour at most. So spans are counted hour by hour, and each
    # moment is also shown to the hour before its own.
    hours = F.array(hour_of("event_time"), hour_of(F.col("event_time") - F.expr("INTERVAL '1' HOUR")))
    shown = moments.select("*", F.posexplode(hours).alias("_earlier", "_hour"))
    in_span = F.expr(
        "sum(n) OVER (PARTITION BY user_id, _hour ORDER BY event_time"
        " RANGE BETWEEN CURRENT ROW AND INTERVAL '59:59.999999' MINUTE TO SECOND FOLLOWING)"
    )
    busiest = F.min(F.struct((-F.col("n_span")).alias("minus"), "event_time"))
    return (
        shown.withColumn("n_span", in_span)
        .where("_earlier = 0")
        .groupBy("user_id")
        .agg(F.sum("n").alias("n_searches"), busiest.alias("b"))
        .select("user_id", "n_searches", (-F.col("b.minus")).alias("n_peak"), F.col("b.event_time").alias("peak_start"))
    )


def household_interests_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return household_interests(
        search_logs_at(spark, data_dir), keyword_dictionary_at(spark, data_dir), contract_users_at(spark, data_dir)
    )


def search_sessions_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return zoned_timestamps(search_sessions(search_logs_at(spark, data_dir)))


def search_reformulations_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return search_reformulations(search_logs_at(spark, data_dir))


def peak_search_rate_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return zoned_timestamps(peak_search_rate(search_logs_at(spark, data_dir)))
