"""Search analytics: what each app user searches for, whether their taste moved between two
months, and which keywords trend.

Input is the search log of ``sources.readers.read_search_logs`` and, where genres are
needed, the keyword dictionary of ``read_keyword_dictionary``.

Scale notes. One automated account may hold a large share of all events, and one popular
title may be the favourite of a large share of users. Favourites are therefore taken with
map-side-combined aggregates rather than windows over users, dictionary lookups go through
a table with one row per key (small enough for Spark's size-checked broadcast), and the
per-period top lists use a window whose row limit Spark applies before the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewsight.config import DEFAULT, OTHER_GENRE, AnalysisConfig
from viewsight.functions import columns as C
from viewsight.operators.dedupe import drop_copies
from viewsight.functions.text import fold_keyword, normalize_keyword
from viewsight.operators.fuzzy import nearest_within
from viewsight.operators.grouping import tied_top_items, top_item_per_group, top_k_per_group
from viewsight.sources.readers import keyword_dictionary_at, search_logs_at, zoned_timestamps

# --------------------------------------------------------------------------- cleaning


def clean_search(searches: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Submitted searches ('enter', exact) with a user and a keyword, each event once.

    Text is kept as typed; the empty string is a keyword. ``extra`` names further event
    columns to keep.
    """
    return (
        searches.where(
            (F.col("action") == "enter") & F.col("user_id").isNotNull() & F.col("keyword").isNotNull()
        )
        .select("event_id", "user_id", "keyword", "event_time", *extra)
        .transform(drop_copies, "event_id")
    )


def in_periods(config: AnalysisConfig) -> F.Column:
    # A plain range on the timestamp as well, so the scan can skip row groups. Its edges have
    # no time zone, as the events have none: the session's and the process's never matter.
    start = min(p.start for p in config.periods)
    end = max(p.end for p in config.periods) + dt.timedelta(days=1)
    t = F.col("event_time")
    midnight = lambda day: F.lit(f"{day} 00:00:00").cast("timestamp_ntz")
    return (t >= midnight(start)) & (t < midnight(end))


def search_periods(
    searches: DataFrame, config: AnalysisConfig = DEFAULT, extra: tuple[str, ...] = ()
) -> DataFrame:
    """Kept searches with the period of their event date; events outside both are dropped.
    ``extra`` names further event columns to keep."""
    kept = searches.where(in_periods(config))
    return (
        clean_search(kept, extra)
        .withColumn("period", C.period_of(F.to_date("event_time"), config.periods))
        .where(F.col("period").isNotNull())
        .select("event_id", "user_id", "keyword", "period", *extra)
    )


def keyword_counts(kept: DataFrame) -> DataFrame:
    """Searches per (period, user, keyword)."""
    return kept.groupBy("period", "user_id", "keyword").agg(F.count("*").alias("n_searches"))


# --------------------------------------------------------------------------- favourites and genres


def most_searched(kept: DataFrame) -> DataFrame:
    """Each user's most searched keyword per period; ties to the smallest keyword."""
    return top_item_per_group(
        keyword_counts(kept), ["period", "user_id"], "n_searches", "keyword", "most_searched"
    )


def most_searched_ties(kept: DataFrame) -> DataFrame:
    """Every top keyword of each user and period."""
    return tied_top_items(keyword_counts(kept), ["period", "user_id"], "n_searches").select(
        "period", "user_id", F.col("keyword").alias("most_searched"), "n_searches"
    )


def dictionary_genre(dictionary: DataFrame) -> DataFrame:
    """One genre per dictionary key: the smallest non-NULL genre of its lines."""
    return (
        dictionary.where(F.col("category").isNotNull())
        .groupBy("keyword")
        .agg(F.min("category").alias("category"))
    )


def lookup_genre(df: DataFrame, keyword_col: str, genres: DataFrame, out: str) -> DataFrame:
    """Add the genre of ``keyword_col`` as ``out``: exact match, 'Other' when unknown,
    NULL when the keyword itself is NULL."""
    g = genres.select(F.col("keyword").alias("_gk"), F.col("category").alias("_gc"))
    joined = df.join(g, F.col(keyword_col) == F.col("_gk"), "left")
    return joined.withColumn(
        out, F.when(F.col(keyword_col).isNotNull(), F.coalesce("_gc", F.lit(OTHER_GENRE)))
    ).drop("_gk", "_gc")


def search_category(kept: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Genre of each user's favourite keyword per period."""
    fav = most_searched(kept)
    return lookup_genre(fav, "most_searched", dictionary_genre(dictionary), "category").select(
        "period", "user_id", "category"
    )


def search_category_all(kept: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Every genre of every tied favourite keyword; NULL or missing genres read 'Other'."""
    ties = most_searched_ties(kept)
    lines = dictionary.select(F.col("keyword").alias("_gk"), F.col("category").alias("_gc")).distinct()
    joined = ties.join(lines, F.col("most_searched") == F.col("_gk"), "left")
    return joined.select(
        "period", "user_id", F.coalesce("_gc", F.lit(OTHER_GENRE)).alias("category")
    ).distinct()


def _by_user(per_period: DataFrame, value: str, config: AnalysisConfig) -> DataFrame:
    p1, p2 = (p.name for p in config.periods)
    return per_period.groupBy("user_id").agg(
        F.max(F.when(F.col("period") == p1, F.col(value))).alias(f"{value}_p1"),
        F.max(F.when(F.col("period") == p2, F.col(value))).alias(f"{value}_p2"),
    )


def behavior_change(kept: DataFrame, dictionary: DataFrame, config: AnalysisConfig = DEFAULT) -> DataFrame:
    """Whether each user's favourite genre differs between the two periods, and how.

    A period without searches counts as 'Other'.
    """
    cats = _by_user(search_category(kept, dictionary), "category", config)
    c1 = F.coalesce("category_p1", F.lit(OTHER_GENRE))
    c2 = F.coalesce("category_p2", F.lit(OTHER_GENRE))
    return cats.select(
        "user_id",
        C.change_label(c1, c2).alias("behavior_change"),
        C.change_detail(c1, c2).alias("change_detail"),
    )


def behavior_change_ties(
    kept: DataFrame, dictionary: DataFrame, config: AnalysisConfig = DEFAULT
) -> DataFrame:
    """Every pairing of a user's first-period genres with its second-period genres.

    Both sides are sets of genres, so a user has at most (number of genres)^2 rows,
    whatever its number of searches.
    """
    p1, p2 = (p.name for p in config.periods)
    cats = search_category_all(kept, dictionary)
    first = cats.where(F.col("period") == p1).select("user_id", F.col("category").alias("category_p1"))
    second = cats.where(F.col("period") == p2).select("user_id", F.col("category").alias("category_p2"))
    pairs = first.join(second, "user_id", "full").select(
        "user_id",
        F.coalesce("category_p1", F.lit(OTHER_GENRE)).alias("category_p1"),
        F.coalesce("category_p2", F.lit(OTHER_GENRE)).alias("category_p2"),
    )
    return pairs.select(
        "user_id",
        "category_p1",
        "category_p2",
        C.change_label("category_p1", "category_p2").alias("behavior_change"),
        C.change_detail("category_p1", "category_p2").alias("change_detail"),
    )


def favourite_in(period: str) -> F.Column:
    """Over keyword counts: most searched keyword of a period (``kw``), count negated (``neg``)."""
    return F.min(
        F.when(
            F.col("period") == period,
            F.struct((-F.col("n_searches")).alias("neg"), F.col("keyword").alias("kw")),
        )
    )


def search_profile(kept: DataFrame, dictionary: DataFrame, config: AnalysisConfig = DEFAULT) -> DataFrame:
    """One row per searching user: favourite keyword and genre of each period, and the
    behaviour change between them.

    Both periods' favourites come out of one per-user aggregate over the keyword counts.
    """
    p1, p2 = (p.name for p in config.periods)
    favourites = [favourite_in(p1).alias("b1"), favourite_in(p2).alias("b2")]
    per_user = keyword_counts(kept).groupBy("user_id").agg(*favourites).select(
        "user_id", F.col("b1.kw").alias("most_searched_p1"), F.col("b2.kw").alias("most_searched_p2")
    )
    genres = dictionary_genre(dictionary)
    with_genres = lookup_genre(
        lookup_genre(per_user, "most_searched_p1", genres, "category_p1"),
        "most_searched_p2",
        genres,
        "category_p2",
    )
    c1 = F.coalesce("category_p1", F.lit(OTHER_GENRE))
    c2 = F.coalesce("category_p2", F.lit(OTHER_GENRE))
    return with_genres.select(
        "user_id",
        "most_searched_p1",
        "most_searched_p2",
        "category_p1",
        "category_p2",
        C.change_label(c1, c2).alias("behavior_change"),
        C.change_detail(c1, c2).alias("change_detail"),
    )


# --------------------------------------------------------------------------- trending


def ranked_top(counts: DataFrame, measure: str, k: int) -> DataFrame:
    return top_k_per_group(
        counts, ["period"], [F.col(measure).desc(), F.col("keyword").asc()], k
    ).select("period", F.col("rank").cast("int").alias("rank"), "keyword", measure)


def trending(kept: DataFrame, config: AnalysisConfig = DEFAULT) -> DataFrame:
    """The k most searched keywords of each period, counting events; ties to the smaller
    keyword."""
    counts = kept.groupBy("period", "keyword").agg(F.count("*").alias("n_searches"))
    return ranked_top(counts, "n_searches", config.top_k)


def trending_distinct_users(kept: DataFrame, config: AnalysisConfig = DEFAULT) -> DataFrame:
    """The k keywords searched by the most different users in each period."""
    counts = kept.groupBy("period", "keyword").agg(F.count_distinct("user_id").alias("n_users"))
    return ranked_top(counts, "n_users", config.top_k)


def with_normalized_keywords(rows: DataFrame) -> DataFrame:
    """The same rows with normalised keywords, without those that are then empty.

    Each distinct spelling is normalised once, however many rows have it.
    """
    spelled = rows.select("keyword").distinct().select("keyword", normalize_keyword("keyword").alias("_normal"))
    renamed = [F.col("_normal").alias("keyword") if c == "keyword" else F.col(c) for c in rows.columns]
    return rows.join(spelled, "keyword").where("_normal <> ''").select(*renamed)


def normalized_keyword_counts(kept: DataFrame) -> DataFrame:
    """Searches per (period, normalised keyword); keywords empty after normalising drop.

    Counting by the raw keyword first means the normaliser sees each distinct keyword of
    a period once.
    """
    raw = kept.groupBy("period", "keyword").agg(F.count("*").alias("n"))
    return (
        raw.withColumn("keyword", normalize_keyword("keyword"))
        .where(F.col("keyword") != "")
        .groupBy("period", "keyword")
        .agg(F.sum("n").alias("n_searches"))
    )


def normalized_trending(kept: DataFrame, config: AnalysisConfig = DEFAULT) -> DataFrame:
    """Trending after folding away case, spacing and Unicode composition differences."""
    return ranked_top(normalized_keyword_counts(kept), "n_searches", config.top_k)


def trending_movers(kept: DataFrame, config: AnalysisConfig = DEFAULT) -> DataFrame:
    """The second period's top keywords with their rank in the first period.

    Ranks are gapless (ties to the smaller keyword). A keyword's first-period rank is one
    plus the number of first-period keywords ordered before it, counted in one pass over
    the first period's counts with the k keywords held as a scalar subquery, so no
    period-wide ranking is ever sorted in one task.
    """
    p1, p2 = (p.name for p in config.periods)
    k = config.top_k
    counts = kept.groupBy("period", "keyword").agg(F.count("*").alias("n"))
    first = counts.where(F.col("period") == p1).select("keyword", F.col("n").alias("n_p1"))
    top2 = ranked_top(
        counts.where(F.col("period") == p2).withColumnRenamed("n", "n_p2"), "n_p2", k
    ).select(F.col("rank").alias("rank_p2"), "keyword", "n_p2")
    # At most k rows on either side, so broadcasting them is safe whatever the data volume.
    known = first.join(F.broadcast(top2.select("keyword")), "keyword")
    top2_with_p1 = top2.join(F.broadcast(known), "keyword", "left")
    # The k keywords and their first-period counts as one value every task can read.
    listed = top2_with_p1.agg(
        F.sort_array(F.collect_list(F.struct("rank_p2", "keyword", "n_p1"))).alias("t")
    ).scalar()
    before = []
    for i in range(k):
        e = F.get(listed, i)
        ahead = (F.col("n_p1") > e["n_p1"]) | (
            (F.col("n_p1") == e["n_p1"]) & (F.col("keyword") < e["keyword"])
        )
        before.append(F.count(F.when(ahead, 1)).alias(f"b{i}"))
    counts_before = first.agg(*before)
    ranks = counts_before.select(
        F.explode(
            F.array(*[F.struct(F.lit(i + 1).alias("rank_p2"), F.col(f"b{i}").alias("ahead")) for i in range(k)])
        ).alias("r")
    ).select("r.rank_p2", "r.ahead")
    out = top2_with_p1.join(F.broadcast(ranks), "rank_p2", "left")
    rank_p1 = F.when(F.col("n_p1").isNotNull(), (F.col("ahead") + 1).cast("int"))
    return out.select(
        "keyword",
        F.col("rank_p2").cast("int").alias("rank_p2"),
        rank_p1.alias("rank_p1"),
        (rank_p1 - F.col("rank_p2")).cast("int").alias("rank_change"),
        F.coalesce("n_p1", F.lit(0)).cast("bigint").alias("n_p1"),
        F.col("n_p2").cast("bigint").alias("n_p2"),
    )


# --------------------------------------------------------------------------- reports


def genre_transition_matrix(kept: DataFrame, dictionary: DataFrame, config: AnalysisConfig = DEFAULT) -> DataFrame:
    """Users per (first-period genre, second-period genre), absence counting as 'Other'."""
    cats = _by_user(search_category(kept, dictionary), "category", config)
    return cats.groupBy(
        F.coalesce("category_p1", F.lit(OTHER_GENRE)).alias("category_p1"),
        F.coalesce("category_p2", F.lit(OTHER_GENRE)).alias("category_p2"),
    ).agg(F.count("*").alias("n_users"))


def genre_share_by_period(kept: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Share of each period's searching users whose favourite genre is each genre."""
    counts = search_category(kept, dictionary).groupBy("period", "category").agg(
        F.count("*").alias("n_users")
    )
    # One row per (period, genre): a handful of rows, so the period window is cheap.
    total = F.sum("n_users").over(Window.partitionBy("period"))
    return counts.withColumn("share", F.col("n_users") / total)


def genre_trending(kept: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Searches per genre and period, ranked, with the genre's share of the period's
    searches. A keyword the dictionary does not know counts as 'Other'.

    Searches are counted per (period, keyword) first, so the dictionary lookup sees each
    searched keyword of a period once, however many events it has.
    """
    counts = kept.groupBy("period", "keyword").agg(F.count("*").alias("n"))
    genres = lookup_genre(counts, "keyword", dictionary_genre(dictionary), "category")
    per_genre = genres.groupBy("period", "category").agg(F.sum("n").alias("n_searches"))
    # One row per (period, genre): a handful of rows, so the period windows are cheap.
    by_period = Window.partitionBy("period")
    order = by_period.orderBy(F.col("n_searches").desc(), F.col("category").asc())
    return per_genre.select(
        "period",
        F.row_number().over(order).cast("int").alias("rank"),
        "category",
        F.col("n_searches").cast("bigint").alias("n_searches"),
        (F.col("n_searches") / F.sum("n_searches").over(by_period)).alias("share"),
    )


def platform_search_share(searches: DataFrame, config: AnalysisConfig = DEFAULT) -> DataFrame:
    """Kept searches and distinct searching users per device family and period, with the
    family's share of the period's searches. A missing platform is its own group."""
    kept = search_periods(searches, config, extra=("platform",))
    per_platform = kept.groupBy("period", "platform").agg(
        F.count("*").alias("n_searches"), F.count_distinct("user_id").alias("n_users")
    )
    total = F.sum("n_searches").over(Window.partitionBy("period"))
    return per_platform.select(
        "period", "platform", "n_searches", "n_users", (F.col("n_searches") / total).alias("share")
    )


def user_keyword_diversity(kept: DataFrame) -> DataFrame:
    """Searches and distinct keywords of each user per period."""
    return kept.groupBy("period", "user_id").agg(
        F.count("*").alias("n_searches"), F.count_distinct("keyword").alias("n_keywords")
    )


def period_presence(kept: DataFrame, config: AnalysisConfig = DEFAULT) -> DataFrame:
    """Searching users present in both periods, only the first or only the second."""
    p1, p2 = (p.name for p in config.periods)
    per_user = kept.groupBy("user_id").agg(
        F.max(F.col("period") == p1).alias("in1"), F.max(F.col("period") == p2).alias("in2")
    )
    presence = (
        F.when(F.col("in1") & F.col("in2"), "both").when(F.col("in1"), "p1_only").otherwise("p2_only")
    )
    return per_user.groupBy(presence.alias("presence")).agg(F.count("*").alias("n_users"))


def keyword_transition_counts(kept: DataFrame, config: AnalysisConfig = DEFAULT) -> DataFrame:
    """Users per (first-period favourite, second-period favourite), for users in both."""
    fav = _by_user(most_searched(kept), "most_searched", config)
    both = fav.where(F.col("most_searched_p1").isNotNull() & F.col("most_searched_p2").isNotNull())
    return both.groupBy(
        F.col("most_searched_p1").alias("keyword_p1"), F.col("most_searched_p2").alias("keyword_p2")
    ).agg(F.count("*").alias("n_users"))


def unmapped_keywords(kept: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Searched keywords missing from the dictionary, with search and user counts.

    A key listed only with a NULL genre counts as known.
    """
    per_keyword = kept.groupBy("keyword").agg(
        F.count("*").alias("n_searches"), F.count_distinct("user_id").alias("n_users")
    )
    known = dictionary.select("keyword").distinct()
    return per_keyword.join(known, "keyword", "left_anti")


def dictionary_conflicts(dictionary: DataFrame) -> DataFrame:
    """Dictionary keys filed under two or more distinct genres."""
    per_key = dictionary.groupBy("keyword").agg(
        F.sort_array(F.collect_set("category")).alias("categories"),
        F.count("*").alias("n_lines"),
    )
    return per_key.where(F.size("categories") >= 2)


def normalized_search_category(kept: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Each user's favourite normalised keyword per period and its genre, matching
    dictionary keys after the same normalisation.

    Keywords are counted by their raw text first, so the normaliser sees each distinct
    (period, user, keyword) once.
    """
    raw = keyword_counts(kept)
    counts = (
        raw.withColumn("keyword", normalize_keyword("keyword"))
        .where(F.col("keyword") != "")
        .groupBy("period", "user_id", "keyword")
        .agg(F.sum("n_searches").alias("n_searches"))
    )
    fav = top_item_per_group(counts, ["period", "user_id"], "n_searches", "keyword", "most_searched")
    genres = dictionary_genre(dictionary.withColumn("keyword", normalize_keyword("keyword")))
    return lookup_genre(fav, "most_searched", genres, "category").select(
        "period", "user_id", "most_searched", "category"
    )


def fuzzy_keyword_match(kept: DataFrame, dictionary: DataFrame, max_distance: int = 2) -> DataFrame:
    """Searched keywords the dictionary misses, matched to the nearest dictionary key.

    Both sides are normalised; keywords equal to a key are already known and left out.
    Distances are counted between accent-folded forms, so unaccented spellings and typos
    find their title. Ties go to the smallest key.
    """
    searched = (
        kept.select("keyword").distinct()
        .select(normalize_keyword("keyword").alias("keyword"))
        .where(F.col("keyword") != "")
        .distinct()
    )
    keys = dictionary_genre(
        dictionary.withColumn("keyword", normalize_keyword("keyword")).where(F.col("keyword") != "")
    )
    unknown = searched.join(keys, "keyword", "left_anti")
    matches = nearest_within(
        unknown.select(F.col("keyword").alias("query"), fold_keyword("keyword").alias("query_form")),
        keys.select(F.col("keyword").alias("key"), fold_keyword("keyword").alias("key_form")),
        max_distance,
    )
    return matches.join(keys.withColumnRenamed("keyword", "key"), "key").select(
        F.col("query").alias("keyword"),
        F.col("key").alias("matched_keyword"),
        "distance",
        "category",
    )


# --------------------------------------------------------------------------- stored tables


def _kept_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return search_periods(search_logs_at(spark, data_dir))


def clean_search_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return zoned_timestamps(clean_search(search_logs_at(spark, data_dir)))


def search_periods_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return _kept_at(spark, data_dir)


def most_searched_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return most_searched(_kept_at(spark, data_dir))


def most_searched_ties_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return most_searched_ties(_kept_at(spark, data_dir))


def search_category_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return search_category(_kept_at(spark, data_dir), keyword_dictionary_at(spark, data_dir))


def search_category_all_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return search_category_all(_kept_at(spark, data_dir), keyword_dictionary_at(spark, data_dir))


def behavior_change_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return behavior_change(_kept_at(spark, data_dir), keyword_dictionary_at(spark, data_dir))


def behavior_change_ties_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return behavior_change_ties(_kept_at(spark, data_dir), keyword_dictionary_at(spark, data_dir))


def search_profile_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return search_profile(_kept_at(spark, data_dir), keyword_dictionary_at(spark, data_dir))


def trending_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return trending(_kept_at(spark, data_dir))


def trending_distinct_users_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return trending_distinct_users(_kept_at(spark, data_dir))


def normalized_trending_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalized_trending(_kept_at(spark, data_dir))


def trending_movers_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return trending_movers(_kept_at(spark, data_dir))


def genre_transition_matrix_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return genre_transition_matrix(_kept_at(spark, data_dir), keyword_dictionary_at(spark, data_dir))


def genre_share_by_period_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return genre_share_by_period(_kept_at(spark, data_dir), keyword_dictionary_at(spark, data_dir))


def genre_trending_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return genre_trending(_kept_at(spark, data_dir), keyword_dictionary_at(spark, data_dir))


def platform_search_share_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return platform_search_share(search_logs_at(spark, data_dir))


def user_keyword_diversity_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return user_keyword_diversity(_kept_at(spark, data_dir))


def period_presence_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return period_presence(_kept_at(spark, data_dir))


def keyword_transition_counts_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return keyword_transition_counts(_kept_at(spark, data_dir))


def unmapped_keywords_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return unmapped_keywords(_kept_at(spark, data_dir), keyword_dictionary_at(spark, data_dir))


def normalized_search_category_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalized_search_category(_kept_at(spark, data_dir), keyword_dictionary_at(spark, data_dir))


def fuzzy_keyword_match_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return fuzzy_keyword_match(_kept_at(spark, data_dir), keyword_dictionary_at(spark, data_dir))


def dictionary_conflicts_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return dictionary_conflicts(keyword_dictionary_at(spark, data_dir))
