"""Customer 360: the viewing profile of each contract side by side with the search profiles
of the app users currently linked to it.

Scale notes. Both profiles have one row per key and the link table one row per user, so
the joins never multiply rows beyond the real (contract, user) pairs. Users without a link
bypass the contract join entirely: joining them on a NULL key would send all of them to a
single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewsight.config import DEFAULT, AnalysisConfig
from viewsight.functions.columns import since_epoch
from viewsight.operators.graph import contract_user_components
from viewsight.plans import search as search_plans
from viewsight.plans import viewing as viewing_plans
from viewsight.sources.readers import (
    contract_users_at,
    keyword_dictionary_at,
    search_logs_at,
    view_logs_at,
    zoned_timestamps,
)

VIEWING_COLUMNS = (
    "dur_entertainment",
    "dur_movie",
    "dur_kids",
    "dur_sport",
    "dur_tv",
    "most_watched",
    "usage_band",
    "active_days",
    "engagement_tier",
    "taste",
)
SEARCH_COLUMNS = (
    "most_searched_p1",
    "most_searched_p2",
    "category_p1",
    "category_p2",
    "behavior_change",
    "change_detail",
)
CUSTOMER_360_COLUMNS = ("contract", "user_id", *VIEWING_COLUMNS, *SEARCH_COLUMNS)


def identity_links(links: DataFrame) -> DataFrame:
    """The current contract of each app user: its latest link, ties to the smallest contract.

    Taken with one aggregate per user (a struct minimum whose first field is the negated
    link time), so repeated lines and long link histories cost no extra shuffle.
    """
    latest = F.min(
        F.struct(
            (-since_epoch("linked_at")).alias("t"),
            F.col("contract"),
            F.col("link_source"),
            F.col("linked_at"),
        )
    )
    return (
        links.where(F.col("contract").isNotNull())
        .groupBy("user_id")
        .agg(latest.alias("l"))
        .select("user_id", "l.contract", "l.linked_at", "l.link_source")
    )


def identity_components(links: DataFrame) -> DataFrame:
    """Households: contracts and users joined by any link ever made, each labelled with
    the smallest contract of its connected component."""
    edges = links.where(F.col("contract").isNotNull()).select("contract", "user_id")
    contracts, users = contract_user_components(edges)
    return contracts.select(
        F.lit("contract").alias("node_kind"), F.col("contract").alias("node"), "component_id"
    ).unionByName(
        users.select(F.lit("user").alias("node_kind"), F.col("user_id").alias("node"), "component_id")
    )


def customer_360(viewing: DataFrame, searching: DataFrame, links: DataFrame) -> DataFrame:
    """Join viewing profiles (one row per contract) and search profiles (one per user)
    through the users' current links.

    One row per linked pair whose contract and user both have a profile, plus one row per
    remaining contract (user NULL) and per remaining user (contract NULL).

    A single full outer join on a two-part key. A linked user carries (contract, false);
    a user without a link carries (user_id, true), which no contract row (always false)
    can equal, so such users come through unmatched yet stay spread over all tasks by
    their id instead of meeting on one NULL key. The search profile and the links thus
    enter the plan once, with no union of separately computed branches.
    """
    current = identity_links(links).select("user_id", F.col("contract").alias("_link"))
    users = searching.join(current, "user_id", "left").select(
        "*",
        F.coalesce(F.col("_link").cast("string"), F.col("user_id").cast("string")).alias("_uk"),
        F.col("_link").isNull().alias("_unlinked"),
    )
    v = viewing.select(
        F.col("contract").alias("_vc"),
        F.col("contract").cast("string").alias("_vk"),
        F.lit(False).alias("_vflag"),
        *VIEWING_COLUMNS,
    )
    on = (F.col("_vk") == F.col("_uk")) & (F.col("_vflag") == F.col("_unlinked"))
    return v.join(users, on, "full").select(
        F.col("_vc").alias("contract"), "user_id", *VIEWING_COLUMNS, *SEARCH_COLUMNS
    )


def trending_lists(trend: DataFrame, config: AnalysisConfig = DEFAULT) -> DataFrame:
    """One row holding both periods' top lists: keywords in rank order and their counts."""
    aggs = []
    for p in config.periods:
        entries = F.sort_array(
            F.collect_list(F.when(F.col("period") == p.name, F.struct("rank", "keyword", "n_searches")))
        )
        aggs.append(entries.alias(p.name))
    lists = trend.agg(*aggs)
    cols = []
    for p in config.periods:
        cols.append(F.transform(p.name, lambda e: e["keyword"]).alias(f"top10_{p.name}"))
        cols.append(F.transform(p.name, lambda e: e["n_searches"]).alias(f"top10_{p.name}_counts"))
    return lists.select(*cols)


def attach_trending(profiles: DataFrame, trend: DataFrame, config: AnalysisConfig = DEFAULT) -> DataFrame:
    """Add both top lists to every row.

    The lists hold at most ``top_k`` entries per period and enter as one scalar subquery,
    so every task reads them and no join with the profiles is needed.
    """
    lists = trending_lists(trend, config)
    packed = lists.select(F.struct(*lists.columns).alias("s")).scalar()
    # Read the subquery once, as one column, then unpack its fields.
    with_lists = profiles.select("*", packed.alias("_lists"))
    return with_lists.select(
        *profiles.columns, *[F.col(f"_lists.{c}").alias(c) for c in lists.columns]
    )


# --------------------------------------------------------------------------- stored tables


def _profiles_at(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    viewing = viewing_plans.viewing_profile(view_logs_at(spark, data_dir))
    searching = search_plans.search_profile(
        search_plans.search_periods(search_logs_at(spark, data_dir)),
        keyword_dictionary_at(spark, data_dir),
    )
    return viewing, searching, contract_users_at(spark, data_dir)


def identity_links_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return zoned_timestamps(identity_links(contract_users_at(spark, data_dir)))


def identity_components_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return identity_components(contract_users_at(spark, data_dir))


def customer_360_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_360(*_profiles_at(spark, data_dir))


def attach_trending_at(spark: SparkSession, data_dir: str) -> DataFrame:
    trend = search_plans.trending(search_plans.search_periods(search_logs_at(spark, data_dir)))
    return attach_trending(customer_360_at(spark, data_dir), trend)
