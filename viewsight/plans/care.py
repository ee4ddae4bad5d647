"""What customer care works with: how each contract's engagement moved through the month, and
whom to remind of the service with which title.

Scale notes. The engagement history keeps one row per contract and day at most, however many
records a contract has. The reminder list never compares users with all titles: each user's next
title is found from the places that the titles they know hold in a ranked list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewsight.config import DEFAULT, OTHER_GENRE, AnalysisConfig
from viewsight.functions import columns as C
from viewsight.operators.dedupe import drop_copies
from viewsight.operators.grouping import top_item_per_group
from viewsight.operators.quantiles import exact_quantiles_by
from viewsight.plans.customer import identity_links
from viewsight.plans.jobs import Inputs, month_views, read_month_partition, write_month_partition
from viewsight.plans.search import dictionary_genre, keyword_counts, lookup_genre, search_periods
from viewsight.plans.viewing import activity_rows, engagement_tier
from viewsight.session import checkpoint_root, output_root
from viewsight.sources.readers import read_contract_users, read_keyword_dictionary, read_search_logs


def engagement_history(views: DataFrame, config: AnalysisConfig = DEFAULT) -> DataFrame:
    """Usage band and engagement tier of each contract through the month, one row per unbroken run.

    A day's state follows from the month's records up to that day, cut at that day's own quartiles,
    so it can change on a day without records. ``valid_to`` is NULL for the state at the month's end.
    """
    checkpoint_root(views.sparkSession)
    rows = activity_rows(month_views(views, config.viewing_month), config).transform(drop_copies, "doc_id")
    daily = rows.groupBy("contract", "log_date").agg(F.sum("total_duration").alias("total"))
    by_day = Window.partitionBy("contract").orderBy("log_date")
    last_day = F.lit(config.viewing_month.end)
    # Read twice below, so it is stored: the records are read once.
    so_far = daily.select(
        "contract",
        "log_date",
        F.coalesce(F.date_sub(F.lead("log_date").over(by_day), 1), last_day).alias("until"),
        F.sum("total").over(by_day).alias("total"),
        F.row_number().over(by_day).alias("active_days"),
    ).checkpoint()
    days = so_far.select("contract", F.explode(F.sequence("log_date", "until")).alias("day"), "total", "active_days")
    bounds = exact_quantiles_by(days, "day", "total", [0.25, 0.75], ["q1", "q3"])
    band = F.when(F.col("total").isNotNull(), C.usage_band("total", F.col("q1"), F.col("q3")))
    # One row of bounds per day of the month.
    states = days.join(F.broadcast(bounds), "day", "left").withColumn("usage_band", band)
    states = states.withColumn("engagement_tier", C.engagement_tier("usage_band", "active_days", config.tiers))
    order = Window.partitionBy("contract").orderBy("day")
    state = F.struct("usage_band", "engagement_tier")
    starts = states.withColumn("_same", F.lag(state).over(order).eqNullSafe(state)).where("not _same")
    return starts.select(
        "contract",
        F.col("day").alias("valid_from"),
        F.date_sub(F.lead("day").over(order), 1).alias("valid_to"),
        "usage_band",
        "engagement_tier",
    )


def reminders(
    views: DataFrame, searches: DataFrame, dictionary: DataFrame, links: DataFrame, config: AnalysisConfig = DEFAULT
) -> DataFrame:
    """Contracts of low engagement, with whom to message and the title to mention.

    The user is the one of the contract's current users who searched most in both periods, ties to
    the smallest id; contracts without users are to be called. The title is the most searched one of
    the second period that the user never searched, of the user's favourite genre in that period;
    of any genre if that is unknown. Only titles with a genre in the dictionary count.
    """
    checkpoint_root(views.sparkSession)
    latest = config.periods[1].name
    # Four steps below read these counts, so they are stored: the searches are read once.
    counts = keyword_counts(search_periods(searches, config)).checkpoint()
    genres = dictionary_genre(dictionary)

    low = engagement_tier(views, config).where("engagement_tier = 'low'").select("contract")
    activity = counts.groupBy("user_id").agg(F.sum("n_searches").alias("n"))
    members = identity_links(links).select("user_id", "contract").join(low, "contract", "left_semi")
    members = members.join(activity, "user_id", "left").fillna(0, ["n"])
    chosen = top_item_per_group(members, ["contract"], "n", "user_id").drop("n")

    favourites = top_item_per_group(counts.where(F.col("period") == latest), ["user_id"], "n_searches", "keyword")
    favourites = lookup_genre(favourites, "keyword", genres, "category").where(F.col("category") != OTHER_GENRE)
    chosen = chosen.join(favourites.select("user_id", F.col("category").alias("wanted")), "user_id", "left")

    # Titles ranked within their genre and, under a NULL, over all genres. They are titles of the
    # hand-made dictionary, which grows with the catalogue only.
    titles = counts.where(F.col("period") == latest).groupBy("keyword").agg(F.sum("n_searches").alias("n"))
    titles = titles.join(genres, "keyword").select(
        "keyword", "n", F.explode(F.array("category", F.lit(None).cast("string"))).alias("list")
    )
    ranking = Window.partitionBy("list").orderBy(F.col("n").desc(), "keyword")
    titles = titles.select("list", "keyword", F.row_number().over(ranking).alias("place"))

    # Whoever knows the titles at places 1 to k, but not the next, is reminded of title k + 1.
    known = chosen.join(counts.select("user_id", "keyword").distinct(), "user_id").join(titles, "keyword")
    known = known.where(F.col("list").eqNullSafe(F.col("wanted")))
    position = F.row_number().over(Window.partitionBy("user_id").orderBy("place"))
    known = known.select("user_id", (position == F.col("place")).alias("_without_gap"))
    skipped = known.groupBy("user_id").agg(F.count_if("_without_gap").alias("n_known"))
    chosen = chosen.join(skipped, "user_id", "left").withColumn("_next", F.coalesce("n_known", F.lit(0)) + 1)
    same_list = F.col("list").eqNullSafe(F.col("wanted"))
    messages = chosen.join(titles, same_list & (F.col("place") == F.col("_next")), "left")
    messages = messages.select("contract", F.lit("message").alias("_by"), "user_id", "keyword")
    return low.join(messages, "contract", "left").select(
        "contract", F.coalesce("_by", F.lit("call")).alias("channel"), "user_id", "keyword"
    )


def run_engagement_history_job(
    spark: SparkSession, inputs: Inputs, folder: str, config: AnalysisConfig = DEFAULT
) -> DataFrame:
    """Store the month's engagement history as its partition of ``folder`` and return it."""
    history = engagement_history(inputs.views(spark), config)
    write_month_partition(history, folder, config.viewing_month.name)
    return read_month_partition(spark, folder, history.schema, config.viewing_month.name)


def run_reminder_job(spark: SparkSession, inputs: Inputs, folder: str, config: AnalysisConfig = DEFAULT) -> DataFrame:
    """Store the month's reminder list as its partition of ``folder``, replacing an earlier one."""
    found = reminders(
        month_views(inputs.views(spark), config.viewing_month),
        read_search_logs(spark, inputs.search_logs),
        read_keyword_dictionary(spark, inputs.keyword_dictionary),
        read_contract_users(spark, inputs.contract_users),
        config,
    )
    write_month_partition(found, folder, config.viewing_month.name)
    return read_month_partition(spark, folder, found.schema, config.viewing_month.name)


def engagement_history_at(spark: SparkSession, data_dir: str) -> DataFrame:
    folder = f"{output_root(spark)}/engagement_history"
    return run_engagement_history_job(spark, Inputs.in_folder(data_dir), folder).drop("month")


def reminder_job_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_reminder_job(spark, Inputs.in_folder(data_dir), f"{output_root(spark)}/reminders").drop("month")
