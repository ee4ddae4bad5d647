"""Which titles go together: pairs that the same people search for, suggestions from them, and
genres for titles that the dictionary lacks.

Scale notes. A pair needs a share of all users behind it, so titles searched by fewer are dropped
before any pair is made. That loses no pair, and it bounds the titles left by that share, however
many keywords an automated account searched. Each title then keeps only its closest others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewsight.config import DEFAULT, AnalysisConfig
from viewsight.functions.text import fold_keyword
from viewsight.operators.grouping import number_rows, top_k_per_group
from viewsight.plans.models import held_out
from viewsight.plans.search import dictionary_genre, search_periods, with_normalized_keywords
from viewsight.session import checkpoint_root
from viewsight.sources.readers import keyword_dictionary_at, search_logs_at

#: One user in so many must have searched both titles of a pair.
SUPPORT = 1000

#: Suggestions per user, and titles kept for each searched one.
SUGGESTIONS = 10
CLOSEST = 50
#: Users added to a title's count, so that few users don't make a title look close.
CAUTION = 20
#: The popular titles that every task holds. Users who searched more of them get the rest by a join.
POPULAR = 1000

#: Share of the dictionary's keywords that genres are tested on.
HELD_OUT = 0.3


def user_titles(kept: DataFrame) -> DataFrame:
    """Each user's distinct keywords, normalised."""
    spelled = kept.select("user_id", "keyword").distinct()
    return with_normalized_keywords(spelled).distinct()


def _title_pairs(searched: DataFrame, support: int) -> DataFrame:
    """(keyword_a, keyword_b, n_a, n_b, n_both, n_users) for pairs with enough users."""
    users = searched.agg(F.count_distinct("user_id")).scalar()
    counts = searched.groupBy("keyword").agg(F.count("*").alias("n")).withColumn("n_users", users)
    frequent = counts.where(support * F.col("n") >= F.col("n_users"))
    known = searched.join(frequent.select("keyword"), "keyword")
    a = known.select("user_id", F.col("keyword").alias("keyword_a"))
    b = known.select("user_id", F.col("keyword").alias("keyword_b"))
    both = (
        a.join(b, "user_id")
        .where("keyword_a < keyword_b")
        .groupBy("keyword_a", "keyword_b")
        .agg(F.count("*").alias("n_both"))
    )
    n_a = frequent.select(F.col("keyword").alias("keyword_a"), F.col("n").alias("n_a"), "n_users")
    n_b = frequent.select(F.col("keyword").alias("keyword_b"), F.col("n").alias("n_b"))
    return both.join(n_a, "keyword_a").join(n_b, "keyword_b").where(support * F.col("n_both") >= F.col("n_users"))


def title_affinity(kept: DataFrame, support: int = SUPPORT) -> DataFrame:
    """Pairs of titles that at least one user in ``support`` searched both of, in any period.

    ``lift`` compares the users of both with what chance would give: above 1 means more often.
    """
    lift = F.col("n_both").cast("double") * F.col("n_users") / (F.col("n_a").cast("double") * F.col("n_b"))
    pairs = _title_pairs(user_titles(kept), support)
    return pairs.select("keyword_a", "keyword_b", "n_a", "n_b", "n_both", lift.alias("lift"))


def title_recommendations(kept: DataFrame, config: AnalysisConfig = DEFAULT, k: int = SUGGESTIONS) -> DataFrame:
    """Up to ``k`` titles for each user of the first period that they haven't searched in it.

    A title scores by how often the users of each title they searched also searched it, and a
    little by its popularity. Who searched m titles also gets the m + k most popular ones as
    candidates, so k new titles are found whenever there are as many.
    """
    checkpoint_root(kept.sparkSession)
    searched = user_titles(kept.where(F.col("period") == config.periods[0].name)).checkpoint()
    pairs = _title_pairs(searched, SUPPORT)
    sides = F.array(
        F.struct(F.col("keyword_a").alias("from"), F.col("keyword_b").alias("keyword"), F.col("n_a").alias("n_from"), F.col("n_b").alias("n")),
        F.struct(F.col("keyword_b").alias("from"), F.col("keyword_a").alias("keyword"), F.col("n_b").alias("n_from"), F.col("n_a").alias("n")),
    )
    close = pairs.select("n_both", F.inline(sides)).withColumn("closeness", F.col("n_both") / (F.col("n_from") + CAUTION))
    close = top_k_per_group(close, ["from"], [F.desc("closeness"), F.col("keyword")], CLOSEST)
    related = searched.withColumnRenamed("keyword", "from").join(close, "from")

    popular = number_rows(searched.groupBy("keyword").agg(F.count("*").alias("n")), [F.desc("n"), F.col("keyword")])
    wanted = searched.groupBy("user_id").agg((F.count("*") + k).alias("wanted"))
    first = F.explode(F.sequence(F.lit(1), F.least("wanted", F.lit(POPULAR)))).alias("rank")
    # At most POPULAR rows: every user meets these, so a shuffle by rank would pile them up.
    head = wanted.select("user_id", first).join(F.broadcast(popular.where(F.col("rank") <= POPULAR)), "rank")
    busy = wanted.where(F.col("wanted") > POPULAR)
    rest = busy.select("user_id", F.explode(F.sequence(F.lit(POPULAR + 1), "wanted")).alias("rank")).join(popular, "rank")

    columns = ["user_id", "keyword", "n", "closeness", "seen"]
    candidates = (
        related.withColumn("seen", F.lit(False)).select(columns)
        .unionByName(head.unionByName(rest).select("user_id", "keyword", "n", F.lit(0.0).alias("closeness"), F.lit(False).alias("seen")))
        .unionByName(searched.select("user_id", "keyword", F.lit(0).alias("n"), F.lit(0.0).alias("closeness"), F.lit(True).alias("seen")))
    )
    users = searched.agg(F.count_distinct("user_id")).scalar()
    scored = (
        candidates.groupBy("user_id", "keyword")
        .agg(F.sum("closeness").alias("closeness"), F.max("n").alias("n"), F.max("seen").alias("seen"))
        .where("not seen")
        .withColumn("n_users", users)
        # Rounded, so that the order of a sum never decides between equal titles.
        .withColumn("score", F.round(F.col("closeness") + F.col("n") / F.col("n_users"), 9))
    )
    best = top_k_per_group(scored, ["user_id"], [F.desc("score"), F.col("keyword")], k)
    return best.select("user_id", F.col("rank").cast("int").alias("rank"), "keyword")


def keyword_genre_inference(kept: DataFrame, dictionary: DataFrame) -> DataFrame:
    """A genre for each searched keyword that the dictionary lacks, from what its users search for.

    Every user spreads one vote over the genres of the known titles they searched. A keyword gets
    the genre that its users favour most compared with all users. One spelled like a known title,
    but for accents, takes that title's genre, and one whose users searched nothing known gets the
    most common one.

    Three in ten known keywords are held out: they are predicted as if the dictionary lacked them,
    which shows how far the predictions can be trusted.
    """
    checkpoint_root(kept.sparkSession)
    lines = dictionary.where("keyword is not null and category is not null")
    genres = dictionary_genre(with_normalized_keywords(lines)).withColumn("held_out", held_out("keyword", HELD_OUT)).checkpoint()
    known = genres.where("not held_out").select("keyword", "category")
    if known.isEmpty():
        return genres.where("false").select("keyword", "category", "held_out", F.col("category").alias("true_category"))
    counts = known.groupBy("category").agg(F.count("*").alias("n"))
    common = counts.agg(F.min_by("category", F.struct(-F.col("n"), "category"))).scalar()

    searched = user_titles(kept).checkpoint()
    asked = (
        searched.select("keyword").distinct()
        .join(genres.withColumnRenamed("category", "true_category"), "keyword", "left")
        .where("held_out or true_category is null")
    )
    own = searched.join(known, "keyword").groupBy("user_id", "category").agg(F.count("*").alias("n"))
    all_of_user = own.groupBy("user_id").agg(F.sum("n").alias("all"))
    votes = own.join(all_of_user, "user_id").select("user_id", "category", (F.col("n") / F.col("all")).alias("vote"))
    usual = votes.groupBy("category").agg(F.sum("vote").alias("usual"))
    favoured = (
        searched.join(asked.select("keyword"), "keyword")
        .join(votes, "user_id")
        .groupBy("keyword", "category")
        .agg(F.sum("vote").alias("votes"))
        .join(usual, "category")
        # Rounded, so that the order of a sum never decides between equal genres.
        .groupBy("keyword")
        .agg(F.min_by("category", F.struct(-F.round(F.col("votes") / F.col("usual"), 12), "category")).alias("favoured"))
    )
    spelled = known.groupBy(fold_keyword("keyword").alias("form")).agg(F.min("category").alias("spelled"))
    return (
        asked.withColumn("form", fold_keyword("keyword"))
        .join(spelled, "form", "left")
        .join(favoured, "keyword", "left")
        .select(
            "keyword",
            F.coalesce("spelled", "favoured", common).alias("category"),
            F.coalesce("held_out", F.lit(False)).alias("held_out"),
            "true_category",
        )
    )


def title_affinity_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return title_affinity(search_periods(search_logs_at(spark, data_dir)))


def title_recommendations_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return title_recommendations(search_periods(search_logs_at(spark, data_dir)))


def keyword_genre_inference_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return keyword_genre_inference(search_periods(search_logs_at(spark, data_dir)), keyword_dictionary_at(spark, data_dir))
