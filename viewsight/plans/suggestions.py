"""The table behind the search box: the titles most people search for, by what was typed so far.

Scale notes. Titles are counted before they are spread over their prefixes, so the work after that
grows with the distinct titles. A short prefix holds a large share of them, but only the first few
of each task are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewsight.functions.text import plain_keyword
from viewsight.operators.grouping import top_item_per_group, top_k_per_group
from viewsight.plans.search import search_periods
from viewsight.plans.titles import user_titles
from viewsight.session import checkpoint_root
from viewsight.sources.readers import search_logs_at

#: Titles per prefix, and the longest prefix in characters.
SUGGESTIONS = 10
LONGEST = 20


def search_suggestions(kept: DataFrame, k: int = SUGGESTIONS, longest: int = LONGEST) -> DataFrame:
    """The ``k`` titles with the most users under each prefix of up to ``longest`` characters.

    Keywords that differ only in case, spacing or accents are one title, suggested in the spelling
    that most users typed. Prefixes have no accents. Ties go to the smallest text.
    """
    checkpoint_root(kept.sparkSession)
    searched = user_titles(kept).checkpoint()
    spellings = searched.groupBy("keyword").agg(F.count("*").alias("n")).withColumn("title", plain_keyword("keyword"))
    spellings = spellings.where("title <> ''")
    users = searched.join(spellings.select("keyword", "title"), "keyword").groupBy("title")
    titles = users.agg(F.count_distinct("user_id").alias("n_users"))
    titles = titles.join(top_item_per_group(spellings, ["title"], "n", "keyword", "suggestion"), "title")
    lengths = F.sequence(F.lit(1), F.least(F.lit(longest), F.length("title")))
    typed = titles.select("title", "suggestion", "n_users", F.explode(lengths).alias("_n"))
    typed = typed.withColumn("prefix", F.substring("title", F.lit(1), F.col("_n")))
    best = top_k_per_group(typed, ["prefix"], [F.col("n_users").desc(), F.col("title").asc()], k)
    return best.select("prefix", F.col("rank").cast("int").alias("rank"), "suggestion", "n_users")


def search_suggestions_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return search_suggestions(search_periods(search_logs_at(spark, data_dir)))
