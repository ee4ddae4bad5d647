"""Logs that may leave the company, and the erasure of customers who asked for it.

Shared logs carry keys instead of ids. A key is the HMAC-SHA256 of the id under the caller's secret:
equal ids keep equal keys, so the logs can be joined, and nobody without the secret can compute one.
The secret travels with the code of the tasks and never stands in a plan, a log or a table.
"""

from __future__ import annotations

import hashlib
import hmac
import secrets
import sys
from collections.abc import Callable

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

from viewsight.config import DEFAULT, AnalysisConfig
from viewsight.functions import columns as C
from viewsight.functions.text import normalize_keyword
from viewsight.plans.customer import identity_links
from viewsight.plans.jobs import Inputs
from viewsight.plans.search import clean_search, in_periods
from viewsight.plans.viewing import clean_viewing
from viewsight.session import output_root
from viewsight.sources.readers import read_contract_users, read_search_logs

# Executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Keywords of fewer users could point at a person.
MIN_USERS = 10


def keyed(secret: bytes, kind: str) -> Callable[[str], Column]:
    """A column function from ids of one kind to their keys; NULL stays NULL."""
    if len(secret) < 16:
        raise ValueError("the secret must have at least 16 bytes")

    @pandas_udf(StringType())
    def key(ids: pd.Series) -> pd.Series:
        distinct = {i: hmac.digest(secret, f"{kind}:{i}".encode(), hashlib.sha256).hex() for i in ids.dropna().unique()}
        return ids.map(distinct).astype(object).where(ids.notna(), None)

    return key


def shareable_searches(
    searches: DataFrame, links: DataFrame, secret: bytes, config: AnalysisConfig = DEFAULT, min_users: int = MIN_USERS
) -> DataFrame:
    """Searches of both periods with keys for user and contract, their day and a common keyword.

    Keywords are normalised. Those of fewer than ``min_users`` users, or without text, are NULL.
    """
    kept = clean_search(searches.where(in_periods(config))).withColumn("event_date", F.to_date("event_time"))
    kept = kept.where(C.period_of("event_date", config.periods).isNotNull()).select("user_id", "keyword", "event_date")
    spelled = kept.select("keyword").distinct().withColumn("text", normalize_keyword("keyword"))
    users = kept.select("user_id", "keyword").distinct().join(spelled, "keyword").groupBy("text")
    common = users.agg(F.count_distinct("user_id").alias("n")).where((F.col("n") >= min_users) & (F.col("text") != ""))
    shared = spelled.join(common, "text", "left_semi")
    user_key, contract_key = keyed(secret, "user"), keyed(secret, "contract")
    contracts = identity_links(links).select("user_id", "contract")
    rows = kept.join(shared, "keyword", "left").join(contracts, "user_id", "left")
    return rows.select(
        user_key("user_id").alias("user_key"),
        contract_key("contract").alias("contract_key"),
        "event_date",
        F.col("text").alias("keyword"),
    )


def shareable_viewing(views: DataFrame, secret: bytes, config: AnalysisConfig = DEFAULT) -> DataFrame:
    """Valid viewing records with a key for the contract, without document, box and time of day."""
    key = keyed(secret, "contract")
    return clean_viewing(views, config).select(key("contract").alias("contract_key"), "type", "total_duration", "log_date")


def run_shareable_logs_job(
    spark: SparkSession, inputs: Inputs, secret: bytes, folder: str, config: AnalysisConfig = DEFAULT
) -> DataFrame:
    """Write both shared logs under ``folder``, replacing earlier ones, and return the search log."""
    links = read_contract_users(spark, inputs.contract_users)
    searches = shareable_searches(read_search_logs(spark, inputs.search_logs), links, secret, config)
    shareable_viewing(inputs.views(spark), secret, config).write.mode("overwrite").parquet(f"{folder}/viewing")
    searches.write.mode("overwrite").parquet(f"{folder}/searches")
    return spark.read.parquet(f"{folder}/searches")


def _tidy(contract: str | Column) -> Column:
    """A contract code without outer white space, in lower case."""
    return F.lower(F.regexp_replace(contract, r"^\s+|\s+$", ""))


def _marked(rows: DataFrame, ids: DataFrame, key: Column) -> DataFrame:
    """``rows`` with ``_erase``: whether ``key`` is among the distinct ``ids``."""
    found = ids.select(F.col(ids.columns[0]).alias("_id_found"))
    joined = rows.join(found, key == F.col("_id_found"), "left")
    return joined.withColumn("_erase", F.col("_id_found").isNotNull()).drop("_id_found")


def erase_customers(spark: SparkSession, inputs: Inputs, requests: DataFrame, target: str) -> DataFrame:
    """Store all logs and links without the customers in ``requests`` (a column of contracts).

    A customer's users are all that were ever linked to the contract. Everything is written to
    ``target``, which must be new, and the inputs stay as they are: a run that fails midway loses
    nothing. The report is written last, so a target that has one is complete and can take the place
    of the inputs. It counts the rows stored before and the rows erased, per table and day.
    """
    contracts = requests.select(_tidy(requests.columns[0]).alias("contract")).distinct()
    contracts = contracts.where(C.is_real_contract("contract"))
    links = spark.read.parquet(inputs.contract_users)
    users = links.join(contracts.withColumnRenamed("contract", "_c"), _tidy("contract") == F.col("_c"), "left_semi")
    users = users.select("user_id").distinct()
    marked = {
        "view_logs": (_marked(spark.read.parquet(inputs.view_logs), contracts, _tidy("_source.Contract")), "log_date"),
        "search_logs": (_marked(spark.read.parquet(inputs.search_logs), users, F.col("user_id")), "log_date"),
        # Whoever stands on a line of a requested contract is one of the users.
        "contract_users": (_marked(links, users, F.col("user_id")), "linked_at"),
    }
    report = None
    for name, (rows, day) in marked.items():
        rows.where("not _erase").drop("_erase").write.parquet(f"{target}/{name}.parquet")
        counts = rows.groupBy(F.lit(name).alias("source"), F.to_date(day).alias("day")).agg(
            F.count("*").alias("n_rows"), F.count_if("_erase").alias("n_erased")
        )
        report = counts if report is None else report.unionByName(counts)
    report.write.parquet(f"{target}/report")
    return spark.read.parquet(f"{target}/report")


def shareable_logs_job_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both shared logs under a new secret, so that they can't be joined with earlier releases."""
    folder = f"{output_root(spark)}/shareable_logs"
    return run_shareable_logs_job(spark, Inputs.in_folder(data_dir), secrets.token_bytes(32), folder)
