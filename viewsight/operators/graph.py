"""Connected components of a two-sided graph (contracts and app users).

Every contract starts labelled with its own code. In each round a contract learns the smallest
label among the contracts that share a user with it. It takes that label and hands it to the
contract that it was labelled with, so whole groups join at once; then every contract takes
the label of its label. So the number of rounds grows with the logarithm of the longest chain.
Labels only decrease, and each component ends labelled with its smallest contract.

Rounds consist of joins and minimum aggregates, which are combined before their shuffles.
The labels are checkpointed to the shared checkpoint folder every round, so the lineage
stays one round deep and a lost executor costs one round, not the whole loop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewsight.session import checkpoint_root


def _round(links: DataFrame, labels: DataFrame) -> DataFrame:
    """(contract, label, moved) after one round."""
    of_users = links.join(labels, "contract").groupBy("user_id").agg(F.min("label").alias("label"))
    offered = links.join(of_users, "user_id").groupBy("contract").agg(F.min("label").alias("offer"))
    known = labels.join(offered, "contract")
    own = known.select("contract", F.least("label", "offer").alias("label"), F.col("label").alias("old"))
    handed = known.where("offer < label").groupBy(F.col("label").alias("contract")).agg(F.min("offer").alias("handed"))
    joined = own.join(handed, "contract", "left").select("contract", F.least("label", "handed").alias("label"), "old")
    above = joined.select(F.col("contract").alias("label"), F.col("label").alias("top"))
    return joined.join(above, "label").select("contract", F.col("top").alias("label"), (F.col("top") < F.col("old")).alias("moved"))


def contract_user_components(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Label every contract and user with the smallest contract of its component.

    ``edges`` has columns (contract, user_id), no NULLs. Returns (contract, component_id)
    and (user_id, component_id).
    """
    checkpoint_root(edges.sparkSession)
    links = edges.select("contract", "user_id").distinct().checkpoint()
    labels = links.select("contract").distinct().withColumn("label", F.col("contract"))
    while True:
        updated = _round(links, labels).checkpoint()
        labels = updated.select("contract", "label")
        if updated.where("moved").isEmpty():
            break

    final_users = (
        links.join(labels, "contract").groupBy("user_id").agg(F.min("label").alias("component_id"))
    )
    return labels.withColumnRenamed("label", "component_id"), final_users
