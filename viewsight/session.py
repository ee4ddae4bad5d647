"""Session settings the jobs read: where outputs and checkpoints live.

Jobs never invent storage locations of their own. Stored outputs go under the session's
warehouse folder (``spark.sql.warehouse.dir``) and lineage checkpoints under the shared
folder the cluster names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

OUTPUT_FOLDER = "viewsight"


def output_root(spark: SparkSession) -> str:
    """Folder under the session's warehouse where the stored tables of the jobs live."""
    return f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/{OUTPUT_FOLDER}"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    It is also registered with the SparkContext so ``DataFrame.checkpoint`` writes there.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")
