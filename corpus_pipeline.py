"""From raw documents to token files: filter, drop copies and leaks, mix, encode.

Each stage takes (spark, docs, data_dir), works on all that the stage before it kept, and
returns documents in the columns it was given; the last one describes the token files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from viewsight.llm.benchmark_leaks import without_leaks
from viewsight.llm.mixing import mixed_documents
from viewsight.llm.quality_rules import keep_good
from viewsight.llm.similar_texts import keep_one_of_each
from viewsight.llm.stored import stored
from viewsight.llm.token_files import token_stream, tokenizer_json


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the current quality policy."""
    return keep_good(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group that shares 80 % of its five-word shingles."""
    return keep_one_of_each(docs, size=5, percent=80)


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without benchmark items."""
    return without_leaks(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def source_mixture(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in the target mix; one taken for several epochs appears once for each."""
    return mixed_documents(docs)


def token_files(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token files of the mixture, as read back: place, size and checksum per document."""
    return token_stream(docs, tokenizer_json())


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("benchmark decontamination", benchmark_decontamination),
    ("source mixture", source_mixture),
    ("token files", token_files),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
