"""The document pipeline: classify, deduplicate, mix and pack a corpus.

Each stage takes the documents that the stage before it kept and returns those
it keeps, with the columns of ``documents``; the last returns packed pieces.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallyspark.llm.exact_duplicates import drop_exact_duplicates
from tallyspark.llm.mixing import take_mix
from tallyspark.llm.near_duplicates import drop_near_duplicates
from tallyspark.llm.packing import pack
from tallyspark.llm.toxicity import drop_toxic
from tallyspark.session import work_path

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops what a classifier trained on the labels of ``sf_dir`` rejects."""
    return drop_toxic(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"),
                      spark.read.parquet(f"{sf_dir}/documents.parquet"))


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one of each group of equal texts."""
    return drop_exact_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each class of near-duplicates."""
    return drop_near_duplicates(docs)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Takes each source to its share; a text may come twice."""
    return take_mix(docs)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token pieces in sequences for training."""
    return pack(docs)


STAGES: list[tuple[str, Stage]] = [
    ("toxicity", without_toxic),
    ("exact_duplicates", without_copies),
    ("near_duplicates", without_near_copies),
    ("source_mix", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``, each written to the shared work folder and
    read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = f"{work_path(spark, name)}/rows"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
