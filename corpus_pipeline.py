"""From raw documents to a training corpus, in stages.

Each stage takes all documents that the one before it kept. The last one writes the
token ids in training order and returns where each document went.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scorebook.llm.benchmark_overlap import remove_contaminated
from scorebook.llm.host_rules import keep_good_documents
from scorebook.llm.mixing import mix_documents
from scorebook.llm.signature_join import remove_near_duplicates
from scorebook.llm.training_order import write_training_order
from scorebook.session import dataset_dir


def keep_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that fail the rules or come from a host that mostly does."""
    return keep_good_documents(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates."""
    return remove_near_duplicates(docs)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that hold benchmark passages."""
    return remove_contaminated(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Takes documents by source weight, some of them twice."""
    return mix_documents(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Writes the token ids in training order."""
    return write_training_order(docs, f"{dataset_dir(spark, data_dir)}/corpus/tokens")


STAGES = [
    ("quality rules", keep_quality),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_copies),
    ("source mix", mix),
    ("training order", write_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the stored documents; each result is written and read again."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        path = f"{dataset_dir(spark, data_dir)}/corpus/{name.replace(' ', '_')}"
        stage(spark, docs, data_dir).write.mode("overwrite").parquet(path)
        docs = spark.read.parquet(path)
    return docs
