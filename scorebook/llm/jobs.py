"""The corpus jobs: each takes a session and the folder holding the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from scorebook.llm.benchmark_overlap import benchmark_overlap, is_contaminated
from scorebook.llm.host_rules import quality_verdicts
from scorebook.llm.license_scan import license_notices
from scorebook.llm.line_dedup import repeated_passages
from scorebook.llm.mixing import plan_mix
from scorebook.llm.personal_data import KINDS, find_personal_data
from scorebook.llm.shared_passages import shared_passages
from scorebook.llm.signature_join import near_duplicates
from scorebook.llm.source_terms import source_divergence
from scorebook.llm.suffix_tree import score_texts
from scorebook.llm.training_order import write_training_order
from scorebook.llm.whitening import whiten
from scorebook.session import dataset_dir


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's probability under a suffix tree of nine tenths of them."""
    return score_texts(documents(spark, data_dir))


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mix with set source weights takes from each document."""
    return plan_mix(documents(spark, data_dir)).drop("copies")


def judge_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule measures of every document and the verdict, its host's included."""
    verdicts = quality_verdicts(documents(spark, data_dir))
    return verdicts.withColumnRenamed("host", "source")


def order_for_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of all documents in training order, and where each document went."""
    return write_training_order(documents(spark, data_dir),
                                f"{dataset_dir(spark, data_dir)}/training_order")


def find_benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document is copied from benchmark items, and from which."""
    found = benchmark_overlap(documents(spark, data_dir),
                              spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        is_contaminated(F.col("n_hit"), F.col("n_words")).alias("contaminated"),
        "longest_hit", "longest_at", "longest_item", "longest_item_at")


def find_shared_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of 50 words or more that stand in two documents."""
    return shared_passages(documents(spark, data_dir))


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's group of near-duplicates by shingles of four words."""
    return near_duplicates(documents(spark, data_dir), shingle=4)


def find_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of lines that an earlier document already has."""
    return repeated_passages(documents(spark, data_dir))


def find_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices in the documents, by family."""
    return license_notices(documents(spark, data_dir))


def _written(spans: str) -> str:
    """Spans as text, such as email:10:25,phone:3:18."""
    return f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"


def list_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document: how many spans of each kind the rules find, a digest
    of these, and all spans, those of the model included."""
    found = find_personal_data(documents(spark, data_dir))
    ruled = "filter(spans, s -> s.by_rule)"
    counts = [F.expr(f"cast(size(filter(spans, s -> s.by_rule and s.kind = '{kind}')) as long)")
              .alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.expr(f"sha2({_written(ruled)}, 256)").alias("base_sha256"),
                        F.expr(_written("spans")).alias("spans"))


def whiten_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The embeddings along their four leading components, scaled to unit variance."""
    return whiten(spark.read.parquet(f"{data_dir}/embeddings.parquet"))


def compare_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of each language differ in their words, and by which."""
    return source_divergence(documents(spark, data_dir))
