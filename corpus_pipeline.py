"""From raw documents to token ids: five stages, each written as a table that the next one reads.

Every stage takes ``(spark, docs, data_dir)`` and works on all documents that the stage before it kept.
All but the last return the documents' own columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rollfeat.llm import bpe, decontaminate, neardup, quality, secret_scan
from rollfeat.session import new_run_dir
from rollfeat.sources.tables import read_table, write_parquet


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return quality.keep_good(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return neardup.drop_near_duplicates(docs)


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a test item of the benchmark."""
    return decontaminate.drop_leaking(docs, read_table(spark, data_dir, "benchmark"))


def secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Mask secrets within the texts."""
    return secret_scan.mask_secrets(docs)


def tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add each document's token ids."""
    return bpe.encode_documents(docs, bpe.Tokenizer(spark, bpe.tokenizer_path()))


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("benchmark decontamination", benchmark_decontamination),
    ("secrets", secrets),
    ("tokens", tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each stage's result is written under the work folder."""
    docs, work = read_table(spark, data_dir, "documents"), new_run_dir(spark, "corpus_pipeline")
    for number, (_, stage) in enumerate(STAGES):
        docs = write_parquet(stage(spark, docs, data_dir), f"{work}/{number}")
    return docs
