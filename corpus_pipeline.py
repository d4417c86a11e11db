"""The corpus pipeline: from raw documents to token ids.

Every stage is a function of (spark, docs, sf_dir) that works on all documents
the stage before it kept. run() writes each stage's result as Parquet under
spark.checkpoint.dir and reads it back as the next one's input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from domusflow.llm import byte_bpe, decontaminate, exact_dedup, near_copies, toxicity
from domusflow.llm.queries import tokenizer_folder
from domusflow.session import cut_lineage
from domusflow.sources.tables import read_table


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the toxicity chain rejects."""
    return toxicity.drop_toxic(docs, toxicity.fit_toxicity(docs, read_table(spark, sf_dir, "labels")))


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return exact_dedup.drop_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return near_copies.drop_near_copies(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that hold a benchmark item."""
    return decontaminate.drop_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def as_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode what is left; the ids come with the checks of a round trip."""
    ranks = byte_bpe.read_ranks(docs, f"{tokenizer_folder(None)}/byte_bpe_multi_50k.tiktoken")
    return byte_bpe.encode_corpus(docs, ranks, with_ids=True)


STAGES = [
    ("toxicity", without_toxic),
    ("exact_dedup", without_copies),
    ("near_copies", without_near_copies),
    ("decontamination", without_benchmark),
    ("encoding", as_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, sf_dir), f"pipeline-{name}")
    return docs
