"""The corpus jobs as functions of (spark, tables_dir), each over whole tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from domusflow.llm import byte_bpe, decontaminate, exact_dedup, filter_audit, near_copies, packing, passage_dedup, quality, resampling, suffix_dedup, token_shards, toxicity
from domusflow.sources.tables import read_table


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents are exact copies, and which copy stays?"""
    return exact_dedup.mark_copies(read_table(spark, tables_dir, "documents"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without passages of 35 words that recur?"""
    return passage_dedup.drop_passages(read_table(spark, tables_dir, "documents")).drop("kept_text")


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How toxic is each document, by a chain fitted on the labels?"""
    docs = read_table(spark, tables_dir, "documents")
    return toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, read_table(spark, tables_dir, "labels")))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How good is each document's text? One fifth of the labels is held out."""
    return quality.held_out_quality(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))


def repeated_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without 200-byte strings that recur?"""
    return suffix_dedup.drop_repeated_strings(read_table(spark, tables_dir, "documents"))


def token_ids(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How is each document encoded by a byte-level BPE, and does it decode?"""
    docs = read_table(spark, tables_dir, "documents")
    return byte_bpe.encode_corpus(docs, byte_bpe.read_ranks(docs, f"{tokenizer_folder(tokenizer_dir)}/byte_bpe_multi_50k.tiktoken"))


def token_files(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where does each document lie in the token files, as read back?"""
    docs = read_table(spark, tables_dir, "documents")
    return token_shards.read_shards(token_shards.write_shards(docs, token_shards.read_tokenizer(docs, f"{tokenizer_folder(tokenizer_dir)}/byte_bpe_50k.json")))


def tokenizer_folder(given: str | None) -> str:
    """A local folder as a URI, since tokenizers lie beside the driver."""
    folder = given or os.environ["TOKENIZER_DIR"]
    return folder if "://" in folder else f"file://{os.path.abspath(folder)}"


def near_copy_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents are near copies of one another?"""
    return near_copies.mark_near_copies(read_table(spark, tables_dir, "documents"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents hold a benchmark item?"""
    return decontaminate.find_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def packed_sequences(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Which training sequence holds each piece of each document?"""
    docs = read_table(spark, tables_dir, "documents")
    tokenizer = token_shards.read_tokenizer(docs, f"{tokenizer_folder(tokenizer_dir)}/word_bpe_49k.json")
    return packing.pack(packing.token_pieces(docs, tokenizer))


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What does each filter remove, in every order of the five?"""
    return filter_audit.audit_filters(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))


def benchmark_like_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which twentieth of the documents looks most like the benchmark?"""
    return resampling.resample(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
