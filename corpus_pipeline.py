"""Cleaning a corpus of documents and packing it into training sequences, stage by stage.

Each stage is a function of (spark, docs, data_dir). It takes what the stage before it
kept and returns the documents it keeps, with the same columns; the last one returns
packed pieces of tokens. ``run`` writes every stage's result to the shared folder. The first
stage limits how much text the session hands to a Python worker at a time.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.config import write_once
from adpulse.llm.batches import limit_text_batches
from adpulse.llm.decontamination import benchmark_overlaps
from adpulse.llm.jaccard_join import jaccard_components
from adpulse.llm.line_store import deduplicate_lines
from adpulse.llm.packing import pack_documents
from adpulse.llm.toxicity import fit_toxicity, toxicity_score
from adpulse.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity model scores below one half."""
    limit_text_batches(spark)
    model = fit_toxicity(docs, read_table(spark, data_dir, "labels"))
    return docs.where(toxicity_score(F.col("text"), model) < 0.5)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without the lines that ten or more of them hold."""
    kept = deduplicate_lines(docs, min_docs=10).select(*docs.columns)
    return kept.withColumn("n_chars", F.length("text").cast("long"))


def _with_row_key(docs: DataFrame) -> DataFrame:
    """``docs`` with a row_key that tells all rows apart, written so that every reading gives the same keys."""
    return write_once(docs.withColumn("row_key", F.monotonically_increasing_id()), "corpus-rows")


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of documents linked by a similarity of 0.8 over five-word n-grams, the one with the smallest id.

    One row stays of each group, also if rows share that id. A row without an id stays
    only if no row of its group has one.
    """
    rows = _with_row_key(docs)
    groups = jaccard_components(rows.select(F.col("row_key").alias("doc_id"), "text"), words=5, percent=80)
    kept = (
        groups.select(F.col("doc_id").alias("row_key"), "component_id")
        .join(rows.select("row_key", "doc_id"), "row_key")
        .groupBy("component_id")
        .agg(F.min(F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "row_key")).alias("first"))
    )
    return rows.join(kept.select("first.row_key"), "row_key", "left_semi").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item.

    Items of fewer than six words stand in many texts by chance, so they don't count here.
    """
    rows = _with_row_key(docs)
    leaks = benchmark_overlaps(rows.select(F.col("row_key").alias("doc_id"), "text"), read_table(spark, data_dir, "benchmark"))
    leaks = leaks.where("n_words >= 6")
    return rows.join(leaks.select(F.col("doc_id").alias("row_key")).distinct(), "row_key", "left_anti").select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents' tokens in sequences of 2,048."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The packed sequences of the whole ``documents`` table of ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = write_once(stage(spark, docs, data_dir), f"corpus-{name}")
    return docs
