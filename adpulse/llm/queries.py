"""The corpus operators applied to the stored tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.llm.batches import limit_text_batches
from adpulse.llm.chat import repaired_conversations
from adpulse.llm.decontamination import benchmark_overlaps
from adpulse.llm.exact_copies import exact_copies
from adpulse.llm.importance_sampling import resample
from adpulse.llm.jaccard_join import jaccard_components
from adpulse.llm.language_id import fit_languages, language
from adpulse.llm.line_store import deduplicate_lines
from adpulse.llm.packing import pack_documents
from adpulse.llm.phrases import collocations
from adpulse.llm.repeated_passages import repeated_passages
from adpulse.llm.sharding import shard_documents
from adpulse.llm.token_counts import token_count
from adpulse.llm.toxicity import fit_toxicity, toxicity_score
from adpulse.sources.tables import read_table


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of documents that share 90 % of their three-word n-grams."""
    return jaccard_components(read_table(spark, data_dir, "documents"), words=3, percent=90)


def held_out_row(doc_id: str = "doc_id") -> Column:
    """True for the fifth of the documents that models never learn from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document, by a model of the labels outside the held-out fifth."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").where(~held_out_row())
    scored = docs.select(
        "doc_id", held_out_row().alias("held_out"), toxicity_score(F.col("text"), fit_toxicity(docs, labels)).alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages that stand in documents, with replaced words allowed."""
    return benchmark_overlaps(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text without the lines that at least ten documents hold, as a digest."""
    kept = deduplicate_lines(read_table(spark, data_dir, "documents").select("doc_id", "text"), min_docs=10)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document, tokenised and packed into sequences of 2,048 ids."""
    ranks_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return pack_documents(read_table(spark, data_dir, "documents"), ranks_file, size=2048)


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents with equal texts and which of them stays."""
    return exact_copies(read_table(spark, data_dir, "documents"), digest_all=True)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in eight shards with equal counts, copies together."""
    placed = shard_documents(read_table(spark, data_dir, "documents"), shards=8)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, by models of the documents outside the held-out fifth."""
    docs = read_table(spark, data_dir, "documents")
    found = language(F.col("text"), fit_languages(docs.where(~held_out_row())))
    return docs.select("doc_id", held_out_row().alias("held_out"), found.alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"),
        F.col("found.accepted").alias("accepted"),
    )


def passages_in_several_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of at least fifty words that stand in more than one document."""
    return repeated_passages(read_table(spark, data_dir, "documents"), min_words=50)


def rendered_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every turn of every conversation with a legal role, rendered for training."""
    return repaired_conversations(read_table(spark, data_dir, "conversations"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The length of every document in bytes and tokens, and whether it passes 512 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counted = read_table(spark, data_dir, "documents").select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        token_count(F.col("text"), tokenizer).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > 512)


def benchmark_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A tenth of the documents, drawn by how much their words resemble those of the benchmark."""
    docs, target = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark")
    return resample(docs, target, percent=10, min_words=20, max_words=1, buckets=10_000, seed=2024)


def phrases_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of two to five words in each language."""
    limit_text_batches(spark)
    return collocations(read_table(spark, data_dir, "documents"), most_words=5, min_count=100, top=2000)
