"""The corpus operators applied to a folder of tables.

Each function takes the session and the folder and returns one row per
document, page or result, with checksums in place of long texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordmatch.llm import (
    html_text,
    importance,
    line_dedup,
    mixing,
    packing,
    quality_model,
    repetition,
    search,
    simhash,
    substring_dedup,
    suffix_dedup,
    token_files,
)
from recordmatch.llm.common import read_columns, stored
from recordmatch.llm.tokens import word_tokenizer_file


def word_passage_removal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove passages of 20 words that also start earlier in the documents; list what is left."""
    docs = read_columns(spark, sf_dir, "documents", "doc_id", "text")
    return substring_dedup.remove_repeated_passages(docs, length=20).select(
        "doc_id",
        F.col("removal.n_units").alias("n_words"),
        F.col("removal.n_removed").alias("n_removed"),
        F.sha2("text", 256).alias("kept_sha256"),
    )


def byte_string_removal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove strings of 400 bytes that also start elsewhere in the documents; list what is left."""
    docs = read_columns(spark, sf_dir, "documents", "doc_id", "text")
    return suffix_dedup.remove_repeated_strings(docs, length=400).select(
        "doc_id",
        F.col("removal.n_units").alias("n_bytes"),
        F.col("removal.n_removed").alias("n_removed"),
        F.col("removal.n_spans").alias("n_spans"),
        F.sha2("text", 256).alias("kept_sha256"),
    )


def token_file_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents' token ids to Arrow files and list what the files hold."""
    docs = read_columns(spark, sf_dir, "documents", "doc_id", "text")
    return token_files.read_documents(spark, token_files.write_tokens(docs, word_tokenizer_file()))


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Place all documents' tokens in as few sequences of 4,096 as possible."""
    docs = read_columns(spark, sf_dir, "documents", "doc_id", "text")
    return packing.pack_documents(docs, word_tokenizer_file(), end_id=1, capacity=4096)


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group documents whose fingerprints of three-word shingles differ in at most two bits."""
    docs = read_columns(spark, sf_dir, "documents", "doc_id", "text")
    return simhash.near_duplicate_groups(docs, words_per_shingle=3, max_distance=2)


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: a third of the ids, by their checksum."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Learn quality from the labelled documents that are not held out, and score all documents."""
    docs = read_columns(spark, sf_dir, "documents", "doc_id", "text")
    labels = read_columns(spark, sf_dir, "labels", "doc_id", "quality")
    measured = stored(quality_model.document_statistics(docs), "document_statistics")
    model = quality_model.fit(measured.join(labels.where(~held_out(F.col("doc_id"))), "doc_id"), "quality")
    scored = quality_model.score(measured, model)
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")


def page_main_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every web page."""
    return html_text.extract_main_text(read_columns(spark, sf_dir, "pages", "page_id", "url", "html"))


def repetition_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure repetition in every document and say which ones to keep."""
    return repetition.repetition_report(read_columns(spark, sf_dir, "documents", "doc_id", "text"))


def mixed_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A shuffled mixture of all documents in which small sources weigh more than their size."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return mixing.mix_sources(docs, mixing.tempered_weights(docs), seed=17)


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten documents most like each one whose id is divisible by 100, by BM25 over whole texts."""
    docs = read_columns(spark, sf_dir, "documents", "doc_id", "text")
    return search.top_documents(docs, docs.where("doc_id % 100 = 0"), k=10)


def common_line_removal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Drop lines of 40 characters or more that five documents hold, but for the last of them; list what is left."""
    docs = read_columns(spark, sf_dir, "documents", "doc_id", "text")
    return line_dedup.remove_common_lines(docs, min_chars=40, min_docs=5).select(
        "doc_id",
        F.col("removal.n_lines").alias("n_lines"),
        F.col("removal.n_dropped").alias("n_dropped"),
        F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"),
    )


def benchmark_like_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Draw a tenth of the documents in proportion to how much their words look like the benchmark's."""
    docs = read_columns(spark, sf_dir, "documents", "doc_id", "text")
    target = read_columns(spark, sf_dir, "benchmark", "item_id", "text").withColumnRenamed("item_id", "doc_id")
    drawn = importance.resample_towards(docs, target, percent=10, longest=1, buckets=10_000, min_words=20, seed=2024)
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")
