"""From raw documents to packed training sequences, in five stages.

Each stage takes what the one before it kept and returns a table with the
columns of ``documents``; the last returns the places of token pieces in
training sequences. Stages are written as Parquet in the session's shared
storage and read again, so a lost executor costs at most one stage's work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordmatch.llm import mixing, packing, repetition, simhash, substring_dedup
from recordmatch.llm.tokens import word_tokenizer_file
from recordmatch.sources.store import output_root, write_table


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short or repeat themselves."""
    return repetition.without_repetitive(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.one_of_each_group(docs, words_per_shingle=3, max_distance=2)


def repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 20 words or more that an earlier document holds, keeping the lines of the rest."""
    left = substring_dedup.remove_repeated_passages(docs, length=20, layout=True)
    return left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def source_mixture(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their weights, and shuffle."""
    return mixing.mix_sources(docs, mixing.tempered_weights(docs), seed=17)


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place all tokens in sequences of 4,096."""
    return packing.pack_documents(docs, word_tokenizer_file(), end_id=1, capacity=4096)


STAGES = [
    ("quality rules", quality_rules),
    ("near-duplicates", near_duplicates),
    ("repeated passages", repeated_passages),
    ("source mixture", source_mixture),
    ("packed sequences", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``<sf_dir>/documents.parquet``."""
    root = output_root(spark)
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (name, stage) in enumerate(STAGES, 1):
        docs = write_table(stage(spark, docs, sf_dir), f"{root}/{number}-{name.replace(' ', '-')}")
    return docs
