"""Turns a table of raw documents into clean, deduplicated and tokenised training text.

Each stage reads what the stage before it kept. ``run`` writes every stage to shared storage, so
a lost executor or a failed stage never repeats the work before it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from impressionist.llm import bpe, decontaminate, exact, language, simhash
from impressionist.llm.queries import tokenizer_file
from impressionist.sources.storage import output_root
from impressionist.sources.tables import read_table


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fill in each document's language and drop those in which none can be told."""
    return language.keep_languages(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each text, the one with the smallest id."""
    return exact.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return simhash.keep_one_of_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return decontaminate.drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the token ids of the 32k SentencePiece vocabulary and the text they decode to."""
    return bpe.encode_documents(docs, tokenizer_file("piece_bpe_32k.model"))


STAGES = [
    ("language", identify_language),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a dataset folder and return the tokenised rest."""
    folder = f"{output_root(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
