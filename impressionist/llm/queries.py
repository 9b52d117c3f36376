"""The corpus operators applied to the tables of a dataset folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from impressionist.llm import (
    bpe, decontaminate, exact, language, lattice, likelihood, repeats, secrets, simhash, tokens, toxicity, urls, whitening,
)
from impressionist.llm.texts import held_out
from impressionist.sources.tables import read_table


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the strings of 200 bytes that occur more than once."""
    found = repeats.remove_repeats(read_table(spark, data_dir, "documents"))
    return found.select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the copy of its text that stays: the one with the largest id."""
    return exact.copy_groups(read_table(spark, data_dir, "documents"), keep="largest")


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SimHash over three-word shingles and its near-duplicate group."""
    return simhash.near_duplicates(read_table(spark, data_dir, "documents"))


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of ids and decoded text with the 32k SentencePiece vocabulary."""
    return bpe.token_digests(
        read_table(spark, data_dir, "documents"), tokenizer_file("piece_bpe_32k.model")
    )


def secrets_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's secrets, by pattern and by entropy."""
    return secrets.scan_documents(read_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's language, learned from the labels outside the held-out fifth."""
    return language.identify_with_own_labels(read_table(spark, data_dir, "documents"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity, learned from the labels outside the held-out fifth."""
    found = toxicity.score_with_labels(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    )
    n_passages = F.size("passages").cast("long").alias("n_passages")
    return found.select("doc_id", "held_out", "score", "predicted", n_passages)


# Rules for the pages table: a host with its subdomains and the start of the path.
PAGE_RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL may be used, by rules and by its path template."""
    return urls.judge_urls(read_table(spark, data_dir, "pages"), PAGE_RULES)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that hold a benchmark item, also with other numbers or names."""
    return decontaminate.contaminated(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark")
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's number of tokens under a unigram model of the 32k vocabulary."""
    docs = read_table(spark, data_dir, "documents")
    return tokens.count_tokens(docs, tokens.estimate_scores(docs, tokenizer_file("piece_bpe_32k.model")))


def document_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's log10 probability, learned from the documents outside the held-out tenth."""
    docs = read_table(spark, data_dir, "documents")
    with open(tokenizer_file("piece_bpe_32k.model"), "rb") as file:
        pieces = lattice.spelled_pieces(bpe.read_pieces(file.read()))
    found = likelihood.score_documents(docs, pieces, learn=~held_out(docs["doc_id"], 10))
    return found.select("doc_id", held_out(F.col("doc_id"), 10).alias("held_out"), *found.columns[1:])


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 32 leading whitened components of every embedding, from entries in steps of 1/64."""
    vectors = whitening.fixed_point(read_table(spark, data_dir, "embeddings"), scale=64, offset=1_000_000)
    return whitening.whiten(vectors, components=32)
