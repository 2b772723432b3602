"""Runnable corpus jobs: each takes a session and a data folder and returns a DataFrame.

The folder holds ``documents`` (doc_id, text, lang, source, n_chars), ``labels``, ``pages``, ``benchmark``, ``embeddings``
and ``conversations``. Tokenizer files are found in the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from pricelake.llm import (
    bpe,
    chat,
    collocations,
    decontaminate,
    hamming_search,
    language_id,
    language_model,
    near_dedup,
    secret_scan,
    token_store,
    toxicity,
    url_rules,
)
from pricelake.session import run_folder
from pricelake.sources.tables import table_path

END_OF_DOCUMENT = 2

#: Which addresses to crawl: by top-level domain, with exceptions by language folder.
URL_RULES = [
    ("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"), ("allow", "com/fr/"), ("block", "com/de/"),
]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all documents as token ids and returns each one's place and checksum as read back from the files."""
    path = run_folder(spark, "tokens")
    token_store.write_tokens(_table(spark, folder, "documents"), path, _tokenizer("byte_bpe_50k.json"), END_OF_DOCUMENT)
    return token_store.read_documents(spark, path)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    return url_rules.judge_urls(_table(spark, folder, "pages"), URL_RULES)


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    return secret_scan.scan_documents(_table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    return language_id.predict_languages(_table(spark, folder, "documents"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    return toxicity.predict_toxicity(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    return bpe.encoding_digests(_table(spark, folder, "documents"), _tokenizer("word_bpe_49k.json"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark items, with the item and their similarity."""
    return decontaminate.find_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their three-word shingles."""
    return near_dedup.link_near_copies(_table(spark, folder, "documents"), shingle=3, percent=85)


def training_chats(spark: SparkSession, folder: str) -> DataFrame:
    return chat.format_chats(_table(spark, folder, "conversations"))


def nearest_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Ten nearest neighbours of every twentieth vector among all."""
    vectors = _table(spark, folder, "embeddings")
    return hamming_search.nearest(vectors, vectors.filter("vec_id % 20 = 0"), 10)


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest fixed phrases of each language, for vocabularies and for spotting boilerplate."""
    return collocations.mine_collocations(_table(spark, folder, "documents"))


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """How well a language model of the corpus predicts each document; very low scores per token mark unusual text."""
    return language_model.score_documents(_table(spark, folder, "documents"))
