"""From raw documents to training tokens: the order in which a corpus is cleaned, as runnable stages.

Each stage takes (spark, docs, folder) and returns a DataFrame that is stored before the next stage reads it. All but the
last return documents with the columns they came with.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from pricelake.llm.bpe import encode_documents
from pricelake.llm.decontaminate import drop_leaks
from pricelake.llm.frames import stored
from pricelake.llm.language_id import keep_identified
from pricelake.llm.near_dedup import drop_near_copies
from pricelake.llm.secret_scan import redact_documents


def identify_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents whose language cannot be told."""
    return keep_identified(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of near copies."""
    return drop_near_copies(docs)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that hold items of the benchmark in ``folder``."""
    return drop_leaks(docs, spark.read.parquet(f"{folder.rstrip('/')}/benchmark.parquet"))


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replaces credentials in the texts by a mark."""
    return redact_documents(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids per document, with source and lang for mixing."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return encode_documents(docs, path, ["doc_id", "lang", "source"])


STAGES = [
    ("language", identify_languages),
    ("near_copies", remove_near_copies),
    ("benchmark", remove_benchmark_leaks),
    ("secrets", redact_secrets),
    ("tokens", encode_texts),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the documents in ``folder``, storing each result in the shared checkpoint folder."""
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"corpus-{name}")
    return docs
