"""Raw documents to token ids: filter, deduplicate, decontaminate, mask and encode.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame.  ``run`` writes
each stage's result as Parquet and reads it again as the next one's ``docs``, so a
stage's work is never repeated and a lost executor costs no more than its tasks.
All stages but the last keep the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from skein.llm import bpe, decontamination, jaccard, quality, secret_scan
from skein.storage import scratch_folder


def filter_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass every quality rule."""
    return quality.keep_good(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each class of near duplicates."""
    return jaccard.drop_near_duplicates(docs)


def drop_benchmarks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that aren't contaminated by the table ``benchmark``."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def mask_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with secrets masked in their texts."""
    return secret_scan.mask_secrets(docs)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """(doc_id, n_tokens, ids, decoded)."""
    return bpe.encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality rules", filter_quality),
    ("near duplicates", drop_copies),
    ("benchmark decontamination", drop_benchmarks),
    ("secret masking", mask_secrets),
    ("encoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The result of all stages over the table ``documents``."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_folder(spark, name.replace(" ", "-"))
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
