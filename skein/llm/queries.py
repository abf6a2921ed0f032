"""The corpus queries: each applies one operator to whole tables.

Functions take (spark, tables_dir), where ``tables_dir`` holds one
``<table>.parquet`` per table, and return a DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.llm import (
    alignment,
    bpe,
    decontamination,
    jaccard,
    language_model,
    packing,
    quality,
    secret_scan,
    sequence_packing,
    toxicity,
    url_filter,
    whitening,
)

#: (host, path, verdict) rules for crawled pages.
URL_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)
#: Names in a host that put its pages on the list of blocked URLs.
BLOCKED_HOSTS = ("casino", "bets", "pills")
#: Pages with fewer words are on it, too.
THIN_PAGE = 100


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _in_part(parts: int) -> Column:
    """Whether a document is in the held-out one of so many parts, by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == 0


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(doc_id, held_out, score, predicted): each document's toxicity, learned from a fixed part of the labels."""
    labels = _table(spark, tables_dir, "labels").where(~_in_part(5))
    scored = toxicity.score_toxicity(_table(spark, tables_dir, "documents"), labels)
    return scored.select(
        "doc_id",
        F.coalesce(_in_part(5), F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's log10 probability by word counts and by the recurrent model, with a held-out part."""
    docs = _table(spark, tables_dir, "documents")
    scored = language_model.score_texts(docs, docs.where(~_in_part(10)))
    return scored.select("doc_id", F.coalesce(_in_part(10), F.lit(False)).alias("held_out"), *scored.columns[1:])


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(page_id, host, path, rule, verdict): which crawled pages the rules and the list of URLs block."""
    pages = _table(spark, tables_dir, "pages")
    listed = url_filter.urls_of_hosts(pages, BLOCKED_HOSTS).union(url_filter.urls_of_thin_pages(pages, THIN_PAGE))
    return url_filter.judge_urls(pages.select("page_id", "url"), URL_RULES, listed).drop("url")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents' token ids in rows of 2048, with the places of each document."""
    return packing.pack_texts(_table(spark, tables_dir, "documents"), _tokenizer("word_bpe_49k.json"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which of the fewest sequences of 4096 tokens each piece of each document lies in, with a checksum of its ids."""
    packed = sequence_packing.pack_sequences(_table(spark, tables_dir, "documents"), _tokenizer("word_bpe_49k.json"))
    return packed.select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset"
    )


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each embedding's first 32 whitened components, one a row, from its entries in steps of 1/64."""
    entries = F.transform("embedding", lambda x: x.cast("double"))
    finite = F.forall(entries, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    steps = F.transform(entries, lambda x: F.floor(x * 64) + 1_000_000)
    vectors = _table(spark, tables_dir, "embeddings").where(finite).select("vec_id", steps.alias("steps"))
    whitened = whitening.whiten(vectors, "steps")
    by_component = F.posexplode(F.arrays_zip("whitened", "explained")).alias("place", "of")
    return whitened.select("*", by_component).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        "n",
        F.col("deviation").try_cast("long").alias("deviation"),  # null where 64 bits don't hold it
        "of.whitened",
        "of.explained",
        "identity_error",
    )


def tokenizer_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How two tokenizers' tokens of each document correspond, with a digest of the aligned groups."""
    docs = _table(spark, tables_dir, "documents")
    files = _tokenizer("byte_bpe_50k.tiktoken"), _tokenizer("piece_bpe_32k.model")
    aligned = alignment.align_texts(docs, *files, digest=True)
    return aligned.withColumnRenamed("groups", "groups_sha256")


def near_duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(doc_id, class_id, n_links): each document's class of near duplicates and how many texts it links to."""
    found = jaccard.near_duplicates(_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "class_id", "n_links")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's quality statistics and whether the rules keep it."""
    return quality.quality_report(_table(spark, tables_dir, "documents"))


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256): digests by which to compare encodings."""
    encoded = bpe.encode_texts(_table(spark, tables_dir, "documents"), _tokenizer("word_bpe_49k.json"))
    return encoded.select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def secrets_by_document(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's secrets: counts of the known kinds, their digest, and all spans as kind:start:end."""

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(order: int) -> Column:
        of_kind = F.filter("secret_spans", lambda s: s["order"] == order)
        return F.size(of_kind).cast("long").alias(f"n_{secret_scan.BASE_KINDS[order]}")

    known = F.filter("secret_spans", lambda s: s["order"] < len(secret_scan.BASE_KINDS))
    scanned = secret_scan.scan_secrets(_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return scanned.select(
        "doc_id",
        *(count(order) for order in range(len(secret_scan.BASE_KINDS))),
        F.sha2(listed(known), 256).alias("base_sha256"),
        listed(F.col("secret_spans")).alias("spans"),
    )


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's words in benchmark passages, the benchmark items found, and whether it is contaminated."""
    found = decontamination.find_items(
        _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark")
    )
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        decontamination.contaminated().alias("contaminated"),
        F.size("near_item_ids").cast("long").alias("n_near_items"),
    )
