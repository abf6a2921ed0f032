"""Benchmark passages inside training texts, by a positional inverted index.

The index stores where in the training texts each test term stands: one posting
(text, position, term) a token.  A test item's rarest terms are looked up
first.  Subtracting a term's offset in the item from its position gives the
place where the item would begin; only places on which the rarest terms of a
window agree go on to a comparison word by word.  So common words cost an entry
in the index and no more.

Words are runs of digits, letters and non-ASCII characters, with A to Z in
lower case.  A window is ``WINDOW`` successive words of an item, or the whole
item if it has fewer.  Each word of a text inside an occurrence of a window is
hit.  Null texts have no words; repeated rows get one result each.

Everything here is DataFrame operations.  Terms, windows and postings are
joined on hashed keys, and a side is broadcast only after a check of its size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skein.storage import scratch_folder

WINDOW = 13
#: So many of a window's rarest terms are looked up.
RAREST = 3
#: Proximity: so many words may a rare term stand from its place.
SLACK = 5
#: Tables of single terms are broadcast up to this size, and joined by a shuffle beyond it.
BROADCAST_ROWS = 200_000

SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Marks the end of a text in the index: its position is the number of words.
_END = " "


def _lower(word: Column) -> Column:
    """A to Z in lower case; other letters stay."""
    return F.when(F.lower(word) == word, word).otherwise(F.translate(word, _UPPER, _UPPER.lower()))


def _raw_words(text: Column) -> Column:
    return F.filter(F.split(F.coalesce(text, F.lit("")), SEPARATORS), lambda word: word != "")


def words(text: Column) -> Column:
    return F.transform(_raw_words(text), _lower)


def _small(table: DataFrame) -> DataFrame:
    """``table``, marked for a broadcast if it has at most ``BROADCAST_ROWS`` rows."""
    return F.broadcast(table) if table.count() <= BROADCAST_ROWS else table


def _text_key() -> Column:
    return F.xxhash64("doc_id", "text").alias("text_key")


def test_items(tests: DataFrame) -> DataFrame:
    """(item, terms, item_ids): distinct word sequences of (item_id, text) rows, with their ids."""
    terms = words(F.col("text"))
    return (
        tests.select("item_id", terms.alias("terms"))
        .where(F.size("terms") > 0)
        .groupBy("terms")
        .agg(F.collect_set(F.col("item_id").cast("string")).alias("item_ids"))
        .select(F.xxhash64("terms").alias("item"), "terms", "item_ids")
    )


def store_postings(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The positional index over ``docs`` (doc_id, text) for the terms of ``items``.

    (text_key, doc_id, position, term), written once below the session's
    checkpoint folder and read back.
    """
    end = items.sparkSession.createDataFrame([(_END,)], "term STRING")
    terms = _small(items.select(F.explode("terms").alias("term")).distinct().union(end).checkpoint())
    tokens = docs.select(
        _text_key(), "doc_id", F.posexplode(F.concat(_raw_words(F.col("text")), F.array(F.lit(_END))))
    ).select("text_key", "doc_id", F.col("pos").alias("position"), _lower(F.col("col")).alias("term"))
    path = scratch_folder(docs.sparkSession, "postings")
    tokens.join(terms, "term").write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def rare_places(items: DataFrame, postings: DataFrame) -> DataFrame:
    """(item, n_terms, offset, term): the rarest terms of each window, once an item."""
    frequency = postings.groupBy("term").count()
    windows = items.select(
        "item",
        F.size("terms").alias("n_terms"),
        "terms",
        F.explode(F.sequence(F.lit(0), F.greatest(F.size("terms") - WINDOW, F.lit(0)))).alias("begin"),
    )
    places = windows.select(
        "item", "n_terms", "begin", F.posexplode(F.slice("terms", F.col("begin") + 1, WINDOW)).alias("at", "term")
    ).join(frequency, "term", "left")
    rank = F.row_number().over(
        Window.partitionBy("item", "begin").orderBy(F.coalesce("count", F.lit(0)), "at")
    )
    return (
        places.withColumn("rank", rank)
        .where(F.col("rank") <= RAREST)
        .select("item", "n_terms", (F.col("begin") + F.col("at")).alias("offset"), "term")
        .distinct()
    )


def find_items(docs: DataFrame, tests: DataFrame) -> DataFrame:
    """For each row of ``docs`` (doc_id, text): what it shares with ``tests`` (item_id, text).

    - ``n_words``: words of the text; ``n_hit``: those inside a window's occurrence
    - ``item_ids``: sorted ids of the items with an occurring window
    - ``near_item_ids``: sorted ids of the items whose rarest terms stand within
      ``SLACK`` words of their places, exact occurrences included
    - ``text_key``: a hash of doc_id and text
    """
    items = test_items(tests).checkpoint()
    postings = store_postings(docs.select("doc_id", "text"), items)
    found = (
        postings.join(_small(rare_places(items, postings).checkpoint()), "term")
        .select("text_key", "item", "n_terms", "offset", (F.col("position") - F.col("offset")).alias("begin"))
        .checkpoint()
    )
    needed = F.least("n_terms", F.lit(RAREST))
    agreed = (
        found.groupBy("text_key", "item", "n_terms", "begin")
        .agg(F.count_distinct("offset").alias("n_rare"))
        .where(F.col("n_rare") >= needed)
    ).checkpoint()
    # A place lies in two bands of SLACK words each, so places within SLACK share one.
    band = F.floor(F.col("begin") / SLACK)
    near = (
        found.withColumn("band", F.explode(F.array(band, band + 1)))
        .groupBy("text_key", "item", "n_terms", "band")
        .agg(F.count_distinct("offset").alias("n_rare"))
        .where(F.col("n_rare") >= needed)
        .join(items.select("item", "item_ids"), "item")
        .groupBy("text_key")
        .agg(F.array_sort(F.array_distinct(F.flatten(F.collect_set("item_ids")))).alias("near_item_ids"))
    )
    # All terms of a short item have been looked up, so its places need no comparison.
    short = agreed.where(F.col("n_terms") <= RAREST).select(
        "text_key", "item", F.sequence("begin", F.col("begin") + F.col("n_terms") - 1).alias("hits")
    )
    hits = (
        _compared(docs, items, agreed.where(F.col("n_terms") > RAREST))
        .union(short)
        .join(items.select("item", "item_ids"), "item")
        .groupBy("text_key")
        .agg(
            F.size(F.array_distinct(F.flatten(F.collect_list("hits")))).cast("long").alias("n_hit"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_set("item_ids")))).alias("item_ids"),
        )
    )
    none = F.array().cast("array<string>")
    return (
        postings.where(F.col("term") == _END)
        .select("text_key", "doc_id", F.col("position").cast("long").alias("n_words"))
        .join(hits, "text_key", "left")
        .join(near, "text_key", "left")
        .select(
            "text_key",
            "doc_id",
            "n_words",
            F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
            F.coalesce("item_ids", none).alias("item_ids"),
            F.coalesce("near_item_ids", none).alias("near_item_ids"),
        )
    )


def _compared(docs: DataFrame, items: DataFrame, places: DataFrame) -> DataFrame:
    """(text_key, item, hits): positions inside windows that occur where ``places`` say."""
    texts = docs.select(_text_key(), "text").join(places.select("text_key").distinct(), "text_key", "left_semi")
    both = (
        texts.dropDuplicates(["text_key"])
        .select("text_key", words(F.col("text")).alias("words"))
        .join(places, "text_key")
        .join(items.select("item", "terms"), "item")
    )
    size = F.least("n_terms", F.lit(WINDOW))
    starts = F.filter(
        F.sequence(F.greatest(-F.col("begin"), F.lit(0)), F.greatest(-F.col("begin"), F.col("n_terms") - size)),
        lambda i: (i <= F.col("n_terms") - size)
        & (F.slice("words", F.col("begin") + i + 1, size) == F.slice("terms", i + 1, size)),
    )
    hits = F.array_distinct(
        F.flatten(F.transform(starts, lambda i: F.sequence(F.col("begin") + i, F.col("begin") + i + size - 1)))
    )
    return both.select("text_key", "item", hits.alias("hits")).where(F.size("hits") > 0)


def contaminated() -> Column:
    """At least a twentieth of a text's words is hit."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))


def drop_contaminated(docs: DataFrame, tests: DataFrame) -> DataFrame:
    """The rows of ``docs`` that aren't contaminated, with all their columns."""
    bad = find_items(docs, tests).where(contaminated()).select(F.col("text_key").alias("__text_key")).distinct()
    keyed = docs.withColumn("__text_key", _text_key())
    return keyed.join(bad, "__text_key", "left_anti").select(*docs.columns)
