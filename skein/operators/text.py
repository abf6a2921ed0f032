"""Word frequencies over free text."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skein.functions.text import initial_bucket, tokens
from skein.storage import checkpoint_root

#: Words that heavy_hitters tracks for each one that it may report.
TRACKED = 32
#: Sketches that its last tasks merge.
SKETCHES = 32
#: Text, with paths, that one task of inverted_index counts.
TASK_BYTES = 8 << 20
#: keywords and phrases broadcast the words with over one in so many rows; there are fewer of them.
COMMON_WORDS = 100_000


def tokenize(df: DataFrame, text: str = "line", keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per token occurrence: ``keep`` columns, ``token_no`` and ``word``.

    ``token_no`` counts from 1 within each input row.  Blank and
    whitespace-only text gives no rows.
    """
    return df.select(
        *keep, F.posexplode(tokens(F.col(text))).alias("token_no", "word")
    ).withColumn("token_no", (F.col("token_no") + 1).cast("int"))


def word_count(df: DataFrame, text: str = "line") -> DataFrame:
    """``(word, n)``: occurrences of each distinct token over all rows.

    Tokens are counted in a partial aggregate before the shuffle, so a very
    common word never gathers its occurrences in one task.
    """
    words = df.select(F.explode(tokens(F.col(text))).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def inverted_index(df: DataFrame, text: str = "line") -> DataFrame:
    """``(word, path, n, first_offset)``: the files that hold each word; copies of a line count once.

    Lines go to tasks by file, large files ``TASK_BYTES`` at a time, so words are counted
    where the lines meet, and only those of large files are shuffled again.  The number of
    tasks follows the amount of text, so their memory doesn't grow with it.  The counts
    are stored below the checkpoint folder, so the result may be read repeatedly.
    """
    checkpoint_root(df.sparkSession)
    size = df.agg(F.sum(F.octet_length(text) + F.octet_length("path"))).first()[0] or 0
    block = F.floor(F.col("offset") / TASK_BYTES).alias("__block")
    # Fewer files than there are tasks, more or less, so every task may hold their paths.
    large = F.broadcast(df.where(F.col("offset") >= TASK_BYTES).select("path").distinct().checkpoint())
    count, first = F.count(F.lit(1)).alias("n"), F.min("offset").alias("first_offset")
    counted = (
        df.select("path", block, "offset", F.col(text).alias("__text"))
        .repartition(size // TASK_BYTES + 1, "path", "__block")
        .distinct()
        .select("path", "__block", "offset", F.explode(tokens(F.col("__text"))).alias("word"))
        .groupBy("path", "__block", "word")
        .agg(count, first)
        .checkpoint()
    )
    columns = ["word", "path", "n", "first_offset"]
    merged = (
        counted.join(large, "path", "left_semi")
        .groupBy("word", "path")
        .agg(F.sum("n").alias("n"), F.min("first_offset").alias("first_offset"))
    )
    return counted.join(large, "path", "left_anti").select(columns).union(merged.select(columns))


def keywords(df: DataFrame, text: str = "line", k: int = 10) -> DataFrame:
    """``(path, word, n, files, score, rank)``: up to ``k`` words a file that are frequent there and rare elsewhere.

    ``score`` is ``n`` times the logarithm of all files over those with the word
    (``files``), to 6 decimals; ties go by word.  Words that every file holds score
    0 and are left out.  Most rows have one of a bounded number of common words, whose
    ``files`` are broadcast.  So they stay with the other words of their file, and the
    rank filter right after the window trims them there; only rare words are shuffled.
    """
    index = inverted_index(df, text).drop("first_offset")
    spread = index.groupBy("word").agg(F.count(F.lit(1)).alias("files")).checkpoint()
    total, rows = index.select("path").distinct().count(), spread.agg(F.sum("files")).first()[0] or 0
    is_common = F.col("files") * COMMON_WORDS > rows
    common = F.broadcast(spread.where(is_common))
    rare = index.join(common, "word", "left_anti").join(spread.where(~is_common), "word")
    best_first = Window.partitionBy("path").orderBy(F.desc("score"), "word")
    return (
        index.join(common, "word")
        .unionByName(rare)
        .where(F.col("files") < total)
        .withColumn("score", F.round(F.col("n") * F.log(F.lit(total) / F.col("files")), 6))
        .where(F.col("score") > 0)
        .withColumn("rank", F.row_number().over(best_first))
        .where(F.col("rank") <= k)
        .select("path", "word", "n", "files", "score", "rank")
    )


def phrases(df: DataFrame, text: str = "line") -> DataFrame:
    """``(first_word, second_word, n, lift)``: how often a word follows another on a line.

    ``lift`` says how many times more often than if words followed each other by
    chance.  Pairs are counted in a partial aggregate, and all other counts come
    from the pair counts, not from the text.  Most pairs have common words, whose
    counts are broadcast, so only pairs with a rare word are shuffled again.
    """
    checkpoint_root(df.sparkSession)
    # A one-element array names the tokens, so that they are found once a line.
    neighbours = F.transform(
        F.array(tokens(F.col(text))),
        lambda words: F.arrays_zip(
            F.slice(words, 1, F.greatest(F.size(words) - 1, F.lit(0))).alias("first_word"),
            F.slice(words, 2, F.size(words)).alias("second_word"),
        ),
    )
    counted = (
        df.select(F.inline(F.flatten(neighbours)).alias("first_word", "second_word"))
        .groupBy("first_word", "second_word")
        .agg(F.count(F.lit(1)).alias("n"))
        .checkpoint()  # read repeatedly
    )
    total, rows = counted.agg(F.sum("n"), F.count(F.lit(1))).first()
    pairs = counted
    for word, name in (("first_word", "__before"), ("second_word", "__after")):
        counts = counted.groupBy(word).agg(F.sum("n").cast("double").alias(name), F.count(F.lit(1)).alias("__rows"))
        pairs = _join_words(pairs, counts.checkpoint(), word, rows)
    return (
        pairs.withColumn("lift", F.col("n") * F.lit(float(total or 0)) / (F.col("__before") * F.col("__after")))
        .select("first_word", "second_word", "n", "lift")
    )


def _join_words(pairs: DataFrame, words: DataFrame, word: str, rows: int) -> DataFrame:
    """``pairs`` joined with ``words``, which has each ``word`` once and says in ``__rows`` how many pairs have it.

    Words with over one in ``COMMON_WORDS`` of all ``rows`` are broadcast, so their pairs stay in place.
    """
    is_common = F.col("__rows") * COMMON_WORDS > rows
    common = F.broadcast(words.where(is_common).drop("__rows"))
    rare = words.where(~is_common).drop("__rows")
    return pairs.join(common, word).unionByName(pairs.join(common, word, "left_anti").join(rare, word))


def route_by_initial(df: DataFrame, word: str = "word", pivot: str = "J") -> DataFrame:
    """Add ``bucket``: 0 when the first character sorts after ``pivot``, else 1."""
    return df.withColumn("bucket", initial_bucket(F.col(word), pivot))


def word_report(df: DataFrame, text: str = "line", pivot: str = "J") -> DataFrame:
    """``(bucket, word, n)``: the word counts split in two by first character."""
    counted = route_by_initial(word_count(df, text), "word", pivot)
    return counted.select("bucket", "word", "n")


def heavy_hitters(df: DataFrame, text: str = "line", support: int = 2000) -> DataFrame:
    """``(word, n_est)``: the words making up a large share of all tokens, estimated.

    Every word with at least ``2 N / support`` occurrences is reported and none
    below ``N / support`` (N the token total).  A frequent-items sketch per task
    tracks a fixed number of words, so neither memory nor the shuffle follows
    the vocabulary.  Sketches merge in a tree: those of all tasks into
    ``SKETCHES`` squared, then into ``SKETCHES``, then into one, so the last task reads as
    many however many tasks there are.  Estimates are off by at most 3.5 N over the size
    of a sketch's table, less than ``N / (10 * support)`` with ``TRACKED`` words per reported
    one; the cut at ``1.5 N / support`` therefore keeps both promises.
    """
    tracked = TRACKED * support
    words = df.select(
        F.explode(tokens(F.col(text))).alias("word"),
        (F.spark_partition_id() % SKETCHES**2).alias("task"),
    )
    count = F.count(F.lit(1)).alias("total")
    sketches = words.groupBy("task").agg(F.expr(f"approx_top_k_accumulate(word, {tracked})").alias("sketch"), count)
    merged = F.expr(f"approx_top_k_combine(sketch, {tracked})").alias("sketch"), F.sum("total").alias("total")
    return (
        sketches.groupBy((F.col("task") % SKETCHES).alias("task"))
        .agg(*merged)
        .groupBy(F.lit("all"))  # no group, and so no row, without any words
        .agg(*merged)
        .select("total", F.inline(F.expr(f"approx_top_k_estimate(sketch, {support})")))
        .where(F.col("count") * (2 * support) >= F.col("total") * 3)
        .select(F.col("item").alias("word"), F.col("count").alias("n_est"))
    )
