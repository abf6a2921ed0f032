"""Word-frequency queries over the ``text_lines`` landing table.

Every query counts each (path, offset) once: repeated deliveries are removed
before tokens are counted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.functions.dates import utc_date
from skein.functions.text import tokens
from skein.operators.ordering import with_position
from skein.operators.text import heavy_hitters, inverted_index, keywords, phrases, tokenize, word_report
from skein.operators.text import word_count as count_words
from skein.plans.sql_fragments import TOKENS, with_
from skein.sources.landing import distinct_lines, read_lines
from skein.storage import scratch_folder

#: Rows of an index that one task sorts and writes.
INDEX_ROWS = 500_000


def text_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The distinct text lines."""
    return distinct_lines(read_lines(spark, tables_dir, "text_lines").select("path", "offset", "line"))


def tokenize_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(path, offset, token_no, word)``: one row per token occurrence."""
    return tokenize(text_lines(spark, tables_dir), "line", keep=("path", "offset"))


def word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(word, n)``: occurrences of each distinct token over all lines."""
    return count_words(text_lines(spark, tables_dir), "line")


def word_report_frame(lines: DataFrame) -> DataFrame:
    """``(bucket, word, n, pos)`` numbered by bucket, then word in byte order."""
    return with_position(word_report(lines, "line"), ["bucket", "word"])


def word_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The word counts split by first character and numbered in output order."""
    return word_report_frame(text_lines(spark, tables_dir))


def word_count_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(day, word, n)``: word counts per UTC landing day, each line counted once.

    These are the per-day batches that the incremental store merges; summed
    over days they give :func:`word_count`.  Copies share their landing time,
    so folding them within a day folds them everywhere.
    """
    lines = read_lines(spark, tables_dir, "text_lines").select(
        "path", "offset", "line", utc_date(F.col("landed_at")).alias("day")
    )
    words = distinct_lines(lines).select("day", F.explode(tokens(F.col("line"))).alias("word"))
    return words.groupBy("day", "word").agg(F.count(F.lit(1)).alias("n"))


def word_first_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(word, first_landed_at, first_day)``: when each distinct word first landed.

    A minimum does not depend on copies, so repeated deliveries are not
    removed; the minimum is taken partially before the shuffle.
    """
    lines = read_lines(spark, tables_dir, "text_lines")
    words = lines.select(F.explode(tokens(F.col("line"))).alias("word"), "landed_at")
    return (
        words.groupBy("word")
        .agg(F.min("landed_at").alias("first_landed_at"))
        .withColumn("first_day", utc_date(F.col("first_landed_at")))
    )


def store_index(lines: DataFrame, path: str) -> None:
    """Write ``(word, path, n, first_offset, pos)`` for the ``lines``, in ``pos`` order.

    A word's files come in the order of its occurrences there, most first.
    """
    order = ["word", F.desc("n"), "path"]
    with_position(inverted_index(lines), order, task_rows=INDEX_ROWS).write.mode("overwrite").parquet(path)


def files_with_word(spark: SparkSession, index_path: str, word: str) -> DataFrame:
    """One word's rows of a stored index.

    The index is sorted by word, so the scan skips all files and row groups
    whose range of words excludes this one.
    """
    return spark.read.parquet(index_path).where(F.col("word") == word).orderBy("pos")


def inverted_index_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(word, path, n, first_offset, pos)``: a stored search index over all text lines."""
    path = scratch_folder(spark, "inverted-index")
    store_index(read_lines(spark, tables_dir, "text_lines"), path)
    return spark.read.parquet(path)


def file_keywords_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(path, word, n, files, score, rank)``: ten words that tell each landed text file from the others."""
    return keywords(read_lines(spark, tables_dir, "text_lines"), "line", 10)


def phrase_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(first_word, second_word, n, lift)``: which words follow each other, and how much more than by chance."""
    return phrases(text_lines(spark, tables_dir), "line")


def approx_distinct_words(spark: SparkSession, tables_dir: str, rsd: float = 0.0125) -> DataFrame:
    """``(words, tokens)``: an estimate of distinct words and the exact token count.

    HyperLogLog++ sketches are merged after the shuffle, so no word list is
    ever gathered; ``rsd`` is the relative standard deviation of ``words``.
    The default gives 2^13 registers (a standard error near 1.2 %), so an
    error of 5 % lies more than four standard errors out, while the sketch
    stays half the size of the next precision step.
    """
    words = text_lines(spark, tables_dir).select(F.explode(tokens(F.col("line"))).alias("word"))
    return words.agg(
        F.approx_count_distinct("word", rsd).cast("long").alias("words"),
        F.count(F.lit(1)).alias("tokens"),
    )


def approx_top_words(spark: SparkSession, tables_dir: str, support: int = 2000) -> DataFrame:
    """``(word, n_est)``: words occurring at least ``N / support`` times, estimated.

    See :func:`skein.operators.text.heavy_hitters`; with the default support
    every word with at least N/1000 occurrences is reported, none below
    N/2000, and each estimate is within N/2000 of the true count.
    """
    return heavy_hitters(text_lines(spark, tables_dir), "line", support)


# DuckDB SQL over the landing tables (as views) stating what each query returns;
# the tests compare the queries with it.
TOKENIZE_LINES_SQL = with_(TOKENS) + "SELECT path, \"offset\", token_no, word FROM tokens"
WORD_COUNT_SQL = with_(TOKENS) + "SELECT word, n FROM word_counts"
WORD_COUNT_BY_DAY_SQL = with_(TOKENS).rstrip() + r""",
line_days AS (SELECT DISTINCT path, "offset", CAST(timezone('UTC', landed_at) AS DATE) AS day FROM text_lines)
SELECT day, word, count(*) AS n FROM tokens JOIN line_days USING (path, "offset") GROUP BY day, word
"""
INVERTED_INDEX_JOB_SQL = with_(TOKENS) + """
SELECT word, path, n, first_offset, row_number() OVER (ORDER BY word, n DESC, path) AS pos
FROM (SELECT word, path, count(*) AS n, min("offset") AS first_offset FROM tokens GROUP BY word, path)
"""
FILE_KEYWORDS_JOB_SQL = with_(TOKENS).rstrip() + """,
file_words AS (SELECT path, word, count(*) AS n FROM tokens GROUP BY path, word),
scored AS (
  SELECT path, word, n, count(*) OVER (PARTITION BY word) AS files,
         round(n * ln((SELECT count(DISTINCT path) FROM tokens) / count(*) OVER (PARTITION BY word)), 6) AS score
  FROM file_words)
SELECT path, word, n, files, score,
       CAST(row_number() OVER (PARTITION BY path ORDER BY score DESC, word) AS INTEGER) AS rank
FROM scored WHERE score > 0 QUALIFY rank <= 10
"""
PHRASE_JOB_SQL = with_(TOKENS).rstrip() + """,
pairs AS (
  SELECT a.word AS first_word, b.word AS second_word
  FROM tokens a JOIN tokens b ON a.path = b.path AND a."offset" = b."offset" AND b.token_no = a.token_no + 1),
counted AS (SELECT first_word, second_word, count(*) AS n FROM pairs GROUP BY ALL)
SELECT first_word, second_word, n,
       CAST(n AS DOUBLE) * (SELECT count(*) FROM pairs)
         / (sum(n) OVER (PARTITION BY first_word) * sum(n) OVER (PARTITION BY second_word)) AS lift
FROM counted
"""
WORD_FIRST_SEEN_SQL = r"""
SELECT word, min(landed_at) AS first_landed_at,
       CAST(timezone('UTC', min(landed_at)) AS DATE) AS first_day
FROM (SELECT unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word, landed_at FROM text_lines)
GROUP BY word
"""
WORD_COUNT_JOB_SQL = with_(TOKENS) + """
SELECT bucket, word, n, row_number() OVER (ORDER BY bucket, word) AS pos
FROM (SELECT CASE WHEN unicode(word) > 74 THEN 0 ELSE 1 END AS bucket, word, n FROM word_counts)
"""
