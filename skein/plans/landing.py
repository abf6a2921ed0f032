"""Landing-area bookkeeping and the load of all lines into one stored table."""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.functions.dates import utc_date
from skein.functions.text import tokens
from skein.operators import landing as ops
from skein.plans.sql_fragments import FRIENDS, PAIRS, READINGS, RECTS, with_
from skein.sources.landing import read_landing_area, read_lines
from skein.storage import scratch_folder


def duplicate_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(source, path, offset, copies)`` for lines delivered more than once."""
    return ops.duplicate_deliveries(read_landing_area(spark, tables_dir).select("source", "path", "offset"))


def landing_file_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(source, path, lines, size_bytes, first_landed_at, last_landed_at)`` per file."""
    return ops.file_inventory(read_landing_area(spark, tables_dir))


def landing_file_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(source, path, first_path)``: files that landed again under another name, so that they count once."""
    return ops.first_copies(read_landing_area(spark, tables_dir))


def landing_daily_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(source, day, files, lines, size_bytes, extra_copies)`` per table and UTC landing day.

    ``lines`` counts distinct (path, offset), ``size_bytes`` their UTF-8 bytes
    plus one line end each, ``files`` the distinct paths that received lines
    that day, and ``extra_copies`` the rows beyond the first copy of a line.
    Copies share their landing time, so they fall on the same day.  Three
    partial aggregates (per line, folding copies; per file; per day) rather
    than a distinct count, which would expand every row.
    """
    area = read_landing_area(spark, tables_dir).withColumn("day", utc_date(F.col("landed_at")))
    per_line = area.groupBy("source", "day", "path", "offset").agg(
        F.count(F.lit(1)).alias("__rows"),
        (F.max(F.octet_length("line")) + F.lit(1)).cast("long").alias("__bytes"),
    )
    per_file = per_line.groupBy("source", "day", "path").agg(
        F.count(F.lit(1)).alias("__lines"),
        F.sum("__bytes").alias("__bytes"),
        F.sum("__rows").alias("__rows"),
    )
    return per_file.groupBy("source", "day").agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("__lines").alias("lines"),
        F.sum("__bytes").alias("size_bytes"),
        (F.sum("__rows") - F.sum("__lines")).alias("extra_copies"),
    )


QUARANTINED = ("pair_lines", "rect_lines", "friend_lines", "reading_lines")


def quarantine_bad_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(source, path, offset, line)``: every line its table's parser rejects."""
    frames = {name: read_lines(spark, tables_dir, name) for name in QUARANTINED}
    return ops.quarantine(frames)


def rejection_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(source, reason, lines, example)``: how many lines each table rejects, and why."""
    return ops.rejection_reasons(quarantine_bad_lines(spark, tables_dir))


def write_quarantine(rejected: DataFrame, path: str, *sources: str) -> None:
    """Replace the rejected lines of ``sources`` in the quarantine table.

    Each source has its own folder, which is replaced even if no line was
    rejected, so the table never keeps lines of an earlier run.
    """
    for source in sources:
        own = rejected.where(F.col("source") == source).drop("source")
        own.write.mode("overwrite").parquet(f"{path.rstrip('/')}/source={source}")


STORED_COLUMNS = ("source", "path", "offset", "line", "landed_at")
#: Text, with paths, that one task of ingest_landing compares and writes to a folder.
TASK_BYTES = 64 << 20


def ingest_landing(area: DataFrame, table_path: str, through: dt.date | None = None) -> None:
    """Append the landing lines that the stored lines table at ``table_path`` lacks.

    The table is partitioned by ``source`` and ``land_date`` (UTC date of
    ``landed_at``).  A line is stored once for each (source, path, offset).
    Only the stored days between the first and the last in ``area`` are
    compared; copies of a line share their landing time and so their day.
    Stored lines are never changed or removed, whatever has left the landing
    area since.  Files from earlier days are stored when they arrive, and a run
    that stopped halfway is completed by the next one.  With ``through``, later
    days are left for another run.

    The text is shuffled once.  Lines go to tasks by source and day, busy days over
    several tasks, and there they meet the keys of the stored lines; the same task
    folds copies, leaves out what is stored and writes the rest.
    """
    spark = area.sparkSession
    dated = area.withColumn("land_date", utc_date(F.col("landed_at")))
    if through is not None:
        dated = dated.where(F.col("land_date") <= F.lit(through))
    size = F.sum(F.octet_length("line") + F.octet_length("path")).alias("size")
    days = dated.groupBy("source", "land_date").agg(size).collect()  # one row a source and day
    if not days:
        return
    parts = spark.createDataFrame(
        [(row.source, row.land_date, -(-row.size // TASK_BYTES)) for row in days],
        "source STRING, land_date DATE, __parts BIGINT",
    )
    lines = dated.select(*STORED_COLUMNS, "land_date", F.lit(False).alias("__stored"))
    stored = _stored_days(spark, table_path)
    if stored is not None:
        landed = [row.land_date for row in days]
        known = stored.where(F.col("land_date").between(F.lit(min(landed)), F.lit(max(landed))))
        keys = known.select("source", "path", "offset", "land_date", F.lit(True).alias("__stored"))
        lines = lines.unionByName(keys, allowMissingColumns=True)
    tasks = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")), -(-sum(row.size for row in days) // TASK_BYTES)
    )
    folder = ["source", "land_date", "__part"]
    part = F.pmod(F.xxhash64("path", "offset"), F.greatest(F.col("__parts"), F.lit(1))).alias("__part")
    (
        lines.join(F.broadcast(parts), ["source", "land_date"], "left")
        .select(*lines.columns, part)
        .repartition(tasks, *folder)
        .groupBy(*folder, "path", "offset")
        .agg(F.max("line").alias("line"), F.max("landed_at").alias("landed_at"), F.max("__stored").alias("__stored"))
        .where(~F.col("__stored"))
        .select(*STORED_COLUMNS, "land_date")
        .write.mode("append")
        .partitionBy("source", "land_date")
        .parquet(table_path)
    )


def _stored_days(spark: SparkSession, table_path: str) -> DataFrame | None:
    """The stored table with its partition columns, or None before the first load."""
    try:
        stored = spark.read.parquet(table_path)
    except AnalysisException as err:
        if err.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise
    return stored.withColumn("land_date", F.col("land_date").cast("date"))


def read_stored_lines(spark: SparkSession, table_path: str) -> DataFrame:
    """The stored lines table with its five columns (empty before the first load)."""
    stored = _stored_days(spark, table_path)
    if stored is None:
        schema = "source STRING, path STRING, offset BIGINT, line STRING, landed_at TIMESTAMP"
        return spark.createDataFrame([], schema)
    return stored.select(*STORED_COLUMNS)


def landing_ingest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the landing area in two runs, the first stopping half-way, and read it back."""
    area = read_landing_area(spark, tables_dir)
    table = scratch_folder(spark, "stored-lines")
    days = utc_date(F.col("landed_at"))
    first, last = area.agg(F.min(days), F.max(days)).first()
    if first is not None:
        ingest_landing(area, table, through=first + (last - first) / 2)
    ingest_landing(area, table)
    return read_stored_lines(spark, table)


def stored_lines_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(source, word, n)`` over the stored lines table, which holds each line once."""
    stored = landing_ingest_job(spark, tables_dir)
    words = stored.select("source", F.explode(tokens(F.col("line"))).alias("word"))
    return words.groupBy("source", "word").agg(F.count(F.lit(1)).alias("n"))


# DuckDB SQL over the landing tables (as views) stating what each query returns;
# the tests compare the queries with it.
_AREA = """
area AS (
  SELECT 'text_lines' AS source, * FROM text_lines
  UNION ALL SELECT 'pair_lines', * FROM pair_lines
  UNION ALL SELECT 'rect_lines', * FROM rect_lines
  UNION ALL SELECT 'friend_lines', * FROM friend_lines
  UNION ALL SELECT 'reading_lines', * FROM reading_lines)
"""
DUPLICATE_DELIVERIES_SQL = with_(_AREA) + """
SELECT source, path, "offset", count(*) AS copies FROM area
GROUP BY source, path, "offset" HAVING count(*) > 1
"""
LANDING_FILE_INVENTORY_SQL = with_(_AREA) + """
SELECT source, path, count(*) AS lines, CAST(sum(strlen(line) + 1) AS BIGINT) AS size_bytes,
       min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at
FROM (SELECT DISTINCT source, path, "offset", line, landed_at FROM area)
GROUP BY source, path
"""
LANDING_FILE_COPIES_SQL = with_(_AREA) + """
SELECT source, path, first(path) OVER (PARTITION BY source, lines ORDER BY landed_at, path) AS first_path
FROM (SELECT source, path, min(landed_at) AS landed_at, list(("offset", line) ORDER BY "offset") AS lines
      FROM (SELECT DISTINCT source, path, "offset", line, landed_at FROM area) GROUP BY source, path)
"""
LANDING_DAILY_VOLUME_SQL = with_(_AREA) + """
SELECT source, day, count(DISTINCT path) AS files, count(*) AS lines,
       CAST(sum(bytes) AS BIGINT) AS size_bytes, CAST(sum(rows) - count(*) AS BIGINT) AS extra_copies
FROM (SELECT source, CAST(timezone('UTC', landed_at) AS DATE) AS day, path, "offset",
             count(*) AS rows, max(strlen(line)) + 1 AS bytes
      FROM area GROUP BY 1, 2, 3, 4)
GROUP BY source, day
"""
REJECTION_REASONS_SQL = with_(PAIRS, RECTS, FRIENDS, READINGS).rstrip() + r""",
bad AS (
  SELECT 'pair_lines' AS source, line FROM pair_fields
    WHERE (path, "offset") NOT IN (SELECT (path, "offset") FROM pairs)
  UNION ALL SELECT 'rect_lines', line FROM rect_fields
    WHERE (path, "offset") NOT IN (SELECT (path, "offset") FROM rects)
  UNION ALL SELECT 'friend_lines', line FROM friend_fields
    WHERE (path, "offset") NOT IN (SELECT (path, "offset") FROM friends)
  UNION ALL SELECT 'reading_lines', line FROM reading_fields
    WHERE (path, "offset") NOT IN (SELECT (path, "offset") FROM readings)),
split AS (
  SELECT source, line,
    string_split(regexp_replace(line, CASE WHEN source = 'pair_lines' THEN ' +$' ELSE '\t+$' END, ''),
                 CASE WHEN source = 'pair_lines' THEN ' ' ELSE chr(9) END) AS fs
  FROM bad),
classified AS (
  SELECT source, line,
    CASE
      WHEN regexp_full_match(line, '[ \t]*') THEN 'blank'
      WHEN source = 'friend_lines' THEN 'field count'
      WHEN source IN ('pair_lines', 'rect_lines') THEN
        CASE WHEN len(fs) < 2 THEN 'field count'
             WHEN NOT regexp_full_match(fs[1], '[+-]?[0-9]+') OR NOT regexp_full_match(fs[2], '[+-]?[0-9]+')
               THEN 'not an integer'
             ELSE 'out of range' END
      ELSE
        CASE WHEN len(fs) <> 2 THEN 'field count'
             WHEN NOT regexp_matches(fs[1], '^ *[0-9]{1,4}-[0-9]{1,4}-[0-9]{1,4} +[0-9]{1,4}:[0-9]{1,4}:[0-9]{1,4}')
               THEN 'bad date'
             WHEN position('℃' IN fs[2]) = 0 THEN 'missing unit'
             WHEN NOT regexp_full_match(split_part(fs[2], '℃', 1), '[+-]?[0-9]+') THEN 'bad temperature'
             ELSE 'out of range' END
    END AS reason
  FROM split)
SELECT source, reason, count(*) AS lines, min(line) AS example FROM classified GROUP BY source, reason
"""
LANDING_INGEST_JOB_SQL = with_(_AREA) + """
SELECT DISTINCT source, path, "offset", line, landed_at FROM area
"""
STORED_LINES_WORD_COUNT_SQL = with_(_AREA) + r"""
SELECT source, word, count(*) AS n FROM (
  SELECT source, unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word
  FROM (SELECT DISTINCT source, path, "offset", line FROM area))
GROUP BY source, word
"""
QUARANTINE_BAD_LINES_SQL = with_(PAIRS, RECTS, FRIENDS, READINGS) + """
SELECT 'pair_lines' AS source, path, "offset", line FROM pair_fields
  WHERE (path, "offset") NOT IN (SELECT (path, "offset") FROM pairs)
UNION ALL SELECT 'rect_lines', path, "offset", line FROM rect_fields
  WHERE (path, "offset") NOT IN (SELECT (path, "offset") FROM rects)
UNION ALL SELECT 'friend_lines', path, "offset", line FROM friend_fields
  WHERE (path, "offset") NOT IN (SELECT (path, "offset") FROM friends)
UNION ALL SELECT 'reading_lines', path, "offset", line FROM reading_fields
  WHERE (path, "offset") NOT IN (SELECT (path, "offset") FROM readings)
"""
