"""Reading text, compressed text and SequenceFiles from a file system."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    ByteType,
    DoubleType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
)

from skein.functions.fields import fields_after_trimming, integer_field

# Suffixes whose codec the text reader applies by itself.
COMPRESSED_SUFFIXES = (".gz", ".bz2", ".deflate")
# Suffixes of files read as plain text; a file without a dot in its name is
# plain text too.
PLAIN_SUFFIXES = (".txt", ".text", ".log", ".csv", ".tsv")


def scan_lines(spark: SparkSession, path: str) -> DataFrame:
    """``(line)``: every line of a file or of all files in a folder.

    Lines end at LF only, so carriage returns, form feeds and vertical tabs
    inside a line stay, blank lines come back as empty strings, and a final
    LF adds no extra line.
    """
    return spark.read.option("lineSep", "\n").text(path).withColumnRenamed("value", "line")


def scan_delimited(
    spark: SparkSession, path: str, schema: StructType | str, sep: str = "\t", on_error: str = "fail"
) -> DataFrame:
    """Typed fields from delimited text lines, with ``line`` kept for reporting.

    Trailing separators are dropped, then the line is split at every single
    ``sep``; the first fields fill the schema's columns in order and further
    fields are ignored.  Integer columns accept an optional sign and ASCII
    digits only, within the column's range; string columns take the field as
    it is.  A line with too few fields or a bad number is invalid: it fails the
    read, or is left out with ``on_error="drop"``.
    """
    struct = schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
    # A one-element generator keeps the split from being copied into the
    # validity filter once per field (see skein.sources.parsers).
    split = F.struct(fields_after_trimming(F.col("line"), sep).alias("__fields"))
    lines = scan_lines(spark, path).select("*", F.inline(F.array(split)))
    fields = F.col("__fields")
    columns, checks = {}, [F.size(fields) >= len(struct.fields)]
    for i, field in enumerate(struct.fields):
        text = F.get(fields, i)
        if isinstance(field.dataType, (IntegerType, LongType, ShortType, ByteType)):
            value = integer_field(text, field.dataType.simpleString())
            checks.append(value.isNotNull())
        else:
            value = text.cast(field.dataType)
        columns[field.name] = value
    typed = lines.withColumns(columns).withColumn("__valid", reduce(lambda a, b: a & b, checks))
    if on_error == "fail":
        keep = F.when(F.col("__valid"), F.lit(True)).otherwise(
            F.raise_error(F.concat(F.lit("invalid delimited line: "), F.col("line")))
        )
        typed = typed.where(keep)
    elif on_error == "drop":
        typed = typed.where(F.coalesce(F.col("__valid"), F.lit(False)))
    else:
        raise ValueError(f"on_error must be 'drop' or 'fail', not {on_error!r}")
    return typed.select(*struct.fieldNames(), "line")


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """``(path, size_bytes, modified_at)`` for the files under ``path``.

    Only file metadata is read; the ``content`` column is pruned.
    """
    return (
        spark.read.format("binaryFile")
        .load(path)
        .select(
            "path",
            F.col("length").alias("size_bytes"),
            F.col("modificationTime").alias("modified_at"),
        )
    )


def _suffix_known() -> F.Column:
    name = F.lower(F.regexp_extract(F.col("path"), r"([^/]*)$", 1))
    known = F.lit(False)
    for suffix in COMPRESSED_SUFFIXES + PLAIN_SUFFIXES:
        known = known | name.endswith(suffix)
    return known | ~name.contains(".")


def scan_compressed(spark: SparkSession, path: str) -> DataFrame:
    """``(line)`` from text files, each decompressed by the codec its suffix names.

    ``.gz``, ``.bz2`` and ``.deflate`` files are decompressed; ``.txt``-like
    files and names without a suffix are read as they are.  Any other suffix
    names no codec this reader knows, so the whole read is refused with an
    error naming the file, rather than returning undecoded bytes as text.
    """
    unknown = list_files(spark, path).where(~_suffix_known()).select("path").limit(5).collect()
    if unknown:
        names = ", ".join(row.path for row in unknown)
        raise ValueError(f"no known compression codec for the suffix of: {names}")
    return scan_lines(spark, path)


def scan_sequence_file(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """``(record_key, record_value)`` from SequenceFiles.

    The key and value classes are taken from each file's header.  Without a
    ``schema`` the column types follow the first record: integers become
    BIGINT, text STRING, floating point DOUBLE, booleans BOOLEAN and bytes
    BINARY.
    """
    records = spark.sparkContext.sequenceFile(path)
    if schema is None:
        first = records.take(1)
        key_type, value_type = (
            (_spark_type(first[0][0]), _spark_type(first[0][1])) if first else (StringType(), StringType())
        )
        schema = StructType(
            [StructField("record_key", key_type), StructField("record_value", value_type)]
        )
    return spark.createDataFrame(records, schema)


def _spark_type(value: object):
    if isinstance(value, bool):
        return BooleanType()
    if isinstance(value, int):
        return LongType()
    if isinstance(value, float):
        return DoubleType()
    if isinstance(value, (bytes, bytearray)):
        return BinaryType()
    return StringType()
