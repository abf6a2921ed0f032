"""Write rows as unquoted delimited text lines.

The text writer is used rather than the CSV writer: it neither quotes fields
that contain the separator nor trims spaces.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def delimited_line(columns: Sequence[str], sep: str = "\t") -> Column:
    """The columns as text joined by ``sep``; NULL becomes an empty field.

    ``concat_ws`` alone would skip NULLs and shift the later fields.
    """
    return F.concat_ws(sep, *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in columns])


def write_delimited(
    df: DataFrame,
    path: str,
    columns: Sequence[str] | None = None,
    sep: str = "\t",
    mode: str = "error",
    order_by: Sequence[Column | str] | None = None,
) -> None:
    """Write one line per row; ``mode="error"`` refuses an existing folder.

    With ``order_by`` the rows are range-partitioned and sorted, so reading
    the part files in name order gives that order.
    """
    cols = list(columns or df.columns)
    out = df.orderBy(*order_by) if order_by else df
    out.select(delimited_line(cols, sep).alias("value")).write.mode(mode).option(
        "lineSep", "\n"
    ).text(path)


def write_routed(
    df: DataFrame,
    path: str,
    bucket: str,
    columns: Sequence[str],
    order_by: Sequence[Column | str] = (),
    sep: str = "\t",
    mode: str = "error",
) -> None:
    """Write each bucket into its own folder ``<bucket>=<value>``, each sorted.

    Sorting by the bucket first and then ``order_by`` puts every task's rows in
    one contiguous range, which the partitioned writer keeps without a second
    sort, so each folder's part files read in name order are in order.  An
    empty bucket gets no folder.
    """
    (
        df.orderBy(F.col(bucket), *order_by)
        .select(F.col(bucket), delimited_line(columns, sep).alias("value"))
        .write.mode(mode)
        .partitionBy(bucket)
        .option("lineSep", "\n")
        .text(path)
    )


def ingest_text(spark, source: str, target: str, fmt: str = "parquet", mode: str = "error") -> None:
    """Load every line of the text files under ``source`` into a table at ``target``.

    A distributed load: lines, not bytes or file names, are preserved, and
    each task writes its own share.
    """
    lines = spark.read.option("lineSep", "\n").text(source).withColumnRenamed("value", "line")
    lines.write.mode(mode).format(fmt).save(target)
