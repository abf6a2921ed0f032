"""Small tables for the tests; all texts and credentials in these tests are made up."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id LONG, text STRING, lang STRING, source STRING, n_chars LONG"


def documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Documents numbered from 0, with nulls in the columns that no operator needs."""
    rows = [(i, text, None, None, None if text is None else len(text)) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def saved(spark: SparkSession, folder, **tables: DataFrame) -> str:
    for name, table in tables.items():
        table.write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def by_id(df: DataFrame) -> dict:
    return {row.doc_id: row for row in df.collect()}
