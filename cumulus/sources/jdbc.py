"""Fact tables held in a relational database, over JDBC.

Appends are batched (``batchsize``).  A JDBC append is not atomic, so a
retried load first deletes the dates it is about to write.  Spark has no
portable way to run a DELETE, so callers pass a callable that runs it with
their own database connection.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def read_jdbc(spark: SparkSession, url: str, table_or_query: str, properties: dict[str, str],
              is_query: bool = False) -> DataFrame:
    """A table, or a query run in the database (aggregates are pushed down that way)."""
    reader = spark.read.format("jdbc").option("url", url).options(**properties)
    key = "query" if is_query else "dbtable"
    return reader.option(key, table_or_query).load()


def database_mark(spark: SparkSession, url: str, table: str, properties: dict[str, str],
                  column: str = "add_date") -> dt.date | None:
    """High-water mark computed by the database itself (one row comes back)."""
    row = read_jdbc(spark, url, f"SELECT max({column}) AS mark FROM {table}", properties, True).first()
    return row[0] if row else None


def append_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str],
                delete_days: Callable[[list[dt.date]], None] | None = None,
                batch_size: int = 10000) -> None:
    """Append fact rows, first deleting their ``add_date`` days when retrying.

    ``delete_days`` runs ``DELETE FROM <table> WHERE add_date IN (...)`` with
    the caller's connection; the list of days is small (one per file).
    """
    if delete_days is not None:
        days = [r[0] for r in df.select("add_date").distinct().collect()]
        if days:
            delete_days(days)
    (df.write.format("jdbc").mode("append").option("url", url).option("dbtable", table)
     .option("batchsize", batch_size).options(**properties).save())
