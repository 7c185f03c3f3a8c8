"""Named input tables stored as Parquet under one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def read_outlines(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Region outline vertices (long, lat, group, order, region, subregion).

    CSV files need a header; columns are cast by name to the outline layout,
    so a file with extra or reordered columns still reads correctly.
    """
    from pyspark.sql import functions as F

    from ..schemas import OUTLINE_SCHEMA

    reader = spark.read.option("header", True) if fmt == "csv" else spark.read
    raw = reader.format(fmt).load(path)
    present = set(raw.columns)
    return raw.select(*[(F.col(f"`{f.name}`").try_cast(f.dataType) if f.name in present
                         else F.lit(None).cast(f.dataType)).alias(f.name) for f in OUTLINE_SCHEMA.fields])
