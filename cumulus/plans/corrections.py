"""Corrected series merged into the stored cumulative tables, and the charts that change by it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.reshape import series_tasks
from ..schemas import WIDE_ID_COLUMNS
from ..sources.file_texts import wide_table
from ..sources.wide import date_columns
from .charts import publish_chart_data, write_chart_data
from .trends import DEFAULT_CUTOFF, JURISDICTION, chart_calendars, drawn_series, jurisdiction_series, series_trends


def corrected_table(wide: DataFrame, files: DataFrame) -> DataFrame:
    """A wide table with the counts of correcting CSV files, which all have the same date columns.

    A record replaces the counts of the row with its UID, missing ones too, on the files'
    dates; names stay as stored.  A record with an unknown UID becomes a new row.  Of several
    records for a UID the last one of the file with the highest ``file_id`` counts.
    """
    sent = wide_table(files, keep=["file_id", "record"])
    last = (sent.groupBy("UID").agg(F.max_by(F.struct(*sent.columns), F.struct("file_id", "record")).alias("new"))
            .select(F.col("UID").alias("_uid"), "new"))
    corrected = {name for name, _ in date_columns(sent)}
    joined = wide.join(last, F.col("UID") == F.col("_uid"), "full_outer")

    def column(name: str) -> str:
        if name in corrected:
            return f"IF(_uid IS NULL, `{name}`, new.`{name}`) AS `{name}`"
        return f"IF(UID IS NULL, new.`{name}`, `{name}`) AS `{name}`" if name in WIDE_ID_COLUMNS else f"`{name}`"

    added = sorted(corrected - set(wide.columns))
    return joined.selectExpr(*map(column, wide.columns), *(f"new.`{name}` AS `{name}`" for name in added))


def mark_changed_charts(before: DataFrame, after: DataFrame) -> DataFrame:
    """The jurisdiction series ``after`` with the column ``changed``: whether a chart is new or has other counts than ``before``.

    Each chart is one row, so it is compared whole.  Dates that only ``after`` has make its arrays longer.
    """
    old = before.select(*(F.col(k).alias(f"_{k}") for k in JURISDICTION), F.struct("daily", "total").alias("_counts"))
    joined = after.join(old, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in JURISDICTION], "left")
    return joined.select(*after.columns, (~F.col("_counts").eqNullSafe(F.struct("daily", "total"))).alias("changed"))


def republish_corrected_charts(spark: SparkSession, cases: DataFrame, deaths: DataFrame, files: DataFrame, root: str,
                               cutoff: dt.date = DEFAULT_CUTOFF) -> DataFrame:
    """Publish the charts of both tables, merge the corrections, and replace the charts that change.

    The corrected tables are stored as ``confirmed_wide`` and ``deaths_wide`` under ``root``.
    Returns the changed charts, each whole.
    """
    publish_chart_data(spark, cases, deaths, f"{root}/series", cutoff)
    tables = []
    for measure, wide in (("confirmed", cases), ("deaths", deaths)):
        path = f"{root}/{measure}_wide"
        corrected_table(wide, files.filter(F.col("measure") == measure)).write.mode("overwrite").parquet(path)
        tables.append(spark.read.parquet(path))
    calendars = chart_calendars(*tables, cutoff)
    before, after = (drawn_series(jurisdiction_series(*wide), chart_calendars(*wide, cutoff)) for wide in ((cases, deaths), tables))
    mark_changed_charts(before, after).write.mode("overwrite").parquet(f"{root}/revised")
    revised = spark.read.parquet(f"{root}/revised")
    changed = revised.filter("changed").drop("changed")
    # Series are stored by measure, level and state, so a folder is written anew if any of its charts changed.
    folders = changed.select("measure", "level", F.col("state").alias("_state")).distinct().withColumnsRenamed(
        {"measure": "_measure", "level": "_level"})
    touched = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in ("measure", "level", "state")]
    rewritten = revised.drop("changed").join(folders, touched, "left_semi").repartitionByRange(series_tasks(revised), *JURISDICTION)
    write_chart_data(series_trends(rewritten, calendars), f"{root}/series")
    return series_trends(changed, calendars)
