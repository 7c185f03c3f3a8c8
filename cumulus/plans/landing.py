"""Loads from a landing folder, run after run, where report files arrive late or corrected.

A run loads the days after the fact's mark whose files are there.  What each of many
runs finds due follows from one row per report date, its file's first arrival, so the
runs are worked out on that calendar and their files are then opened and written in one
job.  A nightly run on its own is :func:`cumulus.plans.loads.incremental_load`.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import file_date, report_file_names
from ..sources.file_texts import available_reports
from .loads import begin_run, end_run, stored_fact, write_days

LOG = ("run_date date, mark_before date, mark_after date, days_loaded bigint, rows_loaded bigint, missing_days bigint")


def load_schedule(arrivals: dict[dt.date, dt.datetime], runs: list[dt.datetime],
                  empty: Collection[tuple[dt.date, dt.datetime]] = ()) -> dict[dt.date, dt.datetime]:
    """Which run loads each report date.

    ``arrivals`` tells when a date's first file arrived.  A run takes the dates after the mark and
    not after its own day; ``empty`` holds dates and runs known to give no rows, which leave the
    mark where it is.
    """
    mark, loaded = dt.date.min, {}
    for run in runs:
        due = [d for d, arrived in arrivals.items()
               if mark < d <= run.date() and arrived <= run and (d, run) not in empty]
        loaded |= dict.fromkeys(due, run)
        mark = max(due, default=mark)
    return loaded


def load_log(loaded: dict[dt.date, dt.datetime], rows: dict[dt.date, int], runs: list[dt.datetime]) -> list[tuple]:
    """One row per run (see ``LOG``): the mark before and after, what was loaded, and dates passed without rows."""
    log, before = [], None
    for run in runs:
        days = [d for d, at in loaded.items() if at == run]
        after = max(days, default=before)
        missing = (after - before).days - 1 - len(set(days) - {after}) if before and days else 0
        log.append((run.date(), before, after, len(days), sum(rows[d] for d in days), missing))
        before = after
    return log


def run_landing_loads(spark: SparkSession, files: DataFrame, target: str, runs: list[dt.datetime],
                      fact_rows: Callable[[DataFrame], DataFrame], schema) -> DataFrame:
    """Load a fact as ``runs``, one after another, would, and return their log.

    ``files``: one feed's CSV files as text, of which only those due are opened; none if
    nothing is.  Later files for dates that a run loaded or passed are never loaded.  Readers
    see the fact once all runs are through.  The log is kept beside the fact.
    """
    # One row per report date.
    first = (files.groupBy("file_name").agg(F.min("file_time").alias("arrived"))
             .select(file_date(F.col("file_name")).alias("day"), "arrived").filter("day IS NOT NULL").collect())
    arrivals = {r.day: r.arrived for r in first}
    begin_run(spark, target, None)
    empty: set[tuple[dt.date, dt.datetime]] = set()
    while loaded := load_schedule(arrivals, runs, empty):
        names = dict(zip(report_file_names(list(loaded)), loaded.values()))
        wanted = spark.createDataFrame(list(names.items()), "file_name string, run_time timestamp_ntz")
        due = available_reports(files.filter(F.col("file_name").isin(list(names))), wanted)
        write_days(fact_rows(due), target, all_days=True)
        rows = dict(stored_fact(spark, target, schema).groupBy("add_date").count().collect())
        # A date without rows doesn't move the mark, so later runs may do more than was planned.
        without = {(day, run) for day, run in loaded.items() if day not in rows}
        if not without:
            break
        empty |= without
    log = spark.createDataFrame(load_log(loaded, rows if loaded else {}, runs), LOG)
    log.coalesce(1).write.mode("overwrite").parquet(f"{target}-log")
    end_run(spark, target, None)
    return spark.read.schema(log.schema).parquet(f"{target}-log")
