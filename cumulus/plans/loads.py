"""Incremental loading of dated report files into partitioned fact tables.

A report feed is a set of files named ``MM-dd-yyyy.csv``; the date in the name
is the report date (``add_date``).  Inputs here are *stacked* report rows: the
file's columns plus ``file_name`` and ``file_time`` (arrival time).

Facts are Parquet tables partitioned by ``add_date``.  Loads write with dynamic
partition overwrite, so each day is replaced whole: a rerun, a retry after a
failure, or a backfill never duplicates or half-writes a day.  The high-water
mark is ``max(add_date)``; a note beside the fact tells readers and the next run
if one broke off between two days.

Scans are filtered by file name rather than by the date in it, because names can
be pushed down to the stored table: a nightly run reads the row groups of the
pending days, not the whole feed.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.dates import days_due, file_date, report_file_name, report_file_names
from ..schemas import STATE_FACT_SCHEMA, US_REPORT_SCHEMA, WORLD_FACT_SCHEMA, WORLD_REPORT_SCHEMA
from ..sources.file_texts import report_rows

US = "US"

# State fact column <- report column, for the copied columns that keep NULL.
_STATE_TEXT = {"province_state": "Province_State", "country_region": "Country_Region",
               "iso3": "ISO3"}
# Numeric state fact columns <- report column; a missing value becomes 0.
_STATE_NUMERIC = {
    "lat": "Lat", "long": "Long_", "confirmed": "Confirmed", "deaths": "Deaths",
    "recovered": "Recovered", "active": "Active", "fips": "FIPS",
    "incident_rate": "Incident_Rate", "total_test_results": "Total_Test_Results",
    "people_hospitalized": "People_Hospitalized", "mortality_rate": "Case_Fatality_Ratio",
    "uid": "UID", "testing_rate": "Testing_Rate", "hospitalization_rate": "Hospitalization_Rate",
}


def with_report_date(reports: DataFrame) -> DataFrame:
    """Add ``add_date``, the date named by each row's file."""
    return reports.withColumn("add_date", file_date(F.col("file_name")))


def clean_state_rows(reports: DataFrame) -> DataFrame:
    """State fact rows from report rows: US rows only, conformed by name.

    Numeric columns with no value become 0; a missing update time becomes the
    report date at midnight.  Repeated rows stay repeated.
    """
    rows = reports if "add_date" in reports.columns else with_report_date(reports)
    rows = rows.filter(F.col("Country_Region") == F.lit(US))
    cols = []
    for field in STATE_FACT_SCHEMA.fields:
        name = field.name
        if name in _STATE_TEXT:
            col = F.col(_STATE_TEXT[name])
        elif name in _STATE_NUMERIC:
            col = F.coalesce(F.col(_STATE_NUMERIC[name]).cast(field.dataType), F.lit(0).cast(field.dataType))
        elif name == "last_update":
            col = F.coalesce(F.col("Last_Update").cast("timestamp_ntz"),
                             F.col("add_date").cast("timestamp_ntz"))
        else:
            col = F.col("add_date")
        cols.append(col.cast(field.dataType).alias(name))
    return rows.select(*cols)


def state_load_rejects(reports: DataFrame) -> DataFrame:
    """Report rows the state load leaves out, with the reason."""
    rows = with_report_date(reports).filter(
        F.col("Country_Region").isNull() | (F.col("Country_Region") != F.lit(US)) | F.col("add_date").isNull())
    reason = (F.when(F.col("Country_Region").isNull(), F.lit("no country"))
              .when(F.col("Country_Region") != F.lit(US), F.lit("not US")).otherwise(F.lit("no report date")))
    return rows.select("file_name", "add_date", reason.alias("reason"),
                       F.col("Province_State").alias("province_state"),
                       F.col("Country_Region").alias("country_region"),
                       F.col("FIPS").cast("int").alias("fips"), F.col("UID").cast("bigint").alias("uid"),
                       F.col("Confirmed").cast("bigint").alias("confirmed"))


def _measure_sum(col: str, nulls: str) -> Column:
    c = F.col(col).cast("bigint")
    if nulls == "fill":
        return F.sum(F.coalesce(c, F.lit(0).cast("bigint")))
    if nulls == "skip":
        return F.sum(c)
    if nulls == "propagate":
        return F.when(F.count(c) == F.count(F.lit(1)), F.sum(c))
    raise ValueError(f"unknown null rule {nulls!r}")


def country_totals(reports: DataFrame, nulls: str = "propagate") -> DataFrame:
    """World fact rows: one per report file and exact country name.

    ``nulls`` decides how a missing count enters the sum: "propagate" (one
    missing value makes the sum missing), "skip" (sum the values present), or
    "fill" (count it as 0).  A missing recovered total is then stored as 0.
    Rows with no country are dropped.  The aggregation is partial before the
    shuffle, so a country that dominates the feed moves as one row per task.
    """
    rows = reports if "add_date" in reports.columns else with_report_date(reports)
    sums = (rows.filter(F.col("Country_Region").isNotNull())
            .groupBy(F.col("add_date"), F.col("Country_Region").alias("country"))
            .agg(_measure_sum("Confirmed", nulls).alias("confirmed"),
                 _measure_sum("Deaths", nulls).alias("deaths"),
                 _measure_sum("Recovered", nulls).alias("recovered")))
    return sums.select("country", F.col("add_date").alias("last_update"),
                       F.col("confirmed").cast("bigint"), F.col("deaths").cast("bigint"),
                       F.coalesce(F.col("recovered"), F.lit(0)).cast("bigint").alias("recovered"),
                       "add_date")


def reports_of_days(reports: DataFrame, days: list[dt.date]) -> DataFrame:
    """The rows of the report files named after ``days``, with their ``add_date``."""
    return with_report_date(reports.filter(F.col("file_name").isin(report_file_names(days))))


def latest_report(reports: DataFrame, as_of: dt.date, counts: Column) -> DataFrame:
    """Rows of the latest report file, up to ``as_of``, that has any row for which ``counts`` holds.

    A first scan reads only the columns that tell the file; its name then filters the second.
    """
    day = (with_report_date(reports.filter(counts)).filter(F.col("add_date") <= F.lit(as_of))
           .agg(F.max("add_date")).first()[0])
    return reports_of_days(reports, [day] if day else [])


def stored_fact(spark: SparkSession, target: str, schema) -> DataFrame:
    """All rows stored at ``target``, those of an unfinished run too; none when nothing was written yet."""
    try:
        return spark.read.schema(schema).parquet(target)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


_NOTE = "mark date, unfinished boolean"


def _note(spark: SparkSession, target: str, mark: dt.date | None, unfinished: bool) -> None:
    """Note beside the fact from which mark a run loads, and whether it still does."""
    (spark.createDataFrame([(mark, unfinished)], _NOTE).coalesce(1)
     .write.mode("overwrite").parquet(f"{target}-unfinished"))


def begin_run(spark: SparkSession, target: str, mark: dt.date | None) -> None:
    """From now on, readers of the fact see no day after ``mark``."""
    _note(spark, target, mark, True)


def end_run(spark: SparkSession, target: str, mark: dt.date | None) -> None:
    """Show readers all days."""
    _note(spark, target, mark, False)


def read_fact(spark: SparkSession, target: str, schema) -> DataFrame:
    """The fact table at ``target``; empty when nothing was written yet.

    While a run writes its days, and after one that broke off, only the days up to the mark
    that it started from are shown.
    """
    fact = stored_fact(spark, target, schema)
    unfinished = stored_fact(spark, f"{target}-unfinished", _NOTE).filter("unfinished").first()
    return fact.filter(F.col("add_date") <= F.lit(unfinished["mark"]).cast("date")) if unfinished else fact


def high_water_mark(spark: SparkSession, target: str, schema) -> dt.date | None:
    """Latest ``add_date`` loaded into the fact by runs that finished (None when empty)."""
    return read_fact(spark, target, schema).agg(F.max("add_date")).first()[0]


def write_days(rows: DataFrame, target: str, all_days: bool = False) -> None:
    """Replace whole ``add_date`` partitions of the fact with ``rows``.

    Only the days present in ``rows`` are touched, unless ``all_days`` are to be replaced.  Rows are gathered by day, so a
    day is one file, and a day too large for one task is split over several.
    """
    (rows.hint("rebalance", "add_date").write
     .mode("overwrite").option("partitionOverwriteMode", "static" if all_days else "dynamic")
     .partitionBy("add_date").parquet(target))


def report_files(reports: DataFrame) -> DataFrame:
    """One row per report file: name, date, arrival (earliest time), row count."""
    return (reports.groupBy("file_name")
            .agg(F.min("file_time").alias("arrived"), F.count(F.lit(1)).alias("rows"))
            .withColumn("file_date", file_date(F.col("file_name"))))


@dataclass
class LoadRun:
    """What one incremental run saw and did."""
    mark_before: dt.date | None
    as_of: dt.date
    target: str


def incremental_load(spark: SparkSession, reports: DataFrame, target: str,
                     transform: Callable[[DataFrame], DataFrame], schema, as_of: dt.date,
                     start: dt.date | None = None, run_time: dt.datetime | None = None) -> LoadRun:
    """Load every report file dated after the fact's mark and not after ``as_of``.

    With an empty fact, loading begins at ``start`` or else at the earliest
    file.  ``run_time`` limits the run to files that had arrived by then.
    Files dated on or before the mark are never read again, so a rerun with
    the same ``as_of`` adds nothing; if not even the next day is due, the feed isn't
    looked at.  The mark is noted beside the fact while days are written, because they
    appear one after another: until the run ends, readers don't see them, and if it
    breaks off, the next one starts again at the noted mark, so no earlier day stays
    missing behind a later one.  All pending days load in one job.

    ``reports`` holds report rows, or one row per file if ``transform`` opens files.
    """
    mark = high_water_mark(spark, target, schema)
    before = mark or (start and start - dt.timedelta(1))
    if before is None:
        rows = with_report_date(reports).filter(F.col("add_date") <= F.lit(as_of))
    elif days := days_due(before, as_of):
        rows = reports_of_days(reports, days)
    else:
        return LoadRun(mark, as_of, target)
    if run_time is not None:
        arrived = report_files(rows).filter(F.col("arrived") <= F.lit(run_time))
        rows = rows.join(arrived.select("file_name"), "file_name", "left_semi")
    if rows.select("file_name").isEmpty():
        return LoadRun(mark, as_of, target)
    begin_run(spark, target, mark)
    write_days(transform(rows), target)
    end_run(spark, target, mark)
    return LoadRun(mark, as_of, target)


def load_state_reports(spark: SparkSession, reports: DataFrame, target: str, as_of: dt.date,
                       start: dt.date | None = None, run_time: dt.datetime | None = None) -> DataFrame:
    """Incrementally load US rows of state report files; returns the fact."""
    incremental_load(spark, reports, target, clean_state_rows, STATE_FACT_SCHEMA, as_of, start, run_time)
    return read_fact(spark, target, STATE_FACT_SCHEMA)


def load_world_reports(spark: SparkSession, reports: DataFrame, target: str, as_of: dt.date,
                       nulls: str = "propagate", start: dt.date | None = None,
                       run_time: dt.datetime | None = None) -> DataFrame:
    """Incrementally load country totals of world report files; returns the fact."""
    incremental_load(spark, reports, target, lambda r: country_totals(r, nulls),
                     WORLD_FACT_SCHEMA, as_of, start, run_time)
    return read_fact(spark, target, WORLD_FACT_SCHEMA)


def load_state_files(spark: SparkSession, files: DataFrame, target: str, as_of: dt.date) -> DataFrame:
    """Like :func:`load_state_reports`, from CSV files as text; only pending files are opened."""
    incremental_load(spark, files, target, lambda pending: clean_state_rows(report_rows(pending, US_REPORT_SCHEMA)),
                     STATE_FACT_SCHEMA, as_of)
    return read_fact(spark, target, STATE_FACT_SCHEMA)


def load_world_files(spark: SparkSession, files: DataFrame, target: str, as_of: dt.date) -> DataFrame:
    """Like :func:`load_world_reports`, from CSV files as text; a day's totals span all desks' files."""
    incremental_load(spark, files, target, lambda pending: country_totals(report_rows(pending, WORLD_REPORT_SCHEMA)),
                     WORLD_FACT_SCHEMA, as_of)
    return read_fact(spark, target, WORLD_FACT_SCHEMA)


def reload_days(reports: DataFrame, target: str, days: list[dt.date],
                transform: Callable[[DataFrame], DataFrame] = clean_state_rows) -> None:
    """Backfill: reload the named days from their files, replacing those days only.

    Days without a file are left as they are (absent stays absent).
    """
    write_days(transform(reports_of_days(reports, days)), target)


def simulate_daily_runs(files: DataFrame, first_run: dt.date, last_run: dt.date,
                        run_hour: int = 12) -> DataFrame:
    """Which files a once-a-day batch loader loads, without running it day by day.

    Input: one row per file with ``feed, file_name, file_date, arrived``.
    A run happens every day at ``run_hour`` from ``first_run`` to ``last_run``
    with ``as_of`` = that day, and loads every arrived file dated after the
    mark and not after ``as_of``.  A file's first chance is the run on
    ``max(first run after arrival, its date)``; it loads then if its date is
    after the mark left by earlier runs, otherwise never.  Because files that
    were skipped are never above the mark, that mark is simply the latest
    date among files whose first chance came earlier; a running maximum per
    feed (one row per file, bounded by the calendar) computes it.

    Adds ``first_chance`` (run date, NULL if none in range), ``prior_mark``
    (mark read by that run) and ``loaded``.
    """
    arrived_day = F.to_date("arrived")
    cutoff = F.to_timestamp_ntz(F.format_string("%s %02d:00:00", arrived_day.cast("string"), F.lit(run_hour)))
    available = F.when(F.col("arrived") <= cutoff, arrived_day).otherwise(F.date_add(arrived_day, 1))
    chance = F.greatest(available, F.col("file_date"), F.lit(first_run))
    staged = files.withColumn("first_chance", F.when(chance <= F.lit(last_run), chance))
    w = (Window.partitionBy("feed").orderBy(F.unix_date("first_chance"))
         .rangeBetween(Window.unboundedPreceding, -1))
    prior = F.max(F.when(F.col("first_chance").isNotNull(), F.col("file_date"))).over(w)
    staged = staged.withColumn("prior_mark", F.when(F.col("first_chance").isNotNull(), prior))
    loaded = F.col("first_chance").isNotNull() & (
        F.col("prior_mark").isNull() | (F.col("file_date") > F.col("prior_mark")))
    return staged.withColumn("loaded", loaded)


def replay_daily_loads(reports: DataFrame, transform: Callable[[DataFrame], DataFrame],
                       first_run: dt.date, last_run: dt.date, feed: str = "feed") -> DataFrame:
    """Rows a daily batch loader would hold after its last run (see above)."""
    files = report_files(reports).withColumn("feed", F.lit(feed))
    decided = simulate_daily_runs(files, first_run, last_run).filter("loaded")
    rows = with_report_date(reports).join(decided.select("file_name"), "file_name", "left_semi")
    return transform(rows)


def lost_late_files(reports: DataFrame, feed: str, first_run: dt.date, last_run: dt.date) -> DataFrame:
    """Files a daily batch loader never loads, with the mark they arrived behind."""
    files = report_files(reports).withColumn("feed", F.lit(feed))
    decided = simulate_daily_runs(files, first_run, last_run).filter(~F.col("loaded"))
    return decided.select("feed", "file_name", "file_date", "arrived",
                          F.col("prior_mark").alias("mark_at_arrival"), "rows")


def pending_dates(files: DataFrame, mark: dt.date | None, as_of: dt.date) -> DataFrame:
    """Every date from the day after ``mark`` to ``as_of`` per feed, with availability.

    Input: ``feed, file_name, file_date`` of the files present.  With no mark,
    a feed starts at its earliest file.  None when the mark is not before
    ``as_of`` (``sequence`` would otherwise count down).
    """
    per_feed = files.groupBy("feed").agg(F.min("file_date").alias("earliest"))
    lo = F.date_add(F.lit(mark), 1) if mark is not None else F.col("earliest")
    days = (per_feed.withColumn("lo", lo).filter(F.col("lo") <= F.lit(as_of))
            .select("feed", F.explode(F.sequence("lo", F.lit(as_of))).alias("file_date")))
    present = files.select("feed", "file_name").distinct().withColumn("available", F.lit(True))
    named = days.withColumn("file_name", report_file_name(F.col("file_date")))
    return (named.join(present, ["feed", "file_name"], "left")
            .select("feed", "file_date", "file_name",
                    F.coalesce("available", F.lit(False)).alias("available")))


def missing_report_days(files: DataFrame) -> DataFrame:
    """Dates strictly inside each feed's span with no file, and the next file date."""
    dated = files.filter(F.col("file_date").isNotNull()).select("feed", "file_date").distinct()
    span = dated.groupBy("feed").agg(F.min("file_date").alias("lo"), F.max("file_date").alias("hi"))
    days = span.select("feed", F.explode(F.sequence("lo", "hi")).alias("day"))
    flagged = days.join(dated.withColumnRenamed("file_date", "day").withColumn("has_file", F.lit(True)),
                        ["feed", "day"], "left")
    nxt = F.min(F.when(F.col("has_file"), F.col("day"))).over(
        Window.partitionBy("feed").orderBy("day").rowsBetween(1, Window.unboundedFollowing))
    return (flagged.withColumn("next_file_date", nxt).filter(F.col("has_file").isNull())
            .select("feed", F.col("day").alias("missing_date"), "next_file_date"))


def file_inventory(reports: DataFrame, feed: str) -> DataFrame:
    """One row per report file: date from the name, arrival, rows, days late."""
    files = report_files(reports)
    late = F.when(F.col("file_date").isNotNull(),
                  F.greatest(F.datediff(F.to_date("arrived"), F.date_add("file_date", 1)), F.lit(0)))
    return files.select(F.lit(feed).alias("feed"), "file_name", "file_date", "arrived",
                        "rows", late.cast("int").alias("days_late"))
