"""Cross-checks between the report feeds and the cumulative series."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.reshape import long_series
from ..operators.series import delta_from_zero, gap_days
from ..schemas import WORLD_REPORT_SCHEMA
from ..sources.file_texts import report_rows


def state_report_daily_new(fact: DataFrame) -> DataFrame:
    """Daily new cases and deaths per state between consecutive loaded days."""
    per_day = (fact.filter(F.col("province_state").isNotNull())
               .groupBy(F.col("province_state").alias("state"), "add_date")
               .agg(F.sum("confirmed").alias("confirmed"), F.sum("deaths").alias("deaths")))
    return per_day.select(
        "state", "add_date", "confirmed",
        delta_from_zero("confirmed", ["state"], "add_date").alias("new_cases"),
        "deaths", delta_from_zero("deaths", ["state"], "add_date").alias("new_deaths"),
        gap_days("add_date", ["state"]).alias("gap_days"))


def state_vs_county(fact: DataFrame, cases: DataFrame) -> DataFrame:
    """Each state's reported confirmed count against the sum of its county series."""
    report = (fact.filter(F.col("province_state").isNotNull())
              .groupBy(F.col("province_state").alias("state"), F.col("add_date").alias("report_date"))
              .agg(F.sum("confirmed").alias("reported"), F.count(F.lit(1)).alias("report_rows")))
    series = (long_series(cases, "confirmed", with_changes=False)
              .groupBy("state", F.col("rpt_date").alias("report_date"))
              .agg(F.sum("value").alias("series_sum")))
    return (report.join(series, ["state", "report_date"], "left")
            .select("state", "report_date", "reported", "report_rows", "series_sum",
                    (F.col("reported") - F.col("series_sum")).alias("difference")))


def world_us_counties_vs_series(world: DataFrame, cases: DataFrame) -> DataFrame:
    """US county rows of the world feed against the cumulative county series."""
    from ..functions.dates import file_date
    w = (world.filter((F.col("Country_Region") == "US") & F.col("Admin2").isNotNull())
         .groupBy(F.col("Province_State").alias("state"), F.col("Admin2").alias("county"),
                  file_date(F.col("file_name")).alias("report_date"))
         .agg(F.when(F.count("Confirmed") == F.count(F.lit(1)), F.sum("Confirmed"))
              .cast("bigint").alias("world_confirmed")))
    s = (long_series(cases, "confirmed", with_changes=False)
         .groupBy("state", "county", F.col("rpt_date").alias("report_date"))
         .agg(F.sum("value").alias("series_confirmed")))
    return (w.join(s, ["state", "county", "report_date"], "left")
            .select("state", "county", "report_date", "world_confirmed", "series_confirmed",
                    (F.col("world_confirmed") - F.col("series_confirmed")).alias("difference")))


def report_file_revisions(files: DataFrame) -> DataFrame:
    """Counts per location that differ between a report file's first and last sending.

    ``files`` holds CSV files as text; those sent once, and the sendings between the first
    and the last, are not opened.  A location that a sending lacks has no counts there.
    """
    name = ["feed", "desk", "file_name"]
    sent = F.struct("file_time", "file_id")
    sendings = files.groupBy(*name).agg(F.count(F.lit(1)).alias("sendings"), F.min(sent).alias("first"),
                                        F.max(sent).alias("last")).filter("sendings > 1")
    ends = sendings.select("sendings", F.explode(F.create_map(
        F.lit("first"), "first.file_id", F.lit("last"), "last.file_id")).alias("sending", "file_id"))
    rows = report_rows(files.select(*name, "file_id", "content").join(ends, "file_id"), WORLD_REPORT_SCHEMA)
    counts = [F.sum(F.when(F.col("sending") == end, F.col(count))).alias(f"{end}_{count.lower()}")
              for count in ("Confirmed", "Deaths") for end in ("first", "last")]
    return rows.groupBy(*name, F.col("Country_Region").alias("country"), F.col("Province_State").alias("state"),
                        F.col("Admin2").alias("county"), "sendings").agg(*counts).filter(
        "NOT (first_confirmed <=> last_confirmed AND first_deaths <=> last_deaths)")
