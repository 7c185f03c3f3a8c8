"""Ready-to-run jobs over a folder of input tables.

Each function takes a session and the folder holding the Parquet input tables
(``confirmed_wide``, ``deaths_wide``, ``us_daily_reports``,
``world_daily_reports``, ``state_dim``, ``state_outlines``, and raw CSV files as text in
``series_files`` and ``report_files``) and returns the
job's result as a DataFrame.  Jobs that load facts or write outputs do so in a
fresh folder under the session's ``spark.checkpoint.dir`` and return what they
wrote, read back.  Parameters default to the values the nightly jobs use.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .operators import quality
from .operators.reshape import long_measures
from .plans import charts, corrections, forecast, growth, landing, loads, maps, rates, reconcile, trends, world
from .schemas import STATE_FACT_SCHEMA, US_REPORT_SCHEMA, WORLD_FACT_SCHEMA, WORLD_REPORT_SCHEMA
from .session import run_folder
from .sources import file_texts
from .sources.file_texts import latest_sendings, report_rows, wide_table
from .sources.tables import read_outlines, table
from .streaming import reports as streams

CUTOFF = dt.date(2020, 1, 27)
AS_OF = dt.date(2021, 12, 31)
CHART_AS_OF = dt.datetime(2021, 8, 10, 14, 5)
RATES_DAY = dt.date(2020, 12, 1)
US_FIRST_RUN = dt.date(2020, 4, 13)
WORLD_FIRST_RUN = dt.date(2020, 1, 23)
LAST_RUN = dt.date(2021, 8, 20)
SNAPSHOT_RUN = dt.datetime(2021, 3, 1, 12, 0)
PENDING_MARK = dt.date(2021, 6, 30)
LANDING_RUNS = dt.date(2020, 7, 2), dt.date(2021, 1, 15)
PENDING_AS_OF = dt.date(2021, 8, 10)
BACKFILL_DAYS = [dt.date(2020, 6, d) for d in range(1, 8)] + [dt.date(2021, 2, 14)]
FOCUS_STATE = "Kestrel Plains"
WORLD_LOCATION = ["Country_Region", "Province_State", "Admin2"]
US_LOCATION = ["Country_Region", "Province_State"]


def _wide(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return table(spark, data_dir, "confirmed_wide"), table(spark, data_dir, "deaths_wide")


def _state_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every state report file into a fresh (empty) fact and return it."""
    return loads.load_state_reports(spark, table(spark, data_dir, "us_daily_reports"),
                                    f"{run_folder(spark, 'state-fact')}/fact", AS_OF)


def _world_fact(spark: SparkSession, data_dir: str, nulls: str = "propagate") -> DataFrame:
    return loads.load_world_reports(spark, table(spark, data_dir, "world_daily_reports"),
                                    f"{run_folder(spark, 'world-fact')}/fact", AS_OF, nulls)


def _current_state_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows a state fact holds once every file to ``AS_OF`` is loaded; nothing is written."""
    rows = loads.with_report_date(table(spark, data_dir, "us_daily_reports"))
    return loads.clean_state_rows(rows.filter(F.col("add_date") <= F.lit(AS_OF)))


def _latest_state_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """The state fact's rows of the latest loaded day, read from that day's report file alone."""
    return loads.clean_state_rows(loads.latest_report(
        table(spark, data_dir, "us_daily_reports"), AS_OF, F.col("Country_Region") == loads.US))


def _current_world_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows a world fact holds once every file to ``AS_OF`` is loaded; nothing is written."""
    rows = loads.with_report_date(table(spark, data_dir, "world_daily_reports"))
    return loads.country_totals(rows.filter(F.col("add_date") <= F.lit(AS_OF)))


# Trend-chart family ---------------------------------------------------------

def jurisdiction_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily new cases and deaths after the cutoff, with trend and all-dates total,
    for the nation, every state and every named county."""
    return trends.jurisdiction_trends(*_wide(spark, data_dir), CUTOFF)


def long_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both wide tables as one long series: one row per county row, measure and date column."""
    return long_measures(*_wide(spark, data_dir), with_changes=False).select(
        "measure", "uid", "fips", "county", "state", "rpt_date", "value")


def county_daily_new(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each county row's running totals turned into daily changes (revisions kept negative)."""
    return trends.county_daily_new(*_wide(spark, data_dir))


def county_negative_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every county day whose running total fell, with the previous value and the drop."""
    return trends.county_negative_revisions(*_wide(spark, data_dir))


def series_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-based position of every observation within its series, and the series' first date."""
    return trends.series_positions(*_wide(spark, data_dir))


def state_daily_new(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each state's daily new cases after the cutoff, summed from its counties' changes."""
    return trends.state_daily_new(table(spark, data_dir, "confirmed_wide"), CUTOFF)


def headline_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline figure per measure and jurisdiction: the sum of all its daily changes."""
    return trends.headline_totals(*_wide(spark, data_dir))


def county_weekly_incidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """New cases of the last seven days per 100,000 people, for every county and date."""
    return trends.county_weekly_incidence(*_wide(spark, data_dir))


def revision_free_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every county's running totals restated so that they never fall, with daily changes."""
    return growth.revision_free_series(*_wide(spark, data_dir))


def reproduction_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many people each case infects, per jurisdiction and day."""
    return growth.reproduction_number(table(spark, data_dir, "confirmed_wide"))


def county_case_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every county's new cases of the next two weeks, and what the method would have said about the last two."""
    return forecast.publish_case_forecast(spark, table(spark, data_dir, "confirmed_wide"), run_folder(spark, "case-forecast"))


def forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far forecasts of the last two weeks are off, beside a plain forecast, for the nation and every state."""
    return forecast.forecast_accuracy(forecast.case_forecast(table(spark, data_dir, "confirmed_wide")))


def csv_trend_charts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The chart series of every jurisdiction, from raw wide CSV files to stored series.

    The tables that the files make up are stored first, so each text is taken apart once.
    """
    files = table(spark, data_dir, "series_files")
    root = run_folder(spark, "csv-charts")
    wide = {m: wide_table(files.filter(F.col("measure") == m)) for m in ("confirmed", "deaths")}
    for measure, rows in wide.items():
        rows.write.parquet(f"{root}/{measure}_wide")
    cases, deaths = (spark.read.parquet(f"{root}/{measure}_wide") for measure in wide)
    return charts.publish_chart_data(spark, cases, deaths, f"{root}/series", CUTOFF)


def revised_trend_charts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trend charts that change when corrected CSV series are merged into the stored tables."""
    return corrections.republish_corrected_charts(
        spark, *_wide(spark, data_dir), table(spark, data_dir, "series_files"), run_folder(spark, "revised-charts"), CUTOFF)


def single_jurisdiction_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """The chart series of one chosen state, both measures."""
    return trends.single_jurisdiction_trend(*_wide(spark, data_dir), FOCUS_STATE, None, CUTOFF)


def state_trend_all_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smoothed daily new cases and deaths of every state over all dates."""
    return trends.state_trend_all_dates(*_wide(spark, data_dir))


def state_trend_with_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every state's daily series with both smoothers side by side."""
    return trends.state_trend_with_band(*_wide(spark, data_dir))


def cumulative_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summed cumulative counts per jurisdiction and date, differenced from the sums."""
    return trends.cumulative_summary(*_wide(spark, data_dir))


def last_cumulative_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summed cumulative counts of each jurisdiction on its last date (chart captions)."""
    return trends.last_cumulative_totals(*_wide(spark, data_dir))


def delta_rules_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far difference-then-sum totals are from sum-then-difference totals, per jurisdiction."""
    return trends.delta_rules_gap(*_wide(spark, data_dir))


def deaths_only_jurisdictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """States and counties found only in the deaths table (they get no deaths chart)."""
    return trends.deaths_only_jurisdictions(*_wide(spark, data_dir))


def jurisdiction_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every state with its named counties and series counts per table."""
    return trends.jurisdiction_list(*_wide(spark, data_dir))


def preview_long_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """First 1,000 rows of the long cases series in state, county, date order."""
    return trends.preview_long_series(table(spark, data_dir, "confirmed_wide"))


def spline_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Penalised-spline trend and 95% band of every jurisdiction's daily series."""
    return trends.jurisdiction_splines(*_wide(spark, data_dir), CUTOFF)


def chart_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per chart: path, title, formatted total, updated stamp, tick spacing."""
    return charts.chart_manifest(jurisdiction_trends(spark, data_dir), CHART_AS_OF)


def nightly_trend_charts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trend-chart job: validate inputs, store every chart series, store the manifest."""
    cases, deaths = _wide(spark, data_dir)
    return charts.nightly_trend_charts(spark, cases, deaths, run_folder(spark, "trend-charts"), CUTOFF)


def chart_data_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the chart series by measure, level and state, and read them back."""
    root = f"{run_folder(spark, 'chart-data')}/series"
    return charts.publish_chart_data(spark, *_wide(spark, data_dir), root, CUTOFF)


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type, non-null count and row count of every column of both wide tables."""
    cases, deaths = _wide(spark, data_dir)
    return quality.profile_table(cases, "confirmed_wide").unionByName(
        quality.profile_table(deaths, "deaths_wide"))


def header_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every date column header of both wide tables parsed into a date, ISO and short text."""
    cases, deaths = _wide(spark, data_dir)
    return quality.header_dates(spark, cases, "confirmed_wide").unionByName(
        quality.header_dates(spark, deaths, "deaths_wide"))


def validate_wide_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows failing each check of the wide tables (ids, series keys, cells, headers)."""
    cases, deaths = _wide(spark, data_dir)
    return quality.validate_wide(cases, "confirmed_wide").unionByName(
        quality.validate_wide(deaths, "deaths_wide"))


# Report loading family ------------------------------------------------------

def load_state_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incremental load of every state report file into a fresh state fact."""
    return _state_fact(spark, data_dir)


def _sent_files(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    return latest_sendings(table(spark, data_dir, "report_files").filter(F.col("feed") == feed))


def load_state_report_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incremental load of the state CSV report files, as last sent, into a fresh state fact."""
    return loads.load_state_files(spark, _sent_files(spark, data_dir, "us"),
                                  f"{run_folder(spark, 'state-files')}/fact", AS_OF)


def load_world_report_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incremental load of all desks' world CSV report files, as last sent, into a fresh world fact."""
    return loads.load_world_files(spark, _sent_files(spark, data_dir, "world"),
                                  f"{run_folder(spark, 'world-files')}/fact", AS_OF)


def landing_folder_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a load on every working day at noon takes from a landing folder, and what it misses, for both feeds."""
    files, root = table(spark, data_dir, "report_files"), run_folder(spark, "landing-loads")
    days = [LANDING_RUNS[0] + dt.timedelta(n) for n in range((LANDING_RUNS[1] - LANDING_RUNS[0]).days + 1)]
    runs = [dt.datetime.combine(day, dt.time(12)) for day in days if day.weekday() < 5]
    feeds = (("us", STATE_FACT_SCHEMA, lambda due: loads.clean_state_rows(report_rows(due, US_REPORT_SCHEMA))),
             ("world", WORLD_FACT_SCHEMA, lambda due: loads.country_totals(report_rows(due, WORLD_REPORT_SCHEMA))))
    logs = [landing.run_landing_loads(spark, files.filter(F.col("feed") == feed), f"{root}/{feed}", runs, fact_rows, schema)
            .select(F.lit(feed).alias("feed"), "*") for feed, schema, fact_rows in feeds]
    return logs[0].unionByName(logs[1])


def series_file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records, span of dates and unknown headers of every raw wide CSV file."""
    return file_texts.series_file_inventory(table(spark, data_dir, "series_files"))


def report_file_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts per location that changed between a report file's first and last sending."""
    return reconcile.report_file_revisions(table(spark, data_dir, "report_files"))


def load_world_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incremental load of every world report file into a fresh world fact (NULLs propagate)."""
    return _world_fact(spark, data_dir)


def load_world_daily_skip_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """World load whose country sums skip missing values."""
    return _world_fact(spark, data_dir, "skip")


def load_world_daily_filled_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """World load that counts missing values as zero before summing."""
    return _world_fact(spark, data_dir, "fill")


def state_load_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """State report rows the state load leaves out, with the reason."""
    return loads.state_load_rejects(table(spark, data_dir, "us_daily_reports"))


def backfill_state_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload chosen days into a loaded state fact, replacing them without duplicates."""
    reports = table(spark, data_dir, "us_daily_reports")
    target = f"{run_folder(spark, 'state-backfill')}/fact"
    loads.load_state_reports(spark, reports, target, AS_OF)
    loads.reload_days(reports, target, BACKFILL_DAYS)
    return loads.read_fact(spark, target, STATE_FACT_SCHEMA)


def daily_state_loads_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """The state fact as a once-a-day loader leaves it (late files behind the mark lost)."""
    rows = loads.replay_daily_loads(table(spark, data_dir, "us_daily_reports"),
                                    loads.clean_state_rows, US_FIRST_RUN, LAST_RUN, "us")
    target = f"{run_folder(spark, 'state-replay')}/fact"
    loads.write_days(rows, target)
    return loads.read_fact(spark, target, STATE_FACT_SCHEMA)


def daily_world_loads_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """The world fact as a once-a-day loader leaves it (late files behind the mark lost)."""
    rows = loads.replay_daily_loads(table(spark, data_dir, "world_daily_reports"),
                                    loads.country_totals, WORLD_FIRST_RUN, LAST_RUN, "world")
    target = f"{run_folder(spark, 'world-replay')}/fact"
    loads.write_days(rows, target)
    return loads.read_fact(spark, target, WORLD_FACT_SCHEMA)


def lost_late_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report files a once-a-day loader never loads, with the mark they arrived behind."""
    return loads.lost_late_files(table(spark, data_dir, "us_daily_reports"), "us", US_FIRST_RUN, LAST_RUN) \
        .unionByName(loads.lost_late_files(table(spark, data_dir, "world_daily_reports"), "world",
                                           WORLD_FIRST_RUN, LAST_RUN))


def _feed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return reduce(DataFrame.unionByName, [
        loads.report_files(table(spark, data_dir, name)).withColumn("feed", F.lit(feed))
        for feed, name in (("us", "us_daily_reports"), ("world", "world_daily_reports"))])


def pending_report_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every date after the mark up to as_of per feed, with its file name and availability."""
    return loads.pending_dates(_feed_files(spark, data_dir), PENDING_MARK, PENDING_AS_OF)


def missing_report_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dates inside each feed's span that have no report file, with the next file date."""
    return loads.missing_report_days(_feed_files(spark, data_dir))


def report_file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per report file: date, arrival, rows and days late."""
    return loads.file_inventory(table(spark, data_dir, "us_daily_reports"), "us").unionByName(
        loads.file_inventory(table(spark, data_dir, "world_daily_reports"), "world"))


def load_high_water_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one load of each feed at a fixed moment into empty facts; report the marks."""
    day = SNAPSHOT_RUN.date()
    state = loads.load_state_reports(spark, table(spark, data_dir, "us_daily_reports"),
                                     f"{run_folder(spark, 'state-mark')}/fact", day, run_time=SNAPSHOT_RUN)
    world_fact = loads.load_world_reports(spark, table(spark, data_dir, "world_daily_reports"),
                                          f"{run_folder(spark, 'world-mark')}/fact", day,
                                          run_time=SNAPSHOT_RUN)

    def marks(fact: DataFrame, name: str, feed: str) -> DataFrame:
        # A file counts as loaded even if the load keeps none of its rows.
        files = loads.report_files(table(spark, data_dir, name)).filter(
            (F.col("file_date") <= F.lit(day)) & (F.col("arrived") <= F.lit(SNAPSHOT_RUN)))
        seen = files.agg(F.max("file_date").alias("mark"), F.count_distinct("file_name").alias("files"))
        return seen.crossJoin(fact.agg(F.count(F.lit(1)).alias("rows"))).select(F.lit(feed).alias("feed"), "*")

    return marks(state, "us_daily_reports", "us").unionByName(marks(world_fact, "world_daily_reports", "world"))


def validate_daily_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows failing each check, per report file of both feeds."""
    return quality.validate_reports(table(spark, data_dir, "us_daily_reports"), "us", US_LOCATION) \
        .unionByName(quality.validate_reports(table(spark, data_dir, "world_daily_reports"), "world",
                                              WORLD_LOCATION))


def escaped_country_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct country names with single quotes doubled for SQL text."""
    return world.escaped_country_names(table(spark, data_dir, "world_daily_reports"))


# Rates and maps -------------------------------------------------------------

def _dim(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "state_dim")


def _outlines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_outlines(spark, f"{data_dir.rstrip('/')}/state_outlines.parquet")


def latest_incidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidence rate per state on the latest loaded day, ascending."""
    return rates.rate_by_state(_latest_state_day(spark, data_dir), _dim(spark, data_dir), "incident_rate")


def latest_mortality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mortality rate per state on the latest loaded day, ascending, each with its own region."""
    return rates.rate_by_state(_latest_state_day(spark, data_dir), _dim(spark, data_dir), "mortality_rate")


def rates_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidence and mortality rate per state on a chosen report day."""
    day = loads.reports_of_days(table(spark, data_dir, "us_daily_reports"), [RATES_DAY])
    return rates.rates_on(loads.clean_state_rows(day), _dim(spark, data_dir))


def state_own_latest_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each state's rates on its own latest loaded day."""
    return rates.state_own_latest_rates(_current_state_fact(spark, data_dir), _dim(spark, data_dir))


def state_rate_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rates per state and loaded day."""
    return rates.state_rate_history(_current_state_fact(spark, data_dir), _dim(spark, data_dir))


def unmatched_state_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loaded state codes with no dimension entry (they never reach the maps)."""
    return rates.unmatched_state_codes(_current_state_fact(spark, data_dir), _dim(spark, data_dir))


def rate_fill_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest incidence and mortality placed on a 0..1 diverging colour scale."""
    return rates.rate_fill_positions(_latest_state_day(spark, data_dir), _dim(spark, data_dir))


def projected_outlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every outline vertex projected to the Albers equal-area plane."""
    return maps.projected_outlines(_outlines(spark, data_dir))


def outline_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """States without an outline and outline regions without a state."""
    return maps.outline_coverage(_dim(spark, data_dir), _outlines(spark, data_dir))


def choropleth_incidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map-ready projected outline vertices carrying the latest incidence rate."""
    return maps.choropleth(_outlines(spark, data_dir),
                           latest_incidence(spark, data_dir), "incident_rate")


def choropleth_mortality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map-ready projected outline vertices carrying the latest mortality rate."""
    return maps.choropleth(_outlines(spark, data_dir),
                           latest_mortality(spark, data_dir), "mortality_rate")


def choropleth_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map-ready projected outline vertices carrying the incidence rate of a chosen day."""
    return maps.choropleth(_outlines(spark, data_dir),
                           rates_as_of(spark, data_dir), "incident_rate")


def nightly_load_and_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nightly report job: load both feeds, then write both map tables."""
    root = run_folder(spark, "nightly-maps")
    fact = loads.load_state_reports(spark, table(spark, data_dir, "us_daily_reports"), f"{root}/state", AS_OF)
    loads.load_world_reports(spark, table(spark, data_dir, "world_daily_reports"), f"{root}/world", AS_OF)
    outlines, dim = _outlines(spark, data_dir), _dim(spark, data_dir)
    for measure, rate, rows in (("incidence", "incident_rate", rates.latest_incidence(fact, dim)),
                                ("mortality", "mortality_rate", rates.latest_mortality(fact, dim))):
        maps.choropleth(outlines, rows, rate).write.mode("overwrite").parquet(f"{root}/map_{measure}")
    return reduce(DataFrame.unionByName, [
        spark.read.parquet(f"{root}/map_{m}").select(F.lit(m).alias("measure"), "*")
        for m in ("incidence", "mortality")])


# World series and cross-checks ----------------------------------------------

def world_country_daily_new(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily new cases, deaths and recoveries per country between loaded days."""
    return world.country_daily_new(_current_world_fact(spark, data_dir))


def world_latest_country_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country totals on the latest loaded world report day."""
    return world.country_ranking(loads.country_totals(loads.latest_report(
        table(spark, data_dir, "world_daily_reports"), AS_OF, F.col("Country_Region").isNotNull())))


def world_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """World-wide totals per report day over the loaded country rows."""
    return world.daily_totals(_current_world_fact(spark, data_dir))


def state_report_daily_new(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily new cases and deaths per state between loaded report days."""
    return reconcile.state_report_daily_new(_current_state_fact(spark, data_dir))


def state_vs_county_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each state's reported confirmed count against the sum of its county series."""
    return reconcile.state_vs_county(_current_state_fact(spark, data_dir),
                                     table(spark, data_dir, "confirmed_wide"))


def world_us_counties_vs_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """US county rows of the world feed against the county series."""
    return reconcile.world_us_counties_vs_series(table(spark, data_dir, "world_daily_reports"),
                                                 table(spark, data_dir, "confirmed_wide"))


def renamed_country_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """One continuous series per country of the world feed, whatever names it was reported under."""
    folder = f"{run_folder(spark, 'country-names')}/names"
    world.country_names(table(spark, data_dir, "world_daily_reports")).write.parquet(folder)
    return world.renamed_country_series(_current_world_fact(spark, data_dir), spark.read.parquet(folder))


def world_fact_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every value that a country's daily totals have had, and when it was valid."""
    return world.fact_history(table(spark, data_dir, "report_files").filter(F.col("feed") == "world"))


# Streaming ------------------------------------------------------------------

def stream_state_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """The state fact loaded by a stream of report files in order of arrival (late files included)."""
    root = run_folder(spark, "state-stream")
    streams.replay_arrivals(table(spark, data_dir, "us_daily_reports"), f"{root}/landing",
                            lambda files: streams.stream_state_daily(files, f"{root}/fact", f"{root}/checkpoint"))
    return loads.read_fact(spark, f"{root}/fact", STATE_FACT_SCHEMA)


def stream_world_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """The world fact loaded by a stream of report files in order of arrival (late files included)."""
    root = run_folder(spark, "world-stream")
    streams.replay_arrivals(table(spark, data_dir, "world_daily_reports"), f"{root}/landing",
                            lambda files: streams.stream_world_daily(files, f"{root}/fact", f"{root}/checkpoint"))
    return loads.read_fact(spark, f"{root}/fact", WORLD_FACT_SCHEMA)


def stream_world_report_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The world fact kept current by a stream of CSV report files, corrections included."""
    root = run_folder(spark, "world-file-stream")
    files = (spark.readStream.schema(table(spark, data_dir, "report_files").schema).option("maxFilesPerTrigger", 100)
             .parquet(f"{data_dir.rstrip('/')}/report_files.parquet*").filter(F.col("feed") == "world"))
    streams.stream_world_files(files, f"{root}/fact", f"{root}/received", f"{root}/checkpoint").awaitTermination()
    return streams.read_world_files(spark, f"{root}/fact")


def stream_latest_incidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest-day incidence table kept current while state files stream in, in order of arrival."""
    root = run_folder(spark, "incidence-stream")
    streams.replay_arrivals(
        table(spark, data_dir, "us_daily_reports"), f"{root}/landing",
        lambda files: streams.stream_latest_incidence(files, _dim(spark, data_dir), f"{root}/fact", f"{root}/latest",
                                                      f"{root}/checkpoint"))
    return spark.read.parquet(f"{root}/latest").orderBy("incident_rate")
