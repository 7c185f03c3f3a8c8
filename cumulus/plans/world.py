"""Country series from the loaded world fact, through changes of names and of counts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.series import delta_from_zero
from ..schemas import WORLD_REPORT_SCHEMA
from ..sources.file_texts import report_rows
from .loads import with_report_date


def country_daily_new(fact: DataFrame) -> DataFrame:
    """Differences of each country's totals between consecutive loaded days.

    The first loaded day counts in full.  A country's series has one row per
    report day, so each window partition is bounded by the calendar.
    """
    cols = []
    for m in ("confirmed", "deaths", "recovered"):
        cols += [m, delta_from_zero(m, ["country"], "add_date").alias(f"new_{m}")]
    return fact.select("country", "add_date", *cols)


def country_ranking(day: DataFrame) -> DataFrame:
    """One day's country totals, ascending by confirmed."""
    return day.select("country", "add_date", "confirmed", "deaths", "recovered") \
        .orderBy(F.col("confirmed").asc_nulls_last())


def daily_totals(fact: DataFrame) -> DataFrame:
    """World-wide totals per report day over the loaded country rows."""
    zero = F.lit(0).cast("bigint")
    return fact.groupBy("add_date").agg(
        F.count(F.lit(1)).alias("countries"),
        F.coalesce(F.sum("confirmed"), zero).alias("confirmed"),
        F.coalesce(F.sum("deaths"), zero).alias("deaths"),
        F.coalesce(F.sum("recovered"), zero).alias("recovered"),
        F.count_if(F.col("confirmed").isNull() | F.col("deaths").isNull()).alias("incomplete"))


def escaped_country_names(reports: DataFrame) -> DataFrame:
    """Distinct country names with single quotes doubled for SQL text."""
    from ..functions.text import count_char, escape_quotes
    names = reports.select(F.col("Country_Region").alias("country")).filter(
        F.col("country").isNotNull()).distinct()
    return names.select("country", escape_quotes(F.col("country")).alias("escaped"),
                        count_char(F.col("country"), "'").alias("quotes"))


def country_names(reports: DataFrame) -> DataFrame:
    """Every country name with the name that its country has now, and how many names that country has had.

    Names belong to one country if records of both stand at the same place: province, district and
    position, which has to be known.  The name in the latest report file is the current one.
    """
    named = with_report_date(reports).filter("Country_Region IS NOT NULL").select(
        F.col("Country_Region").alias("name"), "Province_State", "Admin2", "Lat", "Long_", "add_date")
    # Countries number a few hundred, however many places there are.
    last = {r.name: r.last or dt.date.min for r in named.groupBy("name").agg(F.max("add_date").alias("last")).collect()}
    placed = named.filter("Lat IS NOT NULL AND Long_ IS NOT NULL AND NOT (Lat = 0 AND Long_ = 0)")
    shared = (placed.groupBy("Province_State", "Admin2", "Lat", "Long_").agg(F.sort_array(F.collect_set("name")).alias("names"))
              .filter(F.size("names") > 1).select("names").distinct().collect())
    group = {name: {name} for name in last}
    for (names,) in shared:
        joined = set().union(*(group[name] for name in names))
        group |= dict.fromkeys(joined, joined)
    # Of names that were last used together, the first one counts.
    rows = [(name, min(names, key=lambda n: (-last[n].toordinal(), n)), len(names)) for name, names in group.items()]
    return reports.sparkSession.createDataFrame(rows, "name string, country string, names bigint")


def renamed_country_series(fact: DataFrame, names: DataFrame) -> DataFrame:
    """Totals and daily changes of every country through all its names (see :func:`country_names`)."""
    def total(measure: str) -> Column:
        return F.when(F.count(measure) == F.count(F.lit(1)), F.sum(measure)).alias(measure)

    current = fact.join(F.broadcast(names), F.col("name") == fact["country"]).drop(fact["country"])
    series = current.groupBy("country", "names", "add_date").agg(total("confirmed"), total("deaths"))
    return series.select("country", "names", "add_date", *(
        column for m in ("confirmed", "deaths") for column in (m, delta_from_zero(m, ["country"], "add_date").alias(f"new_{m}"))))


def fact_history(files: DataFrame) -> DataFrame:
    """Every value that a country's totals of a report date have had, and from when to when.

    ``files``: world report files as CSV text.  A desk's file counts from its arrival until the
    desk sends it again.  Each sending adds its own sums to a country's totals and takes them back
    when it is replaced, so running sums over these steps give the totals at any moment.
    """
    sendings = Window.partitionBy("desk", "file_name").orderBy("file_time", "file_id")
    replaced = files.select("file_id", F.lead("file_time").over(sendings).alias("until"))
    measures = ("confirmed", "deaths", "recovered")
    layout = T.StructType([WORLD_REPORT_SCHEMA[c] for c in ("Country_Region", "Confirmed", "Deaths", "Recovered")])
    sums = (with_report_date(report_rows(files, layout)).filter("Country_Region IS NOT NULL AND add_date IS NOT NULL")
            .groupBy("file_id", "file_time", "add_date", F.col("Country_Region").alias("country"))
            .agg(F.count(F.lit(1)).alias("records"), *(F.coalesce(F.sum(m), F.lit(0)).alias(m) for m in measures),
                 *(F.count_if(F.col(m).isNull()).alias(f"no_{m}") for m in measures)))
    parts = ["records", *measures, *(f"no_{m}" for m in measures)]
    sent = sums.join(replaced, "file_id")
    steps = sent.select("country", "add_date", F.col("file_time").alias("valid_from"), *parts).unionByName(
        sent.filter("until IS NOT NULL").select("country", "add_date", F.col("until").alias("valid_from"), *((-F.col(p)).alias(p) for p in parts)))
    steps = steps.groupBy("country", "add_date", "valid_from").agg(*(F.sum(p).alias(p) for p in parts))

    series = Window.partitionBy("country", "add_date").orderBy("valid_from")
    so_far = series.rowsBetween(Window.unboundedPreceding, 0)
    state = steps.select("country", "add_date", "valid_from", *(F.sum(p).over(so_far).alias(p) for p in parts))
    # As in the fact, a missing count makes the total missing, and missing recoveries are stored as 0.
    totals = [F.when(F.col(f"no_{m}") == 0, F.col(m)) for m in measures]
    totals[2] = F.coalesce(totals[2], F.lit(0))
    values = F.when(F.col("records") > 0, F.struct(*(t.cast("bigint").alias(m) for t, m in zip(totals, measures, strict=True))))
    spans = (state.select("country", "add_date", "valid_from", values.alias("values"))
             .withColumn("same", F.lag("values").over(series).eqNullSafe(F.col("values"))).filter("NOT same")
             .withColumn("valid_to", F.lead("valid_from").over(series)).filter("values IS NOT NULL"))
    return spans.select("country", "add_date", F.row_number().over(series).alias("version"), "valid_from", "valid_to", "values.*")
