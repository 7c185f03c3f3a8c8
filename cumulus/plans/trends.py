"""Trend-chart data: daily changes rolled up and smoothed per jurisdiction.

Plan shape of :func:`jurisdiction_trends` (see ``explain``): two Parquet scans
-> one hash exchange that deals whole rows out in shares -> per-row differences
-> stretches of dates -> sums within each share -> one hash exchange on
(level, state, county) -> sums, then one array per jurisdiction -> ``Generate``.
Rows per date appear only in the output.  An array is bounded by the number of
report dates, never by the rows of a hot state.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..operators.reshape import STRETCH_COLUMNS, change_stretches, change_totals, long_measures, long_series, series_tasks, weekly_changes
from ..operators.rollup import jurisdiction_rows, rollup_jurisdictions
from ..operators.series import delta_from_zero
from ..operators.smoothing import savgol_points, savgol_trend
from ..operators.spline import spline_series, spline_trend
from ..sources.wide import date_columns

DEFAULT_CUTOFF = dt.date(2020, 1, 27)
JURISDICTION = ("measure", "level", "state", "county")


def county_daily_new(cases: DataFrame, deaths: DataFrame, null_keys: str = "zero") -> DataFrame:
    """Each county row's running totals turned into daily changes.

    Rows without a county have no changes, unless ``null_keys`` is "series".
    """
    return long_measures(cases, deaths, null_keys=null_keys).select(
        "measure", "uid", "state", "county", "rpt_date", "value", "daily_new")


def county_negative_revisions(cases: DataFrame, deaths: DataFrame) -> DataFrame:
    """Every county day whose running total fell, with the size of the drop."""
    return long_measures(cases, deaths).filter(F.col("daily_new") < 0).select(
        "measure", "uid", "state", "county", "rpt_date", "previous_value", "value", "daily_new")


def series_positions(cases: DataFrame, deaths: DataFrame) -> DataFrame:
    """Zero-based position of each observation within its series (per uid).

    Every row holds every date column, so a series' first date is the
    table's first date column: no window is needed.
    """
    parts = [long_series(df, measure, with_changes=False).select(
        "measure", "uid", "rpt_date", "position",
        F.lit(date_columns(df)[0][1]).alias("first_date"))
        for df, measure in ((cases, "confirmed"), (deaths, "deaths"))]
    return parts[0].unionByName(parts[1])


def jurisdiction_series(cases: DataFrame, deaths: DataFrame, neighbours: bool = False) -> DataFrame:
    """Per measure and jurisdiction the array ``daily``, with the sum of the non-NULL daily changes for each date, and their ``total``.

    A state or county has deaths only if it also appears in the cases table (the nation
    always does).  The changes are summed and moved in stretches of dates, not date by date.
    More input rows are gathered by more tasks; with ``neighbours`` each takes a range of names.
    """
    tasks = series_tasks(cases, deaths)
    stretches = change_stretches({"confirmed": cases, "deaths": deaths}, tasks)
    # Summed where the rows are first, so that a large state or the nation moves as a few rows of each task.
    sums = jurisdiction_rows(stretches).groupBy("share", *JURISDICTION, "stretch").agg(*_summed(STRETCH_COLUMNS))
    # Dealt by jurisdiction, so that stretches are gathered where both measures of a jurisdiction are.
    deal = sums.repartitionByRange if neighbours else sums.repartition
    whole = deal(tasks, "level", "state", "county").groupBy(*JURISDICTION, "stretch").agg(*_summed(STRETCH_COLUMNS))
    gathered = whole.groupBy(*JURISDICTION).agg(
        F.sort_array(F.collect_list(F.struct("stretch", F.array(*STRETCH_COLUMNS).alias("changes")))).alias("_parts"),
        F.sum(F.expr(" + ".join(STRETCH_COLUMNS))).alias("total"))
    dates = _by_measure(*(str(len(date_columns(wide))) for wide in (cases, deaths)))
    return _found_in_cases(gathered).select(
        *JURISDICTION, F.slice(F.flatten("_parts.changes"), F.lit(1), dates).alias("daily"), "total")


def _summed(columns: Sequence[str]) -> list[Column]:
    return [F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in columns]


def _by_measure(confirmed: str, deaths: str) -> Column:
    return F.expr(f"CASE WHEN measure = 'confirmed' THEN {confirmed} ELSE {deaths} END")


def _found_in_cases(rows: DataFrame) -> DataFrame:
    """Rows of the jurisdictions that have confirmed cases rows."""
    jurisdiction = Window.partitionBy("level", "state", "county")
    return (rows.withColumn("_in_cases", F.max(F.col("measure") == "confirmed").over(jurisdiction))
            .filter("_in_cases").drop("_in_cases"))


def drawn_series(series: DataFrame, calendars: dict[str, list[dt.date]]) -> DataFrame:
    """Series cut to their last dates, those of ``calendars``."""
    drawn = _by_measure(*(str(len(calendars[measure])) for measure in ("confirmed", "deaths")))
    return series.withColumn("daily", F.slice("daily", F.size("daily") - drawn + 1, drawn))


def series_trends(series: DataFrame, calendars: dict[str, list[dt.date]], window: int = 21, order: int = 2) -> DataFrame:
    """Chart rows of jurisdiction series: one for each date of their measure's calendar, smoothed."""
    day = _by_measure(*(f"get({_dates(calendars[measure])}, position)" for measure in ("confirmed", "deaths")))
    return savgol_points(drawn_series(series, calendars), "daily", "daily_new", window, order).select(
        *JURISDICTION, day.alias("rpt_date"), "daily_new", "trend", "total")


def _dates(days: list[dt.date]) -> str:
    return f"CAST(array({', '.join(f"DATE'{day}'" for day in days)}) AS ARRAY<DATE>)"


def jurisdiction_trends(cases: DataFrame, deaths: DataFrame, cutoff: dt.date = DEFAULT_CUTOFF,
                        window: int = 21, order: int = 2) -> DataFrame:
    """Chart series for the nation, every state and every named county.

    daily_new per date after ``cutoff``; ``total`` sums every date (the cutoff
    only trims what is drawn); ``trend`` is the Savitzky-Golay smoothing of
    the drawn points, NULL for a series shorter than ``window``.
    """
    return series_trends(jurisdiction_series(cases, deaths), chart_calendars(cases, deaths, cutoff), window, order)


def single_jurisdiction_trend(cases: DataFrame, deaths: DataFrame, state: str,
                              county: str | None = None, cutoff: dt.date = DEFAULT_CUTOFF,
                              window: int = 21, order: int = 2) -> DataFrame:
    """The chart series of one state (``county`` None) or one county.

    The name filter is applied to the scans, so only that state's rows are
    read past the Parquet row-group filter.
    """
    def pick(df: DataFrame) -> DataFrame:
        df = df.filter(F.col("Province_State") == state)
        return df.filter(F.col("Admin2") == county) if county is not None else df

    level = "state" if county is None else "county"
    series = jurisdiction_series(pick(cases), pick(deaths)).filter(F.col("level") == level)
    return series_trends(series, chart_calendars(cases, deaths, cutoff), window, order).select(
        "measure", "rpt_date", "daily_new", "trend", "total")


def state_daily_new(cases: DataFrame, cutoff: dt.date = DEFAULT_CUTOFF) -> DataFrame:
    """Each state's daily new cases after ``cutoff``, summed from its counties."""
    return (long_series(cases, "confirmed")
            .filter(F.col("rpt_date") > F.lit(cutoff))
            .groupBy("state", "rpt_date")
            .agg(F.coalesce(F.sum("daily_new"), F.lit(0)).cast("bigint").alias("daily_new")))


def state_trend_all_dates(cases: DataFrame, deaths: DataFrame, window: int = 21,
                          order: int = 2) -> DataFrame:
    """Smoothed daily new cases and deaths of every state over all dates."""
    daily = (long_measures(cases, deaths)
             .groupBy("measure", "state", "rpt_date")
             .agg(F.coalesce(F.sum("daily_new"), F.lit(0)).cast("bigint").alias("daily_new")))
    return savgol_trend(daily, ("measure", "state"), "rpt_date", "daily_new", window, order)


def state_trend_with_band(cases: DataFrame, deaths: DataFrame, window: int = 21, order: int = 2,
                          n_basis: int = 10) -> DataFrame:
    """Both smoothers side by side for every state's daily series (all dates).

    ``trend`` is the Savitzky-Golay value, ``spline``/``lower``/``upper`` the
    penalised-spline fit and its 95% band, so the two can be compared.
    """
    smoothed = state_trend_all_dates(cases, deaths, window, order).withColumnRenamed("trend", "sg_trend")
    banded = spline_trend(smoothed, ("measure", "state"), "rpt_date", "daily_new", chart_calendars(cases, deaths),
                          n_basis=n_basis)
    return banded.select("measure", "state", "rpt_date", "daily_new", F.col("sg_trend").alias("trend"),
                         F.col("trend").alias("spline"), "lower", "upper")


def chart_calendars(cases: DataFrame, deaths: DataFrame, after: dt.date = dt.date.min) -> dict[str, list[dt.date]]:
    """The dates of each measure's table after a date."""
    return {measure: [day for _, day in date_columns(wide) if day > after]
            for measure, wide in (("confirmed", cases), ("deaths", deaths))}


def jurisdiction_splines(cases: DataFrame, deaths: DataFrame, cutoff: dt.date = DEFAULT_CUTOFF) -> DataFrame:
    """Penalised-spline trend and 95% band of every jurisdiction's daily series after ``cutoff``."""
    calendars = chart_calendars(cases, deaths, cutoff)
    return spline_series(drawn_series(jurisdiction_series(cases, deaths), calendars), "daily", "rpt_date", "daily_new", calendars).select(
        *JURISDICTION, "rpt_date", "daily_new", "trend", "lower", "upper")


def headline_totals(cases: DataFrame, deaths: DataFrame) -> DataFrame:
    """Sum of all daily changes per measure and jurisdiction, every date.

    Changes are summed inside the wide rows, so no row per date is made.
    """
    rows = change_totals(cases, "confirmed").unionByName(change_totals(deaths, "deaths"))
    totals = rollup_jurisdictions(rows, ["measure"], [F.sum("change").alias("total"), F.max("dates").alias("dates")])
    return _found_in_cases(totals).select(*JURISDICTION, "total", "dates")


def county_weekly_incidence(cases: DataFrame, deaths: DataFrame) -> DataFrame:
    """New cases of the last seven days per 100,000 people, for every county row and date.

    Population comes from the deaths row with the same UID; counties without one, or
    with nobody living there, are left out.  NULL where either count is missing.
    """
    people = deaths.filter("Population > 0").select("UID", F.col("Population").cast("bigint").alias("population"))
    weekly = weekly_changes(cases).select("UID", "Province_State", "Admin2", "rpt_date", "new_cases")
    return weekly.join(people, "UID").select(
        F.col("UID").alias("uid"), F.col("Province_State").alias("state"), F.col("Admin2").alias("county"),
        "rpt_date", "population", "new_cases",
        (F.col("new_cases") * 100000 / F.col("population")).alias("incidence"))


def cumulative_summary(cases: DataFrame, deaths: DataFrame) -> DataFrame:
    """Summed cumulative counts per jurisdiction and date, then differenced.

    Both tables go through one grouping-sets aggregation (no join): each long
    row carries its value in the column of its measure plus a presence flag.
    new_cases / new_deaths difference the sums; the first date counts in full.
    """
    long = long_measures(cases, deaths, with_changes=False)
    is_cases = F.col("measure") == "confirmed"
    tagged = long.select(
        "state", "county", F.col("rpt_date").alias("obs_date"),
        F.when(is_cases, F.col("value")).alias("c"),
        F.when(~is_cases, F.col("value")).alias("d"),
        is_cases.alias("in_c"), (~is_cases).alias("in_d"))
    summed = rollup_jurisdictions(tagged, ["obs_date"], [
        F.coalesce(F.sum("c"), F.lit(0)).cast("bigint").alias("cum_confirmed"),
        F.when(F.max("in_d"), F.coalesce(F.sum("d"), F.lit(0))).cast("bigint").alias("cum_deaths"),
        F.max("in_c").alias("in_c")]).filter("in_c")
    keys = ["level", "state", "county"]
    return summed.select(
        "level", "state", "county", "obs_date", "cum_confirmed",
        delta_from_zero("cum_confirmed", keys, "obs_date").alias("new_cases"),
        "cum_deaths", delta_from_zero("cum_deaths", keys, "obs_date").alias("new_deaths"))


def last_cumulative_totals(cases: DataFrame, deaths: DataFrame) -> DataFrame:
    """Summed cumulative cases and deaths on each jurisdiction's last date.

    Every row of a wide table has every date, so only the last date's column is read.
    """
    columns = ["UID", "FIPS", "Admin2", "Province_State", date_columns(cases)[-1][0]]
    last_cases = cases.select(*columns)
    last_deaths = deaths.select(*columns) if columns[-1] in deaths.columns else last_cases.limit(0)
    return cumulative_summary(last_cases, last_deaths).select(
        "level", "state", "county", F.col("obs_date").alias("last_date"), "cum_confirmed", "cum_deaths")


def _with_known_changes(cases: DataFrame, deaths: DataFrame) -> DataFrame:
    """deaths, with the sum of its changes between neighbouring dates of cases in the column of the last one.

    In a stretch of dates without a gap the changes add up to its last value less its
    first; from the first date of all on, they start at zero.
    """
    dates = [c for c, _ in date_columns(cases)]
    if set(dates) <= set(deaths.columns):
        return deaths
    total = F.lit(0).cast("bigint")
    for before, column, after in zip([None, *dates[:-1]], dates, [*dates[1:], None], strict=True):
        if column in deaths.columns:
            value = F.coalesce(F.col(column), F.lit(0))
            if after not in deaths.columns:
                total += value
            if before is not None and before not in deaths.columns:
                total -= value
    return deaths.withColumn(dates[-1], total)


def delta_rules_gap(cases: DataFrame, deaths: DataFrame) -> DataFrame:
    """Difference-then-sum totals against sum-then-difference totals.

    The two disagree because differencing a sum starts from the first
    cumulative value while differencing each county starts from zero.  The
    differences of a sum add up to its last value.  Where the deaths table lacks
    dates of the cases table, the changes into and out of them are unknown and left out.
    """
    diff_then_sum = (headline_totals(cases, deaths)
                     .filter(F.col("level") != "county")
                     .select("measure", "level", "state", F.col("total").alias("diff_then_sum")))
    summary = last_cumulative_totals(cases, _with_known_changes(cases, deaths)).filter(F.col("level") != "county").select(
        "level", "state", F.col("cum_confirmed").alias("confirmed"),
        F.coalesce("cum_deaths", F.lit(0)).cast("bigint").alias("deaths"))
    sum_then_diff = summary.unpivot(["level", "state"], ["confirmed", "deaths"],
                                    "measure", "sum_then_diff")
    joined = diff_then_sum.alias("a").join(
        sum_then_diff.alias("b"),
        (F.col("a.measure") == F.col("b.measure")) & (F.col("a.level") == F.col("b.level"))
        & F.col("a.state").eqNullSafe(F.col("b.state")))
    return joined.select("a.measure", "a.level", "a.state", "a.diff_then_sum", "b.sum_then_diff",
                         (F.col("b.sum_then_diff") - F.col("a.diff_then_sum")).alias("gap"))


def deaths_only_jurisdictions(cases: DataFrame, deaths: DataFrame) -> DataFrame:
    """States and named counties found in the deaths table but not in cases."""
    def keys(df: DataFrame) -> DataFrame:
        return df.select(F.col("Province_State").alias("state"), F.col("Admin2").alias("county"))

    d = rollup_jurisdictions(keys(deaths), [], [F.count(F.lit(1)).alias("rows")]) \
        .filter(F.col("level") != "nation")
    c = rollup_jurisdictions(keys(cases), [], [F.lit(1).alias("one")]) \
        .filter(F.col("level") != "nation").select("level", "state", "county")
    cond = ((d["level"] == c["level"]) & (d["state"] == c["state"])
            & d["county"].eqNullSafe(c["county"]))
    return d.join(c, cond, "left_anti").select("level", "state", "county", "rows")


def jurisdiction_list(cases: DataFrame, deaths: DataFrame) -> DataFrame:
    """Every state with its counties and series counts in each table."""
    c = cases.groupBy(F.col("Province_State").alias("state")).agg(
        F.count_distinct("Admin2").alias("counties"),
        F.count(F.lit(1)).alias("confirmed_series"),
        F.count_if(F.col("Admin2").isNull()).alias("unnamed_series"),
        F.lit(True).alias("in_confirmed"))
    d = deaths.groupBy(F.col("Province_State").alias("state")).agg(
        F.count(F.lit(1)).alias("deaths_series"))
    j = c.join(d, "state", "full")
    zero = F.lit(0).cast("bigint")
    return j.select("state", F.coalesce("counties", zero).alias("counties"),
                    F.coalesce("confirmed_series", zero).alias("confirmed_series"),
                    F.coalesce("deaths_series", zero).alias("deaths_series"),
                    F.coalesce("unnamed_series", zero).alias("unnamed_series"),
                    F.coalesce("in_confirmed", F.lit(False)).alias("in_confirmed"))


def preview_long_series(cases: DataFrame, n: int = 1000) -> DataFrame:
    """First ``n`` rows of the long cases series by state, county (NULL last), date, uid.

    They come from the first ``n`` wide rows, so only those are expanded.
    """
    first = cases.orderBy(F.asc("Province_State"), F.asc_nulls_last("Admin2"), F.asc("UID")).limit(n)
    order = [F.col("state").asc(), F.col("county").asc_nulls_last(),
             F.col("rpt_date").asc(), F.col("uid").asc()]
    top = long_series(first, "confirmed", with_changes=False).orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "state", "county", "fips", "uid", "rpt_date", "value")
