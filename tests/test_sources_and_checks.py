"""CSV sources, table checks, the spline trend and plan shapes."""

from __future__ import annotations

import datetime as dt
import os
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from cumulus.operators import reshape
from cumulus.operators.spline import Z95, orthonormal_basis, spline_series, spline_trend
from cumulus.plans import trends
from cumulus.schemas import US_REPORT_SCHEMA
from cumulus.sources.file_texts import available_reports, folder_files, report_rows, wide_table
from cumulus.sources.tables import table
from cumulus.sources.wide import BadHeaderError, check_headers
from fixtures import DAYS, wide_tables


def test_wide_csv_with_slash_dates_and_quoted_commas(spark, scratch):
    path = os.path.join(scratch, "cases.csv")
    with open(path, "w") as fh:
        # Made-up rows: a quoted comma in the key, an NA cell and a count written as 5.0.
        fh.write('UID,FIPS,Admin2,Province_State,Combined_Key,1/22/20,1/23/20,1/24/20\n')
        fh.write('1,1001,Ash,Alpha,"Ash, Alpha, US",1,2,5.0\n')
        fh.write('2,NA,,Isle,"Isle, US",0,NA,3\n')
    df = wide_table(folder_files(spark, scratch))
    assert [c for c in df.columns if c.startswith("d_")] == ["d_2020_01_22", "d_2020_01_23", "d_2020_01_24"]
    rows = {r.UID: r for r in df.collect()}
    assert rows[1].d_2020_01_24 == 5 and rows[1].Combined_Key == "Ash, Alpha, US"
    assert rows[2].FIPS is None and rows[2].d_2020_01_23 is None and rows[2].Admin2 is None


def test_unknown_header_is_rejected(spark):
    cases, _ = wide_tables(spark)
    with pytest.raises(BadHeaderError):
        check_headers(cases.withColumn("d_2020_02_30", F.lit(1)))
    with pytest.raises(BadHeaderError):
        trends.jurisdiction_trends(cases.withColumn("notes", F.lit("x")), cases)


def test_report_files_with_reordered_headers(spark, scratch):
    folder = os.path.join(scratch, "reports")
    os.makedirs(folder)
    with open(os.path.join(folder, "01-02-2021.csv"), "w") as fh:
        fh.write("Province_State,Country_Region,Confirmed,Deaths\nAlpha,US,10,1\n")
    with open(os.path.join(folder, "01-03-2021.csv"), "w") as fh:
        fh.write("Country_Region,Deaths,Province_State,Confirmed,FIPS\nUS,2,Alpha,12,1\n")
    files = folder_files(spark, folder)
    rows = report_rows(files, US_REPORT_SCHEMA).orderBy("file_name").collect()
    assert [(r.file_name, r.Confirmed, r.Deaths, r.FIPS) for r in rows] == [
        ("01-02-2021.csv", 10, 1, None), ("01-03-2021.csv", 12, 2, 1)]
    later = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None) + dt.timedelta(1)
    wanted = spark.createDataFrame([(f"01-0{d}-2021.csv", later) for d in (1, 2)] + [("01-03-2021.csv", dt.datetime(2021, 1, 1))],
                                   "file_name string, run_time timestamp_ntz")
    files = files.withColumns({"feed": F.lit("us"), "desk": F.lit(0), "file_id": F.crc32("file_name")})
    assert [r.file_name for r in available_reports(files, wanted).collect()] == ["01-02-2021.csv"]


def _fit(x, y):
    """Trend and half the band's width of one series, every penalty tried in turn."""
    basis, shrinks = orthonormal_basis(x)
    best = None
    for shrink in shrinks:
        fitted = basis @ (shrink * (basis.T @ y))
        freedom = len(y) - shrink.sum()
        variance = ((y - fitted) ** 2).sum() / freedom
        if best is None or variance / freedom < best[0]:
            best = (variance / freedom, fitted, Z95 * np.sqrt((basis ** 2 * shrink).sum(axis=1) * variance))
    return best[1:]


def test_spline_reproduces_lines_and_is_no_interpolation():
    x = np.arange(60.0) + 737000
    for y in (np.full(60, 4.0), 3.0 + 0.25 * (x - x[0])):
        assert np.allclose(_fit(x, y)[0], y, atol=1e-6)
    basis, _ = orthonormal_basis(x)
    assert np.allclose(basis.T @ basis, np.eye(10), atol=1e-6)


def test_spline_trend_per_series(spark):
    start, rng = dt.date(2021, 1, 1), np.random.default_rng(2)
    calendars = {"x": [start + dt.timedelta(days=2 * i) for i in range(60)], "y": [start + dt.timedelta(days=i) for i in range(25)],
                 "short": [start + dt.timedelta(days=i) for i in range(5)]}
    series = {(m, k): np.round(1000 * np.sin(np.arange(len(days)) / (5 + k)) + rng.normal(size=len(days)) * 90)
              for m, days in calendars.items() for k in range(3)}
    rows = [(m, k, day, float(y)) for (m, k), ys in series.items() for day, y in zip(calendars[m], ys, strict=True)]
    rows += [("x", 9, day, None if i == 7 else 1.0) for i, day in enumerate(calendars["x"])]
    df = spark.createDataFrame(rows, "measure string, key int, day date, y double")
    out = spline_trend(df, ["measure", "key"], "day", "y", calendars)
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Pandas" not in plan
    found = {(r.measure, r.key, r.day): r for r in out.collect()}
    assert len(found) == len(rows)
    for (m, k), ys in series.items():
        got = [found[m, k, day] for day in calendars[m]]
        if m == "short":
            assert all(r.trend is None and r.lower is None for r in got)
            continue
        trend, band = _fit(np.array([day.toordinal() for day in calendars[m]], float), ys)
        assert np.allclose([r.trend for r in got], trend, rtol=1e-6, atol=1e-6)
        assert np.allclose([r.upper - r.trend for r in got], band, rtol=1e-6, atol=1e-6)
        assert np.allclose([r.trend - r.lower for r in got], band, rtol=1e-6, atol=1e-6)
    assert all(r.trend is None for (_, k, _), r in found.items() if k == 9)


def test_trend_plan_has_two_exchanges_and_no_python(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    plan = trends.jurisdiction_trends(table(spark, folder, "confirmed_wide"),
                                      table(spark, folder, "deaths_wide"))._jdf.queryExecution() \
        .executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    # Two shuffles: the rollup and the per-jurisdiction windows (plus the spread of the small input).
    assert plan.count("Exchange hashpartitioning") == 2


def test_chart_series_move_without_a_row_per_date(spark):
    cases, deaths = wide_tables(spark)
    for rows in (trends.jurisdiction_trends(cases, deaths), trends.jurisdiction_splines(cases, deaths)):
        steps = rows._jdf.queryExecution().executedPlan().toString().splitlines()
        moved = [step for step in steps if re.search(r"[-:] *(Exchange hash|Sort |Window )", step)]
        assert moved and not any("rpt_date" in step or "position" in step for step in moved)


def test_whole_series_get_the_spline_of_their_rows(spark):
    days = {m: [dt.date(2021, 1, 1) + dt.timedelta(days=step * i) for i in range(n)] for m, step, n in (("x", 2, 40), ("y", 1, 25), ("z", 1, 4))}
    df = spark.createDataFrame([(m, k, [(7 * i * (k + 2)) % 31 for i in range(len(d))]) for m, d in days.items() for k in range(2)],
                               "measure string, key int, ys array<bigint>")
    got = {(r.measure, r.key, r.day): r for r in spline_series(df, "ys", "day", "y", days).collect()}
    rows = spark.createDataFrame([(r.measure, r.key, day, y) for r in df.collect() for day, y in zip(days[r.measure], r.ys, strict=True)],
                                 "measure string, key int, day date, y bigint")
    want = spline_trend(rows, ["measure", "key"], "day", "y", days).collect()
    assert len(got) == len(want) == 138
    for r in want:
        found = got[r.measure, r.key, r.day]
        assert found.y == r.y
        for a, b in zip(found[-3:], r[-3:], strict=True):
            assert a == (None if b is None else pytest.approx(b, abs=1e-6))


def test_state_trend_with_band_keeps_both_smoothers(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    cases, deaths = table(spark, folder, "confirmed_wide"), table(spark, folder, "deaths_wide")
    both = trends.state_trend_with_band(cases, deaths).select("measure", "state", "rpt_date", "trend", "spline",
                                                              "lower", "upper")
    alone = trends.state_trend_all_dates(cases, deaths).select("measure", "state", "rpt_date",
                                                               F.col("trend").alias("sg"))
    joined = both.join(alone, ["measure", "state", "rpt_date"]).collect()
    assert len(joined) == alone.count() == both.count()
    for r in joined:
        assert (r.trend is None and r.sg is None) or r.trend == pytest.approx(r.sg)
        assert r.lower <= r.spline + 1e-9 <= r.upper + 2e-9


def test_latest_rates_prune_to_one_day(spark, scratch):
    from cumulus.plans import loads, rates
    from fixtures import state_dim, us_report, us_reports

    t = dt.datetime(2021, 1, 5)
    reports = us_reports(spark, [us_report("Alpha", "US", None, 1, 5.0, 1.0, f"01-0{d}-2021.csv", t)
                                 for d in (1, 2, 3)])
    fact = loads.load_state_reports(spark, reports, f"{scratch}/fact", dt.date(2021, 1, 4))
    latest = rates.latest_incidence(fact, state_dim(spark))
    plan = latest._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(add_date" in plan or "add_date" in plan.split("PartitionFilters")[1][:200]
    assert [r.abbr for r in latest.collect()] == ["AL"]


def test_outline_csv_round_trip(spark, scratch):
    from cumulus.sources.tables import read_outlines
    from fixtures import square_outlines

    square_outlines(spark).write.option("header", True).csv(f"{scratch}/outlines")
    back = read_outlines(spark, f"{scratch}/outlines", "csv")
    assert sorted(back.collect()) == sorted(square_outlines(spark).collect())


def test_chart_series_of_many_counties_are_shared_by_tasks(spark, monkeypatch):
    monkeypatch.setattr(reshape, "SERIES_PER_TASK", 10)
    counts = list(range(len(DAYS)))
    cases, deaths = wide_tables(spark, [("Oz", f"C{k}", counts, counts) for k in range(60)])
    shares = trends.jurisdiction_trends(cases, deaths, DAYS[0]).groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in shares) == 124 * (len(DAYS) - 1)
    assert max(r["count"] for r in shares) <= 40 * (len(DAYS) - 1)


def test_memory_of_chart_series_follows_the_rows_of_a_task(spark, monkeypatch):
    monkeypatch.setattr(reshape, "SERIES_PER_TASK", 10)
    counts = list(range(len(DAYS)))
    rows = trends.jurisdiction_trends(*wide_tables(spark, [("Oz", f"C{k}", counts, counts) for k in range(60)]))
    moves = re.findall(r"Exchange hashpartitioning\(.*, (\d+)\)", rows._jdf.queryExecution().executedPlan().toString())
    assert moves == ["12", "12"]
