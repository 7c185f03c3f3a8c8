"""Hand-computed cases for deltas, rollups, smoothing, loads, rates and maps."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from cumulus.functions.geo import albers_xy
from cumulus.plans import loads, maps, rates, trends
from cumulus.schemas import STATE_FACT_SCHEMA, WORLD_FACT_SCHEMA
from fixtures import (DAYS, square_outlines, state_dim, us_report, us_reports, wide_tables,
                      world_report, world_reports)

CUTOFF = dt.date(2020, 1, 27)


def _by_key(rows, *cols):
    return {tuple(r[c] for c in cols): r for r in rows}


def test_county_changes_start_at_zero_and_keep_revisions(spark):
    cases, deaths = wide_tables(spark)
    rows = trends.county_daily_new(cases, deaths).filter("measure = 'confirmed'").collect()
    got = {}
    for r in sorted(rows, key=lambda r: r.rpt_date):
        got.setdefault((r.state, r.county), []).append(r.daily_new)
    assert got[("Alpha", "Ash")] == [0, 1, 4, -1]
    assert got[("Alpha", "Birch")] == [0, 1, 0, 4]
    assert got[("Beta", "Ash")] == [0, 0, 2, 3]
    assert got[("Isle", None)] == [0, 0, 0, 0]
    named = trends.county_daily_new(cases, deaths, null_keys="series").filter("measure = 'confirmed'").collect()
    assert [r.daily_new for r in sorted(named, key=lambda r: r.rpt_date) if r.state == "Isle"] == [0, 3, 0, 5]
    assert len([r for r in named if r.state != "Isle" and r in rows]) == 12


def test_rollup_after_cutoff_and_totals(spark):
    cases, deaths = wide_tables(spark)
    rows = trends.jurisdiction_trends(cases, deaths, CUTOFF).collect()
    assert all(r.trend is None for r in rows)
    assert {r.rpt_date for r in rows} == {DAYS[2], DAYS[3]}
    series = {}
    for r in sorted(rows, key=lambda r: r.rpt_date):
        series.setdefault((r.measure, r.level, r.state, r.county), []).append((r.daily_new, r.total))

    def check(measure, level, state, county, new, total):
        got = series[(measure, level, state, county)]
        assert [g[0] for g in got] == new and {g[1] for g in got} == {total}

    check("confirmed", "nation", None, None, [6, 6], 14)
    check("deaths", "nation", None, None, [1, 3], 4)
    check("confirmed", "state", "Alpha", None, [4, 3], 9)
    check("deaths", "state", "Alpha", None, [1, 1], 2)
    check("confirmed", "state", "Beta", None, [2, 3], 5)
    check("deaths", "state", "Beta", None, [0, 2], 2)
    check("confirmed", "state", "Isle", None, [0, 0], 0)
    check("deaths", "state", "Isle", None, [0, 0], 0)
    counties = {(k[2], k[3]) for k in series if k[1] == "county"}
    assert counties == {("Alpha", "Ash"), ("Alpha", "Birch"), ("Beta", "Ash")}


def test_cumulative_summary_counts_first_date_in_full(spark):
    cases, deaths = wide_tables(spark)
    rows = sorted(trends.cumulative_summary(cases, deaths).filter("level = 'nation'").collect(),
                  key=lambda r: r.obs_date)
    assert [r.cum_confirmed for r in rows] == [13, 18, 24, 35]
    assert [r.new_cases for r in rows] == [13, 5, 6, 11]
    assert [r.cum_deaths for r in rows] == [1, 1, 3, 6]
    assert [r.new_deaths for r in rows] == [1, 0, 2, 3]


def test_cumulative_summary_missing_death_day(spark):
    cases, deaths = wide_tables(spark, drop_death_day=DAYS[2])
    rows = sorted(trends.cumulative_summary(cases, deaths).filter("level = 'nation'").collect(),
                  key=lambda r: r.obs_date)
    assert [r.new_deaths for r in rows] == [1, 0, None, None]


@pytest.mark.parametrize("day", [DAYS[0], DAYS[2], DAYS[3]])
def test_delta_rules_gap_missing_death_day(spark, day):
    cases, deaths = wide_tables(spark, drop_death_day=day)
    summed = {(r.level, r.state): r.total for r in trends.cumulative_summary(cases, deaths).filter("level <> 'county'")
              .groupBy("level", "state").agg(F.coalesce(F.sum("new_deaths"), F.lit(0)).alias("total")).collect()}
    found = trends.delta_rules_gap(cases, deaths).filter("measure = 'deaths'").collect()
    assert found and all(r.sum_then_diff == summed[r.level, r.state] for r in found)


def _series(spark, values):
    start = dt.date(2021, 1, 1)
    return spark.createDataFrame([("s", start + dt.timedelta(days=i), v) for i, v in enumerate(values)],
                                 "key string, day date, y bigint")


def _g3_reports(spark, late=False):
    t = dt.datetime(2021, 1, 4, 5, 30)
    rows = [
        us_report("Alpha", "US", dt.datetime(2021, 1, 1, 5, 0), 1, 250.0, 0.5, "01-01-2021.csv", t),
        us_report("Alpha", "US", t, 1, 300.0, 1.0, "01-03-2021.csv", t),
        us_report("Beta", "US", None, 2, 100.0, 3.0, "01-03-2021.csv", t),
        us_report("Isle", "US", t, None, None, None, "01-03-2021.csv", t),
        us_report("Far", "Elsewhere", t, 9, 50.0, 2.0, "01-03-2021.csv", t),
    ]
    if late:
        rows.append(us_report("Alpha", "US", t, 1, 280.0, 0.9, "01-02-2021.csv", dt.datetime(2021, 1, 5)))
    return us_reports(spark, rows)


def _seeded_target(spark, scratch):
    target = f"{scratch}/state"
    seed = _g3_reports(spark).filter(F.col("file_name") == "01-01-2021.csv")
    loads.write_days(loads.clean_state_rows(seed), target)
    return target


def test_state_load_from_mark(spark, scratch):
    target = _seeded_target(spark, scratch)
    fact = loads.load_state_reports(spark, _g3_reports(spark), target, dt.date(2021, 1, 4))
    day = fact.filter(F.col("add_date") == dt.date(2021, 1, 3)).collect()
    assert len(day) == 3
    rows = _by_key(day, "province_state")
    assert rows[("Beta",)].last_update == dt.datetime(2021, 1, 3)
    assert rows[("Isle",)].fips == 0 and rows[("Isle",)].incident_rate == 0.0
    assert rows[("Isle",)].mortality_rate == 0.0
    assert fact.count() == 4
    again = loads.load_state_reports(spark, _g3_reports(spark), target, dt.date(2021, 1, 4))
    assert again.count() == 4


def test_state_load_ignores_late_file_behind_mark(spark, scratch):
    target = _seeded_target(spark, scratch)
    loads.load_state_reports(spark, _g3_reports(spark), target, dt.date(2021, 1, 4))
    fact = loads.load_state_reports(spark, _g3_reports(spark, late=True), target, dt.date(2021, 1, 5))
    assert fact.filter(F.col("add_date") == dt.date(2021, 1, 2)).count() == 0


def test_state_load_empty_target_begins_at_earliest_file(spark, scratch):
    fact = loads.load_state_reports(spark, _g3_reports(spark), f"{scratch}/empty", dt.date(2021, 1, 4))
    assert {r.add_date for r in fact.select("add_date").distinct().collect()} == {
        dt.date(2021, 1, 1), dt.date(2021, 1, 3)}


def test_backfill_replaces_days_without_duplicates(spark, scratch):
    target = f"{scratch}/state"
    reports = _g3_reports(spark)
    loads.load_state_reports(spark, reports, target, dt.date(2021, 1, 4))
    loads.reload_days(reports, target, [dt.date(2021, 1, 3), dt.date(2021, 1, 2)])
    fact = loads.read_fact(spark, target, STATE_FACT_SCHEMA)
    assert fact.count() == 4


def _g4(spark):
    t = dt.datetime(2021, 1, 2)
    f = "01-01-2021.csv"
    return world_reports(spark, [
        world_report("Northland", 10, 1, 4, f, t), world_report("Northland", 5, 0, None, f, t),
        world_report("Cote d'Or", 7, 2, 3, f, t), world_report("Southland", None, 1, 1, f, t),
        world_report(None, 9, 9, 9, f, t)])


@pytest.mark.parametrize("nulls, northland, southland", [
    ("propagate", (15, 1, 0), (None, 1, 1)),
    ("skip", (15, 1, 4), (None, 1, 1)),
    ("fill", (15, 1, 4), (0, 1, 1)),
])
def test_world_country_sums(spark, nulls, northland, southland):
    rows = _by_key(loads.country_totals(_g4(spark), nulls).collect(), "country")
    assert set(rows) == {("Northland",), ("Cote d'Or",), ("Southland",)}
    pick = lambda r: (r.confirmed, r.deaths, r.recovered)
    assert pick(rows[("Northland",)]) == northland
    assert pick(rows[("Southland",)]) == southland
    assert pick(rows[("Cote d'Or",)]) == (7, 2, 3)
    assert rows[("Northland",)].last_update == dt.date(2021, 1, 1)


def test_world_load_rerun_adds_nothing(spark, scratch):
    target = f"{scratch}/world"
    loads.load_world_reports(spark, _g4(spark), target, dt.date(2021, 1, 4))
    fact = loads.load_world_reports(spark, _g4(spark), target, dt.date(2021, 1, 4))
    assert fact.count() == 3
    assert fact.schema == WORLD_FACT_SCHEMA


def _g5_fact(spark, scratch):
    target = _seeded_target(spark, scratch)
    return loads.load_state_reports(spark, _g3_reports(spark), target, dt.date(2021, 1, 4))


def test_latest_rates_keep_their_own_region(spark, scratch):
    fact, dim = _g5_fact(spark, scratch), state_dim(spark)
    inc = rates.latest_incidence(fact, dim).collect()
    assert [(r.region, r.incident_rate) for r in inc] == [("beta", 100.0), ("alpha", 300.0)]
    mort = rates.latest_mortality(fact, dim).collect()
    assert [(r.region, r.mortality_rate) for r in mort] == [("alpha", 1.0), ("beta", 3.0)]


def test_choropleth_fill_positions(spark, scratch):
    fact, dim = _g5_fact(spark, scratch), state_dim(spark)
    out = maps.choropleth(square_outlines(spark), rates.latest_incidence(fact, dim), "incident_rate").collect()
    assert len(out) == 12
    fill = {r.region: r.fill_position for r in out}
    assert fill["alpha"] == 1.0
    assert fill["beta"] == pytest.approx(2 / 3)
    assert fill["gamma"] is None
    assert sorted(r.order for r in out) == list(range(1, 13))


def test_albers_reference_point(spark):
    x, y = albers_xy(F.col("lon"), F.col("lat"), lat1=29.5, lat2=45.5, lat0=23.0, lon0=-96.0)
    row = spark.createDataFrame([(-75.0, 35.0)], "lon double, lat double").select(x.alias("x"), y.alias("y")).first()
    assert math.isclose(row.x, 0.2952720, abs_tol=5e-8)
    assert math.isclose(row.y, 0.2416774, abs_tol=5e-8)


def test_large_day_is_written_by_several_tasks(spark, scratch):
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    rows = spark.range(0, 200_000, 1, 8).select("id", F.uuid().alias("text"), F.lit(dt.date(2021, 1, 4)).alias("add_date"))
    before = spark.conf.get(size)
    spark.conf.set(size, "1m")
    try:
        loads.write_days(rows, f"{scratch}/fact")
    finally:
        spark.conf.set(size, before)
    fact = spark.read.parquet(f"{scratch}/fact")
    assert len(fact.inputFiles()) > 1
    assert fact.select("id").distinct().count() == fact.count() == 200_000
