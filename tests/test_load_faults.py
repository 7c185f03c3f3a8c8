"""Loads after a run that broke off, badly named files, rewritten inputs and whole numbers written as 12.0."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from cumulus import jobs
from cumulus.plans import loads
from cumulus.schemas import STATE_FACT_SCHEMA, US_REPORT_SCHEMA
from cumulus.sources.file_texts import folder_files, report_rows
from cumulus.streaming import reports as streams


def _reports(spark, days):
    rows = [("Ash", "US", d, f"{d:%m-%d-%Y}.csv", dt.datetime(2021, 1, 9)) for d in days]
    base = spark.createDataFrame(rows, "Province_State string, Country_Region string, day date, file_name string, "
                                       "file_time timestamp_ntz")
    missing = [f for f in US_REPORT_SCHEMA.fields if f.name not in base.columns]
    return base.select("*", *(F.lit(None).cast(f.dataType).alias(f.name) for f in missing))


def test_a_run_that_broke_off_is_made_up_for(spark, scratch):
    target, days = f"{scratch}/fact", [dt.date(2021, 1, d) for d in (1, 2, 3, 4)]
    loads.load_state_reports(spark, _reports(spark, days[:1]), target, dt.date(2021, 1, 1))
    # A run over days 2 to 4 that stopped once only day 4 was there.
    loads._note(spark, target, days[0], True)
    loads.write_days(loads.clean_state_rows(_reports(spark, days[3:])), target)
    assert [r.add_date for r in loads.read_fact(spark, target, STATE_FACT_SCHEMA).collect()] == days[:1]
    assert loads.high_water_mark(spark, target, STATE_FACT_SCHEMA) == days[0]
    fact = loads.load_state_reports(spark, _reports(spark, days), target, dt.date(2021, 1, 4))
    assert sorted(r.add_date for r in fact.select("add_date").collect()) == days
    assert loads.high_water_mark(spark, target, STATE_FACT_SCHEMA) == days[3]


def test_a_load_with_nothing_due_does_not_look_at_the_feed(spark, scratch):
    target, day = f"{scratch}/fact", dt.date(2021, 1, 1)
    loads.load_state_reports(spark, _reports(spark, [day]), target, day)
    run = loads.incremental_load(spark, None, target, None, STATE_FACT_SCHEMA, day)
    assert run.mark_before == day


def test_scans_are_filtered_by_file_name(spark, scratch):
    days = [dt.date(2021, 1, d) for d in (1, 2, 3, 4)]
    _reports(spark, days).write.parquet(f"{scratch}/reports")
    stacked = spark.read.parquet(f"{scratch}/reports")
    seen = []

    def transform(rows):
        seen.append(rows._jdf.queryExecution().executedPlan().toString())
        return loads.clean_state_rows(rows)

    for last in days[1::2]:
        loads.incremental_load(spark, stacked, f"{scratch}/fact", transform, STATE_FACT_SCHEMA, last)
    assert "In(file_name, [01-03-2021.csv,01-04-2021.csv])" in seen[1].split("PushedFilters")[1]
    assert sorted(r.add_date for r in loads.read_fact(spark, f"{scratch}/fact", STATE_FACT_SCHEMA).collect()) == days
    latest = loads.latest_report(stacked, days[2], F.col("Country_Region") == "US")
    assert [r.add_date for r in latest.collect()] == [days[2]]
    assert "EqualTo(file_name,01-03-2021.csv)" in latest._jdf.queryExecution().executedPlan().toString().split("PushedFilters")[1]
    assert loads.latest_report(stacked, dt.date(2020, 1, 1), F.col("Country_Region") == "US").isEmpty()


def test_files_without_a_date_are_reported(spark):
    reports = _reports(spark, [dt.date(2021, 1, 1)]).withColumn("file_name", F.lit("latest.csv"))
    row = loads.file_inventory(reports, "us").first()
    assert (row.file_date, row.days_late, row.rows) == (None, None, 1)
    assert [r.reason for r in loads.state_load_rejects(reports).collect()] == ["no report date"]


def test_rates_follow_a_rewritten_input_and_streams_read_folders(spark, data_root, scratch):
    source = f"{data_root}/sf0.001"
    reports = spark.read.parquet(f"{source}/us_daily_reports.parquet")
    spark.read.parquet(f"{source}/state_dim.parquet").write.parquet(f"{scratch}/state_dim.parquet")
    path = f"{scratch}/us_daily_reports.parquet"
    reports.repartition(3).write.parquet(path)
    before = {r.abbr: r.incident_rate for r in jobs.latest_incidence(spark, scratch).collect()}
    assert jobs.stream_state_daily(spark, scratch).count() == jobs.load_state_daily(spark, scratch).count() > 0
    reports.withColumn("Incident_Rate", F.col("Incident_Rate") * 2).write.mode("overwrite").parquet(path)
    after = {r.abbr: r.incident_rate for r in jobs.latest_incidence(spark, scratch).collect()}
    assert before and after == {k: 2 * v for k, v in before.items()}


def test_whole_numbers_may_have_a_decimal_point(spark, scratch):
    os.makedirs(f"{scratch}/in")
    names = US_REPORT_SCHEMA.fieldNames()
    cells = {"Province_State": "Ash", "Country_Region": "US", "FIPS": "1.0", "UID": "84000001.0", "Recovered": "5.0"}
    with open(f"{scratch}/in/01-02-2021.csv", "w") as out:
        out.write(",".join(names) + "\n" + ",".join(cells.get(n, "") for n in names) + "\n")
    batch = report_rows(folder_files(spark, f"{scratch}/in"), US_REPORT_SCHEMA)
    stream = streams.report_stream(spark, f"{scratch}/in", US_REPORT_SCHEMA, fmt="csv", glob="*.csv")
    streams.stream_state_daily(stream, f"{scratch}/fact", f"{scratch}/checkpoint").awaitTermination()
    for fact in (loads.clean_state_rows(batch), loads.read_fact(spark, f"{scratch}/fact", STATE_FACT_SCHEMA)):
        row = fact.first()
        assert (row.fips, row.uid, row.recovered) == (1, 84000001, 5)
