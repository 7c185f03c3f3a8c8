"""Daily batch runs and streams over report files, checked against brute force."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cumulus.plans import loads
from cumulus.schemas import STATE_FACT_SCHEMA, US_REPORT_SCHEMA, WORLD_FACT_SCHEMA
from cumulus.sources.tables import table
from cumulus.streaming import reports as streams
from fixtures import us_report, us_reports


_COLUMNS = streams.with_file_columns(US_REPORT_SCHEMA).fieldNames()
_ARROW = pa.schema([
    ("Province_State", pa.string()), ("Country_Region", pa.string()), ("Last_Update", pa.timestamp("us")),
    ("Lat", pa.float64()), ("Long_", pa.float64()), ("Confirmed", pa.int64()), ("Deaths", pa.int64()),
    ("Recovered", pa.int64()), ("Active", pa.int64()), ("FIPS", pa.int32()), ("Incident_Rate", pa.float64()),
    ("Total_Test_Results", pa.int64()), ("People_Hospitalized", pa.int64()),
    ("Case_Fatality_Ratio", pa.float64()), ("UID", pa.int64()), ("ISO3", pa.string()),
    ("Testing_Rate", pa.float64()), ("Hospitalization_Rate", pa.float64()), ("file_name", pa.string()),
    ("file_time", pa.timestamp("us"))])


def brute_force_runs(files, first_run, last_run, hour=12):
    """Run the loader day by day in plain Python: {file_name: loaded?}."""
    mark, loaded = None, set()
    day = first_run
    while day <= last_run:
        run_time = dt.datetime.combine(day, dt.time(hour))
        batch = [f for f in files if f["arrived"] <= run_time and f["file_date"] <= day
                 and (mark is None or f["file_date"] > mark)]
        for f in batch:
            loaded.add(f["file_name"])
        if batch:
            mark = max([mark] * (mark is not None) + [f["file_date"] for f in batch])
        day += dt.timedelta(days=1)
    return loaded


def _made_up_files():
    # Made-up arrival pattern: on time, late behind a later day, late but ahead, duplicate day.
    d = dt.date(2021, 3, 1)
    spec = [(0, 1, 5), (1, 1, 13), (2, 5, 1), (3, 2, 6), (4, 3, 11), (5, 9, 0), (6, 1, 12), (8, 1, 7)]
    rows = []
    for offset, late_days, hour in spec:
        name = f"{d + dt.timedelta(days=offset):%m-%d-%Y}.csv"
        arrived = dt.datetime.combine(d + dt.timedelta(days=offset + late_days), dt.time(hour))
        rows.append(us_report("Alpha", "US", None, 1, 1.0, 1.0, name, arrived))
        rows.append(us_report("Beta", "US", None, 2, 2.0, 2.0, name, arrived))
    return rows


def _compare(spark, reports, first, last):
    files = loads.report_files(reports).withColumn("feed", F.lit("us"))
    decided = {r.file_name: r.loaded for r in loads.simulate_daily_runs(files, first, last).collect()}
    plain = [r.asDict() for r in files.collect()]
    expected = brute_force_runs(plain, first, last)
    assert {n for n, ok in decided.items() if ok} == expected
    return decided


def test_daily_runs_match_brute_force_on_made_up_files(spark):
    reports = us_reports(spark, _made_up_files())
    decided = _compare(spark, reports, dt.date(2021, 3, 1), dt.date(2021, 3, 20))
    assert not decided["03-03-2021.csv"]
    assert decided["03-01-2021.csv"]


def test_daily_runs_match_brute_force_on_generated_feed(spark, data_root):
    reports = table(spark, os.path.join(data_root, "sf0.001"), "us_daily_reports")
    _compare(spark, reports, dt.date(2020, 4, 13), dt.date(2021, 8, 20))


def _land(spark, rows, folder, name):
    """Drop one report file into the landing folder, as a feed would."""
    os.makedirs(folder, exist_ok=True)
    table_ = pa.Table.from_pylist([dict(zip(_COLUMNS, r)) for r in rows], schema=_ARROW)
    pq.write_table(table_, f"{folder}/{name}.parquet")


def test_stream_restarts_without_loss_and_takes_late_files(spark, scratch):
    landing, target, checkpoint = f"{scratch}/landing", f"{scratch}/fact", f"{scratch}/ck"
    rows = _made_up_files()
    by_file = {}
    for r in rows:
        by_file.setdefault(r[-2], []).append(r)
    names = sorted(by_file, key=lambda n: by_file[n][0][-1])
    schema = streams.with_file_columns(US_REPORT_SCHEMA)
    for i, name in enumerate(names[:4]):
        _land(spark, by_file[name], landing, f"batch{i}")
    stream = streams.report_stream(spark, landing, schema, max_files_per_trigger=1)
    streams.stream_state_daily(stream, target, checkpoint).awaitTermination()
    first = loads.read_fact(spark, target, STATE_FACT_SCHEMA).count()
    assert first == 8
    for i, name in enumerate(names[4:], start=4):
        _land(spark, by_file[name], landing, f"batch{i}")
    stream = streams.report_stream(spark, landing, schema, max_files_per_trigger=1)
    streams.stream_state_daily(stream, target, checkpoint).awaitTermination()
    fact = loads.read_fact(spark, target, STATE_FACT_SCHEMA)
    assert fact.count() == len(rows)
    assert fact.select("add_date").distinct().count() == len(by_file)
    # A rerun after everything was seen adds nothing.
    stream = streams.report_stream(spark, landing, schema)
    streams.stream_state_daily(stream, target, checkpoint).awaitTermination()
    assert loads.read_fact(spark, target, STATE_FACT_SCHEMA).count() == len(rows)


@pytest.mark.parametrize("feed", ["us", "world"])
def test_streams_merge_a_table_that_comes_in_parts(spark, data_root, scratch, feed):
    """A report file's rows are spread over the part files, and each batch takes one part."""
    name, load, stream, schema = {
        "us": ("us_daily_reports", loads.load_state_reports, streams.stream_state_daily, STATE_FACT_SCHEMA),
        "world": ("world_daily_reports", loads.load_world_reports, streams.stream_world_daily, WORLD_FACT_SCHEMA)}[feed]
    reports = table(spark, os.path.join(data_root, "odd"), name).filter("file_name LIKE '0%-1%-2020.csv'")
    reports.repartition(3).write.parquet(f"{scratch}/landing")
    files = streams.report_stream(spark, f"{scratch}/landing", reports.schema, max_files_per_trigger=1)
    stream(files, f"{scratch}/fact", f"{scratch}/checkpoint").awaitTermination()
    got = loads.read_fact(spark, f"{scratch}/fact", schema)
    want = load(spark, reports, f"{scratch}/loaded", dt.date(2021, 12, 31))
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty() and not want.isEmpty()


def test_files_arrive_again_in_order(spark, scratch):
    reports, seen = us_reports(spark, _made_up_files()), []

    def catch_up(files):
        query = streams.stream_state_daily(files, f"{scratch}/fact", f"{scratch}/checkpoint")
        query.awaitTermination()
        last = spark.read.parquet(f"{scratch}/landing").agg(F.max("file_time")).first()[0]
        seen.append((last, loads.read_fact(spark, f"{scratch}/fact", STATE_FACT_SCHEMA).count()))
        return query

    streams.replay_arrivals(reports, f"{scratch}/landing", catch_up, stops=3)
    times = [r[-1] for r in _made_up_files()]
    assert [rows for _, rows in seen] == [sum(t <= last for t in times) for last, _ in seen]
    assert len(seen) == 3 and seen[-1] == (max(times), len(times)) and seen[0][1] < len(times)


def test_stream_reads_report_csv_files_by_name(spark, scratch):
    """CSV report files named by date, arriving in a landing folder."""
    landing, target, checkpoint = f"{scratch}/csv", f"{scratch}/fact", f"{scratch}/ck"
    os.makedirs(landing)
    header = ("Province_State,Country_Region,Last_Update,Lat,Long_,Confirmed,Deaths,Recovered,Active,FIPS,"
              "Incident_Rate,Total_Test_Results,People_Hospitalized,Case_Fatality_Ratio,UID,ISO3,"
              "Testing_Rate,Hospitalization_Rate\n")
    with open(f"{landing}/01-02-2021.csv", "w") as fh:
        fh.write(header + "Alpha,US,2021-01-03 04:00:00,1,2,10,1,,,1,100,,,1.5,84000001,USA,,\n"
                 + "Far,Elsewhere,2021-01-03 04:00:00,1,2,5,0,,,9,50,,,0,84000009,XXX,,\n")
    with open(f"{landing}/01-01-2021.csv", "w") as fh:
        fh.write(header + "Alpha,US,,1,2,8,1,,,1,80,,,1.2,84000001,USA,,\n")
    stream = streams.report_stream(spark, landing, US_REPORT_SCHEMA, fmt="csv", glob="*.csv")
    streams.stream_state_daily(stream, target, checkpoint).awaitTermination()
    rows = sorted(loads.read_fact(spark, target, STATE_FACT_SCHEMA).collect(), key=lambda r: r.add_date)
    assert [(r.add_date, r.confirmed, r.incident_rate) for r in rows] == [
        (dt.date(2021, 1, 1), 8, 80.0), (dt.date(2021, 1, 2), 10, 100.0)]
    assert rows[0].last_update == dt.datetime(2021, 1, 1)
