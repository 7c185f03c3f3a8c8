"""Loads and charts from raw CSV files, compared with Python's csv module reading the same texts."""

from __future__ import annotations

import csv
import datetime as dt
import io
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from cumulus import jobs
from cumulus.plans import loads, trends
from cumulus.plans.corrections import mark_changed_charts, republish_corrected_charts
from cumulus.plans.landing import load_log, load_schedule, run_landing_loads
from cumulus.schemas import STATE_FACT_SCHEMA, WIDE_ID_COLUMNS, WORLD_FACT_SCHEMA, WORLD_REPORT_SCHEMA
from cumulus.sources import file_texts
from cumulus.sources.file_texts import folder_files, report_rows, wide_table
from cumulus.sources.tables import table
from cumulus.sources.wide import BadHeaderError
from cumulus.streaming import reports as streams

FORMER = {"People_Tested": "Total_Test_Results", "Mortality_Rate": "Case_Fatality_Ratio"}


def read_csv(text):
    for record in csv.DictReader(io.StringIO(text)):
        yield {FORMER.get(k, k): None if v in ("", "NA") else v for k, v in record.items()}


def whole(text):
    return None if text is None else int(float(text))


def add(values):
    return None if None in values else sum(values)


def day(file_name):
    return dt.datetime.strptime(file_name, "%m-%d-%Y.csv").date()


def last_files(spark, folder, feed):
    last = {}
    for f in sorted(table(spark, folder, "report_files").filter(F.col("feed") == feed).collect(),
                    key=lambda f: (f.file_time, f.file_id)):
        last[f.desk, f.file_name] = f
    return last.values()


def world_totals(files):
    groups = defaultdict(list)
    for f in files:
        for r in read_csv(f.content):
            if r["Country_Region"] is not None:
                groups[r["Country_Region"], day(f.file_name)].append(
                    [whole(r[c]) for c in ("Confirmed", "Deaths", "Recovered")])
    sums = {key: [add(column) for column in zip(*rows)] for key, rows in groups.items()}
    return sorted((country, when, c, d, r or 0, when) for (country, when), (c, d, r) in sums.items())


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def test_state_files(spark, folder):
    want = []
    for f in last_files(spark, folder, "us"):
        for r in read_csv(f.content):
            if r["Country_Region"] == "US":
                want.append((day(f.file_name), r["Province_State"] or "", whole(r["Confirmed"]) or 0,
                             whole(r["Total_Test_Results"]) or 0, float(r["Case_Fatality_Ratio"] or 0),
                             r["Last_Update"] or f"{day(f.file_name)} 00:00:00", whole(r["UID"]) or 0))
    got = [(r.add_date, r.province_state or "", r.confirmed, r.total_test_results, r.mortality_rate,
            str(r.last_update), r.uid) for r in jobs.load_state_report_files(spark, folder).collect()]
    assert sorted(got) == sorted(want) and got


def test_world_files(spark, folder):
    want = world_totals(last_files(spark, folder, "world"))
    assert sorted(map(tuple, jobs.load_world_report_files(spark, folder).collect())) == want and want
    assert sorted(map(tuple, jobs.stream_world_report_files(spark, folder).collect())) == want


def test_landing_folder_loads(spark, folder):
    files = sorted(table(spark, folder, "report_files").collect(), key=lambda f: (f.file_time, f.file_id))
    want = []
    for feed in ("us", "world"):
        mark, fact, run = None, {}, dt.datetime(2020, 7, 2, 12)
        while run.date() <= dt.date(2021, 1, 15):
            if run.weekday() < 5:
                last = {(f.desk, f.file_name): f for f in files if f.feed == feed and f.file_time <= run
                        and day(f.file_name) <= run.date() and (mark is None or day(f.file_name) > mark)}
                rows = defaultdict(set if feed == "world" else list)
                for f in last.values():
                    for r in read_csv(f.content):
                        if feed == "world" and r["Country_Region"] is not None:
                            rows[day(f.file_name)].add(r["Country_Region"])
                        elif feed == "us" and r["Country_Region"] == "US":
                            rows[day(f.file_name)].append(r)
                after = max(rows, default=mark)
                between = 0 if mark is None else sum(mark + dt.timedelta(n) not in rows for n in range(1, (after - mark).days))
                want.append((feed, run.date(), mark, after, len(rows), sum(map(len, rows.values())), between))
                mark, fact = after, fact | rows
            run += dt.timedelta(1)
    got = sorted(map(tuple, jobs.landing_folder_loads(spark, folder).collect()))
    assert got == want and any(r[-1] for r in want)


def test_schedule_goes_on_from_dates_without_rows():
    # The file of day 2 is there, but holds nothing to load, until it is sent again for run 3.
    start = dt.datetime(2021, 1, 1, 12)
    runs = [start + dt.timedelta(n) for n in range(4)]
    arrivals = {dt.date(2021, 1, d): dt.datetime(2021, 1, d, 9) for d in (1, 2)} | {dt.date(2021, 1, 3): runs[3]}
    assert load_schedule(arrivals, runs) == dict(zip(arrivals, (runs[0], runs[1], runs[3])))
    assert load_schedule(arrivals, runs, {(dt.date(2021, 1, 2), runs[1])}) == dict(zip(arrivals, (runs[0], runs[2], runs[3])))
    assert load_log({dt.date(2021, 1, 1): runs[0], dt.date(2021, 1, 3): runs[3]}, {dt.date(2021, 1, 1): 5, dt.date(2021, 1, 3): 2},
                    runs)[2:] == [(dt.date(2021, 1, 3), dt.date(2021, 1, 1), dt.date(2021, 1, 1), 0, 0, 0),
                                  (dt.date(2021, 1, 4), dt.date(2021, 1, 1), dt.date(2021, 1, 3), 1, 2, 1)]


def test_landing_loads_try_dates_without_rows_again(spark, scratch):
    # Made-up files: the first sending of 2 January names no country.
    header = "Country_Region,Confirmed,Deaths,Recovered\n"
    rows = [(1, "01-01-2021.csv", header + "Ardena,1,0,0\n", dt.datetime(2021, 1, 1, 9)),
            (2, "01-02-2021.csv", header + ",7,0,0\n", dt.datetime(2021, 1, 2, 9)),
            (3, "01-02-2021.csv", header + "Ardena,2,0,0\n", dt.datetime(2021, 1, 3, 9))]
    files = spark.createDataFrame(rows, "file_id long, file_name string, content string, file_time timestamp_ntz").withColumns(
        {"feed": F.lit("world"), "desk": F.lit(0)})
    runs = [dt.datetime(2021, 1, d, 12) for d in (1, 2, 3)]
    log = run_landing_loads(spark, files, f"{scratch}/fact", runs,
                            lambda due: loads.country_totals(report_rows(due, WORLD_REPORT_SCHEMA)), WORLD_FACT_SCHEMA)
    assert [(r.days_loaded, r.rows_loaded, r.missing_days) for r in log.orderBy("run_date").collect()] == [
        (1, 1, 0), (0, 0, 0), (1, 1, 0)]
    assert {r.add_date.day: r.confirmed for r in loads.read_fact(spark, f"{scratch}/fact", WORLD_FACT_SCHEMA).collect()} == {1: 1, 2: 2}
    none = run_landing_loads(spark, files.limit(0), f"{scratch}/none", runs, loads.country_totals, WORLD_FACT_SCHEMA)
    assert [r.days_loaded for r in none.collect()] == [0, 0, 0]


def test_series_file_inventory(spark, folder):
    want = []
    for f in table(spark, folder, "series_files").collect():
        header, *records = csv.reader(io.StringIO(f.content))
        days = sorted(dt.datetime.strptime(h, "%m/%d/%y").date() for h in header if "/" in h)
        want.append((f.measure, f.file_id, len(records), len(days), days[0], days[-1], 0))
    assert sorted(map(tuple, jobs.series_file_inventory(spark, folder).collect())) == sorted(want)


def test_revisions(spark, folder):
    sendings = defaultdict(list)
    for f in table(spark, folder, "report_files").collect():
        sendings[f.feed, f.desk, f.file_name].append(f)

    def counts(f):
        found = defaultdict(lambda: [[], []])
        for r in read_csv(f.content):
            place = found[r["Country_Region"], r["Province_State"], r.get("Admin2")]
            for values, column in zip(place, ("Confirmed", "Deaths")):
                values += [whole(r[column])] if r[column] else []
        return {k: [sum(v) if v else None for v in lists] for k, lists in found.items()}

    want = []
    for key, files in sendings.items():
        files.sort(key=lambda f: (f.file_time, f.file_id))
        first, last = counts(files[0]), counts(files[-1])
        for place in first.keys() | last.keys():
            a, b = first.get(place, [None] * 2), last.get(place, [None] * 2)
            if a != b:
                want.append((*key, *place, len(files), a[0], b[0], a[1], b[1]))
    got = list(map(tuple, jobs.report_file_revisions(spark, folder).collect()))
    assert sorted(got, key=repr) == sorted(want, key=repr) and got


def test_charts_from_csv(spark, folder):
    wide = {}
    for measure in ("confirmed", "deaths"):
        records = [r for f in table(spark, folder, "series_files").filter(F.col("measure") == measure).collect()
                   for r in read_csv(f.content)]
        dates = {h: f"d_{dt.datetime.strptime(h, '%m/%d/%y'):%Y_%m_%d}" for h in records[0] if "/" in h}
        schema = "UID long, FIPS int, Admin2 string, Province_State string, " + ", ".join(
            f"{name} long" for name in dates.values())
        wide[measure] = spark.createDataFrame(
            [(whole(r["UID"]), whole(r["FIPS"]), r["Admin2"], r["Province_State"], *(whole(r[h]) for h in dates))
             for r in records], schema)
    want = trends.jurisdiction_trends(wide["confirmed"], wide["deaths"])
    got = jobs.csv_trend_charts(spark, folder)
    rounded = [*want.columns[:6], F.round("trend", 6).alias("trend"), "total"]
    assert got.select(rounded).exceptAll(want.select(rounded)).isEmpty()
    assert got.count() == want.count() > 0


def test_changed_charts_are_compared_whole(spark):
    layout = "measure string, level string, state string, county string, daily array<bigint>, total bigint"
    before = [("deaths", "nation", None, None, [1, 2], 3), ("deaths", "state", "A", None, [1, 2], 3), ("deaths", "state", "B", None, [1, 2], 3)]
    after = [before[0], ("deaths", "state", "A", None, [2, 1], 3), ("deaths", "state", "B", None, [1, 2], 4), ("deaths", "state", "C", None, [0, 0], 0)]
    marked = mark_changed_charts(spark.createDataFrame(before, layout), spark.createDataFrame(after, layout))
    assert {r.state: r.changed for r in marked.collect()} == {None: False, "A": True, "B": True, "C": True}


def test_unknown_header_stops_charts(spark):
    files = spark.createDataFrame([("UID,1/22/20,Remark\n1,2,x\n",)], "content string")
    with pytest.raises(BadHeaderError, match="Remark"):
        wide_table(files)


def test_wide_files_with_other_column_orders(spark):
    files = spark.createDataFrame([('1/23/20,"Combined_Key",UID,1/22/20\r\n5.0,"A ""B"", US",1,NA\r\n',),
                                   ("UID,1/22/20,1/23/20\n2,,7",)], "content string")
    rows = wide_table(files).orderBy("UID").select("UID", "Combined_Key", "d_2020_01_22", "d_2020_01_23")
    assert [tuple(r) for r in rows.collect()] == [(1, 'A "B", US', None, 5), (2, None, None, 7)]
    assert set(WIDE_ID_COLUMNS) <= set(wide_table(files).columns)


def test_landing_folder_opens_pending_files_only(spark, scratch):
    # Made-up report files.
    landing = os.path.join(scratch, "landing")
    os.mkdir(landing)

    def land(name, confirmed):
        with open(os.path.join(landing, name), "w") as out:
            out.write(f"Country_Region,Province_State,Confirmed\nUS,Ardena,{confirmed}\n")

    def load():
        fact = loads.load_state_files(spark, folder_files(spark, landing), f"{scratch}/fact", dt.date(2021, 1, 31))
        return sorted((r.add_date.day, r.confirmed) for r in fact.collect())

    land("01-02-2021.csv", "1.0")
    land("01-03-2021.csv", 2)
    assert load() == [(2, 1), (3, 2)]
    land("01-02-2021.csv", 9)
    assert load() == [(2, 1), (3, 2)]
    land("01-04-2021.csv", 4)
    assert load() == [(2, 1), (3, 2), (4, 4)]
    assert loads.high_water_mark(spark, f"{scratch}/fact", STATE_FACT_SCHEMA) == dt.date(2021, 1, 4)


def test_stream_replaces_corrected_files(spark, scratch):
    # Made-up report files of two desks; the second sending of the first desk has no records left.
    header = "Country_Region,Confirmed,Deaths,Recovered\n"
    sendings = [(1, 0, "01-02-2021.csv", header + "Ardena,5,1,\n"), (2, 1, "01-02-2021.csv", header + "Ardena,3,0,2\n"),
                (3, 0, "01-02-2021.csv", header), (4, 1, "01-02-2021.csv", header)]
    schema = "file_id long, desk long, file_name string, content string, feed string, file_time timestamp_ntz"
    expected = [[("Ardena", 5, 0)], [("Ardena", 8, 0)], [("Ardena", 3, 2)], []]
    for (file_id, *file), totals in zip(sendings, expected):
        spark.createDataFrame([(file_id, *file, "world", dt.datetime(2021, 1, 3, file_id))], schema).coalesce(1).write \
            .mode("append").parquet(f"{scratch}/landing")
        stream = spark.readStream.schema(schema).parquet(f"{scratch}/landing")
        streams.stream_world_files(stream, f"{scratch}/fact", f"{scratch}/received",
                                   f"{scratch}/checkpoint").awaitTermination()
        fact = streams.read_world_files(spark, f"{scratch}/fact")
        assert [(r.country, r.confirmed, r.recovered) for r in fact.collect()] == totals


def test_weekly_incidence(spark, folder):
    people = {r.UID: r.Population for r in table(spark, folder, "deaths_wide").select("UID", "Population").collect()}
    want = {}
    for r in table(spark, folder, "confirmed_wide").collect():
        counts = {dt.datetime.strptime(c, "d_%Y_%m_%d").date(): r[c] for c in r.asDict() if c.startswith("d_")}
        for end, count in counts.items():
            start = end - dt.timedelta(7)
            if start in counts and (people.get(r.UID) or 0) > 0:
                new = None if None in (count, counts[start]) else count - counts[start]
                want[r.UID, end] = (r.Province_State, r.Admin2, people[r.UID], new,
                                    None if new is None else new * 100000 / people[r.UID])
    got = {(r.uid, r.rpt_date): (r.state, r.county, r.population, r.new_cases, r.incidence)
           for r in jobs.county_weekly_incidence(spark, folder).collect()}
    assert got == want and got


def test_wide_files_stored_together_are_taken_apart_by_several_tasks(spark, monkeypatch):
    monkeypatch.setattr(file_texts, "TEXT_PER_TASK", 200)
    texts = [(f"UID,1/22/20,1/23/20\n{k},{k},{k + 1}\n",) for k in range(100)]
    rows = wide_table(spark.createDataFrame(texts, "content string").coalesce(1))
    shares = rows.groupBy(F.spark_partition_id()).agg(F.count("UID").alias("rows")).collect()
    assert sum(r.rows for r in shares) == 100
    assert max(r.rows for r in shares) <= 30
