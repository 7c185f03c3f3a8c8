"""Column functions on small made-up rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from cumulus.functions import dates, text
from cumulus.plans import loads


def test_date_helpers(spark):
    row = spark.createDataFrame([("1/2/21", "d_2020_02_29", "d_2021_02_29", "01-03-2021.csv", "1-3-2021.csv")],
                                "slash string, good string, bad string, name string, odd string").select(
        dates.normalize_slash_date(F.col("slash")).alias("iso"),
        dates.parse_header_date(F.col("good")).alias("good"),
        dates.parse_header_date(F.col("bad")).alias("bad"),
        dates.file_date(F.col("name")).alias("file"),
        dates.file_date(F.col("odd")).alias("odd"),
        dates.report_file_name(F.lit(dt.date(2021, 1, 3))).alias("back"),
        dates.elapsed_periods(F.lit(dt.date(2020, 1, 20)), F.lit(dt.date(2021, 8, 10)), 105).alias("weeks"),
        dates.updated_stamp(F.lit(dt.datetime(2021, 8, 10, 14, 5))).alias("stamp"),
    ).first()
    assert row.iso == "2021-01-02"
    assert row.good == dt.date(2020, 2, 29) and row.bad is None
    assert row.file == dt.date(2021, 1, 3) and row.odd is None and row.back == "01-03-2021.csv"
    assert dates.days_due(dt.date(2021, 1, 3), dt.date(2021, 1, 5)) == [dt.date(2021, 1, 4), dt.date(2021, 1, 5)]
    assert dates.days_due(dt.date(2021, 1, 4), dt.date(2021, 1, 4)) == dates.days_due(dt.date(2021, 1, 9), dt.date(2021, 1, 4)) == []
    assert row.weeks == 5
    assert row.stamp == "August 10, 2021 02:05PM"
    assert dates.header_date("d_2021_02_29") is None and dates.slash_header_date("2/29/20") == dt.date(2020, 2, 29)


def test_text_helpers(spark):
    # Made-up country names with quotes.
    df = spark.createDataFrame([("Cote d'Or", -1234567), ("It''s", 0)], "name string, n bigint")
    rows = df.select(text.escape_quotes(F.col("name")).alias("e"), text.count_char(F.col("name"), "'").alias("q"),
                     text.format_thousands(F.col("n")).alias("f")).collect()
    assert [(r.e, r.q, r.f) for r in rows] == [("Cote d''Or", 1, "-1,234,567"), ("It''''s", 2, "0")]


def test_pending_dates_count_up_only(spark):
    files = spark.createDataFrame([("us", "01-02-2021.csv", dt.date(2021, 1, 2))],
                                  "feed string, file_name string, file_date date")
    assert loads.pending_dates(files, dt.date(2021, 1, 5), dt.date(2021, 1, 4)).count() == 0
    rows = loads.pending_dates(files, None, dt.date(2021, 1, 4)).orderBy("file_date").collect()
    assert [(r.file_date.day, r.available) for r in rows] == [(2, True), (3, False), (4, False)]
