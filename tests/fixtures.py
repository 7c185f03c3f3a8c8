"""Small hand-built inputs with known answers (all values invented)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession
from pyspark.sql import types as T

from cumulus.schemas import OUTLINE_SCHEMA, STATE_DIM_SCHEMA, US_REPORT_SCHEMA, WORLD_REPORT_SCHEMA
from cumulus.streaming.reports import with_file_columns

DAYS = [dt.date(2020, 1, 26), dt.date(2020, 1, 27), dt.date(2020, 1, 28), dt.date(2020, 1, 29)]

# (state, county, cumulative cases, cumulative deaths); None = no row in that table.
SERIES = [
    ("Alpha", "Ash", [2, 3, 7, 6], [0, 0, 1, 1]),
    ("Alpha", "Birch", [0, 1, 1, 5], [0, 0, 0, 1]),
    ("Beta", "Ash", [10, 10, 12, 15], [1, 1, 1, 2]),
    ("Beta", "Cedar", None, [0, 0, 0, 1]),
    ("Isle", None, [1, 4, 4, 9], [0, 0, 1, 1]),
]


def wide_schema(days, population: bool) -> T.StructType:
    fields = [T.StructField("UID", T.LongType()), T.StructField("iso2", T.StringType()),
              T.StructField("iso3", T.StringType()), T.StructField("code3", T.IntegerType()),
              T.StructField("FIPS", T.IntegerType()), T.StructField("Admin2", T.StringType()),
              T.StructField("Province_State", T.StringType()), T.StructField("Country_Region", T.StringType()),
              T.StructField("Lat", T.DoubleType()), T.StructField("Long_", T.DoubleType()),
              T.StructField("Combined_Key", T.StringType())]
    if population:
        fields.append(T.StructField("Population", T.LongType()))
    return T.StructType(fields + [T.StructField(f"d_{d:%Y_%m_%d}", T.LongType()) for d in days])


def wide_tables(spark: SparkSession, series=SERIES, days=DAYS, drop_death_day=None):
    cases, deaths = [], []
    for uid, (state, county, c, d) in enumerate(series, start=1):
        ids = [uid, "US", "USA", 840, uid, county, state, "US", 1.0, 2.0, f"{county}, {state}, US"]
        if c is not None:
            cases.append(ids + list(c))
        if d is not None:
            deaths.append(ids + [1000] + list(d))
    death_days = [x for x in days if x != drop_death_day]
    if drop_death_day is not None:
        idx = 12 + days.index(drop_death_day)
        deaths = [row[:idx] + row[idx + 1:] for row in deaths]
    return (spark.createDataFrame(cases, wide_schema(days, False)),
            spark.createDataFrame(deaths, wide_schema(death_days, True)))


def us_report(province, country, last_update, fips, incident, cfr, file_name, file_time,
              confirmed=10, deaths=1):
    return (province, country, last_update, 1.0, 2.0, confirmed, deaths, None, None, fips, incident,
            None, None, cfr, 84000000 + (fips or 0), "USA", None, None, file_name, file_time)


def us_reports(spark: SparkSession, rows):
    return spark.createDataFrame(rows, with_file_columns(US_REPORT_SCHEMA))


def world_report(country, confirmed, deaths, recovered, file_name, file_time, province=None):
    return (None, None, province, country, None, None, None, confirmed, deaths, recovered, None,
            country, None, None, file_name, file_time)


def world_reports(spark: SparkSession, rows):
    return spark.createDataFrame(rows, with_file_columns(WORLD_REPORT_SCHEMA))


def state_dim(spark: SparkSession):
    return spark.createDataFrame([("AL", "Alpha", 1), ("BE", "Beta", 2), ("GA", "Gamma", 3)], STATE_DIM_SCHEMA)


def square_outlines(spark: SparkSession, regions=("alpha", "beta", "gamma")):
    rows, order = [], 1
    for g, region in enumerate(regions, start=1):
        lon, lat = -110.0 + 5 * g, 35.0
        for dx, dy in ((0, 0), (1, 0), (1, 1), (0, 0)):
            rows.append((lon + dx, lat + dy, g, order, region, None))
            order += 1
    return spark.createDataFrame(rows, OUTLINE_SCHEMA)
