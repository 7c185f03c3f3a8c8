"""Column names and table schemas shared by the jobs."""

from __future__ import annotations

from pyspark.sql import types as T

# Identifier columns of the wide cumulative tables; every other column must be
# a date column named d_yyyy_MM_dd.
WIDE_ID_COLUMNS = (
    "UID", "iso2", "iso3", "code3", "FIPS", "Admin2", "Province_State",
    "Country_Region", "Lat", "Long_", "Combined_Key", "Population",
)

WIDE_ID_TYPES = {
    "UID": T.LongType(), "iso2": T.StringType(), "iso3": T.StringType(),
    "code3": T.IntegerType(), "FIPS": T.IntegerType(),
    "Admin2": T.StringType(), "Province_State": T.StringType(),
    "Country_Region": T.StringType(), "Lat": T.DoubleType(),
    "Long_": T.DoubleType(), "Combined_Key": T.StringType(),
    "Population": T.LongType(),
}

MEASURES = ("confirmed", "deaths")

# Daily state report file layout (one row per location per file).
US_REPORT_SCHEMA = T.StructType([
    T.StructField("Province_State", T.StringType()),
    T.StructField("Country_Region", T.StringType()),
    T.StructField("Last_Update", T.TimestampNTZType()),
    T.StructField("Lat", T.DoubleType()),
    T.StructField("Long_", T.DoubleType()),
    T.StructField("Confirmed", T.LongType()),
    T.StructField("Deaths", T.LongType()),
    T.StructField("Recovered", T.LongType()),
    T.StructField("Active", T.LongType()),
    T.StructField("FIPS", T.IntegerType()),
    T.StructField("Incident_Rate", T.DoubleType()),
    T.StructField("Total_Test_Results", T.LongType()),
    T.StructField("People_Hospitalized", T.LongType()),
    T.StructField("Case_Fatality_Ratio", T.DoubleType()),
    T.StructField("UID", T.LongType()),
    T.StructField("ISO3", T.StringType()),
    T.StructField("Testing_Rate", T.DoubleType()),
    T.StructField("Hospitalization_Rate", T.DoubleType()),
])

# Daily world report file layout.
WORLD_REPORT_SCHEMA = T.StructType([
    T.StructField("FIPS", T.IntegerType()),
    T.StructField("Admin2", T.StringType()),
    T.StructField("Province_State", T.StringType()),
    T.StructField("Country_Region", T.StringType()),
    T.StructField("Last_Update", T.TimestampNTZType()),
    T.StructField("Lat", T.DoubleType()),
    T.StructField("Long_", T.DoubleType()),
    T.StructField("Confirmed", T.LongType()),
    T.StructField("Deaths", T.LongType()),
    T.StructField("Recovered", T.LongType()),
    T.StructField("Active", T.LongType()),
    T.StructField("Combined_Key", T.StringType()),
    T.StructField("Incident_Rate", T.DoubleType()),
    T.StructField("Case_Fatality_Ratio", T.DoubleType()),
])

# Columns that describe the report file a row came from.
FILE_COLUMNS = T.StructType([
    T.StructField("file_name", T.StringType(), False),
    T.StructField("file_time", T.TimestampNTZType(), False),
])

STATE_FACT_SCHEMA = T.StructType([
    T.StructField("province_state", T.StringType()),
    T.StructField("country_region", T.StringType()),
    T.StructField("last_update", T.TimestampNTZType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("long", T.DoubleType()),
    T.StructField("confirmed", T.LongType()),
    T.StructField("deaths", T.LongType()),
    T.StructField("recovered", T.LongType()),
    T.StructField("active", T.LongType()),
    T.StructField("fips", T.IntegerType()),
    T.StructField("incident_rate", T.DoubleType()),
    T.StructField("total_test_results", T.LongType()),
    T.StructField("people_hospitalized", T.LongType()),
    T.StructField("mortality_rate", T.DoubleType()),
    T.StructField("uid", T.LongType()),
    T.StructField("iso3", T.StringType()),
    T.StructField("testing_rate", T.DoubleType()),
    T.StructField("hospitalization_rate", T.DoubleType()),
    T.StructField("add_date", T.DateType()),
])

WORLD_FACT_SCHEMA = T.StructType([
    T.StructField("country", T.StringType()),
    T.StructField("last_update", T.DateType()),
    T.StructField("confirmed", T.LongType()),
    T.StructField("deaths", T.LongType()),
    T.StructField("recovered", T.LongType()),
    T.StructField("add_date", T.DateType()),
])

STATE_DIM_SCHEMA = T.StructType([
    T.StructField("abbr", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("fips", T.IntegerType()),
])

OUTLINE_SCHEMA = T.StructType([
    T.StructField("long", T.DoubleType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("group", T.IntegerType()),
    T.StructField("order", T.IntegerType()),
    T.StructField("region", T.StringType()),
    T.StructField("subregion", T.StringType()),
])

# Chart series written per jurisdiction.
TREND_SCHEMA = T.StructType([
    T.StructField("measure", T.StringType()),
    T.StructField("level", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("county", T.StringType()),
    T.StructField("rpt_date", T.DateType()),
    T.StructField("daily_new", T.LongType()),
    T.StructField("trend", T.DoubleType()),
    T.StructField("total", T.LongType()),
])
