"""String helpers: labels, number formatting and quoting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def format_thousands(col: Column) -> Column:
    """1234567 -> '1,234,567' (a leading '-' is kept for negatives)."""
    return F.format_number(col, 0)


def escape_quotes(col: Column) -> Column:
    """Double every single quote, for use inside quoted SQL text."""
    return F.replace(col, F.lit("'"), F.lit("''"))


def count_char(col: Column, ch: str) -> Column:
    return (F.length(col) - F.length(F.replace(col, F.lit(ch), F.lit("")))).cast("int")


def region_key(col: Column) -> Column:
    """Lower-cased name used to match outline regions."""
    return F.lower(col)


def chart_name(level: Column, state: Column, county: Column) -> Column:
    """Chart subject: 'US' for the nation, else the state or county name."""
    return (F.when(level == "nation", F.lit("US"))
            .when(level == "state", state)
            .otherwise(county))


def chart_path(level: Column, state: Column, name: Column, measure: Column) -> Column:
    """Relative chart path; county charts live in their state's folder."""
    file_name = F.concat(name, F.when(measure == "confirmed", F.lit("Confirmed.png"))
                         .otherwise(F.lit("Deaths.png")))
    return F.when(level == "county", F.concat(state, F.lit("/"), file_name)).otherwise(file_name)


def chart_title(name: Column, measure: Column) -> Column:
    return F.concat(name, F.when(measure == "confirmed", F.lit(" - New Cases per Day"))
                    .otherwise(F.lit(" - Deaths per Day")))


def measure_unit(measure: Column) -> Column:
    return F.when(measure == "confirmed", F.lit(" cases")).otherwise(F.lit(" deaths"))
