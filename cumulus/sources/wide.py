"""Wide cumulative tables: id columns plus one cumulative column per day.

The date columns are found from the header at plan time (schema metadata
only), so a table that gains a column a day needs no code change.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame

from ..functions.dates import header_date
from ..schemas import WIDE_ID_COLUMNS

#: Most shares that rows are dealt into straight from a scan.  Up to this number Spark writes
#: rows to disk as they come; beyond, a task first holds all rows of its part of the table.
SHARES = 200


class BadHeaderError(ValueError):
    """A wide table has a column that is neither an id nor a date column."""


def date_columns(df: DataFrame) -> list[tuple[str, dt.date]]:
    """(header, date) for every d_yyyy_MM_dd column, sorted by date."""
    found = [(c, header_date(c)) for c in df.columns]
    return sorted(((c, d) for c, d in found if d is not None), key=lambda x: x[1])


def bad_headers(df: DataFrame) -> list[str]:
    """Columns that are neither a known id column nor a date column."""
    return [c for c in df.columns if c not in WIDE_ID_COLUMNS and header_date(c) is None]


def check_headers(df: DataFrame) -> DataFrame:
    """Reject a wide table whose header holds an unknown column."""
    bad = bad_headers(df)
    if bad:
        raise BadHeaderError(f"not an id or d_yyyy_MM_dd date column: {bad[:10]}")
    if not date_columns(df):
        raise BadHeaderError("no date columns found")
    return df
