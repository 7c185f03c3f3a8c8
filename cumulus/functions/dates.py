"""Date parsing and formatting used across the jobs.

Header and file-name dates are parsed with built-in Spark functions so they
stay inside whole-stage code generation; the Python helpers here only handle
schema metadata (column names), never rows.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Date column headers of the wide tables: d_yyyy_MM_dd.
DATE_HEADER_PATTERN = r"^d_(\d{4})_(\d{2})_(\d{2})$"
# Date column headers as published in CSV feeds: M/d/yy (two-digit year).
SLASH_HEADER_PATTERN = r"^(\d{1,2})/(\d{1,2})/(\d{2})$"
# Daily report file names: MM-dd-yyyy.csv.
REPORT_FILE_PATTERN = r"^(\d{2})-(\d{2})-(\d{4})\.csv$"

_DATE_HEADER = re.compile(DATE_HEADER_PATTERN)
_SLASH_HEADER = re.compile(SLASH_HEADER_PATTERN)


def header_date(name: str) -> dt.date | None:
    """The date named by a d_yyyy_MM_dd header, or None if it is not one."""
    m = _DATE_HEADER.match(name)
    if not m:
        return None
    try:
        return dt.date(int(m.group(1)), int(m.group(2)), int(m.group(3)))
    except ValueError:
        return None


def slash_header_date(name: str, century: int = 2000) -> dt.date | None:
    """The date named by an M/d/yy header; two-digit years are 20yy."""
    m = _SLASH_HEADER.match(name)
    if not m:
        return None
    try:
        return dt.date(century + int(m.group(3)), int(m.group(1)), int(m.group(2)))
    except ValueError:
        return None


def header_name(day: dt.date) -> str:
    """The canonical d_yyyy_MM_dd header for a date."""
    return f"d_{day:%Y_%m_%d}"


def parse_header_date(col: Column) -> Column:
    """d_yyyy_MM_dd text to a date; NULL for anything that is not a real date."""
    return F.when(col.rlike(DATE_HEADER_PATTERN),
                  F.try_to_date(F.substring(col, 3, 10), "yyyy_MM_dd"))


def file_date(file_name: Column) -> Column:
    """Date named by a report file (MM-dd-yyyy.csv); NULL when malformed."""
    return F.when(file_name.rlike(REPORT_FILE_PATTERN),
                  F.try_to_date(F.substring(file_name, 1, 10), "MM-dd-yyyy"))


def report_file_name(day: Column) -> Column:
    """The report file name for a date: MM-dd-yyyy.csv."""
    return F.concat(F.date_format(day, "MM-dd-yyyy"), F.lit(".csv"))


def iso_date(day: Column) -> Column:
    return F.date_format(day, "yyyy-MM-dd")


def short_date(day: Column) -> Column:
    return F.date_format(day, "MM/dd/yy")


def updated_stamp(ts: Column) -> Column:
    """'August 10, 2021 02:05PM' style stamp for chart captions."""
    return F.date_format(ts, "MMMM dd, yyyy hh:mma")


def elapsed_periods(start: Column, as_of: Column, days: int) -> Column:
    """Whole periods of ``days`` days from ``start`` to ``as_of``."""
    return F.floor(F.datediff(as_of, start) / F.lit(days)).cast("int")


def days_due(mark: dt.date, as_of: dt.date) -> list[dt.date]:
    """Every date after the high-water mark up to ``as_of``; none if the next day isn't due yet."""
    return [mark + dt.timedelta(n) for n in range(1, (as_of - mark).days + 1)]


def report_file_names(days: list[dt.date]) -> list[str]:
    """The report file names of some dates, to filter a scan by."""
    return [f"{day:%m-%d-%Y}.csv" for day in days]


def normalize_slash_date(text: Column) -> Column:
    """M/d/yy text to a zero-padded ISO string, always in the 2000s."""
    parts = F.split(text, "/")
    return F.format_string("20%s-%02d-%02d", parts.getItem(2),
                           parts.getItem(0).cast("int"), parts.getItem(1).cast("int"))
