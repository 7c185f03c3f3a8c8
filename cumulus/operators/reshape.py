"""Wide -> long reshaping of cumulative tables.

A wide row already holds its whole series, so the previous day's value sits in
the same row: differences are taken column against column *before* the
unpivot.  That keeps the daily-change step a narrow projection with no shuffle,
however many rows the table has; the long form is produced by one ``inline``
generator over zipped arrays.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..sources.wide import SHARES, check_headers, date_columns

_CELL = T.ArrayType(T.StructType([
    T.StructField("rpt_date", T.DateType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("value", T.LongType()),
    T.StructField("previous_value", T.LongType()),
    T.StructField("daily_new", T.LongType()),
]))

#: Dates that a row of :func:`change_stretches` covers, and the columns that hold their changes.
STRETCH = 28
STRETCH_COLUMNS = [f"change_{k}" for k in range(STRETCH)]
#: Rows with a whole series each that one task takes apart or gathers.
SERIES_PER_TASK = 1000


def series_tasks(*tables: DataFrame) -> int:
    """Number of tasks for tables that hold a whole series in each row.

    It grows with their rows, so the memory that a task needs does not.
    """
    rows = sum(table.count() for table in tables)
    spare = min(tables[0].sparkSession.sparkContext.defaultParallelism, rows // 50)
    return max(-(-rows // SERIES_PER_TASK), spare, 1)


def spread(wide: DataFrame) -> DataFrame:
    """Spread wide rows over the shuffle width before they expand.

    Each wide row becomes one row per date, so a table stored as one large
    row group would otherwise be expanded by a single task.  Moving the wide
    rows is cheap beside what they expand to.
    """
    spark = wide.sparkSession
    width = max(int(spark.conf.get("spark.sql.shuffle.partitions", "200")), spark.sparkContext.defaultParallelism)
    return wide.repartition(width)


def _changes_expression(n: int | str, null_keys: str = "zero") -> tuple[str, str]:
    """SQL text for the previous values and the daily changes of the ``n`` cells in ``_v``."""
    if null_keys not in ("zero", "series"):
        raise ValueError(f"unknown rule for rows without a county: {null_keys!r}")
    previous = f"concat(array(CAST(NULL AS BIGINT)), slice(_v, 1, {n} - 1))"
    steps = f"concat(array(CAST(0 AS BIGINT)), slice(zip_with(_v, {previous}, (a, b) -> a - b), 2, {n} - 1))"
    if null_keys == "series":
        return previous, steps
    return previous, f"CASE WHEN county IS NULL THEN array_repeat(CAST(0 AS BIGINT), {n}) ELSE {steps} END"


def _cells_expression(dates, with_changes: bool, null_keys: str) -> str:
    """SQL text that turns the per-row array ``_v`` of cells into zipped cells.

    Built as one expression string so that a table with hundreds of date
    columns is planned from a single parse rather than thousands of
    Python-to-JVM calls.  The date list is a literal; previous values and
    differences are array operations, so the generated code stays small
    however many date columns there are.
    """
    n = len(dates)
    days = "array(" + ", ".join(f"DATE'{d.isoformat()}'" for _, d in dates) + ")"
    previous, changes = _changes_expression(n, null_keys)
    if not with_changes:
        changes = f"array_repeat(CAST(NULL AS BIGINT), {n})"
    return (f"inline(CAST(arrays_zip({days}, sequence(0, {n - 1}), _v, {previous}, {changes}) "
            f"AS {_CELL.simpleString()}))")


def _counts(dates) -> str:
    return "array(" + ", ".join(f"CAST(`{h}` AS BIGINT)" for h, _ in dates) + ")"


def change_totals(wide: DataFrame, measure: str) -> DataFrame:
    """Per input row the sum of its daily changes (see :func:`long_series`) and the number of dates."""
    dates = date_columns(check_headers(wide))
    _, changes = _changes_expression(len(dates))
    return wide.selectExpr("Province_State AS state", "Admin2 AS county", f"{_counts(dates)} AS _v").selectExpr(
        f"'{measure}' AS measure", "state", "county",
        f"aggregate({changes}, CAST(0 AS BIGINT), (total, x) -> total + coalesce(x, 0)) AS change",
        f"CAST({len(dates)} AS BIGINT) AS dates")


def change_stretches(tables: Mapping[str, DataFrame], tasks: int) -> DataFrame:
    """The daily changes (see :func:`long_series`) of every input row, ``STRETCH`` dates to a row.

    ``tables`` holds the wide table of each measure.  Output: share, measure, state, county, the number of
    the stretch and the columns ``STRETCH_COLUMNS``, which are NULL behind the last date.  They add
    up like long rows, of which it takes many more.  The input rows are dealt to tasks by ``share``,
    so sums within a share move no rows.
    """
    shares = min(tasks, SHARES)
    rows = reduce(DataFrame.unionByName, (
        check_headers(wide).selectExpr(f"pmod(hash(UID, Province_State, Admin2), {shares}) AS share", f"'{measure}' AS measure",
                                       "Province_State AS state", "Admin2 AS county", f"{_counts(date_columns(wide))} AS _v")
        for measure, wide in tables.items())).repartition(shares, "share")
    _, changes = _changes_expression("size(_v)")
    # The changes are worked out before the row is taken apart, once and not for each stretch.
    return rows.selectExpr("share", "measure", "state", "county", f"{changes} AS _changes").selectExpr(
        "*", f"explode(sequence(0, (size(_changes) - 1) DIV {STRETCH})) AS stretch").selectExpr(
        "share", "measure", "state", "county", "stretch",
        *(f"get(_changes, stretch * {STRETCH} + {k}) AS {c}" for k, c in enumerate(STRETCH_COLUMNS)))


def weekly_changes(wide: DataFrame, days: int = 7) -> DataFrame:
    """One row per input row and date that has a column ``days`` earlier too, with the change since then."""
    dates = date_columns(check_headers(wide))
    column = {day: header for header, day in dates}
    pairs = [(day, column[day], column[day - dt.timedelta(days)]) for _, day in dates
             if day - dt.timedelta(days) in column]
    later, earlier = _counts([(h, None) for _, h, _ in pairs]), _counts([(h, None) for _, _, h in pairs])
    ends = "array(" + ", ".join(f"DATE'{day.isoformat()}'" for day, _, _ in pairs) + ")"
    cells = (f"inline(CAST(arrays_zip({ends}, zip_with({later}, {earlier}, (a, b) -> a - b)) "
             "AS ARRAY<STRUCT<rpt_date: DATE, new_cases: BIGINT>>))")
    kept = [c for c in wide.columns if c not in column.values()]
    return spread(wide).selectExpr(*kept, cells)


def long_series(wide: DataFrame, measure: str, with_changes: bool = True, null_keys: str = "zero") -> DataFrame:
    """One row per input row and date column, NULL cells kept.

    Output: measure, uid, fips, county, state, rpt_date, position, value and,
    with ``with_changes``, previous_value and daily_new.  ``position`` is the
    zero-based index of the date within the series.  ``daily_new`` is 0 on the
    first date and, unless ``null_keys`` is "series", on every row without a county
    (such rows are not treated as one series), otherwise value minus the previous date's value: NULL when
    either is NULL, negative revisions kept.  The previous date is the previous
    date column in date order, whatever the gap.
    """
    check_headers(wide)
    dates = date_columns(wide)
    cells = f"{_counts(dates)} AS _v"
    rows = spread(wide).selectExpr(
        f"'{measure}' AS measure", "CAST(UID AS BIGINT) AS uid", "CAST(FIPS AS INT) AS fips",
        "Admin2 AS county", "Province_State AS state", cells)
    out = rows.select("measure", "uid", "fips", "county", "state",
                      F.expr(_cells_expression(dates, with_changes, null_keys)))
    if not with_changes:
        out = out.drop("previous_value", "daily_new")
    return out


def long_measures(cases: DataFrame, deaths: DataFrame, with_changes: bool = True, null_keys: str = "zero") -> DataFrame:
    """Both measures stacked into one long table (``measure`` tells them apart)."""
    return long_series(cases, "confirmed", with_changes, null_keys).unionByName(
        long_series(deaths, "deaths", with_changes, null_keys))
