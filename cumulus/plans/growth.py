"""Running totals without revisions, and how fast an epidemic grows.

A row of a wide table is a whole series, so both are worked out row by row, before any
shuffle.  Rows come and go as Arrow batches.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.reshape import spread
from ..operators.rollup import rollup_jurisdictions
from ..sources.wide import check_headers, date_columns

#: Share of infections that follow s days after a case, for s from 1 to 14.
INFECTIVITY = np.arange(1, 15) * np.exp(-np.arange(1, 15) / 2)
INFECTIVITY /= INFECTIVITY.sum()
WEEK = 7


def rising_fit(values: np.ndarray) -> np.ndarray:
    """The sequence that never falls and is nearest to ``values`` by the sum of squares.

    Values that fall are pooled with those before them until the pools' means rise.
    """
    if (np.diff(values) >= 0).all():
        return values
    totals: list[float] = []
    counts: list[int] = []
    for value in values.tolist():
        total, count = value, 1
        while totals and totals[-1] * count > total * counts[-1]:
            total, count = total + totals.pop(), count + counts.pop()
        totals.append(total)
        counts.append(count)
    return np.repeat(np.array(totals) / counts, counts)


def restate(values: np.ndarray) -> np.ndarray:
    """``rising_fit`` of the values that aren't NaN; each NaN takes the nearest earlier one, or else the first."""
    known = np.flatnonzero(~np.isnan(values))
    if not len(known):
        return values
    fitted = rising_fit(values[known])
    return fitted[np.maximum(np.searchsorted(known, np.arange(len(values)), side="right") - 1, 0)]


def _series(wide: DataFrame, compute: Callable[[np.ndarray], list[np.ndarray]], names: list[str]) -> DataFrame:
    """Per wide row and date the counts and what ``compute`` makes of a row's series (NaN for NULL, both ways)."""
    dates = date_columns(check_headers(wide))
    cells = "array(" + ", ".join(f"CAST(`{header}` AS BIGINT)" for header, _ in dates) + ")"
    rows = spread(wide).selectExpr("CAST(UID AS BIGINT) AS uid", "Province_State AS state", "Admin2 AS county", f"{cells} AS value")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            counts = batch.column(3).flatten().cast(pa.float64()).to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
            found = [np.concatenate(x) for x in zip(*map(compute, counts), strict=True)]
            at = pa.array(np.arange(0, counts.size + 1, len(dates)), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, *(pa.ListArray.from_arrays(at, pa.array(x, from_pandas=True)) for x in found)],
                [*batch.schema.names, *names])

    lists = ", ".join(f"{name} array<double>" for name in names)
    days = "array(" + ", ".join(f"DATE'{day.isoformat()}'" for _, day in dates) + ")"
    return rows.mapInArrow(run, f"uid long, state string, county string, value array<bigint>, {lists}").selectExpr(
        "uid", "state", "county", f"inline(arrays_zip({days}, value, {', '.join(names)}))").toDF(
        "uid", "state", "county", "rpt_date", "value", *names)


def _changes(restated: np.ndarray) -> np.ndarray:
    return np.diff(restated, prepend=restated[:1])


def revision_free_series(cases: DataFrame, deaths: DataFrame) -> DataFrame:
    """Every series restated so that it never falls, changed as little as possible, with its daily changes.

    A date without a count takes the restated value of the nearest earlier date that has one,
    else of the first; a series without any stays NULL.
    """
    def compute(values: np.ndarray) -> list[np.ndarray]:
        restated = restate(values)
        return [restated, _changes(restated)]

    parts = [_series(wide, compute, ["restated", "daily_new"]).select(F.lit(measure).alias("measure"), "*")
             for wide, measure in ((cases, "confirmed"), (deaths, "deaths"))]
    return parts[0].unionByName(parts[1])


def reproduction_number(cases: DataFrame) -> DataFrame:
    """How many people each case infects, per jurisdiction and date from three weeks after the first.

    ``r`` compares a week's new cases with the infections to be expected from earlier cases if
    each infected one person; with fewer than one to be expected it is NULL.  Both are sums of daily changes with fixed weights, so they are
    taken per county row and then added up.
    """
    dates = [day for _, day in date_columns(cases)]
    day = np.array([(d - dates[0]).days for d in dates])
    reach = len(INFECTIVITY) + WEEK
    # Weights of the cases 0, 1, 2, ... days before the last day of a week.
    weights = [np.ones(WEEK), np.convolve(np.r_[0, INFECTIVITY], np.ones(WEEK))]

    def compute(values: np.ndarray) -> list[np.ndarray]:
        new = np.zeros(day[-1] + 1)
        new[day] = np.nan_to_num(_changes(restate(values)))
        return [np.convolve(new, w)[day] for w in weights]

    rows = _series(cases, compute, ["week_cases", "pressure"]).filter(
        F.col("rpt_date") >= F.lit(dates[0] + dt.timedelta(reach)))
    sums = rollup_jurisdictions(rows, ["rpt_date"], [F.sum("week_cases").alias("week_cases"), F.sum("pressure").alias("pressure")])
    return sums.select(
        "level", "state", "county", "rpt_date", "week_cases",
        # Rounded, so that a sum of 1 doesn't depend on the order of adding up.
        F.when(F.round("pressure", 9) >= 1, F.col("week_cases") / F.col("pressure")).alias("r"))
