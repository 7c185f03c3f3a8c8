"""County forecasts: no look ahead, better than a plain forecast, and defined on short or empty series."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from cumulus import jobs
from cumulus.plans import forecast
from cumulus.sources.tables import table
from fixtures import DAYS, wide_tables


def _days(n):
    return [DAYS[0] + dt.timedelta(i) for i in range(n)]


def _forecasts(spark, series, days):
    """Forecasts by series number (from 1) and day."""
    cases, _ = wide_tables(spark, [("Alpha", "Ash", counts, [0] * len(days)) for counts in series], days)
    return {(r.uid, r.rpt_date): r for r in forecast.case_forecast(cases).collect()}


def test_steady_growth_is_carried_on(spark):
    days = _days(40)
    rows = _forecasts(spark, [[n * (n + 1) for n in range(40)], [500 - n for n in range(40)]], days)
    assert len(rows) == 2 * 28
    for n, day in enumerate(_days(54)[26:], 26):
        row = rows[1, day]
        assert row.kind == ("backtest" if n < 40 else "future") and row.actual == (2 * n if n < 40 else None)
        assert row.forecast == pytest.approx(2 * n)
        assert row.plain == pytest.approx(2 * (22 if n < 40 else 36))
        assert rows[2, day].forecast == 0 and rows[2, day].plain == 0


def test_backtest_does_not_look_ahead(spark):
    days = _days(40)
    counts = [n * n % 17 + 9 * n for n in range(40)]
    rows = _forecasts(spark, [counts, counts[:26] + [None] * 7 + [10**9] * 7], days)
    for day in days[26:]:
        assert rows[1, day].forecast == rows[2, day].forecast


@pytest.mark.parametrize("n", [1, 2, 14, 15, 16, 29])
def test_short_tables_and_missing_counts(spark, n):
    rows = _forecasts(spark, [[3 * i for i in range(n)], [None] * n], _days(n))
    assert len(rows) == 2 * (min(n, 14) + 14)
    assert all(r.forecast >= 0 for r in rows.values())
    assert all(r.forecast == 0 and r.actual is None for (uid, _), r in rows.items() if uid == 2)
    assert rows[1, _days(n + 1)[n]].forecast == pytest.approx(3 if n > 1 else 0)


def test_better_than_the_plain_forecast(spark, data_root):
    for name in ("sf0.001", "sf0.01", "odd"):
        total, = jobs.forecast_accuracy(spark, os.path.join(data_root, name)).where("level = 'nation'").collect()
        assert total.error <= 0.8 * total.plain_error


def test_reads_only_the_last_weeks(spark, data_root):
    cases = table(spark, os.path.join(data_root, "sf0.001"), "confirmed_wide")
    plan = forecast.case_forecast(cases)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "d_2020_" not in plan
