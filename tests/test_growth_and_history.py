"""Restated series, reproduction numbers and the history of the world fact against brute-force versions."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from cumulus import jobs
from cumulus.plans import growth
from cumulus.sources.tables import table
from fixtures import DAYS, wide_tables
from test_report_files import world_totals


def _nearest_rising(values):
    """The least-squares fit by its minimax formula: at each place the largest smallest mean of a stretch around it."""
    sums, n = np.r_[0, np.cumsum(values)], len(values)
    begin, end = np.arange(n)[:, None], np.arange(1, n + 1)[None, :]
    means = np.where(end > begin, (sums[end] - sums[begin]) / np.maximum(end - begin, 1), np.inf)
    least = np.minimum.accumulate(means[:, ::-1], axis=1)[:, ::-1]
    return np.array([least[:i + 1, i].max() for i in range(n)])


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def test_rising_fit():
    rng = np.random.default_rng(1)
    for n in (1, 2, 3, 30):
        for _ in range(40):
            values = np.cumsum(rng.integers(-4, 7, n)).astype(float)
            assert np.allclose(growth.rising_fit(values), _nearest_rising(values))
    nan = float("nan")
    assert growth.restate(np.array([nan, 3, nan, 1, nan])).tolist() == [2, 2, 2, 2, 2]
    assert np.isnan(growth.restate(np.array([nan, nan]))).all()


def _restated(spark, folder, measure):
    wide = table(spark, folder, {"confirmed": "confirmed_wide", "deaths": "deaths_wide"}[measure]).toPandas()
    dates = sorted(c for c in wide if c.startswith("d_"))
    for uid, state, county, counts in zip(wide.UID, wide.Province_State, wide.Admin2, wide[dates].to_numpy(dtype=float)):
        known = np.flatnonzero(~np.isnan(counts))
        fit = _nearest_rising(counts[known]) if len(known) else counts
        yield uid, state, county, counts, [fit[max((known <= i).sum() - 1, 0)] if len(known) else np.nan for i in range(len(dates))]


def test_revision_free_series(spark, folder):
    rows = jobs.revision_free_series(spark, folder).toPandas().sort_values("rpt_date")
    found = {key: (g.value.to_numpy(dtype=float), g.restated.to_numpy(), g.daily_new.to_numpy())
             for key, g in rows.groupby(["measure", "uid"])}
    want = {(m, uid): (counts, fit) for m in ("confirmed", "deaths") for uid, _, _, counts, fit in _restated(spark, folder, m)}
    assert found.keys() == want.keys()
    for key, (counts, fit) in want.items():
        value, restated, new = found[key]
        assert np.array_equal(value, counts, equal_nan=True) and np.allclose(restated, fit, equal_nan=True)
        assert np.allclose(new, np.diff(fit, prepend=fit[0]), atol=1e-6, equal_nan=True) and not (new < 0).any()


def test_reproduction_number(spark, folder):
    cases = {}
    for _, state, county, _, fit in _restated(spark, folder, "confirmed"):
        new = np.nan_to_num(np.diff(fit, prepend=fit[0]))
        for key in {("nation", None, None), ("state", state, None)} | ({("county", state, county)} if county else set()):
            cases[key] = cases.get(key, 0) + new
    share = [s * np.exp(-s / 2) for s in range(1, 15)]
    want = {}
    for key, new in cases.items():
        pressure = [sum(w * new[t - s] for s, w in enumerate(share, 1) if t >= s) / sum(share) for t in range(len(new))]
        for t in range(21, len(new)):
            week, expected = new[t - 6:t + 1].sum(), sum(pressure[t - 6:t + 1])
            want[(*key, t)] = (week, week / expected if round(expected, 9) >= 1 else None)
    first = dt.date(2020, 1, 22)
    found = {(r.level, r.state, r.county, (r.rpt_date - first).days): (r.week_cases, r.r)
             for r in jobs.reproduction_number(spark, folder).collect()}
    assert found.keys() == want.keys()
    for key, (week, r) in want.items():
        assert found[key][0] == pytest.approx(week, abs=1e-6)
        assert (found[key][1] is None) == (r is None) and (r is None or found[key][1] == pytest.approx(r))


def test_even_growth_counts_as_one(spark):
    days = [DAYS[0] + dt.timedelta(n) for n in range(45) if n != 30]
    cases, _ = wide_tables(spark, [("Alpha", "Ash", [4 * (d - days[0]).days for d in days], [0] * len(days))], days)
    rows = {(r.rpt_date - days[0]).days: r for r in growth.reproduction_number(cases).filter("level = 'county'").collect()}
    assert min(rows) == 21 and 30 not in rows
    assert rows[29].r == pytest.approx(1) and rows[29].week_cases == 28
    # The day without a column counts as none, the day after it as two days' cases.
    assert rows[32].week_cases == 28


def test_world_fact_history(spark, folder):
    files = table(spark, folder, "report_files").filter(F.col("feed") == "world").collect()
    rows = jobs.world_fact_history(spark, folder).collect()
    moments = sorted({f.file_time for f in files})
    for moment in moments[::max(1, len(moments) // 12)] + moments[-1:]:
        last = {}
        for f in sorted((f for f in files if f.file_time <= moment), key=lambda f: (f.file_time, f.file_id)):
            last[f.desk, f.file_name] = f
        want = [(country, day, c, d, r) for country, _, c, d, r, day in world_totals(last.values())]
        assert sorted(((r.country, r.add_date, r.confirmed, r.deaths, r.recovered) for r in rows
                       if r.valid_from <= moment and (r.valid_to is None or r.valid_to > moment)), key=repr) == sorted(want, key=repr)
    spans = {}
    for r in sorted(rows, key=lambda r: r.version):
        spans.setdefault((r.country, r.add_date), []).append(r)
    for found in spans.values():
        assert [r.version for r in found] == list(range(1, len(found) + 1))
        for a, b in zip(found, found[1:]):
            assert a.valid_to <= b.valid_from and (a.valid_to < b.valid_from or a[5:] != b[5:])
    assert any(len(found) > 1 for found in spans.values())
