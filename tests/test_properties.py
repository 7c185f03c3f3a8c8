"""Property checks on generated small inputs (values are random, not real data)."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from cumulus.plans import trends
from fixtures import wide_tables

DAYS = [dt.date(2021, 1, 1) + dt.timedelta(days=i) for i in range(25)]
STATES = ["Alpha", "Beta", "Gamma"]
COUNTIES = ["Ash", "Birch", None]

series_strategy = st.lists(
    st.tuples(st.sampled_from(STATES), st.sampled_from(COUNTIES),
              st.lists(st.integers(0, 50), min_size=len(DAYS), max_size=len(DAYS))),
    min_size=1, max_size=6, unique_by=lambda s: (s[0], s[1]))
SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))


def _tables(spark, series):
    rows = [(state, county, values, values) for state, county, values in series]
    return wide_tables(spark, rows, DAYS)


@SETTINGS
@given(series=series_strategy)
def test_changes_telescope_and_levels_add_up(spark, series):
    cases, deaths = _tables(spark, series)
    totals = {(r.measure, r.level, r.state, r.county): r.total
              for r in trends.headline_totals(cases, deaths).collect()}
    for state, county, values in series:
        if county is not None:
            assert totals[("confirmed", "county", state, county)] == values[-1] - values[0]
    for measure in ("confirmed", "deaths"):
        states = sum(v for (m, level, _, _), v in totals.items() if m == measure and level == "state")
        assert states == totals[(measure, "nation", None, None)]


@SETTINGS
@given(series=series_strategy, parts=st.integers(1, 5))
def test_trends_do_not_depend_on_row_order_or_partitions(spark, series, parts):
    cases, deaths = _tables(spark, series)
    base = sorted(trends.jurisdiction_trends(cases, deaths, DAYS[0]).collect())
    shuffled = sorted(trends.jurisdiction_trends(cases.repartition(parts), deaths.orderBy("UID", ascending=False),
                                                 DAYS[0]).collect())
    assert base == shuffled
