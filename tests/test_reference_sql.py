"""Every query with a reference SQL statement matches it, on two table sets.

``sf0.001`` is the smallest generated set; ``odd`` holds NULLs, repeated rows
and repeated keys.
"""

from __future__ import annotations

import os

import pytest

from cumulus import jobs
from cumulus.plans import reference_sql, reference_sql_names
from oracle import assert_same_rows, duckdb_result


@pytest.mark.parametrize("name", reference_sql_names())
def test_matches_reference_sql(spark, data_root, name):
    folder = os.path.join(data_root, "sf0.001")
    assert_same_rows(getattr(jobs, name)(spark, folder), duckdb_result(reference_sql(name), folder))


@pytest.mark.parametrize("name", reference_sql_names())
def test_matches_reference_sql_on_odd_rows(spark, data_root, name):
    folder = os.path.join(data_root, "odd")
    assert_same_rows(getattr(jobs, name)(spark, folder), duckdb_result(reference_sql(name), folder))
