"""Per-series differences over an ordered window."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, Window
from pyspark.sql import functions as F


def delta_from_zero(value: str, keys: Sequence[str], order_by: str) -> Column:
    """value minus the previous row's value in its series; the first row counts in full.

    A NULL on either side gives NULL.  The previous row is the previous
    loaded date, whatever the gap.  Each series is one window partition, so
    its size is bounded by the number of dates.
    """
    w = Window.partitionBy(*keys).orderBy(order_by)
    return F.col(value) - F.lag(value, 1, 0).over(w)


def gap_days(date_col: str, keys: Sequence[str]) -> Column:
    """Days since the previous row of the series (NULL on the first)."""
    w = Window.partitionBy(*keys).orderBy(date_col)
    return F.datediff(F.col(date_col), F.lag(date_col).over(w))
