"""Penalised regression spline trend with a 95% band, for many series at once.

A series is fitted by a cubic B-spline basis with evenly spaced knots and a
second-order difference penalty (Eilers and Marx, 1996), the penalty chosen by
generalised cross-validation over a fixed grid.  The band is the pointwise Bayesian 95%
interval (Wahba 1983; Wood 2017).

Series over the same dates share one basis, which is worked out once on the driver in
orthonormal form.  A fit then depends on a series only through its products with about
ten basis functions and its sum of squares: plain sums, aggregated by Spark.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

Z95 = 1.959963984540054
LAMBDAS = np.logspace(-3, 6, 28)


def _bspline_basis(x: np.ndarray, n_basis: int, degree: int = 3) -> np.ndarray:
    """Cubic B-spline design matrix on [min x, max x] (Cox-de Boor recursion)."""
    lo, hi = float(x.min()), float(x.max())
    inner = n_basis - degree + 1
    step = (hi - lo) / (inner - 1) if hi > lo else 1.0
    knots = lo + step * np.arange(-degree, inner + degree)
    b = ((x[:, None] >= knots[None, :-1]) & (x[:, None] < knots[None, 1:])).astype(float)
    for d in range(1, degree + 1):
        left = (x[:, None] - knots[None, :-(d + 1)]) / (knots[d:-1] - knots[:-(d + 1)])
        right = (knots[None, d + 1:] - x[:, None]) / (knots[d + 1:] - knots[1:-d])
        b = left * b[:, :-1] + right * b[:, 1:]
    return b


def orthonormal_basis(x: np.ndarray, n_basis: int = 10) -> tuple[np.ndarray, np.ndarray]:
    """Basis functions at ``x`` (n x k, orthonormal columns) and how each penalty shrinks them (penalties x k).

    This is the Demmler-Reinsch form: with ``B'B = L L'`` and ``L^-1 P L^-T = U S U'`` the
    smoother for penalty ``lam`` shrinks coordinate i by ``1 / (1 + lam * s_i)``.
    """
    basis = _bspline_basis((x - x.min()) / max(float(np.ptp(x)), 1.0), n_basis)
    diff = np.diff(np.eye(n_basis), n=2, axis=0)
    inverse = np.linalg.inv(np.linalg.cholesky(basis.T @ basis + 1e-10 * np.eye(n_basis)))
    s, u = np.linalg.eigh(inverse @ diff.T @ diff @ inverse.T)
    return basis @ inverse.T @ u, 1.0 / (1.0 + LAMBDAS[:, None] * np.clip(s, 0.0, None)[None, :])


def _fit_tables(spark: SparkSession, order_by: str, calendars: Mapping[str, Sequence[dt.date]], by: str,
                n_basis: int) -> tuple[DataFrame, DataFrame]:
    """The basis functions at each date of each calendar, and per calendar the whole basis and how penalties shrink it."""
    functions, penalties = [], []
    for name, dates in calendars.items():
        if len(dates) < n_basis:
            continue
        basis, shrink = orthonormal_basis(np.array([day.toordinal() for day in dates], float), n_basis)
        functions += [(name, day, row) for day, row in zip(dates, basis.tolist(), strict=True)]
        penalties.append((name, len(dates), basis.T.tolist(), [(i, row, float(len(dates) - sum(row))) for i, row in enumerate(shrink.tolist())]))
    # A row for each date and one for each calendar.
    return (F.broadcast(spark.createDataFrame(functions, f"{by} string, {order_by} date, _basis array<double>")),
            F.broadcast(spark.createDataFrame(penalties, f"_by string, _dates int, _functions array<array<double>>, "
                                              "_penalties array<struct<number: int, shrink: array<double>, freedom: double>>")))


def _with_bands(sums: DataFrame, keys: Sequence[str], basis_at: DataFrame, order_by: str, by: str, n_basis: int) -> DataFrame:
    """The rows of every series in ``_rows`` with its fit, from its products with the basis and its sum of squares."""
    # Cross-validation score of each penalty from what the fit leaves of the sum of squares.
    best = F.expr("""
        array_min(transform(_penalties, p -> named_struct(
            'score', greatest(_squares - aggregate(zip_with(p.shrink, _products, (h, c) -> h * (2 - h) * c * c), 0D, (a, b) -> a + b), 0D)
                     / (p.freedom * p.freedom),
            'number', p.number, 'freedom', p.freedom, 'shrink', p.shrink)))""")
    fits = sums.withColumn("_best", best).select(
        *keys, F.inline("_rows"), F.expr("zip_with(_best.shrink, _products, (h, c) -> h * c)").alias("_weights"),
        F.col("_best.shrink").alias("_shrink"), (F.col("_best.score") * F.col("_best.freedom")).alias("_variance"))

    def over_basis(term) -> Column:
        return sum((term(F.get("_basis", F.lit(i)), i) for i in range(1, n_basis)), term(F.get("_basis", F.lit(0)), 0))

    error = F.sqrt(over_basis(lambda b, i: b * b * F.get("_shrink", F.lit(i))) * F.col("_variance"))
    return (fits.join(basis_at, [by, order_by], "left")
            .withColumn("trend", over_basis(lambda b, i: b * F.get("_weights", F.lit(i)))).withColumn("_band", Z95 * error)
            .withColumns({"lower": F.col("trend") - F.col("_band"), "upper": F.col("trend") + F.col("_band")}))


def spline_trend(df: DataFrame, keys: Sequence[str], order_by: str, value: str,
                 calendars: Mapping[str, Sequence[dt.date]], by: str = "measure", n_basis: int = 10) -> DataFrame:
    """Add trend, lower and upper to series with one row per date.

    ``calendars`` holds the dates of a series by its value in the key column ``by``.  A series
    without a value on each of them, or over fewer than ``n_basis`` dates, gets NULLs.
    """
    basis_at, penalty = _fit_tables(df.sparkSession, order_by, calendars, by, n_basis)
    y = F.col(value).cast("double")
    others = [c for c in df.columns if c not in keys]
    sums = df.join(basis_at, [by, order_by], "left").groupBy(*keys).agg(
        F.array(*(F.sum(F.get("_basis", F.lit(i)) * y) for i in range(n_basis))).alias("_products"),
        F.sum(y * y).alias("_squares"), F.count(F.when(F.col("_basis").isNotNull(), y)).alias("_values"),
        F.collect_list(F.struct(*others)).alias("_rows"))
    fitted = sums.join(penalty, (F.col(by) == F.col("_by")) & (F.col("_values") == F.col("_dates")), "left")
    return _with_bands(fitted, keys, basis_at, order_by, by, n_basis).select(*df.columns, "trend", "lower", "upper")


def spline_series(df: DataFrame, series: str, order_by: str, value: str, calendars: Mapping[str, Sequence[dt.date]],
                  by: str = "measure", n_basis: int = 10) -> DataFrame:
    """One row per element of the array ``series``, with its date, the element as ``value``, trend, lower and upper.

    The result is that of :func:`spline_trend`, for series that are whole in one row and have
    a value on each date of their calendar: they are fitted there, so nothing is shuffled or sorted.
    """
    basis_at, penalty = _fit_tables(df.sparkSession, order_by, calendars, by, n_basis)
    days = " ".join(f"WHEN '{name}' THEN array({', '.join(f"DATE'{day}'" for day in dates)})" for name, dates in calendars.items() if dates)
    others = [c for c in df.columns if c != series]
    sums = df.join(penalty, F.col(by) == F.col("_by"), "left").selectExpr(
        *others, "_penalties", f"CAST(arrays_zip(CASE {by} {days} END, {series}) AS ARRAY<STRUCT<{order_by}: DATE, {value}: BIGINT>>) AS _rows",
        f"transform(_functions, f -> aggregate(zip_with(f, {series}, (b, y) -> b * y), 0D, (a, b) -> a + b)) AS _products",
        f"aggregate({series}, 0D, (a, y) -> a + CAST(y AS DOUBLE) * y) AS _squares")
    return _with_bands(sums, others, basis_at, order_by, by, n_basis).select(*others, order_by, value, "trend", "lower", "upper")
