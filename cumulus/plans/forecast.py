"""County forecasts: a straight line through the latest daily changes, carried on for two weeks.

The line is fitted twice: to the changes before the last two weeks, to see how well the
method would have done on them, and to the latest ones.  A wide row holds its whole series,
so both fits are arithmetic within the row, and only the last weeks' columns are read.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.reshape import spread
from ..sources.wide import check_headers, date_columns

log = logging.getLogger(__name__)

#: Days that are forecast, and daily changes that a forecast learns from.
HORIZON = 14
LEARNED = 14
#: Daily changes whose mean is the plain forecast that the method is compared with.
PLAIN = 7


def _line(changes: str, days: list[int]) -> str:
    """SQL text for the sums that fix the least-squares line through ``changes`` (an array) on ``days``; NULLs don't count."""
    at = f"CAST(array({', '.join(map(str, days))}) AS ARRAY<INT>)"
    return f"""aggregate(
        filter(zip_with({at}, {changes}, (t, y) -> struct(CAST(t AS DOUBLE) AS t, CAST(y AS DOUBLE) AS y)), p -> p.y IS NOT NULL),
        named_struct('n', 0D, 't', 0D, 'y', 0D, 'tt', 0D, 'ty', 0D),
        (s, p) -> named_struct('n', s.n + 1, 't', s.t + p.t, 'y', s.y + p.y, 'tt', s.tt + p.t * p.t, 'ty', s.ty + p.t * p.y))"""


def _value(line: str, day: str) -> str:
    """SQL text for the line's value on a day, at least 0; one change makes a level line, none a line at 0."""
    slope = f"coalesce(try_divide({line}.n * {line}.ty - {line}.t * {line}.y, {line}.n * {line}.tt - {line}.t * {line}.t), 0)"
    return f"greatest(0D, coalesce(try_divide({line}.y + {slope} * ({line}.n * {day} - {line}.t), {line}.n), 0))"


def case_forecast(cases: DataFrame) -> DataFrame:
    """Per row of the wide table and day: the forecast of new cases for the last 14 dates and the 14 days after them.

    ``kind`` is "backtest" or "future".  A backtest learns only from dates before the last
    14; ``actual`` is the count's change since the previous date, NULL if either is missing.
    ``plain`` repeats the mean change of the week before.  A series without any change to
    learn from is forecast at 0.
    """
    dates = date_columns(check_headers(cases))
    used = dates[-(HORIZON + max(LEARNED, PLAIN) + 1):]
    days = [day for _, day in used]
    changes = [f"CAST(`{b}` AS BIGINT) - CAST(`{a}` AS BIGINT)" for (a, _), (b, _) in zip(used, used[1:])]
    if len(used) == len(dates):
        # The table's first date has no date before it.
        changes = ["CAST(NULL AS BIGINT)", *changes]
    days = days[-len(changes):]
    tested = min(HORIZON, len(days))
    split, last = len(days) - tested, days[-1]

    def part(kind: str, end: int, targets: list[dt.date], actual: str) -> str:
        """SQL text for one array of forecasts, learned from the changes before ``end``."""
        begin = max(0, end - LEARNED)
        learned = f"slice(changes, {begin + 1}, {end - begin})"
        week = f"filter(slice(changes, {max(0, end - PLAIN) + 1}, {min(end, PLAIN)}), x -> x IS NOT NULL)"
        line = _line(learned, [(day - last).days for day in days[begin:end]])
        goals = "array(" + ", ".join(f"DATE'{day.isoformat()}'" for day in targets) + ")"
        return f"""transform(array({line}), line -> zip_with({goals}, {actual}, (day, actual) -> struct(
            day AS rpt_date, '{kind}' AS kind, actual,
            {_value('line', f"datediff(day, DATE'{last.isoformat()}')")} AS forecast,
            greatest(0D, coalesce(try_divide(aggregate({week}, 0D, (s, x) -> s + x), size({week})), 0)) AS plain)))[0]"""

    ahead = [last + dt.timedelta(n) for n in range(1, HORIZON + 1)]
    backtest = part("backtest", split, days[split:], f"slice(changes, {split + 1}, {tested})")
    future = part("future", len(days), ahead, f"array_repeat(CAST(NULL AS BIGINT), {HORIZON})")
    return spread(cases.selectExpr(
        "CAST(UID AS BIGINT) AS uid", "Province_State AS state", "Admin2 AS county", f"array({', '.join(changes)}) AS changes",
    )).selectExpr("uid", "state", "county", f"inline(concat({backtest}, {future}))")


def forecast_accuracy(forecasts: DataFrame) -> DataFrame:
    """Total backtest error of the forecasts beside that of the plain ones, for the nation and every state.

    Errors are sums of absolute differences over the days with an actual change.
    """
    return (forecasts.where("kind = 'backtest' AND actual IS NOT NULL").rollup("state").agg(
        F.grouping("state").alias("all_states"), F.count("*").alias("days"), F.sum("actual").alias("actual"),
        F.sum(F.abs(F.col("actual") - F.col("forecast"))).alias("error"),
        F.sum(F.abs(F.col("actual") - F.col("plain"))).alias("plain_error"))
        .selectExpr("CASE all_states WHEN 1 THEN 'nation' ELSE 'state' END AS level", "state", "days", "actual", "error", "plain_error"))


def publish_case_forecast(spark: SparkSession, cases: DataFrame, root: str) -> DataFrame:
    """Store the forecasts and their accuracy under ``root``, log the total errors, and return the stored forecasts."""
    case_forecast(cases).write.parquet(f"{root}/forecast")
    forecasts = spark.read.parquet(f"{root}/forecast")
    forecast_accuracy(forecasts).coalesce(1).write.parquet(f"{root}/accuracy")
    for total in spark.read.parquet(f"{root}/accuracy").where("level = 'nation' AND days > 0").collect():
        log.info("backtest error %.0f over %d county days, plain forecast %.0f", total.error, total.days, total.plain_error)
    return forecasts.drop("plain")
