"""State rates from the loaded state fact, joined to the state dimension.

The dimension holds one row per state, so Spark's size-checked broadcast join
(``spark.sql.autoBroadcastJoinThreshold``, re-checked at run time by AQE)
ships it to every task; a dimension too large for that falls back to a
sort-merge join on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import region_key


def latest_day(fact: DataFrame) -> DataFrame:
    """Fact rows on the table-wide latest ``add_date`` (not each state's latest).

    Written as a scalar subquery, so on a table partitioned by ``add_date``
    Spark prunes to the one partition at run time.
    """
    return fact.filter(F.col("add_date") == fact.select(F.max("add_date")).scalar())


def _with_state(fact: DataFrame, dim: DataFrame) -> DataFrame:
    return fact.join(dim.select("abbr", "name", F.col("fips").alias("_dim_fips")),
                     F.col("fips") == F.col("_dim_fips"))


def rate_by_state(day: DataFrame, dim: DataFrame, rate: str) -> DataFrame:
    """abbr, name, fips, <rate>, region from one day's fact rows, ascending by rate.

    Each row keeps its own state's region name.
    """
    return (_with_state(day, dim)
            .select("abbr", "name", "fips", rate, region_key(F.col("name")).alias("region"))
            .orderBy(F.col(rate).asc()))


def latest_incidence(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Incidence rate per state on the latest day."""
    return rate_by_state(latest_day(fact), dim, "incident_rate")


def latest_mortality(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Mortality rate per state on the latest day."""
    return rate_by_state(latest_day(fact), dim, "mortality_rate")


def rates_on(day: DataFrame, dim: DataFrame) -> DataFrame:
    """Incidence and mortality per state from one day's fact rows."""
    return _with_state(day, dim).select("abbr", "name", "fips", "incident_rate", "mortality_rate",
                                         region_key(F.col("name")).alias("region"))


def state_own_latest_rates(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Each state's rates on its own latest loaded date."""
    last = fact.groupBy("fips").agg(F.max("add_date").alias("add_date"))
    return (_with_state(fact.join(last, ["fips", "add_date"], "left_semi"), dim)
            .select("abbr", "name", "fips", "add_date", "incident_rate", "mortality_rate",
                    region_key(F.col("name")).alias("region")))


def state_rate_history(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Rates per state and loaded day, with state code."""
    return _with_state(fact, dim).select("abbr", "name", "add_date", "incident_rate",
                                         "mortality_rate", "confirmed", "deaths")


def unmatched_state_codes(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Fact (fips, state) pairs whose code has no dimension entry."""
    unmatched = fact.join(dim.select("fips"), "fips", "left_anti")
    return (unmatched.groupBy("fips", "province_state")
            .agg(F.count(F.lit(1)).alias("rows"), F.min("add_date").alias("first_date"),
                 F.max("add_date").alias("last_date")))


def rate_fill_positions(day: DataFrame, dim: DataFrame) -> DataFrame:
    """One day's incidence and mortality placed on a 0..1 scale centred on zero."""
    inc = rate_by_state(day, dim, "incident_rate").select(F.lit("incidence").alias("measure"), "abbr", "region",
                                             F.col("incident_rate").alias("rate"))
    mort = rate_by_state(day, dim, "mortality_rate").select(F.lit("mortality").alias("measure"), "abbr", "region",
                                              F.col("mortality_rate").alias("rate"))
    rows = inc.unionByName(mort)
    # One row per measure: a two-row side, safe to broadcast.
    scale = rows.groupBy("measure").agg(F.max(F.abs("rate")).alias("_m"))
    from ..functions.geo import diverging_position
    return (rows.join(F.broadcast(scale), "measure")
            .select("measure", "abbr", "region", "rate",
                    diverging_position(F.col("rate"), F.col("_m")).alias("position")))
