"""Map-ready outline tables: projected vertices carrying a state rate."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.geo import albers_xy, diverging_position
from ..functions.text import region_key


def projected_outlines(outlines: DataFrame, lat1: float = 39.0, lat2: float = 45.0,
                       lat0: float = 23.0, lon0: float = -96.0) -> DataFrame:
    """Every outline vertex projected to the Albers equal-area conic plane."""
    x, y = albers_xy(F.col("long"), F.col("lat"), lat1, lat2, lat0, lon0)
    return outlines.select("region", "subregion", "group", "order", x.alias("x"), y.alias("y"))


def choropleth(outlines: DataFrame, rates: DataFrame, rate: str, **projection) -> DataFrame:
    """Outline vertices left-joined to rates by region, projected, with fill position.

    Outlines without a rate keep a NULL rate; rates without an outline drop.
    The fill scale's half-width is the largest |rate| over the output rows,
    computed as a scalar subquery (one value), not a global window.
    """
    x, y = albers_xy(F.col("long"), F.col("lat"), **projection)
    r = rates.select(F.col("region").alias("_region"), F.col(rate).alias("rate"))
    joined = (outlines.join(r, outlines["region"] == r["_region"], "left")
              .select("region", "group", "order", x.alias("x"), y.alias("y"), "rate"))
    scale = joined.select(F.max(F.abs("rate"))).scalar()
    return joined.withColumn("fill_position", diverging_position(F.col("rate"), scale))


def outline_coverage(dim: DataFrame, outlines: DataFrame) -> DataFrame:
    """States without an outline and outline regions without a state."""
    d = dim.select(region_key(F.col("name")).alias("region"), "abbr", F.lit(True).alias("in_dim"))
    o = outlines.groupBy("region").agg(F.count_distinct("group").alias("rings"),
                                       F.count(F.lit(1)).alias("vertices"),
                                       F.lit(True).alias("in_outlines"))
    zero = F.lit(0).cast("bigint")
    return d.join(o, "region", "full").select(
        "region", "abbr", F.coalesce("in_dim", F.lit(False)).alias("in_dim"),
        F.coalesce("in_outlines", F.lit(False)).alias("in_outlines"),
        F.coalesce("rings", zero).alias("rings"), F.coalesce("vertices", zero).alias("vertices"))
