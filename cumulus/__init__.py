"""cumulus: Spark jobs for cumulative counts reported over time across a
nation > state > county hierarchy.

The library turns wide date-per-column count tables into long series, daily
changes, jurisdiction rollups and smoothed trends; loads dated report files
incrementally (batch or Structured Streaming) into partitioned fact tables;
and joins the latest rates to region outlines for map-ready tables.

Every operator is a ``DataFrame -> DataFrame`` function, so they compose with
``DataFrame.transform`` and leave planning to Catalyst.
"""

__version__ = "0.1.0"
