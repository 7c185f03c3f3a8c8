"""CSV files kept whole as text, one table row per file.

The files of a feed differ in the order and sometimes in the names of their columns, so
each is read by its own header.  Splitting is array work on the text; records, then cells,
are found by patterns that skip what stands in quotes.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.dates import SLASH_HEADER_PATTERN, header_name, normalize_slash_date, slash_header_date
from ..schemas import WIDE_ID_COLUMNS, WIDE_ID_TYPES
from .wide import SHARES, BadHeaderError

#: Bytes of text that one task takes apart.
TEXT_PER_TASK = 4_000_000

_RECORD = r'(?:[^"\r\n]++|"[^"]*+")++'
_CELL = r'((?:[^",]++|"[^"]*+")*+),'

# Names that report files gave these columns before 2020-11-09.
_FORMER_NAMES = {"People_Tested": "Total_Test_Results", "Mortality_Rate": "Case_Fatality_Ratio"}


def typed(text: Column, kind: T.DataType) -> Column:
    """The text of a CSV cell in its type; whole numbers may be written as 12.0."""
    if isinstance(kind, T.IntegralType):
        # A cast that fails costs far more than one that works, so numbers with a point never try the first.
        return F.coalesce(F.when(~F.contains(text, F.lit(".")), text.try_cast(kind)),
                          text.try_cast("double").try_cast(kind))
    return text.try_cast(kind)


def _cells(record: Column) -> Column:
    return F.regexp_extract_all(F.concat(record, F.lit(",")), F.lit(_CELL), F.lit(1))


def _plain(cell: Column) -> Column:
    """A cell without its quotes; NULL if it is empty or NA."""
    inner = F.replace(F.substr(cell, F.lit(2), F.length(cell) - 2), F.lit('""'), F.lit('"'))
    return F.when(cell.isin("", '""', "NA"), None).when(F.startswith(cell, F.lit('"')), inner).otherwise(cell)


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value worked out once, though a function inside refers to it for every element."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _with_header(files: DataFrame) -> DataFrame:
    lines = files.withColumn("_lines", F.regexp_extract_all("content", F.lit(_RECORD), F.lit(0))).drop("content")
    return lines.withColumn("_header", F.transform(_cells(F.get("_lines", F.lit(0))), _plain))


def records(files: DataFrame, columns: Sequence[str], keep_empty: bool = False) -> DataFrame:
    """One row per record of the files in ``content``: its number in the file and its texts in the array ``cells``.

    ``cells`` follows the order of ``columns``, with NULL for a column that the file lacks.
    The other columns of ``files`` are kept.  With ``keep_empty`` a file without records
    gives one row without cells, otherwise none.
    """
    former = F.create_map(*(F.lit(name) for pair in _FORMER_NAMES.items() for name in pair))
    header = F.transform("_header", lambda name: F.coalesce(former[name], name))
    order = _once(header, lambda names: F.transform(
        F.lit(list(columns)), lambda name: F.array_position(names, name).cast("int") - 1))
    explode = F.posexplode_outer if keep_empty else F.posexplode
    rows = _with_header(files).withColumn("_order", order).select(
        "*", explode(F.slice("_lines", F.lit(2), F.size("_lines"))).alias("record", "_record"))
    cells = _once(_cells(F.col("_record")), lambda found: F.transform("_order", lambda place: F.get(found, place)))
    return rows.withColumn("cells", F.transform(cells, _plain)).drop("_lines", "_header", "_order", "_record")


def report_rows(files: DataFrame, layout: T.StructType, keep_empty: bool = False) -> DataFrame:
    """The records of report files with the typed columns of ``layout``, beside the files' own columns."""
    rows = records(files, layout.fieldNames(), keep_empty)
    cells = [typed(F.get("cells", F.lit(k)), f.dataType).alias(f.name) for k, f in enumerate(layout.fields)]
    return rows.select(*(c for c in files.columns if c != "content"), *cells)


def latest_sendings(files: DataFrame) -> DataFrame:
    """Of files sent several times under one name by the same desk, the one that arrived last.

    Of two that arrived together, the one with the higher ``file_id`` counts.  The comparison
    reads no texts.
    """
    last = files.groupBy("feed", "desk", "file_name").agg(F.max(F.struct("file_time", "file_id")).alias("last"))
    return files.join(last.select("last.file_id"), "file_id", "left_semi")


def available_reports(files: DataFrame, wanted: DataFrame) -> DataFrame:
    """Of the wanted report files those that were there in time, as last sent until then; others are skipped.

    ``wanted``: ``file_name`` and ``run_time``, one row per file name.
    """
    there = files.join(F.broadcast(wanted), "file_name").filter(F.col("file_time") <= F.col("run_time"))
    return latest_sendings(there.drop("run_time"))


def series_file_inventory(files: DataFrame) -> DataFrame:
    """Per raw wide CSV file: records, date columns, first and last date, and headers that are neither id nor date."""
    header = F.explode_outer("_header").alias("name")
    names = _with_header(files).select("measure", "file_id", (F.size("_lines") - 1).cast("bigint").alias("records"), header)
    day = F.when(F.col("name").rlike(SLASH_HEADER_PATTERN), F.try_to_date(normalize_slash_date(F.col("name"))))
    known = F.col("name").isin(*WIDE_ID_COLUMNS) | day.isNotNull()
    return names.groupBy("measure", "file_id").agg(
        F.max("records").alias("records"), F.count(day).alias("dates"), F.min(day).alias("first_date"),
        F.max(day).alias("last_date"), F.count_if(~F.coalesce(known, F.lit(False))).alias("unknown_headers"))


def folder_files(spark: SparkSession, folder: str) -> DataFrame:
    """The CSV files of a landing folder; a filter on ``file_name`` decides which are opened."""
    return (spark.read.format("binaryFile").option("pathGlobFilter", "*.csv").load(folder)
            .select(F.col("_metadata.file_name").alias("file_name"),
                    F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("file_time"),
                    F.col("content").cast("string").alias("content")))


def _spread_texts(files: DataFrame) -> DataFrame:
    """The files dealt to as many tasks as their texts ask for, however few parts they are stored in."""
    count, size = files.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.octet_length("content")), F.lit(0))).first()
    spare = min(files.sparkSession.sparkContext.defaultParallelism, count)
    return files.repartition(min(max(-(-size // TEXT_PER_TASK), spare, 1), SHARES), "content")


def wide_table(files: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """The wide cumulative table that all ``files`` together make up.

    Columns of ``files`` named in ``keep``, or ``record`` for a row's number in its file, come first.
    Headers are the id columns and dates written M/d/yy; any other header raises
    BadHeaderError.  Only the distinct headers, about one a day, reach the driver.
    """
    first = F.nullif(F.regexp_extract("content", _RECORD, 0), F.lit(""))
    found = files.select(F.explode(F.transform(_cells(first), _plain)).alias("name")).distinct().collect()
    dates: dict[str, dt.date] = {r.name: slash_header_date(r.name or "") for r in found if r.name not in WIDE_ID_COLUMNS}
    bad = sorted(str(name) for name, day in dates.items() if day is None)
    if bad or not dates:
        raise BadHeaderError(f"not an id or M/d/yy date column: {bad[:10]}" if bad else "no date columns found")
    headers = sorted(dates, key=dates.get)
    ids = len(WIDE_ID_COLUMNS)
    counts = F.transform(F.slice("cells", ids + 1, len(headers)), lambda c: typed(c, T.LongType()))
    rows = records(_spread_texts(files), [*WIDE_ID_COLUMNS, *headers]).withColumn("counts", counts)
    return rows.select(
        *keep,
        *(typed(F.get("cells", F.lit(k)), WIDE_ID_TYPES[c]).alias(c) for k, c in enumerate(WIDE_ID_COLUMNS)),
        F.expr("counts")).selectExpr(
        *keep, *WIDE_ID_COLUMNS, *(f"counts[{k}] AS {header_name(dates[h])}" for k, h in enumerate(headers)))
