"""Structured Streaming loaders for report files as they land.

A day's rows may come in several batches: its file may be stored in parts, several
desks may report, or a correction may follow.  So the rows of every batch are kept,
sorted by report date, and after each batch the fact's rows of its dates are made anew
from all that was received for them.  Progress lives in the checkpoint: a restarted
query resumes with the next unseen file, and a batch that runs again after a crash
replaces its own rows, so nothing is lost or doubled.  Unlike the date-driven batch
loader, the stream tracks files, so a file that arrives late is still loaded.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ..plans.loads import clean_state_rows, country_totals, read_fact, with_report_date, write_days
from ..plans.rates import latest_incidence
from ..schemas import FILE_COLUMNS, STATE_FACT_SCHEMA, WORLD_FACT_SCHEMA, WORLD_REPORT_SCHEMA
from ..sources.file_texts import latest_sendings, report_rows, typed


def report_stream(spark: SparkSession, source: str, schema: T.StructType, fmt: str = "parquet",
                  max_files_per_trigger: int | None = None, glob: str | None = None) -> DataFrame:
    """Stream report rows from files landing under ``source``.

    ``schema`` is the report layout.  When it has no ``file_name`` and
    ``file_time`` columns they come from the file itself (its name and
    modification time).  Files are taken oldest first.  ``glob`` restricts
    the files taken from the folder (e.g. ``"*.csv"``).
    """
    has_file_cols = "file_name" in schema.fieldNames()
    # CSV cells are read as text, because whole numbers may be written as 12.0.
    layout = T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields]) if fmt == "csv" else schema
    reader = spark.readStream.schema(layout).format(fmt).option("latestFirst", "false")
    if fmt == "csv":
        reader = reader.option("header", True).option("enforceSchema", False).option("nullValue", "NA")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.load(source)
    if fmt == "csv":
        stream = stream.select(*(typed(F.col(f"`{f.name}`"), f.dataType).alias(f.name) for f in schema.fields),
                               *([] if has_file_cols else ["_metadata"]))
    if not has_file_cols:
        stream = stream.select(*schema.fieldNames(), F.col("_metadata.file_name").alias("file_name"),
                               F.col("_metadata.file_modification_time").cast("timestamp_ntz")
                               .alias("file_time"))
    return stream


def with_file_columns(schema: T.StructType) -> T.StructType:
    """A report layout plus the file name and arrival time columns."""
    return T.StructType(schema.fields + FILE_COLUMNS.fields)


def load_stream(stream: DataFrame, target: str, checkpoint: str, fact_rows: Callable[[DataFrame], DataFrame],
                read_batch: Callable[[DataFrame], DataFrame] | None = None,
                after_batch: Callable[[SparkSession], None] | None = None, received: str | None = None,
                available_now: bool = True) -> StreamingQuery:
    """Keep the fact at ``target`` equal to ``fact_rows`` of all report rows received so far.

    ``read_batch`` turns a batch into report rows if it doesn't hold them already.  Rows are kept
    under ``received``, by default beside the fact.  ``available_now`` processes what has
    arrived and stops; otherwise the query keeps running until stopped.
    """
    received = received or f"{target}-received"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = with_report_date(read_batch(batch) if read_batch else batch).filter("add_date IS NOT NULL")
        rows.sort("add_date").write.mode("overwrite").parquet(f"{received}/batch={batch_id}")
        # The dates in a batch are at most those of the calendar.
        days = [r[0] for r in with_report_date(batch).select("add_date").distinct().collect() if r[0]]
        if days:
            kept = spark.read.schema(rows.schema).parquet(received).filter(F.col("add_date").isin(days))
            write_days(fact_rows(kept), target)
        if after_batch is not None:
            after_batch(spark)

    writer = stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def stream_state_daily(stream: DataFrame, target: str, checkpoint: str,
                       available_now: bool = True) -> StreamingQuery:
    """Keep the state fact up to date from streaming state report files."""
    return load_stream(stream, target, checkpoint, clean_state_rows, available_now=available_now)


def stream_world_daily(stream: DataFrame, target: str, checkpoint: str, nulls: str = "propagate",
                       available_now: bool = True) -> StreamingQuery:
    """Keep the world fact up to date from streaming world report files."""
    counted = stream.select("Country_Region", "Confirmed", "Deaths", "Recovered", "file_name", "file_time")
    return load_stream(counted, target, checkpoint, lambda rows: country_totals(rows, nulls),
                       available_now=available_now)


def stream_latest_incidence(stream: DataFrame, dim: DataFrame, target: str, output: str, checkpoint: str,
                            available_now: bool = True) -> StreamingQuery:
    """Keep the state fact at ``target``, and at ``output`` the incidence per state on its latest date.

    After each batch the output is rebuilt from the fact's latest partition only.
    """
    def refresh(spark: SparkSession) -> None:
        latest_incidence(read_fact(spark, target, STATE_FACT_SCHEMA), dim).write.mode("overwrite").parquet(output)

    return load_stream(stream, target, checkpoint, clean_state_rows, after_batch=refresh, available_now=available_now)


def stream_world_files(stream: DataFrame, target: str, received: str, checkpoint: str,
                       available_now: bool = True) -> StreamingQuery:
    """Keep the world fact current while CSV files, as text, stream in from several desks.

    A date's totals come from the files as last sent: late files add to them, corrected
    ones replace what they correct.  A date whose files no longer name any country keeps
    one row with no country; :func:`read_world_files` leaves it out.
    """
    layout = T.StructType([WORLD_REPORT_SCHEMA[name] for name in ("Country_Region", "Confirmed", "Deaths", "Recovered")])

    def totals(kept: DataFrame) -> DataFrame:
        found = country_totals(latest_sendings(kept))
        return kept.select("add_date").distinct().join(found, "add_date", "left").select(*found.columns)

    return load_stream(stream, target, checkpoint, totals, lambda files: report_rows(files, layout, keep_empty=True),
                       received=received, available_now=available_now)


def read_world_files(spark: SparkSession, target: str) -> DataFrame:
    """The world fact that :func:`stream_world_files` keeps."""
    return read_fact(spark, target, WORLD_FACT_SCHEMA).filter("country IS NOT NULL")


def replay_arrivals(reports: DataFrame, landing: str, catch_up: Callable[[DataFrame], StreamingQuery],
                    stops: int = 4) -> None:
    """Let stored report rows arrive in a landing folder again, in order of ``file_time``, and stream them.

    The time from the first to the last arrival is cut into ``stops`` even spans.  After the
    files of each have landed, ``catch_up`` starts a query on the folder, which has to process
    what is there and stop; the next one goes on from its checkpoint.
    """
    spark = reports.sparkSession
    first, last = reports.agg(F.min("file_time"), F.max("file_time")).first()
    if first is None:
        return
    ends = [first + (last - first) * n / stops for n in range(1, stops)] + [last]
    for begin, end in zip([None, *ends], ends):
        arrived = reports.filter(F.col("file_time") <= F.lit(end))
        if begin is not None:
            arrived = arrived.filter(F.col("file_time") > F.lit(begin))
        arrived.write.mode("append").parquet(landing)
        catch_up(spark.readStream.schema(reports.schema).parquet(landing)).awaitTermination()
