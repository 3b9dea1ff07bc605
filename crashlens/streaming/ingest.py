"""Ingest arriving unit reports into a table, dropping exact re-sent copies.

Copies of a report can arrive months later, so no watermark bounds the wait: the
stream keeps the SHA-256 digest of every distinct row seen in its state store (use the
RocksDB provider, which keeps state on local disk and spreads it over the shuffle
partitions) and appends only rows it has not seen.  Rows that differ in any column, such as amended
reports, are all kept.  The Parquet file sink commits each micro-batch's files in its
metadata log together with the checkpoint, so a restart adds no copy and loses no row;
read the table through Spark, which honours that log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from crashlens.streaming.running import read_report_stream


def dedup_stream(units: DataFrame) -> DataFrame:
    """The stream's rows, each distinct row (NULL equal to NULL) once."""
    exact = [F.unix_micros(name).alias(name) if kind == "timestamp" else F.col(name) for name, kind in units.dtypes]
    digest = F.unhex(F.sha2(F.to_json(F.struct(*exact)).cast("binary"), 256))  # NULL fields are left out, empty text isn't
    return units.withColumn("_digest", digest).dropDuplicates(["_digest"]).drop("_digest")


def start_fatal_crash_alerts(spark: SparkSession, landing: str, target: str, checkpoint: str, *, once: bool = True,
                             max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start appending one alert per crash to the Parquet table at ``target``, when the first
    units row with a death arrives, however late.

    State is one crash number per alert.  A restart with the same checkpoint repeats and
    loses none.  With ``once`` it processes what has arrived and stops."""
    stream = read_report_stream(spark, landing, "units", max_files_per_trigger)
    alerts = stream.where(F.col("DEATH_CNT") > 0).select("CRASH_ID").dropDuplicates(["CRASH_ID"])
    writer = (alerts.writeStream.outputMode("append").format("parquet")
              .option("path", target).option("checkpointLocation", checkpoint))
    query = (writer.trigger(availableNow=True) if once else writer).start()
    if once:
        query.awaitTermination()
    return query


def start_ingest(spark: SparkSession, landing: str, target: str, checkpoint: str, *, once: bool = True,
                 max_files_per_trigger: int | None = None, trigger_seconds: int | None = None) -> StreamingQuery:
    """Start appending every not-yet-seen distinct units row from ``landing`` to the
    Parquet table at ``target``.  With ``once`` it processes what has arrived and
    stops; otherwise it keeps running and the caller owns the query."""
    stream = read_report_stream(spark, landing, "units", max_files_per_trigger)
    writer = (
        dedup_stream(stream).writeStream.outputMode("append").format("parquet")
        .option("path", target).option("checkpointLocation", checkpoint)
    )
    if once:
        writer = writer.trigger(availableNow=True)
    elif trigger_seconds:
        writer = writer.trigger(processingTime=f"{trigger_seconds} seconds")
    query = writer.start()
    if once:
        query.awaitTermination()
    return query


def ingest_distinct_units(spark: SparkSession, landing: str, target: str, checkpoint: str,
                          *, max_files_per_trigger: int | None = None) -> DataFrame:
    """Append every not-yet-seen distinct units row from ``landing`` to the Parquet
    table at ``target``, then return the table."""
    start_ingest(spark, landing, target, checkpoint, max_files_per_trigger=max_files_per_trigger)
    return spark.read.parquet(target)
