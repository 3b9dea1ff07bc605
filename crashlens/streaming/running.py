"""Running crash totals kept up to date as report files land in a folder.

Each job reads a landing folder of Parquet report files as a stream, keeps its
running aggregate in Spark's state store under ``checkpoint`` and, after every
micro-batch, rewrites the complete current answer to ``target``.  Because the state
and the source offsets are committed together in the checkpoint, a job stopped at
any point and started again with the same checkpoint neither loses nor double-counts
a row; a micro-batch replayed after a failure rewrites the same answer.

The aggregates are keyed by make, ZIP or day, so state and output stay bounded by the
number of keys, not by the number of reports.  No watermark is set: a report that
arrives months late still updates its own day or make.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from crashlens.functions import utc_day
from crashlens.plans.analyses import alcohol_non_motorcycle_units
from crashlens.schema import UNIT_KEY, ddl
from crashlens.session import scratch_path


def read_report_stream(spark: SparkSession, landing: str, table: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of crash table ``table`` landing in folder ``landing``."""
    reader = spark.readStream.schema(ddl(table))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(landing)


def _replace_with(target: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(target)

    return write


def run_complete(aggregate: DataFrame, target: str, checkpoint: str, *, once: bool = True,
                 name: str | None = None, trigger_seconds: int | None = None) -> StreamingQuery:
    """Start a complete-mode aggregate whose every micro-batch rewrites ``target``.

    With ``once`` the query processes everything available and stops (``availableNow``);
    otherwise it keeps running (a micro-batch every ``trigger_seconds``, or as soon as
    files arrive) and the caller owns the returned query.
    """
    writer = (
        aggregate.writeStream.outputMode("complete")
        .foreachBatch(_replace_with(target))
        .option("checkpointLocation", checkpoint)
    )
    if name:
        writer = writer.queryName(name)
    if once:
        writer = writer.trigger(availableNow=True)
    elif trigger_seconds:
        writer = writer.trigger(processingTime=f"{trigger_seconds} seconds")
    query = writer.start()
    if once:
        query.awaitTermination()
    return query


def casualty_totals_stream(units: DataFrame) -> DataFrame:
    """Running injury and death sums per make over a stream of units rows."""
    return units.groupBy("VEH_MAKE_ID").agg(
        F.sum("TOT_INJRY_CNT").cast("bigint").alias("injuries"),
        F.sum("DEATH_CNT").cast("bigint").alias("deaths"),
    )


def daily_unit_reports_stream(units: DataFrame) -> DataFrame:
    """Running units-row counts per UTC day received."""
    return units.groupBy(utc_day("RPT_TS").alias("report_day")).agg(F.count(F.lit(1)).alias("unit_rows"))


def alcohol_unit_weights(units: DataFrame) -> DataFrame:
    """Alcohol-related non-motorcycle units rows counted per unit (CRASH_ID, UNIT_NBR)."""
    return alcohol_non_motorcycle_units(units).groupBy(*UNIT_KEY).agg(F.count(F.lit(1)).alias("_w"))


def alcohol_zip_counts_stream(people: DataFrame, weights: DataFrame) -> DataFrame:
    """Running alcohol-related pair counts per driver ZIP: a stream of person rows joined
    to the per-unit weights of :func:`alcohol_unit_weights` (one row per unit), so each
    arriving person row meets at most one row."""
    pairs = people.where(F.col("DRVR_ZIP").isNotNull()).select(*UNIT_KEY, "DRVR_ZIP").join(weights, UNIT_KEY)
    return pairs.groupBy("DRVR_ZIP").agg(F.sum("_w").cast("bigint").alias("Num_Crashes"))


def keep_casualty_totals(spark: SparkSession, landing: str, target: str, checkpoint: str,
                         *, max_files_per_trigger: int | None = None) -> DataFrame:
    """Bring the per-make casualty totals in ``target`` up to date with every units file
    in ``landing``, then return them."""
    stream = read_report_stream(spark, landing, "units", max_files_per_trigger)
    run_complete(casualty_totals_stream(stream), target, checkpoint)
    return spark.read.parquet(target)


def keep_daily_unit_reports(spark: SparkSession, landing: str, target: str, checkpoint: str,
                            *, max_files_per_trigger: int | None = None) -> DataFrame:
    """Bring the per-day units report counts in ``target`` up to date, then return them."""
    stream = read_report_stream(spark, landing, "units", max_files_per_trigger)
    run_complete(daily_unit_reports_stream(stream), target, checkpoint)
    return spark.read.parquet(target)


def keep_alcohol_zip_counts(spark: SparkSession, landing: str, units: DataFrame, target: str, checkpoint: str,
                            *, max_files_per_trigger: int | None = None) -> DataFrame:
    """Bring the per-ZIP alcohol pair counts in ``target`` up to date with every person
    file in ``landing``, against the fixed ``units`` table, then return them.

    A stream-static join runs its static side again in every micro-batch, so the
    per-unit weights are computed once and written as a table in the shared checkpoint
    folder; each micro-batch then reads only that table.
    """
    weights_path = scratch_path(spark, "alcohol-unit-weights")
    alcohol_unit_weights(units).write.parquet(weights_path)
    stream = read_report_stream(spark, landing, "primary_person", max_files_per_trigger)
    run_complete(alcohol_zip_counts_stream(stream, spark.read.parquet(weights_path)), target, checkpoint)
    return spark.read.parquet(target)
