"""How long charges take to arrive after their unit's first report.

Each day's delays are kept as one small sketch, which answers any quantile within a stated
error.  Sketches of several days merge into one of the same size and error, so a month, a
year or any other span is answered from the stored days, without the rows behind them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.functions import utc_day
from crashlens.schema import UNIT_KEY

# With this size a quantile's rank is off by less than 0.7% of all rows, merged or not.
SKETCH_SIZE = 400
_MICROS_PER_HOUR = 3_600_000_000


def daily_lag_summaries(charges: DataFrame, units: DataFrame) -> DataFrame:
    """One row per day (UTC) that charges were received: their number, and a quantile sketch of
    the hours since their unit's first report.  Charges of units without a report are left out."""
    first = units.groupBy(*UNIT_KEY).agg(F.min("RPT_TS").alias("first_report"))
    hours = (F.unix_micros("RPT_TS") - F.unix_micros("first_report")) / _MICROS_PER_HOUR
    lags = charges.select(*UNIT_KEY, "RPT_TS").join(first, UNIT_KEY).select(utc_day("RPT_TS").alias("day"), hours.alias("hours"))
    return lags.groupBy("day").agg(F.count(F.lit(1)).alias("charge_rows"), F.kll_sketch_agg_double("hours", F.lit(SKETCH_SIZE)).alias("sketch"))


def lag_quantiles(summaries: DataFrame, period: Column) -> DataFrame:
    """Charges and the 50%, 90% and 99% quantiles of their delay per ``period`` of the stored days."""
    merged = summaries.groupBy(period).agg(F.sum("charge_rows").alias("charge_rows"), F.kll_merge_agg_double("sketch").alias("sketch"))
    name = merged.columns[0]
    return merged.select(name, "charge_rows", *(
        F.kll_sketch_get_quantile_double("sketch", F.lit(share / 100)).alias(f"p{share}_hours") for share in (50, 90, 99)))


def write_lag_summaries(charges: DataFrame, units: DataFrame, target: str) -> DataFrame:
    """Write the daily summaries as Parquet to ``target`` (replacing it) and return them read back."""
    daily_lag_summaries(charges, units).write.mode("overwrite").parquet(target)
    return charges.sparkSession.read.schema("day date, charge_rows bigint, sketch binary").parquet(target)


def report_lag_quantiles(charges: DataFrame, units: DataFrame, target: str) -> DataFrame:
    """Delay of charges per month (UTC), from daily summaries that are written to ``target``."""
    return lag_quantiles(write_lag_summaries(charges, units, target), F.trunc("day", "month").alias("month"))
