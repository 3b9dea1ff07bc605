"""Units paired with their people while both arrive, in any order and months apart.

Both sides are kept in the state store for good, since either half of a pair may be late or
amended at any time; use the RocksDB provider, which keeps them on disk.  All rows of a range of
crash numbers, of both sides, share one compressed entry of the state, so a micro-batch costs
one call per range that it touches, and rows that arrived before are known there by their
digests.  The Parquet sink commits a micro-batch's pairs together with the checkpoint, so a
restart repeats and loses none.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from crashlens.schema import UNIT_KEY
from crashlens.streaming.corrected import whole_numbers
from crashlens.streaming.running import read_report_stream

RANGE_CRASHES = 1000
PAIRS_AT_ONCE = 50_000
_KNOWN = "known binary"  # compressed JSON: a list per column of _ROW
_ROW = ("crash", "unit", "is_unit", "digest", "at", "person", "label")
_PAIR = ("CRASH_ID long, UNIT_NBR int, VEH_BODY_STYL_ID string, PRSN_NBR int, PRSN_INJRY_SEV_ID string, "
         "unit_received long, person_received long")
_PAIR_TYPES = {name: "object" if kind == "string" else "Int64" for name, kind in (column.split() for column in _PAIR.split(", "))}


def _pairs_frame(pairs: list[tuple]) -> pd.DataFrame:
    return pd.DataFrame(pairs, columns=list(_PAIR_TYPES), dtype="object").astype(_PAIR_TYPES)


def _new_pairs(key: tuple, arriving: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """The pairs that arriving rows of a range of crashes complete."""
    known = list(zip(*json.loads(zlib.decompress(state.get[0])), strict=True)) if state.exists else []
    sides: dict[bool, dict[tuple, dict]] = {True: {}, False: {}}
    for crash, unit, is_unit, digest, *row in known:
        sides[is_unit].setdefault((crash, unit), {})[digest] = row
    before, pairs = len(known), []
    for frame in arriving:
        for values in zip(*(whole_numbers(frame[name]) for name in _ROW[:-1]), frame["label"].tolist(), strict=True):
            crash, unit, is_unit, digest, *row = values
            rows = sides[is_unit].setdefault((crash, unit), {})
            if digest in rows:
                continue
            rows[digest] = row
            known.append(values)
            for other in sides[not is_unit].get((crash, unit), {}).values():
                (unit_at, _, style), (person_at, person, injury) = (row, other) if is_unit else (other, row)
                pairs.append((crash, unit, style, person, injury, unit_at, person_at))
                if len(pairs) == PAIRS_AT_ONCE:
                    yield _pairs_frame(pairs)
                    pairs = []
    if len(known) > before:
        state.update((zlib.compress(json.dumps(list(zip(*known, strict=True))).encode(), 1),))
    if pairs:
        yield _pairs_frame(pairs)


def _side(rows: DataFrame, is_unit: bool, person: Column, label: str) -> DataFrame:
    """One side's rows for the state.  Digests tell rows of one unit apart, also by which values are NULL."""
    missing = F.concat(*(F.col(name).isNull().cast("int").cast("string") for name in rows.columns))
    return rows.where(F.col("CRASH_ID").isNotNull() & F.col("UNIT_NBR").isNotNull()).select(
        F.floor(F.col("CRASH_ID") / RANGE_CRASHES).alias("crash_range"), F.col("CRASH_ID").alias("crash"), F.col("UNIT_NBR").alias("unit"),
        F.lit(is_unit).alias("is_unit"), F.xxhash64(missing, *rows.columns).alias("digest"), F.unix_micros("RPT_TS").alias("at"),
        person.cast("int").alias("person"), F.col(label).alias("label"))


def unit_person_pairs(units: DataFrame, people: DataFrame) -> DataFrame:
    """Every pair of a distinct units row and a distinct person row of the same unit."""
    rows = _side(units, True, F.lit(None), "VEH_BODY_STYL_ID").unionByName(_side(people, False, F.col("PRSN_NBR"), "PRSN_INJRY_SEV_ID"))
    pairs = rows.groupBy("crash_range").applyInPandasWithState(_new_pairs, _PAIR, _KNOWN, "append", GroupStateTimeout.NoTimeout)
    return pairs.select(*UNIT_KEY, "VEH_BODY_STYL_ID", "PRSN_NBR", "PRSN_INJRY_SEV_ID",
                        *(F.timestamp_micros(name).alias(name) for name in ("unit_received", "person_received")))


def start_unit_person_pairs(spark: SparkSession, units_landing: str, people_landing: str, target: str, checkpoint: str,
                            *, once: bool = True, max_files_per_trigger: int | None = None,
                            trigger_seconds: int | None = None) -> StreamingQuery:
    """Start appending each pair to the Parquet table at ``target`` when its second half arrives.

    With ``once`` it processes what has arrived and stops."""
    pairs = unit_person_pairs(read_report_stream(spark, units_landing, "units", max_files_per_trigger),
                              read_report_stream(spark, people_landing, "primary_person", max_files_per_trigger))
    writer = (pairs.writeStream.outputMode("append").format("parquet")
              .option("path", target).option("checkpointLocation", checkpoint))
    if once:
        writer = writer.trigger(availableNow=True)
    elif trigger_seconds:
        writer = writer.trigger(processingTime=f"{trigger_seconds} seconds")
    query = writer.start()
    if once:
        query.awaitTermination()
    return query
