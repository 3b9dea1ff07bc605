"""A bucketed storage layout for the crash tables, so joins and per-unit groupings run
without shuffling the big tables.

Every answer joins or groups ``units``, ``primary_person`` and ``charges`` on
``(CRASH_ID, UNIT_NBR)``.  Written once with the same number of buckets on that key,
the tables arrive at every job already hash-partitioned the way those joins and
groupings need, and Spark plans them with no exchange: at extract scale that removes
a full shuffle of each big table from every answer.  ``damages`` is bucketed on
``CRASH_ID``, its only join key.

Run once per delivery::

    python -m crashlens.sources.layout --tables-dir /data/crash --database crash \\
        --buckets 4096 --location hdfs:///warehouse/crash

Choose the bucket count so a bucket file holds roughly 128-512 MB of the largest table;
it must be the same for all tables for the joins to stay shuffle-free.  Spark records
bucketing in the table catalog, not in the files: other jobs see the layout only when
the session uses a persistent catalog (the cluster's metastore).
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import DataFrame, SparkSession

from crashlens.schema import CRASH_KEY, CRASH_TABLES, UNIT_KEY, conform
from crashlens.sources.tables import table_path

# The key each table is bucketed and sorted on.
BUCKET_KEYS = {
    "units": UNIT_KEY,
    "primary_person": UNIT_KEY,
    "charges": UNIT_KEY,
    "endorsements": UNIT_KEY,
    "restrictions": UNIT_KEY,
    "damages": CRASH_KEY,
}


def write_bucketed_layout(tables: dict[str, DataFrame], database: str, buckets: int,
                          location: str | None = None) -> None:
    """Save each table as ``<database>.<table>``, bucketed and sorted on its key.

    Each table is first hash-partitioned into ``buckets`` partitions on the same key,
    so every write task produces exactly one file per bucket instead of one per bucket
    per task.
    """
    if buckets < 1:
        raise ValueError("buckets must be positive")
    spark = next(iter(tables.values())).sparkSession
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{where}")
    for name, df in tables.items():
        keys = BUCKET_KEYS[name]
        (
            df.repartition(buckets, *keys)
            .write.bucketBy(buckets, *keys).sortBy(*keys)
            .mode("overwrite").format("parquet")
            .saveAsTable(f"`{database}`.`{name}`")
        )


def load_bucketed_layout(spark: SparkSession, database: str,
                         names: list[str] | None = None) -> dict[str, DataFrame]:
    """The tables of a bucketed layout, typed by name."""
    return {name: conform(spark.table(f"`{database}`.`{name}`"), name) for name in (names or CRASH_TABLES)}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(description="Write the crash tables in a bucketed layout.")
    parser.add_argument("--tables-dir", required=True, help="folder holding <table>.parquet")
    parser.add_argument("--database", required=True)
    parser.add_argument("--buckets", type=int, required=True)
    parser.add_argument("--location", help="database folder on shared storage")
    args = parser.parse_args(argv)

    from crashlens.session import build_session

    spark = build_session("crash-bucketed-layout")
    tables = {name: conform(spark.read.parquet(table_path(args.tables_dir, name)), name) for name in CRASH_TABLES}
    write_bucketed_layout(tables, args.database, args.buckets, args.location)
    return 0


if __name__ == "__main__":
    sys.exit(main())
