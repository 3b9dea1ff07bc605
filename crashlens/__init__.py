"""crashlens: road-safety analytics over statewide crash-report extracts, on Spark.

The library answers fixed questions about vehicle crashes (fatalities, injuries,
hit-and-runs, alcohol, speeding, vehicle damage, demographics) as lazy DataFrame
plans, profiles the extract's data quality, and keeps running answers over
arriving reports with Structured Streaming.

Layout:

* ``crashlens.schema``     - the six crash tables, their columns, types and label lists.
* ``crashlens.sources``    - reading tables (Parquet, headered CSV), SQL views, CSV reports,
                             and a bucketed storage layout.
* ``crashlens.functions``  - column expressions (case folding, damage levels, VIN checks).
* ``crashlens.operators``  - reusable table operators free of crash column names
                             (top-k, rank slices, ties-kept modes, pair counting,
                             connected components, latest-row merges).
* ``crashlens.plans``      - the crash questions, their measures and readings, further
                             road-safety tables, profiles, vehicle links and the batch job.
* ``crashlens.streaming``  - running totals and de-duplicating ingest over arriving files.
* ``crashlens.jobs``       - one function per named query: ``(spark, tables_dir) -> DataFrame``.
"""

__version__ = "0.1.0"
