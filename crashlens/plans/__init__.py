"""Crash question plans built from the operators; each function takes DataFrames.

* ``analyses``    - the ten road-safety answers, with their SQL statements.
* ``breakdowns``  - the measures and identifiers behind those answers.
* ``readings``    - the questions read as they are asked.
* ``safety``      - further road-safety tables (restraints, ages, licences, lateness, ...).
* ``crashes``     - a crash-level table derived from the four crash tables.
* ``profiles``    - data-quality profiles of the extract.
* ``vehicles``    - repeat vehicles, vehicle-linked crash groups, merging amended reports.
* ``approximate`` - answers with stated error bounds.
* ``steps``       - single operators applied to whole tables.
* ``batch``       - the batch job writing the ten answers as CSV reports.
"""
