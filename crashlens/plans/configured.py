"""The report batch run from a configuration that names every file and folder.

    python -m crashlens.plans.configured reports.json

``reports.json`` holds one object with a path for each key of INPUT_KEYS and OUTPUT_KEYS.
"""

from __future__ import annotations

import argparse
import json
import sys
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.plans.batch import check_paths, load_inputs, run_report_batch
from crashlens.sources import cut_large_files

# Configuration keys: the table that each input path holds, and the answer that each output folder gets.
INPUT_KEYS = {
    "input_path_unit": "units",
    "input_path_charges": "charges",
    "input_path_endorse": "endorsements",
    "input_path_restrict": "restrictions",
    "input_path_damages": "damages",
    "input_path_primary_person": "primary_person",
}
OUTPUT_KEYS = {
    "output_path_analysis1": "male_fatality_crashes",
    "output_path_analysis2": "two_wheeler_total",
    "output_path_analysis3": "fatal_no_airbag_makes",
    "output_path_analysis4": "licensed_hit_and_run",
    "output_path_analysis5": "top_state_non_female",
    "output_path_analysis6": "casualty_makes_3_to_5",
    "output_path_analysis7": "top_ethnicity_by_body_style",
    "output_path_analysis8": "alcohol_top_zips",
    "output_path_analysis9": "severe_damage_no_property",
    "output_path_analysis10": "speeding_top_makes",
}


class MissingKeyError(KeyError):
    """The configuration lacks a key; the message names every missing one."""


def configured_report_run(spark: SparkSession, config: dict[str, str]) -> DataFrame:
    """Read the six tables as headered CSV from their configured paths, write the ten reports
    to their configured folders, and list what was read and written.

    Quoted values may hold line breaks.  Returns one row per key: config_key, kind (input or
    output) and row_count, the table's or the report's rows.
    """
    if missing := [key for key in (*INPUT_KEYS, *OUTPUT_KEYS) if not config.get(key)]:
        raise MissingKeyError(f"missing in the configuration: {', '.join(missing)}")
    inputs = {table: config[key] for key, table in INPUT_KEYS.items()}
    outputs = {answer: config[key] for key, answer in OUTPUT_KEYS.items()}
    check_paths(inputs, outputs)
    inputs = {table: cut_large_files(spark, path) for table, path in inputs.items()}  # once for both uses below
    reports = run_report_batch(spark, inputs, outputs, fmt="csv", multi_line=True)
    tables = load_inputs(spark, inputs, "csv", multi_line=True)

    def counted(key: str, kind: str, rows: DataFrame) -> DataFrame:
        return rows.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(key).alias("config_key"), F.lit(kind).alias("kind"), "row_count")

    read = [counted(key, "input", tables[table]) for key, table in INPUT_KEYS.items()]
    written = [counted(key, "output", reports.where(F.col("analysis") == answer)) for key, answer in OUTPUT_KEYS.items()]
    return reduce(DataFrame.unionByName, read + written)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m crashlens.plans.configured",
                                     description="Write the ten crash reports that a configuration names.")
    parser.add_argument("config", help="JSON file with a path for every table and report")
    args = parser.parse_args(argv)
    with open(args.config, encoding="utf-8") as file:
        config = json.load(file)

    from crashlens.session import build_session

    for row in configured_report_run(build_session("crash-configured-reports"), config).collect():
        print(f"{row['kind']:6} {row['row_count']:>12} {config[row['config_key']]}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
