"""The crash report batch: load the six tables, answer the ten questions and write each
answer as its own headered CSV report.

Run it with ``python -m crashlens.plans.batch --tables-dir IN --output-dir OUT``, or on
a cluster with ``spark-submit --py-files crashlens.zip crashlens/plans/batch.py ...``.
The process exits non-zero when any answer fails; the answers that succeeded are still
written.  Re-running rewrites the same ten reports, so a stopped run is repaired by
running it again.
"""

from __future__ import annotations

import argparse
import logging
import os
import sys
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.plans.analyses import ANALYSES
from crashlens.schema import CRASH_TABLES, REQUIRED_COLUMNS, conform
from crashlens.sources.csv import read_csv_report, read_csv_strings, write_csv_report
from crashlens.sources.tables import table_path

log = logging.getLogger("crashlens.batch")

# Answers with a second column worth reporting as ``detail``.
_DETAIL_ANSWERS = {"top_ethnicity_by_body_style", "alcohol_top_zips"}


class PathClashError(ValueError):
    """An output path equals or nests with an input or another output."""


class BatchFailedError(RuntimeError):
    """One or more answers failed; the message names them."""


def _norm(path: str) -> str:
    """The path as its file system names it, so that two spellings of one folder are equal."""
    session = SparkSession.getActiveSession()
    if session is None:
        return os.path.abspath(path.removeprefix("file:").replace("//", "/"))
    hadoop = session.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    system = hadoop.getFileSystem(session.sparkContext._jsc.hadoopConfiguration())
    return system.makeQualified(hadoop).toString().rstrip("/")


def _nested(a: str, b: str) -> bool:
    a, b = _norm(a), _norm(b)
    return a == b or a.startswith(b + "/") or b.startswith(a + "/")


def check_paths(inputs: dict[str, str], outputs: dict[str, str], *, inputs_are_paths: bool = True) -> None:
    """Refuse any output that equals or contains (or lies inside) an input or another
    output, since writing a report replaces its whole folder."""
    outs = list(outputs.items())
    for name, out in outs:
        for table, src in (inputs.items() if inputs_are_paths else []):
            if _nested(out, src):
                raise PathClashError(f"output for {name} ({out}) clashes with input {table} ({src})")
    for i, (name_a, a) in enumerate(outs):
        for name_b, b in outs[i + 1:]:
            if _nested(a, b):
                raise PathClashError(f"outputs for {name_a} ({a}) and {name_b} ({b}) clash")


def default_outputs(output_dir: str) -> dict[str, str]:
    return {name: f"{output_dir.rstrip('/')}/{name}" for name in ANALYSES}


def load_inputs(spark: SparkSession, inputs: dict[str, str], fmt: str = "parquet",
                *, multi_line: bool = False) -> dict[str, DataFrame]:
    """Load every table, check its required columns and type its columns by name.

    ``fmt`` is ``parquet`` or ``csv`` (``inputs`` holds paths) or ``table`` (``inputs``
    holds catalog table names, such as a bucketed layout's tables).  Set ``multi_line`` for
    CSV whose quoted values hold line breaks.
    """
    tables = {}
    for name in CRASH_TABLES:
        if fmt == "csv":
            df = read_csv_strings(spark, inputs[name], multi_line=multi_line)
        elif fmt == "parquet":
            df = spark.read.parquet(inputs[name])
        elif fmt == "table":
            df = spark.table(inputs[name])
        else:
            raise ValueError(f"unsupported input format: {fmt}")
        tables[name] = conform(df, name)
    return tables


def _report_rows(spark: SparkSession, name: str, path: str, columns: list[str]) -> DataFrame:
    back = read_csv_report(spark, path, columns)
    detail = F.col(f"`{columns[1]}`") if name in _DETAIL_ANSWERS else F.lit(None).cast("string")
    return back.select(F.lit(name).alias("analysis"), F.col(f"`{columns[0]}`").alias("value"), detail.alias("detail"))


def run_report_batch(spark: SparkSession, inputs: dict[str, str], outputs: dict[str, str],
                     *, fmt: str = "parquet", parallelism: int = 10, cache_inputs: bool = False,
                     multi_line: bool = False) -> DataFrame:
    """Answer the ten questions over ``inputs`` (table name -> path) and write each
    answer to ``outputs[answer name]``; return every report read back as rows of
    (analysis, value, detail).

    The ten answers are independent Spark jobs submitted ``parallelism`` at a time, so
    the cluster fills the slots a small final stage leaves idle.  Raises
    :class:`BatchFailedError` naming every failed answer after the others finish.

    With ``cache_inputs`` the tables are pruned to the columns the answers read,
    persisted (memory, spilling to disk) and materialized once before the answers run,
    so each table is scanned once instead of once per answer; they are released at the
    end.  Worth it when scans are expensive (remote object stores, CSV input).
    """
    missing = [name for name in ANALYSES if name not in outputs]
    if missing:
        raise ValueError(f"no output path for: {', '.join(missing)}")
    check_paths(inputs, outputs, inputs_are_paths=fmt != "table")
    tables = load_inputs(spark, inputs, fmt, multi_line=multi_line)
    cached: list[DataFrame] = []
    if cache_inputs:
        for name in ("units", "primary_person", "charges", "damages"):
            tables[name] = tables[name].select(*REQUIRED_COLUMNS[name]).persist(StorageLevel.MEMORY_AND_DISK)
            cached.append(tables[name])
        for df in cached:
            df.count()
    try:
        return _answer_all(spark, tables, outputs, parallelism)
    finally:
        for df in cached:
            df.unpersist()


def _answer_all(spark: SparkSession, tables: dict[str, DataFrame], outputs: dict[str, str],
                parallelism: int) -> DataFrame:
    """Write every answer, ``parallelism`` jobs at a time, and read the reports back."""

    def answer(name: str) -> list[str]:
        fn, reads, _ = ANALYSES[name]
        result = fn(*[tables[t] for t in reads])
        write_csv_report(result, outputs[name])
        log.info("wrote %s to %s", name, outputs[name])
        return result.columns

    failures: dict[str, BaseException] = {}
    columns: dict[str, list[str]] = {}
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        futures = {name: pool.submit(answer, name) for name in ANALYSES}
        for name, future in futures.items():
            try:
                columns[name] = future.result()
            except Exception as exc:  # collected and re-raised below, naming the answer
                log.error("answer %s failed: %s", name, exc)
                failures[name] = exc
    if failures:
        raise BatchFailedError("answers failed: " + ", ".join(sorted(failures))) from next(iter(failures.values()))
    frames = [_report_rows(spark, name, outputs[name], columns[name]) for name in ANALYSES]
    return reduce(lambda a, b: a.unionByName(b), frames)


def report_batch_from_folder(spark: SparkSession, tables_dir: str, output_dir: str) -> DataFrame:
    """Run the batch over Parquet tables named ``<table>.parquet`` in ``tables_dir``."""
    inputs = {name: table_path(tables_dir, name) for name in CRASH_TABLES}
    return run_report_batch(spark, inputs, default_outputs(output_dir))


# The ten answers' columns: (value column, detail column or None).
_REPORT_COLUMNS = {
    "male_fatality_crashes": ("Num_Crashes_With_Male_Deaths_Greater_Than_2", None),
    "two_wheeler_total": ("Num_Two_Wheelers_Involved_In_Crashes", None),
    "fatal_no_airbag_makes": ("VEH_MAKE_ID", None),
    "licensed_hit_and_run": ("Num_Vehicles_With_Valid_Licenses_In_Hit_And_Run", None),
    "top_state_non_female": ("State_With_Highest_Num_Accidents_Not_Involving_Females", None),
    "casualty_makes_3_to_5": ("VEH_MAKE_ID", None),
    "top_ethnicity_by_body_style": ("VEH_BODY_STYL_ID", "PRSN_ETHNICITY_ID"),
    "alcohol_top_zips": ("DRVR_ZIP", "Num_Crashes"),
    "severe_damage_no_property": ("Num_Crash_IDs", None),
    "speeding_top_makes": ("VEH_MAKE_ID", None),
}

# The batch's rows: every answer of the ten SQL statements, as text.
CRASH_REPORT_BATCH_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS analysis, CAST({value} AS VARCHAR) AS value, "
    f"{'CAST(' + detail + ' AS VARCHAR)' if detail else 'CAST(NULL AS VARCHAR)'} AS detail "
    f"FROM ({ANALYSES[name][2]}) t_{name}"
    for name, (value, detail) in _REPORT_COLUMNS.items()
)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(description="Answer the ten crash questions and write CSV reports.")
    parser.add_argument("--tables-dir", help="folder holding <table>.parquet or <table> CSV folders")
    parser.add_argument("--database", help="catalog database of a bucketed layout (instead of --tables-dir)")
    parser.add_argument("--output-dir", help="folder receiving one report folder per answer")
    parser.add_argument("--input", action="append", default=[], metavar="TABLE=PATH", help="path of one table")
    parser.add_argument("--output", action="append", default=[], metavar="ANSWER=PATH", help="folder of one report")
    parser.add_argument("--multi-line", action="store_true", help="CSV values may hold line breaks")
    parser.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    parser.add_argument("--parallelism", type=int, default=10)
    parser.add_argument("--cache-inputs", action="store_true",
                        help="scan each table once and keep its needed columns for all answers")
    args = parser.parse_args(argv)
    logging.basicConfig(level=logging.INFO)

    from crashlens.session import build_session

    own_inputs, own_outputs = (dict(x.split("=", 1) for x in given) for given in (args.input, args.output))
    if unknown := (own_inputs.keys() - set(CRASH_TABLES)) | (own_outputs.keys() - ANALYSES.keys()):
        parser.error(f"unknown names: {', '.join(sorted(unknown))}")
    if args.tables_dir and args.database or not (
            args.tables_dir or args.database or own_inputs.keys() == set(CRASH_TABLES)):
        parser.error("give --tables-dir, --database or an --input for every table")
    if not args.output_dir and own_outputs.keys() != ANALYSES.keys():
        parser.error("give --output-dir or an --output for every answer")
    spark = build_session("crash-report-batch")
    if args.database:
        fmt = "table"
        inputs = {name: f"`{args.database}`.`{name}`" for name in CRASH_TABLES}
    else:
        fmt = args.format
        suffix = ".parquet" if fmt == "parquet" else ""
        folder = (args.tables_dir or "").rstrip("/")
        inputs = {name: f"{folder}/{name}{suffix}" for name in CRASH_TABLES} | own_inputs
    try:
        outputs = (default_outputs(args.output_dir) if args.output_dir else {}) | own_outputs
        run_report_batch(spark, inputs, outputs, fmt=fmt, parallelism=args.parallelism,
                         cache_inputs=args.cache_inputs, multi_line=args.multi_line)
    except Exception as exc:
        log.error("batch failed: %s", exc)
        return 1
    return 0


if __name__ == "__main__":
    sys.exit(main())
