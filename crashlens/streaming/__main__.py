"""Run a crash stream job from the command line.

    python -m crashlens.streaming casualty-totals --landing L --target T --checkpoint C
    python -m crashlens.streaming daily-reports   --landing L --target T --checkpoint C
    python -m crashlens.streaming alcohol-zips    --landing L --units PATH --target T --checkpoint C
    python -m crashlens.streaming ingest-units    --landing L --target T --checkpoint C
    python -m crashlens.streaming corrected-casualties --landing L --target T --checkpoint C
    python -m crashlens.streaming unit-people     --landing L --people-landing P --target T --checkpoint C

By default a job processes every file that has landed and stops; with ``--continuous``
it keeps running, starting a micro-batch every ``--trigger-seconds``.  Restarting with
the same ``--checkpoint`` continues where the job stopped.
"""

from __future__ import annotations

import argparse
import sys

from crashlens.session import build_session, scratch_path
from crashlens.streaming.corrected import start_corrected_casualties
from crashlens.streaming.ingest import start_ingest
from crashlens.streaming.pairs import start_unit_person_pairs
from crashlens.streaming.running import (
    alcohol_unit_weights,
    alcohol_zip_counts_stream,
    casualty_totals_stream,
    daily_unit_reports_stream,
    read_report_stream,
    run_complete,
)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m crashlens.streaming", description=__doc__.split("\n")[0])
    parser.add_argument("job", choices=["casualty-totals", "daily-reports", "alcohol-zips", "ingest-units", "corrected-casualties", "unit-people"])
    parser.add_argument("--landing", required=True, help="folder where report Parquet files arrive")
    parser.add_argument("--target", required=True, help="folder holding the job's output table")
    parser.add_argument("--checkpoint", required=True, help="the job's checkpoint folder on shared storage")
    parser.add_argument("--units", help="units Parquet table (alcohol-zips joins arriving people to it)")
    parser.add_argument("--people-landing", help="folder where person Parquet files arrive (unit-people pairs them with units)")
    parser.add_argument("--continuous", action="store_true")
    parser.add_argument("--trigger-seconds", type=int, default=60)
    parser.add_argument("--max-files-per-trigger", type=int)
    args = parser.parse_args(argv)
    if args.job == "alcohol-zips" and not args.units:
        parser.error("alcohol-zips needs --units")
    if args.job == "unit-people" and not args.people_landing:
        parser.error("unit-people needs --people-landing")

    spark = build_session(f"crash-stream-{args.job}")
    once = not args.continuous
    if args.job == "ingest-units":
        query = start_ingest(spark, args.landing, args.target, args.checkpoint, once=once,
                             max_files_per_trigger=args.max_files_per_trigger, trigger_seconds=args.trigger_seconds)
    elif args.job == "corrected-casualties":
        query = start_corrected_casualties(spark, args.landing, args.target, args.checkpoint, once=once,
                                           max_files_per_trigger=args.max_files_per_trigger, trigger_seconds=args.trigger_seconds)
    elif args.job == "unit-people":
        query = start_unit_person_pairs(spark, args.landing, args.people_landing, args.target, args.checkpoint, once=once,
                                        max_files_per_trigger=args.max_files_per_trigger, trigger_seconds=args.trigger_seconds)
    else:
        table = "primary_person" if args.job == "alcohol-zips" else "units"
        stream = read_report_stream(spark, args.landing, table, args.max_files_per_trigger)
        if args.job == "casualty-totals":
            aggregate = casualty_totals_stream(stream)
        elif args.job == "daily-reports":
            aggregate = daily_unit_reports_stream(stream)
        else:
            weights_path = scratch_path(spark, "alcohol-unit-weights")
            alcohol_unit_weights(spark.read.parquet(args.units)).write.parquet(weights_path)
            aggregate = alcohol_zip_counts_stream(stream, spark.read.parquet(weights_path))
        query = run_complete(aggregate, args.target, args.checkpoint, once=once,
                             name=args.job, trigger_seconds=args.trigger_seconds)
    if not once:
        query.awaitTermination()
    return 0


if __name__ == "__main__":
    sys.exit(main())
