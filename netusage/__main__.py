"""Command line: ``spark-submit -m netusage <job> ...`` or ``python -m netusage <job> ...``.

Jobs:

* ``daily-batch --tables DIR --output DIR [--run-date DAY]``: judge every expected delivery,
  write reports, archive and quarantine, print the status counts.
* ``landing-folder --input DIR --output DIR [--run-at TIME]``: the same for a folder of
  landed files, without tables.
* ``running-report --input DIR --output DIR``: add the files that are new in a
  landing folder to the stored parts of the daily report, and show the report.
* ``report-job --input ROOT --output DIR [--file NAME]``: report every landed usage CSV
  file under ``ROOT/landing``, or only one, as its own run; files with invalid lines fail.
* ``ingest --input ROOT --output DIR --checkpoint DIR``: process the files under
  ``ROOT/landing`` not yet seen, as the daily incremental run.
* ``query NAME --tables DIR [--limit N]``: show a named query's result.
"""

from __future__ import annotations

import argparse
import sys
from datetime import datetime, timezone

from netusage import catalog
from netusage.session import build_session


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="netusage", description="Daily broadband usage reporting on Spark.")
    jobs = parser.add_subparsers(dest="job", required=True)
    batch = jobs.add_parser("daily-batch", help="run the daily delivery job")
    batch.add_argument("--tables", required=True, help="folder with delivery_slots, landing_files, usage_lines")
    batch.add_argument("--output", required=True, help="folder for status, reports, archive, quarantine")
    batch.add_argument("--run-date", help="handle only the deliveries due on this day (yyyy-MM-dd)")
    folder = jobs.add_parser("landing-folder", help="run the daily delivery job on a folder of landed files")
    folder.add_argument("--input", required=True, help="the landing folder")
    folder.add_argument("--output", required=True, help="folder for status, reports, archive, quarantine")
    folder.add_argument("--run-at", type=datetime.fromisoformat, default=None, help="time of the run, by default now")
    running = jobs.add_parser("running-report", help="bring the daily report up to date with new files only")
    running.add_argument("--input", required=True, help="the landing folder")
    running.add_argument("--output", required=True, help="folder for the stored parts of the report")
    report = jobs.add_parser("report-job", help="report landed usage files, one run per file")
    report.add_argument("--input", required=True, help="root folder holding landing/")
    report.add_argument("--output", required=True, help="folder for the report lines")
    report.add_argument("--file", help="report only this file, named by its path below landing/")
    ingest = jobs.add_parser("ingest", help="incremental daily ingest of landed files")
    ingest.add_argument("--input", required=True, help="root folder holding landing/")
    ingest.add_argument("--output", required=True)
    ingest.add_argument("--checkpoint", required=True)
    query = jobs.add_parser("query", help="show a named query")
    query.add_argument("name")
    query.add_argument("--tables", required=True)
    query.add_argument("--limit", type=int, default=20)
    return parser


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = build_session(app_name=f"netusage-{args.job}")
    if args.job == "daily-batch":
        from netusage.plans.batch import run_daily_batch
        from netusage.sources.tables import Landing

        land = Landing(spark, args.tables)
        status = run_daily_batch(spark, land.slots, land.files, land.lines, args.output, args.run_date)
        status.groupBy("status", "reason").count().orderBy("status", "reason").show(truncate=False)
    elif args.job == "landing-folder":
        from netusage.plans.landing_folder import run_landing_folder

        status = run_landing_folder(spark, args.input, args.output, args.run_at or datetime.now(timezone.utc))
        status.groupBy("status", "reason").count().orderBy("status", "reason").show(truncate=False)
    elif args.job == "running-report":
        from netusage.plans.running_report import update_running_report

        report = update_running_report(spark, args.input, args.output)
        report.orderBy("USAGE_DATE", "direction").show(truncate=False)
    elif args.job == "report-job":
        from netusage.plans.report_job import run_report_job

        folder = f"landing/{args.file}" if args.file else "landing"
        failed = run_report_job(spark, args.input, args.output, folder)
        n_failed = failed.count()
        print(f"failed files: {n_failed}")
        for row in failed.orderBy("path").take(20):
            print(f"{row.path}: {row.invalid_lines} invalid lines")
        return 1 if n_failed else 0
    elif args.job == "ingest":
        from netusage.streaming.ingest import incremental_daily_ingest

        status = incremental_daily_ingest(spark, args.input, args.output, args.checkpoint)
        status.groupBy("status").count().orderBy("status").show()
    else:
        query = getattr(catalog, args.name, None)
        if query is None or args.name.startswith("_"):
            print(f"unknown query: {args.name}", file=sys.stderr)
            return 2
        query(spark, args.tables).show(args.limit, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
