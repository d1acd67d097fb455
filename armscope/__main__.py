"""Command line: run the report job, or load saved reports as the dashboard does.

    python -m armscope reports EVENTS LINE_ITEMS OUT_DIR [--master local[8]]
    python -m armscope dashboard OUT_DIR [--master local[8]]

Settings such as ``spark.checkpoint.dir`` come from the usual Spark configuration
(``spark-submit --conf`` or ``spark-defaults.conf``).
"""

from __future__ import annotations

import argparse

from armscope.plans.dashboard import dashboard_manifest, load_dashboard
from armscope.plans.report_job import run_report_job
from armscope.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="armscope")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    commands = parser.add_subparsers(dest="command", required=True)
    reports = commands.add_parser("reports", help="compute and save the six experiment reports")
    reports.add_argument("events")
    reports.add_argument("line_items")
    reports.add_argument("out_dir")
    board = commands.add_parser("dashboard", help="load the saved reports and list them")
    board.add_argument("out_dir")
    args = parser.parse_args(argv)

    spark = build_session(args.master)
    if args.command == "reports":
        run_report_job(spark, args.events, args.line_items, args.out_dir).show(truncate=False)
    else:
        dashboard_manifest(spark, load_dashboard(spark, args.out_dir)).show(truncate=False)


if __name__ == "__main__":
    main()
