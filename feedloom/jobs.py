"""Delivery jobs for ``spark-submit`` or ``python -m feedloom.jobs``.

``flatten``      JSON Lines -> dated, compressed part files with manifests
``daily-feed``   one feed's batch day -> numbered parts, one manifest, audit rows
``catch-up``     deliver the feed days whose landed files changed since their last delivery
``erase``        remove an account's records from all delivered files
``compact``      merge a feed's daily files of one month into few large ones
``json-to-csv``  whole-file JSON -> flat JSON Lines and CSV
``named-export`` one whole-file JSON -> one JSON and one CSV file of chosen names
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from feedloom.plans.exports import export_json_to_csv
from feedloom.sinks.delivery import daily_feed, flatten_and_deliver
from feedloom.sinks.named_files import write_named_export
from feedloom.sinks.published import compact_month, erase_accounts
from feedloom.sinks.redelivery import deliver_changed_days


def arguments() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="feedloom.jobs", description="Flatten JSON and deliver it as files.")
    jobs = parser.add_subparsers(dest="job", required=True)

    flatten = jobs.add_parser("flatten", help="deliver a JSON Lines source as dated part files")
    flatten.add_argument("input_path")
    flatten.add_argument("output_path")
    flatten.add_argument("dest_root", help="where the files are published")
    flatten.add_argument("--date", dest="run_date", help="date in the file names, yyyy-MM-dd (default: today)")

    daily = jobs.add_parser("daily-feed", help="deliver one feed for one batch day")
    daily.add_argument("in_root", help="holds the run folders <yyyyMMdd>/<feed>")
    daily.add_argument("out_root")
    daily.add_argument("dest_root", help="where the files are published")
    daily.add_argument("audit_path", help="table of run records that the job appends to")
    daily.add_argument("feed")
    daily.add_argument("run_date", help="batch day, yyyy-MM-dd")

    late = jobs.add_parser("catch-up", help="deliver feed days that have new lines")
    late.add_argument("in_root", help="holds the run folders <yyyyMMdd>/<feed>")
    late.add_argument("out_root")
    late.add_argument("dest_root", help="where the files are published")
    late.add_argument("audit_path", help="table of run records that the job appends to")
    late.add_argument("ledger_path", help="table of what each delivery had read, which the job appends to")
    late.add_argument("--feed", help="only this feed (default: all)")

    erase = jobs.add_parser("erase", help="remove accounts from delivered files")
    erase.add_argument("dest_root", help="where the files are published")
    erase.add_argument("accounts", nargs="+")
    erase.add_argument("--staged", dest="out_root", help="where deliveries stage their files, to be cleaned too")

    compact = jobs.add_parser("compact", help="merge a month's daily files")
    compact.add_argument("root", help="where the files are published")
    compact.add_argument("feed")
    compact.add_argument("month", help="yyyyMM")

    csv = jobs.add_parser("json-to-csv", help="flatten whole-file JSON exports")
    csv.add_argument("input_path")
    csv.add_argument("json_path")
    csv.add_argument("csv_path")

    named = jobs.add_parser("named-export", help="flatten one whole-file JSON export into two single files")
    named.add_argument("input_path")
    named.add_argument("folder", help="where the two files go")
    named.add_argument("json_file", help="name of the JSON file")
    named.add_argument("csv_file", help="name of the CSV file")
    return parser


def main(args: Sequence[str] | None = None) -> None:
    """Run the job that ``args`` (default: the command line) names; a failed delivery raises."""
    options = vars(arguments().parse_args(args))
    job = {
        "flatten": flatten_and_deliver,
        "daily-feed": daily_feed,
        "catch-up": deliver_changed_days,
        "erase": erase_accounts,
        "compact": compact_month,
        "json-to-csv": export_json_to_csv,
        "named-export": write_named_export,
    }[options.pop("job")]
    job(SparkSession.builder.getOrCreate(), **options)


if __name__ == "__main__":
    main()
