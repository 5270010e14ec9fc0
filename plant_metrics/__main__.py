"""Run one job from the command line and write its result.

    python -m plant_metrics weekly_report /data/extracts --out /data/out/weekly
    python -m plant_metrics monthly_report /data/extracts --out /data/out/monthly.csv --format csv
    python -m plant_metrics --list
"""

from __future__ import annotations

import argparse
import inspect
import sys

from plant_metrics import jobs
from plant_metrics.session import build_session


# Arguments that only some jobs take.
OPTIONS = ("weekly_path", "monthly_path", "as_of", "weeks", "months", "spreadsheets", "store", "before")


def available_jobs() -> dict:
    """Every public job of :mod:`plant_metrics.jobs` taking (spark, root)."""
    out = {}
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != jobs.__name__:
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "root"]:
            out[name] = fn
    return out


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="plant_metrics", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("root", nargs="?", help="folder of source extracts (<table>.parquet)")
    parser.add_argument("--out", help="where to write the result; printed when omitted")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    parser.add_argument("--master", default=None, help="Spark master, when not set by spark-submit")
    parser.add_argument("--weekly-history", dest="weekly_path", help="lasting weekly history, for jobs that keep one")
    parser.add_argument("--monthly-history", dest="monthly_path", help="the same for the monthly history")
    parser.add_argument("--as-of", dest="as_of", help="run time, such as '2027-01-04 08:00:00', for jobs that take one")
    parser.add_argument("--week", dest="weeks", action="append", metavar="MONDAY", help="a week to store instead of the run time's own; repeatable")
    parser.add_argument("--month", dest="months", action="append", metavar="DAY", help="a month to store, by a day in it; repeatable")
    parser.add_argument("--spreadsheets", help="folder for CSV files of the histories, for jobs that write them")
    parser.add_argument("--store", help="lasting store of report versions, for jobs that keep one")
    parser.add_argument("--before", help="folder of the extracts that the last run saw, for jobs that compare")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)

    found = available_jobs()
    if args.list:
        print("\n".join(sorted(found)))
        return 0
    if args.job not in found or not args.root:
        parser.error(f"give a job and a folder; jobs: {', '.join(sorted(found))}")

    takes = inspect.signature(found[args.job]).parameters
    given = {k: getattr(args, k) for k in OPTIONS if getattr(args, k)}
    if unused := given.keys() - takes.keys():
        parser.error(f"{args.job} does not take {', '.join(sorted(unused))}")

    spark = build_session(args.master, app_name=f"plant_metrics {args.job}")
    result = found[args.job](spark, args.root, **given)
    if args.out is None:
        result.show(50, truncate=False)
    elif args.format == "csv":
        result.write.mode("overwrite").option("header", True).csv(args.out)
    else:
        result.write.mode("overwrite").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
