"""Run one job by name.

    python -m tagloom JOB INPUT_FOLDER [--master URL]
    python -m tagloom resident_city_weekly IN --order-since 2025-12-01 --ping-since 2025-12-01 --period 202612
    python -m tagloom travel_frequency_monthly IN --as-of 2026-12-01
    python -m tagloom travel_tier_backfill IN --first 2024-09-01 --as-of 2026-12-01
    python -m tagloom resident_city_backfill IN --first 2026-01-01 --as-of 2026-12-01

Every job with dates takes them from the arguments: typed dates, one value
for every step of the run.  A date that a job has no use for is refused.
"""

from __future__ import annotations

import argparse
import datetime as dt
from dataclasses import fields, replace
from inspect import signature

from tagloom import jobs
from tagloom.config import DEFAULT_RUN, RunDates
from tagloom.session import build_session

#: Jobs that repeat a run for each month from `--first` to `--as-of`.
BACKFILLS = {"travel_tier_backfill": jobs.run_travel_tier_backfill, "resident_city_backfill": jobs.run_resident_city_backfill}


def main() -> None:
    parser = argparse.ArgumentParser(prog="tagloom", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", help="name of a job in tagloom.jobs")
    parser.add_argument("input", help="folder holding the input tables")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8] or yarn")
    for name in ("order_since", "ping_since", "as_of", "first"):
        parser.add_argument("--" + name.replace("_", "-"), type=dt.date.fromisoformat)
    parser.add_argument("--period")
    args = parser.parse_args()
    job = getattr(jobs, args.job, None)
    if job is None or args.job.startswith("_") or getattr(job, "__module__", "") != jobs.__name__:
        parser.error(f"unknown job {args.job!r}")
    given = {f.name: getattr(args, f.name) for f in fields(RunDates) if getattr(args, f.name, None) is not None}
    if given and "run" not in signature(job).parameters or args.first and args.job not in BACKFILLS:
        parser.error(f"{args.job} takes no such dates")
    run = replace(DEFAULT_RUN, **given)
    spark = build_session(args.master, f"tagloom-{args.job}")
    if args.first:
        result = BACKFILLS[args.job](spark, args.input, args.first, run.as_of)
    elif given:
        result = job(spark, args.input, run=run)
    else:
        result = job(spark, args.input)
    print(f"{args.job}: {result.count()} rows")


if __name__ == "__main__":
    main()
