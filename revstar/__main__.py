"""Run one job from the command line.

    python -m revstar <job> <tables_dir> [--output PATH] [--master local[8]]
    spark-submit revstar/__main__.py <job> <tables_dir> --output PATH

``<job>`` is a job of :mod:`revstar.plans.jobs` without its ``_job`` suffix,
for example ``product_analysis`` or ``ingest_landed_reviews``. With
``--output`` the result is written as Parquet there; otherwise its first
rows are printed. ``--list`` prints the available jobs.
"""

from __future__ import annotations

import argparse
import sys

from revstar.plans import jobs


def available_jobs() -> dict[str, object]:
    """Job name (without ``_job``) to job function."""
    return {name[: -len("_job")]: getattr(jobs, name)
            for name in sorted(dir(jobs)) if name.endswith("_job")}


def main(argv: list[str] | None = None) -> int:
    """Parse arguments and run one job."""
    catalogue = available_jobs()
    parser = argparse.ArgumentParser(prog="revstar", description="Run one review-analytics job.")
    parser.add_argument("job", nargs="?", help="job name, e.g. product_analysis")
    parser.add_argument("tables_dir", nargs="?", help="folder holding <table>.parquet inputs")
    parser.add_argument("--output", help="write the result as Parquet to this path")
    parser.add_argument("--master", help="Spark master when not launched by spark-submit")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        for name, fn in catalogue.items():
            print(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0] if fn.__doc__ else ''}")
        return 0
    if args.job not in catalogue or not args.tables_dir:
        parser.error(f"unknown job {args.job!r} or missing tables_dir; see --list")
    from revstar.session import build_session
    spark = build_session(master=args.master, app_name=f"revstar-{args.job}")
    result = catalogue[args.job](spark, args.tables_dir)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(20, truncate=60)
    return 0


if __name__ == "__main__":
    sys.exit(main())
