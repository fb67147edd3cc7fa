"""Command line: ``python -m podium JOB SOURCE_DIR [--show N] [--out PATH]``.

Runs one job from ``podium.jobs`` against a folder of source tables and shows the first
rows, or writes the whole result as Parquet to ``--out``, a folder that must not exist yet.
With ``--store`` the tables and models that a job writes stay for later runs.
``python -m podium --list`` lists the jobs.
"""

from __future__ import annotations

import argparse
import sys


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="podium", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name, see --list")
    parser.add_argument("source_dir", nargs="?", help="folder holding <table>.parquet files")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--show", type=int, default=20, help="rows to show (default 20)")
    parser.add_argument("--out", help="write the result as Parquet here instead of showing it")
    parser.add_argument("--store", help="folder where written tables and models stay for later runs")
    parser.add_argument("--database", help="catalog database of --store (default podium)")
    parser.add_argument("--model", help="folder of a saved model for the scoring jobs")
    parser.add_argument("--format", choices=["parquet", "csv"], help="format of the source tables")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    args = parser.parse_args(argv)

    from podium import jobs

    if args.list:
        for name in sorted(jobs.JOBS):
            doc = (jobs.JOBS[name].__doc__ or "").strip().splitlines()
            print(f"{name:36s} {doc[0] if doc else ''}")
        return 0
    if not args.job or not args.source_dir:
        parser.error("job and source_dir are required")
    if args.job not in jobs.JOBS:
        parser.error(f"unknown job {args.job!r}; see --list")

    from podium.session import build_session

    spark = build_session(args.master)
    for name in ("store", "database", "model", "format"):
        if getattr(args, name):
            spark.conf.set(f"podium.{name}", getattr(args, name))
    result = jobs.JOBS[args.job](spark, args.source_dir)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
