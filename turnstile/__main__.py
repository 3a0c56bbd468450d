"""Command line: run one named job over a folder of tables.

    python -m turnstile risk_ranking /path/to/tables --show 20
    python -m turnstile score_current_employees /path/to/tables --out /path/to/result --format parquet
"""

from __future__ import annotations

import argparse
import sys

from turnstile.plans import jobs, training


def job_names() -> list[str]:
    names = []
    for module in (jobs, training):
        for name in dir(module):
            fn = getattr(module, name)
            if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == module.__name__:
                names.append(name)
    return sorted(set(names))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="turnstile", description="Run a turnstile job over a folder of tables.")
    parser.add_argument("job", nargs="?", default="list", help="job name, e.g. risk_ranking (see --list)")
    parser.add_argument("data_dir", nargs="?", help="folder holding <table>.parquet inputs")
    parser.add_argument("--master", default=None, help="Spark master when starting a local session")
    parser.add_argument("--show", type=int, default=0, help="print the first N rows")
    parser.add_argument("--out", default=None, help="write the result to this new path")
    parser.add_argument("--format", default="parquet", help="output format for --out")
    parser.add_argument("--list", action="store_true", help="list job names and exit")
    args = parser.parse_args(argv)
    if args.list or args.job == "list":
        print("\n".join(job_names()))
        return 0
    if args.job not in job_names() or not args.data_dir:
        parser.error("unknown job or missing data folder (use --list)")
    from pyspark.sql import SparkSession

    from turnstile.session import build_session, prepare

    active = SparkSession.getActiveSession()
    spark = prepare(active) if active else build_session(args.master)
    fn = getattr(jobs, args.job, None) or getattr(training, args.job)
    df = fn(spark, args.data_dir)
    if args.out:
        df.write.format(args.format).save(args.out)
    if args.show:
        df.show(args.show, truncate=False)
    if not args.out and not args.show:
        print(df.count())
    return 0


if __name__ == "__main__":
    sys.exit(main())
