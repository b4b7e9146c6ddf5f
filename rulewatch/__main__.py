"""Run one named job from the command line.

    python -m rulewatch JOB TABLE_FOLDER [--out PATH] [--show N] [--master URL]

Reads the stored tables under TABLE_FOLDER, runs JOB (any function in
``rulewatch.plans.jobs`` taking a session and a folder) and either writes the result as
Parquet to PATH or prints the first N rows.
"""

from __future__ import annotations

import argparse
import inspect

from rulewatch.plans import jobs
from rulewatch.session import build_session


def job_names() -> list[str]:
    return sorted(name for name, fn in vars(jobs).items()
                  if inspect.isfunction(fn) and not name.startswith("_") and fn.__module__ == jobs.__name__)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="rulewatch", description="Run one named job over a folder of tables.")
    parser.add_argument("job", choices=job_names())
    parser.add_argument("tables", help="folder holding <table>.parquet")
    parser.add_argument("--out", help="write the result as Parquet here (replacing it)")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    parser.add_argument("--master", help="Spark master; by default the one spark-submit was given")
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    result = getattr(jobs, args.job)(spark, args.tables)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=60)


if __name__ == "__main__":
    main()
