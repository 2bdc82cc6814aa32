"""Run one job from the command line.

    python -m storepulse store_health /data/ops              # print the result
    python -m storepulse store_health /data/ops --out /data/reports/store_health

With ``--out`` the result is committed as a new version of that table
folder (read it back with ``storepulse.sources.versioned.read_latest``).
"""

from __future__ import annotations

import argparse
import inspect

from storepulse.plans import jobs
from storepulse.session import build_session
from storepulse.sources import versioned


def job_names() -> list[str]:
    return sorted(n for n, f in vars(jobs).items()
                  if inspect.isfunction(f) and f.__module__ == jobs.__name__ and not n.startswith("_"))


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="storepulse", description="Run one storepulse job.")
    parser.add_argument("job", choices=job_names())
    parser.add_argument("root", help="folder holding <table>.parquet for the eight tables")
    parser.add_argument("--out", help="table folder to commit the result to")
    parser.add_argument("--master", help="Spark master, when not set by spark-submit")
    parser.add_argument("--rows", type=int, default=50, help="rows to print without --out")
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    df = getattr(jobs, args.job)(spark, args.root)
    if args.out:
        rows = versioned.replace(df, args.out, source=args.root, note=args.job)
        print(f"{args.job}: {rows} rows committed to {args.out}")
    else:
        df.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
