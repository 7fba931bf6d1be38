"""Command line: run one job over a folder of landed tables and save or show its result.

    python -m rxsupply list
    python -m rxsupply run top_manufacturers --source /data/landed --out /data/out/top --format parquet
    python -m rxsupply run match_rate --source /data/landed --format show

Without ``--master`` the session comes from the environment (spark-submit); otherwise a
local session is started with the given master.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from rxsupply import jobs

# Helpers in ``jobs`` that build inputs rather than answer a question.
_INPUT_BUILDERS = {"directory", "notices", "revisions", "products", "packages", "enriched", "wide_join", "base_tables"}


def job_names() -> list[str]:
    names = []
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or name in _INPUT_BUILDERS or fn.__module__ != jobs.__name__:
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "source_dir"]:
            names.append(name)
    return sorted(names)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="rxsupply")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the runnable jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job", choices=job_names())
    run.add_argument("--source", required=True, help="folder holding the landed .parquet tables")
    run.add_argument("--out", help="new output folder (required for parquet and csv; must not exist)")
    run.add_argument("--format", choices=("parquet", "csv", "show"), default="show")
    run.add_argument("--master", help="start a local session with this master, e.g. local[*]")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(job_names()))
        return 0

    if args.master:
        from rxsupply.session import local_session

        spark = local_session(cores=args.master.removeprefix("local[").removesuffix("]") or "*")
    else:
        from pyspark.sql import SparkSession

        spark = SparkSession.builder.getOrCreate()
    result = getattr(jobs, args.job)(spark, args.source)
    if args.format == "show":
        result.show(50, truncate=False)
    elif not args.out:
        parser.error("--out is required for parquet and csv output")
    elif args.format == "parquet":
        result.write.mode("errorifexists").parquet(args.out)
    else:
        from rxsupply.sources.csv_staging import write_csv

        write_csv(result, args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
