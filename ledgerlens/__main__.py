"""Run a job from the command line.

    python -m ledgerlens list
    python -m ledgerlens run top_contracts_by_received_value /data/ledger --show 10
    python -m ledgerlens run fork_top_senders /data/ledger --output /data/out/fork_top --format parquet
    python -m ledgerlens run fork_top_senders /data/ledger --param event=2016-07-20 --param weeks=1

The session comes from the environment (``spark-submit`` settings or
``spark-defaults.conf``); results are written only where ``--output`` says.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from ledgerlens.jobs import all_jobs, job_parameters


def main(argv: list[str] | None = None) -> int:
    """Parse the command line and list or run a job."""
    parser = argparse.ArgumentParser(prog="ledgerlens", description="Ledger analytics jobs on Spark.")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("tables_dir", help="folder holding <table>.parquet for the ledger tables")
    run.add_argument("--output", help="write the result here instead of showing it")
    run.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    run.add_argument("--mode", default="errorifexists", choices=["errorifexists", "overwrite", "append", "ignore"])
    run.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    run.add_argument(
        "--param", action="append", default=[], metavar="NAME=VALUE", help="a job parameter, e.g. event=2019-02-28"
    )
    args = parser.parse_args(argv)

    jobs = all_jobs()
    if args.command == "list":
        for name, fn in jobs.items():
            doc = (fn.__doc__ or "").strip().splitlines()
            params = " ".join(f"[{k}={v}]" for k, v in job_parameters(fn).items())
            print(f"{name}\t{doc[0] if doc else ''}{'  ' + params if params else ''}")
        return 0
    if args.job not in jobs:
        parser.error(f"unknown job {args.job!r}; see 'list'")
    defaults = job_parameters(jobs[args.job])
    kwargs = {}
    for item in args.param:
        name, _, text = item.partition("=")
        if name not in defaults:
            parser.error(f"{args.job} takes no parameter {name!r}; it takes {sorted(defaults)}")
        kwargs[name] = type(defaults[name])(text)
    spark = SparkSession.builder.appName(f"ledgerlens {args.job}").getOrCreate()
    result = jobs[args.job](spark, args.tables_dir, **kwargs)
    if args.output:
        writer = result.write.mode(args.mode)
        if args.format == "csv":
            writer = writer.option("header", True)
        writer.format(args.format).save(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
