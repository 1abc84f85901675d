"""Run one job from the command line and print or save its result.

    python -m surfrank <job> <folder with the Parquet tables> [--out PATH] [--work PATH] [--show N]
                       [--iterations N] [--alpha P] [--snapshot PATH]

``--work`` names the folder in which a job that writes tables or text keeps them; calling a
streaming job, ``checkpoint_restart`` or a job over adjacency text with the same folder again goes
on where it stopped. ``--iterations``, ``--alpha`` (the teleport probability) and ``--snapshot`` (a
folder of adjacency text) apply to jobs that take them.
``adjacency_text_rank`` takes a folder of adjacency text instead of tables.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from surfrank.plans.catalog import JOBS


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="surfrank", description=__doc__)
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("tables", help="folder holding <table>.parquet files")
    parser.add_argument("--out", help="write the result as Parquet to this folder")
    parser.add_argument("--work", help="folder for what the job itself writes, and for resuming it")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--iterations", type=int, help="rank steps in all, those of a stopped run included")
    parser.add_argument("--alpha", type=float, help="teleport probability")
    parser.add_argument("--snapshot", help="folder of adjacency text to bring up to date")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"surfrank-{args.job}").getOrCreate()
    job = JOBS[args.job]
    given = {"out": args.work, "iterations": args.iterations, "alpha": args.alpha, "snapshot": args.snapshot}
    given = {name: value for name, value in given.items() if value is not None}
    if unknown := given.keys() - inspect.signature(job).parameters.keys():
        parser.error(f"{args.job} takes no --{' or --'.join(sorted('work' if u == 'out' else u for u in unknown))}")
    result = job(spark, args.tables, **given)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
