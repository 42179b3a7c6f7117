"""Run one job from the command line and write its result as Parquet.

    python -m marquee list
    python -m marquee <job> <data_dir> <out_dir> [--master local[*]]
    python -m marquee batch <data_dir> <store_dir> --command tickets --batch 2026-06-01
    python -m marquee feed <data_dir> <out_dir>
    python -m marquee merge <data_dir> <out_dir>

``batch`` runs one command of a request batch on the lasting store (tickets,
passes, codes, replay, schedule, jury, reviews, box-office, changes); ``feed``
writes one JSON document per category for the scoring form; ``merge`` writes the
attendees with accounts of one person merged, and the tables that name them.

The session reads ``spark.checkpoint.dir`` from the cluster configuration
(spark-submit ``--conf``); in local mode a scratch folder is used when unset.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from marquee import jobs
from marquee.plans import accounts, commands
from marquee.session import build_session
from marquee.sources.tables import Tables


def job_names() -> list[str]:
    """Names of the runnable jobs."""
    return sorted(n for n, f in inspect.getmembers(jobs, inspect.isfunction)
                  if f.__module__ == jobs.__name__ and not n.startswith("_"))


def main(argv: list[str] | None = None) -> int:
    """Parse the arguments, run the job and write its rows as Parquet."""
    parser = argparse.ArgumentParser(prog="marquee")
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("out_dir", nargs="?")
    parser.add_argument("--master", default=None)
    parser.add_argument("--command", choices=sorted(commands.COMMANDS))
    parser.add_argument("--batch", help="name of the request batch; names sort in running order")
    args = parser.parse_args(argv)
    if args.job == "list":
        print("\n".join(job_names()))
        return 0
    if args.job not in [*job_names(), "batch", "feed", "merge"] or not args.data_dir or not args.out_dir:
        parser.error("give a job from 'list', a data folder and an output folder")
    if args.job == "batch" and not (args.command and args.batch):
        parser.error("a batch needs --command and --batch")
    spark = build_session(args.master)
    if args.job == "batch":
        commands.COMMANDS[args.command](Tables(spark, args.data_dir), args.out_dir, args.batch)
        return 0
    if args.job == "feed":
        commands.write_category_feed(Tables(spark, args.data_dir), args.out_dir)
        return 0
    if args.job == "merge":
        accounts.write_merged(Tables(spark, args.data_dir), args.out_dir)
        return 0
    getattr(jobs, args.job)(spark, args.data_dir).write.mode("overwrite").parquet(args.out_dir)
    return 0


if __name__ == "__main__":
    sys.exit(main())
