"""Command-line interface for jobs that read a directory of tables and return a DataFrame."""

import argparse
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from tickbars.session import build_session
from tickbars.workspace import scratch_scope

Job = Callable[[SparkSession, str], DataFrame]


def run_command(jobs: Mapping[str, Job], argv: Sequence[str] | None = None) -> None:
    """Run the selected job and write its result as Parquet.

    The job name argument is omitted when there is only one job.
    """
    parser = argparse.ArgumentParser(
        epilog="\n".join(f"{name}: {job.__doc__}" for name, job in jobs.items()),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.set_defaults(job=next(iter(jobs)))
    if len(jobs) > 1:
        parser.add_argument("job", choices=jobs, metavar="job", help="see below")
    parser.add_argument("tables", help="folder that holds each table as <name>.parquet")
    parser.add_argument("output", help="new folder for the result, as Parquet")
    args = parser.parse_args(argv)

    spark = build_session(f"tickbars {args.job}")
    with scratch_scope(spark):
        jobs[args.job](spark, args.tables).write.parquet(args.output)
