"""Command-line interface for running a corpus job on a data directory and writing its output."""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tillstar.llm.queries import JOBS
from tillstar.session import LOCAL_SETTINGS, build_session


def main(
    argv: Sequence[str] | None = None,
    jobs: Sequence[Callable[[SparkSession, str], DataFrame]] = JOBS,
) -> None:
    """Run the job selected on the command line and write its result as Parquet."""
    jobs_by_name = {job.__name__: job for job in jobs}
    parser = argparse.ArgumentParser(
        description="\n".join(
            f"{name:23}{job.__doc__}" for name, job in jobs_by_name.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "--local", action="store_true", help="run on this machine alone"
    )
    parser.add_argument(
        "job", choices=jobs_by_name, metavar="job", help="one of the names above"
    )
    parser.add_argument("data_dir", help="the folder with the corpus tables")
    parser.add_argument("output_dir", help="a new folder for the result, as Parquet")
    args = parser.parse_args(argv)
    spark = build_session("local[*]", LOCAL_SETTINGS) if args.local else build_session()
    jobs_by_name[args.job](spark, args.data_dir).write.parquet(args.output_dir)
