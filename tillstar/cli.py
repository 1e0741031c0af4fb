"""Command-line interface. See `python -m tillstar --help`."""

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillstar.jobs import JOBS, JOBS_BY_TOPIC, STREAMS
from tillstar.plans.fact import FACT
from tillstar.plans.star import MERGE_STEPS
from tillstar.session import LOCAL_SETTINGS, build_session
from tillstar.sinks.ranged import IDS_PER_RANGE
from tillstar.sources.filesystem import Folder
from tillstar.sources.layouts import BATCH_LAYOUTS
from tillstar.streaming.job import ForeignCheckpointError
from tillstar.warehouse.batches import Warehouse
from tillstar.warehouse.run_lock import WarehouseBusyError


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    if (
        options.command is _run
        and options.output_dir
        and not _accepts_output_dir(options.job)
    ):
        parser.error(f"{options.job} keeps no tables; --save writes its result")
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tillstar").setLevel(
        logging.WARNING if options.quiet else logging.INFO
    )
    try:
        options.command(options)
    except (FileNotFoundError, ForeignCheckpointError) as error:
        sys.exit(f"tillstar: {error}")
    except WarehouseBusyError as error:
        sys.exit(f"tillstar: {error}. If it was killed, add --take-over.")


def _load_batch(options: argparse.Namespace) -> None:
    _open_target_warehouse(options).run_batch(
        options.batch_folder, options.stop_after, options.again
    )


def _refresh(options: argparse.Namespace) -> None:
    loaded_batches = _open_target_warehouse(options).refresh(
        options.landing_folder, options.again
    )
    print(
        f"Loaded batches: {', '.join(map(str, loaded_batches))}"
        if loaded_batches
        else "No new batches."
    )


def _load_drop(options: argparse.Namespace) -> None:
    print(
        f"Loaded as batch {_open_target_warehouse(options).load_drop_folder(options.drop_folder).batch_no}"
    )


def _withdraw(options: argparse.Namespace) -> None:
    _open_existing_warehouse(options).withdraw(options.batch_no)


def _compact(options: argparse.Namespace) -> None:
    _open_existing_warehouse(options).compact()


def _obsolete(options: argparse.Namespace) -> None:
    for folder in _open_existing_warehouse(options).obsolete_folders():
        print(folder.path)


def _watch(options: argparse.Namespace) -> None:
    spark = _create_session(options)
    folders = Folder(spark, options.landing_folder), Folder(spark, options.output_dir)
    job = STREAMS[options.stream](*folders)
    if options.every:
        job.start(processingTime=options.every).awaitTermination()
    else:
        job.run_available()
        _save_or_show(job.result(), options)


def _sql(options: argparse.Namespace) -> None:
    warehouse = _open_existing_warehouse(options)
    warehouse.create_views()
    _save_or_show(warehouse.spark.sql(options.query), options)


def _run(options: argparse.Namespace) -> None:
    job_kwargs = {"output_dir": options.output_dir} if options.output_dir else {}
    _save_or_show(
        JOBS[options.job](_create_session(options), options.data_dir, **job_kwargs),
        options,
    )


def _list_jobs(_: argparse.Namespace) -> None:
    for topic, jobs in JOBS_BY_TOPIC.items():
        print(f"{topic}:")
        for job in jobs:
            print(f"  {job.__name__:30}{job.__doc__.splitlines()[0]}")


def _accepts_output_dir(job_name: str) -> bool:
    return "output_dir" in inspect.signature(JOBS[job_name]).parameters


def _open_target_warehouse(options: argparse.Namespace) -> Warehouse:
    return Warehouse(
        _create_session(options),
        options.warehouse,
        options.take_over,
        options.multiline,
        BATCH_LAYOUTS if "all" in options.require else options.require,
        options.orders_per_range,
    )


def _open_existing_warehouse(options: argparse.Namespace) -> Warehouse:
    folder = Folder(_create_session(options), options.warehouse).existing()
    return Warehouse(
        folder.spark,
        folder.path,
        options.take_over,
        orders_per_range=options.orders_per_range,
    )


def _create_session(options: argparse.Namespace) -> SparkSession:
    settings = dict(setting.split("=", 1) for setting in options.conf)
    if options.local:
        return build_session("local[*]", LOCAL_SETTINGS | settings)
    return build_session(settings=settings)


def _save_or_show(result_df: DataFrame, options: argparse.Namespace) -> None:
    if options.save:
        result_df.write.parquet(options.save)
    else:
        result_df.show(options.rows, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "tillstar", description="A retail sales mart on Spark."
    )
    parser.add_argument(
        "--local", action="store_true", help="run on this machine alone"
    )
    parser.add_argument(
        "--quiet", action="store_true", help="don't log the finished steps"
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, handler, help_text: str) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(command=handler)
        return subparser

    load = add_command(
        "load-batch", _load_batch, "load one folder of CSV files into a warehouse"
    )
    refresh = add_command(
        "refresh", _refresh, "load all new batch folders and republish the dashboard"
    )
    drop = add_command(
        "load-drop",
        _load_drop,
        "load whatever lies in a fixed folder as the next batch",
    )
    withdraw = add_command(
        "withdraw", _withdraw, "take a wrongly loaded batch out again"
    )
    sql = add_command("sql", _sql, "query a warehouse's tables with Spark SQL")
    compact = add_command(
        "compact", _compact, "rewrite the star's many small loads as few large files"
    )
    obsolete = add_command(
        "obsolete", _obsolete, "list the folders that a retention job may drop"
    )
    watch = add_command(
        "watch", _watch, "run a stream on the files that land in a folder"
    )
    run = add_command("run", _run, "run a ready-made job on a data folder")
    add_command("jobs", _list_jobs, "list the ready-made jobs")

    for subparser in (load, refresh, drop, withdraw, sql, compact, obsolete):
        subparser.add_argument("warehouse", help="the warehouse's folder")
        subparser.add_argument(
            "--take-over",
            action="store_true",
            help="start although a killed run never ended",
        )
        subparser.add_argument(
            "--orders-per-range",
            type=int,
            default=IDS_PER_RANGE,
            help="how many order ids the fact stores together; the same in every run",
        )
    for subparser in (load, refresh):
        subparser.add_argument(
            "--again",
            action="store_true",
            help="load once more from corrected or late files",
        )
    for subparser in (load, refresh, drop):
        subparser.add_argument(
            "--require",
            action="append",
            default=[],
            choices=[*BATCH_LAYOUTS, "all"],
            metavar="TABLE",
            help="hold back a delivery that has no file of this table, or with 'all' of any",
        )
        subparser.add_argument(
            "--multiline",
            action="append",
            default=[],
            choices=BATCH_LAYOUTS,
            metavar="TABLE",
            help="a table whose quoted fields may hold line breaks",
        )
    for subparser in (sql, watch, run):
        subparser.add_argument(
            "--rows", type=int, default=60, help="how many rows to print"
        )
        subparser.add_argument(
            "--save", metavar="FOLDER", help="write all rows to a new folder"
        )

    load.add_argument(
        "batch_folder", help="a folder whose name ends with the batch number"
    )
    load.add_argument(
        "--stop-after", choices=MERGE_STEPS, default=FACT, help="the last merge"
    )
    refresh.add_argument(
        "landing_folder", help="the folder that holds the batch folders"
    )
    drop.add_argument(
        "drop_folder", help="the folder whose files each delivery overwrites"
    )
    withdraw.add_argument("batch_no", type=int, help="the number of the batch")
    sql.add_argument("query", help="for instance 'SELECT * FROM top_products'")
    watch.add_argument("stream", choices=STREAMS)
    watch.add_argument("landing_folder", help="the watched folder")
    watch.add_argument(
        "output_dir", help="where the stream keeps its tables and checkpoint"
    )
    watch.add_argument(
        "--every", help="keep running, with a trigger such as '1 minute'"
    )
    run.add_argument(
        "job", choices=JOBS, metavar="job", help="a name that `jobs` lists"
    )
    run.add_argument("data_dir", help="the folder with the landed Parquet tables")
    run.add_argument("--output-dir", help="where the job keeps its tables between runs")
    return parser
