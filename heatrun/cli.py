"""The command line: ``python -m heatrun <command>``, or ``spark-submit heatrun/__main__.py <command>``."""

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from heatrun.functions.file_names import LEGACY_LOG_SUFFIX
from heatrun.jobs.compile import compile_folders
from heatrun.jobs.csv_masters import export_master
from heatrun.jobs.handover import continue_runs, migrate_masters
from heatrun.jobs.ingest import ingest_folders
from heatrun.jobs.loggers import compare_logger_files
from heatrun.jobs.report import report_steady_state
from heatrun.jobs.reviews import (
    flag_spikes,
    remove_outliers,
    review_legacy_logs,
    review_workbooks,
)
from heatrun.jobs.warehouse import (
    create_warehouse,
    ingest_and_load,
    load_master,
    load_missing,
    merge_master,
)
from heatrun.operators.channels import nullify_non_finite
from heatrun.plans.catalog import all_queries
from heatrun.session import build_session
from heatrun.sources.folders import read_files
from heatrun.sources.log_text import parse_bodies
from heatrun.sources.master import MasterStore
from heatrun.streaming.charts import count_markers, read_charts
from heatrun.streaming.ingest import watch_folders
from heatrun.streaming.live import REFRESH_INTERVAL, start_live_report, follow_tests
from heatrun.streaming.runner import POLL_INTERVAL

_MAX_DISPLAY_ROWS = 50


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command. A tabular result is written to ``--output`` or else previewed."""
    options = vars(_build_parser().parse_args(arguments))
    command = options.pop("command")
    output = options.pop("output", None)
    if command is _list:
        _list()
        return
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("heatrun").setLevel(logging.INFO)
    result = command(build_session(), **options)
    if output:
        result.write.parquet(output)
    elif result is not None:
        result.show(_MAX_DISPLAY_ROWS, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="heatrun", description="Spark analytics for conductor heating tests."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(command, *names: str, tabular: bool = False) -> argparse.ArgumentParser:
        added = commands.add_parser(
            command.__name__.lstrip("_"),
            help=command.__doc__,
            description=command.__doc__,
        )
        added.set_defaults(command=command)
        for name in names:
            added.add_argument(
                name, metavar=name, choices=all_queries() if name == "query" else None
            )
        if tabular:
            added.add_argument(
                "--output", help="a new folder for the whole result, as Parquet"
            )
        return added

    add(_list)
    add(_query, "query", "data_dir", tabular=True)
    ingest = add(_ingest, "folders", "master", tabular=True)
    ingest.add_argument(
        "--trust-ledger",
        action="store_true",
        help="also ingest stored logs that the ledger lacks",
    )
    watch = add(_watch, "folders", "master")
    watch.add_argument("--every", default=POLL_INTERVAL, help="default: %(default)s")
    watch.add_argument(
        "--report", help="a location at which to keep the steady-state report current"
    )
    follow = add(_follow, "master", "target")
    follow.add_argument(
        "--every",
        default=REFRESH_INTERVAL,
        help="default: %(default)s; if empty, refresh only once",
    )
    add(_charts, "target", tabular=True)
    add(_markers, "target", tabular=True)
    add(_report, "master", tabular=True)
    add(_export, "master", "target")
    load = add(_load, "master", "table")
    load.add_argument(
        "--whole",
        action="store_true",
        help="also load the samples that the table has already",
    )
    add(_sync, "folders", "master", "table")
    add(_merge, "master", "table", "location", tabular=True)
    add(_migrate, "folders", "master", tabular=True)
    add(_continue, "folders", "master", tabular=True)
    add(_compile, "folders", "target")
    add(_compare, "compiled", "exports", "target", tabular=True)
    add(_outliers, "samples", "channel", "target", tabular=True)
    add(_spikes, "samples", "channel", "target", tabular=True)
    add(_legacy, "folders", "target", tabular=True)
    add(_workbooks, "folders", "target", tabular=True)
    return parser


def _list() -> None:
    """List the named queries."""
    for name, query in all_queries().items():
        print(f"{name}: {query.__doc__.splitlines()[0]}")


def _query(spark: SparkSession, query: str, data_dir: str) -> DataFrame:
    """Run a named query on a folder of input tables."""
    return all_queries()[query](spark, data_dir)


def _ingest(
    spark: SparkSession, folders: str, master: str, trust_ledger: bool
) -> DataFrame:
    """Append the new logs in the run folders to a master, and report on each file."""
    return ingest_folders(spark, folders, master, trust_ledger).files


def _watch(
    spark: SparkSession, folders: str, master: str, every: str, report: str | None
) -> None:
    """Keep ingesting logs as they land in the run folders."""
    if report:
        follow_tests(spark, folders, master, report, every).awaitTermination()
    else:
        watch_folders(spark, folders, master, every).awaitTermination()


def _follow(spark: SparkSession, master: str, target: str, every: str) -> None:
    """Keep a master's report and its two charts current."""
    start_live_report(spark, master, target, every or None).awaitTermination()


def _charts(spark: SparkSession, target: str) -> DataFrame:
    """Give the points and markers of the charts that `follow` keeps."""
    return read_charts(spark, target)


def _markers(spark: SparkSession, target: str) -> DataFrame:
    """Count the start and end markers per run in the charts that `follow` keeps."""
    return count_markers(spark, target)


def _report(spark: SparkSession, master: str) -> DataFrame:
    """Give the steady-state report of a master."""
    return report_steady_state(spark, master).orderBy(
        "series_id", "coating", "segment_no"
    )


def _export(spark: SparkSession, master: str, target: str) -> None:
    """Publish a master as CSV and print the folder."""
    print(export_master(MasterStore(spark, master).read(), target))


def _load(spark: SparkSession, master: str, table: str, whole: bool) -> None:
    """Append the samples of a master that a warehouse table lacks, as a new load."""
    (load_master if whole else load_missing)(MasterStore(spark, master).read(), table)


def _sync(spark: SparkSession, folders: str, master: str, table: str) -> None:
    """Ingest the new logs in the run folders and carry them through to a warehouse table."""
    ingest_and_load(spark, folders, master, table)


def _merge(spark: SparkSession, master: str, table: str, location: str) -> DataFrame:
    """Merge a master into a warehouse table, whose new files go below a location, and count the outcomes per run."""
    if not spark.catalog.tableExists(table):
        create_warehouse(spark, table, f"{location}/loads")
    merged = merge_master(
        MasterStore(spark, master).read(), table, f"{location}/merges"
    )
    return merged.groupBy("series_id", "outcome").count()


def _migrate(spark: SparkSession, folders: str, master: str) -> DataFrame:
    """Adopt the CSV masters and ledgers in the run folders into a master, and list the unusable ones."""
    return migrate_masters(spark, folders, master)


def _continue(spark: SparkSession, folders: str, master: str) -> DataFrame:
    """Migrate the run folders, ingest their waiting logs, and report on each of those."""
    return continue_runs(spark, folders, master).files


def _compile(spark: SparkSession, folders: str, target: str) -> None:
    """Join each run's older logs into one wide CSV table."""
    compile_folders(spark, folders, target)


def _compare(
    spark: SparkSession, compiled: str, exports: str, target: str
) -> DataFrame:
    """Compare compiled CSV files with a second logger's exports column by column."""
    return compare_logger_files(spark, compiled, exports, target)


def _outliers(
    spark: SparkSession, samples: str, channel: str, target: str
) -> DataFrame:
    """Store a Parquet table of samples without one channel's outliers, and list the removed rows."""
    return remove_outliers(
        nullify_non_finite(spark.read.parquet(samples)), channel, target
    )


def _spikes(spark: SparkSession, samples: str, channel: str, target: str) -> DataFrame:
    """Store one channel of a Parquet table of samples with its spike flags, and list the onsets."""
    return flag_spikes(
        nullify_non_finite(spark.read.parquet(samples)), channel, target
    ).where("reading_onset")


def _legacy(spark: SparkSession, folders: str, target: str) -> DataFrame:
    """Review the older logs in the run folders, and store their outlier counts."""
    return review_legacy_logs(
        parse_bodies(read_files(spark, folders, f"*{LEGACY_LOG_SUFFIX}")), target
    )


def _workbooks(spark: SparkSession, folders: str, target: str) -> DataFrame:
    """Review the indoor workbooks in the run folders, and store their kept and removed rows."""
    return review_workbooks(spark, folders, target)
