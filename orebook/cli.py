"""Keep a public register of mining claims clean, published and analysed."""

import argparse
import logging
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from orebook.catalog import discover_queries
from orebook.plans.dashboard.reports import REPORTS, dashboard_report
from orebook.plans.publishing.csv_load import list_clean_csv, load_register
from orebook.plans.refresh.adoption import import_existing_files
from orebook.plans.refresh.job import incremental_refresh, rebuild_register
from orebook.plans.refresh.locations import as_source, as_target
from orebook.plans.refresh.store import RegisterStore
from orebook.plans.refresh.upkeep import compact_register
from orebook.runtime import scratch_scope
from orebook.sinks.database import BATCH_ROWS
from orebook.sinks.rejects import RejectLog
from orebook.sinks.targets import ParquetTarget, Target
from orebook.sources.web import MAX_CONNECTIONS
from orebook.streaming.refresh import refresh_stream

logger = logging.getLogger(__name__)

# The exit status of a refresh that ran, but left a state stale or found no listing to believe.
EXIT_INCOMPLETE = 3


def refresh(spark: SparkSession, options: argparse.Namespace) -> int:
    """Load the states that changed, and publish the register again."""
    source = as_source(spark, options.source, options.downloads)
    store = RegisterStore(spark, options.store, options.csv)
    status = incremental_refresh(spark, source, store, _build_target(spark, options))
    counts = dict(status.groupBy("status").count().collect())
    logger.info("States by outcome: %s", counts)
    return EXIT_INCOMPLETE if "failed" in counts or not counts else 0


def watch(spark: SparkSession, options: argparse.Namespace) -> None:
    """Publish the register again as archives arrive in a landing folder."""
    target = _build_target(spark, options)
    query = refresh_stream(
        spark, options.landing, options.store, target, interval=options.every
    )
    query.awaitTermination()


def rebuild(spark: SparkSession, options: argparse.Namespace) -> None:
    """Clean a store's raw records anew and publish them, without downloading anything."""
    rebuild_register(spark, options.store, _build_target(spark, options))


def adopt(spark: SparkSession, options: argparse.Namespace) -> None:
    """Take over a folder of one Parquet file per site and state; the next refresh publishes it."""
    import_existing_files(options.folder, RegisterStore(spark, options.store))


def compact(spark: SparkSession, options: argparse.Namespace) -> None:
    """Part replaced data from current data, and print the folders that may then be removed."""
    before, after, folders = compact_register(spark, options.store, options.target)
    logger.info(
        "%d files of %d bytes; without the folders below, %d of %d", *before, *after
    )
    for folder in folders:
        print(folder)


def report(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a dashboard report on the published tables."""
    _write_or_show(
        dashboard_report(spark, _build_target(spark, options), options.name),
        options.output,
    )


def export(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write a store's clean claims as one CSV file per state."""
    RegisterStore(spark, options.store).export(options.folder, options.states)


def load(spark: SparkSession, options: argparse.Namespace) -> None:
    """Publish the register from a folder of clean CSV files."""
    files = list_clean_csv(spark, options.folder)
    if files.isEmpty():
        raise FileNotFoundError(
            f"{options.folder} has no CSV file; the tables stay as they are"
        )
    load_register(
        files, _build_target(spark, options), RejectLog(spark, options.rejects)
    )


def query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a ready-made query on a folder of Parquet tables."""
    _write_or_show(
        discover_queries()[options.name](spark, options.tables), options.output
    )


def rejects(spark: SparkSession, options: argparse.Namespace) -> None:
    """Print the commonest reasons for which the runs on a store set something aside."""
    totals = RegisterStore(spark, options.store).rejects.totals()
    totals.orderBy(totals.n_rows.desc(), "kind", "reason").show(
        options.top, truncate=False
    )


def superseded(spark: SparkSession, options: argparse.Namespace) -> None:
    """Print the folders that no current table uses, for a retention job."""
    folders = RegisterStore(spark, options.store).superseded_folders()
    if options.target:
        folders += ParquetTarget(spark, options.target).superseded_folders()
    for folder in folders:
        print(folder)


def _write_or_show(result: DataFrame, output: str | None) -> None:
    if output:
        result.write.parquet(output)
    else:
        result.show(truncate=60)


def _build_target(spark: SparkSession, options: argparse.Namespace) -> Target:
    return as_target(
        spark,
        options.target,
        properties=options.jdbc_properties,
        reader_role=options.reader_role,
        batch_rows=options.batch_rows,
        recreate=options.recreate,
    )


def _read_properties(path: str) -> dict[str, str]:
    """A file keeps the password out of the command line and of process listings."""
    lines = (
        line.partition("=")
        for line in Path(path).read_text(encoding="utf-8").splitlines()
    )
    return {
        key.strip(): value.strip()
        for key, equals, value in lines
        if equals and not key.lstrip().startswith("#")
    }


def _configure_logging(level: str, path: str | None) -> None:
    handlers = [logging.StreamHandler()]
    if path:
        handlers.append(logging.FileHandler(path, encoding="utf-8"))
    logging.basicConfig(
        format="%(asctime)s %(levelname)s %(name)s: %(message)s", handlers=handlers
    )
    logging.getLogger("orebook").setLevel(level)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="orebook", description=__doc__, fromfile_prefix_chars="@"
    )
    levels = ["DEBUG", "INFO", "WARNING", "ERROR"]
    parser.add_argument("--log-level", default="INFO", choices=levels)
    parser.add_argument("--log-file", help="file to which the log is also appended")
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    store = argparse.ArgumentParser(add_help=False)
    store.add_argument(
        "--store", required=True, help="folder for what is kept between runs"
    )
    target = argparse.ArgumentParser(add_help=False)
    target.add_argument(
        "--target", required=True, help="Parquet folder, or JDBC address"
    )
    target.add_argument(
        "--jdbc-properties", type=_read_properties, help="file of key=value lines"
    )
    target.add_argument(
        "--reader-role", help="database role that may read the published tables"
    )
    target.add_argument(
        "--batch-rows", type=int, default=BATCH_ROWS, help="rows per JDBC batch"
    )
    target.add_argument(
        "--recreate", action="store_true", help="replace tables defined otherwise"
    )

    def add(run: Callable, *parents: argparse.ArgumentParser) -> Callable:
        command = commands.add_parser(run.__name__, help=run.__doc__, parents=parents)
        command.set_defaults(run=run)
        return command.add_argument

    option = add(refresh, store, target)
    option(
        "--source", required=True, help="address of a listing, or a crawler's folder"
    )
    option(
        "--downloads",
        type=int,
        default=MAX_CONNECTIONS,
        help="most downloads at a time",
    )
    option("--csv", help="folder in which each loaded state leaves a clean CSV file")
    option = add(watch, store, target)
    option("--landing", required=True, help="folder in which archives arrive")
    option("--every", help="keep running, and look this often, e.g. '10 minutes'")
    add(rebuild, store, target)
    option = add(adopt, store)
    option(
        "--folder",
        required=True,
        help="folder of files named <site_id>/<state>.parquet",
    )
    option = add(compact, store)
    option("--target", help="Parquet folder of the published tables")
    option = add(report, target)
    option("name", choices=sorted(REPORTS), metavar="NAME", help="one of: %(choices)s")
    option(
        "--output",
        help="new Parquet folder for the result; without it, the top is printed",
    )
    option = add(export, store)
    option("--folder", required=True, help="where the CSV files go")
    option("--states", nargs="+", help="export only these states")
    option = add(load, target)
    option("--folder", required=True, help="where the CSV files are")
    option("--rejects", required=True, help="folder for the rows that are set aside")
    option = add(query)
    option(
        "name",
        choices=sorted(discover_queries()),
        metavar="NAME",
        help="one of: %(choices)s",
    )
    option("--tables", required=True, help="folder of Parquet tables")
    option(
        "--output",
        help="new Parquet folder for the result; without it, the top is printed",
    )
    option = add(rejects, store)
    option("--top", type=int, default=50, help="how many reasons to print")
    option = add(superseded, store)
    option("--target", help="Parquet folder of the published tables")
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command, and return the exit status."""
    options = _build_parser().parse_args(arguments)
    _configure_logging(options.log_level, options.log_file)
    spark = SparkSession.builder.appName(
        f"orebook {options.run.__name__}"
    ).getOrCreate()
    with scratch_scope(spark):
        return options.run(spark, options) or 0
