"""The command line: ``python -m playmart --help``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from playmart.discovery import queries as discovery_queries
from playmart.models import queries as model_queries
from playmart.operators.constraints import LoadRefused
from playmart.plans import etl, upkeep
from playmart.plans import queries as plan_queries
from playmart.plans.star import Star, StoredStar
from playmart.plans.update import apply_delivery
from playmart.quality import integrity
from playmart.quality import queries as quality_queries
from playmart.reports import charts, estimates, plays
from playmart.reports import queries as report_queries
from playmart.schema import ALL_TABLES, QUARANTINE, REJECTS, SONG_QUARANTINE
from playmart.session import start_session
from playmart.sources.delivery import Delivery
from playmart.streaming import queries as stream_queries
from playmart.streaming.raw_to_star import stream_folders
from playmart.warehouse import Warehouse

logger = logging.getLogger(__name__)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (
        plan_queries,
        quality_queries,
        report_queries,
        stream_queries,
        discovery_queries,
        model_queries,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}

STAR_REPORTS: dict[str, Callable[[Star], DataFrame]] = {
    report.__name__: report
    for report in (
        plays.preview_songplays,
        plays.plays_by_level,
        plays.top_listeners,
        plays.top_songs,
        plays.plays_on_day,
        plays.plays_by_weekday_and_hour,
        charts.weekly_song_chart,
        charts.top_artists_by_location,
        charts.plays_cube,
        charts.artist_monthly_statement,
        estimates.artist_listeners,
        integrity.repeated_keys,
        integrity.orphan_plays,
        integrity.join_fanout,
    )
}


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command, and return the exit status: 1 if data was refused."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("playmart").setLevel(logging.INFO)
    try:
        options.run(options)
    except LoadRefused as refusal:
        logger.error("%s", refusal)
        return 1
    return 0


def _open_warehouse(options: argparse.Namespace) -> Warehouse:
    logs = [options.logs] if "logs" in options else []
    return Warehouse(
        start_session(), options.warehouse, options.database, options.buckets, logs
    )


def _write_or_show(result: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(options.rows, truncate=False)


def _reset(options: argparse.Namespace) -> None:
    """Drop the seven tables and create them again, empty."""
    etl.reset_schema(_open_warehouse(options))


def _load(options: argparse.Namespace) -> None:
    """Load JSON logs and song files into staging and the star, and count the rows."""
    warehouse = _open_warehouse(options)
    delivery = Delivery.from_folders(
        warehouse.spark, options.logs, options.mapping, options.songs
    )
    outcomes = etl.run_etl(warehouse, delivery, options.mode)
    _write_or_show(etl.build_run_report(warehouse, outcomes), options)
    for outcome in outcomes:
        if outcome.refusal:
            raise LoadRefused(f"the run ended at {outcome.table.name}")


def _update(options: argparse.Namespace) -> None:
    """Add only what is new in a delivery to all seven tables, and quarantine bad records."""
    warehouse = _open_warehouse(options)
    folders = (options.logs, options.mapping, options.songs)
    delivery = Delivery.from_folders(warehouse.spark, *folders, numbered=True)
    _write_or_show(apply_delivery(warehouse, delivery), options)


def _stream(options: argparse.Namespace) -> None:
    """Load the logs and song files that have arrived since the last call, as a stream."""
    sources = ([options.logs], options.mapping, options.songs)
    writer = stream_folders(
        start_session(), *sources, options.warehouse, options.buckets
    )
    writer.trigger(availableNow=True).start().awaitTermination()


def _erase(options: argparse.Namespace) -> None:
    """Erase users from staging and the star, and list the old files that still hold them."""
    spark = start_session()
    for path in upkeep.erase_users(
        spark, options.warehouse, spark.read.parquet(options.users)
    ):
        print(path)


def _report(options: argparse.Namespace) -> None:
    """Answer a standard question from the stored star."""
    _write_or_show(
        STAR_REPORTS[options.name](StoredStar(_open_warehouse(options))), options
    )


def _counts(options: argparse.Namespace) -> None:
    """Count the rows of the seven tables."""
    _write_or_show(_open_warehouse(options).row_counts(ALL_TABLES), options)


def _sql(options: argparse.Namespace) -> None:
    """Run a SQL query over the seven tables, the quarantines and the rejects."""
    warehouse = _open_warehouse(options)
    warehouse.create(*ALL_TABLES, QUARANTINE, REJECTS, SONG_QUARANTINE)
    _write_or_show(warehouse.sql(options.statement), options)


def _compact(options: argparse.Namespace) -> None:
    """Merge the small files of each of the seven tables."""
    warehouse = _open_warehouse(options)
    for table in ALL_TABLES:
        upkeep.compact_small_files(warehouse, table)


def _unused(options: argparse.Namespace) -> None:
    """List the folders of dropped, replaced and unfinished loads, and other superseded files."""
    warehouse = _open_warehouse(options)
    folders = set(warehouse.unused_folders())
    files = (
        path
        for table in (*ALL_TABLES, REJECTS)
        for path in warehouse.unused_files(table)
    )
    for path in sorted(
        folders.union(f for f in files if f.rpartition("/")[0] not in folders)
    ):
        print(path)


def _query(options: argparse.Namespace) -> None:
    """Run a named job on a folder of Parquet tables."""
    _write_or_show(QUERIES[options.name](start_session(), options.data), options)


def _list(options: argparse.Namespace) -> None:
    """List the named jobs."""
    for name, query in QUERIES.items():
        print(f"{name:28}{inspect.getdoc(query).splitlines()[0]}")


def _build_parser() -> argparse.ArgumentParser:
    stored = argparse.ArgumentParser(add_help=False)
    stored.add_argument("--warehouse", required=True, help="the warehouse's folder")
    stored.add_argument("--database", help="its name in the catalog")
    stored.add_argument(
        "--buckets", type=int, help="buckets of plays and time, if new or reset"
    )
    raw = argparse.ArgumentParser(add_help=False)
    raw.add_argument(
        "--logs", required=True, help="a folder of JSON-lines activity logs"
    )
    raw.add_argument("--mapping", required=True, help="the logs' field mapping file")
    raw.add_argument(
        "--songs", required=True, help="a folder of one-object JSON song files"
    )
    shown = argparse.ArgumentParser(add_help=False)
    shown.add_argument("--rows", type=int, default=50, help="how many rows to print")
    shown.add_argument(
        "--output", help="a new folder for the whole result, instead of printing"
    )

    parser = argparse.ArgumentParser(prog="playmart")
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        run: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        added = commands.add_parser(
            run.__name__.lstrip("_"), help=run.__doc__, parents=parents
        )
        added.set_defaults(run=run)
        return added

    command(_reset, stored)
    load = command(_load, stored, raw, shown)
    load.add_argument(
        "--mode", choices=list(etl.RunMode), default=etl.RunMode.OVERWRITE
    )
    command(_update, stored, raw, shown)
    command(_stream, stored, raw)
    command(_erase, stored).add_argument(
        "users", help="a Parquet table with the column user_id"
    )
    command(_counts, stored, shown)
    command(_report, stored, shown).add_argument("name", choices=STAR_REPORTS)
    command(_sql, stored, shown).add_argument("statement")
    command(_compact, stored)
    command(_unused, stored)
    query = command(_query, shown)
    query.add_argument("name", choices=QUERIES, metavar="name")
    query.add_argument("--data", required=True, help="the folder of Parquet tables")
    command(_list)
    return parser
