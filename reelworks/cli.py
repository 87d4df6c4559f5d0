"""Command-line interface. Run ``python -m reelworks <command> --help`` for each job's arguments."""

import argparse
import datetime
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from reelworks.jobs import (
    access_log,
    analysis,
    cleaning,
    genre_means,
    history,
    publishing,
    typed_records,
    word_count,
)
from reelworks.jobs.merging import StoredCatalog
from reelworks.jobs.reporting import log, report
from reelworks.jobs.similar_films import SimilarFilms
from reelworks.plans import preparation
from reelworks.queries.registry import named_queries
from reelworks.session import build_session
from reelworks.sources.csv_files import audit_files
from reelworks.sources.scratch import scratch_scope
from reelworks.sources.stored import StoredTable
from reelworks.sources.tables import read_export, read_parquet, stream_parquet
from reelworks.streaming import landing
from reelworks.streaming.registry import STREAMING_JOBS

_ARGUMENTS = {
    "csv": {
        "help": "a CSV file, a folder of them, or a *.parquet table with one file per row"
    },
    "export": {
        "help": "the catalogue export: Parquet with src_order and the catalogue columns as text"
    },
    "updates": {"help": "Parquet with later fetches of films"},
    "text": {"help": "text files, or a *.parquet table with a line_text column"},
    "console_log": {
        "help": "Parquet with the service's console lines: line_id, pod and message"
    },
    "tables": {"help": "the folder below which the job keeps its tables"},
    "day": {"type": datetime.date.fromisoformat, "help": "a day such as 2025-03-14"},
    "table": {"help": "the folder of a stored table"},
    "folder": {"help": "a folder that does not exist yet"},
    "catalog": {"help": "the folder of the stored catalogue"},
    "statement": {
        "help": "Spark SQL that reads the prepared films, with all columns, as 'movies'"
    },
    "job": {"choices": list(STREAMING_JOBS)},
    "source": {"help": "the folder in which Parquet files arrive"},
    "inbox": {"help": "the folder in which CSV files arrive"},
    "state": {"help": "the folder for the job's checkpoint and tables"},
    "name": {
        "choices": sorted(named_queries()),
        "metavar": "name",
        "help": "see the 'queries' command",
    },
    "data_dir": {"help": "a folder with one <table>.parquet per input table"},
    "--output": {"help": "store the whole result in this folder"},
    "--start-from": {
        "metavar": "EXPORT",
        "help": "fill the catalogue from this export if it does not exist yet",
    },
    "--typed": {
        "action": "store_true",
        "help": "give further columns the type that fits all their values",
    },
    "--reweigh": {
        "action": "store_true",
        "help": "weigh all features by their rarity now, and search from scratch",
    },
    "--every": {
        "help": "keep running and look for new files this often, such as '10 seconds'"
    },
    "--files-per-batch": {"type": int},
    "--rows": {"type": int, "default": 60, "help": "how many rows of a result to show"},
}

Command = Callable[[SparkSession, argparse.Namespace], None]
_COMMANDS: dict[str, tuple[Command, tuple[str, ...]]] = {}


def _command(name: str, *arguments: str) -> Callable[[Command], Command]:
    def register(handler: Command) -> Command:
        _COMMANDS[name] = (handler, arguments)
        return handler

    return register


@_command("clean", "csv", "--output")
def _clean(spark, args):
    """Profile and clean the catalogue's CSV files; --output stores the films and every report."""
    cleaning.run(spark, args.csv, args.output)


@_command("analyze", "csv", "--output", "--rows")
def _analyze(spark, args):
    """Make the overview and the five standard reports from the catalogue's CSV files."""
    for name, report_df in analysis.run(spark, args.csv, args.output).reports.items():
        report(name, report_df, args.rows)


@_command("genre-means", "csv")
def _genre_means(spark, args):
    """Find the ten largest genres in the catalogue's CSV files, and time it."""
    report("Largest genres", genre_means.run(spark, args.csv).genres)


@_command("sql", "csv", "statement", "--typed", "--output", "--rows")
def _sql(spark, args):
    """Run your own SQL on the films in the catalogue's CSV files."""
    _output_result(
        "Result",
        analysis.run_sql(spark, args.csv, args.statement, typed=args.typed),
        args,
    )


@_command("type", "csv", "tables")
def _infer_types(spark, args):
    """Infer every column's type from all records of the CSV files, and store them as one typed table."""
    typed_records.run(spark, args.csv, args.tables)


@_command("audit", "csv", "--output", "--rows")
def _audit(spark, args):
    """Check each CSV file's header against the catalogue's columns, and its records against its header."""
    _output_result("Files", audit_files(spark, args.csv), args)


@_command("word-count", "text", "--output", "--rows")
def _word_count(spark, args):
    """Count every word of a text."""
    _output_result("Words", word_count.run(spark, args.text), args)


@_command("publish", "export", "table")
def _publish(spark, args):
    """Clean the export and store it as a table divided by decade."""
    published_df = publishing.publish(_load_cleaned(spark, args.export), args.table)
    report(
        "Published films", publishing.describe_decades(published_df).orderBy("decade")
    )


@_command("export-csv", "export", "folder")
def _export_csv(spark, args):
    """Clean the export and write it as CSV files."""
    log.info(
        "%d films read back",
        publishing.export_csv(_load_cleaned(spark, args.export), args.folder).count(),
    )


@_command("quarantine", "export", "table")
def _quarantine(spark, args):
    """Store the records that cleaning drops, with the reasons."""
    rejected_df = publishing.quarantine(read_export(spark, args.export), args.table)
    report("Rejected records", rejected_df.groupBy("reason").count())


@_command("merge", "updates", "catalog", "--start-from")
def _merge(spark, args):
    """Merge later fetches into a stored catalogue."""
    target = StoredCatalog(spark, args.catalog)
    if args.start_from and not target.films.exists():
        target.start_with(
            preparation.usable_films(
                preparation.cast_numeric_columns(read_export(spark, args.start_from))
            )
        )
    target.merge(read_parquet(spark, args.updates, "movie_updates"))
    report("Films by origin", target.films.read().groupBy("origin").count())


@_command("similar", "catalog", "tables", "--reweigh", "--rows")
def _similar(spark, args):
    """Bring each film's most similar films up to date with a stored catalogue, searching only what changed."""
    similar_films = SimilarFilms(spark, args.tables)
    similar_films.update(StoredCatalog(spark, args.catalog).films.read(), args.reweigh)
    report("Similar films", similar_films.read(), args.rows)


@_command("history", "export", "updates", "tables", "--rows")
def _history(spark, args):
    """Store every version of every film, and the genre figures after each daily delivery."""
    genre_stats_df = history.run(
        spark, args.export, args.updates, args.tables
    ).genre_figures.read()
    report("Genres by day", genre_stats_df.orderBy("as_of", "genre"), args.rows)


@_command("as-of", "tables", "day", "--output", "--rows")
def _as_of(spark, args):
    """Read the catalogue as it stood on a day from a stored history."""
    _output_result(
        f"Films on {args.day}",
        history.CatalogHistory(spark, args.tables).as_of(args.day),
        args,
    )


@_command("access-log", "console_log", "tables")
def _access_log(spark, args):
    """Store the requests in the service's console log, set unreadable lines aside, and count every line."""
    access_log.run(spark, args.console_log, args.tables)


@_command("stream", "job", "source", "state", "--every", "--files-per-batch", "--rows")
def _stream(spark, args):
    """Run a streaming job, resuming where it last stopped."""
    table, start_job = STREAMING_JOBS[args.job]
    stream_df = stream_parquet(spark, args.source, table, args.files_per_batch)
    report(args.job, start_job(stream_df, args.state, args.every).finish(), args.rows)


@_command("land", "inbox", "state", "--every", "--files-per-batch", "--rows")
def _ingest(spark, args):
    """Take CSV files into a stored catalogue as they land, and account for every file."""
    report(
        "Files",
        landing.watch_folder(
            spark, args.inbox, args.state, args.every, args.files_per_batch
        ).finish(),
        args.rows,
    )


@_command("unused", "table")
def _list_unused(spark, args):
    """List the folders that a stored table no longer uses, for your retention job."""
    for folder in StoredTable(spark, args.table).unused_folders():
        log.info("%s", folder)


@_command("show", "table", "--rows")
def _show(spark, args):
    """Show a stored table, also while a job is writing to it."""
    report(args.table, StoredTable(spark, args.table).read(), args.rows)


@_command("query", "name", "data_dir", "--output", "--rows")
def _query(spark, args):
    """Run a named query on a data folder."""
    _output_result(args.name, named_queries()[args.name](spark, args.data_dir), args)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="reelworks", description="Jobs for a crawled film catalogue."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    subparsers.add_parser("queries", help="List the named queries.")
    for name, (handler, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    args = parser.parse_args(argv)

    if args.command == "queries":
        for name, query in sorted(named_queries().items()):
            print(f"{name:26}{query.__doc__}")
        return
    logging.basicConfig(stream=sys.stdout, format="%(message)s\n")
    log.setLevel(logging.INFO)
    handler, _ = _COMMANDS[args.command]
    spark = build_session(f"reelworks-{args.command}", runs_user_sql=handler is _sql)
    with scratch_scope(spark):
        handler(spark, args)


def _load_cleaned(spark: SparkSession, export_path: str) -> DataFrame:
    return preparation.clean(
        preparation.cast_numeric_columns(read_export(spark, export_path))
    )


def _output_result(title: str, result_df: DataFrame, args: argparse.Namespace) -> None:
    if args.output is None:
        report(title, result_df, args.rows)
    else:
        StoredTable(result_df.sparkSession, args.output).replace(result_df)
        log.info("%s: stored in %s", title, args.output)
