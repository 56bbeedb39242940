"""Command-line interface for scheduled jobs: ``python -m playledger <command> --help``."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from contextlib import nullcontext
from dataclasses import asdict
from datetime import date, timedelta
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from playledger.plans import catch_up, erasure, page_load, recovery, staged_load
from playledger.plans.daily_summary import DailySummary
from playledger.plans.feed_recovery import recover_from_feed
from playledger.rules import DEFAULT_RULES, LoadRules
from playledger.schemas import FEED, STAGED_PLAYS
from playledger.session import build_session
from playledger.sources.catalog import ensure_catalog_tables
from playledger.sources.database import Database, ensure_database_tables
from playledger.sources.inputs import read_stored
from playledger.sources.pages import READ_OPTIONS, read_pages, stream_pages
from playledger.sources.responses import read_responses, stream_responses
from playledger.sources.star import Star, ensure_tables
from playledger.streaming import ingest, views
from playledger.streaming.feed import stream_feed
from playledger.workspace import temporary_workspace

Query = Callable[[SparkSession, str], DataFrame]

_HOUR = timedelta(hours=1)
_QUERY_PACKAGES = (
    "plans",
    "operators",
    "audits",
    "analytics",
    "streaming",
    "sketches",
    "mining",
    "graphs",
    "models",
)
_STAGED_POLICIES = {
    "fail": staged_load.strict_load,
    "skip-listeners": staged_load.strict_load_with_retry,
    "quarantine": staged_load.load_with_quarantine,
}
_FEED_JOBS = {
    "plays": ingest.FeedPlays,
    "alerts": ingest.CapAlerts,
    "sessions": views.LiveSessions,
    "trending": views.TrendingArtists,
    "totals": views.ListenerTotals,
}


def discover_queries() -> dict[str, Query]:
    """Return the public functions of every package's ``queries`` module, keyed by name."""
    modules = [
        import_module(f"playledger.{package}.queries") for package in _QUERY_PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (the process arguments by default) and run the selected command."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("playledger").setLevel(logging.INFO)
    args = _build_parser().parse_args(argv)
    with (
        nullcontext() if args.command is _list else temporary_workspace(build_session())
    ):
        args.command(args)


def _load(args: argparse.Namespace) -> None:
    """Load landed pages into the star schema, optionally filtered to one UTC fetch date."""
    star = _ensure_star_schema(args)
    pages = _read_input_pages(args)
    if args.date:
        report = catch_up.load_date(pages, star, args.date, _build_load_rules(args))
    else:
        report = page_load.run_load(pages, star, _build_load_rules(args))
    print(json.dumps(asdict(report)))


def _load_json(args: argparse.Namespace) -> None:
    """Load raw responses (JSON Lines with listener_id, fetched_at and body) into the star schema."""
    report = page_load.load_responses(
        read_responses(build_session(), args.answers),
        _ensure_star_schema(args),
        _build_load_rules(args),
    )
    print(json.dumps(asdict(report)))


def _load_staged(args: argparse.Namespace) -> None:
    """Load flat staged plays into the star schema, using the selected policy for invalid rows."""
    staged = build_session().read.schema(STAGED_PLAYS).parquet(args.staged)
    _STAGED_POLICIES[args.bad_rows](
        staged, _ensure_star_schema(args), _build_load_rules(args)
    ).show()


def _catch_up(args: argparse.Namespace) -> None:
    """Backfill every date that has pages but no completed load, oldest first."""
    runs = catch_up.catch_up(
        _read_input_pages(args),
        _ensure_star_schema(args),
        _build_load_rules(args),
        args.through,
    )
    runs.orderBy("run_date", ascending=False).show()


def _ingest(args: argparse.Namespace) -> None:
    """Incrementally load new page files, once or continuously."""
    pages = stream_pages(build_session(), args.pages, args.format, args.files_per_batch)
    ingest.ingest_stream(
        pages,
        _ensure_star_schema(args),
        f"{args.tables}/_progress",
        _build_load_rules(args),
        args.every,
    ).awaitTermination()


def _ingest_json(args: argparse.Namespace) -> None:
    """Incrementally load new raw response files, once or continuously."""
    responses = stream_responses(build_session(), args.answers, args.files_per_batch)
    ingest.ingest_responses(
        responses, _ensure_star_schema(args), _build_load_rules(args), args.every
    ).awaitTermination()


def _follow(args: argparse.Namespace) -> None:
    """Update a table from the live feed's Parquet files, once or continuously."""
    spark = build_session()
    job = _FEED_JOBS[args.job](spark, args.tables, _build_load_rules(args))
    job.start(
        stream_feed(spark, args.feed, args.files_per_batch), args.every
    ).awaitTermination()


def _match(args: argparse.Namespace) -> None:
    """Update the table that maps feed plays to the pages containing them, once or continuously."""
    spark = build_session()
    feed = stream_feed(spark, args.feed, args.files_per_batch)
    pages = stream_pages(spark, args.pages, args.format, args.files_per_batch)
    views.PlayCaptures(spark, args.tables, _build_load_rules(args)).start(
        feed, pages, args.every
    ).awaitTermination()


def _recover(args: argparse.Namespace) -> None:
    """Recover plays from rejected pages and stale items, then insert any missing albums and artists."""
    star = _ensure_star_schema(args)
    pages = _read_input_pages(args)
    plays_inserted = recovery.salvage_rejected(
        star, _build_load_rules(args)
    ) + recovery.backfill_plays(pages, star, _build_load_rules(args))
    missing_members = recovery.repair_dimensions(
        pages, star.plays.read(), star, _build_load_rules(args)
    )
    print(
        json.dumps(
            {
                "plays_inserted": plays_inserted,
                "members_repaired": missing_members.filter("repaired").count(),
            }
        )
    )


def _recover_feed(args: argparse.Namespace) -> None:
    """Insert live feed plays that the loads missed, enriched with stored track attributes."""
    lost_plays = recover_from_feed(
        build_session().read.schema(FEED).parquet(args.feed),
        _ensure_star_schema(args),
        _build_load_rules(args),
    )
    print(
        json.dumps(
            {
                "plays_lost": lost_plays.count(),
                "plays_inserted": lost_plays.filter("recovered").count(),
            }
        )
    )


def _summarize(args: argparse.Namespace) -> None:
    """Refresh the summary of plays per date and artist for one load date."""
    plays = _ensure_star_schema(args).plays.read()
    summary = DailySummary(build_session(), args.tables)
    summary.build(plays, before=args.date)
    print(json.dumps({"dates_refreshed": summary.refresh(plays, args.date)}))


def _erase(args: argparse.Namespace) -> None:
    """Erase listeners from the fact table and auxiliary load tables, and list the superseded versions to remove."""
    spark = build_session()
    listeners = spark.read.csv(
        args.listeners, schema="listener_id BIGINT", mode="FAILFAST"
    )
    result = erasure.erase(
        erasure.get_listener_tables(Star(spark, args.tables)), listeners
    )
    print(json.dumps({"folders_to_remove": result.superseded}))


def _compact(args: argparse.Namespace) -> None:
    """Compact the star schema tables into fewer files. Do not run concurrently with a load."""
    print(
        json.dumps(
            {
                name: table.compact()
                for name, table in Star(build_session(), args.tables).tables.items()
            }
        )
    )


def _query(args: argparse.Namespace) -> None:
    """Run a named query on a data directory, and write its result as Parquet or show its first rows."""
    result = discover_queries()[args.name](build_session(), args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=40)


def _list(_: argparse.Namespace) -> None:
    """List the named queries."""
    for name, query in discover_queries().items():
        print(f"{name:30}{inspect.getdoc(query).splitlines()[0]}")


def _read_input_pages(args: argparse.Namespace) -> DataFrame:
    return read_pages(build_session(), args.pages, args.format)


def _ensure_star_schema(args: argparse.Namespace) -> Star:
    spark = build_session()
    history = read_stored(spark, args.history) if args.history else None
    if args.jdbc_url:
        return ensure_database_tables(
            Database(spark, args.jdbc_url), args.tables, history
        )
    if args.schema:
        return ensure_catalog_tables(spark, args.schema, history, args.tables)
    return ensure_tables(spark, args.tables, history)


def _build_load_rules(args: argparse.Namespace) -> LoadRules:
    lookback = args.lookback_hours * _HOUR
    utc_offset = args.utc_offset_hours * _HOUR
    return LoadRules(
        lookback,
        args.cap,
        utc_offset,
        args.artist_name_from,
        args.url_key,
        args.disorder_hours * _HOUR,
    )


def _seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


def _build_parser() -> argparse.ArgumentParser:
    page_options = argparse.ArgumentParser(add_help=False)
    page_options.add_argument(
        "--pages", required=True, help="the folder in which pages land"
    )
    page_options.add_argument("--format", choices=READ_OPTIONS, default="parquet")

    feed_options = argparse.ArgumentParser(add_help=False)
    feed_options.add_argument(
        "--feed", required=True, help="the folder in which the feed lands"
    )

    response_options = argparse.ArgumentParser(add_help=False)
    response_options.add_argument(
        "--answers", required=True, help="the folder in which raw answers land"
    )

    table_options = argparse.ArgumentParser(add_help=False)
    table_options.add_argument(
        "--tables", required=True, help="the folder of the written tables"
    )

    rule_options = argparse.ArgumentParser(add_help=False)
    rule_options.add_argument(
        "--lookback-hours", type=float, default=DEFAULT_RULES.lookback / _HOUR
    )
    rule_options.add_argument(
        "--utc-offset-hours", type=float, default=DEFAULT_RULES.utc_offset / _HOUR
    )
    rule_options.add_argument(
        "--cap",
        type=int,
        default=DEFAULT_RULES.cap,
        help="the most plays that a fetch returns",
    )
    rule_options.add_argument(
        "--artist-name-from",
        choices=("album", "track"),
        default=DEFAULT_RULES.artist_name_from,
    )
    rule_options.add_argument(
        "--url-key",
        default=DEFAULT_RULES.url_key,
        help="the entry of external_urls to store",
    )
    rule_options.add_argument(
        "--disorder-hours", type=float, default=DEFAULT_RULES.disorder / _HOUR
    )

    star_options = argparse.ArgumentParser(
        add_help=False, parents=[table_options, rule_options]
    )
    star_options.add_argument(
        "--history",
        help="a data folder whose stored_* tables fill the tables that are absent",
    )
    star_options.add_argument(
        "--jdbc-url",
        help="keep plays, albums and artists in this database, and only the rest as files",
    )
    star_options.add_argument(
        "--schema",
        help="keep plays, albums and artists in this schema of the SQL catalog",
    )

    stream_options = argparse.ArgumentParser(add_help=False)
    stream_options.add_argument(
        "--every",
        type=_seconds,
        metavar="SECONDS",
        help="keep running, and look for files this often",
    )
    stream_options.add_argument(
        "--files-per-batch", type=int, help="the most files to take in one micro-batch"
    )

    parser = argparse.ArgumentParser(
        prog="playledger", description="Load, audit and analyse listening history."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        return subparser

    load_parser = add_command("load", _load, page_options, star_options)
    load_parser.add_argument(
        "--date", type=date.fromisoformat, help="the logical date, as YYYY-MM-DD"
    )
    add_command("load-json", _load_json, response_options, star_options)
    load_staged_parser = add_command("load-staged", _load_staged, star_options)
    load_staged_parser.add_argument(
        "--staged", required=True, help="the Parquet files of the staged plays"
    )
    load_staged_parser.add_argument(
        "--bad-rows", choices=_STAGED_POLICIES, default="fail"
    )
    backfill_parser = add_command("catch-up", _catch_up, page_options, star_options)
    backfill_parser.add_argument(
        "--through",
        type=date.fromisoformat,
        required=True,
        help="the last date that is complete",
    )
    add_command("ingest", _ingest, page_options, star_options, stream_options)
    add_command(
        "ingest-json", _ingest_json, response_options, star_options, stream_options
    )
    follow_parser = add_command(
        "follow", _follow, feed_options, table_options, rule_options, stream_options
    )
    follow_parser.add_argument("job", choices=_FEED_JOBS)
    add_command(
        "match",
        _match,
        feed_options,
        page_options,
        table_options,
        rule_options,
        stream_options,
    )
    add_command("recover", _recover, page_options, star_options)
    add_command("recover-feed", _recover_feed, feed_options, star_options)
    summarize_parser = add_command("summarize", _summarize, star_options)
    summarize_parser.add_argument(
        "--date",
        type=date.fromisoformat,
        required=True,
        help="the load date, in wall time",
    )
    erase_parser = add_command("erase", _erase, table_options)
    erase_parser.add_argument(
        "--listeners", required=True, help="text files with one listener id per line"
    )
    add_command("compact", _compact, table_options)
    query_parser = add_command("query", _query)
    query_parser.add_argument("name", choices=discover_queries(), metavar="name")
    query_parser.add_argument(
        "--data", required=True, help="the folder that holds the input tables"
    )
    query_parser.add_argument(
        "--output", help="a folder, not there yet, for the result"
    )
    add_command("list", _list)
    return parser
