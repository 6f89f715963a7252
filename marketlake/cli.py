"""Command-line interface. Run ``python -m marketlake``, or pass ``marketlake/__main__.py`` to spark-submit."""

import argparse
import inspect
import logging
import os
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from marketlake import schemas
from marketlake.functions.times import instant
from marketlake.jobs.compact import compact
from marketlake.jobs.crawl import crawl
from marketlake.jobs.database_load import load_into_database
from marketlake.jobs.extract import extract
from marketlake.jobs.hourly import run_hourly
from marketlake.jobs.load import Loader, LoadReport
from marketlake.jobs.repair import repair
from marketlake.operators import audits, rankings
from marketlake.operators.adhoc import run_query
from marketlake.operators.assistant import ChatEndpoint, answer_with_model
from marketlake.operators.ingest import DEFAULT_KEYWORDS
from marketlake.plans.catalogue import discover_queries
from marketlake.session import build_session, checkpoint
from marketlake.sources.feed_downloads import download_feeds
from marketlake.sources.jdbc import Database
from marketlake.sources.lake import Lake, LakeHour
from marketlake.sources.paging import HttpFetcher, PagingConfig, read_pages
from marketlake.sources.warehouse import Warehouse, read_star_schema
from marketlake.streaming import ingestion, markets, news, questions
from marketlake.streaming.runner import arrivals

# Maps each live table to its input schema and the streaming job that maintains it.
LIVE_TABLES = {
    "market-state": (schemas.RAW_MARKETS, markets.keep_market_state),
    "volume-leaderboard": (schemas.RAW_MARKETS, markets.keep_volume_leaderboard),
    "probability-alerts": (
        schemas.FACT_OUTCOME_SNAPSHOT,
        markets.raise_probability_alerts,
    ),
    "stories": (schemas.NEWS_FEEDS, news.keep_stories),
    "news-links": (schemas.NEWS_FEEDS, news.keep_news_links),
    "route-counts": (schemas.QUESTION_LOG, questions.keep_route_counts),
    "conversations": (schemas.QUESTION_LOG, questions.keep_conversations),
}

_OPTIONS = {
    "lake": {"required": True, "help": "location of the raw lake"},
    "warehouse": {"required": True, "help": "location of the warehouse"},
    "namespace": {
        "help": "also declare the warehouse tables in the catalog under this name"
    },
    "markers": {
        "help": "location of the completion markers (default: inside the lake)"
    },
    "keywords": {
        "default": ",".join(DEFAULT_KEYWORDS),
        "help": "comma-separated (default: %(default)s)",
    },
    "now": {
        "type": datetime.fromisoformat,
        "help": "ISO time that windows count back from (default: the clock)",
    },
    "output": {
        "help": "write the result to this new Parquet location instead of showing its first rows"
    },
    "input": {"required": True, "help": "folder in which Parquet files arrive"},
    "checkpoint": {"required": True, "help": "where the stream keeps its progress"},
    "rate": {
        "type": float,
        "default": 5.0,
        "help": "requests per second from all tasks (default: %(default)s)",
    },
    "every": {
        "help": "keep running at intervals such as '1 hour' (default: stop when caught up)"
    },
}


def _current_run_df(spark: SparkSession) -> DataFrame:
    return spark.range(1).select(instant(datetime.now(UTC)).alias("extracted_at"))


def _parse_lake_hour(text: str) -> LakeHour:
    timestamp = datetime.strptime(text, "%Y-%m-%dT%H")
    return LakeHour(timestamp.date().isoformat(), timestamp.hour)


def _database_from_args(args: Namespace) -> Database:
    return Database(
        args.url, dict(option.split("=", 1) for option in args.option), args.connections
    )


def _resolve_page_source(spark: SparkSession, args: Namespace) -> DataFrame | str:
    if args.pages:
        return args.pages
    paging_config = PagingConfig(pause=args.pause, requests_per_second=args.rate)
    return read_pages(_current_run_df(spark), HttpFetcher(args.url), paging_config)


def _write_or_show(result_df: DataFrame, args: Namespace) -> None:
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(100, truncate=False)


def _print_report(report: LoadReport) -> None:
    for hour, row_count in report.items():
        print(f"{hour.date} {hour.hour:02d}:00 loaded from {row_count} raw rows")
    if not report:
        print("no completed hour to load")


def _init(spark: SparkSession, args: Namespace) -> None:
    """Create the warehouse tables if they do not exist."""
    warehouse = Warehouse(spark, args.warehouse, args.namespace).create()
    if args.copy_from:
        warehouse.fill(read_star_schema(spark, args.copy_from))


def _extract(spark: SparkSession, args: Namespace) -> None:
    """Append API records to the raw lake and mark their runs complete."""
    result = extract(
        spark, _resolve_page_source(spark, args), args.lake, args.keywords, args.markers
    )
    print(f"{result.rows_written} rows written to {len(result.hours)} hours")


def _load(spark: SparkSession, args: Namespace) -> None:
    """Merge completed lake hours into the warehouse: all hours, a single hour, or a backfill of missed hours."""
    markers_location = args.markers or Lake(spark, args.lake).markers_location
    loader = Loader(spark, args.lake, markers_location, args.warehouse, args.namespace)
    if args.backfill:
        _print_report(loader.backfill())
    elif args.date is None and args.hour is None:
        _print_report(loader.load_completed())
    else:
        _print_report(loader.load_hour(args.date, args.hour))


def _run(spark: SparkSession, args: Namespace) -> None:
    """Run the extract and load steps. Schedule this job hourly."""
    _print_report(
        run_hourly(
            spark,
            _resolve_page_source(spark, args),
            args.lake,
            args.warehouse,
            args.keywords,
            args.namespace,
        )
    )


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Write a deduplicated copy of the lake."""
    print(f"{compact(spark, args.lake, args.target)} rows written")


def _publish(spark: SparkSession, args: Namespace) -> None:
    """Merge the warehouse, or selected hours of it, into a relational database."""
    star_schema = Warehouse(spark, args.warehouse).read()
    if args.hours:
        _database_from_args(args).publish_hours(star_schema, args.hours)
    else:
        _database_from_args(args).publish(star_schema)


def _load_database(spark: SparkSession, args: Namespace) -> None:
    """Merge completed lake hours directly into a relational database."""
    markers_location = args.markers or Lake(spark, args.lake).markers_location
    for name, counts in load_into_database(
        spark, args.lake, markers_location, args.hours, _database_from_args(args)
    ).items():
        print(f"{name}: {counts.inserted} inserted, {counts.updated} updated")


def _crawl(spark: SparkSession, args: Namespace) -> None:
    """Extract from the endpoint, inferring types for new columns. If a page fails, exit without writing to the lake."""
    run = crawl(
        _current_run_df(spark),
        HttpFetcher(args.url),
        args.lake,
        args.keywords,
        args.rate,
    ).first()
    if run.error:
        raise SystemExit(run.error)
    print(f"{run.records} records read from {run.pages} pages")


def _repair(spark: SparkSession, args: Namespace) -> None:
    """Restore missing warehouse rows from the market facts, and quarantine the remaining orphan rows."""
    for name, changes_df in repair(
        Warehouse(spark, args.warehouse, args.namespace), args.quarantine
    ).items():
        print(
            f"{name}: {dict(sorted(changes_df.groupBy('action').count().collect())) or 'unchanged'}"
        )


def _report(spark: SparkSession, args: Namespace) -> None:
    """Print the seven standard rankings."""
    ranked_df = rankings.ranked_report(
        rankings.compute_all_rankings(Warehouse(spark, args.warehouse).read(), args.now)
    )
    for row in ranked_df.orderBy("report", "rank").collect():
        print(f"\n{row.report}\n{row.line}" if row["rank"] == 1 else row.line)


def _sql(spark: SparkSession, args: Namespace) -> None:
    """Run one read-only query over the warehouse tables."""
    _write_or_show(run_query(Warehouse(spark, args.warehouse).read(), args.text), args)


def _audit(spark: SparkSession, args: Namespace) -> None:
    """Check the warehouse's key constraints, and exit with an error on any violation."""
    star_schema = Warehouse(spark, args.warehouse).read()
    audit_dfs = [
        checkpoint(
            audits.audit_keys({"stored": star_schema}).filter(
                "null_key_rows + duplicate_keys > 0"
            )
        ),
        checkpoint(audits.audit_foreign_keys(star_schema)),
    ]
    violation_dfs = [df for df in audit_dfs if not df.isEmpty()]
    for df in violation_dfs:
        df.show(truncate=False)
    if violation_dfs:
        raise SystemExit("the warehouse has broken keys")
    print("all keys are sound")


def _fetch_news(spark: SparkSession, args: Namespace) -> None:
    """Download RSS feeds and append them to the feeds table."""
    download_feeds(
        spark.createDataFrame(args.outlet, "source string, url string")
    ).write.parquet(args.feeds, "append")


def _answer(spark: SparkSession, args: Namespace) -> None:
    """Generate natural-language answers for a log of chat questions."""
    questions_df = spark.read.schema(schemas.QUESTION_LOG).parquet(args.questions)
    feeds_df = spark.read.schema(schemas.NEWS_FEEDS).parquet(*args.feeds)
    model = (
        ChatEndpoint(*args.model, api_key=os.environ.get("MARKETLAKE_MODEL_KEY"))
        if args.model
        else None
    )
    star_schema = Warehouse(spark, args.warehouse).read()
    _write_or_show(
        answer_with_model(
            questions_df, star_schema, feeds_df, model, args.now, args.evidence
        ),
        args,
    )


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query over a directory of Parquet tables."""
    _write_or_show(discover_queries()[args.name](spark, args.data_dir), args)


def _stream_pages(spark: SparkSession, args: Namespace) -> None:
    """Stream arriving API pages into the lake."""
    pages_df = arrivals(spark, args.input, schemas.API_PAGES)
    ingestion.ingest_pages(
        pages_df, args.checkpoint, args.lake, args.keywords, args.every
    ).awaitTermination()


def _stream_markers(spark: SparkSession, args: Namespace) -> None:
    """Stream lake hours into the warehouse as their markers arrive."""
    lake = Lake(spark, args.lake)
    warehouse = Warehouse(spark, args.warehouse, args.namespace)
    markers_df = arrivals(
        spark, args.markers or lake.markers_location, schemas.LAKE_MARKERS
    )
    ingestion.load_marked_hours(
        markers_df, args.checkpoint, lake, warehouse, args.every
    ).awaitTermination()


def _stream_live_table(spark: SparkSession, args: Namespace) -> None:
    """Update a live table from a stream of input files."""
    schema, job = LIVE_TABLES[args.table]
    options = {"every": args.every}
    if args.max_delay:
        if "max_delay" not in inspect.signature(job).parameters:
            raise SystemExit(
                f"{args.table} has no state that grows with time and takes no --max-delay"
            )
        options["max_delay"] = args.max_delay
    if job is news.keep_news_links:
        star_schema = Warehouse(spark, args.warehouse).read()
        options |= {
            "dim_market": star_schema.dim_market,
            "facts": star_schema.fact_market_snapshot,
        }
    job(
        arrivals(spark, args.input, schema), args.checkpoint, args.location, **options
    ).awaitTermination()


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="marketlake", description="Prediction-market snapshots on Apache Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *options: str
    ) -> argparse.ArgumentParser:
        sub = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        sub.set_defaults(handler=handler)
        for option in options:
            sub.add_argument(f"--{option}", **_OPTIONS[option])
        return sub

    sub = add_command("init", _init, "warehouse", "namespace")
    sub.add_argument(
        "--copy-from",
        help="folder with Parquet exports of the four tables to start from",
    )

    for sub in (
        add_command("extract", _extract, "lake", "keywords", "markers", "rate"),
        add_command("run", _run, "lake", "warehouse", "keywords", "namespace", "rate"),
    ):
        source_group = sub.add_mutually_exclusive_group(required=True)
        source_group.add_argument(
            "--pages", help="Parquet location of stored API responses"
        )
        source_group.add_argument(
            "--url", help="address of the paginated endpoint to read now"
        )
        sub.add_argument(
            "--pause",
            type=float,
            default=PagingConfig.pause,
            help="seconds to wait after each request",
        )

    sub = add_command("load", _load, "lake", "warehouse", "markers", "namespace")
    mode_group = sub.add_mutually_exclusive_group()
    mode_group.add_argument(
        "--backfill",
        action="store_true",
        help="load only the hours that the warehouse missed",
    )
    mode_group.add_argument(
        "--date", help="with --hour: load only this hour of this UTC date"
    )
    sub.add_argument("--hour", type=int)

    add_command("compact", _compact, "lake").add_argument(
        "--target", required=True, help="location of the new lake"
    )

    for sub in (
        add_command("publish", _publish, "warehouse"),
        add_command("load-database", _load_database, "lake", "markers"),
    ):
        sub.add_argument("--url", required=True, help="JDBC address")
        sub.add_argument(
            "--option",
            action="append",
            default=[],
            metavar="NAME=VALUE",
            help="a Spark JDBC option",
        )
        sub.add_argument("--connections", type=int, default=Database.connections)
        sub.add_argument(
            "--hours",
            nargs="+",
            type=_parse_lake_hour,
            help="UTC hours such as 2026-03-01T05 (default: all)",
        )

    sub = add_command("crawl", _crawl, "lake", "keywords", "rate")
    sub.add_argument("--url", required=True, help="address of the paginated endpoint")
    sub = add_command("repair", _repair, "warehouse", "namespace")
    sub.add_argument(
        "--quarantine", required=True, help="where rows without a parent are moved"
    )

    add_command("report", _report, "warehouse", "now")
    add_command("sql", _sql, "warehouse", "output").add_argument(
        "text", help="a Spark SQL query"
    )

    add_command("audit", _audit, "warehouse")

    sub = add_command("fetch-news", _fetch_news)
    sub.add_argument(
        "--feeds", required=True, help="Parquet location of the fetched feeds"
    )
    sub.add_argument(
        "--outlet", nargs=2, action="append", required=True, metavar=("SOURCE", "URL")
    )

    sub = add_command("answer", _answer, "warehouse", "now", "output")
    sub.add_argument(
        "--questions", required=True, help="Parquet location of the question log"
    )
    sub.add_argument(
        "--feeds", nargs="*", default=[], help="Parquet locations of fetched news feeds"
    )
    sub.add_argument(
        "--model",
        nargs=2,
        metavar=("URL", "NAME"),
        help="a chat model to write queries and answers",
    )
    sub.add_argument(
        "--evidence",
        help="new location in which to keep the query and all rows behind each answer",
    )

    sub = add_command("query", _query, "output")
    sub.add_argument(
        "name",
        choices=sorted(discover_queries()),
        metavar="name",
        help="one of: %(choices)s",
    )
    sub.add_argument("data_dir", help="folder that holds the tables as <name>.parquet")

    add_command(
        "follow-pages",
        _stream_pages,
        "input",
        "lake",
        "checkpoint",
        "keywords",
        "every",
    )
    add_command(
        "follow-markers",
        _stream_markers,
        "lake",
        "warehouse",
        "checkpoint",
        "markers",
        "namespace",
        "every",
    )
    sub = add_command("keep", _stream_live_table, "input", "checkpoint", "every")
    sub.add_argument("table", choices=LIVE_TABLES)
    sub.add_argument("location", help="where the table is kept")
    sub.add_argument("--warehouse", help="for news-links: location of the warehouse")
    sub.add_argument(
        "--max-delay",
        help="forget state older than this, such as '7 days' (default: keep it all)",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(level=logging.WARNING)
    args.handler(SparkSession.getActiveSession() or build_session(), args)
