"""The command line: run the stages, keep tables current, and answer queries."""

import argparse
import inspect
import logging
import signal
import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from starsift.errors import MissingInputError, StarsiftError
from starsift.operators.sql import run_sql
from starsift.plans.cleaning import backfill_year
from starsift.plans.erasure import erase_authors
from starsift.plans.layout import OutputLayout
from starsift.plans.maintenance import ProductPerformance, ReviewTable
from starsift.plans.stages import STAGES, run_stages
from starsift.queries.directory import discover_queries
from starsift.session import build_session
from starsift.sinks.exports import export_csv, export_json_lines
from starsift.sinks.tables import write_table
from starsift.sources.catalog_files import open_metadata
from starsift.sources.stored_reviews import read_clean_table
from starsift.sources.tables import read_parquet
from starsift.storage import filesystem
from starsift.storage.scratch import release_scratch
from starsift.storage.year_table import FILE_BYTES, YearTable
from starsift.streaming.category_trend import CategoryTrend
from starsift.streaming.feed import FeedJob, read_feed_stream
from starsift.streaming.helpful import MostHelpfulList
from starsift.streaming.ingest import LandingIngest
from starsift.streaming.routing import DeliveryRouting
from starsift.streaming.sentiment import DailySentiment
from starsift.streaming.sittings import AuthorSittings

_WRITERS = {"parquet": write_table, "csv": export_csv, "json": export_json_lines}

_MAINTAINED_TABLES = {"reviews": ReviewTable, "product-performance": ProductPerformance}

_FEED_JOBS = {
    "category-trend": CategoryTrend,
    "daily-sentiment": DailySentiment,
    "most-helpful": MostHelpfulList,
    "routing": DeliveryRouting,
    "sittings": AuthorSittings,
}


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Clean reviews, describe and analyze them, and write the findings."""
    options = args.stages, args.metadata, args.rerun, args.by_year, args.keep_undeclared
    ran = run_stages(spark, args.reviews, args.folder, *options)
    print(f"Ran stages {ran}." if ran else "Everything is up to date.")


def _backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild one year of a clean table that is stored by year."""
    sources = [read_parquet(spark, path) for path in args.sources]
    backfill_year(OutputLayout(args.folder).clean_reviews, args.year, *sources)


def _erase(spark: SparkSession, args: argparse.Namespace) -> None:
    """Erase some authors' reviews from a clean table that is stored by year."""
    report, _ = erase_authors(
        read_parquet(spark, args.requests), OutputLayout(args.folder)
    )
    print(f"Erased {report.erased_reviews:,} reviews for {report.requests:,} requests.")


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge the small files of a clean table that is stored by year."""
    table = YearTable(spark, OutputLayout(args.folder).clean_reviews)
    print(f"Rewrote {len(table.compact(args.file_mib * 2**20))} years.")


def _merge(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Merge deliveries into a table of current reviews or of product performance."""
    table = _MAINTAINED_TABLES[args.table](spark, args.folder)
    if args.start_from:
        table.start_from(read_parquet(spark, args.start_from))
    table.merge(read_parquet(spark, args.deliveries))
    return table.read()


def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Clean JSON-lines files as they land."""
    job = LandingIngest(spark, args.folder)
    if args.interval:
        job.start(args.landing, args.interval)
        spark.streams.awaitAnyTermination()
    else:
        job.catch_up(args.landing)


def _create_feed_job(spark: SparkSession, args: argparse.Namespace) -> FeedJob:
    if _FEED_JOBS[args.job] is not CategoryTrend:
        return _FEED_JOBS[args.job](spark, args.folder)
    metadata = open_metadata(spark, args.metadata)
    if metadata is None:
        raise MissingInputError(
            "The category trend needs product metadata; see --metadata"
        )
    return CategoryTrend(spark, args.folder, metadata)


def _follow(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Keep a live view current from the feed files that arrive in a folder."""
    job = _create_feed_job(spark, args)
    if args.interval:
        job.start(read_feed_stream(spark, args.inbox), args.interval).awaitTermination()
    else:
        job.catch_up(args.inbox)
    return job.read()


def _sql(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Answer SQL over the views 'reviews' and, given metadata, 'products'."""
    reviews = read_clean_table(spark, OutputLayout(args.folder).clean_reviews)
    return run_sql(
        reviews, args.statement, metadata=open_metadata(spark, args.metadata)
    )


def _query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a ready-made query on a folder of Parquet tables."""
    return discover_queries()[args.name](spark, args.data)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="starsift", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, if the environment names none"
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(action, *shared: argparse.ArgumentParser) -> argparse.ArgumentParser:
        name = action.__name__.lstrip("_")
        summary = action.__doc__
        added = commands.add_parser(
            name, help=summary, description=summary, parents=shared
        )
        added.set_defaults(action=action)
        return added

    result, catalog, live = (argparse.ArgumentParser(add_help=False) for _ in range(3))
    result.add_argument(
        "--output", help="a new folder for the result; else some rows are shown"
    )
    result.add_argument("--format", choices=_WRITERS, default="parquet")
    catalog.add_argument(
        "--metadata", help="a *.parquet table, metadata file or drop folder"
    )
    live.add_argument(
        "--interval", help="such as '1 minute'; without it, catch up and stop"
    )

    run = command(_run, catalog)
    run.add_argument(
        "reviews", help="a Parquet table, a *.jsonl file or a folder of such files"
    )
    run.add_argument("folder", help="where the stages keep their output")
    run.add_argument(
        "--stages", type=int, nargs="+", choices=STAGES, default=list(STAGES)
    )
    run.add_argument("--rerun", action="store_true", help="redo finished stages too")
    run.add_argument(
        "--by-year", action="store_true", help="store clean reviews by year"
    )
    run.add_argument(
        "--keep-undeclared", action="store_true", help="keep unknown JSON members"
    )

    backfill = command(_backfill)
    backfill.add_argument("folder", help="the output of 'run --by-year'")
    backfill.add_argument("year", type=int)
    backfill.add_argument(
        "sources", nargs="+", help="Parquet tables with all the year's reviews"
    )

    erase = command(_erase)
    erase.add_argument("folder", help="the output of 'run --by-year'")
    erase.add_argument("requests", help="a Parquet table with a user_id column")

    compact = command(_compact)
    compact.add_argument("folder", help="the output of 'run --by-year'")
    compact.add_argument(
        "--file-mib", type=int, default=FILE_BYTES // 2**20, help="wanted size"
    )

    merge = command(_merge, result)
    merge.add_argument("table", choices=_MAINTAINED_TABLES)
    merge.add_argument("deliveries", help="a Parquet table of deliveries")
    merge.add_argument("folder", help="where the table is kept")
    merge.add_argument("--start-from", help="raw reviews that fill a new table first")

    ingest = command(_ingest, live)
    ingest.add_argument("landing", help="where *.jsonl files arrive")
    ingest.add_argument("folder", help="where the job keeps its tables and checkpoints")

    follow = command(_follow, catalog, live, result)
    follow.add_argument("job", choices=_FEED_JOBS)
    follow.add_argument("inbox", help="where Parquet files of deliveries arrive")
    follow.add_argument("folder", help="where the job keeps its tables and checkpoint")

    sql = command(_sql, catalog, result)
    sql.add_argument("folder", help="the output of 'run' or 'ingest'")
    sql.add_argument("statement")

    query = command(_query, result)
    query.add_argument(
        "name", choices=discover_queries(), metavar="name", help="see 'list'"
    )
    query.add_argument(
        "data", help="the folder with raw_reviews.parquet and the other tables"
    )

    commands.add_parser("list", help="List the ready-made queries.").set_defaults(
        action=None
    )
    return parser


def _execute(spark: SparkSession, args: argparse.Namespace) -> None:
    output = getattr(args, "output", None)
    if output and filesystem.exists(spark, output):
        raise StarsiftError(f"{output} exists already; name a new folder")
    result = args.action(spark, args)
    if output:
        _WRITERS[args.format](result, output)
    elif result is not None:
        result.show(truncate=60)


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = _build_parser().parse_args(arguments)
    if args.action is None:
        for name, query in discover_queries().items():
            print(f"{name:34}{inspect.getdoc(query).splitlines()[0]}")
        return 0

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("starsift").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(master=args.master)
    # PySpark's own handler calls into the JVM, which fails while another call is waiting there.
    signal.signal(signal.SIGINT, signal.default_int_handler)
    try:
        _execute(spark, args)
    except KeyboardInterrupt:
        for query in spark.streams.active:
            query.stop()
        spark.sparkContext.cancelAllJobs()
        print("starsift: stopped", file=sys.stderr)
        return 128 + signal.SIGINT
    except StarsiftError as error:
        print(f"starsift: {error}", file=sys.stderr)
        return 1
    finally:
        release_scratch(spark)
    return 0
