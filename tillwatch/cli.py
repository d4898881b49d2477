"""Command-line interface for routine warehouse jobs and predefined queries."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException

from tillwatch import schemas
from tillwatch.forensics import diagnostics, reports
from tillwatch.forensics.publish import publish
from tillwatch.medallion import loader
from tillwatch.medallion.rules import Watchlists
from tillwatch.model.classifier import train
from tillwatch.model.dataset import split_gold
from tillwatch.model.evaluation import build_training_report
from tillwatch.plans.catalog import QUERIES, requires_warehouse
from tillwatch.session import build_session
from tillwatch.sources.deliveries import READ_OPTIONS, read_raw_files
from tillwatch.sources.folders import write_parquet
from tillwatch.sources.warehouse import Warehouse

_DAILY_REPORTS = (
    diagnostics.score_distribution,
    reports.decisions_by_label,
    reports.risk_bands,
    diagnostics.threshold_sweep,
    reports.signal_counts,
    reports.management_summary,
    reports.dashboard,
)
_MAX_PRINTED_ROWS = 1_000


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    try:
        options.run(options)
    except FileNotFoundError as not_found_error:
        raise SystemExit(str(not_found_error)) from None
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        raise SystemExit(
            f"there is nothing at {error.getMessageParameters()['path']}"
        ) from None


def _load(options: argparse.Namespace) -> None:
    """Ingest raw records, then append to or rebuild the silver and gold tables."""
    spark = build_session()
    warehouse = Warehouse(spark, options.warehouse)
    raw_df = (
        read_raw_files(spark, options.records, options.format)
        if options.records
        else warehouse.raw.no_rows()
    )
    watchlists = Watchlists(
        spark.read.schema(schemas.WATCHLISTS).parquet(options.watchlists)
    )
    written_df = loader.run(raw_df, watchlists, warehouse, options.reset)
    print(f"{written_df.count()} gold rows written")


def _train(options: argparse.Namespace) -> None:
    """Train the classifier on the gold table, holding out the last 15 days, and save the model."""
    warehouse = Warehouse(build_session(), options.warehouse)
    split = split_gold(warehouse.gold.read())
    build_training_report(
        train(split).save(warehouse.spark, warehouse.model_path), split
    ).show(truncate=False)


def _publish(options: argparse.Namespace) -> None:
    """Publish scores and decisions for the last 15 days of the gold table and print the daily reports."""
    warehouse = Warehouse(build_session(), options.warehouse)
    published_df = publish(warehouse)
    if options.view:
        warehouse.published.expose_as(options.view)
    for build_report in _DAILY_REPORTS:
        report_df = build_report(published_df)
        report_df.orderBy(report_df.columns).show(_MAX_PRINTED_ROWS, truncate=False)


def _register_tables(options: argparse.Namespace) -> None:
    """Register catalog views for the silver, gold and published tables; later runs keep them up to date."""
    print(
        *Warehouse(build_session(), options.warehouse).expose(options.prefix).values(),
        sep="\n",
    )


def _list_superseded_dirs(options: argparse.Namespace) -> None:
    """List the directories that the raw, silver, gold and published tables no longer reference."""
    warehouse = Warehouse(build_session(), options.warehouse)
    for table in (warehouse.raw, warehouse.silver, warehouse.gold, warehouse.published):
        for directory in table.superseded_folders():
            print(directory)


def _run_query(options: argparse.Namespace) -> None:
    """Run a predefined query on a directory of input tables."""
    if options.name not in QUERIES:
        raise SystemExit(
            f"there is no query {options.name!r}; `tillwatch list` shows them all"
        )
    if options.warehouse and not requires_warehouse(options.name):
        raise SystemExit(f"{options.name} stores nothing, so it takes no --warehouse")
    query_kwargs = {"warehouse": options.warehouse} if options.warehouse else {}
    result_df = QUERIES[options.name](build_session(), options.data, **query_kwargs)
    if options.output:
        write_parquet(result_df, options.output)
    else:
        result_df.show(truncate=40)


def _list_queries(options: argparse.Namespace) -> None:
    """List the predefined queries and their descriptions."""
    for name, query in QUERIES.items():
        print(f"{name:33} {inspect.getdoc(query)}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillwatch",
        description="Card-transaction fraud analytics on Apache Spark.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable[[argparse.Namespace], None]
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    load_parser = add_command("load", _load)
    load_parser.add_argument(
        "--records",
        help="file or folder of raw records; leave it out to finish a stopped run",
    )
    load_parser.add_argument("--format", choices=READ_OPTIONS, default="parquet")
    load_parser.add_argument(
        "--watchlists", required=True, help="Parquet table of kind and listed_value"
    )
    load_parser.add_argument(
        "--reset", action="store_true", help="replace the tables instead of appending"
    )
    train_parser = add_command("train", _train)
    publish_parser = add_command("publish", _publish)
    publish_parser.add_argument(
        "--view", help="catalog view to point at the published table"
    )
    expose_parser = add_command("expose", _register_tables)
    expose_parser.add_argument(
        "--prefix",
        default="tillwatch_",
        help="what stands before silver, gold and published",
    )
    for job_parser in (
        load_parser,
        train_parser,
        publish_parser,
        expose_parser,
        add_command("superseded", _list_superseded_dirs),
    ):
        job_parser.add_argument(
            "--warehouse",
            required=True,
            help="folder of the stored tables and the model",
        )

    query_parser = add_command("query", _run_query)
    query_parser.add_argument("name")
    query_parser.add_argument(
        "--data", required=True, help="folder of the input tables"
    )
    query_parser.add_argument(
        "--warehouse", help="folder for what the query stores; a new one by default"
    )
    query_parser.add_argument(
        "--output",
        help="new folder for the result as Parquet; without it, some rows are shown",
    )
    add_command("list", _list_queries)
    return parser
