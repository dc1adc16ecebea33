"""Command-line interface. Run `python -m tillbook --help` for usage."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tillbook.functions.times import format_day, local_day, timestamp_lit, format_month
from tillbook.plans.catalog import variant_catalog
from tillbook.plans.defaults import COMPANY
from tillbook.plans.directory import all_queries
from tillbook.plans.reports import inventory_report, sales_report
from tillbook.plans.stock import month_ledger
from tillbook.reports.documents import render_requested_reports
from tillbook.reports.layout import REPORT_PARTITION_COLUMNS, INVENTORY_REPORT_NAME
from tillbook.reports.markup import CATALOG_ROOT
from tillbook.reports.printing import pages, print_documents, printed_rows
from tillbook.reports.queue import ReportQueue
from tillbook.reports.requests import (
    INVENTORY,
    REPORT_KINDS,
    MOVEMENT,
    SALES,
    create_movement_request,
)
from tillbook.retail.ledger_months import MonthlyLedgerSummary
from tillbook.retail.search_index import SearchIndex
from tillbook.retail.sessions import get_default_period
from tillbook.session import build_session
from tillbook.settings import SHOP, WAREHOUSE, Period
from tillbook.sources import ingest
from tillbook.sources.answer_files import AnswerFileStore
from tillbook.sources.files import diff_listings
from tillbook.sources.handover import FORMATS, ExportPublisher
from tillbook.sources.loading import load_delivery, load_log
from tillbook.sources.models import ALL_MODELS, SESSIONS
from tillbook.sources.order_buckets import OrderBuckets
from tillbook.sources.picture_folder import list_pictures
from tillbook.sources.prepare import prepare_exports
from tillbook.sources.responses import read_responses
from tillbook.sources.store import Archive
from tillbook.sources.tables import Tables, index_file_times
from tillbook.streaming.feeds import read_feed
from tillbook.streaming.jobs import JOB_INPUT_TABLES
from tillbook.streaming.upkeep import Upkeep
from tillbook.workspace import checkpoint, discarding_checkpoints

_STREAM_JOBS = {job.__name__: job for job in JOB_INPUT_TABLES}
_MODELS = {model.name: model for model in ALL_MODELS}
_LOCATIONS = {"shop": SHOP, "warehouse": WAREHOUSE}


def _run_queue(spark: SparkSession, args: argparse.Namespace) -> None:
    outcomes_df = ReportQueue(
        Tables(spark, args.input, args.companies), Archive(spark, args.output)
    ).run(args.refile)
    outcomes_df.groupBy("outcome", "reason").count().orderBy("outcome", "reason").show(
        truncate=False
    )


def _resolve_period(
    spark: SparkSession, args: argparse.Namespace
) -> tuple[datetime, datetime]:
    """Return the report period, filling missing bounds from exported POS sessions or else saved ERP responses."""
    if args.start and args.end:
        return args.start, args.end
    tables = Tables(spark, args.input, args.companies)
    sessions_df = tables.if_present("pos_sessions")
    responses_df = tables.if_present("erp_responses")
    if responses_df is not None and (sessions_df is None or sessions_df.isEmpty()):
        sessions_df = ingest.ingest_current_records(responses_df, SESSIONS)
    default_period = get_default_period(
        tables.pos_sessions if sessions_df is None else sessions_df, args.now
    ).first()
    return (
        args.start or default_period.start_local,
        args.end or default_period.end_local,
    )


def _resolve_image_paths(args: argparse.Namespace) -> tuple[str, str | None]:
    """Return the base path for image links and the directory of images to embed, if any."""
    return args.pictures or args.embed or CATALOG_ROOT, args.embed


def _print_requested(spark: SparkSession, args: argparse.Namespace) -> None:
    queue = ReportQueue(
        Tables(spark, args.input, args.companies), Archive(spark, args.output)
    )
    rendered_df = render_requested_reports(
        queue, args.company, *_resolve_image_paths(args)
    )
    print(
        f"printed {rendered_df.select(*REPORT_PARTITION_COLUMNS).distinct().count()} documents to {args.output}/printed"
    )


def _render_and_show_path(
    spark: SparkSession, args: argparse.Namespace, rows_df: DataFrame
) -> None:
    documents_df = print_documents(
        rows_df, Archive(spark, args.output), args.company, *_resolve_image_paths(args)
    )
    rows_df.orderBy("section_no", "row_no").select("title", "cells").show(truncate=100)
    for document in documents_df.take(1):
        print(f"printed to {document.path}")


def _file_sales(spark: SparkSession, args: argparse.Namespace) -> None:
    report_df = sales_report(
        spark, args.input, *_resolve_period(spark, args), args.output, args.companies
    )
    _render_and_show_path(spark, args, printed_rows(SALES, report_df))


def _file_inventory(spark: SparkSession, args: argparse.Namespace) -> None:
    locations = [_LOCATIONS[name] for name in args.locations]
    report_df = inventory_report(
        spark,
        args.input,
        args.now,
        args.output,
        args.categories,
        locations,
        args.companies,
    )
    today = local_day(timestamp_lit(args.now))
    label_columns = {
        "month": format_month(today),
        "report": lit(INVENTORY_REPORT_NAME),
        "period": format_day(today),
    }
    _render_and_show_path(
        spark, args, printed_rows(INVENTORY, report_df.withColumns(label_columns))
    )


def _file_movement(spark: SparkSession, args: argparse.Namespace) -> None:
    location = _LOCATIONS.get(args.location, args.location)
    start, end = _resolve_period(spark, args)
    tables = Tables(spark, args.input, args.companies, Period.since(start.date()))
    tables.report_requests = create_movement_request(
        spark, args.product, location, start, end, args.now
    )
    queue = ReportQueue(tables, Archive(spark, args.output))
    request = (outcomes_df := queue.decide(MOVEMENT)).first()
    if request.outcome != "filed":
        reason = (
            "no moves in those days, the last not counted"
            if request.status == "ok"
            else request.status
        )
        raise SystemExit(f"nothing to report for {args.product!r}: {reason}")
    _render_and_show_path(
        spark,
        args,
        printed_rows(MOVEMENT, queue.file(MOVEMENT, outcomes_df).read(), outcomes_df),
    )


def _print_report(spark: SparkSession, args: argparse.Namespace) -> None:
    archived_df = Archive(spark, args.input).reports(args.kind).read()
    report_df = archived_df.where(
        (archived_df["month"] == args.month) & (archived_df["report"] == args.report)
    )
    if report_df.isEmpty():
        raise SystemExit(
            f"no {args.kind} report is filed as {args.report!r} under {args.month!r}"
        )
    sorted_pages_df = pages(
        args.kind, report_df, args.pictures or CATALOG_ROOT, args.company
    ).orderBy("section_no", "page_no")
    sorted_pages_df.select("html").write.text(args.output)


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    delivery_tables = Tables(spark, args.input)
    archive = Archive(spark, args.output)
    load_delivery(delivery_tables, args.delivery, archive)
    if (monthly_summary := MonthlyLedgerSummary(archive)).table.exists():
        monthly_summary.refresh(
            Tables(spark, args.output).stock_moves, delivery=delivery_tables.stock_moves
        )
    if (bucketed_store := OrderBuckets(archive)).exists():
        bucketed_store.add(delivery_tables)
    load_log(archive).read().where(col("delivery") == args.delivery).orderBy(
        "table_name", "month"
    ).show(100)


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    query: Callable[..., DataFrame] = all_queries()[args.name]
    output_kwargs = (
        {"out_dir": args.output}
        if "out_dir" in inspect.signature(query).parameters
        else {}
    )
    result_df = query(spark, args.input, **output_kwargs)
    if args.output:
        export = ExportPublisher(spark, f"{args.output}/handover/{args.name}").publish(
            result_df, formats=[args.format]
        )
        print(f"written to {export.folder}/{args.format}")
    else:
        result_df.show(truncate=40)


def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    # Checkpoint to Parquet so responses can be filtered by model without reparsing all the JSON lines.
    responses_df = checkpoint(read_responses(spark, args.input))
    archive = Archive(spark, args.output)
    for model in ALL_MODELS:
        row_count = ingest.store(responses_df, model, archive).read().count()
        print(
            f"{model.table}: {row_count} rows, {archive.quarantine(model.table).read().count()} set aside"
        )


def _load_answers(spark: SparkSession, args: argparse.Namespace) -> None:
    files_df = (
        AnswerFileStore(Archive(spark, args.output), _MODELS[args.model])
        .load(args.input)
        .files.read()
    )
    files_df.groupBy("status").agg(
        count("*").alias("files"), F.sum("record_count").alias("records")
    ).show()


def _write_ledger(spark: SparkSession, args: argparse.Namespace) -> None:
    ledger_df = month_ledger(spark, args.input, args.month, args.output)
    export = ExportPublisher(
        spark, f"{args.output}/handover/ledger_{args.month:%Y_%m}"
    ).publish(ledger_df, formats=[args.format])
    print(f"written to {export.folder}/{args.format}")


def _search(spark: SparkSession, args: argparse.Namespace) -> None:
    index = SearchIndex(Archive(spark, args.output))
    if args.refresh or not index.exists():
        index.refresh(variant_catalog(spark, args.input))
    index.search(args.texts).orderBy("search_text", "product", "product_id").show(
        args.rows, truncate=100
    )


def _index_files(spark: SparkSession, args: argparse.Namespace) -> None:
    for time_index in index_file_times(spark, args.input):
        print(f"{time_index.folder}: {time_index.table.read().count()} files")


def _bucket(spark: SparkSession, args: argparse.Namespace) -> None:
    bucketed_store = OrderBuckets(Archive(spark, args.output))
    tables = Tables(spark, args.input)
    if args.add and bucketed_store.exists():
        print(
            "months written again:",
            ", ".join(f"{month:%Y-%m}" for month in bucketed_store.add(tables))
            or "none",
        )
    else:
        bucketed_store.write(tables, args.buckets)


def _prepare(spark: SparkSession, args: argparse.Namespace) -> None:
    prepare_exports(Tables(spark, args.input), args.output)


def _list_pictures(spark: SparkSession, args: argparse.Namespace) -> None:
    previous_df = Tables(spark, args.since).picture_files if args.since else None
    (current_df := list_pictures(spark, args.input)).write.parquet(
        f"{args.output}/picture_files.parquet"
    )
    if previous_df is not None:
        (changes_df := diff_listings(previous_df, current_df)).write.parquet(
            f"{args.output}/picture_changes.parquet"
        )
        changes_df.groupBy("change").count().orderBy("change").show()


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> None:
    job = _STREAM_JOBS[args.name]
    streams = [
        read_feed(spark, f"{args.input}/{table}", table, args.files_per_batch)
        for table in JOB_INPUT_TABLES[job]
    ]
    job(*streams, Upkeep(Archive(spark, args.output), args.every))
    if args.every:
        spark.streams.awaitAnyTermination()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillbook", description="Retail sales, stock and movement reports."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the ready-made queries")

    def add_command(
        name: str, handler: Callable, summary: str, needs_output: bool = True
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.add_argument("--input", required=True, help="the folder to read from")
        subparser.add_argument(
            "--output", required=needs_output, help="the folder to write to"
        )
        subparser.set_defaults(run=handler)
        return subparser

    queue_parser = add_command(
        "queue", _run_queue, "file every requested report, resuming after a stop"
    )
    queue_parser.add_argument(
        "--refile",
        action="store_true",
        help="also make the filed reports again, with late rows",
    )

    documents_parser = add_command(
        "documents", _print_requested, "file every requested report afresh and print it"
    )
    sales_parser = add_command(
        "sales", _file_sales, "file and print the sales report of one period"
    )
    movement_parser = add_command(
        "movement",
        _file_movement,
        "file and print one product's ledger at one location",
    )
    movement_parser.add_argument("product", help="as in the catalog, like 'LC5 (Red)'")
    movement_parser.add_argument(
        "--location", default="shop", help="shop, warehouse or any location's name"
    )
    inventory_parser = add_command(
        "inventory", _file_inventory, "file and print an inventory list"
    )
    inventory_parser.add_argument(
        "--categories", nargs="+", help="in the order to print them; default: all"
    )
    inventory_parser.add_argument(
        "--locations", nargs="+", choices=_LOCATIONS, default=list(_LOCATIONS)
    )
    print_parser = add_command(
        "print",
        _print_report,
        "write a report filed in <input> as HTML parts to a new folder",
    )
    print_parser.add_argument("kind", choices=REPORT_KINDS)
    print_parser.add_argument("month", help="like 'Mar 24'")
    print_parser.add_argument("report", help="like 'Inventory List'")

    for subparser in (sales_parser, movement_parser):
        subparser.add_argument(
            "--start",
            type=datetime.fromisoformat,
            help="local time; default: the latest session's start",
        )
        subparser.add_argument(
            "--end", type=datetime.fromisoformat, help="local time; default: now"
        )
    now = datetime.now(timezone.utc).replace(tzinfo=None)
    for subparser in (sales_parser, movement_parser, inventory_parser):
        subparser.add_argument(
            "--now",
            type=datetime.fromisoformat,
            default=now,
            help="the UTC time to take as now",
        )
    for subparser in (
        queue_parser,
        documents_parser,
        sales_parser,
        movement_parser,
        inventory_parser,
    ):
        subparser.add_argument(
            "--companies",
            type=int,
            nargs="+",
            help="limit orders, payments and stock to these companies",
        )
    for subparser in (
        documents_parser,
        sales_parser,
        movement_parser,
        inventory_parser,
        print_parser,
    ):
        subparser.add_argument(
            "--company", default=COMPANY, help="the name to head every page with"
        )
        subparser.add_argument(
            "--pictures",
            help="the picture catalog's folder or address, for thumbnails and links",
        )
        subparser.set_defaults(embed=None)
    for subparser in (documents_parser, sales_parser):
        subparser.add_argument(
            "--embed",
            metavar="FOLDER",
            help="put the pictures in this folder inside the documents",
        )

    ledger_parser = add_command(
        "ledger",
        _write_ledger,
        "refresh the stored monthly stock changes and write one month's ledger",
    )
    ledger_parser.add_argument(
        "month", type=lambda text: date.fromisoformat(f"{text}-01"), help="like 2024-03"
    )
    ledger_parser.add_argument("--format", choices=FORMATS, default="csv")
    search_parser = add_command(
        "search",
        _search,
        "search the catalog in the index in <output>, building that if need be",
    )
    search_parser.add_argument("texts", nargs="+", metavar="text")
    search_parser.add_argument(
        "--refresh",
        action="store_true",
        help="first bring the index up to date with the catalog",
    )
    search_parser.add_argument(
        "--rows", type=int, default=50, help="the most matches to show"
    )

    query_parser = add_command(
        "query",
        _run_query,
        "show a ready-made query, or write it given an output",
        needs_output=False,
    )
    query_parser.add_argument(
        "name", choices=all_queries(), metavar="name", help="see `tillbook list`"
    )
    query_parser.add_argument("--format", choices=FORMATS, default="parquet")

    add_command(
        "prepare",
        _prepare,
        "copy the exports to a new folder, without repeats and split by day",
    )
    load_parser = add_command(
        "load",
        _load,
        "add a delivery of till and stock exports to the tables in <output>",
    )
    load_parser.add_argument(
        "delivery",
        type=int,
        help="its number; loading the same delivery again changes nothing",
    )
    add_command(
        "ingest",
        _ingest,
        "turn a folder of saved ERP answers (JSON lines) into typed tables",
    )
    answers_parser = add_command(
        "answers",
        _load_answers,
        "load the new files in a folder of one model's bare JSON answers",
    )
    answers_parser.add_argument("model", choices=_MODELS)
    index_parser = subparsers.add_parser(
        "index",
        help="note each export file's first and last time, so that periods skip it",
    )
    index_parser.add_argument(
        "--input", required=True, help="the folder of exports; the index is kept in it"
    )
    index_parser.set_defaults(run=_index_files)
    bucket_parser = add_command(
        "bucket", _bucket, "store the till tables in <output>, bucketed by order"
    )
    bucket_parser.add_argument(
        "--buckets", type=int, help="for a new copy; default: one per shuffle partition"
    )
    bucket_parser.add_argument(
        "--add",
        action="store_true",
        help="add <input> as a delivery to the copy that is there",
    )
    pictures_parser = add_command(
        "pictures",
        _list_pictures,
        "list a picture tree as a new table <output>/picture_files.parquet",
    )
    pictures_parser.add_argument(
        "--since",
        metavar="EXPORTS",
        help="also write picture_changes.parquet, against that listing",
    )

    stream_parser = add_command(
        "stream",
        _run_stream,
        "keep a live table from the files landing in <input>/<table>/",
    )
    stream_parser.add_argument("name", choices=_STREAM_JOBS)
    stream_parser.add_argument(
        "--every",
        help="keep running at this interval, like '1 minute'; default: catch up and end",
    )
    stream_parser.add_argument(
        "--files-per-batch", type=int, help="the most files to read in one batch"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in all_queries().items():
            print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")
        return
    spark = SparkSession.getActiveSession() or build_session()
    with discarding_checkpoints(spark):
        args.run(spark, args)
