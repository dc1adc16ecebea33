"""Write requested reports to the archive and render each as a document."""

from pyspark.sql import DataFrame

from tillbook.operators.joins import broadcast_if_small, lookup_join
from tillbook.operators.shaping import stack
from tillbook.reports.layout import REPORT_PARTITION_COLUMNS
from tillbook.reports.markup import CATALOG_ROOT
from tillbook.reports.printing import (
    PRINTED_COLUMNS,
    as_printed,
    print_documents,
    printed_rows,
)
from tillbook.reports.proofreading import shown_products
from tillbook.reports.queue import ReportQueue
from tillbook.reports.requests import (
    REPORT_KINDS,
    SALES,
    filed,
    filter_by_kind,
    with_labels,
)
from tillbook.session import configured
from tillbook.workspace import checkpoint, discarding_checkpoints

# Without this, Spark keeps a completed step's shuffle files until the driver runs garbage collection.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def render_requested_reports(
    queue: ReportQueue,
    company: str,
    picture_root: str = CATALOG_ROOT,
    picture_folder: str | None = None,
) -> DataFrame:
    """Regenerate all requested reports, write a document for each and return their `printed_rows`."""
    archive = queue.archive
    archived_request_ids = filed(queue.run(refile=True)).select("request_id")
    requests = checkpoint(
        with_labels(queue.tables.report_requests).join(
            archived_request_ids, "request_id", "left_semi"
        )
    )
    kinds = [kind for kind in REPORT_KINDS if archive.reports(kind).exists()]
    report_dfs = [
        printed_rows(kind, archive.reports(kind).read(), filter_by_kind(requests, kind))
        for kind in kinds
    ]
    rows = stack(archive.spark.createDataFrame([], PRINTED_COLUMNS), *report_dfs)
    print_documents(rows, archive, company, picture_root, picture_folder)
    return as_printed(rows, picture_root)


def render_sales_reports_with_pictures(
    queue: ReportQueue,
    company: str,
    picture_folder: str,
    picture_root: str = CATALOG_ROOT,
) -> DataFrame:
    """Regenerate the requested sales reports and render them with embedded images from `picture_folder`.

    Returns each request's `shown_products`, parsed from its rendered document. Each step's temporary files are
    deleted before the next step starts, to free disk space for the documents.
    """
    spark = queue.archive.spark
    requests = filed(queue.decide(SALES))
    with configured(spark, _SHUFFLE_CLEANUP_CONF):
        with discarding_checkpoints(spark):
            report_table = queue.file(SALES, requests)
        with discarding_checkpoints(spark, keep_last=True):
            rows = printed_rows(SALES, report_table.read(), requests)
            documents = print_documents(
                rows, queue.archive, company, picture_root, picture_folder
            )
    rendered_products = shown_products(documents)
    request_ids = broadcast_if_small(
        requests.select("request_id", *REPORT_PARTITION_COLUMNS)
    )
    return lookup_join(rendered_products, request_ids, REPORT_PARTITION_COLUMNS).select(
        "request_id", *rendered_products.columns
    )
