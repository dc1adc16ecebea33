"""Shared report layout: partition columns, report names, headings and titled sections of cells."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    lit,
    posexplode_outer,
    sequence,
    size,
    when,
)

from tillbook.functions.times import format_day, heading_text
from tillbook.operators.shaping import stack

# Writing a report overwrites any existing report with the same month and name.
REPORT_PARTITION_COLUMNS = ["month", "report"]
INVENTORY_REPORT_NAME = "Inventory List"


def format_sales_report_name(start: Column, end: Column) -> Column:
    """Format a sales report name, e.g. `01 Mar 24 - 30 Nov 24`."""
    return concat(format_day(start), lit(" - "), format_day(end))


def format_movement_report_name(product: Column, start: Column, end: Column) -> Column:
    """Format a movement report name, e.g. `LC5 (Red) Movement (01 Mar 24 - 30 Nov 24)`."""
    return concat(
        product, lit(" Movement ("), format_sales_report_name(start, end), lit(")")
    )


def format_period_heading(start: Column, end: Column) -> Column:
    """Format a period in local time, e.g. `01 Mar 24_09-00 AM - 30 Nov 24_06-00 PM`."""
    return concat(heading_text(start), lit(" - "), heading_text(end))


@dataclass(frozen=True)
class Section:
    """A titled report table whose rows have a `row_no`.

    `texts` maps each column heading to its text expression. `picture` is placed in the last cell of each row.
    """

    title: str
    rows: DataFrame
    texts: Mapping[str, Column]
    picture: Column | None = None


def assemble_sections(
    sections: Sequence[Section], reports: DataFrame | None = None
) -> DataFrame:
    """Union sections with different schemas into one DataFrame with a row per cell.

    Every section, even an empty one, also gets a title row with `row_no` and `col_no` set to 0. To assemble
    multiple reports at once, pass their keys as `reports`; each section's rows must include those key columns.
    """
    if reports is None:
        reports = sections[0].rows.sparkSession.range(1).select()
    section_keys = [*reports.columns, "section_no"]
    section_dfs = [
        section.rows.select(
            *reports.columns,
            lit(section_no).alias("section_no"),
            col("row_no").cast("bigint"),
            array(*section.texts.values()).alias("texts"),
            (lit(None) if section.picture is None else section.picture)
            .cast("string")
            .alias("picture"),
        )
        for section_no, section in enumerate(sections, start=1)
    ]
    col_index = col("index")
    section_index = col("section_no") - 1
    headings = array(*(lit(list(section.texts)) for section in sections))
    # `texts` is never empty. Without `outer`, Spark would format every row twice, once just to check for that.
    cells = (
        stack(*section_dfs)
        .select(
            *section_keys,
            "row_no",
            "picture",
            posexplode_outer("texts").alias("index", "text"),
        )
        .select(
            *section_keys,
            "row_no",
            (col_index + 1).alias("col_no"),
            headings[section_index][col_index].alias("heading"),
            coalesce("text", lit("")).alias("text"),
            when(col_index + 1 == size(headings[section_index]), col("picture")).alias(
                "picture"
            ),
        )
    )
    title_rows = reports.withColumn(
        "section_no", explode(sequence(lit(1), lit(len(sections))))
    )
    title = lit([section.title for section in sections])[section_index]
    return stack(
        cells, title_rows.withColumns({"row_no": lit(0), "col_no": lit(0)})
    ).select(
        *section_keys,
        title.alias("title"),
        "row_no",
        "col_no",
        "heading",
        "text",
        "picture",
    )
