"""Queries on current stock levels and stock moves."""

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillbook.functions.packs import PackStyle, split_into_packs
from tillbook.functions.times import timestamp_lit
from tillbook.plans.catalog import variant_catalog
from tillbook.plans.defaults import NOW, SEASON, YEAR, open_archive
from tillbook.retail import catalog, ledger, stock, stock_analysis
from tillbook.retail.ledger_months import MonthlyLedgerSummary, expand_to_full_months
from tillbook.settings import PACK_RULES, SHOP, WAREHOUSE, PackRule, Period
from tillbook.sources.tables import Tables


def _convert_stock_to_packs(
    quants: DataFrame, rules: Sequence[PackRule], style: PackStyle
) -> DataFrame:
    packs, remainder, qty_text = split_into_packs(
        col("quantity"), col("category"), col("uom"), rules, style
    )
    return quants.select(
        "quant_id",
        packs.alias("packs"),
        remainder.alias("rest"),
        qty_text.alias("qty_text"),
    )


def pack_text_short(
    spark: SparkSession, data_dir: str, rules: Sequence[PackRule] = PACK_RULES
) -> DataFrame:
    """Convert each stock quantity to packs, using the short unit names shown in reports."""
    return _convert_stock_to_packs(Tables(spark, data_dir).stock_quants, rules, "short")


def pack_text_long(
    spark: SparkSession, data_dir: str, rules: Sequence[PackRule] = PACK_RULES
) -> DataFrame:
    """Convert each stock quantity, including negative ones, to packs using long unit names."""
    return _convert_stock_to_packs(Tables(spark, data_dir).stock_quants, rules, "long")


def stock_on_hand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per variant with its shop, warehouse and total stock, summed across lots."""
    return stock.on_hand(
        variant_catalog(spark, data_dir), Tables(spark, data_dir).stock_quants
    )


def inventory_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare stock joined on label with stock joined on product ID to expose missed or incorrect label matches."""
    return stock.compare_stock_by_label_and_id(
        variant_catalog(spark, data_dir), Tables(spark, data_dir).stock_quants
    )


def stock_count_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all stock at internal locations, numbered in stock count order."""
    return stock.build_count_sheet(Tables(spark, data_dir).stock_quants)


def stock_valuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute stock value at cost and at list price by location and category, with subtotals."""
    tables = Tables(spark, data_dir)
    return stock.compute_valuation(tables.stock_quants, tables.product_variants)


def done_moves_in_period(
    spark: SparkSession, data_dir: str, period: Period = SEASON
) -> DataFrame:
    """Return the journal of completed stock moves in a period, numbered chronologically."""
    return ledger.build_move_journal(
        Tables(spark, data_dir, period=period).stock_moves, period
    )


def stock_ledger(
    spark: SparkSession,
    data_dir: str,
    start: date = SEASON.start.date(),
    end: date = SEASON.end.date(),
    locations: Sequence[str] = (SHOP, WAREHOUSE),
    products: Sequence[int] | None = None,
) -> DataFrame:
    """Return quantities in and out per product and location, with balances computed backwards from current stock."""
    tables = Tables(spark, data_dir, period=start and Period.since(start))
    return ledger.stock_ledger(
        tables.stock_moves,
        tables.stock_quants,
        start,
        end,
        locations=locations,
        products=products,
    )


def refresh_ledger_months(
    spark: SparkSession,
    data_dir: str,
    first_run_at: datetime = datetime(2024, 10, 5),
    out_dir: str | None = None,
) -> DataFrame:
    """Return monthly net changes and closing balances after an initial load and an incremental refresh."""
    tables = Tables(spark, data_dir)
    monthly_summary = MonthlyLedgerSummary(open_archive(spark, out_dir))
    if not monthly_summary.table.exists():
        monthly_summary.refresh(
            tables.stock_moves.where(col("synced_at") < timestamp_lit(first_run_at))
        )
    monthly_summary.refresh(tables.stock_moves, arrived_since=first_run_at)
    return monthly_summary.closings(tables.stock_quants)


def month_ledger(
    spark: SparkSession,
    data_dir: str,
    month: date = SEASON.start.date(),
    out_dir: str | None = None,
) -> DataFrame:
    """Refresh the stored monthly summary, then build one month's ledger from the summary and that month's moves."""
    tables = Tables(spark, data_dir)
    monthly_summary = MonthlyLedgerSummary(open_archive(spark, out_dir))
    monthly_summary.refresh_from(tables)
    period = expand_to_full_months(month, month)
    month_moves = Tables(spark, data_dir, period=period).stock_moves
    return monthly_summary.ledger(
        month_moves, tables.stock_quants, period.start.date(), period.end.date()
    )


def stock_ledger_netted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full ledger for all internal locations, with lots summed and same-location moves netted."""
    tables = Tables(spark, data_dir)
    return ledger.build_netted_ledger(tables.stock_moves, tables.stock_quants)


def month_end_stock(spark: SparkSession, data_dir: str, year: int = YEAR) -> DataFrame:
    """Compute opening stock, receipts, issues and closing stock per product, location and month."""
    tables = Tables(spark, data_dir)
    return stock_analysis.compute_month_end_stock(
        tables.stock_moves, tables.stock_quants, year
    )


def stock_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products and locations whose current stock does not match their move history."""
    tables = Tables(spark, data_dir)
    return stock_analysis.reconcile_stock_with_moves(
        tables.stock_moves, tables.stock_quants
    )


def sales_against_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products and days where the POS quantity sold differs from the net quantity moved to customers."""
    tables = Tables(spark, data_dir)
    return stock_analysis.sales_against_moves(
        tables.pos_lines, tables.stock_moves, tables.product_variants
    )


def stockout_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the periods during which a product was out of stock at a location."""
    return stock_analysis.find_stockout_periods(stock_ledger_netted(spark, data_dir))


def shop_replenishment(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Plan warehouse-to-shop transfers, in whole packs, to cover the next 90 days at the recent sales rate."""
    tables = Tables(spark, data_dir)
    return stock_analysis.plan_replenishment(
        tables.product_variants, tables.stock_quants, tables.stock_moves, now
    )


def stock_ageing(spark: SparkSession, data_dir: str, now: datetime = NOW) -> DataFrame:
    """Split stock on hand into age buckets, assuming first in, first out (FIFO)."""
    tables = Tables(spark, data_dir)
    return stock_analysis.compute_stock_ageing(
        tables.stock_moves, tables.stock_quants, now.date()
    )


def idle_stock(
    spark: SparkSession, data_dir: str, now: datetime = NOW, days: int = 90
) -> DataFrame:
    """Find in-stock variants with no sales in the last `days` days, along with their value at cost."""
    tables = Tables(spark, data_dir)
    catalog_with_cost = catalog.build_variant_catalog(
        tables.product_variants, tables.attribute_values, "cost"
    )
    return stock_analysis.find_idle_stock(
        catalog_with_cost,
        tables.stock_quants,
        tables.pos_lines,
        now - timedelta(days=days),
    )


def stock_turnover(spark: SparkSession, data_dir: str, year: int = YEAR) -> DataFrame:
    """Compute each product's annual shop turnover as quantity sold divided by time-weighted average stock."""
    tables = Tables(spark, data_dir)
    year_period = Period(datetime(year, 1, 1), datetime(year + 1, 1, 1))
    return stock_analysis.turnover(tables.stock_moves, tables.stock_quants, year_period)
