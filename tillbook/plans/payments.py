"""Queries on payments, orders and till sessions."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillbook.functions.times import local_day, format_month
from tillbook.plans.defaults import NOW, SEASON, open_archive
from tillbook.retail import audit, orders, payments, sessions
from tillbook.settings import METHODS, PaymentMethods, Period
from tillbook.sources.handover import ExportPublisher
from tillbook.sources.order_buckets import OrderBuckets, PosTables
from tillbook.sources.tables import Tables


def payment_summary(
    spark: SparkSession,
    data_dir: str,
    period: Period = SEASON,
    methods: PaymentMethods = METHODS,
) -> DataFrame:
    """Aggregate a period's payments by method, with a grand total."""
    return payments.payment_summary(
        Tables(spark, data_dir, period=period).pos_payments, period, methods
    )


def customer_deposits(
    spark: SparkSession,
    data_dir: str,
    period: Period = SEASON,
    account: str = METHODS.account,
) -> DataFrame:
    """List a period's customer account deposits and withdrawals, one row per payment, with a total row."""
    tables = Tables(spark, data_dir, period=period)
    return payments.with_total_row(
        payments.get_deposits(tables.pos_payments, tables.pos_orders, period, account)
    )


def company_takings(
    spark: SparkSession, data_dir: str, companies: Sequence[int] | None = None
) -> DataFrame:
    """Aggregate payments by company and method, optionally restricted to `companies`."""
    return payments.aggregate_method_totals(
        Tables(spark, data_dir, companies).pos_payments, "company_id"
    )


def customer_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each customer's deposits and purchases on account, with a running balance."""
    tables = Tables(spark, data_dir)
    return payments.build_customer_statements(tables.pos_payments, tables.pos_orders)


def settle_customer_accounts(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Allocate each customer's deposits to purchases on account (FIFO), with the outstanding amount and its age."""
    tables = Tables(spark, data_dir)
    return payments.allocate_deposits_fifo(
        tables.pos_payments, tables.pos_orders, now.date()
    )


def export_deposit_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export all account payments as CSV, JSON and Parquet, partitioned by month, and read them back."""
    tables = Tables(spark, data_dir)
    deposits_df = payments.get_deposits(tables.pos_payments, tables.pos_orders).select(
        "payment_id",
        format_month(local_day(col("ts"))).alias("month"),
        "customer",
        "amount_in",
        "amount_out",
    )
    export_dir = f"{open_archive(spark, out_dir).folder}/handover/monthly_deposits"
    return (
        ExportPublisher(spark, export_dir)
        .publish(deposits_df, partition_by=["month"])
        .read()
    )


def order_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders that are missing or whose total, lines and payments do not match."""
    tables = Tables(spark, data_dir)
    return orders.reconcile_orders(
        tables.pos_orders, tables.pos_lines, tables.pos_payments
    )


def _bucketed(spark: SparkSession, data_dir: str, out_dir: str | None) -> OrderBuckets:
    return OrderBuckets(open_archive(spark, out_dir)).write(Tables(spark, data_dir))


def bucketed_payments_orders(
    spark: SparkSession,
    data_dir: str,
    period: Period = SEASON,
    out_dir: str | None = None,
) -> DataFrame:
    """Write a copy of the tables bucketed by order, then join a period's payments to customers without a shuffle."""

    def join_customers(tables: PosTables) -> DataFrame:
        payments_df = payments.filter_payments_in_period(tables.pos_payments, period)
        orders_df = orders.filter_orders_in_period(tables.pos_orders, period)
        return orders.with_customer_bucketed(payments_df, orders_df, "customer")

    return _bucketed(spark, data_dir, out_dir).per_order(join_customers, period)


def bucketed_order_reconciliation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a copy of the tables bucketed by order, then find orders that fail reconciliation without a shuffle."""
    return _bucketed(spark, data_dir, out_dir).per_order(
        lambda tables: orders.reconcile_orders(*tables)
    )


def session_cash_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the end-of-shift reconciliation for every till session."""
    tables = Tables(spark, data_dir)
    return sessions.reconcile_sessions(
        tables.pos_sessions, tables.pos_orders, tables.pos_payments
    )


def recent_sessions(spark: SparkSession, data_dir: str, count: int = 80) -> DataFrame:
    """Return the latest till sessions with timestamps in local time."""
    latest_df = sessions.with_local_times(
        sessions.get_latest_sessions(Tables(spark, data_dir).pos_sessions, count)
    )
    return latest_df.select(
        "position", "session_id", "till", "start_local", "stop_local", "state"
    )


def default_period(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Return the default reporting period, from the start of the latest till session until `now`."""
    return sessions.get_default_period(Tables(spark, data_dir).pos_sessions, now)


def audit_exports(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Summarize duplicate, late and orphaned rows per exported table, and quarantine the orphans."""
    findings = audit.audit_tables(Tables(spark, data_dir))
    open_archive(spark, out_dir).quarantine("orphans").replace_all(
        audit.orphans(findings)
    )
    return audit.summarize_export_health(findings)
