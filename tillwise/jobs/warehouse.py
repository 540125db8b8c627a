"""Warehouse job: validate and load the three exports, then write seven reports."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.functions.arithmetic import money_total
from tillwise.ingest.warehouse import Warehouse
from tillwise.operators.totals import union_by_name
from tillwise.reports.high_value import high_value_customers, high_value_profile
from tillwise.reports.lifetime_value import city_channel_ltv
from tillwise.reports.segments import behavior_by_segment, score_sheet, segment_summary
from tillwise.reports.spending import category_by_segment, payment_by_segment
from tillwise.rfm.features import roll_up_by_customer, aggregate_purchases
from tillwise.rfm.rules import TILE_RULE, ScoringRule
from tillwise.rfm.scoring import score_totals
from tillwise.schemas import TABLES
from tillwise.session import run_concurrently
from tillwise.sources.exports import export_parquet
from tillwise.sources.scratch import materialize

# The column that is summed to reconcile each stored table.
CONTROL_COLUMNS = {
    "customers": "age",
    "txns": "amount",
    "behavior": "app_sessions_30d",
    "rfm_segments_ntile": "monetary",
    "segment_summary": "avg_spend",
    "high_value_profile": "avg_spend",
    "category_by_segment": "avg_order_value",
    "behavior_by_segment": "avg_app_sessions",
    "payment_by_segment": "avg_amount",
    "city_channel_ltv": "ltv_per_customer",
}


def load_and_report(
    spark: SparkSession,
    folder: str,
    location: str,
    as_of: date | None = None,
    rule: ScoringRule = TILE_RULE,
) -> DataFrame:
    """Load the CSV exports in ``folder`` into the warehouse at ``location`` and write the reports.

    Returns the row count and control total of each stored table. The job is idempotent, even after
    an interrupted run: loads append only missing rows and reports are overwritten.
    """
    warehouse = Warehouse(spark, location).load_exports(folder, *TABLES)
    tables = {table.name: warehouse.read(table) for table in TABLES}
    reports = store_reports(*tables.values(), f"{location}/reports", as_of, rule)
    return control_totals(tables | reports)


def store_reports(
    customers: DataFrame,
    txns: DataFrame,
    behavior: DataFrame,
    output_dir: str,
    as_of: date | None = None,
    rule: ScoringRule = TILE_RULE,
) -> dict[str, DataFrame]:
    """Write the seven reports from a single scan of the purchases and return the stored tables."""
    purchase_totals = materialize(aggregate_purchases(txns, "category", "payment"))
    customer_totals = materialize(roll_up_by_customer(purchase_totals))
    scored = score_totals(customer_totals, as_of, rule)
    builders = {
        "rfm_segments_ntile": lambda: score_sheet(scored),
        "segment_summary": lambda: segment_summary(scored),
        "high_value_profile": lambda: high_value_profile(
            high_value_customers(customer_totals), customers
        ),
        "category_by_segment": lambda: category_by_segment(purchase_totals, scored),
        "behavior_by_segment": lambda: behavior_by_segment(behavior, scored),
        "payment_by_segment": lambda: payment_by_segment(purchase_totals, scored),
        "city_channel_ltv": lambda: city_channel_ltv(customer_totals, customers),
    }

    def write_report(name: str) -> tuple[str, DataFrame]:
        return name, export_parquet(builders[name](), output_dir, name)

    return dict(
        run_concurrently(
            txns.sparkSession, *(partial(write_report, name) for name in builders)
        )
    )


def control_totals(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each table's row count and the exact sum of its control column."""
    return union_by_name(
        table.agg(
            F.lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
            money_total(f"CAST({CONTROL_COLUMNS[name]} AS decimal(20,2))").alias(
                "control_total"
            ),
        )
        for name, table in tables.items()
    )
