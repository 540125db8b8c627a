"""Recency, frequency and spend per buyer, updated incrementally from the purchase table."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillwise.incremental.purchases import PurchaseTable
from tillwise.rfm.features import (
    TOTALS_DDL,
    drop_anonymous_txns,
    measures_as_of,
    purchase_totals,
)
from tillwise.sources.keyed_table import KeyedTable
from tillwise.sources.scratch import materialize


class FeatureTable:
    """One row per buyer. Recency is computed on read, so rows need no daily rewrite."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.table = KeyedTable(
            spark, f"{location}/buyer_features", TOTALS_DDL, ["customer_id"]
        )

    def catch_up(self, purchases: PurchaseTable) -> FeatureTable:
        """Recompute buyers whose purchases changed since the last call, or all on the first call.

        Each batch reuses the ID of its source purchase batch, so the next call recovers from a
        failure between the two tables' writes.
        """
        last_batch = self.table.last_batch
        target_batch = purchases.table.last_batch
        if last_batch == target_batch:
            return self
        if last_batch is None:
            self.table.replace(
                purchase_totals(drop_anonymous_txns(purchases.read())), target_batch
            )
        else:
            changed_buyers_df = materialize(purchases.buyers_touched(after=last_batch))
            self.table.upsert(purchases.totals_of(changed_buyers_df), target_batch)
        return self

    def read(self, as_of: date | None = None) -> DataFrame:
        """Return the features of every buyer who still has at least one purchase."""
        return measures_as_of(self.table.read().filter("frequency IS NOT NULL"), as_of)
