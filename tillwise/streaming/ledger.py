"""Deduplicate streamed purchases so each is counted exactly once."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillwise.incremental.purchases import without_replays
from tillwise.schemas import AMOUNT
from tillwise.sources.keyed_table import KeyedTable

_COLUMNS = {
    "txn_id": "bigint",
    "customer_id": "bigint",
    "txn_date": "date",
    "amount": AMOUNT,
    "booked_at": "timestamp",
}


class PurchaseLedger:
    """Track the purchases a job has processed in addition to the historical ``txns``.

    Duplicates can arrive arbitrarily late, so a watermark cannot bound Spark's deduplication state.
    IDs are stored in a table instead, which can grow without that limit. Heavily duplicated IDs are
    partially deduplicated before the shuffle.
    """

    def __init__(self, txns: DataFrame, location: str) -> None:
        ddl = ", ".join(map(" ".join, _COLUMNS.items()))
        self._history = txns.select("txn_id")
        self._table = KeyedTable(
            txns.sparkSession, f"{location}/ledger", ddl, ["txn_id"]
        )

    @staticmethod
    def trim(df: DataFrame) -> DataFrame:
        """Select the columns stored in the ledger."""
        return df.select(*_COLUMNS)

    def admit(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Insert previously unseen purchases under ``batch_id`` and return them."""
        seen_ids = self._history.union(self._table.keys_near(batch_df, before=batch_id))
        self._table.insert(without_replays(self.trim(batch_df), seen_ids), batch_id)
        return self._table.changes(after=batch_id - 1)
