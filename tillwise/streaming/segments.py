"""Update RFM scores as purchases arrive, without waiting for the next full recompute."""

from __future__ import annotations

from datetime import date
from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillwise.incremental.segments import SCORED_TOTALS_DDL
from tillwise.rfm.features import (
    combine_totals,
    drop_anonymous_txns,
    measures_as_of,
    purchase_totals,
    rfm_features,
)
from tillwise.rfm.rules import SCORED_COLUMNS
from tillwise.rfm.scoring import CutPoint, CutPoints
from tillwise.schemas import MONEY
from tillwise.sources.keyed_table import KeyedTable
from tillwise.sources.scratch import materialize
from tillwise.sources.tables import create_local_dataframe
from tillwise.streaming.ledger import PurchaseLedger
from tillwise.streaming.runner import run_batches

QUINTILE_BOUNDARIES_DDL = f"measure string, limits array<{MONEY}>"


class LiveSegments:
    """Score buyers as of ``as_of`` using quintile boundaries from ``txns`` on ``snapshot_date``.

    The boundaries are fixed, so a purchase affects only its buyer's score and each micro-batch
    updates only the buyers it contains.
    """

    def __init__(
        self, txns: DataFrame, location: str, snapshot_date: date, as_of: date
    ) -> None:
        spark = txns.sparkSession
        self._location, self._as_of = location, as_of
        self._ledger = PurchaseLedger(txns, location)
        get_initial_features = cache(
            lambda: materialize(rfm_features(txns, snapshot_date))
        )

        boundaries_table = KeyedTable(
            spark,
            f"{location}/score_limits",
            QUINTILE_BOUNDARIES_DDL,
            ["measure"],
            buckets=1,
        )
        boundary_rows = (
            boundaries_table.seed(
                lambda: _compute_quintile_boundaries(get_initial_features())
            )
            .read()
            .collect()
        )
        self._cuts = CutPoints(
            {measure: list(map(CutPoint, values)) for measure, values in boundary_rows}
        )

        ddl = f"{SCORED_TOTALS_DDL}, from_feed boolean"
        self.table = KeyedTable(
            spark, f"{location}/live_segments", ddl, ["customer_id"]
        )
        self.table.seed(lambda: self._score(get_initial_features(), from_feed=False))

    def start(self, txn_stream: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the streaming query. Duplicate and replayed purchases are ignored."""
        return run_batches(
            self._ledger.trim(txn_stream), self._rescore, self._location, every
        )

    def read(self, include_all: bool = False) -> DataFrame:
        """Return scores for buyers with a new purchase, or all buyers if ``include_all`` is set."""
        scores = self.table.read()
        return (scores if include_all else scores.filter("from_feed")).select(
            *SCORED_COLUMNS
        )

    def _rescore(self, batch_df: DataFrame, batch_id: int) -> None:
        purchases = drop_anonymous_txns(self._ledger.admit(batch_df, batch_id))
        previous_totals = self.table.lookup(purchases, before=batch_id)
        totals = combine_totals(previous_totals, purchase_totals(purchases))
        self.table.upsert(self._score(totals, from_feed=True), batch_id)

    def _score(self, totals: DataFrame, from_feed: bool) -> DataFrame:
        scored = self._cuts.score(measures_as_of(totals, self._as_of))
        return scored.withColumn("from_feed", F.lit(from_feed))


def _compute_quintile_boundaries(buyers: DataFrame) -> DataFrame:
    cuts_by_measure = CutPoints.exact(buyers).cuts
    rows = [
        (measure, [cut.value for cut in cuts])
        for measure, cuts in cuts_by_measure.items()
    ]
    return create_local_dataframe(
        buyers.sparkSession, rows, QUINTILE_BOUNDARIES_DDL
    ).coalesce(1)
