"""Quantile and tile rules for mapping ranks to scores, and scores to segments."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.rfm.features import drop_anonymous_txns, measures_as_of
from tillwise.schemas import MEASURES

NUM_BUCKETS = 5
# The segment names, from the highest total scores to the lowest.
SEGMENTS = ("Champion", "Loyal", "Potential", "At Risk", "Lost")
SCORE_COLUMN_BY_MEASURE = {
    "recency": "r_score",
    "frequency": "f_score",
    "monetary": "m_score",
}
SCORE_COLUMNS = (*SCORE_COLUMN_BY_MEASURE.values(), "rfm_total", "rfm_segment")
SCORES_DDL = "r_score int, f_score int, m_score int, rfm_total int, rfm_segment string"
SCORED_COLUMNS = ("customer_id", *MEASURES, *SCORE_COLUMNS)


def quantile_ends(buyers: int) -> list[int]:
    """Return the last rank of buckets 1 to 4, splitting ranks at their interpolated quintiles."""
    return [
        1 + bucket * (buyers - 1) // NUM_BUCKETS for bucket in range(1, NUM_BUCKETS)
    ]


def tile_ends(buyers: int) -> list[int]:
    """Return the last rank of buckets 1 to 4. As in NTILE, the first buckets get the remainder."""
    size, remainder = divmod(buyers, NUM_BUCKETS)
    return [bucket * size + min(bucket, remainder) for bucket in range(1, NUM_BUCKETS)]


def quantile_bucket(rank: str, buyers: str) -> Column:
    """Return the bucket for a rank, using the same boundaries as ``quantile_ends``."""
    bucket_sql = f"({NUM_BUCKETS} * ({rank} - 1) + {buyers} - 2) div ({buyers} - 1)"
    return F.expr(f"if({rank} = 1, 1, int({bucket_sql}))")


@dataclass(frozen=True)
class ScoringRule:
    """Configuration for scoring and segmenting buyers.

    Attributes:
        bucket_ends: Maps the number of buyers to the last rank of each bucket except the top one.
        segment_floors: The minimum total score for each of ``SEGMENTS`` except the last.
        recent_is_best: Whether the most recent buyers score 5 on recency rather than 1.
        keeps_nulls: If true, anonymous purchases are scored as one buyer and null measures rank
            last. Otherwise anonymous purchases are dropped and null measures are filled with 0.
    """

    bucket_ends: Callable[[int], list[int]]
    segment_floors: tuple[int, int, int, int]
    recent_is_best: bool
    keeps_nulls: bool

    def buyers(self, totals: DataFrame, as_of: date | None) -> DataFrame:
        """Compute the RFM measures from purchase totals, applying this rule's null handling."""
        if self.keeps_nulls:
            return measures_as_of(totals, as_of, fill=False)
        return measures_as_of(drop_anonymous_txns(totals), as_of)

    def segment(self, total_score: str) -> Column:
        """Map a total score, given as a SQL expression, to its segment name."""
        cases = (
            f"WHEN {total_score} >= {min_score} THEN '{name}'"
            for min_score, name in zip(self.segment_floors, SEGMENTS[:-1], strict=True)
        )
        return F.expr(f"CASE {' '.join(cases)} ELSE '{SEGMENTS[-1]}' END")

    def score(self, buyers: DataFrame, buckets: Mapping[str, Column]) -> DataFrame:
        """Add ``SCORE_COLUMNS``, given the ascending bucket of each measure."""
        scores = {
            SCORE_COLUMN_BY_MEASURE[measure]: buckets[measure] for measure in MEASURES
        }
        if self.recent_is_best:
            scores["r_score"] = NUM_BUCKETS + 1 - scores["r_score"]
        return (
            buyers.withColumns(scores)
            .withColumn("rfm_total", F.expr("r_score + f_score + m_score"))
            .withColumn("rfm_segment", self.segment("rfm_total"))
        )


# The tuples are the minimum total scores for Champion, Loyal, Potential and At Risk.
QUANTILE_RULE = ScoringRule(
    quantile_ends, (13, 11, 8, 6), recent_is_best=True, keeps_nulls=False
)
TILE_RULE = ScoringRule(
    tile_ends, (13, 10, 7, 5), recent_is_best=False, keeps_nulls=True
)
CORRECTED_TILE_RULE = replace(TILE_RULE, recent_is_best=True)
RULES = {
    "quantile": QUANTILE_RULE,
    "tile": TILE_RULE,
    "corrected-tile": CORRECTED_TILE_RULE,
}
