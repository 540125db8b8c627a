"""Score buyers from 1 to 5 on each RFM measure and assign their segment.

Scores depend on rank, but computing them does not require three global sorts. Only the four buyers
at each measure's bucket boundaries are needed. Scoring then compares each row with these twelve cut
points, without sorting or shuffling the buyers table.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions.literals import sql_literal
from tillwise.operators.ordering import rank_rows
from tillwise.operators.selection import values_at_ranks
from tillwise.rfm.features import combine_totals, purchase_totals, aggregate_purchases
from tillwise.rfm.rules import NUM_BUCKETS, QUANTILE_RULE, ScoringRule, quantile_bucket
from tillwise.schemas import MEASURES
from tillwise.sources.scratch import materialize

# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


class CutPoint(NamedTuple):
    """A bucket's inclusive upper bound. With no tie-breaking id, it includes all tied buyers."""

    value: Decimal | int | None
    customer_id: int | None = None


@dataclass(frozen=True)
class CutPoints:
    """Bucket boundaries for each measure. Once fitted, they can score any DataFrame of buyers."""

    cuts: Mapping[str, Sequence[CutPoint]]
    rule: ScoringRule = QUANTILE_RULE

    @classmethod
    def exact(cls, buyers: DataFrame, rule: ScoringRule = QUANTILE_RULE) -> CutPoints:
        """Compute exact rank-based cut points from materialized ``buyers``."""
        cut_rows = measures_at_ranks(buyers, rule.bucket_ends).collect()
        cut_rows.sort(key=lambda row: row.slot)
        cuts = {
            name: [
                CutPoint(row.value, row.customer_id)
                for row in cut_rows
                if row.measure == name
            ]
            for name in MEASURES
        }
        return cls(cuts, rule)

    @classmethod
    def approximate(cls, buyers: DataFrame) -> CutPoints:
        """Compute approximate quintiles in a single pass. Equal values get equal scores."""
        probabilities = [bucket / NUM_BUCKETS for bucket in range(1, NUM_BUCKETS)]
        bounds = buyers.agg(
            *(
                F.percentile_approx(name, probabilities, QUANTILE_ACCURACY).alias(name)
                for name in MEASURES
            )
        ).first()
        return cls(
            {
                name: [CutPoint(value) for value in bounds[name] or ()]
                for name in MEASURES
            }
        )

    def score(self, buyers: DataFrame) -> DataFrame:
        """Add the three scores, their total and the segment."""
        buckets = {
            name: _bucket(
                name, (tuple(map(sql_literal, cut)) for cut in self.cuts[name])
            )
            for name in MEASURES
        }
        return self.rule.score(buyers, buckets)


def score_buyers(buyers: DataFrame, rule: ScoringRule = QUANTILE_RULE) -> DataFrame:
    """Score materialized buyers relative to each other, preserving their other columns."""
    return CutPoints.exact(buyers, rule).score(buyers)


def rfm_segments(
    txns: DataFrame, as_of: date | None = None, rule: ScoringRule = QUANTILE_RULE
) -> DataFrame:
    """Aggregate purchases into one row per buyer with RFM measures, scores and segment.

    ``as_of`` defaults to today. Ties are broken by ascending ``customer_id``, so equal values can
    get different scores.
    """
    return score_totals(materialize(purchase_totals(txns)), as_of, rule)


def score_totals(
    totals: DataFrame, as_of: date | None = None, rule: ScoringRule = QUANTILE_RULE
) -> DataFrame:
    """Compute the same result as ``rfm_segments`` from materialized per-customer totals."""
    return score_buyers(rule.buyers(totals, as_of), rule)


def aggregate_and_score(
    txns: DataFrame,
    group_col: str,
    as_of: date | None = None,
    rule: ScoringRule = QUANTILE_RULE,
) -> tuple[DataFrame, DataFrame]:
    """Return aggregates by customer and ``group_col``, and scored buyers, from a single scan."""
    aggregated = materialize(aggregate_purchases(txns, group_col))
    return aggregated, score_totals(
        materialize(combine_totals(aggregated)), as_of, rule
    )


def score_per_period(buyers: DataFrame, period_col: str) -> DataFrame:
    """Score materialized buyers by the quantile rule within each period, for a few at once."""
    cut_rows = measures_at_ranks(buyers, QUANTILE_RULE.bucket_ends, period_col)
    dtypes = dict(buyers.dtypes)
    cut_exprs = {}
    buckets = {}
    for name in MEASURES:
        cuts = [
            (f"_{name}_{slot}", f"_{name}_{slot}_id") for slot in range(NUM_BUCKETS - 1)
        ]
        for slot, (value_col, id_col) in enumerate(cuts):
            filter_sql = f"FILTER (WHERE measure = '{name}' AND slot = {slot})"
            cut_exprs[value_col] = F.expr(
                f"CAST(max(value) {filter_sql} AS {dtypes[name]}) AS {value_col}"
            )
            cut_exprs[id_col] = F.expr(f"max(customer_id) {filter_sql} AS {id_col}")
        buckets[name] = _bucket(name, cuts)
    period_cuts = F.broadcast(cut_rows.groupBy(period_col).agg(*cut_exprs.values()))
    return QUANTILE_RULE.score(buyers.join(period_cuts, period_col), buckets).drop(
        *cut_exprs
    )


def score_per_group(buyers: DataFrame, group_col: str) -> DataFrame:
    """Score buyers by the quantile rule within groups of any number and size, such as cities."""
    ranked = _unpivot_and_rank_measures(buyers, group_col)
    buckets = (
        ranked.withColumn("bucket", quantile_bucket("rank", "group_size"))
        .groupBy("customer_id", group_col)
        .agg(*(_max_for_measure("bucket", name).alias(name) for name in MEASURES))
    )
    return QUANTILE_RULE.score(buckets, {name: F.col(name) for name in MEASURES}).drop(
        *MEASURES
    )


def measure_ranks(buyers: DataFrame) -> DataFrame:
    """Return each buyer's 1-based rank per measure, breaking ties by ascending ``customer_id``."""
    return (
        _unpivot_and_rank_measures(buyers)
        .groupBy("customer_id")
        .agg(
            *(_max_for_measure("rank", name).alias(f"{name}_rank") for name in MEASURES)
        )
    )


def measures_at_ranks(
    buyers: DataFrame, ranks_fn: Callable[[int], Sequence[int]], *group_cols: str
) -> DataFrame:
    """Return each measure's ``value`` and ``customer_id`` at given ranks of materialized buyers."""
    rank_values = values_at_ranks(
        _convert_to_cents(buyers), MEASURES, ranks_fn, "customer_id", group_cols
    )
    return rank_values.withColumn(
        "value", F.expr("value * if(measure = 'monetary', 0.01, 1.00)")
    )


def _unpivot_and_rank_measures(buyers: DataFrame, *group_cols: str) -> DataFrame:
    """Unpivot to one row per buyer and measure, so that a single sort ranks all three measures."""
    unpivoted = _convert_to_cents(buyers).unpivot(
        ["customer_id", *group_cols], list(MEASURES), "measure", "value"
    )
    return rank_rows(unpivoted, ["value", "customer_id"], by=[*group_cols, "measure"])


def _convert_to_cents(buyers: DataFrame) -> DataFrame:
    """Convert ``monetary`` to integer cents, which sort several times faster than wide decimals."""
    return buyers.withColumn("monetary", F.expr("bigint(monetary * 100)"))


def _max_for_measure(column: str, measure: str) -> Column:
    return F.expr(f"max({column}) FILTER (WHERE measure = '{measure}')")


def _bucket(measure: str, cuts: Iterable[tuple[str, str]]) -> Column:
    """Return 1 plus the number of cut points (SQL value and id pairs) that a buyer ranks after."""
    above_cut_flags = (
        f"int(if({measure} <=> {value}, {_greater_than_nulls_last('customer_id', cut_id)}, {_greater_than_nulls_last(measure, value)}))"
        for value, cut_id in cuts
    )
    return F.expr(" + ".join(["1", *above_cut_flags]))


def _greater_than_nulls_last(left: str, right: str) -> str:
    """Return SQL for ``left > right`` with NULLS LAST ordering."""
    return f"coalesce({left} > {right}, {right} IS NOT NULL)"
