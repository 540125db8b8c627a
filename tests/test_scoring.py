"""Tests for RFM scoring, using seven hand-calculated customers and larger datasets."""

from __future__ import annotations

from datetime import date, timedelta
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest

from tests.support import (
    assert_same_rows,
    to_pandas_by_customer,
    expected,
    inject_write_failure,
    frame,
    get_physical_plan,
)
from tillwise.plans import rfm
from tillwise.rfm.history import SegmentHistory
from tillwise.rfm.rules import (
    CORRECTED_TILE_RULE,
    QUANTILE_RULE,
    SCORE_COLUMN_BY_MEASURE,
    SEGMENTS,
    TILE_RULE,
    quantile_ends,
    tile_ends,
)
from tillwise.rfm.scoring import CutPoints, rfm_segments
from tillwise.rfm.snapshots import SnapshotTable, month_starts
from tillwise.rfm.statistics import approximate_percentiles
from tillwise.sources.tables import read_table

AS_OF = date(2025, 1, 1)
# Purchases by customer ID, as (days before the as-of date, amount).
PURCHASES = {
    1: [(2, "500"), (31, "700"), (61, "300")],
    2: [(2, "100"), (92, "100.01")],
    3: [(10, "150")],
    4: [(30, "40"), (214, "40")],
    5: [(90, "80")],
    6: [(180, "20")],
    7: [(365, "10")],
}


def scores(spark, customer_ids, rule):
    rows = [
        (
            customer_id * 1000 + days,
            customer_id,
            AS_OF - timedelta(days),
            Decimal(amount),
            None,
            None,
            None,
        )
        for customer_id in customer_ids
        for days, amount in PURCHASES[customer_id]
    ]
    scored_df = rfm_segments(frame(spark, "txns", rows), AS_OF, rule).sort(
        "customer_id"
    )
    return [
        f"{r.r_score}{r.f_score}{r.m_score} {r.rfm_segment}"
        for r in scored_df.collect()
    ]


def test_quantile_rule(spark):
    assert ", ".join(scores(spark, PURCHASES, QUANTILE_RULE)) == (
        "555 Champion, 545 Champion, 414 Potential, 352 Potential, 213 At Risk, 121 Lost, 131 Lost"
    )


def test_tile_rule(spark):
    assert ", ".join(scores(spark, PURCHASES, TILE_RULE)) == (
        "155 Loyal, 134 Potential, 213 At Risk, 242 Potential, 312 At Risk, 421 Potential, "
        "521 Potential"
    )
    assert scores(spark, PURCHASES, CORRECTED_TILE_RULE)[0] == "555 Champion"


def test_fewer_customers_than_buckets(spark):
    assert scores(spark, [3], QUANTILE_RULE) == ["511 At Risk"]
    assert scores(spark, [1, 7], QUANTILE_RULE) == ["555 Champion", "111 Lost"]
    assert scores(spark, [1, 7], TILE_RULE) == ["122 At Risk", "211 Lost"]


def test_bucket_boundaries_match_qcut_and_array_split():
    for num_customers in range(2, 300):
        ranks = np.arange(1, num_customers + 1)
        quintiles = pd.qcut(ranks, 5, labels=False)
        assert list(np.searchsorted(quantile_ends(num_customers), ranks)) == list(
            quintiles
        )
        assert tile_ends(num_customers) == list(
            np.cumsum([len(t) for t in np.array_split(ranks, 5)][:4])
        )


def test_double_amounts_are_summed_with_cent_precision(spark):
    txns = spark.range(3).selectExpr(
        "1 customer_id", "date(NULL) txn_date", "19.99D amount"
    )
    assert rfm_segments(txns).first().monetary == Decimal("59.97")


def test_scoring_plan_has_no_sort_or_shuffle(spark, small_data):
    plan = get_physical_plan(rfm.rfm_segments_quantile(spark, small_data))
    assert "Exchange" not in plan and "Sort" not in plan


def test_features_use_predicate_pushdown_and_column_pruning(spark, small_data):
    plan = get_physical_plan(rfm.rfm_features(spark, small_data))
    assert "PushedFilters: [IsNotNull(customer_id)]" in plan
    assert (
        "ReadSchema: struct<customer_id:bigint,txn_date:date,amount:decimal(10,2)>"
        in plan
    )


def assert_near_rank(values: pd.Series, value, quantile: float) -> None:
    min_rank = (values < value).sum() + 1
    max_rank = (values <= value).sum()
    tolerance = len(values) / 1000 + 1
    assert min_rank <= max_rank
    assert min_rank - tolerance <= quantile * len(values) <= max_rank + tolerance


@pytest.mark.parametrize("data", ["medium_data", "odd_data"])
def test_approximate_cut_points_are_near_quintiles(spark, request, data):
    data_dir = request.getfixturevalue(data)
    scored_pdf = to_pandas_by_customer(rfm.approx_rfm_segments(spark, data_dir))
    expected_pdf = to_pandas_by_customer(expected(data_dir, "rfm_features"))
    for measure, score_col in SCORE_COLUMN_BY_MEASURE.items():
        values = scored_pdf[measure]
        buckets = (
            6 - scored_pdf[score_col] if measure == "recency" else scored_pdf[score_col]
        )
        assert values.equals(expected_pdf[measure])
        upper_bounds = [values[buckets <= bucket].max() for bucket in range(1, 5)]
        assert (buckets == 1 + sum(values > bound for bound in upper_bounds)).all()
        for bucket, bound in enumerate(upper_bounds, start=1):
            assert_near_rank(values, bound, bucket / 5)


@pytest.mark.parametrize("data", ["medium_data", "odd_data"])
def test_approximate_percentiles_are_within_rank_tolerance(spark, request, data):
    data_dir = request.getfixturevalue(data)
    customers_pdf = to_pandas_by_customer(expected(data_dir, "rfm_segments_quantile"))
    rows = rfm.approx_rfm_quantiles(spark, data_dir).collect()
    assert len(rows) == (customers_pdf.rfm_segment.nunique() + 1) * 15
    for segment, measure, pct, num_customers, estimate in rows:
        segment_pdf = (
            customers_pdf
            if segment == "All"
            else customers_pdf[customers_pdf.rfm_segment == segment]
        )
        assert num_customers == len(segment_pdf)
        assert_near_rank(segment_pdf[measure].astype(float), estimate, pct / 100)


def test_snapshots_and_history_can_be_built_incrementally(spark, odd_data, tmp_path):
    txns = read_table(spark, odd_data, "txns")
    dates = month_starts(AS_OF, 12)
    snapshots = SnapshotTable(spark, str(tmp_path))
    history = SegmentHistory(spark, str(tmp_path))
    for num_snapshots in (5, 11, 12, 12):
        existing_files = (
            set(snapshots.read().inputFiles()) if snapshots.dates() else set()
        )
        snapshots.backfill(txns, dates[:num_snapshots])
        history.extend(snapshots)
        assert snapshots.dates() == dates[:num_snapshots]
        assert existing_files <= set(snapshots.read().inputFiles())
    assert_same_rows(history.read(), expected(odd_data, "segment_history"))

    files_before = set(snapshots.read().inputFiles())
    snapshots.redo(txns, [dates[3]])
    changed_files = files_before ^ set(snapshots.read().inputFiles())
    assert changed_files and all(f"={dates[3]}/" in path for path in changed_files)
    assert_same_rows(snapshots.read(), expected(odd_data, "monthly_segment_snapshots"))


def test_history_reflects_backfilled_and_recomputed_snapshots(
    spark, odd_data, tmp_path
):
    txns = read_table(spark, odd_data, "txns")
    dates = month_starts(AS_OF, 12)
    snapshots = SnapshotTable(spark, str(tmp_path))
    history = SegmentHistory(spark, str(tmp_path))
    snapshots.backfill(txns.where("txn_id % 2 = 0"), [dates[4]])
    snapshots.backfill(txns, dates[:8] + dates[9:])
    history.extend(snapshots)
    snapshots.backfill(txns, dates)
    history.extend(snapshots)
    rebuilt_history = SegmentHistory(spark, f"{tmp_path}/afresh")
    rebuilt_history.extend(snapshots)
    assert_same_rows(history.read(), rebuilt_history.read())

    snapshots.redo(txns, [dates[4]])
    with inject_write_failure("/absorbed_snapshots/"), pytest.raises(
        OSError, match="cut short"
    ):
        history.extend(snapshots)
    history.extend(snapshots)
    assert_same_rows(history.read(), expected(odd_data, "segment_history"))


def test_quantile_sketches_stay_within_tolerance_when_row_count_far_exceeds_accuracy(
    spark,
):
    customers_df = spark.range(200_000, numPartitions=7).selectExpr(
        "id AS customer_id",
        "int(pmod(hash(id), 900)) AS recency",
        "bigint(exp(pmod(hash(id, 1), 5000) / 1000)) AS frequency",
        "CAST(exp(pmod(hash(id, 2), 1000000) / 80000) AS decimal(20,2)) AS monetary",
    )
    scored_df = CutPoints.approximate(customers_df).score(customers_df)
    pdf = scored_df.toPandas().astype({"monetary": float})
    for measure, score_col in SCORE_COLUMN_BY_MEASURE.items():
        buckets = 6 - pdf[score_col] if measure == "recency" else pdf[score_col]
        for bucket in range(1, 5):
            assert_near_rank(
                pdf[measure], pdf[measure][buckets <= bucket].max(), bucket / 5
            )
    assert (pdf.rfm_total == pdf.r_score + pdf.f_score + pdf.m_score).all()
    expected_segments = pd.cut(
        pdf.rfm_total, [2, 5, 7, 10, 12, 15], labels=SEGMENTS[::-1]
    )
    assert list(pdf.rfm_segment) == list(expected_segments)
    for segment, measure, pct, _, estimate in approximate_percentiles(
        scored_df
    ).collect():
        values = pdf[measure][(pdf.rfm_segment == segment) | (segment == "All")]
        assert_near_rank(values, estimate, pct / 100)
