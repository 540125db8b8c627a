from __future__ import annotations

import re
from datetime import date
from decimal import Decimal

import pytest

from tests.made_up import write_tables
from tests.support import (
    assert_same_rows,
    to_pandas_by_customer,
    expected,
    frame,
    get_physical_plan,
    run_sql,
)
from tillwise.plans import reports, rfm
from tillwise.reports.charts import scatter_sample
from tillwise.reports.high_value import high_value_customers
from tillwise.reports.reach import buyers_between
from tillwise.rfm.features import aggregate_purchases

SORT_ORDERS = {
    "rfm_segments_ntile": ["rfm_total DESC"],
    "segment_summary": ["avg_spend DESC NULLS FIRST"],
    "segment_distribution": ["customers DESC"],
    "segment_revenue": ["revenue"],
    "category_by_segment": ["segment", "total_spend DESC NULLS FIRST"],
    "payment_by_segment": ["segment", "txn_count DESC"],
    "behavior_by_segment": ["avg_app_sessions DESC NULLS FIRST"],
    "high_value_profile": ["high_value_count DESC", "age", "gender", "city", "channel"],
    "city_channel_ltv": ["ltv_per_customer DESC NULLS FIRST", "city", "channel"],
}


@pytest.mark.parametrize(
    ("spends", "multiple", "chosen"),
    [
        ("1 1 4", 2, []),
        ("1 1 4.01", 2, [2]),
        ("1 1 4", 1.5, [2]),
        ("-0.01 0 -0.01", 2, [0, 1, 2]),
    ],
)
def test_high_value_requires_spend_strictly_above_unrounded_threshold(
    spark, spends, multiple, chosen
):
    rows = [
        (n, n, None, Decimal(spend), *[None] * 3)
        for n, spend in enumerate(spends.split())
    ]
    high_value_df = high_value_customers(
        aggregate_purchases(frame(spark, "txns", rows)), multiple
    )
    assert sorted(row.customer_id for row in high_value_df.collect()) == chosen


def test_pivot_supports_special_characters_and_rejects_duplicate_categories(
    spark, odd_data
):
    pivot_df = reports.category_spend_pivot(
        spark, odd_data, categories=['a,"b', "No. 1"]
    )
    assert pivot_df.columns == ["rfm_segment", 'a,"b', "no. 1", "other_spend"]
    spend = expected(odd_data, "category_spend_share")["spend"].to_pylist()
    assert sum(sum(row[1:]) for row in pivot_df.collect()) == sum(spend)
    with pytest.raises(ValueError, match="distinct"):
        reports.category_spend_pivot(spark, odd_data, categories=["Grocery", "grocery"])


@pytest.mark.parametrize("data", ["medium_data", "odd_data"])
def test_approx_distinct_buyers_is_within_tolerance(spark, request, data, tmp_path):
    data_dir = request.getfixturevalue(data)
    reference_sql = """
        SELECT city, channel, period, count(DISTINCT customer_id), coalesce(sum(amount), 0)
        FROM (SELECT *, unnest([strftime(txn_date, '%Y-%m'), printf('%04d', year(txn_date)), 'All',
                  if(txn_date BETWEEN '2024-02-01' AND '2024-04-30', 'span', '')]) period
              FROM txns JOIN customers USING (customer_id) WHERE txn_date IS NOT NULL)
        WHERE period <> '' GROUP BY ALL"""
    expected_metrics = {
        row[:3]: row[3:]
        for row in zip(*run_sql(data_dir, reference_sql).to_pydict().values())
    }
    periods_df = reports.approx_distinct_buyers(spark, data_dir, str(tmp_path))
    summaries_df = spark.read.parquet(f"{tmp_path}/monthly_summaries")
    date_range_df = buyers_between(summaries_df, date(2024, 2, 15), date(2024, 4, 1))
    actual = {row[:3]: row[3:] for row in periods_df.collect()}
    actual |= {(*row[:2], "span"): row[2:] for row in date_range_df.collect()}
    assert actual.keys() == expected_metrics.keys()
    for key, (buyer_count, revenue) in expected_metrics.items():
        assert actual[key] == (pytest.approx(buyer_count, rel=0.05, abs=2), revenue)


def test_stratified_sample_is_uniform_weighted_and_deterministic(spark, medium_data):
    scored_df = rfm.rfm_segments_quantile(spark, medium_data)
    assert "WindowGroupLimit" in get_physical_plan(scatter_sample(scored_df))
    assert_same_rows(
        scatter_sample(scored_df), scatter_sample(scored_df.repartition(5))
    )
    sample = to_pandas_by_customer(scatter_sample(scored_df))
    for segment, members in to_pandas_by_customer(scored_df).groupby("rfm_segment"):
        segment_sample = sample[sample.rfm_segment == segment]
        assert len(
            segment_sample
        ) == 200 and segment_sample.weight.sum() == pytest.approx(len(members))
        assert segment_sample.monetary.equals(members.monetary[segment_sample.index])
        for ordered_ids in (
            members.index,
            members.sort_values("monetary", kind="stable").index,
        ):
            assert (
                0.35
                <= segment_sample.index.isin(
                    ordered_ids[: len(ordered_ids) // 2]
                ).mean()
                <= 0.65
            )


def test_small_segments_are_not_downsampled(spark, odd_data):
    sample = to_pandas_by_customer(reports.scatter_sample(spark, odd_data))
    assert (
        len(sample) == expected(odd_data, "rfm_features").num_rows
        and (sample.weight == 1).all()
    )


def test_rerun_overwrites_campaign_audiences(spark, small_data, odd_data, tmp_path):
    reports.campaign_audiences(spark, small_data, str(tmp_path))
    audiences_df = reports.campaign_audiences(spark, odd_data, str(tmp_path))
    assert len(list(tmp_path.glob("audiences/campaign=*"))) == 3
    assert_same_rows(audiences_df, expected(odd_data, "campaign_audiences"))


def test_cohort_shuffle_partitions_scale_with_input_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("tillwise.sources.tables.LARGE_TASK_BYTES", 8_000)

    def count_shuffle_partitions(num_customers: int) -> int:
        customers = [
            (n, 30, "F", "Pune", date(2024, 1 + n % 3, 9), "App")
            for n in range(num_customers)
        ]
        txns = [
            (
                n,
                n // 7 if n % 5 else 0,
                date(2024, 1 + n % 6, 2),
                Decimal(n),
                None,
                None,
                None,
            )
            for n in range(7 * num_customers)
        ]
        (tmp_path / str(num_customers)).mkdir()
        data_dir = write_tables(
            tmp_path / str(num_customers), {"customers": customers, "txns": txns}
        )
        cohorts_df = reports.signup_cohort_ltv(spark, data_dir)
        partition_counts = re.findall(
            r"hashpartitioning\(customer_id[^)]*, (\d+)\)",
            get_physical_plan(cohorts_df),
        )
        assert_same_rows(cohorts_df, expected(data_dir, "signup_cohort_ltv"))
        return min(map(int, partition_counts))

    assert count_shuffle_partitions(1_000) >= 4 * count_shuffle_partitions(100)
