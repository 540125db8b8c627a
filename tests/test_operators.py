from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import assert_same_rows, get_physical_plan
from tillwise.operators.joins import (
    broadcast_if_small,
    join_skewed_with_counts,
    join_skewed,
    join_sparse,
    prefilter_by_keys,
)
from tillwise.operators.ordering import rank_rows, with_running_totals
from tillwise.operators.selection import values_at_ranks
from tillwise.session import run_concurrently
from tillwise.sources.scratch import materialize
from tillwise.sources.tables import create_local_dataframe


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame: half the rows have a null team, and most values are 7 or null."""
    return spark.range(2_000, numPartitions=3).selectExpr(
        "id",
        "if(id % 2 = 0, NULL, string(id % 37)) AS team",
        "CASE WHEN id % 5 = 0 THEN id % 101 WHEN id % 5 > 1 THEN 7 END AS value",
        "CAST(id % 13 - 6.25 AS decimal(10,2)) AS amount",
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("by", [[], ["team"]])
def test_ranks_match_window_function(skewed, by):
    order_by = [F.desc_nulls_last("value"), "id"]
    window = Window.partitionBy(*by)
    expected_df = skewed.select(
        "*",
        F.row_number().over(window.orderBy(*order_by)).cast("bigint").alias("rank"),
        F.count("*").over(window).alias("group_size"),
    )
    ranked_df = rank_rows(skewed, order_by, by)
    assert "Window" not in get_physical_plan(ranked_df)
    assert_same_rows(ranked_df, expected_df)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("by", [[], ["team"]])
def test_running_totals_match_window_function(skewed, by):
    window = Window.partitionBy(*by)
    running_total, total = (
        F.sum("amount").over(w) for w in (window.orderBy("value", "id"), window)
    )
    actual_df = with_running_totals(skewed, ["amount"], ["value", "id"], by)
    assert sorted(
        actual_df.select("id", "running_amount", "total_amount").collect()
    ) == sorted(skewed.select("id", running_total, total).collect())


@pytest.mark.usefixtures("as_if_large")
def test_tied_values_are_distributed_across_partitions(spark):
    ranked_df = rank_rows(
        spark.range(4_000).withColumn("value", F.lit(1)), ["value", "id"]
    )
    rows_per_file_df = (
        spark.read.parquet(*ranked_df.inputFiles()).groupBy(F.input_file_name()).count()
    )
    assert max(row["count"] for row in rows_per_file_df.collect()) < 1_000


@settings(max_examples=12, deadline=None, database=None)
@given(
    st.lists(
        st.none() | st.integers(-3, 3) | st.integers(-(2**63), 2**63 - 1), max_size=40
    )
)
def test_values_at_ranks_matches_full_sort(spark, values):
    rows = [(value, index or None) for index, value in enumerate(values)]
    df = create_local_dataframe(spark, rows, "size bigint, id bigint")
    actual_df = values_at_ranks(df, ["size"], lambda count: range(1, count + 1), "id")
    nulls_last = sorted(rows, key=lambda row: [(field is None, field) for field in row])
    assert [
        tuple(row) for row in actual_df.sort("slot").select("value", "id").collect()
    ] == nulls_last


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, skewed, how):
    lookup_df = spark.range(0, 50, 7).selectExpr("id AS value", "-id AS note")
    joined_df = join_skewed(skewed, lookup_df, "value", "id", how)
    assert "Broadcast" not in get_physical_plan(joined_df)
    assert_same_rows(joined_df, skewed.join(lookup_df, "value", how))


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("how", ["inner", "left"])
def test_join_with_counts_matches_plain_join(skewed, how):
    lookup_df = (
        skewed.filter("value % 7 = 0")
        .groupBy("value")
        .count()
        .withColumn("note", F.lit(1))
    )
    joined_df = join_skewed_with_counts(skewed, lookup_df, "value", ["id"], how)
    assert "SortMergeJoin" in get_physical_plan(joined_df)
    assert_same_rows(joined_df, skewed.join(lookup_df.drop("count"), "value", how))


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_sparse_join_with_saturated_filter_matches_plain_join(
    spark, skewed, monkeypatch, how
):
    monkeypatch.setattr("tillwise.operators.joins.FILTER_SLOTS", 2)
    lookup_df = spark.range(0, 300, 7).selectExpr("id", "-id AS note")
    assert_same_rows(
        join_sparse(skewed, lookup_df, ["id"], how), skewed.join(lookup_df, "id", how)
    )


def test_broadcast_threshold_accounts_for_string_size(spark, monkeypatch):
    monkeypatch.setattr("tillwise.operators.joins.MAX_BROADCAST_BYTES", 1000)
    short_text_df, long_text_df = (
        spark.range(3).select(F.array(F.lit("x" * n)).alias("texts")) for n in (9, 900)
    )
    assert broadcast_if_small(long_text_df) is long_text_df
    assert broadcast_if_small(short_text_df) is not short_text_df


def test_prefilter_pushes_down_key_range_and_broadcasts_only_small_batches(
    spark, skewed, request
):
    table_df = materialize(skewed)
    batch_df = spark.range(20).selectExpr("id % 10 * 2 AS id")
    filtered_df = prefilter_by_keys(table_df, batch_df, "id")
    assert "Broadcast" in get_physical_plan(
        filtered_df
    ) and "LessThanOrEqual(id,18)" in get_physical_plan(filtered_df)
    assert filtered_df.count() == 10

    request.getfixturevalue("as_if_large")
    assert prefilter_by_keys(table_df, batch_df, "id").count() == 19
    matched_df = prefilter_by_keys(table_df, batch_df, "id", exactly=True)
    assert "Broadcast" not in get_physical_plan(matched_df)
    assert matched_df.count() == 10


@pytest.mark.usefixtures("as_if_large")
def test_outlier_key_does_not_widen_scan_range(spark):
    batch_df = spark.range(990_000, 990_010).union(spark.range(5, 6))
    assert prefilter_by_keys(spark.range(10**6), batch_df, "id").count() == 11


def test_out_of_range_keys_do_not_count_towards_broadcast_limit(spark, monkeypatch):
    monkeypatch.setattr("tillwise.operators.joins.MAX_BROADCAST_BYTES", 320)
    batch_df = spark.range(0, 100, 20).union(spark.range(100, 500))
    assert prefilter_by_keys(spark.range(100), batch_df, "id").count() == 5


def test_concurrent_actions_preserve_order_and_propagate_errors(spark):
    assert run_concurrently(spark, spark.range(5).count, spark.range(2).count) == [5, 2]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(5).count, lambda: 1 / 0)
