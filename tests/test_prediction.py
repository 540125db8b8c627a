"""Evaluate the models on held-out data and check that it does not leak into their predictions."""

from __future__ import annotations

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.support import (
    to_pandas_by_customer,
    cluster_means,
    pairwise_distances,
    expected,
    frame,
    run_sql,
)
from tillwise.plans import prediction
from tillwise.plans.calendar import (
    AS_OF,
    CHURN_CUTOFF,
    FORECAST_CUTOFF,
    RECOMMENDATION_CUTOFF,
)
from tillwise.prediction.churn import predict_churn
from tillwise.prediction.labels import predict_labels
from tillwise.prediction.recommendations import (
    POPULARITY_WEIGHT,
    PRIOR_WEIGHT,
    Recommender,
)
from tillwise.prediction.spend import forecast_spend
from tillwise.sources.tables import read_table, read_tables


def read_report(workspace, name: str) -> pd.DataFrame:
    return pd.concat(map(pd.read_csv, workspace.glob(f"reports/{name}/*.csv")))


def roc_area(scores: pd.Series, labels: pd.Series) -> float:
    score_diffs = np.subtract.outer(
        scores[labels].to_numpy(), scores[~labels].to_numpy()
    )
    return (np.sign(score_diffs).mean() + 1) / 2


def purchases_by_category(data_dir: str, comparison: str) -> pd.DataFrame:
    """Count purchases by customer and category on one side of the cutoff.

    Category columns are ordered by descending number of buyers.
    """
    query = f"SELECT customer_id, category FROM txns WHERE txn_date {comparison} '2024-07-01'"
    purchases = run_sql(data_dir, query).drop_null().to_pandas()
    counts = pd.crosstab(purchases.customer_id, purchases.category)
    return counts[(-(counts > 0).sum()).sort_values(kind="stable").index]


def collect_recommendations(recommendations_df) -> dict[int, list[str]]:
    rows = recommendations_df.toPandas().sort_values("rec_rank")
    for _, group in rows.groupby("customer_id"):
        assert list(group.rec_rank) == list(range(1, len(group) + 1))
        assert group.score.is_monotonic_decreasing and np.isfinite(group.score).all()
    return rows.groupby("customer_id").category.agg(list).to_dict()


def test_classifier_matches_or_beats_nearest_centroid_baseline(
    spark, medium_data, tmp_path
):
    predictions = to_pandas_by_customer(
        prediction.true_segment_classifier(spark, medium_data, str(tmp_path))
    )
    points = to_pandas_by_customer(
        expected(medium_data, "standardize_features")
    ).to_numpy()
    has_label = predictions.true_segment.notna()
    is_held_out = predictions.held_out
    assert (
        0.15 <= is_held_out[has_label].mean() <= 0.25
        and not is_held_out[~has_label].any()
    )
    train_labels = predictions.true_segment[has_label & ~is_held_out].to_numpy()
    centroids = cluster_means(points[has_label & ~is_held_out], train_labels)
    baseline_labels = np.unique(train_labels)[
        pairwise_distances(points, centroids).argmin(axis=1)
    ]
    accuracy = (predictions.predicted_segment == predictions.true_segment)[
        is_held_out
    ].mean()
    assert accuracy >= (baseline_labels == predictions.true_segment)[is_held_out].mean()
    assert set(predictions.predicted_segment) <= set(train_labels)
    assert read_report(tmp_path, "label_accuracy").accuracy.item() == pytest.approx(
        accuracy
    )


def test_classifier_handles_high_cardinality_labels(spark, monkeypatch):
    monkeypatch.setattr("tillwise.prediction.discriminant.CLASSES_PER_PASS", 64)
    noise = np.random.default_rng(0).integers(3, size=(4_500, 7)).tolist()
    txns = [(n, n, None, None, None, None, f"label {n % 150}") for n in range(4_500)]
    behavior = [
        (n, 20 * (n % 150 // 15) + first, 20 * (n % 15) + second, *rest)
        for n, (first, second, *rest) in enumerate(noise)
    ]
    tables = {"txns": txns, "behavior": behavior, "customers": []}
    predictions = to_pandas_by_customer(
        predict_labels(*(frame(spark, *table) for table in tables.items()))
    )
    assert (predictions.predicted_segment == predictions.true_segment)[
        predictions.held_out
    ].mean() > 0.99


def test_held_out_labels_do_not_affect_predictions(spark, odd_data):
    txns_df, *other_dfs = read_tables(spark, odd_data, "txns", "behavior", "customers")
    original = to_pandas_by_customer(predict_labels(txns_df, *other_dfs, AS_OF))
    is_held_out = F.col("customer_id").isin(original.index[original.held_out].tolist())
    altered_txns_df = txns_df.withColumn(
        "true_segment", F.when(is_held_out, "x").otherwise(F.col("true_segment"))
    )
    rerun = to_pandas_by_customer(predict_labels(altered_txns_df, *other_dfs, AS_OF))
    assert original.predicted_segment.equals(rerun.predicted_segment)


@pytest.mark.parametrize("label", [None, "steady"])
def test_classifier_handles_constant_or_null_labels(spark, odd_data, label):
    txns_df, *other_dfs = read_tables(spark, odd_data, "txns", "behavior", "customers")
    predictions_df = predict_labels(
        txns_df.withColumn("true_segment", F.lit(label).cast("string")), *other_dfs
    )
    assert {row.predicted_segment for row in predictions_df.collect()} == {label}


def test_churn_model_beats_recency_baseline_and_is_calibrated(
    spark, medium_data, tmp_path
):
    predictions = to_pandas_by_customer(
        prediction.churn_prediction(spark, medium_data, str(tmp_path))
    )
    auc_scores = {
        "model": roc_area(predictions.churn_probability, predictions.churned),
        "recency": roc_area(predictions.recency, predictions.churned),
    }
    assert auc_scores["model"] > auc_scores["recency"]
    assert predictions.churn_probability.mean() == pytest.approx(
        predictions.churned.mean(), abs=0.05
    )
    reported = (
        read_report(tmp_path, "churn_backtest")
        .set_index("predictor")
        .roc_area.to_dict()
    )
    assert reported == pytest.approx(auc_scores, abs=1e-12)
    backtest_df = prediction.churn_backtest(spark, medium_data).select(
        "predictor", "roc_area"
    )
    assert dict(backtest_df.collect()) == pytest.approx(reported)


def test_churn_prediction_uses_only_pre_cutoff_data(spark, odd_data):
    txns_df, customers_df = read_tables(spark, odd_data, "txns", "customers")
    predictions = to_pandas_by_customer(
        predict_churn(txns_df, customers_df, CHURN_CUTOFF)
    )
    reference_sql = """
        SELECT customer_id,
               (DATE '2024-11-02' - max(txn_date) FILTER (txn_date < '2024-11-02'))::INT AS recency,
               count(*) FILTER (txn_date BETWEEN '2024-11-02' AND '2024-12-31') = 0 AS churned
        FROM txns WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING recency IS NOT NULL"""
    assert predictions[["recency", "churned"]].equals(
        to_pandas_by_customer(run_sql(odd_data, reference_sql))
    )
    assert predictions.churn_probability.between(0, 1).all()
    pre_cutoff_df = txns_df.where(F.col("txn_date") < CHURN_CUTOFF).repartition(3)
    pre_cutoff_predictions = to_pandas_by_customer(
        predict_churn(pre_cutoff_df, customers_df, CHURN_CUTOFF)
    )
    assert pre_cutoff_predictions.churn_probability.equals(
        predictions.churn_probability
    )


def test_fit_logs_non_convergence_at_max_iterations(spark, odd_data, caplog):
    txns_df, customers_df = read_tables(spark, odd_data, "txns", "customers")
    predict_churn(txns_df, customers_df, CHURN_CUTOFF, max_iterations=1)
    assert "not converged" in caplog.text


def test_churn_prediction_without_training_history(spark):
    rows = [(day, day, date(2024, 10, day), *[None] * 4) for day in (3, 30)]
    predictions_df = predict_churn(
        frame(spark, "txns", rows), frame(spark, "customers", []), CHURN_CUTOFF
    )
    inactive_prob, active_prob = to_pandas_by_customer(predictions_df).churn_probability
    assert 1 > inactive_prob > active_prob > 0


def test_recommendations_beat_popularity_baseline(spark, medium_data, tmp_path):
    recommendations = collect_recommendations(
        prediction.category_recommendations(spark, medium_data, str(tmp_path))
    )
    train_counts = purchases_by_category(medium_data, "<")
    new_categories = (
        purchases_by_category(medium_data, ">=").reindex_like(train_counts) > 0
    ) & (train_counts == 0)
    hits = [
        (
            is_new[recommendations[buyer]].any(),
            is_new[train_counts.loc[buyer] == 0].iloc[:3].any(),
        )
        for buyer, is_new in new_categories[new_categories.any(axis=1)].iterrows()
    ]
    model_hit_rate, baseline_hit_rate = np.mean(hits, axis=0)
    assert model_hit_rate > baseline_hit_rate + 0.1
    reported = list(read_report(tmp_path, "recommendation_hits").iloc[0])
    assert reported == pytest.approx([len(hits), model_hit_rate, baseline_hit_rate])


@pytest.mark.parametrize("block_ranks", [3, 256])
@pytest.mark.parametrize("fixture", ["spark", "as_if_large"])
def test_recommendations_match_brute_force_ranking(
    spark, odd_data, request, monkeypatch, fixture, block_ranks
):
    request.getfixturevalue(fixture)
    monkeypatch.setattr("tillwise.prediction.recommendations.BLOCK_RANKS", block_ranks)
    counts = purchases_by_category(odd_data, "<")
    shares = counts.to_numpy() / counts.to_numpy().sum(axis=1, keepdims=True)
    cooccurrence = shares.T @ shares * (1 - np.eye(shares.shape[1]))
    affinities = cooccurrence / (
        (shares * (1 - shares)).sum(axis=0)[:, None] + PRIOR_WEIGHT
    )
    scores = shares @ affinities
    scores += POPULARITY_WEIGHT * (shares > 0).sum(axis=0) / (shares > 0).sum()
    expected_rankings = {
        buyer: [
            category
            for category in counts.columns[np.argsort(-buyer_scores, kind="stable")]
            if not buyer_counts[category]
        ]
        for (buyer, buyer_counts), buyer_scores in zip(
            counts.iterrows(), scores, strict=True
        )
    }
    model = Recommender.fit(read_table(spark, odd_data, "txns"), RECOMMENDATION_CUTOFF)
    actual = collect_recommendations(model.recommend())
    assert actual == {
        buyer: ranking[:3] for buyer, ranking in expected_rankings.items() if ranking
    }


def test_recommendations_use_affinity_between_rare_categories(spark):
    common = [
        (buyer, f"c{(buyer + offset) % 700}")
        for buyer in range(2100)
        for offset in (0, 1, 5)
    ]
    rare = [
        (-buyer, category) for buyer in (1, 2, 3) for category in ("kites", "string")
    ] + [(-4, "kites")]
    txn_date = date(2024, 1, 1)
    rows = [
        (n, buyer, txn_date, None, category, None, None)
        for n, (buyer, category) in enumerate(common + rare)
    ]
    recommendations_df = Recommender.fit(
        frame(spark, "txns", rows), RECOMMENDATION_CUTOFF
    ).recommend()
    assert (
        collect_recommendations(recommendations_df.where("customer_id = -4"))[-4][0]
        == "string"
    )


def test_recommendations_use_weak_affinities_in_large_catalog(spark):
    categories_per_group = 600
    txn_date = date(2024, 1, 1)
    purchases = [
        (buyer, f"{prefix}{n:03}")
        for buyer, prefix in enumerate("ab")
        for n in range(categories_per_group)
    ]
    purchases += [(-1, "b599")]
    rows = [
        (n, buyer, txn_date, None, category, None, None)
        for n, (buyer, category) in enumerate(purchases)
    ]
    recommendations_df = Recommender.fit(
        frame(spark, "txns", rows), RECOMMENDATION_CUTOFF
    ).recommend()
    new_buyer_df = recommendations_df.where("customer_id = -1")
    assert collect_recommendations(new_buyer_df) == {-1: ["b000", "b001", "b002"]}
    share = 1 / categories_per_group
    expected_score = share**2 / (
        share * (1 - share) + PRIOR_WEIGHT
    ) + POPULARITY_WEIGHT / len(purchases)
    assert [row.score for row in new_buyer_df.collect()] == pytest.approx(
        [expected_score] * 3, abs=1e-9
    )


def test_spend_forecast_beats_naive_baseline(spark, medium_data, tmp_path):
    predictions = to_pandas_by_customer(
        prediction.ltv_forecast(spark, medium_data, str(tmp_path))
    ).astype(float)
    reference = """
        SELECT customer_id,
               sum(amount) FILTER (txn_date < '2024-07-01') AS spend_to_date,
               sum(amount) FILTER (txn_date BETWEEN '2024-07-01' AND '2024-12-31') AS actual_spend,
               sum(amount) FILTER (txn_date BETWEEN '2023-12-30' AND '2024-06-30') AS naive_spend
        FROM txns WHERE customer_id IS NOT NULL GROUP BY 1 HAVING min(txn_date) < '2024-07-01'"""
    reference = (
        to_pandas_by_customer(run_sql(medium_data, reference)).astype(float).fillna(0)
    )
    assert predictions.iloc[:, :2].equals(reference.iloc[:, :2])
    forecasts = {
        "predicted_spend": predictions.predicted_spend,
        "naive_spend": reference.naive_spend,
    }
    errors = {
        name: (spend - reference.actual_spend).abs().mean()
        for name, spend in forecasts.items()
    }
    assert errors["predicted_spend"] < 0.95 * errors["naive_spend"]
    assert predictions.predicted_spend.sum() == pytest.approx(
        reference.actual_spend.sum(), rel=0.25
    )
    reported = (
        read_report(tmp_path, "forecast_errors")
        .set_index("forecast")
        .mean_absolute_error
    )
    assert reported.to_dict() == pytest.approx(errors)


def test_spend_forecast_uses_only_pre_cutoff_data(spark, odd_data):
    txns_df = read_table(spark, odd_data, "txns")
    pre_cutoff_df = txns_df.where(F.col("txn_date") < FORECAST_CUTOFF).repartition(3)
    predictions, pre_cutoff_predictions = (
        to_pandas_by_customer(forecast_spend(df, FORECAST_CUTOFF))
        for df in (txns_df, pre_cutoff_df)
    )
    assert np.isfinite(predictions.predicted_spend).all()
    assert pre_cutoff_predictions.predicted_spend.equals(predictions.predicted_spend)
