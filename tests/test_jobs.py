"""End-to-end job tests, from input files or tables to the output written to disk."""

from __future__ import annotations

import shutil
from importlib.resources import files
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from tests.made_up import write_exports
from tests.support import (
    assert_same_rows,
    assert_kmeans_converged,
    to_pandas_by_customer,
    expected,
)
from tillwise.cli import main
from tillwise.clustering.profiles import PROFILE_MEANS, SIGNALS, label_profiles
from tillwise.plans import clustering, ingest
from tillwise.schemas import TABLES
from tillwise.sources.tables import create_local_dataframe

CORRECTED_PURCHASES = (
    files("tillwise.plans") / "sql" / "corrected_purchases.sql"
).read_text()


@pytest.fixture(scope="module")
def loaded_data(odd_data, tmp_path_factory) -> str:
    """Create a data directory whose three tables hold the valid rows of the synthetic exports."""
    data_dir = shutil.copytree(
        odd_data, tmp_path_factory.mktemp("loaded"), dirs_exist_ok=True
    )
    for table in TABLES:
        valid_rows = expected(odd_data, f"load_{table.export_name}")
        pq.write_table(valid_rows, data_dir / f"{table.name}.parquet")
    return str(data_dir)


@pytest.fixture(scope="module")
def buyers(spark, odd_data) -> pd.DataFrame:
    """Return the segmented buyers in the edge-case dataset, joined with their features."""
    segments = to_pandas_by_customer(clustering.segment_customers(spark, odd_data))
    features = to_pandas_by_customer(expected(odd_data, "customer_features"))
    return segments.join(features[features.columns.difference(segments.columns)])


def read_csv(directory: Path) -> pd.DataFrame:
    return pd.concat(map(pd.read_csv, directory.glob("*.csv")), ignore_index=True)


def test_labels_are_relative_to_other_clusters(spark):
    profiles = [
        (900.0, 5.0),
        (100.0, 2.0),
        (200.0, 30.0),
        (300.0, 200.0),
        (400.0, 60.0),
    ]
    rows = label_profiles(
        create_local_dataframe(spark, profiles, "monetary double, recency double")
    ).collect()
    assert rows[0][2:5] == pytest.approx((400, 13, 50.4))
    assert {row.monetary: row.cluster_label for row in rows} == {
        900: "High-Value",
        100: "Active-Occasional",
        200: "Regular",
        300: "Dormant",
        400: "Dormant",
    }


def test_segmentation_uses_exact_rfm_scores_and_best_k(spark, odd_data, buyers):
    scores = to_pandas_by_customer(expected(odd_data, "rfm_segments_quantile"))
    assert buyers[scores.columns].equals(scores)
    points = to_pandas_by_customer(
        expected(odd_data, "standardize_features")
    ).to_numpy()
    best = clustering.k_sweep(spark, odd_data).where("is_best").first()
    distances = assert_kmeans_converged(
        points, buyers.kmeans_cluster.to_numpy(), best.k
    )
    assert (distances**2).sum() == pytest.approx(best.cost)


def test_cluster_profiles_and_summary_are_consistent(spark, odd_data, buyers):
    clusters = buyers.astype({"monetary": float}).groupby("kmeans_cluster")
    means = clusters[list(PROFILE_MEANS)].mean()
    profiles = clustering.export_cluster_profiles(spark, odd_data).toPandas()
    np.testing.assert_allclose(
        profiles.set_index("kmeans_cluster"), means, atol=0.05 + 1e-9
    )

    summary = (
        clustering.cluster_summary(spark, odd_data).sort("kmeans_cluster").toPandas()
    )
    assert list(summary.customers) == list(clusters.size())
    np.testing.assert_allclose(summary.avg_spend, means.monetary)
    np.testing.assert_allclose(summary.avg_recency, means.recency)
    spend = profiles.monetary
    recency = profiles.recency
    rules = [
        spend > spend.quantile(0.75),
        recency < recency.quantile(0.33),
        recency > recency.quantile(0.67),
    ]
    labels = np.select(rules, ["High-Value", "Active-Occasional", "Dormant"], "Regular")
    assert (
        list(summary.cluster_label)
        == list(labels)
        == list(clusters.cluster_label.first())
    )


def test_crosstab_and_signals_match_buyer_aggregates(spark, odd_data, buyers):
    spend_groups = buyers.groupby(
        ["rfm_segment", "kmeans_cluster", "cluster_label"]
    ).monetary
    crosstab = clustering.segment_cluster_crosstab(spark, odd_data).collect()
    assert {row[:3]: row[3:] for row in crosstab} == {
        key: (
            len(group),
            group.sum(),
            100 * len(group) / sum(buyers.rfm_segment == key[0]),
        )
        for key, group in spend_groups
    }
    means = buyers.groupby("cluster_label")[sorted(SIGNALS)].mean()
    signals = clustering.behavior_by_cluster_label(spark, odd_data).toPandas()
    signals = signals.pivot(index="cluster_label", columns="signal")
    np.testing.assert_allclose(signals.mean_value, means)
    np.testing.assert_allclose(
        signals.scaled_value, (means - means.min()) / np.ptp(means, axis=0)
    )


def test_dashboard_panels_are_consistent_with_segmentation(
    spark, odd_data, buyers, tmp_path
):
    points = clustering.publish_dashboard_data(
        spark, odd_data, str(tmp_path)
    ).toPandas()
    assert not points.duplicated(["panel", "series", "item"]).any()
    assert sorted(set(points.panel)) == [1, 2, 3, 4, 5, 6]
    scatter = points[points.panel == 2].set_index("item").loc[buyers.index.astype(str)]
    assert list(scatter.series) == list(buyers.cluster_label)
    projection = to_pandas_by_customer(clustering.pca_projection(spark, odd_data))
    np.testing.assert_allclose(scatter[["x", "y"]], projection, atol=1e-9)
    assert list(points[points.series == "best"].x) == [buyers.kmeans_cluster.nunique()]
    for name in ("segment_revenue", "recency_monetary_scatter", "category_spend_share"):
        assert_same_rows(
            pq.read_table(tmp_path / "dashboard" / name), expected(odd_data, name)
        )


def test_csv_segmentation_overwrites_previous_output(
    spark, small_data, loaded_data, tmp_path
):
    output_dir = tmp_path / "out"
    first_run_df = ingest.segment_csv_files(spark, small_data, str(output_dir))
    customer_ids = expected(small_data, "load_txns_csv")["customer_id"].drop_null()
    assert list(to_pandas_by_customer(first_run_df).index) == sorted(
        customer_ids.unique().to_pylist()
    )
    main(
        [
            "segment",
            write_exports(tmp_path / "in"),
            str(output_dir),
            "--as-of",
            "2025-01-01",
        ]
    )

    segments = (
        read_csv(output_dir / "customer_segments").set_index("customer_id").sort_index()
    )
    assert ",".join(segments.columns) == (
        "recency,frequency,monetary,R_score,F_score,M_score,RFM_total,"
        "rfm_segment,kmeans_cluster,cluster_label"
    )
    scores = to_pandas_by_customer(
        expected(loaded_data, "rfm_segments_quantile")
    ).astype({"monetary": float})
    assert segments.iloc[:, :8].to_numpy().tolist() == scores.to_numpy().tolist()
    mean_totals = segments.groupby("kmeans_cluster").RFM_total.mean()
    np.testing.assert_allclose(
        read_csv(output_dir / "cluster_profiles").RFM_total, mean_totals, atol=0.051
    )
    counts = read_csv(output_dir / "reports" / "line_counts")
    assert counts.rejected_lines.sum() == expected(loaded_data, "load_rejects").num_rows
    assert len(list(output_dir.glob("reports/*/_SUCCESS"))) == 8
    assert len(list(output_dir.glob("dashboard/*/_SUCCESS"))) == 6


def test_cli_runs_named_queries_and_validates_options(
    spark, odd_data, tmp_path, capsys
):
    main(["list"])
    assert "rfm_features" in capsys.readouterr().out
    main(["query", "channel_ltv", odd_data, "--output", str(tmp_path)])
    assert_same_rows(
        pq.read_table(tmp_path / "channel_ltv"), expected(odd_data, "channel_ltv")
    )
    with pytest.raises(SystemExit, match="takes no --as-of"):
        main(["query", "channel_ltv", odd_data, "--as-of", "2025-01-01"])
    with pytest.raises(SystemExit, match="takes no --ks"):
        main(["query", "kmeans_clusters", odd_data, "--seed", "1", "--ks", "3"])
    with pytest.raises(SystemExit, match="needs a --workspace"):
        main(["query", "segment_customers", odd_data])


def test_report_supports_quantile_scoring_rule(spark, odd_data, tmp_path):
    main(
        [
            "query",
            "segment_summary",
            odd_data,
            "--rule",
            "quantile",
            "--output",
            str(tmp_path),
        ]
    )
    summary = (
        pq.read_table(tmp_path / "segment_summary").to_pandas().set_index("segment")
    )
    segments = to_pandas_by_customer(
        expected(odd_data, "rfm_segments_quantile")
    ).rfm_segment
    assert summary.customers.to_dict() == segments.value_counts().to_dict()
