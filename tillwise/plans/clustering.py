"""Named queries for K-Means clustering, personas and principal component analysis."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.analysis import DEFAULT_METHOD, Method, Segmentation
from tillwise.clustering import drift, profiles, silhouette
from tillwise.clustering.kmeans import DEFAULT_SETTINGS, KMeansSettings, cluster_buyers
from tillwise.clustering.model import ClusterModel
from tillwise.clustering.pca import PrincipalComponents
from tillwise.clustering.per_group import cluster_per_group
from tillwise.clustering.personas import Personas, fit_personas
from tillwise.clustering.scaling import FeatureSpace, clustering_features
from tillwise.clustering.stability import Stability
from tillwise.incremental.behavior import refreshed_counters
from tillwise.incremental.purchases import current_purchases, without_replays
from tillwise.jobs import dashboard, resegmentation, segmentation
from tillwise.plans.calendar import AS_OF, NEXT_QUARTER
from tillwise.rfm.features import left_join_accounts
from tillwise.rfm.scoring import score_buyers
from tillwise.schemas import CLUSTER_FEATURES
from tillwise.session import run_concurrently
from tillwise.sources.exports import export_parquet
from tillwise.sources.scratch import materialize, create_scratch_folder
from tillwise.sources.tables import read_table, read_tables

NUM_CLUSTERS = 5
CLUSTERS_PER_CHANNEL = 3


def segment_customers(
    spark: SparkSession,
    folder: str,
    workspace: str | None = None,
    as_of: date = AS_OF,
    method: Method = DEFAULT_METHOD,
) -> DataFrame:
    """Score, segment, cluster and label all buyers, and export the results and cluster profiles."""
    tables = read_tables(spark, folder, "customers", "txns", "behavior")
    return segmentation.segment_tables(
        *tables, workspace or create_scratch_folder(spark), as_of, method
    )


def resegment_customers(
    spark: SparkSession,
    folder: str,
    workspace: str | None = None,
    as_of: date = NEXT_QUARTER,
    method: Method = DEFAULT_METHOD,
    since: date = AS_OF,
) -> DataFrame:
    """Apply all three change feeds and resegment every buyer, keeping cluster IDs stable."""
    output_dir = workspace or create_scratch_folder(spark)
    return resegmentation.resegment(spark, folder, output_dir, since, as_of, method)


def export_cluster_profiles(
    spark: SparkSession,
    folder: str,
    workspace: str | None = None,
    as_of: date = AS_OF,
    method: Method = DEFAULT_METHOD,
) -> DataFrame:
    """Export the feature means and mean total score of each cluster."""
    analysis = _build_segmentation(spark, folder, as_of, method).fit()
    return segmentation.export_profiles(
        analysis, workspace or create_scratch_folder(spark)
    )


def publish_dashboard_data(
    spark: SparkSession,
    folder: str,
    workspace: str | None = None,
    as_of: date = AS_OF,
    method: Method = DEFAULT_METHOD,
) -> DataFrame:
    """Write the six dashboard panel datasets and return them as one table of chart points."""
    analysis = _build_segmentation(spark, folder, as_of, method, "category")
    datasets = dashboard.publish_dashboard(
        analysis, workspace or create_scratch_folder(spark)
    )
    return dashboard.chart_series(datasets)


def standardize_features(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Return each buyer's nine clustering features as z-scores."""
    space = _build_feature_space(spark, folder, as_of)
    return space.scaled.select("customer_id", *space.columns)


def dominant_buyers(spark: SparkSession, folder: str, as_of: date = AS_OF) -> DataFrame:
    """Return outlier accounts, such as shared tills or bots, that distort feature scaling."""
    return _build_feature_space(spark, folder, as_of).dominant_buyers()


def kmeans_clusters(
    spark: SparkSession,
    folder: str,
    as_of: date = AS_OF,
    k: int = NUM_CLUSTERS,
    kmeans: KMeansSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Fit k clusters and return each buyer's cluster and distance to its centroid."""
    space = _build_feature_space(spark, folder, as_of)
    assignments = cluster_buyers(space, k, kmeans).assign(space.scaled, space.columns)
    return assignments.select("customer_id", "kmeans_cluster", "distance")


def k_sweep(
    spark: SparkSession,
    folder: str,
    workspace: str | None = None,
    as_of: date = AS_OF,
    method: Method = DEFAULT_METHOD,
) -> DataFrame:
    """Sweep k from 2 to 7, export all centroids, and return the cost and silhouette for each k."""
    analysis = _build_segmentation(spark, folder, as_of, method)
    centroids = analysis.sweep.centres(spark, analysis.space.scaler)
    export_parquet(
        centroids.coalesce(1), workspace or create_scratch_folder(spark), "centres"
    )
    return analysis.sweep.scores(spark)


def cluster_summary(
    spark: SparkSession,
    folder: str,
    as_of: date = AS_OF,
    method: Method = DEFAULT_METHOD,
) -> DataFrame:
    """Return the label, size, mean spend and mean recency of each cluster."""
    return profiles.cluster_summary(
        _build_segmentation(spark, folder, as_of, method).labelled
    )


def behavior_by_cluster_label(
    spark: SparkSession,
    folder: str,
    as_of: date = AS_OF,
    method: Method = DEFAULT_METHOD,
) -> DataFrame:
    """Return the means of four engagement metrics per cluster label, raw and scaled to [0, 1]."""
    return profiles.behavior_by_label(
        _build_segmentation(spark, folder, as_of, method).labelled
    )


def cluster_scatter(
    spark: SparkSession,
    folder: str,
    as_of: date = AS_OF,
    method: Method = DEFAULT_METHOD,
) -> DataFrame:
    """Return each buyer's two PCA coordinates, cluster and label for a scatter plot."""
    return _build_segmentation(spark, folder, as_of, method).cluster_scatter


def segment_cluster_crosstab(
    spark: SparkSession,
    folder: str,
    as_of: date = AS_OF,
    method: Method = DEFAULT_METHOD,
) -> DataFrame:
    """Cross-tabulate the rule-based segments against the K-Means clusters."""
    return profiles.segment_crosstab(
        _build_segmentation(spark, folder, as_of, method).fit().segments
    )


def segment_silhouette(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Evaluate the rule-based segments as clusters, using their mean silhouette score."""
    return silhouette.segment_silhouette(_build_feature_space(spark, folder, as_of))


def pca_projection(spark: SparkSession, folder: str, as_of: date = AS_OF) -> DataFrame:
    """Project each buyer onto the first two principal components."""
    space = _build_feature_space(spark, folder, as_of)
    projected = PrincipalComponents.fit(space).project(space.scaled)
    return projected.select("customer_id", "pca1", "pca2")


def pca_explained_variance(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the loadings and explained variance of the first two principal components."""
    return PrincipalComponents.fit(_build_feature_space(spark, folder, as_of)).describe(
        spark
    )


def kmeans_per_channel(
    spark: SparkSession,
    folder: str,
    as_of: date = AS_OF,
    k: int = CLUSTERS_PER_CHANNEL,
    kmeans: KMeansSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Fit k buyer clusters independently for each acquisition channel."""
    txns, behavior, customers = read_tables(
        spark, folder, "txns", "behavior", "customers"
    )
    buyers = left_join_accounts(
        clustering_features(txns, behavior, as_of), customers, "channel"
    )
    space = FeatureSpace.fit(materialize(buyers), CLUSTER_FEATURES)
    return cluster_per_group(space, "channel", k, kmeans)


def cluster_stability(
    spark: SparkSession,
    folder: str,
    as_of: date = AS_OF,
    method: Method = DEFAULT_METHOD,
) -> DataFrame:
    """Measure how often refits on 50% subsamples preserve each buyer's cluster and the chosen k."""
    return _measure_stability(spark, folder, as_of, method).per_buyer()


def k_stability(
    spark: SparkSession,
    folder: str,
    as_of: date = AS_OF,
    method: Method = DEFAULT_METHOD,
) -> DataFrame:
    """Measure each k's silhouette variation and selection frequency over 50% subsample refits."""
    return _measure_stability(spark, folder, as_of, method).per_k()


def score_with_saved_model(
    spark: SparkSession,
    folder: str,
    workspace: str | None = None,
    fitted_on: date = AS_OF,
    as_of: date = NEXT_QUARTER,
) -> DataFrame:
    """Fit and save a cluster model, then reload it to score buyers after applying the feeds."""
    txns, behavior, txn_feed, behavior_feed = read_tables(
        spark, folder, "txns", "behavior", "txn_feed", "behavior_feed"
    )
    model_path = f"{workspace or create_scratch_folder(spark)}/cluster_model"
    space = FeatureSpace.of_buyers(txns, behavior, fitted_on)
    kmeans_fit = cluster_buyers(space, NUM_CLUSTERS)
    ClusterModel(space.scaler, kmeans_fit.means).save(spark, model_path)

    purchases = txns.unionByName(without_replays(txn_feed.drop("booked_at"), txns))
    new_features = clustering_features(
        purchases, refreshed_counters(behavior, behavior_feed), as_of
    )
    old_assignments = kmeans_fit.assign(space.scaled, space.columns)
    return (
        ClusterModel.load(spark, model_path)
        .predict(new_features)
        .join(
            old_assignments.selectExpr("customer_id", "kmeans_cluster AS old_cluster"),
            "customer_id",
            "left",
        )
        .selectExpr(
            "customer_id", "old_cluster", "kmeans_cluster AS new_cluster", "distance"
        )
    )


def feature_drift(
    spark: SparkSession,
    folder: str,
    fitted_on: date = AS_OF,
    as_of: date = NEXT_QUARTER,
) -> DataFrame:
    """Measure each clustering feature's drift after applying the feeds, to decide when to refit."""
    txns, txn_feed, corrections, behavior, behavior_feed = read_tables(
        spark,
        folder,
        "txns",
        "txn_feed",
        "txn_corrections",
        "behavior",
        "behavior_feed",
    )

    def build_current_space() -> FeatureSpace:
        counters = refreshed_counters(behavior, behavior_feed)
        purchases = current_purchases(txns, txn_feed, corrections)
        return FeatureSpace.of_buyers(purchases, counters, as_of)

    spaces = run_concurrently(
        spark,
        lambda: FeatureSpace.of_buyers(txns, behavior, fitted_on),
        build_current_space,
    )
    return drift.feature_drift(*spaces)


def persona_assignment(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Assign each buyer to the nearest predefined persona."""
    space, personas = _build_feature_space_and_personas(spark, folder, as_of)
    return personas.assign(space.buyers).select(
        "customer_id", "persona_id", "persona", "distance"
    )


def persona_profiles(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the mean buyer features per persona, labelled with the same rules as clusters."""
    space, personas = _build_feature_space_and_personas(spark, folder, as_of)
    assignments = personas.assign(score_buyers(space.buyers))
    return profiles.label_profiles(profiles.cluster_profiles(assignments, "persona_id"))


def silhouette_squared(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Return each buyer's persona, next-nearest persona and squared-distance silhouette score."""
    space, personas = _build_feature_space_and_personas(spark, folder, as_of)
    assignments = personas.assign(space.buyers)
    scored = silhouette.squared_silhouettes(assignments, space.columns, "persona_id")
    return scored.select("customer_id", "persona_id", "next_persona_id", "silhouette")


def kmeans_from_personas(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Run persona-initialized K-Means to convergence and return each buyer's final persona."""
    space, personas = _build_feature_space_and_personas(spark, folder, as_of)
    fitted_personas, iterations = fit_personas(space, personas)
    return fitted_personas.assign(space.buyers).select(
        "customer_id", "persona_id", "distance", F.lit(iterations).alias("rounds")
    )


def _build_feature_space(spark: SparkSession, folder: str, as_of: date) -> FeatureSpace:
    return FeatureSpace.of_buyers(
        *read_tables(spark, folder, "txns", "behavior"), as_of
    )


def _build_segmentation(
    spark: SparkSession, folder: str, as_of: date, method: Method, *split_by: str
) -> Segmentation:
    return Segmentation(
        *read_tables(spark, folder, "txns", "behavior"), as_of, method, split_by
    )


def _measure_stability(
    spark: SparkSession, folder: str, as_of: date, method: Method
) -> Stability:
    return Stability.measure(
        _build_feature_space(spark, folder, as_of), ks=method.ks, settings=method.kmeans
    )


def _build_feature_space_and_personas(
    spark: SparkSession, folder: str, as_of: date
) -> tuple[FeatureSpace, Personas]:
    space = _build_feature_space(spark, folder, as_of)
    return space, Personas.of(read_table(spark, folder, "personas"), space.scaler)
