"""PCA of the standardized features, for plotting buyers in two dimensions."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from tillwise.clustering.scaling import FeatureSpace, Scaler
from tillwise.functions.vectors import dot_product
from tillwise.sources.tables import create_local_dataframe


@dataclass(frozen=True)
class PrincipalComponents:
    """Unit-norm ``loadings``, one row per component, and their explained variance ratios."""

    scaler: Scaler
    loadings: np.ndarray
    variance_shares: np.ndarray

    @classmethod
    def fit(cls, space: FeatureSpace, n_components: int = 2) -> PrincipalComponents:
        """Aggregate the small scatter matrix in one pass and eigendecompose it on the driver.

        Each component's sign is chosen so that its largest-magnitude loading is positive, with
        ties going to the first.
        """
        columns = space.columns
        tril_idx = np.tril_indices(len(columns))
        product_exprs = (
            f"zeroifnull(sum({columns[i]} * {columns[j]}))"
            for i, j in np.transpose(tril_idx)
        )
        scatter = np.zeros((len(columns), len(columns)))
        scatter[tril_idx] = space.scaled.selectExpr(*product_exprs).first()

        eigenvalues, eigenvectors = np.linalg.eigh(scatter)
        loadings = eigenvectors.T[::-1][:n_components]
        top_loadings = loadings[
            np.arange(len(loadings)), np.abs(loadings).round(9).argmax(axis=1)
        ]
        variance_ratios = np.maximum(eigenvalues[::-1][:n_components], 0) / (
            scatter.trace() or 1
        )
        return cls(
            space.scaler, loadings * np.sign(top_loadings)[:, None], variance_ratios
        )

    def project(self, scaled_df: DataFrame) -> DataFrame:
        """Add each row's projection onto the components as ``pca1``, ``pca2`` and so on."""
        projection_exprs = (
            f"{dot_product(self.scaler.columns, loading)} AS pca{component}"
            for component, loading in enumerate(self.loadings, start=1)
        )
        return scaled_df.selectExpr("*", *projection_exprs)

    def describe(self, spark: SparkSession) -> DataFrame:
        """Return one row per component and feature, or no rows if all features are constant."""
        rows = [
            (index + 1, feature, value, self.variance_shares[index])
            for index, loading in enumerate(self.loadings)
            for feature, value in zip(self.scaler.features, loading, strict=True)
            if self.variance_shares.any()
        ]
        schema = "component int, feature string, loading double, explained_variance_ratio double"
        return create_local_dataframe(spark, rows, schema)
