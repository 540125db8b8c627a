"""Measure cluster stability across different initialisations and subsamples of buyers.

The full sweep over k is repeated on random halves of the buyers, each with its own starts. These
refits share their passes over the data with the sweep on the full dataset.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from statistics import fmean

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillwise.clustering import kernels
from tillwise.clustering.kmeans import DEFAULT_SETTINGS, Clustering, KMeansSettings
from tillwise.clustering.points import GLOBAL_GROUP, cached_points
from tillwise.clustering.scaling import FeatureSpace
from tillwise.clustering.sweep import CANDIDATE_KS, Sweep, sweep_groups
from tillwise.functions.literals import sql_literal
from tillwise.sources.scratch import materialize
from tillwise.sources.tables import create_local_dataframe

REFITS = 8


@dataclass(frozen=True)
class Stability:
    """Sweep results for all buyers in a feature space and for random halves of them."""

    space: FeatureSpace
    original: Sweep
    refits: Sequence[Sweep]

    @classmethod
    def measure(
        cls,
        space: FeatureSpace,
        num_refits: int = REFITS,
        ks: Sequence[int] = CANDIDATE_KS,
        settings: KMeansSettings = DEFAULT_SETTINGS,
    ) -> Stability:
        """Run the sweep on all buyers and on ``num_refits`` random halves.

        The halves form complementary pairs, so no outlier is over- or under-represented by chance.
        """
        sample_filters = (
            f"int(xxhash64(customer_id, {refit // 2 + 1}, {settings.seed}) < 0) = {refit % 2}"
            for refit in range(num_refits)
        )
        with cached_points(space, samples=["true", *sample_filters]) as points:
            sweeps = sweep_groups(points, ks, settings)
        return cls(
            space, sweeps.pop(GLOBAL_GROUP, Sweep({}, {})), list(sweeps.values())
        )

    def per_k(self) -> DataFrame:
        """Return each k's silhouette, its range across refits, and the share of refits choosing k."""
        rows = []
        for k, silhouette in self.original.silhouettes.items():
            refit_scores = [
                refit.silhouettes[k] for refit in self.refits if k in refit.silhouettes
            ]
            score_range = min(refit_scores, default=None), max(
                refit_scores, default=None
            )
            rows.append(
                (
                    k,
                    k == self.original.best_k,
                    silhouette,
                    *score_range,
                    self._agreement(k),
                )
            )
        ddl = (
            "k int, is_best boolean, silhouette double, "
            "min_silhouette double, max_silhouette double, chosen_share double"
        )
        return create_local_dataframe(self.space.buyers.sparkSession, rows, ddl)

    def per_buyer(self) -> DataFrame:
        """Return each buyer's cluster at the chosen k, with stability metrics.

        * ``buyer_agreement``: the share of refits that assign the buyer to the matching cluster.
        * ``cluster_jaccard``: the cluster's mean Jaccard index with its matches (Hennig, 2007).
        * ``k_agreement``: the share of refits that also choose ``chosen_k``.

        The first two are null if no refit had enough buyers for the chosen k.
        """
        columns = self.space.columns
        best_fit = self.original.fits.get(self.original.best_k) or Clustering.single(
            len(columns)
        )
        assigned_df = best_fit.assign(self.space.scaled, columns)
        agreement = jaccard = "NULL"
        if refit_centres := [
            refit.fits[best_fit.k].centres
            for refit in self.refits
            if best_fit.k in refit.fits
        ]:
            assigned_df = materialize(
                _with_refit_assignments(assigned_df, columns, refit_centres)
            )
            overlaps = _overlaps(assigned_df, len(refit_centres), best_fit.k)
            matches, jaccards = zip(*map(match_clusters, overlaps), strict=True)
            matched_clusters = (
                f"{sql_literal(np.transpose(matches).tolist())}[kmeans_cluster]"
            )
            agreeing_labels = (
                f"filter(votes, (vote, refit) -> vote = {matched_clusters}[refit])"
            )
            agreement = f"size({agreeing_labels}) / size(votes)"
            jaccard = f"{sql_literal(np.mean(jaccards, axis=0))}[kmeans_cluster]"
        return assigned_df.selectExpr(
            "customer_id",
            "kmeans_cluster",
            f"double({agreement}) AS buyer_agreement",
            f"double({jaccard}) AS cluster_jaccard",
            f"{best_fit.k} AS chosen_k",
            f"double({sql_literal(self._agreement(self.original.best_k))}) AS k_agreement",
        )

    def _agreement(self, k: int | None) -> float | None:
        return (
            fmean(refit.best_k == k for refit in self.refits) if self.refits else None
        )


def match_clusters(overlap: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Greedily match row clusters to column clusters one-to-one, highest Jaccard index first.

    ``overlap`` is the contingency matrix. Returns each row's matched column and Jaccard index.
    """
    union = overlap.sum(axis=1, keepdims=True) + overlap.sum(axis=0) - overlap
    jaccard = overlap / np.maximum(union, 1)
    unmatched = jaccard.copy()
    matches = np.zeros(len(overlap), int)
    for _ in overlap:
        row, column = np.unravel_index(unmatched.argmax(), unmatched.shape)
        matches[row] = column
        unmatched[row], unmatched[:, column] = -1, -1
    return matches, jaccard[np.arange(len(overlap)), matches]


def _with_refit_assignments(
    assigned_df: DataFrame, columns: list[str], refit_centres: list[np.ndarray]
) -> DataFrame:
    """Replace each buyer's features with ``votes``, the nearest centre's index in each refit."""
    passthrough_cols = ["customer_id", "kmeans_cluster"]

    def assign_clusters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = kernels.to_matrix(batch, columns)
            labels = np.column_stack(
                [kernels.nearest(vectors, centres) for centres in refit_centres]
            )
            label_lists = pa.ListArray.from_arrays(
                range(0, labels.size + 1, len(refit_centres)), labels.ravel()
            )
            yield batch.select(passthrough_cols).append_column("votes", label_lists)

    ddl = "customer_id bigint, kmeans_cluster int, votes array<int>"
    return assigned_df.select(*passthrough_cols, *columns).mapInArrow(
        assign_clusters, ddl
    )


def _overlaps(assigned_df: DataFrame, num_refits: int, k: int) -> np.ndarray:
    refit_labels_df = assigned_df.selectExpr(
        "kmeans_cluster", "posexplode(votes) AS (refit, vote)"
    )
    overlaps = np.zeros((num_refits, k, k))
    for *index, buyer_count in (
        refit_labels_df.groupBy("refit", "kmeans_cluster", "vote").count().collect()
    ):
        overlaps[tuple(index)] = buyer_count
    return overlaps
