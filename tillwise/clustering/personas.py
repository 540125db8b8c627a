"""Clustering from manually defined centres, so cluster identities stay stable across runs."""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.clustering.kmeans import KMeansRun, lloyd_step
from tillwise.clustering.points import GLOBAL_GROUP, cached_points
from tillwise.clustering.scaling import FeatureSpace, Scaler
from tillwise.functions.vectors import with_nearest_centre

# Scaled values are clipped to this magnitude so that their squares do not overflow.
_SENTINEL_COORDINATE = 1e150


@dataclass(frozen=True)
class Personas:
    """Named centres in the scaled feature space, sorted by ascending id."""

    scaler: Scaler
    ids: list[int]
    names: list[str]
    centres: np.ndarray

    @classmethod
    def of(
        cls, personas_df: DataFrame, scaler: Scaler, max_personas: int = 10_000
    ) -> Personas:
        """Scale personas with the buyers' scaler, skipping any with NaN or infinite features.

        All centres are sent to every task, so exceeding ``max_personas`` raises ``ValueError``.
        """
        is_finite = " AND ".join(
            f"abs({name}) < double('Infinity')" for name in scaler.features
        )
        valid_df = personas_df.filter(is_finite).select(
            "persona_id", "persona", *scaler.features
        )
        rows = sorted(valid_df.take(max_personas + 1))
        if len(rows) > max_personas:
            raise ValueError(
                f"there are over {max_personas} personas; raise max_personas"
            )
        vectors = np.array([row[2:] for row in rows], float).reshape(
            -1, len(scaler.features)
        )
        centres = scaler.scale(vectors).clip(
            -_SENTINEL_COORDINATE, _SENTINEL_COORDINATE
        )
        return cls(
            scaler,
            [row.persona_id for row in rows],
            [row.persona for row in rows],
            centres,
        )

    def assign(self, buyers_df: DataFrame) -> DataFrame:
        """Add the scaled features, the nearest persona and its ``distance``.

        Ties go to the lowest ``persona_id``. The result is empty if there are no personas.
        """
        scaled_df = self.scaler.transform(buyers_df if self.ids else buyers_df.limit(0))
        assigned_df = with_nearest_centre(
            scaled_df, self.scaler.columns, self.centres, "_index"
        )
        ids = F.lit(self.ids).cast("array<bigint>")
        names = F.lit(self.names).cast("array<string>")
        persona_cols = {
            "persona_id": F.get(ids, "_index"),
            "persona": F.get(names, "_index"),
        }
        return assigned_df.withColumns(persona_cols).drop("_index")


def fit_personas(
    space: FeatureSpace,
    personas: Personas,
    tolerance: float = 1e-4,
    max_iterations: int = 300,
) -> tuple[Personas, int]:
    """Refine the personas with Lloyd's algorithm and return them with the iteration count.

    The fit converges once the sum of squared centre shifts is at most ``tolerance``. A persona
    with no buyers keeps its centre.
    """
    centres, iterations = personas.centres, 0
    if not space.size or not len(centres):
        return personas, iterations
    with cached_points(space) as points:
        while iterations < max_iterations:
            ((fit, _),) = lloyd_step(points, [KMeansRun(GLOBAL_GROUP, centres)])
            centres, iterations = fit.means, iterations + 1
            if fit.moves.sum() <= tolerance:
                break
    return replace(personas, centres=centres), iterations
