"""Measure drift in the clustering features since a model was fitted."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.clustering.scaling import FeatureSpace
from tillwise.operators.ordering import with_running_totals
from tillwise.sources.scratch import materialize
from tillwise.sources.tables import create_local_dataframe


def feature_drift(old: FeatureSpace, new: FeatureSpace) -> DataFrame:
    """Return each feature's old and new means, standardized mean shift and exact ``ks_distance``.

    The mean shift is measured in old standard deviations. The Kolmogorov-Smirnov distance is the
    maximum absolute difference between the old and new empirical CDFs. A metric is null if it
    depends on an empty dataset or would divide by a zero standard deviation.
    """
    features = list(old.scaler.features)
    both_nonempty = old.size and new.size
    rows = [
        (
            name,
            old_mean if old.size else None,
            new_mean if new.size else None,
            (
                (new_mean - old_mean) / old_stddev
                if both_nonempty and old_stddev
                else None
            ),
        )
        for name, old_mean, new_mean, old_stddev in zip(
            features,
            old.scaler.means,
            new.scaler.means,
            old.scaler.deviations,
            strict=True,
        )
    ]
    schema = "feature string, old_mean double, new_mean double, mean_shift double"
    value_counts_df = materialize(
        old.buyers.withColumn("is_old", F.lit(True))
        .unionByName(new.buyers.withColumn("is_old", F.lit(False)))
        .unpivot("is_old", features, "feature", "value")
        .groupBy("feature", "value")
        .agg(F.expr("count_if(is_old) AS old"), F.expr("count_if(NOT is_old) AS new"))
    )
    cdf_diff = (
        "abs(try_divide(running_old, total_old) - try_divide(running_new, total_new))"
    )
    distances_df = (
        with_running_totals(value_counts_df, ["old", "new"], ["value"], by=["feature"])
        .groupBy("feature")
        .agg(F.expr(f"max({cdf_diff}) AS ks_distance"))
    )
    means_df = create_local_dataframe(value_counts_df.sparkSession, rows, schema)
    return means_df.join(F.broadcast(distances_df), "feature", "left")
