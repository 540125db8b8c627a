"""Build and publish the datasets for the six dashboard panels."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from tillwise.analysis import Segmentation
from tillwise.clustering.profiles import behavior_by_label
from tillwise.operators.totals import union_by_name
from tillwise.reports.charts import scatter_points
from tillwise.reports.segments import segment_revenue
from tillwise.reports.spending import category_spend_share
from tillwise.session import run_concurrently
from tillwise.sources.exports import export_parquet


class Panel(NamedTuple):
    """A panel's dataset builder and the SQL expressions for its series, item, x and y columns."""

    name: str
    build: Callable[[Segmentation], DataFrame]
    plots: tuple[str, str, str, str]


PANELS = (
    Panel(
        "segment_revenue",
        lambda analysis: segment_revenue(analysis.scored),
        ("rfm_segment", "'revenue'", "NULL", "revenue_millions"),
    ),
    Panel(
        "cluster_scatter",
        lambda analysis: analysis.cluster_scatter,
        ("cluster_label", "customer_id", "pca1", "pca2"),
    ),
    Panel(
        "k_sweep",
        lambda analysis: analysis.sweep.scores(analysis.spark),
        ("if(is_best, 'best', 'other')", "k", "k", "silhouette"),
    ),
    Panel(
        "recency_monetary_scatter",
        lambda analysis: scatter_points(analysis.scored),
        ("rfm_segment", "customer_id", "recency", "monetary_thousands"),
    ),
    Panel(
        "category_spend_share",
        lambda analysis: category_spend_share(analysis.tallied, analysis.scored),
        ("rfm_segment", "category", "NULL", "pct_of_segment"),
    ),
    Panel(
        "behavior_by_cluster_label",
        lambda analysis: behavior_by_label(analysis.labelled),
        ("cluster_label", "signal", "mean_value", "scaled_value"),
    ),
)


def publish_dashboard(analysis: Segmentation, output_dir: str) -> list[DataFrame]:
    """Write one Parquet dataset per panel under ``dashboard`` and return the stored datasets.

    The analysis must include a breakdown by ``category``.
    """

    def publish(panel: Panel) -> DataFrame:
        return export_parquet(
            panel.build(analysis), f"{output_dir}/dashboard", panel.name
        )

    analysis.fit()
    return run_concurrently(
        analysis.spark, *(partial(publish, panel) for panel in PANELS)
    )


def chart_series(datasets: Sequence[DataFrame]) -> DataFrame:
    """Union the six datasets into one long-format table, for tools that take a single source."""
    templates = (
        "string({}) AS series",
        "string({}) AS item",
        "double({}) AS x",
        "double({}) AS y",
    )
    return union_by_name(
        dataset.selectExpr(
            f"{panel_number} AS panel", *map(str.format, templates, panel.plots)
        )
        for panel_number, (panel, dataset) in enumerate(
            zip(PANELS, datasets, strict=True), start=1
        )
    )
