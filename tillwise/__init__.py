"""Customer segmentation for retailers on Apache Spark.

Scores customers on recency, frequency and monetary value (RFM), clusters them by purchase and
engagement features, and builds reports. The core transformations take and return DataFrames;
``tillwise.jobs`` composes them into pipelines from input files to stored results, and
``tillwise.plans`` exposes each analysis as a named query over a directory of tables.
"""

import sys

from pyspark import cloudpickle

from tillwise.analysis import Method, Segmentation
from tillwise.rfm.rules import CORRECTED_TILE_RULE, QUANTILE_RULE, TILE_RULE
from tillwise.rfm.scoring import rfm_segments

__all__ = [
    "CORRECTED_TILE_RULE",
    "QUANTILE_RULE",
    "TILE_RULE",
    "Method",
    "Segmentation",
    "rfm_segments",
]

# Pickle task code by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
