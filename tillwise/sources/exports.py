"""Write final results as named datasets in an output folder.

Each dataset is a folder of part files that the executors write in parallel. Writing to an existing
name overwrites that entire dataset and leaves the rest of the output folder unchanged.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

log = logging.getLogger(__name__)

MAX_LOGGED_ROWS = 25

# CSV headers that differ from their column names.
CSV_HEADERS = {
    "r_score": "R_score",
    "f_score": "F_score",
    "m_score": "M_score",
    "rfm_total": "RFM_total",
}
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def export_csv(df: DataFrame, output_folder: str, name: str) -> DataFrame:
    """Write ``df`` as CSV files with headers, and return a DataFrame that reads them back."""
    folder = f"{output_folder}/{name}"
    df.withColumnsRenamed(CSV_HEADERS).write.csv(
        folder, mode="overwrite", **_CSV_OPTIONS
    )
    return df.sparkSession.read.csv(folder, df.schema, **_CSV_OPTIONS)


def export_parquet(
    df: DataFrame, output_folder: str, name: str, *partition_by: str
) -> DataFrame:
    """Write ``df`` as a Parquet table, and return a DataFrame that reads it back."""
    folder = f"{output_folder}/{name}"
    writer = df.write.option("partitionOverwriteMode", "static")
    writer.parquet(folder, mode="overwrite", partitionBy=list(partition_by))
    return df.sparkSession.read.schema(df.schema).parquet(folder).select(*df.columns)


def publish_report(report: DataFrame, output_folder: str, name: str) -> None:
    """Write a short report as CSV under ``reports``, and log its first rows."""
    for row in export_csv(report, f"{output_folder}/reports", name).take(
        MAX_LOGGED_ROWS
    ):
        log.info("%s: %s", name, row.asDict())
