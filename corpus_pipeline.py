"""Build a training mix from raw documents: filter, deduplicate, decontaminate, redact and mix.

Each stage takes the Spark session, the previous stage's output and the data directory. All stages
preserve the input schema except the last, which adds ``copy``. Every stage processes long texts
without truncation, returns no rows for empty input, and passes other columns through unchanged,
regardless of their names or null values.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.llm.decontamination import drop_contaminated
from tillwise.llm.documents import read_corpus_table
from tillwise.llm.mixing import round_robin_weights, mix_documents
from tillwise.llm.quality import filter_by_quality
from tillwise.llm.queries import SOURCE_WEIGHTS
from tillwise.llm.secret_scan import redact_secrets
from tillwise.llm.simhash import drop_near_duplicates
from tillwise.sources.scratch import materialize_with_cleanup


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text.

    Only the text is evaluated, so duplicate rows are kept or dropped together and null IDs have
    no effect.
    """
    return filter_by_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest ID in each near-duplicate group.

    Null texts and texts with no words form a single group. Null IDs sort last, and a content hash
    breaks ties so that only one row is kept, even among exact duplicates.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a word 10-gram from a benchmark item, or an entire shorter item.

    Null texts and texts with no words never match and are kept. Duplicate rows are kept or dropped
    together, and null IDs in either table have no effect.
    """
    return drop_contaminated(
        docs, read_corpus_table(spark, sf_dir, "benchmark"), window_words=10
    )


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder and recompute ``n_chars`` from the redacted text.

    All rows are kept, including duplicates and rows with null IDs. ``n_chars`` is unchanged where
    the text is null.
    """
    redacted_df = redact_secrets(docs)
    if "n_chars" not in docs.columns:
        return redacted_df
    text_length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return redacted_df.withColumn("n_chars", F.coalesce(text_length, "n_chars"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample and upsample documents to match the source weights, returning one row per copy.

    The null source sorts last. Null and empty texts contribute no words but are sampled like the
    rest of their source, as are rows with null IDs. Rows with the same ID and text are sampled
    individually and share one sequence of copy numbers. An existing ``copy`` column is overwritten.
    """
    return mix_documents(docs, round_robin_weights(*SOURCE_WEIGHTS), max_repeats=3)


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("secret_scan", redact),
    ("source_mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each result to the shared checkpoint directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_with_cleanup(spark, partial(stage, spark, docs, sf_dir))
    return docs
