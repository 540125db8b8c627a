"""Queries that run the corpus operators on a folder of tables with production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.llm.decontamination import detect_contamination
from tillwise.llm.documents import read_corpus_table
from tillwise.llm.language_id import identify_languages
from tillwise.llm.language_profiles import fit_language_profiles
from tillwise.llm.lm_scoring import score_documents
from tillwise.llm.mixing import round_robin_weights, plan_mix
from tillwise.llm.quality import assess_quality
from tillwise.llm.secret_patterns import RULES
from tillwise.llm.secret_scan import LEARNED_KIND, scan_secrets, format_spans
from tillwise.llm.simhash import find_near_duplicate_groups
from tillwise.llm.substring_dedup import remove_duplicate_spans
from tillwise.llm.token_counts import count_tokens
from tillwise.llm.warc import normalise_archives, read_index, read_records
from tillwise.llm.warc_export import write_archives
from tillwise.sources.scratch import create_scratch_folder, short_lived_scratch

TOKENIZER_FILE = "byte_bpe_50k.json"
TOKEN_LIMIT = 512
SOURCE_WEIGHTS = (5, 2, 1)


def page_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Identify each page's language using profiles fit on the labelled documents."""
    profiles = fit_language_profiles(_read_documents(spark, folder))
    return identify_languages(read_corpus_table(spark, folder, "pages"), profiles)


def lm_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each document's log probability under models trained on 6/7 of the documents."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return score_documents(_read_documents(spark, folder), held_out)


def token_counts(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed the context length."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {TOKENIZER_FILE}")
    counts = count_tokens(
        _read_documents(spark, folder), os.path.join(tokenizer_dir, TOKENIZER_FILE)
    )
    over_limit = (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit")
    return counts.select("doc_id", "n_bytes", "n_tokens", over_limit, "n_chunks")


def archived_pages(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Write the pages to indexed WARC files and return the records read back from them.

    If ``target`` is omitted, the archives go to a scratch folder kept until the application exits.
    """
    target = target or create_scratch_folder(spark)
    with short_lived_scratch(spark):
        staging_folder = create_scratch_folder(spark)
        write_archives(
            read_corpus_table(spark, folder, "pages"),
            staging_folder,
            min_revisit_bytes=0,
        )
        if (
            failure := normalise_archives(spark, staging_folder, target)
            .dropna(subset="error")
            .first()
        ):
            raise OSError(f"{failure.archive} is damaged: {failure.error}")
    records = read_records(read_index(spark, target), target)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def benchmark_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's 10-gram overlap with the benchmark: words covered and items hit."""
    items = read_corpus_table(spark, folder, "benchmark")
    item_ids = F.sort_array(F.col("item_ids").cast("array<string>"))
    return detect_contamination(
        _read_documents(spark, folder), items, window_words=10
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join(item_ids, ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Count words in 50+ word spans duplicated from an earlier document, and hash the rest."""
    deduplicated_df = remove_duplicate_spans(
        _read_documents(spark, folder), min_words=50
    )
    return deduplicated_df.select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups = find_near_duplicate_groups(
        _read_documents(spark, folder), shingle_words=3, max_distance=3
    )
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's main text metrics and its verdict from the weighted rule votes."""
    metric_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    assessed_df = assess_quality(_read_documents(spark, folder))
    return assessed_df.select(
        "doc_id", *metric_cols, "base_failed", "kept", "quality", "objections"
    )


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest of the rule-based findings."""
    rule_spans = F.filter("spans", lambda span: span.kind != LEARNED_KIND)
    count_exprs = (
        f"bigint(size(filter(spans, s -> s.kind = '{kind}'))) AS n_{kind}"
        for kind in RULES
    )
    return scan_secrets(_read_documents(spark, folder)).select(
        "doc_id",
        *map(F.expr, count_exprs),
        F.sha2(format_spans(rule_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words each document contributes to the weighted source mix."""
    plan = plan_mix(
        _read_documents(spark, folder),
        round_robin_weights(*SOURCE_WEIGHTS),
        max_repeats=3,
    )
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source"
    )


def _read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_corpus_table(spark, folder, "documents")
