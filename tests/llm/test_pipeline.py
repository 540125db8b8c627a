"""Test the pipeline stages in sequence on injected defects and individually on edge cases."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.made_up import (
    create_documents_df,
    edge_case_documents,
    generate_text,
    collect_row_counts,
)
from tillwise.sources.tables import create_local_dataframe

MIN_DOC_ID = -(2**63)


@pytest.fixture
def odd(spark):
    """Return edge-case documents with a null source and extra columns to test name collisions."""
    rows = [(*row, None, 7) for row in edge_case_documents()]
    clashing_columns = [
        "metrics",
        "votes",
        "copies",
        "n_rows",
        "keeper",
        "_salt",
        "_slot",
        "_bits",
    ]
    docs = create_documents_df(spark, rows, ", source string, n_chars bigint")
    return docs.withColumns(
        {name: F.lit(None).cast("int") for name in clashing_columns}
    )


def collect_doc_ids(docs) -> Counter:
    return Counter(row.doc_id for row in docs.select("doc_id").collect())


def test_each_stage_affects_only_its_injected_document(spark, tmp_path):
    clean_texts = [generate_text(seed, 200) for seed in range(100, 160)]
    # The low-quality text and the credential are synthetic test data.
    injected_texts = {
        100: clean_texts[0].replace(" ", "### "),
        101: clean_texts[1].replace(" ", "  "),
        102: f"{generate_text(1, 100)} {generate_text(2, 20)}",
        103: f'{generate_text(3, 100)} token = "{"0f" * 20}" {generate_text(4, 20)}',
    }
    rows = [*enumerate(clean_texts), *injected_texts.items(), *edge_case_documents()]
    rows = [(i, text, ["a", "b", None][n % 3]) for n, (i, text) in enumerate(rows)]
    docs = create_documents_df(spark, rows, ", source string").withColumn(
        "n_chars", F.length("text")
    )
    benchmark_df = create_local_dataframe(
        spark, [(0, generate_text(2, 20))], "item_id bigint, text string"
    )
    benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")

    expected_ids, expected_dtypes = {*range(60), *injected_texts}, docs.dtypes
    for (stage_name, stage), dropped_id in zip(
        corpus_pipeline.STAGES, [100, 101, 102, None]
    ):
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{stage_name}")
        docs, expected_ids = spark.read.parquet(
            f"{tmp_path}/{stage_name}"
        ), expected_ids - {dropped_id}
        assert docs.dtypes == expected_dtypes
        assert collect_row_counts(
            docs.filter("doc_id BETWEEN 0 AND 999"), "doc_id"
        ) == {(i,): 1 for i in expected_ids}
    redacted_text = injected_texts[103].replace("0f" * 20, "[REDACTED]")
    assert collect_row_counts(docs.filter("doc_id = 103"), "text", "n_chars") == {
        (redacted_text, len(redacted_text)): 1
    }

    _, mix_stage = corpus_pipeline.STAGES[-1]
    mixed_df = mix_stage(spark, docs.filter("doc_id BETWEEN 0 AND 59"), str(tmp_path))
    expected_counts = {("a",): 37.5, ("b",): 15, (None,): 7.5}
    assert dict(collect_row_counts(mixed_df, "source")) == pytest.approx(
        expected_counts, abs=0.5
    )


def test_pipeline_runs_on_empty_tables(spark, small_data, tmp_path):
    for table_name in ("documents", "benchmark"):
        empty_df = spark.read.parquet(f"{small_data}/{table_name}.parquet").limit(0)
        empty_df.write.parquet(f"{tmp_path}/{table_name}.parquet")
    mixed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert mixed_df.columns == ["doc_id", "text", "lang", "source", "n_chars", "copy"]
    assert mixed_df.count() == 0


def test_filter_quality_keeps_only_prose_from_edge_cases(spark, odd):
    filtered_df = corpus_pipeline.filter_quality(spark, odd, "")
    assert filtered_df.dtypes == odd.dtypes
    assert collect_doc_ids(filtered_df) == Counter(
        [9009, 9020, 9020, 9021, 9022, 9022, None, None, MIN_DOC_ID]
    )


@pytest.mark.parametrize("fixture", ["spark", "as_if_large"])
def test_deduplicate_keeps_one_row_per_group(spark, odd, request, fixture):
    request.getfixturevalue(fixture)
    deduped_df = corpus_pipeline.deduplicate(spark, odd, "")
    singleton_ids = [9003, 9004, 9005, 9006, 9009, 9022, 9022, None, MIN_DOC_ID]
    assert deduped_df.dtypes == odd.dtypes
    assert collect_doc_ids(deduped_df) == Counter([9000, 9007, 9020, *singleton_ids])


def test_decontaminate_drops_all_copies_of_contaminated_text(spark, odd, tmp_path):
    leaked_text = dict(edge_case_documents())[9020]
    benchmark_df = create_local_dataframe(
        spark, [(None, leaked_text), (1, None), (2, "")], "item_id bigint, text string"
    )
    benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")
    clean_df = corpus_pipeline.decontaminate(spark, odd, str(tmp_path))
    assert collect_row_counts(clean_df) == collect_row_counts(
        odd.filter(~F.col("text").eqNullSafe(leaked_text))
    )


def test_redact_preserves_text_without_secrets(spark, odd):
    expected_df = odd.withColumn("n_chars", F.expr("bigint(ifnull(length(text), 7))"))
    assert collect_row_counts(
        corpus_pipeline.redact(spark, odd, "")
    ) == collect_row_counts(expected_df)


def test_mix_samples_each_row_once_for_single_source(spark, odd):
    mixed_df = corpus_pipeline.mix(spark, odd.withColumn("copy", F.lit("extra")), "")
    assert collect_row_counts(mixed_df.drop("copy")) == collect_row_counts(odd)
    assert collect_row_counts(mixed_df.filter("copy > 1"), "doc_id", "copy") == {
        (9020, 2): 1
    }
