"""Test the corpus queries on a directory of Parquet tables."""

from __future__ import annotations

import hashlib
import re

import duckdb
import pytest

from tests.support import assert_same_rows
from tillwise.llm import definitions, queries

LEADING_COLUMNS = {
    queries.page_languages: "page_id bigint, host string, lang string, probability double",
    queries.lm_scores: (
        "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, "
        "base_score double, score double"
    ),
    queries.token_counts: "doc_id bigint, n_bytes bigint, n_tokens bigint, over_limit boolean",
    queries.simhash_groups: "doc_id bigint, fingerprint string, component_id bigint",
    queries.quality_verdicts: (
        "doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
        "n_repeat_words bigint, base_failed boolean, kept boolean"
    ),
    queries.secret_findings: (
        "doc_id bigint, n_assign bigint, n_access bigint, n_hex bigint, base_sha256 string, "
        "spans string"
    ),
    queries.source_mix: (
        "doc_id bigint, size bigint, source_size bigint, target double, taken bigint"
    ),
}


def run_sql(data_dir: str, statement: str):
    with duckdb.connect() as connection:
        for table_name in ("documents", "pages", "benchmark"):
            connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
                table_name
            )
        return connection.sql(statement).to_arrow_table()


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.archived_pages, definitions.ARCHIVED_PAGES_SQL),
        (queries.benchmark_hits, definitions.BENCHMARK_HITS_SQL),
        (queries.substring_dedup, definitions.SUBSTRING_DEDUP_SQL),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_query_matches_reference_sql(spark, small_data, query, statement):
    assert_same_rows(query(spark, small_data), run_sql(small_data, statement))


@pytest.mark.parametrize("query", LEADING_COLUMNS)
def test_query_returns_complete_result_for_every_row(spark, small_data, query):
    result_df = query(spark, small_data)
    expected_columns = LEADING_COLUMNS[query].split(", ")
    assert (
        list(map(" ".join, result_df.dtypes[: len(expected_columns)]))
        == expected_columns
    )
    rows = result_df.collect()
    table_name = "pages" if "page_id" in result_df.columns else "documents"
    assert (
        sorted(row[0] for row in rows)
        == run_sql(small_data, f"FROM {table_name}")[0].to_pylist()
    )
    for row in rows:
        assert None not in row[: len(expected_columns)]
        if query is queries.token_counts:
            assert row.over_limit == (row.n_tokens > 512)
        if query is queries.simhash_groups:
            assert re.fullmatch("[0-9a-f]{16}", row.fingerprint)
        if query is queries.secret_findings:
            rule_spans = re.findall(r"(?:assign|access|hex):\d+:\d+", row.spans)
            assert len(rule_spans) == row.n_assign + row.n_access + row.n_hex
            assert (
                row.base_sha256
                == hashlib.sha256(",".join(rule_spans).encode()).hexdigest()
            )
