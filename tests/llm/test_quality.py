"""Test text metrics against a pure Python reference and the label model against ground truth."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.made_up import (
    create_documents_df,
    edge_case_documents,
    generate_text,
    collect_row_counts,
    words,
)
from tests.support import get_physical_plan
from tillwise.llm.documents import read_corpus_table
from tillwise.llm.label_model import fit_label_model
from tillwise.llm.quality import assess_quality, filter_by_quality
from tillwise.llm.queries import quality_verdicts
from tillwise.llm.text_metrics import compute_text_metrics
from tillwise.sources.tables import create_local_dataframe

BASE_METRIC_COLUMNS = (
    "n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
)


def reference_base_metrics(text: str | None) -> tuple:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[i : i + 8]) for i in range(len(tokens) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            i + k
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for k in range(8)
        }
    )
    n_symbols, n_dup_lines = len(re.findall("[#*$%&|<>]", text or "")), len(
        lines
    ) - len(set(lines))
    base_failed = len(tokens) < 20 or 100 * n_repeat_words > 30 * len(tokens)
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        n_dup_lines,
        n_repeat_words,
        base_failed,
    )


def test_metrics_match_reference(spark):
    rng, fragments = random.Random(4), ["a "] * 6 + ["b ", "b\n", "\n", " \r\n", "#é "]
    rows = [
        (i, "".join(rng.choices(fragments, k=i))) for i in range(90)
    ] + edge_case_documents()
    expected = Counter((doc_id, *reference_base_metrics(text)) for doc_id, text in rows)
    assessed_df = assess_quality(create_documents_df(spark, rows))
    assert collect_row_counts(assessed_df, "doc_id", *BASE_METRIC_COLUMNS) == expected
    assert assessed_df.where("base_failed AND kept").isEmpty()


def test_physical_plan_has_no_python_udfs(spark):
    docs = create_documents_df(spark, [])
    for df in (docs.select(compute_text_metrics(F.col("text"))), assess_quality(docs)):
        assert not re.search("Python|Pandas|InArrow", get_physical_plan(df))
        assert df.count() == 0


def test_label_model_recovers_accuracies_without_labels(spark):
    rng = np.random.default_rng(0)
    accuracy_on_good = np.array([0.99, 0.95, 0.9, 0.8, 0.6])
    accuracy_on_bad = np.array([0.6, 0.9, 0.85, 0.95, 0.55])
    is_good = rng.random((20_000, 1)) < 0.7
    is_correct = rng.random((len(is_good), 5)) < np.where(
        is_good, accuracy_on_good, accuracy_on_bad
    )
    votes = np.where(is_correct == is_good, 1, -1) * (
        rng.random(is_correct.shape) < 0.8
    )
    model = fit_label_model(
        create_local_dataframe(spark, votes[:, None].tolist(), "votes array<int>"), 5
    )
    assert model.share_good == pytest.approx(0.7, abs=0.02)
    assert model.accuracy_on_good == pytest.approx(accuracy_on_good, abs=0.03)
    assert model.accuracy_on_bad == pytest.approx(accuracy_on_bad, abs=0.03)


def test_drops_corrupted_text_but_tolerates_one_weak_rule_failure(spark):
    texts = [generate_text(seed, 150) for seed in range(200)]
    unpunctuated = [text.replace(".", "") for text in texts[150:170]]
    # Deliberately corrupt the text in three different ways.
    corrupted = [text.replace(" ", "### ") for text in texts[170:180]]
    corrupted += [text.upper().replace(" ", "!! ") for text in texts[180:190]]
    corrupted += [text.replace(" ", " | ") for text in texts[190:]]
    docs = create_documents_df(spark, enumerate(texts[:150] + unpunctuated + corrupted))
    assert collect_row_counts(filter_by_quality(docs)) == collect_row_counts(
        docs.where("doc_id < 170")
    )


def test_verdicts_match_held_out_labels(spark, medium_data):
    labels_df = read_corpus_table(spark, medium_data, "labels").selectExpr(
        "doc_id", "quality AS good"
    )
    verdicts_df = (
        quality_verdicts(spark, medium_data)
        .where("NOT base_failed")
        .join(labels_df, "doc_id")
    )
    keep_rate_by_label = dict(
        verdicts_df.groupBy("good").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert keep_rate_by_label[1] > 0.99 and keep_rate_by_label[0] < 0.05
