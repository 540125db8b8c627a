"""Score documents with a context-tree language model and a unigram baseline fit on the corpus."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.llm.context_tree import MAX_DEPTH, fit_context_tree
from tillwise.llm.documents import document_id, sanitize_text
from tillwise.llm.features import (
    FeatureExtractor,
    ValueTable,
    count_features,
    sum_values,
)
from tillwise.llm.words import LOWER_CASE, split_words
from tillwise.sources.scratch import materialize


def score_documents(
    docs: DataFrame, held_out: Column, depth: int = MAX_DEPTH
) -> DataFrame:
    """Train on the rows that are not ``held_out``, then score every row.

    Both models tokenize a text into words, with ASCII letters lowercased, followed by an
    end-of-text token. The context tree reads the tokens as bytes, with a single space between
    words. Each output row contains:

    - ``doc_id`` and ``held_out``;
    - ``n_tokens``, the number of those seen in training (``n_known``), and the total number of
      training tokens (``train_tokens``);
    - ``base_score``, the log10 probability under the unigram model with add-one smoothing;
    - ``score``, the log10 probability under the context tree, also given as ``bits_per_byte``.

    A null or empty text has only the end-of-text token, and a null ``held_out`` is treated as
    false. Null ids are preserved. Duplicate rows are trained on and scored once per occurrence.
    Texts are never truncated, empty input returns no rows, and other columns are ignored. With no
    training data, every byte costs eight bits.
    """
    is_training = (~held_out.eqNullSafe(True)).alias("training")
    texts = docs.select(document_id(), is_training, sanitize_text())
    word_extractor = FeatureExtractor("binary", _extract_words)
    vocabulary = materialize(count_features(texts, word_extractor))
    n_words, n_distinct = (
        vocabulary.filter("count > 0").agg(F.sum("count"), F.count("*")).first()
    )
    n_end_tokens = docs.filter(is_training).count()
    train_tokens = (n_words or 0) + n_end_tokens
    vocab_size = n_distinct + (n_end_tokens > 0)

    word_stats = {
        "n_words": F.lit(1),
        "n_known": (F.col("count") > 0).cast("int"),
        "log_count": F.log10(F.col("count") + 1),
        "n_bytes": F.octet_length("feature") + 1,
    }
    unigrams = ValueTable(
        word_extractor, vocabulary.withColumns(word_stats), list(word_stats)
    )
    n_tokens = F.col("n_words") + 1
    log_counts = F.col("log_count") + F.log10(F.lit(n_end_tokens + 1))
    return sum_values(texts, [unigrams, fit_context_tree(texts, depth)]).select(
        "doc_id",
        (~F.col("training")).alias("held_out"),
        n_tokens.cast("bigint").alias("n_tokens"),
        (F.col("n_known") + int(n_end_tokens > 0)).cast("bigint").alias("n_known"),
        F.lit(train_tokens).cast("bigint").alias("train_tokens"),
        (log_counts - n_tokens * F.log10(F.lit(train_tokens + vocab_size + 1))).alias(
            "base_score"
        ),
        "score",
        F.expr("-score / log10(2) / greatest(n_bytes, 1) AS bits_per_byte"),
    )


def _extract_words(texts: pa.Array) -> Iterator[tuple[pa.Array, np.ndarray]]:
    words = split_words(texts, LOWER_CASE)
    yield words.strings(), words.bounds
