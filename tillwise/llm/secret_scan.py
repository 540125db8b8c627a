"""Detect and redact credentials in documents using regex rules and a character CNN.

Rule matches are always reported. The CNN scores every candidate in its context and adds those that
meet its threshold and are not already covered by another finding.
"""

from __future__ import annotations

from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tillwise.llm.documents import document_id, sanitize_text
from tillwise.llm.secret_examples import bootstrap_findings
from tillwise.llm.secret_model import SecretModel, fit_secret_model
from tillwise.llm.secret_patterns import (
    PREFILTER_PATTERN,
    RULES,
    find_candidate_spans,
    extract_candidate,
    find_rule_matches,
)

LEARNED_KIND = "learned"
SECRET_KINDS = (*RULES, LEARNED_KIND)
PLACEHOLDER = "[REDACTED]"

_SPANS_TYPE = (
    "array<struct<"
    "kind: string, start: bigint, end: bigint, secret_start: bigint, probability: double>>"
)


class Span(NamedTuple):
    """A finding's code point offsets, end exclusive. Only CNN findings have a probability."""

    kind: str
    start: int
    end: int
    secret_start: int
    probability: float | None = None


def scan_secrets(docs: DataFrame, model: SecretModel | None = None) -> DataFrame:
    """Return each row's ``doc_id`` and ``spans``, sorted by start, then in ``SECRET_KINDS`` order.

    A rule's span covers the full match, so an assignment's span starts at the name and its value
    at ``secret_start``. If ``model`` is omitted, one is trained on ``bootstrap_findings(docs)``.

    Null and empty texts have no spans, and null ids are preserved. Duplicate rows each get a
    result. Texts and candidates are never truncated, empty input returns no rows, and other
    columns are ignored.
    """
    model, arrow_type = model or _fit_default_model(docs), to_arrow_type(
        DataType.fromDDL(_SPANS_TYPE)
    )

    def scan(texts: pa.Array) -> pa.Array:
        spans_per_text = [[] for _ in range(len(texts))]
        for index in _find_candidate_indices(texts):
            spans_per_text[index] = _find_spans(texts[index].as_py(), model)
        return pa.array(spans_per_text, arrow_type)

    return docs.select(
        document_id(), F.arrow_udf(scan, _SPANS_TYPE)(sanitize_text()).alias("spans")
    )


def redact_secrets(docs: DataFrame, model: SecretModel | None = None) -> DataFrame:
    """Replace the secrets found by ``scan_secrets`` with ``PLACEHOLDER``, merging overlaps.

    All rows are returned with their other columns unchanged. Null texts are preserved.
    """
    model = model or _fit_default_model(docs)

    def redact(texts: pa.Array) -> pa.Array:
        redacted_texts = [None] * len(texts)
        for index in _find_candidate_indices(texts):
            text = texts[index].as_py()
            if spans := _find_spans(text, model):
                redacted_texts[index] = _redact_spans(text, spans)
        return pa.array(redacted_texts, pa.string())

    return docs.withColumn(
        "text", F.coalesce(F.arrow_udf(redact, "string")(sanitize_text()), "text")
    )


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated list of ``kind:start:end``."""
    formatted = F.transform(
        spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
    )
    return F.array_join(formatted, ",")


def _fit_default_model(docs: DataFrame) -> SecretModel:
    return fit_secret_model(bootstrap_findings(docs))


def _find_candidate_indices(texts: pa.Array) -> list[int]:
    return pc.indices_nonzero(
        pc.match_substring_regex(texts, PREFILTER_PATTERN)
    ).to_pylist()


def _find_spans(text: str, model: SecretModel) -> list[Span]:
    spans = [
        Span(kind, *match.span(), match.start(1))
        for kind, match in find_rule_matches(text)
    ]
    if candidates := find_candidate_spans(text):
        probabilities = model.probabilities(
            [extract_candidate(text, *span) for span in candidates]
        )
        scored = zip(candidates, probabilities.tolist(), strict=True)
        spans += [
            Span(LEARNED_KIND, *span, span[0], p)
            for span, p in scored
            if p >= model.threshold
        ]
    selected_spans, max_end = [], 0
    for span in sorted(spans, key=lambda span: (span.secret_start, -span.end)):
        if span.kind != LEARNED_KIND or span.end > max_end:
            selected_spans.append(span)
        max_end = max(max_end, span.end)
    return sorted(
        selected_spans, key=lambda span: (span.start, SECRET_KINDS.index(span.kind))
    )


def _redact_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for start, end in sorted((span.secret_start, span.end) for span in spans):
        if start >= cursor:
            parts += [text[cursor:start], PLACEHOLDER]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
