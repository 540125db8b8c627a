"""Score document quality with weak supervision, weighting rule votes by estimated accuracy.

Failing one rule does not necessarily drop a document, while a rule that good text never fails
carries a high weight. Metrics, votes and the posterior are all built-in column expressions.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.llm.documents import document_id, sanitize_text
from tillwise.llm.label_model import ABSTAIN, ACCEPT, REJECT, fit_label_model
from tillwise.llm.text_metrics import compute_text_metrics
from tillwise.sources.scratch import materialize

# Hard limits that override the votes: minimum word count and maximum percentage of repeated words.
MIN_WORDS, MAX_REPEAT_PERCENT = 20, 30


class QualityRule(NamedTuple):
    """A labelling function that votes on ``measure``, a SQL expression over the text metrics.

    It accepts values within ``sound``, rejects values outside ``tolerable``, and abstains on
    anything else, including null.
    """

    name: str
    measure: str
    sound: tuple[float, float]
    tolerable: tuple[float, float]

    def vote(self) -> Column:
        value = F.expr(self.measure)
        accept_vote = F.when(value.between(*self.sound), ACCEPT)
        return accept_vote.when(~value.between(*self.tolerable), REJECT).otherwise(
            ABSTAIN
        )


_UNBOUNDED = float("inf")
RULES = (
    QualityRule("length", "n_words", (50, _UNBOUNDED), (MIN_WORDS, _UNBOUNDED)),
    QualityRule("word_length", "try_divide(word_chars, n_words)", (3.5, 7), (2.5, 10)),
    QualityRule("symbols", "try_divide(n_symbols, n_words)", (0, 0.02), (0, 0.1)),
    QualityRule("mark_runs", "try_divide(n_mark_runs, n_words)", (0, 0.02), (0, 0.15)),
    QualityRule("capitals", "try_divide(n_capital_runs, n_words)", (0, 0.1), (0, 0.4)),
    QualityRule(
        "letterless_words",
        "try_divide(n_letterless_words, n_words)",
        (0, 0.1),
        (0, 0.3),
    ),
    QualityRule(
        "stop_words",
        "if(n_words >= 50, n_stop_words, NULL)",
        (3, _UNBOUNDED),
        (1, _UNBOUNDED),
    ),
    QualityRule(
        "variety", "try_divide(ln(n_distinct_words), ln(n_words))", (0.8, 1), (0.65, 1)
    ),
    QualityRule(
        "repeated_phrases", "try_divide(n_repeat_words, n_words)", (0, 0.1), (0, 0.3)
    ),
    QualityRule(
        "repeated_lines", "try_divide(n_dup_lines, n_lines)", (0, 0.1), (0, 0.4)
    ),
    QualityRule(
        "line_ends",
        "if(n_lines >= 3, n_ended_lines / n_lines, NULL)",
        (0.7, 1),
        (0.25, 1),
    ),
)


def assess_quality(
    docs: DataFrame, rules: Sequence[QualityRule] = RULES, min_probability: float = 0.5
) -> DataFrame:
    """Return each row's ``doc_id``, text metrics and quality verdict.

    ``objections`` lists the rules that reject the row, ``quality`` is the posterior probability
    that it is good, and ``base_failed`` flags texts that are too short or too repetitive. A row is
    ``kept`` if ``base_failed`` is false and ``quality`` is at least ``min_probability``.

    Null and empty texts have no words and fail. Null ids are preserved. Duplicate rows each
    contribute votes and get the same verdict. Texts are never truncated, empty input returns no
    rows, and other columns are ignored.
    """
    return _assess(docs, document_id(), rules, min_probability)


def filter_by_quality(
    docs: DataFrame, rules: Sequence[QualityRule] = RULES, min_probability: float = 0.5
) -> DataFrame:
    """Return the rows that pass ``assess_quality``, with all columns unchanged."""
    assessed_df = _assess(docs, F.struct("*").alias("document"), rules, min_probability)
    return assessed_df.filter("kept").select("document.*")


def _assess(
    docs: DataFrame,
    passthrough_col: Column,
    rules: Sequence[QualityRule],
    min_probability: float,
) -> DataFrame:
    metrics_df = materialize(
        docs.select(
            passthrough_col, compute_text_metrics(sanitize_text()).alias("metrics")
        )
    )
    votes_df = metrics_df.select(metrics_df.columns[0], "metrics.*").withColumn(
        "votes", F.array(*(rule.vote() for rule in rules))
    )
    votes = F.col("votes")
    rule_names = F.lit([rule.name for rule in rules])
    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    verdict_cols = {
        "objections": F.filter(rule_names, lambda _, index: votes[index] == REJECT),
        "quality": fit_label_model(votes_df, len(rules)).probability(votes),
        "base_failed": (F.col("n_words") < MIN_WORDS) | is_repetitive,
    }
    is_kept = ~F.col("base_failed") & (F.col("quality") >= min_probability)
    return votes_df.withColumns(verdict_cols).withColumn("kept", is_kept).drop("votes")
