"""Identify the language of web pages by combining evidence from their text, markup and URL.

The posterior P(language | page) is proportional to:

    P(text | language) * P(declared | language) * P(language | host)

Only the first factor needs labelled text. The others are estimated from the pages themselves, by
aggregating each page's *votes*: its text-only posterior, weighted by text length. Priors are
smoothed hierarchically: host towards domain, domain towards public suffix, and suffix towards the
whole corpus. Each level leaves out the votes of the child being estimated, so no page contributes
to its own prior. A long text therefore dominates the prediction, while a short or empty one falls
back on the declared language and the host prior.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.llm.batches import map_slices, nest
from tillwise.llm.documents import sanitize_text
from tillwise.llm.language_profiles import (
    BUCKET_BITS,
    LETTERS,
    LanguageProfiles,
    log_likelihoods,
)
from tillwise.llm.markup import (
    extract_declared_language,
    extract_domain,
    extract_host,
    extract_public_suffix,
    extract_visible_text,
)
from tillwise.llm.words import split_words
from tillwise.operators.joins import join_skewed_with_counts
from tillwise.sources.scratch import materialize
from tillwise.sources.tables import create_local_dataframe

UNDETERMINED = "und"
# Word count at which a page's vote has a weight of 0.5.
HALF_VOTE_WORDS = 5
# Prior probability that a page's declared language is correct.
DECLARATION_TRUST = 0.9


def identify_languages(
    pages: DataFrame, profiles: LanguageProfiles, prior_weight: float = 5.0
) -> DataFrame:
    """Return the most probable ``lang`` for each page, with its ``probability``.

    The result also has ``page_id``, ``host``, and the prediction from each signal alone:
    ``text_lang``, ``declared_lang`` and ``host_lang``. ``prior_weight`` is the smoothing strength:
    in each estimate, the parent level counts as that many pages.

    HTML that is null or has no words provides no evidence (``text_lang`` is null), nor does a
    declared language with no profile. Pages with a null or unparseable URL share the empty host.
    Ties resolve to the first language code, null IDs are preserved, and duplicate rows each vote
    and get a result. Long pages are not truncated. Empty ``pages`` produces no rows, empty
    ``profiles`` produces ``und``, and other columns are ignored.
    """
    if not profiles.languages:
        profiles = LanguageProfiles([UNDETERMINED], np.zeros((1, 1 << BUCKET_BITS)))
    languages = profiles.languages
    codes = F.lit(profiles.languages)
    evidence = materialize(_page_evidence(pages, profiles))
    corpus_prior, declarations = _corpus_estimates(evidence, languages, prior_weight)

    def get_top_language(scores: Column | str) -> Column:
        return F.element_at(
            codes, F.array_position(scores, F.array_max(scores)).cast("int")
        )

    def compute_joint_probability(likelihood: Column, i: Column) -> Column:
        own_vote = F.col("votes")[i]
        p_declared = (F.col("declaring_so")[i] - own_vote) / (
            F.col("declaring_any")[i] - own_vote
        )
        return likelihood * F.coalesce(p_declared, F.lit(1.0)) * F.col("prior")[i]

    return (
        _with_priors(
            evidence,
            ["host", "domain", "suffix"],
            "page_id",
            corpus_prior,
            prior_weight,
        )
        .join(F.broadcast(declarations), "declared_lang", "left")
        .withColumn("joint", F.transform("likelihoods", compute_joint_probability))
        .select(
            "page_id",
            "host",
            get_top_language("joint").alias("lang"),
            (F.array_max("joint") / _array_sum("joint")).alias("probability"),
            F.when(F.array_max("votes") > 0, get_top_language("likelihoods")).alias(
                "text_lang"
            ),
            "declared_lang",
            get_top_language("prior").alias("host_lang"),
        )
    )


def _page_evidence(pages: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Return each page's URL levels, declared language, normalised ``likelihoods`` and ``votes``."""
    model = pages.sparkSession.sparkContext.broadcast(profiles.log_probabilities)
    parsed = pages.select(
        F.col("page_id").cast("bigint"),
        extract_host(F.col("url")).alias("host"),
        extract_declared_language(sanitize_text("html")).alias("declared_lang"),
        extract_visible_text(sanitize_text("html")).alias("text"),
    )

    def score_batch(batch: pa.RecordBatch) -> list:
        words = split_words(batch["text"], LETTERS)
        log_scores = log_likelihoods(words, model.value)
        n_words = words.per_text()[:, None]
        likelihoods = np.exp(
            log_scores - np.logaddexp.reduce(log_scores, axis=1, keepdims=True)
        )
        votes = likelihoods * n_words / (n_words + HALF_VOTE_WORDS)
        offsets = np.arange(len(batch) + 1) * log_scores.shape[1]
        return [
            *batch.columns[:3],
            nest(likelihoods.ravel(), offsets),
            nest(votes.ravel(), offsets),
        ]

    ddl = "page_id bigint, host string, declared_lang string"
    scored = map_slices(
        parsed, score_batch, f"{ddl}, likelihoods array<double>, votes array<double>"
    )
    host = F.col("host")
    return scored.withColumns(
        {"domain": extract_domain(host), "suffix": extract_public_suffix(host)}
    )


def _corpus_estimates(
    evidence: DataFrame, languages: list[str], prior_weight: float
) -> tuple[list[float], DataFrame]:
    """Return the corpus language distribution and a lookup table keyed by declared language.

    For each true language, a row holds the smoothed votes of pages that declare the row's language
    (``declaring_so``) and of pages that declare any known language (``declaring_any``). Their ratio
    is P(declared | language).
    """
    n_languages = len(languages)
    known_lang = F.when(F.col("declared_lang").isin(languages), F.col("declared_lang"))
    vote_sums = dict(
        evidence.groupBy(known_lang).agg(_sum_votes(n_languages)).collect()
    )
    totals = np.sum([np.ones(n_languages), *vote_sums.values()], axis=0)
    declared_prior = (
        DECLARATION_TRUST * np.eye(n_languages) + (1 - DECLARATION_TRUST) / n_languages
    )
    declared_votes = np.array(
        [vote_sums.get(code, [0] * n_languages) for code in languages], float
    )
    declared_votes += prior_weight * declared_prior
    declared_totals = declared_votes.sum(axis=0).tolist()
    rows = [
        (*row, declared_totals)
        for row in zip(languages, declared_votes.tolist(), strict=True)
    ]
    ddl = (
        "declared_lang string, declaring_so array<double>, declaring_any array<double>"
    )
    return (totals / totals.sum()).tolist(), create_local_dataframe(
        evidence.sparkSession, rows, ddl
    )


def _with_priors(
    df: DataFrame,
    levels: Sequence[str],
    id_col: str,
    corpus_prior: list[float],
    prior_weight: float,
) -> DataFrame:
    """Add each row's ``prior``: the votes of its siblings, smoothed towards its parent's prior.

    ``id_col`` identifies each row, and ``levels`` lists its ancestor columns, nearest first.
    """
    if not levels:
        return df.withColumn("prior", F.lit(corpus_prior))
    grouped = df.groupBy(*levels).agg(
        _sum_votes(len(corpus_prior)), F.count("*").alias("count")
    )
    parents = _with_priors(
        materialize(grouped), levels[1:], levels[0], corpus_prior, prior_weight
    )
    pooled = F.zip_with(
        "votes", "prior", lambda votes, prior: votes + prior_weight * prior
    )
    parents = parents.select(levels[0], "count", pooled.alias("pooled"))
    # Clamp to a small positive value so that rounding errors cannot zero out a language's weight.
    leave_one_out = F.zip_with(
        "pooled", "votes", lambda total, own: F.greatest(total - own, F.lit(1e-12))
    )
    return (
        join_skewed_with_counts(df, parents, levels[0], [id_col])
        .withColumn("pooled", leave_one_out)
        .withColumn("total", _array_sum("pooled"))
        .withColumn(
            "prior", F.transform("pooled", lambda weight: weight / F.col("total"))
        )
        .drop("pooled", "total")
    )


def _sum_votes(n_languages: int) -> Column:
    return F.array(*(F.sum(F.col("votes")[i]) for i in range(n_languages))).alias(
        "votes"
    )


def _array_sum(column: str) -> Column:
    return F.aggregate(column, F.lit(0.0), lambda acc, x: acc + x)
