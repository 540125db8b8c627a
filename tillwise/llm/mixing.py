"""Mix sources to target weights by balanced sampling of whole documents.

A source's target divided by its size is the expected number of copies of each of its documents.
The integer part is always taken. The fractional part is sampled with the cube method, which keeps
the source's word and document counts at their expected totals. For a large source, the flight
phase runs in many cells of bounded size. Undecided units are regrouped into fewer cells and the
phase repeats until a single cell remains for the landing phase.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.llm.batches import map_groups, map_slices, run_starts
from tillwise.llm.cube import LANDING_UNITS, flight_phase, landing_phase
from tillwise.llm.documents import (
    KEY_TYPE,
    document_key,
    fetch_documents,
    sanitize_text,
)
from tillwise.llm.words import PRESERVE_CASE, split_words
from tillwise.operators.joins import join_skewed_with_counts
from tillwise.operators.ordering import rank_rows
from tillwise.operators.totals import union_by_name
from tillwise.sources.scratch import materialize

CELL_ROWS = 2_000


def round_robin_weights(*weights: float) -> Column:
    """Assign the weights round-robin to the sources, ordered by code point with nulls last."""
    return F.lit([float(weight) for weight in weights])[
        (F.col("source_rank") - 1) % len(weights)
    ]


def plan_mix(
    docs: DataFrame,
    weight: Column,
    share: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute the number of ``copies`` of each row to include in the mix.

    The word budget, ``share`` of all words, is split across sources by ``weight``, an expression
    over ``source``, ``source_size`` and ``source_rank``. Each ``target`` is capped at
    ``max_repeats`` times the source's size, and the excess is redistributed to the other sources
    by weight. The result also contains ``doc_id``, ``source``, the row's ``size`` in words,
    ``source_size`` and the number of words sampled (``taken``).

    A null source is treated as its own source, and null ids are preserved. A null or empty text
    has size 0, and sources with no words are not sampled. Duplicate rows are separate sampling
    units, and equal sizes need no tie-breaker. Texts are never truncated, empty input returns no
    rows, and other columns are ignored. The result depends only on the rows and the ``seed``.
    """
    return _build_mix_plan(docs, weight, share, max_repeats, seed).select(
        "key.doc_id",
        "origin.source",
        "size",
        "source_size",
        "target",
        "copies",
        (F.col("size") * F.col("copies")).alias("taken"),
    )


def mix_documents(
    docs: DataFrame,
    weight: Column,
    share: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Replicate each row according to ``plan_mix``, numbering the copies from 1 in ``copy``.

    An existing ``copy`` column is replaced. Copies are summed over rows with the same id and text.
    """
    plan_by_key = _build_mix_plan(docs, weight, share, max_repeats, seed).groupBy("key")
    copy_counts = plan_by_key.agg(
        F.count("*").alias("n_rows"), F.sum("copies").alias("copies")
    )
    return (
        fetch_documents(docs, materialize(copy_counts.filter("copies > 0")))
        .withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
        .select(F.col("document").withField("copy", F.col("copy")).alias("document"))
        .select("document.*")
    )


def _build_mix_plan(
    docs: DataFrame, weight: Column, share: float, max_repeats: int, seed: int
) -> DataFrame:
    def count_words(batch: pa.RecordBatch) -> list:
        return [
            batch["key"],
            batch["origin"],
            split_words(batch["text"], PRESERVE_CASE).per_text(),
        ]

    # Wrap the source in a struct to make the join key null-safe.
    source_key = F.struct(F.col("source").cast("string").alias("source")).alias(
        "origin"
    )
    schema = f"key {KEY_TYPE}, origin struct<source: string>, size bigint"
    doc_sizes = materialize(
        map_slices(
            docs.select(document_key(), source_key, sanitize_text()),
            count_words,
            schema,
        )
    )
    sources = _source_targets(doc_sizes, weight, share, max_repeats)
    units = join_skewed_with_counts(doc_sizes, sources, "origin", ["key"]).withColumns(
        {
            "draw": F.xxhash64("key", F.lit(seed)),
            "copies": F.zeroifnull(F.try_divide("target", "source_size")),
        }
    )
    decided_dfs = []
    is_decided = F.col("copies") == F.floor("copies")
    while True:
        cell_id = F.shiftleft("source_rank", 32) + F.pmod("draw", "cells")
        units = units.withColumn("cell", cell_id)
        units = materialize(
            map_groups(units, "cell", _sample_copies, units.schema.toNullable().toDDL())
        )
        decided_dfs.append(units.filter(is_decided))
        next_n_cells = F.ceil(F.col("cells") * LANDING_UNITS / CELL_ROWS)
        units = units.filter(~is_decided).withColumn("cells", next_n_cells)
        if units.isEmpty():
            return union_by_name(decided_dfs).withColumn(
                "copies", F.col("copies").cast("bigint")
            )


def _source_targets(
    doc_sizes: DataFrame, weight: Column, share: float, max_repeats: int
) -> DataFrame:
    """Allocate the word budget to capped per-source targets by weighted water-filling."""
    source_sizes = materialize(
        doc_sizes.groupBy("origin").agg(
            F.sum("size").alias("source_size"), F.count("*").alias("count")
        )
    )
    n_sources, total_words = source_sizes.agg(
        F.count("*"), F.zeroifnull(F.sum("source_size"))
    ).first()
    sources = materialize(
        rank_rows(
            source_sizes, [F.asc_nulls_last("origin.source")], largest_group=n_sources
        )
        .select(
            *source_sizes.columns, "origin.source", F.col("rank").alias("source_rank")
        )
        .withColumn("weight", F.greatest(weight.cast("double"), F.lit(0.0)))
    )
    cap = F.col("source_size") * max_repeats
    words_per_weight = 0.0
    while True:
        is_capped = cap <= words_per_weight * F.col("weight")
        capped_words, uncapped_weight = sources.agg(
            F.zeroifnull(F.sum(F.when(is_capped, cap))),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if (
            not uncapped_weight
            or (new_ratio := (share * total_words - capped_words) / uncapped_weight)
            <= words_per_weight
        ):
            break
        words_per_weight = new_ratio
    target = F.least(cap, words_per_weight * F.col("weight"))
    n_cells = F.ceil(F.col("count") / CELL_ROWS)
    return sources.withColumns({"target": target, "cells": n_cells}).drop(
        "source", "weight"
    )


def _sample_copies(units: pa.RecordBatch) -> list:
    units = units.sort_by([(name, "ascending") for name in ("cell", "draw", "copies")])
    cell_ids = units["cell"].to_numpy()
    sizes = units["size"].to_numpy().astype(float)
    draws = units["draw"].to_numpy().view(np.uint64)
    inclusion_probs, base_copies = np.modf(units["copies"].to_numpy())
    inclusion_probs = flight_phase(inclusion_probs, sizes, draws, cell_ids)
    landing_indices = np.flatnonzero(
        (inclusion_probs % 1 > 0) & (units["cells"].to_numpy() == 1)
    )
    for indices in np.split(landing_indices, run_starts(cell_ids[landing_indices]))[1:]:
        inclusion_probs[indices] = landing_phase(
            inclusion_probs[indices], sizes[indices], draws[indices]
        )
    return [
        base_copies + inclusion_probs if name == "copies" else units[name]
        for name in units.column_names
    ]
