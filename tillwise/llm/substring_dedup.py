"""Remove substrings duplicated from earlier documents using seed-and-extend matching.

A *window* is ``min_words`` consecutive words. Winnowing (Schleimer, Wilkerson and Aiken, 2003)
selects the shingle with the minimum hash in each window as its *anchor*, so identical windows share
an anchor. A *seed* is one occurrence of an anchor, plus the consecutive windows that selected it.

1. Join documents on their anchors. Each seed is paired only with the anchor's first occurrence, its
   *source*, so the number of pairs is linear rather than quadratic in the number of documents that
   share a passage.
2. Fetch the block of text around each source and extend the match word by word in both directions.
3. Rejoin the few unresolved windows, using a hash of the full window as the join key. A window that
   shares an anchor with its source but differs elsewhere may still match a third document.
4. Merge overlapping or adjacent matches of at least ``min_words`` into maximal duplicate spans.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.llm.batches import map_slices, run_starts, unnest
from tillwise.llm.documents import document_key, sanitize_text
from tillwise.llm.spans import merge_spans
from tillwise.llm.words import PRESERVE_CASE, shingle_hashes, split_words
from tillwise.operators.joins import join_skewed_with_counts, join_sparse
from tillwise.sources.scratch import materialize, materialize_with_cleanup

BLOCK_WORDS = 256

_DOCUMENT_KEY_COLUMNS = ["doc_id", "version"]
_DOCUMENT_DDL = "doc_id bigint, version bigint"


class _WindowConfig(NamedTuple):
    """Window and anchor sizes, in words."""

    window: int
    anchor: int

    def block_start(self, block: np.ndarray) -> np.ndarray:
        """Return each block's start offset, padded to cover every window anchored in the block."""
        return np.maximum(block * BLOCK_WORDS - (self.window - self.anchor), 0)

    def block_stop(self, block: np.ndarray) -> np.ndarray:
        return (block + 1) * BLOCK_WORDS + self.window - 1


def find_duplicate_spans(
    docs: DataFrame, min_words: int = 50, anchor_words: int = 20
) -> DataFrame:
    """Find maximal spans covered by windows that also occur in a document with a smaller ID.

    Each row contains the ``doc_id``, a hash of its text (``version``), the word offsets ``start``
    and ``end`` (exclusive), and the ``source_id`` of an earlier document that contains part or all
    of the span.
    """
    if not 1 <= anchor_words <= min_words:
        raise ValueError("an anchor must have between one word and as many as a window")
    config = _WindowConfig(min_words, anchor_words)
    texts = _select_texts(docs).dropna(subset="doc_id")
    pairs = materialize_with_cleanup(
        docs.sparkSession, lambda: _pair_seeds(_extract_seeds(texts, config))
    )
    extended = materialize(_extend_pairs(texts, pairs, config))
    matches = extended.select(*_DOCUMENT_KEY_COLUMNS, F.inline("matches"))
    matches = matches.unionByName(_match_unresolved_windows(extended, config))
    return merge_spans(
        matches, _DOCUMENT_KEY_COLUMNS, F.min("source_id").alias("source_id")
    )


def remove_duplicate_spans(
    docs: DataFrame, min_words: int = 50, anchor_words: int = 20
) -> DataFrame:
    """Remove the spans that ``find_duplicate_spans`` detects in the original input from each row.

    Returns ``doc_id``, ``n_words``, ``n_removed``, the removed spans (``repeats``) and the
    remaining words joined by single spaces (``text``).

    Null text is treated as empty. Rows that share an ID, whether identical or not, are not
    deduplicated against each other and each produce an output row. Rows with a null ID are excluded
    from matching and keep all their words. Long texts are not truncated, empty input returns no
    rows, and extra columns are ignored.
    """
    spans = F.sort_array(F.collect_list(F.struct("start", "end", "source_id"))).alias(
        "repeats"
    )
    spans_by_doc = materialize_with_cleanup(
        docs.sparkSession,
        lambda: find_duplicate_spans(docs, min_words, anchor_words)
        .groupBy(*_DOCUMENT_KEY_COLUMNS)
        .agg(spans),
    )
    texts_with_spans = join_sparse(
        _select_texts(docs), spans_by_doc, _DOCUMENT_KEY_COLUMNS, "left"
    )
    repeats_ddl = "repeats array<struct<start: int, end: int, source_id: bigint>>"
    ddl = f"doc_id bigint, n_words bigint, n_removed bigint, {repeats_ddl}, text string"
    return map_slices(texts_with_spans, _remove_spans, ddl)


def _select_texts(docs: DataFrame) -> DataFrame:
    return docs.select(document_key(), sanitize_text()).select("key.*", "text")


def _extract_seeds(texts: DataFrame, config: _WindowConfig) -> DataFrame:
    """Return each seed's ``anchor``, ``position``, and ``first`` and ``last`` window offsets."""

    def winnow(rows: pa.RecordBatch) -> list:
        words = split_words(rows["text"], PRESERVE_CASE)
        anchor_hashes = shingle_hashes(words.hashes(), config.anchor)
        windows, row_indices = words.windows(config.window)
        anchor_positions = _sliding_argmin(
            anchor_hashes, config.window - config.anchor + 1
        )[windows]
        first = run_starts(anchor_positions)
        last = first + np.diff(first, append=len(anchor_positions)) - 1
        row_indices, doc_starts = row_indices[first], words.bounds[row_indices[first]]
        return [
            *(rows[name].take(row_indices) for name in _DOCUMENT_KEY_COLUMNS),
            anchor_hashes[anchor_positions[first]].view(np.int64),
            *(
                offsets - doc_starts
                for offsets in (anchor_positions[first], windows[first], windows[last])
            ),
        ]

    ddl = f"{_DOCUMENT_DDL}, anchor bigint, position int, first int, last int"
    return materialize(map_slices(texts, winnow, ddl))


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the leftmost argmin of each window of ``width`` hashes, by their upper 32 bits."""
    minima = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step
    return (minima & 0xFFFFFFFF).view(np.int64)


def _pair_seeds(seeds: DataFrame) -> DataFrame:
    """Pair seeds of shared anchors with their sources, grouped by document and source ``block``."""
    sources = _find_first_occurrences(seeds, "anchor", "version", "position")
    block_number = F.expr(f"source_position div {BLOCK_WORDS} AS number")
    block = F.struct("source_id", "source_version", block_number)
    seed = F.struct("position", "first", "last", "source_position")
    return (
        join_skewed_with_counts(seeds, sources, "anchor", ["doc_id", "position"])
        .filter(
            "doc_id != source_id OR version != source_version OR position != source_position"
        )
        .groupBy(*_DOCUMENT_KEY_COLUMNS, block.alias("block"))
        .agg(F.sort_array(F.collect_list(seed)).alias("seeds"))
    )


def _find_first_occurrences(rows: DataFrame, key: str, *columns: str) -> DataFrame:
    """Return the ``count`` and first occurrence of each ``key`` found in multiple documents."""
    key_stats = rows.groupBy(key).agg(
        F.count("*").alias("count"),
        F.max("doc_id").alias("latest"),
        F.min("doc_id").alias("source_id"),
        *(F.min_by(name, "doc_id").alias(f"source_{name}") for name in columns),
    )
    return materialize(key_stats.filter("source_id < latest").drop("latest"))


def _extract_source_blocks(
    texts: DataFrame, pairs: DataFrame, config: _WindowConfig
) -> DataFrame:
    """Return the text (``excerpt``) and pair ``count`` of each source block in ``pairs``."""
    requested_blocks = (
        pairs.groupBy("block")
        .count()
        .groupBy(
            F.expr("block.source_id AS doc_id"),
            F.expr("block.source_version AS version"),
        )
        .agg(F.collect_list(F.struct("block", "count")).alias("wanted"))
    )

    def extract_excerpts(rows: pa.RecordBatch) -> list:
        words = split_words(rows["text"], PRESERVE_CASE)
        requests, offsets = unnest(rows["wanted"])
        blocks, counts = requests.flatten()
        block_numbers = blocks.field("number").to_numpy()
        row_indices = np.repeat(np.arange(len(rows)), np.diff(offsets))
        doc_starts = words.bounds[row_indices]
        doc_ends = words.bounds[row_indices + 1]
        stops = np.minimum(doc_starts + config.block_stop(block_numbers), doc_ends)
        return [
            blocks,
            counts,
            list(words.phrases(doc_starts + config.block_start(block_numbers), stops)),
        ]

    sources = join_sparse(
        texts, materialize(requested_blocks), _DOCUMENT_KEY_COLUMNS, "inner"
    )
    block_ddl = (
        "block struct<source_id: bigint, source_version: bigint, number: bigint>"
    )
    return materialize(
        map_slices(
            sources, extract_excerpts, f"{block_ddl}, count bigint, excerpt binary"
        )
    )


def _extend_pairs(
    texts: DataFrame, pairs: DataFrame, config: _WindowConfig
) -> DataFrame:
    """Return the ``matches`` and unresolved windows (``open``) of each paired document."""
    sources = (
        join_skewed_with_counts(
            pairs,
            _extract_source_blocks(texts, pairs, config),
            "block",
            _DOCUMENT_KEY_COLUMNS,
        )
        .repartition(*_DOCUMENT_KEY_COLUMNS)
        .groupBy(*_DOCUMENT_KEY_COLUMNS)
        .agg(
            F.expr(
                "collect_list(struct(block.source_id, block.number, excerpt, seeds)) sources"
            )
        )
    )
    paired_keys = materialize(pairs.select(*_DOCUMENT_KEY_COLUMNS).distinct())
    paired_texts = join_sparse(texts, paired_keys, _DOCUMENT_KEY_COLUMNS, "left_semi")
    ddl = (
        f"{_DOCUMENT_DDL}, matches array<struct<start: int, end: int, source_id: bigint>>, "
        "open array<struct<start: int, digest: binary>>"
    )
    return map_slices(
        paired_texts.join(sources, _DOCUMENT_KEY_COLUMNS),
        lambda rows: _extend_rows(rows, config),
        ddl,
    )


def _extend_rows(rows: pa.RecordBatch, config: _WindowConfig) -> list:
    sources, source_offsets = unnest(rows["sources"])
    source_ids, block_numbers, excerpts, seed_lists = sources.flatten()
    seeds, seed_offsets = unnest(seed_lists)
    seeds = np.column_stack(seeds.flatten())
    seeds[:, -1] -= np.repeat(
        config.block_start(block_numbers.to_numpy()), np.diff(seed_offsets)
    )
    words = split_words(
        pa.concat_arrays([rows["text"].cast(excerpts.type), excerpts]), PRESERVE_CASE
    )
    word_ids = np.split(
        words.strings().dictionary_encode().indices.to_numpy(), words.bounds[1:-1]
    )
    source_ids, all_matches, all_unresolved = source_ids.to_pylist(), [], []

    for row_idx, doc_id in enumerate(rows["doc_id"].to_pylist()):
        blocks = range(*source_offsets[row_idx : row_idx + 2])
        matches = []
        for block in blocks:
            if source_ids[block] < doc_id:
                block_seeds = seeds[slice(*seed_offsets[block : block + 2])]
                spans = _extend_seeds(
                    word_ids[row_idx],
                    word_ids[len(rows) + block],
                    block_seeds,
                    config.window,
                )
                matches += [(start, end, source_ids[block]) for start, end in spans]
        _, first, last, _ = seeds[
            seed_offsets[blocks.start] : seed_offsets[blocks.stop]
        ].T
        is_unresolved = _coverage_mask(first, last + 1, len(word_ids[row_idx]))
        for start, end, _ in matches:
            is_unresolved[start : end - config.window + 1] = False
        starts = np.flatnonzero(is_unresolved)
        phrases = words.phrases(
            *(words.bounds[row_idx] + starts + n for n in (0, config.window))
        )
        all_matches.append(matches)
        all_unresolved.append(
            list(zip(starts.tolist(), map(xxhash.xxh128_digest, phrases), strict=True))
        )
    return [
        *(rows[name] for name in _DOCUMENT_KEY_COLUMNS),
        all_matches,
        all_unresolved,
    ]


def _extend_seeds(
    target: np.ndarray, source: np.ndarray, seeds: np.ndarray, min_words: int
) -> Iterator[tuple[int, int]]:
    """Extend seeds in both directions until a mismatch; yield spans of at least ``min_words``."""
    start = end = 0
    for position, first, last, source_position in seeds.tolist():
        if first < start or last + min_words > end:
            start = position - _common_prefix_length(
                target[:position][::-1], source[:source_position][::-1]
            )
            end = position + _common_prefix_length(
                target[position:], source[source_position:]
            )
            if end - start >= min_words:
                yield start, end


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    length = min(len(left), len(right))
    (mismatches,) = (left[:length] != right[:length]).nonzero()
    return int(mismatches[0]) if len(mismatches) else length


def _coverage_mask(starts: np.ndarray, ends: np.ndarray, length: int) -> np.ndarray:
    """Return a boolean mask of size ``length`` marking positions in any ``[start, end)`` range."""
    deltas = np.bincount(starts, minlength=length + 1) - np.bincount(
        ends, minlength=length + 1
    )
    return deltas.cumsum()[:length] > 0


def _match_unresolved_windows(extended: DataFrame, config: _WindowConfig) -> DataFrame:
    windows = extended.select(*_DOCUMENT_KEY_COLUMNS, F.inline("open"))
    return (
        join_skewed_with_counts(
            windows,
            _find_first_occurrences(windows, "digest"),
            "digest",
            ["doc_id", "start"],
        )
        .filter("doc_id > source_id")
        .select(
            *_DOCUMENT_KEY_COLUMNS,
            "start",
            (F.col("start") + config.window).alias("end"),
            "source_id",
        )
    )


def _remove_spans(rows: pa.RecordBatch) -> list:
    words = split_words(rows["text"], PRESERVE_CASE)
    spans, offsets = unnest(rows["repeats"])
    doc_starts = np.repeat(words.bounds[:-1], np.diff(offsets))
    starts, ends = (
        doc_starts + spans.field(name).to_numpy() for name in ("start", "end")
    )
    remaining_words = words.without(_coverage_mask(starts, ends, words.bounds[-1]))
    n_words = words.per_text()
    text = remaining_words.joined().view(pa.string())
    return [
        rows["doc_id"],
        n_words,
        n_words - remaining_words.per_text(),
        rows["repeats"],
        text,
    ]
