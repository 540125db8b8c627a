"""Find benchmark items in documents by a prefix-filtered set similarity join (Xiao et al., 2008).

A *passage* is an item, or one window of an item, represented as a set of word shingles. A document
span *contains* a passage if it is no longer than the passage and includes the required number of
its shingles.

1. A single Bloom filter scan collects each document's *hits*: the shingles that may occur in the
   benchmark.
2. Each passage's shingles are sorted by corpus frequency, rarest first. A span with none of the
   first ``size - required + 1`` cannot contain the passage, so only this *prefix* is joined.
3. A candidate is pruned if the document has too few hits (length filter), or if too few shingles
   follow the matched one in the passage's sort order or surround it in the document (positional
   filter).
4. The remaining candidates are verified against the shingle text, over every passage-sized span
   around the hit.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.llm.batches import map_slices, nest, expand_ranges
from tillwise.llm.bloom import build_bloom_filter, may_contain
from tillwise.llm.documents import KEY_TYPE, document_key, sanitize_text, exclude_keys
from tillwise.llm.spans import merge_spans
from tillwise.llm.words import LOWER_CASE_NO_PUNCTUATION, shingle_hashes, split_words
from tillwise.operators.joins import join_skewed_with_counts, join_skewed
from tillwise.sources.scratch import materialize


def find_overlaps(
    docs: DataFrame,
    items: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    window_words: int | None = None,
) -> DataFrame:
    """Return the document spans that contain at least ``threshold`` of an item's distinct shingles.

    ``items`` must have ``item_id`` and ``text``. If ``window_words`` is set, each sliding window of
    that many words is matched independently. An item shorter than a window or shingle is treated as
    a single window or shingle. Each output row has ``doc_id``, ``item_id``, the word offsets
    ``start`` and ``end`` (exclusive), the ``containment`` score, and ``verbatim``, which flags an
    exact match with the passage.
    """
    item_passages = _item_passages(items, window_words)
    _, overlaps = _set_similarity_join(docs, item_passages, threshold, shingle_words)
    return (
        join_skewed(overlaps, item_passages.drop("text"), "passage", "key")
        .select("key.doc_id", "item_id", "start", "end", "containment", "verbatim")
        .distinct()
    )


def detect_contamination(
    docs: DataFrame, items: DataFrame, window_words: int = 10, shingle_words: int = 5
) -> DataFrame:
    """Find the spans in each document that exactly match a ``window_words``-word window of an item.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. The
    result has ``doc_id``, ``n_words``, the matched ``spans``, the matched word count ``n_hit``, and
    ``item_ids``.

    Text that is null or has no words never matches, in either table. An item with a null ID still
    matches but is omitted from ``item_ids``, and duplicate items are listed once. A null ``doc_id``
    is preserved and duplicate documents each get a result. Long texts are not truncated. Empty
    ``docs`` produces no rows, empty ``items`` produces no matches, and other columns are ignored.
    """
    item_passages = _item_passages(items, window_words)
    scanned, overlaps = _set_similarity_join(docs, item_passages, 1.0, shingle_words)
    overlaps = materialize(overlaps.filter("verbatim"))
    spans = merge_spans(overlaps, ["key"]).groupBy("key")
    spans = spans.agg(
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"),
        F.sum(F.col("end") - F.col("start")).alias("n_hit"),
    )
    matches = join_skewed(
        overlaps, item_passages.drop("text"), "passage", "key"
    ).groupBy("key")
    matches = matches.agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
    return scanned.join(spans.join(matches, "key"), "key", "left").select(
        "key.doc_id",
        "n_words",
        F.zeroifnull("n_hit").alias("n_hit"),
        *(F.coalesce(name, F.array()).alias(name) for name in ("spans", "item_ids")),
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, window_words: int = 10, shingle_words: int = 5
) -> DataFrame:
    """Drop the rows where ``detect_contamination`` finds a match, preserving all columns."""
    _, overlaps = _set_similarity_join(
        docs, _item_passages(items, window_words), 1.0, shingle_words
    )
    return exclude_keys(
        docs, materialize(overlaps.filter("verbatim").select("key").distinct())
    )


def _item_passages(items: DataFrame, window_words: int | None) -> DataFrame:
    """Split items into passages: ``item_id``, normalised ``text`` and its digest, ``passage``."""

    def extract_passages(batch: pa.RecordBatch) -> list:
        words = split_words(batch["text"], LOWER_CASE_NO_PUNCTUATION)
        starts, ends, row_indices = words.shingles(window_words or len(words.starts))
        return [batch["item_id"].take(row_indices), list(words.phrases(starts, ends))]

    texts = items.select("item_id", sanitize_text())
    passages = map_slices(texts, extract_passages, texts.schema.toNullable().toDDL())
    return materialize(
        passages.distinct().withColumn("passage", F.unhex(F.sha1("text")))
    )


def _set_similarity_join(
    docs: DataFrame, item_passages: DataFrame, threshold: float, shingle_words: int
) -> tuple[DataFrame, DataFrame]:
    """Return the scanned documents and the verified overlaps by ``key`` and ``passage``."""
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError(
            "the threshold must lie in (0, 1] and a shingle must have a word"
        )
    passages = materialize(
        item_passages.select("passage", "text")
        .distinct()
        .withColumn("words", F.split("text", " "))
        .selectExpr(
            "passage",
            "text",
            f"least(size(words), {shingle_words}) AS width",
            "size(words) - width + 1 AS length",
            "transform(sequence(1, length), i -> concat_ws(' ', slice(words, i, width))) shingles",
            "size(array_distinct(shingles)) AS size",
            f"ceil({threshold}BD * size) AS required",
        )
    )
    widths, max_length, n_shingles = passages.selectExpr(
        "collect_set(width)", "ifnull(max(length), 1)", "zeroifnull(sum(size))"
    ).first()
    scanned = _scan(
        docs, build_bloom_filter(_shingle_hashes(passages), n_shingles), widths or [1]
    )
    nearby_expr = f"slice(hits, greatest(i + 2 - {max_length}, 1), {2 * max_length - 1}) AS nearby"
    hits = scanned.selectExpr(
        "key",
        "size(hits) AS n_hits",
        f"inline(transform(hits, (hit, i) -> struct(hit.position, hit.shingle, {nearby_expr})))",
    )
    frequencies = scanned.select(F.explode("hits.shingle").alias("shingle")).groupBy(
        "shingle"
    )
    prefixes = _build_prefix_index(passages, materialize(frequencies.count()))
    return scanned, _verify_candidates(
        join_skewed_with_counts(hits, prefixes, "shingle", ["key", "position"])
    )


def _shingle_hashes(passages: DataFrame) -> DataFrame:
    def hash_batch(batch: pa.RecordBatch) -> list:
        words = split_words(batch["text"], LOWER_CASE_NO_PUNCTUATION)
        word_hashes = words.hashes()
        widths = batch["width"].to_numpy()
        hash_arrays = []
        for width in np.unique(widths).tolist():
            starts, _ = expand_ranges(
                words.bounds[:-1], batch["length"].to_numpy() * (widths == width)
            )
            hash_arrays.append(shingle_hashes(word_hashes, width)[starts])
        return [np.concatenate(hash_arrays).view(np.int64)]

    return map_slices(
        passages.select("text", "width", "length"), hash_batch, "hash bigint"
    )


def _scan(docs: DataFrame, bloom_filter: np.ndarray, widths: list[int]) -> DataFrame:
    """Return each row's ``key``, ``n_words`` and ``hits`` (sorted by shingle width and position)."""
    bloom_broadcast = docs.sparkSession.sparkContext.broadcast(bloom_filter)

    def scan_batch(batch: pa.RecordBatch) -> list:
        words = split_words(batch["text"], LOWER_CASE_NO_PUNCTUATION)
        hashes, matches = words.hashes(), []
        for width in widths:
            starts = may_contain(
                bloom_broadcast.value, shingle_hashes(hashes, width).view(np.int64)
            )
            row_indices = words.bounds.searchsorted(starts, "right") - 1
            within_text = starts + width <= words.bounds[row_indices + 1]
            matches.append(
                np.array([row_indices, starts, starts + width])[:, within_text]
            )
        matches = np.hstack(matches)
        row_indices, starts, ends = matches[:, np.argsort(matches[0], kind="stable")]
        shingles = pa.array(words.phrases(starts, ends), pa.binary()).view(pa.string())
        hits = pa.record_batch(
            {"position": starts - words.bounds[row_indices], "shingle": shingles}
        )
        offsets = row_indices.searchsorted(range(len(batch) + 1))
        return [batch["key"], words.per_text(), nest(hits.to_struct_array(), offsets)]

    ddl = f"key {KEY_TYPE}, n_words bigint, hits array<struct<position: bigint, shingle: string>>"
    return materialize(
        map_slices(docs.select(document_key(), sanitize_text()), scan_batch, ddl)
    )


def _build_prefix_index(passages: DataFrame, frequencies: DataFrame) -> DataFrame:
    """Return each prefix ``shingle`` found in the corpus, with its passage and 0-based ``rank``."""
    shingles = passages.selectExpr(
        "passage", "explode(array_distinct(shingles)) AS shingle"
    )
    by_rarity = F.sort_array(F.collect_list(F.struct("count", "shingle"))).alias(
        "by_rarity"
    )
    return materialize(
        join_skewed(shingles, frequencies, "shingle", "passage", "left")
        .fillna({"count": 0})
        .groupBy("passage")
        .agg(by_rarity)
        .join(passages.drop("text"), "passage")
        .selectExpr(
            "*", "posexplode(slice(by_rarity, 1, size - required + 1)) AS (rank, token)"
        )
        .select("token.*", "rank", *passages.drop("text").columns)
        .filter("count > 0")
    )


def _verify_candidates(candidates: DataFrame) -> DataFrame:
    """Apply length and positional filters, then score each span starting at a shared shingle."""
    in_range_expr = "filter(nearby, hit -> abs(hit.position - position) < length)"
    shared_expr = "filter(nearby, hit -> array_contains(shingles, hit.shingle))"
    return (
        candidates.filter("n_hits >= required")
        .withColumn("nearby", F.expr(in_range_expr))
        .filter("least(size - rank, size(nearby)) >= required")
        .withColumn("shared", F.expr(shared_expr))
        .filter("size(shared) >= required")
        .selectExpr(
            "*",
            "explode(slice(shared.position, 1, size(shared) - required + 1)) AS start",
        )
        .filter("start <= position")
        .selectExpr(
            "*",
            "filter(shared, hit -> hit.position - start BETWEEN 0 AND length - 1) AS inside",
            "size(array_distinct(inside.shingle)) AS overlap",
        )
        .filter("overlap >= required")
        .selectExpr(
            "key",
            "passage",
            "start",
            "array_max(inside.position) + width AS end",
            "overlap / size AS containment",
            "inside.shingle = shingles AS verbatim",
        )
    )
