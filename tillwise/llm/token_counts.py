"""Compute exact token counts, tokenizing long documents in parallel as overlapping chunks.

The first chunk starts with the same tokens as the full document. If two consecutive chunks share a
restart point far enough from both chunk boundaries, the second chunk's tokens are correct from that
point on, so the counts can be merged there. If any overlap has no shared restart point, the
document is retried with larger overlaps, eventually falling back to a single chunk.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillwise.llm.batches import map_slices, text_slices
from tillwise.llm.documents import KEY_TYPE, document_key, sanitize_text
from tillwise.llm.encoders import ENCODERS, Encoder, Encoding
from tillwise.operators.joins import broadcast_if_small
from tillwise.operators.totals import union_by_name
from tillwise.session import get_shuffle_partitions
from tillwise.sources.scratch import materialize

CHUNK_GROWTH_FACTOR = 8

_CHUNK_DDL = f"key {KEY_TYPE}, n_bytes bigint, start bigint"
_RESTART_POINTS_TYPE = "array<struct<position: bigint, tokens_before: bigint>>"


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    chunk_chars: int = 32_768,
    overlap_chars: int = 256,
) -> DataFrame:
    """Return the ``doc_id``, ``n_bytes``, ``n_tokens`` and ``n_chunks`` of each row.

    Counts match encoding the full text without BOS/EOS tokens, truncation or padding.
    ``tokenizer_path`` is a ``tokenizers`` file (.json) or a ``sentencepiece`` model (.model) on the
    driver's local filesystem.

    Null text is treated as empty and null IDs are preserved. Duplicate rows each produce an output
    row, empty input returns no rows, and extra columns are ignored. Each task encodes one chunk at
    a time regardless of text length, but chunks grow if a text has a chunk-sized span with no
    restart point.
    """
    if min(chunk_chars, overlap_chars) < 1:
        raise ValueError("chunks and overlaps must have at least one character")
    path = Path(tokenizer_path)
    if path.suffix not in ENCODERS:
        raise ValueError(
            f"a tokenizer file ends in one of {', '.join(ENCODERS)}: {path}"
        )
    encoder_cls = ENCODERS[path.suffix]
    broadcast_model = docs.sparkSession.sparkContext.broadcast(path.read_bytes())

    def load_encoder() -> Encoder:
        return encoder_cls(broadcast_model.value)

    texts = docs.select(document_key(), sanitize_text())
    is_long = F.octet_length("text") > chunk_chars + overlap_chars
    results = [_count_single_chunk_texts(texts.where(~is_long), load_encoder)]
    pending = texts.where(is_long)
    while True:
        stride = max(chunk_chars, overlap_chars)
        chunks = _split_into_chunks(pending, stride, overlap_chars)
        merged_counts = materialize(
            _merge_chunk_counts(
                _encode_chunks(chunks, load_encoder, stride, overlap_chars)
            )
        )
        results.append(
            merged_counts.where("aligned")
            .withColumn("repeat", F.explode(F.sequence(F.lit(1), "n_rows")))
            .select("key.doc_id", "n_bytes", "n_tokens", "n_chunks")
        )
        unaligned_keys = merged_counts.where("NOT aligned").select("key")
        if unaligned_keys.isEmpty():
            return union_by_name(results)
        pending = texts.where(is_long).join(
            broadcast_if_small(unaligned_keys), "key", "left_semi"
        )
        overlap_chars *= CHUNK_GROWTH_FACTOR


def _with_encoder(
    batches: Iterator[pa.RecordBatch], load_encoder: Callable[[], Encoder]
) -> Iterator[tuple[pa.RecordBatch, Encoder]]:
    """Yield each batch slice with the encoder, loaded lazily so empty partitions skip the load."""
    encoder = None
    for batch in text_slices(batches):
        encoder = encoder or load_encoder()
        yield batch, encoder


def _count_single_chunk_texts(
    texts: DataFrame, load_encoder: Callable[[], Encoder]
) -> DataFrame:
    """Count tokens in texts that fit in a single chunk and therefore need no token offsets."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, encoder in _with_encoder(batches, load_encoder):
            n_bytes = pc.binary_length(batch["text"]).cast(pa.int64())
            n_tokens = pa.array(encoder.count(batch["text"]), pa.int64())
            columns = {
                "doc_id": batch["doc_id"],
                "n_bytes": n_bytes,
                "n_tokens": n_tokens,
            }
            yield pa.record_batch(columns)

    return (
        texts.select("key.doc_id", "text")
        .mapInArrow(count_partition, "doc_id bigint, n_bytes bigint, n_tokens bigint")
        .withColumn("n_chunks", F.lit(1).cast("bigint"))
    )


def _split_into_chunks(texts: DataFrame, stride: int, overlap: int) -> DataFrame:
    def split_texts(batch: pa.RecordBatch) -> list:
        full_texts = batch["text"].to_pylist()
        chunk_positions = [
            (row_idx, start)
            for row_idx, text in enumerate(full_texts)
            for start in range(0, max(len(text) - overlap, 1), stride)
        ]
        row_indices, starts = map(list, zip(*chunk_positions, strict=True))
        chunks = [
            full_texts[row_idx][start : start + stride + overlap]
            for row_idx, start in chunk_positions
        ]
        n_bytes = pc.binary_length(batch["text"])
        return [
            batch["key"].take(row_indices),
            n_bytes.take(row_indices),
            starts,
            chunks,
        ]

    chunks = map_slices(texts, split_texts, f"{_CHUNK_DDL}, text string")
    return chunks.repartition(
        get_shuffle_partitions(texts.sparkSession), "key", "start"
    )


def _encode_chunks(
    chunks: DataFrame, load_encoder: Callable[[], Encoder], stride: int, overlap: int
) -> DataFrame:
    """Return each chunk's token count and the restart points in its head and tail overlaps."""
    ddl = f"{_CHUNK_DDL}, n_tokens bigint, head {_RESTART_POINTS_TYPE}, tail {_RESTART_POINTS_TYPE}"
    schema = to_arrow_schema(StructType.fromDDL(ddl))

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, encoder in _with_encoder(batches, load_encoder):
            min_pos = encoder.margin
            max_pos = overlap - encoder.margin
            encoded = batch.to_pylist()
            for chunk in encoded:
                encoding = encoder.encode(chunk.pop("text"))
                chunk["n_tokens"] = encoding.n_tokens
                chunk["head"] = _find_restart_points(
                    encoding, chunk["start"], min_pos, max_pos
                )
                chunk["tail"] = _find_restart_points(
                    encoding, chunk["start"], stride + min_pos, stride + max_pos
                )
            yield pa.RecordBatch.from_pylist(encoded, schema)

    return chunks.mapInArrow(encode_partition, ddl)


def _find_restart_points(
    encoding: Encoding, chunk_start: int, min_pos: int, max_pos: int
) -> list[tuple[int, int]]:
    in_range = (encoding.positions >= min_pos) & (encoding.positions <= max_pos)
    positions = encoding.positions[in_range] + chunk_start
    tokens_before = encoding.tokens_before[in_range]
    return list(zip(positions.tolist(), tokens_before.tolist(), strict=True))


def _merge_chunk_counts(encoded: DataFrame) -> DataFrame:
    """Sum tokens between shared restart points per document; flag whether every overlap has one."""
    window_spec = Window.partitionBy("key").orderBy("start")
    chunk_boundaries = (
        encoded.groupBy(*encoded.columns)
        .agg(F.count("*").alias("n_rows"))
        .withColumn("next", F.lead("head").over(window_spec))
        .withColumn(
            "splice", F.array_min(F.array_intersect("tail.position", "next.position"))
        )
    )
    current_token_offset, next_token_offset = (
        F.get(
            F.filter(column, lambda point: point.position == F.col("splice")), 0
        ).tokens_before
        for column in ("tail", "next")
    )
    is_last = F.col("next").isNull()
    return chunk_boundaries.groupBy("key", "n_bytes", "n_rows").agg(
        F.sum(
            F.when(is_last, F.col("n_tokens")).otherwise(
                current_token_offset - next_token_offset
            )
        ).alias("n_tokens"),
        F.count("*").alias("n_chunks"),
        F.every(is_last | F.col("splice").isNotNull()).alias("aligned"),
    )
