"""Join strategies that check table size before broadcasting and otherwise salt skewed keys."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import batched, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from tillwise.session import get_shuffle_partitions

MAX_BROADCAST_BYTES = 64 << 20
# Hash table overhead per row and fixed size per value, excluding variable-length data.
ROW_BYTES, VALUE_BYTES = 24, 8
# Salts are hashed to partitions, so several per partition are needed to balance the load.
SALTS_PER_PARTITION = 8
# Number of 64-bit words in the Bloom filter, sized to match the broadcast limit.
FILTER_SLOTS = 1 << 21
# Maximum number of key ranges pushed down to a scan. Gaps below MIN_GAP would not skip any data.
MAX_RANGES, MIN_GAP = 32, 10_000


def is_broadcastable(lookup: DataFrame) -> bool:
    """Check whether a materialized table, including strings and arrays, fits the broadcast limit."""
    return lookup.agg(_estimate_total_bytes(lookup)).first()[0] <= MAX_BROADCAST_BYTES


def broadcast_if_small(lookup: DataFrame) -> DataFrame:
    """Add a broadcast hint if the materialized table is small; otherwise return it unchanged."""
    return F.broadcast(lookup) if is_broadcastable(lookup) else lookup


def prefilter_by_keys(
    table: DataFrame, batch: DataFrame, key: str, exactly: bool = False
) -> DataFrame:
    """Filter a large table at scan time to the rows that could match a materialized ``batch``.

    Range predicates on the batch's integer keys are pushed down for file skipping, and a small key
    set is broadcast for a semi join. With a large key set, some unmatched rows remain for a
    downstream join to drop. Set ``exactly`` to remove them here, at the cost of a shuffle.
    """
    keys = batch.select(key).dropna()
    size_bytes, range_filter = _get_key_size_and_range_filter(keys, key)
    if size_bytes > MAX_BROADCAST_BYTES:
        # When keys increase over time, most batch keys fall outside the table's key ranges.
        keys = keys.filter(
            _get_key_size_and_range_filter(table.filter(range_filter), key)[1]
        )
        size_bytes, range_filter = _get_key_size_and_range_filter(keys, key)
    in_range = table.filter(range_filter)
    if size_bytes <= MAX_BROADCAST_BYTES:
        return in_range.join(F.broadcast(keys), key, "left_semi")
    return in_range.join(keys.distinct(), key, "left_semi") if exactly else in_range


def join_skewed(
    facts: DataFrame, lookup: DataFrame, key: str, salt_by: str, how: str = "inner"
) -> DataFrame:
    """Join skewed ``facts`` to a materialized lookup table that is unique on the join key.

    A small lookup is broadcast. Otherwise the facts are salted by hashing ``salt_by``, which should
    be evenly distributed, and each lookup row is replicated only for the salts that occur with its
    key. ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``.
    """
    if is_broadcastable(lookup):
        return facts.join(F.broadcast(lookup), key, how)
    num_salts = SALTS_PER_PARTITION * get_shuffle_partitions(facts.sparkSession)
    salted = facts.withColumn("_salt", F.pmod(F.xxhash64(salt_by), F.lit(num_salts)))
    replicated = salted.select(key, "_salt").distinct().join(lookup, key)
    return salted.join(replicated, [key, "_salt"], how).drop("_salt")


def join_skewed_with_counts(
    facts: DataFrame,
    lookup: DataFrame,
    key: str,
    salt_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join like ``join_skewed``, using the lookup's ``count`` column of fact rows per key.

    The facts are scanned only once, and only keys that exceed the target rows per salt are salted.
    These hot keys cannot outnumber the salts, so they are safe to broadcast. The ``count`` column
    is dropped from the result.
    """
    size_bytes, total_rows = lookup.agg(
        _estimate_total_bytes(lookup), F.zeroifnull(F.sum("count"))
    ).first()
    if size_bytes <= MAX_BROADCAST_BYTES:
        return facts.join(F.broadcast(lookup.drop("count")), key, how)
    rows_per_salt = 1 + total_rows // (
        SALTS_PER_PARTITION * get_shuffle_partitions(facts.sparkSession)
    )
    num_salts = F.greatest(F.ceil(F.col("count") / rows_per_salt), F.lit(1))
    hot_keys = (
        lookup.filter(num_salts > 1).select(key, num_salts.alias("_salt")).distinct()
    )
    salt = F.zeroifnull(F.pmod(F.xxhash64(*salt_by), "_salt"))
    salted = facts.join(F.broadcast(hot_keys), key, "left").withColumn("_salt", salt)
    replicated = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    ).drop("count")
    return salted.join(replicated, [key, "_salt"], how).drop("_salt")


def join_sparse(
    wide_df: DataFrame, sparse_df: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Join rows that are expensive to shuffle to a materialized table matching a minority of them.

    A small ``sparse_df`` is broadcast. Otherwise a bounded-size Bloom filter lets rows that cannot
    match bypass the shuffle. ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``.
    """
    if is_broadcastable(sparse_df):
        return wide_df.join(F.broadcast(sparse_df), list(on), how)
    key_hash = f"xxhash64({', '.join(on)})"
    slot = F.expr(f"{key_hash} & {FILTER_SLOTS - 1} AS _slot")
    bitmask = " | ".join(
        f"shiftleft(1L, int({key_hash} >> {shift} & 63))" for shift in (52, 58)
    )
    bloom_filter = F.broadcast(
        sparse_df.groupBy(slot).agg(F.expr(f"bit_or({bitmask}) AS _bits"))
    )
    probed = wide_df.select("*", slot).join(bloom_filter, "_slot", "left")
    may_match = F.expr(f"(({bitmask}) & ~zeroifnull(_bits)) = 0")
    joined = (
        probed.filter(may_match).drop("_slot", "_bits").join(sparse_df, list(on), how)
    )
    if how in ("inner", "left_semi"):
        return joined
    unmatched = probed.filter(~may_match).drop("_slot", "_bits")
    return joined.unionByName(unmatched, allowMissingColumns=True)


def _estimate_total_bytes(df: DataFrame) -> Column:
    """Build an aggregate expression that estimates the size of ``df`` as an in-memory hash table."""
    value_sizes = (
        _estimate_value_bytes(df[field.name], field.dataType) for field in df.schema
    )
    return F.zeroifnull(F.sum(sum(value_sizes, F.lit(ROW_BYTES))))


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column:
    base_size = F.lit(VALUE_BYTES).cast("bigint")
    if isinstance(data_type, StringType | BinaryType):
        return base_size + F.zeroifnull(F.octet_length(value))
    if isinstance(data_type, StructType):
        return sum(
            (
                _estimate_value_bytes(value[field.name], field.dataType)
                for field in data_type
            ),
            base_size,
        )
    if isinstance(data_type, ArrayType):
        size = F.aggregate(
            value,
            base_size,
            lambda acc, x: acc + _estimate_value_bytes(x, data_type.elementType),
        )
        return F.zeroifnull(size)
    return base_size


def _get_key_size_and_range_filter(df: DataFrame, key: str) -> tuple[int, Column]:
    """Return the estimated size of the keys in bytes and a range predicate that covers them all.

    Keys are counted in log-scale bins about 0.1% wide, and the ranges exclude the widest gaps
    between bins. A single old key in a batch of new keys therefore adds only its own bin.
    """
    bins = df.groupBy(F.expr(f"int(sign({key}) * log1p(abs(double({key}))) * 1000)"))
    bins = sorted(
        row[1:] for row in bins.agg(F.min(key), F.max(key), F.count("*")).collect()
    )
    if not bins:
        return 0, F.lit(False)
    gaps = sorted(
        (low - high, high, low) for (_, high, _), (low, _, _) in pairwise(bins)
    )
    gap_edges = [
        edge
        for width, *edges in gaps[1 - MAX_RANGES :]
        if width > MIN_GAP
        for edge in edges
    ]
    edges = [bins[0][0], *sorted(gap_edges), bins[-1][1]]
    predicate = " OR ".join(
        f"{key} >= {low}L AND {key} <= {high}L" for low, high in batched(edges, 2)
    )
    return (ROW_BYTES + VALUE_BYTES) * sum(count for *_, count in bins), F.expr(
        predicate
    )
