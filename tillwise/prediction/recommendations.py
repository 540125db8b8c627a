"""Recommend unpurchased categories using item-based collaborative filtering.

A buyer's *mix* is the share of their purchases in each category. The *affinity* of category A for B
is B's share of the rest of the mixes of A's buyers. Using shares weights buyers equally regardless
of purchase volume. Mixes and affinities are sparse tables over all categories, and include every
category pair with a buyer in common. Per-customer and per-category lists are split into blocks, so
that long lists are distributed across rows and tasks.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwise.operators.joins import (
    is_broadcastable,
    join_skewed_with_counts,
    join_skewed,
)
from tillwise.operators.ordering import rank_rows
from tillwise.operators.totals import union_by_name
from tillwise.rfm.features import drop_anonymous_txns
from tillwise.session import get_shuffle_partitions
from tillwise.sources.scratch import materialize

# Smoothing pseudo-count added to the denominator to shrink affinities toward zero.
PRIOR_WEIGHT = 5
# Weight of a category's share of all buyers in its score. Determines the ranking when there is no
# affinity signal.
POPULARITY_WEIGHT = 0.05
# Number of ranks per list block. Bounds the row size without affecting results.
BLOCK_RANKS = 256


@dataclass(frozen=True)
class Recommender:
    """Category recommender fitted on transactions before ``cutoff``.

    Attributes:
        mixes: One row per buyer and ``category``, with its ``rank`` and the buyer's ``share``.
        popularity: One row per ``category``, with its buyer ``count`` and ``rank`` by that count.
    """

    cutoff: date
    mixes: DataFrame
    popularity: DataFrame

    @classmethod
    def fit(cls, txns: DataFrame, cutoff: date) -> Recommender:
        """Compute each buyer's mix from dated, non-anonymous transactions before ``cutoff``."""
        training_txns = _filter_categorized_txns(txns).filter(
            F.col("txn_date") < cutoff
        )
        purchase_counts = materialize(
            training_txns.groupBy("customer_id", "category").agg(F.expr("count(*) n"))
        )
        buyer_counts = materialize(purchase_counts.groupBy("category").count())
        ranked = rank_rows(
            buyer_counts,
            [F.desc("count"), "category"],
            largest_group=buyer_counts.count(),
        )
        popularity = materialize(ranked.drop("group_size"))
        totals = purchase_counts.groupBy("customer_id").agg(
            F.count("*").alias("count"), F.sum("n").alias("total")
        )
        counts_with_totals = join_skewed_with_counts(
            purchase_counts, materialize(totals), "customer_id", ["category"]
        )
        mixes = join_skewed_with_counts(
            counts_with_totals, popularity, "category", ["customer_id"]
        ).selectExpr("customer_id", "category", "rank", "n / total AS share")
        return cls(cutoff, materialize(mixes), popularity)

    def recommend(self, top_n: int = 3) -> DataFrame:
        """Return each buyer's ``top_n`` unpurchased categories, based on buyers with similar mixes.

        A single task sums a buyer's scores within a block and emits only the top candidates. Scores
        are summed as integer ``points`` so that row order cannot affect tie-breaking.
        """
        affinities = self._affinities()
        replicated_mixes = _replicate_per_block(
            self.mixes, affinities, "rank", "customer_id"
        )
        partition_args = (
            get_shuffle_partitions(replicated_mixes.sparkSession),
            "customer_id",
            "block",
        )
        if is_broadcastable(affinities):
            joined = replicated_mixes.repartition(*partition_args).join(
                F.broadcast(affinities), "part"
            )
        else:
            joined = join_skewed_with_counts(
                replicated_mixes, affinities, "part", ["customer_id"]
            )
            joined = joined.repartition(*partition_args)
        candidates = (
            joined.selectExpr(
                "customer_id", "block", "rank", "share", "inline(affinities)"
            )
            .groupBy("customer_id", "block", "other")
            .agg(
                F.expr("sum(bigint(share * affinity * 1e12)) AS points"),
                F.expr("bool_or(other = rank) AS tried"),
            )
            .filter("NOT tried")
            .selectExpr("customer_id", "other AS rank", "points")
        )
        top_candidates = self._best(top_n, candidates).select(
            "customer_id", "rank", "points"
        )
        return self._best_untried(top_n, materialize(top_candidates))

    def most_popular(self, top_n: int = 3) -> DataFrame:
        """Return each buyer's ``top_n`` unpurchased categories by buyer count, as a baseline."""
        return self._best_untried(top_n)

    def hit_shares(self, txns: DataFrame, **strategies: DataFrame) -> DataFrame:
        """Return each strategy's hit rate on transactions from the cutoff onward.

        Only existing buyers who purchase a known category for the first time are evaluated.
        """
        key_cols = ["customer_id", "category"]
        test_pairs = (
            _filter_categorized_txns(txns)
            .filter(F.col("txn_date") >= self.cutoff)
            .select(*key_cols)
            .distinct()
        )
        known_category_pairs = join_skewed(
            test_pairs, self.popularity, "category", "customer_id", "left_semi"
        )
        sources = {"earlier": self.mixes, "later": known_category_pairs, **strategies}
        tagged_pairs = union_by_name(
            df.select(*key_cols, F.lit(name).alias("source"))
            for name, df in sources.items()
        )
        is_first_purchase = F.col("later") & ~F.col("earlier")
        return (
            tagged_pairs.groupBy(*key_cols)
            .agg(*(F.bool_or(F.col("source") == name).alias(name) for name in sources))
            .groupBy("customer_id")
            .agg(
                (F.bool_or("earlier") & F.bool_or(is_first_purchase)).alias(
                    "is_tested"
                ),
                *(
                    F.bool_or(is_first_purchase & F.col(name)).cast("int").alias(name)
                    for name in strategies
                ),
            )
            .filter("is_tested")
            .agg(
                F.count("*").alias("test_buyers"),
                *(F.avg(name).alias(f"{name}_hit_share") for name in strategies),
            )
        )

    def _affinities(self) -> DataFrame:
        """Return each category's ``affinities`` and buyer ``count``, one row per block (``part``).

        Each category appears in its own list so that it can be flagged as already purchased.
        """
        mix_blocks = materialize(
            self.mixes.groupBy(_block_key("customer_id", "rank"))
            .agg(F.expr("collect_list(struct(rank other, share liking)) AS likings"))
            .selectExpr(
                "*", "sum(size(likings)) OVER (PARTITION BY part.customer_id) AS count"
            )
        )
        replicated_mixes = _replicate_per_block(
            self.mixes, mix_blocks, "customer_id", "rank"
        )
        replicated_mixes = replicated_mixes.repartition(
            get_shuffle_partitions(replicated_mixes.sparkSession), "part", "rank"
        )
        cooccurrences = (
            join_skewed_with_counts(replicated_mixes, mix_blocks, "part", ["rank"])
            .selectExpr("rank", "share", "inline(likings)")
            .groupBy("rank", "other")
            .agg(F.expr("sum(share * liking) AS together"))
        )
        normalizers = self.mixes.groupBy("rank").agg(
            F.expr("count(*) AS count"), F.expr("sum(share * (1 - share)) AS elsewhere")
        )
        normalizers = materialize(normalizers).withColumn("buyers", F.col("count"))
        return materialize(
            join_skewed_with_counts(cooccurrences, normalizers, "rank", ["other"])
            .withColumn(
                "affinity", F.expr(f"round(together / (elsewhere + {PRIOR_WEIGHT}), 9)")
            )
            .groupBy(_block_key("rank", "other"), F.col("buyers").alias("count"))
            .agg(F.expr("collect_list(struct(other, affinity)) AS affinities"))
        )

    def _best_untried(self, top_n: int, *scored_dfs: DataFrame) -> DataFrame:
        """Select each buyer's ``top_n`` from the scored and most popular unpurchased categories.

        The latter are at the top of the popularity ranking or just after a purchased category.
        """
        purchased = self.mixes.selectExpr("customer_id", "rank", "true AS tried")
        fallback_ranks_sql = f"explode(concat(sequence(1, {top_n}), sequence(rank + 1, rank + {top_n}))) AS rank"
        combined = purchased.unionByName(
            self.mixes.selectExpr("customer_id", fallback_ranks_sql), True
        )
        combined = combined.withColumn("points", F.lit(0))
        for scored_df in scored_dfs:
            combined = combined.unionByName(scored_df, allowMissingColumns=True)
        candidates = (
            combined.groupBy("customer_id", "rank")
            .agg(F.sum("points").alias("points"), F.count("tried").alias("tried"))
            .filter("tried = 0")
        )
        top_candidates = self._best(top_n, candidates)
        return materialize(
            top_candidates.select("customer_id", "rec_rank", "category", "score")
        )

    def _best(self, top_n: int, candidates: DataFrame) -> DataFrame:
        """Return each buyer's ``top_n`` rows by ``score``: scaled ``points`` plus popularity."""
        total_count = self.popularity.agg(F.sum("count")).first()[0] or 1
        priors = self.popularity.withColumn(
            "prior", POPULARITY_WEIGHT * F.col("count") / total_count
        )
        # Spark applies the per-buyer limit within each task before shuffling for this window.
        score_window = Window.partitionBy("customer_id").orderBy(
            F.desc("score"), "rank"
        )
        return (
            join_skewed(candidates, priors, "rank", "customer_id")
            .withColumn("score", F.col("points") / 1e12 + F.col("prior"))
            .withColumn("rec_rank", F.row_number().over(score_window))
            .filter(F.col("rec_rank") <= top_n)
        )


def _block_key(key_col: str, rank_col: str) -> Column:
    """Build the composite key ``part`` from ``key_col`` and the ``block`` index of ``rank_col``."""
    return F.expr(f"struct({key_col}, {rank_col} div {BLOCK_RANKS} AS block) AS part")


def _replicate_per_block(
    mixes: DataFrame, blocks: DataFrame, key_col: str, salt_col: str
) -> DataFrame:
    """Replicate each row per ``block`` matching its ``key_col`` and add the ``part`` join key."""
    replicated = join_skewed_with_counts(
        mixes, blocks.select("part.*", "count"), key_col, [salt_col]
    )
    return replicated.withColumn("part", F.struct(key_col, "block"))


def _filter_categorized_txns(txns: DataFrame) -> DataFrame:
    return drop_anonymous_txns(txns).filter("category IS NOT NULL")
