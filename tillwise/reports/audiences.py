"""Ranked customer lists for marketing campaigns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.operators.ordering import rank_rows
from tillwise.sources.scratch import materialize

WIN_BACK_INACTIVE_DAYS = 60
WIN_BACK_MIN_SPEND_SCORE = 4
_DETAIL_COLUMNS = ("rfm_segment", "recency", "monetary", "channel")


def campaign_audiences(
    scored: DataFrame, behavior: DataFrame, customers: DataFrame
) -> DataFrame:
    """Build three campaign audiences from buyers with an account, ranked by descending spend.

    * ``retention``: Champion and Loyal buyers.
    * ``win_back``: inactive high spenders.
    * ``cart_reminder``: Potential buyers who abandon more carts than the segment average.
    """
    carts = behavior.selectExpr("customer_id", "cart_abandons_30d AS carts")
    accounts = customers.selectExpr("customer_id", "channel", "true AS has_account")
    buyers = materialize(
        scored.select("customer_id", "rfm_segment", "recency", "monetary", "m_score")
        .join(carts, "customer_id", "left")
        .join(accounts, "customer_id", "left")
    )
    is_potential = F.col("rfm_segment") == "Potential"
    avg_abandoned_carts = buyers.filter(is_potential).agg(F.avg("carts")).first()[0]
    rules = {
        "retention": F.col("rfm_segment").isin("Champion", "Loyal"),
        "win_back": (F.col("recency") > WIN_BACK_INACTIVE_DAYS)
        & (F.col("m_score") >= WIN_BACK_MIN_SPEND_SCORE),
        "cart_reminder": is_potential & (F.col("carts") > F.lit(avg_abandoned_carts)),
    }
    campaigns = F.array(*(F.when(rule, name) for name, rule in rules.items()))
    audiences = (
        buyers.filter("has_account")
        .select(F.explode(campaigns).alias("campaign"), "customer_id", *_DETAIL_COLUMNS)
        .filter("campaign IS NOT NULL")
    )
    ranked = rank_rows(audiences, [F.desc("monetary"), "customer_id"], by=["campaign"])
    return ranked.selectExpr(
        "campaign", "customer_id", "rank AS priority", *_DETAIL_COLUMNS
    )
