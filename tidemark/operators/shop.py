"""Reports on shopping sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STEPS = {"searched": "search", "viewed": "view", "added": "add", "bought": "buy"}


def funnel_by_store(metrics: DataFrame) -> DataFrame:
    """Per store: sessions, how many of them searched, viewed, added and bought, and the revenue of purchases.

    Repeated rows count once and rows without a session not at all. Rows are reduced to sessions before stores.
    """
    action = F.col("action")
    sessions = metrics.filter(F.col("session").isNotNull()).dropDuplicates().groupBy("store", "session").agg(
        *[F.max(F.coalesce(action == step, F.lit(False))).alias(name) for name, step in STEPS.items()],
        F.sum(F.when(action == "buy", F.col("amount"))).alias("spent"),
    )
    return sessions.groupBy("store").agg(
        F.count(F.lit(1)).alias("sessions"),
        *[F.count_if(F.col(name)).alias(name) for name in STEPS],
        F.coalesce(F.sum("spent"), F.lit(0.0)).alias("revenue"),
    )
