"""Session settings the jobs are designed for.

Deployments pass their builder through ``configure``; values already set
by the cluster win, so a platform's own sizing is kept.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED = {
    # Re-plan at runtime: coalesce small shuffle partitions, split skewed
    # join partitions (one account can carry a large share of the traffic),
    # and turn small join sides into broadcasts once their real size is known.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    # Event times are UTC; day and hour boundaries must not move with the host.
    "spark.sql.session.timeZone": "UTC",
    # Stream state beyond memory: per-account history and dedup keys.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Arrow batches for the pandas state function.
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def configure(builder: SparkSession.Builder, overrides: dict[str, str] | None = None) -> SparkSession.Builder:
    """Apply the recommended settings (and ``overrides``) to a session builder."""
    for key, value in {**RECOMMENDED, **(overrides or {})}.items():
        builder = builder.config(key, value)
    return builder


def apply(spark: SparkSession) -> None:
    """Set the recommended runtime settings on a running session where they are unset."""
    for key, value in RECOMMENDED.items():
        if key == "spark.sql.streaming.stateStore.providerClass":
            continue
        if spark.conf.get(key, None) in (None, ""):
            spark.conf.set(key, value)
