"""Gold aggregates, the star schema and the dashboard summary.

Aggregates group by low-cardinality keys, so partial aggregation shrinks
each map task's output to a handful of rows before the shuffle. Money is
summed as exact decimals and never across currencies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payguard.functions.money import money_sum
from payguard.operators.rules import RISK_LEVELS
from payguard.operators.silver import utc_date

GRAIN_MICROS = {"hour": 3_600_000_000, "day": 86_400_000_000}


def window_start(ts: Column, grain: str) -> Column:
    """Start of the UTC hour or day holding ``ts``."""
    step = GRAIN_MICROS[grain]
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(step)) * F.lit(step))


def fraud_aggregates(scored: DataFrame, grain: str = "hour") -> DataFrame:
    """Transaction and suspect counts per UTC hour or day, region, channel and category."""
    step = GRAIN_MICROS[grain]
    timed = scored.filter(F.col("event_time").isNotNull())
    start = window_start(F.col("event_time"), grain)
    agg = timed.groupBy(start.alias("window_start"), "region", "channel", "merchant_category").agg(
        F.count(F.lit(1)).alias("txn_count"),
        F.count_if(F.col("is_fraud_suspect")).alias("suspect_count"),
    )
    return agg.select(
        "window_start",
        F.timestamp_micros(F.unix_micros("window_start") + F.lit(step)).alias("window_end"),
        "region",
        "channel",
        "merchant_category",
        F.col("txn_count").cast("long"),
        F.col("suspect_count").cast("long"),
    )


def account_days(scored: DataFrame) -> DataFrame:
    """Row and suspect counts and the sum and maximum of risk scores per account and UTC day."""
    keyed = scored.filter(F.col("account_id").isNotNull() & F.col("event_time").isNotNull())
    return keyed.groupBy("account_id", utc_date(F.col("event_time")).alias("as_of_date")).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("is_fraud_suspect")).alias("s"),
        F.sum("risk_score").alias("r"),
        F.max("risk_score").alias("m"),
    )


def trailing_risk(daily: DataFrame, days: int = 30) -> DataFrame:
    """Trailing ``days``-day counts and risk per account and active day, from ``account_days``."""
    trailing = Window.partitionBy("account_id").orderBy(F.unix_date("as_of_date")).rangeBetween(-(days - 1), 0)
    return daily.select(
        "account_id",
        "as_of_date",
        F.sum("n").over(trailing).cast("long").alias("txn_count_30d"),
        F.sum("s").over(trailing).cast("long").alias("suspect_count_30d"),
        (F.sum("r").over(trailing) / F.sum("n").over(trailing)).cast("double").alias("avg_risk_score_30d"),
        F.max("m").over(trailing).cast("int").alias("max_risk_score_30d"),
    )


def customer_risk_scores(scored: DataFrame, days: int = 30) -> DataFrame:
    """Per account and active UTC day, trailing ``days``-day counts and risk.

    Rows are first reduced to one row per (account, day) map-side; the
    trailing window then runs over those daily rows, so even the busiest
    account contributes at most one row per day to its window partition.
    """
    return trailing_risk(account_days(scored), days)


def regulatory_reports(scored: DataFrame) -> DataFrame:
    """Counts and exact amounts, total and suspect, per UTC day, country and currency."""
    suspect = F.col("is_fraud_suspect")
    return scored.groupBy(
        utc_date(F.col("event_time")).alias("report_date"), "location_country", "currency"
    ).agg(
        F.count(F.lit(1)).cast("long").alias("txn_count"),
        money_sum(F.col("amount")).alias("total_amount"),
        F.count_if(suspect).cast("long").alias("suspect_count"),
        money_sum(F.col("amount"), suspect).alias("suspect_amount"),
    )


def _latest(value: Column) -> Column:
    """The value from the row with the latest event time (null times last, ties by larger id)."""
    return F.max_by(
        value,
        F.struct(F.col("event_time").isNotNull(), F.col("event_time"), F.col("transaction_id")),
    )


def dim_account(scored: DataFrame) -> DataFrame:
    """One row per account: latest name, first and last seen, row count."""
    return scored.filter(F.col("account_id").isNotNull()).groupBy("account_id").agg(
        _latest(F.col("customer_name")).alias("customer_name"),
        F.min("event_time").alias("first_seen"),
        F.max("event_time").alias("last_seen"),
        F.count(F.lit(1)).cast("long").alias("txn_count"),
    )


def dim_merchant(scored: DataFrame) -> DataFrame:
    """One row per merchant name with its latest category."""
    return scored.filter(F.col("merchant_name").isNotNull()).groupBy("merchant_name").agg(
        _latest(F.col("merchant_category")).alias("merchant_category"),
        F.count(F.lit(1)).cast("long").alias("txn_count"),
    )


def dim_risk(spark: SparkSession) -> DataFrame:
    """The four risk levels by score."""
    return spark.createDataFrame(list(enumerate(RISK_LEVELS)), "risk_score int, risk_level string")


def fact_transactions(scored: DataFrame) -> DataFrame:
    """The fact table: one row per scored transaction."""
    return scored.select(
        "transaction_id",
        "account_id",
        "merchant_name",
        "risk_level",
        "event_time",
        "amount",
        "currency",
        "is_fraud_suspect",
    )


def fraud_summary(fact: DataFrame) -> DataFrame:
    """Counts and suspect rate per (day, risk level), per day, and overall."""
    timed = fact.filter(F.col("event_time").isNotNull()).select(
        utc_date(F.col("event_time")).alias("txn_date"), "risk_level", "is_fraud_suspect"
    )
    rolled = timed.rollup("txn_date", "risk_level").agg(
        F.count(F.lit(1)).cast("long").alias("txn_count"),
        F.count_if(F.col("is_fraud_suspect")).cast("long").alias("suspect_count"),
        F.grouping_id().alias("_gid"),
    )
    kind = F.when(F.col("_gid") == 0, "detail").when(F.col("_gid") == 1, "day").otherwise("all")
    return rolled.select(
        kind.alias("row_kind"),
        "txn_date",
        "risk_level",
        "txn_count",
        "suspect_count",
        (F.col("suspect_count") / F.col("txn_count")).cast("double").alias("suspect_rate"),
    )
