"""Jobs of the account-history rules over the parsed transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payguard.catalog import read_table
from payguard.operators import backtest, history, rules
from payguard.operators.model import training_labels
from payguard.operators.silver import utc_date
from payguard.plans.rules import parsed


def features(spark: SparkSession, root: str) -> DataFrame:
    """All history-rule columns for the parsed transactions."""
    return history.history_features(parsed(spark, root))


def velocity_window(spark: SparkSession, root: str) -> DataFrame:
    """HIGH_VELOCITY: more than 5 rows of one account in the closed 5 minutes up to each row."""
    return features(spark, root).select(
        "transaction_id", "account_id", "event_time", "txn_count_window", "high_velocity"
    )


def geo_impossible(spark: SparkSession, root: str) -> DataFrame:
    """GEO_IMPOSSIBLE: the previous row of the account was over 500 km away and under 2 hours earlier."""
    return features(spark, root).select(
        "transaction_id", "account_id", "event_time", "distance_km", "seconds_since_prev", "geo_impossible"
    )


def amount_zscore(spark: SparkSession, root: str) -> DataFrame:
    """AMOUNT_ANOMALY: amount over 3 sample deviations above the account's prior 30-day mean."""
    return features(spark, root).select(
        "transaction_id",
        "account_id",
        "event_time",
        "amount",
        "hist_count",
        "hist_mean",
        "hist_std",
        "zscore",
        "amount_anomaly",
    )


def fraud_flags(spark: SparkSession, root: str) -> DataFrame:
    """Names of the history rules each transaction fired."""
    f = features(spark, root)
    return f.select("transaction_id", "account_id", "event_time", history.fraud_flags(f).alias("fraud_flags"))


def history_scoring(spark: SparkSession, root: str) -> DataFrame:
    """The reference rules and the three history rules in one pass."""
    scored = rules.score_transactions(parsed(spark, root))
    f = history.history_features(scored)
    return f.select(
        "transaction_id",
        "account_id",
        "event_time",
        "velocity_flag",
        "amount_flag",
        "geo_flag",
        "is_fraud_suspect",
        "risk_score",
        "risk_level",
        "txn_count_window",
        "high_velocity",
        "distance_km",
        "geo_impossible",
        "zscore",
        "amount_anomaly",
        history.fraud_flags(f).alias("fraud_flags"),
    )


def home_distance(spark: SparkSession, root: str) -> DataFrame:
    """Rows far (over 500 km) from the account's home position."""
    return history.home_distance(parsed(spark, root)).select(
        "transaction_id", "account_id", "home_city", "home_lat", "home_lon", "home_km", "far_from_home"
    )


def account_velocity_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per account and UTC day, the most rows within the closed 5 minutes up to any of its rows."""
    rows = features(spark, root).where("account_id is not null and event_time is not null")
    return rows.groupBy("account_id", utc_date(F.col("event_time")).alias("activity_date")).agg(
        F.max("txn_count_window").alias("peak_count_5min")
    )


def confirmed_fraud(spark: SparkSession, root: str) -> DataFrame:
    """Ids of transactions whose latest report says fraud."""
    return training_labels(read_table(spark, root, "fraud_labels")).where("is_fraud").select("transaction_id")


def rule_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Precision, recall and unshared catches of every fraud rule."""
    return backtest.rule_backtest(history_scoring(spark, root), confirmed_fraud(spark, root))


def compromise_points(spark: SparkSession, root: str) -> DataFrame:
    """Merchants that defrauded accounts used in the 30 days before their first fraud."""
    return backtest.compromise_points(history.with_event_time(parsed(spark, root)), confirmed_fraud(spark, root))
