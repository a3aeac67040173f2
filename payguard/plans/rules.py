"""Jobs of the stateless rule layer over the message table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payguard.catalog import run_folder
from payguard.functions.time import event_time as parse_event_time
from payguard.operators import rules
from payguard.schema import SCORED_COLUMNS
from payguard.sources import messages


def parsed(spark: SparkSession, root: str) -> DataFrame:
    """The parsed transactions of the message table."""
    return messages.parsed_transactions(messages.read_messages(spark, root))


def scored(spark: SparkSession, root: str) -> DataFrame:
    """The scored transactions of the message table."""
    return rules.score_transactions(parsed(spark, root))


def parse_json(spark: SparkSession, root: str) -> DataFrame:
    """Every readable message value as 17 columns, ids possibly null."""
    return messages.parse_messages(messages.read_messages(spark, root))


def drop_missing_id(spark: SparkSession, root: str) -> DataFrame:
    """The parsed transactions: decoded rows with an id."""
    return parsed(spark, root)


def event_time(spark: SparkSession, root: str) -> DataFrame:
    """UTC event time of each parsed transaction."""
    return parsed(spark, root).select(
        "transaction_id", "timestamp", parse_event_time(F.col("timestamp")).alias("event_time")
    )


def processed_at(spark: SparkSession, root: str) -> DataFrame:
    """Processing time stamped on each scored row."""
    return scored(spark, root).select("transaction_id", "processed_at")


def txn_count_placeholder(spark: SparkSession, root: str) -> DataFrame:
    """The constant placeholder count on each scored row."""
    return scored(spark, root).select("transaction_id", "txn_count_5min")


def velocity_flag(spark: SparkSession, root: str) -> DataFrame:
    """ATM amounts over the ATM limit, or amounts below 1."""
    return scored(spark, root).select("transaction_id", "channel", "amount", "velocity_flag")


def high_amount_flag(spark: SparkSession, root: str) -> DataFrame:
    """Amounts over their transaction type's limit."""
    return scored(spark, root).select("transaction_id", "transaction_type", "amount", "high_amount_flag")


def card_testing_flag(spark: SparkSession, root: str) -> DataFrame:
    """Amounts below 1."""
    return scored(spark, root).select("transaction_id", "amount", "card_testing_flag")


def amount_flag(spark: SparkSession, root: str) -> DataFrame:
    """High amount or card testing."""
    return scored(spark, root).select(
        "transaction_id", "high_amount_flag", "card_testing_flag", "amount_flag"
    )


def geo_flag(spark: SparkSession, root: str) -> DataFrame:
    """Transactions in deny-listed countries."""
    return scored(spark, root).select("transaction_id", "location_country", "geo_flag")


def is_fraud_suspect(spark: SparkSession, root: str) -> DataFrame:
    """Any of the three rules fired."""
    return scored(spark, root).select(
        "transaction_id", "velocity_flag", "amount_flag", "geo_flag", "is_fraud_suspect"
    )


def risk_score(spark: SparkSession, root: str) -> DataFrame:
    """How many of the three rules fired."""
    return scored(spark, root).select(
        "transaction_id", "velocity_flag", "amount_flag", "geo_flag", "risk_score"
    )


def risk_level(spark: SparkSession, root: str) -> DataFrame:
    """The named risk level of each row."""
    return scored(spark, root).select("transaction_id", "risk_score", "risk_level")


def score_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Every parsed row with the 11 rule columns."""
    return scored(spark, root)


def suspect_filter(spark: SparkSession, root: str) -> DataFrame:
    """The alerts table: every suspect, all 28 scored columns."""
    return rules.suspect_filter(scored(spark, root))


def keyed_json_encode(spark: SparkSession, root: str) -> DataFrame:
    """The parsed transactions as keyed JSON messages."""
    return messages.encode_keyed_json(parsed(spark, root))


def alert_publish(spark: SparkSession, root: str) -> DataFrame:
    """Publish scored rows to folders standing in for the two topics; read the messages back."""
    out = run_folder(spark, "published")
    messages.write_to_folders(messages.publishable(scored(spark, root), SCORED_COLUMNS), out)
    return spark.read.parquet(out).select("topic", "key", "value")
