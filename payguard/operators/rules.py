"""The stateless rule layer.

Each rule is a named boolean Column that is never null: a null input makes
its part of the rule false. The rules need no shuffle and no Python, so
scoring runs inside whole-stage code generation on tables and streams
alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payguard.config import DEFAULT_RULES, RuleConfig
from payguard.functions.time import event_time as parse_event_time
from payguard.schema import SCORED_COLUMNS, TRANSACTION_COLUMNS

RISK_LEVELS = ("LOW", "MEDIUM", "HIGH", "CRITICAL")


def _never_null(cond: Column) -> Column:
    return F.coalesce(cond, F.lit(False))


def velocity_flag(cfg: RuleConfig = DEFAULT_RULES) -> Column:
    """An ATM amount above the ATM limit, or any amount below the card-testing bound.

    NaN compares above every number in Spark, so a NaN amount fires only at an ATM.
    """
    atm = (F.col("channel") == F.lit(cfg.atm_channel)) & (F.col("amount") > F.lit(cfg.atm_limit))
    tiny = F.col("amount") < F.lit(cfg.card_testing_below)
    return _never_null(atm) | _never_null(tiny)


def high_amount_flag(cfg: RuleConfig = DEFAULT_RULES) -> Column:
    """The amount exceeds the limit of its transaction type (exact, case-sensitive)."""
    limits = F.create_map(*[x for kind, limit in cfg.amount_limits for x in (F.lit(kind), F.lit(limit))])
    limit = F.try_element_at(limits, F.col("transaction_type"))
    return _never_null(F.col("amount") > limit)


def card_testing_flag(cfg: RuleConfig = DEFAULT_RULES) -> Column:
    """Any amount below the card-testing bound; null and NaN amounts do not fire."""
    return _never_null(F.col("amount") < F.lit(cfg.card_testing_below))


def geo_flag(cfg: RuleConfig = DEFAULT_RULES) -> Column:
    """The country is on the deny list (exact text)."""
    return _never_null(F.col("location_country").isin(*cfg.deny_countries))


def risk_level(score: Column) -> Column:
    """LOW, MEDIUM, HIGH or CRITICAL for scores 0, 1, 2 and 3."""
    return (
        F.when(score == 0, RISK_LEVELS[0])
        .when(score == 1, RISK_LEVELS[1])
        .when(score == 2, RISK_LEVELS[2])
        .otherwise(RISK_LEVELS[3])
    )


def rule_flags(df: DataFrame, cfg: RuleConfig = DEFAULT_RULES) -> DataFrame:
    """Add the rule flags, score and level to any rows with the rule inputs.

    Used for rows that already carry an event time, such as silver.
    """
    flags = df.select(
        "*",
        velocity_flag(cfg).alias("velocity_flag"),
        high_amount_flag(cfg).alias("high_amount_flag"),
        card_testing_flag(cfg).alias("card_testing_flag"),
        geo_flag(cfg).alias("geo_flag"),
    )
    amount = F.col("high_amount_flag") | F.col("card_testing_flag")
    score = F.col("velocity_flag").cast("int") + amount.cast("int") + F.col("geo_flag").cast("int")
    return flags.select(
        "*",
        amount.alias("amount_flag"),
        (F.col("velocity_flag") | amount | F.col("geo_flag")).alias("is_fraud_suspect"),
        score.alias("risk_score"),
        risk_level(score).alias("risk_level"),
    )


def score_transactions(
    parsed: DataFrame,
    cfg: RuleConfig = DEFAULT_RULES,
    clock: Column | None = None,
) -> DataFrame:
    """Append the 11 rule columns to the 17 transaction columns; keep every row.

    ``clock`` replaces the processing time (``current_timestamp()``), which
    Spark fixes once per query execution, i.e. once per micro-batch.
    """
    processed = clock if clock is not None else F.current_timestamp()
    flags = parsed.select(
        *TRANSACTION_COLUMNS,
        parse_event_time(F.col("timestamp")).alias("event_time"),
        F.lit(1).cast("int").alias("txn_count_5min"),
        velocity_flag(cfg).alias("velocity_flag"),
        high_amount_flag(cfg).alias("high_amount_flag"),
        card_testing_flag(cfg).alias("card_testing_flag"),
    )
    combined = flags.select(
        "*",
        (F.col("high_amount_flag") | F.col("card_testing_flag")).alias("amount_flag"),
        geo_flag(cfg).alias("geo_flag"),
    )
    score = (
        F.col("velocity_flag").cast("int") + F.col("amount_flag").cast("int") + F.col("geo_flag").cast("int")
    )
    return combined.select(
        "*",
        (F.col("velocity_flag") | F.col("amount_flag") | F.col("geo_flag")).alias("is_fraud_suspect"),
        score.alias("risk_score"),
        risk_level(score).alias("risk_level"),
        processed.cast("timestamp").alias("processed_at"),
    ).select(*SCORED_COLUMNS)


def suspect_filter(scored: DataFrame) -> DataFrame:
    """The alerts: scored rows that are fraud suspects."""
    return scored.filter(F.col("is_fraud_suspect"))
