"""How the fraud rules do against confirmed fraud, and where stolen cards were used before."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rule name and the flag that says it fired.
RULES = (
    ("velocity_flag", "velocity_flag"),
    ("amount_flag", "amount_flag"),
    ("geo_flag", "geo_flag"),
    ("HIGH_VELOCITY", "high_velocity"),
    ("GEO_IMPOSSIBLE", "geo_impossible"),
    ("AMOUNT_ANOMALY", "amount_anomaly"),
)
#: Parts over which the visits of one account are spread.
SPREAD = 16


def rule_backtest(scored: DataFrame, fraud: DataFrame) -> DataFrame:
    """Per rule: flagged transactions, confirmed fraud among them, and fraud that no other rule flags.

    ``scored`` has a flag column per rule, ``fraud`` the ids of confirmed fraud, once each.
    A rule flags a transaction when it fires on any of its rows. The rules that fired are the
    bits of one number, so all counts come from one aggregate.
    """
    bits = [F.when(F.col(flag), F.lit(1 << i)).otherwise(0) for i, (_, flag) in enumerate(RULES)]
    fired = scored.groupBy("transaction_id").agg(F.bit_or(reduce(lambda a, b: a.bitwiseOR(b), bits)).alias("fired"))
    tagged = fired.join(fraud.select("transaction_id", F.lit(True).alias("fraud")), "transaction_id", "left")
    is_fraud = F.col("fraud").isNotNull()
    counts = [F.count_if(is_fraud).alias("frauds")]
    for i, _ in enumerate(RULES):
        flagged = F.col("fired").bitwiseAND(F.lit(1 << i)) != 0
        counts += [
            F.count_if(flagged).alias(f"flagged{i}"),
            F.count_if(flagged & is_fraud).alias(f"tp{i}"),
            F.count_if((F.col("fired") == 1 << i) & is_fraud).alias(f"sole{i}"),
        ]
    rows = [
        F.struct(
            F.lit(name).alias("rule"),
            F.col(f"flagged{i}").alias("flagged"),
            F.col(f"tp{i}").alias("tp"),
            F.col(f"sole{i}").alias("sole_tp"),
            F.try_divide(F.col(f"tp{i}"), F.col(f"flagged{i}")).alias("precision"),
            F.try_divide(F.col(f"tp{i}"), F.col("frauds")).alias("recall"),
        )
        for i, (name, _) in enumerate(RULES)
    ]
    return tagged.agg(*counts).select(F.inline(F.array(*rows)))


def compromise_points(txns: DataFrame, fraud: DataFrame, days: int = 30) -> DataFrame:
    """Per merchant: accounts that paid there, and those that did in the ``days`` before their first fraud.

    ``txns`` has ``event_time``; ``fraud`` has the ids of confirmed fraud, once each. Rows
    without an account or a time are left out. The rows of one account are spread over
    ``SPREAD`` parts, each with its own copy of the account's first fraud.
    """
    rows = txns.where("account_id is not null and event_time is not null")
    first = rows.join(fraud.select("transaction_id"), "transaction_id", "left_semi").groupBy("account_id").agg(
        F.min("event_time").alias("first_fraud")
    )
    copies = first.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
    visits = rows.where("merchant_name is not null").select(
        "merchant_name", "account_id", "event_time", F.pmod(F.xxhash64("transaction_id", "event_time"), F.lit(SPREAD)).cast("int").alias("part")
    )
    micros = F.unix_micros("first_fraud") - F.unix_micros("event_time")
    before = F.coalesce((micros > 0) & (micros <= days * 86_400_000_000), F.lit(False))
    pairs = visits.join(copies, ["account_id", "part"], "left").groupBy("merchant_name", "account_id").agg(F.max(before).alias("before"))
    counts = pairs.groupBy("merchant_name").agg(F.count(F.lit(1)).alias("accounts"), F.count_if("before").alias("defrauded_before"))
    return counts.withColumn("defrauded_share", F.col("defrauded_before") / F.col("accounts"))
