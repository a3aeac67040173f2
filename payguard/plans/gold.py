"""Gold jobs: aggregates, the star schema, reports and their checks."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payguard.catalog import read_table, run_folder
from payguard.functions.money import money, money_sum
from payguard.operators import gold, quality, rules, silver
from payguard.plans import silver as silver_jobs
from payguard.plans.rules import parsed, scored
from payguard.sources import messages

# Expected share of suspects; deployments tune these to their traffic.
FRAUD_RATE_LOW = 0.001
FRAUD_RATE_HIGH = 0.2


def scored_with_region(spark: SparkSession, root: str) -> DataFrame:
    """Scored transactions with the region of their nearest place."""
    return silver.reverse_geocode(scored(spark, root), read_table(spark, root, "places"))


def fraud_aggregates(spark: SparkSession, root: str, grain: str = "hour") -> DataFrame:
    """Transaction and suspect counts per UTC hour (or day), region, channel and category."""
    return gold.fraud_aggregates(scored_with_region(spark, root), grain)


def fraud_aggregates_daily(spark: SparkSession, root: str) -> DataFrame:
    """The daily-grain fraud counts."""
    return fraud_aggregates(spark, root, "day")


def customer_risk_scores(spark: SparkSession, root: str) -> DataFrame:
    """Trailing 30-day counts and risk per account and active day."""
    return gold.customer_risk_scores(scored(spark, root))


def regulatory_reports(spark: SparkSession, root: str) -> DataFrame:
    """Exact totals, all and suspect, per UTC day, country and currency."""
    return gold.regulatory_reports(scored(spark, root))


def write_star_schema(spark: SparkSession, scored_rows: DataFrame, out: str) -> dict[str, str]:
    """Write the fact and dimension tables under ``out``."""
    paths = {n: os.path.join(out, n) for n in ("fact_transactions", "dim_account", "dim_merchant", "dim_risk")}
    gold.fact_transactions(scored_rows).write.parquet(paths["fact_transactions"])
    gold.dim_account(scored_rows).write.parquet(paths["dim_account"])
    gold.dim_merchant(scored_rows).write.parquet(paths["dim_merchant"])
    gold.dim_risk(spark).write.parquet(paths["dim_risk"])
    return paths


def star_schema_build(spark: SparkSession, root: str) -> DataFrame:
    """Write the fact table and the account, merchant and risk dimensions; return dim_account."""
    paths = write_star_schema(spark, scored(spark, root), run_folder(spark, "star"))
    return spark.read.parquet(paths["dim_account"]).select(
        "account_id", "customer_name", "first_seen", "last_seen", "txn_count"
    )


def fraud_summary_view(spark: SparkSession, root: str, view: str = "fraud_summary") -> DataFrame:
    """The dashboard summary, registered as a temporary view named ``view``."""
    fact = gold.fact_transactions(scored(spark, root))
    summary = gold.fraud_summary(fact)
    summary.createOrReplaceTempView(view)
    return spark.table(view)


def scored_silver(silver_rows: DataFrame) -> DataFrame:
    """Silver rows scored by the reference rules on their cleansed values."""
    return rules.rule_flags(silver_rows)


def silver_to_gold_checks(spark: SparkSession, root: str, silver_rows: DataFrame) -> DataFrame:
    """Referential and domain checks on silver, with a checkpoint row."""
    report = (
        quality.referential_check(silver_rows, read_table(spark, root, "accounts"))
        .select(*quality.CHECK_COLUMNS)
        .unionByName(quality.domain_checks(silver_rows, read_table(spark, root, "currency_codes")))
    )
    return quality.checkpoint(report)


def build_gold(spark: SparkSession, root: str, out: str, block_on_failure: bool = True) -> dict[str, str]:
    """Silver, then its checks, then the gold tables clustered by date and account."""
    silver_paths = silver_jobs.build_silver(spark, root, os.path.join(out, "silver_layer"), block_on_failure=False)
    silver_rows = spark.read.parquet(silver_paths["silver"])
    paths = {n: os.path.join(out, n) for n in ("checks", "hourly", "daily", "risk", "report")}
    silver_to_gold_checks(spark, root, silver_rows).write.parquet(paths["checks"])
    checks = spark.read.parquet(paths["checks"])
    if block_on_failure and checks.filter((F.col("check") == "checkpoint") & ~F.col("passed")).limit(1).count():
        raise silver_jobs.DataQualityError(f"silver-to-gold checks failed; see {paths['checks']}")
    s = scored_silver(silver_rows)
    gold.fraud_aggregates(s, "hour").repartitionByRange("window_start").sortWithinPartitions("window_start").write.parquet(paths["hourly"])
    gold.fraud_aggregates(s, "day").repartitionByRange("window_start").sortWithinPartitions("window_start").write.parquet(paths["daily"])
    gold.customer_risk_scores(s).repartitionByRange("as_of_date", "account_id").sortWithinPartitions(
        "as_of_date", "account_id"
    ).write.parquet(paths["risk"])
    gold.regulatory_reports(s).repartitionByRange("report_date").sortWithinPartitions("report_date").write.parquet(
        paths["report"]
    )
    paths["silver"] = silver_paths["silver"]
    return paths


def gold_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Build silver and gold, returning the regulatory report."""
    paths = build_gold(spark, root, run_folder(spark, "gold"))
    return spark.read.parquet(paths["report"])


def dq_silver_to_gold(spark: SparkSession, root: str) -> DataFrame:
    """The silver-to-gold checkpoint report."""
    paths = silver_jobs.build_silver(spark, root, run_folder(spark, "silver"), block_on_failure=False)
    return silver_to_gold_checks(spark, root, spark.read.parquet(paths["silver"]))


def gold_reconcile_checks(silver_rows: DataFrame, report: DataFrame, low: float, high: float) -> DataFrame:
    """Silver against the regulatory report: row count, exact amount and fraud rate."""
    zero = F.lit(0).cast("long")
    zero_amt = F.lit(0).cast("decimal(38,2)")
    scored_rows = scored_silver(silver_rows)
    sides = scored_rows.select(
        F.lit(1).cast("long").alias("n"),
        F.coalesce(money(F.col("amount")), zero_amt).cast("decimal(38,2)").alias("amt"),
        F.col("is_fraud_suspect").cast("long").alias("sus"),
        zero.alias("rn"),
        zero_amt.alias("ramt"),
    ).unionByName(
        report.select(
            zero.alias("n"),
            zero_amt.alias("amt"),
            zero.alias("sus"),
            F.col("txn_count").cast("long").alias("rn"),
            F.col("total_amount").cast("decimal(38,2)").alias("ramt"),
        )
    )
    totals = sides.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("n", "amt", "sus", "rn", "ramt")])
    dn = F.abs(F.col("n") - F.col("rn")).cast("double")
    da = F.abs(F.col("amt") - F.col("ramt")).cast("double")
    fr = F.when(F.col("n") > 0, F.col("sus") / F.col("n")).otherwise(F.lit(0.0))
    rows = totals.select(
        F.inline(
            F.array(
                F.struct(F.lit("reconcile:count").alias("check"), dn.alias("observed"), F.lit(0.0).alias("threshold"), (dn == 0).alias("passed")),
                F.struct(F.lit("reconcile:amount").alias("check"), da.alias("observed"), F.lit(0.0).alias("threshold"), (da == 0).alias("passed")),
                F.struct(F.lit("fraud_rate").alias("check"), fr.alias("observed"), F.lit(float(high)).alias("threshold"), ((fr >= low) & (fr <= high)).alias("passed")),
            )
        )
    )
    return quality.checkpoint(rows)


def dq_gold_reconcile(spark: SparkSession, root: str) -> DataFrame:
    """Gold totals against silver, and the fraud rate."""
    paths = build_gold(spark, root, run_folder(spark, "gold"), block_on_failure=False)
    return gold_reconcile_checks(
        spark.read.parquet(paths["silver"]), spark.read.parquet(paths["report"]), FRAUD_RATE_LOW, FRAUD_RATE_HIGH
    )


def dq_fraud_rate(spark: SparkSession, root: str) -> DataFrame:
    """Share of suspects within the expected range."""
    return quality.fraud_rate_check(scored(spark, root), FRAUD_RATE_LOW, FRAUD_RATE_HIGH)


def detection_latency(spark: SparkSession, root: str) -> DataFrame:
    """Hourly exact p50 and p99 detection latency."""
    return quality.detection_latency(scored(spark, root), exact=True)


def detection_latency_approx(spark: SparkSession, root: str) -> DataFrame:
    """Hourly approximate p50 and p99 detection latency."""
    return quality.detection_latency(scored(spark, root), exact=False)


# Default instant for freshness: the end of the data year.
FRESHNESS_AS_OF = "2026-01-01T00:00:00Z"


def data_freshness(spark: SparkSession, root: str, as_of: str = FRESHNESS_AS_OF) -> DataFrame:
    """Newest arrival and event time per message partition at ``as_of``."""
    raw = messages.read_messages(spark, root)
    rows = messages.drop_missing_id(messages.parse_messages(raw, keep=("partition", "timestamp")))
    rows = silver_jobs.with_event_time(rows)
    return quality.data_freshness(rows, raw, as_of)
