"""Silver jobs: cleanse, validate, deduplicate, enrich and lay out transactions."""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payguard.catalog import read_table, run_folder, written
from payguard.dated_tables import Change, DatedTables
from payguard.functions.money import money_sum
from payguard.functions.time import event_time as parse_event_time
from payguard.operators import layout, quality, silver
from payguard.plans.rules import parsed
from payguard.sources import changes, messages

SILVER_COLUMNS = (
    "transaction_id",
    "account_id",
    "amount",
    "currency",
    "transaction_type",
    "channel",
    "merchant_name",
    "location_country",
    "event_time",
    "transaction_date",
    "place_id",
    "region",
    "merchant_id",
)

# Salt for pseudonymous tokens; deployments set their own secret in the session.
SALT_SETTING = "payguard.pii.salt"


class DataQualityError(RuntimeError):
    """A validation checkpoint failed and blocked a write."""


def with_event_time(df: DataFrame) -> DataFrame:
    """Add the UTC event time parsed from ``timestamp``."""
    return df.withColumn("event_time", parse_event_time(F.col("timestamp")))


def cleanse(spark: SparkSession, root: str) -> DataFrame:
    """Trimmed, upper-cased and dated transactions."""
    return silver.cleanse(parsed(spark, root))


def quarantine_gate(spark: SparkSession, root: str) -> DataFrame:
    """Each cleansed row with the checks it fails."""
    gated = silver_gate(spark, root)
    return gated.select("transaction_id", "account_id", "amount", "currency", "event_time", "failed_checks", "is_valid")


def silver_gate(spark: SparkSession, root: str) -> DataFrame:
    """The gate over cleansed transactions, all columns."""
    return quality.quarantine_gate(
        silver.cleanse(parsed(spark, root)),
        read_table(spark, root, "accounts"),
        read_table(spark, root, "currency_codes"),
    )


def reverse_geocode(spark: SparkSession, root: str) -> DataFrame:
    """Nearest known place within 50 km of each transaction."""
    geo = silver.reverse_geocode(parsed(spark, root), read_table(spark, root, "places"))
    return geo.select(
        "transaction_id", "latitude", "longitude", "place_id", "geo_city", "geo_country", "region", "place_km"
    )


def merchant_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Merchant attributes by exact merchant name."""
    enriched = silver.merchant_lookup(parsed(spark, root), read_table(spark, root, "merchants"))
    return enriched.select(
        "transaction_id",
        "merchant_name",
        "merchant_id",
        "merchant_category_dim",
        "mcc",
        "merchant_place_id",
        "merchant_active",
    )


def pii_mask(spark: SparkSession, root: str) -> DataFrame:
    """Masked and tokenised personal columns.

    The salt comes from the session. Without one a fresh random salt is used, so
    tokens then match within one run only.
    """
    salt = spark.conf.get(SALT_SETTING, None) or secrets.token_hex(32)
    return silver.pii_mask(with_event_time(parsed(spark, root)), salt)


ERASED_TABLES = ("transactions", "quarantine", "fraud_labels", "model_predictions")


def write_survivors(spark: SparkSession, root: str, out: str) -> None:
    """Write what erasure leaves of transactions, quarantine, labels and scoring logs under ``out``.

    Labels and logged scores go with their transaction too, whatever account they name.
    """
    requests = read_table(spark, root, "erasure_requests")
    txns = written(with_event_time(parsed(spark, root)), "bronze")
    gated = quality.quarantine_gate(silver.cleanse(txns), read_table(spark, root, "accounts"), read_table(spark, root, "currency_codes"))
    kept = silver.erase_accounts(txns, requests)
    gone = txns.join(silver.erasure_ids(requests), "account_id", "left_semi").select("transaction_id").distinct()
    labels = silver.erase_accounts(read_table(spark, root, "fraud_labels"), requests)
    survivors = (
        kept,
        silver.erase_accounts(gated.where("not is_valid"), requests),
        labels.join(gone, "transaction_id", "left_anti"),
        read_table(spark, root, "model_predictions").join(gone, "transaction_id", "left_anti"),
    )
    for name, rows in zip(ERASED_TABLES, survivors, strict=True):
        rows.write.parquet(os.path.join(out, name))


def account_erasure(spark: SparkSession, root: str) -> DataFrame:
    """Erase accounts from every table that names them; returns the surviving transactions."""
    out = run_folder(spark, "erasure")
    write_survivors(spark, root, out)
    return spark.read.parquet(os.path.join(out, "transactions")).select("transaction_id", "account_id", "customer_name", "amount", "event_time")


def erasure_report(spark: SparkSession, root: str) -> DataFrame:
    """Rows of transactions and labels that each erasure request removes."""
    requests = read_table(spark, root, "erasure_requests")
    ids = silver.erasure_ids(requests)

    def erased(rows: DataFrame, name: str) -> DataFrame:
        return rows.join(ids, "account_id", "left_semi").groupBy("account_id").agg(F.count(F.lit(1)).alias(name))

    none = F.lit(0)
    asked = requests.select("request_id", F.upper(F.trim("account_id")).alias("account_id"))
    return (
        asked.join(erased(parsed(spark, root), "transactions_erased"), "account_id", "left")
        .join(erased(read_table(spark, root, "fraud_labels"), "labels_erased"), "account_id", "left")
        .select("request_id", "account_id", F.coalesce("transactions_erased", none).alias("transactions_erased"), F.coalesce("labels_erased", none).alias("labels_erased"))
    )


def cdc_ingest(spark: SparkSession, root: str) -> DataFrame:
    """The transactions table that the change log leaves, written and read back."""
    states = changes.last_states(changes.change_states(read_table(spark, root, "txn_changes")))
    return changes.after_rows(written(states, "transactions")).select(
        "transaction_id",
        "account_id",
        "amount",
        "currency",
        "transaction_type",
        "channel",
        "timestamp",
        "status",
        "last_op",
        "last_lsn",
        "last_ts_ms",
    )


def ledger_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of every core-banking transaction with the time it was valid."""
    return changes.versions(read_table(spark, root, "txn_changes"))


def bronze_partitioned_ingest(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write bronze partitioned by UTC event year/month/day and read it back."""
    out = out or run_folder(spark, "bronze")
    layout.write_partitioned_bronze(with_event_time(parsed(spark, root)), out)
    back = spark.read.parquet(out)
    return back.select("transaction_id", "account_id", "amount", "timestamp", "event_time", "year", "month", "day")


def retention_purge(
    spark: SparkSession, root: str, as_of: str = "2025-12-31", days: int = 90
) -> DataFrame:
    """Keep the last ``days`` dates of partitioned bronze, rewritten to a new location."""
    bronze = run_folder(spark, "bronze")
    layout.write_partitioned_bronze(with_event_time(parsed(spark, root)), bronze)
    kept = run_folder(spark, "bronze-retained")
    spark.read.parquet(bronze).filter(layout.retention_filter(as_of, days)).write.partitionBy(
        *layout.PARTITION_COLUMNS
    ).parquet(kept)
    return spark.read.parquet(kept).select(
        "transaction_id", "account_id", "amount", "event_time", "year", "month", "day"
    )


def bronze_checks(spark: SparkSession, root: str) -> DataFrame:
    """The bronze-to-silver checkpoint report: schema, null rates, uniqueness."""
    raw = messages.read_messages(spark, root)
    txns = parsed(spark, root)
    report = (
        quality.schema_checks(raw)
        .unionByName(quality.null_rate_checks(txns))
        .unionByName(quality.unique_check(txns).select(*quality.CHECK_COLUMNS))
    )
    return quality.checkpoint(report)


def build_silver(spark: SparkSession, root: str, out: str, block_on_failure: bool = True) -> dict[str, str]:
    """Cleanse, gate, deduplicate and enrich parsed transactions into silver.

    Messages are decoded once into a bronze Parquet table; the checks, the
    gate and silver then read that table. Writes, under ``out``: bronze,
    the bronze-to-silver report, the gate result, the quarantine table
    (rows failing a check, with the failed check names), the pass-rate
    report, and silver partitioned by transaction_date. Returns their paths.
    """
    names = ("bronze", "report", "gated", "quarantine", "pass_rate", "silver")
    paths = {name: os.path.join(out, name) for name in names}
    raw = messages.read_messages(spark, root)
    parsed(spark, root).write.parquet(paths["bronze"])
    bronze = spark.read.parquet(paths["bronze"])
    report = (
        quality.schema_checks(raw)
        .unionByName(quality.null_rate_checks(bronze))
        .unionByName(quality.unique_check(bronze).select(*quality.CHECK_COLUMNS))
    )
    quality.checkpoint(report).write.parquet(paths["report"])
    report = spark.read.parquet(paths["report"])
    if block_on_failure and report.filter((F.col("check") == "checkpoint") & ~F.col("passed")).limit(1).count():
        raise DataQualityError(f"bronze-to-silver checks failed; see {paths['report']}")
    # The gate result is written once and read back for both branches.
    quality.quarantine_gate(
        silver.cleanse(bronze), read_table(spark, root, "accounts"), read_table(spark, root, "currency_codes")
    ).write.parquet(paths["gated"])
    gated = spark.read.parquet(paths["gated"])
    gated.filter(~F.col("is_valid")).write.parquet(paths["quarantine"])
    quality.pass_rate(gated).write.parquet(paths["pass_rate"])
    valid = gated.filter(F.col("is_valid")).drop("failed_checks", "is_valid")
    unique = silver.latest_per_id(valid, silver.latest_rank(valid))
    geo = silver.reverse_geocode(unique, read_table(spark, root, "places"))
    enriched = silver.merchant_lookup(geo, read_table(spark, root, "merchants"))
    enriched.hint("rebalance", "transaction_date").write.partitionBy("transaction_date").parquet(paths["silver"])
    return paths


def silver_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Silver built from the messages; the checkpoint report is kept rather than blocking."""
    paths = build_silver(spark, root, run_folder(spark, "silver"), block_on_failure=False)
    return spark.read.parquet(paths["silver"]).select(*SILVER_COLUMNS)


def zorder_compaction(spark: SparkSession, root: str) -> DataFrame:
    """Silver rewritten as files clustered on (transaction_date, account_id)."""
    paths = build_silver(spark, root, run_folder(spark, "silver"), block_on_failure=False)
    out = run_folder(spark, "silver-zorder")
    layout.zorder_compact(spark.read.parquet(paths["silver"]), out)
    return spark.read.parquet(out).select("transaction_id", "account_id", "amount", "transaction_date", "event_time")


def dq_bronze_to_silver(spark: SparkSession, root: str) -> DataFrame:
    """The bronze-to-silver checkpoint report."""
    return bronze_checks(spark, root)


def dq_schema(spark: SparkSession, root: str) -> DataFrame:
    """Unreadable, wrongly typed and incomplete messages."""
    return quality.schema_checks(messages.read_messages(spark, root))


def dq_null_rate(spark: SparkSession, root: str) -> DataFrame:
    """Null rate per transaction column."""
    return quality.null_rate_checks(parsed(spark, root))


def dq_unique(spark: SparkSession, root: str) -> DataFrame:
    """Repeated transaction ids."""
    return quality.unique_check(parsed(spark, root))


def dq_referential(spark: SparkSession, root: str) -> DataFrame:
    """Rows whose account is missing from the master."""
    return quality.referential_check(parsed(spark, root), read_table(spark, root, "accounts"))


def dq_domain(spark: SparkSession, root: str) -> DataFrame:
    """Non-positive amounts and unknown currencies."""
    return quality.domain_checks(parsed(spark, root), read_table(spark, root, "currency_codes"))


def dq_reconcile(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC date: the core-banking ledger against the streamed transactions."""
    source = changes.current_transactions(read_table(spark, root, "txn_changes"))
    rows = with_event_time(parsed(spark, root))
    target = silver.latest_per_id(rows, silver.latest_rank(rows))
    return quality_reconcile(with_event_time(source), target)


def quality_reconcile(source: DataFrame, target: DataFrame) -> DataFrame:
    """Counts and exact amounts per UTC date on both sides, null dates included."""

    def per_day(df: DataFrame, side: str) -> DataFrame:
        return df.groupBy(silver.utc_date(F.col("event_time")).alias("txn_date")).agg(
            F.count(F.lit(1)).alias(f"{side}_count"), money_sum(F.col("amount")).alias(f"{side}_amount")
        )

    s, t = per_day(source, "source"), per_day(target, "target")
    joined = s.join(t, s["txn_date"].eqNullSafe(t["txn_date"]), "full")
    out = joined.select(
        F.coalesce(s["txn_date"], t["txn_date"]).alias("txn_date"),
        F.coalesce("source_count", F.lit(0)).cast("long").alias("source_count"),
        F.coalesce("target_count", F.lit(0)).cast("long").alias("target_count"),
        F.coalesce("source_amount", F.lit(0)).cast("decimal(38,2)").alias("source_amount"),
        F.coalesce("target_amount", F.lit(0)).cast("decimal(38,2)").alias("target_amount"),
    )
    return out.withColumn(
        "matched",
        (F.col("source_count") == F.col("target_count")) & (F.col("source_amount") == F.col("target_amount")),
    )


def place_winners(tables: DatedTables, name: str, winners: DataFrame) -> Change:
    """The change that puts the rows of ``operators.silver.winning_rows`` in place.

    ``winners`` must be stored, as it is read several times. Only the dates of the
    winning rows and of the rows they replace are rewritten; there is at most one per
    calendar day, so their list is short.
    """
    rows = winners.drop("old_date", "is_new")
    both = F.when(F.col("is_new"), F.array("transaction_date")).otherwise(F.array("transaction_date", "old_date"))
    days = {r[0] for r in winners.select(F.explode(both.cast("array<string>"))).distinct().collect()}
    kept = tables.read(name, rows.schema, days).join(winners.select("transaction_id"), "transaction_id", "left_anti")
    return tables.write(name, kept.unionByName(rows), "transaction_date", days, folders=True)


def upsert_table(tables: DatedTables, name: str, incoming: DataFrame) -> frozenset[str | None]:
    """Upsert cleansed rows into a table of one row per transaction id; returns the dates rewritten.

    The latest event time wins, a null time loses to any time, and on equal times an
    incoming row beats an existing one.
    """
    unique = silver.latest_per_id(incoming, silver.latest_rank(incoming))
    rank = F.struct(F.col("event_time").isNotNull(), F.col("event_time"))
    winners = silver.winning_rows(tables.read(name, incoming.schema), unique, rank, ties_win=True)
    change = place_winners(tables, name, written(winners, "upsert-winners"))
    tables.commit([change])
    return change.days
