"""The daily run: only new messages go through silver and gold.

A run cleanses and checks the new messages, finds the rows that change silver, and
rebuilds just the dates those rows touch, in silver and in every gold table. All
tables change together, with the time up to which messages have been taken in, so a
run that stops half-way has no effect and is simply started again.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payguard.catalog import read_table, run_folder, written
from payguard.dated_tables import Change, DatedTables
from payguard.operators import gold, quality, silver
from payguard.plans.gold import scored_silver
from payguard.plans.silver import SILVER_COLUMNS, place_winners
from payguard.sources import messages

RISK_DAYS = 30
REPORT_KEYS = ("report_date", "location_country", "currency")
REPORT_FIGURES = ("txn_count", "total_amount", "suspect_count", "suspect_amount")


def gate(spark: SparkSession, root: str, rows: DataFrame, accounts: DataFrame | None = None) -> DataFrame:
    """Cleansed rows with the checks they fail."""
    accounts = read_table(spark, root, "accounts") if accounts is None else accounts
    return quality.quarantine_gate(rows, accounts, read_table(spark, root, "currency_codes"))


def received(raw: DataFrame) -> DataFrame:
    """Cleansed transactions that remember when their message arrived."""
    rows = messages.parse_messages(raw, keep=("timestamp", "partition", "offset"))
    return silver.cleanse(messages.drop_missing_id(rows))


def silver_winners(spark: SparkSession, root: str, tables: DatedTables, valid: DataFrame) -> DataFrame:
    """The valid rows that enter silver, with place, region and merchant.

    Per transaction id the latest event time wins, on ties the message that arrived last.
    """
    unique = silver.latest_per_id(valid, silver.arrival_rank())
    geo = silver.reverse_geocode(unique, read_table(spark, root, "places"))
    enriched = silver.merchant_lookup(geo, read_table(spark, root, "merchants"))
    return written(silver.winning_rows(tables.read("silver", enriched.schema), enriched, silver.arrival_rank()), "silver-winners")


def gold_changes(tables: DatedTables, silver_change: Change, silver_rows: DataFrame) -> list[Change]:
    """Every gold table for the dates that a change of silver rewrites.

    Risk scores look back ``RISK_DAYS`` days, so those of the following days change
    too; they come from one row per account and day, not from the transactions.
    """
    days = silver_change.days
    scored = scored_silver(silver_rows)
    by_hour, by_day = gold.fraud_aggregates(scored, "hour"), gold.fraud_aggregates(scored, "day")
    dated = [("hourly", by_hour), ("daily", by_day)]
    changes = [
        tables.write(name, rows.withColumn("window_date", silver.utc_date(F.col("window_start"))), "window_date", days)
        for name, rows in dated
    ]
    changes.append(tables.write("report", gold.regulatory_reports(scored), "report_date", days))
    per_account = gold.account_days(scored)
    new_days = tables.write("account_days", per_account, "as_of_date", days)
    changes.append(new_days)

    known = [date.fromisoformat(d) for d in days if d is not None]
    if known:
        touched = {str(d + timedelta(k)) for d in known for k in range(RISK_DAYS)}
        needed = {str(d + timedelta(k)) for d in known for k in range(1 - RISK_DAYS, RISK_DAYS)}
        old = tables.read("account_days", per_account.schema, needed - days)
        risk = gold.trailing_risk(old.unionByName(tables.staged(new_days, per_account.schema)), RISK_DAYS)
        risk = risk.where(F.col("as_of_date").cast("string").isin(*touched))
        changes.append(tables.write("risk", risk, "as_of_date", touched))
    return changes


def report_differences(before: DataFrame, now: DataFrame) -> DataFrame:
    """Groups of the regulatory report in which a figure differs; a missing group has zeros."""

    def side(report: DataFrame, here: str, there: str) -> DataFrame:
        figures = [F.col(c).alias(f"{here}{c}") for c in REPORT_FIGURES]
        return report.select(*REPORT_KEYS, *figures, *[F.lit(0).cast(report.schema[c].dataType).alias(f"{there}{c}") for c in REPORT_FIGURES])

    both = side(now, "", "old_").unionByName(side(before, "old_", ""))
    types = {c: now.schema[c].dataType for c in REPORT_FIGURES}
    sums = both.groupBy(*REPORT_KEYS).agg(
        *[F.sum(f"{side}{c}").cast(types[c]).alias(f"{side}{c}") for side in ("", "old_") for c in REPORT_FIGURES]
    )
    differs = F.greatest(*[(F.col(c) != F.col(f"old_{c}")).cast("int") for c in REPORT_FIGURES]) == 1
    return sums.where(differs).select(*REPORT_KEYS, *REPORT_FIGURES, "old_txn_count", "old_total_amount")


def take_in(
    spark: SparkSession, root: str, tables: DatedTables, until: str | None = None, accounts: DataFrame | None = None
) -> DataFrame:
    """Take the messages received since the last run, and before ``until``, into silver and gold.

    Returns the groups of the regulatory report that changed. ``accounts`` replaces the
    account master that rows are checked against.
    """
    raw = messages.read_messages(spark, root)
    since = tables.note
    fresh = raw if since is None else raw.where(F.unix_micros("timestamp") >= int(since))
    if until is not None:
        fresh = fresh.where(F.col("timestamp") < F.lit(until).cast("timestamp"))
    last = fresh.agg(F.max(F.unix_micros("timestamp"))).first()[0]
    if last is None:
        report = gold.regulatory_reports(scored_silver(received(fresh)))
        return report_differences(report, report)
    gated = written(gate(spark, root, received(fresh), accounts), "gated")
    rejected = tables.add("quarantine", gated.where("not is_valid").drop("is_valid"))
    return admit(spark, root, tables, gated.where("is_valid").drop("failed_checks", "is_valid"), rejected, str(last + 1))[1]


def admit(
    spark: SparkSession, root: str, tables: DatedTables, valid: DataFrame, quarantine: Change, note: str | None
) -> tuple[DataFrame, DataFrame]:
    """Bring silver and gold up to date with ``valid`` rows and commit that with the quarantine.

    Returns the rows that entered silver and the groups of the regulatory report that changed.
    """
    winners = silver_winners(spark, root, tables, valid)
    change = place_winners(tables, "silver", winners)
    silver_rows = tables.staged(change, winners.drop("old_date", "is_new").schema)
    changes = gold_changes(tables, change, silver_rows)
    report = next(c for c in changes if c.name == "report")
    schema = gold.regulatory_reports(scored_silver(silver_rows)).schema
    differences = report_differences(tables.read("report", schema, change.days), tables.staged(report, schema))
    tables.commit([change, *changes, quarantine], note)
    return winners, differences


def replay_quarantine(spark: SparkSession, root: str, tables: DatedTables) -> DataFrame:
    """Check every quarantined row again; those that pass now enter silver, and gold follows.

    The others stay in quarantine with the checks they fail today. Returns the silver rows of
    transactions that silver did not have before.
    """
    schema = gate(spark, root, received(messages.read_messages(spark, root))).drop("is_valid").schema
    held = tables.read("quarantine", schema).drop("failed_checks")
    gated = written(gate(spark, root, held), "gated")
    rejected = tables.add("quarantine", gated.where("not is_valid").drop("is_valid"), whole=True)
    winners, _ = admit(spark, root, tables, gated.where("is_valid").drop("failed_checks", "is_valid"), rejected, tables.note)
    return winners.where("is_new").select(*SILVER_COLUMNS)


def medallion_daily_run(spark: SparkSession, root: str, last_run: str = "2025-12-01T00:00:00Z") -> DataFrame:
    """Build silver and gold up to ``last_run``, then take in all later messages.

    Returns the regulatory figures that the second run changed.
    """
    tables = DatedTables.create(spark, run_folder(spark, "medallion"))
    take_in(spark, root, tables, until=last_run)
    return take_in(spark, root, tables)
