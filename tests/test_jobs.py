"""Laws of the table-level jobs, checked on the small tables."""

import datetime as dt
import os

from pyspark.sql import functions as F

from payguard.catalog import run_folder
from payguard.plans import gold, rules, silver
from payguard.schema import SCORED_COLUMNS, TRANSACTION_COLUMNS
from payguard.sources import messages
from payguard.streaming import tables


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_silver_layer_laws(spark, small):
    paths = silver.build_silver(spark, small, run_folder(spark, "silver-test"), block_on_failure=False)
    gated = spark.read.parquet(paths["gated"])
    quarantined = spark.read.parquet(paths["quarantine"])
    silver_rows = spark.read.parquet(paths["silver"])
    parsed = rules.parsed(spark, small)
    assert gated.count() == parsed.count()
    assert gated.filter("is_valid").count() + quarantined.count() == parsed.count()
    assert quarantined.filter(F.size("failed_checks") == 0).count() == 0
    valid_ids = gated.filter("is_valid").select("transaction_id").distinct()
    assert silver_rows.count() == valid_ids.count()
    assert same(silver_rows.select("transaction_id"), valid_ids)
    checks = gold.silver_to_gold_checks(spark, small, silver_rows)
    assert checks.filter(~F.col("passed")).count() == 0
    for part in os.listdir(paths["silver"]):
        if part.startswith("transaction_date="):
            day = part.split("=", 1)[1]
            rows = spark.read.parquet(os.path.join(paths["silver"], part)).select(
                F.min("event_time"), F.max("event_time")
            ).first()
            assert str(rows[0].date()) == day == str(rows[1].date())


def test_gold_layer_laws(spark, small):
    paths = gold.build_gold(spark, small, run_folder(spark, "gold-test"))
    report = spark.read.parquet(paths["report"])
    daily = spark.read.parquet(paths["daily"])
    null_dates = report.filter(F.col("report_date").isNull()).agg(F.sum("txn_count")).first()[0] or 0
    assert daily.agg(F.sum("txn_count")).first()[0] == report.agg(F.sum("txn_count")).first()[0] - null_dates
    recon = gold.gold_reconcile_checks(spark.read.parquet(paths["silver"]), report, 0.0, 1.0)
    assert recon.filter(~F.col("passed")).count() == 0


def test_processed_at_and_placeholder(spark, small):
    scored = rules.scored(spark, small)
    assert scored.select("processed_at").distinct().count() == 1
    assert scored.filter(F.col("txn_count_5min") != 1).count() == 0
    assert tuple(scored.columns) == SCORED_COLUMNS


def test_encode_round_trip_on_table(spark, small):
    parsed = rules.parsed(spark, small)
    assert same(messages.parsed_transactions(rules.keyed_json_encode(spark, small)), parsed)


def test_alert_publish_round_trip(spark, small):
    published = rules.alert_publish(spark, small)
    scored = rules.scored(spark, small).drop("processed_at")
    schema = "transaction_id string, " + ", ".join(
        f"{c} {t}" for c, t in [(f.name, f.dataType.simpleString()) for f in scored.schema.fields][1:]
    )
    for topic, expected in (("enriched-transactions", scored), ("fraud-alerts", scored.filter("is_fraud_suspect"))):
        values = published.filter(F.col("topic") == topic).select(
            F.from_json(F.col("value").cast("string"), schema).alias("v")
        ).select("v.*")
        assert same(values, expected)


def test_partitioned_bronze_and_retention(spark, small):
    bronze = silver.bronze_partitioned_ingest(spark, small)
    assert bronze.count() == rules.parsed(spark, small).count()
    dated = bronze.filter(F.col("event_time").isNotNull())
    assert dated.filter(
        (F.year(F.to_date("event_time")) != F.col("year")) | (F.dayofmonth(F.to_date("event_time")) != F.col("day"))
    ).count() == 0
    kept = silver.retention_purge(spark, small, as_of="2025-12-31", days=90)
    assert kept.filter(F.col("event_time").isNotNull() & (F.to_date("event_time") <= dt.date(2025, 10, 2))).count() == 0
    expected = bronze.filter(F.col("event_time").isNull() | (F.to_date("event_time") > dt.date(2025, 10, 2))).count()
    assert kept.count() == expected


def test_streams_equal_batch(spark, small):
    batch = rules.scored(spark, small)
    micro = tables.microbatch_append(spark, small)
    assert same(micro.drop("batch_id", "processed_at"), batch.select("transaction_id", "event_time", "is_fraud_suspect", "risk_score", "risk_level"))
    assert micro.groupBy("batch_id").agg(F.countDistinct("processed_at").alias("n")).filter("n > 1").count() == 0
    assert same(tables.merchant_lookup_stream(spark, small), silver.merchant_lookup(spark, small))
    assert same(tables.bronze_ingest_stream(spark, small), rules.parsed(spark, small).select(*TRANSACTION_COLUMNS))
    dedup = tables.stream_dedup(spark, small)
    assert dedup.count() == dedup.select("transaction_id").distinct().count()
    assert dedup.count() == rules.parsed(spark, small).select("transaction_id").distinct().count()


def test_failed_checkpoint_blocks_the_silver_write(spark, small):
    out = run_folder(spark, "silver-blocked")
    report = silver.bronze_checks(spark, small)
    assert report.filter((F.col("check") == "checkpoint") & ~F.col("passed")).count() == 1
    try:
        silver.build_silver(spark, small, out, block_on_failure=True)
        raised = False
    except silver.DataQualityError:
        raised = True
    assert raised
    assert os.path.isdir(os.path.join(out, "report"))
    assert not os.path.exists(os.path.join(out, "silver"))
