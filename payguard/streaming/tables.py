"""Streaming jobs over a folder of tables.

The message table stands in for the topic as a Parquet file stream. Each
job runs until it has caught up with the input, then its sink is read
back; checkpoints and sinks live in a fresh folder under the shared root.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payguard.catalog import read_table, read_table_stream, run_folder, written
from payguard.functions.time import event_time as parse_event_time
from payguard.operators import model, rules, silver
from payguard.schema import SCORED_COLUMNS, TRANSACTION_COLUMNS
from payguard.sources import messages
from payguard.sources.changes import living, starting_states
from payguard.streaming import changes, hourly_state, jobs, latency, stateful

CAUGHT_UP = jobs.Trigger(available_now=True)


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Timers ask for batches without data for ever, so a run until caught up would not end.
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}


def start_with_rocksdb(spark: SparkSession, writer):
    """Start a query with state in RocksDB and timers, leaving the session's settings as they were.

    A query takes its settings when it starts, so they are set only around ``start()``.
    """
    before = {key: spark.conf.get(key, None) for key in STATE_SETTINGS}
    for key, value in STATE_SETTINGS.items():
        spark.conf.set(key, value)
    try:
        return writer.start()
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def record_late_rows(spark: SparkSession, query, name: str, folder: str) -> None:
    """Keep the number of rows a stateful query dropped as late beside its output."""
    spark.createDataFrame(
        [(name, stateful.dropped_as_late(query))], "query string, rows_dropped_late long"
    ).write.mode("overwrite").parquet(os.path.join(folder, "late_rows"))


def record_marked_late(output: DataFrame, name: str, folder: str) -> None:
    """Keep the number of rows that a query passed on marked as late beside its output."""
    output.agg(F.lit(name).alias("query"), F.count_if("late").alias("rows_late")).write.mode("overwrite").parquet(
        os.path.join(folder, "late_rows")
    )


def fraud_detection(spark: SparkSession, root: str, folder: str | None = None) -> jobs.StreamPaths:
    """Run the whole job (bronze, alerts, console) until caught up; return its table paths."""
    paths = jobs.StreamPaths.under(folder or run_folder(spark, "fraud-stream"))
    job = jobs.start_fraud_detection(jobs.message_stream_from_tables(spark, root), paths, CAUGHT_UP)
    job.await_all()
    return paths


def fraud_detection_stream(spark: SparkSession, root: str) -> DataFrame:
    """The alerts table after the stream has consumed every message."""
    paths = fraud_detection(spark, root)
    return spark.read.parquet(paths.alerts).select(*SCORED_COLUMNS)


def bronze_ingest_stream(spark: SparkSession, root: str) -> DataFrame:
    """The bronze table after the stream has consumed every message."""
    folder = run_folder(spark, "bronze-stream")
    raw = jobs.message_stream_from_tables(spark, root)
    _run(jobs.start_bronze(jobs.parsed_stream(raw), os.path.join(folder, "bronze"), os.path.join(folder, "chk"), CAUGHT_UP))
    return spark.read.parquet(os.path.join(folder, "bronze")).select(*TRANSACTION_COLUMNS)


def alerts_stream(spark: SparkSession, root: str) -> DataFrame:
    """The alerts table after the stream has consumed every message."""
    folder = run_folder(spark, "alerts-stream")
    raw = jobs.message_stream_from_tables(spark, root)
    _run(jobs.start_alerts(jobs.scored_stream(raw), os.path.join(folder, "alerts"), os.path.join(folder, "chk"), CAUGHT_UP))
    return spark.read.parquet(os.path.join(folder, "alerts")).select(
        "transaction_id",
        "account_id",
        "amount",
        "transaction_type",
        "channel",
        "location_country",
        "event_time",
        "velocity_flag",
        "amount_flag",
        "geo_flag",
        "is_fraud_suspect",
        "risk_score",
        "risk_level",
        "processed_at",
    )


def microbatch_append(spark: SparkSession, root: str) -> DataFrame:
    """Scored rows of every micro-batch, tagged with the batch id."""
    folder = run_folder(spark, "microbatch")
    raw = jobs.message_stream_from_tables(spark, root)
    _run(jobs.start_microbatch_scoring(raw, os.path.join(folder, "out"), os.path.join(folder, "chk"), CAUGHT_UP))
    return spark.read.parquet(os.path.join(folder, "out")).select(
        F.col("batch_id").cast("long").alias("batch_id"),
        "transaction_id",
        "event_time",
        "is_fraud_suspect",
        "risk_score",
        "risk_level",
        "processed_at",
    )


def console_preview(spark: SparkSession, root: str) -> DataFrame:
    """The rows shown on the console: up to ten per micro-batch."""
    folder = run_folder(spark, "console")
    raw = jobs.message_stream_from_tables(spark, root)
    _run(jobs.start_console_preview(raw, os.path.join(folder, "shown"), os.path.join(folder, "chk"), CAUGHT_UP))
    shown = spark.read.parquet(os.path.join(folder, "shown"))
    return shown.select(F.col("batch_id").cast("long").alias("batch_id"), *SCORED_COLUMNS)


def merchant_lookup_stream(spark: SparkSession, root: str) -> DataFrame:
    """Streamed rows enriched with the merchant table as it stands when the job starts."""
    folder = run_folder(spark, "merchant-stream")
    raw = jobs.message_stream_from_tables(spark, root)
    enriched = silver.merchant_lookup(jobs.parsed_stream(raw), read_table(spark, root, "merchants"))
    query = (
        enriched.writeStream.format("parquet")
        .option("path", os.path.join(folder, "out"))
        .option("checkpointLocation", os.path.join(folder, "chk"))
        .trigger(availableNow=True)
        .start()
    )
    _run(query)
    return spark.read.parquet(os.path.join(folder, "out")).select(
        "transaction_id",
        "merchant_name",
        "merchant_id",
        "merchant_category_dim",
        "mcc",
        "merchant_place_id",
        "merchant_active",
    )


def parsed_with_arrival(raw: DataFrame) -> DataFrame:
    """Parsed rows with their broker partition, offset and time, and event time."""
    rows = messages.drop_missing_id(messages.parse_messages(raw, keep=("partition", "offset", "timestamp")))
    return rows.withColumn("event_time", parse_event_time(F.col("timestamp")))


def stream_dedup(spark: SparkSession, root: str) -> DataFrame:
    """First arrival of each transaction id on the stream."""
    folder = run_folder(spark, "dedup-stream")
    raw = jobs.message_stream_from_tables(spark, root)
    unique = stateful.dedup_stream(parsed_with_arrival(raw)).select(*TRANSACTION_COLUMNS, "event_time")
    query = (
        unique.writeStream.format("parquet")
        .option("path", os.path.join(folder, "out"))
        .option("checkpointLocation", os.path.join(folder, "chk"))
        .trigger(availableNow=True)
        .start()
    )
    _run(query)
    record_late_rows(spark, query, "stream_dedup", folder)
    return spark.read.parquet(os.path.join(folder, "out"))


def late_data_watermark(spark: SparkSession, root: str) -> DataFrame:
    """Per parsed message: the newest event time seen before it arrived, and whether it is late."""
    raw = messages.read_messages(spark, root)
    return stateful.lateness_report(parsed_with_arrival(raw))


def stateful_rules(spark: SparkSession, raw: DataFrame, folder: str) -> str:
    """Run the stateful history stream to its end; return the output path.

    State is kept per account and hour, so a busy account's batch touches
    only the hours it needs.
    """
    hist = hourly_state.hourly_state_history(parsed_with_arrival(raw))
    out = os.path.join(folder, "out")
    writer = (
        hist.writeStream.format("parquet")
        .outputMode("append")
        .option("path", out)
        .option("checkpointLocation", os.path.join(folder, "chk"))
        .trigger(availableNow=True)
    )
    query = start_with_rocksdb(spark, writer)
    _run(query)
    record_marked_late(spark.read.parquet(out), "stateful_history", folder)
    return out


def stateful_rules_stream(spark: SparkSession, root: str) -> DataFrame:
    """History rules on the stream, with per-account state across micro-batches."""
    folder = run_folder(spark, "history-stream")
    out = stateful_rules(spark, jobs.message_stream_from_tables(spark, root), folder)
    return spark.read.parquet(out)


def model_stream_scoring(spark: SparkSession, root: str) -> DataFrame:
    """Score arriving transactions with a model trained as of the default date, loaded once."""
    from payguard.plans import model as model_jobs

    folder = run_folder(spark, "model-stream")
    fitted, metrics = model_jobs.retrain(spark, root, out=os.path.join(folder, "models"))
    version = metrics.first()["model_version"]
    txns = parsed_with_arrival(messages.read_messages(spark, root))
    risk = model.category_risk(txns, read_table(spark, root, "fraud_labels"))
    hist = hourly_state.hourly_state_history(parsed_with_arrival(jobs.message_stream_from_tables(spark, root)))
    features = model.features_of(hist, risk, keep=("late",))
    columns = ("transaction_id", "event_time", "model_version", "fraud_score")
    scored = model.score(features, fitted).withColumn("model_version", F.lit(version)).select(*columns, "late")
    writer = (
        scored.writeStream.format("parquet")
        .option("path", os.path.join(folder, "scored"))
        .option("checkpointLocation", os.path.join(folder, "chk"))
        .trigger(availableNow=True)
    )
    _run(start_with_rocksdb(spark, writer))
    out = spark.read.parquet(os.path.join(folder, "scored"))
    record_marked_late(out, "model_stream_scoring", folder)
    return out.select(*columns)


def cdc_apply_stream(spark: SparkSession, root: str) -> DataFrame:
    """The transactions table after the stream of core-banking changes has been applied to it."""
    folder = run_folder(spark, "transactions")
    parsed = parsed_with_arrival(messages.read_messages(spark, root))
    table = written(starting_states(silver.latest_per_id(parsed, silver.arrival_rank())), "transactions-before")
    _run(changes.start_change_log(read_table_stream(spark, root, "txn_changes"), folder, CAUGHT_UP))
    merged = written(changes.merged_states(spark, table, folder), "transactions-after")
    return living(merged).select(*TRANSACTION_COLUMNS, "last_lsn")


def detection_latency_stream(spark: SparkSession, root: str) -> DataFrame:
    """Hourly p50 and p99 detection latency of the alerts table, followed as it grows."""
    folder = run_folder(spark, "latency-watch")
    _run(latency.start_latency_watch(read_table_stream(spark, root, "alert_log"), folder, CAUGHT_UP))
    return latency.latest_hours(spark.read.parquet(f"{folder}/hours"))


def start_hourly_fraud_counts(
    raw: DataFrame, places: DataFrame, path: str, checkpoint: str, trigger: jobs.Trigger = CAUGHT_UP
):
    """Append each closed hour of fraud counts (region from the place grid) to ``path``."""
    scored = jobs.scored_stream(raw)
    with_region = silver.reverse_geocode(scored, places)
    counts = stateful.hourly_fraud_counts(with_region)
    writer = (
        counts.writeStream.format("parquet")
        .outputMode("append")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
    )
    return trigger.apply(writer).start()
