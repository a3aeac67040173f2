import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from payguard.config import StreamConfig
from payguard.operators import rules
from payguard.sources import messages
from payguard.streaming import jobs, tables
from tests.helpers import message_frame, txn, txn_frame


def _landing_rows(spark, rows, start_offset):
    frame = messages.encode_keyed_json(txn_frame(spark, rows))
    return frame.select(
        "key", "value", F.lit("raw-transactions").alias("topic"), F.lit(0).alias("partition"),
        (F.monotonically_increasing_id() + start_offset).alias("offset"),
        F.lit(dt.datetime(2025, 1, 1)).cast("timestamp").alias("timestamp"), F.lit(0).alias("timestampType"),
    )


def _rows(n, start, account="A", step=60):
    base = dt.datetime(2025, 1, 1, 10, 0, 0)
    return [
        txn(transaction_id=f"{account}{start + i:04d}", account_id=account,
            timestamp=(base + dt.timedelta(seconds=step * (start + i))).isoformat() + "+00:00",
            amount=float(10 + (start + i) % 7) if i % 5 else 0.5, channel="ATM", location_country="UK",
            latitude=6.5 + (i % 3), longitude=3.3)
        for i in range(n)
    ]


@pytest.mark.parametrize("chained", [False, True])
def test_stream_restart_equals_batch(spark, chained):
    folder = tempfile.mkdtemp(prefix="run-")
    landing = os.path.join(folder, "landing")
    paths = jobs.StreamPaths.under(folder)
    first, second = _rows(30, 0), _rows(30, 30)
    trigger = jobs.Trigger(available_now=True)
    for i, part in enumerate((first, second)):
        batch = _landing_rows(spark, part, i * 1000)
        if i == 1:
            # An exact copy of a stored message and a broken one arrive too.
            batch = batch.unionByName(batch.limit(1)).unionByName(
                message_frame(spark, ["{broken"]).select(*batch.columns)
            )
        batch.coalesce(1).write.mode("append").parquet(landing)
        raw = messages.read_message_stream(spark, StreamConfig(max_files_per_trigger=1), folder=landing)
        jobs.start_fraud_detection(raw, paths, trigger, console=False, chain_from_bronze=chained).await_all()
    bronze = spark.read.parquet(paths.bronze)
    expected = txn_frame(spark, first + second + second[:1])
    assert bronze.exceptAll(expected).count() == 0 and expected.exceptAll(bronze).count() == 0
    alerts = spark.read.parquet(paths.alerts)
    batch_alerts = rules.suspect_filter(rules.score_transactions(expected)).drop("processed_at")
    assert alerts.drop("processed_at").exceptAll(batch_alerts).count() == 0
    assert batch_alerts.exceptAll(alerts.drop("processed_at")).count() == 0


def test_console_takes_no_more_rows_than_it_shows(spark, capsys):
    landing, checkpoint = (os.path.join(tempfile.mkdtemp(prefix="run-"), name) for name in ("landing", "checkpoint"))
    _landing_rows(spark, _rows(30, 0), 0).write.parquet(landing)
    scored = jobs.scored_stream(messages.read_message_stream(spark, StreamConfig(), folder=landing))
    console = jobs.start_console(scored, checkpoint, jobs.Trigger(available_now=True))
    console.awaitTermination()
    assert console.exception() is None and console.lastProgress["sink"]["numOutputRows"] <= 10
    assert sum(line.startswith("|A0") for line in capsys.readouterr().out.splitlines()) == 10


def test_model_stream_scores_every_parsed_row(spark, small):
    scored = tables.model_stream_scoring(spark, small)
    assert scored.columns == ["transaction_id", "event_time", "model_version", "fraud_score"]
    parsed = messages.parsed_transactions(messages.read_messages(spark, small))
    assert same_rows(scored.select("transaction_id"), parsed.select("transaction_id"))
    assert scored.select("model_version").distinct().count() == 1
    timed = scored.filter(F.col("event_time").isNotNull() & F.col("fraud_score").isNotNull())
    assert timed.filter(~F.col("fraud_score").between(0, 1)).count() == 0 < timed.count()


def test_stream_publish_matches_batch(spark):
    folder = tempfile.mkdtemp(prefix="run-")
    landing = os.path.join(folder, "landing")
    rows = _rows(20, 0) + [txn(transaction_id="x", account_id=None, amount=None)]
    _landing_rows(spark, rows, 0).coalesce(1).write.mode("append").parquet(landing)
    raw = messages.read_message_stream(spark, StreamConfig(max_files_per_trigger=1), folder=landing)
    out = os.path.join(folder, "topics")
    q = jobs.start_publish(raw, os.path.join(folder, "chk"), jobs.Trigger(available_now=True), folder=out)
    q.awaitTermination()
    from payguard.schema import SCORED_COLUMNS

    def decoded(df):
        value = F.get_json_object(F.col("value").cast("string"), "$.processed_at")
        return df.select(
            "topic", "key",
            F.regexp_replace(F.col("value").cast("string"), r'"processed_at":"[^"]*"', "").alias("v"),
            value.isNotNull().alias("has_time"),
        )

    streamed = decoded(spark.read.parquet(out))
    batch = decoded(messages.publishable(rules.score_transactions(txn_frame(spark, rows)), SCORED_COLUMNS))
    assert streamed.filter(~F.col("has_time")).count() == 0
    assert same_rows(streamed, batch)
    assert streamed.filter(F.col("topic") == "fraud-alerts").count() == rules.suspect_filter(
        rules.score_transactions(txn_frame(spark, rows))
    ).count()


def same_rows(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
