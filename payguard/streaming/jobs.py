"""The transaction stream: bronze, alerts and console sinks.

One stream definition feeds each sink; every sink has its own checkpoint,
so a restart resumes each from its last committed batch and the Parquet
file sinks neither lose nor repeat rows.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from payguard.catalog import read_table_stream
from payguard.operators import rules
from payguard.schema import MESSAGE_SCHEMA, SCORED_COLUMNS, TRANSACTION_SCHEMA
from payguard.sources import messages


@dataclass(frozen=True)
class Trigger:
    """A processing-time trigger, or run-until-caught-up for backfills and tests."""

    seconds: int = 10
    available_now: bool = False

    def apply(self, writer):
        if self.available_now:
            return writer.trigger(availableNow=True)
        return writer.trigger(processingTime=f"{self.seconds} seconds")


def parsed_stream(raw: DataFrame) -> DataFrame:
    """Decoded messages that carry an id."""
    return messages.parsed_transactions(raw)


def scored_stream(raw: DataFrame) -> DataFrame:
    """Decoded messages scored by the rule layer."""
    return rules.score_transactions(parsed_stream(raw))


def start_bronze(parsed: DataFrame, path: str, checkpoint: str, trigger: Trigger = Trigger()) -> StreamingQuery:
    """Append every parsed row to the bronze Parquet table."""
    writer = (
        parsed.writeStream.format("parquet")
        .outputMode("append")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .queryName(f"bronze-{os.path.basename(path)}")
    )
    return trigger.apply(writer).start()


def start_alerts(scored: DataFrame, path: str, checkpoint: str, trigger: Trigger = Trigger()) -> StreamingQuery:
    """Append fraud suspects, all 28 scored columns, to the alerts Parquet table."""
    writer = (
        rules.suspect_filter(scored)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .queryName(f"alerts-{os.path.basename(path)}")
    )
    return trigger.apply(writer).start()


def start_console(scored: DataFrame, checkpoint: str, trigger: Trigger = Trigger(), rows: int = 10) -> StreamingQuery:
    """Show up to ``rows`` untruncated scored rows per micro-batch.

    Only those rows reach the driver; Spark's console sink would gather the whole batch there.
    """

    def show(batch: DataFrame, batch_id: int) -> None:
        print(f"Batch: {batch_id}")
        batch.show(rows, truncate=False)

    writer = scored.writeStream.foreachBatch(show).option("checkpointLocation", checkpoint)
    return trigger.apply(writer).start()


@dataclass
class FraudStream:
    """The running fraud job: its queries, stopped together."""

    spark: SparkSession
    queries: list[StreamingQuery] = field(default_factory=list)

    def await_all(self) -> None:
        """Wait until every query ends; as soon as one fails, stop the rest and raise."""
        streams = self.spark.streams
        try:
            while any(q.isActive for q in self.queries):
                try:
                    streams.awaitAnyTermination()
                finally:
                    streams.resetTerminated()
                for q in self.queries:
                    if q.exception() is not None:
                        raise q.exception()
            for q in self.queries:
                if q.exception() is not None:
                    raise q.exception()
        except BaseException:
            self.stop()
            raise

    def stop(self) -> None:
        for q in self.queries:
            if q.isActive:
                q.stop()


@dataclass(frozen=True)
class StreamPaths:
    bronze: str
    alerts: str
    checkpoints: str

    @staticmethod
    def under(folder: str) -> "StreamPaths":
        return StreamPaths(
            bronze=os.path.join(folder, "bronze", "transactions"),
            alerts=os.path.join(folder, "gold", "fraud_alerts"),
            checkpoints=os.path.join(folder, "checkpoints"),
        )


def start_fraud_detection(
    raw: DataFrame,
    paths: StreamPaths,
    trigger: Trigger = Trigger(),
    console: bool = True,
    chain_from_bronze: bool = False,
) -> FraudStream:
    """Start the whole job: bronze, alerts and (optionally) the console preview.

    By default every sink reads the source itself. With
    ``chain_from_bronze`` only bronze reads the topic; alerts and console
    stream the committed bronze files instead, so the broker is read once,
    at the cost of one trigger of extra latency. For a run-until-caught-up
    backfill, bronze finishes before the chained sinks start.
    """
    spark = raw.sparkSession
    parsed = parsed_stream(raw)
    job = FraudStream(spark)
    job.queries.append(start_bronze(parsed, paths.bronze, os.path.join(paths.checkpoints, "bronze"), trigger))
    if chain_from_bronze:
        if trigger.available_now:
            job.await_all()
        source = spark.readStream.schema(TRANSACTION_SCHEMA).parquet(paths.bronze)
    else:
        source = parsed
    scored = rules.score_transactions(source)
    job.queries.append(start_alerts(scored, paths.alerts, os.path.join(paths.checkpoints, "fraud_alerts"), trigger))
    if console:
        job.queries.append(start_console(scored, os.path.join(paths.checkpoints, "console"), trigger))
    return job


def start_microbatch_scoring(raw: DataFrame, path: str, checkpoint: str, trigger: Trigger = Trigger()) -> StreamingQuery:
    """Score each micro-batch and write it under its batch id.

    Each batch goes to its own ``batch_id=N`` folder with overwrite, so a
    batch replayed after a failure replaces its own output instead of
    adding to it.
    """
    scored = scored_stream(raw)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.select(F.lit(batch_id).cast("long").alias("batch_id"), *SCORED_COLUMNS).write.mode("overwrite").parquet(
            os.path.join(path, f"batch_id={batch_id}")
        )

    writer = scored.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return trigger.apply(writer).start()


def start_console_preview(raw: DataFrame, path: str, checkpoint: str, trigger: Trigger = Trigger(), rows: int = 10) -> StreamingQuery:
    """Print up to ``rows`` untruncated scored rows per batch and keep what was shown."""
    scored = scored_stream(raw)

    def show(batch: DataFrame, batch_id: int) -> None:
        preview = batch.limit(rows)
        preview.show(rows, truncate=False)
        preview.select(F.lit(batch_id).cast("long").alias("batch_id"), "*").write.mode("overwrite").parquet(
            os.path.join(path, f"batch_id={batch_id}")
        )

    writer = scored.writeStream.foreachBatch(show).option("checkpointLocation", checkpoint)
    return trigger.apply(writer).start()


def message_stream_from_tables(spark: SparkSession, root: str, max_files: int | None = None) -> DataFrame:
    """The message table of ``root`` as a file stream standing in for the topic."""
    return read_table_stream(spark, root, "txn_messages", MESSAGE_SCHEMA, max_files)


def start_publish(
    raw: DataFrame,
    checkpoint: str,
    trigger: Trigger = Trigger(),
    *,
    bootstrap_servers: str | None = None,
    folder: str | None = None,
) -> StreamingQuery:
    """Publish every scored row to enriched-transactions and suspects to fraud-alerts.

    With ``bootstrap_servers`` the Kafka sink writes both topics (at least
    once); otherwise ``folder`` holds one sub-folder per topic.
    """
    published = messages.publishable(scored_stream(raw), SCORED_COLUMNS)
    if bootstrap_servers is not None:
        writer = published.writeStream.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
    else:
        writer = published.writeStream.format("parquet").partitionBy("topic").option("path", folder)
    writer = writer.outputMode("append").option("checkpointLocation", checkpoint)
    return trigger.apply(writer).start()
