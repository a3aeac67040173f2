"""The transactions table kept in step with core banking by its stream of change events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from payguard.sources import changes
from payguard.streaming.jobs import Trigger


def start_change_log(events: DataFrame, folder: str, trigger: Trigger = Trigger()) -> StreamingQuery:
    """Keep the last state that each micro-batch leaves every id in, under ``folder``.

    A batch costs as much as its own changes, whatever the size of the table. It has a folder
    of its own, so a batch that is repeated after a failure replaces what it wrote before.
    """

    def keep(batch: DataFrame, number: int) -> None:
        states = changes.last_states(changes.change_states(batch))
        states.write.mode("overwrite").parquet(f"{folder}/states/batch={number}")

    writer = events.writeStream.foreachBatch(keep).option("checkpointLocation", f"{folder}/checkpoint")
    return trigger.apply(writer).start()


def merged_states(spark: SparkSession, table: DataFrame, folder: str) -> DataFrame:
    """Last states after all batches under ``folder``, from a ``table`` of states before them.

    Written out, they are the ``table`` of the next merge. Deleted ids are among them: a change
    that arrives late neither undoes a newer one nor revives a deleted transaction.
    """
    batches = spark.read.schema(table.schema).parquet(f"{folder}/states")
    return changes.last_states(table.unionByName(batches.select(*table.columns)))
