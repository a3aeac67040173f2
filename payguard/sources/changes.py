"""Change events from the core-banking transactions table.

The last change of an id, by (ts_ms, lsn), decides its state. Because that is a maximum,
changes can be reduced in any order, in any batches and as often as they are delivered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payguard.schema import TRANSACTION_COLUMNS

#: Columns of a table of last changes: deleted ids stay as a row, so no older change revives them.
STATE_COLUMNS = ("transaction_id", "row", "last_op", "last_lsn", "last_ts_ms")
_FIELDS = [f"row.{c}" for c in TRANSACTION_COLUMNS[1:]]


def change_id() -> Column:
    """The transaction a change is about."""
    return F.when(F.col("after").isNull(), F.col("before.transaction_id")).otherwise(F.col("after.transaction_id"))


def change_states(changes: DataFrame) -> DataFrame:
    """Every change as the state it leaves its id in; changes without an id are ignored."""
    keyed = changes.withColumn("_id", change_id()).where(F.col("_id").isNotNull())
    return keyed.select(
        F.col("_id").alias("transaction_id"), F.col("after").alias("row"), F.col("op").alias("last_op"),
        F.col("lsn").alias("last_lsn"), F.col("ts_ms").alias("last_ts_ms"),
    )


def starting_states(table: DataFrame) -> DataFrame:
    """Rows of a table with one row per id as states that any change replaces."""
    none = F.lit(None)
    return table.select(
        "transaction_id", F.struct(*TRANSACTION_COLUMNS).alias("row"), none.cast("string").alias("last_op"),
        none.cast("long").alias("last_lsn"), none.cast("long").alias("last_ts_ms"),
    )


def last_states(states: DataFrame) -> DataFrame:
    """One state per id, the one of its last change. It is an aggregate, so it is combined map-side."""
    order = F.struct("last_ts_ms", "last_lsn")  # nulls come first
    picked = states.groupBy("transaction_id").agg(F.max_by(F.struct(*STATE_COLUMNS[1:]), order).alias("s"))
    return picked.select("transaction_id", "s.*")


def living(states: DataFrame) -> DataFrame:
    """The transactions that exist in a table of last states.

    A change without an ``after`` row leaves nulls in all fields but the id.
    """
    return states.where(~F.col("last_op").eqNullSafe("d")).select("transaction_id", *_FIELDS, "last_op", "last_lsn", "last_ts_ms")


def current_transactions(changes: DataFrame) -> DataFrame:
    """The ``after`` rows of the last changes, deleted transactions left out."""
    return after_rows(last_states(change_states(changes)))


def after_rows(states: DataFrame) -> DataFrame:
    """Like ``living``, with the id as the ``after`` row has it: null where there is no such row."""
    return states.where(~F.col("last_op").eqNullSafe("d")).select("row.*", "last_op", "last_lsn", "last_ts_ms")


def apply_changes(table: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert with deletes: ``table``, one row per id, after a batch of change events."""
    return living(last_states(starting_states(table).unionByName(change_states(changes)))).select(*table.columns)


def versions(changes: DataFrame) -> DataFrame:
    """Every state a transaction has had, with the time from which and until which it held.

    One row per change other than a delete. ``valid_to`` is the time of the id's next change,
    null if there is none. The versions with ``valid_from <= x`` and ``valid_to`` later than x
    or null are the table as of x. Repeated deliveries of a change count once.
    """
    in_order = Window.partitionBy("transaction_id").orderBy("last_ts_ms", "last_lsn")
    again = F.lag("last_lsn").over(in_order).eqNullSafe(F.col("last_lsn"))
    once = change_states(changes).withColumn("_again", again).where(~F.col("_again"))
    until = once.withColumn("valid_to", F.timestamp_millis(F.lead("last_ts_ms").over(in_order)))
    return until.where("last_op != 'd'").select(
        F.col("last_lsn").alias("lsn"), "transaction_id", *_FIELDS, F.timestamp_millis("last_ts_ms").alias("valid_from"), "valid_to"
    )
