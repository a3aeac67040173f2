"""Change events and live latency over several batches. All rows are made up for the tests."""

import datetime as dt
import random
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from payguard.schema import TRANSACTION_SCHEMA
from payguard.sources import changes
from payguard.streaming import changes as change_stream
from payguard.streaming import latency
from payguard.streaming.jobs import Trigger
from tests.helpers import txn

NOW = Trigger(available_now=True)
CHANGE = "lsn long, op string, ts_ms long, before {0}, after {0}, source_table string".format(TRANSACTION_SCHEMA.simpleString())


def change_log(seed, ids=12, events=90):
    """Creates, updates and deletes in random order, with equal times and repeats."""
    draw = random.Random(seed)
    log = []
    for lsn in range(events):
        op, name = draw.choice("cruud"), f"t{draw.randrange(ids)}"
        row = tuple(txn(transaction_id=name, amount=float(lsn)).values())
        log.append((lsn, op, lsn // 3, row if op in "ud" else None, None if op == "d" else row, "transactions"))
    return log


def expected(log):
    """Id to (lsn, amount) after all changes, in plain Python."""
    out = {}
    for lsn, op, _, before, after, _ in sorted(log, key=lambda c: (c[2], c[0])):
        name = (after or before)[0]
        out.pop(name, None)
        if op != "d":
            out[name] = (lsn, after[3])
    return out


@pytest.mark.parametrize("seed", [1, 2])
def test_change_stream_in_any_order_with_a_restart(spark, seed):
    log = change_log(seed)
    shuffled = log + log[::4]
    random.Random(seed).shuffle(shuffled)
    source, folder = tempfile.mkdtemp(prefix="run-"), tempfile.mkdtemp(prefix="run-")
    start = spark.createDataFrame([tuple(txn(transaction_id=i, amount=-1.0).values()) for i in ("t0", "t1", "other")], TRANSACTION_SCHEMA)
    for part in range(3):  # the query stops after each part and starts again from its checkpoint
        for rows in (shuffled[part::3][::2], shuffled[part::3][1::2]):
            spark.createDataFrame(rows, CHANGE).coalesce(1).write.mode("append").parquet(source)
        events = spark.readStream.schema(spark.read.parquet(source).schema).option("maxFilesPerTrigger", 1).parquet(source)
        change_stream.start_change_log(events, folder, NOW).awaitTermination()
    merged = change_stream.merged_states(spark, changes.starting_states(start), folder)
    got = {r.transaction_id: (r.last_lsn, r.amount) for r in changes.living(merged).collect()}
    touched = {(c[4] or c[3])[0] for c in log}
    want = expected(log) | {r.transaction_id: (None, r.amount) for r in start.collect() if r.transaction_id not in touched}
    assert got == want
    again = change_stream.merged_states(spark, merged, folder)
    assert {r.transaction_id: (r.last_lsn, r.amount) for r in changes.living(again).collect()} == want


def test_versions_give_the_table_of_any_instant(spark):
    log = change_log(5)
    found = changes.versions(spark.createDataFrame(log + log[:20], CHANGE)).collect()
    zero = dt.datetime(1970, 1, 1)
    for instant in range(0, 31, 3):
        at = zero + dt.timedelta(milliseconds=instant)
        valid = [v for v in found if v.valid_from <= at and (v.valid_to is None or v.valid_to > at)]
        assert len({v.transaction_id for v in valid}) == len(valid)
        assert {v.transaction_id: (v.lsn, v.amount) for v in valid} == expected([c for c in log if c[2] <= instant])


@pytest.mark.parametrize("shape", ["uniform", "ties", "ascending", "heavy"])
def test_merged_summaries_keep_their_error_bound(shape):
    draw = np.random.default_rng(4)
    n = 60_000
    values = {
        "uniform": draw.random(n), "ties": draw.integers(0, 40, n).astype(float), "ascending": np.arange(n) * 1.0, "heavy": draw.pareto(0.5, n),
    }[shape]
    parts = [latency.summary_of(part) for part in np.split(values, np.sort(draw.integers(0, n, 150))) if len(part)]
    while len(parts) > 1:  # merged in no particular order
        a, b = parts.pop(int(draw.integers(len(parts)))), parts.pop(int(draw.integers(len(parts))))
        parts.append(latency.merge(a, b))
    rows, kept, _, _ = parts[0]
    assert rows == n and len(kept) < 6000
    ordered = np.sort(values)
    for percent in (1, 50, 99, 100):
        rank, value = -(-n * percent // 100), latency.percentile(parts[0], percent)
        least, greatest = np.searchsorted(ordered, value, "left") + 1, np.searchsorted(ordered, value, "right")
        assert value in values and least - n // 1000 <= rank <= greatest + n // 1000


def test_running_hours_are_updated(spark):
    source, folder = tempfile.mkdtemp(prefix="run-"), tempfile.mkdtemp(prefix="run-")
    draw, hour, seen = np.random.default_rng(6), dt.datetime(2025, 12, 1, 7), []
    for batch in range(3):
        new = [float(x) for x in draw.integers(-1_000_000, 9_000_000, 300)]
        seen += new
        at = hour + dt.timedelta(minutes=batch)
        rows = [(at - dt.timedelta(microseconds=x), at) for x in new] + [(None, at)]
        spark.createDataFrame(rows, "event_time timestamp, processed_at timestamp").write.mode("append").parquet(source)
        alerts = spark.readStream.schema("event_time timestamp, processed_at timestamp").parquet(source)
        latency.start_latency_watch(alerts, folder, NOW).awaitTermination()
        row, = latency.latest_hours(spark.read.parquet(f"{folder}/hours")).where(F.col("hour_start") == hour).collect()
        exact = sorted(seen)
        assert row.rows == len(seen)
        assert (row.p50_seconds, row.p99_seconds) == (exact[-(-len(seen) // 2) - 1] / 1e6, exact[-(-len(seen) * 99 // 100) - 1] / 1e6)
        assert row.breach == (row.p99_seconds > 5)
