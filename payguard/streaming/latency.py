"""Live percentiles of detection latency with a bound on their error.

A summary holds some of an hour's latencies, each with the least and greatest rank it
can have among all of them. Two summaries merge exactly, and a value is dropped only
while the ranks of its neighbours stay close enough. So an answer is always a latency of
that hour whose rank is off by at most ``ERROR`` of the rows, in whatever order and
batches they came, and hours of fewer than 1 / ``ERROR`` rows are exact.

Each task summarises its own rows first; only summaries are sent on and kept as state.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from payguard.operators.quality import latencies
from payguard.streaming.jobs import Trigger

#: Largest error of a rank as a share of the rows.
ERROR = 0.001
PERCENTS = (50, 99)
BREACH_SECONDS = 5.0

SUMMARY = "rows long, value array<double>, least array<long>, greatest array<long>"

#: Number of rows, values in order, and the least and greatest rank of each.
Summary = tuple[int, np.ndarray, np.ndarray, np.ndarray]


def summary_of(values: np.ndarray) -> Summary:
    """A summary of values that fit in memory."""
    ranks = np.arange(1, len(values) + 1)
    return thinned((len(values), np.sort(values), ranks, ranks))


def merge(a: Summary, b: Summary) -> Summary:
    """The summary of the rows of both."""

    def among(one: Summary, other: Summary, side: str) -> tuple[np.ndarray, np.ndarray]:
        """Ranks of the values of ``one`` among the rows of both."""
        rows, values, least, greatest = other
        at = np.searchsorted(values, one[1], side)
        return one[2] + np.concatenate([[0], least])[at], one[3] + np.concatenate([greatest - 1, [rows]])[at]

    least_a, greatest_a = among(a, b, "left")
    least_b, greatest_b = among(b, a, "right")
    order = np.argsort(np.concatenate([a[1], b[1]]), kind="stable")
    joined = (np.concatenate(x)[order] for x in ((a[1], b[1]), (least_a, least_b), (greatest_a, greatest_b)))
    return thinned((a[0] + b[0], *joined))


def thinned(summary: Summary) -> Summary:
    """As few of the values as the error allows, the first and the last among them."""
    rows, values, least, greatest = summary
    step = 2 * int(rows * ERROR) + 1
    if step == 1 or len(values) < 3:
        return summary
    kept, last = [0], len(values) - 1
    while kept[-1] < last:
        far = int(np.searchsorted(greatest, least[kept[-1]] + step, "right")) - 1
        kept.append(min(last, max(far, kept[-1] + 1)))
    return rows, values[kept], least[kept], greatest[kept]


def percentile(summary: Summary, percent: int) -> float:
    """The value whose possible ranks lie closest to the percentile's."""
    rows, values, least, greatest = summary
    rank = max(1, -(-rows * percent // 100))
    return float(values[np.argmin(np.maximum(rank - least, greatest - rank))])


def _summaries(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    found: dict = {}
    for batch in batches:
        for hour, values in batch.groupby("hour")["latency"]:
            new = summary_of(values.to_numpy())
            found[hour] = merge(found[hour], new) if hour in found else new
    yield pd.DataFrame([(hour, *s) for hour, s in found.items()], columns=["hour", "rows", "value", "least", "greatest"])


def _update(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    total = tuple(np.asarray(x) if i else x for i, x in enumerate(state.get)) if state.exists else None
    for batch in batches:
        for new in zip(batch["rows"], batch["value"], batch["least"], batch["greatest"], strict=True):
            total = merge(total, new) if total else new
    state.update((int(total[0]), *(np.asarray(x).tolist() for x in total[1:])))
    yield pd.DataFrame([(key[0], total[0], *(percentile(total, p) for p in PERCENTS))], columns=["hour", "rows", "p50_seconds", "p99_seconds"])


def latency_percentiles(alerts: DataFrame) -> DataFrame:
    """``hour_start, rows, p50_seconds, p99_seconds, breach`` of each hour that new alerts touch, in update mode.

    State is one summary of some thousand numbers per hour of the calendar and is kept, so
    alerts that come days late still count.
    """
    rows = latencies(alerts).select(F.unix_micros("hour_start").alias("hour"), "latency")
    summaries = rows.mapInPandas(_summaries, f"hour long, {SUMMARY}")
    hours = summaries.groupBy("hour").applyInPandasWithState(
        _update, "hour long, rows long, p50_seconds double, p99_seconds double", SUMMARY, "update", GroupStateTimeout.NoTimeout
    )
    return hours.select(
        F.timestamp_micros("hour").alias("hour_start"), "rows", "p50_seconds", "p99_seconds", (F.col("p99_seconds") > BREACH_SECONDS).alias("breach")
    )


def start_latency_watch(alerts: DataFrame, folder: str, trigger: Trigger = Trigger()) -> StreamingQuery:
    """Write the hours that each micro-batch updates, while they are still running."""

    def keep(batch: DataFrame, number: int) -> None:
        batch.write.mode("overwrite").parquet(f"{folder}/hours/batch={number}")

    writer = latency_percentiles(alerts).writeStream.outputMode("update").foreachBatch(keep)
    return trigger.apply(writer.option("checkpointLocation", f"{folder}/checkpoint")).start()


def latest_hours(updates: DataFrame) -> DataFrame:
    """The present row of every hour."""
    columns = [c for c in updates.columns if c not in ("hour_start", "batch")]
    return updates.groupBy("hour_start").agg(F.max_by(F.struct(*columns), "batch").alias("r")).select("hour_start", "r.*")
