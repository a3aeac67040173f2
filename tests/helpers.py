"""Builders of small input rows for tests."""

from __future__ import annotations

import json

from payguard.schema import TRANSACTION_COLUMNS, TRANSACTION_SCHEMA


def txn(**fields):
    """A transaction dict with every field present (null by default)."""
    row = {name: None for name in TRANSACTION_COLUMNS}
    row.update(fields)
    return row


def txn_frame(spark, rows):
    return spark.createDataFrame(
        [tuple(r.get(c) for c in TRANSACTION_COLUMNS) for r in rows], TRANSACTION_SCHEMA
    )


def message_frame(spark, values, keys=None):
    """Broker-shaped rows around the given payload texts (or bytes)."""
    out = []
    for i, v in enumerate(values):
        if isinstance(v, dict):
            v = json.dumps(v)
        if isinstance(v, str):
            v = v.encode("utf-8")
        key = None if keys is None else keys[i]
        out.append((key, v, "raw-transactions", 0, i, None, 0))
    schema = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int"
    return spark.createDataFrame(out, schema)
