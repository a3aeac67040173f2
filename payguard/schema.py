"""Column layouts shared by every job."""

from __future__ import annotations

from pyspark.sql import types as T

# The 17 fields of one transaction message, in wire order.
TRANSACTION_FIELDS: tuple[tuple[str, T.DataType], ...] = (
    ("transaction_id", T.StringType()),
    ("account_id", T.StringType()),
    ("customer_name", T.StringType()),
    ("amount", T.DoubleType()),
    ("currency", T.StringType()),
    ("transaction_type", T.StringType()),
    ("channel", T.StringType()),
    ("merchant_name", T.StringType()),
    ("merchant_category", T.StringType()),
    ("location_city", T.StringType()),
    ("location_country", T.StringType()),
    ("latitude", T.DoubleType()),
    ("longitude", T.DoubleType()),
    ("timestamp", T.StringType()),
    ("status", T.StringType()),
    ("device_id", T.StringType()),
    ("ip_address", T.StringType()),
)

TRANSACTION_COLUMNS: tuple[str, ...] = tuple(name for name, _ in TRANSACTION_FIELDS)
DOUBLE_COLUMNS: tuple[str, ...] = tuple(
    name for name, kind in TRANSACTION_FIELDS if isinstance(kind, T.DoubleType)
)

TRANSACTION_SCHEMA = T.StructType(
    [T.StructField(name, kind, True) for name, kind in TRANSACTION_FIELDS]
)

# Every field read as text: used to tell a wrongly typed value from a missing one.
TRANSACTION_TEXT_SCHEMA = T.StructType(
    [T.StructField(name, T.StringType(), True) for name in TRANSACTION_COLUMNS]
)

# The 11 columns the rule layer appends, in order.
SCORE_COLUMNS: tuple[str, ...] = (
    "event_time",
    "txn_count_5min",
    "velocity_flag",
    "high_amount_flag",
    "card_testing_flag",
    "amount_flag",
    "geo_flag",
    "is_fraud_suspect",
    "risk_score",
    "risk_level",
    "processed_at",
)

SCORED_COLUMNS: tuple[str, ...] = TRANSACTION_COLUMNS + SCORE_COLUMNS

# Schema of a message as a broker source delivers it.
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
        T.StructField("timestampType", T.IntegerType(), True),
    ]
)
