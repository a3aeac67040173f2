"""Avro transaction files read under the declared record schema."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession

from payguard.schema import DOUBLE_COLUMNS, TRANSACTION_COLUMNS

# Spark's Avro file format, addressed by class so no short-name registration is needed.
AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"

# The declared record: the 17 transaction fields, in order, all required.
TRANSACTION_AVRO_SCHEMA = json.dumps(
    {
        "type": "record",
        "name": "Transaction",
        "namespace": "payguard",
        "fields": [
            {"name": c, "type": "double" if c in DOUBLE_COLUMNS else "string"} for c in TRANSACTION_COLUMNS
        ],
    }
)


def read_avro_transactions(spark: SparkSession, path: str) -> DataFrame:
    """Read Avro files as the typed 17-column table.

    The declared schema is the reader schema, so a file whose writer schema
    lacks a required field fails the read instead of yielding nulls.
    """
    return (
        spark.read.format(AVRO_FORMAT)
        .option("avroSchema", TRANSACTION_AVRO_SCHEMA)
        .load(path)
        .select(*TRANSACTION_COLUMNS)
    )


def write_avro_transactions(df: DataFrame, path: str) -> None:
    """Write transactions as Avro files under the declared record."""
    df.select(*TRANSACTION_COLUMNS).write.format(AVRO_FORMAT).option(
        "avroSchema", TRANSACTION_AVRO_SCHEMA
    ).mode("errorifexists").save(path)
