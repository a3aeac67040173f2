"""Transaction messages: decode, filter and encode.

A message carries the account id as its key and one transaction as a JSON
object in its value. Decoding never drops a readable object because one of
its fields is wrongly typed: that field becomes null and the rest survives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from payguard.catalog import read_table
from payguard.config import StreamConfig
from payguard.schema import DOUBLE_COLUMNS, MESSAGE_SCHEMA, TRANSACTION_COLUMNS, TRANSACTION_SCHEMA

JSON_OPTIONS = {"allowSingleQuotes": "false"}
# The transaction id of the element read behind each message.
_END = "-- end of message --"
_NOT_A_NUMBER = r"[:\[,]\s*[-+]?(NaN|INF|Infinity)"
_ID_ONLY = T.StructType([T.StructField("transaction_id", T.StringType())])


def read_messages(spark: SparkSession, root: str) -> DataFrame:
    """The message table as a batch DataFrame."""
    return read_table(spark, root, "txn_messages")


def read_message_stream(
    spark: SparkSession,
    config: StreamConfig | None = None,
    *,
    folder: str | None = None,
    file_glob: str = "*.parquet",
) -> DataFrame:
    """Messages as a streaming DataFrame.

    With ``folder`` a Parquet file stream of broker-shaped rows stands in for
    the topic; otherwise the Kafka source subscribes to ``config.topic``.
    """
    config = config or StreamConfig()
    if folder is not None:
        reader = (
            spark.readStream.format("parquet")
            .schema(MESSAGE_SCHEMA)
            .option("pathGlobFilter", file_glob)
        )
        if config.max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", config.max_files_per_trigger)
        return reader.load(folder)
    return spark.readStream.format("kafka").options(**topic_options(config)).load()


def topic_options(config: StreamConfig) -> dict[str, str]:
    """Options of the Kafka source; ``config.kafka_options`` wins over the other fields."""
    options = {
        "subscribe": config.topic,
        "startingOffsets": config.starting_offsets,
        "failOnDataLoss": str(config.fail_on_data_loss).lower(),
    }
    if config.bootstrap_servers:
        options["kafka.bootstrap.servers"] = config.bootstrap_servers
    if config.max_offsets_per_trigger:
        options["maxOffsetsPerTrigger"] = str(config.max_offsets_per_trigger)
    return options | config.kafka_options


def read_json(text: Column, schema: T.StructType, options: dict[str, str] = JSON_OPTIONS) -> Column:
    """``text`` read as the first of two array elements; the second one is ``_END``.

    Read alone, a message would end at its closing brace and whatever follows would be ignored.
    """
    array = F.concat(F.lit("["), text, F.lit(f',{{"transaction_id":"{_END}"}}]'))
    return F.from_json(array, T.ArrayType(schema), options)


def is_object(read: Column, text: Column) -> Column:
    """True when the whole of ``text``, read by ``read_json``, is one JSON object."""
    whole = (F.size(read) == 2) & F.get(read, F.lit(0)).isNotNull() & (F.get(read, F.lit(1))["transaction_id"] == _END)
    # "NaN" is a value of ours, but a bare NaN is not JSON; the second reading runs only where one may be.
    strict = read_json(text, _ID_ONLY, JSON_OPTIONS | {"allowNonNumericNumbers": "false"})
    return F.coalesce(whole & (~text.rlike(_NOT_A_NUMBER) | strict.isNotNull()), F.lit(False))


def parse_messages(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Decode every message value into the 17 transaction columns.

    Values that are null, empty, not JSON, truncated or not an object give
    no row; the message envelope is dropped, except the columns in ``keep``
    (renamed with a ``message_`` prefix). Numbers are finite or NaN: the text
    "Infinity" is null.
    """
    text = F.col("value").cast("string")
    # The one-row inline is a Generate node: filters above it cannot be pushed
    # below it, so each payload is parsed once instead of once per predicate.
    decoded = F.struct(
        text.alias("_text"),
        read_json(text, TRANSACTION_SCHEMA).alias("_read"),
        *[F.col(k).alias(f"message_{k}") for k in keep],
    )
    parsed = raw.select(F.inline(F.array(decoded)))

    def field(name: str) -> Column:
        value = F.get("_read", F.lit(0))[name]
        return (F.when(F.abs(value) != float("inf"), value) if name in DOUBLE_COLUMNS else value).alias(name)

    return parsed.filter(is_object(F.col("_read"), F.col("_text"))).select(
        *[field(name) for name in TRANSACTION_COLUMNS],
        *[F.col(f"message_{k}") for k in keep],
    )


def drop_missing_id(parsed: DataFrame) -> DataFrame:
    """Keep rows that carry a transaction id (an empty id counts as one)."""
    return parsed.filter(F.col("transaction_id").isNotNull())


def parsed_transactions(raw: DataFrame) -> DataFrame:
    """Decode and keep rows with an id: the set every later job starts from."""
    return drop_missing_id(parse_messages(raw))


def encode_keyed_json(df: DataFrame, columns: tuple[str, ...] = TRANSACTION_COLUMNS) -> DataFrame:
    """Turn rows into keyed messages: key the account id, value one JSON object.

    Null fields are written as JSON null; NaN as the string "NaN".
    """
    value = F.to_json(F.struct(*[F.col(c) for c in columns]), {"ignoreNullFields": "false"})
    key = F.when(F.col("account_id").isNotNull(), F.encode(F.col("account_id"), "UTF-8"))
    return df.select(key.cast("binary").alias("key"), F.encode(value, "UTF-8").alias("value"))


ALERTS_TOPIC = "fraud-alerts"
ENRICHED_TOPIC = "enriched-transactions"
# ISO-8601 UTC text with microseconds.
JSON_TIME_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


def publishable(scored: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """Scored rows as (topic, key, value): every row to the enriched topic, suspects also to alerts."""
    value = F.encode(F.to_json(F.struct(*[F.col(c) for c in columns]), JSON_TIME_OPTIONS), "UTF-8")
    key = F.when(F.col("account_id").isNotNull(), F.encode(F.col("account_id"), "UTF-8")).cast("binary")
    topics = F.when(
        F.col("is_fraud_suspect"), F.array(F.lit(ENRICHED_TOPIC), F.lit(ALERTS_TOPIC))
    ).otherwise(F.array(F.lit(ENRICHED_TOPIC)))
    return scored.select(F.explode(topics).alias("topic"), key.alias("key"), value.alias("value"))


def write_to_kafka(messages_df: DataFrame, bootstrap_servers: str, options: dict | None = None) -> None:
    """Publish (topic, key, value) rows; delivery is at least once."""
    writer = messages_df.write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    writer.save()


def write_to_folders(messages_df: DataFrame, path: str) -> None:
    """Folders standing in for topics: one sub-folder per topic."""
    messages_df.write.partitionBy("topic").mode("errorifexists").parquet(path)
