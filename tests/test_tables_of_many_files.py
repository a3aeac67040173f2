import tempfile
from collections import Counter

import pytest

from payguard.catalog import TABLES, read_table, table_path
from payguard.streaming import tables


@pytest.fixture(scope="module")
def split(spark, small):
    """The small tables, each a folder of several files."""
    root = tempfile.mkdtemp(prefix="run-")
    for name in (*TABLES, "alert_log"):
        read_table(spark, small, name).repartition(3).write.parquet(table_path(root, name))
    return root


STREAMS = [
    "alerts_stream",
    "cdc_apply_stream",
    "bronze_ingest_stream",
    "console_preview",
    "detection_latency_stream",
    "fraud_detection_stream",
    "merchant_lookup_stream",
    "microbatch_append",
    "stateful_rules_stream",
    "stream_dedup",
    "model_stream_scoring",
]


@pytest.mark.parametrize("name", STREAMS)
def test_stream_reads_every_file_of_a_table(spark, small, split, name):
    job = getattr(tables, name)
    # the console shows any ten rows, so only their number is fixed
    key = "batch_id" if name == "console_preview" else "hour_start" if name == "detection_latency_stream" else "transaction_id"
    found, expected = (Counter(row[0] for row in job(spark, root).select(key).collect()) for root in (split, small))
    assert expected and found == expected
