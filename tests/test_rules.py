import math

import pytest
from pyspark.sql import functions as F

from payguard.config import StreamConfig
from payguard.operators import rules
from payguard.schema import SCORED_COLUMNS
from payguard.sources import messages
from tests.helpers import message_frame, txn, txn_frame

NAN = float("nan")

# type, channel, amount, country -> velocity, high, card, geo, score, level
BOUNDARIES = [
    ("PURCHASE", "POS", 100000.0, "UK", False, False, False, False, 0, "LOW"),
    ("PURCHASE", "POS", 100000.01, "UK", False, True, False, False, 1, "MEDIUM"),
    ("WITHDRAWAL", "POS", 50000.0, "UK", False, False, False, False, 0, "LOW"),
    ("WITHDRAWAL", "POS", 50000.01, "UK", False, True, False, False, 1, "MEDIUM"),
    ("TRANSFER", "POS", 300000.0, "UK", False, False, False, False, 0, "LOW"),
    ("TRANSFER", "POS", 300000.01, "UK", False, True, False, False, 1, "MEDIUM"),
    ("PAYMENT", "POS", 80000.0, "UK", False, False, False, False, 0, "LOW"),
    ("PAYMENT", "POS", 80000.01, "UK", False, True, False, False, 1, "MEDIUM"),
    ("REFUND", "POS", 30000.0, "UK", False, False, False, False, 0, "LOW"),
    ("REFUND", "POS", 30000.01, "UK", False, True, False, False, 1, "MEDIUM"),
    ("WITHDRAWAL", "ATM", 40000.0, "UK", False, False, False, False, 0, "LOW"),
    ("WITHDRAWAL", "ATM", 40000.01, "UK", True, False, False, False, 1, "MEDIUM"),
    ("WITHDRAWAL", "ATM", 60000.0, "UK", True, True, False, False, 2, "HIGH"),
    ("WITHDRAWAL", "ATM", 60000.0, "Russia", True, True, False, True, 3, "CRITICAL"),
    ("PURCHASE", "POS", 1.0, "UK", False, False, False, False, 0, "LOW"),
    ("PURCHASE", "POS", 0.99, "UK", True, False, True, False, 2, "HIGH"),
    ("REFUND", "POS", -5.0, "UK", True, False, True, False, 2, "HIGH"),
    ("PURCHASE", None, 0.0, "Iran", True, False, True, True, 3, "CRITICAL"),
    ("PURCHASE", "POS", 500.0, "North Korea", False, False, False, True, 1, "MEDIUM"),
    ("PURCHASE", "ATM", None, "Belarus", False, False, False, True, 1, "MEDIUM"),
    ("purchase", "atm", 999999.0, "russia", False, False, False, False, 0, "LOW"),
    (None, None, None, None, False, False, False, False, 0, "LOW"),
    ("PURCHASE", "ATM", NAN, "UK", True, True, False, False, 2, "HIGH"),
    ("PURCHASE", " ATM ", 50000.0, " Iran", False, False, False, False, 0, "LOW"),
]


def test_rule_boundaries(spark):
    rows = [
        txn(transaction_id=str(i), transaction_type=t, channel=c, amount=a, location_country=k)
        for i, (t, c, a, k, *_rest) in enumerate(BOUNDARIES)
    ]
    scored = rules.score_transactions(txn_frame(spark, rows)).orderBy(F.col("transaction_id").cast("int"))
    got = scored.collect()
    assert len(got) == len(BOUNDARIES)
    for row, expected in zip(got, BOUNDARIES):
        v, h, c, g, score, level = expected[4:]
        assert (row.velocity_flag, row.high_amount_flag, row.card_testing_flag, row.geo_flag) == (v, h, c, g), expected
        assert row.amount_flag == (h or c)
        assert row.risk_score == score and row.risk_level == level
        assert row.is_fraud_suspect == (score > 0)
        assert row.txn_count_5min == 1


def test_scored_layout_and_clock(spark):
    import datetime as dt

    clock = F.lit(dt.datetime(2025, 1, 1, 12, 0, 0)).cast("timestamp")
    scored = rules.score_transactions(txn_frame(spark, [txn(transaction_id="a")]), clock=clock)
    assert tuple(scored.columns) == SCORED_COLUMNS
    row = scored.collect()[0]
    assert row.processed_at == dt.datetime(2025, 1, 1, 12, 0, 0)


def test_processed_at_one_value_per_run(spark):
    df = txn_frame(spark, [txn(transaction_id=str(i)) for i in range(50)]).repartition(4)
    scored = rules.score_transactions(df)
    assert scored.select("processed_at").distinct().count() == 1


@pytest.mark.parametrize(
    "text, expected",
    [
        ("2025-01-01T11:00:00+01:00", "2025-01-01 10:00:00"),
        ("2025-03-04T10:00:00.123456+00:00", "2025-03-04 10:00:00.123456"),
        ("2025-03-04T10:00:00Z", "2025-03-04 10:00:00"),
        ("2025-03-04T10:00:00", "2025-03-04 10:00:00"),
        ("2025-03-04T10:00:00-05:30", "2025-03-04 15:30:00"),
        ("2025-13-04T10:00:00Z", None),
        ("2025-02-30T10:00:00Z", None),
        ("2025-03-04 10:00:00", None),
        ("31/12/2025 10:00:00", None),
        ("2025-03-04T10:00:00.1234567Z", None),
        ("junk", None),
        ("", None),
        (None, None),
    ],
)
def test_event_time(spark, text, expected):
    df = txn_frame(spark, [txn(transaction_id="x", timestamp=text)])
    got = rules.score_transactions(df).select(F.date_format("event_time", "yyyy-MM-dd HH:mm:ss.SSSSSS")).first()[0]
    if expected is None:
        assert got is None
    else:
        assert got.rstrip("0").rstrip(".") == expected.rstrip("0").rstrip(".") if "." in expected else got.startswith(expected)


# Made-up payloads, including broken ones, for the decoder.
PAYLOADS = [
    ('{"transaction_id": "a", "amount": 5}', "a"),
    ('{"transaction_id": "b", "amount": "abc", "channel": 7}', "b"),
    ('{"transaction_id": "c", "amount": "NaN"}', "c"),
    ('{"transaction_id": "d", "amount": "12.50"}', "d"),
    ('{"transaction_id": "", "extra": 1}', ""),
    ('{"transaction_id": 7}', "7"),
    ('{"Transaction_ID": "g"}', None),
    ('{"transaction_id": null}', None),
    ("[{\"transaction_id\": \"e\"}]", "drop"),
    ("123", "drop"),
    ("", "drop"),
    (None, "drop"),
    ('{"transaction_id": "f", "amo', "drop"),
    ("not json", "drop"),
    ("{'transaction_id': 'h'}", "drop"),
    ('{"transaction_id": "i", "amount": NaN}', "drop"),
    ('{"transaction_id": "j"} and more', "drop"),
    ('{"transaction_id": "k"}, {"transaction_id": "l"}', "drop"),
    ('{"transaction_id": "n"}] trailing', "drop"),
    ('{"transaction_id": "o"},{}] trailing', "drop"),
    ('{"transaction_id": "p", "merchant_name": "a: NaN"}', "p"),
    ('"{}"', "drop"),
    ("null", "drop"),
    ('{"transaction_id": "m", "amount": "Infinity", "latitude": "-Infinity"}', "m"),
    (' {"other": {"transaction_id": [1, {}]}} ', None),
    ("{}", None),
]


def test_parse_messages(spark):
    raw = message_frame(spark, [p for p, _ in PAYLOADS])
    parsed = messages.parse_messages(raw)
    expected_rows = [e for _, e in PAYLOADS if e != "drop"]
    got = parsed.collect()
    assert len(got) == len(expected_rows)
    assert sorted("<null>" if r.transaction_id is None else r.transaction_id for r in got) == sorted(e if e is not None else "<null>" for e in expected_rows)
    by_id = {r.transaction_id: r for r in got}
    assert by_id["b"].amount is None and by_id["b"].channel == "7"
    assert math.isnan(by_id["c"].amount)
    assert by_id["d"].amount is None
    assert by_id["m"].amount is None and by_id["m"].latitude is None
    kept = messages.drop_missing_id(parsed)
    assert kept.filter(F.col("transaction_id").isNull()).count() == 0
    assert kept.count() == len([e for e in expected_rows if e is not None])


def test_messages_are_decoded_in_two_calls_at_most(spark, small):
    plan = messages.parsed_transactions(messages.read_messages(spark, small))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json") <= 2


def test_topic_options():
    config = StreamConfig(bootstrap_servers="broker:9092", max_offsets_per_trigger=5, kafka_options={"startingOffsets": "earliest"})
    assert messages.topic_options(config) == {
        "subscribe": "raw-transactions", "startingOffsets": "earliest", "failOnDataLoss": "false",
        "kafka.bootstrap.servers": "broker:9092", "maxOffsetsPerTrigger": "5",
    }


def test_keyed_json_round_trip(spark):
    rows = [
        txn(transaction_id="r1", account_id="ACC1", amount=NAN, customer_name="Zoë \"quoted\""),
        txn(transaction_id="r2", account_id=None, amount=12.5, latitude=0.0),
        txn(transaction_id="r2", account_id=None, amount=12.5, latitude=0.0),
    ]
    df = txn_frame(spark, rows)
    encoded = messages.encode_keyed_json(df)
    keys = sorted((r.key or b"") for r in encoded.collect())
    assert keys == [b"", b"", b"ACC1"]
    back = messages.parsed_transactions(encoded)
    assert back.exceptAll(df).count() == 0 and df.exceptAll(back).count() == 0
    assert '"ip_address":null' in encoded.first().value.decode()
