import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from payguard.operators import gold, quality, rules, silver
from tests.helpers import message_frame, txn, txn_frame


def checks(df):
    return {r.check: r for r in df.collect()}


def test_schema_checks(spark):
    # Made-up payloads: broken, wrongly typed and incomplete ones.
    full = {c: "x" for c in txn()} | {"amount": 1.0, "latitude": 1.0, "longitude": 1.0}
    values = [
        full,
        full | {"amount": "abc"},
        full | {"latitude": "1.5"},
        full | {"amount": "NaN"},
        {k: v for k, v in full.items() if k != "device_id"},
        full | {"status": None},
        full | {"amount": "abc", "ip_address": None},
        "[1, 2]",
        "{broken",
        "",
        None,
    ]
    got = checks(quality.schema_checks(message_frame(spark, values)))
    assert got["unreadable"].observed == 4 and not got["unreadable"].passed
    assert got["wrong_type"].observed == 3
    assert got["missing_required"].observed == 3


def test_null_rate_unique_referential_domain(spark):
    rows = [txn(transaction_id="a", account_id="ACC1", amount=5.0, currency="USD"),
            txn(transaction_id="a", account_id="ACC2", amount=-1.0, currency="usd"),
            txn(transaction_id="", account_id=None, amount=float("nan"), currency="ZZZ"),
            txn(transaction_id="", account_id="ACC2", amount=None, currency="OLD")]
    df = txn_frame(spark, rows)
    nr = checks(quality.null_rate_checks(df))
    assert nr["null_rate:account_id"].observed == 0.25 and not nr["null_rate:account_id"].passed
    assert nr["null_rate:transaction_id"].observed == 0.0 and nr["null_rate:transaction_id"].passed
    empty = checks(quality.null_rate_checks(df.limit(0)))
    assert empty["null_rate:amount"].observed == 0.0 and empty["null_rate:amount"].passed
    u = quality.unique_check(df).first()
    assert u.observed == 2 and u.repeated_ids == 2 and not u.passed
    accounts = spark.createDataFrame([("ACC1",)], "account_id string")
    ref = quality.referential_check(df, accounts).first()
    assert ref.observed == 3 and ref.missing_accounts == 1
    codes = spark.createDataFrame(
        [("USD", 840, 2, "Dollar", None), ("OLD", 1, 2, "Old", dt.date(2000, 1, 1))],
        "code string, numeric_code int, minor_unit int, currency_name string, withdrawn_on date",
    )
    dom = checks(quality.domain_checks(df, codes))
    assert dom["domain:amount"].observed == 3 and dom["domain:currency"].observed == 3


def test_quarantine_gate_keeps_every_row(spark):
    rows = [txn(transaction_id="ok", account_id="ACC1", amount=5.0, currency="USD", timestamp="2025-01-01T00:00:00Z"),
            txn(transaction_id="bad", account_id="ACC9", amount=0.0, currency=None, timestamp="junk"),
            txn(transaction_id="ok", account_id="ACC1", amount=5.0, currency="USD", timestamp="2025-01-01T00:00:00Z")]
    cleansed = silver.cleanse(txn_frame(spark, rows))
    accounts = spark.createDataFrame([("ACC1",)], "account_id string")
    codes = spark.createDataFrame([("USD", None)], "code string, withdrawn_on date")
    gated = quality.quarantine_gate(cleansed, accounts, codes)
    got = gated.collect()
    assert len(got) == 3
    bad = [r for r in got if r.transaction_id == "bad"][0]
    assert bad.failed_checks == ["bad_event_time", "bad_amount", "bad_currency", "unknown_account"]
    assert [r.failed_checks for r in got if r.transaction_id == "ok"] == [[], []]
    rate = quality.pass_rate(gated).first()
    assert rate.observed == pytest.approx(2 / 3) and not rate.passed


def test_exact_percentiles_nearest_rank(spark):
    rng = random.Random(5)
    data = [("h1", float(rng.randint(0, 50))) for _ in range(997)] + [("h2", 3.0)] + [("h3", float(x)) for x in range(10)]
    df = spark.createDataFrame(data, "g string, v double")
    got = {r.g: r for r in quality.exact_percentiles(df, "g", "v", (0.5, 0.99), accuracy=100).collect()}
    for g in ("h1", "h2", "h3"):
        vals = sorted(v for k, v in data if k == g)
        for p, name in ((0.5, "p50"), (0.99, "p99")):
            k = max(1, math.ceil(p * len(vals)))
            assert getattr(got[g], name) == vals[k - 1]


def test_detection_latency(spark):
    base = dt.datetime(2025, 1, 1, 10, 0, 0)
    rows = [(f"t{i}", base, base + dt.timedelta(seconds=i % 10), True) for i in range(100)]
    rows.append(("late", base, base + dt.timedelta(hours=1, seconds=30), False))
    rows.append(("none", None, base, False))
    df = spark.createDataFrame(rows, "transaction_id string, event_time timestamp, processed_at timestamp, is_fraud_suspect boolean")
    got = {r.hour_start: r for r in quality.detection_latency(df).collect()}
    first = got[dt.datetime(2025, 1, 1, 10)]
    assert first.rows == 100 and first.p50_seconds == 4.0 and first.p99_seconds == 9.0 and first.breach
    approx = {r.hour_start: r for r in quality.detection_latency(df, exact=False).collect()}
    assert approx[dt.datetime(2025, 1, 1, 11)].p50_seconds == 3630.0


def _scored(spark, rows):
    return rules.score_transactions(txn_frame(spark, rows))


def test_gold_aggregates(spark):
    rows = [
        txn(transaction_id="1", account_id="A", amount=100.10, currency="USD", location_country="UK", channel="ATM",
            merchant_category="FUEL", timestamp="2025-01-01T10:15:00Z"),
        txn(transaction_id="2", account_id="A", amount=0.5, currency="USD", location_country="UK", channel="ATM",
            merchant_category="FUEL", timestamp="2025-01-01T10:45:00Z"),
        txn(transaction_id="3", account_id="A", amount=float("nan"), currency="USD", location_country="UK",
            timestamp="2025-01-20T10:45:00Z"),
        txn(transaction_id="4", account_id="A", amount=20.0, currency="NGN", location_country="UK",
            timestamp="2025-02-05T00:00:00Z"),
        txn(transaction_id="5", account_id=None, amount=1.0, currency=None, location_country=None, timestamp=None),
    ]
    scored = _scored(spark, rows).withColumn("region", F.lit("EUROPE"))
    hourly = gold.fraud_aggregates(scored, "hour").collect()
    assert sum(r.txn_count for r in hourly) == 4
    first = [r for r in hourly if r.window_start == dt.datetime(2025, 1, 1, 10)][0]
    assert first.txn_count == 2 and first.suspect_count == 1 and first.window_end == dt.datetime(2025, 1, 1, 11)
    risk = {(r.account_id, r.as_of_date): r for r in gold.customer_risk_scores(scored).collect()}
    jan20 = risk[("A", dt.date(2025, 1, 20))]
    assert jan20.txn_count_30d == 3 and jan20.suspect_count_30d == 1 and jan20.max_risk_score_30d == 2
    feb5 = risk[("A", dt.date(2025, 2, 5))]
    assert feb5.txn_count_30d == 2
    report = {(r.report_date, r.currency): r for r in gold.regulatory_reports(scored).collect()}
    usd = report[(dt.date(2025, 1, 1), "USD")]
    assert str(usd.total_amount) == "100.60" and str(usd.suspect_amount) == "0.50"
    assert str(report[(dt.date(2025, 1, 20), "USD")].total_amount) == "0.00"
    assert report[(None, None)].txn_count == 1


def test_star_and_summary(spark):
    rows = [
        txn(transaction_id="1", account_id="A", customer_name="old", merchant_name="M", merchant_category="X",
            amount=5.0, timestamp="2025-01-01T10:00:00Z"),
        txn(transaction_id="2", account_id="A", customer_name="new", merchant_name="M", merchant_category="Y",
            amount=0.5, timestamp="2025-01-02T10:00:00Z"),
        txn(transaction_id="3", account_id="A", customer_name="undated", amount=5.0, timestamp=None),
    ]
    scored = _scored(spark, rows)
    acct = gold.dim_account(scored).first()
    assert acct.customer_name == "new" and acct.txn_count == 3
    assert gold.dim_merchant(scored).first().merchant_category == "Y"
    assert gold.dim_risk(spark).count() == 4
    summary = gold.fraud_summary(gold.fact_transactions(scored)).collect()
    total = [r for r in summary if r.row_kind == "all"][0]
    assert total.txn_count == 2 and total.suspect_count == 1 and total.suspect_rate == 0.5
    days = [r for r in summary if r.row_kind == "day"]
    assert sum(r.txn_count for r in days) == 2
