"""Properties of the rule layer and the upsert over generated rows."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from payguard.operators import rules, silver
from tests.helpers import txn, txn_frame

TYPES = st.sampled_from(["PURCHASE", "WITHDRAWAL", "TRANSFER", "PAYMENT", "REFUND", "purchase", "", None])
CHANNELS = st.sampled_from(["ATM", "POS", "MOBILE", " atm", None])
COUNTRIES = st.sampled_from(["Russia", "Iran", "North Korea", "Belarus", "UK", "russia", " Iran", None])
AMOUNTS = st.one_of(
    st.none(),
    st.sampled_from([0.0, 0.99, 1.0, 40000.0, 40000.01, 100000.0, 100000.01, -5.0, float("nan")]),
    st.floats(min_value=-1e6, max_value=1e6, allow_nan=False),
)
TIMES = st.sampled_from(["2025-01-01T10:00:00Z", "2025-01-01T10:00:00+02:00", "2025-01-02T00:00:00.5Z", "junk", None])

ROWS = st.lists(
    st.builds(
        lambda i, t, c, k, a, ts: txn(
            transaction_id=f"t{i}", transaction_type=t, channel=c, location_country=k, amount=a, timestamp=ts
        ),
        st.integers(0, 30), TYPES, CHANNELS, COUNTRIES, AMOUNTS, TIMES,
    ),
    min_size=1,
    max_size=40,
)

SETTINGS = settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(rows=ROWS)
def test_rule_invariants(spark, rows):
    scored = rules.score_transactions(txn_frame(spark, rows))
    flags = ["velocity_flag", "high_amount_flag", "card_testing_flag", "amount_flag", "geo_flag", "is_fraud_suspect"]
    bad = scored.filter(
        F.greatest(*[F.col(f).isNull().cast("int") for f in flags + ["risk_score", "risk_level"]]) == 1
    ).count()
    assert bad == 0
    score = F.col("velocity_flag").cast("int") + F.col("amount_flag").cast("int") + F.col("geo_flag").cast("int")
    assert scored.filter(F.col("risk_score") != score).count() == 0
    assert scored.filter(F.col("amount_flag") != (F.col("high_amount_flag") | F.col("card_testing_flag"))).count() == 0
    assert scored.filter(F.col("is_fraud_suspect") != (F.col("risk_score") > 0)).count() == 0
    assert scored.count() == len(rows)


@SETTINGS
@given(existing=ROWS, incoming=ROWS)
def test_upsert_is_idempotent_and_unique(spark, existing, incoming):
    old = silver.cleanse(txn_frame(spark, existing))
    new = silver.cleanse(txn_frame(spark, incoming))
    once = silver.upsert(old, new)
    assert once.count() == once.select("transaction_id").distinct().count()
    ids = {r["transaction_id"] for r in existing + incoming}
    assert {r.transaction_id for r in once.collect()} == ids
    twice = silver.upsert(once, new)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0
