"""Results do not depend on the session time zone: days and hours are UTC."""

import math
from collections import Counter

from pyspark.sql import functions as F

from payguard.plans import gold, history


def _snapshot(df):
    cols = [
        F.unix_micros(c).alias(c) if t == "timestamp" else F.col(c).cast("string") if t == "date" else F.col(c)
        for c, t in df.dtypes
    ]
    return Counter(
        tuple(round(x, 6) if isinstance(x, float) and not math.isnan(x) else x for x in r)
        for r in df.select(*cols).collect()
    )


def test_jobs_ignore_session_zone(spark, small):
    jobs = [
        lambda: gold.regulatory_reports(spark, small),
        lambda: gold.fraud_aggregates(spark, small, "day"),
        lambda: gold.customer_risk_scores(spark, small),
        lambda: history.history_scoring(spark, small).drop("fraud_flags"),
    ]
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = [_snapshot(job()) for job in jobs]
        spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
        far = [_snapshot(job()) for job in jobs]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert utc == far
