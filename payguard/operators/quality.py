"""Data-quality checks, the quarantine gate and pipeline metrics.

Table-level checks return rows of (check, observed, threshold, passed),
built from one aggregate each and unpivoted inside Spark.
"""

from __future__ import annotations


from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from payguard.schema import DOUBLE_COLUMNS, TRANSACTION_COLUMNS, TRANSACTION_TEXT_SCHEMA
from payguard.sources.messages import is_object, read_json

NUMBERS_SCHEMA = T.StructType([T.StructField(c, T.DoubleType()) for c in DOUBLE_COLUMNS])

CHECK_COLUMNS = ("check", "observed", "threshold", "passed")


def _check(name: str | Column, observed: Column, threshold: float, passed: Column) -> Column:
    return F.struct(
        (F.lit(name) if isinstance(name, str) else name).alias("check"),
        observed.cast("double").alias("observed"),
        F.lit(float(threshold)).alias("threshold"),
        passed.alias("passed"),
    )


def _rows(agg: DataFrame, checks: list[Column]) -> DataFrame:
    return agg.select(F.inline(F.array(*checks)))


def schema_checks(raw: DataFrame) -> DataFrame:
    """Messages that are unreadable, carry a wrongly typed number, or lack a field."""
    text = F.col("value").cast("string")
    parsed = raw.select(
        F.inline(
            F.array(
                F.struct(
                    text.alias("_text"),
                    read_json(text, NUMBERS_SCHEMA).alias("_t"),
                    read_json(text, TRANSACTION_TEXT_SCHEMA).alias("_s"),
                )
            )
        )
    )
    readable = is_object(F.col("_s"), F.col("_text"))
    parsed = parsed.select(readable.alias("_ok"), F.get("_t", F.lit(0)).alias("_t"), F.get("_s", F.lit(0)).alias("_s"))
    readable = F.col("_ok")

    def wrong(name: str) -> Column:
        raw_text, typed = F.col(f"_s.{name}"), F.col(f"_t.{name}")
        odd_value = (F.isnan(typed) & (raw_text != "NaN")) | (
            (F.abs(typed) == float("inf")) & ~raw_text.rlike(r"^-?[0-9]")
        )
        return raw_text.isNotNull() & (typed.isNull() | odd_value)

    wrong_type = readable & F.coalesce(
        F.greatest(*[wrong(c).cast("int") for c in DOUBLE_COLUMNS]) == 1, F.lit(False)
    )
    missing = readable & (F.greatest(*[F.col(f"_s.{c}").isNull().cast("int") for c in TRANSACTION_COLUMNS]) == 1)
    agg = parsed.agg(
        F.count_if(~readable).alias("unreadable"),
        F.count_if(wrong_type).alias("wrong_type"),
        F.count_if(missing).alias("missing_required"),
    )
    return _rows(
        agg,
        [_check(c, F.col(c), 0, F.col(c) <= 0) for c in ("unreadable", "wrong_type", "missing_required")],
    )


def null_rate_checks(df: DataFrame, limit: float = 0.001, columns: tuple[str, ...] = TRANSACTION_COLUMNS) -> DataFrame:
    """Per column, the share of null values (NaN and empty text are not null)."""
    agg = df.agg(F.count(F.lit(1)).alias("_n"), *[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    checks = []
    for c in columns:
        rate = F.when(F.col("_n") > 0, F.col(c) / F.col("_n")).otherwise(F.lit(0.0))
        checks.append(_check(f"null_rate:{c}", rate, limit, rate < limit))
    return _rows(agg, checks)


def unique_check(df: DataFrame, key: str = "transaction_id") -> DataFrame:
    """Rows beyond the first of each key, and how many keys repeat."""
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    agg = per_key.agg(
        F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).alias("extra"),
        F.count_if(F.col("n") > 1).alias("repeated_ids"),
    )
    return agg.select(
        F.lit(f"unique:{key}").alias("check"),
        F.col("extra").cast("double").alias("observed"),
        F.lit(0.0).alias("threshold"),
        (F.col("extra") == 0).alias("passed"),
        F.col("repeated_ids").cast("long").alias("repeated_ids"),
    )


def referential_check(df: DataFrame, accounts: DataFrame, key: str = "account_id") -> DataFrame:
    """Rows whose account is null or absent from the master.

    Rows are first counted per account (map-side), so only distinct accounts
    meet the master in the join and a busy account costs one row.
    """
    per_account = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    master = accounts.select(F.col("account_id").alias("_known")).distinct()
    matched = per_account.join(master, F.col(key) == F.col("_known"), "left")
    agg = matched.agg(
        F.coalesce(F.sum(F.when(F.col("_known").isNull(), F.col("n"))), F.lit(0)).alias("bad"),
        F.count_if(F.col(key).isNotNull() & F.col("_known").isNull()).alias("missing"),
    )
    return agg.select(
        F.lit(f"referential:{key}").alias("check"),
        F.col("bad").cast("double").alias("observed"),
        F.lit(0.0).alias("threshold"),
        (F.col("bad") == 0).alias("passed"),
        F.col("missing").cast("long").alias("missing_accounts"),
    )


def current_codes(currencies: DataFrame) -> DataFrame:
    """Currency codes not withdrawn."""
    return currencies.filter(F.col("withdrawn_on").isNull()).select(F.col("code").alias("_code")).distinct()


def bad_amount(amount: Column) -> Column:
    """Amount null, NaN or not positive."""
    return F.coalesce(F.isnan(amount) | ~(amount > 0), F.lit(True))


def domain_checks(df: DataFrame, currencies: DataFrame) -> DataFrame:
    """Amounts that are not positive numbers; currencies that are not current codes."""
    per_currency = df.groupBy("currency").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(bad_amount(F.col("amount"))).alias("bad_amt")
    )
    matched = per_currency.join(F.broadcast(current_codes(currencies)), F.col("currency") == F.col("_code"), "left")
    agg = matched.agg(
        F.coalesce(F.sum("bad_amt"), F.lit(0)).alias("amount"),
        F.coalesce(F.sum(F.when(F.col("_code").isNull(), F.col("n"))), F.lit(0)).alias("currency"),
    )
    return _rows(
        agg,
        [_check(f"domain:{c}", F.col(c), 0, F.col(c) == 0) for c in ("amount", "currency")],
    )


def fraud_rate_check(scored: DataFrame, low: float, high: float) -> DataFrame:
    """Share of suspects checked against ``[low, high]``."""
    agg = scored.agg(F.avg(F.col("is_fraud_suspect").cast("double")).alias("rate"))
    rate = F.coalesce(F.col("rate"), F.lit(0.0))
    return agg.select(
        F.lit("fraud_rate").alias("check"),
        rate.alias("observed"),
        F.lit(float(low)).alias("low"),
        F.lit(float(high)).alias("high"),
        ((rate >= low) & (rate <= high)).alias("passed"),
    )


def checkpoint(report: DataFrame) -> DataFrame:
    """Append a 'checkpoint' row: the number of failed checks, passed when none failed."""
    base = report.select(*CHECK_COLUMNS)
    summary = base.agg(F.count_if(~F.col("passed")).alias("failed")).select(
        F.lit("checkpoint").alias("check"),
        F.col("failed").cast("double").alias("observed"),
        F.lit(0.0).alias("threshold"),
        (F.col("failed") == 0).alias("passed"),
    )
    return base.unionByName(summary)


QUARANTINE_CHECKS = ("bad_event_time", "bad_amount", "bad_currency", "unknown_account")


def quarantine_gate(cleansed: DataFrame, accounts: DataFrame, currencies: DataFrame) -> DataFrame:
    """Name the checks each row fails; ``is_valid`` when it fails none. No row is lost."""
    codes = F.broadcast(current_codes(currencies))
    known = accounts.select(F.col("account_id").alias("_acct")).distinct()
    joined = cleansed.join(codes, F.col("currency") == F.col("_code"), "left").join(
        known, F.col("account_id") == F.col("_acct"), "left"
    )
    failed = F.array_compact(
        F.array(
            F.when(F.col("event_time").isNull(), F.lit(QUARANTINE_CHECKS[0])),
            F.when(bad_amount(F.col("amount")), F.lit(QUARANTINE_CHECKS[1])),
            F.when(F.col("_code").isNull(), F.lit(QUARANTINE_CHECKS[2])),
            F.when(F.col("_acct").isNull(), F.lit(QUARANTINE_CHECKS[3])),
        )
    )
    return joined.select(*cleansed.columns, failed.alias("failed_checks")).withColumn(
        "is_valid", F.size("failed_checks") == 0
    )


def pass_rate(gated: DataFrame, minimum: float = 0.99) -> DataFrame:
    """Share of rows passing the gate, flagged below ``minimum``."""
    agg = gated.agg(F.count(F.lit(1)).alias("rows"), F.count_if("is_valid").alias("valid"))
    rate = F.when(F.col("rows") > 0, F.col("valid") / F.col("rows")).otherwise(F.lit(1.0))
    return agg.select(
        F.lit("pass_rate").alias("check"),
        rate.alias("observed"),
        F.lit(minimum).alias("threshold"),
        (rate >= minimum).alias("passed"),
    )


def _hour(ts: Column) -> Column:
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(3_600_000_000)) * F.lit(3_600_000_000))


def latencies(scored: DataFrame) -> DataFrame:
    """Detection latency in seconds per row, with its UTC hour of processing."""
    return scored.filter(F.col("event_time").isNotNull() & F.col("processed_at").isNotNull()).select(
        _hour(F.col("processed_at")).alias("hour_start"),
        ((F.unix_micros("processed_at") - F.unix_micros("event_time")) / F.lit(1e6)).alias("latency"),
    )


def exact_percentiles(
    df: DataFrame, group: str, value: str, percents: tuple[float, ...], accuracy: int = 10_000
) -> DataFrame:
    """Nearest-rank percentiles per group: the smallest v with at least p of values <= v.

    No group is sorted whole: an approximate pass brackets each target rank
    within about 4/accuracy of the group's rows; then one pass counts the
    rows below each bracket and lifts out the few rows inside the brackets,
    which alone are ranked.
    """
    slack = 2.0 / accuracy
    probes = []
    for p in percents:
        probes += [max(0.0, p - slack), min(1.0, p + slack)]
    bounds = df.groupBy(group).agg(
        F.count(F.lit(1)).alias("_n"),
        F.percentile_approx(value, probes, accuracy).alias("_q"),
    )
    brackets = bounds.select(
        F.col(group).alias("_g"),
        F.array(
            *[
                F.struct(
                    F.lit(i).alias("i"),
                    F.col("_q")[2 * i].alias("lo"),
                    F.col("_q")[2 * i + 1].alias("hi"),
                    F.greatest(F.ceil(F.col("_n") * F.lit(p)), F.lit(1)).cast("long").alias("k"),
                )
                for i, p in enumerate(percents)
            ]
        ).alias("_b"),
    )
    tagged = df.join(brackets, F.col(group) == F.col("_g"))
    v = F.col(value)
    below = tagged.groupBy("_g").agg(
        *[F.count_if(v < F.col("_b")[i]["lo"]).alias(f"_below{i}") for i in range(len(percents))]
    )
    inside = tagged.select(
        "_g", v.alias("_v"), F.explode(F.filter("_b", lambda b: (v >= b["lo"]) & (v <= b["hi"]))).alias("_br")
    )
    rank = Window.partitionBy("_g", F.col("_br.i")).orderBy("_v")
    ranked = inside.join(below, "_g").select(
        "_g",
        F.col("_br.i").alias("_i"),
        "_v",
        (
            F.col("_br.k")
            - F.element_at(F.array(*[F.col(f"_below{i}") for i in range(len(percents))]), F.col("_br.i") + 1)
        ).alias("_want"),
        F.row_number().over(rank).alias("_r"),
    )
    picked = ranked.filter(F.col("_r") == F.col("_want")).groupBy(F.col("_g").alias(group)).agg(
        *[F.max(F.when(F.col("_i") == i, F.col("_v"))).alias(f"p{int(round(p * 100))}") for i, p in enumerate(percents)]
    )
    return bounds.drop("_q").join(picked, group, "left")


def detection_latency(scored: DataFrame, breach_seconds: float = 5.0, exact: bool = True) -> DataFrame:
    """Per UTC hour of processing: rows, p50 and p99 latency, and a p99 breach flag."""
    lat = latencies(scored)
    if exact:
        per_hour = exact_percentiles(lat, "hour_start", "latency", (0.5, 0.99))
        p50, p99 = F.col("p50"), F.col("p99")
    else:
        per_hour = lat.groupBy("hour_start").agg(
            F.count(F.lit(1)).alias("_n"), F.percentile_approx("latency", [0.5, 0.99], 10_000).alias("_q")
        )
        p50, p99 = F.col("_q")[0], F.col("_q")[1]
    return per_hour.select(
        "hour_start",
        F.col("_n").cast("long").alias("rows"),
        p50.cast("double").alias("p50_seconds"),
        p99.cast("double").alias("p99_seconds"),
        F.coalesce(p99 > breach_seconds, F.lit(False)).alias("breach"),
    )


def data_freshness(parsed_with_arrival: DataFrame, raw: DataFrame, as_of: str, stale_seconds: float = 300.0) -> DataFrame:
    """Per message partition: newest arrival and event time up to ``as_of``, and staleness."""
    cutoff = F.lit(as_of).cast("timestamp")
    arrivals = raw.groupBy("partition").agg(
        F.max(F.when(F.col("timestamp") <= cutoff, F.col("timestamp"))).alias("newest_arrival")
    )
    events = parsed_with_arrival.filter(F.col("message_timestamp") <= cutoff).groupBy(
        F.col("message_partition").alias("partition")
    ).agg(F.max("event_time").alias("newest_event_time"))
    age = (F.unix_micros(cutoff) - F.unix_micros("newest_arrival")) / F.lit(1e6)
    return arrivals.join(events, "partition", "left").select(
        "partition",
        "newest_arrival",
        "newest_event_time",
        age.alias("age_seconds"),
        F.coalesce(age > stale_seconds, F.lit(True)).alias("stale"),
    )
