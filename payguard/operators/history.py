"""Account-history rules: velocity, impossible travel and amount z-score.

The naive plan (a window partitioned by account) puts every row of one
account into one task; a single busy account can hold a large share of all
traffic. Here windows are partitioned by (account, time bucket) instead,
and what a row needs from earlier buckets is brought into its bucket:

* velocity: rows in the last ``minutes`` of the previous bucket are copied
  in as a halo;
* impossible travel: the last row of the previous active bucket comes from
  a small per-(account, bucket) table;
* z-score over ``days``: whole earlier buckets come from merged moments over
  that table; the partial bucket at the start of the range is copied
  forward by ``days`` so that "original time >= t - days" becomes
  "shifted time >= t" inside the current bucket.

Amounts are summed up as moments (count, mean, squared deviations, smallest
and largest), which merge without losing small amounts beside huge ones. Equal
amounts are recognised by their extremes, so their deviation is exactly zero.
All three rules share one shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from payguard.config import DEFAULT_HISTORY, HistoryConfig
from payguard.functions.geo import haversine_km
from payguard.functions.time import event_time as parse_event_time

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR
# A z-score counts as beyond its limit only if it is so by more than rounding.
ROUNDING = 1e-12

ROLE_TARGET, ROLE_HALO, ROLE_SHIFTED, ROLE_CARRIER = 0, 1, 2, 3

HISTORY_OUTPUTS = (
    "txn_count_window",
    "high_velocity",
    "distance_km",
    "seconds_since_prev",
    "geo_impossible",
    "hist_count",
    "hist_mean",
    "hist_std",
    "zscore",
    "amount_anomaly",
)


def with_event_time(df: DataFrame) -> DataFrame:
    """Add ``event_time`` parsed from ``timestamp`` unless present."""
    if "event_time" in df.columns:
        return df
    return df.withColumn("event_time", parse_event_time(F.col("timestamp")))


def _valid_amount(amount: Column) -> Column:
    return amount.isNotNull() & ~F.isnan(amount)


def _moments(amount: Column, over: WindowSpec | None = None) -> Column:
    """Count, mean, squared deviations and extremes of the non-null amounts of a group or frame."""

    def measure(value: Column) -> Column:
        return value if over is None else value.over(over)

    n = measure(F.count(amount))
    return F.struct(
        n.alias("n"),
        measure(F.avg(amount)).alias("mean"),
        (measure(F.var_pop(amount)) * n).alias("m2"),
        measure(F.min(amount)).alias("lo"),
        measure(F.max(amount)).alias("hi"),
    )


def _merged(a: Column, b: Column) -> Column:
    """The moments of two disjoint sets of amounts together."""
    n = a["n"] + b["n"]
    gap = b["mean"] - a["mean"]
    both = F.struct(
        n.alias("n"),
        (a["mean"] + gap * (b["n"] / n)).alias("mean"),
        (a["m2"] + b["m2"] + gap * gap * (a["n"] * (b["n"] / n))).alias("m2"),
        F.least(a["lo"], b["lo"]).alias("lo"),
        F.greatest(a["hi"], b["hi"]).alias("hi"),
    )
    return F.when(b["n"] == 0, a).when(a["n"] == 0, b).otherwise(both)


def _no_amounts() -> Column:
    nothing = F.lit(None).cast("double")
    return F.struct(
        F.lit(0).cast("long").alias("n"), *[nothing.alias(name) for name in ("mean", "m2", "lo", "hi")]
    )


def history_features(
    txns: DataFrame,
    cfg: HistoryConfig = DEFAULT_HISTORY,
    bucket_hours: int = 1,
) -> DataFrame:
    """Add the columns of all three history rules to every row.

    Rows with a null account or event time get null measures and false flags.
    """
    bucket = bucket_hours * MICROS_PER_HOUR
    window_us = cfg.velocity_minutes * 60 * MICROS_PER_SECOND
    span_us = cfg.zscore_days * MICROS_PER_DAY
    if window_us > bucket or span_us % bucket:
        raise ValueError("the velocity window must fit in a bucket and the z-score span be whole buckets")
    span_buckets = span_us // bucket
    travel_us = int(cfg.travel_hours * 3600 * MICROS_PER_SECOND)

    base = with_event_time(txns)
    data_cols = base.columns
    keyed = F.col("account_id").isNotNull() & F.col("event_time").isNotNull()
    valid = base.filter(keyed).withColumn("_t", F.unix_micros("event_time")).withColumn(
        "_b", F.floor(F.col("_t") / F.lit(bucket)).cast("long")
    )
    other = base.filter(~keyed)

    amt_ok = _valid_amount(F.col("amount"))
    order_key = F.struct(
        F.col("_t").alias("t"),
        F.col("transaction_id").alias("id"),
        F.col("latitude").alias("lat"),
        F.col("longitude").alias("lon"),
    )

    # Per (account, bucket): the last row in travel order and the moments of its amounts.
    per_bucket = valid.groupBy("account_id", "_b").agg(
        F.max(order_key).alias("_last"),
        _moments(F.when(amt_ok, F.col("amount"))).alias("_amounts"),
    )
    by_bucket = Window.partitionBy("account_id").orderBy("_b")
    earlier_full = by_bucket.rangeBetween(-(span_buckets - 1), -1)
    carriers = per_bucket.select(
        "account_id",
        "_b",
        F.lag("_last").over(by_bucket).alias("_prev_last"),
        # At most one entry per bucket of the span.
        F.aggregate(F.collect_list("_amounts").over(earlier_full), _no_amounts(), _merged).alias("_full"),
    ).select(
        "account_id",
        "_b",
        F.lit(ROLE_CARRIER).alias("_role"),
        F.struct("_prev_last", "_full").alias("_carry"),
    )

    # Each row yields itself, a halo copy for the next bucket when it falls in
    # that bucket's velocity window, and a copy shifted forward by the z-score
    # span; only the row itself keeps its data columns.
    copies = F.array_compact(
        F.array(
            F.struct(F.lit(ROLE_TARGET).alias("_role"), F.col("_b").alias("_nb"), F.col("_t").alias("_nt")),
            F.when(
                F.col("_t") >= (F.col("_b") + 1) * F.lit(bucket) - F.lit(window_us),
                F.struct(F.lit(ROLE_HALO).alias("_role"), (F.col("_b") + 1).alias("_nb"), F.col("_t").alias("_nt")),
            ),
            F.when(
                amt_ok,
                F.struct(
                    F.lit(ROLE_SHIFTED).alias("_role"),
                    (F.col("_b") + F.lit(span_buckets)).alias("_nb"),
                    (F.col("_t") + F.lit(span_us)).alias("_nt"),
                ),
            ),
        )
    )
    spread_rows = valid.select(*data_cols, F.inline(copies))
    own = F.col("_role") == ROLE_TARGET
    rows = spread_rows.select(
        *[
            F.col(c) if c in ("account_id", "amount") else F.when(own, F.col(c)).alias(c)
            for c in data_cols
        ],
        F.col("_nt").alias("_t"),
        F.col("_nb").alias("_b"),
        "_role",
    )
    together = (
        rows.unionByName(carriers, allowMissingColumns=True)
        # One shuffle serves every window below.
        .repartition("account_id", "_b")
    )

    role = F.col("_role")
    is_target = role == ROLE_TARGET
    counted = role.isin(ROLE_TARGET, ROLE_HALO)
    own_amount = F.when(is_target & amt_ok, F.col("amount"))
    shifted_amount = F.when(role == ROLE_SHIFTED, F.col("amount"))

    by_time = Window.partitionBy("account_id", "_b").orderBy("_t")
    upto_now = by_time.rangeBetween(Window.unboundedPreceding, 0)
    before_now = by_time.rangeBetween(Window.unboundedPreceding, -1)
    before_window = by_time.rangeBetween(Window.unboundedPreceding, -window_us - 1)
    whole = by_time.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    from_now = (
        Window.partitionBy("account_id", "_b").orderBy(F.desc("_t")).rangeBetween(Window.unboundedPreceding, 0)
    )

    stage1 = together.select(
        "*",
        (F.count(F.when(counted, 1)).over(upto_now) - F.count(F.when(counted, 1)).over(before_window)).alias(
            "_vel"
        ),
        _moments(own_amount, before_now).alias("_here"),
        _moments(shifted_amount, from_now).alias("_start"),
        F.first("_carry", ignorenulls=True).over(whole).alias("_c"),
    ).filter(is_target)

    by_travel = Window.partitionBy("account_id", "_b").orderBy("_t", "transaction_id", "latitude", "longitude")
    prev_here = F.lag(order_key).over(by_travel)
    stage2 = stage1.select("*", F.coalesce(prev_here, F.col("_c._prev_last")).alias("_prev"))

    stage3 = stage2.withColumn("_h", _merged(_merged(F.col("_here"), F.col("_start")), F.col("_c._full")))
    n, equal = F.col("_h.n"), F.col("_h.lo") == F.col("_h.hi")
    mean = F.when(equal, F.col("_h.lo")).otherwise(F.col("_h.mean"))
    std = F.when(n >= 2, F.when(equal, F.lit(0.0)).otherwise(F.sqrt(F.col("_h.m2") / (n - 1))))
    z = F.when((std > 0) & amt_ok, (F.col("amount") - mean) / std)

    dist = haversine_km(F.col("_prev.lat"), F.col("_prev.lon"), F.col("latitude"), F.col("longitude"))
    gap = (F.col("_t") - F.col("_prev.t")) / F.lit(float(MICROS_PER_SECOND))

    scored = stage3.select(
        *data_cols,
        F.col("_vel").cast("long").alias("txn_count_window"),
        (F.col("_vel") > cfg.velocity_limit).alias("high_velocity"),
        dist.alias("distance_km"),
        gap.alias("seconds_since_prev"),
        F.coalesce((dist > cfg.travel_km) & (gap < travel_us / MICROS_PER_SECOND), F.lit(False)).alias(
            "geo_impossible"
        ),
        n.cast("long").alias("hist_count"),
        F.when(n > 0, mean).alias("hist_mean"),
        std.alias("hist_std"),
        z.alias("zscore"),
        F.coalesce(z > cfg.zscore_limit * (1 + ROUNDING), F.lit(False)).alias("amount_anomaly"),
    )
    unkeyed = other.select(
        *data_cols,
        F.lit(None).cast("long").alias("txn_count_window"),
        F.lit(False).alias("high_velocity"),
        F.lit(None).cast("double").alias("distance_km"),
        F.lit(None).cast("double").alias("seconds_since_prev"),
        F.lit(False).alias("geo_impossible"),
        F.lit(0).cast("long").alias("hist_count"),
        F.lit(None).cast("double").alias("hist_mean"),
        F.lit(None).cast("double").alias("hist_std"),
        F.lit(None).cast("double").alias("zscore"),
        F.lit(False).alias("amount_anomaly"),
    )
    return scored.unionByName(unkeyed)


def fraud_flags(df: DataFrame) -> Column:
    """Names of the history rules that fired, in rule order; empty, never null."""
    return F.array_compact(
        F.array(
            F.when(F.col("high_velocity"), F.lit("HIGH_VELOCITY")),
            F.when(F.col("geo_impossible"), F.lit("GEO_IMPOSSIBLE")),
            F.when(F.col("amount_anomaly"), F.lit("AMOUNT_ANOMALY")),
        )
    )


def home_distance(txns: DataFrame, km: float = DEFAULT_HISTORY.home_km) -> DataFrame:
    """Distance of each row from its account's home: the mean position in its most frequent city.

    Per-(account, city) counts are combined map-side before the shuffle; the
    join back to the rows is a shuffled join whose hot accounts adaptive
    execution splits.
    """
    named = txns.filter(F.col("account_id").isNotNull() & F.col("location_city").isNotNull())
    both = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    per_city = named.groupBy("account_id", "location_city").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.when(both, F.col("latitude"))).alias("lat"),
        F.avg(F.when(both, F.col("longitude"))).alias("lon"),
    )
    # Most rows first; among equal counts the smallest city name (binary order) wins.
    home = per_city.groupBy("account_id").agg(
        F.min_by(
            F.struct(
                F.col("location_city").alias("home_city"),
                F.col("lat").alias("home_lat"),
                F.col("lon").alias("home_lon"),
            ),
            F.struct((-F.col("n")).alias("n"), F.col("location_city").cast("binary").alias("c")),
        ).alias("h")
    ).select("account_id", "h.*")
    joined = txns.join(home, on="account_id", how="left")
    far = haversine_km(F.col("latitude"), F.col("longitude"), F.col("home_lat"), F.col("home_lon"))
    return joined.select(
        *txns.columns,
        "home_city",
        "home_lat",
        "home_lon",
        far.alias("home_km"),
        F.coalesce(far > km, F.lit(False)).alias("far_from_home"),
    )
