import datetime as dt
import math
import random

import pytest

from payguard.config import HistoryConfig
from payguard.operators import history
from tests.helpers import txn, txn_frame

T0 = dt.datetime(2025, 3, 1, 10, 0, 0)


def iso(t: dt.datetime) -> str:
    return t.strftime("%Y-%m-%dT%H:%M:%S.%f") + "+00:00"


def rows_for(account, seconds, amounts=None, places=None):
    out = []
    for i, s in enumerate(seconds):
        t = T0 + dt.timedelta(seconds=s)
        lat, lon = places[i] if places else (6.5244, 3.3792)
        out.append(
            txn(
                transaction_id=f"{account}-{i:03d}",
                account_id=account,
                timestamp=iso(t),
                amount=float(amounts[i]) if amounts else 10.0,
                latitude=lat,
                longitude=lon,
            )
        )
    return out


def features(spark, rows, **kw):
    got = history.history_features(txn_frame(spark, rows), **kw).collect()
    return {r.transaction_id: r for r in got}


def last(rows):
    return rows[-1]["transaction_id"]


LAGOS, ABUJA, ACCRA = (6.5244, 3.3792), (9.0579, 7.4951), (5.6037, -0.1870)


def test_velocity_boundaries(spark):
    a = rows_for("A", [0, 60, 120, 180, 240, 300])
    b = rows_for("B", [0, 60, 120, 180, 240, 301])
    c = rows_for("C", [0, 0, 0, 0, 0, 0])
    got = features(spark, a + b + c)
    assert got[last(a)].txn_count_window == 6 and got[last(a)].high_velocity
    assert got[last(b)].txn_count_window == 5 and not got[last(b)].high_velocity
    assert all(got[r["transaction_id"]].high_velocity for r in c)


def test_travel_boundaries(spark):
    a = rows_for("A", [0, 7199], places=[LAGOS, ABUJA])
    b = rows_for("B", [0, 7200], places=[LAGOS, ABUJA])
    c = rows_for("C", [0, 60], places=[LAGOS, ACCRA])
    d = rows_for("D", [0, 60], places=[LAGOS, (None, 3.0)])
    got = features(spark, a + b + c + d)
    assert got[last(a)].geo_impossible and abs(got[last(a)].distance_km - 533.8) < 0.5
    assert not got[last(b)].geo_impossible
    assert not got[last(c)].geo_impossible and abs(got[last(c)].distance_km - 407.4) < 0.5
    assert got[d[0]["transaction_id"]].distance_km is None
    assert got[last(d)].distance_km is None and not got[last(d)].geo_impossible


def test_zscore_boundaries(spark):
    day = 86400
    a = rows_for("A", [0, 10, 20, 30], [90, 100, 110, 130])
    b = rows_for("B", [0, 10, 20, 30], [90, 100, 110, 131])
    c = rows_for("C", [0, 10, 20, 30], [90, 100, 110, 60])
    d = rows_for("D", [0, 10, 20], [100, 100, 900])
    e = rows_for("E", [0, 10, 20, 31 * day], [90, 100, 110, 900])
    got = features(spark, a + b + c + d + e)
    assert got[last(a)].zscore == pytest.approx(3.0) and not got[last(a)].amount_anomaly
    assert got[last(b)].zscore == pytest.approx(3.1) and got[last(b)].amount_anomaly
    assert got[last(c)].zscore == pytest.approx(-4.0) and not got[last(c)].amount_anomaly
    assert got[last(d)].hist_std == 0.0 and got[last(d)].zscore is None
    assert got[last(e)].hist_count == 0 and got[last(e)].zscore is None


def test_huge_amounts_keep_small_ones(spark):
    hour = 3600
    a = rows_for("A", [0, hour, 2 * hour, 3 * hour], [1e16, 1e16, 1e16, 2e16])
    b = rows_for("B", [0, 10, hour, 31 * 24 * hour, 31 * 24 * hour + 1, 31 * 24 * hour + 2], [1e16, 5, 7, 10, 12, 20])
    c = rows_for("C", [0, 1, 30 * 24 * hour, 30 * 24 * hour + 1], [1e200, 3, 4, 5])
    got = features(spark, a + b + c)
    assert got[last(a)].hist_mean == 1e16 and got[last(a)].hist_std == 0.0 and got[last(a)].zscore is None
    assert got[b[2]["transaction_id"]].hist_mean == pytest.approx(5e15)
    assert got[last(b)].hist_mean == 11.0 and got[last(b)].zscore == pytest.approx(9 / math.sqrt(2))
    assert got[last(c)].hist_mean == 3.5 and got[last(c)].zscore == pytest.approx(1.5 / math.sqrt(0.5))


def test_equal_amounts_without_exact_sum_have_no_deviation(spark):
    a = rows_for("A", [600 * i for i in range(40)], [0.1] * 39 + [0.2])
    got = features(spark, a)
    assert got[last(a)].hist_count == 39 and got[last(a)].hist_mean == 0.1 and got[last(a)].hist_std == 0.0


def test_unkeyed_rows_pass_through(spark):
    rows = [
        txn(transaction_id="n1", account_id=None, timestamp=iso(T0), amount=5.0),
        txn(transaction_id="n2", account_id="A", timestamp="junk", amount=5.0),
    ]
    got = features(spark, rows)
    for r in got.values():
        assert r.txn_count_window is None and r.hist_count == 0
        assert not (r.high_velocity or r.geo_impossible or r.amount_anomaly)


def brute_force(rows, cfg=HistoryConfig()):
    """Direct definitions of the three rules, row by row."""
    keyed = []
    for r in rows:
        t = r["_t"]
        keyed.append((r, t))
    out = {}
    by_acct = {}
    for r, t in keyed:
        if r["account_id"] is not None and t is not None:
            by_acct.setdefault(r["account_id"], []).append(r)
    for acct, rs in by_acct.items():
        order = sorted(
            rs,
            key=lambda x: (
                x["_t"],
                x["transaction_id"],
                (x["latitude"] is not None, x["latitude"] or 0),
                (x["longitude"] is not None, x["longitude"] or 0),
            ),
        )
        for i, r in enumerate(order):
            t = r["_t"]
            vel = sum(1 for x in rs if t - dt.timedelta(minutes=cfg.velocity_minutes) <= x["_t"] <= t)
            hist = [
                x["amount"]
                for x in rs
                if t - dt.timedelta(days=cfg.zscore_days) <= x["_t"] < t
                and x["amount"] is not None
                and not math.isnan(x["amount"])
            ]
            prev = order[i - 1] if i > 0 else None
            out[r["_key"]] = (vel, prev, hist)
    return out


def test_history_matches_brute_force(spark):
    rng = random.Random(11)
    rows = []
    base = dt.datetime(2025, 1, 1)
    for i in range(600):
        # One hot account holds a third of the rows; times cluster around
        # hour and day boundaries so halo and shifted copies are exercised.
        acct = "HOT" if i % 3 == 0 else f"A{rng.randint(0, 9)}"
        if i % 17 == 0:
            acct = None
        day = rng.choice([0, 1, 2, 29, 30, 31, 32, 60])
        sec = rng.choice([0, 1, 299, 300, 301, 3599, 3600, 3601, 86399, rng.randint(0, 86399)])
        t = base + dt.timedelta(days=day, seconds=sec, microseconds=rng.choice([0, 0, 7]))
        amount = rng.choice([10.0, 10.0, 55.5, 1000.0, None, float("nan"), round(rng.uniform(1, 500), 2)])
        place = rng.choice([LAGOS, ABUJA, ACCRA, (None, None)])
        rows.append(
            txn(
                transaction_id=f"t{i % 550:04d}",
                account_id=acct,
                timestamp=None if i % 23 == 0 else iso(t),
                amount=amount,
                latitude=place[0],
                longitude=place[1],
            )
        )
    rows += [dict(r) for r in rows[:20]]  # exact repeats
    got = history.history_features(txn_frame(spark, rows)).collect()
    for k, r in enumerate(rows):
        r["_t"] = None if r["timestamp"] is None else dt.datetime.fromisoformat(r["timestamp"]).replace(tzinfo=None)
        r["_key"] = k
    expected = brute_force(rows)
    # Group both sides by (id, account, time) signature since rows repeat.
    from collections import Counter

    def sig_spark(x):
        return (
            x.transaction_id,
            x.account_id,
            x.txn_count_window,
            None if x.distance_km is None else round(x.distance_km, 6),
            None if x.seconds_since_prev is None else round(x.seconds_since_prev, 6),
            x.hist_count,
            None if x.zscore is None else round(x.zscore, 6),
        )

    def sig_brute(r):
        if r["_key"] not in expected:
            return (r["transaction_id"], r["account_id"], None, None, None, 0, None)
        vel, prev, hist = expected[r["_key"]]
        dist = gap = None
        if prev is not None:
            gap = round((r["_t"] - prev["_t"]).total_seconds(), 6)
            if None not in (prev["latitude"], prev["longitude"], r["latitude"], r["longitude"]):
                p1, p2 = math.radians(prev["latitude"]), math.radians(r["latitude"])
                a = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(
                    math.radians(r["longitude"] - prev["longitude"]) / 2
                ) ** 2
                dist = round(2 * 6371.0 * math.asin(math.sqrt(min(1.0, a))), 6)
        z = None
        n = len(hist)
        if n >= 2 and r["amount"] is not None and not math.isnan(r["amount"]):
            m = sum(hist) / n
            sd = math.sqrt(sum((h - m) ** 2 for h in hist) / (n - 1))
            if max(hist) != min(hist):
                z = round((r["amount"] - m) / sd, 6)
        return (r["transaction_id"], r["account_id"], vel, dist, gap, n, z)

    assert Counter(sig_spark(x) for x in got) == Counter(sig_brute(r) for r in rows)


def test_home_distance(spark):
    rows = [
        txn(transaction_id="1", account_id="A", location_city="Lagos", latitude=6.5, longitude=3.4),
        txn(transaction_id="2", account_id="A", location_city="Lagos", latitude=6.6, longitude=3.4),
        txn(transaction_id="3", account_id="A", location_city="Abuja", latitude=9.06, longitude=7.5),
        txn(transaction_id="4", account_id="A", location_city="London", latitude=51.5, longitude=-0.12),
        txn(transaction_id="5", account_id="B", location_city="Zed", latitude=1.0, longitude=1.0),
        txn(transaction_id="6", account_id="B", location_city="Abe", latitude=2.0, longitude=2.0),
        txn(transaction_id="7", account_id="B", location_city="Abe", latitude=None, longitude=2.0),
    ]
    got = {r.transaction_id: r for r in history.home_distance(txn_frame(spark, rows)).collect()}
    assert got["1"].home_city == "Lagos" and got["1"].home_lat == pytest.approx(6.55)
    assert got["4"].far_from_home and got["3"].far_from_home and not got["2"].far_from_home
    # Tie on count: the smaller city name wins; its mean uses rows with both coordinates.
    assert got["5"].home_city == "Abe" and got["5"].home_lat == pytest.approx(2.0)
    assert got["7"].home_km is None and not got["7"].far_from_home
