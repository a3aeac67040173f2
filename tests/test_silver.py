import datetime as dt
import math
import os
import random
import tempfile

from pyspark.sql import functions as F

from payguard.catalog import read_table
from payguard.dated_tables import DatedTables
from payguard.functions.geo import haversine_km
from payguard.operators import layout, silver
from payguard.plans.rules import parsed
from payguard.plans.silver import ERASED_TABLES, upsert_table, write_survivors
from payguard.sources import avro, changes
from tests.helpers import txn, txn_frame


def test_cleanse_trims_and_is_idempotent(spark):
    rows = [
        txn(transaction_id=" id1 ", account_id=" ACC1 ", currency=" ngn", channel=" atm ", status="",
            customer_name="  Zoë  ", timestamp=" 2025-01-01T23:30:00-01:00", amount=float("nan")),
        txn(transaction_id="id2", currency=None, location_city=" ", timestamp="junk"),
    ]
    once = silver.cleanse(txn_frame(spark, rows))
    got = {r.transaction_id: r for r in once.collect()}
    r1 = got[" id1 "]
    assert r1.account_id == "ACC1" and r1.currency == "NGN" and r1.channel == "ATM" and r1.status is None
    assert r1.customer_name == "Zoë" and math.isnan(r1.amount)
    assert r1.transaction_date == dt.date(2025, 1, 2)
    assert got["id2"].location_city is None and got["id2"].event_time is None and got["id2"].transaction_date is None
    twice = silver.cleanse(once.select(*[c for c in once.columns if c not in ("event_time", "transaction_date")]))
    assert twice.exceptAll(once).count() == 0 and once.exceptAll(twice).count() == 0


def _clean_rows(spark, rows):
    return silver.cleanse(txn_frame(spark, rows))


def test_upsert_rules_and_idempotence(spark):
    existing = _clean_rows(spark, [
        txn(transaction_id="a", amount=1.0, timestamp="2025-01-01T00:00:00Z"),
        txn(transaction_id="b", amount=1.0, timestamp="2025-01-01T00:00:00Z"),
        txn(transaction_id="c", amount=1.0, timestamp=None),
        txn(transaction_id="", amount=1.0, timestamp="2025-01-01T00:00:00Z"),
    ])
    incoming = _clean_rows(spark, [
        txn(transaction_id="a", amount=2.0, timestamp="2024-12-31T00:00:00Z"),
        txn(transaction_id="b", amount=2.0, timestamp="2025-01-01T00:00:00Z"),
        txn(transaction_id="c", amount=2.0, timestamp="2020-01-01T00:00:00Z"),
        txn(transaction_id="d", amount=2.0, timestamp=None),
        txn(transaction_id="", amount=2.0, timestamp="2025-02-01T00:00:00Z"),
    ])
    merged = silver.upsert(existing, incoming)
    got = {r.transaction_id: r.amount for r in merged.collect()}
    assert got == {"a": 1.0, "b": 2.0, "c": 2.0, "d": 2.0, "": 2.0}
    again = silver.upsert(merged, incoming)
    assert again.exceptAll(merged).count() == 0 and merged.exceptAll(again).count() == 0


def test_upsert_rewrites_only_affected_dates_and_empties_dates(spark):
    tables = DatedTables.create(spark, tempfile.mkdtemp(prefix="run-"))
    existing = _clean_rows(spark, [
        txn(transaction_id="a", amount=1.0, timestamp="2025-01-01T00:00:00Z"),
        txn(transaction_id="b", amount=1.0, timestamp="2025-01-02T00:00:00Z"),
        txn(transaction_id="c", amount=1.0, timestamp="2025-01-03T00:00:00Z"),
        txn(transaction_id="n", amount=1.0),
    ])
    upsert_table(tables, "t", existing)
    before = tables.read("t", existing.schema)
    incoming = _clean_rows(spark, [
        txn(transaction_id="b", amount=2.0, timestamp="2025-01-05T00:00:00Z"),
        txn(transaction_id="c", amount=3.0, timestamp="2025-01-03T00:00:00Z"),
        txn(transaction_id="a", amount=9.0),
    ])
    assert upsert_table(tables, "t", incoming) == {"2025-01-02", "2025-01-05", "2025-01-03"}
    assert tables.read("t", existing.schema, {"2025-01-02"}).count() == 0
    assert tables.read("t", existing.schema, {"2025-01-05", None}).count() == 2
    want = {"a": 1.0, "b": 2.0, "c": 3.0, "n": 1.0}
    assert {r.transaction_id: r.amount for r in tables.read("t", existing.schema).collect()} == want
    assert before.count() == 4 and before.where("amount = 1").count() == 4  # what was opened before stays readable
    upsert_table(tables, "t", incoming)
    assert {r.transaction_id: r.amount for r in tables.read("t", existing.schema).collect()} == want


def test_an_interrupted_change_is_not_visible(spark):
    tables = DatedTables.create(spark, tempfile.mkdtemp(prefix="run-"))
    rows = _clean_rows(spark, [txn(transaction_id="a", timestamp="2025-01-01T00:00:00Z")])
    change = tables.write("t", rows, "transaction_date", {"2025-01-01"})
    assert tables.read("t", rows.schema).count() == 0
    tables.commit([change], note="first")
    assert tables.read("t", rows.schema).count() == 1 and tables.note == "first"


def test_reverse_geocode_matches_brute_force(spark):
    rng = random.Random(3)
    places = [(i, rng.uniform(-89.9, 89.9), rng.uniform(-180, 180)) for i in range(60)]
    # Places near the antimeridian and a pole, and two at one spot (tie to smaller id).
    places += [(100, 10.0, 179.9), (101, 10.0, -179.9), (102, 89.95, 0.0), (104, 5.0, 5.0), (103, 5.0, 5.0)]
    pdf = spark.createDataFrame(
        [(i, f"c{i}", f"k{i}", "XX", "R", la, lo) for i, la, lo in places],
        "place_id bigint, city string, country string, country_code string, region string, latitude double, longitude double",
    )
    points = []
    for i in range(400):
        base = rng.choice(places)
        points.append((base[1] + rng.uniform(-0.6, 0.6), base[2] + rng.uniform(-0.6, 0.6)))
    points += [(10.0, 180.0), (10.0, -180.0), (89.99, 150.0), (5.0, 5.0), (None, 1.0), (float("nan"), 1.0)]
    rows = [txn(transaction_id=str(i), latitude=min(90.0, la) if la is not None else None, longitude=lo)
            for i, (la, lo) in enumerate(points)]
    got = {r.transaction_id: r for r in silver.reverse_geocode(txn_frame(spark, rows), pdf).collect()}
    hav = spark.createDataFrame([(0.0,)], "x double")
    for r in rows:
        la, lo = r["latitude"], r["longitude"]
        g = got[r["transaction_id"]]
        if la is None or lo is None or math.isnan(la):
            assert g.place_id is None
            continue
        best = None
        for pid, pla, plo in places:
            p1, p2 = math.radians(la), math.radians(pla)
            a = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(plo - lo) / 2) ** 2
            d = 2 * 6371.0 * math.asin(math.sqrt(min(1.0, a)))
            if best is None or (d, pid) < best:
                best = (d, pid)
        if best[0] <= 50.0 + 1e-9:
            assert g.place_id == best[1], (la, lo, best, g.place_id, g.place_km)
            assert abs(g.place_km - best[0]) < 1e-6
        else:
            assert g.place_id is None
    del hav


def test_merchant_lookup_exact_match(spark):
    merchants = spark.createDataFrame(
        [(1, "Shop", "RETAIL", 5311, 7, dt.date(2020, 1, 1), True)],
        "merchant_id bigint, merchant_name string, merchant_category string, mcc int, place_id bigint, onboarded_on date, is_active boolean",
    )
    rows = [txn(transaction_id="1", merchant_name="Shop"), txn(transaction_id="2", merchant_name="shop"),
            txn(transaction_id="3", merchant_name=" Shop"), txn(transaction_id="4", merchant_name=None),
            txn(transaction_id="1", merchant_name="Shop")]
    got = silver.merchant_lookup(txn_frame(spark, rows), merchants).collect()
    assert len(got) == 5
    assert sorted(r.transaction_id for r in got if r.merchant_id == 1) == ["1", "1"]


def test_pii_mask(spark):
    # Made-up names and addresses for the test.
    rows = [txn(transaction_id="1", customer_name="Ada Obi 7", ip_address="10.84.191.215", account_id="ACC1", device_id="D1"),
            txn(transaction_id="2", customer_name=None, ip_address="999.1.1.1", account_id="ACC2", device_id=None),
            txn(transaction_id="3", customer_name="Zoë É", ip_address="fe80::1", account_id="ACC1", device_id="D1")]
    df = txn_frame(spark, rows).withColumn("event_time", F.lit(None).cast("timestamp"))
    got = {r.transaction_id: r for r in silver.pii_mask(df, "salt").collect()}
    assert got["1"].masked_name == "*** *** *" and got["1"].ip_masked == "10.84.0.0"
    assert got["2"].masked_name is None and got["2"].ip_masked is None and got["2"].device_token is None
    assert len(got["3"].masked_name) == len("Zoë É") and got["3"].ip_masked is None
    assert got["1"].account_token == got["3"].account_token != got["2"].account_token
    assert "ACC1" not in got["1"].account_token


def test_erasure(spark):
    rows = [txn(transaction_id="1", account_id="ACC1"), txn(transaction_id="2", account_id="ACC2"),
            txn(transaction_id="3", account_id=None), txn(transaction_id="4", account_id="acc1")]
    requests = spark.createDataFrame(
        [(1, " acc1 ", dt.datetime(2025, 1, 1), "APP"), (2, "ACC1", dt.datetime(2025, 1, 2), "APP"), (3, "ACC9", dt.datetime(2025, 1, 3), "EMAIL")],
        "request_id bigint, account_id string, requested_at timestamp, request_channel string",
    )
    once = silver.erase_accounts(txn_frame(spark, rows), requests)
    assert sorted(r.transaction_id for r in once.collect()) == ["2", "3", "4"]
    assert silver.erase_accounts(once, requests).count() == 3


def test_erased_accounts_are_in_no_table_that_is_left(spark, small):
    out = tempfile.mkdtemp(prefix="run-")
    write_survivors(spark, small, out)
    ids = silver.erasure_ids(read_table(spark, small, "erasure_requests"))
    left = {name: spark.read.parquet(os.path.join(out, name)) for name in ERASED_TABLES}
    for name in ("transactions", "quarantine", "fraud_labels"):
        assert left[name].count() > 0 and left[name].join(ids, "account_id", "left_semi").count() == 0
    gone = parsed(spark, small).join(ids, "account_id", "left_semi").select("transaction_id")
    assert gone.count() > 0
    for name in ("fraud_labels", "model_predictions"):
        assert left[name].join(gone, "transaction_id", "left_semi").count() == 0


def test_odd_ids_and_addresses(spark):
    rows = spark.createDataFrame([("1.2.3.4",), ("1.2.3.4\n",)], "ip string")
    assert [r[0] for r in rows.select(silver.mask_ip(F.col("ip"))).collect()] == ["1.2.0.0", None]
    ids = ["ACC1", "ACCé", "ACC漢", "ACC🙂"]  # in order, other than Latin ones too
    keyed = spark.createDataFrame([(i,) for i in ids], "a string").select(layout.account_rank_key(F.col("a"), F.lit(3)).alias("k"))
    keys = [r.k for r in keyed.collect()]
    assert keys == sorted(keys) and len(set(keys)) == 4


def _change(lsn, op, ts, before_id=None, after_id=None, amount=1.0):
    def rec(i):
        return None if i is None else {**txn(transaction_id=i, amount=amount)}
    return (lsn, op, ts, rec(before_id), rec(after_id), "core.transactions")


def test_cdc_latest_change_wins_any_order(spark):
    from payguard.schema import TRANSACTION_SCHEMA
    from pyspark.sql import types as T

    schema = T.StructType([
        T.StructField("lsn", T.LongType()), T.StructField("op", T.StringType()), T.StructField("ts_ms", T.LongType()),
        T.StructField("before", TRANSACTION_SCHEMA), T.StructField("after", TRANSACTION_SCHEMA),
        T.StructField("source_table", T.StringType()),
    ])
    events = [
        _change(1, "c", 100, after_id="a", amount=1.0),
        _change(2, "u", 200, before_id="a", after_id="a", amount=2.0),
        _change(3, "u", 200, before_id="a", after_id="a", amount=3.0),
        _change(4, "r", 50, after_id="b", amount=5.0),
        _change(5, "d", 300, before_id="b"),
        _change(6, "c", 10, after_id=None),
    ]
    forward = changes.current_transactions(spark.createDataFrame(events, schema))
    backward = changes.current_transactions(spark.createDataFrame(list(reversed(events)) + events[:2], schema))
    got = {r.transaction_id: (r.amount, r.last_op, r.last_lsn) for r in forward.collect()}
    assert got == {"a": (3.0, "u", 3)}
    assert forward.exceptAll(backward).count() == 0 and backward.exceptAll(forward).count() == 0


def test_avro_round_trip_and_schema_enforcement(spark):
    folder = tempfile.mkdtemp(prefix="run-")
    rows = [txn(**{c: (1.5 if c in ("amount", "latitude", "longitude") else f"v{c}") for c in txn()}) for _ in range(3)]
    rows[0]["amount"] = float("nan")
    df = txn_frame(spark, rows)
    path = os.path.join(folder, "good")
    avro.write_avro_transactions(df, path)
    back = avro.read_avro_transactions(spark, path)
    assert back.count() == 3 and back.filter(F.isnan("amount")).count() == 1
    bad = os.path.join(folder, "bad")
    df.drop("ip_address").write.format(avro.AVRO_FORMAT).save(bad)
    try:
        avro.read_avro_transactions(spark, bad).collect()
        raised = False
    except Exception:
        raised = True
    assert raised


def test_retention_and_zorder(spark):
    folder = tempfile.mkdtemp(prefix="run-")
    rows = []
    for d in range(1, 40):
        for a in range(5):
            rows.append(txn(transaction_id=f"{d}-{a}", account_id=f"ACC{a:08d}",
                            timestamp=f"2025-11-{(d % 30) + 1:02d}T10:00:00Z" if d < 31 else "junk", amount=float(d)))
    df = silver.cleanse(txn_frame(spark, rows))
    bronze = os.path.join(folder, "bronze")
    layout.write_partitioned_bronze(df, bronze)
    read = spark.read.parquet(bronze)
    assert read.count() == len(rows)
    kept = read.filter(layout.retention_filter("2025-11-30", 10)).collect()
    assert all(r.event_time is None or r.event_time.date() > dt.date(2025, 11, 20) for r in kept)
    assert sum(1 for r in kept if r.event_time is None) == 9 * 5
    out = os.path.join(folder, "z")
    layout.zorder_compact(df.filter(F.col("transaction_date").isNotNull()), out, rows_per_file=40)
    z = spark.read.parquet(out)
    src = df.filter(F.col("transaction_date").isNotNull())
    assert z.exceptAll(src).count() == 0 and src.exceptAll(z).count() == 0
    files = [f for f in os.listdir(out) if f.endswith(".parquet")]
    assert 1 < len(files) <= 5


def test_haversine_null_safe(spark):
    row = spark.range(1).select(haversine_km(F.lit(None).cast("double"), F.lit(1.0), F.lit(1.0), F.lit(1.0)).alias("d")).first()
    assert row.d is None


def test_apply_changes_upserts_and_deletes(spark):
    from payguard.schema import TRANSACTION_SCHEMA
    from pyspark.sql import types as T

    schema = T.StructType([
        T.StructField("lsn", T.LongType()), T.StructField("op", T.StringType()), T.StructField("ts_ms", T.LongType()),
        T.StructField("before", TRANSACTION_SCHEMA), T.StructField("after", TRANSACTION_SCHEMA),
        T.StructField("source_table", T.StringType()),
    ])
    table = txn_frame(spark, [txn(transaction_id="keep", amount=1.0), txn(transaction_id="upd", amount=1.0),
                              txn(transaction_id="del", amount=1.0)])
    events = spark.createDataFrame(
        [_change(1, "u", 10, before_id="upd", after_id="upd", amount=9.0), _change(2, "d", 10, before_id="del"),
         _change(3, "c", 10, after_id="new", amount=4.0)],
        schema,
    )
    got = {r.transaction_id: r.amount for r in changes.apply_changes(table, events).collect()}
    assert got == {"keep": 1.0, "upd": 9.0, "new": 4.0}
