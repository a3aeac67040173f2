"""Cleansing, deduplication and enrichment of transactions for silver."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payguard.functions.geo import EARTH_RADIUS_KM, haversine_km
from payguard.functions.time import event_time as parse_event_time
from payguard.schema import DOUBLE_COLUMNS, TRANSACTION_COLUMNS

CODE_COLUMNS = ("currency", "transaction_type", "channel", "status")
CLEANSED_COLUMNS = TRANSACTION_COLUMNS + ("event_time", "transaction_date")

# Leading or trailing Unicode white space.
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def _clean_text(c: Column) -> Column:
    return F.nullif(F.regexp_replace(c, _EDGE_SPACE, ""), F.lit(""))


def cleanse(parsed: DataFrame) -> DataFrame:
    """Trim text, turn blanks into nulls, upper-case codes, add UTC event time and date.

    The transaction id, the doubles (NaN included) and columns that are not part of a
    transaction are kept as they are; cleansing a cleansed row changes nothing.
    """
    cols = []
    for name in TRANSACTION_COLUMNS:
        c = F.col(name)
        if name == "transaction_id" or name in DOUBLE_COLUMNS:
            cols.append(c.alias(name))
        elif name in CODE_COLUMNS:
            cols.append(F.upper(_clean_text(c)).alias(name))
        else:
            cols.append(_clean_text(c).alias(name))
    cleaned = parsed.select(*cols, *[c for c in parsed.columns if c not in CLEANSED_COLUMNS])
    t = parse_event_time(F.col("timestamp"))
    return cleaned.select("*", t.alias("event_time"), utc_date(t).alias("transaction_date"))


def latest_per_id(rows: DataFrame, rank: Column) -> DataFrame:
    """One whole row per transaction id: the one with the greatest ``rank``.

    An aggregate rather than a window, so repeated ids are combined map-side
    and one frequent id never lands whole in one task.
    """
    cols = [c for c in rows.columns]
    picked = rows.groupBy("transaction_id").agg(F.max_by(F.struct(*cols), rank).alias("_r"))
    return picked.select("_r.*")


def latest_rank(df: DataFrame) -> Column:
    """Latest event time first (null times last), then a fixed choice among ties."""
    cols = [F.col(c) for c in df.columns]
    return F.struct(
        F.col("event_time").isNotNull(), F.col("event_time"), F.xxhash64(*cols), F.struct(*cols)
    )


def upsert_rank(df: DataFrame, side: Column) -> Column:
    """Latest event time first (null times last), then the later ``side``, then a fixed choice.

    The fixed choice is by a hash of the row and then the row itself, so the same
    inputs always keep the same row and a repeated upsert changes nothing.
    """
    cols = [F.col(c) for c in df.columns]
    return F.struct(F.col("event_time").isNotNull(), F.col("event_time"), side, F.xxhash64(*cols), F.struct(*cols))


def upsert(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Merge ``incoming`` into ``existing``: one row per transaction id.

    The latest event time wins, a null time loses to any time, and on equal
    times an incoming row beats an existing one. Running it again with the
    same batch changes nothing.
    """
    cols = existing.columns
    both = existing.select(*cols, F.lit(0).alias("_side")).unionByName(incoming.select(*cols, F.lit(1).alias("_side")))
    return latest_per_id(both, upsert_rank(existing, F.col("_side"))).drop("_side")


ARRIVAL = ("message_timestamp", "message_partition", "message_offset")


def arrival_rank() -> Column:
    """Latest event time first (null times last), then the message that arrived last."""
    return F.struct(F.col("event_time").isNotNull(), F.col("event_time"), *ARRIVAL)


def winning_rows(existing: DataFrame, incoming: DataFrame, rank: Column, ties_win: bool = False) -> DataFrame:
    """Incoming rows that take their id's place, with the date of the row they replace.

    ``incoming`` has one row per transaction id, ``existing`` too; ``old_date`` is null and
    ``is_new`` true where the id had no row. Of ``existing`` only the ids, dates and columns
    of ``rank`` are read.
    """
    old = existing.select(F.col("transaction_id").alias("_id"), F.col("transaction_date").alias("old_date"), rank.alias("_old"))
    joined = incoming.withColumn("_new", rank).join(old, F.col("transaction_id") == F.col("_id"), "left")
    better = F.col("_id").isNull() | (F.col("_new") >= F.col("_old") if ties_win else F.col("_new") > F.col("_old"))
    return joined.where(better).select(*incoming.columns, "old_date", F.col("_id").isNull().alias("is_new"))


def _place_cells(places: DataFrame, max_km: float, cell_deg: float) -> DataFrame:
    """Places copied into every grid cell from which they can lie within ``max_km``."""
    lat_reach = math.degrees(max_km / EARTH_RADIUS_KM) + 1e-6
    ncols = int(round(360 / cell_deg))
    sin_reach = math.sin(max_km / EARTH_RADIUS_KM)
    lat = F.col("latitude")
    cap_cos = F.cos(F.radians(lat))
    # Longitude half-width of the spherical cap around the place; the whole
    # circle when the cap reaches a pole.
    lon_reach = F.when(
        (F.abs(lat) + F.lit(lat_reach) >= 90) | (cap_cos <= sin_reach),
        F.lit(180.0),
    ).otherwise(F.degrees(F.asin(F.lit(sin_reach) / cap_cos)) + F.lit(1e-6))
    lo_row = F.floor((lat - lat_reach) / cell_deg).cast("int")
    hi_row = F.floor((lat + lat_reach) / cell_deg).cast("int")
    span = F.least(F.lit(ncols // 2), F.ceil(lon_reach / cell_deg).cast("int"))
    col0 = F.floor(F.col("longitude") / cell_deg).cast("int")
    cols = F.array_distinct(F.transform(F.sequence(-span, span), lambda d: F.pmod(col0 + d, F.lit(ncols))))
    cells = places.select("*", F.explode(F.sequence(lo_row, hi_row)).alias("cell_row"))
    cells = cells.select("*", F.explode(cols).alias("cell_col"))
    return cells.groupBy("cell_row", "cell_col").agg(
        F.collect_list(
            F.struct(
                F.col("place_id"),
                F.col("latitude").alias("plat"),
                F.col("longitude").alias("plon"),
                F.col("city"),
                F.col("country"),
                F.col("region"),
            )
        ).alias("candidates")
    )


def reverse_geocode(txns: DataFrame, places: DataFrame, max_km: float = 50.0, cell_deg: float = 1.0) -> DataFrame:
    """Add the nearest place within ``max_km`` (ties to the smaller place_id).

    Places are copied into the grid cells they can reach and grouped into one
    candidate list per cell; rows join that small table on their own cell,
    and the nearest candidate is picked inside the row. No shuffle of the
    transactions is needed.
    """
    ncols = int(round(360 / cell_deg))
    cells = F.broadcast(_place_cells(places, max_km, cell_deg))
    lat, lon = F.col("latitude"), F.col("longitude")
    usable = lat.isNotNull() & lon.isNotNull() & ~F.isnan(lat) & ~F.isnan(lon)
    keyed = txns.select(
        "*",
        F.when(usable, F.floor(lat / cell_deg).cast("int")).alias("cell_row"),
        F.when(usable, F.pmod(F.floor(lon / cell_deg).cast("int"), F.lit(ncols))).alias("cell_col"),
    )
    joined = keyed.join(cells, ["cell_row", "cell_col"], "left")
    ranked = F.transform(
        F.col("candidates"),
        lambda p: F.struct(
            haversine_km(lat, lon, p["plat"], p["plon"]).alias("km"),
            p["place_id"].alias("place_id"),
            p["city"].alias("city"),
            p["country"].alias("country"),
            p["region"].alias("region"),
        ),
    )
    best = F.array_min(F.filter(ranked, lambda r: r["km"] <= max_km))
    return joined.select(*txns.columns, best.alias("_best")).select(
        *txns.columns,
        F.col("_best.place_id").alias("place_id"),
        F.col("_best.city").alias("geo_city"),
        F.col("_best.country").alias("geo_country"),
        F.col("_best.region").alias("region"),
        F.col("_best.km").alias("place_km"),
    )


def merchant_lookup(txns: DataFrame, merchants: DataFrame) -> DataFrame:
    """Add merchant attributes by exact merchant name; unmatched rows keep nulls."""
    dim = merchants.select(
        F.col("merchant_name").alias("_mname"),
        "merchant_id",
        F.col("merchant_category").alias("merchant_category_dim"),
        "mcc",
        F.col("place_id").alias("merchant_place_id"),
        F.col("is_active").alias("merchant_active"),
    )
    joined = txns.join(F.broadcast(dim), F.col("merchant_name") == F.col("_mname"), "left")
    return joined.drop("_mname")


# IPv4 with each part 0-255.
_OCTET = r"(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
_IPV4 = rf"^{_OCTET}\.{_OCTET}\.{_OCTET}\.{_OCTET}\z"


def mask_name(c: Column) -> Column:
    """Same length, white space in place, every other character replaced."""
    return F.regexp_replace(c, r"(?U)\S", "*")


def mask_ip(c: Column) -> Column:
    """a.b.c.d becomes a.b.0.0; anything else becomes null."""
    return F.when(c.rlike(_IPV4), F.concat(F.regexp_extract(c, r"^(\d+\.\d+)\.", 1), F.lit(".0.0")))


def token(c: Column, salt: str) -> Column:
    """A salted SHA-256 token: stable per id and salt, never containing the id."""
    return F.when(c.isNotNull(), F.sha2(F.concat(F.lit(salt), F.lit("\u0000"), c), 256))


def pii_mask(df: DataFrame, salt: str) -> DataFrame:
    """Masked name and IP address, salted account and device tokens."""
    return df.select(
        "transaction_id",
        mask_name(F.col("customer_name")).alias("masked_name"),
        mask_ip(F.col("ip_address")).alias("ip_masked"),
        token(F.col("account_id"), salt).alias("account_token"),
        token(F.col("device_id"), salt).alias("device_token"),
        "amount",
        "event_time",
    )


def erasure_ids(requests: DataFrame) -> DataFrame:
    """Distinct account ids of erasure requests, trimmed and upper-cased."""
    return (
        requests.select(F.upper(F.trim(F.col("account_id"))).alias("account_id"))
        .filter(F.col("account_id").isNotNull())
        .distinct()
    )


def erase_accounts(df: DataFrame, requests: DataFrame, key: str = "account_id") -> DataFrame:
    """Rows of ``df`` whose account has no erasure request (null accounts stay)."""
    ids = erasure_ids(requests).withColumnRenamed("account_id", "_erase")
    return df.join(ids, F.col(key) == F.col("_erase"), "left_anti")
