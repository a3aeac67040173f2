"""Table layout jobs: date partitions, retention and z-ordered compaction."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payguard.operators.silver import utc_date

PARTITION_COLUMNS = ("year", "month", "day")


def with_date_parts(df: DataFrame) -> DataFrame:
    """Add integer year, month and day of the UTC event date."""
    d = utc_date(F.col("event_time"))
    return df.select(
        "*",
        F.year(d).cast("int").alias("year"),
        F.month(d).cast("int").alias("month"),
        F.dayofmonth(d).cast("int").alias("day"),
    )


def write_partitioned_bronze(df: DataFrame, path: str) -> None:
    """Write rows partitioned by year/month/day of their UTC event date.

    Rows are clustered by date before the write so each task writes few
    folders; the rebalance hint lets adaptive execution split a date that
    holds a large share of the rows over several tasks. Null dates go to the
    default partition and are kept.
    """
    parts = with_date_parts(df)
    parts.hint("rebalance", *PARTITION_COLUMNS).write.partitionBy(*PARTITION_COLUMNS).mode(
        "errorifexists"
    ).parquet(path)


def retention_filter(as_of: str, days: int) -> Column:
    """Rows dated after ``as_of - days`` (90 dates up to as_of by default), or undated.

    Only partition columns are referenced, so the scan prunes folders.
    """
    d = F.make_date(F.col("year"), F.col("month"), F.col("day"))
    cutoff = F.date_sub(F.lit(as_of).cast("date"), days)
    return F.col("year").isNull() | (d > cutoff)


def _interleave(a: Column, b: Column, bits: int) -> Column:
    """Bit-interleave two non-negative ints of ``bits`` bits into one long."""
    z = F.lit(0).cast("long")
    for i in range(bits):
        z = z.bitwiseOR(F.shiftleft(F.shiftright(a, i).bitwiseAND(F.lit(1)).cast("long"), 2 * i + 1))
        z = z.bitwiseOR(F.shiftleft(F.shiftright(b, i).bitwiseAND(F.lit(1)).cast("long"), 2 * i))
    return z


def _scaled(c: Column, lo: Column, hi: Column, bits: int) -> Column:
    top = (1 << bits) - 1
    width = F.greatest(hi - lo, F.lit(1.0))
    return F.coalesce(((c - lo) / width * top).cast("long"), F.lit(0).cast("long"))


def account_rank_key(account: Column, prefix_len: Column) -> Column:
    """An order-preserving number for ids of any script: the 6 bytes of UTF-8 after their common prefix."""
    tail = F.encode(F.substring(account, prefix_len + 1, 1 << 20), "UTF-8")
    padded = F.substring(F.concat(tail, F.lit(bytearray(6))), 1, 6)
    return F.conv(F.hex(padded), 16, 10).cast("double")


def _common_prefix(a: str, b: str) -> int:
    n = 0
    for x, y in zip(a, b):
        if x != y:
            break
        n += 1
    return n


def zorder_key(df: DataFrame, bits: int = 20) -> DataFrame:
    """Add ``zkey``: interleaved bits of the transaction date and account id.

    Both are scaled to ``bits`` bits between their minimum and maximum; the
    bounds are one aggregate row.
    """
    b = df.agg(
        F.min(F.unix_date("transaction_date")).alias("dlo"),
        F.max(F.unix_date("transaction_date")).alias("dhi"),
        F.min("account_id").alias("alo"),
        F.max("account_id").alias("ahi"),
    ).first()
    alo, ahi = b["alo"] or "", b["ahi"] or ""
    prefix = F.lit(_common_prefix(alo, ahi))
    lo_key = account_rank_key(F.lit(alo), prefix)
    hi_key = account_rank_key(F.lit(ahi), prefix)
    dlo = F.lit(float(b["dlo"] or 0))
    dhi = F.lit(float(b["dhi"] or 0))
    date_part = _scaled(F.unix_date("transaction_date").cast("double"), dlo, dhi, bits)
    acct_part = _scaled(account_rank_key(F.col("account_id"), prefix), lo_key, hi_key, bits)
    return df.select("*", _interleave(date_part, acct_part, bits).alias("zkey"))


def zorder_compact(df: DataFrame, path: str, rows_per_file: int = 1_000_000) -> None:
    """Rewrite ``df`` to ``path`` as files each covering a narrow z-range.

    The file count follows the row count, so small files are merged.
    """
    n = df.count()
    files = max(1, -(-n // rows_per_file))
    keyed = zorder_key(df)
    keyed.repartitionByRange(files, "zkey").sortWithinPartitions("zkey").drop("zkey").write.mode(
        "errorifexists"
    ).parquet(path)
