"""Reading, storing and small column expressions shared by the text operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payguard.catalog import run_folder

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: A word: a run of characters other than space and the controls 0x09 to 0x0D.
WORD = r"[^\x20\x09-\x0D]+"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` once under the shared folder and reads it back.

    Later steps neither repeat the work nor depend on the executors that did it.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ascii_lower(text: Column) -> Column:
    """Lower-cases A to Z and no other letter."""
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def word_count(text: Column) -> Column:
    """Number of words; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def unit_hash(seed: int, *columns: Column) -> Column:
    """A number from 0 up to 1 that depends on the seed and the values alone."""
    bits = 1 << 52
    return F.pmod(F.xxhash64(F.lit(seed), *columns), F.lit(bits)) / F.lit(float(bits))


def training_row(doc_id: Column, folds: int, held_out: int) -> Column:
    """False for the fold that learning never sees: CRC-32 of the id as text, modulo ``folds``."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds != held_out, F.lit(True))
