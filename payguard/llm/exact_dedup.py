"""Exact duplicates by a tree merge of sorted digest runs.

Every input partition is a run of ``(digest, best id, copies)`` with one entry
per digest. Runs are numbered in base ``fan_in``. In round r a run keeps the
digests whose r-th digit is its own and hands the others to the runs that differ
from it in that digit alone, so ``fan_in`` runs meet in each merge. After as many
rounds as the numbers have digits, all entries of a digest have met. A text with
very many copies is one entry per run from the start and ``fan_in`` times fewer
after each round, so no task gathers its rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payguard.llm.tables import ascii_lower, stored


def text_digests(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id, digest, length`` per row; A to Z are lower-cased first and null counts as empty.

    The digest is SHA-256. The length in bytes is compared as well.
    """
    text = ascii_lower(F.coalesce(F.col(text_column), F.lit("")))
    return docs.select(
        F.col(id_column).alias("id"),
        F.unhex(F.sha2(text.cast("binary"), 256)).alias("digest"),
        F.octet_length(text).alias("length"),
    )


def merge_runs(digests: DataFrame, fan_in: int = 16, keep: str = "smallest") -> DataFrame:
    """One row ``digest, length, keep_id, copies`` per distinct text.

    ``keep`` names the id that stays, "smallest" or "largest". Null ids count as
    copies and never stay while another id exists.
    """
    best = {"smallest": F.min, "largest": F.max}[keep]
    rounds, runs = 1, fan_in
    while runs < digests.rdd.getNumPartitions():
        rounds, runs = rounds + 1, runs * fan_in

    def digit(number: Column, r: int) -> Column:
        return F.floor(number / fan_in**r) % fan_in

    merged = digests.select(
        (F.spark_partition_id() % runs).cast("long").alias("run"), "digest", "length",
        F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("copies"),
    )
    place = F.pmod(F.xxhash64("digest"), F.lit(runs))
    for r in range(rounds):
        run = F.col("run") + (digit(place, r) - digit(F.col("run"), r)) * fan_in**r
        merged = (
            merged.withColumn("run", run.cast("long"))
            .groupBy("run", "digest", "length")
            .agg(best("keep_id").alias("keep_id"), F.sum("copies").alias("copies"))
        )
    return merged.drop("run")


def exact_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", keep: str = "smallest") -> DataFrame:
    """Every row's group of equal texts: ``id, keep_id, copies, kept, digest``.

    Rows that repeat an id are rows of their own; ``kept`` is true for each row
    whose id stays. An empty table gives no rows.
    """
    digests = stored(text_digests(docs, id_column, text_column), "digests")
    groups = stored(merge_runs(digests, keep=keep), "digest-groups")
    return digests.join(groups, ["digest", "length"]).select(
        "id", "keep_id", "copies", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), "digest"
    )
