"""Shards that all carry the corpus's mixture of sources.

Rows are shuffled by a seeded hash and ranked within their source. The fractional
rank ``(rank - 1/2) / rows of the source`` spreads every source evenly over 0 to
1, so sorting by it interleaves the sources in proportion, and equal cuts of that
order are shards of equal row counts with the same mixture.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payguard.llm.tables import stored

#: Rows that one task ranks at a time, about.
BLOCK = 4_000


def ranked(df: DataFrame, within: list[str], block: Column, order: list[str], name: str) -> DataFrame:
    """Adds ``name``, the row's rank from 1 by ``block`` and then ``order`` within the ``within`` columns.

    ``block`` must not decrease along ``order``. Rows are counted per block, the
    counts are summed up in front of each block, and only blocks are sorted, so a
    source that holds most rows is spread over many tasks.
    """
    df = df.withColumn("__block", block)
    counts = df.groupBy(*within, "__block").agg(F.count("*").alias("__rows"))
    earlier = Window.partitionBy(*within).orderBy("__block").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select(
        *[F.col(c).alias(f"__{c}") for c in within], F.col("__block").alias("__of"),
        F.coalesce(F.sum("__rows").over(earlier), F.lit(0)).alias("__before"),
    )
    inside = df.withColumn("__rank", F.row_number().over(Window.partitionBy(*within, "__block").orderBy(*order)))
    same = F.col("__block") == F.col("__of")
    for c in within:
        same &= F.col(c).eqNullSafe(F.col(f"__{c}"))
    return inside.join(before, same).select(*[c for c in df.columns if c != "__block"], (F.col("__before") + F.col("__rank")).alias(name))


def interleaved_shards(docs: DataFrame, shards: int, id_column: str = "doc_id", text_column: str = "text", source_column: str = "source", seed: int = 0) -> DataFrame:
    """``id, source, size, text_crc32, shard, slot`` for every row.

    ``size`` is the text's UTF-8 bytes plus 16. Row counts of shards differ by one
    at most; ``slot`` runs from 0 within each shard. Null texts count as empty,
    null sources as a source of their own, and rows that repeat another take
    places of their own. An empty table gives no rows.
    """
    text = F.coalesce(F.col(text_column), F.lit("")).cast("binary")
    rows = stored(
        docs.select(
            F.col(id_column).alias("id"), F.col(source_column).alias("source"),
            (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
            F.xxhash64(F.lit(seed), F.col(id_column)).alias("draw"),
        ),
        "shard-rows",
    )
    total = rows.count()
    blocks = 1
    while blocks * BLOCK < total:
        blocks *= 2
    high_bits = F.floor((F.col("draw") / 2.0**64 + 0.5) * blocks)
    shuffled = ranked(rows, ["source"], high_bits, ["draw", "id", "size", "text_crc32"], "rank")
    of_source = rows.groupBy(F.col("source").alias("__source")).agg(F.count("*").alias("__rows"))
    spread = shuffled.join(of_source, F.col("source").eqNullSafe(F.col("__source"))).withColumn("place", (F.col("rank") - 0.5) / F.col("__rows")).drop("__source", "__rows")
    placed = ranked(spread, [], F.floor(F.col("place") * blocks), ["place", "source", "rank"], "position")
    position = F.col("position") - 1
    shard = F.floor(position * shards / F.lit(max(1, total)))
    first = F.ceil(F.col("shard") * total / F.lit(shards))
    return (
        placed.withColumn("shard", shard.cast("int"))
        .withColumn("slot", (position - first).cast("long"))
        .select("id", "source", "size", "text_crc32", "shard", "slot")
    )


def write_shards(docs: DataFrame, placed: DataFrame, path: str, id_column: str = "doc_id") -> None:
    """Writes the documents to one folder per shard, in slot order; ids must be unique."""
    places = placed.select(F.col("id").alias("__id"), "shard", "slot")
    joined = docs.drop("shard", "slot").join(places, F.col(id_column) == F.col("__id")).drop("__id")
    joined.repartition("shard").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
