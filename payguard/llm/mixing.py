"""Mixing sources to target weights by repeating and thinning documents.

Sizes are summed per source, each source gets a repetition rate, and a document
appears ``floor(rate)`` times plus once more with the probability that is left.
That last draw is a hash of the seed and the id, so reruns agree. Documents of a source
draw in classes of like size, and from each class just the number that the probability
asks for is taken, carrying over what is left to the next class. So one long document
more or less does not move a small source far off its target.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payguard.llm.sharding import BLOCK, ranked
from payguard.llm.tables import stored, unit_hash, word_count


def source_targets(sizes: DataFrame, weights: Sequence[float] = (5, 2, 1), most: float = 3.0) -> DataFrame:
    """``source, source_size, target, rate`` from rows of ``source, size``.

    Sources in code-point order, null last, take the weights in turn and share the
    total size by them. No target exceeds ``most`` times its source's size; what
    is cut off is shared again by weight. The common level per unit of weight is
    the largest one that any number of the first sources to reach their limit
    leaves to the rest. A source of size 0 has target 0 and rate 0. The windows
    run over one row per source.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    order = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (order % len(weights) + 1).cast("int"))
    limit = F.col("source_size") * F.lit(float(most))
    before = Window.orderBy(F.col("limit") / F.col("weight"), "place").rowsBetween(Window.unboundedPreceding, -1)
    after = Window.orderBy(F.col("limit") / F.col("weight"), "place").rowsBetween(0, Window.unboundedFollowing)
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    return (
        sources.select("source", "source_size", limit.alias("limit"), weight.alias("weight"), order.alias("place"))
        .withColumn("level", left / F.sum("weight").over(after))
        .withColumn("level", F.max("level").over(everything))
        .withColumn("target", F.least(F.col("limit"), F.col("level") * F.col("weight")))
        .withColumn("rate", F.when(F.col("source_size") > 0, F.least(F.lit(float(most)), F.col("target") / F.col("source_size"))).otherwise(0.0))
        .select("source", "source_size", "target", "rate")
    )


def size_class(size: Column) -> Column:
    """Documents of a class differ by 5% in size at most."""
    return F.floor(F.log2(size + 1) * 16).cast("int")


def draws(sizes: DataFrame, targets: DataFrame, seed: int = 0) -> DataFrame:
    """``targets`` for each ``class`` of a source, with ``below``: ids that draw a lower number come once more.

    ``sizes`` has ``id, source, size``.
    """
    rows = stored(sizes.select("source", size_class(F.col("size")).alias("class"), unit_hash(seed, F.col("id")).alias("draw")), "draws")
    counts = rows.groupBy("source", "class").agg(F.count("*").alias("rows"))
    upto = F.sum("rows").over(Window.partitionBy("source").orderBy("class"))
    rates = targets.withColumnRenamed("source", "of")
    classes = counts.withColumn("upto", upto).join(rates, F.col("source").eqNullSafe(F.col("of"))).drop("of")
    start, part = unit_hash(seed + 1, F.col("source")), F.col("rate") - F.floor("rate")
    more = F.floor(part * F.col("upto") + start) - F.floor(part * (F.col("upto") - F.col("rows")) + start)
    classes = stored(classes.withColumn("more", more), "size-classes")

    blocks = max(1, rows.count() // BLOCK)
    places = ranked(rows, ["source", "class"], F.floor(F.col("draw") * blocks), ["draw"], "place")
    next_ = places.select(F.col("source").alias("of"), F.col("class").alias("of_class"), "draw", (F.col("place") - 1).alias("lower"))
    same = F.col("source").eqNullSafe(F.col("of")) & (F.col("class") == F.col("of_class")) & (F.col("more") == F.col("lower"))
    return classes.join(next_, same, "left").select(*targets.columns, "class", F.coalesce("draw", F.lit(1.0)).alias("below"))


def copies(rate: Column, below: Column, doc_id: Column, seed: int = 0) -> Column:
    """How often a document appears at ``rate``."""
    return (F.floor(rate) + ((rate > F.floor(rate)) & (unit_hash(seed, doc_id) < below)).cast("long")).cast("int")


def document_sizes(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", source_column: str = "source") -> DataFrame:
    """``id, source, size`` with the number of words; null text has size 0."""
    return docs.select(F.col(id_column).alias("id"), F.col(source_column).alias("source"), word_count(F.col(text_column)).alias("size"))


def mix(docs: DataFrame, drawn: DataFrame, id_column: str = "doc_id", text_column: str = "text", source_column: str = "source", seed: int = 0) -> DataFrame:
    """The rows of ``docs``, each as often as its source's rate says, with no column added.

    ``drawn`` comes from ``draws``. A null text has size 0, a null source is a source of
    its own, and rows that share an id, null ones too, share the draw.
    """
    rates = drawn.select(F.struct(F.col("source").alias("name"), "class", "rate", "below").alias("__mix"))
    of_class = size_class(word_count(docs[text_column]))
    joined = docs.join(rates, docs[source_column].eqNullSafe(rates["__mix.name"]) & (of_class == rates["__mix.class"]))
    times = copies(F.col("__mix.rate"), F.col("__mix.below"), docs[id_column], seed)
    rows = joined.select(*[docs[c] for c in docs.columns], F.explode(F.array_repeat(F.lit(0), times)).alias("__copy"))
    return rows.drop("__copy")
