"""Exact Jaccard join of word shingles by a grouped prefix join, and its components.

Two texts link when their shingle sets share at least ``percent`` of their union.
Under any fixed order of shingles such sets share one of the first
``size - ceil(percent * size) + 1`` shingles of each. The order puts shingles that
a fixed-size count table shows to be common last, so passages that many texts
share bring few of them together.

1. Texts with the same size and the same prefix form a group, copies included.
   Only groups are joined on prefix shingles.
2. Each shingle names one of its groups as pivot: the one with the smallest share
   of shingles of its own, so the text that edited copies stem from comes before
   them. The others are compared with the pivot alone, and members with the first
   of their group.
3. A sketch holds, for each part of the hash range, whether a text has an odd number
   of shingles there. Every part that differs between two texts stands for a shingle
   that only one of them has, so no linked pair differs in more parts than the
   threshold allows. There are as many parts as shingles at least, so this also tells
   long texts apart. Pairs that pass are verified on the whole texts.
4. Only pairs that those links leave in different components are compared one by
   one, by their sketches folded to ``FOLDED`` words inside the join. So no link between components is lost,
   and a large group of copies costs about one comparison of texts for each copy.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payguard.llm.components import connected
from payguard.llm.tables import stored
from payguard.llm.words import shingle_sets, slices, split

#: Cells of the count table, and 64-bit words of a folded sketch.
CELLS, FOLDED = 1 << 18, 16


def _shingles(texts: pa.Array, n: int) -> Iterator[np.ndarray]:
    for _, _, data, offsets in slices(texts):
        yield from shingle_sets(split(data, offsets), n)


def common_cells(docs: DataFrame, n: int) -> frozenset[int]:
    """Cells of the count table that stand out: those with common shingles."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = np.zeros(CELLS, np.int64)
        for batch in batches:
            for shingles in _shingles(batch["text"], n):
                np.add.at(cells, (shingles >> np.uint64(46)).astype(np.int64), 1)
        for part, some in enumerate(np.split(cells, 64)):
            yield pa.RecordBatch.from_pydict({"part": [part], "cells": [some.tolist()]}, schema=pa.schema({"part": pa.int32(), "cells": pa.list_(pa.int64())}))

    counted = docs.select("text").mapInArrow(count, "part int, cells array<long>")
    totals = counted.select("part", F.posexplode("cells").alias("cell", "n")).where("n > 0").groupBy((F.col("part") * (CELLS // 64) + F.col("cell")).alias("cell")).agg(F.sum("n").alias("n"))
    totals = stored(totals, "shingle-cells")
    middle = totals.agg(F.percentile_approx("n", 0.5)).first()[0] or 0
    return frozenset(row.cell for row in totals.where(F.col("n") > middle + 5 * middle**0.5 + 3).select("cell").collect())


def signatures(docs: DataFrame, n: int, percent: int) -> DataFrame:
    """``id, size, own, prefix, sketch, whole`` per row of ``id, text``: see the module.

    ``own`` is the share of shingles that are not common, ``whole`` a hash of the set.
    """
    common = np.zeros(CELLS, bool)
    common[list(common_cells(docs, n))] = True

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, owns, prefixes, sketches, whole = [], [], [], [], []
            for shingles in _shingles(batch["text"], n):
                size = len(shingles)
                often = common[(shingles >> np.uint64(46)).astype(np.int64)]
                order = np.argsort(often, kind="stable")
                sizes.append(size)
                owns.append(1 - often.sum() / max(size, 1))
                prefixes.append(shingles[order[: size - -(-percent * size // 100) + 1 if size else 0]].view(np.int64))
                parts = max(64 * FOLDED, 1 << (size - 1).bit_length() if size else 0)
                odd = np.bincount((shingles & np.uint64(parts - 1)).astype(np.int64), minlength=parts) & 1
                sketches.append(np.packbits(odd.astype(np.uint8)).view(np.int64))
                whole.append(int(np.bitwise_xor.reduce(shingles * np.uint64(0x9E3779B97F4A7C15))) >> 1 if size else 0)
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array(sizes, pa.int64()), pa.array(owns, pa.float64()), pa.array(prefixes, pa.list_(pa.int64())), pa.array(sketches, pa.list_(pa.int64())), pa.array(whole, pa.int64())],
                names=["id", "size", "own", "prefix", "sketch", "whole"],
            )

    return docs.mapInArrow(sign, f"id {docs.schema['id'].dataType.simpleString()}, size long, own double, prefix array<long>, sketch array<long>, whole long")


def _folded(sketch: Column, word: int) -> Column:
    """Word ``word`` of a sketch folded to ``FOLDED`` words; most sketches have no more."""
    words = F.filter(sketch, lambda _, i: i % FOLDED == word)
    return F.when(F.size(sketch) == FOLDED, F.get(sketch, F.lit(word))).otherwise(F.aggregate(words, F.lit(0).cast("long"), lambda x, y: x.bitwiseXOR(y)))


def _may_link(apart: Column, percent: int) -> Column:
    """Whether sets of ``size_a`` and ``size_b`` shingles can link if at least ``apart`` are in one of them only."""
    apart = F.greatest(apart, F.abs(F.col("size_a") - F.col("size_b")))
    return (100 + percent) * apart <= (100 - percent) * (F.col("size_a") + F.col("size_b"))


def _sides(pairs: DataFrame, values: DataFrame, *names: str) -> DataFrame:
    """``pairs`` with the columns ``names`` of both their ends."""
    for side in ("a", "b"):
        pairs = pairs.join(values.select(F.col("id").alias(side), *[F.col(name).alias(f"{name}_{side}") for name in names]), side)
    return pairs


def verified(pairs: DataFrame, nodes: DataFrame, docs: DataFrame, n: int, percent: int) -> DataFrame:
    """The rows ``a, b`` of ``pairs`` whose texts link."""

    def apart(a: pa.Array, b: pa.Array) -> pa.Array:
        out = []
        for k in range(len(a)):
            x, y = (side[k].values.to_numpy() for side in (a, b))
            parts = min(len(x), len(y))
            x, y = (np.bitwise_xor.reduce(side.reshape(-1, parts), axis=0) for side in (x, y))
            out.append(int(np.bitwise_count((x ^ y).view(np.uint64)).sum()))
        return pa.array(out, pa.int64())

    def same(a: pa.Array, b: pa.Array) -> pa.Array:
        out = []
        for left, right in zip(_shingles(a, n), _shingles(b, n), strict=True):
            both = len(np.intersect1d(left, right, assume_unique=True))
            out.append(100 * both >= percent * (len(left) + len(right) - both))
        return pa.array(out, pa.bool_())

    near = _sides(pairs, nodes, "size", "sketch").where(_may_link(F.lit(0), percent))
    near = stored(near.where(_may_link(F.arrow_udf(apart, "long")("sketch_a", "sketch_b"), percent)).select("a", "b"), "near-pairs")
    ends = near.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    texts = stored(docs.join(ends, "id", "left_semi"), "texts")
    return _sides(near, texts, "text").where(F.arrow_udf(same, "boolean")("text_a", "text_b")).select("a", "b")


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", n: int = 5, percent: int = 80) -> DataFrame:
    """``id, size, component`` for every row: its number of shingles and the smallest id that links lead to.

    A text of fewer than ``n`` words is one shingle; a null text or one without
    words has none and links with nothing. Rows that share an id share a component,
    which every one of their texts can link. A row with a null id has a null component.
    """
    docs = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    rows = stored(signatures(docs, n, percent), "signatures")
    known = rows.where("id is not null and size > 0")
    # texts with equal sets are one node, named by its smallest id
    small = known.select("id", "size", "whole", F.xxhash64("prefix").alias("group"))
    copies = small.groupBy("whole", "size").agg(F.min("id").alias("node"))
    nodes = stored(small.join(copies, ["whole", "size"]).select("id", "node", "size", "group"), "nodes")
    single = nodes.where("id = node")
    leaders = single.groupBy("group", "size").agg(F.min("id").alias("leader"))
    members = stored(single.join(leaders, ["group", "size"]).select("id", "size", "leader"), "members")
    # texts with the smallest share of own shingles come first, equal ones in a random order
    rank = F.shiftleft((F.col("own") * 32767).cast("long"), 48).bitwiseOR(F.shiftrightunsigned(F.xxhash64("id"), 16))
    # most shingles are in one text only; the rest is small, and of that only leaders count
    entries = known.select("id", rank.alias("rank"), F.explode("prefix").alias("shingle"))
    often = entries.groupBy("shingle").agg(F.count("*").alias("n")).where("n > 1").select("shingle")
    leading = members.where("id = leader").select("id")
    entries = stored(entries.join(often, "shingle", "left_semi").join(leading, "id", "left_semi").distinct(), "prefixes")
    pivots = entries.groupBy("shingle").agg(F.min(F.struct("rank", "id")).alias("first"), F.count("*").alias("n"))
    shared = stored(entries.select("id", "shingle").join(pivots.where("n > 1").select("shingle", F.col("first.id").alias("pivot")), "shingle"), "shared-prefixes")

    to_pivot = shared.where("id != pivot").select(F.col("pivot").alias("a"), F.col("id").alias("b")).distinct()
    to_leader = members.where("id != leader").select(F.col("leader").alias("a"), F.col("id").alias("b"))
    text = docs.where("id is not null")
    equal = nodes.where("id != node").select(F.col("node").alias("a"), F.col("id").alias("b"))
    links = stored(verified(to_pivot.unionByName(to_leader), known, text, n, percent).unionByName(equal), "links")
    component = stored(connected(links), "components")

    # what is left: pairs of one shingle or one group in different components
    at = F.coalesce("component", "id").alias("component")
    of = members.join(component, "id", "left").select("id", "leader", at)
    spread = shared.select("shingle", F.col("id").alias("leader")).join(of, "leader").select("shingle", "id", "component")
    spread = stored(spread.unionByName(of.select(F.xxhash64("leader", F.lit("group")).alias("shingle"), "id", "component")).distinct(), "spread")
    # shingles of the very same texts, like those of a passage they share, make the same pairs: one of them is enough
    texts = [F.count("*").alias("n"), *[F.bit_xor(F.xxhash64(F.lit(k), "id")).alias(f"texts{k}") for k in range(2)]]
    mixed = spread.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high"), *texts).where("low != high")
    mixed = mixed.groupBy("n", "texts0", "texts1").agg(F.min("shingle").alias("shingle")).select("shingle")
    folded = F.array(*[_folded(F.col("sketch"), k) for k in range(FOLDED)])
    open_ = stored(spread.join(mixed, "shingle").join(known.select("id", "size", folded.alias("folded")), "id"), "open")
    a, b = (open_.select("shingle", *[F.col(c).alias(f"{c}_{side}") for c in ("id", "component", "size", "folded")]) for side in "ab")
    apart = sum(F.bit_count(F.get("folded_a", F.lit(k)).bitwiseXOR(F.get("folded_b", F.lit(k)))) for k in range(FOLDED))
    rest = a.join(b, "shingle").where((F.col("component_a") < F.col("component_b")) & _may_link(apart, percent))
    rest = stored(rest.select(F.col("id_a").alias("a"), F.col("id_b").alias("b")).distinct(), "open-pairs")
    more = stored(verified(rest, known, text, n, percent), "more-links")
    component = connected(links.unionByName(more)) if more.take(1) else component
    found = component.select(F.col("id").alias("of"), "component")
    return rows.select("id", "size").join(found, F.col("id") == F.col("of"), "left").select("id", "size", F.coalesce("component", "id").alias("component"))
