"""Hard negatives for contrastive training: rows of another label that score close below a positive.

Every anchor is scored against all rows by exact integer inner products. The rows are
dealt over parts of bounded size by a hash of their id, and the anchors, a small share
of the rows, go to every part. A task multiplies tiles of anchors and rows by Strassen's
recursion and keeps short heaps per anchor; heaps of tiles and of parts merge into the
heaps of all rows. A first pass finds the positives, a second one the negatives in the
window below each positive's score.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payguard.llm.tables import stored

#: Rows of a part on average, rows and anchors of a tile, and the side up to which a tile is multiplied directly.
PART, ROWS, ANCHORS, LEAF = 50_000, 4096, 128, 32

#: ``k`` best scores and ids per heap, and which places are taken.
Heaps = tuple[np.ndarray, np.ndarray, np.ndarray]


def strassen(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The matrix product of int64 matrices, by seven products of halves instead of eight.

    Odd sides get a row or column of zeros. Sums of halves may wrap around; the result
    is exact wherever it fits 64 bits.
    """
    (m, k), n = a.shape, b.shape[1]
    if min(m, k, n) <= LEAF:
        return a @ b
    if m % 2 or k % 2 or n % 2:
        return strassen(np.pad(a, ((0, m % 2), (0, k % 2))), np.pad(b, ((0, k % 2), (0, n % 2))))[:m, :n]
    a11, a12, a21, a22 = a[: m // 2, : k // 2], a[: m // 2, k // 2 :], a[m // 2 :, : k // 2], a[m // 2 :, k // 2 :]
    b11, b12, b21, b22 = b[: k // 2, : n // 2], b[: k // 2, n // 2 :], b[k // 2 :, : n // 2], b[k // 2 :, n // 2 :]
    diagonal = strassen(a11 + a22, b11 + b22)
    low, right = strassen(a21 + a22, b11), strassen(a11, b12 - b22)
    left, high = strassen(a22, b21 - b11), strassen(a11 + a12, b22)
    rows, columns = strassen(a21 - a11, b11 + b12), strassen(a12 - a22, b21 + b22)
    return np.block([[diagonal + left - high + columns, right + high], [low + left, diagonal - low + right + rows]])


def _first(scores: np.ndarray, ids: np.ndarray, fits: np.ndarray, k: int) -> Heaps:
    """Heaps of the first ``k`` places of each row that fit."""
    place = np.cumsum(fits, axis=1)
    row, column = np.nonzero(fits & (place <= k))
    heap = np.zeros((len(fits), k), np.int64), np.zeros((len(fits), k), np.int64), np.zeros((len(fits), k), bool)
    at = row, place[row, column] - 1
    heap[0][at], heap[1][at], heap[2][at] = scores[row, column], ids[row, column], True
    return heap


def merged(one: Heaps, other: Heaps) -> Heaps:
    """The best places of two sets of heaps: high scores first, ties by smaller id."""
    scores, ids, taken = (np.concatenate(x, axis=1) for x in zip(one, other, strict=True))
    order = np.lexsort((ids, ~scores, ~taken), axis=1)[:, : one[0].shape[1]]
    return tuple(np.take_along_axis(x, order, axis=1) for x in (scores, ids, taken))


def _matrix(vectors: pa.Array) -> np.ndarray:
    """One row per vector, short ones filled up with zeros."""
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(vectors), lengths.max(initial=0)), np.int64)
    out[np.arange(out.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return out


def _wide(matrix: np.ndarray, width: int) -> np.ndarray:
    return np.pad(matrix, ((0, 0), (0, width - matrix.shape[1])))


def _tiles(batches: Iterator[pa.RecordBatch], search: Callable) -> Iterator[pa.RecordBatch]:
    """Keeps the rows of one part and answers the anchors that follow them, ``ANCHORS`` at a time."""
    kept, rows = [], None
    for batch in batches:
        asks = batch.column("asks").to_numpy(zero_copy_only=False)
        kept.append(batch.filter(pa.array(~asks)))
        anchors = batch.filter(pa.array(asks))
        if not len(anchors):
            continue
        if rows is None:
            table = pa.Table.from_batches(kept).combine_chunks()
            ids = table["id"].to_numpy()
            one = np.flatnonzero(np.concatenate([[True], ids[1:] != ids[:-1]])[: len(ids)])
            table = table.take(pa.array(one)).combine_chunks()
            vectors = _matrix(table["vector"].chunk(0)) if len(one) else np.zeros((0, 0), np.int64)
            rows, kept = (ids[one], table["label"].to_numpy(), vectors), []
        for start in range(0, len(anchors), ANCHORS):
            yield search(anchors.slice(start, ANCHORS), *rows)


def _heaps(anchors: pa.RecordBatch, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, shape: tuple[int, int], fits: Callable) -> list[Heaps]:
    """``shape[0]`` heaps of ``shape[1]`` places per anchor over all tiles of the part.

    ``fits(n, scores, same_label, other_row)`` says which places may enter the n-th heap.
    """
    asked = _matrix(anchors.column("vector"))
    width = max(asked.shape[1], vectors.shape[1])
    asked, vectors = _wide(asked, width), _wide(vectors, width)
    own, label = anchors.column("id").to_numpy()[:, None], anchors.column("label").to_numpy()[:, None]
    heaps = [_first(*np.zeros((2, len(asked), 0), np.int64), np.zeros((len(asked), 0), bool), shape[1])] * shape[0]
    for start in range(0, len(ids), ROWS):
        tile = slice(start, start + ROWS)
        scores = strassen(asked, vectors[tile].T)
        order = np.argsort(~scores, axis=1, kind="stable")  # ids ascend, so ties stay in their order
        scores, some = np.take_along_axis(scores, order, axis=1), ids[tile][order]
        same, other = labels[tile][order] == label, some != own
        heaps = [merged(heap, _first(scores, some, fits(n, scores, same, other), shape[1])) for n, heap in enumerate(heaps)]
    return heaps


def _search(rows: DataFrame, anchors: DataFrame, parts: int, search: Callable, schema: str) -> DataFrame:
    part = F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int")
    dealt = rows.select(part.alias("part"), F.lit(False).alias("asks"), "*")
    asked = anchors.select(F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"), F.lit(True).alias("asks"), "*")
    both = dealt.unionByName(asked, allowMissingColumns=True).repartitionById(parts, F.col("part"))
    return both.sortWithinPartitions("asks", "id", "label", "vector").mapInArrow(lambda batches: _tiles(batches, search), schema)


def _best(found: DataFrame, of: list[str], score: str, other: str, k: int) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy(*of).orderBy(F.desc(score), other))
    return found.withColumn("rank", rank).where(F.col("rank") <= k)


def hard_negatives(
    points: DataFrame, anchor: Column, positives: int = 5, negatives: int = 5, window: tuple[int, int] = (80, 100)
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``points`` has ``id``, ``label`` and ``vector``, an array of whole numbers; ``anchor``
    is a condition on ``id`` and ``label``. A row's score is its inner product with the
    anchor. The positives of an anchor are the best other rows of its label; the negatives
    of a positive are the best rows of other labels whose score lies between the percentages
    ``window`` of the positive's, ends included. High scores come first, ties by smaller id.

    Rows with a null id, label, vector or component take no part, nor do vectors whose sum
    of squares reaches 2**62, as scores might not fit a long. Short vectors count as filled
    up with zeros. Of rows that share an id, the one with the smallest label and vector counts.
    """
    fine = F.forall("vector", lambda x: x.isNotNull()) & F.col("id").isNotNull() & F.col("label").isNotNull()
    rows = points.select(F.col("id").cast("long").alias("id"), F.col("label").cast("long").alias("label"), F.col("vector").cast("array<long>").alias("vector"))
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    rows = stored(rows.where(fine & (square < float(1 << 62))), "points")
    parts = max(1, -(-rows.count() // PART))
    anchors = rows.where(anchor).groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.*")
    low, high = window

    def closest(asked: pa.RecordBatch, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> pa.RecordBatch:
        (scores, found, taken), = _heaps(asked, ids, labels, vectors, (1, positives), lambda _, scores, same, other: same & other)
        at = np.nonzero(taken)
        columns = asked.column("id").to_numpy()[at[0]], found[at], scores[at]
        return pa.RecordBatch.from_arrays([*map(pa.array, columns)], ["anchor_id", "positive_id", "positive_score"])

    def below(asked: pa.RecordBatch, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> pa.RecordBatch:
        many = asked.column("positives").value_lengths().to_numpy()
        known = np.arange(positives) < many[:, None]
        positive, limit = (np.zeros(known.shape, np.int64) for _ in range(2))
        flat = asked.column("positives").flatten()
        positive[known], limit[known] = flat.field("positive_id").to_numpy(), flat.field("positive_score").to_numpy()
        whole, rest = np.divmod(limit, 100)  # of a percentage of a score, without a product that may not fit
        least, most = low * whole - (-low * rest // 100), high * whole + high * rest // 100

        def fits(n: int, scores: np.ndarray, same: np.ndarray, other: np.ndarray) -> np.ndarray:
            return ~same & known[:, n : n + 1] & (scores >= least[:, n : n + 1]) & (scores <= most[:, n : n + 1])

        out = []
        for n, (scores, found, taken) in enumerate(_heaps(asked, ids, labels, vectors, (positives, negatives), fits)):
            at = np.nonzero(taken)
            out.append((asked.column("id").to_numpy()[at[0]], positive[at[0], n], limit[at[0], n], found[at], scores[at]))
        columns = [pa.array(np.concatenate(x)) for x in zip(*out, strict=True)]
        return pa.RecordBatch.from_arrays(columns, ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"])

    found = _search(rows, anchors, parts, closest, "anchor_id long, positive_id long, positive_score long")
    best = _best(found, ["anchor_id"], "positive_score", "positive_id", positives)
    asked = stored(
        best.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives")).join(anchors, "id"),
        "positives",
    )
    found = _search(rows, asked, parts, below, "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    return _best(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
