"""Nearest neighbours by beam search on robust-pruned graphs, one graph per shard.

Equal vectors are one point. Points are dealt over shards of bounded size by a
hash. In each shard greedy searches propose neighbours for every point, and
pruning keeps a proposal only while no kept neighbour is much closer to it than
the point is, so edges stay few and point in different directions. Queries come
in blocks, every block searches every shard, and the best results are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from payguard.llm.tables import stored

#: Points in a shard, edges of a point, width of a search, and how much closer a kept neighbour must be.
SHARD, EDGES, BEAM, RELAXED = 10_000, 32, 64, 1.2
#: Queries in a block.
BLOCK = 1000


def _search(points: np.ndarray, graph: np.ndarray, queries: np.ndarray, beam: int) -> np.ndarray:
    """The ``beam`` closest points that a greedy search finds for each query, closest first (-1: none)."""
    n, q = len(points), np.arange(len(queries))[:, None]
    entries = np.unique(np.linspace(0, n - 1, 8).astype(int))
    best = np.full((len(queries), beam), -1)
    near = np.full((len(queries), beam), -np.inf)
    best[:, : len(entries)], near[:, : len(entries)] = entries, queries @ points[entries].T
    seen, done = np.zeros((len(queries), n + 1), bool), np.zeros((len(queries), beam), bool)
    seen[:, entries], seen[:, n] = True, True
    while True:
        score = np.where(done | (best < 0), -np.inf, near)
        pick = np.argpartition(-score, 3, axis=1)[:, :4]
        open_ = score[q, pick] > -np.inf
        if not open_.any():
            order = np.argsort(-near, axis=1, kind="stable")
            return best[q, order]
        done[q, pick] = True
        found = np.where(open_[:, :, None], graph[best[q, pick]], n).reshape(len(queries), -1)
        found.sort(axis=1)
        found[:, 1:][found[:, 1:] == found[:, :-1]] = n
        fresh = ~seen[q, found]
        seen[q, found] = True
        rows, columns = np.nonzero(fresh)
        close = np.full(found.shape, -np.inf)
        close[rows, columns] = np.einsum("ij,ij->i", queries[rows], points[found[rows, columns]])
        best, near, done = (np.concatenate(x, axis=1) for x in ((best, np.where(fresh, found, -1)), (near, close), (done, ~fresh)))
        keep = np.argpartition(-near, beam - 1, axis=1)[:, :beam]
        best, near, done = best[q, keep], near[q, keep], done[q, keep]


def _pruned(points: np.ndarray, of: np.ndarray, proposed: np.ndarray) -> np.ndarray:
    """Up to ``EDGES`` diverse neighbours for each point ``of`` from rows of proposals (-1: none)."""
    n, rows = len(points), np.arange(len(of))
    ok = (proposed >= 0) & (proposed < n) & (proposed != of[:, None])
    vectors = points[np.where(ok, proposed, 0)]
    away = np.where(ok, 2 - 2 * np.einsum("ijk,ik->ij", vectors, points[of]), np.inf)
    kept = np.full((len(of), EDGES), n)
    for k in range(EDGES):
        first = away.argmin(axis=1)
        some = np.isfinite(away[rows, first])
        if not some.any():
            break
        kept[some, k] = proposed[rows, first][some]
        between = 2 - 2 * np.einsum("ijk,ik->ij", vectors, vectors[rows, first])
        away[(RELAXED**2 * between <= away) | (np.arange(away.shape[1]) == first[:, None])] = np.inf
    return kept


def build_graph(points: np.ndarray, seed: int = 0) -> np.ndarray:
    """Edges of every point, padded with ``len(points)``; ``points`` have length 1."""
    n = len(points)
    random = np.random.default_rng(seed)
    graph = random.integers(0, n, (n, EDGES))
    for part in np.array_split(random.permutation(n), -(-n // 500)):
        found = _search(points, graph, points[part], min(BEAM, max(8, n)))
        graph[part] = _pruned(points, part, np.concatenate([found, graph[part]], axis=1))
        ends, starts = graph[part].ravel(), np.repeat(part, EDGES)
        starts, ends = starts[ends < n], ends[ends < n]
        order = np.argsort(ends, kind="stable")
        starts, ends = starts[order], ends[order]
        targets, first, count = np.unique(ends, return_index=True, return_counts=True)
        for width in (EDGES, int(count.max(initial=0))):  # most points gain few edges, some gain many
            now = (count <= width) & (count > (0 if width == EDGES else EDGES))
            if now.any():
                back = np.full((now.sum(), width), -1)
                row = np.repeat(np.arange(now.sum()), count[now])
                place = np.arange(len(row)) - np.repeat(np.cumsum(count[now]) - count[now], count[now])
                back[row, place] = starts[np.repeat(first[now], count[now]) + place]
                graph[targets[now]] = _pruned(points, targets[now], np.concatenate([graph[targets[now]], back], axis=1))
    return graph


def _unit(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return (scaled / np.linalg.norm(scaled, axis=1, keepdims=True)).astype(np.float32)


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """``query_id, rank, id, score``: the ``k`` largest cosines found for each query, itself left out.

    Cosines are computed again in double precision on the original vectors; ties
    go to the smaller id. Vectors that are null or zero or hold a null or
    non-finite component take no part. All vectors must have one length.
    """

    def usable(df: DataFrame) -> DataFrame:
        rows = df.select(F.col(id_column).alias("id"), F.col(vector_column).cast("array<double>").alias("vector"))
        fine = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return rows.where(fine & F.exists("vector", lambda x: x != 0) & F.col("id").isNotNull())

    def smallest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:  # a vector that most rows share keeps k + 1 ids of every batch
            batch = batch.assign(key=[v.tobytes() for v in batch["vector"]]).sort_values("id")
            yield batch[batch.groupby("key").cumcount() <= k][["id", "vector"]]

    points = usable(vectors)
    few = points.mapInPandas(smallest, points.schema).groupBy("vector").agg(F.slice(F.array_sort(F.collect_list("id")), 1, k + 1).alias("ids"))
    few = stored(few, "points")
    shards = max(1, -(-few.count() // SHARD))
    blocks = max(1, -(-queries.count() // BLOCK))

    def index(group: pd.DataFrame) -> pd.DataFrame:
        vectors = np.stack(group["vector"])
        graph = build_graph(_unit(vectors)).astype(np.int32)
        return pd.DataFrame({"shard": [group["shard"][0]], "points": [vectors.tobytes()], "graph": [graph.tobytes()], "ids": [group["ids"].tolist()]})

    def search(group: pd.DataFrame) -> pd.DataFrame:
        asked, ids = np.stack(group["vector"][0]), group["ids"][0]
        points = np.frombuffer(group["points"][0]).reshape(len(ids), -1)
        graph = np.frombuffer(group["graph"][0], np.int32).reshape(len(ids), -1)
        found = _search(_unit(points), graph, _unit(asked), BEAM)[:, : k + 1]
        rows = [(q, p) for q, row in enumerate(found) for p in row if p >= 0]
        left, right = (np.array(x, int) for x in zip(*rows, strict=True))
        norms = [np.sqrt(np.einsum("ij,ij->i", v, v)) for v in (asked, points)]
        score = np.einsum("ij,ij->i", asked[left], points[right]) / (norms[0][left] * norms[1][right])
        out = [(group["id"][0][q], i, s) for q, p, s in zip(left, right, score, strict=True) for i in ids[p] if i != group["id"][0][q]]
        best = pd.DataFrame(out, columns=["query_id", "id", "score"]).sort_values(["query_id", "score", "id"], ascending=[True, False, True])
        return best[best.groupby("query_id").cumcount() < k]

    dealt = few.select(F.pmod(F.xxhash64("vector"), F.lit(shards)).alias("shard"), "vector", "ids")
    graphs = stored(dealt.groupBy("shard").applyInPandas(index, "shard long, points binary, graph binary, ids array<array<long>>"), "graphs")
    asked = usable(queries).groupBy(F.pmod(F.xxhash64("id"), F.lit(blocks)).alias("block")).agg(
        F.collect_list("id").alias("id"), F.collect_list("vector").alias("vector")
    )
    # Every block goes to every shard: few queries look small enough to broadcast, but their copies outgrow the driver.
    copies = asked.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))).hint("merge")
    pairs = copies.join(graphs, "shard")
    found = pairs.groupBy("shard", "block").applyInPandas(search, "query_id long, id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
