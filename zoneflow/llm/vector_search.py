"""Exact top-k inner products over integer vectors, by MaxScore.

Every dimension is a query term, and a shard of vectors stored by dimension
holds its postings. The least and greatest value of each posting list bound
what a term can add to any score. Terms whose bounds cannot lift a vector into
the current top k by themselves are non-essential: scores are summed over the
essential terms first, and the others are probed only for vectors that can
still compete. Each task keeps its own top k, and the shards' results are merged.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_SHARD = 4096
_QUERY_BYTES = 64_000_000
_PROBES = 8


def _integers(vectors: pa.Array, width: int) -> np.ndarray:
    """One row per vector; missing trailing components are 0."""
    lengths = np.diff(vectors.offsets.to_numpy())
    values = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * 1024)
    if len(lengths) and (lengths == width).all():
        return values.reshape(-1, width)
    rows = np.zeros((len(lengths), max(width, int(lengths.max(initial=0)))))
    rows[np.arange(rows.shape[1]) < lengths[:, None]] = values
    return rows[:, :width]


def _exact(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Both arrays as doubles if all inner products fit, else as Python integers."""
    if a.size and b.size and np.abs(a).max() * np.abs(b).max() * a.shape[-1] >= 2**53:
        return tuple(np.array([[int(x) for x in row] for row in m], object).reshape(m.shape) for m in (a, b))
    return a, b


def _competitive(postings: np.ndarray, low: np.ndarray, high: np.ndarray, query: np.ndarray, least) -> tuple[np.ndarray, np.ndarray]:
    """Positions and full scores of the shard's vectors that reach ``least``."""
    most, fewest = np.maximum(query * low, query * high), np.minimum(query * low, query * high)
    order = np.argsort(-(most - fewest).astype(np.float64), kind="stable")
    most, fewest = most[order], fewest[order]
    rest = np.append(np.cumsum(most[::-1])[::-1], 0)
    if least is None:
        return np.arange(postings.shape[1]), query @ postings
    reach = np.append(0, np.cumsum(fewest)) + rest
    essential = int(np.argmax(reach < least)) if (reach < least).any() else len(order)
    scores = query[order[:essential]] @ postings[order[:essential]] if essential else np.zeros(postings.shape[1])
    alive = np.flatnonzero(scores + rest[essential] >= least)
    scores = scores[alive]
    for at in range(essential, len(order), _PROBES):
        if not len(alive):
            break
        terms = order[at : at + _PROBES]
        scores = scores + query[terms] @ postings[np.ix_(terms, alive)]
        kept = scores + rest[min(at + _PROBES, len(order))] >= least
        alive, scores = alive[kept], scores[kept]
    return alive, scores


def _search_shards(batches, ids: list[int], queries: np.ndarray, k: int):
    """The best ``k`` vectors of one task for every query."""
    best: list[list[tuple[int, int]]] = [[] for _ in ids]
    for batch in batches:
        keys = batch.column("vec_id").to_numpy(zero_copy_only=False)
        for start in range(0, len(keys), _SHARD):
            own = keys[start : start + _SHARD]
            vectors, asked = _exact(_integers(batch.column("embedding").slice(start, _SHARD), queries.shape[1]), queries)
            postings = np.ascontiguousarray(vectors.T)
            low, high = postings.min(1), postings.max(1)
            for at, query in enumerate(asked):
                least = best[at][-1][0] if len(best[at]) == k else None
                alive, scores = _competitive(postings, low, high, query, None if least is None else -least)
                if len(alive) > 4 * k:
                    cut = np.sort(scores)[-k - 1]
                    alive, scores = alive[scores >= cut], scores[scores >= cut]
                new = [(-int(score), int(own[i])) for i, score in zip(alive, scores, strict=True) if own[i] != ids[at]]
                best[at] = sorted(best[at] + new)[:k]
    return [(ids[at], vec_id, -score) for at, found in enumerate(best) for score, vec_id in found]


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` vectors with the highest integer inner product for every query.

    Both frames have ``vec_id`` and ``embedding``; each component ``x`` counts as
    ``floor(1024 * x)``, and missing trailing components as 0. A vector is no
    candidate for a query of the same ``vec_id``; ties go to the smaller one.
    Vectors that are null or hold null or non-finite components take no part.
    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``.

    Queries go to all tasks in blocks of at most 64 MB, one pass over the
    vectors per block; vectors never move.
    """
    sound = "vec_id is not null and embedding is not null and not exists(embedding, x -> x is null or isnan(x) or abs(x) = double('infinity'))"
    vectors, queries = (df.select("vec_id", "embedding").where(sound) for df in (vectors, queries))
    count, width = queries.agg(F.count("*"), F.max(F.size("embedding"))).first()
    blocks = 1 + count * (width or 0) * 8 // _QUERY_BYTES
    results = []
    for block in range(blocks):
        table = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).toArrow().combine_chunks()
        rows = table.column("embedding").combine_chunks() if table.num_rows else pa.array([], pa.list_(pa.float32()))
        shared = vectors.sparkSession.sparkContext.broadcast((table.column("vec_id").to_pylist(), _integers(rows, width or 0)))

        def search(batches, shared=shared):
            found = _search_shards(batches, *shared.value, k)
            for start in range(0, len(found), 10_000):
                columns = zip(*found[start : start + 10_000], strict=True)
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["query_id", "vec_id", "score"])

        results.append(vectors.mapInArrow(search, "query_id bigint, vec_id bigint, score bigint"))
    merged = reduce(DataFrame.unionByName, results)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return merged.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark, tables_dir: str) -> DataFrame:
    """Ten best matches among all embeddings for every hundredth of them."""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    return top_inner_products(vectors, vectors.where(F.col("vec_id") % 100 == 0))
