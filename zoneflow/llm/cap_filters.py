"""Near-duplicate embeddings by spherical-cap filters.

A filter is a direction; it takes every vector that points close enough to it.
Directions come from a random product code: the rotated space is cut in two
blocks with a list of code words each, and every pair of words is a filter. So
a hundred thousand filters need a few hundred inner products, and a vector's
filters are decoded block by block, dropping partial sums that can't reach the
threshold any more. Several codes with rotations of their own are used. Vectors that share a filter are compared exactly.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zoneflow.llm.components import components
from zoneflow.llm.storage import staged
from zoneflow.llm.vectors import is_finite, matrix

_BLOCKS = 2
_CODES = 16
_FILTERS_PER_VECTOR = 16
_MISSED = 0.01
# Narrower vectors are widened with zeros: below it, random directions repeat.
_NARROWEST = 8
_SAMPLE = 1000
_ROWS = 512
_COMPARED = 2048


@dataclass(frozen=True)
class CapFilters:
    """Random product codes with one threshold for all of their directions."""

    rotations: list[np.ndarray]
    words: list[list[np.ndarray]]
    threshold: float

    def decode(self, units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Every filter that each unit vector exceeds, as row numbers and filter ids, in order."""
        rows, filters, first = [], [], 0
        for rotation, words in zip(self.rotations, self.words, strict=True):
            for start in range(0, len(units), _ROWS):
                found = self._exceeded(units[start : start + _ROWS] @ rotation, words)
                rows.append(found[0] + start)
                filters.append(found[1] + first)
            first += int(np.prod([len(own) for own in words]))
        rows, filters = np.concatenate(rows or [np.empty(0, np.int64)]), np.concatenate(filters or [np.empty(0, np.int64)])
        order = np.lexsort((filters, rows))
        return rows[order], filters[order]

    def _exceeded(self, rotated: np.ndarray, words: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        edges = np.cumsum([own.shape[1] for own in words])[:-1]
        scores = [part @ own.T for part, own in zip(np.split(rotated, edges, axis=1), words, strict=True)]
        rest = [np.zeros(len(rotated))]
        for score in scores[:0:-1]:
            rest.append(rest[-1] + score.max(1))
        rows, filters, sums = np.arange(len(rotated)), np.zeros(len(rotated), np.int64), np.zeros(len(rotated))
        for score, reachable in zip(scores, reversed(rest), strict=True):
            total = sums[:, None] + score[rows]
            kept, word = np.nonzero(total + reachable[rows][:, None] >= self.threshold)
            rows, filters, sums = rows[kept], filters[kept] * score.shape[1] + word, total[kept, word]
        return rows, filters


def cap_filters(width: int, count: int, similarity: float) -> CapFilters:
    """Filters for ``count`` vectors that find pairs of a cosine of at least ``similarity``.

    The number of filters grows with that of vectors, so that unrelated vectors
    rarely meet. The threshold is lowered until random pairs exactly as similar
    as asked share a filter in 99 of 100 cases; the rotation makes any
    real pair as good as a random one.
    """
    random = np.random.default_rng(11)
    size = max(4, round((_FILTERS_PER_VECTOR * max(count, 100) / _CODES) ** (1 / _BLOCKS)))
    widths = [len(part) for part in np.array_split(np.arange(width), _BLOCKS)]
    rotations = [np.linalg.qr(random.standard_normal((width, width)))[0] for _ in range(_CODES)]
    words = [[random.standard_normal((size, own)) for own in widths] for _ in range(_CODES)]
    words = [[own / np.linalg.norm(own, axis=1, keepdims=True) / np.sqrt(_BLOCKS) for own in code] for code in words]
    one, other = random.standard_normal((2, _SAMPLE, width))
    one /= np.linalg.norm(one, axis=1, keepdims=True)
    other -= (other * one).sum(1, keepdims=True) * one
    other /= np.maximum(np.linalg.norm(other, axis=1, keepdims=True), 1e-300)
    other = similarity * one + np.sqrt(1 - similarity**2) * other
    threshold = 1.0
    while True:
        found = CapFilters(rotations, words, threshold)
        left, right = (rows * _CODES * size**_BLOCKS + filters for rows, filters in map(found.decode, (one, other)))
        shared = np.intersect1d(left, right) // (_CODES * size**_BLOCKS)
        if len(np.unique(shared)) >= (1 - _MISSED) * _SAMPLE:
            return found
        threshold -= 0.01


def _linked(units: np.ndarray, nodes: np.ndarray, sizes: np.ndarray, parts: np.ndarray, filters: pa.Array, own: int, similarity: float):
    """Links within one filter: how many vectors each row links to, and the smallest node linked with it.

    A pair is counted under the smallest filter that both have, so it counts once.
    """
    close = units @ units.T >= similarity
    if parts.min() != parts.max():
        close &= parts[:, None] != parts[None, :]
    np.fill_diagonal(close, False)
    busy = np.flatnonzero(close.any(1))
    if not len(busy):
        return None
    close = close[np.ix_(busy, busy)]
    held = filters.take(pa.array(busy))
    values, rows = held.flatten().to_numpy(), np.repeat(np.arange(len(busy)), np.diff(held.offsets.to_numpy()))
    earlier = values < own
    marks = np.zeros((len(busy), len(np.unique(values[earlier]))), np.float32)
    marks[rows[earlier], np.unique(values[earlier], return_inverse=True)[1]] = 1
    counted = close & (marks @ marks.T == 0)
    roots = nodes[busy]
    while True:
        lower = np.minimum(roots, np.where(close, roots[None, :], np.iinfo(np.int64).max).min(1))
        if (lower == roots).all():
            return nodes[busy], counted @ sizes[busy], roots
        roots = lower


def _compare_sharing(similarity: float):
    """Compares the vectors of each filter in a partition sorted by filter."""

    def compare(table: pa.Table, width: int):
        units = matrix(table.column("embedding").combine_chunks(), width)
        units /= np.linalg.norm(units, axis=1, keepdims=True)
        nodes, sizes, parts = (table.column(c).to_numpy() for c in ("node", "copies", "part"))
        filters, own = table.column("filters").combine_chunks(), table.column("filter").to_numpy()
        marks = [table.column(c).to_numpy() for c in ("filter", "label", "low", "high")]
        changed = np.any([mark[1:] != mark[:-1] for mark in marks], axis=0)
        cuts = [0, *(np.flatnonzero(changed) + 1).tolist(), len(own)]
        found = []
        for low, high in zip(cuts, cuts[1:], strict=False):
            if high - low > 1:
                links = _linked(
                    units[low:high], nodes[low:high], sizes[low:high], parts[low:high], filters.slice(low, high - low), own[low], similarity
                )
                if links:
                    found.append(links)
        if found:
            columns = [pa.array(np.concatenate(c), pa.int64()) for c in zip(*found, strict=True)]
            yield pa.RecordBatch.from_arrays(columns, ["node", "n_links", "root"])

    def run(batches):
        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            marks = [batch.column(c).to_numpy() for c in ("filter", "label", "low", "high")]
            differs = np.flatnonzero(np.any([mark != mark[-1] for mark in marks], axis=0))
            last = int(differs[-1]) + 1 if len(differs) else 0
            same = waiting and all(waiting[-1].column(c)[-1] == batch.column(c)[0] for c in ("filter", "label", "low", "high"))
            if last or not same:
                table = pa.Table.from_batches([*waiting, batch.slice(0, last)])
                if table.num_rows:
                    yield from compare(table, _widest(table))
                waiting = []
            waiting.append(batch.slice(last))
        if waiting:
            table = pa.Table.from_batches(waiting)
            yield from compare(table, _widest(table))

    return run


def _widest(table: pa.Table) -> int:
    return max(int(np.diff(chunk.offsets.to_numpy()).max(initial=0)) for chunk in table.column("embedding").chunks)


def similar_vectors(vectors: DataFrame, similarity: float = 0.93) -> DataFrame:
    """Links between vectors of the same label with a cosine of at least ``similarity``.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``; other columns are
    ignored. Vectors link with nothing if they are null or zero, hold null or
    non-finite components, or have no label; missing trailing components are 0.
    At least 99 % of the pairs at the threshold are found, and nearly all closer
    ones; no pair below it is linked. Equal vectors are compared once. Returns
    one row per input row: ``vec_id``, ``n_links`` (other rows linked directly),
    ``component_id`` (the smallest ``vec_id`` reachable) and ``kept``, true for
    the row whose id that is. Rows that share a ``vec_id`` share their links;
    rows without one are linked with nothing and kept.
    """
    rows = vectors.select("vec_id", "embedding", "label").withColumns(
        {"key": F.xxhash64("label", "embedding"), "other_key": F.xxhash64(F.lit(1), "embedding", "label")}
    )
    usable = is_finite() & F.exists("embedding", lambda x: x != 0) & F.col("label").isNotNull() & F.col("vec_id").isNotNull()
    classes = rows.where(usable).groupBy("key", "other_key").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
    classes = staged(classes, "classes")
    count, width = classes.count(), max(_NARROWEST, rows.where(usable).agg(F.max(F.size("embedding"))).first()[0] or 0)
    nodes = rows.where(usable).join(classes.withColumnRenamed("node", "vec_id"), ["key", "other_key", "vec_id"])
    nodes = nodes.dropDuplicates(["key", "other_key"]).select(F.col("vec_id").alias("node"), "copies", "label", "embedding")
    caps = nodes.sparkSession.sparkContext.broadcast(cap_filters(width, count, similarity))

    def decode(batches):
        for batch in batches:
            units = matrix(batch.column("embedding"), width)
            units /= np.linalg.norm(units, axis=1, keepdims=True)
            at, filters = caps.value.decode(units)
            offsets = np.searchsorted(at, np.arange(len(units) + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(offsets, filters)], [*batch.schema.names, "filters"])

    filtered = staged(
        nodes.mapInArrow(decode, "node bigint, copies bigint, label " + vectors.schema["label"].dataType.simpleString() + ", embedding array<float>, filters array<bigint>"),
        "filtered",
    )
    postings = filtered.select("node", "label", F.explode("filters").alias("filter"))
    busy = postings.groupBy("label", "filter").agg(F.count("*").alias("n")).where("n > 1")
    parts = F.ceil(F.col("n") / _COMPARED).cast("int")
    part = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")
    placed = postings.join(busy.select("label", "filter", parts.alias("parts")), ["label", "filter"]).withColumn("part", part)
    placed = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    placed = placed.select("node", "filter", "part", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"))
    members = placed.join(filtered, "node").repartition("label", "filter", "low", "high")
    members = members.sortWithinPartitions("label", "filter", "low", "high")
    found = staged(members.mapInArrow(_compare_sharing(similarity), "node bigint, n_links bigint, root bigint"), "found")

    counts = found.groupBy("node").agg(F.sum("n_links").alias("others"))
    groups = components(found.select("node", "root"))
    classes = classes.join(counts, "node", "left").join(groups, "node", "left")
    linked = rows.withColumn("usable", usable).join(classes, ["key", "other_key"], "left")
    near = F.col("usable") & F.col("node").isNotNull()
    links = F.when(near, F.col("copies") - 1 + F.coalesce("others", F.lit(0))).otherwise(0)
    component = F.when(near, F.coalesce("component", "node")).otherwise(F.col("vec_id"))
    return linked.select("vec_id", links.alias("n_links"), component.alias("component_id")).withColumn(
        "kept", F.col("vec_id").eqNullSafe(F.col("component_id"))
    )


def near_duplicate_embeddings(spark, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings with the same label."""
    return similar_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
