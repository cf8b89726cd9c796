"""Groups of documents whose word n-gram sets have a high Jaccard similarity.

Exact set-similarity join with prefix filters under several global token
orders. Two sets as similar as asked must share a token among the first few of
each set, whatever the order of all tokens is. The first order puts rare tokens
first and yields the candidates; two pseudo-random orders are checked next, and
only pairs that share a prefix token under all three are verified on the whole
sets.

Large groups of near copies are not expanded into all pairs. Each shared token
first links its documents to one hub, the cleanest of them; links found there
are contracted, and only pairs that are still in different components are
compared afterwards. No link between components is lost.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zoneflow.llm.components import components
from zoneflow.llm.storage import in_small_batches, rows_with_ids, staged
from zoneflow.llm.words import mix, shingle_set

_PART = 1 << 16
_WIDEST = 1 << 26
_ORDERS = (0xD6E8FEB86659FD93, 0xA0761D6478BD642F)


def _prefix_length(count: int, percent: int) -> int:
    return count - -(-percent * count // 100) + 1


def _texts(batch: pa.RecordBatch, column: str = "text"):
    return (value.as_py() for value in batch.column(column))


def _rarity(docs: DataFrame, size: int) -> np.ndarray:
    """How common the shingles of each hash bucket are, as one byte per bucket.

    Every document is counted. The number of buckets follows the text, from 64
    thousand to 64 million, so the table that all tasks get has at most 64 MB.
    """
    characters = docs.select(F.sum(F.length("text"))).first()[0] or 0
    width = min(_WIDEST, max(_PART, 1 << (characters // 256).bit_length()))

    def count(batches):
        counts = np.zeros(width, np.uint32)
        for batch in batches:
            for text in _texts(batch):
                np.add.at(counts, shingle_set(text, size) & np.uint64(width - 1), 1)
        parts = [(k, counts[at : at + _PART]) for k, at in enumerate(range(0, width, _PART))]
        parts = [(k, part) for k, part in parts if part.any()]
        for k, part in parts:
            yield pa.RecordBatch.from_pydict({"part": pa.array([k], pa.int32()), "counts": pa.array([part.tobytes()], pa.binary())})

    def add(batches):
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for k, part in zip(batch.column("part").to_pylist(), batch.column("counts"), strict=True):
                sums[k] = sums.get(k, 0) + np.frombuffer(part.as_py(), np.uint32).astype(np.uint64)
        for k, total in sums.items():
            level = np.minimum(255, 6 * np.log2(1 + total.astype(np.float64))).astype(np.uint8)
            yield pa.RecordBatch.from_pydict({"part": pa.array([k], pa.int32()), "counts": pa.array([level.tobytes()], pa.binary())})

    schema = "part int, counts binary"
    levels = docs.select("text").mapInArrow(count, schema).repartition("part").mapInArrow(add, schema)
    table = np.zeros(width, np.uint8)
    for k, part in levels.collect():
        table[k * _PART : (k + 1) * _PART] = np.frombuffer(part, np.uint8)
    return table


def _prefixes(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Per document: set size, a 128-bit key of the set, and its rarest shingles in order."""
    levels = docs.sparkSession.sparkContext.broadcast(_rarity(docs, size))

    def describe(batches):
        table = levels.value
        for batch in batches:
            counts, keys, others, leads = [], [], [], []
            for text in _texts(batch):
                tokens = shingle_set(text, size)
                counts.append(len(tokens))
                keys.append(int(mix(tokens).sum(dtype=np.uint64).astype(np.int64)))
                others.append(int(mix(tokens ^ np.uint64(_ORDERS[0])).sum(dtype=np.uint64).astype(np.int64)))
                if len(tokens):
                    length = _prefix_length(len(tokens), percent)
                    level = table[tokens & np.uint64(len(table) - 1)]
                    near = np.flatnonzero(level <= np.partition(level, length - 1)[length - 1])
                    tokens = tokens[near[np.argsort(level[near], kind="stable")[:length]]]
                leads.append(tokens.view(np.int64))
            offsets = np.concatenate(([0], np.cumsum([len(lead) for lead in leads])))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(counts, pa.int64()),
                    pa.array(keys, pa.int64()),
                    pa.array(others, pa.int64()),
                    pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate(leads) if leads else [], pa.int64())),
                ],
                ["doc_id", "n_shingles", "key", "other_key", "lead"],
            )

    return docs.select("doc_id", "text").mapInArrow(
        describe, "doc_id bigint, n_shingles bigint, key bigint, other_key bigint, lead array<bigint>"
    )


def _sets(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Whole shingle sets, with their prefixes under the two pseudo-random orders."""

    def describe(batches):
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), _texts(batch), strict=True):
                tokens = shingle_set(text, size)
                row = {"node": pa.array([doc_id], pa.int64()), "tokens": pa.array([tokens.view(np.int64)], pa.list_(pa.int64()))}
                length = _prefix_length(len(tokens), percent)
                for k, order in enumerate(_ORDERS):
                    ranks = np.sort(mix(tokens ^ np.uint64(order)))[:length]
                    row[f"lead_{k}"] = pa.array([ranks.view(np.int64)], pa.list_(pa.int64()))
                yield pa.RecordBatch.from_pydict(row)

    schema = "node bigint, tokens array<bigint>, lead_0 array<bigint>, lead_1 array<bigint>"
    return docs.select("doc_id", "text").mapInArrow(describe, schema)


def _reachable(percent: int) -> Column:
    """Whether two sets can be similar enough if this is the first token they share.

    ``a_at`` tokens of one set and ``b_at`` of the other come earlier in the
    order and are not shared, which bounds the intersection.
    """
    shared = F.least(F.col("a_size") - F.col("a_at"), F.col("b_size") - F.col("b_at"))
    return (100 + percent) * shared >= percent * (F.col("a_size") + F.col("b_size"))


def _similar(docs: DataFrame, pairs: DataFrame, size: int, percent: int) -> DataFrame:
    """The candidate pairs that pass the other orders' filters and then the exact test."""
    pairs = staged(pairs.distinct(), "pairs")
    ids = staged(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "ids")
    sets = staged(_sets(rows_with_ids(docs, ids, "doc_id"), size, percent), "sets")
    if sets.count() > ids.count():
        sets = sets.dropDuplicates(["node"])

    def with_sets(pairs: DataFrame, *columns: str) -> DataFrame:
        for side in "ab":
            own = sets.select(F.col("node").alias(side), *(F.col(c).alias(f"{side}_{c}") for c in columns))
            pairs = pairs.join(own, side)
        return pairs

    leads = with_sets(pairs, "lead_0", "lead_1")
    pairs = leads.where(F.arrays_overlap("a_lead_0", "b_lead_0") & F.arrays_overlap("a_lead_1", "b_lead_1")).select("a", "b")
    common = F.size(F.array_intersect("a_tokens", "b_tokens"))
    sizes = F.size("a_tokens") + F.size("b_tokens")
    return with_sets(staged(pairs, "filtered"), "tokens").where((100 + percent) * common >= percent * sizes).select("a", "b")


def similarity_groups(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """The group of similar documents that each document belongs to.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. A
    document's set holds its distinct runs of ``size`` words, or the whole
    sequence if it has fewer. Two documents are linked when the intersection of
    their sets is at least ``percent`` hundredths of the union, and
    ``component_id`` is the smallest ``doc_id`` reachable over links. Null,
    empty and blank texts have an empty set and stay alone. Every input row
    gives one row; rows without a ``doc_id`` come back with their group.
    Returns ``doc_id``, ``n_shingles`` and ``component_id``.
    """
    docs = in_small_batches(docs)
    described = staged(_prefixes(docs, size, percent), "prefixes")
    filled = described.where("n_shingles > 0")
    classes = staged(filled.groupBy("key", "other_key").agg(F.min("doc_id").alias("node")), "classes")
    nodes = described.join(classes.select(F.col("node").alias("doc_id")), "doc_id", "left_semi").where("n_shingles > 0")
    postings = nodes.select(
        F.col("doc_id").alias("node"), F.col("n_shingles").alias("size"), F.posexplode("lead").alias("at", "token")
    )
    hubs = postings.groupBy("token").agg(F.min(F.struct("at", "size", "node")).alias("hub"), F.count("*").alias("n"))
    shared = staged(postings.join(hubs.where("n > 1").drop("n"), "token"), "shared")

    to_hub = shared.selectExpr(
        "node a", "size a_size", "at a_at", "hub.node b", "hub.size b_size", "hub.at b_at"
    ).where((F.col("a") != F.col("b")) & _reachable(percent))
    links = staged(_similar(docs, to_hub.select("a", "b"), size, percent), "links")
    grouped = staged(components(links), "groups")

    labelled = shared.drop("hub").join(grouped, "node", "left").withColumn("component", F.coalesce("component", "node"))
    mixed = labelled.groupBy("token").agg(F.min("component").alias("least"), F.max("component").alias("most"))
    labelled = staged(labelled.join(mixed.where("least < most").select("token"), "token"), "mixed")
    left, right = (labelled.select("token", *(F.col(c).alias(f"{side}_{c}") for c in ("node", "size", "at", "component"))) for side in "ab")
    apart = left.join(right, "token").where((F.col("a_component") < F.col("b_component")) & _reachable(percent))
    more = _similar(docs, apart.select(F.col("a_node").alias("a"), F.col("b_node").alias("b")), size, percent)
    grouped = components(links.unionByName(more))

    classes = classes.join(grouped, "node", "left").select("key", "other_key", F.coalesce("component", "node").alias("component_id"))
    return described.join(classes, ["key", "other_key"], "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id")
    )


def groups_of_similar_documents(spark, tables_dir: str) -> DataFrame:
    """Similarity groups of all documents: 3-word shingles, Jaccard of at least 0.9."""
    return similarity_groups(spark.read.parquet(f"{tables_dir}/documents.parquet"), size=3, percent=90)
