"""Benchmark items that occur inside longer documents.

Size-partitioned containment search. Items of up to 16 word shingles are looked
up by shingles of their own: an item needs a certain share of its shingles, so
one of its few rarest must occur in the document, and none is missed.

Longer items are found by MinHash. They are grouped by their number of
shingles, each group up to twice the size of the one before. For each group, a document is read as overlapping windows of twice the
group's largest size, so an item that occurs in one place lies in one window
whole, and the Jaccard similarity of the two has a known lower bound. With 64
hash functions, an item and its window then share a MinHash value but for one
case in some hundred thousand. Every candidate is verified by exact containment
of the item's shingles in the whole document.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zoneflow.llm.storage import in_small_batches, staged
from zoneflow.llm.words import shingles, word_hashes

_HASHES = np.random.default_rng(64).integers(1, 1 << 63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SMALLEST = 16
_BLOCK_CHARACTERS = 16_000_000
_PREFILTER_BITS = 20


@dataclass
class SizeGroup:
    """Signatures of all items with up to ``size`` shingles: sorted values and whose they are.

    The values are shingles in the group of the smallest items, and MinHash values in the others.
    """

    size: int
    values: np.ndarray
    owners: np.ndarray
    present: np.ndarray

    def candidates(self, minima: np.ndarray) -> set[int]:
        """Items that share a value with some window; ``minima`` has a row of values per window."""
        flat = minima.ravel()
        flat = np.unique(flat[self.present[flat >> np.uint64(64 - _PREFILTER_BITS)]])
        first, last = (np.searchsorted(self.values, flat, side) for side in ("left", "right"))
        return {int(owner) for a, b in zip(first, last, strict=True) for owner in self.owners[a:b]}


def _size_group(size: int, members: list[int], signatures: list[np.ndarray]) -> SizeGroup:
    values = np.concatenate(signatures)
    order = np.argsort(values, kind="stable")
    present = np.zeros(1 << _PREFILTER_BITS, bool)
    present[values >> np.uint64(64 - _PREFILTER_BITS)] = True
    return SizeGroup(size, values[order], np.repeat(members, [len(s) for s in signatures])[order], present)


def _rarest(items: list[np.ndarray], percent: int) -> list[np.ndarray]:
    """Of each item, so many of the shingles that fewest items have that a document with ``percent`` hundredths of all has one."""
    distinct, counts = np.unique(np.concatenate(items), return_counts=True)
    found = []
    for item in items:
        order = np.argsort(counts[np.searchsorted(distinct, item)], kind="stable")
        found.append(item[order[: len(item) - max(1, -(-percent * len(item) // 100)) + 1]])
    return found


def _size_groups(items: list[np.ndarray], percent: int) -> list[SizeGroup]:
    groups: dict[int, list[int]] = {}
    for at, item in enumerate(items):
        groups.setdefault(max(_SMALLEST, 1 << (len(item) - 1).bit_length()), []).append(at)
    found = []
    for size, members in sorted(groups.items()):
        own = [items[at] for at in members]
        signatures = _rarest(own, percent) if size == _SMALLEST else [(item[:, None] * _HASHES).min(0) for item in own]
        found.append(_size_group(size, members, signatures))
    return found


def _block_minima(tokens: np.ndarray) -> np.ndarray:
    """MinHash values of each run of 16 shingles, one row per run."""
    rows = []
    for start in range(0, len(tokens), 1 << 14):
        piece = tokens[start : start + (1 << 14)]
        rows.append(np.stack([np.minimum.reduceat(piece * h, np.arange(0, len(piece), _SMALLEST)) for h in _HASHES], 1))
    return np.concatenate(rows)


def _paired(minima: np.ndarray) -> np.ndarray:
    """Minima of every two neighbouring rows: windows of twice the size."""
    return np.minimum(minima[:-1], minima[1:]) if len(minima) > 1 else minima


def _halved(minima: np.ndarray) -> np.ndarray:
    """Minima of rows 0 and 1, 2 and 3 and so on."""
    return np.minimum.reduceat(minima, np.arange(0, len(minima), 2), axis=0)


def _matches(text: str | None, items: list[np.ndarray], groups: list[SizeGroup], words: int, percent: int):
    """``(item position, containment)`` of the items that a text contains."""
    tokens = shingles(word_hashes(text), words)
    if not len(tokens):
        return
    minima, size, found = None, _SMALLEST, set()
    for group in groups:
        if group.size == _SMALLEST:
            found |= group.candidates(tokens)
            continue
        if minima is None:
            minima = _block_minima(tokens)
        while size < group.size:
            minima, size = _halved(minima), 2 * size
        found |= group.candidates(_paired(minima))
    whole = np.unique(tokens) if found else tokens
    for at in sorted(found):
        places = np.minimum(np.searchsorted(whole, items[at]), len(whole) - 1)
        shared = int((whole[places] == items[at]).sum())
        if 100 * shared >= percent * len(items[at]):
            yield at, shared / len(items[at])


def find_contained_items(docs: DataFrame, benchmark: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Pairs of a document and a benchmark item that it contains.

    An item counts as contained when at least ``percent`` hundredths of its
    distinct runs of ``words`` words occur in the document. Returns ``doc_id``,
    ``item_id`` and ``containment``, a row for each pair of input rows. Items
    with fewer than ``words`` words, null and empty texts match nothing.

    The benchmark is taken in blocks of at most about 16 million characters,
    each sent to all tasks in turn, so its size is not limited by memory; the
    documents are read once per block and never shuffled.
    """
    spark = in_small_batches(docs).sparkSession
    filled = benchmark.select("item_id", "text").where(F.col("text").isNotNull())
    blocks = 1 + (filled.select(F.sum(F.length("text"))).first()[0] or 0) // _BLOCK_CHARACTERS
    results = []
    for block in range(blocks):
        rows = filled.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        hashed = [(row["item_id"], word_hashes(row["text"])) for row in rows]
        hashed = [(item_id, np.unique(shingles(h, words))) for item_id, h in hashed if len(h) >= words]
        items = [item for _, item in hashed]
        shared = spark.sparkContext.broadcast(([item_id for item_id, _ in hashed], items, _size_groups(items, percent)))

        def search(batches, shared=shared):
            ids, items, groups = shared.value
            for batch in batches:
                found = [
                    (doc_id, ids[at], share)
                    for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True)
                    for at, share in _matches(text.as_py(), items, groups, words, percent)
                ]
                columns = zip(*found, strict=True) if found else ((), (), ())
                types = (pa.int64(), pa.int64(), pa.float64())
                arrays = [pa.array(column, kind) for column, kind in zip(columns, types, strict=True)]
                yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "item_id", "containment"])

        results.append(docs.select("doc_id", "text").mapInArrow(search, "doc_id bigint, item_id bigint, containment double"))
    every = results[0]
    for more in results[1:]:
        every = every.unionByName(more)
    return every


def without_contained_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that contain no benchmark item; rows without a ``doc_id`` stay."""
    leaked = staged(find_contained_items(docs, benchmark).select("doc_id").distinct(), "leaked")
    return docs.join(leaked, "doc_id", "left_anti").select(docs.columns)


def benchmark_items_in_documents(spark, tables_dir: str) -> DataFrame:
    """Benchmark items found in the documents, with the share of each that is there."""
    docs, benchmark = (spark.read.parquet(f"{tables_dir}/{name}.parquet") for name in ("documents", "benchmark"))
    return find_contained_items(docs, benchmark)
