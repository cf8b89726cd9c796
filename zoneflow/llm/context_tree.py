"""Language-model scores of texts by context-tree weighting.

The model predicts a text byte by byte, each byte as eight binary decisions.
For every decision, a tree of the preceding bytes holds the counts seen in
training. Each node makes a Krichevsky-Trofimov estimate, and a node's weighted
probability is the mean of its own estimate and the product of its children's,
so predictions mix all context depths by how well each has explained the data.

All training texts are counted, and every context of up to four bytes that
occurs in them is part of the model. Only the last two bytes of contexts are
handled in one place; the trees below them are spread over the cluster. A
decision never seen after a context is made as after the longest shorter one
that has it. A unigram word model is scored alongside.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zoneflow.llm.storage import in_small_batches, staged
from zoneflow.llm.words import word_hashes

DEPTH = 4
_SPLIT = 2
_FREQUENT_WORDS = 1 << 18
_FREQUENT_CONTEXTS = 1 << 20
_GATHERED_BYTES = 1 << 24
_GATHERED_CONTEXTS = 1 << 17
_SLOT_BITS = 22


def _codes(text: str | None) -> np.ndarray:
    """A text's bytes with ``A-Z`` in lower case, between edge marks that UTF-8 never uses."""
    data = (text or "").encode("utf-8", "replace").lower()
    return np.frombuffer(b"\xff" * DEPTH + data + b"\xff", np.uint8)


def _bytes_in_context(codes: np.ndarray) -> np.ndarray:
    """Each byte after the edge as the lowest byte of a number, with the bytes before it above, the nearest lowest."""
    keys = codes[DEPTH:].astype(np.int64)
    for back in range(1, DEPTH + 1):
        keys |= codes[DEPTH - back : len(codes) - back].astype(np.int64) << 8 * back
    return keys


def _counts(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """How often each word, and each byte after each full context, occurs.

    ``docs`` has ``text`` and ``held_out``. ``n`` counts training texts only;
    ``uses`` counts bytes in all texts.
    """

    def count(batches):
        words, trained, held_out, size = [], [], [], 0

        def gathered():
            for kind, training, parts in ((0, 1, words), (1, 1, trained), (1, 0, held_out)):
                if parts:
                    keys, n = np.unique(np.concatenate(parts), return_counts=True)
                    for start in range(0, len(keys), 100_000):
                        cut = slice(start, start + 100_000)
                        part, uses = keys[cut].view(np.int64), n[cut].astype(np.int64)
                        columns = [pa.array(np.full(len(part), kind, np.int32)), pa.array(part), pa.array(uses * training), pa.array(uses)]
                        yield pa.RecordBatch.from_arrays(columns, ["kind", "key", "n", "uses"])
                parts.clear()

        for batch in batches:
            for text, unseen in zip(batch.column("text"), batch.column("held_out").to_pylist(), strict=True):
                text = text.as_py()
                keys = _bytes_in_context(_codes(text))
                (held_out if unseen else trained).append(keys)
                if not unseen:
                    words.append(word_hashes(text))
                size += len(keys)
                if size > _GATHERED_BYTES:
                    yield from gathered()
                    size = 0
        yield from gathered()

    found = in_small_batches(docs).select("text", "held_out").mapInArrow(count, "kind int, key bigint, n bigint, uses bigint")
    found = staged(found.groupBy("kind", "key").agg(F.sum("n").alias("n"), F.sum("uses").alias("uses")), "counts")
    return found.where("kind = 0").select("key", "n"), found.where("kind = 1").select("key", "n", "uses")


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Stirling's series, after moving small arguments up."""
    shift = np.log(x) + np.log(x + 1) + np.log(x + 2) + np.log(x + 3)
    y = x + 4
    return (y - 0.5) * np.log(y) - y + 0.9189385332046727 + 1 / (12 * y) - 1 / (360 * y**3) + 1 / (1260 * y**5) - shift


def _log_estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Natural logarithm of the Krichevsky-Trofimov probability of a sequence."""
    return _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - _log_gamma(zeros + ones + 1.0) - 1.1447298858494002


@dataclass
class _Level:
    """Counts of the binary decisions after all contexts of one length.

    A decision is a number: its context, and in the lowest byte 1 for the
    highest bit of the next byte, then ``2k`` or ``2k + 1`` after a 0 or 1 at
    ``k``. ``below`` is the logarithm of the product of the weighted
    probabilities in the contexts one byte longer; the longest have none.
    """

    decisions: np.ndarray
    zeros: np.ndarray
    ones: np.ndarray
    below: np.ndarray | None = None


@dataclass
class _Predictions:
    """Chances of a one at the decisions of a level, and what longer contexts mix them from."""

    decisions: np.ndarray
    chances: np.ndarray
    mixed: np.ndarray
    left: np.ndarray


def _shortened(decisions: np.ndarray, depth: int) -> np.ndarray:
    """The same decisions after only the last ``depth`` bytes of their contexts."""
    return (decisions >> 8 & (1 << 8 * depth) - 1) << 8 | decisions & 255


def _longest(keys: np.ndarray, n: np.ndarray) -> _Level:
    """The level of full contexts, from bytes in context and their counts."""
    bits = np.arange(8)
    places = (keys >> 8 << 8)[:, None] | (256 | keys & 255)[:, None] >> 8 - bits
    ones = (keys[:, None] >> 7 - bits & 1).ravel()
    decisions, at = np.unique(places.ravel(), return_inverse=True)
    n = np.repeat(n, 8)
    return _Level(decisions, *(np.bincount(at, n * (ones == bit), len(decisions)) for bit in (0, 1)))


def _shorter(level: _Level, depth: int) -> _Level:
    """The level of contexts of ``depth`` bytes, from the next longer ones."""
    weighted = _log_estimate(level.zeros, level.ones)
    if level.below is not None:
        weighted = np.logaddexp(weighted, level.below) - np.log(2)
    decisions, at = np.unique(_shortened(level.decisions, depth), return_inverse=True)
    return _Level(decisions, *(np.bincount(at, values, len(decisions)) for values in (level.zeros, level.ones, weighted)))


def _predict(level: _Level, depth: int, above: _Predictions | None) -> _Predictions:
    """Predictions of a level, from those after contexts one byte shorter."""
    before, rest, share = 0.0, 1.0, 1.0
    if above:
        at = np.searchsorted(above.decisions, _shortened(level.decisions, depth - 1))
        before, rest = above.mixed[at], above.left[at]
    if level.below is not None:
        own = _log_estimate(level.zeros, level.ones)
        share = np.exp(own - np.logaddexp(own, level.below))
    estimate = (level.ones + 0.5) / (level.zeros + level.ones + 1)
    return _Predictions(level.decisions, before + rest * estimate, before + rest * share * estimate, rest * (1 - share))


def _predict_down(levels: list[_Level], depth: int, above: _Predictions | None = None) -> list[_Predictions]:
    """Predictions of neighbouring levels, the first of which has contexts of ``depth`` bytes."""
    found = []
    for more, level in enumerate(levels):
        above = _predict(level, depth + more, above)
        found.append(above)
    return found


def _levels_up(level: _Level, depth: int, last: int) -> list[_Level]:
    """The levels from ``last`` to ``depth``, the longest of which is given."""
    levels = [level]
    for shorter in range(depth - 1, last - 1, -1):
        levels.insert(0, _shorter(levels[0], shorter))
    return levels


class ContextTree:
    """Probabilities of every byte after every context seen in training."""

    def __init__(self, levels: list[_Predictions]):
        self.levels = levels

    def log_chances(self, keys: np.ndarray) -> np.ndarray:
        """Decimal logarithms of the probabilities of bytes in context."""
        total = np.zeros(len(keys))
        for bit in range(8):
            decisions = keys >> 8 << 8 | (256 | keys & 255) >> 8 - bit
            ones = np.full(len(keys), 0.5)
            for depth, level in enumerate(self.levels):
                if len(level.decisions):
                    wanted = _shortened(decisions, depth)
                    at = np.minimum(np.searchsorted(level.decisions, wanted), len(level.decisions) - 1)
                    ones = np.where(level.decisions[at] == wanted, level.chances[at], ones)
            total += np.log10(np.where(keys >> 7 - bit & 1, ones, 1 - ones))
        return total

    @property
    def logs(self) -> np.ndarray:
        """Decimal logarithms of the probabilities of all 256 bytes after each full context in turn."""
        contexts = np.unique(self.levels[-1].decisions >> 8)
        return self.log_chances((contexts[:, None] << 8 | np.arange(256)).ravel())

    def score(self, text: str | None) -> float:
        """Decimal logarithm of the probability of a text and its end."""
        keys, n = np.unique(_bytes_in_context(_codes(text)), return_counts=True)
        return float(self.log_chances(keys) @ n)


def train_context_tree(docs: DataFrame) -> ContextTree:
    """A model of all whole texts of ``docs``, held in memory; without any text, all bytes are equally likely."""
    rows = _counts(docs.select("text", F.lit(False).alias("held_out")))[1].toArrow()
    level = _longest(rows["key"].to_numpy(), rows["n"].to_numpy())
    return ContextTree(_predict_down(_levels_up(level, DEPTH, 0), 0))


def _by_subtree(counts: DataFrame, handle, schema: str) -> DataFrame:
    """Apply a function to bytes in context, all whose contexts end in the same two bytes at once.

    ``handle`` takes the arrays ``key``, ``n`` and ``uses`` and returns the
    arrays of a part of the result.
    """
    names = [column.split()[0] for column in schema.split(", ")]

    def run(batches):
        parts, size, enough = [], 0, _GATHERED_CONTEXTS
        for batch in batches:
            parts.append([batch.column(name).to_numpy() for name in ("key", "n", "uses")])
            size += batch.num_rows
            if size >= enough:
                rows = [np.concatenate(column) for column in zip(*parts, strict=True)]
                ends = rows[0] >> 8 & (1 << 8 * _SPLIT) - 1
                cut = int(np.searchsorted(ends, ends[-1]))
                if cut:
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in handle(*(column[:cut] for column in rows))], names)
                parts, size = [[column[cut:] for column in rows]], size - cut
                enough = max(_GATHERED_CONTEXTS, 2 * size)
        if size:
            rows = [np.concatenate(column) for column in zip(*parts, strict=True)]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in handle(*rows)], names)

    end = F.shiftright("key", 8).bitwiseAND((1 << 8 * _SPLIT) - 1)
    return counts.withColumn("end", end).repartition("end").sortWithinPartitions("end").select("key", "n", "uses").mapInArrow(run, schema)


def _context_logs(counts: DataFrame) -> DataFrame:
    """``key``, ``uses`` and ``log``, the decimal logarithm of its probability, of all bytes in context."""

    def summed(keys, n, _):
        level = _levels_up(_longest(keys, n), DEPTH, _SPLIT)[0]
        return level.decisions, level.zeros, level.ones, level.below

    rows = _by_subtree(counts.where("n > 0"), summed, "decision bigint, zeros double, ones double, below double").toArrow().sort_by("decision")
    level = _Level(*(rows[name].to_numpy() for name in ("decision", "zeros", "ones", "below")))
    upper = counts.sparkSession.sparkContext.broadcast(_predict_down(_levels_up(level, _SPLIT, 0), 0))

    def predicted(keys, n, uses):
        seen = n > 0
        levels = _levels_up(_longest(keys[seen], n[seen]), DEPTH, _SPLIT + 1)
        tree = ContextTree([*upper.value, *_predict_down(levels, _SPLIT + 1, upper.value[-1])])
        return keys, uses, tree.log_chances(keys)

    return staged(_by_subtree(counts, predicted, "key bigint, uses bigint, log double"), "contexts")


class _FrequentContexts:
    """Logarithms of the most used bytes in context, found by a hash slot or else by search."""

    def __init__(self, keys: np.ndarray, logs: np.ndarray):
        self.keys, self.logs = keys, logs
        self.slots = np.zeros(1 << _SLOT_BITS, np.int32)
        self.slots[self._slot(keys)] = np.arange(len(keys))

    @staticmethod
    def _slot(keys: np.ndarray) -> np.ndarray:
        return (keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - _SLOT_BITS)).view(np.int64)

    def score(self, text: str | None) -> tuple[float, np.ndarray]:
        """The sum of the known logarithms of a text, and its other bytes in context."""
        codes, total, others = _codes(text), 0.0, []
        for start in range(DEPTH, len(codes), 1 << 18):
            keys = _bytes_in_context(codes[start - DEPTH : start + (1 << 18)])
            if len(self.keys):
                at = self.slots[self._slot(keys)]
                missed = np.flatnonzero(self.keys[at] != keys)
                at[missed] = np.minimum(np.searchsorted(self.keys, keys[missed]), len(self.keys) - 1)
                unknown = missed[self.keys[at[missed]] != keys[missed]]
                total += float(self.logs[at].sum() - self.logs[at[unknown]].sum())
                keys = keys[unknown]
            others.append(keys)
        return total, np.concatenate(others)


def _frequent_contexts(logs: DataFrame) -> _FrequentContexts:
    """As many of the most used bytes in context as each task can hold."""
    logs = logs.withColumn("size", F.length(F.bin("uses")))
    least, room = 65, _FREQUENT_CONTEXTS
    for size, count in sorted(map(tuple, logs.groupBy("size").count().collect()), reverse=True):
        room -= count
        if room < 0:
            break
        least = size
    rows = logs.where(F.col("size") >= least).select("key", "log").toArrow().sort_by("key")
    return _FrequentContexts(rows["key"].to_numpy(), rows["log"].to_numpy())


def language_model_scores(docs: DataFrame, held_out: str) -> DataFrame:
    """Context-tree and unigram scores of every row, learned from rows where ``held_out`` is false.

    ``docs`` has ``doc_id`` and ``text``; ``held_out`` is an SQL condition on
    them, and null counts as false. Words and their end mark are the unigram
    model's tokens, with add-one smoothing. Returns ``doc_id``, ``held_out``,
    ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` and ``score``, both decimal logarithms. Null texts count as
    empty: they have only the end to predict.

    The most frequent words, 262,144 at most, and bytes in context, 1,048,576 at
    most, are looked up in each task; the others are joined by a shuffle.
    """
    spark = docs.sparkSession
    rows = docs.select("doc_id", "text", F.coalesce(F.expr(held_out), F.lit(False)).alias("held_out"))
    training = rows.where("not held_out")
    words, bytes_after = _counts(rows)
    ends = training.count()
    totals = words.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count("*").alias("distinct")).first()
    train_tokens, distinct = totals["n"] + ends, totals["distinct"] + (ends > 0)
    frequent = words.orderBy(F.desc("n"), "key").limit(_FREQUENT_WORDS).toArrow().sort_by("key")
    frequent = frequent["key"].to_numpy(), frequent["n"].to_numpy()
    contexts = _context_logs(bytes_after)
    model = spark.sparkContext.broadcast((_frequent_contexts(contexts), *frequent))

    def score(batches):
        tree, keys, counts = model.value
        logs, row = np.log10(counts + 1.0), TaskContext.get().partitionId() << 40
        for batch in batches:
            found = []
            for text in batch.column("text"):
                text, row = text.as_py(), row + 1
                hashes = word_hashes(text).view(np.int64)
                at = np.minimum(np.searchsorted(keys, hashes), max(len(keys) - 1, 0))
                known = keys[at] == hashes if len(keys) else np.zeros(len(hashes), bool)
                found.append((row, len(hashes) + 1, int(known.sum()), float(logs[at[known]].sum()), hashes[~known], *tree.score(text)))
            columns = zip(*found, strict=True) if found else ((),) * 7
            types = (pa.int64(), pa.int64(), pa.int64(), pa.float64(), pa.list_(pa.int64()), pa.float64(), pa.list_(pa.int64()))
            arrays = [pa.array(column, kind) for column, kind in zip(columns, types, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("held_out"), *arrays],
                ["doc_id", "held_out", "row", "n_tokens", "known", "logs", "rare", "score", "contexts"],
            )

    schema = "doc_id bigint, held_out boolean, row bigint, n_tokens bigint, known bigint, logs double, rare array<bigint>, score double, contexts array<bigint>"
    scored = staged(rows.mapInArrow(score, schema), "scores")
    rare = scored.select("row", F.explode("rare").alias("key")).join(words, "key").selectExpr("row", "1 known", "log10(n + 1) logs", "0D score")
    others = scored.select("row", F.explode("contexts").alias("key")).join(contexts, "key").selectExpr("row", "0 known", "0D logs", "log score")
    rare = rare.union(others).groupBy("row").agg(*(F.sum(name).alias(f"rare_{name}") for name in ("known", "logs", "score")))
    end = float(np.log10(ends + 1))
    spread = float(np.log10(train_tokens + distinct + 1))
    base = F.col("logs") + F.coalesce("rare_logs", F.lit(0.0)) + end - F.col("n_tokens") * spread
    return scored.join(rare, "row", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("known") + F.coalesce("rare_known", F.lit(0)) + int(ends > 0)).alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        base.alias("base_score"),
        (F.col("score") + F.coalesce("rare_score", F.lit(0.0))).alias("score"),
    )


def document_scores(spark, tables_dir: str) -> DataFrame:
    """Language-model scores of all documents; a seventh of the ids is held out of training."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return language_model_scores(docs, "crc32(cast(doc_id as string)) % 7 = 2")
