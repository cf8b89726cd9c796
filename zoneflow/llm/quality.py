"""Text quality scores from supervised subword embeddings.

Each document is the average of learned vectors of its words and of its runs
of three to five bytes, hashed into a fixed number of buckets; a softmax layer
on top tells good text from bad. Vectors and output layer are trained together
by stochastic gradient descent on a bounded sample of labelled documents. As
the output layer is linear, a trained model folds into one weight per bucket,
so scoring costs one table lookup per feature however wide the vectors are.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from zoneflow.llm.storage import in_small_batches
from zoneflow.llm.words import mix, word_hashes

BUCKETS = 1 << 17
_GRAMS = (3, 4, 5)
_PIECE = 1 << 18
_REPETITION = np.uint64(1)


def subwords(text: str | None):
    """Bucket numbers of a text's words and byte runs, in pieces of bounded size.

    Runs are taken from the text as written, so capitals and symbols count. A
    word that repeats the one before it counts as one common repetition word,
    as which word it is says little.
    """
    data = (text or "").encode("utf-8", "surrogatepass")
    for start in range(0, len(data), _PIECE):
        codes = np.frombuffer(data[start : start + _PIECE + max(_GRAMS) - 1], np.uint8).astype(np.uint32) + np.uint32(1)
        run = codes.copy()
        for length in range(2, max(_GRAMS) + 1):
            run = run[:-1] * np.uint32(0x01000193) ^ codes[length - 1 :]
            if length in _GRAMS:
                kept = run[:_PIECE] * np.uint32(0x9E3779B1)
                yield (kept >> np.uint32(15)).astype(np.int32)
    words = word_hashes(text)
    if len(words):
        words[1:] = np.where(words[1:] == words[:-1], _REPETITION, words[1:])
        yield (mix(words) & np.uint64(BUCKETS - 1)).astype(np.int32)


@dataclass
class QualityModel:
    """One weight per bucket, averaged over a text's features, and a bias."""

    weights: np.ndarray
    bias: float

    def score(self, text: str | None) -> float:
        total, count = 0.0, 0
        for buckets in subwords(text):
            total += float(self.weights[buckets].sum(dtype=np.float64))
            count += len(buckets)
        return float(1 / (1 + np.exp(-np.clip(self.bias + total / max(count, 1), -30, 30))))


def _counted(docs: DataFrame) -> DataFrame:
    """Feature counts of each labelled text, as packed arrays."""

    def count(batches):
        for batch in batches:
            for text, label in zip(batch.column("text"), batch.column("label").to_pylist(), strict=True):
                buckets, counts = np.unique(np.concatenate([np.empty(0, np.int32), *subwords(text.as_py())]), return_counts=True)
                yield pa.RecordBatch.from_pydict(
                    {
                        "label": pa.array([label], pa.int32()),
                        "buckets": pa.array([buckets.astype(np.int32).tobytes()], pa.binary()),
                        "counts": pa.array([counts.astype(np.float32).tobytes()], pa.binary()),
                    }
                )

    return in_small_batches(docs).select("text", F.col("label").cast("int")).mapInArrow(count, "label int, buckets binary, counts binary")


def labelled_sample(docs: DataFrame, labels: DataFrame, column: str, most: int) -> DataFrame:
    """Up to ``most`` labelled documents, half of each class where both suffice.

    The choice follows a hash of the document id, so it does not depend on
    order or partitioning. Null labels and null ids are left out.
    """
    rows = labels.select("doc_id", F.col(column).cast("int").alias("label")).dropna()
    order = F.xxhash64("doc_id")
    chosen = rows.where("label = 0").orderBy(order, "doc_id").limit(most // 2)
    chosen = chosen.unionByName(rows.where("label = 1").orderBy(order, "doc_id").limit(most // 2))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def train_quality(docs: DataFrame, labels: DataFrame, most: int = 1600, width: int = 16, epochs: int = 8) -> QualityModel:
    """Train on up to ``most`` labelled documents (whole texts).

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad). With labels of
    only one class, or none, the model gives every text that class, or 0.5.
    """
    rows = sorted(map(tuple, _counted(labelled_sample(docs, labels, "quality", most)).collect()))
    rows = [(label, np.frombuffer(b, np.int32), np.frombuffer(c, np.float32)) for label, b, c in rows]
    classes = {label for label, _, _ in rows}
    if len(classes) < 2:
        return QualityModel(np.zeros(BUCKETS, np.float32), 0.0 if not classes else 10.0 * (2 * classes.pop() - 1))
    random = np.random.default_rng(7)
    vectors = random.uniform(-1 / width, 1 / width, (BUCKETS, width)).astype(np.float32)
    output = np.zeros((width, 2), np.float32)
    bias = np.zeros(2, np.float32)
    steps = epochs * len(rows)
    for step, pick in enumerate(np.concatenate([random.permutation(len(rows)) for _ in range(epochs)])):
        label, buckets, counts = rows[pick]
        if not len(buckets):
            continue
        share = counts / counts.sum()
        rate = np.float32(1.0 * (1 - step / steps))
        hidden = share @ vectors[buckets]
        logits = hidden @ output + bias
        error = np.exp(logits - logits.max())
        error /= error.sum()
        error[label] -= 1
        back = output @ error
        output -= rate * np.outer(hidden, error)
        bias -= np.float32(0.1) * rate * error
        vectors[buckets] -= rate * np.outer(np.sqrt(share / share.max()), back)
    difference = output[:, 1] - output[:, 0]
    return QualityModel(vectors @ difference, float(bias[1] - bias[0]))


def quality_scores(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every row; null and empty texts get the model's bias."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches):
        for batch in batches:
            scores = [shared.value.score(text.as_py()) for text in batch.column("text")]
            yield batch.select(["doc_id"]).append_column("score", pa.array(scores, pa.float64()))

    schema = StructType([docs.schema["doc_id"], StructField("score", DoubleType())])
    return in_small_batches(docs.select("doc_id", "text")).mapInArrow(score, schema)


def accepted_documents(docs: DataFrame, model: QualityModel, least: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that score at least ``least``, with all columns as they were.

    Only texts go to Python and only scores come back.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array([shared.value.score(text.as_py()) for text in texts], pa.float64())

    return in_small_batches(docs).where(score("text") >= least)


def document_quality(spark, tables_dir: str) -> DataFrame:
    """Quality scores of all documents; a third of the ids is held out of training."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    model = train_quality(docs, labels.where(~held_out))
    return quality_scores(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
