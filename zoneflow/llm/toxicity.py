"""Toxicity severity by cumulative-link ordinal regression on sparse word features.

The model has one weight per term, shared by all grades, and an increasing
threshold between each grade and the next: ``P(grade > k)`` is the logistic of
the summed weights minus threshold ``k``. Terms are whole words and word
beginnings, which cover inflected and compound forms. Only terms that clearly
go with toxicity in the training sample become features, so ordinary vocabulary does
not move a long document.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zoneflow.llm.quality import labelled_sample
from zoneflow.llm.storage import in_small_batches
from zoneflow.llm.words import mix

_WORD = re.compile(r"[^\W\d_]+")


def words_of(text: str | None) -> set[str]:
    """Distinct words in lower case, without digits and symbols."""
    return set(_WORD.findall((text or "").lower()))


def terms_of(words: set[str]) -> set[str]:
    """Whole words, and beginnings of five to eight letters.

    A beginning that two, or three and more, different words share gives one
    more term each, such as ``stem+2``: one inflected form can be chance.
    """
    stems = Counter(word[:n] for word in words for n in range(5, min(8, len(word)) + 1))
    repeated = {f"{stem}+{k}" for stem, n in stems.items() if n > 1 for k in range(2, min(n, 3) + 1)}
    return {word + "$" for word in words} | stems.keys() | repeated


@dataclass
class SeverityModel:
    """Term weights and increasing thresholds; ``len(thresholds)`` is the top grade."""

    weights: dict[str, float]
    thresholds: np.ndarray

    def above(self, text: str | None) -> np.ndarray:
        """For each grade but the top one, the probability of a higher grade."""
        score = sum(self.weights[term] for term in terms_of(words_of(text)) & self.weights.keys())
        return 1 / (1 + np.exp(np.clip(self.thresholds - score, -30, 30)))


def distinct_examples(texts: list[set[str]], hashes: int = 8) -> list[int]:
    """Positions of the texts that are no near copy of an earlier one.

    Copies of one toxic text would make all of its words look toxic. Two texts
    count as copies when at least half of their MinHash values agree.
    """
    seen: dict[tuple[int, int], set[int]] = {}
    kept = []
    for at, words in enumerate(texts):
        codes = np.fromiter((xxhash.xxh3_64_intdigest(word) for word in words), np.uint64, len(words))
        values = [(k, int((mix(codes ^ np.uint64(k))).min())) for k in range(hashes)] if len(words) else []
        matches = Counter(other for value in values for other in seen.get(value, ()))
        if not words or max(matches.values(), default=0) >= hashes // 2:
            continue
        kept.append(at)
        for value in values:
            seen.setdefault(value, set()).add(at)
    return kept


def telling_terms(texts: list[set[str]], toxic: np.ndarray, least_score: float = 6.0) -> list[str]:
    """Terms whose share of toxic texts is many standard deviations from the average, either way."""
    seen, marked = Counter(), Counter()
    for words, label in zip(texts, toxic, strict=True):
        terms = terms_of(words)
        seen.update(terms)
        if label:
            marked.update(terms)
    share = float(toxic.mean())
    spread = (share * (1 - share)) ** 0.5
    return sorted(term for term, n in seen.items() if abs(marked[term] - n * share) >= least_score * max(1.0, spread * n**0.5))


def severity_grades(texts: list[set[str]], toxic: np.ndarray, top: int) -> np.ndarray:
    """Grades for training: 0 where not toxic, else 1 to ``top``.

    ``texts`` holds each document's telling terms. The toxic documents are
    ranked by how many different ones they use and cut into equal parts; equal
    counts share a grade.
    """
    strength = np.array([len(terms) for terms in texts])
    cuts = np.quantile(strength[toxic == 1], np.arange(1, top) / top)
    return np.where(toxic == 1, 1 + np.searchsorted(cuts, strength, side="left"), 0)


def fit_ordinal(rows: list[np.ndarray], grades: np.ndarray, width: int, steps: int = 400, penalty: float = 1e-3):
    """Proximal gradient descent on the cumulative-link likelihood.

    ``rows`` holds each example's feature numbers below ``width``. Returns the
    shared weights and the thresholds. The thresholds stay ordered as they are
    a first value plus positive gaps.
    """
    top = int(grades.max())
    at = np.repeat(np.arange(len(rows)), [len(row) for row in rows])
    features = np.concatenate([np.empty(0, int), *rows]).astype(int)
    weights, first, gaps = np.zeros(width), 1.0, np.zeros(top - 1)
    momenta = [np.zeros(width), np.zeros(top), np.zeros(width), np.zeros(top)]
    for step in range(1, steps + 1):
        thresholds = first + np.concatenate(([0.0], np.cumsum(np.exp(gaps))))
        score = np.bincount(at, weights[features], len(rows))
        edges = np.concatenate(([-np.inf], thresholds, [np.inf]))
        with np.errstate(over="ignore"):
            upper = 1 / (1 + np.exp(-(edges[grades + 1] - score)))
            lower = 1 / (1 + np.exp(-(edges[grades] - score)))
        chance = np.maximum(upper - lower, 1e-12)
        to_upper, to_lower = upper * (1 - upper) / chance, lower * (1 - lower) / chance
        by_score = (to_upper - to_lower) / len(rows)
        by_edge = np.zeros(top + 2)
        np.add.at(by_edge, grades + 1, -to_upper / len(rows))
        np.add.at(by_edge, grades, to_lower / len(rows))
        by_edge = by_edge[1:-1]
        tail = np.cumsum(by_edge[::-1])[::-1]
        slopes = [np.bincount(features, by_score[at], width), np.concatenate(([tail[0]], tail[1:] * np.exp(gaps)))]
        moves = []
        for k, slope in enumerate(slopes):
            momenta[k] = 0.9 * momenta[k] + 0.1 * slope
            momenta[k + 2] = 0.99 * momenta[k + 2] + 0.01 * slope**2
            moves.append(0.1 * momenta[k] / (1 - 0.9**step) / (np.sqrt(momenta[k + 2] / (1 - 0.99**step)) + 1e-3))
        weights = weights - moves[0]
        weights = np.sign(weights) * np.maximum(0, np.abs(weights) - penalty)
        first -= moves[1][0]
        gaps = np.clip(gaps - moves[1][1:], -5, 5)
    return weights, first + np.concatenate(([0.0], np.cumsum(np.exp(gaps))))


def train_severity(docs: DataFrame, labels: DataFrame, most: int = 2000, top: int = 3) -> SeverityModel:
    """Train on up to ``most`` labelled documents (whole texts), half of them toxic if there are enough.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1). Near copies within the
    sample count once. Without toxic examples every text gets grade 0.
    """

    def extract(batches):
        for batch in batches:
            words = [sorted(words_of(text.as_py())) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(words, pa.list_(pa.string()))], ["label", "words"])

    sample = labelled_sample(docs, labels, "toxic", most).select("text", "label")
    rows = sorted(map(tuple, sample.mapInArrow(extract, "label int, words array<string>").collect()))
    texts, toxic = [set(words) for _, words in rows], np.array([label for label, _ in rows], int)
    kept = distinct_examples(texts)
    texts, toxic = [texts[k] for k in kept], toxic[kept]
    if not toxic.any():
        return SeverityModel({}, np.full(top, 30.0))
    number = {term: k for k, term in enumerate(telling_terms(texts, toxic))}
    texts = [terms_of(words) & number.keys() for words in texts]
    features = [np.array(sorted(number[term] for term in terms), int) for terms in texts]
    grades = severity_grades(texts, toxic, top)
    used, grades = np.unique(grades, return_inverse=True)
    if len(used) == 1:
        return SeverityModel({}, np.full(top, -30.0))
    weights, thresholds = fit_ordinal(features, grades, len(number))
    return SeverityModel({term: float(weights[k]) for term, k in number.items() if weights[k]}, thresholds)


def severity(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """Severity of every row's whole text.

    Returns ``doc_id``, ``toxic`` (some grade above 0 is more likely than not),
    ``grade`` (the median grade) and ``severity`` (the expected grade). Null and
    empty texts are scored as texts without words.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches):
        for batch in batches:
            above = [shared.value.above(text.as_py()) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array([bool(p[0] >= 0.5) for p in above], pa.bool_()),
                    pa.array([int((p >= 0.5).sum()) for p in above], pa.int32()),
                    pa.array([float(p.sum()) for p in above], pa.float64()),
                ],
                ["doc_id", "toxic", "grade", "severity"],
            )

    return in_small_batches(docs).select("doc_id", "text").mapInArrow(score, "doc_id bigint, toxic boolean, grade int, severity double")


def document_severity(spark, tables_dir: str) -> DataFrame:
    """Toxicity severity of all documents, trained on a sample of the labelled ones."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return severity(docs, train_severity(docs, spark.read.parquet(f"{tables_dir}/labels.parquet")))
