"""Personal data in texts, by weak supervision.

Strict patterns find e-mail addresses, IP addresses, payment cards and phone
numbers; what they find is always reported. Looser patterns propose further
candidates. On every candidate, strict or loose, several labelers vote or
abstain: a format check, a gazetteer of known beginnings and endings, the words
in front, and the characters around. Expectation-maximisation over the vote
patterns of the whole corpus estimates how reliable each labeler is, and its
posteriors train a logistic classifier on span features that decides which
candidates are added.
"""

from __future__ import annotations

import itertools
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zoneflow.llm.storage import in_small_batches, staged

KINDS = ("email", "ip", "card", "phone")

_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = re.compile(r"[A-Za-z0-9._%+-]+\Z")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_SPELLED = re.compile(r" ?[\[(]at[\])] ?([A-Za-z0-9-]+(?:(?:\.| ?[\[(]dot[\])] ?)[A-Za-z0-9-]+)+)", re.IGNORECASE)
_NATIONAL = re.compile(r"(?<![\w+.-])\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![\w-])")

# Words that announce each kind, in English, German, French and Spanish.
_CONTEXT = {
    "email": ("mail", "contact", "kontakt", "contacto", "write", "correo", "courriel"),
    "ip": ("ip", "host", "server", "address", "adresse", "servidor"),
    "card": ("card", "visa", "mastercard", "karte", "carte", "tarjeta", "credit", "payment"),
    "phone": ("phone", "tel", "call", "mobile", "fax", "telefon", "telefono", "appel"),
}
# Words that announce numbers of other things.
_OTHER_THINGS = ("version", "isbn", "order", "invoice", "article", "license", "serial", "page", "item")
# Common top-level domains, and first digits of card issuers.
_ENDINGS = ("com", "org", "net", "edu", "gov", "io", "de", "fr", "es", "uk", "eu", "info")
_ISSUERS = ("4", "51", "52", "53", "54", "55", "34", "37", "6011", "65", "35")


def passes_luhn(digits: str) -> bool:
    """The check-digit rule of payment cards."""
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def _emails(text: str):
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and _LOCAL.match(text[start - 1]):
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            end = domain.end()
            yield start, end
        at = text.find("@", max(at + 1, end))


def _digits(value: str) -> str:
    return "".join(c for c in value if c in "0123456789")


def strict_and_loose(text: str) -> tuple[list[tuple], list[tuple]]:
    """``(kind, start, end)`` of what strict patterns accept, and of looser candidates."""
    strict = [("email", *span) for span in _emails(text)]
    loose = []
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in m[0].split(".")):
            strict.append(("ip", *m.span()))
    for m in _CARD.finditer(text):
        digits = _digits(m[0]) if len(m[0]) >= 13 else ""
        if 13 <= len(digits) <= 19:
            (strict if passes_luhn(digits) else loose).append(("card", *m.span()))
    for m in _PHONE.finditer(text):
        if 9 <= len(_digits(m[0])) <= 15:
            strict.append(("phone", *m.span()))
    taken = [(start, end) for _, start, end in strict]
    loose += [("phone", *m.span()) for m in _NATIONAL.finditer(text)]
    for m in _SPELLED.finditer(text):
        start = m.start()
        while start and _LOCAL.match(text[start - 1]):
            start -= 1
        if start < m.start():
            loose.append(("email", start, m.end()))
    return strict, [x for x in loose if not any(x[1] < end and start < x[2] for start, end in taken)]


def votes(text: str, kind: str, start: int, end: int, strict: bool) -> str:
    """The labelers' votes on a candidate: ``+`` for personal, ``-`` against, ``0`` to abstain.

    In order: format, gazetteer, words in front, characters around.
    """
    value = text[start:end]
    before = re.findall(r"[^\W\d_]+", text[max(0, start - 40) : start].lower())[-4:]
    if kind == "email":
        known = value.rpartition(".")[2].lower().strip("])") in _ENDINGS
    elif kind == "card":
        known = _digits(value).startswith(_ISSUERS)
    elif kind == "ip":
        known = not value.startswith(("0.", "127.", "255."))
    else:
        known = value[0] == "+" or _digits(value)[0] not in "01"
    announced = any(word.endswith(_CONTEXT[kind]) for word in before)
    other = any(word in _OTHER_THINGS for word in before)
    around = text[max(0, start - 1) : start] + text[end : end + 1]
    return "".join(
        (
            "+" if strict else "-" if kind == "card" else "0",
            "+" if known else "-",
            "+" if announced else "-" if other else "0",
            "-" if any(c.isalnum() for c in around) else "+",
        )
    )


def estimate_reliabilities(patterns: dict[tuple[str, str], int], rounds: int = 50) -> dict[tuple[str, str], float]:
    """Probability that a candidate is personal data, for each ``(kind, votes)`` and its count.

    Expectation-maximisation with one hidden truth per candidate and labelers
    that err independently. It starts from labelers that are right four times
    in five, which fixes what ``+`` means, and keeps that as a weak prior.
    """
    keys = sorted(patterns)
    counts = np.array([patterns[key] for key in keys], float)
    signs = np.array([["+0-".index(vote) for vote in key[1]] for key in keys])
    prior = np.array([[0.6, 0.25, 0.15], [0.15, 0.25, 0.6]])
    chances = np.repeat(prior[:, None], signs.shape[1], 1)
    share = {kind: 0.5 for kind in KINDS}
    for _ in range(rounds):
        yes, no = (chances[k][np.arange(signs.shape[1]), signs].prod(1) for k in (0, 1))
        base = np.array([share[kind] for kind, _ in keys])
        truth = base * yes / (base * yes + (1 - base) * no)
        for k, weight in enumerate((truth * counts, (1 - truth) * counts)):
            for labeler in range(signs.shape[1]):
                seen = np.bincount(signs[:, labeler], weight, 3) + 20 * prior[k]
                chances[k, labeler] = seen / seen.sum()
        for kind in KINDS:
            own = np.array([key[0] == kind for key in keys])
            share[kind] = float(((truth * counts)[own].sum() + 5) / (counts[own].sum() + 10))
    return dict(zip(keys, truth.tolist(), strict=True))


def _span_features(kind: str, vote: str) -> np.ndarray:
    return np.array([1.0, *(kind == k for k in KINDS), *(v == s for v in vote for s in "+-")], float)


def train_span_classifier(patterns: dict[tuple[str, str], int], rounds: int = 300) -> np.ndarray:
    """Logistic regression on span features, fitted to the estimated truth of all candidates."""
    truth = estimate_reliabilities(patterns)
    rows = np.array([_span_features(*key) for key in truth])
    aims, counts = np.array(list(truth.values())), np.array([patterns[key] for key in truth], float)
    counts = np.sqrt(counts) / np.sqrt(counts).sum()
    weights = np.zeros(rows.shape[1])
    for _ in range(rounds):
        guess = 1 / (1 + np.exp(-rows @ weights))
        curve = (rows * (counts * guess * (1 - guess))[:, None]).T @ rows + 1e-3 * np.eye(len(weights))
        step = np.linalg.solve(curve, rows.T @ (counts * (aims - guess)) - 1e-3 * weights)
        weights += step
        if np.abs(step).max() < 1e-9:
            break
    return weights


def _found(docs: DataFrame) -> DataFrame:
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("votes", pa.string())])

    def find(batches):
        for batch in batches:
            strict_spans, loose_spans = [], []
            for text in batch.column("text"):
                text = text.as_py() or ""
                both = strict_and_loose(text)
                for spans, column, strict in zip(both, (strict_spans, loose_spans), (True, False), strict=True):
                    column.append([(*x, votes(text, *x, strict)) for x in spans])
            arrays = [
                pa.array([[dict(zip(span.names, x, strict=True)) for x in row] for row in column], pa.list_(span))
                for column in (strict_spans, loose_spans)
            ]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *arrays], ["doc_id", "strict", "loose"])

    item = "array<struct<kind:string,start:bigint,end:bigint,votes:string>>"
    return in_small_batches(docs).select("doc_id", "text").mapInArrow(find, f"doc_id bigint, strict {item}, loose {item}")


def personal_data(docs: DataFrame) -> DataFrame:
    """Spans of personal data in every row's whole text.

    Returns ``doc_id``, ``strict`` (spans that match a strict pattern) and
    ``added`` (further spans that the trained classifier accepts), each with
    ``kind``, ``start``, ``end`` and the labelers' ``votes``; offsets are in
    characters, the end exclusive. Null and empty texts have no spans; repeated
    rows each get a result.
    """
    found = staged(_found(docs), "spans")
    seen = found.select(F.explode(F.concat("strict", "loose")).alias("s")).groupBy("s.kind", "s.votes").count()
    patterns = {(row["kind"], row["votes"]): row["count"] for row in seen.collect()}
    accepted = []
    if patterns:
        weights = train_span_classifier(patterns)
        every = itertools.product(KINDS, map("".join, itertools.product("+0-", repeat=4)))
        accepted = [kind + vote for kind, vote in every if _span_features(kind, vote) @ weights > 0]
    keep = F.array(*map(F.lit, accepted)) if accepted else F.array().cast("array<string>")
    added = F.filter("loose", lambda s: F.array_contains(keep, F.concat(s["kind"], s["votes"])))
    return found.select("doc_id", "strict", added.alias("added"))


def _as_text(*spans: str):
    """``kind:start:end`` of all spans, by kind and then position, joined by commas."""
    order = F.create_map(*itertools.chain.from_iterable((F.lit(kind), F.lit(k)) for k, kind in enumerate(KINDS)))
    keyed = F.transform(F.concat(*spans), lambda s: F.struct(order[s["kind"]], s["start"], s["end"], s["kind"].alias("kind")))
    return F.array_join(F.transform(F.array_sort(keyed), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_personal_data(spark, tables_dir: str) -> DataFrame:
    """Personal data of all documents: strict counts per kind, their digest, and all spans."""
    spans = personal_data(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    counts = [F.expr(f"cast(size(filter(strict, s -> s.kind = '{kind}')) as bigint)").alias(f"n_{kind}") for kind in KINDS]
    return spans.select("doc_id", *counts, F.sha2(_as_text("strict"), 256).alias("base_sha256"), _as_text("strict", "added").alias("spans"))
