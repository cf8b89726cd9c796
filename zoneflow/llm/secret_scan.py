"""Secrets in texts, with Spark SQL expressions only.

Three patterns find credentials by their form: assigned values, access keys and
long hexadecimal strings; what they find is always reported. Other long tokens
are scored by two character Markov models, one of random strings and one of
ordinary identifiers: the log-likelihood ratio of a token's character pairs
tells which kind it is. Both models are trained from labelled strings.
"""

from __future__ import annotations

import json
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zoneflow.llm.storage import staged

_ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
_ACCESS = r"AKIA[A-Z0-9]{16,}"
_HEX = r"[0-9a-f]{24,}"
_TOKEN = r"[A-Za-z0-9+/_=-]{20,}"
_IDENTIFIER = r"[A-Za-z_][A-Za-z0-9_-]{7,}"

_ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-."
_STATES = len(_ALPHABET) + 1
_SPANS = "array<struct<start:int,place:int,end:int,kind:string,value:string>>"


def _spans(kind: str, place: int, pattern: str, group: int = 0, least: int = 1) -> Column:
    """Matches of a pattern in ``text`` with their character offsets.

    The text between matches and the matches themselves alternate, so adding
    up their lengths gives the offsets. Matches whose ``group`` is shorter than
    ``least`` are dropped after matching. ``place`` orders kinds that start
    together.
    """
    regex = F.lit(pattern)
    pieces = F.arrays_zip(
        F.split("text", pattern, -1).alias("gap"),
        F.regexp_extract_all("text", regex, F.lit(0)).alias("found"),
        F.regexp_extract_all("text", regex, F.lit(group)).alias("value"),
    )
    none = F.array().cast(_SPANS)

    def add(state: Column, piece: Column) -> Column:
        start = state["at"] + F.length(piece["gap"])
        end = start + F.length(piece["found"])
        span = F.struct(
            start.alias("start"), F.lit(place).alias("place"), end.alias("end"), F.lit(kind).alias("kind"), piece["value"].alias("value")
        )
        kept = F.when(F.length(piece["value"]) >= least, F.concat(state["spans"], F.array(span))).otherwise(state["spans"])
        return F.struct(end.alias("at"), kept.alias("spans"))

    matches = F.filter(pieces, lambda piece: piece["found"].isNotNull())
    begin = F.struct(F.lit(0).alias("at"), none.alias("spans"))
    return F.when(F.col("text").rlike(pattern), F.aggregate(matches, begin, add, lambda state: state["spans"])).otherwise(none)


def _scanned(docs: DataFrame) -> DataFrame:
    """Adds ``by_form``, the spans that patterns find, and ``tokens``, all long tokens."""
    by_form = F.concat(_spans("assign", 0, _ASSIGN, 1, 6), _spans("access", 1, _ACCESS), _spans("hex", 2, _HEX))
    return docs.withColumns({"by_form": F.array_sort(by_form), "tokens": _spans("random", 3, _TOKEN)})


def _pairs(value: str) -> str:
    """SQL for the numbers of a string's character pairs; characters outside the alphabet count as one."""
    first, second = (f"instr('{_ALPHABET}', substring({value}, k{shift}, 1))" for shift in ("", " + 1"))
    return f"transform(sequence(1, length({value}) - 1), k -> {first} * {_STATES} + {second})"


def train_markov_ratio(strings: DataFrame) -> list[float]:
    """Log-likelihood ratio of each character pair, from labelled strings.

    ``strings`` has ``value`` and ``secret`` (true for random strings, false for
    ordinary identifiers). Every row counts, except for null and one-letter
    strings. Only the counts of character pairs, a few thousand numbers, reach
    the driver. A pair's probability leans on how usual its second character is
    where the first one is rare. With examples of one kind only, every ratio is
    zero.
    """
    pairs = strings.where("length(value) > 1").select("secret", F.explode(F.expr(_pairs("value"))).alias("pair"))
    counts = {(row["secret"], row["pair"]): row["count"] for row in pairs.groupBy("secret", "pair").count().collect()}
    if len({secret for secret, _ in counts}) < 2:
        return [0.0] * _STATES**2
    logs = {}
    for kind in (True, False):
        table = [[counts.get((kind, first * _STATES + second), 0) for second in range(_STATES)] for first in range(_STATES)]
        seen = [sum(column) + 0.1 for column in zip(*table, strict=True)]
        usual = [n / sum(seen) for n in seen]
        logs[kind] = [math.log((n + 5 * u) / (sum(row) + 5)) for row in table for n, u in zip(row, usual, strict=True)]
    return [round(random - plain, 4) for random, plain in zip(logs[True], logs[False], strict=True)]


def _random_tokens(ratios: list[float], least: float) -> Column:
    """The long tokens apart from ``by_form`` that are likelier random, by at least ``least`` nats."""
    table = f"from_json('{json.dumps(ratios)}', 'array<double>')"
    return F.expr(
        f"""filter(tokens, t -> not exists(by_form, s -> s.start < t.end and t.start < s.end)
        and aggregate({_pairs("t.value")}, 0D, (total, pair) -> total + get({table}, pair)) >= {least})"""
    )


def training_strings(docs: DataFrame, scanned: DataFrame, most: int = 20_000) -> DataFrame:
    """Labelled strings from the corpus itself, up to ``most`` of each kind, chosen by a hash.

    Values that the patterns found are the random strings, with Base64 digests
    of counted numbers beside them, as most secrets found by form are
    hexadecimal. Words of at least eight characters in up to ``most // 20``
    documents are the ordinary ones, but for those with a letter after a digit,
    among which the secrets still to be found would be.
    """
    ids = docs.select("doc_id").orderBy(F.xxhash64("doc_id")).limit(most // 20)
    digests = docs.sparkSession.range(most // 4).select(F.base64(F.unhex(F.sha2(F.col("id").cast("string"), 256))).alias("value"))
    secrets = scanned.select(F.explode("by_form.value").alias("value")).unionByName(digests)
    some = docs.select("doc_id", "text").join(F.broadcast(ids), "doc_id", "left_semi")
    words = some.select(F.explode(F.regexp_extract_all("text", F.lit(_IDENTIFIER), F.lit(0))).alias("value"))
    words = words.where(~F.col("value").rlike("[0-9][A-Za-z]"))
    chosen = [frame.orderBy(F.xxhash64("value"), "value").limit(most) for frame in (secrets, words)]
    return chosen[0].withColumn("secret", F.lit(True)).unionByName(chosen[1].withColumn("secret", F.lit(False)))


def find_secrets(docs: DataFrame, least: float = 8.0) -> DataFrame:
    """Spans of secrets in every row's whole text.

    Returns ``doc_id``, ``by_form`` (spans that a pattern finds) and ``added``
    (long tokens that look random by at least ``least`` nats). Spans have
    ``start``, ``end`` (exclusive, in characters), ``kind`` and ``value`` and
    are sorted by start. Null and empty texts have no spans; repeated rows each
    get a result.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    scanned = staged(_scanned(texts).drop("text"), "secrets")
    ratios = train_markov_ratio(training_strings(texts, scanned))
    return scanned.select("doc_id", "by_form", _random_tokens(ratios, least).alias("added"))


def redact_secrets(docs: DataFrame, mark: str = "[SECRET]", least: float = 8.0) -> DataFrame:
    """The same rows and columns, with every secret in ``text`` replaced by ``mark``.

    Overlapping spans are replaced together. Texts without secrets, and null
    texts, stay as they are.
    """
    scanned = staged(_scanned(docs.select("doc_id", "text")).drop("text"), "secrets")
    ratios = train_markov_ratio(training_strings(docs, scanned))
    own = docs.select(F.struct(*docs.columns).alias("row"), "text")
    spans = _scanned(own).withColumn("spans", F.array_sort(F.concat("by_form", _random_tokens(ratios, least))))
    cut = F.expr(
        """aggregate(spans, struct(0 as at, '' as done), (state, s) -> struct(
            greatest(state.at, s.end) as at,
            if(s.start < state.at, state.done, concat(state.done, substring(text, state.at + 1, s.start - state.at), '{mark}')) as done),
            state -> concat(state.done, substring(text, state.at + 1)))""".replace("{mark}", mark.replace("'", "\\'"))
    )
    clean = F.when(F.size("spans") > 0, cut).otherwise(F.col("text"))
    return spans.withColumn("text", clean).select(*(F.col("text") if c == "text" else F.col(f"row.`{c}`") for c in docs.columns))


def _as_text(spans: Column | str) -> Column:
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark, tables_dir: str) -> DataFrame:
    """Secrets of all documents: counts by form, their digest, and all spans."""
    found = find_secrets(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    counts = [F.expr(f"cast(size(filter(by_form, s -> s.kind = '{kind}')) as bigint)").alias(f"n_{kind}") for kind in ("assign", "access", "hex")]
    spans = _as_text(F.concat("by_form", "added"))
    return found.select("doc_id", *counts, F.sha2(_as_text("by_form"), 256).alias("base_sha256"), spans.alias("spans"))
