"""Byte-pair encoding of whole texts into token ids, and back.

Made for word-level vocabularies that drop white space. The most frequent words
of the corpus are merged once and compiled into a shared lexicon;
every batch looks its distinct words up there and merges only the ones that are
missing, by the vocabulary's own merge order, so the ids are exact for any text.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import os
import re
from collections import Counter
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType
from tokenizers import Tokenizer

from zoneflow.llm.storage import in_small_batches, shared_folder, staged
from zoneflow.llm.word_lexicon import WordLexicon, build_lexicon
from zoneflow.settings import run_folder

_LEXICON_WORDS = 100_000
_GATHERED_WORDS = 100_000
_SHORT = 64
_REMEMBERED = 200_000
_TEXTS_AT_ONCE = 250
_NEVER = 1 << 30


class WordBpe:
    """Splits texts into words as the vocabulary's file says, and merges words into tokens."""

    def __init__(self, definition: str):
        parts = json.loads(definition)
        model = parts["model"]
        if model["type"] != "BPE" or parts["decoder"] or not model["end_of_word_suffix"]:
            raise ValueError("a BPE vocabulary with word ends and without a decoder is needed")
        self.vocabulary: dict[str, int] = model["vocab"]
        self.suffix: str = model["end_of_word_suffix"]
        self.ranks = {tuple(pair if isinstance(pair, list) else pair.split(" ")): rank for rank, pair in enumerate(model["merges"])}
        self.special = {token["content"]: token["id"] for token in parts["added_tokens"]}
        self.tokens = {number: token for token, number in (self.vocabulary | self.special).items()}
        # Only the rules are used, so the vocabulary is not loaded a second time.
        rules = Tokenizer.from_str(json.dumps(parts | {"model": model | {"vocab": {}, "merges": []}, "added_tokens": []}))
        self._normalize = rules.normalizer.normalize_str
        self._split = rules.pre_tokenizer.pre_tokenize_str
        size = 2 + max(ord(token) for token in self.vocabulary if len(token) == 1)
        self._single, self._last = np.full((2, size), -1, np.int32)
        for code in range(size - 1):
            self._single[code] = self.vocabulary.get(chr(code), -1)
            self._last[code] = self.vocabulary.get(chr(code) + self.suffix, -1)
        self._width = 1 + max(self.tokens)
        pairs = np.array([[self.vocabulary[part] for part in (a, b, a + b)] for a, b in self.ranks], np.int64).reshape(-1, 3)
        keys = pairs[:, 0] * self._width + pairs[:, 1]
        order = np.argsort(keys)
        self._pairs = np.append(keys[order], _NEVER * self._width)
        self._pair_ranks = np.append(np.fromiter(self.ranks.values(), np.int64)[order], _NEVER)
        self._pair_tokens = np.append(pairs[order, 2], -1).astype(np.int32)
        names = list(map(self.tokens.get, range(self._width)))
        self.names = pa.array(names, pa.large_string())
        self.named = np.array([name is not None for name in names])
        self._special = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")")

    def words(self, text: str | None) -> list[str]:
        """Normalized words between white space; a special token's text starts with a blank.

        Texts of plain Western letters are normal already except for capitals,
        which spares them the general rules.
        """
        if not text:
            return []
        if "<" in text and self._special.search(text):
            pieces = self._special.split(text)
            return [word for k, piece in enumerate(pieces) for word in ([" " + piece] if k % 2 else self.words(piece))]
        try:
            plain = text.encode("latin-1")
        except UnicodeEncodeError:
            return [word for word in self._normalize(text).split(" ") if word]
        if plain.translate(None, _UNUSUAL) != plain:
            return [word for word in self._normalize(text).split(" ") if word]
        return text.lower().split()

    def merge(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of words from :meth:`words`, one word after another, and how many each has."""
        pieces, owners, rest, rest_at = [], [], [], []
        for k, word in enumerate(words):
            if word.isascii() and word.isalpha() or word[0] == " ":
                pieces.append(word)
                owners.append(k)
            else:
                rest.append(word)
                rest_at.append(k)
        if rest:
            # No rule reaches over white space, so many words are split in one call.
            starts = np.cumsum([0, *(len(word) + 1 for word in rest[:-1])])
            parts, spans = zip(*self._split(" ".join(rest)), strict=True)
            pieces += parts
            owners += np.array(rest_at)[np.searchsorted(starts, [start for start, _ in spans], "right") - 1].tolist()
        ids, lengths = self._merge_pieces(pieces)
        order = np.argsort(owners, kind="stable")
        counts = np.bincount(np.array(owners, np.int64), lengths, len(words)).astype(np.int64)
        return _runs(ids, (np.cumsum(lengths) - lengths)[order], lengths[order]), counts

    def _merge_pieces(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Merge all pieces side by side: each round applies the next merge of every piece.

        Special tokens and pieces of more than some dozen letters are merged one by one.
        """
        apart = {k: piece for k, piece in enumerate(pieces) if len(piece) > _SHORT or piece[0] == " "}
        for k in apart:
            pieces[k] = ""
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        codes = "".join(pieces).encode("utf-32-le", "surrogatepass")
        codes = np.minimum(np.frombuffer(codes, np.uint32), len(self._single) - 1)
        ends = np.cumsum(sizes)[sizes > 0] - 1
        ids = self._single[codes]
        ids[ends] = self._last[codes[ends]]
        piece = np.repeat(np.arange(len(pieces)), sizes)

        at = np.arange(len(ids))
        owner = piece
        ranks, merged = np.full(len(ids), _NEVER), np.full(len(ids), -1, np.int32)
        changed = np.arange(len(ids))
        while len(at):
            changed = changed[(changed >= 0) & (changed < len(at) - 1)]
            left, right = ids[at[changed]].astype(np.int64), ids[at[changed + 1]]
            found = np.searchsorted(self._pairs, left * self._width + right)
            known = (self._pairs[found] == left * self._width + right) & (right >= 0) & (owner[changed] == owner[changed + 1])
            ranks[changed] = np.where(known, self._pair_ranks[found], _NEVER)
            merged[changed] = self._pair_tokens[found]
            ranks[-1] = _NEVER

            starts = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            best = np.minimum.reduceat(ranks << 32 | np.arange(len(at)), starts)
            going = best < _NEVER << 32
            chosen = best[going] & 0xFFFFFFFF
            ids[at[chosen]] = merged[chosen]
            ids[at[chosen + 1]] = -1
            kept = np.repeat(going, np.diff(np.append(starts, len(at))))
            kept[chosen + 1] = False
            ranks[chosen] = ranks[chosen + 1]
            changed = (np.cumsum(kept) - 1)[chosen]
            changed = np.concatenate([changed, changed - 1])
            at, owner, ranks, merged = at[kept], owner[kept], ranks[kept], merged[kept]

        lengths = np.bincount(piece[ids >= 0], minlength=len(pieces))
        ids = ids[ids >= 0]
        if apart:
            places = np.cumsum(lengths) - lengths
            alone = {k: [self.special[text[1:]]] if text[0] == " " else self._merged(text) for k, text in apart.items()}
            ids = np.insert(ids, np.repeat([places[k] for k in alone], list(map(len, alone.values()))), list(chain(*alone.values())))
            lengths[list(alone)] = list(map(len, alone.values()))
        return ids.astype(np.int32), lengths

    def _merged(self, piece: str) -> list[int]:
        """Apply merges by rank, the leftmost first among equals."""
        parts: list[str | None] = [*piece[:-1], piece[-1] + self.suffix]
        after, before = [*range(1, len(parts)), -1], [*range(-1, len(parts) - 1)]
        waiting = [(self.ranks[pair], k, pair) for k, pair in enumerate(zip(parts, parts[1:], strict=False)) if pair in self.ranks]
        heapq.heapify(waiting)
        while waiting:
            _, left, pair = heapq.heappop(waiting)
            right = after[left]
            if right < 0 or (parts[left], parts[right]) != pair:
                continue
            parts[left], parts[right] = pair[0] + pair[1], None
            after[left] = after[right]
            if after[right] >= 0:
                before[after[right]] = left
            for a, b in ((before[left], left), (left, after[left])):
                if a >= 0 and b >= 0 and (parts[a], parts[b]) in self.ranks:
                    heapq.heappush(waiting, (self.ranks[parts[a], parts[b]], a, (parts[a], parts[b])))
        return [self.vocabulary[part] for part in parts if part is not None and part in self.vocabulary]

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The tokens' texts of each list, joined by blanks; null and unknown ids are skipped, null lists are empty."""
        offsets = np.concatenate(([0], np.cumsum(pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False))))
        values = pc.fill_null(ids.flatten(), -1).to_numpy(zero_copy_only=False)
        known = (values >= 0) & (values < self._width)
        known[known] = self.named[values[known]]
        offsets = np.concatenate(([0], np.cumsum(known)))[offsets]
        return _joined(self.names, values[known], offsets)


def _joined(names: pa.Array, values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The names of each run of values, joined by blanks."""
    runs = pa.LargeListArray.from_arrays(pa.array(offsets, pa.int64()), names.take(pa.array(values)))
    return pc.binary_join(runs, pa.scalar(" ", names.type))


# Latin-1 characters whose normalization or white-space rules differ from str methods.
_UNUSUAL = bytes([*range(0x1C, 0x20)])


def _shared(spark: SparkSession, definition: str):
    """The vocabulary, parsed once in each process."""
    text = spark.sparkContext.broadcast(definition)

    def load() -> WordBpe:
        if _LOADED.get("text") != text.value:
            _LOADED.update(text=text.value, bpe=WordBpe(text.value))
        return _LOADED["bpe"]

    return load


_LOADED: dict = {}


def frequent_words(docs: DataFrame, definition: str, most: int = _LEXICON_WORDS) -> DataFrame:
    """The most frequent words of all texts as ``word``, at most ``most``.

    Words of equal frequency are taken together or not at all, so no task has to
    rank the words; only the different frequencies are ranked.
    """
    load = _shared(docs.sparkSession, definition)

    def count(batches):
        counts: Counter[str] = Counter()

        def gathered():
            words, n = pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())
            counts.clear()
            yield pa.RecordBatch.from_arrays([words, n], ["word", "n"])

        for batch in batches:
            for text in batch.column("text"):
                counts.update(load().words(text.as_py()))
                if len(counts) > _GATHERED_WORDS:
                    yield from gathered()
        yield from gathered()

    partial = in_small_batches(docs).select("text").mapInArrow(count, "word string, n bigint")
    counts = staged(partial.groupBy("word").agg(F.sum("n").alias("n")), "words")
    as_frequent = F.sum("words").over(Window.orderBy(F.desc("n"))).alias("as_frequent")
    frequencies = counts.groupBy("n").agg(F.count("*").alias("words")).select("n", as_frequent)
    least = frequencies.where(F.col("as_frequent") <= most).agg(F.min("n")).first()[0]
    return counts.where(F.col("n") >= F.lit(least)).select("word")


def share_lexicon(words: DataFrame, definition: str):
    """Compile words into a lexicon file and send it to every executor; returns how to open it there.

    One task compiles all words, so there should be no more than some hundred thousand.
    """
    spark = words.sparkSession
    load = _shared(spark, definition)

    def compile_words(batches):
        words = [word for batch in batches for word in batch.column("word").to_pylist()]
        ids, lengths = load().merge(words)
        content, places = build_lexicon(dict(zip(words, map(np.ndarray.tolist, np.split(ids, np.cumsum(lengths)[:-1])), strict=True)))
        yield pa.RecordBatch.from_pydict({"content": [content], "places": [json.dumps(places)]})

    compiled = words.repartition(1).mapInArrow(compile_words, "content binary, places string").collect()
    content, places = (compiled[0]["content"], json.loads(compiled[0]["places"])) if compiled else build_lexicon({})
    path = run_folder(shared_folder(spark), "lexicon")
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    output = target.getFileSystem(spark._jsc.hadoopConfiguration()).create(target)
    output.write(bytes(content))
    output.close()
    spark.sparkContext.addFile(path)
    name = path.rpartition("/")[2]

    def open_lexicon() -> WordLexicon:
        if _LOADED.get("name") != name:
            _LOADED.update(name=name, lexicon=WordLexicon(SparkFiles.get(name), places))
        return _LOADED["lexicon"]

    return open_lexicon


class _KnownWords:
    """The ids of words met so far; each word is looked up or merged once until there are too many."""

    def __init__(self, bpe: WordBpe, lexicon: WordLexicon):
        self.bpe, self.lexicon = bpe, lexicon
        self._forget()

    def _forget(self) -> None:
        self.number: dict[str, int] = {}
        self.ids, self.lengths = np.empty(0, np.int32), np.empty(0, np.int64)

    def _learn(self, words: list[str]) -> None:
        places = self.lexicon.find(words)
        known = places >= 0
        looked_up = self.lexicon.lengths(places[known])
        merged, merged_lengths = self.bpe.merge([word for word, found in zip(words, known.tolist(), strict=True) if not found])
        ids = _runs(self.lexicon.ids, self.lexicon.offsets[places[known]], looked_up)
        self.ids = np.concatenate([self.ids, ids, merged])
        self.lengths = np.concatenate([self.lengths, looked_up, merged_lengths])
        order = np.argsort(~known, kind="stable").tolist()
        self.number.update(zip(map(words.__getitem__, order), range(len(self.number), len(self.lengths)), strict=True))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Token ids of each text; none for null."""
        rows = [self.bpe.words(text.as_py()) for text in texts]
        if len(self.number) > _REMEMBERED:
            self._forget()
        self._learn(list(set(chain.from_iterable(rows)).difference(self.number)))
        ends = np.cumsum([0, *map(len, rows)])
        at = np.fromiter(map(self.number.__getitem__, chain.from_iterable(rows)), np.int64, ends[-1])
        lengths = self.lengths[at]
        ids = _runs(self.ids, (np.cumsum(self.lengths) - self.lengths)[at], lengths)
        offsets = np.concatenate(([0], np.cumsum(lengths)))[ends]
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids, pa.int32()))


def _runs(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The runs of ``values`` that begin at ``starts``, one after another."""
    ends = np.cumsum(lengths)
    return values[np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)]


def _few_texts(batches):
    """The batches in parts of few texts, as the words of each part are held several times over."""
    for batch in batches:
        for start in range(0, batch.num_rows, _TEXTS_AT_ONCE):
            yield batch.slice(start, _TEXTS_AT_ONCE)


def _encoder(docs: DataFrame, vocabulary_path: str):
    """How tasks open the vocabulary, and a lexicon made for these texts."""
    with open(vocabulary_path, encoding="utf-8") as file:
        definition = file.read()
    return _shared(docs.sparkSession, definition), share_lexicon(frequent_words(docs, definition), definition)


def encode_texts(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """``doc_id`` and the token ``ids`` of every row's whole text; null and empty texts have none.

    ``vocabulary_path`` names the vocabulary's JSON file, read where the job starts.
    """
    load, open_lexicon = _encoder(docs, vocabulary_path)

    def encode(batches):
        known = _KnownWords(load(), open_lexicon())
        for batch in _few_texts(batches):
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), known.encode(batch.column("text"))], ["doc_id", "ids"])

    return in_small_batches(docs).select("doc_id", "text").mapInArrow(encode, "doc_id bigint, ids array<int>")


def decode_ids(encoded: DataFrame, vocabulary_path: str) -> DataFrame:
    """Adds ``decoded``, the text of each row's ``ids``; null ``ids`` give an empty text."""
    with open(vocabulary_path, encoding="utf-8") as file:
        load = _shared(encoded.sparkSession, file.read())

    def decode(batches):
        for batch in batches:
            yield batch.append_column("decoded", load().decode(batch.column("ids")).cast(pa.string()))

    return encoded.mapInArrow(decode, StructType([*encoded.schema, StructField("decoded", StringType())]))


def _sha256(texts: pa.Array) -> pa.Array:
    return pa.array([hashlib.sha256(text.as_buffer() or b"").hexdigest() for text in texts], pa.string())


def encoding_digests(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """Per row: the number of tokens, and SHA-256 digests of the ids and of the decoded text.

    Equal to digests of what :func:`encode_texts` and :func:`decode_ids` return,
    without moving the ids out of the task that finds them. Null and empty texts
    have no tokens.
    """
    load, open_lexicon = _encoder(docs, vocabulary_path)

    def digest(batches):
        known = _KnownWords(load(), open_lexicon())
        numbers = pa.array(map(str, range(len(known.bpe.names))), pa.large_string())
        for batch in _few_texts(batches):
            ids = known.encode(batch.column("text"))
            written = _joined(numbers, ids.values.to_numpy(), ids.offsets.to_numpy())
            columns = [batch.column("doc_id"), ids.value_lengths().cast(pa.int64()), _sha256(written), _sha256(known.bpe.decode(ids))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    schema = "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    return in_small_batches(docs).select("doc_id", "text").mapInArrow(digest, schema)


def document_tokens(spark, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encoding digests of all documents; ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return encoding_digests(spark.read.parquet(f"{tables_dir}/documents.parquet"), os.path.join(folder, "word_bpe_49k.json"))
