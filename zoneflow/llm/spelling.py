"""Spelling variants: frequent forms for words that differ from them by one character.

Words are arranged in a trie of letter counts: each level holds how often the
next group of letters occurs. One inserted character adds one to a single
count, one replaced character adds one to a count and takes one from another,
so a search walks the trie depth first with a budget of one surplus and one
deficit and compares spellings only in the few leaves it reaches.

Of two near words, exactly one finds the other: the one whose counts are lower
where they first differ. Subtrees under the first coarse counts are spread over
the tasks; a word goes to its own subtree, and as a query to each subtree that
the budget can reach.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zoneflow.llm.storage import staged

# Letters of one trie level each, frequent ones first; other letters share the last level.
_LEVELS = ("e", "n", "a", "i", "r", "s", "t", "o", "d", "u", "l", "c", "m", "g", "h", "p", "b", "f", "v", "kqwxyzj")
# The subtrees handed to tasks: summed counts of these successive levels.
_SUBTREES = ("enai", "rstod")
_LEVEL_OF = np.full(256, len(_LEVELS))
for _at, _letters in enumerate(_LEVELS):
    _LEVEL_OF[[ord(letter) for letter in _letters]] = _at

_LEAF = 32
_FRONTIER = 200_000
_WORDS_PER_PART = 500_000
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class _Words:
    """Words of code points up to U+00FF as flat arrays, with their counts per trie level."""

    def __init__(self, words: list[str]):
        self.words = words
        self.lengths = np.fromiter(map(len, words), np.int64, len(words))
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.codes = np.frombuffer("".join(words).encode("latin-1"), np.uint8)
        depth = len(_LEVELS) + 1
        cells = np.repeat(np.arange(len(words)) * depth, self.lengths) + _LEVEL_OF[self.codes]
        self.counts = np.bincount(cells, minlength=len(words) * depth).reshape(-1, depth)
        self.head, self.tail = (self._three(at) for at in (self.starts, self.starts + self.lengths - 3))

    def _three(self, at: np.ndarray) -> np.ndarray:
        """The three codes from a position on as one number."""
        codes = [self.codes[np.clip(at + k, 0, max(len(self.codes) - 1, 0))].astype(np.int32) for k in range(3)]
        return codes[0] << 16 | codes[1] << 8 | codes[2]


class CountTrie:
    """Words ordered by successive letter counts; a node is a range of that order."""

    def __init__(self, words: list[str]):
        self.held = _Words(words)
        self.order = np.lexsort(self.held.counts.T[::-1])
        self.children, self.bounds = [], []
        node = np.zeros(len(words), np.int64)
        for level in range(len(_LEVELS) + 1):
            keys = (node << 32) | self.held.counts[self.order, level]
            first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
            self.children.append(keys[first])
            self.bounds.append(np.append(first, len(words)))
            node = np.repeat(np.arange(len(first)), np.diff(self.bounds[-1]))

    def near(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a query and a held word one character apart that this query has to find."""
        asked = _Words(words)
        found = []
        stack = [(0, np.arange(len(words)), np.zeros(len(words), np.int64), np.zeros(len(words), np.int8))]
        while stack:
            level, query, node, spent = stack.pop()
            if len(query) > _FRONTIER:
                stack.append((level, query[_FRONTIER:], node[_FRONTIER:], spent[_FRONTIER:]))
                query, node, spent = query[:_FRONTIER], node[:_FRONTIER], spent[:_FRONTIER]
            query, node, spent = self._descend(level, asked, query, node, spent)
            sizes = self.bounds[level][node + 1] - self.bounds[level][node]
            leaf = (sizes <= _LEAF) | (level == len(_LEVELS))
            found.extend(self._compare(asked, query[leaf], self.bounds[level][node[leaf]], sizes[leaf]))
            if not leaf.all():
                stack.append((level + 1, query[~leaf], node[~leaf], spent[~leaf]))
        if not found:
            return np.empty(0, np.int64), np.empty(0, np.int64)
        return tuple(np.concatenate(side) for side in zip(*found, strict=True))

    def _descend(self, level: int, asked: _Words, query, node, spent):
        """Children with the same count, one more (once), or one less (once, after one more)."""
        moves = []
        for change, allowed, after in ((0, None, None), (1, spent == 0, 1), (-1, spent == 1, 2)):
            q, parent, state = (query, node, spent) if allowed is None else (query[allowed], node[allowed], spent[allowed])
            count = asked.counts[q, level] + change
            keys = (parent << 32) | np.maximum(count, 0)
            at = np.minimum(np.searchsorted(self.children[level], keys), len(self.children[level]) - 1)
            hit = (self.children[level][at] == keys) & (count >= 0)
            moves.append((q[hit], at[hit], state[hit] if after is None else np.full(hit.sum(), after, np.int8)))
        return tuple(np.concatenate(part) for part in zip(*moves, strict=True))

    def _compare(self, asked: _Words, query, start, sizes):
        """Verified pairs of the reached leaves, in pieces of bounded size."""
        ends = np.cumsum(sizes)
        cuts = np.searchsorted(ends, np.arange(_FRONTIER, ends[-1] + _FRONTIER, _FRONTIER), "right") if len(ends) else []
        low = 0
        for high in np.unique(np.append(cuts, len(query)).astype(np.int64)):
            if high > low:
                n = sizes[low:high]
                offset = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
                yield self._one_apart(asked, np.repeat(query[low:high], n), self.order[np.repeat(start[low:high], n) + offset])
                low = high

    def _one_apart(self, asked: _Words, query, held):
        """The pairs one character apart; from six characters on they share the first three or the last three."""
        longer = self.held.lengths[held] - asked.lengths[query]
        alike = (self.held.head[held] == asked.head[query]) | (self.held.tail[held] == asked.tail[query])
        fits = ((longer == 0) | (longer == 1)) & (alike | (asked.lengths[query] < 6))
        query, held, longer = query[fits], held[fits], longer[fits]
        near = one_character_apart(
            asked.codes, asked.starts[query], asked.lengths[query], self.held.codes, self.held.starts[held], longer
        )
        query, held = query[near], held[near]
        differences = self.held.counts[held] - asked.counts[query]
        first = differences[np.arange(len(query)), (differences != 0).argmax(1)] if len(query) else np.empty(0, np.int64)
        own = first > 0
        for at in np.flatnonzero(first == 0):
            own[at] = asked.words[query[at]] < self.held.words[held[at]]
        return query[own], held[own]


def one_character_apart(a, a_start, a_length, b, b_start, longer) -> np.ndarray:
    """Positions of the pairs that differ by exactly one character.

    ``b``'s word has ``longer`` (0 or 1) characters more than ``a``'s. All pairs
    advance one character at a time, and leave at their second difference.
    """
    pairs = np.arange(len(a_start))
    differing = np.zeros(len(a_start), np.int64)
    near = []
    at = 0
    while len(pairs):
        ended = a_length[pairs] <= at
        done = pairs[ended]
        near.append(done[(differing[done] == 1) | (longer[done] == 1)])
        pairs = pairs[~ended]
        code = a[a_start[pairs] + at]
        skipped = differing[pairs] * longer[pairs]
        other = code != b[b_start[pairs] + at + skipped]
        again = pairs[other]
        differing[again] += 1
        inserted = again[(longer[again] == 1) & (differing[again] == 1)]
        moved = a[a_start[inserted] + at] != b[b_start[inserted] + at + 1]
        differing[inserted[moved]] = 2
        pairs = pairs[differing[pairs] < 2]
        at += 1
    return np.sort(np.concatenate(near)) if near else np.empty(0, np.int64)


def _find_near(batches):
    """Near pairs in a partition sorted by subtree, with the words held there before the queries."""
    subtree, words, sizes, trie = None, [], [], None
    for batch in batches:
        keys = batch.column("subtree").dictionary_encode()
        roles = batch.column("is_query").to_numpy(zero_copy_only=False)
        marks = keys.indices.to_numpy() * 2 + roles
        cuts = [0, *(np.flatnonzero(np.diff(marks)) + 1).tolist(), len(marks)]
        for low, high in zip(cuts, cuts[1:], strict=False):
            if low == high:
                continue
            key = keys.dictionary[keys.indices[low].as_py()].as_py()
            if key != subtree:
                subtree, words, sizes, trie = key, [], [], None
            own, n = batch.column("word").slice(low, high - low).to_pylist(), batch.column("n").slice(low, high - low)
            if not roles[low]:
                words += own
                sizes.append(n.to_numpy())
                continue
            if trie is None and words:
                trie, sizes = CountTrie(words), [np.concatenate(sizes)]
            if trie is None:
                continue
            query, held = trie.near(own)
            if len(query):
                left, right = pa.array(own).take(pa.array(query)), pa.array([words[at] for at in held])
                yield pa.RecordBatch.from_arrays(
                    [pa.concat_arrays([left, right]), pa.concat_arrays([right, left]), pa.concat_arrays([pa.array(sizes[0][held]), n.take(pa.array(query))])],
                    ["word", "near", "near_n"],
                )


def _subtree(changes: dict[int, int]) -> Column:
    counts = [F.length("word") - F.length(F.translate("word", letters, "")) for letters in _SUBTREES]
    return F.concat_ws(" ", *(count + changes.get(at, 0) for at, count in enumerate(counts)))


def near_words(words: DataFrame) -> DataFrame:
    """Every pair of words that are exactly one inserted, deleted or replaced character apart.

    ``words`` has distinct ``word`` values of code points up to U+00FF, and
    ``n``. Returns ``word``, ``near`` and ``near_n``, each pair in both
    directions. A subtree of more than half a million words is searched in parts.
    """
    tops = range(len(_SUBTREES))
    reached = [{}, *({more: 1} for more in tops), *({more: 1, less: -1} for more, less in combinations(tops, 2))]
    sized = words.groupBy(_subtree({}).alias("subtree")).agg(F.ceil(F.count("*") / _WORDS_PER_PART).cast("int").alias("parts"))
    places = [F.struct(F.lit(False).alias("is_query"), _subtree({}).alias("subtree"))]
    places += [F.struct(F.lit(True).alias("is_query"), _subtree(changes).alias("subtree")) for changes in reached]
    placed = words.select("word", "n", F.inline(F.array(*places))).join(staged(sized, "subtrees"), "subtree")
    own = F.array(F.pmod(F.xxhash64("word"), F.col("parts")).cast("int"))
    parts = F.when(F.col("is_query"), F.sequence(F.lit(0), F.col("parts") - 1)).otherwise(own)
    placed = placed.select("word", "n", "is_query", "subtree", F.explode(parts).alias("part"))
    placed = placed.select("word", "n", "is_query", F.concat_ws("/", "subtree", "part").alias("subtree"))
    tasks = placed.repartition("subtree").sortWithinPartitions("subtree", "is_query")
    return tasks.mapInArrow(_find_near, "word string, near string, near_n bigint")


def _roots(forms: DataFrame) -> DataFrame:
    """The last word that is reached from each word by following forms."""
    roots = staged(forms.select("word", F.col("form").alias("root")), "roots")
    while not roots.join(roots.select(F.col("word").alias("root")), "root", "left_semi").isEmpty():
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = staged(roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root")), "roots")
    return roots


def spelling_variants(words: DataFrame, ratio: int = 10) -> DataFrame:
    """For each word its more frequent form, if any, and the form at the end of that chain.

    ``words`` has distinct words and their counts ``n``. A word's form is the
    near word with the largest count, ties going to the smallest in code-point
    order, if it is at least ``ratio`` times as frequent. Returns ``word``,
    ``form``, ``root``, ``n``, ``n_near`` and ``form_n``; a word without a form
    is its own root.
    """
    words = staged(words.select("word", "n"), "words")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("form"))).alias("best")
    around = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best)
    found = words.join(around, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), "best.form", (-F.col("best.less")).alias("form_n")
    )
    frequent = F.col("form_n") >= ratio * F.col("n")
    found = staged(found.withColumns({c: F.when(frequent, F.col(c)) for c in ("form", "form_n")}), "variants")
    roots = _roots(found.where("form is not null"))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def slipped_words(docs: DataFrame, shortest: int = 7, fewest: int = 2) -> DataFrame:
    """Counts of the Latin words of all texts, after one word in 31 has lost a character.

    Words are maximal runs of ``A-Z``, ``a-z`` and U+00C0 to U+00FF with ``A-Z``
    lowered. The slip depends only on the document's id and the word, so it is
    the same on each run; it gives the corpus misspellings whose right form is
    known. Null texts have no words; a missing id counts as an empty one. Kept
    are words of at least ``shortest`` characters that occur ``fewest`` times.
    """
    long_runs = F.regexp_extract_all("text", F.lit(f"([A-Za-zÀ-ÿ]{{{shortest},}})"), F.lit(1))
    runs = docs.select(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("id"), F.explode(long_runs).alias("run"))
    runs = runs.select("id", F.translate("run", _UPPER, _LOWER).alias("word"))
    runs = runs.select("word", F.crc32(F.concat_ws(":", "id", "word").cast("binary")).alias("hash"))
    at = F.pmod("hash", F.length("word")).cast("int")
    cut = F.concat(F.substring("word", F.lit(1), at), F.substring("word", at + 2, F.length("word")))
    words = runs.select(F.when(F.col("hash") % 31 == 0, cut).otherwise(F.col("word")).alias("word"))
    counted = words.where(F.length("word") >= shortest).groupBy("word").agg(F.count("*").alias("n"))
    return counted.where(F.col("n") >= fewest)


def document_word_forms(spark, tables_dir: str) -> DataFrame:
    """Spelling variants among the words of all documents."""
    return spelling_variants(slipped_words(spark.read.parquet(f"{tables_dir}/documents.parquet")))
