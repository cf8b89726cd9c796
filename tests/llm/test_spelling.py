"""Spelling variants against a plain search over all pairs."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter

from zoneflow.llm.spelling import document_word_forms, slipped_words, spelling_variants

LOWER = str.maketrans({code: code + 32 for code in range(65, 91)})


def one_apart(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    at = next((k for k in range(len(a)) if a[k] != b[k]), len(a))
    return a[at:] == b[at + 1 :] if len(a) < len(b) else a[at + 1 :] == b[at + 1 :]


def plain_variants(counts: dict[str, int]) -> dict[str, tuple]:
    near = {a: [b for b in counts if one_apart(a, b)] for a in counts}
    form = {}
    for a, others in near.items():
        best = min(others, key=lambda b: (-counts[b], b), default=None)
        form[a] = best if best and counts[best] >= 10 * counts[a] else None
    found = {}
    for a, n in counts.items():
        root = a
        while form[root]:
            root = form[root]
        found[a] = (form[a], root, n, len(near[a]), counts.get(form[a]))
    return found


def as_dict(frame) -> dict[str, tuple]:
    return {row.word: tuple(row)[1:] for row in frame.collect()}


def test_variants_equal_a_search_over_all_pairs(spark):
    random.seed(3)
    # Made-up words over few letters, so that many are near and many share their letter counts.
    words = {"".join(random.choices("enasé×", k=random.choice([1, 2, 3, 7, 8, 8, 9]))) for _ in range(1500)}
    words |= {"a" * 30_000, "a" * 30_001, "a" * 29_999 + "b"}
    counts = {word: random.choice([2, 2, 3, 25, 40, 400, 5000]) for word in words}
    frame = spark.createDataFrame(list(counts.items()), "word string, n bigint")
    assert as_dict(spelling_variants(frame)) == plain_variants(counts)


def test_chains_lead_to_the_last_form(spark):
    counts = {"abcdefgh": 2, "abcdefgi": 20, "abcdefji": 200, "abcdekji": 2000, "abcdlkji": 20000}
    found = as_dict(spelling_variants(spark.createDataFrame(list(counts.items()), "word string, n bigint")))
    assert {row[1] for row in found.values()} == {"abcdlkji"}
    assert found["abcdefgh"][0] == "abcdefgi"


def test_slipped_words_of_odd_texts(spark):
    rows = [(1, "Wörtlich wörtlich WöRTLICH kurz"), (2, None), (3, ""), (4, "wörtlich " * 5000), (None, "wörtlich-lich"), (4, "ÀÉÎÕÜÀÉ àéîõüàé")]
    expected = Counter()
    for doc_id, text in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = run.translate(LOWER)
            hashed = zlib.crc32(f"{'' if doc_id is None else doc_id}:{run}".encode())
            at = hashed % len(run)
            expected[run[:at] + run[at + 1 :] if hashed % 31 == 0 else run] += 1
    expected = {word: n for word, n in expected.items() if len(word) >= 7 and n >= 2}
    frame = spark.createDataFrame([(*row, "x") for row in rows], "doc_id bigint, text string, word string")
    assert {row.word: row.n for row in slipped_words(frame).collect()} == expected


def test_empty_table_gives_no_words(spark, tmp_path):
    spark.createDataFrame([], "doc_id bigint, text string").write.parquet(f"{tmp_path}/documents.parquet")
    assert document_word_forms(spark, str(tmp_path)).count() == 0
