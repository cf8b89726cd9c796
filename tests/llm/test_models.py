"""Classifiers, language model, tokenizer, archives and vector search on small made-up rows."""

import hashlib
import os
import random

import numpy as np
from tokenizers import Tokenizer

from zoneflow.llm import context_tree
from zoneflow.llm.bpe import decode_ids, encode_texts, encoding_digests, frequent_words
from zoneflow.llm.context_tree import language_model_scores, train_context_tree
from zoneflow.llm.quality import quality_scores, train_quality
from zoneflow.llm.toxicity import severity, train_severity
from zoneflow.llm.vector_search import top_inner_products
from zoneflow.llm.web_archive import read_archives, write_archives

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def sentences(count, extra=()):
    rng = random.Random(count)
    words = "the river runs past old mills and quiet fields where people walk".split()
    for _ in range(count):
        yield " ".join(rng.choices(words, k=30) + rng.sample(list(extra), min(3, len(extra))))


def test_quality_on_held_out_texts(spark, documents):
    texts = [*sentences(60), *(text.upper().replace(" ", "!! ") for text in sentences(61))]
    labels = spark.createDataFrame([(k, int(k <= 60)) for k in range(1, 122) if k % 3], "doc_id bigint, quality int")
    docs = documents([*texts, None, ""])
    scores = {r["doc_id"]: r["score"] for r in quality_scores(docs, train_quality(docs, labels)).collect()}
    assert all((scores[k] >= 0.5) == (k <= 60) for k in range(1, 122)) and 0 <= scores[122] == scores[123] <= 1
    assert {r["score"] for r in quality_scores(docs, train_quality(docs, labels.limit(0))).collect()} == {0.5}


def test_severity_on_held_out_texts(spark, documents):
    insults = ("nitwit", "dunce", "oaf", "blockhead", "numskull")
    rng = random.Random(1)
    plain = [" ".join(f"w{rng.randrange(400):03}".translate(str.maketrans("0123456789", "abcdefghij")) for _ in range(40)) for _ in range(200)]
    texts = [text + (" " + " ".join(rng.sample(insults, 1 + k % 4)) if k % 2 else "") for k, text in enumerate(plain, 1)]
    labels = spark.createDataFrame([(k, k % 2) for k in range(1, 201) if k % 5], "doc_id bigint, toxic int")
    docs = documents([*texts, None])
    rows = {r["doc_id"]: r for r in severity(docs, train_severity(docs, labels)).collect()}
    assert sum(rows[k]["toxic"] == bool(k % 2) for k in range(5, 201, 5)) >= 38
    assert not rows[201]["toxic"] and all(0 <= r["severity"] <= 3 for r in rows.values())


def test_context_tree_is_a_distribution_that_learns(documents):
    docs = documents([*sentences(200), None, ""])
    tree = train_context_tree(docs)
    assert np.allclose((10.0 ** tree.logs.reshape(-1, 256)).sum(1), 1, atol=1e-4)
    assert tree.score("the old mills") > tree.score("zqx jkv wwwww")
    rows = {r["doc_id"]: r for r in language_model_scores(docs, "doc_id % 7 = 2").collect()}
    assert rows[201]["n_tokens"] == 1 == rows[201]["n_known"] and rows[201]["score"] == rows[202]["score"] < 0
    assert rows[2]["held_out"] and rows[2]["n_tokens"] == 31


def test_rare_contexts_predict_in_a_large_corpus(documents, monkeypatch):
    docs = documents([*sentences(3000), *["qzxvkjwpqy"] * 5])
    tree = train_context_tree(docs)
    assert tree.score("qzxvkjwpqy") > -8
    for most in (1 << 20, 500, 0):
        monkeypatch.setattr(context_tree, "_FREQUENT_CONTEXTS", most)
        rows = {r["doc_id"]: r["score"] for r in language_model_scores(docs, "false").collect()}
        assert np.allclose([rows[1], rows[3001]], [tree.score(next(sentences(3000))), tree.score("qzxvkjwpqy")])


def test_contexts_hold_the_bytes_of_all_scripts(documents):
    letters = "".join(map(chr, [*range(0x390, 0x3CF), *range(0x410, 0x450), *range(0x4E00, 0x4E80)]))
    tree = train_context_tree(documents([*[letters] * 20, *["été à la forêt"] * 200]))
    assert tree.score("été à la forêt") > -3


def test_tokens_equal_the_library(documents):
    texts = ["Don't stop: it's 2024!", "É é İ ΣΑΣ 日本 🎉 x<|endoftext|>y", "a" * 500, "one two\x1cthree", None, ""]
    library = Tokenizer.from_file(VOCABULARY)
    rows = {r["doc_id"]: r for r in decode_ids(encode_texts(documents(texts), VOCABULARY), VOCABULARY).collect()}
    for k, text in enumerate(texts, 1):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert rows[k]["ids"] == ids and rows[k]["decoded"] == library.decode(ids, skip_special_tokens=False)


def test_digests_equal_those_of_the_library(documents):
    long_words = ["b" * 65 + "-" + "é" * 90, "x1" * 200]
    texts = [" ".join(f"word{k}s, {chr(97 + k % 26) * (k % 9 + 1)}ing" for k in range(3000)), " ".join(["so", *long_words, "<|endoftext|>it's"]), " \n", None, "so"]
    library = Tokenizer.from_file(VOCABULARY)
    rows = {r["doc_id"]: tuple(r)[1:] for r in encoding_digests(documents(texts), VOCABULARY).collect()}
    for k, text in enumerate(texts, 1):
        ids = library.encode(text or "", add_special_tokens=False).ids
        written, decoded = " ".join(map(str, ids)), library.decode(ids, skip_special_tokens=False)
        assert rows[k] == (len(ids), *(hashlib.sha256(part.encode()).hexdigest() for part in (written, decoded)))
    assert encoding_digests(documents(texts).limit(0), VOCABULARY).count() == 0


def test_unknown_ids_are_skipped_in_decoding(spark):
    rows = [(1, [320, -5, None, 10**6, 321]), (2, None), (3, [])]
    ids = spark.createDataFrame(rows, "doc_id bigint, ids array<int>")
    library = Tokenizer.from_file(VOCABULARY)
    decoded = {r["doc_id"]: r["decoded"] for r in decode_ids(ids, VOCABULARY).collect()}
    assert decoded == {1: library.decode([320, 321], skip_special_tokens=False), 2: "", 3: ""}


def test_archives_store_a_large_payload_once(spark, tmp_path):
    large, small = "é\r\n\r\nWARC/1.1" * 200, "tiny"
    pages = [(1, "http://a/ b", large), (2, None, large), (3, "u", small), (4, "u", small), (5, "u", None), (9, "u", large)]
    write_archives(spark.createDataFrame(pages, "page_id bigint, url string, html string"), str(tmp_path / "archive"))
    rows = {r["page_id"]: r for r in read_archives(spark, str(tmp_path / "archive")).collect()}
    assert {k: (r["record_type"], r["refers_to"]) for k, r in rows.items()} == {
        1: ("revisit", 9), 2: ("revisit", 9), 3: ("response", None), 4: ("response", None), 5: ("response", None), 9: ("response", None)
    }
    assert bytes(rows[9]["payload"]).decode() == large and rows[1]["payload_bytes"] == len(large.encode())
    assert rows[1]["payload_digest"] == rows[9]["payload_digest"] and rows[5]["payload_bytes"] == 0


def test_archives_keep_all_payloads_of_a_repeated_page_id(spark, tmp_path):
    shared, own = "shared " * 300, "own " * 300
    pages = [(1, "u", shared), (1, "u", own), (2, "u", shared)]
    write_archives(spark.createDataFrame(pages, "page_id bigint, url string, html string"), str(tmp_path / "archive"))
    rows = read_archives(spark, str(tmp_path / "archive")).collect()
    assert sorted((r["page_id"], r["refers_to"] or 0, bytes(r["payload"] or b"").decode()) for r in rows) == [(1, 0, own), (1, 2, ""), (2, 0, shared)]


def test_search_equals_brute_force(spark):
    rng = np.random.default_rng(0)
    vectors = {k: rng.normal(size=8).round(1).tolist() for k in range(300)}
    rows = [*vectors.items(), (900, None), (901, [1.0, None]), (902, [float("nan")] * 8)]
    frame = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    whole = {k: np.floor(np.array(v) * 1024) for k, v in vectors.items()}
    got = {}
    for r in top_inner_products(frame, frame.where("vec_id % 50 = 0"), 5).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append((-r["score"], r["vec_id"]))
    assert got == {q: sorted((-int(whole[q] @ v), k) for k, v in whole.items() if k != q)[:5] for q in range(0, 300, 50)}


def test_frequent_words_are_counted_in_all_texts(documents):
    names = ["".join(chr(97 + int(digit)) for digit in f"{k:05}") for k in range(25_000)]
    docs = documents([*names, *names[::2500]])
    with open(VOCABULARY, encoding="utf-8") as file:
        words = frequent_words(docs, file.read(), most=10)
    assert sorted(row["word"] for row in words.collect()) == names[::2500]
