"""Near copies, benchmark items and connected components against brute force."""

import random

from corpus_pipeline import distinct_documents
from zoneflow.llm.components import components
from zoneflow.llm.decontamination import find_contained_items, without_contained_items
from zoneflow.llm.similarity import similarity_groups


def shingle_set(text, size):
    words = (text or "").encode().lower().split()
    return {tuple(words[k : k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()


def brute_groups(texts, size, percent):
    sets = {k: shingle_set(text, size) for k, text in enumerate(texts, 1)}
    group = {k: k for k in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                linked = sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
                if linked and group[a] != group[b]:
                    group[a] = group[b] = min(group[a], group[b])
                    changed = True
    return {k: (len(sets[k]), group[k]) for k in sets}


def edited_copies(count, edits):
    rng = random.Random(3)
    words = [f"w{k}" for k in range(120)]
    for _ in range(count):
        copy = list(words)
        for _ in range(rng.randrange(edits)):
            copy[rng.randrange(len(copy))] = f"x{rng.randrange(10**6)}"
        yield " ".join(copy)


def test_groups_match_brute_force(documents):
    texts = [None, "", " \n", "one", "ONE", "one two", "a b c d", "a b c d", *edited_copies(60, 9)]
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in similarity_groups(documents(texts), 3, 90).collect()}
    assert got == brute_groups(texts, 3, 90)


def test_repeated_rows_and_empty_tables(documents):
    docs = documents(["a b c d e f"])
    assert [tuple(r) for r in similarity_groups(docs.union(docs)).collect()] == [(1, 2, 1), (1, 2, 1)]
    assert similarity_groups(documents([])).collect() == []


def test_components_of_a_chain_and_a_star(spark):
    links = [(k, k + 1) for k in range(1, 40)] + [(100, k) for k in range(101, 130)] + [(7, 7), (None, 3)]
    got = {r["node"]: r["component"] for r in components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert got == {k: 1 for k in range(1, 41)} | {k: 100 for k in range(100, 130)}


def test_items_inside_long_documents(spark, documents):
    rng = random.Random(5)
    noise = [f"n{rng.randrange(10**6)}" for _ in range(5000)]
    item = [f"q{k}" for k in range(40)]
    nearly = [*item[:20], "changed", *item[21:]]
    halves = [*item[:20], "cut"]
    texts = [" ".join([*noise[:2500], *part, *noise[2500:]]) for part in (item, nearly, halves)] + [None, ""]
    benchmark = spark.createDataFrame([(9, " ".join(item).upper()), (10, "too short"), (11, None)], "item_id bigint, text string")
    docs = documents(texts)
    got = {(r["doc_id"], r["item_id"]): round(r["containment"], 3) for r in find_contained_items(docs, benchmark).collect()}
    assert got == {(1, 9): 1.0, (2, 9): round(31 / 36, 3)}
    kept = without_contained_items(docs, benchmark)
    assert kept.columns == docs.columns and {r["doc_id"] for r in kept.collect()} == {3, 4, 5}


def test_no_short_item_is_missed(spark, documents):
    rng = random.Random(8)
    items = [[f"q{rng.randrange(10**6)}" for _ in range(5 + k % 10)] for k in range(400)]
    noise = [[f"n{rng.randrange(10**6)}" for _ in range(40)] for _ in items]
    texts = [" ".join([*around[:9], *item, *around[9:]]) for item, around in zip(items, noise, strict=True)]
    texts += [" ".join([*around, *item[:-1]]) for item, around in zip(items, noise, strict=True)]
    benchmark = spark.createDataFrame([(k, " ".join(item)) for k, item in enumerate(items, 1)], "item_id bigint, text string")
    got = {(r["doc_id"], r["item_id"]) for r in find_contained_items(documents(texts), benchmark).collect()}
    cut = {(400 + k, k) for k, item in enumerate(items, 1) if 100 * (len(item) - 5) >= 80 * (len(item) - 4)}
    assert cut and got == {(k, k) for k in range(1, 401)} | cut


def test_one_document_of_each_group_stays(spark):
    one, two, three = (" ".join(f"{letter}{k}" for k in range(40)) for letter in "abc")
    rows = [(1, one), (1, one), (2, one + " more"), (None, one), (None, two), (None, two), (7, three), (7, "another text with the same id"), (8, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = sorted(map(tuple, distinct_documents(spark, docs, "").collect()), key=str)
    assert got == sorted([(1, one), (None, two), (7, three), (7, "another text with the same id"), (8, None)], key=str)
