"""Benchmark items planted in made-up documents are found; other documents are left alone."""

from __future__ import annotations

import random

from cohortlift.llm.decontamination import leaked_items


def test_leaks_are_found_and_clean_documents_are_not(spark):
    rng = random.Random(9)
    fresh = lambda n: [rng.choice("ka le mi no pu ra se ti".split()) + rng.choice(["bon", "dir", "gal", "lum"]) for _ in range(n)]
    items = [fresh(rng.randrange(12, 60)) for _ in range(30)] + [["two", "words"], []]
    docs, want = [], set()
    for i in range(200):
        text = fresh(rng.randrange(5, 300))
        if i % 4 == 0:
            k, at = rng.randrange(30), rng.randrange(len(text))
            passage = list(items[k])
            if i % 8 == 0:
                passage[-1] = "changed"
            text[at:at] = [w.upper() + rng.choice([",", ""]) for w in passage]
            want.add((i, k))
        docs.append((i, " ".join(text), "x"))
    docs += [(900, None, "x"), (901, "", "x"), (902, "Two words", "x"), (903, " ".join(items[3]), "x")]
    want |= {(902, 30), (903, 3)}
    documents = spark.createDataFrame(docs, "doc_id long, text string, item_id string")
    bench = spark.createDataFrame([(k, " ".join(w)) for k, w in enumerate(items)] + [(99, None)], "item_id long, text string")
    found = leaked_items(documents, bench).collect()
    assert {(r.doc_id, r.item_id) for r in found} == want
    assert len(found) == len(want)
    assert leaked_items(documents.limit(0), bench).collect() == []
    assert leaked_items(documents, bench.limit(0)).collect() == []


def test_items_with_as_many_changed_end_words_as_allowed_are_found(spark):
    rng = random.Random(4)
    fresh = lambda n: [f"w{rng.randrange(10**6)}" for _ in range(n)]
    items = [fresh(15 + k % 45) for k in range(270)]
    docs = []
    for k, item in enumerate(items):
        changed = (len(item) - 4) // 9
        docs.append((k, " ".join(fresh(20) + item[: len(item) - changed] + fresh(changed + 20))))
    documents = spark.createDataFrame(docs, "doc_id long, text string")
    bench = spark.createDataFrame([(k, " ".join(w)) for k, w in enumerate(items)], "item_id long, text string")
    found = leaked_items(documents, bench).collect()
    assert sorted((r.doc_id, r.item_id, r.first_word) for r in found) == [(k, k, 20) for k in range(len(items))]


def test_short_items_are_found_inside_long_texts(spark):
    long = [f"w{k}" for k in range(50)]
    docs = [(1, " ".join(long[:30] + ["Two", "words,"] + long[30:])), (2, " ".join(long)), (3, "just two words"), (4, "two")]
    bench = [(1, "two words"), (2, "w7"), (3, "w3 w4 w5 w6"), (4, "w3 w4 w6")]
    found = leaked_items(
        spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(bench, "item_id long, text string")
    )
    want = [(1, 1, 30), (1, 2, 7), (1, 3, 3), (2, 2, 7), (2, 3, 3), (3, 1, 1)]
    assert sorted((r.doc_id, r.item_id, r.first_word) for r in found.collect()) == want
