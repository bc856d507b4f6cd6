"""Spelling variants against comparing all pairs of words."""

from __future__ import annotations

import random
from collections import Counter
from functools import cache

from cohortlift.llm import spelling_variants
from cohortlift.llm.spelling_variants import count_words, group_variants


def one_edit_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def expected(count: dict[str, int]) -> dict[str, tuple]:
    near = {w: [v for v in count if one_edit_apart(w, v)] for w in count}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda v: (-count[v], v), default=None)
        form[word] = best if best is not None and count[best] >= 5 * count[word] else None

    @cache
    def root(word: str) -> str:
        return root(form[word]) if form[word] else word

    return {w: (form[w], root(w), count[w], len(near[w]), count.get(form[w])) for w in count}


def made_up_words() -> dict[str, int]:
    """Invented words of few letters, with many variants, ties and chains of forms."""
    rng = random.Random(2)
    count = {"".join(rng.choice("abcé") for _ in range(rng.randrange(1, 9))): 5 ** rng.randrange(7) for _ in range(900)}
    for word in list(count)[:300]:
        at = rng.randrange(len(word))
        count.setdefault(word[:at] + rng.choice(["", "x", "ÿ"]) + word[at + 1 :], rng.randrange(1, 40))
    count.pop("", None)
    return count | {"a" * 3000: 7, "a" * 3001: 50, "a" * 1500 + "b" + "a" * 1499: 5}


def check(spark, count: dict[str, int]) -> None:
    words = spark.createDataFrame(list(count.items()), "word string, n long").repartition(3)
    got = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in group_variants(words).collect()}
    assert got == expected(count)


def test_variants_match_all_pairs(spark):
    check(spark, made_up_words())


def test_frequent_grams_and_long_lists_change_nothing(spark, monkeypatch):
    monkeypatch.setattr(spelling_variants, "FREQUENT", 5)
    monkeypatch.setattr(spelling_variants, "LONG_LIST", 3)
    check(spark, made_up_words())


def test_words_of_texts(spark):
    texts = ["Éclair éclair ECLAIR-eclair", None, "", "naïve Naïve×2 naïve", "x " * 9, "eclair's", "naïve"]
    docs = spark.createDataFrame([(t,) for t in texts], "text string").repartition(2)
    got = {r.word: r.n for r in count_words(docs, 5, 2).collect()}
    assert got == {"eclair": 3, "naïve": 3}
    assert Counter(r.word for r in count_words(docs, 1, 9).collect()) == {"x": 1}


def test_empty_table(spark):
    none = spark.createDataFrame([], "word string, n long")
    assert group_variants(none).collect() == []
    assert count_words(spark.createDataFrame([], "text string"), 1, 1).collect() == []
