"""Words whose polynomial hashes would collide stay apart in every operator that compares words."""

from __future__ import annotations

from cohortlift.llm.ngram_join import link_near_copies
from cohortlift.llm.substring_dedup import remove_repeated_passages


def twin_words() -> tuple[str, str]:
    """A word of 1,024 letters and the one with both letters swapped."""
    word = "".join("ab"[k.bit_count() % 2] for k in range(1024))
    return word, word.translate(str.maketrans("ab", "ba"))


def test_different_words_link_nothing(spark):
    docs = spark.createDataFrame(list(enumerate(twin_words())), "doc_id long, text string")
    assert {r.doc_id: r.component_id for r in link_near_copies(docs).collect()} == {0: 0, 1: 1}


def test_different_words_remove_nothing(spark):
    around = [f"w{k}" for k in range(34)]
    texts = [" ".join([*around[:17], word, *around[17:]]) for word in twin_words()]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.n_removed for r in remove_repeated_passages(docs).collect()} == {0}
    again = docs.union(docs.where("doc_id = 0"))
    assert sorted(r.n_removed for r in remove_repeated_passages(again).collect()) == [0, 35, 35]
