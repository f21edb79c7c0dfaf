"""Near words and forms against comparing all pairs. All words are made up."""

import random
from collections import Counter

import pytest

from drillyard.llm.spelling import letter_runs, near_words, variant_forms


def _one_edit(a, b):
    if len(a) < len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(a) == len(b) + 1 and any(a[:i] + a[i + 1 :] == b for i in range(len(a)))


def _words():
    rng = random.Random(3)
    words = {"".join(rng.choices("abé", k=rng.randrange(1, 9))) for _ in range(400)}
    long = "stone" * 60
    return sorted(words | {long, long[:-1], long[:150] + "x" + long[151:], "aaaaaaaa", "aaaaaaa", "ab" * 90})


# With few words a state, states are split down to single letters.
@pytest.mark.parametrize("state_words", [20_000, 3])
def test_near_words_equal_all_pairs(spark, state_words):
    words = _words()
    found = [tuple(r) for r in near_words(spark.createDataFrame([(w,) for w in words], "word string").repartition(4), state_words).collect()]
    assert len(found) == len(set(found))
    assert set(found) == {(a, b) for a in words for b in words if _one_edit(a, b)}


def test_forms_lead_to_the_most_frequent_near_word(spark):
    n = {"kitchen": 5000, "kitchem": 300, "kitchemm": 20, "kitchemmm": 2, "kitchens": 600, "lantern": 30, "lantarn": 3, "lantorn": 4, "lonely": 50, "oncewas": 1, "harbour": 20, "harbours": 200, "harboure": 200}
    rows = [(w,) for w, k in n.items() for _ in range(k)] + [(None,)]
    found = {r["word"]: r for r in variant_forms(spark.createDataFrame(rows, "word string")).collect()}
    words = [w for w, k in n.items() if k > 1 and len(w) > 6]
    assert {w: r["n"] for w, r in found.items()} == {w: n[w] for w in words}
    for w in words:
        near = [v for v in words if _one_edit(v, w)]
        best = min(near, key=lambda v: (-n[v], v), default=None)
        form = best if best and n[best] >= 10 * n[w] else None
        assert (found[w]["n_near"], found[w]["form"], found[w]["form_n"]) == (len(near), form, n[form] if form else None)
    assert found["kitchemmm"]["root"] == "kitchen" and found["harbour"]["root"] == "harboure" and found["lantern"]["root"] == "lantern"


def test_letter_runs_of_odd_texts(spark):
    texts = [(1, "Überall ABCdefgh_ijklmno"), (2, None), (3, ""), (4, "ß" * 70_000), (1, "Überall")]
    runs = letter_runs(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert Counter((r["doc_id"], r["word"]) for r in runs) == Counter([(1, "Überall"), (1, "abcdefgh"), (1, "ijklmno"), (4, "ß" * 70_000), (1, "Überall")])
    assert variant_forms(letter_runs(spark.createDataFrame([], "doc_id long, text string"))).collect() == []
