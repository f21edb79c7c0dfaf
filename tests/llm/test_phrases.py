"""Phrase counts and collocations against a plain count of every word sequence. All texts
are made up."""

import random
import re
from collections import Counter

import pytest

from drillyard.llm.phrases import collocations, count_phrases


def _texts():
    rng = random.Random(5)
    words = ["sea", "The", "wind", "of", "a", "Éte", "x-1", "ice", " b", "|"]
    rows = []
    for i in range(400):
        text = "".join(rng.choices(words, [9, 9, 5, 5, 3, 2, 1, 1, 1, 1])[0] + rng.choices([" ", "  ", "\t", ". ", "\n", ";"], [30, 2, 2, 2, 1, 1])[0] for _ in range(rng.randrange(40)))
        rows.append((i, text + " ever so slowly now" * (i % 3), rng.choice(["en", "de", None, "und"])))
    rows += [(400, None, "en"), (401, "", "de"), (402, " .;\t", "fr"), (403, "sea " * 3000, "en"), (403, "sea " * 3000, "en")]
    return rows


def _plain(rows, min_count):
    counts = Counter()
    for _, text, lang in rows:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", text):
            words = re.findall("[^ \t]+", piece)
            counts[lang or "und", ()] += len(words)
            counts.update((lang or "und", tuple(words[i : i + k])) for k in range(1, 6) for i in range(len(words) - k + 1))
    return {p: n for p, n in counts.items() if n >= min_count or (n and not p[1])}


def _ranked(counts, most):
    rows = []
    for (lang, words), a in counts.items():
        longer = [n for (other, w), n in counts.items() if other == lang and len(w) > len(words) and any(w[i : i + len(words)] == words for i in range(len(w)))]
        if len(words) < 2 or max(longer, default=0) >= a:
            continue
        n = counts[lang, ()]
        score, k = min((1000 * a * n // (counts[lang, words[:k]] * counts[lang, words[k:]]), k) for k in range(1, len(words)))
        rows.append((lang, -score, -a, " ".join(words).encode(), counts[lang, words[:k]], counts[lang, words[k:]], n))
    ranked = []
    for lang in {r[0] for r in rows}:
        own = sorted(r for r in rows if r[0] == lang)[:most]
        ranked += [(lang, i, r[3].decode(), -r[2], r[4], r[5], r[6], -r[1]) for i, r in enumerate(own, 1)]
    return sorted(ranked)


# With few pointers a task, prefixes of two to five words become crowded.
@pytest.mark.parametrize("task_pointers", [1 << 19, 300, 20])
def test_counts_and_ranking_equal_a_plain_count(spark, task_pointers):
    rows = _texts()
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string").repartition(5).selectExpr("*", "1 AS phrase", "2 AS n")
    counts = count_phrases(documents, min_count=12, task_pointers=task_pointers)
    expected = _plain(rows, 12)
    found = {(r["lang"], tuple(r["phrase"].split(" ")) if r["words"] else ()): r["n"] for r in counts.collect() if r["n"]}
    assert found == expected
    assert sorted(tuple(r) for r in collocations(counts, most=25).collect()) == _ranked(expected, 25)


def test_empty_table(spark):
    counts = count_phrases(spark.createDataFrame([], "text string, lang string"))
    assert collocations(counts, most=5).collect() == []
