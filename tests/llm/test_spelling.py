"""Spelling variants against a comparison of all pairs.  All words are made up for the tests."""

from __future__ import annotations

import random

import pytest

from eventlens.llm import spelling


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


@pytest.mark.parametrize("letters, longest, seed", [("ab", 7, 1), ("abcdé", 5, 2), ("aé\U0001F600", 4, 3)])
def test_variants_equal_a_comparison_of_all_pairs(spark, letters, longest, seed):
    draw = random.Random(seed)
    counts = {"".join(draw.choices(letters, k=draw.randint(1, longest))): draw.choice([1, 2, 3, 30, 300, 3000])
              for _ in range(150)}
    form, near = {}, {w: [v for v in counts if edits(v, w) == 1] for w in counts}
    for word, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        if best is not None and counts[best] >= 10 * counts[word]:
            form[word] = best

    def root(word):
        return root(form[word]) if word in form else word

    got = spelling.spelling_variants(spark.createDataFrame([*counts.items()], "word string, n long")).collect()
    assert sorted(map(tuple, got)) == sorted(
        (w, form.get(w), root(w), n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items())
    assert any(root(w) != form[w] for w in form)


def test_words_of_texts(spark):
    texts = ["Running RUNNING running-dog", "Ärunning", "runningx", None, "", "running " * 30000]
    docs = spark.createDataFrame([(t, "clash", 1) for t in texts], "text string, word string, n int")
    got = {r.word: r.n for r in spelling.count_words(docs, min_count=1).collect()}
    assert got == {"running": 30003, "Ärunning": 1, "runningx": 1}
    assert {r.word for r in spelling.count_words(docs).collect()} == {"running"}


def test_odd_vocabularies(spark):
    schema = "word string, n long"
    assert spelling.spelling_variants(spark.createDataFrame([], schema)).count() == 0
    rows = [(None, 5), ("alone", None), ("", 3), ("twice", 30), ("twice", 70), ("twicé", 10)]
    got = {tuple(r) for r in spelling.spelling_variants(spark.createDataFrame(rows, schema)).collect()}
    assert got == {("", None, "", 3, 0, None), ("twice", None, "twice", 100, 1, None), ("twicé", "twice", "twice", 10, 1, 100)}
