"""License notices in texts that are made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventlens.llm.license_notices import NOTICES, PHRASES
from eventlens.llm.license_scan import align, scan_notices, split_words

SCHEMA = "doc_id long, text string, notice string, row int, window long"


def docs(spark, texts):
    return spark.createDataFrame([(i, t, "clash", 1, 2) for i, t in texts], SCHEMA)


def test_phrases_equal_a_search_of_every_place(spark):
    draw = random.Random(4)
    pieces = ["under the MIT", "license", "Apache-License", "version 2", "CC BY", "nc", "cc", "é", "the", "under"]
    texts = [(i, " ".join(draw.choices(pieces, k=draw.randint(0, 30)))) for i in range(200)]
    texts += [(500, None), (501, ""), (502, "... !"), (None, "cc by nc"), (None, "cc by nc"), (None, "by nc"), (7, texts[7][1]),
              (503, "cc by nc " * 20000)]
    want = []
    for i, text in texts:
        found = split_words(text or "")
        places = [(n, k) for n, (_, phrase) in enumerate(PHRASES) for k in range(len(found))
                  if found[k:k + len(split_words(phrase))] == split_words(phrase)]
        want.append((i is None, i, len(found), sorted(places)))
    got = [(r.doc_id is None, r.doc_id, r.n_words, sorted((s.notice, s.begin) for s in r.spans))
           for r in scan_notices(docs(spark, texts), PHRASES).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert sum(bool(w[3]) for w in want) > 20


def test_changed_copies_of_long_notices(spark):
    draw = random.Random(5)
    place = max(range(len(NOTICES)), key=lambda i: len(split_words(NOTICES[i][1])))
    label, notice = NOTICES[place]
    words = split_words(notice)
    texts = []
    for i in range(12):
        copy = [*words]
        for at in sorted(draw.sample(range(2, len(words) - 2), i), reverse=True):
            copy[at:at + 1] = draw.choice([[], ["new"], [copy[at], "new"]])
        texts.append((i, " ".join(["before"] * 40 + copy + ["after"] * 40)))
    most = len(words) // 10
    for row in scan_notices(docs(spark, texts), NOTICES).collect():  # a text's id is its number of edits
        spans = [s for s in row.spans if s.notice == place]
        if row.doc_id <= most:
            assert len(spans) == 1 and spans[0].begin == 40 and spans[0].label == label
            assert spans[0].similarity >= 1 - row.doc_id / len(words) - 1e-9
    assert most < 12


def test_version_numbers_tell_licenses_apart(spark):
    texts = [(1, "GNU General Public License, version 3"), (2, "GNU General Public License, version 2")]
    found = scan_notices(docs(spark, texts), NOTICES).select("doc_id", F.array_sort("spans.label").alias("l"))
    assert {r.doc_id: r.l for r in found.collect()} == {1: ["gpl", "gpl-3"], 2: ["gpl"]}


def test_alignment_finds_separate_copies():
    text = np.array([9, 1, 2, 3, 4, 9, 9, 1, 3, 4, 9])
    assert align(np.array([1, 2, 3, 4]), text, 1) == [(1, 5, 0), (7, 10, 1)]
    assert align(np.array([1, 2]), np.zeros(0, np.int64), 1) == []


def test_no_texts_and_short_notices(spark):
    assert scan_notices(docs(spark, []), PHRASES).count() == 0
    with pytest.raises(ValueError):
        scan_notices(docs(spark, []), [("x", "two words")])
