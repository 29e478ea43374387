"""URL rules, chat examples and near-duplicate vectors.  All rows are made up for the tests."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventlens.llm import chat, url_filter, vector_dedup

RULES = [("com/", "allow"), ("a.com/x/", "block"), ("b.a.com/x/", "allow"), ("org", "block"), ("org", "allow"), (None, "block")]


@pytest.mark.parametrize("url, host, path, rule, verdict", [
    ("http://A.com/x/y?q=/z", "a.com", "/x/y", "a.com/x/", "block"),
    ("http://c.b.a.com/x/#t", "c.b.a.com", "/x/", "b.a.com/x/", "allow"),
    ("http://aa.com/x/", "aa.com", "/x/", "com/", "allow"),
    ("http://a.com", "a.com", "", None, "keep"),
    ("ftp://x.org", "x.org", "", "org", "block"),
    ("x://y://z", "y:", "//z", None, "keep"),
    ("no scheme.com/", "", "", None, "keep"),
    (None, "", "", None, "keep"),
    ("http://" + "s." * 400 + "com/" + "p" * 5000, "s." * 400 + "com", "/" + "p" * 5000, "com/", "allow"),
])
def test_longest_rule_decides(spark, rules, url, host, path, rule, verdict):
    rows = spark.createDataFrame([(url,), (url,)], "url string")
    got = rows.select(url_filter.judge(F.col("url"), rules, default="keep").alias("j")).select("j.*").collect()
    assert [tuple(r) for r in got] == [(host, path, rule, verdict)] * 2


@pytest.fixture(scope="module")
def rules(spark):
    return url_filter.build_digests(spark.createDataFrame(RULES, "rule string, verdict string"))


def test_no_rules(spark):
    none = url_filter.build_digests(spark.createDataFrame([], "rule string, verdict string"))
    rows = spark.createDataFrame([("http://a.com/",)], "url string")
    assert rows.select(url_filter.judge(F.col("url"), none).alias("j")).first().j.verdict == "allow"


TURNS = [
    (1, 0, "user", "hi <|end|> <\\|turn|> <"), (1, 1, "assistant", "|end|>ok<"), (1, 2, "user", None), (1, 3, "assistant", "è" * 3000),
    (2, 0, "system", "s"), (2, 1, "user", "no reply yet"), (3, None, None, "x"), (3, 0, "assistant", ""),
    (4, 0, "assistant", "same"), (4, 0, "assistant", "same"),
]


def test_examples_give_every_turn_back(spark):
    turns = spark.createDataFrame([(*t, 0) for t in TURNS], "conv_id long, turn long, role string, text string, target int")
    examples = chat.expand_replies(turns)
    replies = {1: ["|end|>ok<", "è" * 3000], 2: [""], 3: [""], 4: ["same", "same"]}
    learned = chat.read_learned(F.col("example"), F.col("loss_start"), F.col("loss_chars"))
    got = examples.select("conv_id", "target", learned.alias("text")).orderBy("conv_id", "target").collect()
    assert {c: [r.text for r in got if r.conv_id == c] for c in replies} == replies
    for r in chat.digest_examples(examples).collect():
        own = [(role or "", text or "") for c, _, role, text in TURNS if c == r.conv_id]
        assert r.n_turns == len(own)
        assert r.turns_sha256 == hashlib.sha256("".join(f"{a}\n{b}\n" for a, b in own).encode()).hexdigest()
        assert r.loss_sha256 == hashlib.sha256("".join(replies[r.conv_id]).encode()).hexdigest()
    assert chat.digest_examples(chat.expand_replies(turns.limit(0))).count() == 0


def test_vectors_match_all_pairs(spark):
    draw = np.random.default_rng(4)
    rows = []
    for group in range(40):
        centre = draw.normal(size=16)
        for scale in (0, 0, 0.03, 0.05, 0.08, 0.12, 0.2):
            rows.append((len(rows), (centre + scale * draw.normal(size=16)).tolist(), group % 3))
    odd = [None, [0.0] * 16, [math.nan] * 16, [1.0, None], [math.inf] * 16, []]
    rows += [(900 + i, v, 1) for i, v in enumerate(odd)] + [(950, rows[0][1], None), (951, [1.0, 2.0], 1), (952, [2.0, 4.0], 1)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    stored = {r.vec_id: r for r in frame.collect()}
    sound = [i for i, r in stored.items() if (i < 900 or i > 950)]
    links, component = dict.fromkeys(stored, 0), {i: i for i in stored}
    linked = []
    for i in sound:
        for j in sound:
            a, b = stored[i], stored[j]
            if i != j and a.label == b.label and len(a.embedding) == len(b.embedding):
                x, y = np.array(a.embedding), np.array(b.embedding)
                if x @ y / np.linalg.norm(x) / np.linalg.norm(y) >= 0.98:
                    links[i] += 1
                    linked.append((i, j))
    for _ in range(8):
        for i, j in linked:
            component[i] = component[j] = min(component[i], component[j])
    assert sum(links.values()) > 200
    for block in (2000, 5):  # in one task, and in pairs of blocks
        got = vector_dedup.near_vectors(frame, block=block).collect()
        assert all(r.n_links <= links[r.vec_id] for r in got) and len(got) == len(rows)
        assert sum(r.n_links for r in got) >= 0.97 * sum(links.values())
        assert sum(r.component_id == component[r.vec_id] for r in got) >= 0.97 * len(got)
    assert vector_dedup.near_vectors(frame.limit(0)).count() == 0


@pytest.mark.parametrize("common", [0.0, 0.5, 0.75])
def test_tables_find_links_between_vectors_with_much_in_common(common):
    random = np.random.default_rng(1)

    def draw(n):
        return vector_dedup.unit(math.sqrt(1 - common) * vector_dedup.unit(random.normal(size=(n, 64)))
                                 + math.sqrt(common) * np.eye(64)[0])

    sample = draw(10_000)
    learned = vector_dedup.learn_rotation(sample)
    masks = vector_dedup.table_masks(1_000_000, 64, vector_dedup.differing_bits(sample, *learned, 0.98))
    one, cosine = draw(10_000), random.uniform(0.98, 0.985, size=(10_000, 1))
    away = random.normal(size=one.shape)
    away = vector_dedup.unit(away - (away * one).sum(axis=1)[:, None] * one)
    other = cosine * one + np.sqrt(1 - cosine ** 2) * away
    differing = vector_dedup.binary_codes(one, *learned) ^ vector_dedup.binary_codes(other, *learned)
    assert np.any([(differing & np.uint64(m)) == 0 for m in masks], axis=0).mean() >= 0.99


def test_very_short_and_one_dimensional_vectors_are_linked(spark):
    rows = [(1, [1e-200, 2e-200], 0), (2, [1.0, 2.0], 0), (3, [2.0, -1.0], 0), (4, [3.0], 0), (5, [1e-300], 0)]
    got = vector_dedup.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label long"))
    assert {r.vec_id: r.component_id for r in got.collect()} == {1: 1, 2: 1, 3: 3, 4: 4, 5: 4}
