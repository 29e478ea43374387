"""Operators on whole texts: language, toxicity, quality, rules, duplicates, mixing, packing.

All texts are made up for the tests.
"""

from __future__ import annotations

import collections
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventlens.llm import (bag_minhash, compression_quality, language_id, mixing, packing, quality_rules,
                           textscan, toxicity)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, key string, found int"
SYLLABLES = {"xx": ["ka", "lo", "mi", "tur", "en"], "yy": ["bri", "sha", "ou", "gne", "zy"]}
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def prose(lang: str, words: int, seed: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices(SYLLABLES[lang], k=draw.randint(1, 4))) for _ in range(words))


def table(spark, rows):
    """Rows of (doc_id, text, lang, source), with columns whose names the operators use inside."""
    return spark.createDataFrame([(i, t, lang, s, len(t or ""), "clash", 0) for i, t, lang, s in rows], SCHEMA)


@pytest.fixture(scope="module")
def corpus(spark):
    rows = [(i, prose("xx" if i % 3 else "yy", 10 + i % 90, i), "xx" if i % 3 else "yy", f"s{i % 2}")
            for i in range(300)]
    odd = [(1000, None, "xx", None), (1001, "", None, "s0"), (1002, " \t\n", "yy", "s1"), (1003, "12 34 !!", "xx", "s1"),
           (1004, prose("xx", 30000, 5), None, "s1"), (1005, prose("yy", 40, 6), None, None), (7, rows[7][1], "xx", "s1")]
    return table(spark, rows + odd)


@pytest.fixture
def nothing(spark):
    return table(spark, [])


def test_word_and_shingle_hashes_follow_the_words():
    texts = ["a bb  a\tbb ccc", None, "", "bb", "ccc a bb a bb ccc", "é" * 50]
    hashes = []
    for block in textscan.blocks(texts):
        found = textscan.words(block, textscan.is_space(block.points))
        windows = textscan.shingles(found, 5)
        hashes += [(found.hashes[a:b].tolist(), windows.hashes[c:d].tolist()) for a, b, c, d in
                   zip(found.bounds, found.bounds[1:], windows.bounds, windows.bounds[1:])]
    same = {}
    for text, (words, _) in zip(texts, hashes):
        assert len(words) == len(WORD.findall(text or ""))
        for word, value in zip(WORD.findall(text or ""), words):
            assert same.setdefault(word, value) == value
    assert len(set(same.values())) == len(same)
    assert [len(w) for _, w in hashes] == [1, 0, 0, 1, 2, 1]
    assert hashes[0][1][0] == hashes[4][1][1]


def test_language_is_found_on_texts_not_learned_from(corpus):
    filters = language_id.fit_languages(corpus.where("doc_id % 5 != 0"))
    rows = corpus.select("doc_id", "lang", language_id.identify(F.col("text"), filters).alias("p")).collect()
    assert filters.languages == ["xx", "yy"] and len(rows) == corpus.count()
    held_out = [r for r in rows if r.doc_id < 1000 and r.doc_id % 5 == 0]
    assert all(r.p.language == r.lang for r in held_out)
    odd = {r.doc_id: r.p for r in rows if r.doc_id >= 1000}
    assert {i for i, p in odd.items() if p.language == "und"} == {1000, 1001, 1002, 1003}
    assert odd[1004].language == "xx" and odd[1005].language == "yy"
    assert all(0 <= r.p.score <= 1 for r in rows)


def test_bloom_filters_return_every_language_that_holds_an_ngram():
    filters = language_id.LanguageFilters(["a", "b"], np.zeros((1 << 10, 1), np.uint64), 3, np.zeros(2))
    grams = textscan.mix(np.arange(1, 200, dtype=np.uint64))
    for bit, part in ((1, grams[:120]), (2, grams[80:])):
        for k in range(3):
            filters.rows[language_id._slot(part, k, 1 << 10), 0] |= np.uint64(bit)
    found = filters.contained(grams, 0)
    assert (found[:120] & 1 == 1).all() and (found[80:] & 2 == 2).all()


def test_empty_table_gives_no_language(nothing):
    filters = language_id.fit_languages(nothing)
    assert filters.languages == []
    assert nothing.select(language_id.identify(F.col("text"), filters)).count() == 0


@pytest.mark.parametrize("task", ["toxicity", "quality"])
def test_classifiers_separate_held_out_texts(spark, task):
    mark = (lambda t: t + " grumblo vexnak") if task == "toxicity" else (lambda t: t.replace(" ", " $$ ## "))
    texts = [(i, mark(prose("xx", 60, i)) if i % 4 == 0 else prose("xx", 60, i), "xx", "s") for i in range(600)]
    docs = table(spark, texts + [(9000, None, None, None), (9001, "", None, None)])
    labels = spark.createDataFrame([(i, int((i % 4 == 0) == (task == "toxicity"))) for i in range(600)],
                                   f"doc_id long, {'toxic' if task == 'toxicity' else 'quality'} int")
    learn = labels.where("doc_id % 3 != 0")
    if task == "toxicity":
        score = toxicity.toxicity(F.col("text"), toxicity.fit_toxicity(docs, learn))
    else:
        score = compression_quality.quality(F.col("text"), compression_quality.fit_quality(docs, learn))
    got = {r[0]: r[1] for r in docs.select("doc_id", score).collect()}
    right = [(got[i] >= 0.5) == ((i % 4 == 0) == (task == "toxicity")) for i in range(0, 600, 3)]
    assert sum(right) >= 0.98 * len(right)
    assert len(got) == 602 and all(0 <= s <= 1 for s in got.values())


def test_classifiers_without_labels_score_all_alike(spark, corpus):
    none = spark.createDataFrame([], "doc_id long, toxic int, quality int")
    models = (toxicity.toxicity(F.col("text"), toxicity.fit_toxicity(corpus, none)),
              compression_quality.quality(F.col("text"), compression_quality.fit_quality(corpus, none)))
    for score in models:
        assert {r[0] for r in corpus.select(score).collect()} == {0.5}


def repeated(words):
    places = collections.defaultdict(list)
    for i in range(len(words) - 4):
        places[tuple(words[i:i + 5])].append(i)
    return len({i + k for at in places.values() if len(at) > 1 for i in at for k in range(5)})


def test_quality_rules_count_and_reject(spark):
    rows = [(i, prose("xx", 40 + i % 30, i), "xx", "s0") for i in range(200)]
    odd = [(500, "a b c d e f a b c d e x y z a b c d e", "xx", "s0"), (501, None, None, None), (502, "", "xx", "s0"),
           (503, "line one\nline one\n \n \nline", "xx", "s0"), (504, prose("xx", 50, 1).replace(" ", " $#|% "), "xx", "s0"),
           (505, "w " * 400, "xx", "s0"), (506, prose("yy", 50, 3), "yy", "rare")]
    docs = table(spark, rows + odd + [rows[0]])
    got = quality_rules.reject_outliers(docs).collect()
    assert len(got) == docs.count()
    text = {i: t or "" for i, t, *_ in rows + odd}
    for r in got:
        words = WORD.findall(text[r.doc_id])
        lines = [x for x in text[r.doc_id].split("\n") if WORD.search(x)]
        assert (r.n_words, r.word_chars, r.n_repeat_words, r.n_dup_lines, r.n_symbols) == (
            len(words), sum(map(len, words)), repeated(words), len(lines) - len(set(lines)),
            sum(c in "#*$%&|<>" for c in text[r.doc_id]))
        assert r.base_failed == (len(words) < 10 or 100 * repeated(words) > 20 * len(words))
    kept = {r.doc_id for r in got if r.kept}
    assert kept == {i for i, *_ in rows} | {506}


def jaccard(a, b):
    bags = []
    for text in (a, b):
        words = WORD.findall(text)
        bags.append(collections.Counter(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))))
    return sum((bags[0] & bags[1]).values()) / sum((bags[0] | bags[1]).values())


def test_near_duplicates_match_all_pairs(spark):
    draw = random.Random(3)
    rows = []
    for group in range(12):
        base = prose("xx", 120, group).split()
        for copy in range(6):
            words = list(base)
            for _ in range(copy):
                words[draw.randrange(len(words))] = f"w{draw.random()}"
            rows.append((len(rows), " ".join(words), "xx", "s"))
    rows += [(200, "same few words", "xx", "s"), (201, "same  few\nwords", "xx", "s"), (202, None, "xx", "s"),
             (203, None, "xx", "s"), (204, " ", "xx", "s"), (205, "a a a a a a a a", "xx", "s"), (206, "a a a a a a", "xx", "s")]
    want = {i: i for i, *_ in rows}
    texts = [(i, t) for i, t, *_ in rows if WORD.search(t or "")]
    for _ in range(6):
        for i, a in texts:
            for j, b in texts:
                if want[i] != want[j] and jaccard(a, b) >= 0.8:
                    want[i] = want[j] = min(want[i], want[j])
    for block in (1000, 7):  # in one task, and in pairs of blocks
        got = bag_minhash.near_duplicates(table(spark, rows), block=block).collect()
        assert {r.doc_id: r.class_id for r in got} == want
        assert all(r.kept == (r.doc_id == r.class_id) for r in got)


def test_texts_with_very_many_copies_of_a_shingle_are_linked(spark):
    docs = table(spark, [(i, "ha " * n, "xx", "s") for i, n in enumerate((80_000, 80_100))])
    assert {r.class_id for r in bag_minhash.near_duplicates(docs).collect()} == {0}


def test_signatures_estimate_weighted_similarity_without_bias():
    draw = np.random.default_rng(5)
    elements = draw.integers(0, 1 << 48, 200).astype(np.uint64)
    a, b = draw.integers(1, 12, 200), draw.integers(1, 12, 200)
    registers = bag_minhash.bag_signatures(np.tile(elements, 2), np.repeat([0, 1], 200), np.concatenate([a, b]), 2, 20000)
    expected = np.minimum(a, b).sum() / np.maximum(a, b).sum()
    assert abs((registers[0] == registers[1]).mean() - expected) < 0.015


def test_mix_reaches_targets_and_agrees_on_reruns(corpus):
    sizes, cells = mixing.plan_mix(corpus, [5, 2, 1], shard_words=10_000)
    got = mixing.mixed_sizes(sizes, cells).collect()
    assert len(got) == corpus.count() and all(0 <= r.taken <= 3 * r["size"] for r in got)
    totals = collections.defaultdict(lambda: [0, 0.0, 0])
    for r in got:
        totals[r.source_size][0] += r["size"]
        totals[r.source_size][1] = r.target
        totals[r.source_size][2] += r.taken
    everything = sum(size for size, *_ in totals.values())
    assert sum(target for _, target, _ in totals.values()) == pytest.approx(everything)
    assert all(size == source_size and abs(taken - target) <= 32 * 8 and target <= 3 * size + 1e-6
               for source_size, (size, target, taken) in totals.items())
    again = mixing.mixed_sizes(*mixing.plan_mix(corpus, [5, 2, 1], shard_words=10_000)).collect()
    assert sorted(got) == sorted(again)
    taken = mixing.mixed_documents(corpus, cells)
    assert taken.columns == corpus.columns
    words = sum(len(WORD.findall(r.text or "")) for r in taken.collect())
    assert words == sum(r.taken for r in got)


def test_blocks_go_to_the_highest_quotients(spark):
    draw = random.Random(2)
    shards = {s: [draw.choice([0.0, 1.0, 50.0, 700.0]) * draw.random() for _ in range(9)] for s in range(20)}
    cells = spark.createDataFrame([(s, f"n{i}", w) for s, ws in shards.items() for i, w in enumerate(ws)],
                                  "shard long, source string, want double")
    got = {(r.shard, r.source): r.blocks for r in mixing.block_quotas(cells, 10).collect()}
    for s, wants in shards.items():
        won = [0] * len(wants)
        for _ in range(round(sum(wants) / 10)):
            won[max(range(len(wants)), key=lambda i: (wants[i] / (2 * won[i] + 1), -i))] += 1
        assert [got[s, f"n{i}"] for i in range(len(wants))] == won


def test_packing_returns_every_id_unchanged(spark):
    ids = [None, 1152921504606846977, -5, None]
    rows = spark.createDataFrame([(i, "three short words") for i in ids], "doc_id long, text string")
    got = [d for r in packing.pack_sequences(rows).collect() for d in r.docs]
    assert sorted(got, key=str) == sorted(ids, key=str)


def test_packed_sequences_hold_every_text(corpus):
    costs = {n: n * (1 + n / 1000) for n in (50, 120, 400)}
    got = packing.pack_sequences(corpus, costs=costs, task_chars=40_000).collect()
    back = collections.defaultdict(set)
    for r in got:
        assert r.length == sum(r.lengths) <= r.capacity
        assert r.capacity == min(n for n in costs if n >= r.length)
        for doc, start, length, text in zip(r.docs, r.starts, r.lengths, r.texts):
            assert len(WORD.findall(text)) == length
            back[doc].add((start, text))
    assert len({r.sequence for r in got}) == len(got)
    assert sum(len(r.docs) for r in got if 7 in r.docs) >= 2  # the repeated row is packed twice
    for r in corpus.collect():
        assert "".join(t for _, t in sorted(back[r.doc_id])) == (r.text or "")


def test_empty_tables(nothing):
    sizes, cells = mixing.plan_mix(nothing, [1.0])
    assert mixing.mixed_sizes(sizes, cells).count() == 0
    assert packing.pack_sequences(nothing).count() == 0
    assert bag_minhash.near_duplicates(nothing).count() == 0
    assert quality_rules.reject_outliers(nothing).count() == 0


def test_toxic_only_where_two_words_meet(spark):
    # The words are made up for the test; each alone is harmless.
    draw = random.Random(1)
    rows = []
    for i in range(600):
        marks = [w for w in ("grue", "snark") if draw.random() < 0.5]
        text = draw.choices(["oak", "elm", "ash", "fir", "yew"], k=30) + marks
        draw.shuffle(text)
        rows.append((i, " ".join(text), int(len(marks) == 2)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(docs.select("doc_id", "text"), docs.where("doc_id < 400").select("doc_id", "toxic"))
    judged = docs.where("doc_id >= 400").select("toxic", (toxicity.toxicity(F.col("text"), model) >= 0.5).alias("found"))
    assert judged.where("found != (toxic = 1)").count() <= 2
