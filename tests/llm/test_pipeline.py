"""The stages from raw documents to packed sequences, over the table with odd rows."""

from __future__ import annotations

import random

import corpus_pipeline
from eventlens.llm import language_id


def test_each_stage_keeps_the_columns_and_narrows_the_corpus(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    counts = [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result = corpus_pipeline.materialize(stage(spark, docs, odd_dir), f"test-{name}")
        assert result.columns == docs.columns
        docs = result
        counts.append(docs.count())
    assert counts[0] > counts[1] > counts[2] > counts[3] > 0
    assert docs.where("text is null or lang is null").count() == 0
    packed = corpus_pipeline.pack(spark, docs, odd_dir)
    assert {d for r in packed.collect() for d in r.docs} == {r.doc_id for r in docs.collect()}


def test_no_documents(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, odd_dir).count() == 0


def test_rows_with_missing_or_repeated_ids_are_judged_one_by_one(spark):
    # The texts are made up for the test.
    a, b, c = (" ".join(f"{name}{i}" for i in range(40)) for name in ("ash", "birch", "cedar"))
    schema = "doc_id long, text string, lang string, source string, n_chars long"

    def left(stage, rows):
        docs = spark.createDataFrame([(i, t, "xx", "s", len(t)) for i, t in rows], schema).selectExpr("*", "'clash' AS corpus_row")
        return sorted((r.text, r.doc_id) for r in stage(spark, docs, "").collect())

    assert left(corpus_pipeline.near_duplicates, [(1, a), (1, a), (None, b), (None, b), (None, c), (5, c), (4, c)]) == [
        (a, 1), (b, None), (c, 4)]
    assert left(corpus_pipeline.quality, [(2, a), (2, "too short"), (None, "too short"), (None, b)]) == [(a, 2), (b, None)]


def test_languages_with_many_characters_and_rare_ones_are_kept(spark):
    # Both languages and all texts are made up for the test.
    draw = random.Random(3)
    signs = ["".join(chr(0x4E00 + draw.randrange(3000)) for _ in range(2)) for _ in range(1500)]
    syllables = ["ka", "lo", "mi", "tur", "en"]
    texts = [("many", "\u3002".join(draw.choices(signs, [1 / (i + 9) for i in range(1500)], k=2)[0] + draw.choice(signs[:40])
                                   for _ in range(80))) for _ in range(200)]
    texts += [("few", " ".join("".join(draw.choices(syllables, k=3)) for _ in range(60))) for _ in range(200)]
    texts += [(f"rare{i}", chr(0xAC00 + i) * 9) for i in range(300)]
    docs = spark.createDataFrame([(i, t, lang, "s", len(t)) for i, (lang, t) in enumerate(texts)],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    usual = {r.language: r.usual for r in language_id.usual_scores(docs).collect()}
    assert usual["many"] < 0.5 < usual["few"]
    assert corpus_pipeline.language(spark, docs, "").count() == len(texts)
    assert len(language_id.fit_languages(docs).languages) == 302


def test_languages_are_learned_from_every_text(spark):
    # Each of the made-up texts is one sign that no other has.
    docs = spark.createDataFrame([(i, chr(0xAC00 + i), "xx") for i in range(6000)], "doc_id long, text string, lang string")
    found = docs.select(language_id.identify(docs.text, language_id.fit_languages(docs)).alias("found"))
    assert found.where("found.score > 0.5").count() == 6000
