"""The operators of this package applied to the whole tables of one folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm import (bag_minhash, compression_quality, language_id, license_scan, mixing, packing,
                           quality_rules, toxicity, url_filter, vector_dedup)
from eventlens.llm.license_notices import NOTICES, PHRASES
from eventlens.llm.textscan import limit_batches


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    limit_batches(spark)
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def fold(key: Column, folds: int) -> Column:
    """The fold of a row, from the CRC-32 of its id as text."""
    return F.crc32(key.cast("string")) % folds


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of the labelled ones.

    Rows: doc_id, held_out (not learned from), lang_pred, score.
    """
    documents = table(spark, base_dir, "documents")
    held_out = fold(F.col("doc_id"), 5) == 0
    filters = language_id.fit_languages(documents.where(~held_out))
    return (documents.select("doc_id", held_out.alias("held_out"),
                             language_id.identify(F.col("text"), filters).alias("found"))
            .select("doc_id", "held_out", F.col("found.language").alias("lang_pred"), "found.score"))


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """The probability that each document is toxic, learned from two thirds of the labels.

    Rows: doc_id, held_out (not learned from), score, predicted (1 from 0.7 on).
    """
    documents, labels = table(spark, base_dir, "documents"), table(spark, base_dir, "labels")
    held_out = fold(F.col("doc_id"), 3) == 1
    model = toxicity.fit_toxicity(documents, labels.where(~held_out))
    return (documents.select("doc_id", held_out.alias("held_out"),
                             toxicity.toxicity(F.col("text"), model).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.7).cast("int")))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """The probability that each document is good text, learned from four fifths of the labels.

    Rows: doc_id, held_out (not learned from), score, predicted (1 from 0.3 on).
    """
    documents, labels = table(spark, base_dir, "documents"), table(spark, base_dir, "labels")
    held_out = fold(F.col("doc_id"), 5) == 0
    model = compression_quality.fit_quality(documents, labels.where(~held_out))
    return (documents.select("doc_id", held_out.alias("held_out"),
                             compression_quality.quality(F.col("text"), model).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.3).cast("int")))


#: Hosts and path starts with what happens to pages below them.
URL_RULES = [("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"),
             ("net/es/", "block"), ("net/fr/", "block")]


def page_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether the URL of each page is allowed, and the rule that says so.

    Rows: page_id, host, path, rule (null where none fits), verdict.
    """
    rules = url_filter.build_digests(spark.createDataFrame(URL_RULES, "rule string, verdict string"))
    return (table(spark, base_dir, "pages")
            .select("page_id", url_filter.judge(F.col("url"), rules).alias("found"))
            .select("page_id", "found.*"))


#: Sources in code-point order weigh so much, starting over after the last weight.
SOURCE_WEIGHTS = [5, 2, 1]


def document_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words a mix of the sources by weight takes of each document.

    Rows: doc_id, size, source_size and target of its source, taken.
    """
    sizes, cells = mixing.plan_mix(table(spark, base_dir, "documents"), SOURCE_WEIGHTS)
    return mixing.mixed_sizes(sizes, cells).withColumnRenamed("key", "doc_id")


def document_outliers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Text statistics of every document and whether the quality rules keep it.

    Rows: doc_id, n_words, the other counts, base_failed (too short or too
    repetitive), distance from ordinary texts of the same language and source, kept.
    """
    return quality_rules.reject_outliers(table(spark, base_dir, "documents"))


def document_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """The class of near-duplicates that each document belongs to.

    Rows: doc_id, class_id (its smallest doc_id), kept (one document per class).
    """
    return bag_minhash.near_duplicates(table(spark, base_dir, "documents"))


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents packed into training sequences of 512 to 8,192 words.

    Rows: sequence, capacity, length, and the arrays docs, starts, lengths and texts.
    """
    return packing.pack_sequences(table(spark, base_dir, "documents"))


def vector_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many vectors of the same label lie within a cosine of 0.98, and the group of each.

    Rows: vec_id, n_links, component_id (the smallest vec_id of the group), kept.
    """
    return vector_dedup.near_vectors(table(spark, base_dir, "embeddings"))


def document_licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """The licenses that each document names or quotes.

    Rows: doc_id, n_words; n_base, first_word, last_word and base_labels of the short
    phrases (how many places, where the first and last begin, which licenses); labels of
    all notices; score (the similarity of the best, 0 without any).
    """
    found = license_scan.scan_notices(table(spark, base_dir, "documents"), PHRASES + NOTICES)
    base = F.filter("spans", lambda s: (s["notice"] < len(PHRASES)) & (s["similarity"] == 1))

    def labels(spans: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda s: s["label"]))), ",")

    return (found.withColumn("base", base)
            .select("doc_id", "n_words", F.size("base").cast("long").alias("n_base"),
                    F.array_min("base.begin").alias("first_word"), F.array_max("base.begin").alias("last_word"),
                    labels(F.col("base")).alias("base_labels"), labels(F.col("spans")).alias("labels"),
                    F.coalesce(F.array_max("spans.similarity"), F.lit(0.0)).alias("score")))
