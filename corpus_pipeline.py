"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before kept and returns a DataFrame,
which is written as Parquet and read again as the next one's input:

1. `language`: drop texts without a letter or in none of the corpus's languages.
2. `quality`: drop texts that break the quality rules or are outliers.
3. `near_duplicates`: keep one document of each group of near-duplicates.
4. `mix`: take of each source what its weight asks for.
5. `pack`: fill training sequences of several lengths.

All but the last return the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm import bag_minhash, language_id, mixing, packing, quality_rules
from eventlens.llm.queries import SOURCE_WEIGHTS
from eventlens.llm.textscan import limit_batches
from eventlens.session import materialize

#: The least share of a text's n-grams that its language must know, as a part of what is
#: usual: of a language with many characters no filter knows as much as of one with few.
LEAST_LANGUAGE_SCORE = 0.5

#: The column that numbers the rows inside a stage, beside `DOCUMENT`, which holds the row itself.
ROW, DOCUMENT = "corpus_row", "corpus_document"


def language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep texts in one of the languages that the documents are labelled with.

    A missing language is filled in with the one found.
    """
    limit_batches(spark)
    filters = language_id.fit_languages(docs)
    found = docs.select(F.struct("*").alias("row"), language_id.identify(F.col("text"), filters).alias("found"))
    usual = F.broadcast(language_id.usual_scores(docs))
    kept = (found.join(usual, F.col("found.language") == F.col("language"), "left")
            .where((F.col("found.language") != language_id.UNKNOWN)
                   & (F.col("found.score") >= LEAST_LANGUAGE_SCORE * F.coalesce("usual", F.lit(0.0)))))
    return kept.select(*((F.coalesce("row.lang", "found.language") if c == "lang" else F.col("row")[c]).alias(c)
                         for c in docs.columns))


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the texts that the quality rules do not keep."""
    rows = _numbered(docs)
    judged = quality_rules.reject_outliers(rows.select(ROW, f"{DOCUMENT}.text", f"{DOCUMENT}.lang", f"{DOCUMENT}.source"), key=ROW)
    return _without(rows, judged.where(~F.col("kept")))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each class of near-duplicates, the first of those with the smallest id."""
    limit_batches(spark)
    rows = _numbered(docs)
    texts = rows.select(ROW, f"{DOCUMENT}.text")
    classes = materialize(bag_minhash.near_duplicates(texts, key=ROW).select(ROW, "class_id"), "classes")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", ROW))
    chosen = (classes.join(rows.select(ROW, f"{DOCUMENT}.doc_id"), ROW).groupBy("class_id").agg(first.alias("first"))
              .select(F.col(f"first.{ROW}").alias(ROW)))
    return _without(rows, classes.join(chosen, ROW, "left_anti"))


def _numbered(docs: DataFrame) -> DataFrame:
    """The documents with a number for each row, as ids may be missing or come twice.

    A document's own columns stay in a struct, so none of them clashes with the number.
    """
    return materialize(docs.select(F.monotonically_increasing_id().alias(ROW), F.struct("*").alias(DOCUMENT)), "numbered")


def _without(rows: DataFrame, dropped: DataFrame) -> DataFrame:
    """Drop rows by number: the list of those is shorter than that of the rows kept."""
    return rows.join(materialize(dropped.select(ROW), "dropped"), ROW, "left_anti").select(f"{DOCUMENT}.*")


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take whole and cut documents until each source has its share of the words."""
    _, cells = mixing.plan_mix(docs, SOURCE_WEIGHTS)
    return mixing.mixed_documents(docs, cells).withColumn("n_chars", F.length("text").cast("long"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row per training sequence with the documents, or pieces of them, that it holds."""
    limit_batches(spark)
    return packing.pack_sequences(docs)


STAGES = [("language", language), ("quality", quality), ("near_duplicates", near_duplicates),
          ("mix", mix), ("pack", pack)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
