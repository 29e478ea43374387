"""Grouping of spelling variants: words that one edit turns into a far more frequent word.

Comparing all pairs of a vocabulary is out of the question, and so is looking up all
one-edit neighbours of each word over the whole alphabet.  Letters are therefore hashed to
four symbols.  Words one edit apart have reduced forms at most one edit apart, and a
reduced word has few neighbours.  These are generated and joined to the reduced forms of
the vocabulary, and the words behind each match are compared letter by letter.

Two things keep the join small.  Each pair is met from one side only: the longer word
generates the shorter one by a deletion, and of two words of equal length the one with the
lesser symbol generates the other by a replacement.  And as one edit leaves one half of a
word as it was, that half, unreduced, is part of the key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.session import materialize

#: Letters of words: those of Latin-1.
LETTERS = "A-Za-zÀ-ÿ"

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

SYMBOLS = ("0", "1", "2", "3")


def lower_ascii(text: Column) -> Column:
    """Lower-case A to Z and leave all other letters alone."""
    return F.translate(text, UPPER, UPPER.lower())


def count_words(documents: DataFrame, text: str = "text", letters: str = LETTERS,
                min_length: int = 7, min_count: int = 2) -> DataFrame:
    """``(word, n)`` for the words of at least `min_length` letters seen at least `min_count` times.

    A word is a longest run of `letters` with A to Z lower-cased.  Null texts have none.
    """
    runs = F.regexp_extract_all(F.col(text), F.lit(f"[{letters}]{{{min_length},}}"), F.lit(0))
    spelled = documents.select(F.explode(runs).alias("run")).groupBy("run").agg(F.count(F.lit(1)).alias("n"))
    return (spelled.groupBy(lower_ascii(F.col("run")).alias("word")).agg(F.sum("n").alias("n"))
            .where(F.col("n") >= min_count))


def reduced(word: Column) -> Column:
    """The word with each letter hashed to one of the symbols."""
    return F.array_join(F.transform(F.split(word, ""), lambda letter: (F.crc32(letter) % len(SYMBOLS)).cast("string")), "")


def near_pairs(words: DataFrame) -> DataFrame:
    """``(a, a_n, b, b_n)``, once for each two words that differ by exactly one edit.

    An edit inserts, deletes or replaces one code point.  `words` holds ``(word, n)``, each word once.
    """
    words = words.where(F.length("word") > 0).select("word", "n", reduced(F.col("word")).alias("short"))

    def key(near: Column, word: Column, head: Column) -> Column:
        """Of the reduced word `near` and the half of `word` that it shares with words spelled so."""
        half = F.floor((F.length(near) - 1) / 2).cast("int")
        kept = F.when(head, F.substr(word, F.lit(1), half)).otherwise(
            F.substr(word, F.length(word) - F.length(near) + half + 1))
        return F.xxhash64(near, head, kept)

    edits = (words.select("*", F.explode(F.sequence(F.lit(0), F.length("word") - 1)).alias("at"))
             .select("*", F.explode(F.array(*map(F.lit, ("", *SYMBOLS)))).alias("symbol"))
             .where((F.col("symbol") == "") | (F.col("symbol") >= F.substr("short", F.col("at") + 1, F.lit(1))))
             .withColumn("near", F.concat(F.substr("short", F.lit(1), F.col("at")), "symbol",
                                          F.substr("short", F.col("at") + 2))))
    head = F.col("at") >= F.floor((F.length("near") - 1) / 2)
    probes = edits.select(key(F.col("near"), F.col("word"), head).alias("key"),
                          F.col("word").alias("a"), F.col("n").alias("a_n"))
    index = (words.select("*", F.explode(F.array(F.lit(True), F.lit(False))).alias("head"))
             .select(key(F.col("short"), F.col("word"), F.col("head")).alias("key"),
                     F.col("word").alias("b"), F.col("n").alias("b_n")))
    found = probes.join(index, "key").where(F.levenshtein("a", "b", 1) == 1)
    ordered = F.array_sort(F.array(F.struct(F.col("a").alias("w"), F.col("a_n").alias("n")),
                                   F.struct(F.col("b").alias("w"), F.col("b_n").alias("n"))))
    return (found.select(ordered.alias("pair"))
            .select(F.col("pair")[0]["w"].alias("a"), F.col("pair")[0]["n"].alias("a_n"),
                    F.col("pair")[1]["w"].alias("b"), F.col("pair")[1]["n"].alias("b_n")).distinct())


def spelling_variants(words: DataFrame, ratio: int = 10) -> DataFrame:
    """``(word, form, root, n, n_near, form_n)`` for every row of `words`, which holds ``(word, n)``.

    `n_near` counts the words one edit away.  The most frequent of them, the first in
    code-point order among equals, is the word's `form` if it is at least `ratio` times as
    frequent as the word; `form_n` is its count.  `root` is where following forms ends, the
    word itself where it has none.  Words that come twice are added up; a null word or
    count is left out.
    """
    words = materialize(words.where(F.col("word").isNotNull() & F.col("n").isNotNull())
                        .groupBy("word").agg(F.sum("n").alias("n")), "vocabulary")
    near = near_pairs(words).select(F.explode(F.array(
        F.struct(F.col("a").alias("word"), F.struct((-F.col("b_n")).alias("rank"), F.col("b").alias("form")).alias("other")),
        F.struct(F.col("b").alias("word"), F.struct((-F.col("a_n")).alias("rank"), F.col("a").alias("form")).alias("other")))
    ).alias("link")).select("link.*")
    best = near.groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min("other").alias("best"))
    judged = (words.join(best, "word", "left")
              .withColumn("usual", -F.col("best.rank") >= ratio * F.col("n"))
              .select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
                      F.when(F.col("usual"), F.col("best.form")).alias("form"),
                      F.when(F.col("usual"), -F.col("best.rank")).alias("form_n")))
    judged = materialize(judged, "spelling-forms")
    roots = _roots(judged.where(F.col("form").isNotNull()).select("word", F.col("form").alias("root")))
    return (judged.join(roots, "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))


def _roots(links: DataFrame) -> DataFrame:
    """Follow links to their ends, doubling the distance each time."""
    while True:
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        links = materialize(links.join(onward, "root", "left")
                            .select("word", F.coalesce("next", "root").alias("root"),
                                    F.col("next").isNotNull().alias("moved")), "spelling-roots")
        if links.where("moved").isEmpty():
            return links.select("word", "root")
        links = links.select("word", "root")
