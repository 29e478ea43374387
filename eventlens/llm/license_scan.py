"""License notices in texts, found by diagonal voting.

All windows of three words of every text are hashed and joined to the places where the
notices hold the same window.  Each match votes for a diagonal: the place in the text at
which the notice would begin.  A copy of a notice gives many votes on one diagonal, or on
neighbouring ones where words were added or left out.  Neighbouring diagonals are merged, and
what has enough votes is compared with the notice word by word.
"""

from __future__ import annotations

import dataclasses
import math
import re

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.llm.textscan import Block, blocks, shingles, words
from eventlens.session import materialize

#: Words per window.  A notice needs at least as many.
WIDTH = 3

#: The part of a notice's words that may be added, missing or different.  Below ten words
#: none may, as a version number decides which license it is.
MOST_EDITS = 0.1

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

LOWER = {ord(c): ord(c.lower()) for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}


def split_words(text: str) -> list[str]:
    """Runs of digits, letters a to z and all beyond ASCII, with A to Z lower-cased."""
    return WORD.findall(text.translate(LOWER))


def _lowered(block: Block) -> tuple[Block, np.ndarray]:
    """The block with A to Z lower-cased, and whether each code point separates words."""
    points = block.points + np.where(block.points - np.uint32(65) < 26, np.uint32(32), np.uint32(0))
    word = (points - np.uint32(48) < 10) | (points - np.uint32(97) < 26) | (points >= 128)
    return dataclasses.replace(block, points=points), ~word


def rolling_windows(text: Column) -> Column:
    """A struct of the text's number of words and the hash of each window of `WIDTH` words."""
    @F.pandas_udf("n_words long, windows array<long>")
    def scan(texts: pd.Series) -> pd.DataFrame:
        counts, windows = np.zeros(len(texts), np.int64), []
        for block in blocks(texts):
            found = words(*_lowered(block))
            n = np.diff(found.bounds)
            counts[block.first:block.first + len(block)] = n
            rolling = shingles(found, WIDTH)
            values, cuts = rolling.hashes.view(np.int64), rolling.bounds
            windows += [values[a:b] if k >= WIDTH else values[:0] for a, b, k in zip(cuts, cuts[1:], n)]
        return pd.DataFrame({"n_words": counts, "windows": windows})

    return scan(text)


def align(notice: np.ndarray, text: np.ndarray, most: int) -> list[tuple[int, int, int]]:
    """``(begin, end, edits)`` of stretches of `text` that `most` edits turn into `notice`.

    Both are arrays of numbered words.  The best stretch comes first; later ones do not overlap it.
    """
    if not len(text):
        return []
    unit = 1 << 32  # an alignment is its edits times this, less the place where it begins
    at = np.arange(len(text) + 1, dtype=np.int64)
    best = -at
    for word in notice:
        step = best + unit
        step[1:] = np.minimum(step[1:], best[:-1] + np.where(text == word, 0, unit))
        best = np.minimum.accumulate(step - at * unit) + at * unit
    edits = -(-best // unit)
    begin = edits * unit - best
    found = []
    open_ends = (edits <= most) & (begin < at)
    while open_ends.any():
        end = int(np.flatnonzero(open_ends)[np.argmin(edits[open_ends])])
        first = int(begin[end])
        found.append((first, end, int(edits[end])))
        open_ends &= (at <= first) | (begin >= end)
    return found


def _compare(notices: dict[int, tuple[str, list[str]]]):
    """Compare the merged diagonals of each text with their notices."""
    @F.pandas_udf("array<struct<notice:int,label:string,begin:long,end:long,similarity:double>>")
    def compare(texts: pd.Series, places: pd.Series) -> pd.Series:
        out = []
        for text, here in zip(texts, places):
            numbers: dict[str, int] = {}
            numbered = np.array([numbers.setdefault(w, len(numbers)) for w in split_words(text or "")], np.int64)
            spans = set()
            for place in here:
                label, wanted = notices[place["notice"]]
                low = max(0, place["first"])
                found = align(np.array([numbers.get(w, -1) for w in wanted]), numbered[low:max(low, place["last"])],
                              int(MOST_EDITS * len(wanted)))
                spans |= {(place["notice"], label, low + a, low + b, 1 - edits / len(wanted)) for a, b, edits in found}
            out.append([dict(zip(("notice", "label", "begin", "end", "similarity"), s)) for s in sorted(spans)])
        return pd.Series(out)

    return compare


def scan_notices(documents: DataFrame, notices: list[tuple[str, str]], key: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """``(key, n_words, spans)`` for every row, with the license notices in its text.

    `spans` lists structs of `notice` (its place in `notices`), its `label`, `begin` and
    `end` in words from 0, and the `similarity`, 1 less the edited part.  It is empty where
    nothing was found, as for null and empty texts.  Rows may share a key or have none.
    """
    wanted = {i: (label, split_words(notice)) for i, (label, notice) in enumerate(notices)}
    if short := [notice for i, (_, notice) in enumerate(notices) if len(wanted[i][1]) < WIDTH]:
        raise ValueError(f"notices need at least {WIDTH} words: {short}")
    spark = documents.sparkSession
    sizes = [(i, notice, len(words), int(MOST_EDITS * len(words)))
             for (i, (_, words)), (_, notice) in zip(wanted.items(), notices)]
    # An edit changes at most `WIDTH` windows, so a copy keeps this many votes.
    templates = (spark.createDataFrame([(*s, max(1, s[2] - WIDTH + 1 - WIDTH * s[3])) for s in sizes],
                                       "notice int, text string, size int, slack int, least int")
                 .select("notice", "size", "slack", "least",
                         F.posexplode(rolling_windows(F.col("text"))["windows"]).alias("place", "window")))
    rows = (documents.select(F.col(key).alias("key"), F.xxhash64(text).alias("digest"),
                             F.monotonically_increasing_id().alias("row"), rolling_windows(F.col(text)).alias("s"))
            .select("key", "digest", "row", "s.n_words", F.posexplode_outer("s.windows").alias("at", "window")))
    # One row of each text stays without a match, to carry its number of words.
    voted = materialize(rows.join(F.broadcast(templates), "window", "left")
                        .where(F.col("notice").isNotNull() | (F.coalesce("at", F.lit(0)) == 0))
                        .select("key", "digest", "row", "n_words", "notice", "size", "slack", "least",
                                (F.col("at") - F.col("place")).alias("diagonal")), "license-votes")
    by_notice = Window.partitionBy("row", "notice").orderBy("diagonal")
    merged = (voted.where(F.col("notice").isNotNull())
              .groupBy("key", "digest", "row", "notice", "size", "slack", "least", "diagonal")
              .agg(F.count(F.lit(1)).alias("votes"))
              .withColumn("apart", (F.col("diagonal") - F.lag("diagonal").over(by_notice) > F.col("slack")).cast("int"))
              .withColumn("group", F.sum(F.coalesce("apart", F.lit(0))).over(by_notice))
              .groupBy("key", "digest", "row", "notice", "size", "slack", "least", "group")
              .agg(F.sum("votes").alias("votes"), F.min("diagonal").alias("low"), F.max("diagonal").alias("high"))
              .where(F.col("votes") >= F.col("least")))
    place = F.struct("notice", (F.col("low") - F.col("slack")).alias("first"),
                     (F.col("high") + F.col("size") + F.col("slack")).alias("last"))
    places = merged.groupBy("key", "digest", "row").agg(F.collect_list(place).alias("places"))
    # Equal texts under one key have equal places; one of them is compared.  Written out, the
    # list has a known size, and where it is short Spark need not shuffle the texts.
    unique = materialize(places.groupBy("key", "digest").agg(F.any_value("places").alias("places")), "license-places")
    texts = documents.select(F.col(key).alias("k"), F.col(text).alias("text")).withColumn("d", F.xxhash64("text"))
    compared = (texts.join(unique, F.col("k").eqNullSafe(F.col("key")) & (F.col("d") == F.col("digest")))
                .select("key", "digest", _compare(wanted)(F.col("text"), F.col("places")).alias("spans")))
    compared = materialize(compared, "license-spans").groupBy("key", "digest").agg(F.any_value("spans").alias("spans"))
    each = voted.groupBy("row").agg(F.any_value("key").alias("k"), F.any_value("digest").alias("d"),
                                    F.any_value("n_words").alias("n_words"))
    return (each.join(compared, F.col("k").eqNullSafe(F.col("key")) & (F.col("d") == F.col("digest")), "left")
            .select(F.col("k").alias(key), "n_words", F.coalesce("spans", F.array()).alias("spans")))
