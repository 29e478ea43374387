"""Near-duplicate documents by BagMinHash and exact multiset overlap.

A document is the multiset of its windows of five words.  Two documents are
linked if their weighted Jaccard similarity, the sum of the smaller over the sum
of the larger counts, reaches a threshold; linked documents form classes.

Signatures come from Poisson processes.  Each shingle has one process of points
over time and weight.  A document sees the points below the shingle's
count, and each register keeps its earliest point, so two registers agree with a
probability equal to the similarity.  The weights are cut at powers of two into
levels with a process each, and a process ends as soon as its next point comes too
late for every register.

Documents that agree in a band of registers become candidates, and candidates that
hang together form clusters.  Inside a cluster all overlaps are counted exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.llm.textscan import blocks, is_space, mix, shingles, words
from eventlens.operators.graph import component_labels
from eventlens.session import materialize

WIDTH = 5

#: 24 bands of 7 registers find a pair of similarity 0.8 with probability 0.996
#: and one of 0.3 with probability 0.005.
BANDS, ROWS = 24, 7


def _bags(texts: pd.Series) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Per block: its first text, and the 48-bit shingles, their texts and counts in order."""
    low = np.uint64((1 << 48) - 1)
    for block in blocks(texts):
        found = shingles(words(block, is_space(block.points)), WIDTH)
        own = np.repeat(np.arange(len(block), dtype=np.uint64), np.diff(found.bounds))
        keys = np.sort((own << np.uint64(48)) | (found.hashes & low))
        first = np.flatnonzero(np.diff(keys, prepend=~keys[:1]) != 0)
        counts = np.diff(first, append=len(keys))
        yield block.first, keys[first] & low, (keys[first] >> np.uint64(48)).astype(np.int64), counts


def bag_signatures(elements: np.ndarray, own: np.ndarray, weights: np.ndarray,
                   bags: int, registers: int) -> np.ndarray:
    """BagMinHash registers, one row per bag; those of an empty bag are infinite.

    `elements`, `own` and `weights` list the hashed elements, the bag each is in, and
    how often.
    """
    levels = np.ceil(np.log2(weights)).astype(np.int64) + 1  # [0, 1), [1, 2), [2, 4), [4, 8), ...
    at = np.repeat(np.arange(len(elements)), levels)
    level = np.arange(len(at)) - np.repeat(np.cumsum(levels) - levels, levels)
    low = np.where(level > 0, 2.0 ** (level - 1), 0.0)
    width = np.maximum(low, 1.0)
    seed = elements[at] * np.uint64(0x9E3779B97F4A7C15) + level.astype(np.uint64)
    own, weight = own[at], weights[at]
    time = np.zeros(len(at))
    out = np.full((bags, registers), np.inf)
    drawn = 0
    while len(own):
        batch = int(np.clip(65536 // len(own), 1, 256))
        step = np.arange(drawn, drawn + batch, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93)
        random = mix(seed[:, None] + step)
        wait = -np.log(((random >> np.uint64(32)) + 1.0) * 2.0 ** -32) / width[:, None]
        # Adding up strictly in order makes a point's time the same in every bag.
        times = np.add.accumulate(np.concatenate([time[:, None], wait], axis=1), axis=1)[:, 1:]
        row, k = np.nonzero(times < out.max(axis=1)[own][:, None])
        points = random[row, k]
        height = low[row] + width[row] * (mix(points.copy()) >> np.uint64(11)) * 2.0 ** -53
        seen = height < weight[row]
        row, k, points = row[seen], k[seen], points[seen]
        register = ((points & np.uint64(0xFFFFFFFF)) * np.uint64(registers)) >> np.uint64(32)
        np.minimum.at(out.reshape(-1), own[row] * registers + register.astype(np.int64), times[row, k])
        time = times[:, -1]
        active = time < out.max(axis=1)[own]
        own, seed, low, width, weight, time = (x[active] for x in (own, seed, low, width, weight, time))
        drawn += batch
    return out


def signatures(text: Column) -> Column:
    """A struct of the `bag`, a 128-bit digest of the multiset, and a hash for each of the `bands`.

    Both are null for texts without a word.
    """
    @F.pandas_udf("bag binary, bands array<long>")
    def sign(texts: pd.Series) -> pd.DataFrame:
        digests, bands = np.zeros((len(texts), 2), np.int64), np.zeros((len(texts), BANDS), np.int64)
        filled = np.zeros(len(texts), bool)
        for start, elements, own, counts in _bags(texts):
            n = int(own[-1]) + 1 if len(own) else 0
            here = slice(start, start + n)
            filled[start + np.unique(own)] = True
            registers = bag_signatures(elements, own, counts, n, BANDS * ROWS).view(np.uint64)
            total = np.zeros((n, BANDS), np.uint64)
            for r in range(ROWS):
                total = mix(total * np.uint64(31) + registers[:, r::ROWS])
            bands[here] = mix(total + np.arange(BANDS, dtype=np.uint64)).view(np.int64)
            for k in range(2):
                part = np.zeros(n, np.uint64)
                np.add.at(part, own, mix(elements + np.uint64(k + 1 << 50)) * counts.astype(np.uint64))
                digests[here, k] = part.view(np.int64)
        return pd.DataFrame({"bag": [d.tobytes() if f else None for d, f in zip(digests, filled)],
                             "bands": [b if f else None for b, f in zip(bands, filled)]})

    return sign(text)


def _classes(bags: list[np.ndarray], threshold: float) -> np.ndarray:
    """The smallest position linked to each bag, directly or through others.

    Each bag lists distinct elements, the second copy of a shingle being another
    element, so the overlap of two multisets is that of two sets.
    """
    n = len(bags)
    sizes = np.array([len(b) for b in bags])
    own, elements = np.repeat(np.arange(n), sizes), np.concatenate(bags)
    _, column, held = np.unique(elements, return_inverse=True, return_counts=True)
    shared = held[column] > 1
    column = np.unique(column[shared], return_inverse=True)[1]
    own = own[shared]
    overlap = np.zeros((n, n), np.float32)
    order = np.argsort(column, kind="stable")
    column, own = column[order], own[order]
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        part = slice(*np.searchsorted(column, [start, start + 4096]))
        has = np.zeros((n, 4096), np.float32)
        has[own[part], column[part] - start] = 1
        overlap += has @ has.T
    linked = overlap >= threshold * (sizes[:, None] + sizes - overlap) - 1e-6
    np.fill_diagonal(linked, True)
    label = np.arange(n)
    while True:
        least = np.where(linked, label, n).min(axis=1)
        if (least == label).all():
            return label
        label = least[least]


def near_duplicates(documents: DataFrame, key: str = "doc_id", text: str = "text",
                    threshold: float = 0.8, block: int = 1000) -> DataFrame:
    """``(key, class_id, kept)`` for every row.

    `class_id` is the smallest key of the documents linked to this one, directly or
    through others; `kept` marks the document with that key.  Case and
    punctuation count, white space does not.  Texts with fewer than five
    words are one shingle; texts without a word and nulls are alone.  So are rows without
    a key: their `class_id` is null and they are kept.  To compare them, number the rows.

    Documents with equal multisets are compared once.  A cluster of more than `block`
    different documents is compared in pairs of blocks, so no task holds more than two
    blocks of it; the work then grows with the square of its size.
    """
    signed = materialize(documents.select(F.col(key).alias("key"), signatures(F.col(text)).alias("s"))
                         .select("key", "s.*"), "bag-signatures")
    bags = materialize(signed.where(F.col("bag").isNotNull()).groupBy("bag")
                       .agg(F.min("key").alias("doc"), F.any_value("bands").alias("bands")), "bags")
    band = bags.select("doc", F.posexplode("bands").alias("n", "band"))
    first = band.groupBy("n", "band").agg(F.min("doc").alias("first"), F.count(F.lit(1)).alias("docs"))
    near = (band.join(first.where(F.col("docs") > 1), ["n", "band"])
            .where(F.col("doc") != F.col("first")).select("doc", "first").distinct())
    clusters = component_labels(near, "doc", "first")
    parts = clusters.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / block).alias("parts"))
    placed = (clusters.join(parts, "component")
              .withColumn("part", F.pmod(F.xxhash64("node"), F.col("parts")))
              .withColumn("other", F.explode(F.when(F.col("parts") == 1, F.array(F.lit(0).cast("long"))).otherwise(
                  F.array_remove(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1), F.col("part"))))))
    task = F.struct("component", F.least("part", "other").alias("i"), F.greatest("part", "other").alias("j"))
    placed = materialize(placed.select(F.col("node").alias("key"), F.xxhash64(task).alias("cluster")), "bag-clusters")
    tasks = 1 + placed.count() // block

    def link(rows: pd.DataFrame) -> pd.DataFrame:
        sets: list[np.ndarray] = [np.zeros(0, np.uint64)] * len(rows)
        for start, elements, own, counts in _bags(rows["text"]):
            copy = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
            each = np.repeat(mix(elements.copy()), counts) + copy.astype(np.uint64)
            cuts = np.searchsorted(np.repeat(own, counts), np.arange(own[-1] + 2))
            for i in range(own[-1] + 1):
                sets[start + i] = each[cuts[i]:cuts[i + 1]]
        keys, root = rows["key"].to_numpy(), np.arange(len(rows))
        for at in rows.groupby("cluster").indices.values():
            root[at] = at[_classes([sets[i] for i in at], threshold)]
        return pd.DataFrame({"a": keys, "b": keys[root]})[root != np.arange(len(rows))]

    kind = dict(documents.dtypes)[key]
    links = (documents.select(F.col(key).alias("key"), F.col(text).alias("text")).join(placed, "key")
             .groupBy(F.pmod("cluster", F.lit(tasks)).alias("task"))
             .applyInPandas(lambda rows: link(rows), f"a {kind}, b {kind}"))
    classes = component_labels(links)
    grouped = (bags.select("bag", "doc").join(classes, F.col("doc") == F.col("node"), "left")
               .select("bag", F.coalesce("component", "doc").alias("class_id")))
    return (signed.select("key", "bag").join(grouped, "bag", "left")
            .select(F.col("key").alias(key), F.when(F.col("key").isNotNull(), F.coalesce("class_id", "key")).alias("class_id"))
            .withColumn("kept", F.col(key).isNull() | (F.col(key) == F.col("class_id"))))
