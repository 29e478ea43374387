"""Near-duplicate embeddings by iterative quantisation and multi-index Hamming tables.

A rotation of the principal components is learned that moves the vectors towards the
corners of a cube, so that the signs give balanced binary codes and close vectors
rarely differ in a bit.  Each table looks at some of the bits.  Vectors with equal
bits in a table meet there and are compared with their original components.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.llm.sampling import unit_hash
from eventlens.operators.graph import component_labels
from eventlens.session import materialize

BITS = 64


def learn_rotation(sample: np.ndarray, bits: int = BITS, rounds: int = 30,
                   seed: int = 7) -> tuple[np.ndarray, np.ndarray]:
    """Centre and projection by iterative quantisation of unit vectors."""
    centre = sample.mean(axis=0)
    bits = min(bits, sample.shape[1])
    _, _, components = np.linalg.svd(sample - centre, full_matrices=False)
    components = components[:bits].T
    reduced = (sample - centre) @ components
    rotation = np.linalg.qr(np.random.default_rng(seed).normal(size=(reduced.shape[1],) * 2))[0]
    for _ in range(rounds):
        left, _, right = np.linalg.svd(np.where(reduced @ rotation >= 0, 1.0, -1.0).T @ reduced)
        rotation = (left @ right).T
    return centre, components @ rotation


def unit(vectors: np.ndarray) -> np.ndarray:
    """The vectors at length 1.  Very short and very long ones are scaled first, or their squares would be lost."""
    vectors = vectors / np.abs(vectors).max(axis=1)[:, None]
    return vectors / np.linalg.norm(vectors, axis=1)[:, None]


def binary_codes(vectors: np.ndarray, centre: np.ndarray, projection: np.ndarray) -> np.ndarray:
    """One bit for each learned direction, as whole numbers."""
    signs = (unit(vectors) - centre) @ projection >= 0
    return (signs * (np.uint64(1) << np.arange(signs.shape[1], dtype=np.uint64))).sum(axis=1, dtype=np.uint64)


def differing_bits(sample: np.ndarray, centre: np.ndarray, projection: np.ndarray, least_cosine: float,
                   pairs: int = 20_000, seed: int = 7) -> np.ndarray:
    """The bits in which vectors of the sample differ from made-up neighbours at the least cosine.

    How often a bit differs depends on where the vectors lie: subtracting the centre widens
    the angles between vectors that have much in common.
    """
    random = np.random.default_rng(seed)
    one = unit(sample)[random.integers(len(sample), size=pairs)]
    away = random.normal(size=one.shape)
    away -= (away * one).sum(axis=1)[:, None] * one
    near = least_cosine * one + math.sqrt(1 - least_cosine ** 2) * unit(away)
    return binary_codes(one, centre, projection) ^ binary_codes(near, centre, projection)


def table_masks(vectors: int, bits: int, differing: np.ndarray, recall: float = 0.998,
                comparisons: int = 256, seed: int = 7) -> list[int]:
    """The bits each table looks at, as masks.

    With more bits a vector meets fewer others in a table, but more tables are needed.  The
    number is taken that costs least, if sending a vector to a table costs as much as so
    many `comparisons`.  Tables are added until the share `recall` of the pairs in `differing`, which
    are as far apart as linked vectors can be, is equal in all bits of one of them.
    """
    alike = 1 - np.bitwise_count(differing) / bits

    def work(looked_at: int) -> float:
        found = min((alike ** looked_at).mean(), 0.99)
        return math.log(1 - recall) / math.log1p(-found) * (comparisons + vectors / 2 ** looked_at)

    looked_at = min(range(1, bits), key=work)
    random = np.random.default_rng(seed)
    order: list[int] = []
    masks: list[int] = []
    missed = differing
    while not masks or len(missed) > (1 - recall) * len(differing):
        if len(order) < looked_at:  # every bit is used before any comes again
            order += [b for b in random.permutation(bits).tolist() if b not in order]
        masks.append(sum(1 << b for b in order[:looked_at]))
        order = order[looked_at:]
        missed = missed[(missed & np.uint64(masks[-1])) != 0]
    return masks


def _roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest position linked to each of n, directly or through others."""
    label = np.arange(n)
    while True:
        least = label.copy()
        np.minimum.at(least, a, label[b])
        np.minimum.at(least, b, label[a])
        least = least[least]
        if (least == label).all():
            return label
        label = least


def near_vectors(embeddings: DataFrame, key: str = "vec_id", vector: str = "embedding",
                 label: str = "label", least_cosine: float = 0.98, sample: int = 10_000,
                 block: int = 2000) -> DataFrame:
    """``(key, n_links, component_id, kept)`` for every row.

    Vectors of the same label and length are linked if their cosine is at least
    `least_cosine`; all links reported are exact.  `component_id` is the
    smallest key reachable through links and `kept` marks the row with that key.
    Vectors that are null, zero or hold null or non-finite components, and those
    without a label, link with nothing.

    The rotation is learned on about `sample` vectors; every vector is indexed.
    Equal vectors are compared once.  A bucket of more than `block` vectors is
    compared in pairs of blocks, so no task holds more than two blocks of it.
    """
    components = F.col("vector")
    sound = (F.col("label").isNotNull() & components.isNotNull()
             & F.forall(components, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
             & F.exists(components, lambda x: x != 0))
    rows = materialize(
        embeddings.select(F.col(key).alias("key"), F.col(label).alias("label"),
                          F.col(vector).cast("array<double>").alias("vector"))
        .select("key", "label", F.when(sound, components).alias("vector"))
        .withColumn("copy", F.when(F.col("vector").isNotNull(),
                                   F.sha2(F.to_json(F.struct("label", "vector")), 256))), "vectors")
    distinct = materialize(rows.where(F.col("copy").isNotNull()).groupBy("copy").agg(
        F.min("key").alias("key"), F.count(F.lit(1)).alias("copies"),
        F.any_value("label").alias("label"), F.any_value("vector").alias("vector")), "distinct-vectors")
    by_length = distinct.groupBy(F.size("vector").alias("length")).count().collect()
    total = sum(n for _, n in by_length)
    most = distinct.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    chosen = [np.array(r["vector"]) for r in distinct.where(unit_hash("key") < sample / max(total, 1))
              .select("vector").collect()]
    learned, differing = {}, [np.zeros(1, np.uint64)]
    for length, _ in by_length:
        some = np.array([v for v in chosen if len(v) == length])
        if len(some) < 2:
            some = np.eye(length)
        learned[length] = learn_rotation(unit(some)) if length > 1 else (np.zeros(1), np.eye(1))
        if length > 1:
            differing.append(differing_bits(some, *learned[length], least_cosine))
    masks = table_masks(most, BITS, np.concatenate(differing))

    @F.pandas_udf("long")
    def encode(vectors: pd.Series) -> pd.Series:
        codes = np.zeros(len(vectors), np.uint64)
        lengths = vectors.map(len).to_numpy()
        for length in np.unique(lengths):
            at = np.flatnonzero(lengths == length)
            x = np.stack(vectors.iloc[at].to_list())
            codes[at] = binary_codes(x, *learned[int(length)])
        return pd.Series(codes.view(np.int64))

    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    met = (distinct.withColumn("code", encode("vector"))
           .withColumn("met", F.explode(F.array(*(
               F.struct(F.lit(t).alias("table"), F.col("code").bitwiseAND(F.lit(m)).alias("bits"))
               for t, m in enumerate(signed)))))
           .select("key", "copies", "vector", "code", "met.table",
                   F.xxhash64("label", F.size("vector"), "met.table", "met.bits").alias("bucket")))
    large = materialize(met.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > block)
                        .select("bucket", F.ceil(F.col("n") / block).alias("parts")), "large-buckets")
    parts = F.coalesce("parts", F.lit(1))
    placed = (met.join(large, "bucket", "left").withColumn("part", F.pmod(F.xxhash64("key"), parts))
              .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)))
              .withColumn("task", F.pmod(F.xxhash64("bucket", F.least("part", "other"), F.greatest("part", "other")),
                                         F.lit(1 + total * len(masks) // (10 * block)))))

    def link(rows: pd.DataFrame) -> pd.DataFrame:
        keys, copies = rows["key"].to_numpy(), rows["copies"].to_numpy()
        codes, part = rows["code"].to_numpy(), rows["part"].to_numpy()
        found = []
        pairs = pd.DataFrame({"bucket": rows["bucket"], "i": np.minimum(part, rows["other"]),
                              "j": np.maximum(part, rows["other"])})
        for (_, i, j), at in pairs.groupby(["bucket", "i", "j"]).indices.items():
            left, right = (at, at) if i == j else (at[part[at] == i], at[part[at] == j])
            if i == j and len(at) < 2 or not len(left) or not len(right):
                continue
            ones, others = (unit(np.stack(rows["vector"].iloc[side].to_list())) for side in (left, right))
            a, b = np.nonzero(ones @ others.T >= least_cosine)
            a, b = left[a], right[b]
            new = a < b if i == j else np.ones(len(a), bool)
            for mask in signed[:rows["table"].iloc[at[0]]]:  # pairs that met in an earlier table count there
                new &= ((codes[a] ^ codes[b]) & mask) != 0
            found.append((a[new], b[new]))
        a, b = (np.concatenate(x) if found else np.zeros(0, np.int64) for x in (zip(*found) if found else ((), ())))
        links = (np.bincount(a, copies[b], len(rows)) + np.bincount(b, copies[a], len(rows))).astype(np.int64)
        return pd.DataFrame({"a": keys, "b": keys[_roots(len(rows), a, b)], "links": links})[links > 0]

    kind = dict(embeddings.dtypes)[key]
    links = materialize(placed.groupBy("task").applyInPandas(lambda rows: link(rows), f"a {kind}, b {kind}, links long"),
                        "vector-links")
    counted = links.groupBy(F.col("a").alias("key")).agg(F.sum("links").alias("links"))
    near = (distinct.select("copy", "key", "copies").join(counted, "key", "left")
            .join(component_labels(links).withColumnRenamed("node", "key"), "key", "left")
            .select("copy", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
                    F.coalesce("component", "key").alias("component")))
    return (rows.select("key", "copy").join(near, "copy", "left")
            .select(F.col("key").alias(key), F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component", "key").alias("component_id"))
            .withColumn("kept", F.col(key) == F.col("component_id")))
