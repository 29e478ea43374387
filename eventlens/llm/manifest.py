"""A Merkle manifest of a dataset: one digest for all rows, and short proofs for each.

Every row is a leaf.  The leaves of a source form a tree, sixteen nodes to a parent, and
the roots of the sources form another one above them.  A node's digest is that of its
children's digests, so the manifest is a table of records from a digest to the digests
below it, and equal subtrees are stored once.

A leaf's place in its tree, in hexadecimal digits, is the way down to it.  A proof descends
from the root by these digits, looks up each digest in the records and collects the
children that were not taken.  Read backwards, they lead from the leaf to the root.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.session import materialize

#: Children per node: one hexadecimal digit of the address chooses among them.
DIGITS = "0123456789ABCDEF"


@dataclass
class Manifest:
    """`leaves` holds ``(source, key, leaf, address)`` in tree order, `records` ``(digest, children)``.

    `root` is None for a dataset without rows.  The first `source_digits` of an address
    lead to the tree of its source.
    """

    leaves: DataFrame
    records: DataFrame
    root: str | None
    source_digits: int


def leaf_digest(*columns: str) -> Column:
    """SHA-256 of the values, each with its length in bytes, so that no two rows look alike."""
    def part(name: str) -> Column:
        value = F.col(name).cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return F.sha2(F.concat(*map(part, columns)), 256)


def _ranked(rows: DataFrame, *order: str) -> DataFrame:
    """Number rows from 0 in an order, nulls first.

    The rows are sorted into ranges and written with their place in their range; the
    sizes of the ranges, one row for each task, then give the number of earlier rows.
    """
    placed = materialize(rows.orderBy(*[F.col(c).asc_nulls_first() for c in order])
                         .withColumn("place", F.monotonically_increasing_id()), "ranked")
    task = F.shiftright("place", 33)
    sizes = [(r.task, r.n) for r in placed.groupBy(task.alias("task")).agg(F.count(F.lit(1)).alias("n")).orderBy("task").collect()]
    offsets, before = [], 0
    for number, n in sizes:
        offsets.append((number, before))
        before += n
    starts = rows.sparkSession.createDataFrame(offsets, "task long, before long")
    return (placed.join(F.broadcast(starts), task == F.col("task"))
            .withColumn("rank", F.col("before") + F.col("place").bitwiseAND((1 << 33) - 1))
            .drop("place", "task", "before"))


def _digits(n: Column) -> Column:
    """How many digits tell `n` leaves apart: the height of their tree."""
    return F.when(n > 1, F.length(F.hex(n - 1))).otherwise(0)


def build_manifest(documents: DataFrame, columns: list[str], key: str = "doc_id", source: str = "source") -> Manifest:
    """Digest the `columns` of every row into a tree.

    Sources are ordered by their UTF-8 bytes and rows by `key`, then by digest; nulls come
    first and count as one source.
    """
    digests = materialize(documents.select(F.col(source).alias("source"), F.col(key).alias("key"),
                                           leaf_digest(*columns).alias("leaf")), "leaves")
    ranked = _ranked(digests, "source", "key", "leaf")
    sources = _ranked(ranked.groupBy("source").agg(F.min("rank").alias("first"), F.count(F.lit(1)).alias("rows")), "source")
    n_sources = sources.count()
    source_digits = len(f"{n_sources - 1:x}") if n_sources > 1 else 0
    trees = sources.select(F.col("source").alias("name"), "first", _digits(F.col("rows")).alias("height"),
                           F.lpad(F.hex("rank"), source_digits, "0").alias("tree"))
    leaves = materialize(ranked.join(trees, F.col("source").eqNullSafe(F.col("name")))
                         .select("source", "key", "leaf", F.concat("tree", F.expr(
                             "lpad(hex(rank - first), height, '0')")).alias("address")), "manifest-leaves")
    deepest = leaves.agg(F.max(F.length("address"))).first()[0]
    spark = documents.sparkSession
    nodes = spark.createDataFrame([], "address string, digest string")
    levels = [spark.createDataFrame([], "address string, digest string, children array<string>")]
    for depth in range(deepest or 0, 0, -1):
        here = nodes.union(leaves.where(F.length("address") == depth).select("address", "leaf"))
        children = F.transform(F.array_sort(F.collect_list(F.struct("address", "digest"))), lambda c: c["digest"])
        level = (here.groupBy(F.substr("address", F.lit(1), F.lit(depth - 1)).alias("parent"))
                 .agg(children.alias("children"))
                 .select(F.col("parent").alias("address"), F.sha2(F.array_join("children", ""), 256).alias("digest"),
                         "children"))
        levels.append(materialize(level, "manifest-level"))
        nodes = levels[-1].select("address", "digest")
    top = nodes if deepest else leaves.select("address", F.col("leaf").alias("digest"))
    root = top.first()
    records = levels[0]
    for level in levels[1:]:
        records = records.union(level)
    records = records.groupBy("digest").agg(F.any_value("children").alias("children"))
    return Manifest(leaves, materialize(records, "manifest-records"), root and root["digest"], source_digits)


def prove(manifest: Manifest, requests: DataFrame) -> DataFrame:
    """Add `subroot`, the digest of the source's tree, and `path` to rows with an `address`.

    `path` lists the siblings on the way from the leaf to the root, as structs of the
    digests `left` and `right` of it, each joined to one text.  Requests that share a part
    of the way share its lookups.
    """
    spark = requests.sparkSession
    parent = F.substr("address", F.lit(1), F.length("address") - 1)
    inner = materialize(requests.where(F.length("address") > 0).select(parent.alias("wanted")).distinct(), "proof-parents")
    deepest = inner.agg(F.max(F.length("wanted"))).first()[0]
    steps = "array<struct<left:string,right:string>>"
    node = f"address string, digest string, subroot string, path {steps}"
    frontier = spark.createDataFrame([("", manifest.root, None, [])], node)
    opened = spark.createDataFrame([], f"above string, subroot string, children array<string>, path {steps}")
    for depth in range(0 if deepest is None else deepest + 1):
        if depth == manifest.source_digits:
            frontier = frontier.withColumn("subroot", F.col("digest"))
        looked_up = materialize(frontier.join(manifest.records, "digest")
                                .select(F.col("address").alias("above"), "subroot", "children", "path"), "proof-nodes")
        opened = opened.union(looked_up)
        onward = (inner.where(F.length("wanted") > depth)
                  .select(F.substr("wanted", F.lit(1), F.lit(depth + 1)).alias("address")).distinct())
        frontier = _descend(onward, looked_up).select("address", F.col("child").alias("digest"), "subroot", "path")
    below = _descend(requests.where(F.length("address") > 0), opened)
    alone = requests.where(F.length("address") == 0).select("*", F.lit(manifest.root).alias("subroot"),
                                                            F.array().cast(steps).alias("path"))
    return (below.select(*requests.columns, F.coalesce("subroot", "child").alias("subroot"), F.reverse("path").alias("path"))
            .union(alone))


def _descend(wanted: DataFrame, nodes: DataFrame) -> DataFrame:
    """Take the child that the last digit of each address chooses, and add its siblings to the path."""
    at = F.instr(F.lit(DIGITS), F.substr("address", F.length("address")))
    rest = F.struct(F.array_join(F.slice("children", F.lit(1), at - 1), "").alias("left"),
                    F.array_join(F.slice("children", at + 1, F.lit(len(DIGITS))), "").alias("right"))
    return (wanted.join(nodes, F.substr("address", F.lit(1), F.length("address") - 1) == F.col("above"))
            .withColumn("child", F.element_at("children", at))
            .withColumn("path", F.concat("path", F.array(rest))))


def fold(leaf: Column, path: Column) -> Column:
    """The root that a leaf and the siblings on its path lead to."""
    return F.aggregate(path, leaf, lambda digest, step: F.sha2(F.concat(step["left"], digest, step["right"]), 256))


def verify_rows(manifest: Manifest, received: DataFrame, columns: list[str], key: str = "doc_id",
                source: str = "source") -> DataFrame:
    """Check every received row against the manifest.

    Rows: the key; `leaf`, `subroot` and `root` as in the manifest; `proof_sha256`, a digest of
    the siblings on the way to the root; `folded_root`, what the received row leads to;
    and `verified`, whether that is the root.  A row whose source and key the manifest
    doesn't know is not verified and has nulls.  Where several rows share source and key,
    each is held against the first of them, which equal rows pass.
    """
    known = (manifest.leaves.groupBy("source", "key").agg(F.min(F.struct("address", "leaf")).alias("first"))
             .select("source", "key", "first.*"))
    rows = received.select(F.col(source).alias("s"), F.col(key).alias("k"), leaf_digest(*columns).alias("got"))
    found = materialize(rows.join(known, F.col("s").eqNullSafe(F.col("source")) & F.col("k").eqNullSafe(F.col("key")), "left")
                        .select("k", "got", "leaf", "address"), "received-leaves")
    siblings = F.array_join(F.transform("path", lambda step: F.concat(step["left"], step["right"])), "")
    proved = (prove(manifest, found.where(F.col("address").isNotNull()))
              .select("k", "leaf", "subroot", F.lit(manifest.root).alias("root"), F.sha2(siblings, 256).alias("proof_sha256"),
                      fold(F.col("got"), F.col("path")).alias("folded_root")))
    unknown = found.where(F.col("address").isNull()).select(
        "k", *[F.lit(None).cast("string").alias(c) for c in proved.columns[1:]])
    return (proved.union(unknown).withColumnRenamed("k", key)
            .withColumn("verified", F.col("folded_root").eqNullSafe(F.col("root")) & F.col("root").isNotNull()))
