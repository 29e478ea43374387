"""Mixing sources to target weights by Sainte-Laguë apportionment.

Each source has a target share of the mix.  The documents are spread over shards
by hash.  In every shard the mix is divided into blocks of equally many words, and
the blocks go to the sources with the highest quotients weight / (2 x blocks so
far + 1), so every source gets a whole number of blocks close to its share.
A source's documents then fill its blocks in an order drawn by a seed; a source
with fewer words than its quota starts over.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.session import materialize

#: White space that separates words, as a Java character class without brackets.
SPACE = r"\x20\x09-\x0D"


def word_count(text: Column) -> Column:
    """Maximal runs of characters that are no ASCII white space; null has none."""
    marked = F.regexp_replace(F.regexp_replace(text, f"[^{SPACE}]++", "x"), f"[{SPACE}]++", "")
    return F.coalesce(F.length(marked), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: list[float], most_repeats: int = 3) -> DataFrame:
    """``(source, source_size, target)``: how many words the mix should take of each source.

    The sources share the size of the whole corpus.  In code-point order, null
    last, they weigh `weights`, repeated as often as needed.  No target is above
    `most_repeats` times its source's size; what is cut off there goes to
    the other sources by their weights.

    Sources reach their limits in the order of limit per unit of weight.  If those
    before one are full, it and the later ones share the rest at some level
    per unit of weight.  That level is highest at the first source that does
    not reach its limit, and there it is the one that holds.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.asc_nulls_last("source"))
    weighed = totals.select(
        "source", "source_size", (F.col("source_size") * most_repeats).cast("double").alias("limit"),
        F.get(F.array(*map(F.lit, map(float, weights))),
              (F.row_number().over(by_name) - 1) % len(weights)).alias("weight"))
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), F.asc_nulls_last("source"))
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    after = by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = ((F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
             / F.sum("weight").over(after))
    return (weighed.withColumn("level", level)
            .select("source", "source_size",
                    F.least("limit", F.max("level").over(everything) * F.col("weight")).alias("target")))


def block_quotas(cells: DataFrame, block: int) -> DataFrame:
    """Add `blocks`, the quota of each source in its shard, to ``(shard, source, want)``.

    `want` is the source's share of the shard in words.  Among n sources and N
    blocks, the number that the highest quotients give to a source lies within
    1 + want / block * n / 2N of want / block.  So only the seats in that range
    compete; those below it are certain.
    """
    shard = Window.partitionBy("shard")
    ideal = F.col("want") / block
    seats = F.round(F.sum("want").over(shard) / block)
    reach = F.ceil(1 + ideal * F.count(F.lit(1)).over(shard) / (2 * F.greatest(seats, F.lit(1.0))))
    open_seats = (cells.withColumn("seats", seats).withColumn("reach", reach)
                  .withColumn("sure", F.greatest(F.floor(ideal) - F.col("reach"), F.lit(0)))
                  .withColumn("left", F.col("seats") - F.sum("sure").over(shard))
                  .withColumn("seat", F.explode(F.sequence(F.col("sure"), F.floor(ideal) + F.col("reach")))))
    by_quotient = Window.partitionBy("shard").orderBy(
        F.desc(F.col("want") / (2 * F.col("seat") + 1)), F.asc_nulls_last("source"))
    return (open_seats.withColumn("won", (F.row_number().over(by_quotient) <= F.col("left")).cast("long"))
            .groupBy("shard", "source")
            .agg((F.first("sure") + F.sum("won")).alias("blocks")))


def plan_mix(documents: DataFrame, weights: list[float], key: str = "doc_id", source: str = "source",
             text: str = "text", most_repeats: int = 3, block: int = 32, shard_words: int = 4_000_000,
             seed: int = 0) -> tuple[DataFrame, DataFrame]:
    """How many words each document has, and what the mix takes of each source and shard.

    The first result has `key`, `source`, `size` and `draw`, the document's place in the
    order, for every row.  The second has one row per shard and source:
    all its documents are taken `repeats` times, those drawn before `cut` once more,
    and the one drawn at `cut` with `part` of its words.  It is small enough to
    be joined without moving the documents.
    """
    sizes = materialize(documents.select(
        F.col(key).alias("key"), F.col(source).alias("source"), word_count(F.col(text)).alias("size"),
        F.xxhash64(F.lit(seed), F.col(key)).alias("draw")), "mix-sizes")
    shards = 1 + (sizes.agg(F.sum("size")).first()[0] or 0) // shard_words
    targets = source_targets(sizes, weights, most_repeats).withColumnRenamed("source", "name")
    placed = sizes.withColumn("shard", F.pmod("draw", F.lit(shards)))
    cells = (placed.groupBy("shard", "source").agg(F.sum("size").alias("cell_size"))
             .join(targets, F.col("source").eqNullSafe(F.col("name"))).drop("name")
             .withColumn("want", F.coalesce(F.try_divide(F.col("target") * F.col("cell_size"), "source_size"),
                                            F.lit(0.0))))
    quotas = block_quotas(cells, block).select(F.col("shard").alias("s"), F.col("source").alias("n"), "blocks")
    cells = (cells.join(quotas, (F.col("shard") == F.col("s")) & F.col("source").eqNullSafe(F.col("n")))
             .withColumn("quota", F.least(F.col("blocks") * block, F.col("cell_size") * most_repeats))
             .withColumn("repeats", F.coalesce(F.floor(F.try_divide("quota", "cell_size")), F.lit(0)))
             .withColumn("rest", F.col("quota") - F.col("repeats") * F.col("cell_size"))
             .select("shard", "source", "source_size", "target", "repeats", "rest"))
    drawn = (placed.groupBy(F.col("shard").alias("s"), F.col("source").alias("n"), "draw")
             .agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("ties"))
             .withColumn("end", F.sum("size").over(
                 Window.partitionBy("s", "n").orderBy("draw").rowsBetween(Window.unboundedPreceding, 0))))
    start = F.col("end") - F.col("size")
    cuts = (drawn.join(cells.select("shard", "source", "rest"),
                       (F.col("shard") == F.col("s")) & F.col("source").eqNullSafe(F.col("n")))
            .where((start <= F.col("rest")) & (F.col("rest") < F.col("end")))
            .select("s", "n", F.col("draw").alias("cut"),
                    F.floor((F.col("rest") - start) / F.col("ties")).alias("part")))
    cells = cells.drop("rest").join(
        cuts, (F.col("shard") == F.col("s")) & F.col("source").eqNullSafe(F.col("n")), "left").drop("s", "n")
    return sizes, materialize(cells.withColumn("shards", F.lit(shards)), "mix-cells")


def _in_cell(source: Column, draw: Column) -> Column:
    return (F.col("cell.shard") == F.pmod(draw, F.col("cell.shards"))) & source.eqNullSafe(F.col("cell.source"))


def mixed_sizes(sizes: DataFrame, cells: DataFrame) -> DataFrame:
    """``(key, size, source_size, target, taken)`` for every row of the plan's sizes.

    `taken` counts the words that the mix takes of the document, repeats included.
    """
    more = (F.when(F.col("draw") < F.col("cut"), F.col("size"))
            .when(F.col("draw") == F.col("cut"), F.least("part", "size")).otherwise(0))
    return (sizes.alias("d").join(cells.alias("cell"), _in_cell(F.col("d.source"), F.col("d.draw")))
            .select("key", "size", "source_size", "target", (F.col("repeats") * F.col("size") + more).alias("taken")))


def first_words(text: Column, n: Column) -> Column:
    """The text up to the white space after its n-th word."""
    pieces = F.split(text, f"(?<=[{SPACE}])(?=[^{SPACE}])")  # the first one may be white space alone
    return F.array_join(F.slice(pieces, F.lit(1), n + F.when(text.rlike(f"^[{SPACE}]"), 1).otherwise(0)), "")


def mixed_documents(documents: DataFrame, cells: DataFrame, key: str = "doc_id", source: str = "source",
                    text: str = "text", seed: int = 0) -> DataFrame:
    """The mix itself: every document as often as the plan takes it, all columns kept.

    Give the `seed` of the plan.  A document taken in part has its text cut
    after the last word taken.
    """
    whole = F.col("repeats") + F.when(F.col("draw") < F.col("cut"), 1).otherwise(0)
    cut = F.when((F.col("draw") == F.col("cut")) & (F.col("part") > 0), F.array(F.col("part"))).otherwise(
        F.array().cast("array<bigint>"))
    rows = documents.select(F.struct("*").alias("row"), F.xxhash64(F.lit(seed), F.col(key)).alias("draw"))
    taken = (rows.alias("d").join(cells.alias("cell"), _in_cell(F.col(f"d.row.{source}"), F.col("d.draw")))
             .select("row", F.explode(F.concat(F.array_repeat(F.lit(-1).cast("long"), whole.cast("int")), cut))
                     .alias("words")))
    part = F.when(F.col("words") < 0, F.col(f"row.{text}")).otherwise(
        first_words(F.col(f"row.{text}"), F.col("words").cast("int")))
    return taken.select(*((part if c == text else F.col(f"row.{c}")).alias(c) for c in documents.columns))
