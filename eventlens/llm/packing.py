"""Packing documents into training sequences of several permitted lengths.

Documents go into sequences by best fit, the longest first: each into the open
sequence with the least room that still holds it.  Where none does, a new sequence of
the preferred length opens, or the shortest longer one for a longer document.  At
the end each sequence shrinks to the shortest permitted length that holds its
contents.  All permitted lengths are tried as the preferred one, and the
plan whose sequences cost least in total is taken.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.llm.textscan import blocks, is_space, words

WORD = re.compile(r"[^\x20\x09-\x0D]+")

#: Permitted lengths in words, and what a sequence of each costs to train on: a
#: part in proportion to its length and one, for attention, to its square.
LENGTHS = {n: n * (1 + n / 16384) for n in (512, 1024, 2048, 4096, 8192)}


def best_fit(sizes: list[int], costs: dict[int, float]) -> tuple[list[int], list[int]]:
    """The sequence each item goes to, and the length of each sequence.

    Items may not be longer than the longest sequence.  Equal items keep their order.
    """
    order = sorted(range(len(sizes)), key=lambda i: -sizes[i])
    permitted = sorted(costs)
    shortest = [next(n for n in permitted if n >= size) for size in range(permitted[-1] + 1)]
    plans = []
    for preferred in permitted:
        place, filled, opened = [0] * len(sizes), [], []
        by_room: list[list[int]] = [[] for _ in range(permitted[-1] + 1)]
        rooms = 0  # bit n is set where a sequence with room n is open
        for i in order:
            size = sizes[i]
            fitting = rooms >> size
            if fitting:
                room = size + (fitting & -fitting).bit_length() - 1
                target = by_room[room].pop()
                if not by_room[room]:
                    rooms ^= 1 << room
            else:
                room = max(preferred, shortest[size])
                target = len(filled)
                filled.append(0)
                opened.append(room)
            place[i] = target
            filled[target] += size
            by_room[room - size].append(target)
            rooms |= 1 << (room - size)
        lengths = [shortest[n] for n in filled]
        plans.append((sum(costs[n] for n in lengths), len(plans), place, lengths))
    return min(plans)[2:]


def pack_sequences(documents: DataFrame, key: str = "doc_id", text: str = "text",
                   costs: dict[int, float] = LENGTHS, task_chars: int = 12_000_000) -> DataFrame:
    """One row per training sequence, holding whole documents or pieces of long ones.

    Rows: `sequence`, its `capacity` and `length` in words, and in step with each other
    the arrays `docs` (keys), `starts` (the first word of the piece in its document),
    `lengths` and `texts`.  A document longer than the longest sequence is cut into
    pieces before a word; put together they give the text again.  A document
    without a word takes no room but is listed, a null text as an empty one.  Keys may
    be null or come twice.

    Documents are spread by hash over tasks of about `task_chars` characters, each
    packed on its own, which leaves at most a few sequences per task with room.
    """
    longest = max(costs)

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        counts = np.zeros(len(rows), np.int64)
        for block in blocks(rows["text"]):
            counts[block.first:block.first + len(block)] = np.diff(words(block, is_space(block.points)).bounds)
        docs, starts, sizes, texts = [], [], [], []
        for doc, text, count in zip(rows["key"], rows["text"], counts.tolist()):
            text = text or ""
            cuts = [0, len(text)]
            if count > longest:
                cuts[1:1] = [m.start() for m in WORD.finditer(text)][longest::longest]
            for k, (begin, end) in enumerate(zip(cuts, cuts[1:])):
                docs.append(doc)
                starts.append(k * longest)
                sizes.append(min(longest, count - k * longest))
                texts.append(text[begin:end])
        place, capacity = best_fit(sizes, costs)
        parts: list[list[int]] = [[] for _ in capacity]
        for item, target in enumerate(place):
            parts[target].append(item)
        columns = {"docs": docs, "starts": starts, "lengths": sizes, "texts": texts}
        return pd.DataFrame({
            "sequence": (int(rows["task"].iloc[0]) << 32) + np.arange(len(parts)), "capacity": capacity,
            "length": [sum(sizes[i] for i in p) for p in parts],
            **{name: [[values[i] for i in p] for p in parts] for name, values in columns.items()}})

    kind = dict(documents.dtypes)[key]
    tasks = 1 + (documents.agg(F.sum(F.length(text))).first()[0] or 0) // task_chars
    # Keys travel as text: pandas would turn whole numbers beside a null into floats.
    return (documents.select(F.col(key).cast("string").alias("key"), F.col(text).alias("text"),
                             F.pmod(F.xxhash64(key, F.length(text)), F.lit(tasks)).alias("task"))
            .groupBy("task").applyInPandas(
                lambda rows: pack(rows),
                "sequence long, capacity int, length int, docs array<string>, "
                "starts array<int>, lengths array<int>, texts array<string>")
            .withColumn("docs", F.col("docs").cast(f"array<{kind}>")))
