"""Scans of many texts at once with numpy, for use inside Arrow-batched functions.

Texts are joined into blocks of code points, so that words, character n-grams
and their 64-bit hashes come from a few array operations per block instead of
a Python loop per word.  A block holds about `BLOCK_CHARS` code points; a text
longer than that is a block of its own, so memory follows the longest text and
not the batch.
"""

from __future__ import annotations

import functools
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import SparkSession

BLOCK_CHARS = 1 << 18

#: A block holds no more texts than this, so that 16 bits can number them.
BLOCK_TEXTS = 1 << 16

#: Odd multipliers of the polynomial hashes, arithmetic modulo 2**64.
CHAR_BASE = 0x9E3779B97F4A7C15
WORD_BASE = 0xD6E8FEB86659FD93



def limit_batches(spark: SparkSession, texts: int = 1000) -> None:
    """Hand texts to Python in batches of so many for the rest of the session.

    The default of 10,000 rows suits numbers; as many long texts take a worker's memory.
    """
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(texts))


@dataclass
class Block:
    """Consecutive texts: `points` holds each text followed by two spaces."""

    first: int
    points: np.ndarray
    starts: np.ndarray  # of each text in points, with the end of the last one added

    def __len__(self) -> int:
        return len(self.starts) - 1


@dataclass
class Words:
    """Words of a block: hash of each, and where each text's words begin."""

    hashes: np.ndarray
    bounds: np.ndarray


def blocks(texts: Iterable[str | None], lower: bool = False) -> Iterator[Block]:
    """Cut a batch of texts into blocks; null counts as empty."""
    pending: list[str] = []
    size = first = 0
    for i, text in enumerate(texts):
        text = text or ""
        if pending and (size + len(text) > BLOCK_CHARS or len(pending) == BLOCK_TEXTS):
            yield _block(first, pending)
            pending, size, first = [], 0, i
        pending.append(text.lower() if lower else text)
        size += len(text) + 2
    if pending:
        yield _block(first, pending)


def _block(first: int, texts: list[str]) -> Block:
    joined = "  ".join(texts) + "  "
    points = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), dtype="<u4")
    starts = np.zeros(len(texts) + 1, dtype=np.int64)
    np.cumsum([len(t) + 2 for t in texts], out=starts[1:])
    return Block(first, points, starts)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits, in place."""
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    return h


@functools.lru_cache(maxsize=4)
def _powers(base: int, bits: int) -> np.ndarray:
    out = np.full(1 << bits, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


@functools.cache
def letter_table() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), dtype=bool, count=0x110000)


def is_space(points: np.ndarray) -> np.ndarray:
    """The ASCII white space that separates words: space and 0x09 to 0x0D."""
    return (points == 32) | (points - np.uint32(9) < 5)


def words(block: Block, gap: np.ndarray, longest: int | None = None) -> Words:
    """Hash each maximal run of code points outside `gap`.

    A word's hash depends on its code points alone, not on its place.  With
    `longest`, only the first so many code points of each word count.
    """
    edge = np.flatnonzero(np.diff(gap, prepend=True))
    begin, end = edge[::2], edge[1::2]  # the spaces after each text close its last word
    if longest is not None:
        end = np.minimum(end, begin + longest)
    bits = max(18, int(len(block.points)).bit_length())
    weighted = block.points * _powers(CHAR_BASE, bits)[:len(block.points)]
    total = np.zeros(len(weighted) + 1, dtype=np.uint64)
    np.cumsum(weighted, out=total[1:])
    hashes = total[end] - total[begin]
    hashes *= _powers(pow(CHAR_BASE, -1, 1 << 64), bits)[begin]
    return Words(mix(hashes), np.searchsorted(begin, block.starts))


def shingles(found: Words, width: int) -> Words:
    """Hash each window of `width` words; a shorter text with a word is one window."""
    n = np.diff(found.bounds)
    count = np.where(n >= width, n - width + 1, np.minimum(n, 1))
    bounds = np.zeros(len(n) + 1, dtype=np.int64)
    np.cumsum(count, out=bounds[1:])
    own = np.repeat(np.arange(len(n)), count)
    at = np.arange(bounds[-1]) - bounds[own] + found.bounds[own]
    last = found.bounds[own + 1]
    padded = np.concatenate([found.hashes, np.zeros(width, dtype=np.uint64)])
    out = np.zeros(len(at), dtype=np.uint64)
    for k in range(width):
        out *= np.uint64(WORD_BASE)
        out += np.where(at + k < last, padded[at + k], np.uint64(0))
    return Words(mix(out), bounds)
