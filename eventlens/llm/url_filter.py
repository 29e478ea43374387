"""URL rules in a sorted array of digests.

A rule is a host and the start of a path, such as `example.com/en/`.  All
rules lie in one file: their 64-bit xxhash digests in order, then the full
strings.  Tasks map the file into memory, look up every host and path prefix of
a batch of URLs with one binary search, and compare the stored strings, so equal
digests of different strings do no harm.  The list may be larger than a
worker's memory, because only the pages that are searched get loaded.
"""

from __future__ import annotations

import functools
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.session import scratch_path

#: The seed of Spark's own xxhash64, so that Spark can sort what tasks look up.
SEED = 42


@dataclass(frozen=True)
class DigestFile:
    """The rule file as every task finds it, and what it takes to look up a URL."""

    name: str
    rules: int
    path_lengths: tuple[int, ...]


def build_digests(rules: DataFrame, rule: str = "rule", verdict: str = "verdict") -> DigestFile:
    """Write the rules to one sorted file and hand it to all executors.

    The driver puts the file together, so it needs memory for the list once:
    its text and 16 bytes a rule.  Hosts are written in lower case.  Null rules are ignored; a rule listed with
    two verdicts takes the one later in the alphabet, so `block` beats `allow`.
    """
    spark = rules.sparkSession
    listed = (rules.where(F.col(rule).isNotNull()).groupBy(F.col(rule).alias("rule"))
              .agg(F.max(verdict).alias("verdict"))
              .select(F.xxhash64("rule").alias("digest"), "rule", "verdict").orderBy("digest", "rule"))
    digests, ends, text, lengths = [], [0], bytearray(), set()
    for row in listed.toLocalIterator():
        digests.append(row["digest"])
        text += f"{row['rule']}\t{row['verdict'] or ''}".encode()
        ends.append(len(text))
        lengths.add(len(row["rule"]) - len(row["rule"].partition("/")[0]))
    path = scratch_path(spark, "url-digests") + ".bin"
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    out = target.getFileSystem(spark._jsc.hadoopConfiguration()).create(target)
    for part in (np.array(digests, np.int64).tobytes(), np.array(ends, np.int64).tobytes(), bytes(text)):
        for at in range(0, len(part), 1 << 22):
            out.write(part[at:at + (1 << 22)])
    out.close()
    spark.sparkContext.addFile(path)
    return DigestFile(path.rpartition("/")[2], len(digests), tuple(sorted(lengths)))


@functools.lru_cache(maxsize=4)
def _open(file: DigestFile) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    data = np.memmap(SparkFiles.get(file.name), dtype=np.uint8, mode="r")
    digests, rest = data[:8 * file.rules], data[8 * file.rules:]
    ends = 8 * (file.rules + 1)
    return digests.view(np.int64), rest[:ends].view(np.int64), rest[ends:]


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host and path of a URL.

    The host runs from the first `://` to the next `/`, `?` or `#`, A to Z in
    lower case; the path from there to `?` or `#`.  Both are empty where the
    URL is null or has no `://`.
    """
    pattern = r"(?s)\A.*?://([^/?#]*)([^?#]*)"
    part = lambda group: F.coalesce(F.regexp_extract(url, pattern, group), F.lit(""))
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(part(1), letters, letters.lower()), part(2)


def judge(url: Column, file: DigestFile, default: str = "allow") -> Column:
    """A struct of `host`, `path`, the `rule` that decides and its `verdict`.

    A rule fits its host and all subdomains where the path starts with the
    rule's path.  The longest fitting rule decides; without one, `rule` is null
    and the verdict is `default`.
    """
    @F.pandas_udf("rule string, verdict string")
    def look_up(hosts: pd.Series, paths: pd.Series) -> pd.DataFrame:
        digests, ends, text = _open(file)
        keys, own = [], []
        for i, (host, path) in enumerate(zip(hosts, paths)):
            labels = host.split(".") if host else []
            prefixes = [path[:n] for n in file.path_lengths if n <= len(path)]
            for k in range(len(labels)):
                suffix = ".".join(labels[k:])
                keys += [suffix + prefix for prefix in prefixes]
            own += [i] * (len(keys) - len(own))
        rule = np.full(len(hosts), None, dtype=object)
        verdict = np.full(len(hosts), default, dtype=object)
        wanted = np.array([xxhash.xxh64_intdigest(k.encode(), SEED) for k in keys], np.uint64).view(np.int64)
        first = np.searchsorted(digests, wanted)
        last = np.searchsorted(digests, wanted, side="right")
        for hit in np.flatnonzero(first < last):
            i, key = own[hit], keys[hit]
            for at in range(first[hit], last[hit]):  # more than one only where digests collide
                found, _, says = bytes(text[ends[at]:ends[at + 1]]).decode().rpartition("\t")
                if found == key and (rule[i] is None or len(found) > len(rule[i])):
                    rule[i], verdict[i] = found, says
        return pd.DataFrame({"rule": rule, "verdict": verdict})

    host, path = url_parts(url)
    return F.transform(F.array(F.struct(host.alias("host"), path.alias("path"), look_up(host, path).alias("found"))),
                       lambda x: F.struct(x["host"].alias("host"), x["path"].alias("path"),
                                          x["found"]["rule"].alias("rule"), x["found"]["verdict"].alias("verdict")))[0]
