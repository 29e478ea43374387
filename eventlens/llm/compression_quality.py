"""Quality scores from how well a text compresses after good and after bad text.

Two zstandard dictionaries are built, one from text labelled good and one from
text labelled bad.  A text like the good ones compresses better with the first
dictionary.  The difference of the two compressed sizes, divided by their sum,
and the logarithm of the compression ratio, which gives repetitive junk away,
are turned into a probability by a logistic fit on labelled texts that neither dictionary
was built from.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.llm.sampling import log_odds, sample_per_class

#: Texts are compressed in pieces of so many bytes, each starting afresh from
#: the dictionary, so that the end of a long text counts as much as its start.
PIECE = 2048


@dataclass
class CompressionModel:
    good: bytes
    bad: bytes
    weights: tuple[float, ...]
    intercept: float


def _pieces(text: str | None) -> list[bytes]:
    data = (text or "").encode("utf-8", "replace")
    count = max(1, round(len(data) / PIECE))
    size = -(-len(data) // count) or 1
    return [data[i:i + size] for i in range(0, len(data), size)]


def compression_features(text: Column, good: bytes, bad: bytes) -> Column:
    """A struct of `gap` (above 0: nearer to the good text) and `ratio` for each text."""
    @F.pandas_udf("gap double, ratio double")
    def measure(texts: pd.Series) -> pd.DataFrame:
        tools = [zstandard.ZstdCompressor(
            level=1, dict_data=zstandard.ZstdCompressionDict(d, dict_type=zstandard.DICT_TYPE_AUTO),
            write_content_size=False, write_checksum=False, write_dict_id=False) for d in (good, bad)]
        out = np.zeros((len(texts), 2))
        for i, text in enumerate(texts):
            pieces = _pieces(text)
            if pieces:
                a, b = (sum(len(tool.compress(p)) for p in pieces) for tool in tools)
                out[i] = (b - a) / (b + a), math.log((a + b) / 2 / sum(map(len, pieces)))
        return pd.DataFrame(out, columns=["gap", "ratio"])

    return measure(text)


def fit_quality(texts: DataFrame, labels: DataFrame, text: str = "text", label: str = "quality",
                key: str = "doc_id", rows_per_class: int = 3000, dictionary_bytes: int = 112 << 10,
                pieces_per_text: int = 8) -> CompressionModel:
    """Build the dictionaries and the calibration from labelled texts.

    About `rows_per_class` texts of each class are read, chosen by hash.
    Half of them give up to `pieces_per_text` evenly spaced pieces each to
    the dictionaries, which is all that reaches the driver; the others give
    the calibration.  Without enough labelled texts of both classes
    every text gets the same score.
    """
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for value, text in zip(batch["label"], batch["text"]):
                pieces = _pieces(text)
                some = pieces[::-(-len(pieces) // pieces_per_text) or 1]
                yield pd.DataFrame({"label": value, "piece": some})

    chosen = sample_per_class(labels.select(key, label), label, key, rows_per_class, 2)
    sample = (texts.select(key, F.col(text).alias("text")).join(F.broadcast(chosen), key)
              .select(key, F.col(label).cast("double").alias("label"), "text").persist())
    for_calibration = F.pmod(F.xxhash64(F.lit("calibration"), key), F.lit(2)) == 0
    pieces = (sample.where(~for_calibration).select("label", "text")
              .mapInPandas(cut, "label double, piece binary").toPandas())
    counts = {row["label"]: row["count"] for row in
              sample.where(for_calibration).groupBy("label").count().collect()}
    good, bad = (_without_repeats(pieces.loc[pieces["label"] == value, "piece"]) for value in (1, 0))
    positive, negative = counts.get(1.0, 0), counts.get(0.0, 0)
    prior = log_odds(labels, label)
    if not (good and bad and positive and negative):
        sample.unpersist()
        return CompressionModel(b"", b"", (0.0, 0.0), prior or 0.0)
    dictionaries = [_dictionary(p, dictionary_bytes) for p in (good, bad)]
    measured = (sample.where(for_calibration)
                .select("label", compression_features(F.col("text"), *dictionaries).alias("m"))
                .select("label", "m.gap", "m.ratio"))
    rows = VectorAssembler(inputCols=["gap", "ratio"], outputCol="features").transform(measured)
    fitted = LogisticRegression(regParam=1e-4).fit(rows)
    sample.unpersist()
    return CompressionModel(*dictionaries, tuple(map(float, fitted.coefficients)),
                            float(fitted.intercept) + prior - math.log(positive / negative))


def _without_repeats(pieces: pd.Series) -> list[bytes]:
    """Keep the first of equal lines.

    Passages that many texts share, licences for one, would else fill a
    dictionary and decide over every text that quotes them.
    """
    seen: set[bytes] = set()
    kept = [b"\n".join(line for line in bytes(piece).split(b"\n") if not (line in seen or seen.add(line)))
            for piece in pieces]
    return [piece for piece in kept if piece]


def _dictionary(pieces: list[bytes], size: int) -> bytes:
    """A trained dictionary, or the pieces themselves where they are too few to train on."""
    try:
        return zstandard.train_dictionary(size, pieces).as_bytes()
    except zstandard.ZstdError:
        return b"".join(pieces)[-size:]


def quality(text: Column, model: CompressionModel) -> Column:
    """The probability that a text is good, from 0 to 1; null counts as an empty text."""
    measured = compression_features(text, model.good, model.bad)
    return F.transform(F.array(measured), lambda m: 1 / (1 + F.exp(-(
        m["gap"] * model.weights[0] + m["ratio"] * model.weights[1] + model.intercept))))[0]
