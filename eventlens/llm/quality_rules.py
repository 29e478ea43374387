"""Quality rules from text statistics and robust multivariate outliers.

Two fixed rules reject very short and very repetitive texts.  The others are
judged among their own kind: for each language and source, a minimum-covariance-
determinant estimate gives centre and covariance of the transformed statistics
of ordinary texts, and texts at a large Mahalanobis distance from it are rejected.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.llm.mixing import SPACE
from eventlens.session import materialize

#: Words in windows of this length that occur twice count as repeated.
WINDOW = 5

#: The transformed statistics, and the least standard deviation assumed for each.
#: Ordinary texts have no symbols and no repeated lines at all, so their own
#: deviation can be zero.
FEATURES = {
    "word_length": (lambda s: F.log(s["word_chars"] / s["n_words"]), 0.04),
    "symbols": (lambda s: F.sqrt(s["n_symbols"] / s["n_words"]), 0.06),
    "marks": (lambda s: F.sqrt(s["n_marks"] / s["n_words"]), 0.06),
    "same_lines": (lambda s: s["n_dup_lines"] / s["n_words"], 0.02),
    "repeats": (lambda s: s["n_repeat_words"] / s["n_words"], 0.05),
}

#: The share of texts that the determinant is minimised over, and what makes the
#: covariance of that share agree with that of all texts for five normal features.
CORE, CORE_FACTOR = 0.75, 1.41


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once for all its uses in `body`, also inside lambdas."""
    return F.transform(F.array(value), body)[0]


def split_words(text: Column) -> Column:
    """Maximal runs of characters that are no ASCII white space."""
    return F.array_remove(F.split(text, f"[{SPACE}]+"), "")


def repeated_words(words: Column) -> Column:
    """How many words lie in windows of `WINDOW` words found twice or more in the text."""
    def covered(starts: Column) -> Column:
        """Each window adds the words up to the next one's start, at most all of its own."""
        return F.aggregate(F.transform(starts, lambda at, i: F.least(
            F.coalesce(F.get(starts, i + 1) - at, F.lit(WINDOW)), F.lit(WINDOW))),
            F.lit(0), lambda total, n: total + n)

    def twice(windows: Column) -> Column:
        in_order = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        starts = lambda s: F.sort_array(F.transform(F.filter(
            s, lambda x, k: (F.when(k > 0, F.get(s, k - 1)["h"]).eqNullSafe(x["h"]))
            | F.get(s, k + 1)["h"].eqNullSafe(x["h"])), lambda x: x["i"]))
        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(
            _let(in_order, lambda s: _let(starts(s), covered)))

    def windows(hashes: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(hashes) - WINDOW),
                           lambda i: F.xxhash64(*(F.get(hashes, i + k) for k in range(WINDOW))))

    return F.when(F.size(words) < WINDOW, 0).otherwise(
        _let(F.transform(words, lambda word: F.xxhash64(word)), lambda hashes: _let(windows(hashes), twice)))


def text_statistics(given: Column) -> Column:
    """A struct of counts over a whole text; null counts as empty.

    `n_words`; `word_chars`, code points in words; `n_symbols`, characters of
    `#*$%&|<>`; `n_marks`, all that are neither letters, digits nor white
    space; `n_dup_lines`, lines with a word that equal an earlier one;
    `n_repeat_words`, words in windows of five found twice or more.
    """
    text = F.coalesce(given, F.lit(""))
    left = lambda pattern: F.length(F.regexp_replace(text, pattern, ""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.regexp_replace(line, f"[{SPACE}]++", "")) > 0)
    counts = lambda words: F.struct(
        F.size(words).cast("long").alias("n_words"),
        left(f"[{SPACE}]++").cast("long").alias("word_chars"),
        left(r"[^#*$%&|<>]++").cast("long").alias("n_symbols"),
        left(r"[\p{L}\p{M}\p{N}\s]++").cast("long").alias("n_marks"),
        _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        repeated_words(words).cast("long").alias("n_repeat_words"))
    return _let(split_words(text), counts)


def reject_outliers(documents: DataFrame, key: str = "doc_id", text: str = "text",
                    language: str = "lang", source: str = "source", least_words: int = 10,
                    most_repeated: float = 0.2, farthest: float = 60.0, least_texts: int = 100,
                    steps: int = 4) -> DataFrame:
    """``(key, n_words, ..., base_failed, distance, kept)`` for every row.

    `base_failed` texts have fewer than `least_words` words or more than the
    share `most_repeated` of them in repeated windows.  `distance` is the squared
    Mahalanobis distance of the others from the centre of their language and
    source.  Counts over few words scatter more, so it is divided by 1 + 50 /
    n_words.  Texts above `farthest` are not kept.

    Languages and sources with fewer than `least_texts` texts are judged
    together.  If even these are fewer, there is nothing to compare them with;
    their distance is null and they are kept.
    """
    counted = text_statistics(F.col(text))
    failed = ((F.col("s.n_words") < least_words)
              | (F.col("s.n_repeat_words") > most_repeated * F.col("s.n_words")))
    texts = materialize(
        documents.select(F.col(key).alias("key"), F.to_json(F.struct(language, source)).alias("group"),
                         counted.alias("s"))
        .select("key", "group", "s.*", failed.alias("base_failed"),
                *(F.when(~failed, f(F.col("s"))).alias(name) for name, (f, _) in FEATURES.items())),
        "text-statistics")
    judged = texts.where(~F.col("base_failed"))
    large = (judged.groupBy("group").count().where(F.col("count") >= least_texts)
             .select("group", F.col("group").alias("kind")))
    large = materialize(large, "text-groups")
    in_kind = lambda rows: rows.join(large, "group", "left").withColumn("kind", F.coalesce("kind", F.lit("")))
    shapes = materialize(_start(in_kind(judged), least_texts), "text-shapes")
    for _ in range(steps):
        shapes = materialize(_concentrate(in_kind(judged), shapes), "text-shapes")
    distance = _distance() / (1 + 50 / F.greatest("n_words", F.lit(1)))
    return (in_kind(texts).join(shapes, "kind", "left")
            .select(F.col("key").alias(key), "n_words", "word_chars", "n_symbols", "n_marks", "n_dup_lines",
                    "n_repeat_words", "base_failed", distance.alias("distance"))
            .withColumn("kept", ~F.col("base_failed") & F.coalesce(F.col("distance") <= farthest, F.lit(True))))


def _start(rows: DataFrame, least_texts: int) -> DataFrame:
    """Medians as centre, and the spread between quartiles as independent deviations."""
    quartiles = rows.groupBy("kind").agg(
        F.count(F.lit(1)).alias("n"),
        *(F.percentile_approx(name, [0.25, 0.5, 0.75], 1000).alias(name) for name in FEATURES))
    names = list(FEATURES)
    covariance = {(i, j): F.pow((F.col(a)[2] - F.col(a)[0]) / 1.349, 2) if i == j else F.lit(0.0)
                  for i, a in enumerate(names) for j in range(i + 1)}
    return _shape(quartiles.where(F.col("n") >= least_texts),
                  [F.col(name)[1] for name in names], covariance)


def _concentrate(rows: DataFrame, shapes: DataFrame) -> DataFrame:
    """Estimate anew from the share `CORE` of each kind that is nearest to its centre.

    The determinant of the covariance never grows in such a step.
    """
    measured = rows.join(shapes, "kind").select("kind", *FEATURES, _distance().alias("distance"))
    # Written, the limits have a known size, and a short list of them is sent to the texts
    # instead of all texts of a large source to one task.
    limits = materialize(measured.groupBy("kind").agg(F.percentile_approx("distance", CORE, 1000).alias("limit")),
                         "text-limits")
    names = list(FEATURES)
    core = (measured.join(limits, "kind").where(F.col("distance") <= F.col("limit")).groupBy("kind")
            .agg(*(F.avg(name).alias(f"mean{i}") for i, name in enumerate(names)),
                 *(F.covar_pop(a, names[j]).alias(f"cov{i}{j}")
                   for i, a in enumerate(names) for j in range(i + 1))))
    return _shape(core, [F.col(f"mean{i}") for i in range(len(names))],
                  {(i, j): F.col(f"cov{i}{j}") * CORE_FACTOR for i in range(len(names)) for j in range(i + 1)})


def _shape(kinds: DataFrame, centre: list[Column], covariance: dict[tuple[int, int], Column]) -> DataFrame:
    """`kind`, centre c0, c1, ... and the inverse w of the covariance's Cholesky factor.

    The sum of the squares of w (x - c) is then the squared Mahalanobis distance.
    """
    floors = [least for _, least in FEATURES.values()]
    n = len(floors)
    out = kinds.select("kind", *(c.alias(f"c{i}") for i, c in enumerate(centre)),
                       *((v + floors[i] ** 2 if i == j else v).alias(f"v{i}{j}") for (i, j), v in covariance.items()))
    total = lambda terms: sum(terms, F.lit(0.0))
    for j in range(n):
        out = out.withColumn(f"l{j}{j}", F.sqrt(F.col(f"v{j}{j}") - total(F.col(f"l{j}{k}") ** 2 for k in range(j))))
        out = out.withColumns({f"l{i}{j}": (F.col(f"v{i}{j}") - total(
            F.col(f"l{i}{k}") * F.col(f"l{j}{k}") for k in range(j))) / F.col(f"l{j}{j}") for i in range(j + 1, n)})
    for i in range(n):
        out = out.withColumns({f"w{i}{j}": (F.lit(float(i == j)) - total(
            F.col(f"l{i}{k}") * F.col(f"w{k}{j}") for k in range(j, i))) / F.col(f"l{i}{i}") for j in range(i + 1)})
    return out.select("kind", *(f"c{i}" for i in range(n)), *(f"w{i}{j}" for i in range(n) for j in range(i + 1)))


def _distance() -> Column:
    """The squared distance of a row from the centre of the shape joined to it."""
    away = [F.col(name) - F.col(f"c{i}") for i, name in enumerate(FEATURES)]
    return sum(((sum((F.col(f"w{i}{j}") * away[j] for j in range(i + 1)), F.lit(0.0))) ** 2
                for i in range(len(away))), F.lit(0.0))
