"""Raw comma-separated log lines: reading, strict parsing and quarantine.

Collectors write headerless, unquoted, comma-separated files, one event per
line, under ``{kind}/dt={day}/{collector}.csv``.  A line is split on every
comma with no trimming or quote handling; it needs the layout's number of
fields (extra fields are ignored) and every numeric field must be an
optional sign followed by ASCII digits that fit the column type.  Anything
else -- a header, a byte-order mark, spaces, quotes, a trailing carriage
return -- sends the line to quarantine with a reason instead of failing the
job.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.functions.text import strict_int, strict_long

# Field layouts per file kind, in order: (name, type); "string" fields are
# kept exactly as written.
LAYOUTS: dict[str, list[tuple[str, str]]] = {
    "behavior": [("user_id", "bigint"), ("item_id", "bigint"), ("category_id", "int"),
                 ("behavior", "string"), ("ts", "bigint")],
    "click": [("user_id", "bigint"), ("ad_id", "bigint"), ("province", "string"),
              ("city", "string"), ("ts", "bigint")],
    "login": [("user_id", "bigint"), ("ip", "string"), ("event", "string"), ("ts", "bigint")],
}


def _field(parts: Column, i: int, kind: str) -> Column:
    raw = parts.getItem(i)
    if kind == "bigint":
        return strict_long(raw)
    if kind == "int":
        return strict_int(raw)
    return raw


def _reason(parts: Column, layout: list[tuple[str, str]]) -> Column:
    """Null for a good line, else a code for the first failing check."""
    expr = F.when(F.size(parts) < len(layout), F.lit("too_few_fields"))
    for i, (name, kind) in enumerate(layout):
        if kind != "string":
            expr = expr.when(_field(parts, i, kind).isNull(), F.lit(f"bad_{name}"))
    return expr


def checked_lines(lines: DataFrame) -> DataFrame:
    """Lines with their ``kind`` and a ``reason`` (null when the line parses)."""
    kind = F.substring_index(F.col("file"), "/", 1)
    parts = F.split(F.col("line"), ",", -1)
    reason = F.lit("unknown_kind")
    for name, layout in reversed(list(LAYOUTS.items())):
        reason = F.when(kind == name, _reason(parts, layout)).otherwise(reason)
    return lines.select("*", kind.alias("kind"), parts.alias("_parts"), reason.alias("reason"))


def parse_lines(lines: DataFrame, kind: str) -> DataFrame:
    """Typed rows ``(file, line_no, *fields)`` of the good lines of one kind."""
    layout = LAYOUTS[kind]
    parts = F.split(F.col("line"), ",", -1)
    mine = lines.where(F.substring_index(F.col("file"), "/", 1) == kind)
    typed = mine.select("file", "line_no", _reason(parts, layout).alias("reason"),
                        *[_field(parts, i, t).alias(n) for i, (n, t) in enumerate(layout)])
    return typed.where(F.col("reason").isNull()).drop("reason")


def bad_lines(lines: DataFrame) -> DataFrame:
    """The quarantine: ``(file, line_no, line, reason)`` of every line that fails."""
    return (checked_lines(lines).where(F.col("reason").isNotNull())
            .select("file", "line_no", "line", "reason"))


_LINE_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": "true"}
_COMPRESSED = r"\.(gz|bz2|lz4|snappy|deflate|zst)$"
_SCHEME = "^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?"


def read_log_files(spark: SparkSession, paths: str | list[str], root: str | None = None) -> DataFrame:
    """Read text log files into ``(file, line_no, line)``; see `number_lines`."""
    return number_lines(_with_position(spark.read.options(**_LINE_OPTIONS).text(paths)), root)


def stream_log_files(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """Follow a folder of text log files; hand each micro-batch to `number_lines`."""
    reader = spark.readStream.options(**_LINE_OPTIONS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return _with_position(reader.text(path))


def _with_position(lines: DataFrame) -> DataFrame:
    return lines.select(F.col("_metadata.file_path").alias("_path"), F.col("_metadata.file_size").alias("_size"),
                        F.col("_metadata.file_block_start").alias("_block"), F.col("value").alias("line"))


def number_lines(raw: DataFrame, root: str | None = None) -> DataFrame:
    """Lines as read from whole files, with their file and 1-based number.

    Lines end at '\\n' only, so a stray carriage return stays in the text.
    Spark reads each file in byte ranges; line numbers are the position inside
    a range plus the line counts of the file's earlier ranges, so no file is
    read by a single task.  `file` is the path relative to `root` when given.

    The line reader drops a UTF-8 byte-order mark at the start of a file.  A file
    that is three bytes longer than its lines had one, and gets it back, so
    that its first line is judged as written.  Compressed files do not tell.
    """
    raw = raw.withColumn("_id", F.monotonically_increasing_id())
    blocks = (raw.groupBy("_path", "_size", "_block")
              .agg(F.count(F.lit(1)).alias("_n"), F.min("_id").alias("_first"),
                   F.sum(F.octet_length("line") + 1).alias("_bytes")))
    of_file = Window.partitionBy("_path")
    unread = F.col("_size") - F.sum("_bytes").over(of_file)  # one less without a last newline
    file = F.col("_path")
    if root is not None:
        folder = re.sub(_SCHEME, "", root).rstrip("/") + "/"
        local = F.regexp_replace(file, _SCHEME, "")
        file = F.when(local.startswith(folder), F.substring(local, len(folder) + 1, 1 << 30)).otherwise(file)
    blocks = blocks.select(
        "_path", "_block", "_first", file.alias("file"),
        F.coalesce(F.sum("_n").over(of_file.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_before"),
        (unread.isin(2, 3) & ~F.col("_path").rlike(_COMPRESSED)).alias("_marked"))
    line_no = F.col("_before") + F.col("_id") - F.col("_first") + 1
    # One row per byte range: sent to the lines, as these would otherwise all go to the few tasks of their ranges.
    return (raw.join(F.broadcast(blocks), ["_path", "_block"])
            .select("file", line_no.alias("line_no"),
                    F.when(F.col("_marked") & (line_no == 1), F.concat(F.lit("\ufeff"), "line"))
                    .otherwise(F.col("line")).alias("line")))


def with_arrival_seq(rows: DataFrame) -> DataFrame:
    """Add a numeric ``seq`` that orders rows by (file, line_no).

    Files are numbered in code-point order of their path (one window over the
    distinct file names, one short row per file); ``seq`` is the file number shifted
    past 32 bits plus the line number, so it is unique and in arrival order.
    """
    files = (rows.select("file").distinct()
             .withColumn("_file_no", F.row_number().over(Window.orderBy("file")).cast("long")))
    return (rows.join(files, "file")
            .withColumn("seq", F.shiftleft(F.col("_file_no"), 32) + F.col("line_no"))
            .drop("_file_no"))


def with_stream_seq(rows: DataFrame, batch_id: int) -> DataFrame:
    """Add ``seq``, the place of each row in a stream of files.

    Batches come in order, the files of a batch in code-point order of their path, then the
    lines.  There is room for 2^40 lines in a batch.
    """
    earlier = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    files = (rows.groupBy("file").agg(F.max("line_no").alias("_lines"))
             .select("file", F.coalesce(F.sum("_lines").over(earlier), F.lit(0)).alias("_before")))
    return (rows.join(F.broadcast(files), "file")
            .withColumn("seq", F.lit(batch_id << 40).cast("long") + F.col("_before") + F.col("line_no")).drop("_before"))
