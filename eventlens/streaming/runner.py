"""Streaming jobs whose state, timers and progress Spark keeps.

A job is a chain of streaming queries that share a folder.  The first lands new rows in a
log in arrival order (see `eventlens.sources.arrivals`), the next ones read that log, and
each has its own checkpoint.  Whether a row is late is judged row by row, by the largest
event time seen until then, which the log's rows carry.  Spark's watermark never runs ahead
of that value, so it only decides when windows are released and timers fire.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from eventlens.session import scratch_path
from eventlens.sources.arrivals import SEEN, arrival_stream, is_complete, land, log_files
from eventlens.sources.logs import bad_lines, number_lines, parse_lines, stream_log_files, with_stream_seq

#: Settings of the session that detects: a state store that state with timers needs, and a
#: last batch after the input is read, in which timers fire and windows close.
SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.triggerAvailableNowWrapper.enabled": "true",
}


TYPES = {"long": T.LongType(), "int": T.IntegerType(), "string": T.StringType(), "date": T.DateType(),
         "boolean": T.BooleanType()}


def columns(text: str) -> T.StructType:
    """A schema from text such as ``"seq long, day date"``."""
    return T.StructType([T.StructField(name, TYPES[kind]) for name, kind in map(str.split, text.split(","))])


QUARANTINE = columns("file string, line_no long, line string, reason string")


class LogFiles(NamedTuple):
    """Text log files of one kind to follow, found under ``{folder}/{kind}``."""

    folder: str
    kind: str
    files_per_batch: int | None = None


class Log(NamedTuple):
    """Where a log lies and what its rows hold."""

    path: str
    schema: T.StructType


class StreamRun:
    """One run of a job in its folder `root`, which a later run continues.

    Without `every` each query takes what input there is and ends; with `final` the input
    then counts as ended, and what waits for later events is released.  With `every`
    (such as ``10 seconds``) the queries look for new input that often until they are stopped.
    `log_files_per_batch` cuts the log into batches of so many files.
    """

    def __init__(self, spark: SparkSession, name: str, root: str | None, final: bool, every: str | None,
                 log_files_per_batch: int | None = None):
        self.spark, self.name = spark, name
        self.session = spark.newSession()
        for setting in ("spark.sql.shuffle.partitions", "spark.sql.session.timeZone"):
            self.session.conf.set(setting, spark.conf.get(setting))
        for setting, value in SETTINGS.items():
            self.session.conf.set(setting, value)
        self.root = (root or scratch_path(spark, name)).rstrip("/")
        self.final, self.every, self.step = final and not every, every, log_files_per_batch
        self.running: list[StreamingQuery] = []

    def _start(self, writer: DataStreamWriter, part: str) -> None:
        trigger = {"processingTime": self.every} if self.every else {"availableNow": True}
        writer = (writer.queryName(f"{self.name}-{part}-{abs(hash(self.root)) % 10**8}")
                  .option("checkpointLocation", f"{self.root}/checkpoints/{part}").trigger(**trigger))
        query = writer.start()
        if self.every:
            self.running.append(query)
        else:
            query.awaitTermination()

    def arrivals(self, source: DataFrame | LogFiles, rows: Callable[[DataFrame], DataFrame], schema: T.StructType) -> Log:
        """Land what `rows` makes of each batch of the source in a log.

        `schema` is that of the landed rows, with ``seq`` and ``time_ms``.  Of log files,
        `rows` gets the parsed lines, and the bad ones are stored as the output ``quarantine``.
        """
        log = f"{self.root}/arrivals"

        def each(batch: DataFrame, batch_id: int) -> None:
            if not isinstance(source, LogFiles):
                land(rows(batch).select(*schema.names), batch_id, log)
                return
            lines = number_lines(batch, source.folder)
            self._write(bad_lines(lines), "quarantine", batch_id)
            parsed = parse_lines(lines, source.kind).persist(StorageLevel.DISK_ONLY)  # read to number, to sort and to land them
            try:
                land(rows(with_stream_seq(parsed, batch_id)).select(*schema.names), batch_id, log)
            finally:
                parsed.unpersist()

        stream = source
        if isinstance(source, LogFiles):
            stream = stream_log_files(self.spark, f"{source.folder.rstrip('/')}/{source.kind}", source.files_per_batch)
        self._start(stream.writeStream.foreachBatch(each), "arrivals")
        return Log(log, schema)

    def detect(self, log: Log, plan: Callable[[DataFrame], DataFrame], label: str,
               finish: Callable[[DataFrame], DataFrame] | None = None,
               written: Callable[[DataFrame], None] | None = None) -> Log:
        """Apply `plan` to the log and store its new rows as the output `label`, a log itself.

        `finish` turns the new rows of a batch into what is stored, and `written` is handed
        the stored rows, once for each batch.
        """
        def each(batch: DataFrame, batch_id: int) -> None:
            if not self._write(finish(batch) if finish else batch, label, batch_id):
                batch.write.format("noop").mode("overwrite").save()  # the rows are stored, but the state may not be
            elif written:
                written(self.spark.read.parquet(self._folder(label, batch_id)))

        if not self.every:  # the log is read at once, so its state lies in more pieces the more files it has
            pieces = max(int(self.spark.conf.get("spark.sql.shuffle.partitions")), len(log_files(log.path)))
            self.session.conf.set("spark.sql.shuffle.partitions", pieces)
        steps = [{"end": self.final}]
        if self.step and not self.every:
            steps = [{"upto": i} for i in self._cuts(log)] + steps
        for part in steps:
            found = plan(arrival_stream(self.session, log.path, log.schema, **part))
            self._start(found.writeStream.foreachBatch(each), label)
        return Log(f"{self.root}/output/{label}", found.schema)

    def _cuts(self, log: Log) -> list[int]:
        """After how many files of the log a batch ends.

        Rows that a query stored lie in no order within a batch, so its files are read together:
        otherwise the first ones would make those in the others late.
        """
        files = log_files(log.path)
        if SEEN not in log.schema.names:
            return list(range(self.step, len(files), self.step))
        folders = [file.rpartition("/")[0] for file in files]
        return [i for i in range(1, len(files)) if folders[i] != folders[i - 1]]

    def _folder(self, label: str, batch_id: int) -> str:
        return f"{self.root}/output/{label}/batch={batch_id:010d}"

    def _write(self, rows: DataFrame, label: str, batch_id: int) -> bool:
        """Store the rows of a batch; False if an earlier run of the batch has done so."""
        folder = self._folder(label, batch_id)
        if is_complete(self.spark, folder):
            return False
        rows.write.mode("overwrite").parquet(folder)
        return True

    def wait(self) -> None:
        """With `every`, wait until a query stops or fails, and stop the others."""
        if self.running:
            try:
                while all(q.isActive for q in self.running):
                    self.running[-1].awaitTermination(1)
            finally:
                for query in self.running:
                    query.stop()
            for query in self.running:
                if query.exception():
                    raise query.exception()

    def output(self, label: str, schema: T.StructType) -> DataFrame:
        """All rows stored under a label so far."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/output/{label}")
        if not path.getFileSystem(self.spark._jsc.hadoopConfiguration()).exists(path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(path.toString()).select(*schema.names)
