"""Restartable multi-stage jobs.

Each stage writes one table under the job's output folder.  Spark writes a
``_SUCCESS`` marker only when a write job commits, so a stage whose marker
exists is complete: a restarted run reads it back instead of recomputing
it, and a stage interrupted mid-write is simply redone (overwrite mode).
Reading every later stage from the written tables also cuts lineage, so a
lost executor never forces recomputation back to the raw log.

A runner that knows its job's input files also notes, for every stage, the state
of the input it was built from, and redoes stages whose input has changed.
"""

from __future__ import annotations

import json
import logging
import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartcast.sources.stage import write_table

log = logging.getLogger("cartcast")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its (Hadoop-compatible) file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def input_state(spark: SparkSession, paths: list[str]) -> str:
    """Changes when any file under ``paths`` is added, removed or written again; reads no content."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
    row = files.agg(F.count(F.lit(1)).alias("n"),
                    F.bit_xor(F.xxhash64("path", "length", "modificationTime")).alias("state")).first()
    return f"{row['n']} files, {row['state']}"


class StageRunner:
    """Run named stages in order under ``out_dir``, skipping those completed on the same input."""

    def __init__(self, spark: SparkSession, out_dir: str, inputs: list[str] | None = None):
        self.state = input_state(spark, inputs) if inputs else None
        self.spark = spark
        self.out_dir = out_dir.rstrip("/")
        self.ran: list[str] = []
        self.skipped: list[str] = []
        self.seconds: dict[str, float] = {}

    def path(self, name: str) -> str:
        return f"{self.out_dir}/{name}"

    def done(self, name: str) -> bool:
        complete = path_exists(self.spark, f"{self.path(name)}/_SUCCESS")
        return complete and (self.state is None or self._noted(name) == self.state)

    def _note_path(self, name: str):
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.path(f"_inputs/{name}"))
        return path, path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def _noted(self, name: str) -> str | None:
        """The state of the input that a stage was built from."""
        path, fs = self._note_path(name)
        if not fs.exists(path):
            return None
        stream = fs.open(path)
        try:
            return stream.readUTF() if fs.getFileStatus(path).getLen() else None
        finally:
            stream.close()

    def _note(self, name: str, state: str | None) -> None:
        if self.state is not None:
            path, fs = self._note_path(name)
            stream = fs.create(path, True)
            if state:
                stream.writeUTF(state)
            stream.close()

    def stage(self, name: str, build: Callable[[], DataFrame],
              write: Callable[[DataFrame, str], None] | None = None,
              read: Callable[[SparkSession, str], DataFrame] | None = None) -> DataFrame:
        """The stage's table: read back if complete, else built, written and read back."""
        write = write or (lambda df, p: write_table(df, p))
        read = read or (lambda spark, p: spark.read.parquet(p))
        target = self.path(name)
        if self.done(name):
            self.skipped.append(name)
            log.info("stage %s already complete at %s", name, target)
        else:
            started = time.perf_counter()
            self._note(name, None)  # a stage that stops while it is replaced counts as not built
            write(build(), target)
            self._note(name, self.state)
            self.seconds[name] = round(time.perf_counter() - started, 3)
            self.ran.append(name)
            log.info("stage %s written to %s in %.1f s", name, target, self.seconds[name])
        return read(self.spark, target)

    def report(self, name: str, values: dict) -> dict:
        """Write a small report (one JSON row) beside the stage tables and log it."""
        row = {k: (v if isinstance(v, (int, float, str, bool)) or v is None else str(v))
               for k, v in values.items()}
        self.spark.createDataFrame([(json.dumps(row, sort_keys=True),)], "report string") \
            .coalesce(1).write.mode("overwrite").text(self.path(f"reports/{name}"))
        self._note(f"reports/{name}", self.state)
        log.info("report %s: %s", name, row)
        return row
