"""Token ids of a corpus as Parquet files that can be read in part.

Each file holds one row per text, in ascending key order, with its ids as a list
column.  The ids are dictionary or delta encoded, row groups have a set size, and
pages hold few rows, so that with the page index a reader of some texts, or of the
lengths alone, touches little else.

A text's place in the whole token stream needs no pass over the ids: rows carry
their place within their task's part, and the parts' totals, one number for each,
give the rest.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartcast.llm.textbytes import lean, ragged, runs, text_bytes
from cartcast.llm.tokens import piece_tokenizer

FILE_SCHEMA = "key bigint, part int, begin bigint, n_tokens bigint, ids array<int>"


@dataclass(frozen=True)
class Layout:
    """How token files are laid out.

    Dictionary encoding takes about two bytes an id with vocabularies of up to 65,536 ids.
    Delta encoding suits larger ones, and ids whose neighbours are close."""

    encoding: str = "dictionary"
    row_group_bytes: int = 32 << 20
    page_rows: int = 128

    def options(self) -> dict[str, str]:
        if self.encoding not in ("dictionary", "delta"):
            raise ValueError(f"unknown encoding {self.encoding!r}")
        return {"parquet.writer.version": "PARQUET_2_0",  # integers without a dictionary are delta encoded
                "parquet.enable.dictionary": "false",
                "parquet.enable.dictionary#ids.list.element": str(self.encoding == "dictionary").lower(),
                "parquet.block.size": str(self.row_group_bytes),
                "parquet.page.row.count.limit": str(self.page_rows),
                "compression": "zstd"}


def write_tokens(df: DataFrame, key: str, text: str, tokenizer_path: str, end_id: int, path: str,
                 layout: Layout = Layout()) -> None:
    """Tokenize whole texts, end each with ``end_id``, and write them to the new folder ``path``.

    Rows are dealt by key ranges before they are tokenized, so texts are shuffled, not ids.
    A null or empty text is the one id ``end_id``.  Null keys come first.  Repeated keys stand
    next to each other, in an order that depends on their texts alone.  Other columns are
    ignored, whatever their names.  An empty table gives an empty folder of files.
    """
    order = [F.col("key").asc_nulls_first(), F.xxhash64("text")]
    rows = df.select(df[key].cast("long").alias("key"), df[text].cast("string").alias("text"))
    rows = rows.repartitionByRange(*order).sortWithinPartitions(*order)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, part, begin = piece_tokenizer(tokenizer_path), TaskContext.get().partitionId(), 0
        for batch in batches:
            data, starts = text_bytes(batch.column("text"))
            for lo, hi in runs(starts):
                own = starts[lo:hi + 1]
                ids, first = tokenizer.encode(data[own[0]:own[-1]], own - own[0])
                ids = np.insert(ids, first[1:], end_id)
                first = first + np.arange(len(first))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("key").slice(lo, hi - lo), pa.array(np.full(hi - lo, part, np.int32)),
                     pa.array(begin + first[:-1]), pa.array(np.diff(first)), ragged(ids, first, pa.int32())],
                    ["key", "part", "begin", "n_tokens", "ids"])
                begin += int(first[-1])

    rows.mapInArrow(lean(encode), FILE_SCHEMA).write.options(**layout.options()).parquet(path)


def part_starts(files: DataFrame) -> DataFrame:
    """(part, offset): ids before each task's part; reads two short columns."""
    totals = files.groupBy("part").agg(F.max(F.col("begin") + F.col("n_tokens")).alias("total"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row for each part
    return totals.select("part", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("offset"), "total")


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """(key, start, n_tokens, ids): ``start`` counts the ids of all texts before.

    Columns that are not used are not read: without ``ids`` this is the index of the files."""
    files = spark.read.schema(FILE_SCHEMA).parquet(path)
    placed = files.join(F.broadcast(part_starts(files)), "part")
    return placed.select("key", (F.col("offset") + F.col("begin")).alias("start"), "n_tokens", "ids")


def read_span(spark: SparkSession, path: str, first: int, last: int) -> DataFrame:
    """The ids at places ``first`` up to ``last`` (exclusive) of the whole stream: (key, start, ids).

    The bounds become limits on stored columns, so only pages that hold such ids are read."""
    files = spark.read.schema(FILE_SCHEMA).parquet(path)
    parts = [r for r in part_starts(files).collect() if r.offset < last and r.offset + r.total > first]
    if not parts or last <= first:
        return spark.createDataFrame([], "key bigint, start bigint, ids array<int>")
    low, high = min(parts, key=lambda r: r.part), max(parts, key=lambda r: r.part)
    part, begin = F.col("part"), F.col("begin")
    near = files.where(part.between(low.part, high.part) & ((part < high.part) | (begin < last - high.offset)))
    placed = near.join(F.broadcast(part_starts(files)), "part").withColumn("start", F.col("offset") + begin)
    skip = F.greatest(F.lit(first) - F.col("start"), F.lit(0))
    end = F.least(F.lit(last) - F.col("start"), F.col("n_tokens"))
    return placed.where(end > skip).select(
        "key", (F.col("start") + skip).alias("start"),
        F.slice("ids", (skip + 1).cast("int"), (end - skip).cast("int")).alias("ids"))


def ids_crc32(ids: Column) -> Column:
    """Checksum of a list of ids as little-endian 32-bit integers."""
    @F.arrow_udf("long")
    def checksum(lists: pa.Array) -> pa.Array:
        first = lists.offsets.to_numpy()
        data = lists.values.to_numpy(zero_copy_only=False).astype("<u4", copy=False)
        return pa.array([zlib.crc32(data[a:b]) for a, b in zip(first[:-1], first[1:])], pa.int64())

    return checksum(ids)
