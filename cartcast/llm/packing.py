"""Pack tokenized texts into training sequences of a fixed size.

Vector bin packing: a sequence has limited room for tokens, for segments and
for loss-bearing tokens.  The next example placed is the one whose demands have
the largest dot product with the room that is left, so examples that need what
is plentiful go first.  When nothing fits whole, an example is cut to fill the
sequence.  Every task packs the rows it reads, so no text is shuffled; only the
last sequences of a task can need padding.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartcast.llm.textbytes import lean, runs, text_bytes
from cartcast.llm.tokens import piece_tokenizer

# Examples waiting for a place in one task.
WAITING = 256
# Text bytes tokenized together; they bound what a task holds besides its batch.
RUN_BYTES = 1 << 19
_SEQUENCE_BITS = 33


@dataclass(frozen=True)
class Limits:
    """What one sequence may hold."""

    tokens: int = 2048
    segments: int = 256
    loss_tokens: int = 2048


class Packer:
    """Places examples in sequences as they arrive, keeping at most ``waiting`` of them.

    An example is (key, size, loss_from): tokens from position ``loss_from`` on bear loss.
    Placements are (key, start, length, sequence, offset).
    """

    def __init__(self, limits: Limits, waiting: int = WAITING):
        self.limits, self.waiting = limits, waiting
        self.keys: list = []
        self.start = np.zeros(0, np.int64)
        self.end = np.zeros(0, np.int64)
        self.loss_from = np.zeros(0, np.int64)
        self.sequences = 0

    def add(self, keys: list, sizes: np.ndarray, loss_from: np.ndarray) -> Iterator[tuple]:
        for lo in range(0, len(keys), self.waiting):
            part = slice(lo, lo + self.waiting)
            self.keys += keys[part]
            self.start = np.concatenate([self.start, np.zeros(len(keys[part]), np.int64)])
            self.end = np.concatenate([self.end, sizes[part]])
            self.loss_from = np.concatenate([self.loss_from, loss_from[part]])
            yield from self._pack(self.waiting)

    def finish(self) -> Iterator[tuple]:
        yield from self._pack(0)

    def _pack(self, keep: int) -> Iterator[tuple]:
        open_rows = np.ones(len(self.keys), bool)
        left = len(self.keys)
        while left > keep:
            for row, start, length, offset in self._fill(open_rows):
                yield self.keys[row], start, length, self.sequences, offset
            left = int(open_rows.sum())
            self.sequences += 1
        stay = np.flatnonzero(open_rows)
        self.keys = [self.keys[i] for i in stay]
        self.start, self.end, self.loss_from = self.start[stay], self.end[stay], self.loss_from[stay]

    def _fill(self, open_rows: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """Fill one sequence, closing the rows that are used up."""
        limits = np.array([self.limits.tokens, self.limits.segments, self.limits.loss_tokens])
        room, offset = limits.copy(), 0
        need = np.stack([self.end - self.start, np.ones(len(self.end), np.int64),
                         self.end - np.maximum(self.start, self.loss_from)], 1)
        np.maximum(need, 0, out=need)
        while (room[:2] > 0).all() and open_rows.any():
            fits = open_rows & (need <= room).all(1)
            if fits.any():
                row = int(np.argmax(np.where(fits, need @ (room / limits / limits), -1.0)))
                length = int(need[row, 0])
                open_rows[row] = False
                used = need[row].copy()
            else:  # cut the longest example
                row = int(np.argmax(np.where(open_rows, need[:, 0], -1)))
                start = int(self.start[row])
                free = max(0, min(int(self.loss_from[row]), int(self.end[row])) - start)
                length = int(min(room[0], free + room[2], need[row, 0]))
                if length == 0:
                    return
                used = np.array([length, 1, max(0, length - free)])
            yield row, int(self.start[row]), length, offset
            self.start[row] += length
            need[row] -= [used[0], 0, used[2]]
            offset += length
            room = room - used


PIECE_FIELDS = [("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64()),
                ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64())]


def pack_texts(df: DataFrame, key: str, text: str, tokenizer_path: str, end_id: int,
               limits: Limits = Limits(), prompt: Column | None = None,
               with_ids: bool = False) -> DataFrame:
    """Tokenize whole texts, end each with ``end_id``, and pack them into sequences.

    Returns one row per piece: the key, ``start`` and ``length`` (the piece's place among
    its text's ids), ``ids_crc32`` (checksum of its ids as little-endian 32-bit integers),
    ``doc_tokens``, ``sequence_id`` and ``offset`` (its place in the sequence), and the ids
    themselves if ``with_ids``.  ``prompt`` counts the leading tokens of a text that bear no
    loss (default 0; null counts as 0).

    A null or empty text is the one id ``end_id``.  Repeated rows and repeated or null keys
    are packed like any others; other columns are ignored, whatever their names.  An empty
    table gives an empty result.  ``tokenizer_path`` must exist on every executor.
    """
    source = df.select(df[key].cast("long").alias("key"), df[text].cast("string").alias("text"),
                       F.coalesce((prompt if prompt is not None else F.lit(0)).cast("long"),
                                  F.lit(0)).alias("prompt"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, packer = piece_tokenizer(tokenizer_path), Packer(limits)
        first_id = TaskContext.get().partitionId() << _SEQUENCE_BITS

        def rows(placed) -> pa.RecordBatch:
            found = [((doc, ids), start, length, first_id + sequence, offset)
                     for (doc, ids), start, length, sequence, offset in placed]
            pieces = [ids[start:start + length] for (_, ids), start, length, _, _ in found]
            columns = [[x[0][0] for x in found], [x[1] for x in found], [x[2] for x in found],
                       [zlib.crc32(p.tobytes()) for p in pieces], [len(x[0][1]) for x in found],
                       [x[3] for x in found], [x[4] for x in found]]
            arrays = [pa.array(c, pa.int64()) for c in columns]
            names = [key, *(name for name, _ in PIECE_FIELDS)]
            if with_ids:
                arrays.append(pa.array(pieces, pa.list_(pa.int32())))
                names.append("ids")
            return pa.RecordBatch.from_arrays(arrays, names)

        for batch in batches:
            data, starts = text_bytes(batch.column("text"))
            keys, prompts = batch.column("key").to_pylist(), batch.column("prompt").to_numpy()
            for lo, hi in runs(starts, RUN_BYTES):
                own = starts[lo:hi + 1]
                ids, first = tokenizer.encode(data[own[0]:own[-1]], own - own[0])
                texts = [np.append(ids[a:b], end_id).astype("<i4") for a, b in zip(first[:-1], first[1:])]
                sizes = np.diff(first) + 1
                yield rows(packer.add(list(zip(keys[lo:hi], texts)), sizes,
                                      np.clip(prompts[lo:hi], 0, sizes)))
        yield rows(packer.finish())

    schema = f"`{key}` bigint, " + ", ".join(f"{name} bigint" for name, _ in PIECE_FIELDS)
    return source.mapInArrow(lean(pack), schema + (", ids array<int>" if with_ids else ""))


def sequences(pieces: DataFrame) -> DataFrame:
    """The token sequences of packed pieces that carry their ids: (sequence_id, ids)."""
    placed = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    return (pieces.groupBy("sequence_id").agg(placed.alias("placed"))
            .select("sequence_id", F.flatten(F.col("placed.ids")).alias("ids")))
