"""Remove every passage of 50 or more bytes that an earlier document holds.

Each 50-byte string is known by the 20-byte piece inside it whose hash is
smallest (its anchor).  Equal strings have equal anchors, so strings only need
comparing where anchors agree:

1. Documents are dealt into blocks.  A block sends the hashes of its anchors, a few
   bytes for every 16 bytes of text, to find those that other blocks have too.
2. Around each shared anchor it sends the short text that its strings cover, unless an earlier
   document of the same block has the same.
3. These texts are sorted as suffixes (see ``suffix_sort``), equal strings get their
   smallest document id, and what later documents repeat goes back as spans.
4. The block cuts the spans out of its documents.

All blocks and anchor groups have a bounded size, and texts are shuffled once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartcast.llm.suffix_sort import SuffixSorter
from cartcast.llm.textbytes import RUN_BYTES, expand, prefix_hashes, runs, span_hashes, text_bytes

LENGTH = 50
ANCHOR = 20
WINDOW = LENGTH - ANCHOR + 1
# Text in a block, about.
BLOCK_BYTES = 8 << 20

_BLOCK = "block int, doc_id bigint, tie bigint, text string"
_HASHES = "part int, block int, hashes binary"
_STRINGS = ("part int, block int, anchor binary, before binary, windows binary, doc binary, row binary, "
            "start binary, bytes binary")
_SPANS = "block int, row binary, begin binary, finish binary"


def anchored_strings(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, ...]:
    """Group the 50-byte strings of all rows by their anchors.

    Returns, for each anchor occurrence, its hash, its position, and the position of the first
    string and the number of strings (one byte apart) that it stands for."""
    n = len(data) - LENGTH + 1
    if n <= 0:
        return (np.zeros(0, np.uint64), *(np.zeros(0, np.int64),) * 3)
    at = np.arange(len(data) - ANCHOR + 1)
    hashes = span_hashes(prefix_hashes(data), at, at + ANCHOR)
    bits = np.uint64(len(data).bit_length())
    least = hashes >> bits << bits | at.astype(np.uint64)  # the first of equal hashes is smallest
    width = 1
    while width < WINDOW:  # minimum over WINDOW neighbours, by doubling
        step = min(width, WINDOW - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    owner = (least[:n] & np.uint64((1 << int(bits)) - 1)).astype(np.int64)
    row_end = np.repeat(starts[1:], np.diff(starts))[:n]
    inside = np.arange(n) + LENGTH <= row_end
    opens = inside.copy()
    opens[1:] &= (owner[1:] != owner[:-1]) | ~inside[:-1] | (row_end[1:] != row_end[:-1])
    first = np.flatnonzero(opens)
    before = np.concatenate([[0], np.cumsum(inside)])
    count = np.diff(before[np.append(first, n)])
    return hashes[owner[first]], owner[first], first, count


def _part(hashes: np.ndarray, parts: int) -> np.ndarray:
    return ((hashes >> np.uint64(32)) % np.uint64(parts)).astype(np.int64)


class _Block:
    """The documents of one block in a fixed order, without repeats of whole texts."""

    def __init__(self, table: pa.Table):
        ids = table.column("doc_id").to_numpy()
        order = np.lexsort((table.column("tie").to_numpy(), ids))
        self.ids = ids[order]
        text = table.column("text").combine_chunks()
        text = text.take(pa.array(order)) if isinstance(text, pa.Array) else pa.concat_arrays(text.chunks).take(pa.array(order))
        self.data, self.starts = text_bytes(text)

    def all_strings(self) -> tuple[np.ndarray, ...]:
        """The output of ``strings`` in one piece, and which texts around anchors the block itself
        holds in a document with a smaller id; equal hashes are confirmed by the bytes."""
        found = [(*run, self._text_hashes(run[2], run[3])) for run in self.strings()]
        if not found:
            return (*(np.zeros(0, np.int64),) * 5, np.zeros(0, bool))
        hashes, anchor, first, count, row, text = (np.concatenate(x) for x in zip(*found))
        order = np.lexsort((row, text))  # rows are in order of their ids
        opens = _group_starts(text[order])
        size = np.diff(np.append(opens, len(order)))
        earliest = np.repeat(order[opens], size)
        later = np.flatnonzero((self.ids[row[order]] > self.ids[row[earliest]]) & (count[order] == count[earliest]))
        repeats = np.zeros(len(row), bool)
        for lo in range(0, len(later), 1 << 13):
            part = later[lo:lo + (1 << 13)]
            length = count[order[part]] + LENGTH - 1
            differ = self.data[expand(first[order[part]], length)] != self.data[expand(first[earliest[part]], length)]
            repeats[order[part]] = ~np.logical_or.reduceat(differ, np.cumsum(length) - length)
        return hashes, anchor, first, count, row, repeats

    def _text_hashes(self, first: np.ndarray, count: np.ndarray) -> np.ndarray:
        if not len(first):
            return np.zeros(0, np.uint64)
        base, end = first[0], first[-1] + count[-1] + LENGTH - 1
        return span_hashes(prefix_hashes(self.data[base:end]), first - base, first - base + count + LENGTH - 1)

    def strings(self) -> Iterator[tuple[np.ndarray, ...]]:
        """(hash, anchor, first string, strings, row) in runs, by position in the block's bytes."""
        for lo, hi in runs(self.starts):
            own = self.starts[lo:hi + 1]
            hashes, anchor, first, count = anchored_strings(self.data[own[0]:own[-1]], own - own[0])
            yield hashes, anchor + own[0], first + own[0], count, np.searchsorted(own, first + own[0], "right") - 1 + lo


def _group_starts(sorted_values: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.concatenate([[True], sorted_values[1:] != sorted_values[:-1]])) if len(sorted_values) else np.zeros(0, np.int64)


def _binary_rows(schema: str, rows: list[tuple]) -> pa.Table:
    fields = [f.split() for f in schema.split(", ")]
    kinds = {"int": pa.int32(), "binary": pa.binary(), "bigint": pa.int64(), "string": pa.string()}
    columns = list(zip(*rows)) if rows else [[] for _ in fields]
    return pa.table([pa.array([x.tobytes() if isinstance(x, np.ndarray) else x for x in c], kinds[kind])
                     for c, (_, kind) in zip(columns, fields)], names=[name for name, _ in fields])


def _joined(table: pa.Table, name: str, kind: str) -> np.ndarray:
    return np.frombuffer(b"".join(table.column(name).to_pylist()), kind)


def anchor_hashes(table: pa.Table, parts: int) -> pa.Table:
    """Step 1: the distinct anchors of a block, by the part that compares them."""
    found = [np.unique(hashes) for hashes, *_ in _Block(table).strings()]
    hashes = np.unique(np.concatenate(found)) if found else np.zeros(0, np.uint64)
    part = _part(hashes, parts)
    order = np.argsort(part, kind="stable")
    first = _group_starts(part[order])
    block = table.column("block")[0].as_py()
    return _binary_rows(_HASHES, [(int(part[own[0]]), block, hashes[own].astype("<u4"))
                                  for own in np.split(order, first[1:]) if len(own)])


def shared_hashes(table: pa.Table) -> pa.Table:
    """Tell each block which of its anchors other blocks have."""
    hashes = _joined(table, "hashes", "<u4")
    count = np.array([len(h) // 4 for h in table.column("hashes").to_pylist()])
    _, back, seen = np.unique(hashes, return_inverse=True, return_counts=True)
    shared = np.split(seen[back] > 1, np.cumsum(count)[:-1])
    own = np.split(hashes, np.cumsum(count)[:-1])
    parts, blocks = table.column("part").to_pylist(), table.column("block").to_pylist()
    return _binary_rows(_HASHES, [(p, b, h[s]) for p, b, h, s in zip(parts, blocks, own, shared) if s.any()])


def shared_strings(table: pa.Table, hashes: pa.Table, parts: int) -> pa.Table:
    """Step 2: the text around all anchors that two documents may share."""
    if not table.num_rows:
        return _binary_rows(_STRINGS, [])
    block = _Block(table)
    elsewhere = np.zeros(0, np.uint64)
    if hashes.num_rows:
        counts = [len(h) // 4 for h in hashes.column("hashes").to_pylist()]
        elsewhere = np.unique(np.repeat(hashes.column("part").to_numpy().astype(np.uint64), counts) << np.uint64(32)
                              | _joined(hashes, "hashes", "<u4").astype(np.uint64))
    anchors, anchor, first, count, row, repeats = block.all_strings()
    if not len(row):
        return _binary_rows(_STRINGS, [])
    key = _part(anchors, parts).astype(np.uint64) << np.uint64(32) | anchors.astype("<u4").astype(np.uint64)
    order = np.argsort(key, kind="stable")
    groups = _group_starts(key[order])
    size = np.diff(np.append(groups, len(order)))
    mixed = np.maximum.reduceat(row[order], groups) != np.minimum.reduceat(row[order], groups) if len(groups) else groups
    wanted = np.isin(key[order[groups]], elsewhere) | mixed
    chosen = order[np.repeat(wanted, size)]
    chosen = chosen[~repeats[chosen]]
    if not len(chosen):
        return _binary_rows(_STRINGS, [])
    part = (key[chosen] >> np.uint64(32)).astype(np.int64)
    name = table.column("block")[0].as_py()
    rows = []
    for own in np.split(chosen, _group_starts(part)[1:]):
        rows.append((int(key[own[0]] >> np.uint64(32)), name, key[own].astype("<u4"), (anchor[own] - first[own]).astype("u1"),
                     count[own].astype("u1"), block.ids[row[own]].astype("<i8"), row[own].astype("<u4"),
                     (first[own] - block.starts[row[own]]).astype("<u4"),
                     block.data[expand(first[own], count[own] + LENGTH - 1)]))
    return _binary_rows(_STRINGS, rows)


def repeated_spans(table: pa.Table) -> pa.Table:
    """Step 3: which of the strings around shared anchors stand in an earlier document."""
    names = {"anchor": "<u4", "before": "u1", "windows": "u1", "doc": "<i8", "row": "<u4", "start": "<u4"}
    anchor, before, count, doc, row, start = (_joined(table, name, kind).astype(np.int64) for name, kind in names.items())
    blocks = np.repeat(table.column("block").to_numpy(), [len(a) // 4 for a in table.column("anchor").to_pylist()])
    data, length = _joined(table, "bytes", "u1"), count + LENGTH - 1
    offset = np.cumsum(length) - length
    # Anchors are independent, so they are compared a few at a time, which bounds memory.
    turns = len(data) // RUN_BYTES + 1
    turn = anchor * 2654435761 % 2**32 * turns >> 32
    found = []
    for own in np.split(order := np.argsort(turn, kind="stable"), _group_starts(turn[order])[1:]):
        at, begin, finish = _spans(anchor[own], before[own], count[own], doc[own], data[expand(offset[own], length[own])])
        found.append((own[at], start[own[at]] + begin, start[own[at]] + finish))
    at, begin, finish = (np.concatenate(x) for x in zip(*found))
    by_block = np.argsort(blocks[at], kind="stable")
    return _binary_rows(_SPANS, [(int(blocks[at[own[0]]]), row[at[own]].astype("<u4"), begin[own].astype("<u4"), finish[own].astype("<u4"))
                                 for own in np.split(by_block, _group_starts(blocks[at[by_block]])[1:]) if len(own)])


def _spans(anchor: np.ndarray, before: np.ndarray, count: np.ndarray, doc: np.ndarray,
           data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, begin, end) of what earlier documents hold of the texts, which fill ``data``."""
    length = count + LENGTH - 1
    offset = np.cumsum(length) - length
    sorter = SuffixSorter(data)
    # Equal texts first: all but those of the smallest document go as a whole.
    order, found = sorter.sort(offset, length, (anchor << 16) | (before << 8) | count)
    opens = _group_starts(found)
    smallest = np.minimum.reduceat(doc[order], opens)
    later = np.zeros(len(doc), bool)
    later[order] = doc[order] > smallest[found]
    # Then texts that differ but share an anchor: compare their strings one by one.
    text = order[opens]
    _, name, texts = np.unique(anchor[text], return_inverse=True, return_counts=True)
    several = texts[name] > 1
    text, text_doc, text_class = text[several], smallest[several], np.flatnonzero(several)
    owner = np.repeat(np.arange(len(text)), count[text])
    shift = expand(np.zeros(len(text), np.int64), count[text])
    place = shift - before[text][owner] + 256
    by, same = sorter.sort(offset[text][owner] + shift, np.full(len(owner), LENGTH), (anchor[text][owner] << 16) | place)
    repeated = np.zeros(len(owner), bool)
    if len(by):
        earliest = np.minimum.reduceat(text_doc[owner[by]], _group_starts(same))
        repeated[by] = earliest[same] < text_doc[owner[by]]
    # Spans of consecutive repeated strings in each text, for the documents that hold it first.
    opens_span = repeated & np.concatenate([[True], ~repeated[:-1] | (owner[1:] != owner[:-1])])[:len(repeated)]
    closes_span = repeated & np.concatenate([~repeated[1:] | (owner[1:] != owner[:-1]), [True]])[:len(repeated)]
    span_class = text_class[owner[opens_span]]
    span_from, span_to = shift[opens_span], shift[closes_span] + LENGTH
    first_span = np.searchsorted(span_class, np.arange(len(opens) + 1))
    occurrence_class = np.empty(len(doc), np.int64)
    occurrence_class[order] = found
    keeps = np.flatnonzero(~later)
    spans = np.diff(first_span)[occurrence_class[keeps]]
    which = expand(first_span[occurrence_class[keeps]], spans)
    whole, partly = np.flatnonzero(later), np.repeat(keeps, spans)
    return (np.concatenate([whole, partly]), np.concatenate([np.zeros(len(whole), np.int64), span_from[which]]),
            np.concatenate([length[whole], span_to[which]]))


def cut_spans(table: pa.Table, spans: pa.Table, with_text: bool) -> pa.Table:
    """Step 4: take the spans out of a block's documents."""
    block = _Block(table)
    row = _joined(spans, "row", "<u4").astype(np.int64)
    size = len(block.data) + 1
    _, _, first, count, _, repeats = block.all_strings()
    first, count = first[repeats], count[repeats]
    begin = np.concatenate([first, block.starts[row] + _joined(spans, "begin", "<u4")])
    finish = np.concatenate([first + count + LENGTH - 1, block.starts[row] + _joined(spans, "finish", "<u4")])
    edges = np.bincount(begin, minlength=size) - np.bincount(finish, minlength=size)
    gone = np.cumsum(edges)[:-1] > 0
    begins = gone.copy()
    begins[1:] &= ~gone[:-1]
    heads = block.starts[:-1][np.diff(block.starts) > 0]
    begins[heads] = gone[heads]

    def per_row(flags: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(flags)])[block.starts])

    removed, n_bytes = per_row(gone), np.diff(block.starts)
    kept = block.data[~gone].tobytes()
    ends = np.cumsum(n_bytes - removed)
    texts = [kept[e - n:e] for e, n in zip(ends, n_bytes - removed)]
    columns = {"doc_id": pa.array(block.ids), "n_bytes": pa.array(n_bytes), "n_removed": pa.array(removed),
               "n_spans": pa.array(per_row(begins)), "kept_sha256": pa.array([hashlib.sha256(t).hexdigest() for t in texts])}
    if with_text:
        columns["kept"] = pa.array(texts, pa.binary())
    return pa.table(columns)


def drop_repeated_passages(df: DataFrame, key: str, text: str, with_text: bool = False) -> DataFrame:
    """(key, n_bytes, n_removed, n_spans, kept_sha256): what stays of every document.

    A byte goes if a 50-byte string that covers it also stands in a document with a smaller
    key, judged on the texts as they came; repeats inside one document, or in rows with the same
    key, stay.  ``n_spans`` counts the maximal runs removed, and ``with_text`` adds the
    remaining bytes as ``kept`` (a cut can split a character).  Null texts are empty, null keys
    are the smallest key of all (-2**63).  Other columns are ignored; an empty table gives an
    empty result.
    """
    total = df.agg(F.sum(F.octet_length(text))).first()[0] or 0
    parts = max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), total // BLOCK_BYTES)
    own, body = F.coalesce(df[key].cast("long"), F.lit(-2**63)), F.coalesce(df[text], F.lit(""))
    tie = F.xxhash64(body)
    docs = df.select(F.pmod(F.xxhash64(own, tie), F.lit(parts)).cast("int").alias("block"),
                     own.alias("doc_id"), tie.alias("tie"), body.alias("text"))
    blocks = docs.groupBy("block")
    hashes = blocks.applyInArrow(lambda t: anchor_hashes(t, parts), _HASHES)
    hashes = hashes.groupBy("part").applyInArrow(shared_hashes, _HASHES)
    strings = blocks.cogroup(hashes.groupBy("block")).applyInArrow(lambda t, h: shared_strings(t, h, parts), _STRINGS)
    spans = strings.groupBy("part").applyInArrow(repeated_spans, _SPANS)
    schema = "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string"
    kept = blocks.cogroup(spans.groupBy("block")).applyInArrow(
        lambda t, s: cut_spans(t, s, with_text), schema + (", kept binary" if with_text else ""))
    return kept.withColumnRenamed("doc_id", key)
