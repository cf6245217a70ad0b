"""Token ids of whole texts from a ``tokenizers`` file, encoding each distinct
piece of text once.

Many vocabularies split a text before they merge symbols, so the ids of a piece
do not depend on what stands outside it.  Two such rules are known: splitting at
white space and between letters and punctuation, in lower case (BPE with word
ends), and starting a piece at the white space before a word (byte-level BPE).
Pieces are found and hashed with NumPy, and only pieces that the process has not
seen go to the tokenizer.  With byte-level BPE they go there joined to longer texts,
as every id stands for a known number of bytes and so shows to which piece it
belongs.  With any other vocabulary whole texts are encoded.
"""

from __future__ import annotations

import json
import os
from functools import lru_cache
from itertools import chain

import numpy as np
from tokenizers import Tokenizer

from cartcast.llm.textbytes import IS_SIGN, IS_SPACE, LOWER, expand, prefix_hashes, span_hashes

# Known pieces are forgotten beyond this number, which only costs encoding them again.
KNOWN_PIECES = 500_000
# Texts encoded together: the tokenizer's own results are much larger than the ids taken from them.
ENCODED_AT_ONCE = 2048
# New pieces joined to one text for the tokenizer.
JOINED_PIECES = 256

_LETTER = np.zeros(256, bool)
_LETTER[97:123] = True
_OTHER = np.zeros(256, bool)
_OTHER[:128] = True
_OTHER &= ~_LETTER
_SIGN = IS_SIGN & ~IS_SPACE
_SIGN[ord("'")] = False  # may begin an ending such as 's
# Bytes that begin no white space, also none outside ASCII.
_BEGINS_WORD = ~IS_SPACE
_BEGINS_WORD[[0xC2, 0xE1, 0xE2, 0xE3]] = False


def lower_case_pieces(low: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Begin and end of runs without white space, cut between letters and other ASCII signs."""
    inside = np.zeros(len(low) + 2, bool)
    inside[1:-1] = ~IS_SPACE[low]
    border = np.zeros(len(low) + 1, bool)
    letter, other = _LETTER[low], _OTHER[low]
    if len(low):
        border[1:-1] = letter[:-1] & other[1:] | other[:-1] & (low[:-1] != ord("'")) & letter[1:]
    border[starts] = True
    return (np.flatnonzero(inside[1:] & (~inside[:-1] | border)),
            np.flatnonzero(inside[:-1] & (~inside[1:] | border)))


def spaced_pieces(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Begin and end of pieces that start with the last white space before a word, or with a sign after a letter."""
    border = np.zeros(len(data) + 1, bool)
    border[:-2] = IS_SPACE[data[:-1]] & _BEGINS_WORD[data[1:]]
    border[starts - 1] = False  # white space that ends a text
    border[1:-1] |= _LETTER[LOWER[data[:-1]]] & _SIGN[data[1:]]
    border[starts] = True
    begin = np.flatnonzero(border[:-1])
    return begin, np.append(begin[1:], len(data))[:len(begin)]


def piece_rule(tokenizer: Tokenizer):
    """How texts may be cut for this vocabulary: a function of bytes and row starts, or None."""
    normal, split = (json.loads(part.__getstate__()) if part else {}
                     for part in (tokenizer.normalizer, tokenizer.pre_tokenizer))
    first = (split.get("pretokenizers") or [split])[0]
    lowered = {"type": "Lowercase"} in normal.get("normalizers", [normal])
    if lowered and first.get("type") == "Split" and first["invert"] and first["behavior"] == "Removed" and \
            first["pattern"].get("Regex", "").endswith(r"|[^\s\p{L}\p{N}]+"):
        return lower_case_pieces
    if not normal and split.get("type") == "ByteLevel" and split["use_regex"] and not split["add_prefix_space"]:
        return spaced_pieces
    return None


def bytes_of_ids(tokenizer: Tokenizer) -> np.ndarray:
    """How many bytes of text each id of a byte-level vocabulary stands for: one for each of its characters."""
    vocabulary = tokenizer.get_vocab(with_added_tokens=True)
    out = np.zeros(max(vocabulary.values(), default=-1) + 1, np.int64)
    out[list(vocabulary.values())] = list(map(len, vocabulary))
    return out


class PieceTokenizer:
    """Encodes byte buffers of many texts; keep one for each process."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs the tasks side by side
        self.tokenizer = Tokenizer.from_file(path)
        self.pieces = piece_rule(self.tokenizer)
        self.id_bytes = bytes_of_ids(self.tokenizer) if self.pieces is spaced_pieces else None
        self.special = [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self._forget()

    def _forget(self) -> None:
        self.hashes = np.zeros(0, np.uint64)
        self.first = np.zeros(0, np.int64)
        self.count = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.int32)

    def _encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids, count = [np.zeros(0, np.int32)], np.zeros(len(texts), np.int64)
        for lo in range(0, len(texts), ENCODED_AT_ONCE):
            found = [e.ids for e in self.tokenizer.encode_batch_fast(texts[lo:lo + ENCODED_AT_ONCE],
                                                                     add_special_tokens=False)]
            count[lo:lo + len(found)] = list(map(len, found))
            ids.append(np.fromiter(chain.from_iterable(found), np.int32))
        return np.concatenate(ids), count

    def _encode_joined(self, data: np.ndarray, begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray] | None:
        """Ids of pieces that start with white space before a word, so that they stay pieces when joined.

        None if the ids do not cover the text byte by byte, as with a vocabulary that lacks some bytes."""
        place = np.concatenate([[0], np.cumsum(end - begin)])
        raw = data[expand(begin, end - begin)].tobytes()
        if any(s in raw for s in self.special):
            return None
        cuts = [*place[:-1:JOINED_PIECES].tolist(), len(raw)]
        ids, _ = self._encode([raw[a:b].decode("utf-8", "replace") for a, b in zip(cuts[:-1], cuts[1:])])
        ends = np.concatenate([[0], np.cumsum(self.id_bytes[ids])])
        first = np.searchsorted(ends, place)
        if ends[-1] != len(raw) or (ends[first] != place).any():
            return None
        return ids, np.diff(first)

    def _encode_pieces(self, data: np.ndarray, begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of pieces, and each piece's first id and number of ids."""
        joins = np.zeros(len(begin), bool)
        if self.id_bytes is not None:
            joins = (end - begin > 1) & IS_SPACE[data[begin]] & _BEGINS_WORD[data[np.minimum(begin + 1, len(data) - 1)]]
        joined = self._encode_joined(data, begin[joins], end[joins]) if joins.any() else None
        if joined is None:
            joined, joins = (np.zeros(0, np.int32), np.zeros(0, np.int64)), np.zeros(len(begin), bool)
        alone = self._encode([data[a:b].tobytes().decode("utf-8", "replace") for a, b in zip(begin[~joins], end[~joins])])
        order = np.concatenate([np.flatnonzero(joins), np.flatnonzero(~joins)])
        count, first = np.zeros(len(begin), np.int64), np.zeros(len(begin), np.int64)
        count[order] = np.concatenate([joined[1], alone[1]])
        first[order] = np.cumsum(count[order]) - count[order]
        return np.concatenate([joined[0], alone[0]]), first, count

    def _learn(self, hashes: np.ndarray, data: np.ndarray, begin: np.ndarray, end: np.ndarray) -> None:
        """Add pieces by ascending hash."""
        if len(self.hashes) > KNOWN_PIECES:
            self._forget()
        ids, first, count = self._encode_pieces(data, begin, end)
        first += len(self.ids)
        at = np.searchsorted(self.hashes, hashes)
        self.hashes = np.insert(self.hashes, at, hashes)
        self.first = np.insert(self.first, at, first)
        self.count = np.insert(self.count, at, count)
        self.ids = np.concatenate([self.ids, ids])

    def encode(self, data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all rows of a byte buffer, and each row's first id (n + 1 positions)."""
        raw = data.tobytes()
        if self.pieces is None or any(s in raw for s in self.special):  # a special string may hold piece borders
            texts = [raw[a:b].decode("utf-8", "replace") for a, b in zip(starts[:-1], starts[1:])]
            ids, count = self._encode(texts)
            return ids, np.concatenate([[0], np.cumsum(count)])
        low = LOWER[data] if self.pieces is lower_case_pieces else data
        begin, end = self.pieces(low, starts)
        hashes, one, back = np.unique(span_hashes(prefix_hashes(low), begin, end),
                                      return_index=True, return_inverse=True)
        at = np.searchsorted(self.hashes, hashes)
        known = np.zeros(len(hashes), bool)
        known[at < len(self.hashes)] = self.hashes[at[at < len(self.hashes)]] == hashes[at < len(self.hashes)]
        if not known.all():
            new = np.flatnonzero(~known)
            if len(self.hashes) > KNOWN_PIECES:
                new = np.arange(len(hashes))
            self._learn(hashes[new], data, begin[one[new]], end[one[new]])
            at = np.searchsorted(self.hashes, hashes)
        at = at[back]
        count = self.count[at]
        ids = self.ids[expand(self.first[at], count)]
        before = np.concatenate([[0], np.cumsum(count)])
        return ids, before[np.searchsorted(begin, starts)]


@lru_cache(maxsize=2)
def piece_tokenizer(path: str) -> PieceTokenizer:
    """The process's tokenizer of a file, with what it has learned in earlier tasks."""
    return PieceTokenizer(path)
