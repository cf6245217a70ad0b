"""Sort suffixes of a byte buffer by comparing hashes instead of bytes.

With prefix hashes, a binary search finds how far two suffixes agree, so one
comparison of length L takes log L steps.  A mergesort uses these comparisons;
whole levels of it run as NumPy operations.  Suffixes that should be equal are
compared byte by byte in the end.
"""

from __future__ import annotations

import numpy as np

from cartcast.llm.textbytes import expand, powers, prefix_hashes


class SuffixSorter:
    def __init__(self, data: np.ndarray):
        self.data = np.append(data, np.uint8(0))
        self.prefix = prefix_hashes(data)
        self.inverse = powers(len(self.prefix), inverse=True)

    def common(self, a: np.ndarray, b: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Length of the common beginning of the suffixes at a and b, up to ``length``."""
        low, high = np.zeros(len(a), np.int64), length.copy()
        shift_a, shift_b = self.inverse[a], self.inverse[b]
        from_a, from_b = self.prefix[a], self.prefix[b]
        for _ in range(int(length.max(initial=0)).bit_length()):
            middle = (low + high + 1) >> 1
            same = (self.prefix[a + middle] - from_a) * shift_a == (self.prefix[b + middle] - from_b) * shift_b
            low, high = np.where(same, middle, low), np.where(same, high, np.maximum(middle - 1, low))
        return low

    def before(self, a: np.ndarray, b: np.ndarray, length: np.ndarray, ties: np.ndarray) -> np.ndarray:
        """Whether the suffix at a sorts before that at b; ``ties`` where they agree."""
        common = self.common(a, b, length)
        return np.where(common >= length, ties, self.data[a + common] < self.data[b + common])

    def sort(self, start: np.ndarray, length: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Order the suffixes inside each group (all of one length), groups ascending.

        Returns the order and a class number for each place in it; suffixes of one class
        have equal bytes."""
        order = np.argsort(group, kind="stable")
        group = group[order]
        new = np.ones(len(order), bool)
        new[1:] = group[1:] != group[:-1]
        first = np.flatnonzero(new)
        size = np.diff(np.append(first, len(order)))
        width = 1
        while width < size.max(initial=0):
            wide = np.flatnonzero(size > width)
            place = expand(first[wide], size[wide])
            base, count = np.repeat(first[wide], size[wide]), np.repeat(size[wide], size[wide])
            at = place - base
            run = at // width
            other = (run ^ 1) * width
            low, high = np.minimum(other, count), np.minimum(other + width, count)
            begin = low.copy()
            own = order[place]
            is_left = (run & 1) == 0
            while (searching := np.flatnonzero(low < high)).size:
                middle = (low[searching] + high[searching]) >> 1
                rival, mine = order[base[searching] + middle], own[searching]
                # Equal suffixes of the left run come first.
                rival_first = self.before(start[rival], start[mine], length[mine], ~is_left[searching])
                low[searching] = np.where(rival_first, middle + 1, low[searching])
                high[searching] = np.where(rival_first, high[searching], middle)
            merged = order.copy()
            merged[base + (run >> 1) * 2 * width + at - run * width + low - begin] = own
            order = merged
            width *= 2
        return order, self._classes(start[order], length[order], new)

    def _classes(self, start: np.ndarray, length: np.ndarray, new: np.ndarray) -> np.ndarray:
        differs = new.copy()
        pair = np.flatnonzero(~new)
        a, b = start[pair - 1], start[pair]
        same = self.common(a, b, length[pair]) >= length[pair]
        check = np.flatnonzero(same)
        for lo in range(0, len(check), 1 << 16):  # bytes decide, not hashes
            part = check[lo:lo + (1 << 16)]
            bytes_a, bytes_b = (self.data[expand(x[part], length[pair[part]])] for x in (a, b))
            unequal = np.concatenate([[0], np.cumsum(bytes_a != bytes_b)])
            ends = np.cumsum(length[pair[part]])
            same[part] = unequal[ends] == unequal[ends - length[pair[part]]]
        differs[pair[~same]] = True
        return np.cumsum(differs) - 1

