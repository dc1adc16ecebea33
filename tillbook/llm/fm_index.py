"""FM-index: a compressed full-text index (Ferragina and Manzini 2000) with vectorized batch search."""

import numpy as np

from tillbook.llm.suffix_array import build_suffix_array
from tillbook.llm.vectors import lengths_to_offsets, segment_positions

# Windows per lane. Texts are split into overlapping lanes, which are searched together in vectorized steps.
_LANE = 128


class BitVector:
    """Packed bit vector that supports rank queries using a cumulative popcount per 64-bit word."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self.words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        self._ones = lengths_to_offsets(np.bitwise_count(self.words))

    def ones_before(self, positions: np.ndarray) -> np.ndarray:
        word_idx = positions >> 6
        mask = ((1 << (positions & 63)) - 1).view(np.uint64)
        return self._ones[word_idx] + np.bitwise_count(self.words[word_idx] & mask)


class WaveletTree:
    """Wavelet tree that stores a sequence in roughly its entropy in bits and supports rank queries.

    Each node splits its alphabet range at the frequency-weighted median, so frequent symbols are near the root. A
    node's id is the first symbol of its right half, and 0 denotes a leaf. Every symbol must occur at least once.
    """

    def __init__(self, sequence: np.ndarray, cumulative_counts: np.ndarray):
        """Build the tree. `cumulative_counts[s]` is the number of entries less than s, up to the last symbol + 1."""
        alphabet_size = len(cumulative_counts) - 1

        def find_split(low: np.ndarray, high: np.ndarray) -> np.ndarray:
            median = np.searchsorted(
                cumulative_counts,
                (cumulative_counts[low] + cumulative_counts[high]) // 2,
            )
            return np.where(high - low > 1, np.clip(median, low + 1, high - 1), 0)

        self._start = np.zeros(alphabet_size, np.int64)
        self._children = np.zeros(2 * alphabet_size, np.int64)
        low, high = np.array([0]), np.array([alphabet_size])
        nodes = find_split(low, high)
        self._root, levels, bit_offset = nodes[0], [], 0
        while len(nodes):
            sizes = cumulative_counts[high] - cumulative_counts[low]
            self._start[nodes] = bit_offset + lengths_to_offsets(sizes)[:-1]
            levels.append(
                goes_right := sequence >= np.repeat(nodes.astype(sequence.dtype), sizes)
            )
            bit_offset += len(sequence)
            low, high = np.append(low, nodes), np.append(nodes, high)
            children = self._children[np.append(2 * nodes, 2 * nodes + 1)] = find_split(
                low, high
            )
            sequence = np.append(
                sequence.compress(~goes_right), sequence.compress(goes_right)
            )
            sequence = sequence[
                np.repeat(
                    children > 0, cumulative_counts[high] - cumulative_counts[low]
                )
            ]
            nodes, low, high = (
                children[children > 0],
                low[children > 0],
                high[children > 0],
            )
        self.bits = BitVector(np.concatenate(levels))
        self._ones_before = self.bits.ones_before(self._start)

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of each symbol before the corresponding position."""
        ranks = np.empty(len(symbols), np.int64)
        pending = np.arange(len(symbols))
        node = np.full(len(symbols), self._root)
        while len(pending):
            ones = (
                self.bits.ones_before(self._start[node] + positions)
                - self._ones_before[node]
            )
            goes_right = symbols >= node
            positions = np.where(goes_right, ones, positions - ones)
            node = self._children[2 * node + goes_right]
            if len(non_leaf := node.nonzero()[0]) < len(node):
                ranks[pending] = positions
                pending = pending[non_leaf]
                node = node[non_leaf]
                symbols = symbols[non_leaf]
                positions = positions[non_leaf]
        return ranks


class FmIndex:
    """FM-index that stores a text's Burrows-Wheeler transform in a wavelet tree.

    The alphabet must be dense: every symbol from 0 to the maximum must occur in the text.
    """

    def __init__(self, text: np.ndarray):
        terminated = np.append(text + 1, 0).astype(np.int32)
        self._below = lengths_to_offsets(np.bincount(terminated))
        self.tree = WaveletTree(
            terminated[build_suffix_array(text, len(self._below) - 2) - 1], self._below
        )
        self.size = len(terminated)

    def prepend(self, symbols: np.ndarray, intervals: np.ndarray) -> np.ndarray:
        """Run one step of backward search. Each column of `intervals` is a pattern's suffix array interval."""
        symbols = np.tile(symbols + 1, 2)
        return (
            self._below[symbols] + self.tree.rank(symbols, intervals.ravel())
        ).reshape(2, -1)

    def matching_statistics(
        self,
        text: np.ndarray,
        starts: np.ndarray,
        stops: np.ndarray,
        min_length: int,
        occurrences: int = 1,
    ) -> np.ndarray:
        """Return the length of an index match starting at each position in the given ranges of `text`.

        A match stays within its range and occurs at least `occurrences` times. It is not necessarily the longest
        match, but it reaches `min_length` if and only if the longest one does. Each search runs backward from the
        end of a window of that length. If the window matches, the search continues and resolves the preceding
        windows; a mismatch rules out every window containing the failed pattern. New searches are started for the
        unresolved windows on either side.
        """
        lane_counts = np.maximum(-(-(stops - starts - min_length + 1) // _LANE), 0)
        low = np.repeat(starts, lane_counts) + _LANE * segment_positions(lane_counts)
        high = np.minimum(low + _LANE, np.repeat(stops, lane_counts) - min_length + 1)

        def init_searches(
            low: np.ndarray, high: np.ndarray, probe: np.ndarray
        ) -> np.ndarray:
            return np.array(
                [
                    low,
                    high,
                    probe,
                    probe + min_length,
                    np.zeros_like(low),
                    np.full_like(low, self.size),
                ]
            )

        lengths = np.zeros(len(text), np.int64)
        searches = init_searches(low, high, high - 1)
        while searches.size:
            (low, high, probe, pos), intervals = searches[:4], searches[4:]
            pos -= 1
            intervals[:] = self.prepend(text[pos], intervals)
            found = intervals[1] - intervals[0] >= occurrences
            np.maximum.at(lengths, pos, (probe + min_length - pos) * found)
            if (done := ~found | (pos == low)).any():
                low = np.append(low[~found], np.maximum(probe, pos)[done] + 1)
                high = np.append(np.minimum(probe, pos + 1)[~found], high[done])
                low, high = low[low < high], high[low < high]
                new_searches = init_searches(
                    low, high, np.maximum((low + high) // 2, high - 1 - min_length // 2)
                )
                searches = np.concatenate(
                    [searches.compress(~done, axis=1), new_searches], axis=1
                )
        return lengths
