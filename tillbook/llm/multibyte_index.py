"""Convert between code point and byte offsets in UTF-8 text without decoding it."""

import numpy as np

# Minimum lead byte of a two-, three- and four-byte character.
_LEAD_BYTE_THRESHOLDS = np.array([0xC0, 0xE0, 0xF0], np.uint8)
_SCAN_CHUNK_BYTES = 1 << 20


class MultibyteIndex:
    """Index of multibyte character positions and their cumulative extra bytes, for valid UTF-8 under 2 GiB.

    Byte and code point offsets differ by a constant between multibyte characters, so ASCII needs no index entries.
    """

    def __init__(self, data: np.ndarray):
        positions = [np.empty(0, np.int32)]
        extra_bytes = [np.zeros(1, np.uint8)]
        for start in range(0, len(data), _SCAN_CHUNK_BYTES):
            lead_offsets = start + np.flatnonzero(
                data[start : start + _SCAN_CHUNK_BYTES] >= _LEAD_BYTE_THRESHOLDS[0]
            )
            positions.append(lead_offsets.astype(np.int32))
            extra_bytes.append(
                np.searchsorted(
                    _LEAD_BYTE_THRESHOLDS, data[lead_offsets], "right"
                ).astype(np.uint8)
            )
        self._at_byte = np.concatenate(positions)
        self._excess_before = np.cumsum(np.concatenate(extra_bytes), dtype=np.int32)
        self._at_char = self._at_byte - self._excess_before[:-1]

    def __len__(self) -> int:
        return len(self._at_byte)

    def to_chars(self, offsets: np.ndarray) -> np.ndarray:
        """Convert byte offsets to code point offsets. Each offset must be on a character boundary."""
        return (
            offsets
            - self._excess_before[
                np.searchsorted(self._at_byte, offsets.astype(np.int32))
            ]
        )

    def to_bytes(self, offsets: np.ndarray) -> np.ndarray:
        """Convert code point offsets to byte offsets."""
        return (
            offsets
            + self._excess_before[
                np.searchsorted(self._at_char, offsets.astype(np.int32))
            ]
        )
