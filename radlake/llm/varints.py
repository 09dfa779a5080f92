"""Stream VByte: byte-aligned variable-length integers with separate control bytes (Lemire et al., 2018).

A value takes one to four data bytes, least significant first. A control byte holds the lengths of
four values, two bits each, starting at its lowest bits. Decoding uses a lookup table indexed by
control byte, so it needs no loop over the values.
"""

from __future__ import annotations

import numpy as np

# Lookup tables by control byte: the lengths of its four values, and which of their 16 bytes are stored.
_LENGTHS = (np.arange(256)[:, None] >> np.arange(0, 8, 2) & 3) + 1
_STORED_BYTE_MASK = (np.arange(4) < _LENGTHS[:, :, None]).reshape(256, 16)


def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode uint32 values as control bytes and data bytes, zero-padding to a multiple of four values."""
    padded = np.zeros(-(-len(values) // 4) * 4, "<u4")
    padded[: len(values)] = values
    codes = sum((padded >= 1 << bits).view(np.uint8) for bits in (8, 16, 24)).reshape(
        -1, 4
    )
    control = codes[:, 0] | codes[:, 1] << 2 | codes[:, 2] << 4 | codes[:, 3] << 6
    return control, np.compress(
        _STORED_BYTE_MASK.take(control, axis=0).ravel(), padded.view(np.uint8)
    )


def decode(control: np.ndarray, data: np.ndarray, count: int) -> np.ndarray:
    """Decode the first ``count`` values from the output of ``encode``."""
    stored_mask = _STORED_BYTE_MASK.take(control, axis=0).ravel()
    unpacked = np.zeros(len(stored_mask), np.uint8)
    unpacked[np.flatnonzero(stored_mask)] = data
    return unpacked.view("<u4")[:count]
