"""Stream VByte codec (Lemire, Kurz and Rupp, 2018): encodes each 32-bit integer in one to four bytes.

A control byte describes four integers, storing each byte length minus one in two bits, least significant bits first.
The integers' little-endian bytes are concatenated in a separate data stream.
"""

import numpy as np

LENGTHS = ((np.arange(256)[:, None] >> np.arange(0, 8, 2) & 3) + 1).astype(np.uint8)
"""Lookup table from a control byte to the byte lengths of its four integers."""

DATA_BYTES = LENGTHS.sum(axis=1, dtype=np.int64)

# For each control byte, a mask selecting which of its four integers' 16 bytes are stored.
_STORED_BYTE_MASK = (np.arange(4) < LENGTHS[:, :, None]).reshape(256, 16)


def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode `values` as control bytes and data bytes. The number of values must be a multiple of four."""
    quads = values.astype("<u4").reshape(-1, 4)
    length_codes = sum((quads >= 1 << bits).view(np.uint8) for bits in (8, 16, 24))
    control = (
        length_codes[:, 0]
        | length_codes[:, 1] << 2
        | length_codes[:, 2] << 4
        | length_codes[:, 3] << 6
    )
    return control, quads.view(np.uint8).ravel().compress(
        _STORED_BYTE_MASK.take(control, axis=0).ravel()
    )


def decode(control: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Decode the control and data streams into integers, four per control byte."""
    padded_bytes = np.zeros(16 * len(control), np.uint8)
    padded_bytes[np.flatnonzero(_STORED_BYTE_MASK.take(control, axis=0))] = data
    return padded_bytes.view("<u4")
