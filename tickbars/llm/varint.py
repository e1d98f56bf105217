"""Byte-aligned variable-length integer encoding with separate control bytes.

Implements Stream VByte (Lemire, Kurz and Rupp, 2018). Each value takes one to four little-endian
data bytes. A control byte stores ``length - 1`` for four values, starting at its lowest two bits.
Storing lengths separately lets lookup tables compute the offsets for a whole block at once.
"""

import numpy as np

_GROUP_SIZE = 4

# Lookup tables by control byte: the lengths, bit masks and used-byte flags of its four values.
_LENGTHS = ((np.arange(256)[:, None] >> 2 * np.arange(_GROUP_SIZE) & 3) + 1).astype(
    np.uint8
)
_MASKS = ((1 << 8 * _LENGTHS.astype(np.int64)) - 1).astype(np.uint32)
_USED_BYTES = (np.arange(4) < _LENGTHS[:, :, None]).reshape(256, -1)


def control_size(count: int) -> int:
    """Return the number of control bytes needed for ``count`` values."""
    return -(-count // _GROUP_SIZE)


def pack(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode uint32 values as control bytes and data bytes, zero-padding the last group."""
    groups = np.zeros((control_size(len(values)), _GROUP_SIZE), "<u4")
    groups.reshape(-1)[: len(values)] = values
    extra_bytes = sum((groups >= 1 << bits).view(np.uint8) for bits in (8, 16, 24))
    control = sum(extra_bytes[:, index] << 2 * index for index in range(_GROUP_SIZE))
    return control, groups.view(np.uint8).compress(
        _USED_BYTES.take(control, axis=0).ravel()
    )


def unpack(control: np.ndarray, data: np.ndarray, count: int) -> np.ndarray:
    """Decode ``count`` values from the output of ``pack``."""
    lengths = _LENGTHS.take(control, axis=0).ravel()
    offsets = np.cumsum(lengths, dtype=np.int64) - lengths
    padded = np.concatenate([data, np.zeros(3, np.uint8)])
    uint32_view = np.ndarray(len(data), "<u4", padded, strides=(1,))
    return (uint32_view.take(offsets) & _MASKS.take(control, axis=0).ravel())[:count]
