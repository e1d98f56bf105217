"""Vectorized word splitting and word-window hashing for a shard of texts."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash

from tickbars.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    mix64,
    flatten_text_bytes,
)

_SPACE = ord(" ")

# Translation tables for word splitting: any byte mapped to a space is a delimiter.
NORMALIZE_WHITESPACE = bytes(
    _SPACE if 0x09 <= byte <= 0x0D else byte for byte in range(256)
)
LOWER_ALPHANUMERIC = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else _SPACE for byte in range(256)
).lower()

# Odd bases of two independent polynomial hashes modulo 2**64.
HASH_BASES = (0x9E3779B97F4A7C15, 0xD1342543DE82EF95)

# Words up to this many bytes use the vectorized hash, which reads eight bytes at a time.
_SHORT_WORD_BYTES = 32


@dataclass(frozen=True)
class Words:
    """A flat array of words, where text ``i`` spans ``values[bounds[i]:bounds[i + 1]]``.

    ``starts`` holds each word's byte offset in the concatenated texts.
    """

    values: pa.LargeBinaryArray
    bounds: np.ndarray
    starts: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @cached_property
    def hashes(self) -> np.ndarray:
        return hash_words(self.values)

    def window_hashes(
        self,
        start_indices: np.ndarray,
        width: int | np.ndarray,
        base: int = HASH_BASES[0],
    ) -> np.ndarray:
        """Hash the ``width`` words at each start index. The cost is independent of ``width``."""
        n_words = len(self.starts)
        prefix_sums = np.zeros(n_words + 1, np.uint64)
        np.cumsum(self.hashes * _powers(base, n_words), out=prefix_sums[1:])
        inverse_powers = _powers(pow(base, -1, 1 << 64), n_words)
        return mix64(
            (prefix_sums[start_indices + width] - prefix_sums[start_indices])
            * inverse_powers[start_indices]
        )


def hash_words(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash per word, deterministic across tasks. Words must be non-empty."""
    data, offsets = flatten_text_bytes(words)
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data), "<u8", padded, strides=(1,))
    lengths = np.diff(offsets)
    hashes = lengths.astype(np.uint64) * np.uint64(HASH_BASES[0])
    for block_offset in range(0, _SHORT_WORD_BYTES, 8):
        remaining = (
            np.flatnonzero(lengths > block_offset) if block_offset else slice(None)
        )
        unused_bits = (8 * np.maximum(block_offset + 8 - lengths[remaining], 0)).astype(
            np.uint64
        )
        block = uint64_view[offsets[:-1][remaining] + block_offset] << unused_bits
        hashes[remaining] = mix64(hashes[remaining] ^ block)
    for index in np.flatnonzero(lengths > _SHORT_WORD_BYTES):
        hashes[index] = xxhash.xxh3_64_intdigest(
            data[offsets[index] : offsets[index + 1]]
        )
    return hashes


def _powers(base: int, size: int) -> np.ndarray:
    return np.cumprod(np.full(size, base, np.uint64))


def split_words(texts: pa.Array, translation: bytes = NORMALIZE_WHITESPACE) -> Words:
    """Split texts into words using one of the translation tables above. Nulls yield no words."""
    data, offsets = flatten_text_bytes(texts)
    translated = data.tobytes().translate(translation)
    is_word_byte = np.frombuffer(translated, np.uint8) != _SPACE
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
    values = to_binary_array(
        translated.translate(None, b" "), lengths_to_offsets(ends - starts)
    )
    return Words(values, np.searchsorted(starts, offsets), starts)
