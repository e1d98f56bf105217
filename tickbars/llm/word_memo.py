"""Cache word encodings so that each distinct word is tokenized once per worker.

If a text is split at boundaries that no token can cross, its token ids are the concatenated ids of
its words. Words repeat so often in a corpus that cache lookups are much faster than tokenizing.
"""

import os
from collections.abc import Callable
from pathlib import Path
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from tickbars.llm.arrays import to_binary_array, lengths_to_offsets, concat_ranges
from tickbars.llm.words import hash_words

Built = TypeVar("Built")

# Token ids as 32-bit integers, and the offsets that delimit each text's ids.
EncodedWords = tuple[np.ndarray, np.ndarray]

# The cache is reset when its token ids exceed this size or its hash table could hit the load limit.
_CAPACITY_BYTES = 64 << 20
_SLOTS, _MAX_LOAD = 1 << 22, 0.75


def get_tokenizer_path(name: str) -> str:
    """Return the path of a vocabulary file in ``$TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def broadcast_cached_loader(
    spark: SparkSession, path: str, build: Callable[[bytes], Built]
) -> Callable[[], Built]:
    """Broadcast a vocabulary file and return a loader that calls ``build`` once per process."""
    vocab_broadcast = spark.sparkContext.broadcast({"file": Path(path).read_bytes()})

    def load() -> Built:
        # A reused Python worker retains broadcast values across tasks.
        cache = vocab_broadcast.value
        if "built" not in cache:
            cache["built"] = build(cache["file"])
        return cache["built"]

    return load


class WordEncodingCache:
    """A cache of ``encode_words`` results, keyed by a 64-bit hash of each word.

    It holds at most a few million words, so about one new word in 10**13 has a hash collision.
    """

    def __init__(self, encode_words: Callable[[pa.Array], EncodedWords]):
        self._encode_words = encode_words
        self.forget()

    def encode(
        self, data: np.ndarray, text_offsets: np.ndarray, split_offsets: np.ndarray
    ) -> EncodedWords:
        """Encode the texts in ``data``, splitting at ``text_offsets`` and ``split_offsets``."""
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[split_offsets] = is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        starts, lengths = self._extents_of(to_binary_array(data, word_offsets)).T
        token_ids = self._ids.take(concat_ranges(starts, lengths))
        return (
            token_ids,
            lengths_to_offsets(lengths)[np.searchsorted(word_offsets, text_offsets)],
        )

    def forget(self, slots: int = 0) -> None:
        """Reset the cache to ``slots`` empty slots. The default releases all its memory."""
        self._ids, self._n_words = np.empty(0, np.int32), 0
        self._hashes, self._extents = np.zeros(slots, np.uint64), np.full(
            (slots, 2), -1, np.int32
        )

    def _extents_of(self, words: pa.Array) -> np.ndarray:
        """Return the start and length of each word's token ids, encoding and caching any misses."""
        has_capacity = self._n_words + len(words) < _MAX_LOAD * len(self._hashes)
        if not has_capacity or self._ids.nbytes > _CAPACITY_BYTES:
            self.forget(max(_SLOTS, 2 << len(words).bit_length()))
        slots = self._slots_of(np.maximum(hash_words(words), 1))
        extents = self._extents.take(slots, axis=0)
        misses = np.flatnonzero(extents[:, 0] < 0)
        if len(misses):
            new_slots, first_indices = np.unique(slots[misses], return_index=True)
            token_ids, offsets = self._encode_words(words.take(misses[first_indices]))
            self._extents[new_slots] = np.c_[
                len(self._ids) + offsets[:-1], np.diff(offsets)
            ]
            self._ids = np.concatenate([self._ids, token_ids])
            self._n_words += len(new_slots)
            extents[misses] = self._extents[slots[misses]]
        return extents

    def _slots_of(self, hashes: np.ndarray) -> np.ndarray:
        """Find slots by vectorized linear probing. New hashes take the first empty (0) slot."""
        table = self._hashes
        slot_mask = len(self._hashes) - 1
        slots = hashes.view(np.int64) & slot_mask
        pending = np.flatnonzero(table[slots] != hashes)
        while len(pending):
            to_insert = pending[table[slots[pending]] == 0]
            table[slots[to_insert]] = hashes[to_insert]
            pending = pending[table[slots[pending]] != hashes[pending]]
            slots[pending] = (slots[pending] + 1) & slot_mask
        return slots
