"""Encode text as token ids using a Hugging Face ``tokenizers`` vocabulary file."""

import json
import os

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tickbars.llm.arrays import (
    to_python_strings,
    lengths_to_offsets,
    flatten_token_ids,
    flatten_text_bytes,
)
from tickbars.llm.word_memo import EncodedWords, WordEncodingCache

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# Second-to-last byte of each multi-byte UTF-8 character currently or formerly classed as whitespace.
_WIDE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xA0, 0xC2)

_WORDS_PER_CALL = 32


class TextEncoder:
    """Produces the same ids as ``tokenizers`` does on the full text, without adding special tokens."""

    def __init__(self, tokenizer_json: bytes):
        # Disable parallelism by default, since each Spark task gets one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_buffer(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = self._tokenizer.get_vocab()
        self.n_ids = max(vocabulary.values()) + 1
        # A byte-level vocabulary represents each byte as one character.
        self._token_bytes = np.zeros(self.n_ids, np.int64)
        self._token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]
        self._memo = (
            WordEncodingCache(self._encode_words)
            if _splits_at_words(tokenizer_json)
            else None
        )

    def encode(self, texts: pa.Array) -> EncodedWords:
        """Return flattened token ids and per-text offsets, treating nulls as empty strings."""
        if self._memo is None:
            return self._encode_each(to_python_strings(texts))
        data, offsets = flatten_text_bytes(texts)
        return self._memo.encode(data, offsets, _find_word_boundaries(data))

    def _encode_each(self, inputs: list, **options: bool) -> EncodedWords:
        encodings = self._tokenizer.encode_batch_fast(
            inputs, add_special_tokens=False, **options
        )
        return flatten_token_ids([encoding.ids for encoding in encodings])

    def _encode_words(self, words: pa.Array) -> EncodedWords:
        """Encode words in batches, then recover per-word offsets from the tokens' byte lengths."""
        strings = to_python_strings(words)
        batches = [
            strings[i : i + _WORDS_PER_CALL]
            for i in range(0, len(words), _WORDS_PER_CALL)
        ]
        ids, _ = self._encode_each(batches, is_pretokenized=True)
        word_offsets = lengths_to_offsets([len(word.encode()) for word in strings])
        return ids, np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]), word_offsets
        )


def _splits_at_words(tokenizer_json: bytes) -> bool:
    """Check for plain byte-level BPE, where no token spans a word and the whitespace after it."""
    config = json.loads(tokenizer_json)
    pre_tokenizer = config.get("pre_tokenizer") or {}
    added_tokens_are_plain = all(
        token["content"].isascii()
        and token["content"].split() == [token["content"]]
        and not (token["lstrip"] or token["rstrip"] or token["single_word"])
        for token in config.get("added_tokens", [])
    )
    return (
        added_tokens_are_plain
        and config.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
    )


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return the offsets of spaces and newlines that follow a known non-whitespace character."""
    candidates = np.flatnonzero((data[2:] == ord(" ")) | (data[2:] == ord("\n")))
    second_last_byte = data[candidates]
    last_byte = data[candidates + 1]
    maybe_multibyte_space = np.isin(np.arange(256), _WIDE_SPACE_BYTES)[
        second_last_byte
    ] & (last_byte > 0x7F)
    return candidates[(last_byte > ord(" ")) & ~maybe_multibyte_space] + 2
