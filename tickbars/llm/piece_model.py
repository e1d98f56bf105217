"""Executor-side SentencePiece model and the segmentation lattice over a chunk of text.

SentencePiece encodes a text as the best path through the lattice of its pieces. One piece may
follow another only if encoding their concatenation yields the same two pieces. A BPE model has
exactly one such path; a unigram model takes the highest-scoring one.
"""

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from tickbars.llm.arrays import (
    to_binary_array,
    to_python_strings,
    flatten_token_ids,
    find_row_indices,
    flatten_text_bytes,
)
from tickbars.llm.word_memo import EncodedWords, WordEncodingCache

SPACE_MARK = "▁"

# A word boundary is a space mark preceded by any other character. No piece spans one.
_WORD_BOUNDARY_PATTERN = f"(?<=[^{SPACE_MARK}]){SPACE_MARK}"

# Appending this protobuf message to a model file disables its normaliser (character map, dummy
# prefix and whitespace removal), so substrings of normalised text can be encoded as is.
_IDENTITY_NORMALISER_SPEC = bytes.fromhex("1a06 1200 1800 2000")


class PieceModel:
    """A SentencePiece model with byte fallback and no cross-word pieces, as is typical for LLMs."""

    def __init__(self, model_file: bytes):
        self._whole = SentencePieceProcessor(model_proto=model_file)
        self._parts = processor = SentencePieceProcessor(
            model_proto=model_file + _IDENTITY_NORMALISER_SPEC
        )
        self.scores, surfaces = {}, []
        for piece_id in range(processor.get_piece_size()):
            piece = processor.id_to_piece(piece_id)
            if processor.is_byte(piece_id):
                surfaces.append(bytes.fromhex(piece[3:-1]))
            elif processor.is_control(piece_id) or processor.is_unknown(piece_id):
                surfaces.append(processor.decode([piece_id]).encode())
            else:
                surfaces.append(piece.replace(SPACE_MARK, " ").encode())
                self.scores[piece] = processor.get_score(piece_id)
        if not processor.is_byte(processor["<0x00>"]) or any(
            map(re.compile(_WORD_BOUNDARY_PATTERN).search, self.scores)
        ):
            raise ValueError(
                "the model must have byte fallback, and no piece that spans words"
            )
        self.longest = max(map(len, self.scores))
        self._surfaces = pa.array(surfaces, pa.large_binary())
        is_word_start = [
            processor.id_to_piece(i).startswith(SPACE_MARK)
            for i in range(len(surfaces))
        ]
        self._prefix_lengths = np.int8(is_word_start) * self.normalize("a").count(
            SPACE_MARK
        )
        self._memo = WordEncodingCache(self._encode_words)
        self.ids_of = lru_cache(1 << 16)(processor.encode)
        self.may_follow = lru_cache(1 << 16)(self._may_follow)

    def normalize(self, text: str) -> str:
        return self._whole.normalize(text)

    def encode_normalized(self, texts: list[str]) -> EncodedWords:
        """Encode normalised texts that start and end at word or document boundaries."""
        data, offsets = flatten_text_bytes(pa.array(texts, pa.large_string()))
        byte0, byte1, byte2 = SPACE_MARK.encode()
        mark_offsets = np.flatnonzero(
            (data[:-2] == byte0) & (data[1:-1] == byte1) & (data[2:] == byte2)
        )
        return self._memo.encode(
            data, offsets, mark_offsets[np.diff(mark_offsets, prepend=-4) > 3]
        )

    def release(self) -> None:
        """Free the task's working memory so an idle worker doesn't withhold it from later jobs."""
        self._memo.forget()
        pa.default_memory_pool().release_unused()

    def decode(self, ids: pa.Array, offsets: np.ndarray) -> list[str]:
        data, byte_offsets = flatten_text_bytes(self._surfaces.take(ids))
        texts = to_python_strings(to_binary_array(data, byte_offsets[offsets]))
        # Only regular pieces carry the dummy prefix; byte and unknown tokens do not.
        first_indices = find_row_indices(byte_offsets, byte_offsets[offsets[:-1]])
        first_ids = (
            ids.take(pa.array(first_indices, mask=first_indices == len(ids)))
            .fill_null(0)
            .to_numpy()
        )
        return [
            text[prefix_length:]
            for text, prefix_length in zip(texts, self._prefix_lengths[first_ids])
        ]

    def _encode_words(self, words: pa.Array) -> EncodedWords:
        return flatten_token_ids(
            self._parts.encode(to_python_strings(words), num_threads=1)
        )

    def _may_follow(self, left: str, right: str) -> bool:
        return self.ids_of(left + right) == self.ids_of(left) + self.ids_of(right)


class ChunkLattice:
    """The segmentation lattice for ``text[begin:end]``.

    ``text`` must include context as long as the longest piece on both sides of the chunk.

    The *state* at a chunk boundary is the piece covering the preceding character. Adjacent chunks
    list these pieces in the same order. Every path passes through every word boundary, so the span
    between the first and last word boundary is the same on all paths. That span is excluded from
    the lattice and encoded word by word.
    """

    def __init__(self, model: PieceModel, text: str, begin: int, end: int):
        self._model = model
        self._seam = len(text)
        self.interior = ""
        if first_match := re.compile(_WORD_BOUNDARY_PATTERN).search(text, begin, end):
            self._seam = first_match.start()
            last_boundary = len(
                text[: text.rindex(SPACE_MARK, begin, end)].rstrip(SPACE_MARK)
            )
            self.interior = text[self._seam : last_boundary]
            text, end = text[: self._seam] + text[last_boundary:], end - len(
                self.interior
            )
        self._text, self._begin = text, begin
        entry_states = self._covering(begin - 1) if begin else [(0, 0)]
        self._exits = self._covering(end - 1)
        self._no_path = np.full(len(entry_states), -np.inf)

        # _best[stop][start]: for each entry state, the best score of a path ending in that piece.
        self._best: list[dict[int, np.ndarray]] = [{} for _ in range(len(text) + 1)]
        for (start, stop), scores in zip(
            entry_states, np.where(np.eye(len(entry_states)), 0.0, -np.inf)
        ):
            self._best[stop][start] = scores
        for start, stop in self._pieces(begin, end):
            if prev_scores := list(self._predecessors(start, stop).values()):
                best_scores = (
                    prev_scores[0]
                    if len(prev_scores) == 1
                    else np.maximum.reduce(prev_scores)
                )
                self._best[stop][start] = best_scores + model.scores.get(
                    text[start:stop], 0.0
                )

    def transfer_matrix(self) -> np.ndarray:
        """Return the best score from each entry state to each exit state (-inf if unreachable)."""
        columns = [
            self._best[stop].get(start, self._no_path) for start, stop in self._exits
        ]
        return np.column_stack(columns)

    def backtrace(
        self, entry_state: int, exit_state: int
    ) -> tuple[list[int], list[int]]:
        """Return the ids before and after ``interior`` on the best path between two states."""
        (start, stop), sides = self._exits[exit_state], ([], [])
        while stop > start >= self._begin:
            sides[start >= self._seam].append(
                self._model.ids_of(self._text[start:stop])
            )
            prev_scores = self._predecessors(start, stop)
            start, stop = (
                max(
                    prev_scores,
                    key=lambda prev_start: prev_scores[prev_start][entry_state],
                ),
                start,
            )
        prefix_ids, suffix_ids = (
            list(chain.from_iterable(reversed(side))) for side in sides
        )
        return prefix_ids, suffix_ids

    def _pieces(self, begin: int, end: int) -> Iterator[tuple[int, int]]:
        """Yield spans of pieces starting in a range. Byte fallback makes any character a piece."""
        text, model = self._text, self._model
        for start in range(max(begin, 0), end):
            yield start, start + 1
            for stop in range(start + 2, min(start + model.longest, len(text)) + 1):
                if (
                    text[start:stop] in model.scores
                    and len(model.ids_of(text[start:stop])) == 1
                ):
                    yield start, stop

    def _covering(self, position: int) -> list[tuple[int, int]]:
        candidates = self._pieces(position - self._model.longest + 1, position + 1)
        return [(start, stop) for start, stop in candidates if stop > position]

    def _predecessors(self, start: int, stop: int) -> dict[int, np.ndarray]:
        text = self._text
        may_follow = self._model.may_follow
        candidates = self._best[start].items()
        return {
            prev_start: scores
            for prev_start, scores in candidates
            if may_follow(text[prev_start:start], text[start:stop])
        }
