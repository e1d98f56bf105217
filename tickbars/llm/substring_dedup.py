"""Deduplicate long word sequences across a corpus using difference-cover anchors.

For any two positions, a difference cover guarantees a shift smaller than its period that moves
both into the cover. Two identical windows therefore share an *anchor*: the same
``window - period + 1`` words, at the same offset, starting at a cover position in both. The first
pass hashes only anchors across the corpus. The second expands duplicate anchors to the full
windows around them, which determine what is removed.

Both passes shuffle packed hashes instead of text. Each shard deduplicates locally and emits each
hash once, so even a passage found in a third of all documents adds only one record per shard to
its bucket.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tickbars.llm.arrays import (
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    range_coverage_mask,
    flatten_list_array,
    mix64,
    find_row_indices,
    run_offsets,
    run_start_mask,
    split_batches,
    flatten_text_bytes,
)
from tickbars.llm.corpus import select_document_texts
from tickbars.llm.words import HASH_BASES, Words, split_words
from tickbars.session import get_shuffle_partitions

# A task holds one bucket of its shuffle partition in memory at a time.
_BUCKETS_PER_PARTITION = 4

_POSITION_COLUMNS = ["doc_ids", "places"]


@dataclass(frozen=True)
class DifferenceCover:
    """A set of residues whose pairwise differences cover every value modulo ``period``."""

    period: int = 13
    residues: tuple[int, ...] = (0, 1, 3, 9)

    def __post_init__(self):
        differences = {
            (a - b) % self.period for a in self.residues for b in self.residues
        }
        if len(differences) < self.period:
            raise ValueError(
                f"{self.residues} is no difference cover modulo {self.period}"
            )

    def holds(self, positions: np.ndarray) -> np.ndarray:
        in_cover = np.isin(np.arange(self.period), np.mod(self.residues, self.period))
        return in_cover[positions % self.period]


class _HashedWindows(NamedTuple):
    """Window hashes for a shard: ``routes`` select the bucket and ``keys`` are compared within it."""

    firsts: np.ndarray
    routes: np.ndarray
    keys: np.ndarray


def remove_repeated_passages(
    documents: DataFrame, window: int = 20, cover: DifferenceCover = DifferenceCover()
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_removed``, the deduplicated ``text`` and removed spans.

    A word is removed if it is in a sequence of ``window`` words that also occurs earlier, either in
    a smaller ``doc_id`` or in the same document. Duplicates are detected on the original input,
    before any removal. Words are split on ASCII whitespace and compared without normalization.
    Words in ``[starts[i], ends[i])`` are removed along with their trailing whitespace.

    Null text is treated as empty, and texts shorter than one window are unchanged. Other columns
    are ignored, and document ids are handled as in ``corpus.deduplicate_by_key``.
    """
    if window < cover.period:
        raise ValueError("the window must be at least as long as the cover's period")
    texts = select_document_texts(documents)

    hash_anchors = partial(_hash_anchors, window=window, cover=cover)
    duplicate_anchors = _find_duplicate_windows(
        texts, hash_anchors, key_type="int", with_first=True
    )
    candidate_spans = _merge_spans(duplicate_anchors, before=cover.period - 1, after=1)

    hash_windows = partial(_hash_span_windows, window=window)
    candidate_texts = texts.join(candidate_spans, "doc_id")
    duplicate_windows = _find_duplicate_windows(
        candidate_texts, hash_windows, key_type="long", with_first=False
    )
    removal_spans = _merge_spans(duplicate_windows, before=0, after=window)

    schema = "doc_id long, n_words long, n_removed long, text string, starts array<int>, ends array<int>"
    return texts.join(removal_spans, "doc_id", "left").mapInArrow(
        lambda batches: map(_remove_spans, split_batches(batches)), schema
    )


def _hash_anchors(
    shard: pa.RecordBatch, words: Words, window: int, cover: DifferenceCover
) -> _HashedWindows:
    """Hash the anchors of every text with at least ``window`` words.

    32-bit keys are sufficient because a collision only adds a false-positive candidate.
    """
    width = window - cover.period + 1
    positions = np.arange(words.bounds[-1]) - np.repeat(words.bounds[:-1], words.counts)
    max_start = np.repeat(
        np.where(words.counts < window, -1, words.counts - width), words.counts
    )
    anchor_starts = np.flatnonzero(cover.holds(positions) & (positions <= max_start))
    hashes = words.window_hashes(anchor_starts, width)
    return _HashedWindows(anchor_starts, hashes, (hashes >> 32).astype(np.int32))


def _hash_span_windows(
    shard: pa.RecordBatch, words: Words, window: int
) -> _HashedWindows:
    """Compute two independent hashes for each full window that starts in the shard's spans."""
    rows, starts, ends = _flatten_spans(shard)
    ends = np.maximum(starts, np.minimum(ends, words.counts[rows] - window + 1))
    row_offsets = words.bounds[rows]
    window_starts = np.flatnonzero(
        range_coverage_mask(words.bounds[-1], row_offsets + starts, row_offsets + ends)
    )
    routing_keys, keys = (
        words.window_hashes(window_starts, window, hash_base)
        for hash_base in HASH_BASES
    )
    return _HashedWindows(window_starts, routing_keys, keys.view(np.int64))


def _find_duplicate_windows(
    texts: DataFrame,
    hash_fn: Callable[[pa.RecordBatch, Words], _HashedWindows],
    key_type: str,
    with_first: bool,
) -> DataFrame:
    """Find windows that duplicate an earlier one, as packed ``doc_ids`` and ``places`` arrays.

    ``with_first`` also includes first occurrences. A document's records all share one ``bucket``.
    """
    n_partitions = get_shuffle_partitions(texts.sparkSession)
    n_buckets = n_partitions * _BUCKETS_PER_PARTITION

    def hash_and_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in split_batches(batches):
            words = split_words(shard["text"])
            window_starts, routing_keys, keys = hash_fn(shard, words)
            rows = find_row_indices(words.bounds, window_starts)
            doc_ids = shard["doc_id"].to_numpy()[rows]
            positions = (window_starts - words.bounds[rows]).astype(np.int32)
            is_shared, is_duplicate = _duplicate_masks(routing_keys, doc_ids, positions)
            records = {"doc_ids": doc_ids, "places": positions}
            unresolved = _pack_by_bucket(
                routing_keys, n_buckets, ~is_duplicate, **records, keys=keys
            )
            resolved = _pack_by_bucket(
                doc_ids, n_buckets, is_shared if with_first else is_duplicate, **records
            )
            yield unresolved
            yield resolved.append_column(
                "keys", pa.nulls(len(resolved), unresolved["keys"].type)
            )

    def find_bucket_duplicates(bucket: pa.Table) -> pa.Table:
        resolved_last = bucket.take(np.argsort(bucket["keys"].is_null().to_numpy()))
        doc_ids, positions, keys = (
            _flatten_column(resolved_last, name)
            for name in (*_POSITION_COLUMNS, "keys")
        )
        is_shared, is_duplicate = _duplicate_masks(keys, doc_ids, positions)
        is_match = np.ones(len(doc_ids), bool)
        is_match[: len(keys)] = is_shared if with_first else is_duplicate
        offsets = np.array([0, is_match.sum()])
        return pa.table(
            [
                to_list_array(values[is_match], offsets)
                for values in (doc_ids, positions)
            ],
            _POSITION_COLUMNS,
        )

    def repack_by_document(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        """Repack the matches from all of a task's buckets together, for fewer and larger rows."""
        for matches in split_batches(batches, "places", limit=1 << 21):
            records = {
                name: flatten_list_array(matches[name])[0] for name in _POSITION_COLUMNS
            }
            select_all = np.ones(len(records["places"]), bool)
            yield _pack_by_bucket(
                records["doc_ids"], n_partitions, select_all, **records
            )

    position_schema = "doc_ids array<long>, places array<int>"
    return (
        texts.mapInArrow(
            hash_and_bucket, f"bucket int, {position_schema}, keys array<{key_type}>"
        )
        .groupBy("bucket")
        .applyInArrow(find_bucket_duplicates, position_schema)
        .mapInArrow(repack_by_document, f"bucket int, {position_schema}")
    )


def _pack_by_bucket(
    routing_keys: np.ndarray,
    n_buckets: int,
    selection: np.ndarray,
    **records: np.ndarray,
) -> pa.RecordBatch:
    """Hash-partition the selected records by ``routing_keys`` into one row of lists per bucket."""
    selection = np.flatnonzero(selection)
    bucket_ids = (mix64(routing_keys[selection].view(np.uint64)) % n_buckets).view(
        np.int64
    )
    bucket_ids, selection = np.divmod(np.sort(bucket_ids << 32 | selection), 1 << 32)
    offsets = run_offsets(bucket_ids)
    list_columns = {
        name: to_list_array(values[selection], offsets)
        for name, values in records.items()
    }
    return pa.record_batch(
        {"bucket": bucket_ids[offsets[:-1]].astype(np.int32), **list_columns}
    )


def _duplicate_masks(
    keys: np.ndarray, doc_ids: np.ndarray, positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks of records with a duplicated key: with and without first occurrences."""
    key_order = np.argsort(keys)
    is_run_start = run_start_mask(keys[key_order])
    shared_idx = key_order[~(is_run_start & np.roll(is_run_start, -1))]
    shared_idx = shared_idx[
        np.lexsort((positions[shared_idx], doc_ids[shared_idx], keys[shared_idx]))
    ]
    is_shared, is_duplicate = np.zeros((2, len(keys)), bool)
    is_shared[shared_idx], is_duplicate[shared_idx] = True, ~run_start_mask(
        keys[shared_idx]
    )
    return is_shared, is_duplicate


def _flatten_column(table: pa.Table, name: str) -> np.ndarray:
    return flatten_list_array(table[name].combine_chunks())[0]


def _merge_spans(positions_df: DataFrame, before: int, after: int) -> DataFrame:
    """Expand packed positions to spans and merge them into per-document ``starts`` and ``ends``."""

    def merge_bucket(bucket: pa.Table) -> pa.Table:
        doc_ids, rows = np.unique(
            _flatten_column(bucket, "doc_ids"), return_inverse=True
        )
        sort_keys = np.sort(rows << 32 | _flatten_column(bucket, "places"))
        is_span_start = np.append(True, np.diff(sort_keys) > before + after)
        positions = (sort_keys % (1 << 32)).astype(np.int32)
        offsets = run_offsets(sort_keys[is_span_start] >> 32)
        starts = np.maximum(positions[is_span_start] - before, 0)
        ends = positions[np.roll(is_span_start, -1)] + after
        return pa.table(
            {
                "doc_id": doc_ids,
                "starts": to_list_array(starts, offsets),
                "ends": to_list_array(ends, offsets),
            }
        )

    schema = "doc_id long, starts array<int>, ends array<int>"
    return (
        positions_df.groupBy("bucket")
        .applyInArrow(merge_bucket, schema)
        .hint("shuffle_hash")
    )


def _flatten_spans(shard: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, start and end of every span in a shard."""
    (starts, offsets), (ends, _) = flatten_list_array(
        shard["starts"]
    ), flatten_list_array(shard["ends"])
    return np.repeat(np.arange(len(shard)), np.diff(offsets)), starts, ends


def _remove_spans(shard: pa.RecordBatch) -> pa.RecordBatch:
    words, (data, text_offsets) = split_words(shard["text"]), flatten_text_bytes(
        shard["text"]
    )
    rows, starts, ends = _flatten_spans(shard)
    span_offsets = np.searchsorted(rows, np.arange(len(text_offsets)))

    word_offsets = np.append(words.starts, len(data))
    byte_starts = word_offsets[words.bounds[rows] + starts]
    byte_ends = np.minimum(
        word_offsets[words.bounds[rows] + ends], text_offsets[rows + 1]
    )
    output_data = data[~range_coverage_mask(len(data), byte_starts, byte_ends)]
    output_offsets = (
        text_offsets - lengths_to_offsets(byte_ends - byte_starts)[span_offsets]
    )
    return pa.record_batch(
        {
            "doc_id": shard["doc_id"],
            "n_words": words.counts,
            "n_removed": np.diff(lengths_to_offsets(ends - starts)[span_offsets]),
            "text": to_binary_array(output_data, output_offsets)
            .cast(pa.binary())
            .view(pa.string()),
            "starts": to_list_array(starts, span_offsets),
            "ends": to_list_array(ends, span_offsets),
        }
    )
