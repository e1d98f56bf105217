"""Find benchmark text in training documents, with a suffix array for each shard of the corpus.

The benchmark is broadcast in blocks of bounded size, and every benchmark suffix is looked up in
every shard. Documents are not shuffled. Words are not hashed, so matches are exact.

Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. A null
text has no words. Other columns are ignored, and document ids are handled as in
``corpus.deduplicate_by_key``.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickbars.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    range_coverage_mask,
    concat_ranges,
    find_row_indices,
    split_batches,
)
from tickbars.llm.corpus import select_document_texts, deduplicate_by_key
from tickbars.llm.suffix_array import SENTINEL, SuffixArray
from tickbars.llm.words import LOWER_ALPHANUMERIC, split_words
from tickbars.workspace import materialize

DEFAULT_WINDOW_WORDS = 10

# Soft limit: a block includes the item that reaches this size. Each block costs one corpus scan.
BLOCK_CHARS = 8 << 20


@dataclass(frozen=True)
class _Numbered:
    """Texts encoded as a flat array of word ids, where text ``i`` starts at ``bounds[i]``."""

    ids: pa.Array
    words: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, ids: pa.Array, texts: pa.Array, vocabulary: pa.Array) -> "_Numbered":
        words = split_words(texts, LOWER_ALPHANUMERIC)
        word_ids = (
            pc.index_in(words.values, vocabulary).fill_null(SENTINEL - 1).to_numpy() + 1
        )
        return cls(
            ids,
            np.insert(word_ids, words.bounds[1:], SENTINEL),
            lengths_to_offsets(words.counts + 1),
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds) - 1

    def locate(self, places: np.ndarray) -> tuple[pa.Array, np.ndarray]:
        """Map positions in the flat array to text ids and word offsets within those texts."""
        rows = find_row_indices(self.bounds, places)
        return self.ids.take(rows), places - self.bounds[rows]


def benchmark_overlap(
    documents: DataFrame, benchmark: DataFrame, window: int = DEFAULT_WINDOW_WORDS
) -> DataFrame:
    """Compute each document's overlap with a benchmark of ``item_id`` and ``text`` rows.

    A window is ``window`` consecutive words of an item, or all words of a shorter item.

    * ``n_words``: the document's word count
    * ``hit_words`` and ``n_hit``: the zero-based positions of words in any matching window, and
      their count
    * ``item_ids``: the items with a matching window, distinct and sorted as strings. An item
      with a null id contributes to ``hit_words`` but is not listed.
    * ``longest_match`` and ``longest_match_at``: the length and position of the first longest run
      of words that appears verbatim in any item; 0 and null if there is none
    """
    schema = (
        "doc_id long, n_words long, hit_words array<int>, item_ids array<string>,"
        "longest_match long, longest_match_at long"
    )
    block_matches = _search_corpus(
        documents, benchmark, partial(_find_document_matches, window=window), schema
    )

    def union_arrays(name: str) -> Column:
        values = F.array_compact(F.flatten(F.collect_list(name)))
        return F.sort_array(F.array_distinct(values)).alias(name)

    longest = F.min(
        F.struct((-F.col("longest_match")).alias("minus"), "longest_match_at")
    )
    merged = block_matches.groupBy("doc_id", "n_words").agg(
        union_arrays("hit_words"),
        union_arrays("item_ids"),
        (-longest.minus).alias("longest_match"),
        F.when(longest.minus < 0, longest.longest_match_at).alias("longest_match_at"),
    )
    return merged.withColumn("n_hit", F.size("hit_words").cast("long"))


def find_longest_matches(
    documents: DataFrame, benchmark: DataFrame, min_words: int = 1
) -> DataFrame:
    """Find each benchmark suffix's longest verbatim corpus match of at least ``min_words`` words.

    A match spans ``n_words`` words, starting at offset ``item_word`` in ``item_id`` and at offset
    ``doc_word`` in ``doc_id``. Ties are broken by earliest position in the corpus.
    """
    schema = "item_id string, item_word long, n_words long, doc_id long, doc_word long"
    shard_matches = _search_corpus(
        documents, benchmark, partial(_find_suffix_matches, min_words=min_words), schema
    )
    best_match = F.min(
        F.struct(-F.col("n_words"), "doc_id", "doc_word", "n_words")
    ).alias("best")
    return (
        shard_matches.groupBy("item_id", "item_word")
        .agg(best_match)
        .select("item_id", "item_word", "best.n_words", "best.doc_id", "best.doc_word")
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, window: int = DEFAULT_WINDOW_WORDS
) -> DataFrame:
    """Drop documents that contain a benchmark window, returning the other rows unchanged."""
    documents = deduplicate_by_key(documents)
    contaminated = benchmark_overlap(documents, benchmark, window).filter(
        F.col("n_hit") > 0
    )
    return documents.join(
        materialize(contaminated.select("doc_id")), "doc_id", "left_anti"
    )


def _search_corpus(
    documents: DataFrame,
    benchmark: DataFrame,
    match_fn: Callable[[_Numbered, _Numbered], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Union the results of ``match_fn(shard, block)`` over all shards and benchmark blocks."""

    def scan_partition(
        block: Broadcast, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        ids, texts = (pa.array(column, pa.string()) for column in block.value)
        vocabulary = pc.unique(split_words(texts, LOWER_ALPHANUMERIC).values)
        items = _Numbered.of(ids, texts, vocabulary)
        for shard in split_batches(batches):
            shard = shard.sort_by("doc_id")
            yield match_fn(
                _Numbered.of(shard["doc_id"], shard["text"], vocabulary), items
            )

    texts = select_document_texts(documents)
    blocks = map(
        documents.sparkSession.sparkContext.broadcast, _iter_benchmark_blocks(benchmark)
    )
    return reduce(
        DataFrame.union,
        (texts.mapInArrow(partial(scan_partition, b), schema) for b in blocks),
    )


def _iter_benchmark_blocks(
    benchmark: DataFrame,
) -> Iterator[tuple[list[str | None], list[str]]]:
    """Yield the ids and texts of each block. An empty benchmark yields one empty block."""
    items = benchmark.select(F.col("item_id").cast("string"), "text").filter(
        F.length("text") > 0
    )
    total_chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    ids, texts, n_chars = [], [], 0
    for item_id, text in items.repartition(
        1 + total_chars // BLOCK_CHARS
    ).toLocalIterator():
        if n_chars >= BLOCK_CHARS:
            yield ids, texts
            ids, texts, n_chars = [], [], 0
        ids.append(item_id)
        texts.append(text)
        n_chars += len(text)
    yield ids, texts


def _find_document_matches(
    shard: _Numbered, items: _Numbered, window: int
) -> pa.RecordBatch:
    index = SuffixArray(shard.words)
    item_indices = np.repeat(np.arange(len(items.ids)), items.counts + 1)
    window_sizes = np.minimum(items.counts, window)[item_indices]

    match_length_deltas = np.zeros(len(index.order) + 1, np.int64)
    hit_lengths = np.zeros(len(shard.words), np.int32)
    doc_item_pairs = [np.empty(0, np.int64)]
    for length, starts, low, high in index.search(items.words):
        # Ranges for one match length are equal or disjoint, and NumPy updates repeated indices once.
        match_length_deltas[low] += 1
        match_length_deltas[high] -= 1
        full_matches = np.flatnonzero(window_sizes[starts] == length)
        full_matches = full_matches[
            np.unique(
                low[full_matches] << 32 | item_indices[starts[full_matches]],
                return_index=True,
            )[1]
        ]
        occurrences = high[full_matches] - low[full_matches]
        positions = index.order[concat_ranges(low[full_matches], occurrences)]
        hit_lengths[positions] = length
        matched_items = np.repeat(item_indices[starts[full_matches]], occurrences)
        doc_item_pairs.append(
            find_row_indices(shard.bounds, positions) << 32 | matched_items
        )

    rows = np.arange(len(shard.bounds))
    unique_pairs = np.unique(np.concatenate(doc_item_pairs))
    hit_starts = np.flatnonzero(hit_lengths)
    hit_positions = np.flatnonzero(
        range_coverage_mask(
            len(hit_lengths), hit_starts, hit_starts + hit_lengths[hit_starts]
        )
    )
    hit_words = shard.locate(hit_positions)[1].astype(np.int32)

    # Pack the match length into the high 32 bits and the offset from the end into the low 32 bits,
    # so that the maximum is the earliest longest match.
    rank_keys = np.arange(len(shard.words), 0, -1)
    rank_keys[index.order] += np.cumsum(match_length_deltas[:-1]) << 32
    longest, offset_from_end = np.divmod(
        np.maximum.reduceat(rank_keys, shard.bounds[:-1]), 1 << 32
    )
    return pa.record_batch(
        {
            "doc_id": shard.ids,
            "n_words": shard.counts,
            "hit_words": to_list_array(
                hit_words, np.searchsorted(hit_positions, shard.bounds)
            ),
            "item_ids": to_list_array(
                items.ids.take(unique_pairs % (1 << 32)),
                np.searchsorted(unique_pairs, rows << 32),
            ),
            "longest_match": longest,
            "longest_match_at": len(shard.words) - offset_from_end - shard.bounds[:-1],
        }
    )


def _find_suffix_matches(
    shard: _Numbered, items: _Numbered, min_words: int
) -> pa.RecordBatch:
    index = SuffixArray(shard.words)
    lengths = np.zeros(len(items.words), np.int64)
    match_ranges = np.zeros((len(items.words), 2), int)
    for length, starts, low, high in index.search(items.words):
        lengths[starts], match_ranges[starts] = length, np.column_stack([low, high])

    starts = np.flatnonzero(lengths >= max(min_words, 1))
    unique_ranges, inverse = np.unique(
        match_ranges[starts], axis=0, return_inverse=True
    )
    first_positions = np.minimum.reduceat(
        np.append(index.order, 0), unique_ranges.ravel()
    )[::2]
    columns = [
        *items.locate(starts),
        lengths[starts],
        *shard.locate(first_positions[inverse]),
    ]
    return pa.record_batch(
        columns, ["item_id", "item_word", "n_words", "doc_id", "doc_word"]
    )
