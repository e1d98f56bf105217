"""Task-local operations on word shingles: MinHash signatures and blockwise exact Jaccard."""

import numpy as np
import pyarrow as pa

from tickbars.llm.arrays import lengths_to_offsets, mix64, concat_ranges, run_start_mask
from tickbars.llm.words import split_words

# Number of shingles per MinHash batch, sized to fit in the CPU cache.
_CACHED_SHINGLES = 1 << 16

# Number of cells per block when multiplying the text-by-shingle matrix.
_SLAB_CELLS = 1 << 22


def shingle_hashes(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all word n-grams and the offsets of each text's hashes.

    A text with fewer than ``shingle_size`` words yields one shingle, or none if it has no words.
    """
    words = split_words(texts)
    widths = np.minimum(words.counts, shingle_size)
    counts = np.where(widths > 0, words.counts - widths + 1, 0)
    hashes = words.window_hashes(
        concat_ranges(words.bounds[:-1], counts), np.repeat(widths, counts)
    )
    return hashes, lengths_to_offsets(counts)


def minhash_signatures(
    hashes: np.ndarray, offsets: np.ndarray, n_permutations: int
) -> np.ndarray:
    """Compute a MinHash signature of ``n_permutations`` values per set. Sets must be non-empty.

    Two signatures match at a given position with probability equal to the sets' Jaccard similarity.
    """
    seeds = mix64(np.arange(1, n_permutations + 1, dtype=np.uint64))
    multipliers = (seeds >> 32).astype(np.uint32) | 1
    increments = seeds.astype(np.uint32)
    signatures = np.empty((n_permutations, len(offsets) - 1), np.uint32)
    batch_starts = np.flatnonzero(run_start_mask(offsets[:-1] // _CACHED_SHINGLES))
    for start, end in zip(batch_starts, [*batch_starts[1:], len(offsets) - 1]):
        batch_hashes = hashes[offsets[start] : offsets[end]].astype(np.uint32)
        set_starts = offsets[start:end] - offsets[start]
        for signature, multiplier, increment in zip(
            signatures, multipliers, increments
        ):
            np.minimum.reduceat(
                batch_hashes * multiplier + increment,
                set_starts,
                out=signature[start:end],
            )
    return signatures.T


def compute_jaccard_matrix(
    hashes: np.ndarray, offsets: np.ndarray, left: slice, right: slice
) -> np.ndarray:
    """Compute exact Jaccard similarities between ``left`` and ``right`` sets by matrix products."""
    n_sets = len(offsets) - 1
    shingle_ids = np.unique(hashes, return_inverse=True)[1]
    cells = np.sort(
        shingle_ids * n_sets + np.repeat(np.arange(n_sets), np.diff(offsets))
    )
    shingle_ids, set_ids = np.divmod(cells[run_start_mask(cells)], n_sets)
    sizes = np.bincount(set_ids, minlength=n_sets)

    # Drop shingles that occur in only one set, since they contribute to no intersection.
    is_shared = np.bincount(shingle_ids)[shingle_ids] > 1
    shingle_ids = np.cumsum(run_start_mask(shingle_ids[is_shared])) - 1
    set_ids = set_ids[is_shared]
    n_shingles = shingle_ids.max(initial=-1) + 1
    block_width = _SLAB_CELLS // n_sets + 1
    intersections = np.zeros((len(sizes[left]), len(sizes[right])))
    for start in range(0, n_shingles, block_width):
        block_slice = slice(*np.searchsorted(shingle_ids, [start, start + block_width]))
        block = np.zeros((n_sets, min(block_width, n_shingles - start)), np.float32)
        block[set_ids[block_slice], shingle_ids[block_slice] - start] = 1
        intersections += block[left] @ block[right].T
    return intersections / (sizes[left, None] + sizes[None, right] - intersections)


def find_connected_components(
    src_ids: np.ndarray, dst_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return every node id in the edge list and the smallest id in its connected component."""
    ids, edges = np.unique(np.stack([src_ids, dst_ids]), return_inverse=True)
    roots = np.arange(len(ids))
    while (roots[edges[0]] != roots[edges[1]]).any():
        np.minimum.at(roots, roots[edges].max(axis=0), roots[edges].min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return ids, ids[roots]
