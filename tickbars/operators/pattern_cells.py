"""Nearest-neighbour index that clusters unit vectors into small cells with a centre and a radius.

A *bundle* holds a few thousand neighbouring patterns, their cells and their bounding box. By the
triangle inequality, the angle from a probe (query vector) to any pattern in a cell is at least the
angle to the cell's centre minus its radius, so most cells are pruned without being scanned.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BUNDLE_SCHEMA = """
    low array<double>, high array<double>, centres array<double>, radii array<double>,
    starts array<bigint>, shapes array<double>, minutes array<bigint>, symbols array<string>
"""

_BUNDLE_PATTERNS = 2500
_CELL_PATTERNS = 12
_CLUSTERING_STEPS = 3
_TIGHTENING_STEPS = 6

# For inputs near 1, arccos is only accurate to about this many radians.
_ROUNDING_TOLERANCE = 1e-7


def get_shape_matrix(patterns: pa.RecordBatch) -> np.ndarray:
    return patterns["shape"].flatten().to_numpy().reshape(len(patterns), -1)


def build_bundles(patterns: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Recursively bisect patterns on the highest-variance axis and cluster each leaf into cells."""
    shapes = get_shape_matrix(patterns)
    if len(shapes) > _BUNDLE_PATTERNS:
        for half in np.array_split(
            np.argsort(shapes[:, shapes.var(axis=0).argmax()]), 2
        ):
            yield from build_bundles(patterns.take(half))
        return

    order, starts, centres, radii = _cluster_into_cells(shapes)
    bundle = {
        "low": shapes.min(axis=0),
        "high": shapes.max(axis=0),
        "centres": centres.ravel(),
        "radii": radii,
        "starts": starts,
        "shapes": shapes[order].ravel(),
        "minutes": patterns["minute"].take(order),
        "symbols": patterns["symbol"].take(order),
    }
    yield pa.record_batch(
        {k: pa.ListArray.from_arrays([0, len(v)], v) for k, v in bundle.items()}
    )


def _cluster_into_cells(shapes: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the indices that sort patterns by cell, and each cell's offset, centre and radius."""

    def update_centres(centres: np.ndarray, members: np.ndarray) -> np.ndarray:
        # Add a small fraction of the old centre so that opposite patterns do not sum to zero.
        sums = np.add.reduceat(members, starts) + 1e-3 * centres
        return sums / np.linalg.norm(sums, axis=1, keepdims=True)

    centres = shapes[::_CELL_PATTERNS]
    for _ in range(_CLUSTERING_STEPS):
        cell_ids = (shapes @ centres.T).argmax(axis=1)
        order = np.argsort(cell_ids)
        used_ids, starts, cell_ids = np.unique(
            cell_ids[order], return_index=True, return_inverse=True
        )
        centres = update_centres(centres[used_ids], shapes[order])

    # Iteratively upweight the furthest patterns to approximate each cell's minimum enclosing ball.
    members = shapes[order]
    weights = np.ones(len(shapes))
    for _ in range(_TIGHTENING_STEPS):
        weights *= 1 + _ROUNDING_TOLERANCE - (members * centres[cell_ids]).sum(axis=1)
        weights /= np.add.reduceat(weights, starts)[cell_ids]
        centres = update_centres(centres, members * weights[:, None])
    radii = np.maximum.reduceat(
        _angles((members * centres[cell_ids]).sum(axis=1)), starts
    )
    return order, starts, centres, radii


def _angles(cosines: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(cosines, -1, 1))


class NearestNeighbourSearch:
    """Track each probe's nearest neighbours among the patterns that end before it begins.

    A probe's ``bound`` is an upper bound on match distance that tightens as matches are found. A
    cell is scanned only if it could improve on the bound by a factor of ``slack``.
    """

    def __init__(self, probes: pa.RecordBatch, places: int, slack: float):
        self._probes = probes
        self._shapes = get_shape_matrix(probes)
        self._slack = slack
        self._deadlines = probes["minute"].to_numpy() - self._shapes.shape[1]
        self._distances = np.repeat(probes["bound"].to_numpy()[:, None], places, axis=1)
        self._symbols = np.full(self._distances.shape, None)
        self._minutes = np.zeros(self._distances.shape, np.int64)
        self.pairs_compared = 0

    def visit(self, bundle: dict[str, np.ndarray], inside_box: bool) -> None:
        """Search a bundle with the probes in its bounding box if ``inside_box``, else the rest."""
        box_offsets = self._shapes - np.clip(
            self._shapes, bundle["low"], bundle["high"]
        )
        box_distances = np.linalg.norm(box_offsets, axis=1)
        reach = self._distances[:, -1] / self._slack
        probe_ids = np.flatnonzero(
            ((box_distances == 0) == inside_box) & (box_distances < reach)
        )
        for start in range(0, len(probe_ids), _BUNDLE_PATTERNS):
            self._open_cells(bundle, probe_ids[start : start + _BUNDLE_PATTERNS], reach)

    def matches(self) -> pa.RecordBatch:
        match_indices = np.nonzero(np.not_equal(self._symbols, None))
        return pa.record_batch(
            {
                "symbol": self._probes["symbol"].take(match_indices[0]),
                "minute": self._probes["minute"].take(match_indices[0]),
                "match_symbol": pa.array(self._symbols[match_indices], pa.string()),
                "match_minute": self._minutes[match_indices],
                "distance": self._distances[match_indices],
            }
        )

    def _open_cells(
        self, bundle: dict[str, np.ndarray], probe_ids: np.ndarray, reach: np.ndarray
    ):
        probe_shapes = self._shapes[probe_ids]
        minutes = bundle["minutes"]
        starts = bundle["starts"]
        shapes, centres = (
            bundle[k].reshape(-1, probe_shapes.shape[1]) for k in ("shapes", "centres")
        )
        min_angles = (
            _angles(probe_shapes @ centres.T) - bundle["radii"] - _ROUNDING_TOLERANCE
        )
        within_radius = min_angles < _angles(1 - reach[probe_ids, None] ** 2 / 2)
        scan_mask = within_radius & (
            np.minimum.reduceat(minutes, starts) <= self._deadlines[probe_ids, None]
        )

        cosines = np.full((len(probe_ids), len(shapes)), -np.inf)
        ends = [*starts[1:], len(shapes)]
        for cell in np.flatnonzero(scan_mask.any(axis=0)):
            probe_rows = np.flatnonzero(scan_mask[:, cell])
            members = slice(starts[cell], ends[cell])
            cosines[probe_rows, members] = dot_products = (
                probe_shapes[probe_rows] @ shapes[members].T
            )
            self.pairs_compared += dot_products.size
        cosines[self._deadlines[probe_ids, None] < minutes] = -np.inf

        rows = np.arange(len(probe_ids))
        for _ in range(self._distances.shape[1]):
            nearest = cosines.argmax(axis=1)
            distances = np.linalg.norm(probe_shapes - shapes[nearest], axis=1)
            is_closer = (cosines[rows, nearest] > -np.inf) & (
                distances < self._distances[probe_ids, -1]
            )
            if not is_closer.any():
                break
            match = (distances, bundle["symbols"][nearest], minutes[nearest])
            self._enter(probe_ids[is_closer], *(values[is_closer] for values in match))
            cosines[rows, nearest] = -np.inf

    def _enter(self, probe_ids: np.ndarray, *match: np.ndarray) -> None:
        """Replace each probe's worst match and re-sort its matches by distance."""
        result_arrays = (self._distances, self._symbols, self._minutes)
        for array, values in zip(result_arrays, match):
            array[probe_ids, -1] = values
        order = np.argsort(self._distances[probe_ids], axis=1)
        for array in result_arrays:
            array[probe_ids] = np.take_along_axis(array[probe_ids], order, axis=1)
