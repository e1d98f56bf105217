"""Levenshtein distance up to a limit, as a banded bit-parallel column expression.

The recurrence is the diagonal form of Myers's algorithm (Hyyrö, "A Bit-Vector Algorithm for
Computing Levenshtein and Damerau Edit Distances", 2003). Only ``2 * limit + 1`` diagonals can hold
a distance within the limit, so a column of the band fits in one long regardless of text length.
"""

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickbars.llm.columns import let

# The band plus one carry bit must fit in a signed long.
MAX_LIMIT = 30


def edit_distance(left: Column, right: Column, limit: int) -> Column:
    """Return the edit distance in code points, or ``limit + 1`` if over the limit or on null input."""
    if not 0 <= limit <= MAX_LIMIT:
        raise ValueError(f"the limit must lie between 0 and {MAX_LIMIT}")
    pair = F.struct(left.alias("left"), right.alias("right"))
    trimmed_pair = let(let(pair, _strip_prefix_and_reverse), _strip_prefix_and_reverse)
    distance = let(
        trimmed_pair, lambda texts: _banded_distance(texts.left, texts.right, limit)
    )
    return F.when(F.abs(F.length(left) - F.length(right)) <= limit, distance).otherwise(
        limit + 1
    )


def common_prefix_length(left: Column, right: Column) -> Column:
    """Return the common prefix length in code points, using binary search over substrings."""

    def binary_search(min_length: Column) -> Column:
        def extend_prefix(prefix_length: Column, exponent: Column) -> Column:
            step = F.pow(F.lit(2), exponent).cast("int")
            is_match = left.substr(prefix_length + 1, step) == right.substr(
                prefix_length + 1, step
            )
            return F.when(
                (step <= min_length - prefix_length) & is_match, prefix_length + step
            ).otherwise(prefix_length)

        exponents = F.sequence(F.log2(min_length + 1).cast("int"), F.lit(0), F.lit(-1))
        return F.aggregate(exponents, F.lit(0), extend_prefix)

    return let(F.least(F.length(left), F.length(right)), binary_search)


def _strip_prefix_and_reverse(texts: Column) -> Column:
    """Strip the common prefix and reverse both texts. Apply twice to strip the common suffix too."""

    def reverse_suffixes(prefix_length: Column) -> Column:
        sides = ("left", "right")
        return F.struct(
            *(F.reverse(F.substr(texts[s], prefix_length + 1)).alias(s) for s in sides)
        )

    return let(common_prefix_length(texts.left, texts.right), reverse_suffixes)


def _code_points(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit("(?s)."), 0)


def _make_band_state(
    column: Column, vertical_pos: Column, vertical_neg: Column, distance: Column
) -> Column:
    """Build the band state for one column of the dynamic programming (DP) matrix.

    Bit ``k`` of ``vertical_pos`` or ``vertical_neg`` is set if the cell in row
    ``column - limit + k`` is respectively greater or less than the cell above it. ``distance`` is
    the cell on the diagonal that ends in the bottom-right corner.
    """
    fields = {
        "column": column,
        "rises": vertical_pos,
        "falls": vertical_neg,
        "distance": distance,
    }
    return F.struct(*(value.cast("long").alias(name) for name, value in fields.items()))


def _banded_distance(left: Column, right: Column, limit: int) -> Column:
    band_mask = (1 << 2 * limit + 1) - 1
    above_matrix_mask = (1 << limit) - 1

    def invert_bits(bits: Column) -> Column:
        return bits.bitwiseXOR(band_mask)

    def compute_distance(matrix: Column) -> Column:
        def advance_band(band: Column, character: Column) -> Column:
            def match_bit(k: int) -> Column:
                row_char = F.get(matrix.rows, (band.column + (k - limit)).cast("int"))
                return F.when(
                    row_char == character, F.lit(1 << k).cast("long")
                ).otherwise(0)

            def compute_diagonal_zero(match_mask: Column) -> Column:
                carry_bits = (
                    match_mask.bitwiseAND(band.rises) + band.rises
                ).bitwiseXOR(band.rises)
                return (
                    carry_bits.bitwiseOR(match_mask)
                    .bitwiseOR(band.falls)
                    .bitwiseAND(band_mask)
                )

            def build_next_band(diagonal_zero: Column) -> Column:
                horizontal_pos = band.falls.bitwiseOR(
                    invert_bits(diagonal_zero.bitwiseOR(band.rises))
                )
                horizontal_neg = band.rises.bitwiseAND(diagonal_zero)
                shifted_diagonal = F.shiftright(diagonal_zero, 1)
                return _make_band_state(
                    band.column + 1,
                    horizontal_neg.bitwiseOR(
                        invert_bits(shifted_diagonal.bitwiseOR(horizontal_pos))
                    ),
                    shifted_diagonal.bitwiseAND(horizontal_pos),
                    band.distance + 1 - F.bit_get(diagonal_zero, matrix.gap + limit),
                )

            match_mask = reduce(operator.add, map(match_bit, range(2 * limit + 1)))
            next_band = let(let(match_mask, compute_diagonal_zero), build_next_band)
            return F.when(band.distance > limit, band).otherwise(next_band)

        vertical_pos = F.lit(band_mask - above_matrix_mask)
        initial_band = _make_band_state(
            F.lit(0), vertical_pos, F.lit(above_matrix_mask), F.abs(matrix.gap)
        )
        return F.aggregate(
            _code_points(right), initial_band, advance_band
        ).distance.cast("int")

    length_diff = F.length(left) - F.length(right)
    return let(
        F.struct(_code_points(left).alias("rows"), length_diff.alias("gap")),
        compute_distance,
    )
