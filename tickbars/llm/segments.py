"""Candidate bucketing for a partition-based similarity join (Li et al., "Pass-Join", 2011).

A line is split into ``max_edits + 1`` segments. Any line within ``max_edits`` edits must contain
one of them unchanged at a nearby position. A line's *probes* are the hashes of its own segments,
followed by those of substrings that could match a similar line's segment. Lines that share a
probe form a bucket.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickbars.llm.edit_distance import common_prefix_length
from tickbars.workspace import materialize

# Skew threshold: at this size or above, splitting a bucket is cheaper than comparing its pairs.
_CROWD = 2048

# Each split can replicate a line into several buckets, so limit the number of rounds. Buckets that
# are still skewed afterwards are left as they are.
_MAX_SPLIT_ROUNDS = 3


def with_probes(lines: DataFrame, max_edits: int) -> DataFrame:
    """Add ``length`` and ``probes`` columns computed from ``line``."""
    line, length = F.col("line"), F.col("length")
    width, min_width, max_width = (
        _segment_width(length + delta, max_edits)
        for delta in (0, -max_edits, max_edits)
    )
    alt_width = F.when(max_width > width, max_width).when(min_width < width, min_width)
    width_cols = {"width": width, "other": alt_width}
    base_probes, alt_probes = (
        _probes(line, length, F.col(name), max_edits) for name in width_cols
    )
    probes = F.when(F.col("other").isNull(), base_probes).otherwise(
        F.concat(base_probes, alt_probes)
    )
    widths_df = lines.withColumn("length", F.length(line)).withColumns(width_cols)
    return widths_df.withColumn("probes", probes).drop(*width_cols)


def find_shared_probes(lines: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """Return each occurrence of a duplicated ``probe``, with its ``probe_no`` and bucket ``size``.

    Rows from regular and skewed buckets are returned as separate DataFrames. The second is None if
    no bucket is skewed.
    """
    probes = lines.select("*", F.posexplode("probes").alias("probe_no", "probe")).drop(
        "probes"
    )
    bucket_sizes = probes.groupBy("probe").agg(F.count("*").alias("size"))
    # Materialize first: AQE can split a hot key in a join with a table, but not with an aggregation.
    shared = materialize(bucket_sizes.filter(F.col("size") > 1))
    regular = shared.filter(F.col("size") < _CROWD)
    skewed = shared.filter(F.col("size") >= _CROWD)
    return (
        probes.join(regular.hint("shuffle_hash"), "probe"),
        (
            None
            if skewed.isEmpty()
            else materialize(probes.join(materialize(skewed), "probe"))
        ),
    )


def split_skewed_buckets(skewed_df: DataFrame, max_edits: int) -> DataFrame:
    """Split skewed buckets into smaller ones without losing any pair within ``max_edits`` edits.

    Skew comes from lines that share a template. A bucket's common prefix and suffix do not affect
    edit distance, so they are stripped and the rest of each ``line`` is segmented again.
    """
    columns, result_dfs = skewed_df.columns, []
    skewed_df = materialize(skewed_df).withColumn("frame", F.lit(0).cast("long"))
    for _ in range(_MAX_SPLIT_ROUNDS):
        affixes_df = skewed_df.join(
            materialize(_common_affix_lengths(skewed_df)), ["probe", "frame"]
        )
        affix_length = F.col("head") + F.col("tail")
        result_dfs.append(affixes_df.filter(affix_length == 0))
        stripped_line = F.col("line").substr(
            F.col("head") + 1, F.col("length") - affix_length
        )
        stripped_df = affixes_df.filter(affix_length > 0).select(
            "doc_id",
            "line_no",
            "parity",
            stripped_line.alias("line"),
            F.col("inner_frame").alias("frame"),
        )
        scoped_probes = F.transform("probes", lambda probe: F.xxhash64("frame", probe))
        probes_df = with_probes(stripped_df.distinct(), max_edits).withColumn(
            "probes", scoped_probes
        )
        regular_df, skewed_df = find_shared_probes(materialize(probes_df))
        result_dfs.append(regular_df)
        if skewed_df is None:
            break
    else:
        result_dfs.append(skewed_df)
    return reduce(DataFrame.union, (df.select(*columns) for df in result_dfs))


def _common_affix_lengths(skewed_df: DataFrame) -> DataFrame:
    """Compute each bucket's common prefix length (``head``) and suffix length (``tail``).

    Only the lexicographic min and max of the lines, and of the reversed lines, need comparing.
    """
    reversed_line = F.reverse("line")
    prefix_length = common_prefix_length(F.col("first"), F.col("last"))
    suffix_length = common_prefix_length(F.col("first_back"), F.col("last_back"))
    affixes = (F.left("first", "head"), F.left("first_back", "tail"))
    return (
        skewed_df.groupBy("probe", "frame")
        .agg(
            F.min("line").alias("first"),
            F.max("line").alias("last"),
            F.min(reversed_line).alias("first_back"),
            F.max(reversed_line).alias("last_back"),
            F.min("length").alias("shortest"),
        )
        .withColumn("head", prefix_length)
        .withColumn("tail", F.least(suffix_length, F.col("shortest") - F.col("head")))
        .select(
            "probe",
            "frame",
            "head",
            "tail",
            F.xxhash64("frame", *affixes).alias("inner_frame"),
        )
    )


def _segment_width(length: Column, max_edits: int) -> Column:
    """Return the segment width, quantized so that a line's matches have at most two widths."""
    raw_width = (length / (max_edits + 1)).cast("int")
    return raw_width - raw_width % F.when(raw_width < 8, 2).when(
        raw_width < 64, 4
    ).otherwise(16)


def _probes(line: Column, length: Column, width: Column, max_edits: int) -> Column:
    """Hash every substring that could match a similar line's segment, unshifted segments first.

    Some segment ``i`` is unchanged, with at most ``i`` edits before it and ``max_edits - i`` after
    it. The smaller of the two bounds its shift relative to the nearer end of the line.
    """
    segment_probes, shifted_probes = [], []
    for edits_before in range(max_edits + 1):
        edits_after = max_edits - edits_before
        start = (
            edits_before * width
            if edits_before <= edits_after
            else length - (edits_after + 1) * width
        )
        max_shift = min(edits_before, edits_after)
        for shift in range(-max_shift, max_shift + 1):
            probe = F.xxhash64(
                F.lit(edits_before), width, line.substr(start + (shift + 1), width)
            )
            (shifted_probes if shift else segment_probes).append(probe)
    return F.array(*segment_probes, *shifted_probes)
