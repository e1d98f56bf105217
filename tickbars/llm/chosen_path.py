"""Candidate generation with the Chosen Path similarity join (Christiani, Pagh, Sivertsen, 2018).

Each run starts with all sets in one bucket. A bucket is split on the token at a sampled position
of the MinHash signature, so similar sets tend to stay together. Small buckets are compared by
brute force, and large ones are split again. Runs are repeated until a pair at the similarity
threshold is found with the target recall.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, reduce
from itertools import accumulate, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickbars.llm.arrays import (
    to_binary_array,
    to_list_array,
    mix64,
    split_batches,
    flatten_text_bytes,
)
from tickbars.llm.shingles import (
    minhash_signatures,
    shingle_hashes,
    find_connected_components,
)
from tickbars.workspace import materialize

# Fraction of the false-negative budget allocated to sketch comparison.
_SKETCH_FALSE_NEGATIVE_SHARE = 0.1


@dataclass(frozen=True)
class JoinSettings:
    """Settings for the similarity join.

    Texts match if the Jaccard similarity of their ``shingle_words``-gram sets reaches
    ``threshold``. A pair exactly at the threshold is found with probability ``recall``, and more
    similar pairs with higher probability. Buckets of up to ``small_bucket`` sets are not split
    further. A bucket that is still larger after ``max_depth`` splits is a dense cluster of similar
    texts and is passed as a whole to exact comparison.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    recall: float = 0.999
    signature_length: int = 128
    small_bucket: int = 64
    max_depth: int = 4

    def __post_init__(self):
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError("threshold must lie in (0, 1], and recall in (0, 1)")
        if self.min_agreement == 0:
            raise ValueError("the signature is too short for this threshold and recall")

    @cached_property
    def _agreement_odds(self) -> list[float]:
        """Binomial probabilities that a pair at the threshold has 0, 1, 2, ... matching tokens."""
        n, p = self.signature_length, self.threshold
        return [math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)]

    @cached_property
    def min_agreement(self) -> int:
        """Minimum number of matching sketch tokens for a pair to qualify for exact comparison."""
        max_miss_rate = (1 - self.recall) * _SKETCH_FALSE_NEGATIVE_SHARE
        return sum(
            miss_rate <= max_miss_rate for miss_rate in accumulate(self._agreement_odds)
        )

    def recall_after(self, num_runs: int) -> float:
        """Return the recall for pairs at the threshold, assuming all buckets reach full depth."""
        return sum(
            prob
            * (
                1
                - (1 - (matches / self.signature_length) ** self.max_depth) ** num_runs
            )
            for matches, prob in enumerate(self._agreement_odds)
            if matches >= self.min_agreement
        )

    @cached_property
    def runs(self) -> int:
        return next(
            num_runs
            for num_runs in count(1)
            if self.recall_after(num_runs) >= self.recall
        )


def with_signatures(texts: DataFrame, settings: JoinSettings) -> DataFrame:
    """Replace ``text`` with its MinHash ``signature`` and ``sketch``.

    Each text must contain at least one word. The sketch has one byte per signature token.
    """
    shingle_size = settings.shingle_words
    length = settings.signature_length

    def compute_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for shard in split_batches(batches):
            tokens = minhash_signatures(
                *shingle_hashes(shard["text"], shingle_size), length
            ).ravel()
            offsets = np.arange(len(shard) + 1) * length
            sketches = to_binary_array(
                mix64(tokens.astype(np.uint64)).astype(np.uint8), offsets
            )
            result = shard.append_column(
                "signature", to_list_array(tokens.view(np.int32), offsets)
            )
            yield result.append_column("sketch", sketches).drop_columns("text")

    passthrough_ddl = texts.drop("text").schema.toDDL()
    return texts.mapInArrow(
        compute_signatures, f"{passthrough_ddl}, signature array<int>, sketch binary"
    )


def find_candidate_edges(signatures: DataFrame, settings: JoinSettings) -> DataFrame:
    """Return (``doc_id``, ``other``) edges that connect all candidate near-duplicates.

    The edges span each bucket's connected components rather than listing every candidate pair.
    """
    members = _compute_bucket_paths(signatures, settings)
    small_buckets = []
    for depth in range(settings.max_depth):
        members = members.withColumnRenamed(f"bucket_{depth}", "bucket")
        bucket_sizes = members.groupBy("bucket").agg(F.count("*").alias("size"))
        # AQE can split a skewed key when joining to a materialized table, but not an aggregation.
        shared_buckets = materialize(bucket_sizes.filter(F.col("size") > 1))
        bucketed = materialize(
            members.join(shared_buckets.hint("shuffle_hash"), "bucket")
        )
        is_small = F.col("size") <= settings.small_bucket
        small_buckets.append(bucketed.filter(is_small).select("bucket", "doc_id"))
        large_buckets = bucketed.filter(~is_small)
        if large_buckets.isEmpty():
            return _compare_sketches(
                reduce(DataFrame.union, small_buckets), signatures, settings
            )
        members = large_buckets.drop("bucket", "size")

    representatives = materialize(
        large_buckets.groupBy("bucket").agg(F.min("doc_id").alias("other"))
    )
    star_edges = large_buckets.join(representatives, "bucket").select("doc_id", "other")
    return star_edges.union(
        _compare_sketches(reduce(DataFrame.union, small_buckets), signatures, settings)
    )


def _compute_bucket_paths(signatures: DataFrame, settings: JoinSettings) -> DataFrame:
    """Compute the bucket at each depth (``bucket_0``, ``bucket_1``, ...) per document and run."""
    runs = F.explode(F.sequence(F.lit(1), F.lit(settings.runs))).alias("run")
    paths = signatures.select("doc_id", "signature", runs)
    bucket = F.xxhash64("run")
    for depth in range(settings.max_depth):
        token = F.col("signature")[F.pmod(bucket, F.lit(settings.signature_length))]
        paths = paths.withColumn(f"bucket_{depth}", F.xxhash64(bucket, token))
        bucket = F.col(f"bucket_{depth}")
    return paths.drop("signature", "run")


def _compare_sketches(
    members: DataFrame, signatures: DataFrame, settings: JoinSettings
) -> DataFrame:
    """Compare sketches pairwise within each small bucket and return candidate edges."""
    length = settings.signature_length
    min_agreement = settings.min_agreement

    def compare_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in split_batches(batches, "members", limit=1 << 16):
            doc_ids, sketches = shard["members"].flatten().flatten()
            sketches = flatten_text_bytes(sketches)[0].reshape(-1, length)
            bucket_ids = np.append(shard["members"].value_parent_indices(), -1)
            left, pairs = np.arange(len(doc_ids)), []
            while len(left):
                shift = len(pairs) + 1
                left = left[bucket_ids[left] == bucket_ids[left + shift]]
                matched = left[
                    (sketches[left] == sketches[left + shift]).sum(axis=1)
                    >= min_agreement
                ]
                pairs.append([matched, matched + shift])
            edges = find_connected_components(*doc_ids.to_numpy()[np.hstack(pairs)])
            yield pa.record_batch(list(edges), ["doc_id", "other"])

    return (
        members.join(signatures.select("doc_id", "sketch"), "doc_id")
        .repartition("bucket")
        .groupBy("bucket")
        .agg(F.collect_list(F.struct("doc_id", "sketch")).alias("members"))
        .mapInArrow(compare_pairs, "doc_id long, other long")
    )
