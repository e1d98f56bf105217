"""Classify most members of a very large candidate cluster without pairwise comparison.

Two kinds of cluster are common, and each has an exact rule that runs in linear time:

* Near-duplicates of one text. Jaccard distance is a metric, so all sets within half the maximum
  distance of a common centre match each other. These are labelled ``core``.
* Different texts sharing a template. A set whose fraction of unique shingles already exceeds the
  maximum distance cannot match any other set. It is labelled ``loner``.

Both rules hold for any centre. The centre is chosen by majority vote over a small sample of texts
and affects only how many members are classified.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickbars.llm.arrays import split_batches
from tickbars.llm.chosen_path import JoinSettings
from tickbars.llm.shingles import shingle_hashes
from tickbars.plans.joins import lookup_join
from tickbars.workspace import materialize

_CENTRE_SAMPLE_SIZE = 9

# Sets on the core boundary fall back to pairwise comparison.
_ROUNDING_TOLERANCE = 1e-9


def classify_cluster_members(members: DataFrame, settings: JoinSettings) -> DataFrame:
    """Return ``doc_id`` and ``role`` for documents classified as ``core`` or ``loner``.

    ``members`` must contain the ``doc_id``, ``neighbourhood`` and ``text`` of every cluster member.
    """
    shingle_stats = materialize(_compare_to_centres(members, settings.shingle_words))
    size = F.col("size")
    intersection_size = F.col("size") - F.size("extras")
    similarity = intersection_size / (F.col("centre_size") + F.size("extras"))
    core_docs = shingle_stats.filter(
        similarity > (1 + settings.threshold) / 2 + _ROUNDING_TOLERANCE
    )

    isolated_docs = (
        shingle_stats.select(
            "doc_id", "neighbourhood", "size", F.explode("extras").alias("shingle")
        )
        .groupBy("neighbourhood", "shingle")
        .agg(
            F.count("*").alias("owners"),
            *(F.min(c).alias(c) for c in ("doc_id", "size"))
        )
        .filter(F.col("owners") == 1)
        .groupBy("doc_id", "size")
        .agg(F.count("*").alias("private"))
        .filter((size - F.col("private")) / size < settings.threshold)
    )
    return core_docs.select("doc_id", F.lit("core").alias("role")).union(
        isolated_docs.select("doc_id", F.lit("loner"))
    )


def _compare_to_centres(members: DataFrame, shingle_words: int) -> DataFrame:
    """Return each set's ``size``, ``centre_size`` and ``extras`` (shingles not in the centre)."""
    hash_list_type = pa.list_(pa.int64())

    def to_shingle_sets(texts: pa.Array) -> list[np.ndarray]:
        hashes, offsets = shingle_hashes(texts, shingle_words)
        return [
            np.unique(row) for row in np.split(hashes.view(np.int64), offsets[1:-1])
        ]

    def find_majority_shingles(texts: pa.Array) -> np.ndarray:
        shingles, doc_counts = np.unique(
            np.concatenate(to_shingle_sets(texts)), return_counts=True
        )
        return shingles[2 * doc_counts > len(texts)]

    def compute_centres(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            centres = pa.array(
                [find_majority_shingles(texts.values) for texts in batch["texts"]],
                hash_list_type,
            )
            yield batch.set_column(1, "centre", centres)

    def compute_shingle_stats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for shard in split_batches(batches):
            shingle_sets = to_shingle_sets(shard["text"])
            extras = [
                s[~np.isin(s, c.values.to_numpy())]
                for s, c in zip(shingle_sets, shard["centre"])
            ]
            yield (
                shard.select(["doc_id", "neighbourhood"])
                .append_column("size", pa.array(map(len, shingle_sets), pa.int32()))
                .append_column("centre_size", shard["centre"].value_lengths())
                .append_column("extras", pa.array(extras, hash_list_type))
            )

    sample_rank = F.row_number().over(
        Window.partitionBy("neighbourhood").orderBy(F.xxhash64("doc_id"))
    )
    centres = (
        members.withColumn("draw", sample_rank)
        .filter(F.col("draw") <= _CENTRE_SAMPLE_SIZE)
        .groupBy("neighbourhood")
        .agg(F.collect_list("text").alias("texts"))
        .mapInArrow(compute_centres, "neighbourhood long, centre array<long>")
    )
    return lookup_join(
        members, materialize(centres), ["neighbourhood"], spread="doc_id"
    ).mapInArrow(
        compute_shingle_stats,
        "doc_id long, neighbourhood long, size int, centre_size int, extras array<long>",
    )
