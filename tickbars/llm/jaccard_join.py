"""Join documents on the Jaccard similarity of their word n-grams and cluster near duplicates.

Exact duplicates are first collapsed into one weighted text. The chosen-path join groups candidate
matches into connected components (*neighbourhoods*). After ``crowds`` prunes comparisons in the
large components, each component is verified exactly in block pairs of bounded size. A block pair
returns counts and spanning edges, so no step produces a row for every pair of texts.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickbars.llm.chosen_path import JoinSettings, find_candidate_edges, with_signatures
from tickbars.llm.columns import WORD_PATTERN, fingerprint
from tickbars.llm.corpus import select_document_texts, deduplicate_by_key
from tickbars.llm.crowds import classify_cluster_members
from tickbars.llm.shingles import (
    compute_jaccard_matrix,
    shingle_hashes,
    find_connected_components,
)
from tickbars.plans.components import component_roots
from tickbars.session import get_shuffle_partitions
from tickbars.workspace import materialize

# Target block size in texts and bytes. Neighbourhoods are split into blocks, compared pairwise.
_BLOCK_TEXTS = 1024
_BLOCK_BYTES = 4 << 20


def jaccard_join(
    documents: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Cluster similar documents, returning ``doc_id``, ``class_id`` and ``n_links`` for each.

    Two documents are linked if the Jaccard similarity of their shingles reaches the threshold.
    Every link is verified on the full shingle sets. ``n_links`` counts the linked documents,
    including exact duplicates, and ``class_id`` is the smallest ``doc_id`` in the connected
    component.

    Words are split on ASCII whitespace and are not normalized. A text with fewer words than the
    shingle size forms one shingle. Null texts and texts without words have no links. Other columns
    are ignored, and ids are handled as in ``corpus.deduplicate_by_key``.
    """
    texts = select_document_texts(documents)
    fingerprinted = texts.filter(F.col("text").rlike(WORD_PATTERN)).withColumns(
        {"content": fingerprint("text"), "n_bytes": F.octet_length("text")}
    )
    signatures = materialize(with_signatures(fingerprinted, settings))
    unique_docs = materialize(
        signatures.groupBy("content", "n_bytes").agg(
            F.min("doc_id").alias("doc_id"), F.count("*").alias("copies")
        )
    )
    unique_signatures = signatures.join(unique_docs, "doc_id", "left_semi")

    neighbourhoods = _assign_neighbourhoods(
        materialize(find_candidate_edges(unique_signatures, settings))
    )
    candidates = neighbourhoods.join(unique_docs.drop("content"), "doc_id")
    members = materialize(texts.join(candidates.hint("shuffle_hash"), "doc_id"))
    verified_edges = materialize(_compute_exact_edges(members, settings))
    components = component_roots(verified_edges, "doc_id", "other").withColumnRenamed(
        "node", "doc_id"
    )
    degrees = verified_edges.groupBy("doc_id").agg(F.sum("n_links").alias("n_links"))

    per_text = unique_docs.join(components, "doc_id", "left").join(
        degrees, "doc_id", "left"
    )
    cluster_assignments = per_text.select(
        "content",
        F.coalesce("root", "doc_id").alias("class_id"),
        (F.col("copies") - 1 + F.coalesce("n_links", F.lit(0))).alias("n_links"),
    )
    linked_texts = materialize(cluster_assignments.filter(F.col("n_links") > 0))
    per_document = signatures.select("doc_id", "content").join(linked_texts, "content")
    return texts.join(per_document, "doc_id", "left").select(
        "doc_id",
        F.coalesce("class_id", "doc_id").alias("class_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
    )


def drop_near_duplicates(
    documents: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each ``jaccard_join`` cluster, unchanged."""
    documents = deduplicate_by_key(documents)
    duplicates = jaccard_join(documents, settings).filter(
        F.col("class_id") != F.col("doc_id")
    )
    return documents.join(
        materialize(duplicates.select("doc_id")), "doc_id", "left_anti"
    )


def _assign_neighbourhoods(links: DataFrame) -> DataFrame:
    """Map each linked ``doc_id`` to its ``neighbourhood``, the root of its connected component."""
    members = component_roots(links, "doc_id", "other")
    roots = members.select(F.col("root").alias("node"), "root").distinct()
    return members.unionByName(roots).toDF("doc_id", "neighbourhood")


def _compute_exact_edges(members: DataFrame, settings: JoinSettings) -> DataFrame:
    """Return verified (``doc_id``, ``other``) edges whose ``n_links`` sum to each text's degree."""
    block_counts = members.groupBy("neighbourhood").agg(
        _count_blocks(F.lit(True)).alias("n_blocks")
    )
    large_neighbourhoods = materialize(block_counts.filter(F.col("n_blocks") > 1))
    roles = classify_cluster_members(
        members.join(large_neighbourhoods, "neighbourhood", "left_semi"), settings
    )
    classified = members.join(materialize(roles), "doc_id", "left").fillna(
        {"role": "open"}
    )

    core_members = classified.filter(F.col("role") == "core")
    core_totals = core_members.groupBy("neighbourhood").agg(
        F.min("doc_id").alias("other"), F.sum("copies").alias("total")
    )
    core_edges = core_members.join(materialize(core_totals), "neighbourhood").select(
        "doc_id", "other", (F.col("total") - F.col("copies")).alias("n_links")
    )
    return core_edges.union(
        _compare_block_pairs(
            _build_block_pairs(classified.filter(F.col("role") != "loner")), settings
        )
    )


def _count_blocks(condition: Column) -> Column:
    """Count the blocks needed for the texts in a group that satisfy ``condition``."""
    n_texts = F.count_if(condition)
    n_bytes = F.sum(F.when(condition, F.col("n_bytes")))
    fractional_blocks = F.greatest(n_texts / _BLOCK_TEXTS, n_bytes / _BLOCK_BYTES)
    return F.least(F.ceil(fractional_blocks), n_texts).cast("int")


def _build_block_pairs(members: DataFrame) -> DataFrame:
    """Return one row per pair of blocks to compare, with the texts of both.

    ``open`` texts go into non-negative blocks, which are paired with themselves and all others.
    ``core`` texts go into negative blocks, which are paired only with ``open`` blocks.
    """
    is_core = F.col("role") == "core"
    n_open = F.col("n_open")
    n_core = F.col("n_core")
    block_counts = members.groupBy("neighbourhood").agg(
        _count_blocks(~is_core).alias("n_open"), _count_blocks(is_core).alias("n_core")
    )
    id_hash = F.hash("doc_id")
    block = F.when(is_core, -1 - F.pmod(id_hash, n_core)).otherwise(
        F.pmod(id_hash, n_open)
    )
    paired_blocks = F.sequence(F.when(is_core, 0).otherwise(-n_core), n_open - 1)
    pair_keys = ["neighbourhood", "low", "high"]
    return (
        members.join(materialize(block_counts.filter(n_open > 0)), "neighbourhood")
        .withColumn("block", block)
        .withColumn("facing", F.explode(paired_blocks))
        .withColumns(
            {"low": F.least("block", "facing"), "high": F.greatest("block", "facing")}
        )
        .repartition(get_shuffle_partitions(members.sparkSession), *pair_keys)
        .groupBy(*pair_keys)
        .agg(
            F.collect_list(F.struct("block", "doc_id", "copies", "text")).alias(
                "members"
            )
        )
    )


def _compare_block_pairs(block_pairs: DataFrame, settings: JoinSettings) -> DataFrame:
    """Return each linked text's link count and smallest connected id (``other``) per block pair."""
    shingle_size = settings.shingle_words
    threshold = settings.threshold

    def compare_blocks(low: int, high: int, members: pa.StructArray) -> np.ndarray:
        *numeric_columns, texts = members.sort(by="block").flatten()
        blocks, doc_ids, copies = (column.to_numpy() for column in numeric_columns)
        left = slice(0, np.searchsorted(blocks, low, "right"))
        right = left if low == high else slice(left.stop, len(blocks))
        adjacency = (
            compute_jaccard_matrix(*shingle_hashes(texts, shingle_size), left, right)
            >= threshold
        )
        edges = np.stack(
            np.nonzero(np.triu(adjacency, 1) if low == high else adjacency)
        )
        edges[1] += right.start
        n_links = np.zeros_like(copies)
        np.add.at(n_links, edges.ravel(), copies[edges[::-1].ravel()])
        ids, roots = find_connected_components(*doc_ids[edges])
        n_links_by_id = n_links[np.argsort(doc_ids)]
        return np.stack([ids, roots, n_links_by_id[n_links_by_id > 0]])

    def compare_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            rows = zip(
                batch["low"].to_pylist(), batch["high"].to_pylist(), batch["members"]
            )
            results = np.hstack(
                [
                    compare_blocks(low, high, members.values)
                    for low, high, members in rows
                ]
            )
            yield pa.record_batch(list(results), ["doc_id", "other", "n_links"])

    return block_pairs.mapInArrow(
        compare_partition, "doc_id long, other long, n_links long"
    )
