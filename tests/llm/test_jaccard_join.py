import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    deduplicate_rows,
    make_documents_df,
    generate_text,
    mutate_words,
    words,
)
from tests.support import assert_rows_equal, records
from tickbars.llm import jaccard_join as module
from tickbars.llm import queries
from tickbars.llm.chosen_path import JoinSettings
from tickbars.llm.crowds import classify_cluster_members
from tickbars.llm.jaccard_join import drop_near_duplicates, jaccard_join
from tickbars.llm.shingles import minhash_signatures, shingle_hashes


def reference_jaccard_join(texts: dict[int, str]) -> list[tuple]:
    shingles = {}
    for doc_id, text in texts.items():
        if tokens := text.encode().split():
            shingles[doc_id] = {
                tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, 1))
            }
    cluster_ids, degrees = {doc_id: doc_id for doc_id in texts}, dict.fromkeys(texts, 0)
    for a, b in combinations(shingles, 2):
        n_shared = len(shingles[a] & shingles[b])
        if 5 * n_shared >= 4 * (len(shingles[a]) + len(shingles[b]) - n_shared):
            degrees[a], degrees[b] = degrees[a] + 1, degrees[b] + 1
            min_id, max_id = sorted((cluster_ids[a], cluster_ids[b]))
            if min_id < max_id:
                cluster_ids = {
                    key: min_id if label == max_id else label
                    for key, label in cluster_ids.items()
                }
    return [(doc_id, cluster_ids[doc_id], degrees[doc_id]) for doc_id in texts]


def test_matches_all_pairs_reference(spark, corpus):
    assert_rows_equal(
        queries.near_duplicate_classes(spark, corpus.folder),
        reference_jaccard_join(corpus.texts),
    )


def test_dense_clusters_and_chains_keep_all_edges_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(module, "_BLOCK_TEXTS", 40)
    rng = random.Random(0)
    original = generate_text(rng, 250)
    template = generate_text(rng, 90)
    chain = [generate_text(rng, 200)]
    while len(chain) < 30:
        chain.append(mutate_words(rng, chain[-1], 3))
    texts = [
        *(mutate_words(rng, original, rng.randint(0, 6)) for _ in range(200)),
        *(f"{template} {generate_text(rng, rng.randint(5, 40))}" for _ in range(100)),
        *chain,
    ]
    rng.shuffle(texts)
    result = jaccard_join(make_documents_df(spark, texts), JoinSettings(small_bucket=8))
    assert_rows_equal(result, reference_jaccard_join(dict(enumerate(texts))))


def test_classifies_near_duplicates_and_templated_texts_without_pairwise_comparison(
    spark,
):
    rng = random.Random(3)
    original = generate_text(rng, 300)
    template = generate_text(rng, 100)
    texts = [mutate_words(rng, original, 2) for _ in range(200)]
    texts += [f"{template} {generate_text(rng, 50)}" for _ in range(200)]
    clusters_df = make_documents_df(spark, texts).selectExpr(
        "doc_id", "doc_id div 200 neighbourhood", "text"
    )
    expected = enumerate(["core"] * 200 + ["loner"] * 200)
    assert_rows_equal(
        classify_cluster_members(clusters_df, JoinSettings()), list(expected)
    )


def test_meets_recall_at_threshold_with_no_false_positives(spark):
    rng, texts = random.Random(1), []
    for prefix_length in [44, 43] * 1000:
        # Sharing 40 of 50 shingles gives a Jaccard similarity of exactly 0.8.
        tokens = words(rng, 54)
        texts += [" ".join(tokens), " ".join(tokens[:prefix_length])]
    result = jaccard_join(make_documents_df(spark, texts)).orderBy("doc_id")
    degrees = [row["n_links"] for row in records(result)]
    assert sum(degrees[0::4]) >= 997 and not any(degrees[2::4])


def test_higher_recall_requires_more_runs():
    settings = [JoinSettings(recall=recall) for recall in (0.9, 0.99, 0.9999)]
    assert settings[0].runs < settings[1].runs < settings[2].runs
    assert all(
        s.recall_after(s.runs - 1) < s.recall <= s.recall_after(s.runs)
        for s in settings
    )
    with pytest.raises(ValueError, match="recall"):
        JoinSettings(recall=1)


def test_minhash_signatures_approximate_jaccard_similarity():
    tokens = words(random.Random(2), 504)
    texts = pa.array([" ".join(tokens), " ".join(tokens[:304])])
    full_signature, prefix_signature = minhash_signatures(
        *shingle_hashes(texts, 5), 4000
    )
    assert np.mean(full_signature == prefix_signature) == pytest.approx(0.6, abs=0.03)


def test_keeps_first_document_per_cluster_unchanged(awkward):
    rows_with_cluster = zip(
        deduplicate_rows(awkward.rows), reference_jaccard_join(awkward.texts)
    )
    expected = [
        row
        for row, (doc_id, cluster_id, _) in rows_with_cluster
        if doc_id == cluster_id
    ]
    assert records(drop_near_duplicates(awkward.frame).orderBy("doc_id")) == expected
