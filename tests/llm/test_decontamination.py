import hashlib
import random
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.support import BENCHMARK_SCHEMA, deduplicate_rows, make_documents_df
from tests.support import assert_rows_equal, frame, records, rows
from tickbars.llm import decontamination, queries
from tickbars.llm.decontamination import (
    benchmark_overlap,
    drop_contaminated,
    find_longest_matches,
)
from tickbars.llm.suffix_array import SuffixArray


def split(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def reference_benchmark_overlap(
    texts: dict[int, str], items: list[dict]
) -> list[tuple]:
    ngram_index = {}
    for item in items:
        tokens = split(item["text"])
        for start in range(max(len(tokens) - 9, bool(tokens))):
            ngram_index.setdefault(tuple(tokens[start : start + 10]), set()).add(
                item["item_id"]
            )
    results = []
    for doc_id, text in texts.items():
        tokens = split(text)
        matched_positions = set()
        item_ids = set()
        for ngram_size in set(map(len, ngram_index)):
            for start in range(len(tokens) - ngram_size + 1):
                if (ngram := tuple(tokens[start : start + ngram_size])) in ngram_index:
                    matched_positions.update(range(start, start + ngram_size))
                    item_ids |= ngram_index[ngram] - {None}
        digest = hashlib.sha256(
            ",".join(sorted(map(str, item_ids))).encode()
        ).hexdigest()
        results.append(
            (
                doc_id,
                len(tokens),
                len(matched_positions),
                len(item_ids),
                digest,
                bool(matched_positions),
            )
        )
    return results


@given(st.lists(st.sampled_from([0, 1, 1, 1, 1, 1, 1, 2, 2, 3]), max_size=200))
def test_suffixes_are_sorted_up_to_sentinel(token_ids):
    token_ids = [*token_ids, *token_ids, 0]
    order = SuffixArray(np.array(token_ids, np.int32)).order
    suffixes = [token_ids[offset : token_ids.index(0, offset)] for offset in order]
    assert suffixes == sorted(suffixes)
    assert sorted(order) == [
        offset for offset, token_id in enumerate(token_ids) if token_id
    ]


def test_matches_reference_ngram_lookup(spark, corpus):
    result = queries.benchmark_contamination(spark, corpus.folder)
    assert_rows_equal(
        result.select(result.columns[:6]),
        reference_benchmark_overlap(corpus.texts, corpus.items),
    )


def test_result_is_independent_of_benchmark_block_size(spark, awkward, monkeypatch):
    expected = rows(queries.benchmark_contamination(spark, awkward.folder))
    monkeypatch.setattr(decontamination, "BLOCK_CHARS", 1000)
    assert_rows_equal(queries.benchmark_contamination(spark, awkward.folder), expected)


def test_longest_matches_and_offsets_match_brute_force(spark):
    rng = random.Random(1)
    texts, items = (
        [rng.choices("abc", k=n) for n in range(0, 40, step)] for step in (2, 5)
    )
    matches = [
        (item_id, item_offset, length, doc_id, doc_offset)
        for item_id, item in enumerate(items)
        for item_offset in range(len(item))
        for doc_id, text in enumerate(texts)
        for doc_offset in range(len(text))
        for length in range(1, min(len(item) - item_offset, len(text) - doc_offset) + 1)
        if item[item_offset : item_offset + length]
        == text[doc_offset : doc_offset + length]
    ]
    matches.sort(key=lambda match: (match[2], -match[3], -match[4]))
    documents_df = make_documents_df(spark, list(map(" ".join, texts))).repartition(3)
    benchmark_rows = [
        {"item_id": i, "text": "-".join(item)} for i, item in enumerate(items)
    ]
    benchmark_df = frame(spark, benchmark_rows, BENCHMARK_SCHEMA)

    longest_by_suffix = {match[:2]: (str(match[0]), *match[1:]) for match in matches}
    assert_rows_equal(
        find_longest_matches(documents_df, benchmark_df),
        list(longest_by_suffix.values()),
    )
    longest_by_doc = {0: (0, 0, None)} | {m[3]: (m[3], m[2], m[4]) for m in matches}
    overlap_df = benchmark_overlap(documents_df, benchmark_df)
    assert_rows_equal(
        overlap_df["doc_id", "longest_match", "longest_match_at"],
        list(longest_by_doc.values()),
    )


@pytest.mark.parametrize("n_items", [0, 100])
def test_drops_only_contaminated_documents(spark, awkward, n_items):
    items = awkward.items[:n_items]
    rows_with_overlap = zip(
        deduplicate_rows(awkward.rows),
        reference_benchmark_overlap(awkward.texts, items),
    )
    clean_df = drop_contaminated(awkward.frame, frame(spark, items, BENCHMARK_SCHEMA))
    assert records(clean_df.orderBy("doc_id")) == [
        row for row, overlap in rows_with_overlap if not overlap[-1]
    ]
    assert find_longest_matches(
        awkward.frame, frame(spark, items, BENCHMARK_SCHEMA)
    ).isEmpty() == (not items)
