import hashlib
import random

import pytest

from tests.llm.support import make_documents_df, words
from tests.support import assert_rows_equal
from tickbars.llm import queries
from tickbars.llm.substring_dedup import DifferenceCover, remove_repeated_passages


def reference_substring_dedup(texts: dict[int, str], window: int = 20) -> list[tuple]:
    seen, results = set(), []
    for doc_id, text in texts.items():
        tokens, removed_positions = text.encode().split(), set()
        for start in range(len(tokens) - window + 1):
            if (ngram := tuple(tokens[start : start + window])) in seen:
                removed_positions.update(range(start, start + window))
            seen.add(ngram)
        deduplicated = b" ".join(
            token for n, token in enumerate(tokens) if n not in removed_positions
        )
        results.append(
            (
                doc_id,
                len(tokens),
                len(removed_positions),
                hashlib.sha256(deduplicated).hexdigest(),
            )
        )
    return results


def assert_counts(spark, texts: list[str], window: int = 20, **options) -> None:
    result_df = remove_repeated_passages(
        make_documents_df(spark, texts).repartition(5), window, **options
    )
    expected = [
        row[:3] for row in reference_substring_dedup(dict(enumerate(texts)), window)
    ]
    assert_rows_equal(result_df.select("doc_id", "n_words", "n_removed"), expected)


def test_matches_brute_force_reference(spark, corpus):
    assert_rows_equal(
        queries.deduplicated_passages(spark, corpus.folder),
        reference_substring_dedup(corpus.texts),
    )


def test_removes_window_length_duplicates_at_any_offset_and_keeps_shorter_ones(spark):
    rng, texts = random.Random(0), []
    for first_offset in range(13):
        for second_offset in range(13):
            for length in (19, 20):
                passage = words(rng, length)
                texts += [
                    " ".join(words(rng, n) + passage)
                    for n in (first_offset, second_offset)
                ]
    assert_counts(spark, texts)


@pytest.mark.parametrize("cover", [DifferenceCover(), DifferenceCover(7, (1, 2, 4))])
def test_coincidental_anchor_matches_cause_no_false_positives(spark, cover):
    rng = random.Random(1)
    texts = [" ".join(rng.choices("ab", k=n)) for n in range(120)]
    assert_counts(spark, texts, 14, cover=cover)


def test_preserves_whitespace_and_reports_removed_spans(spark):
    passage = " ".join(words(random.Random(2), 20))
    texts = [passage, f" Title\n\n{passage}\nmiddle\tpart {passage} ", "next"]
    assert_rows_equal(
        remove_repeated_passages(make_documents_df(spark, texts).coalesce(1)),
        [
            (0, 20, 0, passage, [], []),
            (1, 43, 40, " Title\n\nmiddle\tpart ", [1, 23], [21, 43]),
            (2, 1, 0, "next", [], []),
        ],
    )


def test_rejects_settings_that_would_miss_duplicates(awkward):
    with pytest.raises(ValueError, match="no difference cover"):
        DifferenceCover(13, (0, 1, 2, 3))
    with pytest.raises(ValueError, match="period"):
        remove_repeated_passages(awkward.frame, window=12)
