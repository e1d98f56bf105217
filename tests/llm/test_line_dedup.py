import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.llm.support import assert_native_plan, deduplicate_rows, make_documents_df
from tests.support import assert_rows_equal, frame, records
from tickbars.llm import line_dedup, queries, segments
from tickbars.llm.edit_distance import edit_distance
from tickbars.llm.line_dedup import deduplicate_lines, drop_repeated_lines
from tickbars.schemas import STRING, schema


def is_within_edit_distance(a: str, b: str, max_edits: int) -> bool:
    if abs(len(a) - len(b)) > max_edits:
        return False
    first_mismatch = next(
        (i for i, pair in enumerate(zip(a, b)) if pair[0] != pair[1]), None
    )
    if first_mismatch is None:
        return True
    edit_offsets = ((1, 1), (1, 0), (0, 1))
    return any(
        is_within_edit_distance(
            a[first_mismatch + i :], b[first_mismatch + j :], max_edits - 1
        )
        for i, j in edit_offsets
    )


def reference_line_dedup(
    texts: dict[int, str], max_edits: int = 2, min_chars: int = 36
) -> list[tuple]:
    seen_by_length, results = defaultdict(set), []
    for doc_id, text in texts.items():
        retained_lines, counts = [], [0, 0, 0]
        for line in text.split("\n"):
            lengths = range(
                max(len(line) - max_edits, min_chars), len(line) + max_edits + 1
            )
            candidates = (
                other
                for n in lengths
                for other in seen_by_length[n]
                if len(line) >= min_chars
            )
            is_blank = not line.strip(" \t\r\x0b\x0c")
            counts[0] += not is_blank
            if not is_blank and line in seen_by_length[len(line)]:
                counts[1] += 1
            elif not is_blank and any(
                is_within_edit_distance(line, other, max_edits) for other in candidates
            ):
                counts[2] += 1
            else:
                retained_lines.append(line)
            seen_by_length[len(line)].update([] if is_blank else [line])
        results.append((doc_id, "\n".join(retained_lines), *counts))
    return results


def mutate_text(rng: random.Random, text: str, n_edits: int, alphabet: str) -> str:
    for _ in range(n_edits):
        offset = rng.randint(0, len(text))
        n_inserted, n_deleted = rng.choice([(1, 0), (0, 1), (1, 1)])
        text = (
            text[:offset]
            + rng.choice(alphabet) * n_inserted
            + text[offset + n_deleted :]
        )
    return text


@pytest.mark.parametrize("limit", [0, 2, 5])
def test_banded_edit_distance_matches_capped_levenshtein(spark, limit):
    rng = random.Random(limit)
    pairs = [(None, "a"), ("", ""), ("", "ab"), ("a\n", "")]
    for alphabet in ["ab", "abcdefgh", "aé𝔘\n"] * 700:
        text = "".join(rng.choices(alphabet, k=rng.choice([1, 4, 12, 100])))
        pairs.append((text, mutate_text(rng, text, rng.randint(0, 7), alphabet)))
    df = frame(
        spark, [dict(zip("ab", pair)) for pair in pairs], schema(a=STRING, b=STRING)
    )
    expected = F.least(F.levenshtein("a", "b"), F.lit(limit + 1))
    assert_rows_equal(
        df.filter(~edit_distance(df.a, df.b, limit).eqNullSafe(expected)), []
    )


def test_matches_brute_force_reference(spark, corpus):
    result = queries.deduplicated_lines(spark, corpus.folder)
    assert_rows_equal(result, reference_line_dedup(corpus.texts))
    assert_native_plan(result)


@pytest.mark.parametrize("max_edits", [1, 2, 3])
def test_detects_edits_at_any_offset_and_line_length_in_split_buckets(
    spark, monkeypatch, max_edits
):
    monkeypatch.setattr(line_dedup, "_PROBES_PER_TASK", 3)
    rng, lines = random.Random(max_edits), []
    for length in range(14, 290):
        original = "".join(rng.choices("abcdé𝔘", k=length))
        lines += [mutate_text(rng, original, rng.randint(0, 3), "ab") for _ in range(6)]
    rng.shuffle(lines)
    texts = ["\n".join(lines[i::40]) for i in range(40)]
    expected = reference_line_dedup(dict(enumerate(texts)), max_edits, 16)
    assert sum(row[-1] for row in expected) > 200
    assert_rows_equal(
        deduplicate_lines(make_documents_df(spark, texts), max_edits, 16), expected
    )


def test_splits_skewed_buckets_without_missing_duplicates(spark, monkeypatch):
    monkeypatch.setattr(segments, "_CROWD", 20)
    rng, lines = random.Random(0), []
    templates = [
        "posted in the forum of the month by {} on Monday",
        "{0} has the same middle {0}",
    ]
    for length in [*range(40)] * 4:
        filler = "".join(rng.choices("abcdé", k=length))
        variants = (mutate_text(rng, filler, rng.randint(0, 3), "ab") for _ in range(3))
        lines += [
            template.format(variant) for variant in variants for template in templates
        ]
    lines += [mutate_text(rng, lines[200], rng.randint(1, 4), "xy") for _ in range(150)]
    rng.shuffle(lines)
    texts = ["\n".join(lines[i::40]) for i in range(40)]
    assert_rows_equal(
        deduplicate_lines(make_documents_df(spark, texts)),
        reference_line_dedup(dict(enumerate(texts))),
    )


def test_templated_lines_share_no_bucket_after_stripping_common_prefix(spark):
    line = F.concat(
        F.lit("a very long opening that all lines share " * 3), F.md5(F.bin("id"))
    )
    lines_df = spark.range(5000).select("id", F.lit(0), F.lit(0), line)
    probes_df = segments.with_probes(
        lines_df.toDF("doc_id", "line_no", "parity", "line"), 2
    )
    assert segments.split_skewed_buckets(
        segments.find_shared_probes(probes_df)[1], 2
    ).isEmpty()


def test_preserves_other_columns_and_drops_fully_duplicated_documents(awkward):
    rows_with_reference = zip(
        deduplicate_rows(awkward.rows), reference_line_dedup(awkward.texts)
    )
    expected = [
        {**row, "text": text, "n_chars": len(text)}
        for row, (_, text, n_lines, *removed_counts) in rows_with_reference
        if not n_lines or sum(removed_counts) < n_lines
    ]
    result = drop_repeated_lines(awkward.frame)
    assert result.dtypes == awkward.frame.dtypes
    assert records(result.orderBy("doc_id")) == expected


def test_rejects_min_chars_too_small_for_max_edits(awkward):
    with pytest.raises(ValueError, match="min_chars"):
        deduplicate_lines(awkward.frame, max_edits=3, min_chars=15)
