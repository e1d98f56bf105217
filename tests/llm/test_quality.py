import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    DOCUMENT_SCHEMA,
    assert_native_plan,
    deduplicate_rows,
    make_document,
    generate_text,
    words,
)
from tests.support import assert_rows_equal, frame, records
from tickbars.llm import queries
from tickbars.llm.quality import drop_low_quality_documents, evaluate_quality
from tickbars.llm.robust_distance import chi_square_quantile, fit_robust_models


def reference_text_statistics(doc_id: int, text: str) -> tuple:
    tokens = re.findall(r"\S+", text, re.ASCII)
    lines = [line for line in text.split("\n") if re.search(r"\S", line, re.ASCII)]
    ngrams = [tuple(tokens[n : n + 5]) for n in range(len(tokens) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeated = len(
        {
            n + k
            for n, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for k in range(5)
        }
    )
    return (
        doc_id,
        len(tokens),
        sum(map(len, tokens)),
        len(re.findall("[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        n_repeated,
        len(tokens) < 10 or 100 * n_repeated > 20 * len(tokens),
    )


def test_statistics_and_base_rules_match_reference(spark, corpus):
    result_df = queries.quality_verdicts(spark, corpus.folder)
    verdicts = records(result_df)
    expected = [reference_text_statistics(*item) for item in corpus.texts.items()]
    assert_rows_equal([tuple(row.values())[:7] for row in verdicts], expected)
    assert all(row["kept"] is False for row in verdicts if row["base_failed"])
    assert_native_plan(result_df)


def test_verdicts_agree_with_held_out_labels(spark, data_dir):
    labels_df = spark.read.parquet(f"{data_dir}/labels.parquet")
    verdicts_df = queries.quality_verdicts(spark, data_dir).filter("NOT base_failed")
    confusion_matrix = Counter(
        (row["quality"], row["kept"])
        for row in records(verdicts_df.join(labels_df, "doc_id"))
    )
    assert confusion_matrix[1, False] <= 0.005 * confusion_matrix[1, True]
    assert (
        confusion_matrix[0, True] <= 0.1 * confusion_matrix[0, False]
        and confusion_matrix[0, False] > 10
    )


def test_outliers_are_detected_per_source(spark):
    rng = random.Random(0)

    def generate_table_text() -> str:
        return " | ".join(words(rng, 100))

    # Synthetic low-quality text: tables make up a third of one source and nearly all of another.
    cases = [
        *[(generate_text(rng, 150), "en", "web", True) for _ in range(120)],
        *[(generate_table_text(), "en", "web", False) for _ in range(55)],
        *[(generate_table_text(), "en", None, True) for _ in range(22)],
        (generate_text(rng, 150), "en", None, False),
        (generate_text(rng, 150).upper(), "en", "too small a source", False),
        (generate_text(rng, 12), "en", "too small a source", True),
        (generate_table_text(), "too small a language", "web", True),
    ]
    rows = [make_document(n, *case[:3]) for n, case in enumerate(cases)]
    verdicts = records(
        evaluate_quality(frame(spark, rows, DOCUMENT_SCHEMA)).orderBy("doc_id")
    )
    assert [row["kept"] for row in verdicts] == [case[3] for case in cases]
    assert verdicts[-1]["distance"] is None


def test_fit_is_robust_to_clustered_outliers_and_independent_of_partitioning(spark):
    rng = np.random.default_rng(0)
    covariance = np.array([[1, 0.8, 0], [0.8, 1, 0], [0, 0, 4]])
    inliers = rng.multivariate_normal([1, 2, 3], covariance, 8000)
    outliers = rng.normal([6, -3, 3], 1, (2000, 3))
    scopes = ["clean"] * 8000 + ["mixed"] * 10_000 + ["tiny"]
    points = pa.table(
        {"scope": scopes, "point": [*inliers, *inliers, *outliers, inliers[0]]}
    )

    def fit(num_partitions: int) -> list[dict]:
        points_df = spark.createDataFrame(points).repartition(num_partitions)
        return records(
            fit_robust_models(points_df, [0.01] * 3, 0.6, 20).orderBy("scope")
        )

    models = fit(1)
    assert [model["scope"] for model in models] == ["clean", "mixed"]
    for model, repartitioned_model, inflation in zip(models, fit(7), (1, 1.25)):
        estimated_covariance = np.linalg.inv(np.reshape(model["precision"], (3, 3)))
        assert model["centre"] == pytest.approx([1, 2, 3], abs=0.15)
        assert estimated_covariance / inflation == pytest.approx(
            covariance, rel=0.2, abs=0.2
        )
        assert model["log_det"] == pytest.approx(
            np.linalg.slogdet(estimated_covariance)[1]
        )
        assert model["precision"] == pytest.approx(repartitioned_model["precision"])


def test_chi_square_quantiles_match_published_tables():
    assert chi_square_quantile(0.975, 6) == pytest.approx(14.449, abs=1e-3)
    assert chi_square_quantile(0.999, 3) == pytest.approx(16.266, abs=1e-3)


def test_retained_documents_are_unchanged(awkward):
    retained_rows = records(drop_low_quality_documents(awkward.frame).orderBy("doc_id"))
    valid_rows = [
        r
        for r in deduplicate_rows(awkward.rows)
        if not reference_text_statistics(0, r["text"] or "")[-1]
    ]
    assert [row for row in valid_rows if row in retained_rows] == retained_rows
    assert all(
        "<|endoftext|>" in row["text"] for row in valid_rows if row not in retained_rows
    )
