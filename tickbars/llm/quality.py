"""Filter out documents that are too short, too repetitive, or outliers for their source.

Two fixed rules are applied first. Each remaining document is represented as a feature vector of
text statistics and compared with a robust model of its language and source, so thresholds need no
per-source tuning. Only DataFrame functions are used, and scoring does not shuffle document text.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickbars.llm.columns import WORD_PATTERN, let
from tickbars.llm.corpus import select_document_texts, deduplicate_by_key
from tickbars.llm.robust_distance import (
    chi_square_quantile,
    fit_robust_models,
    squared_mahalanobis_distance,
)
from tickbars.plans.joins import lookup_join
from tickbars.workspace import materialize

REPEAT_WINDOW = 5
_SYMBOL_PATTERN = "[#*$%&|<>]+"

# Ratio features as (numerator, denominator, tolerance). The tolerance is the deviation in the
# transformed ratio that is always considered acceptable.
_RATIO_FEATURES = (
    ("n_symbols", "word_chars", 0.04),
    ("n_capitals", "word_chars", 0.08),
    ("n_non_letters", "word_chars", 0.10),
    ("n_dup_lines", "n_lines", 0.25),
    ("n_repeat_words", "n_words", 0.15),
)
_LOG_WORD_LENGTH_TOLERANCE = 0.10


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the fixed rules and settings for the outlier test.

    ``support`` is the fraction of a group used to fit its model; the rest may be outliers.
    ``false_alarms`` is the false positive rate for normally distributed features. A source with
    fewer than ``min_group`` documents in a language falls back to the language-level model.
    Statistics of short texts are noisy, so the covariance is inflated by
    ``1 + noise_words / n_words``.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    support: float = 0.6
    false_alarms: float = 1e-5
    min_group: int = 20
    noise_words: int = 20


def compute_text_statistics(documents: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``lang``, ``source`` and these counts over each document's full text.

    * ``n_words``: words split on ASCII whitespace; ``word_chars``: code points in those words
    * ``n_symbols`` (``#*$%&|<>``), ``n_capitals`` and ``n_non_letters``: characters within words
    * ``n_lines``: lines containing a word; ``n_dup_lines``: duplicates of an earlier line
    * ``n_repeat_words``: words covered by a 5-gram that occurs more than once in the text
    """
    text = F.col("text")
    words = F.col("words")
    lines = F.col("lines")

    def count_matching_chars(pattern: str) -> Column:
        return F.length(F.array_join(F.regexp_extract_all(text, F.lit(pattern), 0), ""))

    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": count_matching_chars(_SYMBOL_PATTERN),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": let(words, _count_repeated_words),
        "n_lines": F.size(lines),
        "n_capitals": count_matching_chars(r"\p{Lu}+"),
        "n_non_letters": count_matching_chars(r"[^\p{L}\s\p{M}]+"),
    }
    split_columns = {
        "words": F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0),
        "lines": F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)),
    }
    return (
        select_document_texts(documents, "lang", "source")
        .withColumns(split_columns)
        .select(
            "doc_id",
            "lang",
            "source",
            *(count.cast("long").alias(name) for name, count in counts.items())
        )
    )


def evaluate_quality(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return ``compute_text_statistics`` output plus ``base_failed``, ``kept`` and ``distance``.

    ``base_failed`` documents violate a fixed rule; they are rejected and excluded from model
    fitting. The rest are kept unless their Mahalanobis ``distance`` exceeds the threshold. If even
    the language has too few documents to fit a model, the distance is null and they are kept.

    Null text is treated as empty, and so is too short. A null language or source forms its own
    group. Other columns are ignored, and ids are handled as in ``corpus.deduplicate_by_key``.
    """
    stats_df = materialize(compute_text_statistics(documents))
    n_words = F.col("n_words")
    lang = F.col("lang")
    source = F.col("source")
    is_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    features_df = stats_df.withColumns(
        {
            "base_failed": (n_words < rules.min_words) | is_repetitive,
            "point": _build_feature_vector(),
        }
    )
    group_keys = {
        "in_source": _null_safe_group_key(lang, source),
        "in_language": _null_safe_group_key(lang),
    }
    points_df = features_df.filter(~F.col("base_failed")).select(
        "point", F.explode(F.array(*group_keys.values())).alias("scope")
    )
    tolerances = [
        _LOG_WORD_LENGTH_TOLERANCE,
        *(tolerance for *_, tolerance in _RATIO_FEATURES),
    ]
    models_df = materialize(
        fit_robust_models(points_df, tolerances, rules.support, rules.min_group)
    )

    for name, group_key in group_keys.items():
        keyed_df = features_df.withColumn("scope", group_key)
        joined_df = lookup_join(
            keyed_df, models_df, ["scope"], spread="doc_id", how="left"
        )
        features_df = joined_df.withColumn(
            name, squared_mahalanobis_distance(len(tolerances))
        ).drop(*models_df.columns)
    inflation_factor = 1 + rules.noise_words / F.greatest(n_words, F.lit(1))
    distance = F.sqrt(F.coalesce(*group_keys) / inflation_factor)
    threshold = chi_square_quantile(1 - rules.false_alarms, len(tolerances)) ** 0.5
    is_accepted = ~F.col("base_failed") & F.coalesce(distance <= threshold, F.lit(True))
    return features_df.select(
        *stats_df.columns,
        "base_failed",
        is_accepted.alias("kept"),
        distance.alias("distance")
    )


def drop_low_quality_documents(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the documents that pass ``evaluate_quality``, with all columns unchanged."""
    documents = deduplicate_by_key(documents)
    rejected_df = (
        evaluate_quality(documents, rules).filter(~F.col("kept")).select("doc_id")
    )
    return documents.join(materialize(rejected_df), "doc_id", "left_anti")


def _null_safe_group_key(*columns: Column) -> Column:
    """Hash columns into a group key that distinguishes null from every other value."""
    return F.xxhash64(
        F.to_json(F.array(*(column.cast("string") for column in columns)))
    )


def _build_feature_vector() -> Column:
    """Return the log mean word length and each ratio's variance-stabilising arcsine square root."""

    def at_least_one(name: str) -> Column:
        return F.greatest(name, F.lit(1))

    ratios = (
        F.asin(F.sqrt(F.col(numerator) / at_least_one(denominator)))
        for numerator, denominator, _ in _RATIO_FEATURES
    )
    return F.array(F.log(at_least_one("word_chars") / at_least_one("n_words")), *ratios)


def _count_repeated_words(words: Column) -> Column:
    """Count words covered by repeated n-grams, sorting the hashes only if there are duplicates."""
    starts = F.sequence(F.lit(0), F.size(words) - REPEAT_WINDOW)

    def hash_ngram(start: Column) -> Column:
        return F.xxhash64(
            F.concat_ws(" ", *(words[start + k] for k in range(REPEAT_WINDOW)))
        )

    def find_repeat_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            prev_hash, next_hash = (
                F.get(sorted_ngrams, index + offset).hash for offset in (-1, 1)
            )
            return (ngram.hash == prev_hash) | (ngram.hash == next_hash)

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate).start)

    def count_covered_words(repeat_starts: Column) -> Column:
        gaps = F.transform(
            repeat_starts, lambda start, index: start - F.get(repeat_starts, index - 1)
        )
        return F.aggregate(
            gaps, F.lit(0), lambda acc, gap: acc + F.least(gap, F.lit(REPEAT_WINDOW))
        )

    def count_from_hashes(hashes: Column) -> Column:
        ngrams = F.arrays_zip(hashes, starts).cast(
            "array<struct<hash:bigint,start:int>>"
        )
        n_covered = let(
            let(F.sort_array(ngrams), find_repeat_starts), count_covered_words
        )
        return F.when(
            F.size(F.array_distinct(hashes)) < F.size(hashes), n_covered
        ).otherwise(0)

    hashes = F.transform(starts, hash_ngram)
    return F.when(
        F.size(words) > REPEAT_WINDOW, let(hashes, count_from_hashes)
    ).otherwise(0)
