"""Queries that run each operator with default settings on its full input table in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickbars.llm.chat import format_conversations
from tickbars.llm.columns import WHITESPACE_PATTERN
from tickbars.llm.corpus import read_corpus_table
from tickbars.llm.decontamination import benchmark_overlap
from tickbars.llm.html_extraction import extract_main_text
from tickbars.llm.jaccard_join import jaccard_join
from tickbars.llm.line_dedup import deduplicate_lines
from tickbars.llm.quality import evaluate_quality
from tickbars.llm.sentence_pieces import SentencePieceTokenizer
from tickbars.llm.substring_dedup import remove_repeated_passages
from tickbars.llm.token_files import read_token_files, write_token_files
from tickbars.llm.token_ledger import TokenLedger, count_tokens
from tickbars.workspace import make_unique_path


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines within edit distance 2 of an earlier line from each document."""
    return deduplicate_lines(read_corpus_table(spark, data_dir, "documents"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the rules and outlier test."""
    quality_df = evaluate_quality(read_corpus_table(spark, data_dir, "documents"))
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return quality_df.select(
        "doc_id", *count_columns, "base_failed", "kept", "distance"
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster and link count at a word 5-gram Jaccard threshold of 0.8."""
    return jaccard_join(read_corpus_table(spark, data_dir, "documents"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in benchmark 10-grams, and hash the matching item ids."""
    tables = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return benchmark_overlap(*tables).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "longest_match",
        "longest_match_at",
    )


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in previously seen 20-grams, and hash the remaining text."""
    deduplicated_df = remove_repeated_passages(
        read_corpus_table(spark, data_dir, "documents")
    )
    # Skip single spaces: they need no replacement and are by far the most common whitespace.
    normalized_text = F.trim(
        F.regexp_replace("text", f"(?! \\S){WHITESPACE_PATTERN}", " ")
    )
    digest = F.sha2(normalized_text, 256).alias("kept_sha256")
    return deduplicated_df.select("doc_id", "n_words", "n_removed", digest)


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write documents to token files, then read back each document's offset and checksum."""
    output_path = make_unique_path(spark, "tokens")
    write_token_files(read_corpus_table(spark, data_dir, "documents"), output_path)
    tokens_df = read_token_files(spark, output_path)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render conversations as ChatML, dropping any that are a prefix of a longer one."""
    return format_conversations(read_corpus_table(spark, data_dir, "conversations"))


def sentence_piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to the original text."""
    return SentencePieceTokenizer(spark).encode_and_verify(
        read_corpus_table(spark, data_dir, "documents")
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_main_text(read_corpus_table(spark, data_dir, "pages"))


def token_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count documents and tokens by source, language and tokenizer version in a new ledger."""
    ledger = TokenLedger(spark, make_unique_path(spark, "token-ledger"))
    ledger.commit(
        "documents", count_tokens(read_corpus_table(spark, data_dir, "documents"))
    )
    return ledger.totals()
