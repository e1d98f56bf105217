"""Corpus pipeline: filter, deduplicate, decontaminate and tokenize raw documents.

Each stage takes a SparkSession, the previous stage's output and the input table directory.
All stages but the last preserve the ``documents`` schema. See each operator for how it handles
empty tables, null texts, duplicate ids and extra columns.
"""

from pyspark.sql import DataFrame, SparkSession

from tickbars.llm.command import run_command
from tickbars.llm.corpus import read_corpus_table
from tickbars.llm.decontamination import drop_contaminated
from tickbars.llm.jaccard_join import drop_near_duplicates
from tickbars.llm.line_dedup import drop_repeated_lines
from tickbars.llm.quality import drop_low_quality_documents
from tickbars.llm.sentence_pieces import SentencePieceTokenizer
from tickbars.workspace import materialize


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repetitive, or outliers for their language and source."""
    return drop_low_quality_documents(docs)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines within edit distance 2 of an earlier line, and drop documents this empties."""
    return drop_repeated_lines(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster documents by word 5-gram Jaccard similarity >= 0.8 and keep the first per cluster."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's SentencePiece token ids and whether they decode back to its text."""
    return SentencePieceTokenizer(spark).encode_and_verify(docs)


STAGES = [
    ("quality_rules", filter_by_quality),
    ("line_dedup", remove_repeated_lines),
    ("jaccard_join", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents``, writing each output as Parquet to the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    run_command({"pipeline": run})
