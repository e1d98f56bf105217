"""Corpus table readers and the ID deduplication shared by all operators."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickbars.llm.columns import quoted, unique_column_name
from tickbars.sources.tables import get_table_path


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read one of the following tables, including any extra columns in its files.

    * ``documents``: ``doc_id``, ``text``, ``lang``, ``source``, ``n_chars``
    * ``benchmark``: ``item_id``, ``text``
    * ``pages``: ``page_id``, ``url``, ``html``
    * ``conversations``: ``conv_id``, ``turn``, ``role``, ``text``
    """
    return spark.read.option("ignoreCorruptFiles", "false").parquet(
        get_table_path(data_dir, table_name)
    )


def deduplicate_by_key(
    df: DataFrame, key_col: str = "doc_id", content_col: str = "text"
) -> DataFrame:
    """Keep one row per ``key_col``.

    Rows with a null key are dropped because results could not reference them. Among duplicates,
    the row with the greatest ``content_col`` is kept, with the other columns as tiebreakers. Most
    tables already have unique IDs, so the keys are checked first to avoid shuffling the content.
    """
    keyed_df = df.filter(F.col(key_col).isNotNull())
    if keyed_df.groupBy(key_col).count().filter(F.col("count") > 1).isEmpty():
        return keyed_df
    tiebreaker = F.to_json(F.struct(*map(quoted, df.columns)))
    window = Window.partitionBy(key_col).orderBy(F.desc(content_col), tiebreaker.desc())
    rank_col = unique_column_name(df, "rank")
    ranked_df = keyed_df.withColumn(rank_col, F.row_number().over(window))
    return ranked_df.filter(F.col(rank_col) == 1).drop(rank_col)


def select_document_texts(documents: DataFrame, *extra_cols: str) -> DataFrame:
    """Select a deduplicated ``doc_id``, ``text`` (empty if null) and any ``extra_cols``."""
    selected_df = documents.select(
        F.col("doc_id").cast("long"), F.col("text").cast("string"), *extra_cols
    )
    return deduplicate_by_key(selected_df).withColumn(
        "text", F.coalesce("text", F.lit(""))
    )
