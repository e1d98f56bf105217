"""Token totals by source, language and tokenizer version, maintained from signed ledger entries.

An update reverses the document's previous count and records the new one. Totals are additive, so
each commit adds its deltas to the previous totals without recounting existing documents.

A commit writes its tables to a new folder, then adds an empty marker file to the log. The marker's
name contains the commit number, folder and batch id. Only logged folders are read, so commits are
atomic and idempotent: an interrupted commit has no effect, and a replayed one is skipped.
"""

import hashlib
import uuid
from collections.abc import Iterator
from pathlib import Path
from typing import NamedTuple
from urllib.parse import quote, unquote

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickbars.llm.arrays import split_batches
from tickbars.llm.corpus import select_document_texts
from tickbars.llm.text_encoder import DEFAULT_TOKENIZER, TextEncoder
from tickbars.llm.word_memo import broadcast_cached_loader, get_tokenizer_path
from tickbars.schemas import LONG, STRING, schema
from tickbars.sources.files import FileSystemPath
from tickbars.sources.tables import create_empty_df
from tickbars.workspace import materialize

_GROUP_KEYS = ["source", "lang", "tokenizer"]
_TOTAL_SCHEMA = schema(
    source=STRING, lang=STRING, tokenizer=STRING, n_docs=LONG, n_tokens=LONG
)
_ENTRY_SCHEMA = schema(*_TOTAL_SCHEMA, doc_id=LONG)


class _Commit(NamedTuple):
    number: int
    folder: str
    batch_id: str


def tokenizer_version(path: str) -> str:
    """Return the file stem and content hash, so a changed vocabulary gets separate totals."""
    return (
        f"{Path(path).stem}@{hashlib.sha256(Path(path).read_bytes()).hexdigest()[:12]}"
    )


def count_tokens(documents: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Return ``doc_id``, ``source``, ``lang``, ``tokenizer`` and ``n_tokens`` for each full text.

    Null or empty texts have zero tokens. Other columns are ignored, and ids are deduplicated as in
    ``corpus.deduplicate_by_key``.
    """
    path = tokenizer_path or get_tokenizer_path(DEFAULT_TOKENIZER)
    get_encoder = broadcast_cached_loader(documents.sparkSession, path, TextEncoder)

    def count_partition_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for shard in split_batches(batches):
            _, offsets = get_encoder().encode(shard["text"])
            yield shard.drop_columns("text").append_column(
                "n_tokens", pa.array(np.diff(offsets))
            )

    texts = select_document_texts(documents, "source", "lang")
    typed_texts = texts.withColumns(
        {name: F.col(name).cast("string") for name in ("source", "lang")}
    )
    counts = typed_texts.mapInArrow(
        count_partition_tokens, "doc_id long, source string, lang string, n_tokens long"
    )
    return counts.withColumn("tokenizer", F.lit(tokenizer_version(path)))


class TokenLedger:
    """A single-writer token ledger in a dedicated folder. A missing folder is treated as empty."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self._path = spark, path.rstrip("/")
        self._log = FileSystemPath(spark, f"{self._path}/log")

    def batch_ids(self) -> list[str]:
        """Return the committed batch ids in commit order."""
        return [commit.batch_id for commit in self._commits()]

    def totals(self) -> DataFrame:
        """Return ``n_docs`` and ``n_tokens`` per non-empty group. Null is a valid group key."""
        return self._read("totals", self._commits()[-1:])

    def commit(
        self,
        batch_id: str,
        counts: DataFrame | None = None,
        deleted: DataFrame | None = None,
    ) -> bool:
        """Apply a batch and return True, or return False if its id is already committed.

        ``counts`` holds rows from ``count_tokens``, each of which upserts a document's count,
        source and language for that tokenizer. Duplicates by document and tokenizer resolve to the
        largest count, and a null count is treated as 0. ``deleted`` lists each ``doc_id`` to remove
        from the totals of all tokenizers before ``counts`` is applied. Deleting an unknown
        document is a no-op, and rows with a null ``doc_id`` are dropped.
        """
        history = self._commits()
        if batch_id in (commit.batch_id for commit in history):
            return False
        new_commit = _Commit(len(history), uuid.uuid4().hex, batch_id)
        entries = self._entries(history, counts, deleted).repartitionByRange("doc_id")
        self._write(entries.sortWithinPartitions("doc_id"), "entries", new_commit)
        deltas = self._read("entries", [new_commit]).drop("doc_id")
        totals = _sum_signed_entries(
            self._read("totals", history[-1:]).unionByName(deltas), _GROUP_KEYS
        )
        self._write(totals, "totals", new_commit)

        if self._commits() != history:
            raise RuntimeError(
                f"another writer has committed to {self._path}; try again"
            )
        (
            self._log
            / f"{new_commit.number:010d}.{new_commit.folder}.{quote(batch_id, safe='')}"
        ).touch()
        return True

    def _entries(
        self,
        history: list[_Commit],
        counts: DataFrame | None,
        deleted: DataFrame | None,
    ) -> DataFrame:
        """Build the signed entries for a batch. Unchanged counts produce no entries."""
        empty_df = create_empty_df(self._spark, _ENTRY_SCHEMA)
        upserts = materialize(
            _to_ledger_entries(empty_df if counts is None else counts)
        )
        deleted_ids = materialize(
            (empty_df if deleted is None else deleted).select("doc_id").distinct()
        )
        affected_ids = upserts.select("doc_id").union(deleted_ids)

        # Entries are sorted by id, so this filter prunes most row groups for new or adjacent ids.
        min_id, max_id = affected_ids.agg(F.min("doc_id"), F.max("doc_id")).first()
        prior_entries = self._read("entries", history).filter(
            F.col("doc_id").between(min_id, max_id)
        )
        current_counts = _sum_signed_entries(
            prior_entries.join(affected_ids, "doc_id", "left_semi"),
            ["doc_id", *_GROUP_KEYS],
        )
        join_condition = F.expr(
            "old.doc_id = new.doc_id AND old.tokenizer <=> new.tokenizer"
        )
        superseded = current_counts.alias("old").join(
            upserts.alias("new"), join_condition, "left_semi"
        )
        reversals = superseded.unionByName(
            current_counts.join(deleted_ids, "doc_id", "left_semi")
        ).distinct()

        signed_entries = upserts.unionByName(
            reversals.withColumn("n_docs", F.lit(-1).cast("long"))
        )
        net_entries = signed_entries.groupBy("doc_id", *_GROUP_KEYS, "n_tokens").agg(
            F.sum("n_docs").alias("n_docs")
        )
        deltas = net_entries.filter(F.col("n_docs") != 0)
        return deltas.withColumn("n_tokens", F.col("n_docs") * F.col("n_tokens"))

    def _commits(self) -> list[_Commit]:
        parts = (name.split(".", 2) for name in self._log.contents())
        return [
            _Commit(int(number), folder, unquote(quoted_id))
            for number, folder, quoted_id in parts
        ]

    def _write(self, df: DataFrame, table: str, commit: _Commit) -> None:
        df.write.parquet(f"{self._path}/{table}/{commit.folder}")

    def _read(self, table: str, commits: list[_Commit]) -> DataFrame:
        table_schema = {"entries": _ENTRY_SCHEMA, "totals": _TOTAL_SCHEMA}[table]
        if not commits:
            return create_empty_df(self._spark, table_schema)
        paths = (f"{self._path}/{table}/{commit.folder}" for commit in commits)
        return self._spark.read.schema(table_schema).parquet(*paths)


def _to_ledger_entries(counts: DataFrame) -> DataFrame:
    """Deduplicate counts into one positive entry per document and tokenizer."""
    n_tokens = F.coalesce(F.col("n_tokens").cast("long"), F.lit(0)).alias("n_tokens")
    return (
        counts.filter(F.col("doc_id").isNotNull())
        .groupBy(F.col("doc_id").cast("long").alias("doc_id"), "tokenizer")
        .agg(F.max(F.struct(n_tokens, "source", "lang")).alias("chosen"))
        .select(
            "doc_id", "tokenizer", "chosen.*", F.lit(1).cast("long").alias("n_docs")
        )
    )


def _sum_signed_entries(entries: DataFrame, keys: list[str]) -> DataFrame:
    """Sum signed entries by key, dropping groups whose net document count is zero."""
    sums = entries.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in ("n_docs", "n_tokens"))
    )
    return sums.filter(F.col("n_docs") != 0)
