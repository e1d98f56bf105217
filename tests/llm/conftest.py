from typing import NamedTuple

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from tests.llm.support import (
    DOCUMENT_SCHEMA,
    BENCHMARK_SCHEMA,
    make_edge_case_corpus,
    texts_by_id,
    with_conflicting_columns,
)
from tests.support import frame, write_parquet_file


class Corpus(NamedTuple):
    """A test corpus: its directory, documents (as rows and a DataFrame) and benchmark items."""

    folder: str
    rows: list[dict]
    frame: DataFrame
    items: list[dict]

    @property
    def texts(self) -> dict[int, str]:
        return texts_by_id(self.rows)


def make_edge_case_benchmark(rows: list[dict]) -> list[dict]:
    """Build synthetic benchmark items, mostly from document excerpts."""
    long_texts = [text for text in texts_by_id(rows).values() if len(text) > 400]
    excerpts = [
        text[start : start + 130].upper() for start, text in enumerate(long_texts[:25])
    ]
    edge_cases = [
        None,
        "",
        "?!",
        "Two, words.",
        "again " * 12,
        "École",
        "nothing that occurs",
    ]
    items = [
        {"item_id": i, "text": text} for i, text in enumerate([*excerpts, *edge_cases])
    ]
    return [
        *items,
        items[0],
        {**items[1], "item_id": 100},
        {"item_id": None, "text": "one"},
    ]


@pytest.fixture(scope="session")
def corpora(spark, data_root, tmp_path_factory) -> dict[str, Corpus]:
    corpus_dirs = {"recorded": data_root / "sf0.001"}
    for name, rows in (("awkward", make_edge_case_corpus()), ("empty", [])):
        corpus_dir = corpus_dirs[name] = tmp_path_factory.mktemp(name)
        documents_df = with_conflicting_columns(frame(spark, rows, DOCUMENT_SCHEMA))
        documents_df.repartition(3).write.parquet(str(corpus_dir / "documents.parquet"))
        write_parquet_file(
            corpus_dir / "benchmark.parquet",
            make_edge_case_benchmark(rows) if rows else [],
            BENCHMARK_SCHEMA,
        )

    def load_corpus(corpus_dir) -> Corpus:
        documents, benchmark = (
            pq.read_table(corpus_dir / f"{t}.parquet")
            for t in ("documents", "benchmark")
        )
        documents_df = spark.read.parquet(str(corpus_dir / "documents.parquet"))
        return Corpus(
            str(corpus_dir), documents.to_pylist(), documents_df, benchmark.to_pylist()
        )

    return {name: load_corpus(corpus_dir) for name, corpus_dir in corpus_dirs.items()}


@pytest.fixture(params=["recorded", "awkward", "empty"])
def corpus(request, corpora) -> Corpus:
    return corpora[request.param]


@pytest.fixture
def awkward(corpora) -> Corpus:
    return corpora["awkward"]
