import random

from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    BENCHMARK_SCHEMA,
    make_document,
    generate_text,
    get_tokenizer_path,
    words,
)
from tests.support import records, write_parquet_file
from tickbars.llm import queries
from tickbars.llm.command import run_command
from tickbars.session import session_setting
from tickbars.workspace import materialize


def test_each_stage_removes_only_its_injected_defects(spark, tmp_path):
    rng = random.Random(0)
    # Append the document number so single-word lines are not duplicated by chance.
    clean_texts = [
        f"{generate_text(rng, 120)}\n".replace("\n", f" {n}\n") for n in range(40)
    ]
    single_line = " ".join(words(rng, 300))
    benchmark_text = " ".join(words(rng, 12))
    boilerplate = "this notice stands under very many of the pages"
    unique_text = generate_text(rng, 80)
    retained_texts = [
        *clean_texts,
        single_line,
        f"{generate_text(rng, 80)}\n{boilerplate}",
    ]
    # Synthetic defects: low-quality text, exact and near duplicates, a benchmark leak and misspelled boilerplate.
    defective_texts = {
        100: "### ".join(words(rng, 100)),
        101: "too short",
        102: clean_texts[0],
        103: f"{single_line} with some more words",
        104: f"{generate_text(rng, 50)} {benchmark_text} {generate_text(rng, 50)}",
        105: f"{unique_text}\n{boilerplate.replace('very', 'vary')}",
    }
    texts = dict(enumerate(retained_texts)) | defective_texts
    write_parquet_file(
        tmp_path / "documents.parquet",
        [make_document(*t) for t in texts.items()],
        DOCUMENT_SCHEMA,
    )
    write_parquet_file(
        tmp_path / "benchmark.parquet",
        [{"item_id": 1, "text": benchmark_text}],
        BENCHMARK_SCHEMA,
    )

    docs_df, remaining_ids, dropped_by_stage = (
        spark.read.parquet(f"{tmp_path}/documents.parquet"),
        set(texts),
        [],
    )
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == DOCUMENT_SCHEMA.names
        docs_df = materialize(stage(spark, docs_df, str(tmp_path)))
        dropped_by_stage.append(
            remaining_ids - {row["doc_id"] for row in records(docs_df)}
        )
        remaining_ids -= dropped_by_stage[-1]
    assert dropped_by_stage == [{100, 101}, {102}, {103}, {104}, set()]

    reference_tokenizer = SentencePieceProcessor(
        model_file=get_tokenizer_path("piece_bpe_32k.model")
    )
    decoded = {
        row["doc_id"]: reference_tokenizer.decode(row["ids"])
        for row in records(docs_df)
    }
    assert decoded == dict(enumerate(retained_texts)) | {105: unique_text}


def test_pipeline_handles_edge_case_and_empty_tables(spark, corpora):
    encoded = records(corpus_pipeline.run(spark, corpora["awkward"].folder))
    doc_ids = [row["doc_id"] for row in encoded]
    assert len(doc_ids) == len(set(doc_ids)) > 30 and all(
        row["round_trip"] for row in encoded
    )
    assert corpus_pipeline.run(spark, corpora["empty"].folder).isEmpty()


def test_command_writes_output_of_selected_job(spark, awkward, tmp_path):
    jobs = {"pipeline": corpus_pipeline.run, "leaks": queries.benchmark_contamination}
    # The command sets the session time zone; restore it because other tests share the session.
    with session_setting(spark, "spark.sql.session.timeZone", "UTC"):
        run_command(jobs, ["leaks", awkward.folder, f"{tmp_path}/result"])
    assert spark.read.parquet(f"{tmp_path}/result").count() == len(awkward.texts)
