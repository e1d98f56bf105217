import random
from itertools import pairwise, product
from pathlib import Path

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from tests.llm.support import make_documents_df, generate_text, get_tokenizer_path
from tests.support import assert_rows_equal
from tickbars.llm import queries
from tickbars.llm.sentence_pieces import SentencePieceTokenizer, find_viterbi_states


@pytest.fixture(scope="module")
def library() -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=get_tokenizer_path("piece_bpe_32k.model"))


def test_token_ids_match_sentencepiece_and_round_trip(spark, corpus, library):
    encoded = zip(corpus.texts, map(library.encode, corpus.texts.values()))
    expected = [(doc_id, ids, len(ids), True) for doc_id, ids in encoded]
    assert_rows_equal(queries.sentence_piece_ids(spark, corpus.folder), expected)


@pytest.mark.parametrize("chunk_chars", [4, 1000])
def test_lossy_encoding_fails_round_trip_check(spark, chunk_chars):
    # Synthetic inputs include the SentencePiece whitespace marker and invalid UTF-8.
    texts = [
        b"plain words",
        "a▁mark".encode(),
        b"broken \xff byte",
        "漢字 🙂 é".encode(),
        None,
    ]
    docs_df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text binary")
    verified_df = SentencePieceTokenizer(spark).encode_and_verify(docs_df, chunk_chars)
    expected = [True, False, False, True, True]
    assert_rows_equal(
        verified_df.select("doc_id", "round_trip"), list(enumerate(expected))
    )


@pytest.mark.parametrize("chunk_chars", [3, 17, 64])
def test_encoding_is_independent_of_chunk_boundaries(spark, library, chunk_chars):
    rng = random.Random(chunk_chars)
    # In a run of one repeated character, the final tokens depend on where the run starts.
    runs = [char * length + "b" for char in "a -=." for length in (200, 201, 203)]
    alphabets = ["ab", "the ", "▁ _\n", "interationl", "漢字🙂é\x00 "] * 5
    texts = [
        *runs,
        *("".join(rng.choices(alphabet, k=150)) for alphabet in alphabets),
        *(generate_text(rng, n) for n in range(0, 60, 5)),
    ]
    encoded_df = SentencePieceTokenizer(spark).encode(
        make_documents_df(spark, texts), chunk_chars
    )
    assert_rows_equal(
        encoded_df.select("doc_id", "ids"), list(enumerate(library.encode(texts)))
    )


def test_unigram_model_selects_highest_scoring_segmentation(spark, tmp_path):
    # Reuse the BPE vocabulary and scores, overriding the model type to unigram.
    model_proto = Path(
        get_tokenizer_path("piece_bpe_32k.model")
    ).read_bytes() + bytes.fromhex("12021801")
    (tmp_path / "unigram.model").write_bytes(model_proto)
    unigram = SentencePieceProcessor(model_proto=model_proto)
    texts = ["".join(random.Random(n).choices("interationl", k=200)) for n in range(10)]
    tokenizer = SentencePieceTokenizer(spark, str(tmp_path / "unigram.model"))
    for row in tokenizer.encode(
        make_documents_df(spark, texts), chunk_chars=20
    ).collect():
        reference_ids = unigram.encode(texts[row.doc_id])
        assert unigram.decode(row.ids) == texts[row.doc_id]
        assert sum(map(unigram.get_score, row.ids)) == sum(
            map(unigram.get_score, reference_ids)
        )


@pytest.mark.parametrize("length", range(1, 8))
def test_viterbi_states_match_brute_force_search(length):
    rng = np.random.default_rng(length)
    state_counts = [1, *rng.integers(1, 4, length)]
    matrices = [rng.normal(size=shape) for shape in pairwise(state_counts)]

    def score_path(states) -> float:
        return sum(
            matrix[transition] for matrix, transition in zip(matrices, pairwise(states))
        )

    assert tuple(find_viterbi_states(matrices)) == max(
        product(*map(range, state_counts)), key=score_path
    )


def test_decoding_edge_case_ids_matches_sentencepiece(spark, library):
    cases = [
        [],
        [1, *library.encode(" two  spaces"), 2],
        [0],
        [library["<0xFF>"], 330],
        [330, 330],
    ]
    rows = [(ids, "replaced", "extra") for ids in (*cases, None, [None, 330])]
    decoded_df = SentencePieceTokenizer(spark).decode(
        spark.createDataFrame(rows, "ids array<int>, text string, chunk string")
    )
    expected_texts = [*map(library.decode, cases), "", library.decode([330])]
    assert_rows_equal(
        decoded_df, [(row[0], "extra", text) for row, text in zip(rows, expected_texts)]
    )
