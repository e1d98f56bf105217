import zlib
from collections import Counter
from itertools import accumulate, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import make_documents_df, get_tokenizer_path
from tests.support import assert_rows_equal, records
from tickbars.llm import queries, varint, word_memo
from tickbars.llm.text_encoder import TextEncoder
from tickbars.llm.token_files import read_token_files, unpack_block, write_token_files

FRAGMENTS = [
    *"abí×1.,' \n\t\x00é漢🙂\x85\xa0\u1680\u2003\u205f\u3000",
    "  ",
    "'s",
    "<|endoftext|>",
]


def reference_token_ids(
    texts, tokenizer_name: str = "byte_bpe_50k.json"
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(get_tokenizer_path(tokenizer_name))
    return [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]


@given(st.lists(st.integers(0, 32).flatmap(lambda bits: st.integers(0, 2**bits - 1))))
def test_varint_round_trip(values):
    packed = varint.pack(np.array(values, np.uint32))
    assert varint.unpack(*packed, len(values)).tolist() == values


def test_varint_separates_control_and_data_bytes():
    control, data = varint.pack(np.array([255, 256, 65536, 2**24, 7], np.uint32))
    assert control.tolist() == [0b11_10_01_00, 0]
    assert data.tobytes() == bytes.fromhex("ff 0001 000001 00000001 07 00 00 00")


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_cached_word_encoding_matches_full_text_encoding(monkeypatch, name):
    monkeypatch.setattr(word_memo, "_SLOTS", 64)
    encoder = TextEncoder(Path(get_tokenizer_path(name)).read_bytes())
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))

    @settings(max_examples=300, deadline=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join), max_size=6
        )
    )
    def assert_matches_reference(texts):
        ids, offsets = encoder.encode(pa.array(texts, pa.string()))
        actual = [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]
        assert actual == [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]

    assert_matches_reference()


def test_stored_token_ids_match_reference_tokenizer(spark, corpus):
    encoded = [[*ids, 2] for ids in reference_token_ids(corpus.texts.values())]
    start_offsets = accumulate(map(len, encoded), initial=0)
    expected = [
        (doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4")))
        for doc_id, start, ids in zip(corpus.texts, start_offsets, encoded)
    ]
    assert_rows_equal(queries.stored_token_ids(spark, corpus.folder), expected)


def test_token_store_is_frequency_ranked_ordered_and_readable_without_spark(
    spark, awkward, tmp_path
):
    store_dir = tmp_path / "a store"
    write_token_files(awkward.frame, str(store_dir), end_id=70_000)
    expected = list(
        chain(*([*ids, 70_000] for ids in reference_token_ids(awkward.texts.values())))
    )
    counts = Counter(expected)
    ids_by_rank = np.fromfile(store_dir / "ranks.bin", "<u4")
    assert ids_by_rank.tolist() == sorted(
        counts, key=lambda token_id: (-counts[token_id], token_id)
    )

    actual = []
    for entry in records(
        spark.read.parquet(f"{store_dir}/manifest").orderBy("file", "offset")
    ):
        assert entry["start"] == len(actual)
        block = (store_dir / entry["file"]).read_bytes()[entry["offset"] :][
            : entry["n_bytes"]
        ]
        actual += unpack_block(block, ids_by_rank)[1].tolist()
    assert actual == expected
    assert sum(
        file.stat().st_size for file in store_dir.glob("part-*.bin")
    ) < 1.6 * len(expected)


def test_start_offsets_are_cumulative_across_blocks_and_files(spark, tmp_path):
    texts = [" word" * (200_000 + n) for n in range(60)]
    write_token_files(make_documents_df(spark, texts).repartition(4), str(tmp_path))
    start_offsets = accumulate((200_001 + n for n in range(59)), initial=0)
    assert_rows_equal(
        read_token_files(spark, str(tmp_path))["doc_id", "start"],
        list(enumerate(start_offsets)),
    )


def test_ignores_orphan_files_and_detects_corruption(spark, tmp_path):
    docs_df = make_documents_df(spark, ["some text"])
    write_token_files(docs_df, str(tmp_path))
    [part_file] = (file for file in tmp_path.glob("part-*.bin") if file.stat().st_size)
    # Simulate partial output from a failed task, then a corrupted byte.
    (tmp_path / "part-000000-lost.bin").write_bytes(part_file.read_bytes()[:20])
    assert read_token_files(spark, str(tmp_path)).count() == 1
    part_file.write_bytes(part_file.read_bytes()[:-1] + b"\xff")
    with pytest.raises(Exception, match="damaged"):
        read_token_files(spark, str(tmp_path)).collect()
    with pytest.raises(ValueError, match="not empty"):
        write_token_files(docs_df, str(tmp_path))
