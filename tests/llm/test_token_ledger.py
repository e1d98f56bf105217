import random
from collections import defaultdict

import pytest

from tests.llm.support import deduplicate_rows, get_tokenizer_path
from tests.llm.test_token_files import reference_token_ids
from tests.support import assert_rows_equal, frame
from tickbars.llm import queries
from tickbars.llm.token_ledger import TokenLedger, count_tokens, tokenizer_version
from tickbars.schemas import LONG, STRING, schema
from tickbars.sources.files import FileSystemPath

TOKEN_COUNT_SCHEMA = schema(
    doc_id=LONG, source=STRING, lang=STRING, tokenizer=STRING, n_tokens=LONG
)


def make_counts_df(spark, rows: list[tuple]):
    counts_df = frame(
        spark,
        [dict(zip(TOKEN_COUNT_SCHEMA.names, row)) for row in rows],
        TOKEN_COUNT_SCHEMA,
    )
    return counts_df.selectExpr("*", "'extra' AS n_docs", "'extra' AS chosen")


def reference_token_totals(rows) -> list[tuple]:
    groups = defaultdict(list)
    for _, *group_key, n_tokens in rows:
        groups[tuple(group_key)].append(n_tokens or 0)
    return [
        (*group_key, len(counts), sum(counts)) for group_key, counts in groups.items()
    ]


def test_totals_for_two_tokenizers_match_reference(spark, corpus, tmp_path):
    ledger = TokenLedger(spark, str(tmp_path))
    expected = []
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        ledger.commit(name, count_tokens(corpus.frame, get_tokenizer_path(name)))
        version = tokenizer_version(get_tokenizer_path(name))
        for row, ids in zip(
            deduplicate_rows(corpus.rows),
            reference_token_ids(corpus.texts.values(), name),
        ):
            expected.append(
                (row["doc_id"], row["source"], row["lang"], version, len(ids))
            )
    assert_rows_equal(ledger.totals(), reference_token_totals(expected))


def test_token_totals_query_covers_every_document(spark, awkward):
    totals_df = (
        queries.token_totals(spark, awkward.folder).groupBy().sum("n_docs", "n_tokens")
    )
    assert_rows_equal(
        totals_df,
        [
            (
                len(awkward.texts),
                sum(map(len, reference_token_ids(awkward.texts.values()))),
            )
        ],
    )


def test_incremental_upserts_and_deletes_match_full_recompute(spark, tmp_path):
    rng, current_rows = random.Random(0), {}
    for batch in range(4):
        deleted_ids = rng.sample(range(70), 15)
        keys = rng.sample(
            [(n, version) for n in range(60) for version in ("v1", None)], 50
        )
        choices = (["web", None], ["en", "fr"], [None, 0, 5, 5, 9])
        upserts = []
        for doc_id, version in keys:
            source, lang, n_tokens = map(rng.choice, choices)
            upserts.append((doc_id, source, lang, version, n_tokens))
        current_rows = {
            key: row for key, row in current_rows.items() if key[0] not in deleted_ids
        }
        current_rows |= dict(zip(keys, upserts))

        edge_case_rows = [*upserts[:5], (None, "web", "en", "v1", 7)]
        deletes_df = make_counts_df(
            spark, [(doc_id,) for doc_id in [*deleted_ids, *deleted_ids, None]]
        )
        ledger = TokenLedger(spark, str(tmp_path))
        assert ledger.commit(
            f"day {batch}", make_counts_df(spark, upserts + edge_case_rows), deletes_df
        )
        assert_rows_equal(
            ledger.totals(), reference_token_totals(current_rows.values())
        )


def test_batch_replay_is_idempotent_after_later_commits(spark, tmp_path):
    ledger = TokenLedger(spark, str(tmp_path))
    assert_rows_equal(ledger.totals(), [])
    batch_df = make_counts_df(
        spark, [(1, "web", "en", "v1", 5), (1, "web", "en", "v1", 3)]
    )
    assert ledger.commit("a/b.c", batch_df)
    assert_rows_equal(ledger.totals(), [("web", "en", "v1", 1, 5)])
    assert ledger.commit("", deleted=batch_df)
    assert not ledger.commit("a/b.c", batch_df)
    assert ledger.batch_ids() == ["a/b.c", ""]
    assert_rows_equal(ledger.totals(), [])


def test_interrupted_commit_has_no_effect(spark, tmp_path, monkeypatch):
    def raise_interrupted(_path):
        raise InterruptedError

    ledger = TokenLedger(spark, str(tmp_path))
    batch_df = make_counts_df(spark, [(1, "web", "en", "v1", 5)])
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(FileSystemPath, "touch", raise_interrupted)
        ledger.commit("first", batch_df)
    assert_rows_equal(ledger.totals(), [])
    assert ledger.commit("first", batch_df)
    assert_rows_equal(ledger.totals(), [("web", "en", "v1", 1, 5)])
