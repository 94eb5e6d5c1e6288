"""Test that incremental token totals match a full recount and that batch commits are idempotent."""

import random
from collections import Counter

import pytest
from corpora import (
    EDGE_CASE_ROWS,
    make_corpus,
    sort_rows,
    make_edge_case_corpus,
    split_words,
)
from pyspark.sql.functions import length
from samples import make_dataframe, values
from support import fail_first_calls

from geostrata.llm.expressions import word_count
from geostrata.llm.token_ledger import TokenLedger, count_tokens
from geostrata.sources import files

TOKEN_COUNT_SCHEMA = (
    "source string, lang string, tokenizer string, n_tokens int, previous_tokens int"
)


@pytest.fixture
def ledger(spark, tmp_path):
    return TokenLedger(spark, str(tmp_path / "ledger"))


def reference_token_totals(rows):
    doc_counts, token_counts = Counter(), Counter()
    for *key, count in rows:
        doc_counts[*key] += 1
        token_counts[*key] += count or 0
    return sort_rows((*key, doc_counts[key], token_counts[key]) for key in doc_counts)


def test_totals_match_full_recount_after_every_batch(spark, ledger):
    rng = random.Random(18)
    active_rows = []
    expected_by_batch = {}
    column_values = (["a", "", None], ["en", None], ["v1", "v2"], [None, *range(9)])
    for batch_id in ("first", "", "a/b-é", "delivery/" * 100, "_last"):
        rng.shuffle(active_rows)
        deleted, rows_to_update, active_rows = (
            active_rows[:20],
            active_rows[20:30],
            active_rows[30:],
        )
        updated = [
            (*row[:3], rng.choice(column_values[3]), row[3]) for row in rows_to_update
        ]
        inserted = [tuple(map(rng.choice, column_values)) for _ in range(35)]
        changes = (
            make_dataframe(spark, rows, TOKEN_COUNT_SCHEMA)
            for rows in (inserted, deleted, updated)
        )
        assert ledger.commit(batch_id, *changes)
        active_rows += inserted + [row[:4] for row in updated]
        expected_by_batch[batch_id] = reference_token_totals(active_rows)
    assert {
        batch_id: values(ledger.totals(batch_id)) for batch_id in ledger.batches()
    } == expected_by_batch

    ledger.commit(
        "purge", deleted=make_dataframe(spark, active_rows, TOKEN_COUNT_SCHEMA)
    )
    assert ledger.totals().collect() == []


def test_commit_is_idempotent_across_failure_and_replay(spark, ledger, monkeypatch):
    batch_df = make_dataframe(spark, [("a", "en", "v1", 5)], TOKEN_COUNT_SCHEMA)
    fail_first_calls(monkeypatch, files, "write_text")
    with pytest.raises(OSError):
        ledger.commit("one", batch_df)
    assert ledger.totals().collect() == [] and ledger.batches() == []

    assert [
        ledger.commit(batch_id, batch_df) for batch_id in ("one", "two", "one")
    ] == [True, True, False]
    assert values(TokenLedger(spark, ledger.path).totals()) == [
        ("a", "en", "v1", 2, 10)
    ]


def test_handles_delete_arriving_before_insert(spark, ledger):
    batch_df = make_dataframe(spark, [("a", "en", "v1", 5)], TOKEN_COUNT_SCHEMA)
    ledger.commit("delete", deleted=batch_df)
    assert values(ledger.totals()) == [("a", "en", "v1", -1, -5)]
    ledger.commit("insert", inserted=batch_df)
    assert ledger.totals().collect() == []


def test_counts_edge_case_rows_and_handles_empty_batches(spark, ledger):
    tokenizers = {"words": word_count(), "characters": length("text")}
    assert ledger.commit("nothing") and ledger.totals().collect() == []
    ledger.commit("odd", count_tokens(make_edge_case_corpus(spark), tokenizers))
    ledger.commit("empty", count_tokens(make_corpus(spark, []), tokenizers))
    assert values(ledger.totals()) == reference_token_totals(
        (source, lang, tokenizer_name, len(tokens))
        for _, text, lang, source in EDGE_CASE_ROWS
        for tokenizer_name, tokens in (
            ("words", split_words(text)),
            ("characters", text or ""),
        )
    )
