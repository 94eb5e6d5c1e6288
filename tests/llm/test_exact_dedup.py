"""Test the Patricia trie against a dict and canonical ID selection against a pure Python group-by."""

import random
from collections import defaultdict

import duckdb
import pytest
from corpora import (
    CLASHING_COLUMNS,
    EDGE_CASE_ROWS,
    make_corpus,
    sort_rows,
    make_edge_case_corpus,
    sha256,
)
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from samples import values
from support import assert_same_rows, data_dir

from geostrata.llm import queries
from geostrata.llm.exact_dedup import ExactDedup
from geostrata.llm.patricia import PatriciaTrie


def owners(rows, select_canonical):
    ids_by_text = defaultdict(list)
    for doc_id, text, *_ in rows:
        ids_by_text[text or ""].append(doc_id)
    for text, ids in ids_by_text.items():
        canonical_id = select_canonical(
            (doc_id for doc_id in ids if doc_id is not None), default=None
        )
        for i, doc_id in enumerate(ids):
            yield doc_id, canonical_id, len(ids), i == ids.index(canonical_id), sha256(
                text
            )


@settings(database=None, deadline=None)
@given(st.lists(st.text("ab\x00", max_size=6).map(str.encode)))
def test_trie_matches_dict_and_stores_each_prefix_once(keys):
    trie, expected = PatriciaTrie(), {}
    for i, key in enumerate(keys):
        assert trie.setdefault(key, i) == expected.setdefault(key, i)
    assert trie.label_bytes == len(
        {key[: end + 1] for key in keys for end in range(len(key))}
    )
    assert dict(trie.drain()) == expected and not list(trie.drain())


@pytest.mark.parametrize(("keep", "choose"), [("smallest", min), ("largest", max)])
def test_edge_case_rows_have_one_canonical_id_per_text(spark, keep, choose):
    assert values(ExactDedup(keep).owners(make_edge_case_corpus(spark))) == sort_rows(
        owners(EDGE_CASE_ROWS, choose)
    )


@pytest.mark.parametrize(
    "dedup",
    [
        ExactDedup(memory_bytes=0),
        ExactDedup(memory_bytes=0, content_hash=lambda _: lit(-1)),
    ],
    ids=["spilling after every subtree", "all hashes collide"],
)
def test_spills_and_hash_collisions_do_not_change_canonical_ids(spark, dedup):
    rng = random.Random(2)
    texts = ("".join(rng.choices("aA ", k=rng.randint(0, 5))) for _ in range(3000))
    rows = list(zip(rng.sample(range(10**6), 3000), texts))
    assert values(dedup.owners(make_corpus(spark, rows))) == sort_rows(
        owners(rows, min)
    )


def test_deduplication_preserves_all_columns(spark):
    deduped_df = ExactDedup().drop_copies(make_edge_case_corpus(spark))
    assert deduped_df.dtypes == make_edge_case_corpus(spark).dtypes
    expected = [EDGE_CASE_ROWS[0], *EDGE_CASE_ROWS[2:4], *EDGE_CASE_ROWS[7:]]
    assert sort_rows(deduped_df.collect()) == sort_rows(
        row + CLASHING_COLUMNS for row in expected
    )


def test_empty_input_returns_no_rows(spark):
    assert ExactDedup().owners(make_corpus(spark, [])).collect() == []
    assert ExactDedup().drop_copies(make_corpus(spark, [])).collect() == []


def test_duplicate_groups_query_matches_reference_sql(spark):
    data_path = data_dir("sf0.01")
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{data_path}/documents.parquet'"
        )
        expected = connection.sql(queries.EXACT_DUPLICATE_GROUPS_SQL).to_arrow_table()
    assert_same_rows(
        queries.exact_duplicate_groups(spark, data_path).toArrow(), expected
    )
