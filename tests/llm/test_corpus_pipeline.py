"""Test that each pipeline stage is applied to the output of the previous stage."""

import random
from collections import Counter

import pytest
from corpora import (
    EDGE_CASE_ROWS,
    make_corpus,
    make_edge_case_corpus,
    generate_prose,
    sha256,
    stored,
)
from samples import values

import corpus_pipeline
from geostrata.session import materialize_as_table


def test_drops_injected_documents_at_expected_stage_and_keeps_clean_ones(spark):
    rng = random.Random(20)
    clean_texts = [generate_prose(rng, 150) for _ in range(40)]
    low_quality, duplicate, near_duplicate = (
        generate_prose(rng, 150).replace(" ", "### "),
        clean_texts[0],
        clean_texts[1] + " end",
    )
    docs, stage_id_counts = (
        make_corpus(spark, [*clean_texts, low_quality, duplicate, near_duplicate]),
        [],
    )
    for _, stage in corpus_pipeline.STAGES:
        docs = materialize_as_table(stage(spark, docs, ""))
        stage_id_counts.append(Counter(doc_id for (doc_id,) in values(docs, "doc_id")))

    filtered, exact_deduped, near_deduped, mixed, encoded = stage_id_counts
    assert Counter(range(43)) - filtered == {40: 1}
    assert (filtered - exact_deduped, exact_deduped - near_deduped) == ({0: 1}, {42: 1})
    assert mixed.keys() == near_deduped.keys() and Counter(mixed.values()) == {
        1: 20,
        2: 20,
    }
    assert encoded == mixed
    assert {row.decoded_sha256 for row in docs.collect()} == set(
        map(sha256, clean_texts)
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES[:-1])
def test_stage_preserves_schema_and_values_of_edge_case_rows(spark, name, stage):
    docs = make_edge_case_corpus(spark)
    output_df = materialize_as_table(stage(spark, docs, ""))
    assert output_df.dtypes == docs.dtypes and set() < set(output_df.collect()) <= set(
        docs.collect()
    )


@pytest.mark.parametrize(
    ("rows", "ids"),
    [(EDGE_CASE_ROWS[:8], {None, 5}), ([], set())],
    ids=["odd rows", "no rows"],
)
def test_pipeline_end_to_end(spark, tmp_path, rows, ids):
    output_path = str(tmp_path / "tokens")
    corpus_pipeline.main(
        ["--data", stored(make_corpus(spark, rows), tmp_path), "--output", output_path]
    )
    assert {row.doc_id for row in spark.read.parquet(output_path).collect()} == ids
