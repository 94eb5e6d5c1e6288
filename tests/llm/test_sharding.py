"""Test that shards balance bytes, tokens and rows, co-locate groups, and have contiguous slots."""

from collections import defaultdict
from zlib import crc32

import pytest
from corpora import (
    CLASHING_COLUMNS,
    EDGE_CASE_ROWS,
    make_corpus,
    sort_rows,
    make_edge_case_corpus,
    stored,
)
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, expr, lit
from samples import values

from geostrata.llm import queries
from geostrata.llm.sharding import ShardPacker, compute_document_sizes


def compute_shard_skew(assignments):
    """Return the fraction by which the largest shard exceeds the mean for bytes, tokens and rows."""
    shard_totals = (
        assignments.groupBy("shard")
        .sum("bytes", "tokens", "rows")
        .drop("shard")
        .collect()
    )
    return [
        max(column) * len(column) / sum(column) - 1 for column in zip(*shard_totals)
    ]


def assert_contiguous_slots(assignments):
    slots_by_shard = defaultdict(list)
    for shard, slot in values(assignments, "shard", "slot"):
        slots_by_shard[shard].append(slot)
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard.values())


def test_group_assignment_maximizes_dot_product_with_remaining_capacity(spark):
    # Packing by bytes alone would put both 30-byte texts, and so nearly all tokens, in one shard.
    sizes = [(60, 2), (50, 3), (30, 50), (30, 45)]
    docs = make_corpus(
        spark, [str(i) * (size - 1) for i, (size, _) in enumerate(sizes)]
    )
    tokens = lit([count for _, count in sizes])[col("doc_id")]
    assignments = ShardPacker(shards=2, priorities=(1, 1, 1)).assign(
        compute_document_sizes(docs, tokens=tokens)
    )
    assert values(assignments, "doc.doc_id", "shard") == [
        (0, 1),
        (1, 0),
        (2, 0),
        (3, 1),
    ]


def test_parallel_tiered_packing_balances_shards_without_splitting_groups(
    spark, either_join
):
    word_expr = "repeat('x', 1 + pmod(hash(kind), 20)) || ' '"
    docs = (
        spark.range(12_000)
        .selectExpr("id AS doc_id", "if(id % 10 = 0, 10 + id % 70, id) AS kind")
        .selectExpr(
            "*", f"kind || repeat({word_expr}, int(300 / (1 + kind % 97))) AS text"
        )
    )
    packer = ShardPacker(shards=8, lane_groups=2000)
    assignments = packer.assign(compute_document_sizes(docs))
    assert max(compute_shard_skew(assignments)) < 0.01
    assert len(set(values(assignments, "doc.kind", "shard"))) == len(
        set(values(docs, "kind"))
    )
    assert_contiguous_slots(assignments)

    assignment_cols = ("doc.doc_id", "shard", "slot")
    assert values(
        packer.assign(compute_document_sizes(docs.repartition(5))), *assignment_cols
    ) == values(assignments, *assignment_cols)


def test_splits_only_groups_exceeding_shard_capacity(spark):
    docs = spark.range(6000).selectExpr("id AS doc_id", "'some words' AS text")
    assignments = ShardPacker().assign(
        compute_document_sizes(docs, expr("if(doc_id < 2000, NULL, doc_id DIV 4)"))
    )
    shards_per_group = assignments.groupBy("group").agg(
        count_distinct("shard").alias("n"), F.sum("rows")
    )
    assert [row[2] for row in shards_per_group.where("n > 1").collect()] == [2000]
    assert max(compute_shard_skew(assignments)) < 0.02


def test_splits_oversized_group_with_null_ids(spark):
    docs = spark.range(6000).selectExpr(
        "bigint(NULL) AS doc_id", "'word ' || id AS text"
    )
    assignments = ShardPacker().assign(compute_document_sizes(docs, lit("one host")))
    assert (
        len(set(values(assignments, "shard"))) == 16
        and max(compute_shard_skew(assignments)) < 0.02
    )


def test_balances_bytes_despite_group_with_many_rows_and_few_bytes(spark):
    text_expr = "if(id < 350, '', id || repeat(' word', int(id % 200))) AS text"
    assignments = ShardPacker().assign(
        compute_document_sizes(spark.range(6000).selectExpr("id AS doc_id", text_expr))
    )
    sizes = [size for _, size in assignments.groupBy("shard").sum("bytes").collect()]
    assert len(sizes) == 16 and min(sizes) > 0.97 * max(sizes)


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd rows", "no rows"])
def test_query_assigns_every_row_to_a_shard(spark, tmp_path, rows):
    assignments = queries.balanced_shards(
        spark, stored(make_corpus(spark, rows), tmp_path)
    )
    encoded = ((doc_id, (text or "").encode()) for doc_id, text, *_ in rows)
    assert values(
        assignments, "doc_id", "size", "text_crc32", "law", "grown_shard"
    ) == sort_rows(
        (doc_id, len(text) + 1, crc32(text), "bytes", None) for doc_id, text in encoded
    )
    assert len(set(values(assignments, "text_crc32", "shard"))) == len(
        {row[1] or "" for row in rows}
    )
    assert_contiguous_slots(assignments)


def test_written_shards_preserve_all_rows_and_columns(spark, tmp_path):
    ShardPacker(shards=3).write(make_edge_case_corpus(spark), str(tmp_path / "shards"))
    output_df = spark.read.parquet(str(tmp_path / "shards"))
    assert sort_rows(output_df.select("doc.*").collect()) == sort_rows(
        r + CLASHING_COLUMNS for r in EDGE_CASE_ROWS
    )
    assert set(values(output_df, "shard")) == {(0,), (1,), (2,)}
    assert_contiguous_slots(output_df)
