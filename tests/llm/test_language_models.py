"""Test the unigram model against reference counts and the context-mixing model on held-out text."""

import math
import random
import tracemalloc
import zlib
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from corpora import (
    EDGE_CASE_ROWS,
    make_corpus,
    sort_rows,
    make_edge_case_corpus,
    generate_prose,
    stored,
)
from pyspark.sql.functions import col
from samples import make_dataframe, values

from geostrata.llm import queries
from geostrata.llm.context_mixing import ContextMixer, _train_partition, _MixerNetwork
from geostrata.llm.unigram import UnigramModel

MIXER = ContextMixer()


def tokenize(text):
    return [*(text or "").encode().lower().split(), None]


def reference_unigram_scores(rows, training):
    counts = Counter(token for _, text, *_ in training for token in tokenize(text))
    denominator = counts.total() + len(counts) + 1
    for doc_id, text, *_ in rows:
        token_counts = [counts[token] for token in tokenize(text)]
        score = sum(math.log10((count + 1) / denominator) for count in token_counts)
        yield doc_id, len(token_counts), np.count_nonzero(token_counts), score


def assert_same_scores(actual, expected):
    assert [row[:-1] for row in actual] == [row[:-1] for row in expected]
    assert [row[-1] for row in actual] == pytest.approx([row[-1] for row in expected])


def bits_per_byte(spark, model, texts):
    scored = model.score(make_corpus(spark, texts), col("doc_id"))
    return [bits for _, bits in values(scored, "doc_id", "bits_per_byte")]


def iter_bit_contexts(text, orders):
    """Yield each encoded bit with its context for every model order."""
    encoded = b"\t" * 7 + b" ".join(tokenize(text)[:-1]) + b"\n"
    for offset in range(7, len(encoded)):
        bits = f"{encoded[offset]:08b}"
        for bit_index, bit in enumerate(bits):
            yield int(bit), [
                (encoded[offset - order : offset], bits[:bit_index]) for order in orders
            ]


def uniform_mix_bits_per_byte(texts, training, orders):
    observations = (
        observation
        for text in training
        for observation in iter_bit_contexts(text, orders)
    )
    counts = Counter(
        (context, bit) for bit, contexts in observations for context in contexts
    )

    def compute_log_loss(bit, contexts):
        ratios = (
            (counts[context, 1] + 0.4) / (counts[context, 0] + 0.4)
            for context in contexts
        )
        log_odds = (
            sum(int(256 * math.log(ratio)) for ratio in ratios) / 256 / len(orders)
        )
        return math.log2(1 + math.exp(-log_odds if bit else log_odds))

    return [
        8
        * np.mean(
            [
                compute_log_loss(*observation)
                for observation in iter_bit_contexts(text, orders)
            ]
        )
        for text in texts
    ]


@pytest.fixture(scope="module")
def training(spark):
    rng = random.Random(8)
    return make_corpus(spark, [generate_prose(rng, 300) for _ in range(300)])


@pytest.fixture(scope="module")
def model(training):
    return MIXER.fit(training)


@pytest.mark.parametrize("frequent_bytes", [0, 2000, 10**9])
def test_unigram_scores_are_independent_of_broadcast_size(spark, frequent_bytes):
    training = [
        *EDGE_CASE_ROWS[:8],
        (8, generate_prose(random.Random(9), 3000).upper()),
    ]
    model = UnigramModel.fit(make_corpus(spark, training))
    scored = model.score(
        make_edge_case_corpus(spark), col("doc_id"), frequent_bytes=frequent_bytes
    )
    assert_same_scores(
        values(scored), sort_rows(reference_unigram_scores(EDGE_CASE_ROWS, training))
    )


def test_scoring_penalizes_scrambled_text_and_ignores_case_and_whitespace(spark, model):
    text = generate_prose(random.Random(11), 200)
    scrambled = "".join(random.Random(12).sample(text, len(text)))
    reformatted = "\t" + text.replace(" ", " \r\n").replace("a", "A")
    original_bpb, scrambled_bpb, reformatted_bpb = bits_per_byte(
        spark, model, [text, scrambled, reformatted]
    )
    assert scrambled_bpb > 3 * original_bpb and reformatted_bpb == pytest.approx(
        original_bpb
    )


def test_next_byte_probabilities_sum_to_one(model):
    scorer = replace(model)._scorer()
    for context in (b"\t\t\t\t\t", b"ple t", b"qqqqq"):
        windows = np.arange(256, dtype=np.uint64) + np.uint64(
            int.from_bytes(context) << 8
        )
        for _ in ("computed", "cached"):
            assert np.exp2(-scorer.bits(windows)).sum() == pytest.approx(1, abs=1e-4)


def test_training_counts_are_independent_of_partitioning(training, model):
    assert values(MIXER.fit(training.repartition(5)).table) == values(model.table)


def test_counts_are_preserved_when_task_exceeds_memory_limit(training, model):
    assert values(ContextMixer(task_blocks=5000).fit(training).table) == values(
        model.table
    )


def test_training_task_has_bounded_memory_overhead():
    rng = random.Random(14)
    texts = [generate_prose(rng, 300).encode() for _ in range(100)] * 40
    tracemalloc.start()
    try:
        count_batches = _train_partition(
            iter([pa.record_batch({"text": texts})]), MIXER
        )
        total_count = sum(batch["count"].to_numpy().sum() for batch in count_batches)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert total_count == sum(len(text) + 1 for text in texts) > 8_000_000
    assert peak_bytes < 32 << 20


@pytest.mark.parametrize("orders", [MIXER.orders, (0, 7)])
def test_mixing_scores_match_reference_for_any_broadcast_size(spark, orders):
    # Use synthetic noise so that nearly every context is previously unseen.
    rng = random.Random(13)
    noise = [
        "".join(rng.choices("abcdefghijklm0123456789 é🌳\0", k=4000)) for _ in range(4)
    ]
    training = [*noise[:3], generate_prose(rng, 500)]
    texts = [noise[0], noise[3], noise[3], generate_prose(rng, 100), None]
    mixer = ContextMixer(orders)
    uniform_model = replace(
        mixer.fit(make_corpus(spark, training)),
        parameters=_MixerNetwork(mixer).parameters,
    )

    expected = pytest.approx(
        uniform_mix_bits_per_byte(texts, training, orders), rel=1e-5
    )
    assert bits_per_byte(spark, uniform_model, texts) == expected
    for frequent_bytes in (0, 50_000):
        actual = bits_per_byte(
            spark, replace(uniform_model, frequent_bytes=frequent_bytes), texts
        )
        assert actual == expected and actual[1] == actual[2]


def test_mixing_passes_through_columns_with_any_name(spark, model):
    docs = make_edge_case_corpus(spark)
    scored = model.score(docs, docs["*"])
    assert scored.columns[:-3] == docs.columns and len(scored.collect()) == len(
        EDGE_CASE_ROWS
    )


def test_empty_training_set_gives_eight_bits_per_byte_and_no_known_tokens(spark):
    empty_df = make_corpus(spark, [])
    docs = make_corpus(spark, [None, "a b"])
    assert bits_per_byte(spark, MIXER.fit(empty_df), [None, "a b"]) == pytest.approx(
        [8, 8]
    )
    scored = UnigramModel.fit(empty_df).score(docs, col("doc_id"))
    assert values(scored) == [(0, 1, 0, 0.0), (1, 3, 0, 0.0)]


def test_query_scores_edge_cases_and_excludes_held_out_rows_from_training(
    spark, tmp_path
):
    def is_held_out(doc_id):
        return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 7 == 2

    held_out_row = (next(filter(is_held_out, range(100, 200))), "zq " * 500, "en", "a")
    held_out_df = make_dataframe(spark, [held_out_row], "doc_id long, text string")
    docs = make_edge_case_corpus(spark).unionByName(
        held_out_df, allowMissingColumns=True
    )
    scored = queries.language_model_scores(spark, stored(docs, tmp_path))

    training = [row for row in EDGE_CASE_ROWS if not is_held_out(row[0])]
    unigram_scores = values(scored, "doc_id", "n_tokens", "n_known", "base_score")
    assert_same_scores(
        unigram_scores,
        sort_rows(reference_unigram_scores([*EDGE_CASE_ROWS, held_out_row], training)),
    )
    for row in scored.collect():
        assert row.held_out == is_held_out(row.doc_id) and -math.inf < row.score < 0
        assert row.train_tokens == sum(len(tokenize(text)) for _, text, *_ in training)
        assert row.doc_id != held_out_row[0] or row.bits_per_byte > 6


def test_empty_input_returns_no_scores(spark, tmp_path):
    assert queries.language_model_scores(
        spark, stored(make_corpus(spark, []), tmp_path)
    ).isEmpty()
