"""Test quality metrics against a pure Python reference, and thresholds per language and source."""

import random
from collections import Counter

import numpy as np
import pytest
from corpora import (
    CLASHING_COLUMNS,
    EDGE_CASE_ROWS,
    assert_no_python_udf_or_rdd,
    make_corpus,
    sort_rows,
    make_edge_case_corpus,
    generate_prose,
    split_words,
)
from samples import values
from support import data_dir

from geostrata.llm import queries
from geostrata.llm.quality import QualityRules, Signal, compute_text_metrics

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_quality_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + k
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(8)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(char in "#*$%&|<>" for char in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words),
    )


def generate_tabular_text(rng):
    return " | ".join(split_words(generate_prose(rng, 60)))


def test_metrics_match_reference(spark):
    rng = random.Random(13)
    fragments = ["a", "b", "#", " ", " ", " ", "\n", "\r\n"]
    texts = ["".join(rng.choices(fragments, k=length)) for length in range(0, 600, 5)]
    texts += [" ".join(rng.choices("ab", k=length)) for length in range(90)]
    actual = values(
        QualityRules().assess(make_corpus(spark, texts)), "doc_id", *METRIC_COLUMNS
    )
    assert actual == [
        (doc_id, *reference_quality_metrics(text)) for doc_id, text in enumerate(texts)
    ]


def test_assesses_and_filters_edge_case_rows_preserving_all_columns(spark):
    actual = values(
        QualityRules().assess(make_edge_case_corpus(spark)), "doc_id", *METRIC_COLUMNS
    )
    assert actual == sort_rows(
        (doc_id, *reference_quality_metrics(text))
        for doc_id, text, *_ in EDGE_CASE_ROWS
    )
    filtered_df = QualityRules().filter(make_edge_case_corpus(spark))
    assert filtered_df.dtypes == make_edge_case_corpus(spark).dtypes
    valid_rows = (
        row + CLASHING_COLUMNS
        for row in EDGE_CASE_ROWS
        if len(split_words(row[1])) >= 20
    )
    assert sort_rows(filtered_df.collect()) == sort_rows(valid_rows)


def test_uses_per_group_thresholds_with_fallback_for_small_groups(spark, either_join):
    rng = random.Random(14)
    baseline_rows = [(generate_prose(rng, 60), "en", "blog") for _ in range(900)]
    baseline_rows += [
        (generate_tabular_text(rng), lang, None)
        for lang in ("en", None)
        for _ in range(110)
    ]
    expected_by_group = {
        ("en", "blog"): False,
        ("en", None): True,
        ("en", "too small, in a language of prose"): False,
        (None, "too small, in a language of tables"): True,
        ("too small, in a corpus of prose", None): False,
    }
    rows = [
        (generate_tabular_text(rng), *group) for group in expected_by_group
    ] + baseline_rows
    assessed = QualityRules().assess(
        make_corpus(spark, [(i, *row) for i, row in enumerate(rows)])
    )
    pass_flags = [passed for _, passed in values(assessed, "doc_id", "kept")]
    assert pass_flags == [*expected_by_group.values()] + [True] * len(baseline_rows)


def test_flags_many_duplicate_lines_as_outlier_but_allows_one(spark):
    rng = random.Random(21)
    line = " ".join(split_words(generate_prose(rng, 90)))
    boilerplate_texts = [
        "\n".join(["Menu"] * num_repeats + [line, "Menu"]) for num_repeats in (1, 7)
    ]
    docs = make_corpus(
        spark, boilerplate_texts + [generate_prose(rng, 90) for _ in range(20)]
    )
    outliers = values(QualityRules().assess(docs), "doc_id", "outliers")
    assert outliers[:2] == [(0, []), (1, ["duplicate_lines"])]


def test_merged_sketches_estimate_quartiles_within_tolerance(spark):
    lengths = np.random.default_rng(15).integers(1, 5000, size=401)
    docs = make_corpus(spark, ["x" * length for length in lengths])
    rules = QualityRules(
        signals=(Signal("length", "word_chars", 0.0, two_sided=True),), reach=0
    )
    even_sketch, odd_sketch = (
        rules.sketch(compute_text_metrics(docs.where(f"doc_id % 2 = {parity}")))
        for parity in (0, 1)
    )
    merged_limits = rules.limits(even_sketch.union(odd_sketch)).collect()
    assert (
        merged_limits
        == rules.limits(rules.sketch(compute_text_metrics(docs))).collect()
    )
    assert merged_limits[0].limits[0][1:] == pytest.approx(
        np.percentile(lengths, [25, 75]), rel=0.01
    )

    incremental_df = rules.assess(
        make_corpus(spark, ["x" * 4900, "x" * 2500]), history=even_sketch
    )
    assert values(incremental_df, "doc_id", "outliers") == [(0, ["length"]), (1, [])]


def test_drops_documents_labelled_low_quality_and_keeps_clean_ones(spark):
    data_path = data_dir("sf0.01")
    labels = spark.read.parquet(f"{data_path}/labels.parquet")
    assessed = queries.quality_filter_results(spark, data_path).where("NOT base_failed")
    confusion_matrix = Counter(
        values(assessed.join(labels, "doc_id"), "quality", "kept")
    )
    assert confusion_matrix[0, False] > 20 and confusion_matrix[0, True] == 0
    assert confusion_matrix[1, False] < 0.01 * confusion_matrix[1, True]


def test_filter_uses_no_python_udf_or_rdd_and_handles_empty_input(spark):
    assert_no_python_udf_or_rdd(
        lambda: QualityRules().filter(make_corpus(spark, EDGE_CASE_ROWS[:8]))
    )
    assert QualityRules().filter(make_corpus(spark, [])).collect() == []
