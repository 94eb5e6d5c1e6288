"""Test that BagMinHash is unbiased and that clusters match a brute-force pairwise comparison."""

import random
from collections import Counter
from itertools import combinations
from unittest.mock import patch

import numpy as np
import pytest
from corpora import (
    CLASHING_COLUMNS,
    EDGE_CASE_ROWS,
    make_corpus,
    sort_rows,
    make_edge_case_corpus,
    generate_prose,
    split_words,
)
from samples import make_dataframe, values
from support import data_dir

from geostrata.llm import bagminhash, near_dedup, queries
from geostrata.llm.components import find_component_roots
from geostrata.llm.near_dedup import NearDedup


def count_shingles(text):
    words = split_words(text)
    return Counter(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)))


def roots_of(nodes, edges):
    roots = {node: node for node in nodes}
    for src, dst in edges:
        min_root, max_root = sorted((roots[src], roots[dst]))
        if min_root != max_root:
            roots = {
                node: min_root if root == max_root else root
                for node, root in roots.items()
            }
    return roots


def brute_force_clusters(texts):
    shingle_counts = [count_shingles(text) for text in texts]

    def is_similar(left, right):
        intersection = sum(
            min(left[shingle], right[shingle]) for shingle in left.keys() & right.keys()
        )
        return 5 * intersection >= 4 * (left.total() + right.total() - intersection)

    pairs = combinations(range(len(texts)), 2)
    roots = roots_of(
        range(len(texts)),
        ((a, b) for a, b in pairs if is_similar(shingle_counts[a], shingle_counts[b])),
    )
    cluster_sizes = Counter(roots.values())
    return [(node, root, cluster_sizes[root]) for node, root in roots.items()]


def apply_random_edits(rng, text, num_edits):
    words = split_words(text)
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"edit{rng.random()}"
    return " ".join(words)


@pytest.fixture(scope="module")
def tangled_texts():
    """Return variants around the similarity threshold, an edit chain, and boilerplate-heavy texts."""
    rng = random.Random(3)
    base_text = generate_prose(rng, 100)
    boilerplate = generate_prose(rng, 80)
    texts = [apply_random_edits(rng, base_text, rng.randint(1, 3)) for _ in range(120)]
    texts.append(generate_prose(rng, 70))
    for _ in range(40):
        texts.append(apply_random_edits(rng, texts[-1], 1))
    texts += [
        f"{boilerplate} {generate_prose(rng, rng.randint(5, 40))}" for _ in range(120)
    ]
    texts += [apply_random_edits(rng, text, 1) for text in texts[-20:]] + texts[:10]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    ("one", "other"),
    [
        ([1, 1, 1, 0], [0, 1, 1, 1]),
        ([5], [4]),
        ([3, 6, 0], [7, 5, 1]),
        ([100_000, 1], [70_001, 9000]),
        ([1] * 3000 + [0] * 500, [2] * 500 + [1] * 3000),
    ],
)
def test_signature_match_rate_estimates_weighted_jaccard_similarity(one, other):
    similarity = np.minimum(one, other).sum() / np.maximum(one, other).sum()
    match_rates = []
    for elements in np.random.default_rng(0).integers(
        2**63, size=(100, len(one)), dtype=np.uint64
    ):
        left_signature, right_signature = (
            bagminhash.compute_signature(np.repeat(elements, w), 160)
            for w in (one, other)
        )
        match_rates.append((left_signature == right_signature).mean())
    binomial_error = np.sqrt(similarity * (1 - similarity) / 160)
    assert np.mean(match_rates) == pytest.approx(
        similarity, abs=4 * binomial_error / 10
    )
    assert np.std(match_rates) == pytest.approx(binomial_error, rel=0.3)


def test_intersection_sizes_count_repeated_shingles():
    rng = random.Random(4)
    texts = [
        " ".join(rng.choices("abcd", k=length)) for length in (0, 3, 50, 9000, 12_000)
    ]
    actual = bagminhash.pairwise_intersection_sizes(
        [bagminhash.hash_shingle_occurrences(text.encode(), 5) for text in texts]
    )
    for a, b in combinations(range(len(texts)), 2):
        assert (
            actual[a, b]
            == (count_shingles(texts[a]) & count_shingles(texts[b])).total()
        )


def test_connected_components_handle_long_chains_and_large_star_graphs(spark):
    rng = random.Random(5)
    chain = rng.sample(range(1000), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((5000, leaf) for leaf in range(2000, 2200)),
        (7000, 7000),
    ]
    expected = roots_of({node for edge in edges for node in edge}, edges)
    actual = find_component_roots(make_dataframe(spark, edges * 2, "a long, b long"))
    assert values(actual) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


@pytest.mark.parametrize(
    "block_texts", [256, 12], ids=["whole buckets", "crowded buckets"]
)
def test_clusters_match_brute_force(spark, tangled_texts, block_texts):
    clusters_df = NearDedup(block_texts=block_texts).classes(
        make_corpus(spark, tangled_texts)
    )
    assert values(clusters_df) == brute_force_clusters(tangled_texts)


def test_templated_texts_and_variants_skip_block_comparisons(spark):
    rng = random.Random(22)
    original = split_words(generate_prose(rng, 150))
    template = generate_prose(rng, 130)
    # Each variant meets the similarity threshold with the original, but not with any other variant.
    variants = [
        " ".join([*original, *(f"{i}.{j}" for j in range(25))]) for i in range(400)
    ]
    templated_texts = [
        " ".join([template, *(f"{i}:{j}" for j in range(25))]) for i in range(400)
    ]
    docs = make_corpus(spark, [*variants, " ".join(original), *templated_texts])
    with patch.object(near_dedup, "_tiles", wraps=near_dedup._tiles) as tiles_spy:
        cluster_sizes = values(NearDedup(block_texts=12).classes(docs), "class_size")
    assert Counter(cluster_sizes) == {(401,): 401, (1,): 400}
    assert tiles_spy.call_args.args[0].isEmpty()


def test_similarity_threshold_is_exact_and_counts_repeated_shingles(
    spark, no_broadcast
):
    def make_numbered_text(prefix, num_shingles):
        return " ".join(f"{prefix}{i}" for i in range(num_shingles + 4))

    texts = [
        make_numbered_text("a", 100),
        make_numbered_text("a", 80),
        make_numbered_text("b", 100),
        make_numbered_text("b", 79),
    ]
    texts += ["la " * 104, "la " * 84, "do " * 104, "do " * 83]
    actual = values(
        NearDedup().classes(make_corpus(spark, texts)), "doc_id", "class_id"
    )
    assert [cluster_id for _, cluster_id in actual] == [0, 0, 2, 3, 4, 4, 6, 7]


def test_assigns_every_edge_case_row_to_a_cluster(spark):
    assert values(NearDedup().classes(make_edge_case_corpus(spark))) == sort_rows(
        [(doc_id, 1, 3) for doc_id in (1, 2, 3)]
        + [(doc_id, 4, 4) for doc_id in (4, 4, 5, None)]
        + [(doc_id, doc_id, 1) for doc_id, *_ in EDGE_CASE_ROWS[7:]]
    )


def test_deduplication_keeps_one_row_per_cluster_with_all_columns(spark):
    deduped_df = NearDedup().drop_copies(make_edge_case_corpus(spark))
    expected = [EDGE_CASE_ROWS[0], EDGE_CASE_ROWS[3], *EDGE_CASE_ROWS[7:]]
    assert deduped_df.dtypes == make_edge_case_corpus(spark).dtypes
    assert sort_rows(deduped_df.collect()) == sort_rows(
        row + CLASHING_COLUMNS for row in expected
    )


def test_empty_input_returns_no_clusters(spark):
    assert NearDedup().classes(make_corpus(spark, [])).collect() == []
    assert NearDedup().drop_copies(make_corpus(spark, [])).collect() == []


def test_sample_corpus_clusters_match_brute_force(spark):
    data_path = data_dir("sf0.001")
    texts = [
        text
        for _, text in values(
            queries.read_documents(spark, data_path), "doc_id", "text"
        )
    ]
    assert values(
        queries.near_duplicate_clusters(spark, data_path)
    ) == brute_force_clusters(texts)
