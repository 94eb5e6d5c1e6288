"""Test PII seed detection against reference regexes, and the identifiers added by bootstrapping.

All addresses, numbers and identifiers in this module are synthetic test data.
"""

import random
import re

from corpora import (
    EDGE_CASE_ROWS,
    assert_no_python_udf_or_rdd,
    make_corpus,
    sort_rows,
    make_edge_case_corpus,
    sha256,
    stored,
)
from samples import make_dataframe, values

from geostrata.llm import queries
from geostrata.llm.pii import PiiExtractor

CARD_NUMBER = "4000000000000002"


def extract_digits(match):
    return [int(char) for char in match if char.isdigit()]


def passes_luhn_check(match):
    terms = (
        digit * (1 + i % 2) for i, digit in enumerate(reversed(extract_digits(match)))
    )
    return sum(term // 10 + term % 10 for term in terms) % 10 == 0


PII_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(float, match.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda match: 16 <= len(extract_digits(match)) <= 19
        and passes_luhn_check(match),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 8 <= len(extract_digits(match)) <= 15,
    ),
}


def find_seed_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in PII_DETECTORS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def identifiers(spark, texts, extractor=PiiExtractor(), known=None):
    spans_df = extractor.extract(make_corpus(spark, texts), known).documents
    return sorted(
        texts[doc_id][span.start : span.end]
        for doc_id, spans in spans_df.collect()
        for span in spans
        if span.kind == "identifier"
    )


def test_seeds_are_leftmost_valid_matches(spark, tmp_path):
    rng = random.Random(17)
    fragments = [
        CARD_NUMBER,
        "4000 0000-0000 0002",
        "a@b.c",
        "1.2.3.4",
        "0000255",
        "256",
        "+1 (555) 555-0100",
    ]
    fragments += [*"@._-+ \n()a07", " ", " ", ".", "é", "🌳"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(1500)]
    actual = values(
        queries.pii_spans(spark, stored(make_corpus(spark, texts), tmp_path))
    )

    for text, (_, *counts, digest, spans) in zip(texts, actual, strict=True):
        expected = find_seed_spans(text)
        serialized_seeds = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in expected
        )
        assert counts == [
            sum(span[0] == kind for span in expected) for kind in PII_DETECTORS
        ]
        assert digest == sha256(serialized_seeds) and spans.startswith(serialized_seeds)
        for start, end in re.findall(r"identifier:(\d+):(\d+)", spans):
            assert all(
                int(end) <= span[1] or span[2] <= int(start) for span in expected
            )


def test_bootstrapping_alternates_between_patterns_and_instances(spark, either_join):
    texts = [f"log in as user{n}@example.org please" for n in range(120)]
    texts += [f"Log in as staff{n:03} please" for n in range(30)]
    texts += [f"🌳 badge of staff{n:03} expired" for n in range(30)]
    texts += ["badge of guest-777 expired", "guest-777 left"]
    texts += [f"built release 10.{n}00 today" for n in range(20)] + [
        "built release 1.2.3.4 today"
    ]

    staff_ids = sorted([f"staff{n:03}" for n in range(30)] * 2)
    assert identifiers(spark, texts, PiiExtractor(turns=1)) == staff_ids
    assert identifiers(spark, texts) == ["guest-777"] * 2 + staff_ids


def test_bootstrapping_discovers_all_chained_patterns(spark):
    # Later contexts score 9 / 13 on seeds alone, so each is accepted only after the previous one.
    contexts = ["alpha", "beta", "gamma", "delta", "omega"]
    texts = [f"{word} user{n}@example.org" for word in contexts for n in range(9)]
    texts += [f"{word} staff{n:03}" for n, word in enumerate(contexts)]
    texts += [f"{word} staff{n:03}" for n, word in enumerate(contexts[1:])]
    assert identifiers(spark, texts) == sorted(
        f"staff{n:03}" for n in [*range(5), *range(4)]
    )


def test_learns_patterns_from_known_identifiers_but_not_from_one_repeated_seed(spark):
    texts = [f"pay with {CARD_NUMBER} now"] * 50 + ["pay with voucher123 now"]
    texts += [f"patient no P-{n:05}" for n in range(12)]
    assert identifiers(spark, texts) == []
    known = make_dataframe(
        spark, [(f"P-{n:05}",) for n in range(11)], "instance string"
    )
    assert identifiers(spark, texts, known=known) == [f"P-{n:05}" for n in range(12)]


def test_handles_long_character_runs_and_many_matches(spark):
    runs = ["7" * 300_000, "1 " * 100_000, "a-" * 100_000, "+1" + "(" * 100_000]
    texts = [f"{run} x a@b.c" for run in runs] + [
        "a@" + "b." * 100_000,
        "1.2.3.4, " * 20_000,
    ]
    actual = values(PiiExtractor().extract(make_corpus(spark, texts)).documents)
    assert [[span[:3] for span in spans] for _, spans in actual] == [
        *([("email", len(run) + 3, len(run) + 8)] for run in runs),
        [("email", 0, 200_001)],
        [("ip", 9 * n, 9 * n + 7) for n in range(20_000)],
    ]


def test_edge_case_rows_and_empty_input_have_no_spans(spark):
    spans_df = PiiExtractor().extract(make_edge_case_corpus(spark)).documents
    assert values(spans_df) == sort_rows((doc_id, []) for doc_id, *_ in EDGE_CASE_ROWS)
    assert PiiExtractor().extract(make_corpus(spark, [])).documents.collect() == []


def test_extraction_uses_no_python_udf_or_rdd(spark):
    assert_no_python_udf_or_rdd(
        lambda: PiiExtractor().extract(make_corpus(spark, ["to a@b.c"])).documents
    )
