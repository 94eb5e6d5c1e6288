"""Test BPE encoding and decoding against the tokenizers library. Edge-case texts are synthetic."""

import json
import os
import random
from pathlib import Path

import pytest
from corpora import (
    EDGE_CASE_ROWS,
    make_corpus,
    sort_rows,
    make_edge_case_corpus,
    sha256,
)
from samples import make_dataframe, values
from support import data_dir, get_physical_plan
from tokenizers import Tokenizer

from geostrata.llm import queries
from geostrata.llm.bpe import BpeTokenizer


def tokenizer_file(name: str = "byte_bpe_50k.json") -> Path:
    return Path(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(str(tokenizer_file()))


@pytest.fixture(scope="module")
def tokenizer(spark):
    return BpeTokenizer(spark)


def reference_round_trips(reference_tokenizer, rows):
    for doc_id, text, *_ in rows:
        ids = reference_tokenizer.encode(text or "", add_special_tokens=False).ids
        yield doc_id, ids, reference_tokenizer.decode(ids, skip_special_tokens=False)


def test_edge_case_rows_round_trip_without_shuffle(spark, tokenizer, library):
    encoded = tokenizer.encode(make_edge_case_corpus(spark), decode_again=True)
    assert "Exchange" not in get_physical_plan(encoded)
    assert values(encoded) == sort_rows(reference_round_trips(library, EDGE_CASE_ROWS))
    assert tokenizer.decode(tokenizer.encode(make_corpus(spark, []))).collect() == []


def test_token_ids_match_reference_for_adversarial_texts(spark, tokenizer, library):
    rng = random.Random(6)
    fragments = [
        "<|endoftext|>",
        "<|",
        "'s",
        "'LL",
        "'",
        " ",
        "  ",
        "\n",
        " ",
        "\x85",
        "\x1f",
        "٣",
    ]
    fragments += ["0", "a", "é", "ß", "漢", "🌳", "=", "-", ".", "the", "ing"]
    decoded_vocab = library.decode_batch(
        [[token_id] for token_id in range(library.get_vocab_size())]
    )
    unicode_sample = [
        chr(code_point)
        for code_point in range(0, 0x110000, 13)
        if not 0xD800 <= code_point < 0xE000
    ]
    texts = [
        *("".join(rng.choices(fragments, k=30)) for _ in range(1500)),
        *(
            "".join(rng.choices(decoded_vocab, k=9)).replace(" ", "")
            for _ in range(1500)
        ),
        *(fragment * count for fragment in fragments for count in (2, 3, 7, 65, 5001)),
        "\n".join(decoded_vocab),
        "".join(f"{char}'s " for char in unicode_sample),
    ]
    encoded = tokenizer.encode(make_corpus(spark, texts), decode_again=True)
    assert values(encoded) == list(reference_round_trips(library, enumerate(texts)))


def test_long_texts_with_sparse_non_bmp_characters_match_reference(
    spark, tokenizer, library
):
    rng = random.Random(19)
    fragments = [
        " ",
        "  ",
        "\n",
        " \n ",
        "\u2003",
        "'",
        "'s",
        "ll",
        "word",
        "é",
        "7",
        "!?",
    ]
    texts = [
        separator.join(
            "".join(rng.choices(fragments, k=rng.randrange(9000))) for _ in range(4)
        )
        for separator in ("", "𝐀", "𝟗", "🌳") * 5
    ]
    encoded = tokenizer.encode(make_corpus(spark, texts), decode_again=True)
    assert values(encoded) == list(reference_round_trips(library, enumerate(texts)))


def test_decoding_arbitrary_token_ids_matches_reference(spark, tokenizer, library):
    rng = random.Random(7)
    id_sequences = [
        rng.choices([*range(400), 50_256, 99_999], k=20) for _ in range(300)
    ]
    id_sequences += [[], None]
    decoded = tokenizer.decode(
        make_dataframe(
            spark, list(enumerate(id_sequences)), "doc_id int, ids array<int>"
        )
    )
    expected = [
        library.decode(ids or [], skip_special_tokens=False) for ids in id_sequences
    ]
    assert values(decoded) == list(enumerate(expected))


def test_does_not_emit_tokens_unreachable_by_merges(spark, tmp_path):
    spec = json.loads(tokenizer_file().read_text())
    base_tokens = [token for token in spec["model"]["vocab"] if len(token) == 1]
    spec["model"]["merges"] = [
        ["b", "c"],
        ["a", "b"],
        ["ab", "c"],
        ["a", "a"],
        ["a", "aa"],
    ]
    merged_tokens = ["".join(merge) for merge in spec["model"]["merges"]]
    spec["model"]["vocab"] = {
        token: token_id for token_id, token in enumerate(base_tokens + merged_tokens)
    }
    (tmp_path / "small.json").write_text(json.dumps(spec | {"added_tokens": []}))

    texts = ["".join(random.Random(seed).choices("aabc", k=12)) for seed in range(200)]
    path = str(tmp_path / "small.json")
    encoded = BpeTokenizer(spark, path).encode(
        make_corpus(spark, texts), decode_again=True
    )
    assert values(encoded) == list(
        reference_round_trips(Tokenizer.from_file(path), enumerate(texts))
    )


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        BpeTokenizer(spark, str(tokenizer_file("word_bpe_49k.json")))


def test_round_trip_query_and_token_count_match_reference(spark, tokenizer, library):
    data_path = data_dir("sf0.001")
    docs = queries.read_documents(spark, data_path)
    expected = [
        (doc_id, len(ids), sha256(",".join(map(str, ids))), sha256(decoded))
        for doc_id, ids, decoded in reference_round_trips(library, values(docs))
    ]
    assert values(queries.bpe_round_trip(spark, data_path)) == expected
    counts = docs.select("doc_id", tokenizer.token_count().alias("n_tokens"))
    assert values(counts) == [row[:2] for row in expected]
