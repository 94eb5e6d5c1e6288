"""Linear-time byte-level BPE using backtracking over Aho-Corasick matches.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is compatible,
meaning that re-encoding the pair's bytes yields the same two tokens (van Antwerpen and Neubeck,
2024). The encoder picks the longest matching token that is compatible with the previous one and
backtracks at dead ends, which it never revisits. Decoding copies bytes from a single buffer using
an offset table.

Encoding and decoding are per-partition maps with no shuffle. Only the vocabulary is broadcast.
"""

import json
import os
import re
import sys
from array import array
from collections.abc import Callable, Iterator
from functools import cache
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8
from tokenizers import Regex, normalizers

from geostrata.llm.expressions import text_or_empty
from geostrata.llm.tasks import (
    to_list_array,
    lengths_to_offsets,
    cache_per_worker,
    set_default_arrow_batch_size,
    slice_by_size,
)

# Byte-level BPE pre-tokenization pattern: L is letters, N is numbers and S is whitespace.
_PRETOKENIZE_PATTERN = (
    "'s|'t|'re|'ve|'m|'ll|'d| ?[{L}]+| ?[{N}]+| ?[^{S}{L}{N}]+|[{S}]+(?![^{S}])|[{S}]+"
)
_CHAR_CLASSES = {"L": r"\p{L}", "N": r"\p{N}", "S": r"\s"}

_BLOCK, _STRETCH = 1 << 17, 1 << 12

# Per-worker cache sizes: bytes per piece cache generation, and a prime number of token pair slots.
_GENERATION_BYTES = 20 << 20
_BYTES_PER_ENTRY = 130
_PAIR_TABLE_SIZE = 2_097_143

_CodePointRanges = list[tuple[int, int]]


class BpeTokenizer:
    """Encodes and decodes text using a byte-level BPE file from the ``tokenizers`` library.

    Output matches that library without added special tokens, truncation or padding. Special tokens
    that appear literally in a text map to their own ids. Null texts and id lists are treated as
    empty, and there is no length limit. Each input row yields one output row, including duplicates
    and rows with a null id. Other columns are ignored, and empty input yields an empty result.
    """

    def __init__(self, spark: SparkSession, path: str | None = None) -> None:
        """``path`` defaults to ``byte_bpe_50k.json`` in the folder that ``TOKENIZER_DIR`` names."""
        vocab_path = Path(
            path or Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
        )
        tokens, merges, special_tokens = _read_vocabulary(vocab_path)
        char_classes = {
            name: _code_point_ranges(regex) for name, regex in _CHAR_CLASSES.items()
        }
        set_default_arrow_batch_size(spark)
        self.name = vocab_path.stem
        self._encoder = cache_per_worker(
            spark, _Encoder, tokens, merges, special_tokens, char_classes
        )
        self._decoder = cache_per_worker(spark, _Decoder, tokens)

    def encode(self, docs: DataFrame, decode_again: bool = False) -> DataFrame:
        """Return ``doc_id`` and token ``ids``, plus the ``decoded`` text if ``decode_again``."""
        get_encoder = self._encoder
        get_decoder = self._decoder

        def encode_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for rows in slice_by_size(batch["text"], _BLOCK):
                    texts = batch["text"][rows].to_pylist()
                    ids = to_list_array(
                        list(map(get_encoder().encode, texts)), np.int32
                    )
                    decoded = (
                        {"decoded": get_decoder().decode(ids)} if decode_again else {}
                    )
                    yield pa.record_batch(
                        {"doc_id": batch["doc_id"][rows], "ids": ids, **decoded}
                    )

        texts = docs.select(col("doc_id").cast("long"), _valid_text().alias("text"))
        schema = "doc_id long, ids array<int>" + (
            ", decoded string" if decode_again else ""
        )
        return texts.mapInArrow(encode_batches, schema)

    def decode(self, encoded_df: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``text``. Unknown ids are skipped; invalid UTF-8 becomes U+FFFD."""
        get_decoder = self._decoder

        def decode_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for rows in slice_by_size(batch["ids"], _BLOCK):
                    text = get_decoder().decode(batch["ids"][rows])
                    yield pa.record_batch(
                        {"doc_id": batch["doc_id"][rows], "text": text}
                    )

        ids_df = encoded_df.select(
            col("doc_id").cast("long"), col("ids").cast("array<long>")
        )
        return ids_df.mapInArrow(decode_batches, "doc_id long, text string")

    def token_count(self) -> Column:
        """Return the number of tokens in the ``text`` column."""
        get_encoder = self._encoder

        @arrow_udf("long")
        def count_tokens(texts: pa.Array) -> pa.Array:
            encode = get_encoder().encode
            return pa.array([len(encode(text.as_py())) for text in texts], pa.int64())

        return count_tokens(_valid_text())


class _PreTokenizer:
    """Splits text into pieces, chunk by chunk. Chunks end at word ends, so no piece spans two.

    ``re`` looks up Basic Multilingual Plane (BMP) characters in a bitmap, but on a miss it scans
    every supplementary plane range. BMP-only chunks therefore use a pattern without those ranges.
    """

    def __init__(self, char_classes: dict[str, _CodePointRanges]) -> None:
        def compile_pattern(template: str, max_code_point: int) -> re.Pattern:
            class_patterns = {
                name: "".join(
                    f"\\U{low:08x}-\\U{high:08x}"
                    for low, high in ranges
                    if low <= max_code_point
                )
                for name, ranges in char_classes.items()
            }
            return re.compile(template.format(**class_patterns))

        self._in_basic_plane = compile_pattern(_PRETOKENIZE_PATTERN, 0xFFFF).findall
        self._in_any_plane = compile_pattern(
            _PRETOKENIZE_PATTERN, sys.maxunicode
        ).findall
        self._word_end = compile_pattern("(?<=[^{S}])[{S}]|\\Z", sys.maxunicode).search
        self._leaves_basic_plane = re.compile(r"[^\x00-\uffff]").search

    def pieces(self, text: str) -> Iterator[list[str]]:
        end = 0
        while end < len(text):
            start = end
            end = self._word_end(text, end + _STRETCH).start()
            has_non_bmp = self._leaves_basic_plane(text, start, end)
            yield (self._in_any_plane if has_non_bmp else self._in_basic_plane)(
                text, start, end
            )


class _PieceCache(dict):
    """Two-generation cache of ``encode`` results. Pieces unused for a generation are evicted."""

    def __init__(self, encode: Callable[[str], bytes]) -> None:
        self._encode = encode
        self._older = {}
        self._size = 0

    def __missing__(self, piece: str) -> bytes:
        if self._size > _GENERATION_BYTES:
            self._older, self._size = dict(self), 0
            self.clear()
        self[piece] = ids = self._older.pop(piece, None) or self._encode(piece)
        self._size += len(piece) + len(ids) + _BYTES_PER_ENTRY
        return ids


class _Encoder:
    def __init__(
        self,
        tokens: list[bytes],
        merges: list[tuple[int, int, int]],
        special_tokens: dict[str, int],
        char_classes: dict[str, _CodePointRanges],
    ) -> None:
        self._lengths = [len(token) for token in tokens]
        self._ranks = {
            token: -1 for token, length in enumerate(self._lengths) if length == 1
        }
        self._halves: dict[int, tuple[int, int]] = {}
        self._merge_ranks: dict[tuple[int, int], int] = {}
        for rank, (left, right, merged) in enumerate(merges):
            # A merge is unreachable if earlier merges prevent its two tokens from being adjacent.
            if (
                left in self._ranks
                and right in self._ranks
                and self._stay_apart(left, right)
            ):
                self._merge_ranks[left, right] = self._ranks[merged] = rank
                self._halves[merged] = left, right

        reachable = {tokens[token]: token for token in self._ranks}
        self._automaton = ahocorasick.Automaton()
        self._shorter = [-1] * len(tokens)
        for token_bytes, token in reachable.items():
            self._automaton.add_word(
                token_bytes.decode("latin-1"), (token, len(token_bytes) - 1)
            )
            prefixes = (token_bytes[:end] for end in range(len(token_bytes) - 1, 0, -1))
            self._shorter[token] = next(
                (reachable[p] for p in prefixes if p in reachable), -1
            )
        self._automaton.make_automaton()

        self._specials = {
            text: array("i", [token]).tobytes()
            for text, token in special_tokens.items()
        }
        special_patterns = map(re.escape, sorted(special_tokens, key=len, reverse=True))
        self._around_specials = re.compile(
            f"({'|'.join(special_patterns) or '(?!)'})"
        ).split
        self._pieces = _PreTokenizer(char_classes).pieces
        # Pair compatibility is cached lazily, since few of the possible pairs ever occur.
        # Each slot stores its latest pair's tag in the high bits and the result in the lowest bit.
        self._compatible = array("i", [-1]) * _PAIR_TABLE_SIZE
        self._encode_piece = _PieceCache(self._backtrack).__getitem__

    def encode(self, text: str) -> np.ndarray:
        packed: list[bytes] = []
        for i, part in enumerate(self._around_specials(text)):
            if i % 2:
                packed.append(self._specials[part])
            else:
                packed += (
                    b"".join(map(self._encode_piece, chunk))
                    for chunk in self._pieces(part)
                )
        return np.frombuffer(b"".join(packed), np.int32)

    def _backtrack(self, piece: str) -> bytes:
        """Encode one piece and return its token ids packed as 32-bit integers."""
        data = piece.encode().decode("latin-1")
        longest_match = [-1] * (len(data) + 1)
        for match_end, (token, offset) in self._automaton.iter(data):
            longest_match[match_end - offset] = token

        lengths = self._lengths
        longest_prefix = self._shorter
        pair_cache = self._compatible
        ids: list[int] = []
        dead_ends: set[int] = set()
        pos, size, token = 0, len(data), longest_match[0]
        while pos < size:
            if token < 0:
                dead_ends.add(pos)
                pos -= lengths[ids[-1]]
                token = longest_prefix[ids.pop()]
                continue
            is_valid = pos + lengths[token] not in dead_ends
            if is_valid and ids:
                tag, slot = divmod(ids[-1] * len(lengths) + token, _PAIR_TABLE_SIZE)
                if (entry := pair_cache[slot]) >> 1 != tag:
                    pair_cache[slot] = entry = tag << 1 | self._stay_apart(
                        ids[-1], token
                    )
                is_valid = entry & 1
            if is_valid:
                ids.append(token)
                pos += lengths[token]
            token = longest_match[pos] if is_valid else longest_prefix[token]
        return array("i", ids).tobytes()

    def _stay_apart(self, left: int, right: int) -> bool:
        """Check whether two adjacent tokens are compatible.

        Undo their merges in reverse order and verify that no merge across the token boundary
        would have been applied first.
        """
        ranks, rank_limit = self._ranks, sys.maxsize
        while self._merge_ranks.get((left, right), sys.maxsize) >= rank_limit:
            if ranks[left] > ranks[right]:
                rank_limit = ranks[left]
                left = self._halves[left][1]
            elif ranks[right] >= 0:
                # When the same merge applies at two positions, the leftmost takes precedence.
                rank_limit = ranks[right] + 1
                right = self._halves[right][0]
            else:
                return True
        return False


class _Decoder:
    def __init__(self, tokens: list[bytes]) -> None:
        self._buffer = np.frombuffer(b"".join(tokens), np.uint8)
        self._unknown = len(tokens)
        self._offsets = lengths_to_offsets([*map(len, tokens), 0])

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = np.where((ids >= 0) & (ids < self._unknown), ids, self._unknown)
        starts = self._offsets[ids]
        lengths = self._offsets[ids + 1] - starts
        out_offsets = lengths_to_offsets(lengths)
        buffer_idx = np.repeat(starts - out_offsets[:-1], lengths) + np.arange(
            out_offsets[-1]
        )
        data = self._buffer[buffer_idx].tobytes()
        bounds = out_offsets[
            lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        ].tolist()
        texts = [
            data[start:end].decode(errors="replace")
            for start, end in zip(bounds, bounds[1:])
        ]
        return pa.array(texts, pa.string())


def _valid_text() -> Column:
    return make_valid_utf8(text_or_empty())


def _read_vocabulary(
    vocab_path: Path,
) -> tuple[list[bytes], list[tuple[int, int, int]], dict[str, int]]:
    """Read token bytes by id, merges as (left, right, merged) in rank order, and special tokens."""
    config = json.loads(vocab_path.read_text(encoding="utf-8"))
    model = config["model"]
    added_tokens = config.get("added_tokens", ())
    pre_tokenizer = config.get("pre_tokenizer") or {}
    unsupported_options = (
        model.get("type") != "BPE" or pre_tokenizer.get("type") != "ByteLevel",
        config.get("normalizer") or pre_tokenizer.get("add_prefix_space"),
        pre_tokenizer.get("use_regex") is False
        or model.get("dropout")
        or model.get("ignore_merges"),
        *(
            token.get(flag)
            for token in added_tokens
            for flag in ("lstrip", "rstrip", "single_word")
        ),
    )
    if any(unsupported_options):
        raise ValueError(f"{vocab_path} is not a plain byte-level BPE tokenizer")

    # The file stores printable bytes as is and maps the rest to code points starting at 256.
    escaped_bytes = [
        byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
    ]
    byte_decoder = dict(enumerate(escaped_bytes, start=256))
    vocab = model["vocab"]
    special_tokens = {token["content"]: token["id"] for token in added_tokens}
    id_to_bytes = {
        token: text.translate(byte_decoder).encode("latin-1")
        for text, token in vocab.items()
    }
    id_to_bytes |= {token: text.encode() for text, token in special_tokens.items()}
    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    merges = [(vocab[left], vocab[right], vocab[left + right]) for left, right in pairs]
    return (
        [id_to_bytes.get(token, b"") for token in range(max(id_to_bytes) + 1)],
        merges,
        special_tokens,
    )


@cache
def _code_point_ranges(character_class: str) -> _CodePointRanges:
    """Return a character class's code point ranges, using the Unicode version of ``tokenizers``."""
    all_chars = (
        np.r_[:0xD800, 0xE000:0x110000].astype("<u4").tobytes().decode("utf-32-le")
    )
    matched = normalizers.Replace(Regex(f"[^{character_class}]+"), "").normalize_str(
        all_chars
    )
    code_points = np.frombuffer(matched.encode("utf-32-le"), "<u4")
    runs = np.split(code_points, np.flatnonzero(np.diff(code_points) > 1) + 1)
    return [(int(run[0]), int(run[-1])) for run in runs]
