"""An exact unigram model with add-one smoothing, used as a baseline for other language models.

Tokens are the ASCII-lowercased words of a text plus one end token. The vocabulary remains a
DataFrame regardless of size. The most frequent words, up to a size limit, are broadcast for a
map-side lookup; the remaining rare words contain no hot keys and are resolved with a join.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    explode,
    length,
    log10,
    monotonically_increasing_id,
    octet_length,
    struct,
    when,
)

from geostrata.llm.expressions import text_or_empty
from geostrata.llm.tasks import (
    lengths_to_offsets,
    set_default_arrow_batch_size,
    slice_by_size,
)
from geostrata.session import materialize, materialize_with_metrics

_BLOCK_BYTES = 1 << 23
_LOOKUP_SCHEMA = "n_words long, n_frequent long, log_counts double, rare array<string>"


@dataclass(frozen=True)
class UnigramModel:
    """The ``count`` of each ``word`` in the training texts, with corpus-level totals.

    Null text is treated as empty and has only an end token. Text is never truncated, duplicate rows
    are all counted, and columns other than ``text`` are ignored. A model fitted on empty input
    treats every token as out of vocabulary.
    """

    counts: DataFrame
    n_texts: int
    n_tokens: int
    n_distinct: int

    @classmethod
    def fit(cls, docs: DataFrame) -> Self:
        """Fit the model by counting the tokens in the ``text`` column."""
        set_default_arrow_batch_size(docs.sparkSession)
        texts = docs.select(text_or_empty().alias("text"))
        partial_counts = texts.mapInArrow(_count_words, "word string, count long")
        counts, totals = materialize_with_metrics(
            partial_counts.groupBy("word").agg(F.sum("count").alias("count")),
            n_texts=F.sum(when(col("word").isNull(), col("count"))),
            n_tokens=F.sum("count"),
            n_distinct=count("*"),
        )
        return cls(
            counts.where("word IS NOT NULL"), **{k: n or 0 for k, n in totals.items()}
        )

    def score(
        self, docs: DataFrame, *passthrough_cols: Column, frequent_bytes: int = 24 << 20
    ) -> DataFrame:
        """Return ``passthrough_cols``, ``n_tokens``, ``n_known`` and ``log10_probability`` per row.

        ``frequent_bytes`` limits the broadcast vocabulary size and does not affect the result.
        """
        min_count = self._least_frequent_count(frequent_bytes)
        broadcast_vocab = docs.sparkSession.sparkContext.broadcast(
            self.counts.where(col("count") >= min_count).toArrow().combine_chunks()
        )

        # A scalar UDF shares one Python worker with any scalar UDFs in the passthrough columns.
        @arrow_udf(_LOOKUP_SCHEMA)
        def look_up(texts: pa.Array) -> pa.Array:
            blocks = slice_by_size(texts, _BLOCK_BYTES // 2)
            return pa.concat_arrays(
                [
                    _look_up_frequent_words(texts[block], broadcast_vocab.value)
                    for block in blocks
                ]
            )

        lookup_results = docs.select(
            struct(*passthrough_cols), look_up(text_or_empty())
        ).toDF("carried", "found")
        row_id = monotonically_increasing_id().alias("row")
        with_row_id = materialize(lookup_results.select(row_id, "carried", "found.*"))

        rare_stats = (
            with_row_id.select("row", explode("rare").alias("word"))
            .join(self.counts.where(col("count") < min_count), "word")
            .groupBy("row")
            .agg(
                count("*").alias("n_rare"),
                F.sum(log10(col("count") + 1)).alias("log_rare"),
            )
        )
        doc_stats = with_row_id.join(rare_stats, "row", "left").fillna(
            0, ["n_rare", "log_rare"]
        )
        n_tokens = col("n_words") + 1
        log_numerator = (
            col("log_counts") + col("log_rare") + math.log10(self.n_texts + 1)
        )
        log_denominator = n_tokens * math.log10(self.n_tokens + self.n_distinct + 1)
        return doc_stats.select(
            "carried.*",
            n_tokens.alias("n_tokens"),
            (col("n_frequent") + col("n_rare") + min(self.n_texts, 1)).alias("n_known"),
            (log_numerator - log_denominator).alias("log10_probability"),
        )

    def _least_frequent_count(self, byte_budget: int) -> int:
        """Return the lowest power-of-two minimum count whose vocabulary fits in ``byte_budget``."""
        by_bit_length = self.counts.groupBy(length(F.bin("count")))
        sizes = by_bit_length.agg(F.sum(octet_length("word") + 12)).collect()
        for bit_length, size in sorted(sizes, reverse=True):
            byte_budget -= size
            if byte_budget < 0:
                return 1 << bit_length
        return 1


def _tokenize(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return the dictionary-encoded words of ``texts`` and the row index of each word."""
    split = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    is_word = pc.greater(pc.binary_length(split.flatten()), 0)
    row_indices = pc.list_parent_indices(split).filter(is_word).to_numpy()
    return split.flatten().filter(is_word).dictionary_encode(), row_indices


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial word counts, using null to represent the end token."""
    for batch in batches:
        yield pa.record_batch(
            {"word": pa.nulls(1, batch["text"].type), "count": [len(batch)]}
        )
        for block in slice_by_size(batch["text"], _BLOCK_BYTES):
            words, _ = _tokenize(batch["text"][block])
            yield pa.record_batch(
                {"word": words.dictionary, "count": np.bincount(words.indices)}
            )


def _look_up_frequent_words(
    texts: pa.Array, frequent_vocab: pa.Table
) -> pa.StructArray:
    words, row_indices = _tokenize(texts)
    # Vocabulary words absent from this block map to a sentinel slot at index -1.
    counts = np.zeros(len(words.dictionary) + 1)
    word_indices = (
        pc.index_in(frequent_vocab["word"], words.dictionary).fill_null(-1).to_numpy()
    )
    counts[word_indices] = frequent_vocab["count"].to_numpy()
    log_counts = np.log10(counts + 1)[words.indices.to_numpy()]

    is_rare = log_counts == 0
    n_words = np.bincount(row_indices, minlength=len(texts))
    n_rare = np.bincount(row_indices[is_rare], minlength=len(texts))
    rare_words = words.filter(is_rare).dictionary_decode()
    result = {
        "n_words": n_words,
        "n_frequent": n_words - n_rare,
        "log_counts": np.bincount(row_indices, log_counts, len(texts)).astype(
            np.float64
        ),
        "rare": pa.ListArray.from_arrays(lengths_to_offsets(n_rare), rare_words),
    }
    return pa.record_batch(result).to_struct_array()
