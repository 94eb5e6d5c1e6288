"""Small test corpora. All text is synthetic."""

import hashlib
import random
import re
from collections.abc import Callable
from unittest.mock import patch

from pyspark import RDD
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.udf import UserDefinedFunction
from samples import make_dataframe

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"

# Names that collide with the operators' internal columns, plus one that needs quoting.
CLASHING_COLUMNS = (
    *(
        "bucket",
        "bytes",
        "count",
        "digest",
        "doc",
        "group",
        "kept",
        "node",
        "offset",
        "others",
    ),
    *("position", "rank", "row", "row_key", "shard", "size", "value", "word", "a.b"),
)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def generate_prose(rng: random.Random, num_words: int) -> str:
    """Generate random words of one to four syllables, averaging about twelve words per line."""
    syllables = [
        "an",
        "er",
        "in",
        "ko",
        "lu",
        "mé",
        "ña",
        "or",
        "ple",
        "sti",
        "tha",
        "ve",
    ]
    syllable_counts = rng.choices(range(1, 5), k=num_words)
    words = ["".join(rng.choices(syllables, k=count)) for count in syllable_counts]
    return "".join(word + rng.choice(" " * 11 + "\n") for word in words).rstrip()


_rng = random.Random(1)
_PLAIN_TEXT = generate_prose(_rng, 60)
EDGE_CASE_ROWS = [
    (1, None, None, None),
    (2, "", "en", None),
    (3, " \t\n\x0b\x0c\r", None, ""),
    (4, _PLAIN_TEXT, "en", "a"),
    (4, _PLAIN_TEXT, "en", "a"),
    (5, _PLAIN_TEXT, "fr", "b"),
    (None, _PLAIN_TEXT, "en", "a"),
    (None, generate_prose(_rng, 30), "en", "a"),
    (-(2**63), "one", "en", "b"),
    (2**63 - 1, "ÉA b 🌳\x1c\x00 é", "", "é"),
    (6, generate_prose(_rng, 40_000), "en", "a"),
    (7, "x" * 200_000, "en", "b"),
]


def make_corpus(spark: SparkSession, rows: list) -> DataFrame:
    """Build a corpus in up to three partitions.

    Each row is either a ``DOCUMENT_SCHEMA`` tuple or plain text, which gets its index as its ID.
    """
    records = [
        row if isinstance(row, tuple) else (i, row, "en", "a")
        for i, row in enumerate(rows)
    ]
    return make_dataframe(spark, records, DOCUMENT_SCHEMA).coalesce(3)


def make_edge_case_corpus(spark: SparkSession) -> DataFrame:
    """Build a corpus from ``EDGE_CASE_ROWS`` with the ``CLASHING_COLUMNS`` added."""
    return make_corpus(spark, EDGE_CASE_ROWS).select(
        "*", *(lit(name).alias(name) for name in CLASHING_COLUMNS)
    )


def stored(docs: DataFrame, data_dir) -> str:
    """Write ``docs`` as the documents table in ``data_dir`` and return the directory path."""
    docs.write.parquet(f"{data_dir}/documents.parquet")
    return str(data_dir)


def sort_rows(rows) -> list[tuple]:
    """Return the rows as tuples sorted nulls first, matching the order of ``samples.values``."""
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def assert_no_python_udf_or_rdd(build_df: Callable[[], DataFrame]) -> None:
    """Assert that ``build_df()`` produces rows without creating a Python UDF or an RDD."""
    with (
        patch.object(
            UserDefinedFunction, "__init__", side_effect=AssertionError("a UDF")
        ),
        patch.object(RDD, "__init__", side_effect=AssertionError("an RDD")),
    ):
        assert build_df().collect()
