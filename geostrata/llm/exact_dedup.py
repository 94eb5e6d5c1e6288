"""Exact deduplication, using Patricia tries to select one canonical row per distinct text.

Texts are partitioned by length and content hash, then inserted in full into a trie, so hash
collisions cannot cause false matches. Trie keys are prefixed with that length and hash, and each
task reads its rows in prefix order. Every subtree except the current one is therefore complete, and
the complete subtrees are flushed to the task's output when the trie exceeds its memory limit.

Deduplication runs in two passes: within each input partition, then across partitions. Only locally
canonical rows carry their text into the shuffle, so each task shuffles a given text at most once.
"""

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from functools import partial
from itertools import islice
from typing import Any, Literal

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bitwise_not,
    col,
    concat,
    format_string,
    length,
    lit,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)

from geostrata.llm.expressions import text_or_empty
from geostrata.llm.patricia import PatriciaTrie
from geostrata.llm.tasks import set_default_arrow_batch_size
from geostrata.session import materialize

_SUBTREE_PREFIX_BYTES = 12
_ROW_OVERHEAD_BYTES = 500
_ROWS_PER_BATCH = 1024


@dataclass(frozen=True)
class ExactDedup:
    """Finds rows whose texts are byte-for-byte identical.

    Null text is treated as empty, and texts of any length are compared in full. A row with a null
    ``doc_id`` is kept only if its group has no non-null ID. Repeated rows count as duplicates, so
    exactly one row is kept per text. Other columns are ignored, and empty input gives empty output.

    Attributes:
        keep: Whether to keep the row with the smallest or the largest ``doc_id`` for each text.
        memory_bytes: The size at which a task's trie flushes its complete subtrees.
        content_hash: A hash function over the text's bytes, used only to distribute the work.
    """

    keep: Literal["smallest", "largest"] = "smallest"
    memory_bytes: int = 16 * 1024 * 1024
    content_hash: Callable[[Column], Column] = xxhash64

    def __post_init__(self) -> None:
        if self.keep not in ("smallest", "largest"):
            raise ValueError(f"keep must be 'smallest' or 'largest', not {self.keep!r}")

    def owners(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` per row."""
        deduped = self._elect(docs, lit(None).cast("boolean"), report_copies=True)
        flagged = materialize(
            deduped.withColumn("kept", col("text").isNotNull()).drop(
                "subtree", "text", "others"
            )
        )
        global_results = flagged.where("elections = 2")
        canonical_mapping = global_results.selectExpr(
            "named_struct('id', doc_id, 'text', text_sha256) AS finalist",
            "keep_id",
            "group_size",
        ).distinct()
        local_duplicates = flagged.where("elections = 1").selectExpr(
            "named_struct('id', keep_id, 'text', text_sha256) AS finalist",
            "doc_id",
            "kept",
            "text_sha256",
        )
        columns = ("doc_id", "keep_id", "group_size", "kept", "text_sha256")
        resolved_duplicates = local_duplicates.join(canonical_mapping, "finalist")
        return global_results.select(*columns).union(
            resolved_duplicates.select(*columns)
        )

    def drop_copies(self, docs: DataFrame) -> DataFrame:
        """Return the canonical row for each text, with all columns, using a single shuffle."""
        payload = struct("*").withField("text", substring("text", 1, 0))
        deduped = self._elect(docs, payload, report_copies=False)
        # The placeholder is null wherever the original text was, so concat restores those nulls.
        text = concat("others.text", col("text").cast("string"))
        return deduped.select(
            col("others").withField("text", text).alias("doc")
        ).select("doc.*")

    def _elect(
        self, docs: DataFrame, payload: Column, report_copies: bool
    ) -> DataFrame:
        """Return canonical rows with their ``text`` and payload (``others``).

        If ``report_copies`` is set, also return the duplicates, with both columns null.
        """
        set_default_arrow_batch_size(docs.sparkSession)
        text = text_or_empty().cast("binary")
        doc_id = col("doc_id").cast("long")
        subtree = format_string(
            "%08x%016x", length(text), self.content_hash(text).cast("long")
        )
        keyed_df = docs.select(
            unhex(subtree).alias("subtree"),
            text.alias("text"),
            payload.alias("others"),
            doc_id.alias("doc_id"),
            (doc_id if self.keep == "smallest" else bitwise_not(doc_id)).alias("rank"),
            lit(1).cast("long").alias("group_size"),
            lit(0).alias("elections"),
            lit(None).cast("long").alias("keep_id"),
            lit(None).cast("string").alias("text_sha256"),
        )
        schema = keyed_df.schema.toNullable()
        dedup = partial(
            _deduplicate_partition,
            memory_bytes=self.memory_bytes,
            report_copies=report_copies,
        )
        local_df = keyed_df.sortWithinPartitions("subtree").mapInArrow(dedup, schema)
        shuffle_key = xxhash64("subtree", when(col("text").isNull(), col("doc_id")))
        return (
            local_df.repartition(shuffle_key)
            .sortWithinPartitions("subtree")
            .mapInArrow(dedup, schema)
        )


@dataclass(slots=True)
class _DuplicateGroup:
    """Rows sharing one text: the canonical row (lowest rank) and the IDs of its duplicates."""

    owner: dict[str, Any]
    group_size: int = 0
    loser_ids: list[int | None] = field(default_factory=list)

    def add(self, row: dict[str, Any]) -> None:
        self.group_size += row["group_size"]
        if row is self.owner:
            return
        min_rank = self.owner["rank"]
        if row["rank"] is not None and (min_rank is None or row["rank"] < min_rank):
            row, self.owner = self.owner, row
        self.loser_ids.append(row["doc_id"])


def _deduplicate_partition(
    batches: Iterator[pa.RecordBatch], memory_bytes: int, report_copies: bool
) -> Iterator[pa.RecordBatch]:
    """Deduplicate rows sorted by subtree. Null-text rows are known duplicates and pass through."""
    trie = PatriciaTrie()
    subtree = None
    buffered_rows = 0
    schema = None
    for batch in batches:
        schema = pa.schema(column.with_nullable(True) for column in batch.schema)
        if batch["text"].null_count:
            yield batch.filter(batch["text"].is_null())
        for row in _rows_with_text(batch):
            is_full = (
                trie.label_bytes + buffered_rows * _ROW_OVERHEAD_BYTES > memory_bytes
            )
            if is_full and row["subtree"] != subtree:
                yield from _to_record_batches(_flush_trie(trie, report_copies), schema)
                buffered_rows = 0
            subtree = row["subtree"]
            buffered_rows = buffered_rows + 1
            trie.setdefault(subtree + row.pop("text"), _DuplicateGroup(row)).add(row)
    yield from _to_record_batches(_flush_trie(trie, report_copies), schema)


def _flush_trie(trie: PatriciaTrie, report_copies: bool) -> Iterator[dict[str, Any]]:
    for key, group in trie.drain():
        text = key[_SUBTREE_PREFIX_BYTES:]
        canonical = group.owner
        meta = {"group_size": group.group_size, "elections": canonical["elections"] + 1}
        if report_copies:
            meta |= {
                "keep_id": canonical["doc_id"],
                "text_sha256": hashlib.sha256(text).hexdigest(),
            }
            yield from ({"doc_id": doc_id, **meta} for doc_id in group.loser_ids)
        yield {**canonical, **meta, "text": text}


def _rows_with_text(batch: pa.RecordBatch) -> Iterator[dict[str, Any]]:
    for start in range(0, len(batch), _ROWS_PER_BATCH):
        rows = batch.slice(start, _ROWS_PER_BATCH).to_pylist()
        yield from (row for row in rows if row["text"] is not None)


def _to_record_batches(
    rows: Iterator[dict[str, Any]], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    while batch_rows := list(islice(rows, _ROWS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(batch_rows, schema)
