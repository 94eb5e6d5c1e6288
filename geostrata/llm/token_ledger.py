"""Incrementally maintained token totals by source, language and tokenizer version.

Each batch of inserts, deletes and updated counts is converted to signed deltas, which are
pre-aggregated before the shuffle and added to the latest snapshot. The corpus is never rescanned,
so commit cost scales with the batch size and the number of aggregate rows.
"""

import hashlib
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, lit, map_from_arrays

from geostrata.sources import files

KEYS = ("source", "lang", "tokenizer")
_TOTALS_SCHEMA = (
    "source string, lang string, tokenizer string, n_documents long, n_tokens long"
)


def count_tokens(docs: DataFrame, tokenizers: Mapping[str, Column]) -> DataFrame:
    """Return ``doc_id``, the ``KEYS`` and ``n_tokens`` for each input row and tokenizer."""
    counts = map_from_arrays(lit(list(tokenizers)), array(*tokenizers.values()))
    return docs.select(
        "doc_id", "source", "lang", explode(counts).alias("tokenizer", "n_tokens")
    )


@dataclass(frozen=True)
class TokenLedger:
    """Versioned token totals stored under ``path``. Supports only one writer at a time.

    Each commit writes a new snapshot, then publishes it by creating an empty marker file whose name
    contains the sequence number, batch id hash and snapshot directory. Commits are atomic and
    idempotent: a failure before the marker is written has no effect, and a retry afterwards finds
    the hash and is a no-op. A batch id can be any string, such as an input path.

    Null is a valid source, language or tokenizer, and null counts are treated as 0. Duplicate rows
    are all counted, and extra columns are ignored. Deltas are commutative, so a delete that arrives
    before its insert shows as a temporarily negative total. All-zero totals are omitted.
    """

    spark: SparkSession
    path: str

    def commit(
        self,
        batch_id: str,
        inserted: DataFrame | None = None,
        deleted: DataFrame | None = None,
        updated: DataFrame | None = None,
    ) -> bool:
        """Apply a batch idempotently. Return True if applied, or False if already committed.

        Each input needs the ``KEYS`` and ``n_tokens``; ``updated`` also needs ``previous_tokens``.
        To change a document's key, delete it under the old key and insert it under the new one.
        """
        commit_log = self._log()
        if _hash_batch_id(batch_id) in commit_log:
            return False
        n_tokens = _count_or_zero("n_tokens")
        changes = (
            (inserted, 1, n_tokens),
            (deleted, -1, -n_tokens),
            (updated, 0, n_tokens - _count_or_zero("previous_tokens")),
        )
        key_cols = [col(key).cast("string") for key in KEYS]
        deltas = [
            df.select(*key_cols, lit(doc_delta), token_delta)
            for df, doc_delta, token_delta in changes
            if df is not None
        ]
        totals = (
            reduce(
                DataFrame.union,
                deltas,
                self._read(next(reversed(commit_log.values()), None)),
            )
            .groupBy(*KEYS)
            .agg(
                F.sum("n_documents").alias("n_documents"),
                F.sum("n_tokens").alias("n_tokens"),
            )
            .where("n_documents != 0 OR n_tokens != 0")
        )
        snapshot_dir = files.generate_unique_name()
        totals.write.parquet(f"{self.path}/totals/{snapshot_dir}")
        files.write_text(self.spark, self._id_file(snapshot_dir), batch_id)
        marker_name = (
            f"{len(commit_log):012d}-{_hash_batch_id(batch_id)}-{snapshot_dir}"
        )
        files.write_text(self.spark, f"{self.path}/commits/{marker_name}", "")
        return True

    def batches(self) -> list[str]:
        """Return the committed batch ids, oldest first."""
        return [
            files.read_text(self.spark, self._id_file(snapshot_dir))
            for snapshot_dir in self._log().values()
        ]

    def totals(self, as_of: str | None = None) -> DataFrame:
        """Return ``n_documents`` and ``n_tokens`` by ``KEYS``.

        Reads the snapshot committed by batch ``as_of``, or the latest snapshot by default.
        """
        commit_log = self._log()
        latest_dir = next(reversed(commit_log.values()), None)
        return self._read(
            latest_dir if as_of is None else commit_log[_hash_batch_id(as_of)]
        )

    def _log(self) -> dict[str, str]:
        """Read the commit log as a mapping from batch id hash to snapshot directory."""
        entries = (
            name.split("-")
            for name in files.list_names(self.spark, f"{self.path}/commits")
        )
        return {batch_hash: snapshot_dir for _, batch_hash, snapshot_dir in entries}

    def _id_file(self, snapshot_dir: str) -> str:
        return f"{self.path}/totals/{snapshot_dir}/_batch_id"

    def _read(self, snapshot_dir: str | None) -> DataFrame:
        if snapshot_dir is None:
            return self.spark.createDataFrame([], _TOTALS_SCHEMA).limit(0)
        return self.spark.read.schema(_TOTALS_SCHEMA).parquet(
            f"{self.path}/totals/{snapshot_dir}"
        )


def _hash_batch_id(batch_id: str) -> str:
    return hashlib.sha256(batch_id.encode()).hexdigest()


def _count_or_zero(col_name: str) -> Column:
    return coalesce(col(col_name).cast("long"), lit(0))
