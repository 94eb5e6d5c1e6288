"""Cluster near-duplicate documents by the weighted Jaccard similarity of their word shingles.

BagMinHash signatures are split into LSH bands, and distinct texts that match in a band share a
bucket. Two texts in a bucket are linked if their exact similarity meets the threshold, and each
connected component is a duplicate class. Buckets are never capped or exploded into all pairs:

1. Compare each member with one pivot. This resolves a group of near-duplicates of any size.
2. A bucket that still spans several classes is unresolved. If it is oversized, e.g. because of a
   shared passage or template, prune the texts with too many unique shingles to meet the threshold.
   Compare the rest with the text that has the fewest, which is the original if there is one.
3. Split the remainder into blocks of bounded size. Tasks compare pairs of blocks, skipping those
   within the bucket's largest class, and emit only the links that merge two classes.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    first,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    sha2,
    shiftleft,
    struct,
    unhex,
    when,
    xxhash64,
)

from geostrata.llm import bagminhash
from geostrata.llm.components import find_component_roots
from geostrata.llm.expressions import text_or_empty
from geostrata.llm.tasks import to_list_array, set_default_arrow_batch_size
from geostrata.operators.joins import Lookup
from geostrata.session import materialize

_LINKS_SCHEMA = "node long, root long"


@dataclass(frozen=True)
class NearDedup:
    """Clusters documents that are directly or transitively linked by text similarity.

    Texts are compared word by word, without truncation or normalization. A text shorter than a
    shingle counts as one shingle, so null, empty and blank texts form one class. Duplicate rows are
    treated like any other duplicates, and a class ID is null only if every ``doc_id`` in the class
    is null. Other columns are ignored, and empty input produces an empty result.

    Attributes:
        threshold: Minimum similarity for two texts to be linked.
        shingle_words: Number of words per shingle.
        bands, band_registers: A pair with similarity s shares no bucket with probability
            ``(1 - s ** band_registers) ** bands``: by default 3 in a million at the threshold.
        block_texts, block_bytes: Size of the blocks compared in each task, in texts and in bytes.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_registers: int = 5
    block_texts: int = 256
    block_bytes: int = 4 << 20

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1:
            raise ValueError("threshold must be above 0 and at most 1")

    def classes(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``class_id`` (minimum ID in the class) and ``class_size``."""
        signatures = self._signed(docs)
        classified = self._shared_classes(docs, signatures).join(
            signatures, spread_by=("doc_id",)
        )
        return classified.selectExpr(
            "doc_id",
            "coalesce(class_id, doc_id) AS class_id",
            "coalesce(class_size, 1) AS class_size",
        )

    def drop_copies(self, docs: DataFrame) -> DataFrame:
        """Deduplicate to exactly one row per class, keeping the lowest ID and all columns."""
        signatures = self._signed(docs)
        members = self._shared_classes(docs, signatures).join(
            signatures, "inner", spread_by=("doc_id",)
        )
        is_canonical = expr("leads AND doc_id <=> class_id AS stays")
        key_counts = materialize(
            members.groupBy(_row_key(col("digest")), is_canonical).count()
        )
        keyed_docs = docs.select(struct("*").alias("doc"), _row_key(_text_digest()))

        def filter_by_keys(condition: str, how: str) -> DataFrame:
            keys = Lookup.scan(key_counts.where(condition).select("row_key"), "row_key")
            return keys.join(keyed_docs, how, spread_by=())

        deduplicated = filter_by_keys(
            "stays AND count > 1", "left_semi"
        ).dropDuplicates(["row_key"])
        return (
            filter_by_keys("NOT stays OR count > 1", "left_anti")
            .union(deduplicated)
            .select("doc.*")
        )

    def _signed(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, text ``digest``, size in ``bytes`` and LSH ``buckets``."""
        set_default_arrow_batch_size(docs.sparkSession)
        width = self.shingle_words
        bands = self.bands
        registers = self.bands * self.band_registers

        @arrow_udf("array<bigint>")
        def band_keys(texts: pa.Array) -> pa.Array:
            bags = (bagminhash.hash_shingles(text.as_py(), width) for text in texts)
            signatures = (bagminhash.compute_signature(bag, registers) for bag in bags)
            return to_list_array(
                [sig.reshape(bands, -1).sum(axis=1) for sig in signatures], np.int64
            )

        buckets = band_keys(text_or_empty().cast("binary")).alias("buckets")
        size = octet_length(text_or_empty()).alias("bytes")
        return materialize(docs.select("doc_id", _text_digest(), size, buckets))

    def _shared_classes(self, docs: DataFrame, signatures: DataFrame) -> Lookup:
        """Build a ``digest`` lookup for multi-row classes; ``leads`` marks the canonical text."""
        # A text's load is the fraction of a block it fills, by bytes or count, whichever is larger.
        load = greatest(F.max("bytes") / self.block_bytes, lit(1 / self.block_texts))
        distinct_texts = signatures.groupBy("digest").agg(
            F.min("doc_id").alias("first_id"),
            count("*").alias("copies"),
            load.alias("load"),
            first("buckets").alias("buckets"),
        )
        nodes = materialize(
            distinct_texts.withColumn("node", monotonically_increasing_id())
        )
        entries = nodes.select(explode("buckets").alias("bucket"), "node", "load")
        pivots = entries.groupBy("bucket").agg(
            expr("min(node) pivot"), expr("count(*) n")
        )
        members = materialize(
            _skew_join(entries, pivots.where("n > 1").drop("n"), "bucket")
        )
        texts = _get_node_texts(
            nodes.join(members.select("node").distinct(), "node"), docs
        )

        nodes_with_roots = _with_roots(nodes, self._roots(members, texts))
        classes = nodes_with_roots.groupBy("root").agg(
            F.min("first_id").alias("class_id"),
            F.sum("copies").alias("class_size"),
            expr("min(struct(first_id IS NULL, first_id, digest)).digest AS leader"),
        )
        duplicates = _skew_join(
            nodes_with_roots, classes.where("class_size > 1"), "root"
        )
        columns = ("digest", "class_id", "class_size", "digest = leader AS leads")
        return Lookup.build(duplicates.selectExpr(*columns), "digest")

    def _roots(self, members: DataFrame, texts: DataFrame) -> DataFrame:
        """Find the connected components of all links between ``members`` of the same bucket."""
        roots = find_component_roots(self._pivot_links(members, texts))
        unresolved = _unresolved_buckets(members, roots)
        oversized = unresolved.where("bucket_load > 1")
        if not oversized.isEmpty():
            bucket_texts = materialize(
                _skew_join(texts, oversized.select("node").distinct(), "node", ())
            )
            candidates = self._around_central_pivots(oversized, bucket_texts)
            roots = find_component_roots(
                roots.union(self._pivot_links(candidates, bucket_texts))
            )
            unresolved = unresolved.where("bucket_load <= 1").union(
                _unresolved_buckets(candidates, roots)
            )

        width = self.shingle_words
        threshold = self._exact_threshold
        tiles = _tiles(unresolved.join(texts, "node")).groupBy("bucket", "tile")
        links = tiles.applyInArrow(
            lambda tile: _find_tile_links(tile, width, threshold), _LINKS_SCHEMA
        )
        return find_component_roots(roots.union(links))

    def _pivot_links(self, members: DataFrame, texts: DataFrame) -> DataFrame:
        """Link each ``node`` to every ``pivot`` of its buckets that meets the similarity threshold."""
        width = self.shingle_words
        threshold = self._exact_threshold

        def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                pairs = zip(batch["text"], batch["root_text"])
                is_similar = [
                    _are_similar(a.as_py(), b.as_py(), width, threshold)
                    for a, b in pairs
                ]
                yield batch.select(["node", "root"]).filter(
                    pa.array(is_similar, pa.bool_())
                )

        pairs = (
            members.where("node != pivot")
            .selectExpr("node", "pivot AS root")
            .distinct()
        )
        # A large bucket's pivot is a skewed join key; AQE splits its pairs across many tasks.
        text_pairs = pairs.join(texts, "node").join(
            texts.toDF("root", "root_text"), "root"
        )
        return text_pairs.mapInArrow(verify_pairs, _LINKS_SCHEMA)

    def _around_central_pivots(self, members: DataFrame, texts: DataFrame) -> DataFrame:
        """Make each bucket's lowest-novelty member its ``pivot`` and prune members that cannot match.

        Two texts can only meet the threshold if their novelties sum to at most
        ``1 / threshold - 1``, so the pivot's novelty determines which members are safe to prune.
        """
        scored = materialize(
            _skew_join(members, self._novelties(members, texts), "node", ())
        )
        pivots = scored.groupBy("bucket").agg(
            F.min(struct("novelty", "node")).alias("central")
        )
        max_novelty_sum = 1 / self.threshold - 1 + 1e-6
        return (
            _skew_join(scored, pivots, "bucket")
            .where(col("novelty") + col("central.novelty") <= max_novelty_sum)
            .selectExpr("bucket", "node", "load", "central.node AS pivot")
        )

    def _novelties(self, members: DataFrame, texts: DataFrame) -> DataFrame:
        """Compute, per ``node``, the ratio of shingles unique to its class to shared shingles."""
        width = self.shingle_words

        @arrow_udf("array<bigint>")
        def compute_shingle_bags(texts: pa.Array) -> pa.Array:
            return to_list_array(
                [bagminhash.hash_shingle_occurrences(t.as_py(), width) for t in texts],
                np.int64,
            )

        node_texts = members.select("node", "root").distinct().join(texts, "node")
        bags = materialize(
            node_texts.select("node", "root", compute_shingle_bags("text").alias("bag"))
        )
        shingles = bags.selectExpr(
            "node", "root", "size(bag) AS size", "explode(bag) AS item"
        )
        shingle_flags = shingles.groupBy("item").agg(
            (F.min("root") < F.max("root")).alias("is_common")
        )
        shared_shingles = _skew_join(
            shingles, shingle_flags.where("is_common").select("item"), "item"
        )
        return shared_shingles.groupBy("node").agg(
            expr("max(size) / count(*) - 1 AS novelty")
        )

    @property
    def _exact_threshold(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10**6)


def _text_digest() -> Column:
    return unhex(sha2(text_or_empty(), 256)).alias("digest")


def _row_key(digest: Column, doc_id: str = "doc_id") -> Column:
    """Build a join key shared only by duplicate rows, so frequent texts do not cause skew."""
    return struct(digest.alias("digest"), col(doc_id).alias("doc_id")).alias("row_key")


def _get_node_texts(nodes: DataFrame, docs: DataFrame) -> DataFrame:
    """Fetch the ``text`` of each ``node`` from the first document that has it."""
    node_lookup = Lookup.build(
        nodes.select(_row_key(col("digest"), "first_id"), "node"), "row_key"
    )
    texts = docs.select(
        _row_key(_text_digest()), text_or_empty().cast("binary").alias("text")
    )
    joined = node_lookup.join(texts, "inner", spread_by=())
    return materialize(joined.select("node", "text").dropDuplicates(["node"]))


def _skew_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: str,
    spread_by: Sequence[str] = ("node",),
) -> DataFrame:
    """Inner join ``rows`` with ``lookup_df`` on a potentially skewed ``key``."""
    return Lookup.build(lookup_df, key).join(rows, "inner", spread_by=spread_by)


def _with_roots(rows: DataFrame, roots: DataFrame) -> DataFrame:
    joined = Lookup.scan(roots, "node").join(rows, spread_by=())
    return joined.withColumn("root", coalesce("root", "node"))


def _unresolved_buckets(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Return the non-pivot members of buckets in which they span multiple classes.

    Each row includes its ``root``, the ``bucket_load`` and the bucket's ``largest`` class.
    """
    non_pivots = _with_roots(members.where("node != pivot").drop("pivot"), roots)
    classes = non_pivots.groupBy("bucket", "root").agg(F.sum("load").alias("load"))
    buckets = classes.groupBy("bucket").agg(
        count("*").alias("classes"),
        F.sum("load").alias("bucket_load"),
        F.max(struct("load", "root")).alias("largest"),
    )
    return materialize(
        _skew_join(non_pivots, buckets.where("classes > 1").drop("classes"), "bucket")
    )


def _tiles(members: DataFrame) -> DataFrame:
    """Replicate each member to every ``tile`` (pair of blocks in its bucket) containing its block.

    In an oversized bucket, the last blocks are reserved for the largest class and are not paired
    with each other.
    """
    is_oversized = col("bucket_load") > 1
    largest_load = when(is_oversized, col("largest.load")).otherwise(0.0)
    mixed_blocks = ceil(col("bucket_load") - largest_load)
    reserved_blocks = ceil(largest_load)
    is_reserved = is_oversized & (col("root") == col("largest.root"))
    node_hash = xxhash64("node")
    block = when(is_reserved, mixed_blocks + pmod(node_hash, reserved_blocks))
    partner_count = mixed_blocks + when(is_reserved, 0).otherwise(reserved_blocks)
    paired = members.select(
        "bucket",
        "root",
        "text",
        block.otherwise(pmod(node_hash, mixed_blocks)).alias("block"),
        explode(sequence(lit(0), partner_count - 1)).alias("partner"),
    )
    tile = shiftleft(least("block", "partner"), 32) + greatest("block", "partner")
    return paired.select("bucket", tile.alias("tile"), "root", "text")


def _meets_jaccard_threshold(
    overlap: ArrayLike, union: ArrayLike, threshold: Fraction
) -> ArrayLike:
    """Check ``overlap / union >= threshold`` using integer arithmetic to avoid rounding errors."""
    return overlap * threshold.denominator >= union * threshold.numerator


def _are_similar(left: bytes, right: bytes, width: int, threshold: Fraction) -> bool:
    bags = [bagminhash.hash_shingle_occurrences(text, width) for text in (left, right)]
    overlap = len(np.intersect1d(*bags, assume_unique=True))
    return _meets_jaccard_threshold(overlap, sum(map(len, bags)) - overlap, threshold)


def _find_tile_links(tile: pa.Table, width: int, threshold: Fraction) -> pa.Table:
    """Link each class to the smallest root it is connected to in the tile, omitting self-links."""
    bags = [
        bagminhash.hash_shingle_occurrences(text, width)
        for text in tile["text"].to_pylist()
    ]
    sizes = np.array([len(bag) for bag in bags])
    overlaps = bagminhash.pairwise_intersection_sizes(bags)
    roots = tile["root"].to_numpy()
    is_similar = _meets_jaccard_threshold(
        overlaps, sizes + sizes[:, None] - overlaps, threshold
    )
    adjacency = is_similar | (roots == roots[:, None])
    labels, prev_labels = roots, None
    while not np.array_equal(labels, prev_labels):
        labels, prev_labels = (
            np.where(adjacency, labels, labels.max()).min(axis=1),
            labels,
        )
    links = np.unique(np.column_stack((roots, labels))[roots != labels], axis=0)
    return pa.table({"node": links[:, 0], "root": links[:, 1]})
