"""Predefined corpus queries. Each applies one operator to ``documents.parquet`` in a directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    get,
    lit,
    sha2,
    size,
    transform,
)

from geostrata.llm.bpe import BpeTokenizer
from geostrata.llm.context_mixing import ContextMixer
from geostrata.llm.curriculum import Curriculum, build_round_robin_schedule
from geostrata.llm.exact_dedup import ExactDedup
from geostrata.llm.expressions import text_or_empty, word_count
from geostrata.llm.near_dedup import NearDedup
from geostrata.llm.pii import CANDIDATE_DETECTOR, SEED_DETECTORS, PiiExtractor
from geostrata.llm.quality import QualityRules
from geostrata.llm.sharding import ShardPacker, compute_document_sizes
from geostrata.llm.unigram import UnigramModel
from geostrata.session import materialize

# Weights at the start, middle and end of training. The curves average 3, 1 and 2.
WEIGHT_CURVES = ((4.5, 3.0, 1.5), (0.5, 1.0, 1.5), (1.0, 3.0, 1.0))

EXACT_DUPLICATE_GROUPS_SQL = """
SELECT doc_id,
       max(doc_id) OVER copies AS keep_id,
       count(*) OVER copies AS group_size,
       doc_id = max(doc_id) OVER copies AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus, with ``doc_id``, ``text``, ``lang``, ``source`` and any extra columns."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def build_default_curriculum(docs: DataFrame) -> Curriculum:
    """Build a curriculum with a budget of 1.5x the corpus and at most two epochs per source."""
    return Curriculum(
        build_round_robin_schedule(docs, WEIGHT_CURVES), budget=1.5, max_epochs=2
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's context-mixing log10 probability and its unigram ``base_score``.

    Both models are trained on six sevenths of the documents; the rest are marked ``held_out``.
    """
    docs = read_documents(spark, data_dir)
    is_held_out = (crc32(col("doc_id").cast("string")) % 7).eqNullSafe(2)
    train_docs = docs.where(~is_held_out)
    unigram = UnigramModel.fit(train_docs)
    mixer = ContextMixer().fit(train_docs)
    passthrough_cols = (
        col("doc_id"),
        is_held_out.alias("held_out"),
        mixer.look_up().alias("found"),
    )
    base_scores = unigram.score(docs, *passthrough_cols).withColumnRenamed(
        "log10_probability", "base_score"
    )
    return mixer.complete(
        base_scores, col("found"), *map(col, base_scores.drop("found").columns)
    ).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        lit(unigram.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        col("log10_probability").alias("score"),
        "bits_per_byte",
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to its canonical copy: the exact duplicate with the largest id."""
    return ExactDedup(keep="largest").owners(read_documents(spark, data_dir))


def near_duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster (five-word shingles, similarity >= 0.8)."""
    return NearDedup().classes(read_documents(spark, data_dir))


def curriculum_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count and training positions, ordered by first use."""
    docs = read_documents(spark, data_dir)
    word_counts = materialize(
        docs.select("doc_id", "source", word_count().alias("words"))
    )
    plan = build_default_curriculum(word_counts).plan(word_counts, col("words"))
    mix = plan.select(
        "doc.doc_id", "size", "source_size", "target", "taken", "positions"
    )
    return mix.orderBy(get("positions", 0).asc_nulls_last(), "doc_id")


def quality_filter_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, filter decision and violated thresholds."""
    results = QualityRules().assess(read_documents(spark, data_dir))
    metric_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    outliers = array_join("outliers", ",").alias("outliers")
    return results.select("doc_id", *metric_cols, "base_failed", "kept", outliers)


def pii_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans as ``kind:start:end``, with counts and a seed span hash."""

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(formatted, ",")

    def count_spans(kind: str) -> Column:
        return size(F.filter("spans", lambda span: span.kind == kind)).cast("long")

    seed_spans = F.filter("spans", lambda span: span.kind != CANDIDATE_DETECTOR.kind)
    extraction = PiiExtractor().extract(read_documents(spark, data_dir))
    return extraction.documents.select(
        "doc_id",
        *(
            count_spans(detector.kind).alias(f"n_{detector.kind}")
            for detector in SEED_DETECTORS
        ),
        sha2(format_spans(seed_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and hashes of its token ids and decoded text."""
    encoded = BpeTokenizer(spark).encode(
        read_documents(spark, data_dir), decode_again=True
    )
    return encoded.select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(",", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of 16 shards balanced by bytes, words and rows."""
    docs = read_documents(spark, data_dir)
    sized_docs = compute_document_sizes(
        docs.select("doc_id", "text", crc32(text_or_empty()).alias("text_crc32"))
    )
    without_text = materialize(
        sized_docs.withColumn("doc", col("doc").dropFields("text"))
    )
    return (
        ShardPacker(shards=16)
        .assign(without_text)
        .selectExpr(
            "doc.doc_id",
            "bytes AS size",
            "doc.text_crc32",
            "'bytes' AS law",
            "shard",
            "slot",
            "CAST(NULL AS INT) AS grown_shard",
        )
    )
