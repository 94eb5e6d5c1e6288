"""Corpus preprocessing pipeline that converts raw documents to token ids in training order.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage,
which is materialized as Parquet in between. All stages but the last return complete rows of
``docs``, preserving extra columns regardless of their names. Every stage processes texts without
truncation, accepts nulls in any column, and returns an empty result for empty input.
"""

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from geostrata.llm.bpe import BpeTokenizer
from geostrata.llm.exact_dedup import ExactDedup
from geostrata.llm.near_dedup import NearDedup
from geostrata.llm.quality import QualityRules
from geostrata.llm.queries import read_documents, build_default_curriculum
from geostrata.session import build_session, materialize_as_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows failing the quality rules, including null and empty texts. Duplicates are kept."""
    return QualityRules().filter(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping exactly one row with the largest id. Null counts as empty."""
    return ExactDedup(keep="largest").drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate cluster. Texts without words form a single cluster."""
    return NearDedup().drop_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample and order rows according to the curriculum. Null is treated as a separate source."""
    return build_default_curriculum(docs).arrange(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``ids`` (empty for null text), token count and decoded text hash."""
    encoded_df = BpeTokenizer(spark).encode(docs, decode_again=True)
    return encoded_df.selectExpr(
        "doc_id",
        "ids",
        "bigint(size(ids)) AS n_tokens",
        "sha2(decoded, 256) AS decoded_sha256",
    )


STAGES = [
    ("quality_rules", keep_good_documents),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("mix_sources", mix_sources),
    ("bpe_encode", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents.parquet`` in ``sf_dir``. Empty input yields an empty result."""
    *upstream_stages, (_, final_stage) = STAGES
    docs = read_documents(spark, sf_dir)
    for _, stage in upstream_stages:
        docs = materialize_as_table(stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline from the command line."""
    parser = ArgumentParser(description=__doc__)
    parser.add_argument(
        "--data", required=True, help="folder that holds documents.parquet"
    )
    parser.add_argument(
        "--output", required=True, help="new Parquet folder for the token ids"
    )
    args = parser.parse_args(argv)
    run(build_session("corpus pipeline"), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
