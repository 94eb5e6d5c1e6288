"""Spark and Hadoop options for table writes, with the rationale for each."""

import secrets

# Set on each write to override the session's partition overwrite mode.
STATIC_OVERWRITE = {"partitionOverwriteMode": "static", "overwriteSchema": "true"}
DYNAMIC_OVERWRITE = {"partitionOverwriteMode": "dynamic"}

# File count matters as much as data size in a partitioned write, so even small ones use all tasks.
FULL_PARALLELISM = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1b"}

# Snappy only compresses repeated sequences, so it barely shrinks IDs, timestamps and coordinates.
ZSTD_COMPRESSION = {"spark.sql.parquet.compression.codec": "zstd"}

# Each task sorts its output by partition. Without a shuffle it sorts its entire input split, so
# keep splits small enough to avoid spilling.
SMALL_INPUT_SPLITS = {
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.files.openCostInBytes": "1m",
}


def isolated_append_options() -> dict[str, str]:
    """Give an append its own work directory so it cannot commit files left by a killed append."""
    return {"mapreduce.job.application.attempt.id": str(secrets.randbits(31))}
