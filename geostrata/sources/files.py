"""File system operations missing from the DataFrame API, for any Hadoop-compatible storage."""

import uuid
from contextlib import closing

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def generate_unique_name() -> str:
    """Generate a unique file or directory name."""
    return uuid.uuid4().hex


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted, non-hidden names in ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith((".", "_")))


def size_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory within one file system. The parent of ``target`` must exist."""
    fs, source_path = _resolve_hadoop_path(spark, source)
    if not fs.rename(source_path, _resolve_hadoop_path(spark, target)[1]):
        raise OSError(f"could not move {source} to {target}")


def remove_work_dir(spark: SparkSession, folder: str) -> None:
    """Recursively delete a working directory the caller just wrote. Never pass a table path."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    fs.delete(hadoop_path, True)


def read_text(spark: SparkSession, path: str) -> str:
    """Return the contents of a small file, or an empty string if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return ""
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create or overwrite a small file with ``text``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path)) as stream:
        stream.write(text.encode())
