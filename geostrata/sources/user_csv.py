"""Parse user CSV files line by line, flagging malformed lines instead of failing the job."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    from_csv,
    inline_outer,
    isnotnull,
    isnull,
    monotonically_increasing_id,
    struct,
    translate,
    when,
)

from geostrata import schemas

_CSV_OPTIONS = {"escape": '"', "columnNameOfCorruptRecord": "malformed"}

# Required formats for typed fields; Spark's casts alone would trim and parse leniently.
_PATTERNS = {schemas.INT: r"\A[+-]?\d+\z", schemas.DATE: r"\A(?!0000)\d{4}-\d\d-\d\d\z"}


def parse_lines(
    lines: DataFrame, header: Sequence[str] = tuple(schemas.USER.names)
) -> DataFrame:
    """Parse the ``csv_line`` column into typed user fields and an ``accepted`` flag.

    A line is accepted if it has exactly the fields in ``header``, a ``user_id``, and an age and a
    date that are valid or empty. Values are not trimmed. Rejected lines get null user fields.
    """
    string_schema = ", ".join(f"`{name}` string" for name in (*header, "malformed"))
    parsed = from_csv("csv_line", string_schema, _CSV_OPTIONS)
    parsed_df = lines.select("*", inline_outer(array(parsed)))

    is_accepted = isnull("malformed") & isnotnull("user_id")
    typed_columns = {}
    for field in schemas.USER:
        value = raw_value = col(field.name)
        if pattern := _PATTERNS.get(field.dataType):
            value = when(raw_value.rlike(pattern), raw_value.try_cast(field.dataType))
            is_accepted &= raw_value.isNull() | value.isNotNull()
        typed_columns[field.name] = when(col("accepted"), value)
    validated_df = parsed_df.withColumn("accepted", is_accepted).withColumns(
        typed_columns
    )
    return validated_df.select(*lines.columns, "accepted", *schemas.USER.names)


def parse_exports(export_lines: DataFrame) -> DataFrame:
    """Apply :func:`parse_lines` to numbered lines, skipping each file's header and empty lines."""
    return parse_lines(export_lines.where("line_no != 1 AND csv_line != ''"))


def read_register_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files that share a header, in any column order, and apply :func:`parse_lines`.

    Only headers and empty lines are skipped. ``at`` is a sort key that orders lines by file path,
    then by position in the file.
    """
    header = spark.read.csv(path, header=True).columns
    if missing := [name for name in schemas.USER.names if name not in header]:
        raise ValueError(f"the header of {path} lacks {', '.join(missing)}")
    position = struct(
        "_metadata.file_path",
        "_metadata.file_block_start",
        monotonically_increasing_id(),
    )
    lines = spark.read.text(path).select(
        col("value").alias("csv_line"), position.alias("at")
    )
    is_header = translate("csv_line", '"', "") == ",".join(header)
    return parse_lines(lines.where(~is_header & (col("csv_line") != "")), header)
