"""Formatting and validation of tool-calling chats, using only native Spark expressions.

Messages have ``conv_id``, ``turn``, ``role`` and ``text``. A call has the role ``tool_call``, a
``call_id``, a ``tool`` name, JSON arguments in ``text`` and, optionally, prerequisite call ids in
``depends_on``. A result has the role ``tool`` and the id of its call. Call ids are scoped to a
conversation. Tools have a ``tool`` name and ``parameters``, a JSON Schema string.

Invalid messages are kept, with their validation errors listed in ``problems``. Null text is treated
as empty, null turns sort first, null roles are omitted from the JSON, and messages with a null
``conv_id`` form one conversation. Duplicate rows are preserved, and ties are ordered by their JSON.
Text is never truncated, extra columns are ignored, and empty input produces empty output.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    expr,
    flatten,
    greatest,
    lit,
    monotonically_increasing_id,
    octet_length,
    size,
    sort_array,
    spark_partition_id,
    struct,
    to_json,
    when,
    xxhash64,
)

from geostrata.functions.binding import let
from geostrata.functions.documents import parse_json_value
from geostrata.llm.expressions import text_or_empty
from geostrata.llm.json_schema import find_violations
from geostrata.llm.offsets import compute_bucket_offsets
from geostrata.operators.joins import Lookup
from geostrata.session import (
    materialize,
    materialize_as_table,
    materialize_with_metrics,
)

CALL, RESULT = "tool_call", "tool"

_CALL_COLUMNS = {"call_id": "string", "tool": "string", "depends_on": "array<string>"}
_CALL_KEY = ["conversation", "call_id"]
_DEPENDENCY_KEY = ["conversation", "needed"]


def format_chats(
    messages: DataFrame,
    tools: DataFrame,
    part_messages: int = 4096,
    part_bytes: int = 16 << 20,
) -> DataFrame:
    """Format conversations as canonical JSON in ``chat``, with counts and distinct ``problems``.

    Each conversation produces one row per ``part``, numbered in order from 0, to bound task memory
    regardless of its length or turn values. A part is limited to ``part_messages`` messages or
    ``part_bytes`` of text. It exceeds the limit only to avoid splitting a message or a one-to-one
    call/result pair.
    """
    if not 0 < part_messages <= part_bytes:
        raise ValueError("part_messages must be positive and at most part_bytes")
    min_weight = part_bytes // part_messages
    weight = greatest("bytes", lit(min_weight))
    capacity = min_weight * part_messages
    chat_weights = (
        _normalise_messages(messages)
        .groupBy("conversation")
        .agg(F.sum(weight).alias("load"))
    )
    oversized = Lookup.build(
        chat_weights.where(col("load") > capacity).drop("load"), "conversation"
    )

    linked = link_messages(messages, tools).withColumn(
        "conversation", struct("conv_id")
    )
    with_part = linked.withColumn("part", lit(0).cast("long"))
    if oversized.size_bytes:
        salt_cols = ("place", "json")
        split_chats = _assign_parts(
            oversized.join(linked, "left_semi", spread_by=salt_cols), weight, capacity
        )
        with_part = oversized.join(
            with_part, "left_anti", spread_by=salt_cols
        ).unionByName(split_chats)

    sorted_json = sort_array(collect_list(struct("place", "json")))["json"]
    return with_part.groupBy("conv_id", "part").agg(
        count("*").alias("n_messages"),
        count_if(col("role") == CALL).alias("n_calls"),
        sort_array(array_distinct(flatten(collect_list("problems")))).alias("problems"),
        concat(lit("["), array_join(sorted_json, ","), lit("]")).alias("chat"),
    )


def link_messages(messages: DataFrame, tools: DataFrame) -> DataFrame:
    """Return each message's ``conv_id``, ``role``, sort key ``place``, ``json`` and ``problems``.

    Messages sort by turn, except that a call sorts after its dependencies and is immediately
    followed by its results. The JSON is compact, with sorted keys and normalised numbers. ``bytes``
    is the text size, and ``is_paired`` flags ids with exactly one call and one result.
    """
    normalised = _normalise_messages(messages)
    is_tool_message = col("role").isin(CALL, RESULT).eqNullSafe(True)
    tool_messages = normalised.where(is_tool_message)
    formatted_plain_messages = normalised.where(~is_tool_message).select(
        "conversation.conv_id",
        "role",
        _message_sort_key(col("turn"), lit(0), col("turn"), lit(None).cast("string")),
        _to_canonical_json(content=col("text"), role=col("role")),
        array().cast("array<string>").alias("problems"),
        "bytes",
        lit(False).alias("is_paired"),
    )

    # The build side has one row per join key, so the join cannot fan out.
    linked = tool_messages.join(
        _summarise_calls(tool_messages).hint("shuffle_hash"), _CALL_KEY, "left"
    )
    schemas = tools.groupBy("tool").agg(
        expr("coalesce(min(parameters), '{}') AS schema")
    )
    with_schema = Lookup.build(schemas, "tool").join(
        linked, spread_by=(*_CALL_KEY, "turn")
    )
    parsed = with_schema.withColumn("value", parse_json_value(col("text")))

    is_call = col("role") == CALL
    value = col("value")
    text = col("text")
    called_at = coalesce("called_at", "turn")
    ready_at = coalesce("ready.turn", called_at)
    step = coalesce("ready.step", lit(0))
    formatted_tool_messages = parsed.select(
        "conversation.conv_id",
        "role",
        _message_sort_key(ready_at, step, called_at, col("call_id")),
        _to_canonical_json(
            arguments=when(is_call, value),
            call_id=col("call_id"),
            content=when(~is_call, coalesce(value, text.cast("variant"))),
            depends_on=when(is_call & (size("depends_on") > 0), col("depends_on")),
            role=col("role"),
            tool=when(is_call, col("tool")).otherwise(col("called_tool")),
            unparsed_arguments=when(is_call & value.isNull(), text),
        ),
        _validation_errors(is_call).alias("problems"),
        "bytes",
        expr("times_called <=> 1 AND times_answered <=> 1 AS is_paired"),
    )
    return formatted_plain_messages.union(formatted_tool_messages)


def _assign_parts(linked: DataFrame, weight: Column, capacity: int) -> DataFrame:
    """Add a ``part`` number based on the start offset of each message or its call/result pair.

    Messages are range-partitioned so that neither a long conversation nor a heavily duplicated row
    is concentrated in one task.
    """
    pair_key = col("place").dropFields("is_result", "logged_at").alias("exchange")
    row_key = struct("place", xxhash64("json"), monotonically_increasing_id())
    unit_key = struct(pair_key, when(~col("is_paired"), row_key).alias("single"))
    keyed = materialize_as_table(linked.withColumn("unit", unit_key))
    partitioned = keyed.repartitionByRange("conversation", "unit")
    bucketed = materialize_as_table(
        partitioned.withColumn("bucket", spark_partition_id())
    )

    bucket_offsets = compute_bucket_offsets(bucketed, "conversation", weight).select(
        "bucket_start"
    )
    running_window = Window.partitionBy(*bucket_offsets.keys).orderBy("unit")
    unit_window = running_window.rangeBetween(Window.currentRow, Window.currentRow)
    start_offset = (
        col("bucket_start")
        + F.sum(weight).over(running_window)
        - F.sum(weight).over(unit_window)
    )
    part = call_function("div", start_offset, lit(capacity))
    return bucket_offsets.join(bucketed, spread_by=()).select(
        *linked.columns, part.alias("part")
    )


def _normalise_messages(messages: DataFrame) -> DataFrame:
    """Normalise the message schema, using nulls for tool-call columns that plain chats may lack."""
    optional_cols = {
        name: (col(name) if name in messages.columns else lit(None)).cast(data_type)
        for name, data_type in _CALL_COLUMNS.items()
    }
    return messages.select(
        struct("conv_id").alias("conversation"),
        coalesce(col("turn").cast("long"), lit(-1)).alias("turn"),
        "role",
        text_or_empty().alias("text"),
        octet_length(text_or_empty()).alias("bytes"),
        optional_cols["call_id"].alias("call_id"),
        optional_cols["tool"].alias("tool"),
        sort_array(array_distinct(array_compact(optional_cols["depends_on"]))).alias(
            "depends_on"
        ),
    )


def _summarise_calls(tool_messages: DataFrame) -> DataFrame:
    """Return one row per call id with usage counts, ``ready`` position and dependency errors."""
    is_call = col("role") == CALL
    first_call = F.min(when(is_call, struct("turn", "tool")))
    call_stats = materialize(
        tool_messages.where("call_id IS NOT NULL")
        .groupBy(_CALL_KEY)
        .agg(
            first_call["turn"].alias("called_at"),
            first_call["tool"].alias("called_tool"),
            count_if(is_call).alias("times_called"),
            count_if(~is_call).alias("times_answered"),
        )
    )
    start_positions = call_stats.where("times_called > 0").selectExpr(
        *_CALL_KEY,
        "named_struct('turn', called_at, 'step', 0, 'chain', array(call_id)) AS start",
    )
    dependencies = tool_messages.where(is_call).select(
        *_CALL_KEY, explode("depends_on").alias("needed")
    )
    edges = materialize(
        dependencies.distinct()
        .join(start_positions, _CALL_KEY)
        .join(
            start_positions.toDF(*_DEPENDENCY_KEY, "needed_start"),
            _DEPENDENCY_KEY,
            "left",
        )
    )
    deferred, circular = _topological_order(edges.where("needed_start IS NOT NULL"))
    dangling = edges.where("needed_start IS NULL").select(_CALL_KEY).distinct()
    return (
        call_stats.join(deferred, _CALL_KEY, "left")
        .join(circular.withColumn("is_circular", lit(True)), _CALL_KEY, "left")
        .join(dangling.withColumn("is_dangling", lit(True)), _CALL_KEY, "left")
    )


def _topological_order(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the deferred calls with their ``ready`` positions, and the calls that close a cycle.

    Until convergence, any call that does not sort after a dependency is moved one step past it.
    Ordered input takes one pass; otherwise each edge of the longest out-of-order chain adds a pass.
    Each update records the chain that caused it, and a call is never moved by a chain containing it.
    """
    deferred = edges.selectExpr(*_CALL_KEY, "start AS ready").limit(0)
    while True:
        positions = (
            edges.join(deferred, _CALL_KEY, "left")
            .join(
                deferred.toDF(*_DEPENDENCY_KEY, "needed_ready"), _DEPENDENCY_KEY, "left"
            )
            .selectExpr(
                *_CALL_KEY,
                "coalesce(ready, start) AS own",
                "coalesce(needed_ready, needed_start) AS other",
            )
        )
        out_of_order = positions.where(
            "(own.turn, own.step) <= (other.turn, other.step)"
        ).selectExpr(
            *_CALL_KEY,
            "array_contains(other.chain, call_id) AS closes_cycle",
            "named_struct('turn', other.turn, 'step', other.step + 1,"
            " 'chain', array_append(other.chain, call_id)) AS ready",
        )
        out_of_order, metrics = materialize_with_metrics(
            out_of_order, moves=expr("count_if(NOT closes_cycle)")
        )
        if not metrics["moves"]:
            return deferred, out_of_order.select(_CALL_KEY).distinct()
        updates = deferred.union(
            out_of_order.where("NOT closes_cycle").drop("closes_cycle")
        )
        deferred = materialize_as_table(
            updates.groupBy(_CALL_KEY).agg(expr("max(ready) ready"))
        )


def _message_sort_key(
    turn: Column, step: Column, called_at: Column, call_id: Column
) -> Column:
    return struct(
        turn.alias("turn"),
        step.alias("step"),
        called_at.alias("called_at"),
        call_id.alias("call_id"),
        col("role").eqNullSafe(RESULT).alias("is_result"),
        col("turn").alias("logged_at"),
    ).alias("place")


def _to_canonical_json(**fields: Column) -> Column:
    sorted_fields = (fields[name].alias(name) for name in sorted(fields))
    return to_json(struct(*sorted_fields), {"ignoreNullFields": "true"}).alias("json")


def _validation_errors(is_call: Column) -> Column:
    n_calls, n_results = (
        coalesce(name, lit(0)) for name in ("times_called", "times_answered")
    )

    def build_errors(schema: Column) -> Column:
        checks = {
            "duplicate_call": is_call & (n_calls > 1),
            "missing_result": is_call & (n_results == 0),
            "unknown_dependency": is_call & col("is_dangling"),
            "dependency_cycle": is_call & col("is_circular"),
            "unknown_tool": is_call & col("schema").isNull(),
            "unreadable_schema": is_call & col("schema").isNotNull() & schema.isNull(),
            "unreadable_arguments": is_call & col("value").isNull(),
            "orphan_result": ~is_call & (n_calls == 0),
            "duplicate_result": ~is_call & (n_results > 1),
        }
        error_codes = array_compact(
            array(*(when(failed, name) for name, failed in checks.items()))
        )
        schema_violations = when(
            col("value").isNotNull(), find_violations(col("value"), schema)
        )
        return concat(error_codes, coalesce(schema_violations, array()))

    return let(when(is_call, parse_json_value(col("schema"))), build_errors)
