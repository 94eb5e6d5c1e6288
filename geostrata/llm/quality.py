"""Quality filtering with thresholds learned per language and source, using only native Spark.

Metrics are computed once per document. Signal values are counted in logarithmic buckets (a DDSketch:
Masson, Rim and Lee, 2019), which gives quantiles with bounded relative error. Sketches merge by
adding counts, so the thresholds do not depend on how the data was partitioned, and sketches from
multiple batches can simply be unioned. Thresholds lie well outside the quartiles of their group,
so they reject nothing in a group without outliers.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    ceil,
    col,
    collect_list,
    concat_ws,
    explode,
    expr,
    get,
    least,
    length,
    lit,
    log,
    map_from_arrays,
    min_by,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from geostrata.functions.binding import let
from geostrata.llm.expressions import WORD_PATTERN, text_or_empty, split_words
from geostrata.operators.joins import Lookup
from geostrata.session import materialize

REPEAT_WINDOW = 8
SYMBOL_PATTERN = "[#*$%&|<>]"


@dataclass(frozen=True)
class Signal:
    """A quality signal, defined as a SQL ratio of metrics from :func:`compute_text_metrics`.

    ``slack`` widens the accepted range, for groups in which most documents have the same value.
    """

    name: str
    ratio: str
    slack: float
    two_sided: bool = False


SIGNALS = (
    Signal("word_length", "try_divide(word_chars, n_words)", 2.0, two_sided=True),
    Signal("symbols", "try_divide(n_symbols, n_words)", 0.1),
    Signal("capitals", "try_divide(n_capitals, word_chars)", 0.2),
    Signal("stutter", "try_divide(n_stutters, n_words)", 0.15),
    # Smooth the denominator so one duplicate line does not make a very short text an outlier.
    Signal("duplicate_lines", "n_dup_lines / (n_lines + 4)", 0.3),
)


def compute_text_metrics(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id``, ``lang``, ``source``, ``row_key`` and text metrics.

    The metrics are ``n_words``, ``word_chars`` (code points in words), ``n_symbols``,
    ``n_capitals``, ``n_stutters`` (words equal to the previous word), ``n_lines`` (lines containing
    a word), ``n_dup_lines`` (those that duplicate an earlier line) and ``n_repeat_words`` (words
    covered by a repeated 8-gram). All are 0 for null or empty text.
    """
    text = text_or_empty()
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    metrics = docs.select(
        "doc_id",
        "lang",
        "source",
        _row_key().alias("row_key"),
        _metrics_struct(
            n_symbols=regexp_count(text, lit(SYMBOL_PATTERN)),
            n_capitals=regexp_count(text, lit(r"\p{Lu}")),
        ).alias("characters"),
        let(split_words(text), _word_metrics).alias("words"),
        let(lines, _line_metrics).alias("lines"),
    )
    return metrics.select(
        "doc_id", "lang", "source", "row_key", "words.*", "characters.*", "lines.*"
    )


@dataclass(frozen=True)
class QualityRules:
    """Rejects documents that fail the base rules or are outliers for their language and source.

    Null or empty text has no words and fails the base rules. A null language or source is grouped
    like any other value. Metrics cover the full text, and duplicate rows are all counted and get
    the same result. Other columns are ignored, and empty input produces an empty result.

    Attributes:
        min_words, max_repeat_percent: The base rules, applied to every group.
        reach: IQR multiplier setting how far thresholds lie outside the quartiles, before slack.
        min_documents: Smaller groups fall back to language-level, then corpus-level thresholds.
        accuracy: Relative error of the sketch quantiles.
    """

    signals: tuple[Signal, ...] = SIGNALS
    min_words: int = 20
    max_repeat_percent: int = 30
    reach: float = 3.0
    min_documents: int = 100
    accuracy: float = 0.01

    def assess(self, docs: DataFrame, history: DataFrame | None = None) -> DataFrame:
        """Return :func:`compute_text_metrics` rows with ``base_failed``, ``outliers`` and ``kept``.

        ``outliers`` lists the signals that are out of range. ``history`` holds sketches of earlier
        data to include when computing the thresholds.
        """
        metrics = materialize(compute_text_metrics(docs))
        sketches = self.sketch(metrics)
        limits = self.limits(
            sketches if history is None else sketches.unionByName(history)
        )
        group_key = struct("lang", "source").alias("group")
        limits_by_group = Lookup.build(limits.select(group_key, "limits"), "group")
        joined = limits_by_group.join(
            metrics.select("*", group_key), spread_by=("row_key",)
        )

        def is_outlier(limit: Column) -> Column:
            return ~self._values()[limit["signal"]].between(limit["low"], limit["high"])

        too_repetitive = 100 * col("n_repeat_words") > self.max_repeat_percent * col(
            "n_words"
        )
        results = joined.select(
            *metrics.columns,
            ((col("n_words") < self.min_words) | too_repetitive).alias("base_failed"),
            F.filter("limits", is_outlier)["signal"].alias("outliers"),
        )
        return results.withColumn(
            "kept", expr("NOT base_failed AND size(outliers) = 0")
        )

    def filter(self, docs: DataFrame) -> DataFrame:
        """Return the rows of ``docs`` that pass the quality rules, unchanged."""
        rejected_keys = self.assess(docs).where("NOT kept").select("row_key").distinct()
        keyed_docs = docs.select(struct("*").alias("doc"), _row_key().alias("row_key"))
        valid_docs = Lookup.build(rejected_keys, "row_key").join(
            keyed_docs, "left_anti", spread_by=()
        )
        return valid_docs.select("doc.*")

    def sketch(self, metrics: DataFrame) -> DataFrame:
        """Return the document ``count`` per ``lang``, ``source``, ``signal`` and bucket ``value``.

        The value is null where the signal is undefined, e.g. for a text without words.
        """
        gamma = (1 + self.accuracy) / (1 - self.accuracy)
        upper_bound = F.pow(gamma, ceil(log("value") / math.log(gamma)))
        bucket_value = when(col("value") == 0, 0.0).otherwise(
            upper_bound * (1 - self.accuracy)
        )
        values = explode(self._values()).alias("signal", "value")
        observations = metrics.select("lang", "source", values)
        return observations.groupBy(
            "lang", "source", "signal", bucket_value.alias("value")
        ).count()

    def limits(self, sketches: DataFrame) -> DataFrame:
        """Compute effective ``limits`` (``signal``, ``low``, ``high``) per ``lang`` and ``source``."""
        scopes = explode(
            array(
                expr("named_struct('level', 0, 'names', array(lang, source))"),
                expr("named_struct('level', 1, 'names', array(lang))"),
                expr("named_struct('level', 2, 'names', array())"),
            )
        ).alias("scope")
        scoped = materialize(sketches).select("*", scopes)
        merged = scoped.groupBy("scope", "signal", "value").agg(
            F.sum("count").alias("count")
        )
        is_eligible = expr(f"documents >= {self.min_documents} OR scope.level = 2")
        quartiles = _compute_quartiles(merged).where(is_eligible)
        groups = scoped.select("lang", "source", "signal", "scope").distinct()
        most_specific_limits = (
            groups.join(quartiles, ["scope", "signal"])
            .groupBy("lang", "source", "signal")
            .agg(min_by(self._limit(), "scope.level").alias("limit"))
        )
        limits = sort_array(collect_list("limit")).alias("limits")
        return most_specific_limits.groupBy("lang", "source").agg(limits)

    def _values(self) -> Column:
        return self._by_signal(
            [expr(signal.ratio).cast("double") for signal in self.signals]
        )

    def _limit(self) -> Column:
        name = col("signal")
        slack = self._by_signal([lit(signal.slack) for signal in self.signals])[name]
        two_sided = self._by_signal([lit(signal.two_sided) for signal in self.signals])[
            name
        ]
        margin = self.reach * (col("upper") - col("lower")) + slack
        low = when(two_sided, col("lower") - margin).otherwise(0.0)
        return struct(name, low.alias("low"), (col("upper") + margin).alias("high"))

    def _by_signal(self, values: list[Column]) -> Column:
        return map_from_arrays(
            lit([signal.name for signal in self.signals]), array(*values)
        )


def _compute_quartiles(sketches: DataFrame) -> DataFrame:
    """Compute the ``documents`` count and ``lower`` and ``upper`` quartiles per scope and signal."""
    window = Window.partitionBy("scope", "signal")
    non_null_count = F.sum(when(col("value").isNotNull(), col("count")))
    ranked = sketches.withColumns(
        {
            "rank": non_null_count.over(window.orderBy("value")),
            "documents": non_null_count.over(window),
        }
    )
    return ranked.groupBy("scope", "signal", "documents").agg(
        expr("min(value) FILTER (WHERE 4 * rank >= documents) AS lower"),
        expr("min(value) FILTER (WHERE 4 * rank >= 3 * documents) AS upper"),
    )


def _row_key() -> Column:
    """Build a key distinguishing rows whose results may differ, even with null or duplicate IDs."""
    group_key = to_json(struct("lang", "source"))
    return struct("doc_id", xxhash64(group_key, "text").alias("content"))


def _metrics_struct(**counts: Column) -> Column:
    return struct(*(count.cast("long").alias(name) for name, count in counts.items()))


def _line_metrics(lines: Column) -> Column:
    duplicate_count = size(lines) - size(array_distinct(lines))
    return _metrics_struct(n_lines=size(lines), n_dup_lines=duplicate_count)


def _word_metrics(words: Column) -> Column:
    starts = sequence(lit(1), size(words) - (REPEAT_WINDOW - 1))
    windows = transform(
        starts, lambda start: concat_ws(" ", F.slice(words, start, REPEAT_WINDOW))
    )
    repeated_count = when(
        size(words) > REPEAT_WINDOW, let(windows, _count_repeated_ngram_words)
    ).otherwise(0)
    return _metrics_struct(
        n_words=size(words),
        word_chars=length(array_join(words, "")),
        n_stutters=size(F.filter(words, lambda word, i: word == get(words, i - 1))),
        n_repeat_words=repeated_count,
    )


def _count_repeated_ngram_words(windows: Column) -> Column:
    """Count the words covered by n-grams that occur more than once in ``windows``."""

    def find_duplicate_starts(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            prev_entry = get(sorted_entries, i - 1)
            next_entry = get(sorted_entries, i + 1)
            return (entry["words"] == prev_entry["words"]) | (
                entry["words"] == next_entry["words"]
            )

        return sort_array(F.filter(sorted_entries, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        increments = transform(
            starts,
            lambda start, i: least(start - get(starts, i - 1), lit(REPEAT_WINDOW)),
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    entries = transform(
        windows, lambda ngram, i: struct(ngram.alias("words"), i.alias("start"))
    )
    all_distinct = size(array_distinct(windows)) == size(windows)
    starts = let(sort_array(entries), find_duplicate_starts)
    return when(all_distinct, 0).otherwise(let(starts, count_covered_words))
