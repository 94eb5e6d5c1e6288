"""Detect PII by bootstrapped contextual extraction, using only native Spark operations.

Regexes with validators detect email addresses, IP addresses, card numbers and phone numbers, which
serve as seeds. The words around any identifier-like string are its lexical patterns, forming a
bipartite graph of patterns and instances. Each iteration scores a pattern by the confidence of the
distinct instances it occurs with, and high-scoring patterns propagate confidence to their other
instances (Agichtein and Gravano, 2000). Instances found this way are reported in any context.
"""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import count
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    explode,
    forall,
    get,
    inline,
    isnotnull,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    regexp_extract_all,
    regexp_replace,
    reverse,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    try_element_at,
    when,
)

from geostrata.functions.binding import let
from geostrata.llm.expressions import scan, text_or_empty, split_words
from geostrata.operators.joins import Lookup
from geostrata.session import materialize

_CONTEXT_CHARS = 64


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_ip(value: Column) -> Column:
    return forall(split(value, r"\."), lambda octet: octet.cast("double") <= 255)


def _is_card(value: Column) -> Column:
    def luhn_term(digit: Column, index_from_right: Column) -> Column:
        scaled = digit.cast("int") * (1 + index_from_right % 2)
        return when(scaled > 9, scaled - 9).otherwise(scaled)

    terms = transform(split(reverse(_extract_digits(value)), ""), luhn_term)
    passes_luhn = aggregate(terms, lit(0), lambda acc, term: acc + term) % 10 == 0
    return when(length(_extract_digits(value)).between(16, 19), passes_luhn).otherwise(
        False
    )


def _is_phone(value: Column) -> Column:
    return length(_extract_digits(value)).between(8, 15)


def _is_identifier(value: Column) -> Column:
    return (length(value) >= 6) & (
        (length(_extract_digits(value)) >= 3) | value.contains("@")
    )


@dataclass(frozen=True)
class Detector:
    """Detects the leftmost non-overlapping matches of ``pattern``, filtered by ``accepts``."""

    kind: str
    pattern: str
    accepts: Callable[[Column], Column] = isnotnull


# The possessive quantifiers and lookbehinds do not change what matches. They keep matching linear
# and prevent stack overflows on very long runs of letters or digits.
SEED_DETECTORS = (
    Detector(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    ),
    Detector("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _is_ip),
    Detector("card", r"[0-9](?:[\x20-]?[0-9])++", _is_card),
    Detector("phone", r"\+[0-9][\x20().0-9-]+[0-9]", _is_phone),
)
CANDIDATE_DETECTOR = Detector(
    "identifier",
    r"(?<![\p{L}0-9._@/+-])(?=[A-Za-z._/+-]*+[0-9@])[A-Za-z0-9]++(?:[._@/+-][A-Za-z0-9]++)*+",
    _is_identifier,
)
_DETECTORS = (*SEED_DETECTORS, CANDIDATE_DETECTOR)


@dataclass(frozen=True)
class ExtractionResult:
    """The detected PII spans and learned context patterns.

    Attributes:
        documents: One row per input row, with ``doc_id`` and ``spans`` (``kind``, ``start``,
            ``end``, ``confidence``) sorted by kind, then start. Offsets are in code points, and
            ``end`` is exclusive.
        patterns: Each trusted ``pattern`` with its ``confidence``.
    """

    documents: DataFrame
    patterns: DataFrame


@dataclass(frozen=True)
class PiiExtractor:
    """Extracts all seeds, plus instances found through trusted patterns (kind ``identifier``).

    Seeds of different kinds may overlap; an identifier never overlaps a seed. Texts are scanned in
    full, and null or empty texts have no spans. Every input row produces one output row, including
    duplicates and rows with a null ID, but duplicates do not affect confidence. Other columns are
    ignored, and empty input produces an empty result.

    Attributes:
        turns: Maximum number of iterations. By default, iterates until the confidences converge.
        min_confidence: Minimum score for a pattern to be trusted.
        doubt: Smoothing term: the number of zero-confidence instances added when scoring a pattern.
        damping: Fraction of its best pattern's score that an instance receives.
    """

    turns: int | None = None
    min_confidence: float = 0.7
    doubt: float = 2.0
    damping: float = 0.95

    def __post_init__(self) -> None:
        if self.turns is not None and self.turns < 1:
            raise ValueError("turns must be positive")
        if self.doubt < 0 or not 0 <= self.damping <= 1:
            raise ValueError(
                "doubt must not be negative, and damping must lie between 0 and 1"
            )

    def extract(
        self, docs: DataFrame, known_seeds: DataFrame | None = None
    ) -> ExtractionResult:
        """Extract PII from ``docs``. ``known_seeds`` may add seeds in an ``instance`` column."""
        scanned = docs.select(
            "doc_id", _extract_mentions(text_or_empty()).alias("mentions")
        )
        indexed_docs = materialize(
            scanned.withColumn("row", monotonically_increasing_id())
        )
        mentions = materialize(
            _drop_overlapping_candidates(indexed_docs.select("row", inline("mentions")))
        )

        seeds = mentions.where("is_seed").select("instance")
        if known_seeds is not None:
            seeds = seeds.union(known_seeds.select("instance"))
        graph = mentions.select(
            "instance", explode(_context_patterns()).alias("pattern")
        ).distinct()
        patterns, instances = self._bootstrap(materialize(graph), seeds)

        candidates = instances.join(
            mentions.where("NOT is_seed"), "inner", spread_by=("row",)
        )
        seed_mentions = mentions.where("is_seed").withColumn("confidence", lit(1.0))
        span = struct("kind", "start", "end", "confidence").alias("span")
        sorted_spans = sort_array(collect_list(struct("rank", span)))["span"].alias(
            "spans"
        )
        spans = seed_mentions.unionByName(candidates).groupBy("row").agg(sorted_spans)
        documents = indexed_docs.join(spans, "row", "left").select(
            "doc_id", coalesce("spans", array()).alias("spans")
        )
        return ExtractionResult(documents, patterns.rows)

    def _bootstrap(self, graph: DataFrame, seeds: DataFrame) -> tuple[Lookup, Lookup]:
        """Return ``confidence`` lookups for trusted patterns and for seed and discovered instances.

        Confidences never decrease, have fixed precision and cannot exceed 1, so the loop terminates.
        It has converged once neither the pattern count nor the exact confidence sum increases.
        """
        seed_scores = materialize(seeds.distinct().withColumn("confidence", lit(1.0)))
        instances = Lookup.scan(seed_scores, "instance")
        prev_totals = (0, 0)
        for _ in range(self.turns) if self.turns else count():
            score = F.round(F.sum("confidence") / (F.count("*") + self.doubt), 9)
            edges = instances.join(graph, spread_by=("pattern",))
            scored = edges.groupBy("pattern").agg(score.alias("confidence"))
            trusted = scored.where(col("confidence") >= self.min_confidence)
            patterns = Lookup.build(trusted, "pattern")
            exact_confidence = col("confidence").cast("decimal(10, 9)")
            totals = patterns.rows.agg(
                F.count("*"), coalesce(F.sum(exact_confidence), lit(0))
            ).first()
            if totals <= prev_totals:
                break
            prev_totals = totals

            edges = patterns.join(graph, "inner", spread_by=("instance",))
            propagated_scores = edges.select(
                "instance", col("confidence") * self.damping
            )
            max_scores = (
                seed_scores.union(propagated_scores)
                .groupBy("instance")
                .max("confidence")
            )
            instances = Lookup.build(
                max_scores.toDF("instance", "confidence"), "instance"
            )
        return patterns, instances


def _extract_mentions(text: Column) -> Column:
    """Extract seed and candidate mentions, each with its ``before`` and ``after`` context."""

    def run_detectors(prefiltered_text: Column) -> Column:
        return concat(
            *(
                _find_matches(prefiltered_text, *ranked)
                for ranked in enumerate(_DETECTORS)
            )
        )

    return let(when(text.rlike("[0-9@]"), text).otherwise(""), run_detectors)


def _find_matches(text: Column, rank: int, detector: Detector) -> Column:
    """Find a detector's matches, deriving offsets from the running total of match and gap lengths."""

    def build_mentions(values: Column, gaps: Column) -> Column:
        lengths = transform(values, lambda value, i: length(gaps[i]) + length(value))
        return transform(
            scan(lengths, add),
            lambda end, i: struct(
                lit(rank).alias("rank"),
                lit(detector.kind).alias("kind"),
                lit(detector in SEED_DETECTORS).alias("is_seed"),
                (end - length(values[i])).alias("start"),
                end.alias("end"),
                values[i].alias("instance"),
                substring(gaps[i], -_CONTEXT_CHARS, _CONTEXT_CHARS).alias("before"),
                substring(gaps[i + 1], 1, _CONTEXT_CHARS).alias("after"),
            ),
        )

    def locate_matches(values: Column) -> Column:
        gaps = when(size(values) > 0, split(text, detector.pattern))
        return let(gaps, lambda bound_gaps: build_mentions(values, bound_gaps))

    matches = let(regexp_extract_all(text, lit(detector.pattern), 0), locate_matches)
    return F.filter(matches, lambda match: detector.accepts(match["instance"]))


def _drop_overlapping_candidates(mentions: DataFrame) -> DataFrame:
    """Drop candidates that overlap a seed in the same row."""
    forward = Window.partitionBy("row").orderBy("start")
    backward = Window.partitionBy("row").orderBy(desc("start"))
    seed_end = F.max(when(col("is_seed"), col("end"))).over(forward)
    seed_start = F.min(when(col("is_seed"), col("start"))).over(backward)
    overlaps_seed = (seed_end > col("start")) | (seed_start < col("end"))
    flagged = mentions.withColumn("touches", overlaps_seed)
    return flagged.where("is_seed OR touches IS NOT TRUE").drop("touches")


def _context_patterns() -> Column:
    """Build a mention's patterns: the previous word, the previous two, and one word on each side."""

    def tokenize_context(side: str) -> Column:
        return split_words(regexp_replace(lower(side), "[0-9]+", "0"))

    def build_patterns(words_before: Column) -> Column:
        prev_word, second_prev_word = (
            try_element_at(words_before, lit(i)) for i in (-1, -2)
        )
        base_pattern = concat(prev_word, lit(" _"))
        space = lit(" ")
        next_word = get(tokenize_context("after"), 0)
        return array(
            base_pattern,
            concat(second_prev_word, space, base_pattern),
            concat(base_pattern, space, next_word),
        )

    return array_compact(let(tokenize_context("before"), build_patterns))
