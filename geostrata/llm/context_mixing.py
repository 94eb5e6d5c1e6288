"""Text scoring with online logistic context mixing (Mahoney, 2005).

Text is encoded bit by bit. Each predictor keeps a pair of counters per context, which consists of
some preceding bytes and the bits seen so far in the current byte. The mixer computes a weighted sum
of the predictors' logits, using a gate to select weights by predictor confidence. An adaptive
probability map (APM) then refines that sum.

Each task trains online on its own partition: it predicts the next chunk of text, updates the mixer
weights and APM by gradient descent, and only then adds the chunk to its counts. Spark sums the
tasks' counts and averages their parameters, weighted by usage. The merged model is frozen for
scoring, so a document's score does not depend on neighbouring documents.

The counter pairs for one nibble form a block. Its key encodes the order and the full context, so
contexts never collide. Blocks are stored in a DataFrame regardless of their number. The most
frequent are broadcast, up to a size limit, for map-side lookup; the remaining rare ones are joined.

Identical byte windows get identical predictions, so each distinct window is evaluated only once.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    explode,
    explode_outer,
    length,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)

from geostrata.llm.expressions import text_or_empty
from geostrata.llm.tasks import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    cache_per_worker,
    set_default_arrow_batch_size,
    slice_by_size,
)
from geostrata.session import materialize, materialize_as_table

# The only whitespace in normalized text is single spaces, so these sentinels never occur in it.
_PADDING, _END = b"\t" * 7, b"\n"

# A counter pair gains one confidence level at each of these total counts.
_CONFIDENCE_THRESHOLDS = (1, 3, 16)
_LOGIT_SCALE = 256
_APM_RADIUS = 12
_APM_BINS = 2 * _APM_RADIUS + 1

_FIRST_STRETCH = 1 << 10
_LONGEST_STRETCH = 1 << 22
_WINDOWS_PER_STEP = 2048
_WINDOWS_PER_CHUNK = 1 << 19
_WINDOWS_PER_BATCH = 1 << 16
_CACHE_BITS = 22

# Each window takes eight bytes, so limit how much text is converted to windows at a time.
_TEXT_SLICE_BYTES = 1 << 19

# A block is a 1-indexed binary tree of 15 counter pairs, broadcast as a key and its predictions.
_BLOCK_PAIRS = 16
_BLOCK_BYTES = 8 + 2 * _BLOCK_PAIRS

# Joined costs are summed as fixed-point integers so the result is independent of row order.
_COST_SCALE = 1 << 24

# Each task emits its window counts and its usage-weighted parameters as separate rows.
_TRAINING_OUTPUT_SCHEMA = (
    "window long, count long, parameter long, weighted double, uses double"
)


@dataclass(frozen=True)
class ContextMixer:
    """Configuration for a context mixing model. Call :meth:`fit` to train one.

    Attributes:
        orders: The context length of each predictor in bytes, up to 7.
        learning_rate: The initial step size for each weight. Later steps decay as in AdaGrad.
        task_blocks: The limit on blocks (128 bytes each) or windows per training task. A task that
            exceeds it flushes its counts to Spark and resets its counters. No counts are lost.
    """

    orders: tuple[int, ...] = (1, 2, 3, 4, 5)
    learning_rate: float = 0.05
    task_blocks: int = 1 << 20

    def __post_init__(self) -> None:
        if not self.orders or min(self.orders) < 0 or max(self.orders) > len(_PADDING):
            raise ValueError("orders must lie between 0 and 7")

    def fit(self, docs: DataFrame) -> "MixingModel":
        """Train on the full ``text`` of every row. With empty input, every byte costs 8 bits.

        Null text is treated as empty, duplicate rows are all counted, and other columns are
        ignored. The counters are independent of partitioning; the weights vary slightly with it.
        """
        set_default_arrow_batch_size(docs.sparkSession)
        texts = docs.select(text_or_empty().cast("binary").alias("text"))
        stats = materialize_as_table(
            texts.mapInArrow(
                lambda batches: _train_partition(batches, self), _TRAINING_OUTPUT_SCHEMA
            )
        )

        parameters = _MixerNetwork(self).parameters
        by_parameter = stats.where("uses > 0").groupBy("parameter")
        for index, mean in by_parameter.agg(
            F.sum("weighted") / F.sum("uses")
        ).collect():
            parameters[index] = mean
        windows = (
            stats.where("count > 0")
            .groupBy("window")
            .agg(F.sum("count").alias("count"))
        )
        return MixingModel(self, materialize(_blocks(windows, self)), parameters)


@dataclass(frozen=True)
class MixingModel:
    """A fitted model: a prediction for each counter pair, plus the mixer and APM parameters.

    Attributes:
        table: One row per trained block: ``key``, ``total`` count and ``readings`` (predictions).
        frequent_bytes: The size limit for the broadcast part of the table. Does not affect scores.
    """

    design: ContextMixer
    table: DataFrame
    parameters: np.ndarray
    frequent_bytes: int = 24 << 20

    def score(self, docs: DataFrame, *passthrough_cols: Column) -> DataFrame:
        """Return ``passthrough_cols``, ``log10_probability``, ``n_bytes`` and ``bits_per_byte``.

        Each row's full text is scored after lowercasing A-Z, joining its words with single spaces
        and appending an end marker. Null or empty text is scored as the marker alone. Identical
        texts get identical scores.
        """
        return self.complete(docs, self.look_up(), *passthrough_cols)

    def look_up(self) -> Column:
        """Return the stage of :meth:`score` that reads ``text``, so it can share a scan."""
        config, get_scorer = self.design, self._scorer

        @arrow_udf("n_bytes long, bits double, rare array<long>")
        def score_frequent_windows(texts: pa.Array) -> pa.Array:
            texts = texts.cast(pa.large_binary())
            batches = (
                texts[rows].to_pylist()
                for rows in slice_by_size(texts, _TEXT_SLICE_BYTES)
            )
            return pa.concat_arrays(
                [get_scorer().look_up(*_windows(b, config)) for b in batches]
            )

        return score_frequent_windows(text_or_empty())

    def complete(
        self, df: DataFrame, lookup_col: Column, *passthrough_cols: Column
    ) -> DataFrame:
        """Finish scoring by joining rare-context costs to the result of :meth:`look_up`."""
        df = df.select(struct(*passthrough_cols), lookup_col).toDF("carried", "found")
        row_id = monotonically_increasing_id().alias("row")
        indexed_df = materialize(df.select(row_id, "carried", "found.*"))

        rare_windows = indexed_df.select("row", explode("rare").alias("window"))
        costs = self._rare_costs(rare_windows.select("window").distinct())
        totals = (
            rare_windows.join(costs, "window")
            .groupBy("row")
            .agg(F.sum("cost").alias("cost"))
        )
        bits = col("bits") + coalesce("cost", lit(0)) / _COST_SCALE
        return indexed_df.join(totals, "row", "left").select(
            "carried.*",
            (-bits * math.log10(2)).alias("log10_probability"),
            "n_bytes",
            (bits / col("n_bytes")).alias("bits_per_byte"),
        )

    def _rare_costs(self, windows_df: DataFrame) -> DataFrame:
        """Compute the ``cost`` of each ``window`` from both broadcast and joined blocks."""
        get_scorer = self._scorer

        @arrow_udf("array<long>")
        def get_rare_keys(windows: pa.Array) -> pa.Array:
            return get_scorer().rare_keys(windows.to_numpy().view(np.uint64))

        @arrow_udf("long")
        def compute_cost(windows: pa.Array, blocks: pa.Array) -> pa.Array:
            bits = get_scorer().joined_bits(windows.to_numpy().view(np.uint64), blocks)
            return pa.array(np.rint(bits * _COST_SCALE).astype(np.int64))

        block = when(col("readings").isNotNull(), struct("key", "readings"))
        return materialize(
            windows_df.select(
                "window", explode_outer(get_rare_keys("window")).alias("key")
            )
            .join(
                self.table.where(col("total") < self._least_frequent_total),
                "key",
                "left",
            )
            .groupBy("window")
            .agg(collect_list(block).alias("blocks"))
            .select("window", compute_cost("window", "blocks").alias("cost"))
        )

    @cached_property
    def _least_frequent_total(self) -> int:
        """The smallest power-of-two count threshold whose blocks fit the broadcast size limit."""
        histogram = self.table.groupBy(length(F.bin("total"))).count().collect()
        remaining_bytes = self.frequent_bytes
        for bit_length, num_blocks in sorted(histogram, reverse=True):
            remaining_bytes -= num_blocks * _BLOCK_BYTES
            if remaining_bytes < 0:
                return 1 << bit_length
        return 1

    @cached_property
    def _scorer(self) -> Callable[[], "_Scorer"]:
        min_count = self._least_frequent_total
        frequent = self.table.where(col("total") >= min_count).drop("total").toArrow()
        keys = frequent["key"].to_numpy()
        predictions = _reshape_to_blocks(frequent["readings"])
        scorer_args = (self.design, keys, predictions, self.parameters, min_count == 1)
        return cache_per_worker(self.table.sparkSession, _Scorer, *scorer_args)


class _BitDecisions:
    """The last byte of each window as eight binary decisions, one row per bit position."""

    _MARKED = np.arange(0x100, 0x200) >> np.arange(7, -1, -1)[:, None]
    _VALUES, _SEEN = (_MARKED & 1).astype(np.float64), _MARKED >> 1
    _FIRSTS = 1 << np.arange(8)[:, None] % 4
    _PAIRS = _SEEN & (_FIRSTS - 1) | _FIRSTS

    def __init__(self, windows: np.ndarray) -> None:
        last = windows.astype(np.uint8)
        self.values, self.seen = self._VALUES.take(last, axis=1), self._SEEN.take(
            last, axis=1
        )

    @classmethod
    def slots(cls, windows: np.ndarray, block_ids: np.ndarray) -> np.ndarray:
        """Return the flat indices of each decision's counter pairs, given the windows' blocks."""
        pairs = cls._PAIRS.take(windows.astype(np.uint8), axis=1).reshape(2, 4, -1)
        return (block_ids[:, :, None] * _BLOCK_PAIRS + pairs).reshape(
            len(block_ids), 8, -1
        )


class _MixerNetwork:
    """The gated mixer and the APM, with their parameters stored in a single vector."""

    def __init__(
        self, config: ContextMixer, parameters: np.ndarray | None = None
    ) -> None:
        num_predictors = len(config.orders)
        self.gates = 8 * (len(_CONFIDENCE_THRESHOLDS) * num_predictors + 1)
        if parameters is None:
            parameters = np.zeros(
                num_predictors * self.gates + 256 * _APM_BINS, np.float32
            )
            parameters[: num_predictors * self.gates] = 1 / num_predictors
        self.parameters = parameters
        self.weights = parameters[: num_predictors * self.gates].reshape(
            num_predictors, self.gates
        )
        self.corrections = parameters[num_predictors * self.gates :]

    def mix(self, predictions: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the predictor logits, gate index and mixed logit for each bit."""
        inputs = (predictions >> 2) * np.float32(1 / _LOGIT_SCALE)
        gates = (predictions & 3).sum(axis=0, dtype=np.int16) * 8 + np.arange(8)[
            :, None
        ]
        return inputs, gates, (self.weights.take(gates, axis=1) * inputs).sum(axis=0)

    def refine(
        self, logits: np.ndarray, bits: _BitDecisions
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the APM cell index and final logit for each bit."""
        bins = (logits.clip(-_APM_RADIUS, _APM_RADIUS) + _APM_RADIUS).astype(np.int64)
        cells = bits.seen * _APM_BINS + bins
        return cells, logits + self.corrections.take(cells)


class _CountTable:
    """Stores one row of ``numbers`` per key. ``rows`` maps the sorted ``keys`` to row indices."""

    def __init__(self, width: int) -> None:
        self.keys = np.empty(0, np.int64)
        self.rows = np.empty(0, np.int32)
        self.numbers = np.zeros((0, width), np.int32)

    def rows_of(self, keys: np.ndarray) -> np.ndarray:
        """Return row indices for sorted, distinct ``keys``, adding zeroed rows for new keys."""
        num_existing = len(self.keys)
        positions = self.keys.searchsorted(keys)
        rows = np.empty(len(keys), np.int32)
        is_new = np.ones(len(keys), bool)
        if num_existing:
            rows = self.rows.take(positions, mode="clip")
            is_new = self.keys.take(positions, mode="clip") != keys
        rows[is_new] = num_existing + np.arange(is_new.sum())
        self.keys = np.insert(self.keys, positions[is_new], keys[is_new])
        self.rows = np.insert(self.rows, positions[is_new], rows[is_new])
        self.numbers.resize((len(self.keys), self.numbers.shape[1]), refcheck=False)
        return rows


class _ContextCounters:
    """A training task's committed counts, plus the pending counts for the current chunk.

    Each window's row stores its committed count, pending count, last byte and block indices. Block
    keys are therefore looked up only for new windows, and the chunk's text is not retained.
    """

    def __init__(self, config: ContextMixer) -> None:
        self._design = config
        self._windows = _CountTable(3 + 2 * len(config.orders))
        self._blocks = [_CountTable(2 * _BLOCK_PAIRS) for _ in config.orders]
        self.bytes_counted = self.bytes_waiting = self.windows_waiting = 0

    def is_full(self) -> bool:
        """Return whether the counts are about to exceed task memory or overflow int32."""
        size = max(
            sum(len(table.keys) for table in self._blocks), len(self._windows.keys)
        )
        return (
            size > self._design.task_blocks
            or self.bytes_counted + _LONGEST_STRETCH >= 1 << 31
        )

    def extend_stretch(self, windows: np.ndarray) -> None:
        """Add ``windows`` to the pending chunk."""
        distinct, counts = np.unique(windows.view(np.int64), return_counts=True)
        num_existing = len(self._windows.keys)
        rows = self._windows.rows_of(distinct)
        data = self._windows.numbers
        new_indices = np.flatnonzero(rows >= num_existing)
        pending_counts = data[rows, 1]
        data[rows, 1] = pending_counts + counts
        self.bytes_waiting += len(windows)
        self.windows_waiting += np.count_nonzero(pending_counts == 0)
        columns = [distinct[new_indices] & 0xFF]
        for table, keys in zip(
            self._blocks, _keys(distinct[new_indices], self._design)
        ):
            unique_keys, inverse = np.unique(keys.T.ravel(), return_inverse=True)
            columns.append(table.rows_of(unique_keys)[inverse].reshape(-1, 2))
        data[num_existing:, 2:] = np.column_stack(columns)

    def steps(self) -> Iterator[tuple[_BitDecisions, np.ndarray, np.ndarray]]:
        """Yield the pending chunk as evenly sized mini-batches of (bits, predictions, counts)."""
        data = self._windows.numbers
        rows_by_key = self._windows.rows
        is_pending = data[:, 1] > 0
        rows = np.flatnonzero(is_pending)
        predictions = self._read(rows)
        counts = data[rows, 1]
        last_bytes = data[rows, 2]
        sorted_indices = (
            is_pending.cumsum(dtype=np.int32)[rows_by_key[is_pending[rows_by_key]]] - 1
        )
        num_steps = math.ceil(len(rows) / _WINDOWS_PER_STEP)
        for indices in (sorted_indices[step::num_steps] for step in range(num_steps)):
            by_order = predictions.take(indices, axis=0).transpose(1, 2, 0).copy()
            yield _BitDecisions(last_bytes[indices]), by_order, counts[indices]

    def count_stretch(self) -> None:
        """Commit the pending counts to the block leaves and recompute the internal nodes."""
        data = self._windows.numbers
        for rows in _split_for_cpu_cache(np.flatnonzero(data[:, 1])):
            counts, last_bytes, block_ids = self._columns(rows)
            leaves = (2 * block_ids + 1) * _BLOCK_PAIRS + np.stack(
                np.divmod(last_bytes, 16)
            )
            increments = np.tile(counts.astype(np.int32), 2)
            for table, order_leaves in zip(self._blocks, leaves):
                np.add.at(table.numbers.ravel(), order_leaves.ravel(), increments)
        for table in self._blocks:
            for trees in _split_for_cpu_cache(table.numbers):
                _aggregate_leaf_counts(trees)
        data[:, 0] += data[:, 1]
        data[:, 1] = 0
        self.bytes_counted += self.bytes_waiting
        self.bytes_waiting = self.windows_waiting = 0

    def window_counts(self) -> tuple[np.ndarray, np.ndarray]:
        """Return all windows and their committed plus pending counts.

        These are sufficient to rebuild every block counter.
        """
        counts = self._windows.numbers[:, :2].sum(axis=1, dtype=np.int64)
        return self._windows.keys, counts[self._windows.rows]

    def _read(self, rows: np.ndarray) -> np.ndarray:
        """Return predictions by window, order and bit, reading in row order for block locality."""
        readers = [
            _make_prediction_lookup(table.numbers, 8 * len(rows))
            for table in self._blocks
        ]
        predictions = np.empty((len(rows), len(readers), 8), np.int16)
        for batch_rows, out in zip(
            _split_for_cpu_cache(rows), _split_for_cpu_cache(predictions)
        ):
            slots = _BitDecisions.slots(*self._columns(batch_rows)[1:])
            out[:] = np.stack(
                [read(idx) for read, idx in zip(readers, slots)]
            ).transpose(2, 0, 1)
        return predictions

    def _columns(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the rows' pending counts, last bytes, and block indices by order and nibble."""
        columns = self._windows.numbers.take(rows, axis=0).T.astype(np.int64, order="C")
        return columns[1], columns[2], columns[3:].reshape(len(self._blocks), 2, -1)


class _Trainer:
    def __init__(self, config: ContextMixer) -> None:
        self._design = config
        self._network = _MixerNetwork(config)
        self._counters = _ContextCounters(config)
        self._uses = np.zeros(len(self._network.parameters))
        self._squared_gradients = np.ones(len(self._network.parameters))

    def read(self, windows: np.ndarray) -> Iterator[pa.RecordBatch]:
        """Train on ``windows``, flushing the counts whenever they exceed the task's limits.

        The chunk size grows with the number of bytes counted, and a chunk can span multiple calls.
        """
        while len(windows):
            chunk_size = min(
                _FIRST_STRETCH + self._counters.bytes_counted // 2, _LONGEST_STRETCH
            )
            remaining = chunk_size - self._counters.bytes_waiting
            batch, windows = np.split(windows, [min(remaining, 2 * _TEXT_SLICE_BYTES)])
            self._counters.extend_stretch(batch)
            if self._counters.is_full():
                yield from self.hand_over()
            elif (
                len(batch) == remaining
                or self._counters.windows_waiting >= _WINDOWS_PER_CHUNK
            ):
                self._adapt_to_stretch()
                self._counters.count_stretch()

    def hand_over(self) -> Iterator[pa.RecordBatch]:
        """Flush the window counts accumulated since the last call, in small batches."""
        self._adapt_to_stretch()
        (windows, counts), self._counters = (
            self._counters.window_counts(),
            _ContextCounters(self._design),
        )
        for start in range(0, len(windows), _WINDOWS_PER_BATCH):
            batch_slice = slice(start, start + _WINDOWS_PER_BATCH)
            yield _build_training_output(
                window=windows[batch_slice], count=counts[batch_slice]
            )

    def weights(self) -> pa.RecordBatch:
        """Return the parameters weighted by usage, so they can be summed across tasks."""
        weighted = self._network.parameters * self._uses
        return _build_training_output(
            parameter=np.arange(len(weighted)), weighted=weighted, uses=self._uses
        )

    def _adapt_to_stretch(self) -> None:
        for mini_batch in self._counters.steps():
            self._adapt(*mini_batch)

    def _adapt(
        self, bits: _BitDecisions, predictions: np.ndarray, counts: np.ndarray
    ) -> None:
        network = self._network
        inputs, gates, mixed_logits = network.mix(predictions)
        cells, refined_logits = network.refine(mixed_logits, bits)

        def sum_by_gate(values: np.ndarray) -> np.ndarray:
            return np.bincount(gates.ravel(), values.ravel(), network.gates)

        def sum_by_cell(values: np.ndarray) -> np.ndarray:
            return np.bincount(cells.ravel(), values.ravel(), len(network.corrections))

        usage = np.tile(counts.astype(np.float64), (8, 1))
        error = (bits.values - _sigmoid(mixed_logits)) * usage
        apm_grad = sum_by_cell((bits.values - _sigmoid(refined_logits)) * usage)
        gradient = np.concatenate(
            [*(sum_by_gate(error * logits) for logits in inputs), apm_grad]
        )
        self._squared_gradients += gradient * gradient
        step_size = self._design.learning_rate / np.sqrt(self._squared_gradients)
        network.parameters += step_size * gradient
        self._uses += np.concatenate(
            (np.tile(sum_by_gate(usage), len(inputs)), sum_by_cell(usage))
        )


class _Scorer:
    """Computes code lengths under a frozen model, with a direct-mapped cache of recent windows."""

    def __init__(
        self,
        config: ContextMixer,
        keys: np.ndarray,
        predictions: np.ndarray,
        parameters: np.ndarray,
        has_all_blocks: bool,
    ) -> None:
        self._design = config
        self._network = _MixerNetwork(config, parameters)
        self._keys = pd.Index(keys)
        self._has_all_blocks = has_all_blocks
        # Missing keys map to block 0, which represents an unseen context.
        self._table = np.concatenate(
            (np.zeros((1, _BLOCK_PAIRS), np.int16), predictions)
        )
        self._cached_windows = np.full(1 << _CACHE_BITS, _PADDING[0], np.uint64)
        self._cached_bits = np.zeros(1 << _CACHE_BITS, np.float32)

    def look_up(self, windows: np.ndarray, lengths: list[int]) -> pa.StructArray:
        """Return each text's byte count, partial cost in bits, and windows needing rare blocks."""
        costs = self.bits(windows)
        offsets = lengths_to_offsets(lengths)
        rare_indices = np.flatnonzero(np.isnan(costs))
        costs[rare_indices] = 0
        rare_windows = windows[rare_indices].view(np.int64)
        columns = {
            "n_bytes": lengths,
            "bits": np.add.reduceat(costs, offsets[:-1], dtype=np.float64),
            "rare": pa.ListArray.from_arrays(
                rare_indices.searchsorted(offsets), rare_windows
            ),
        }
        return pa.record_batch(columns).to_struct_array()

    def rare_keys(self, windows: np.ndarray) -> pa.ListArray:
        """Return each window's block keys that are missing from the broadcast table."""
        keys = _keys(windows, self._design).reshape(-1, len(windows)).T
        is_rare = self._blocks_of(keys) == 0
        return pa.ListArray.from_arrays(
            lengths_to_offsets(is_rare.sum(axis=1)), keys[is_rare]
        )

    def joined_bits(self, windows: np.ndarray, rare_blocks: pa.ListArray) -> np.ndarray:
        """Return the cost of each window, given the rare blocks it matched in the join."""
        keys = _keys(windows, self._design)
        table = self._table[self._blocks_of(keys)]
        blocks = rare_blocks.flatten()
        window_ids = pc.list_parent_indices(rare_blocks).to_numpy()
        order, nibble, idx = np.nonzero(
            keys[..., window_ids] == blocks.field("key").to_numpy()
        )
        table[order, nibble, window_ids[idx]] = _reshape_to_blocks(
            blocks.field("readings")
        )[idx]
        return self._costs(windows, np.arange(keys.size).reshape(keys.shape), table)

    def bits(self, windows: np.ndarray) -> np.ndarray:
        """Return the cost of each window's last byte, or NaN if it may depend on a rare block."""
        cache_slots = _cache_indices(windows)
        costs = self._cached_bits.take(cache_slots)
        misses = np.flatnonzero(self._cached_windows.take(cache_slots) != windows)
        if len(misses):
            new_windows, inverse = np.unique(windows[misses], return_inverse=True)
            batches = np.array_split(
                new_windows, math.ceil(len(new_windows) / _WINDOWS_PER_STEP)
            )
            new_costs = np.concatenate([self._evaluate(batch) for batch in batches])
            costs[misses] = new_costs[inverse]
            cache_slots, first_indices = np.unique(
                _cache_indices(new_windows), return_index=True
            )
            self._cached_windows[cache_slots] = new_windows[first_indices]
            self._cached_bits[cache_slots] = new_costs[first_indices]
        return costs

    def _evaluate(self, windows: np.ndarray) -> np.ndarray:
        block_ids = self._blocks_of(_keys(windows, self._design))
        costs = self._costs(windows, block_ids, self._table)
        if not self._has_all_blocks:
            costs[~block_ids.all(axis=(0, 1))] = np.nan
        return costs

    def _blocks_of(self, keys: np.ndarray) -> np.ndarray:
        return self._keys.get_indexer(keys.ravel()).reshape(keys.shape) + 1

    def _costs(
        self, windows: np.ndarray, block_ids: np.ndarray, table: np.ndarray
    ) -> np.ndarray:
        bits = _BitDecisions(windows)
        _, _, mixed_logits = self._network.mix(
            table.take(_BitDecisions.slots(windows, block_ids))
        )
        _, refined_logits = self._network.refine(mixed_logits, bits)
        negative_margins = refined_logits.clip(-60, 60) * (1 - 2 * bits.values).astype(
            np.float32
        )
        return np.log1p(np.exp(negative_margins)).sum(axis=0) / np.float32(math.log(2))


def _windows(texts: list[bytes], config: ContextMixer) -> tuple[np.ndarray, list[int]]:
    """Pack each normalized byte and its context into an integer; also return each text's length."""
    normalized = [b" ".join(text.lower().split()) + _END for text in texts]
    stream = np.frombuffer(_PADDING + _PADDING.join(normalized), np.uint8)
    overlapping = np.ndarray(len(stream) - len(_PADDING), ">u8", stream, strides=(1,))
    windows = overlapping[stream[len(_PADDING) :] != _PADDING[0]].astype(np.uint64)
    windows &= np.uint64((1 << 8 * (max(config.orders) + 1)) - 1)
    return windows, [len(text) for text in normalized]


def _keys(windows: np.ndarray, config: ContextMixer) -> np.ndarray:
    """Return block keys indexed by order, nibble of the last byte, and window.

    A key consists of a leading 1 bit, the context bytes and a five-bit suffix. The suffix is zero
    for the high nibble; for the low nibble it is a 1 bit followed by the high nibble.
    """
    keys = np.empty((len(config.orders), 2, len(windows)), np.int64)
    signed = windows.view(np.int64)
    contexts = signed >> 8
    high_nibbles = (signed >> 4) & 0xF | 0x10
    for order_keys, order in zip(keys, config.orders):
        leading_bit = 1 << 8 * order
        order_keys[0] = (contexts & (leading_bit - 1) | leading_bit) << 5
        order_keys[1] = order_keys[0] | high_nibbles
    return keys


def _blocks(window_counts: DataFrame, config: ContextMixer) -> DataFrame:
    """Build the model's block table from the ``count`` of each ``window``."""

    def emit_nibble_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            windows = batch["window"].to_numpy()
            for order_keys in _keys(windows, config):
                for keys, values in zip(
                    order_keys, ((windows >> 4) & 0xF, windows & 0xF)
                ):
                    yield pa.record_batch(
                        {"key": keys, "value": values, "count": batch["count"]}
                    )

    @arrow_udf("array<short>")
    def compute_predictions(nibble_counts: pa.Array) -> pa.Array:
        values, counts = (
            field.to_numpy() for field in nibble_counts.flatten().flatten()
        )
        trees = np.zeros((len(nibble_counts), 2 * _BLOCK_PAIRS), np.int64)
        trees[
            pc.list_parent_indices(nibble_counts).to_numpy(), _BLOCK_PAIRS + values
        ] = counts
        _aggregate_leaf_counts(trees)
        offsets = np.arange(len(trees) + 1) * _BLOCK_PAIRS
        return pa.ListArray.from_arrays(offsets, _quantize_counts(trees.reshape(-1, 2)))

    counts_col = collect_list(struct("value", "count")).alias("counted")
    return (
        window_counts.mapInArrow(emit_nibble_counts, "key long, value long, count long")
        .groupBy("key", "value")
        .agg(F.sum("count").alias("count"))
        .groupBy("key")
        .agg(F.sum("count").alias("total"), counts_col)
        .select("key", "total", compute_predictions("counted").alias("readings"))
    )


def _aggregate_leaf_counts(trees: np.ndarray) -> None:
    """Recompute each block's internal nodes in place from its 16 leaf counts."""
    for node in range(_BLOCK_PAIRS - 1, 1, -1):
        np.add(trees[:, 2 * node], trees[:, 2 * node + 1], out=trees[:, node])


def _make_prediction_lookup(
    trees: np.ndarray, num_reads: int
) -> Callable[[np.ndarray], np.ndarray]:
    """Build a slot-to-prediction lookup, precomputed if ``num_reads`` exceeds the pair count."""
    pairs = trees.reshape(-1, 2)
    if len(pairs) >= num_reads:
        return lambda slots: _quantize_counts(pairs.take(slots, axis=0))
    return np.concatenate(
        [
            _quantize_counts(batch.reshape(-1, 2))
            for batch in _split_for_cpu_cache(trees)
        ]
    ).take


def _split_for_cpu_cache(rows: np.ndarray) -> list[np.ndarray]:
    """Split ``rows`` into views small enough to fit in the CPU cache."""
    return [
        rows[i : i + _WINDOWS_PER_STEP] for i in range(0, len(rows), _WINDOWS_PER_STEP)
    ]


def _reshape_to_blocks(predictions: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(predictions).to_numpy().reshape(-1, _BLOCK_PAIRS)


def _quantize_counts(counts: np.ndarray) -> np.ndarray:
    """Quantize each counter pair to 16 bits: the logit of a 1, then two low confidence bits."""
    zeros = counts[..., 0].astype(np.float32)
    ones = counts[..., 1].astype(np.float32)
    predictions = (np.log((ones + 0.4) / (zeros + 0.4)) * _LOGIT_SCALE).astype(
        np.int16
    ) << 2
    totals = zeros + ones
    for threshold in _CONFIDENCE_THRESHOLDS:
        predictions += totals >= threshold
    return predictions


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _cache_indices(windows: np.ndarray) -> np.ndarray:
    return ((windows * GOLDEN_RATIO_64) >> np.uint64(64 - _CACHE_BITS)).view(np.int64)


def _train_partition(
    batches: Iterator[pa.RecordBatch], config: ContextMixer
) -> Iterator[pa.RecordBatch]:
    trainer = _Trainer(config)
    for batch in batches:
        for rows in slice_by_size(batch["text"], _TEXT_SLICE_BYTES):
            yield from trainer.read(
                _windows(batch["text"][rows].to_pylist(), config)[0]
            )
    yield from trainer.hand_over()
    yield trainer.weights()


def _build_training_output(**columns: np.ndarray) -> pa.RecordBatch:
    """Build a batch matching ``_TRAINING_OUTPUT_SCHEMA``, filling omitted columns with zeros."""
    size = len(next(iter(columns.values())))
    int_cols = dict.fromkeys(("window", "count", "parameter"), np.zeros(size, np.int64))
    return pa.record_batch(
        int_cols | dict.fromkeys(("weighted", "uses"), np.zeros(size)) | columns
    )
