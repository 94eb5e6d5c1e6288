"""Word shingle bags (multisets), BagMinHash signatures (Ertl, 2018) and exact intersection sizes.

A shingle that occurs w times covers weight levels 1 to w. Each (shingle, level) pair has an
independent Poisson process whose points are assigned to random registers. Each register keeps its
earliest point, so the probability that two bags match in a register equals their weighted Jaccard
similarity.

Rather than being enumerated, levels are organized in a binary hierarchy whose top nodes are the
ranges (0, 1], (1, 2], (2, 4] and so on. A node's process runs at the summed rate of its levels, and
a point's level is selected with one random bit per split. A process stops once its arrival time
passes the maximum over all registers.
"""

import math

import numpy as np
import xxhash

from geostrata.llm.tasks import GOLDEN_RATIO_64, lengths_to_offsets, mix64

_POINTS_PER_REGISTER = 8
_MATMUL_BLOCK_COLUMNS = 4096


def hash_shingles(text: bytes, shingle_size: int) -> np.ndarray:
    """Hash each shingle of ``shingle_size`` words. Shorter or empty texts yield one shingle."""
    words = text.split()
    words += [b""] * (shingle_size - len(words))
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
    )
    n_shingles = len(words) - shingle_size + 1
    shingle_hashes = word_hashes[:n_shingles]
    for offset in range(1, shingle_size):
        shingle_hashes = (
            shingle_hashes * GOLDEN_RATIO_64 + word_hashes[offset : offset + n_shingles]
        )
    return shingle_hashes


def hash_shingle_occurrences(text: bytes, shingle_size: int) -> np.ndarray:
    """Hash each (shingle, occurrence) pair so that set intersection equals bag intersection."""
    sorted_hashes = np.sort(hash_shingles(text, shingle_size))
    occurrence_idx = np.arange(len(sorted_hashes)) - np.searchsorted(
        sorted_hashes, sorted_hashes
    )
    return sorted_hashes + occurrence_idx.view(np.uint64)


def compute_signature(bag: np.ndarray, n_registers: int) -> np.ndarray:
    """Compute the signature of a non-empty bag: the hash of the earliest point in each register."""
    seeds, widths, n_covered = _top_nodes(*np.unique(bag, return_counts=True))
    min_times = np.full(n_registers, np.inf)
    signature = np.zeros(n_registers, np.uint64)
    last_times, n_drawn = np.zeros(len(seeds)), 0
    while len(seeds):
        batch_size = math.ceil(_POINTS_PER_REGISTER * n_registers / len(seeds))
        point_idx = np.arange(n_drawn, n_drawn + batch_size, dtype=np.uint64)
        points = mix64(seeds + GOLDEN_RATIO_64 * point_idx[:, None])
        wait_times = (
            np.log(((points >> np.uint64(11)).view(np.int64) + 0.5) * 2.0**-53)
            / -widths
        )
        wait_times[0] += last_times
        arrival_times = wait_times.cumsum(axis=0)

        random_bits = mix64(points)
        is_covered = random_bits.view(np.int64) & (widths - 1) < n_covered
        register_idx = (random_bits >> np.uint64(32)).view(np.int64) * n_registers >> 32
        np.minimum.at(min_times, register_idx[is_covered], arrival_times[is_covered])
        is_min = arrival_times == min_times[register_idx]
        signature[register_idx[is_min]] = points[is_min]

        is_active = arrival_times[-1] < min_times.max()
        seeds = seeds[is_active]
        widths = widths[is_active]
        n_covered = n_covered[is_active]
        last_times = arrival_times[-1, is_active]
        n_drawn = n_drawn + batch_size
    return signature


def pairwise_intersection_sizes(bags: list[np.ndarray]) -> np.ndarray:
    """Compute the intersection size matrix for bags from :func:`hash_shingle_occurrences`.

    Only off-diagonal entries are meaningful.
    """
    hashes = np.concatenate(bags)
    order = np.argsort(hashes)
    bag_idx = np.repeat(np.arange(len(bags)), [len(bag) for bag in bags])[order]
    same_as_next = np.append(np.diff(hashes[order]) == 0, False)
    same_as_prev = np.roll(same_as_next, 1)
    is_shared = same_as_next | same_as_prev
    bag_idx = bag_idx[is_shared]
    column_idx = np.cumsum(~same_as_prev[is_shared]) - 1

    sizes = np.zeros((len(bags), len(bags)))
    n_columns = column_idx[-1] + 1 if len(column_idx) else 0
    for start in range(0, n_columns, _MATMUL_BLOCK_COLUMNS):
        block = slice(
            *np.searchsorted(column_idx, (start, start + _MATMUL_BLOCK_COLUMNS))
        )
        incidence = np.zeros(
            (len(bags), min(_MATMUL_BLOCK_COLUMNS, n_columns - start)), np.float32
        )
        incidence[bag_idx[block], column_idx[block] - start] = 1
        sizes += incidence @ incidence.T
    return sizes


def _top_nodes(elements: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the seed, level count and covered level count of each top node a weight reaches."""
    n_nodes = np.frexp(weights - 1)[1] + 1
    height = np.arange(n_nodes.sum()) - np.repeat(
        lengths_to_offsets(n_nodes)[:-1], n_nodes
    )
    lower_bounds = (1 << height) >> 1
    seeds = mix64(np.repeat(elements, n_nodes) + height.view(np.uint64))
    return (
        seeds,
        np.maximum(lower_bounds, 1),
        np.repeat(weights, n_nodes) - lower_bounds,
    )
