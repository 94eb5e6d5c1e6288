"""Co-occurrence counts and ranking for baskets from a small catalogue, such as neighbourhoods.

Each batch of baskets is encoded as a binary matrix, so a single matrix product replaces
exploding every basket into one row per item pair.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf


def _incidence_matrix(baskets: pa.Array, catalogue: pa.Array) -> np.ndarray:
    """Build a basket-by-item matrix with 1 where the basket contains the catalogue item."""
    matrix = np.zeros((len(baskets), len(catalogue)))
    item_indices = pc.index_in(baskets.flatten(), catalogue)
    matrix[baskets.value_parent_indices().to_numpy(), item_indices.to_numpy()] = 1
    return matrix


def count_co_occurrences(baskets: DataFrame, basket_col: str) -> DataFrame:
    """Return ``item_a``, ``item_b`` and their ``shared`` basket count for each co-occurring pair.

    Pairs appear in both orders. An item paired with itself counts the baskets that contain it.
    """

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            catalogue = batch.column(0).flatten().unique()
            matrix = _incidence_matrix(batch.column(0), catalogue)
            counts = (matrix.T @ matrix).astype(np.int64)
            a, b = np.nonzero(counts)
            yield pa.record_batch(
                {
                    "item_a": catalogue.take(a),
                    "item_b": catalogue.take(b),
                    "shared": counts[a, b],
                }
            )

    output_schema = "item_a string, item_b string, shared bigint"
    partial_counts = baskets.select(basket_col).mapInArrow(count_pairs, output_schema)
    return partial_counts.groupBy("item_a", "item_b").agg(
        F.sum("shared").alias("shared")
    )


def recommend_items(
    basket_col: str, catalogue: Sequence[str], affinity: np.ndarray, top_k: int
) -> Column:
    """Return the ``top_k`` items not already in the basket, by descending total affinity.

    ``affinity[i, j]`` is the score that basket item ``i`` contributes to candidate ``j``. Ties are
    broken by position in ``catalogue``, which must include every item of every basket.
    """

    @arrow_udf("array<string>")
    def rank(baskets: pa.Array) -> pa.Array:
        items = pa.array(catalogue, pa.string())
        matrix = _incidence_matrix(baskets, items)
        top_indices = np.argsort(
            np.where(matrix, np.inf, -(matrix @ affinity)), kind="stable"
        )[:, :top_k]
        is_new = np.take_along_axis(matrix, top_indices, axis=1) == 0
        offsets = np.append(0, np.cumsum(is_new.sum(axis=1))).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, items.take(top_indices[is_new]))

    return rank(basket_col)
