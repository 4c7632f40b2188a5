"""Exact nearest-neighbour search by inner product, using a block matrix join over int8 codes.

Queries and candidates are hash-partitioned into blocks by id, so block sizes are balanced for any
vector distribution. Each pair of a query block and a candidate block forms a tile. Within a tile,
the quantised codes estimate every score with a bounded error, and only pairs that could be in a
query's top k are rescored using the original vectors. A bounded heap per query merges the results
across tiles. The error bounds are guaranteed, so no neighbour is missed.
"""

import heapq
import itertools
import math
from collections.abc import Iterator
from functools import partial
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from spokehouse.llm import tasks
from spokehouse.llm.arrays import from_byte_buffers, lengths_to_offsets, concat_ranges
from spokehouse.llm.tasks import Batches
from spokehouse.llm.vectors import as_matrix, inner_products, deduplicate_vectors

_SHORTLIST_SCHEMA = "query_id long, ids array<long>, scores array<double>"
_NEIGHBOUR_SCHEMA = "query_id long, rank int, vec_id long, score double"
_DOT_PRODUCTS_PER_BATCH = 1 << 19
# Up to this dimension, float32 represents every dot product of int8 codes exactly.
_MAX_EXACT_FLOAT32_DIM = (1 << 24) // 127**2


class QuantisedVectors(NamedTuple):
    """Vectors approximated as ``codes * scales``, with their norms and quantisation error norms."""

    codes: np.ndarray
    scales: np.ndarray
    norms: np.ndarray
    errors: np.ndarray


def find_nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 20,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    values_per_block: int = 1 << 21,
) -> DataFrame:
    """Return each query's top ``k`` candidates by inner product, or all if there are fewer.

    The result has ``query_id``, a 1-based ``rank``, ``vec_id`` and the exact ``score`` in double
    precision. Ties are broken by ascending id. Candidates with the query's own id or a different
    dimension are skipped. A row is excluded if its id is null, or its vector is null, zero, or
    contains a null or non-finite component. Rows are deduplicated by id, other columns are ignored,
    and the result is empty if either input is. ``values_per_block`` limits memory use per task and
    has no effect on the result.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")

    def count_blocks(df: DataFrame) -> int:
        num_values = df.agg(F.sum(array_size(tasks.column(vector_col)))).first()[0]
        return (num_values or 0) // values_per_block + 1

    def assign_tiles(
        df: DataFrame, is_query: bool, num_blocks: int, num_other_blocks: int
    ) -> DataFrame:
        valid_df = deduplicate_vectors(df, id_col, vector_col, lit(0)).dropna(
            subset="space"
        )
        replicated = valid_df.withColumn(
            "other", explode(sequence(lit(0), lit(num_other_blocks - 1)))
        )
        block_ids = [pmod(F.hash("vec_id"), lit(num_blocks)), col("other")]
        tile = xxhash64("space", *(block_ids if is_query else block_ids[::-1]))
        return replicated.select(
            tile.alias("tile"), lit(is_query).alias("is_query"), "vec_id", "vector"
        )

    num_query_blocks = count_blocks(queries)
    parallelism = queries.sparkSession.sparkContext.defaultParallelism
    num_candidate_blocks = max(
        count_blocks(candidates), math.ceil(parallelism / num_query_blocks)
    )
    tile_assignments = assign_tiles(
        queries, True, num_query_blocks, num_candidate_blocks
    ).union(assign_tiles(candidates, False, num_candidate_blocks, num_query_blocks))
    shortlists = tasks.map_groups(
        tile_assignments, "tile", _SHORTLIST_SCHEMA, partial(_search_tile, k=k)
    )
    by_query = shortlists.repartition("query_id").sortWithinPartitions("query_id")
    merge = partial(
        _merge_shortlists, k=k, schema=tasks.parse_arrow_schema(_NEIGHBOUR_SCHEMA)
    )
    return by_query.mapInArrow(merge, _NEIGHBOUR_SCHEMA)


def quantise(vectors: np.ndarray) -> QuantisedVectors:
    """Quantise each vector to int8 by scaling its maximum absolute value to 127 and rounding."""
    scales = np.abs(vectors).max(axis=1) / 127
    scaled = vectors / scales[:, None]
    codes = np.rint(scaled)
    norms = np.linalg.norm(scaled, axis=1) * scales
    # The last term accounts for float64 rounding error.
    errors = np.linalg.norm(scaled - codes, axis=1) * scales + 1e-12 * norms
    return QuantisedVectors(codes.astype(np.int8), scales, norms, errors)


def compute_score_bounds(
    queries: QuantisedVectors, candidates: QuantisedVectors
) -> tuple[np.ndarray, np.ndarray]:
    """Return lower and upper bounds on each inner product using the Cauchy-Schwarz inequality."""
    # NumPy has no fast integer matmul, but float matmul is exact if the sums fit in the mantissa.
    dtype = (
        np.float32 if queries.codes.shape[1] <= _MAX_EXACT_FLOAT32_DIM else np.float64
    )
    products = queries.codes.astype(dtype) @ candidates.codes.astype(dtype).T
    estimate = products * candidates.scales * queries.scales[:, None]
    error = np.column_stack(
        [queries.errors, queries.norms + queries.errors]
    ) @ np.vstack([candidates.norms, candidates.errors])
    return estimate - error, estimate + error


def _search_tile(tile: pa.Table, k: int) -> Iterator[list]:
    query_table = tile.filter(tile["is_query"])
    candidate_table = tile.filter(pc.invert(tile["is_query"]))
    if not len(query_table) or not len(candidate_table):
        return
    ids, vectors = _prune_candidates(candidate_table, k)
    quantised, k = quantise(vectors), min(k, len(ids))
    for batch in query_table.combine_chunks().to_batches(
        max(_DOT_PRODUCTS_PER_BATCH // len(ids), 16)
    ):
        query_ids = batch["vec_id"].to_numpy()
        queries = as_matrix(batch["vector"])
        lower, upper = compute_score_bounds(quantise(queries), quantised)
        is_self_match = query_ids[:, None] == ids
        lower[is_self_match] = -np.inf
        kth_lower_bound = np.partition(lower, -k, axis=1)[:, -k, None]
        rows, columns = np.nonzero((upper >= kth_lower_bound) & ~is_self_match)

        scores = inner_products(queries, vectors, rows, columns)
        order = np.lexsort((ids[columns], -scores, rows))
        offsets = lengths_to_offsets(np.bincount(rows, minlength=len(queries)))
        counts = np.minimum(np.diff(offsets), k)
        top_k = order[concat_ranges(offsets[:-1], offsets[:-1] + counts)]
        to_list_array = partial(pa.ListArray.from_arrays, lengths_to_offsets(counts))
        yield [
            query_ids,
            to_list_array(ids[columns[top_k]]),
            to_list_array(scores[top_k]),
        ]


def _prune_candidates(candidates: pa.Table, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return candidate ids and vectors, keeping the lowest ``k + 1`` ids per distinct vector.

    Identical vectors tie, so score bounds cannot separate them. Only the lowest ``k`` ids can
    appear in a result, plus one more in case one of them is excluded as a self-match.
    """
    candidates = candidates.sort_by("vec_id")
    ids = candidates["vec_id"].to_numpy()
    vectors = as_matrix(candidates["vector"])
    vector_bytes = from_byte_buffers(
        vectors.ravel(), np.arange(len(ids) + 1) * vectors.shape[1]
    )
    ids_by_vector = pd.Series(ids).groupby(
        vector_bytes.dictionary_encode().indices.to_numpy()
    )
    keep_mask = ids_by_vector.cumcount().to_numpy() <= k
    return ids[keep_mask], vectors[keep_mask]


def _merge_shortlists(batches: Batches, k: int, schema: pa.Schema) -> Batches:
    def iter_neighbours() -> Iterator[tuple]:
        chunks = (
            batch.slice(n, 512) for batch in batches for n in range(0, len(batch), 512)
        )
        rows = (row for chunk in chunks for row in zip(*chunk.to_pydict().values()))
        for query_id, shortlists in itertools.groupby(rows, itemgetter(0)):
            candidates = (
                candidate
                for _, ids, scores in shortlists
                for candidate in zip(ids, scores)
            )
            top_k = heapq.nsmallest(
                k, candidates, key=lambda candidate: (-candidate[1], candidate[0])
            )
            yield from (
                (query_id, rank, *candidate) for rank, candidate in enumerate(top_k, 1)
            )

    neighbours = iter_neighbours()
    while batch_rows := list(itertools.islice(neighbours, 10_000)):
        yield pa.record_batch(
            [list(values) for values in zip(*batch_rows)], schema=schema
        )
