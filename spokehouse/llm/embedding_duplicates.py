"""Find near-duplicate embeddings with an exact cosine similarity join over cover trees.

Spark handles the top level of the tree. A label with many vectors is partitioned into cells around
pivots, and large cells are salted into blocks of bounded size. Cell pairs that are too far apart to
match, given their pivots and covering radii, are pruned before the shuffle. Each remaining pair of
blocks forms a tile, which one task processes with the dual-tree traversal in ``cover_tree``.

Identical vectors are deduplicated and weighted by their count. Each tile returns degree counts and
a spanning forest, so edges within a dense cluster are counted without being enumerated.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyarrow import compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    shiftleft,
    struct,
    xxhash64,
)

from spokehouse.llm import tasks
from spokehouse.llm.arrays import (
    label_connected_components,
    lengths_to_offsets,
    concat_ranges,
)
from spokehouse.llm.cover_tree import (
    TOLERANCE,
    CoverTree,
    cosine_to_distance,
    sample_farthest_points,
    rescale_vectors,
    traverse,
)
from spokehouse.llm.graph import find_connected_components
from spokehouse.llm.tasks import Batches
from spokehouse.llm.vectors import as_matrix, deduplicate_vectors
from spokehouse.operators.joins import lookup_join
from spokehouse.sources.tables import materialize

# Pivots only affect block assignment. The sample they are drawn from scales with the pivot count.
_MAX_PIVOTS = 256
_SAMPLE_PER_PIVOT = 16


def cluster_embeddings(
    vectors: DataFrame,
    threshold: float = 0.98,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str | None = "label",
    vectors_per_block: int = 4096,
) -> DataFrame:
    """Cluster vectors, returning ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each.

    Two vectors match if they have the same label and dimension and their double-precision cosine
    similarity is at least ``threshold``; identical vectors always meet the threshold. Labels are
    ignored if ``label_col`` is None. ``component_id`` is the lowest ID in the connected component,
    and the vector with that ID is marked as ``kept``.

    A vector has no matches if its label is null, or if it is null, zero, or contains a null or
    non-finite element. Rows are deduplicated by ID, and rows with a null ID are dropped. Other
    columns are ignored, and empty input returns an empty result. ``vectors_per_block`` limits
    per-task memory and does not affect the result.
    """
    deduped, points = _deduplicate_vectors(vectors, id_col, vector_col, label_col)
    tiled_points = _replicate_to_tiles(points, threshold, vectors_per_block)
    process_tile = partial(_compute_components_and_degrees, threshold=threshold)
    tile_results = tasks.map_groups(
        tiled_points, "tile", "point long, root long, near long", process_tile
    )
    tile_results = materialize(tile_results, "near")

    roots = find_connected_components(
        tile_results.filter(col("point") != col("root")).select("point", "root")
    )
    point_results = (
        tile_results.groupBy("point")
        .agg(F.sum("near").alias("near"))
        .join(roots.withColumnRenamed("node", "point"), "point", "left")
    )
    duplicates = points.filter(col("weight") > 1).drop("weight")
    members = lookup_join(deduped, duplicates, ["space", "vector"])
    members = members.select("vec_id", coalesce("point", "vec_id").alias("point"))
    component_id = coalesce("root", "point")
    return lookup_join(
        materialize(members, "members"), materialize(point_results, "near"), ["point"]
    ).select(
        "vec_id",
        coalesce("near", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        (component_id == col("vec_id")).alias("kept"),
    )


def find_similar_pairs(
    vectors: DataFrame,
    threshold: float = 0.98,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str | None = "label",
    vectors_per_block: int = 4096,
) -> DataFrame:
    """Return the pairs matched by ``cluster_embeddings`` as ``low_id``, ``high_id`` and ``cosine``.

    Identical vectors are represented by their lowest ID. A cluster of n near-duplicates still
    produces O(n^2) rows, so this is better suited to inspection and tuning than to a full corpus.
    """
    _, points = _deduplicate_vectors(vectors, id_col, vector_col, label_col)
    tiled_points = _replicate_to_tiles(points, threshold, vectors_per_block)
    process_tile = partial(_list_pairs, threshold=threshold)
    return tasks.map_groups(
        tiled_points, "tile", "low_id long, high_id long, cosine double", process_tile
    )


def _deduplicate_vectors(
    vectors: DataFrame, id_col: str, vector_col: str, label_col: str | None
) -> tuple[DataFrame, DataFrame]:
    """Return the rows deduplicated by ID, and the distinct valid vectors.

    Each distinct vector has its lowest ID as ``point`` and its row count as ``weight``.
    """
    label = tasks.column(label_col) if label_col else lit(0)
    deduped = materialize(
        deduplicate_vectors(vectors, id_col, vector_col, label), "vectors"
    )
    grouped = deduped.filter(col("space").isNotNull()).groupBy("space", "vector")
    points = grouped.agg(F.min("vec_id").alias("point"), F.count("*").alias("weight"))
    return deduped, materialize(points, "points")


def _replicate_to_tiles(
    points: DataFrame, threshold: float, block_size: int
) -> DataFrame:
    """Replicate each point to every ``tile`` containing its block; ``is_left`` marks its side."""
    num_cells = least(ceil(F.count("*") / block_size), lit(_MAX_PIVOTS))
    cell_counts = materialize(
        points.groupBy("space").agg(num_cells.alias("cells")), "spaces"
    )
    pivots = _select_pivots(points, cell_counts.agg(F.max("cells")).first()[0] or 1)
    with_cell_counts = lookup_join(points, cell_counts, ["space"], "inner")
    assign_cells = partial(
        _assign_cells, pivots=tasks.broadcast_model(points.sparkSession, pivots)
    )
    schema = with_cell_counts.withColumns(
        {"cell": lit(0).cast("long"), "gap": lit(0.0)}
    ).schema
    assignments = materialize(
        with_cell_counts.mapInArrow(assign_cells, schema), "placed"
    )

    candidate_cells = materialize(
        _find_candidate_cells(assignments, pivots, threshold, block_size), "cells"
    )
    salt = pmod(xxhash64("point"), col("blocks"))
    replicated = (
        lookup_join(assignments, candidate_cells, ["space", "cell"], "inner")
        .select("*", inline("others"))
        .withColumn("other_salt", explode(sequence(lit(1), col("other_blocks"))))
    )
    block_id = shiftleft("cell", 32) + salt + 1
    other_block_id = shiftleft("other", 32) + col("other_salt")
    tile = xxhash64(
        "space", least(block_id, other_block_id), greatest(block_id, other_block_id)
    )
    return replicated.select(
        tile.alias("tile"),
        (block_id <= other_block_id).alias("is_left"),
        "point",
        "weight",
        "vector",
    )


def _select_pivots(points: DataFrame, count: int) -> np.ndarray:
    """Select well-separated unit vectors as pivots.

    Vectors are zero-padded to a common dimension, which preserves distances.
    """
    sample = (
        points.orderBy(xxhash64("point"))
        .select("vector")
        .head(count * _SAMPLE_PER_PIVOT)
    )
    vectors = [row.vector for row in sample] or [[1.0]]
    dim = max(map(len, vectors))
    scaled, norms = rescale_vectors(
        np.array([v + [0] * (dim - len(v)) for v in vectors], np.float64)
    )
    return sample_farthest_points(scaled / norms[:, None], count)


def _assign_cells(batches: Batches, pivots: Broadcast) -> Batches:
    """Add the nearest of the first ``cells`` pivots as ``cell`` and its distance as ``gap``."""
    for batch in batches:
        lengths = pc.list_value_length(batch["vector"])
        for length in pc.unique(lengths):
            sub_batch = batch.filter(pc.equal(lengths, length))
            scaled, norms = rescale_vectors(as_matrix(sub_batch["vector"]))
            dim = min(scaled.shape[1], pivots.value.shape[1])
            cosines = scaled[:, :dim] @ pivots.value[:, :dim].T / norms[:, None]
            cosines[
                np.arange(len(pivots.value)) >= sub_batch["cells"].to_numpy()[:, None]
            ] = -2
            sub_batch = sub_batch.append_column(
                "cell", pa.array(cosines.argmax(axis=1))
            )
            yield sub_batch.append_column(
                "gap", pa.array(cosine_to_distance(cosines.max(axis=1)))
            )


def _find_candidate_cells(
    assignments: DataFrame, pivots: np.ndarray, threshold: float, block_size: int
) -> DataFrame:
    """Return each cell's ``blocks`` count and candidate cells (``others``, up to one per pivot)."""
    cells = assignments.groupBy("space", "cell").agg(
        F.max("gap").alias("radius"), ceil(F.count("*") / block_size).alias("blocks")
    )
    left, right = np.indices((len(pivots),) * 2).reshape(2, -1)
    distances = pa.table(
        {
            "cell": left,
            "other": right,
            "apart": cosine_to_distance(pivots @ pivots.T).ravel(),
        }
    )
    max_distance = (
        col("radius")
        + col("other_radius")
        + float(cosine_to_distance(threshold) + TOLERANCE)
    )
    return (
        cells.join(
            broadcast(assignments.sparkSession.createDataFrame(distances)), "cell"
        )
        .join(
            cells.toDF("space", "other", "other_radius", "other_blocks"),
            ["space", "other"],
        )
        .filter(col("apart") <= max_distance)
        .groupBy("space", "cell", "blocks")
        .agg(collect_list(struct("other", "other_blocks")).alias("others"))
    )


def _build_tile_trees(tile: pa.Table) -> tuple[CoverTree, CoverTree, pa.Table]:
    """Return a tile's left and right trees and its rows in tree order.

    For a block self-join, both trees are the same object.
    """
    sides = [tile.filter(tile["is_left"]), tile.filter(pc.invert(tile["is_left"]))]
    trees = [CoverTree(as_matrix(side["vector"])) for side in sides if len(side)]
    ordered = (
        side.drop_columns("vector").take(tree.order) for side, tree in zip(sides, trees)
    )
    return trees[0], trees[-1], pa.concat_tables(ordered)


def _compute_components_and_degrees(
    tile: pa.Table, threshold: float
) -> Iterator[list[np.ndarray]]:
    """Yield the ID, local component root and weighted degree of each matched point in a tile."""
    left, right, rows = _build_tile_trees(tile)
    num_points = len(rows)
    right_offset = len(rows) - len(right.order)
    cumulative_weights = lengths_to_offsets(rows["weight"].to_numpy())
    roots = np.arange(num_points)
    # Both are difference arrays, so a range update only touches its two endpoints.
    degrees, connected_to_next = np.zeros((2, num_points + 1), np.int64)
    for matches in traverse(left, right, threshold):
        src = matches[:2]
        dst = (matches.right_starts + right_offset, matches.right_ends + right_offset)
        for (starts, ends), other_ranges in [(src, dst), (dst, src)][
            : 2 if right_offset else 1
        ]:
            weights = (
                cumulative_weights[other_ranges[1]]
                - cumulative_weights[other_ranges[0]]
            )
            _add_to_ranges(degrees, starts, ends, weights)
            _add_to_ranges(connected_to_next, starts, ends - 1, 1)
        if (roots[src[0]] != roots[dst[0]]).any():
            roots = label_connected_components(
                num_points, roots[src[0]], roots[dst[0]]
            )[roots]
    connected = np.flatnonzero(np.cumsum(connected_to_next))
    roots = label_connected_components(
        num_points, roots[connected], roots[connected + 1]
    )[roots]

    ids = rows["point"].to_numpy()
    degrees = np.cumsum(degrees[:-1])
    if not right_offset:
        # In a self-join, each point matches itself with the weight of all its duplicates. Add that
        # weight if rounding error prevented the match, then subtract the self-loop.
        indices = np.arange(num_points)
        degrees += (
            np.diff(cumulative_weights)
            * (left.cosines(left, indices, indices) < threshold)
            - 1
        )
    yield [ids[degrees > 0], ids[roots[degrees > 0]], degrees[degrees > 0]]


def _add_to_ranges(
    differences: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    amounts: np.ndarray | int,
) -> None:
    np.add.at(differences, starts, amounts)
    np.subtract.at(differences, ends, amounts)


def _list_pairs(tile: pa.Table, threshold: float) -> Iterator[list[np.ndarray]]:
    left, right, rows = _build_tile_trees(tile)
    ids = rows["point"].to_numpy()
    right_offset = len(rows) - len(right.order)
    for matches in traverse(left, right, threshold):
        left_sizes = matches.left_ends - matches.left_starts
        starts = np.repeat(matches.right_starts, left_sizes)
        ends = np.repeat(matches.right_ends, left_sizes)
        src = np.repeat(concat_ranges(*matches[:2]), ends - starts)
        dst = concat_ranges(starts, ends)
        src, dst = src[src < dst + right_offset], dst[src < dst + right_offset]
        low_ids, high_ids = np.sort([ids[src], ids[dst + right_offset]], axis=0)
        yield [low_ids, high_ids, left.cosines(right, src, dst)]
