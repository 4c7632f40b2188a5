"""Nearest neighbours and similar pairs match a brute-force search, regardless of blocking."""

import itertools
import math

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from spokehouse.crosscheck import load_crosscheck_sql
from spokehouse.llm import jobs, neighbours
from spokehouse.llm.cover_tree import CoverTree, traverse
from spokehouse.llm.embedding_duplicates import (
    _deduplicate_vectors,
    _replicate_to_tiles,
    cluster_embeddings,
    find_similar_pairs,
)
from spokehouse.llm.neighbours import (
    find_nearest_neighbours,
    quantise,
    compute_score_bounds,
)
from spokehouse.llm.vectors import inner_products
from tests.llm.corpus import EMBEDDINGS_SCHEMA, find_component_roots, write_table
from tests.support import assert_matches, row_multiset, make_dataframe

INVALID_VECTORS = [
    None,
    [],
    [0.0] * 8,
    [None] + [1.0] * 7,
    [math.nan] + [1.0] * 7,
    [-math.inf] + [1.0] * 7,
]


def make_clustered_vectors(seed, count, dim, spread=0.12):
    """Generate vectors of varying magnitude around 12 directions, a third of them identical."""
    rng = np.random.default_rng(seed)
    vectors = rng.normal(size=(12, dim))[rng.integers(12, size=count)]
    vectors = (vectors + spread * rng.normal(size=vectors.shape)) * rng.uniform(
        0.1, 9, (count, 1)
    )
    vectors[::3] = vectors[0]
    return vectors.astype(np.float32).astype(np.float64)


def cosines(left, right):
    norm_products = np.outer(
        np.linalg.norm(left, axis=1), np.linalg.norm(right, axis=1)
    )
    return left @ right.T / norm_products


def embeddings(spark, vectors, labels=(0,)):
    return make_dataframe(
        spark,
        EMBEDDINGS_SCHEMA,
        zip(itertools.count(), vectors, itertools.cycle(labels)),
    )


@pytest.mark.parametrize(
    "job", [jobs.nearest_embeddings, jobs.near_duplicate_embeddings]
)
def test_jobs_match_crosscheck_sql_on_edge_case_vectors(spark, tmp_path, job):
    vectors = [
        *INVALID_VECTORS,
        *make_clustered_vectors(1, 294, 8).tolist(),
        *make_clustered_vectors(2, 5, 3).tolist(),
    ]
    data_dir = write_table(
        tmp_path, "embeddings", embeddings(spark, vectors, [1, 2, 1, 1, None])
    )
    with duckdb.connect() as conn:
        conn.read_parquet(f"{data_dir}/embeddings.parquet").create_view("embeddings")
        expected = pa.table(conn.sql(load_crosscheck_sql(f"llm/{job.__name__}")))
    assert_matches(job(spark, data_dir).toArrow(), expected)


@pytest.mark.parametrize("length", [1, 64, 1500])
def test_score_bounds_are_tight_and_contain_exact_inner_products(length):
    queries = make_clustered_vectors(1, 30, length) * 1e20
    candidates = make_clustered_vectors(2, 200, length) * 1e-20
    lower, upper = compute_score_bounds(quantise(queries), quantise(candidates))
    assert (lower <= queries @ candidates.T).all() and (
        queries @ candidates.T <= upper
    ).all()
    norm_products = np.outer(
        np.linalg.norm(queries, axis=1), np.linalg.norm(candidates, axis=1)
    )
    assert ((upper - lower) / norm_products).max() < 0.05


def test_neighbours_match_brute_force_with_small_blocks(spark):
    vectors = make_clustered_vectors(3, 400, 16, spread=1.0)
    df = embeddings(spark, vectors.tolist())
    result_df = find_nearest_neighbours(
        df.filter("vec_id < 90"), df, k=7, values_per_block=500
    )
    expected = []
    for query in range(90):
        order = np.argsort(-(vectors * vectors[query]).sum(axis=1), kind="stable")
        expected += [
            (query, *ranked)
            for ranked in enumerate(order[order != query][:7].tolist(), 1)
        ]
    assert row_multiset(result_df.drop("score")) == row_multiset(expected)


def test_avoids_rescoring_every_duplicate_vector(monkeypatch):
    rescored = []

    def inner_products_spy(left, right, rows, columns):
        rescored.extend(rows)
        return inner_products(left, right, rows, columns)

    monkeypatch.setattr(neighbours, "inner_products", inner_products_spy)
    ids = [1, 500, *reversed(range(1000))]
    tile = pa.table(
        {
            "vec_id": ids,
            "is_query": np.arange(len(ids)) < 2,
            "vector": [[1.0, 2.0]] * len(ids),
        }
    )
    ((_, neighbour_ids, _),) = neighbours._search_tile(tile, k=3)
    assert neighbour_ids.to_pylist() == [[0, 2, 3], [0, 1, 2]] and len(rescored) == 7


@pytest.mark.parametrize("length", [2, 4, 32])
def test_cover_tree_satisfies_nesting_covering_and_separation_invariants(length):
    tree = CoverTree(make_clustered_vectors(length, 500, length))
    for depth, (upper, lower) in enumerate(itertools.pairwise(tree.levels[:-1])):
        assert set(upper.centres) <= set(lower.centres) and set(upper.bounds) <= set(
            lower.bounds
        )
        assert lower.radii.max() <= 2.0**-depth + 1e-9
        for node in range(len(upper.centres)):
            siblings = tree.points[
                lower.centres[tree.children(depth, np.array([node]))]
            ]
            distances = np.linalg.norm(siblings[:, None] - siblings, axis=2)
            assert (distances + 9 * np.eye(len(distances)) > 2.0**-depth - 1e-9).all()


@pytest.mark.parametrize(
    "length, threshold", [(2, 0.9999), (3, 0.98), (8, 0.98), (32, 0.1), (4, -1)]
)
def test_traversal_reports_each_matching_pair_once(length, threshold):
    vectors = make_clustered_vectors(length, 700, length)
    left = CoverTree(vectors[:300])
    right = CoverTree(vectors[300:])
    pair_counts = np.zeros((300, 400), int)
    for matches in traverse(left, right, threshold):
        for left_start, left_end, right_start, right_end in zip(*matches):
            pair_counts[left_start:left_end, right_start:right_end] += 1
    assert (
        pair_counts
        == (cosines(vectors[left.order], vectors[300 + right.order]) >= threshold)
    ).all()


def test_traversal_reports_each_tight_cluster_as_one_range():
    tree = CoverTree(make_clustered_vectors(1, 3000, 32, spread=0.01))
    assert sum(len(matches.left_starts) for matches in traverse(tree, tree, 0.98)) == 12


def test_clusters_and_pairs_match_brute_force_with_small_blocks(spark, no_broadcasts):
    vectors = make_clustered_vectors(5, 600, 6)
    adjacency = (cosines(vectors, vectors) >= 0.98) & ~np.eye(600, dtype=bool)
    roots = find_component_roots(range(600), np.argwhere(adjacency).tolist())
    df = embeddings(spark, vectors.tolist(), [1, None])
    clusters_df = cluster_embeddings(df, label_col=None, vectors_per_block=25)
    assert row_multiset(clusters_df) == row_multiset(
        (n, adjacency[n].sum(), roots[n], roots[n] == n) for n in range(600)
    )

    pairs_df = find_similar_pairs(df, label_col=None, vectors_per_block=25).drop(
        "cosine"
    )
    distinct_pairs = (
        pair
        for pair in np.argwhere(np.triu(adjacency))
        if all(n % 3 or not n for n in pair)
    )
    assert row_multiset(pairs_df) == row_multiset(distinct_pairs)


def test_distant_cell_pairs_are_pruned_and_tile_sizes_are_bounded(spark):
    df = embeddings(spark, make_clustered_vectors(1, 900, 16, spread=0.01).tolist())
    _, points_df = _deduplicate_vectors(df, "vec_id", "embedding", "label")
    tile_sizes = [
        row["count"]
        for row in _replicate_to_tiles(points_df, 0.98, 40)
        .groupBy("tile")
        .count()
        .collect()
    ]
    assert max(tile_sizes) <= 100 and sum(tile_sizes) <= 3 * points_df.count()


def test_handles_duplicate_and_null_ids_column_collisions_and_empty_input(spark):
    rows = [
        (1, [1, 0], 0),
        (1, [1, 0], 0),
        (1, None, 0),
        (2, [2, 0], 0),
        (None, [1, 0], 0),
    ]
    df = make_dataframe(spark, EMBEDDINGS_SCHEMA, rows).withColumns(
        {"vector": lit(1), "score": lit("s")}
    )
    assert row_multiset(find_nearest_neighbours(df, df)) == row_multiset(
        [(1, 1, 2, 2.0), (2, 1, 1, 2.0)]
    )
    assert row_multiset(cluster_embeddings(df, threshold=1.0)) == row_multiset(
        [(1, 1, 1, True), (2, 1, 1, False)]
    )
    assert find_nearest_neighbours(df, df.limit(0)).collect() == []
    assert find_nearest_neighbours(df.limit(0), df).collect() == []
    assert cluster_embeddings(df.limit(0)).collect() == []
