"""Near-duplicate clusters match brute-force pairwise alignment, however buckets are split."""

import itertools
import random
from functools import partial

import numpy as np
import pyarrow as pa
import pytest

from spokehouse.llm import alignment, jobs, near_duplicates, tasks
from spokehouse.llm.graph import find_connected_components
from spokehouse.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from spokehouse.llm.order_minhash import OrderMinHash
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    find_component_roots,
    documents,
    edited,
    prose,
    write_table,
)
from tests.support import row_multiset, make_dataframe


def lcs_length(first, second):
    row = np.zeros(len(second) + 1, int)
    for symbol in first:
        row[1:] = np.maximum.accumulate(
            np.maximum(row[1:], row[:-1] + (second == symbol))
        )
    return row[-1]


def shingles(text):
    words = (text or "").lower().split()
    return np.array(
        [hash(tuple(words[n : n + 5])) for n in range(max(len(words) - 4, 1))]
    )


def expected_clusters(texts):
    def is_near_duplicate(first, second):
        if np.isin(first, second).mean() < 0.8:
            return False
        return 9 * lcs_length(first, second) >= 4 * (len(first) + len(second))

    sequences = list(map(shingles, texts))
    pairs = itertools.combinations(range(len(texts)), 2)
    edges = (
        pair
        for pair in pairs
        if is_near_duplicate(sequences[pair[0]], sequences[pair[1]])
    )
    return find_component_roots(range(len(texts)), edges)


def collect_clusters(clusters_df):
    rows = clusters_df.collect()
    assert all(row.kept == (row.doc_id == row.class_id) for row in rows)
    assert len({row.doc_id for row in rows}) == len(rows)
    return {row.doc_id: row.class_id for row in rows}


@pytest.fixture(scope="module")
def mixed_texts():
    """Return shuffled texts and their expected clusters.

    Includes groups near the similarity threshold, a chain of successive edits, texts with a
    shared passage, exact duplicates and unrelated texts.
    """
    groups = [edited(prose(seed % 3, 150), seed, seed % 7) for seed in range(120)]
    chain = list(
        itertools.accumulate(range(12), partial(edited, edits=2), initial=prose(5, 200))
    )
    overlapping = [
        f"{prose(6, 100)} {prose(100 + seed, 5 + seed)}" for seed in range(40)
    ]
    texts = [
        *groups,
        *chain,
        *overlapping,
        *(prose(200 + seed, 50) for seed in range(20)),
        *chain[:3],
    ]
    random.Random(0).shuffle(texts)
    return texts, expected_clusters(texts)


@pytest.fixture
def passes(monkeypatch):
    """Record the tile sizes of each verification pass."""
    tile_sizes = []
    original_verify = near_duplicates._verify

    def verify_spy(tiles_df, *args):
        tile_sizes.append(
            [row["count"] for row in tiles_df.groupBy("tile").count().collect()]
        )
        return original_verify(tiles_df, *args)

    monkeypatch.setattr(near_duplicates, "_verify", verify_spy)
    return tile_sizes


@pytest.mark.parametrize("seed", range(25))
def test_banded_alignment_matches_full_lcs(monkeypatch, seed):
    monkeypatch.setattr(alignment, "_STRIP_WIDTH", 8)
    rng = np.random.default_rng(seed)
    first = rng.integers(0, rng.choice([2, 5, 1000]), rng.integers(20, 200))
    second = np.roll(np.delete(first, rng.integers(0, len(first), seed % 9)), seed)
    matches = lcs_length(first, second)
    identity = matches / (len(first) + len(second) - matches)
    assert (
        alignment.count_banded_matches(first.tolist(), second.tolist(), 200) == matches
    )
    assert alignment.is_similar(first, second, identity)
    assert not alignment.is_similar(first, second, identity + 1e-6)


def test_sketches_are_sensitive_to_order_and_repetition():
    parts = [prose(seed, 60) for seed in range(10)]
    text = " ".join(parts)
    variants = [edited(text, 1, 3), " ".join(reversed(parts)), " ".join([text] * 3)]
    sketcher = OrderMinHash(sketches=400)
    sketches = sketcher.sketch(*sketcher.kmers(pa.array([text, *variants])))
    lightly_edited, reordered, tripled = (sketches[1:] == sketches[0]).mean(axis=1)
    assert lightly_edited > 0.7 and reordered < 0.05 and tripled < 0.05


@pytest.mark.parametrize("words_per_block", [400_000, 500])
def test_clusters_match_brute_force(spark, no_broadcasts, mixed_texts, words_per_block):
    texts, expected = mixed_texts
    clusters_df = cluster_near_duplicates(
        documents(spark, texts), words_per_block=words_per_block
    )
    assert collect_clusters(clusters_df) == expected


def test_cross_block_matching_works_without_within_block_pass(
    spark, monkeypatch, mixed_texts
):
    original = near_duplicates._seats_within_blocks
    monkeypatch.setattr(
        near_duplicates, "_seats_within_blocks", lambda df: original(df).limit(0)
    )
    monkeypatch.setattr(tasks, "_MOST_BROADCAST_ROWS", 0)
    texts, expected = mixed_texts
    clusters_df = cluster_near_duplicates(documents(spark, texts), words_per_block=150)
    assert collect_clusters(clusters_df) == expected


def test_large_cluster_has_bounded_tile_size_and_linear_cost(spark, passes):
    texts = [edited(prose(1, 200), seed, 1) for seed in range(600)]
    clusters_df = cluster_near_duplicates(documents(spark, texts), words_per_block=8000)
    assert set(collect_clusters(clusters_df).values()) == {0}
    (tile_sizes,) = passes
    assert max(tile_sizes) < 80 and sum(tile_sizes) <= 600 * 4


def test_boilerplate_and_templates_do_not_trigger_cross_block_pass(spark, passes):
    duplicates = [
        f"{prose(1, 150)} {prose(n // 2 + 10, 70)} end{n}" for n in range(300)
    ]
    templated = [f"{prose(2, 170)} {prose(n + 1000, 30)}" for n in range(300)]
    clusters_df = cluster_near_duplicates(
        documents(spark, duplicates + templated), words_per_block=4000
    )
    assert collect_clusters(clusters_df) == {
        n: n - n % 2 if n < 300 else n for n in range(600)
    }
    assert len(passes) == 1


def test_handles_short_empty_repetitive_and_very_long_texts(spark, tmp_path):
    long_text = prose(1, 60_000)
    texts = [None, "", " \n", "One two", "one\tTWO ", "two one"]
    texts += ["la " * 100, "la " * 95, "la " * 50]
    texts += [
        long_text,
        edited(long_text, 1, 300),
        long_text[: len(long_text) // 2] + prose(2, 30_000),
    ]
    data_dir = write_table(tmp_path, "documents", documents(spark, texts))
    clusters = collect_clusters(jobs.near_duplicate_documents(spark, data_dir))
    assert [clusters[n] for n in range(len(texts))] == [
        0,
        0,
        0,
        3,
        3,
        5,
        6,
        6,
        8,
        9,
        9,
        11,
    ]


def test_handles_duplicate_and_null_ids_and_column_collisions(spark):
    rows = [(-5, "a"), (-5, "a"), (2, "a"), (2, "b"), (3, "b"), (None, "a"), (4, "c")]
    schema = f"{DOCUMENTS_SCHEMA}, kept string, class_id string"
    docs_df = make_dataframe(spark, schema, [(*row, "k", "c") for row in rows])
    clusters_df = cluster_near_duplicates(docs_df)
    assert collect_clusters(clusters_df) == {-5: -5, 2: -5, 3: -5, 4: 4}
    expected = [(-5, "a", "k", "c"), (None, "a", "k", "c"), (4, "c", "k", "c")]
    assert row_multiset(drop_near_duplicates(docs_df, clusters_df)) == row_multiset(
        expected
    )


def test_empty_input_produces_no_clusters(spark):
    assert cluster_near_duplicates(documents(spark, [])).collect() == []


def test_connected_components_merge_across_tasks(spark):
    nodes = random.Random(1).sample(range(1000), 60)
    edges = [*itertools.pairwise(nodes[:40]), *itertools.pairwise(nodes[40:])]
    roots_df = find_connected_components(
        make_dataframe(spark, "a long, b long", edges), links_per_task=20
    )
    assert dict(roots_df.collect()) == {
        n: r for n, r in find_component_roots(nodes, edges).items() if n != r
    }
