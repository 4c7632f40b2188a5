"""Cluster exact and near-duplicate documents.

1. Sketch every text with ``order_minhash`` in a single pass and deduplicate exact matches.
2. Bucket documents by sketch. Merge small buckets with the same minimum document id, and salt large
   ones into blocks of bounded size. One task verifies each block with ``alignment`` and returns a
   spanning forest instead of all pairs. Each sketch is salted differently, so a very large cluster
   becomes connected after each text is processed in only a few of its large buckets.
3. Recheck large buckets that still span multiple clusters, as they may contain undiscovered edges.
   Prune documents that share too few k-mers with other clusters to match. Compare the remaining
   documents outside the bucket's largest cluster with all others, block by block, so that no
   candidate pair is missed.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from spokehouse.llm import tasks
from spokehouse.llm.alignment import merge_similar_clusters
from spokehouse.llm.graph import (
    EDGE_SCHEMA,
    find_connected_components,
    build_star_edges,
)
from spokehouse.llm.order_minhash import OrderMinHash, label_occurrences
from spokehouse.operators.joins import lookup_join
from spokehouse.sources.tables import materialize

_MAX_DOCUMENTS_PER_BLOCK = 1000
# Buckets up to this fraction of a block may be merged. A document can be the minimum id of at most
# one bucket per sketch.
_SMALL_BUCKET_MAX_LOAD = 0.25
# This only shifts work between the two passes, and has no effect on the result.
_FIRST_PASS_LARGE_BUCKETS = 3


@dataclass(frozen=True)
class _ComparisonConfig:
    """Configuration for text comparison tasks."""

    sketcher: OrderMinHash
    threshold: float

    def link_tile(self, tile: pa.Table) -> Iterator[list[np.ndarray]]:
        kmers, offsets = self.sketcher.kmers(tile["text"].combine_chunks())
        cluster_ids = tile["class_id"].to_numpy()
        sides = tile["side"].to_numpy()
        return build_star_edges(
            cluster_ids,
            merge_similar_clusters(kmers, offsets, cluster_ids, sides, self.threshold),
        )

    def labelled_kmers(self, texts: pa.Array) -> list[pa.Array]:
        kmers, offsets = self.sketcher.kmers(texts)
        return [
            pa.ListArray.from_arrays(
                offsets, label_occurrences(kmers, offsets).view(np.int64)
            )
        ]


def cluster_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    sketcher: OrderMinHash = OrderMinHash(),
    id_col: str = "doc_id",
    text_col: str = "text",
    words_per_block: int = 400_000,
) -> DataFrame:
    """Cluster near duplicates, returning ``doc_id``, ``class_id`` and ``kept`` for each document.

    Two documents are linked if their sketches put them in the same bucket and their alignment score
    is at least ``threshold``. ``class_id`` is the minimum id in the connected component, and
    ``kept`` marks the document with that id as the cluster's representative.

    Texts are compared without truncation, ignoring case and whitespace differences. Null and blank
    texts are duplicates of each other. Rows with the same id count as one document, which can match
    on any of its texts. Rows with a null id are dropped, other columns are ignored, and empty input
    returns an empty result. ``words_per_block`` limits memory use per task.
    """
    if not 0 < threshold <= 1:
        raise ValueError(f"threshold must be above 0 and at most 1, not {threshold}")
    comparison = _ComparisonConfig(sketcher, threshold)
    texts = docs.select(
        tasks.column(id_col).cast("long").alias("doc_id"),
        tasks.sanitize_text(text_col).alias("text"),
    ).filter(col("doc_id").isNotNull())

    distinct_docs, exact_edges = _sketch_distinct_texts(texts, sketcher)
    members = _find_candidate_buckets(distinct_docs, words_per_block)
    near_edges = _verify(_seats_within_blocks(members), texts, comparison)
    components = find_connected_components(
        materialize(exact_edges.union(near_edges), "links")
    )

    large_bucket_members = members.filter(isnotnull("large"))
    if not large_bucket_members.isEmpty():
        components = _link_across_blocks(
            large_bucket_members, components, texts, comparison
        )

    ids = distinct_docs.select("doc_id").union(exact_edges.select("node")).distinct()
    clusters = _with_cluster_id(ids, components)
    return clusters.withColumn("kept", col("doc_id") == col("class_id"))


def drop_near_duplicates(
    docs: DataFrame, clusters: DataFrame, id_col: str = "doc_id"
) -> DataFrame:
    """Drop the rows of ``docs`` that ``clusters`` marks as duplicates, preserving all columns.

    The remaining rows are deduplicated by id. All rows with a null id are retained.
    """
    doc_id = tasks.column(id_col).cast("long")
    duplicate_ids = (
        docs.groupBy(doc_id.alias("doc_id")).count().filter(col("count") > 1)
    )
    flagged_ids = duplicate_ids.dropna().select("doc_id", lit(True).alias("kept"))
    flagged_ids = flagged_ids.union(
        clusters.filter(~col("kept")).select("doc_id", "kept")
    )
    flagged_ids = materialize(
        flagged_ids.groupBy("doc_id").agg(F.min("kept").alias("kept")), "dropped"
    )

    keyed_docs = docs.select(
        doc_id.alias("doc_id"), *tasks.alias_by_position(docs.columns)
    )
    deduplicated = keyed_docs.join(
        tasks.broadcast_if_small(flagged_ids), "doc_id", "left_anti"
    )
    if not flagged_ids.filter("kept").isEmpty():
        duplicates = keyed_docs.join(
            tasks.broadcast_if_small(flagged_ids.filter("kept")), "doc_id", "left_semi"
        )
        deduplicated = deduplicated.union(duplicates.dropDuplicates(["doc_id"]))
    return deduplicated.drop("doc_id").toDF(*docs.columns)


def _sketch_distinct_texts(
    texts: DataFrame, sketcher: OrderMinHash
) -> tuple[DataFrame, DataFrame]:
    """Return sketches for the lowest-id document per text, and edges from its exact duplicates."""
    added_schema = "fingerprint binary, n_kmers long, sketches array<long>"
    sketched = tasks.map_values(
        texts, col("text"), ["doc_id"], added_schema, lambda: sketcher.summarize
    )
    sketched = materialize(sketched, "sketches")
    distinct_docs = sketched.groupBy("fingerprint", "n_kmers", "sketches").agg(
        F.min("doc_id").alias("doc_id"), F.max("doc_id").alias("last_id")
    )
    distinct_docs = materialize(distinct_docs, "originals")
    duplicate_roots = distinct_docs.filter("doc_id < last_id").selectExpr(
        "fingerprint", "doc_id AS root"
    )
    duplicates = lookup_join(
        sketched, duplicate_roots, ["fingerprint"], "inner"
    ).filter("doc_id != root")
    return distinct_docs, duplicates.select(col("doc_id").alias("node"), "root")


def _find_candidate_buckets(
    distinct_docs: DataFrame, words_per_block: int
) -> DataFrame:
    """Return the members of buckets that contain more than one document.

    ``load`` is the fraction of a block a document uses, and ``blocks`` is the number of blocks its
    bucket needs. ``large`` holds a large bucket's size and minimum text length. Near duplicates
    collide on most sketches, so merging their small buckets avoids shuffling them repeatedly.
    """
    min_load = lit(1 / _MAX_DOCUMENTS_PER_BLOCK)
    load = least(greatest(col("n_kmers") / words_per_block, min_load), lit(1.0))
    doc_sketches = distinct_docs.select(
        "doc_id", "n_kmers", explode("sketches").alias("sketch")
    )
    is_small = F.sum(load) <= _SMALL_BUCKET_MAX_LOAD
    size = count("*").alias("size")
    min_length = F.min("n_kmers").alias("shortest")
    buckets = doc_sketches.groupBy("sketch").agg(
        when(is_small, xxhash64(F.min("doc_id")))
        .otherwise(col("sketch"))
        .alias("bucket"),
        ceil(F.sum(load)).alias("blocks"),
        when(~is_small, struct(size, min_length)).alias("large"),
        size,
    )
    candidate_buckets = materialize(
        buckets.filter(col("size") > 1).drop("size"), "buckets"
    )
    members = (
        tasks.join_materialized(doc_sketches, candidate_buckets, "sketch")
        .drop("sketch")
        .distinct()
    )
    return materialize(members, "members").withColumn("load", load)


def _link_across_blocks(
    large_bucket_members: DataFrame,
    components: DataFrame,
    texts: DataFrame,
    comparison: _ComparisonConfig,
) -> DataFrame:
    """Update ``components`` with the edges in large buckets that the first pass missed."""
    members = materialize(
        _filter_multi_cluster_keys(
            _with_cluster_id(large_bucket_members, components), "bucket"
        ),
        "members",
    )
    if members.isEmpty():
        return components
    clusters = members.select("doc_id", "class_id").distinct()
    texts = materialize(
        tasks.repartition_by_key(_with_text(clusters, texts), "doc_id"), "texts"
    )
    members = materialize(
        _filter_by_kmer_overlap(members, texts, comparison), "members"
    )
    if members.isEmpty():
        return components
    edges = materialize(
        _verify(_assign_cross_block_tiles(members), texts, comparison), "links"
    )
    return (
        components
        if edges.isEmpty()
        else find_connected_components(components.union(edges))
    )


def _salt(num_blocks: Column) -> Column:
    return pmod(xxhash64("bucket", "doc_id"), num_blocks)


def _seats_within_blocks(members: DataFrame) -> DataFrame:
    """Assign one tile per block, giving each document its own ``class_id`` and ``side``.

    A document is assigned to all of its small buckets, but only the largest few of its large ones.
    """
    size_window = Window.partitionBy("doc_id").orderBy(desc("large"), "bucket")
    ranked = members.withColumn("place", row_number().over(size_window))
    selected = ranked.filter(
        isnull("large") | (col("place") <= _FIRST_PASS_LARGE_BUCKETS)
    )
    tile = xxhash64("bucket", _salt(col("blocks")))
    doc_id = col("doc_id")
    return selected.select(
        doc_id, tile.alias("tile"), doc_id.alias("class_id"), doc_id.alias("side")
    )


def _assign_cross_block_tiles(members: DataFrame) -> DataFrame:
    """Assign tiles pairing each block outside a bucket's largest cluster with all its blocks."""
    cluster_loads = members.groupBy("bucket", "class_id").agg(
        F.sum("load").alias("load")
    )
    block_counts = cluster_loads.groupBy("bucket").agg(
        F.max(struct("load", "class_id"))["class_id"].alias("largest"),
        ceil(F.max("load")).alias("inside"),
        ceil(F.sum("load") - F.max("load")).alias("outside"),
    )
    block_counts = materialize(block_counts.filter(col("outside") > 0), "plans")
    largest_cluster_blocks = col("inside")
    other_blocks = col("outside")
    in_largest_cluster = col("class_id") == col("largest")
    block_id = when(
        in_largest_cluster, other_blocks + _salt(largest_cluster_blocks)
    ).otherwise(_salt(other_blocks))
    max_partner_id = when(in_largest_cluster, other_blocks - 1).otherwise(
        other_blocks + largest_cluster_blocks - 1
    )
    paired = (
        tasks.join_materialized(members, block_counts, "bucket")
        .withColumn("own", block_id)
        .withColumn("partner", explode(sequence(lit(0).cast("long"), max_partner_id)))
    )
    tile = xxhash64("bucket", least("own", "partner"), greatest("own", "partner"))
    side = when(col("own") == col("partner"), col("doc_id")).otherwise(col("own"))
    return paired.select("doc_id", tile.alias("tile"), "class_id", side.alias("side"))


def _verify(
    seats: DataFrame, texts: DataFrame, comparison: _ComparisonConfig
) -> DataFrame:
    tile_texts = _with_text(seats, texts).drop("doc_id")
    return tasks.map_groups(tile_texts, "tile", EDGE_SCHEMA, comparison.link_tile)


def _with_text(df: DataFrame, texts: DataFrame) -> DataFrame:
    """Join each document's text, broadcasting ``df`` if it is small to avoid shuffling texts."""
    lookup_df = tasks.broadcast_if_small(materialize(df, "wanted"))
    return texts.select("doc_id", "text").join(lookup_df, "doc_id")


def _filter_by_kmer_overlap(
    members: DataFrame, texts: DataFrame, comparison: _ComparisonConfig
) -> DataFrame:
    """Keep members that share enough k-mers with other clusters for a match to be possible.

    The required overlap is proportional to the combined length of both texts. The other text's
    length is bounded below by both the bucket's shortest text and the similarity threshold.
    """
    passthrough_cols = ["doc_id", "class_id"]
    added_schema = "kmers array<long>"
    kmer_arrays = tasks.map_values(
        texts,
        col("text"),
        passthrough_cols,
        added_schema,
        lambda: comparison.labelled_kmers,
    )
    kmers = kmer_arrays.select(
        *passthrough_cols,
        F.size("kmers").alias("n_kmers"),
        explode("kmers").alias("kmer"),
    )
    overlap_counts = (
        _filter_multi_cluster_keys(kmers, "kmer").groupBy("doc_id", "n_kmers").count()
    )

    threshold = comparison.threshold
    length = col("n_kmers")
    min_other_length = greatest("large.shortest", threshold * length)
    min_overlap = threshold / (1 + threshold) * (length + min_other_length)
    with_overlap = members.join(overlap_counts, ["doc_id", "n_kmers"])
    return with_overlap.filter(col("count") >= min_overlap - 1e-6).drop("count")


def _filter_multi_cluster_keys(df: DataFrame, key: str) -> DataFrame:
    """Keep rows whose ``key`` occurs in more than one cluster."""
    keys = df.groupBy(key).agg(
        (F.min("class_id") < F.max("class_id")).alias("is_mixed")
    )
    return tasks.join_materialized(
        df, materialize(keys.filter("is_mixed").select(key), "mixed"), key
    )


def _with_cluster_id(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = df.join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    return joined.withColumn("class_id", coalesce("root", "doc_id")).drop("root")
