"""Pack documents into fixed-length training sequences, splitting only those that are too long.

Uses the minimum bin slack heuristic (Gupta and Ho, 1999), seeded as in Fleszar and Hindi (2002).
Each sequence starts with the longest remaining chunk, and subset-sum dynamic programming selects
the chunks that best fill the remaining capacity. Those chunks are removed and the process repeats.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from spokehouse.llm import tasks
from spokehouse.llm.arrays import (
    from_byte_buffers,
    lengths_to_offsets,
    offsets_to_sequence_indices,
)
from spokehouse.llm.bpe import SLICE_BYTES
from spokehouse.llm.tasks import Batches, slice_batches
from spokehouse.llm.vocabulary import Encoder, Vocabulary
from spokehouse.sources.tables import materialize

SEQUENCE_TOKENS = 2048

_CHUNK_SCHEMA = "doc_id long, piece int, start long, length long, token_ids binary"


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split it only if it exceeds ``capacity``.

    The first chunk of a long document holds the remainder, and all later chunks are full.
    A null or empty text produces one chunk containing only ``end_id``. Rows with a null or
    duplicate id are processed normally, and other columns are ignored.

    Returns:
        ``doc_id``, ``piece`` (0-based chunk index), ``start`` (token offset in the document),
        ``length``, and ``token_ids`` as little-endian unsigned 32-bit integers.
    """
    tasks.limit_arrow_batch_size(docs.sparkSession)
    broadcast_vocab = tasks.broadcast_model(
        docs.sparkSession, Vocabulary(tokenizer_path)
    )
    schema = tasks.parse_arrow_schema(_CHUNK_SCHEMA)

    def tokenize_partition(batches: Batches) -> Batches:
        encoder = Encoder(broadcast_vocab.value)
        for batch in slice_batches(batches, "text", SLICE_BYTES):
            ids, offsets = encoder.encode(batch["text"])
            doc_lengths = np.diff(offsets) + 1
            chunk_offsets = lengths_to_offsets(-(-doc_lengths // capacity))
            doc_idx = offsets_to_sequence_indices(chunk_offsets)
            chunk_idx = np.arange(len(doc_idx)) - chunk_offsets[doc_idx]
            end = (doc_lengths[doc_idx] - 1) % capacity + 1 + chunk_idx * capacity
            length = np.minimum(end, capacity)
            token_ids = from_byte_buffers(
                np.insert(ids, offsets[1:], end_id), lengths_to_offsets(length)
            )
            columns = [
                batch["doc_id"].take(doc_idx),
                chunk_idx,
                end - length,
                length,
                token_ids,
            ]
            yield pa.record_batch(columns, schema=schema)

    doc_id = tasks.column(id_col).cast("long").alias("doc_id")
    return docs.select(doc_id, tasks.sanitize_text(text_col).alias("text")).mapInArrow(
        tokenize_partition, _CHUNK_SCHEMA
    )


def pack_chunks(
    chunks: DataFrame, capacity: int = SEQUENCE_TOKENS, pieces_per_shard: int = 200_000
) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset``, packing contiguously from offset 0.

    Chunks are hash-partitioned into shards that are packed independently. Each shard gets a
    representative length distribution regardless of skew, so the result is nearly as dense as
    global packing. Only ids and lengths are shuffled for this step. Chunks of equal length are
    ordered by ``doc_id`` and ``piece``, which makes the sequences deterministic.

    Every row is assigned separately, including duplicates. A chunk whose length is null, below 1 or
    above ``capacity`` gets nulls. Existing ``sequence_id`` and ``offset`` columns are replaced, and
    other columns pass through. Empty input returns an empty result.
    """
    columns = tasks.exclude_column_names(chunks.columns, ["sequence_id", "offset"])
    row_id = monotonically_increasing_id().alias("row")
    indexed_chunks = materialize(
        chunks.select(row_id, *tasks.alias_by_position(columns)), "pieces", "zstd"
    )
    doc_id_col, chunk_col, length_col = (
        f"_{columns.index(name)}" for name in ("doc_id", "piece", "length")
    )

    num_shards = indexed_chunks.count() // pieces_per_shard + 1
    chunk_metadata = indexed_chunks.filter(col(length_col).between(1, capacity)).select(
        pmod(xxhash64(coalesce(doc_id_col, "row"), chunk_col), lit(num_shards)).alias(
            "shard"
        ),
        col(length_col).cast("long").alias("length"),
        col(doc_id_col).alias("doc_id"),
        col(chunk_col).alias("piece"),
        "row",
    )
    output_schema = "row long, sequence_id long, offset long"
    assignments = tasks.map_groups(
        chunk_metadata, "shard", output_schema, partial(_pack_shard, capacity=capacity)
    )
    if "token_ids" in columns:
        # Tokens are most of the data, so broadcast the assignments if possible to avoid a shuffle.
        assignments = tasks.broadcast_if_small(materialize(assignments, "places"))
    return (
        indexed_chunks.join(assignments, "row", "left")
        .drop("row")
        .toDF(*columns, "sequence_id", "offset")
    )


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``token_ids``, ``n_tokens`` and chunk layout.

    Sequence capacity bounds the amount of data collected for each group.
    """
    chunk = struct("offset", "length", "doc_id", "piece", "token_ids")
    grouped = (
        packed_chunks.filter(col("sequence_id").isNotNull())
        .groupBy("sequence_id")
        .agg(
            sort_array(collect_list(chunk)).alias("parts"),
            F.sum("length").alias("n_tokens"),
        )
    )
    token_ids = aggregate(
        "parts", lit(b""), lambda acc, chunk: concat(acc, chunk.token_ids)
    )
    layout = transform("parts", lambda chunk: chunk.dropFields("token_ids"))
    return grouped.select(
        "sequence_id", token_ids.alias("token_ids"), "n_tokens", layout.alias("pieces")
    )


def generate_bin_patterns(
    counts: dict[int, int], capacity: int
) -> Iterator[tuple[list[int], int]]:
    """Yield (item lengths, repeat count) bin patterns, given the item count for each length.

    A pattern remains optimal while enough of its items are left, so it is computed only once.
    """
    remaining = dict(sorted(counts.items(), reverse=True))
    while remaining:
        seed = next(iter(remaining))
        selected = solve_subset_sum(
            remaining | {seed: remaining[seed] - 1}, capacity - seed
        )
        selected[seed] = selected.get(seed, 0) + 1
        repeats = min(remaining[length] // count for length, count in selected.items())
        yield sorted(
            (n for n, count in selected.items() for _ in range(count)), reverse=True
        ), repeats
        for length, count in selected.items():
            remaining[length] -= count * repeats
            if not remaining[length]:
                del remaining[length]


def solve_subset_sum(counts: dict[int, int], capacity: int) -> dict[int, int]:
    """Return the item counts by length that give the largest total within ``capacity``.

    ``sums`` is a bitset in which bit s is set if a subset of the items seen so far sums to s.
    Lengths should be in descending order: the search stops at the first exact fit, saving short
    items to fill later bins. Equal items are added in groups of 1, 2, 4, ... (binary splitting).
    """
    sums = 1
    capacity_mask = (2 << capacity) - 1
    groups = []
    for length, available in counts.items():
        available = min(available, capacity // length)
        group_size = 1
        while available and not sums >> capacity:
            groups.append((length, group_size, sums))
            sums |= (sums << length * group_size) & capacity_mask
            available -= group_size
            group_size = min(2 * group_size, available)
        if sums >> capacity:
            break

    target, selected = sums.bit_length() - 1, {}
    for length, group_size, prev_sums in reversed(groups):
        if not prev_sums >> target & 1:
            selected[length] = selected.get(length, 0) + group_size
            target -= length * group_size
    return selected


def _pack_shard(shard: pa.Table, capacity: int) -> Iterator[list[np.ndarray]]:
    shard = shard.sort_by(
        [(name, "ascending") for name in ("length", "doc_id", "piece", "row")]
    )
    lengths, first_indices, counts = np.unique(
        shard["length"], return_index=True, return_counts=True
    )
    next_chunk_idx = dict(zip(lengths.tolist(), first_indices.tolist()))
    next_sequence_id = shard["shard"][0].as_py() << 32
    sequence_ids, offsets = np.zeros((2, len(shard)), np.int64)
    for pattern, repeats in generate_bin_patterns(
        dict(zip(lengths.tolist(), counts.tolist())), capacity
    ):
        offset = 0
        for length in pattern:
            rows = slice(next_chunk_idx[length], next_chunk_idx[length] + repeats)
            sequence_ids[rows], offsets[rows] = (
                next_sequence_id + np.arange(repeats),
                offset,
            )
            next_chunk_idx[length] += repeats
            offset += length
        next_sequence_id += repeats
    yield [shard["row"].to_numpy(), sequence_ids, offsets]
