"""Chunking preserves every token; packing leaves no gaps and fills each bin as much as possible."""

import itertools
import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from spokehouse.llm import jobs
from spokehouse.llm.jobs import BYTE_TOKENIZER
from spokehouse.llm.packing import (
    assemble_sequences,
    generate_bin_patterns,
    tokenize_and_chunk,
    solve_subset_sum,
    pack_chunks,
)
from spokehouse.llm.vocabulary import get_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    encode_with_reference,
    prose,
    write_table,
)
from tests.support import row_multiset, make_dataframe

PIECES_SCHEMA = "doc_id long, piece int, length long"


def sequence_sizes(rows):
    """Return each sequence's size, asserting that its chunks are contiguous from offset 0."""
    sizes = Counter()
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sizes[row.sequence_id]
        sizes[row.sequence_id] += row.length
    return list(sizes.values())


@pytest.mark.parametrize("seed", range(30))
def test_subset_sum_matches_brute_force(seed):
    rng = random.Random(seed)
    items = sorted(rng.choices(range(7, 40, 3), k=9), reverse=True)
    capacity = rng.randrange(120)
    subsets = (
        subset for size in range(10) for subset in itertools.combinations(items, size)
    )
    selected = Counter(solve_subset_sum(Counter(items), capacity))
    assert selected <= Counter(items)
    assert sum(selected.elements()) == max(
        total for total in map(sum, subsets) if total <= capacity
    )


def test_minimum_slack_uses_fewer_bins_than_first_fit_decreasing():
    assert list(generate_bin_patterns({2: 400, 3: 200}, 7)) == [([3, 2, 2], 200)]


def test_splits_only_long_documents_and_preserves_all_tokens(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        prose(1, 4000),
        *(" a" * size for size in (2047, 2048, 4095)),
    ]
    expected = []
    for doc_id, text in enumerate(texts):
        ids = np.array([*encode_with_reference(BYTE_TOKENIZER, text), 0], "<u4")
        boundaries = [0, *reversed(range(len(ids), 0, -2048))]
        for chunk_index, (start, end) in enumerate(itertools.pairwise(boundaries)):
            expected.append(
                (doc_id, chunk_index, start, end - start, zlib.crc32(ids[start:end]))
            )
    data_dir = write_table(tmp_path, "documents", documents(spark, texts))
    rows = jobs.packing_plan(spark, data_dir).collect()
    assert row_multiset(row[:5] for row in rows) == row_multiset(expected)
    assert max(sequence_sizes(rows)) == 2048


def test_bin_count_reaches_lower_bound_for_long_tailed_lengths():
    rng = random.Random(1)
    lengths = [int(rng.lognormvariate(6.3, 1)) % 2048 + 1 for _ in range(5000)]
    num_bins = sum(count for _, count in generate_bin_patterns(Counter(lengths), 2048))
    assert num_bins == math.ceil(sum(lengths) / 2048)


def test_sharding_adds_few_bins_even_with_skewed_lengths(spark):
    rng = random.Random(1)
    lengths = [
        rng.choice([77, rng.randint(1, 512), rng.randint(1, 99)]) for _ in range(6000)
    ]
    chunks_df = make_dataframe(
        spark, PIECES_SCHEMA, [(n, 0, length) for n, length in enumerate(lengths)]
    )
    rows = pack_chunks(chunks_df, 512, pieces_per_shard=2500).collect()
    sizes = sequence_sizes(rows)
    assert max(sizes) == 512 and sum(sizes) == sum(lengths)
    assert (
        len(sizes)
        <= sum(count for _, count in generate_bin_patterns(Counter(lengths), 512)) + 3
    )
    assert row_multiset(
        pack_chunks(chunks_df.repartition(3), 512, pieces_per_shard=2500)
    ) == row_multiset(rows)


def test_documents_round_trip_through_assembled_sequences(spark):
    texts = [None, *(prose(seed, 3 * seed) for seed in range(20))]
    chunks_df = tokenize_and_chunk(
        documents(spark, texts), get_tokenizer_path(BYTE_TOKENIZER), 32, end_id=9
    )
    chunk_tokens = {}
    for sequence in assemble_sequences(pack_chunks(chunks_df, 32)).collect():
        ids = np.frombuffer(sequence.token_ids, "<u4").tolist()
        assert len(ids) == sequence.n_tokens <= 32
        chunk_tokens |= {
            (c.doc_id, c.piece): ids[c.offset : c.offset + c.length]
            for c in sequence.pieces
        }
    for doc_id, text in enumerate(texts):
        ids = [
            token
            for key in sorted(chunk_tokens)
            if key[0] == doc_id
            for token in chunk_tokens[key]
        ]
        assert ids == [*encode_with_reference(BYTE_TOKENIZER, text), 9]


def test_handles_edge_case_chunks_column_collisions_and_empty_input(spark):
    rows = [(1, 0, 5), (1, 0, 5), (None, None, 10), (2, 0, None), (3, 0, 0), (4, 0, 11)]
    chunks_df = make_dataframe(
        spark,
        f"{PIECES_SCHEMA}, row string, Offset string",
        [(*row, "r", "o") for row in rows],
    )
    packed_df = pack_chunks(chunks_df, 10)
    assert packed_df.columns == [
        "doc_id",
        "piece",
        "length",
        "row",
        "sequence_id",
        "offset",
    ]
    assert sequence_sizes(packed_df.dropna(subset="offset").collect()) == [10, 10]
    assert row_multiset(
        packed_df.filter("sequence_id IS NULL").select("doc_id")
    ) == row_multiset([(2,), (3,), (4,)])
    empty_df = tokenize_and_chunk(
        documents(spark, []), get_tokenizer_path(BYTE_TOKENIZER)
    )
    assert pack_chunks(empty_df).collect() == []
