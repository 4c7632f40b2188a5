"""Tests for the BPE algorithm and its encode/decode parity with the tokenizers library."""

import hashlib
import json
import random
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyarrow import parquet
from tokenizers import Regex, Tokenizer, pre_tokenizers

from spokehouse.llm import jobs, vocabulary
from spokehouse.llm.arrays import lengths_to_offsets
from spokehouse.llm.bpe import decode_tokens, encode_texts
from spokehouse.llm.jobs import BYTE_TOKENIZER, WORD_TOKENIZER
from spokehouse.llm.merges import MergeRules
from spokehouse.llm.vocabulary import Encoder, Vocabulary, get_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    library,
    encode_with_reference,
    prose,
)
from tests.support import row_multiset, make_dataframe

any_character = st.characters(codec="utf-8") | st.sampled_from(" \n\xa0\u2003'sé")
both_tokenizers = pytest.mark.parametrize("name", [WORD_TOKENIZER, BYTE_TOKENIZER])


@cache
def loaded(name):
    return Vocabulary(get_tokenizer_path(name))


def as_lists(values, offsets):
    return [part.tolist() for part in np.split(values, offsets[1:-1])]


def reference_bpe_merge(word, merges):
    for left, right, merged in merges:
        pos = 0
        while pos < len(word) - 1:
            if word[pos : pos + 2] == [left, right]:
                word = [*word[:pos], merged, *word[pos + 2 :]]
            pos += 1
    return word


def random_merges(rng, num_symbols=3, num_merges=25):
    merges = {}
    while len(merges) < num_merges:
        vocab_size = num_symbols + len(merges)
        pair = tuple(
            min(rng.randrange(vocab_size), rng.randrange(vocab_size)) for _ in range(2)
        )
        merges.setdefault(pair, vocab_size)
    return [(*pair, merged) for pair, merged in merges.items()]


@pytest.mark.parametrize("seed", range(20))
def test_random_merge_rules_match_reference_bpe(seed):
    rng = random.Random(seed)
    merges = random_merges(rng)
    words = [
        rng.choices(range(3), k=rng.choice([1, 2, 3, 5, 9, 20, 90])) for _ in range(200)
    ]
    actual = MergeRules(merges, 28).encode(
        np.concatenate(words), lengths_to_offsets([*map(len, words)])
    )
    assert as_lists(*actual) == [reference_bpe_merge(word, merges) for word in words]


@pytest.mark.parametrize("seed", range(10))
def test_token_pair_is_compatible_iff_it_round_trips(seed):
    merges = random_merges(random.Random(seed))
    token_symbols = {symbol: [symbol] for symbol in range(3)}
    for left, right, merged in merges:
        token_symbols[merged] = token_symbols[left] + token_symbols[right]
    valid_tokens = [
        token
        for token, word in token_symbols.items()
        if reference_bpe_merge(word, merges) == [token]
    ]
    pairs = [[a, b] for a in valid_tokens for b in valid_tokens]
    expected = [
        reference_bpe_merge(token_symbols[a] + token_symbols[b], merges) == [a, b]
        for a, b in pairs
    ]
    assert MergeRules(merges, 28).compatible(*np.array(pairs).T).tolist() == expected


def test_merge_fallback_runs_only_for_invalid_proposals(monkeypatch):
    a, b, c, bc, ab = range(5)
    rules = MergeRules([(b, c, bc), (a, b, ab)], 5)
    merged_word_ids = []
    original_merge = rules._merge_in_step
    monkeypatch.setattr(
        rules,
        "_merge_in_step",
        lambda t, w: merged_word_ids.extend(w) or original_merge(t, w),
    )
    words = np.array([a, b, a, a, b, c]), np.array([0, 3, 6])
    assert as_lists(*rules.propose(*words)) == [[ab, a], [ab, c]]
    assert as_lists(*rules.encode(*words)) == [[ab, a], [a, bc]]
    assert set(merged_word_ids) == {1}


@both_tokenizers
@settings(max_examples=150, deadline=None, derandomize=True, database=None)
@given(st.lists(st.text(any_character), min_size=1))
def test_encode_and_decode_match_reference_on_arbitrary_text(name, texts):
    ids, offsets = Encoder(loaded(name)).encode(pa.array(texts))
    expected = [encode_with_reference(name, text) for text in texts]
    assert as_lists(ids, offsets) == expected
    assert loaded(name).decode(ids, offsets) == library(name).decode_batch(
        expected, False
    )


@both_tokenizers
def test_encoding_matches_reference_on_latin_and_adjacent_characters(name):
    rng = random.Random(0)
    characters = [*map(chr, range(0x20, 0x190)), "\u0301", "\n"]
    words = (
        "".join(rng.choices(characters, k=rng.randint(1, 6))) for _ in range(20_000)
    )
    text = " ".join(words)
    assert Encoder(loaded(name)).encode(pa.array([text]))[
        0
    ].tolist() == encode_with_reference(name, text)


@both_tokenizers
def test_alphabetic_words_skip_pre_tokenization(monkeypatch, name):
    split_calls = []
    original_split = loaded(name)._words
    monkeypatch.setattr(
        loaded(name),
        "_words",
        lambda text: split_calls.append(text) or original_split(text),
    )
    Encoder(loaded(name)).encode(pa.array([" größe été plain it's end."]))
    assert split_calls == [" it's", " end."]


@pytest.mark.parametrize("pattern", [r" ?\p{L}{1,3}", r" ?\p{Lu}*\p{Ll}+", None])
def test_fast_path_is_disabled_when_tokenizer_splits_within_words(tmp_path, pattern):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(BYTE_TOKENIZER))
    if pattern:
        splitter = pre_tokenizers.Split(Regex(pattern), "isolated")
        tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
            [splitter, tokenizer.pre_tokenizer]
        )
    else:
        tokenizer.add_special_tokens(["stand"])
    tokenizer.save(str(tmp_path / "changed.json"))
    text = " understanding JavaScript on YouTube"
    ids, _ = Encoder(Vocabulary(str(tmp_path / "changed.json"))).encode(
        pa.array([text])
    )
    assert (
        ids.tolist()
        == tokenizer.encode(text).ids
        != encode_with_reference(BYTE_TOKENIZER, text)
    )


def test_full_chunk_cache_does_not_affect_encoding(monkeypatch):
    monkeypatch.setattr(vocabulary, "_MOST_REMEMBERED_CHUNKS", 20)
    encoder = Encoder(loaded(BYTE_TOKENIZER))
    for text in ["x" * 5000, *(prose(seed % 3, 60) for seed in range(6))]:
        assert encoder.encode(pa.array([text]))[0].tolist() == encode_with_reference(
            BYTE_TOKENIZER, text
        )


@both_tokenizers
def test_edge_case_and_long_texts_round_trip(spark, name):
    texts = [*EDGE_CASE_TEXTS, prose(1, 40_000), prose(2, 5000).replace(" ", "")]
    encoded_df = encode_texts(documents(spark, texts), get_tokenizer_path(name))
    rows = decode_tokens(
        encoded_df, get_tokenizer_path(name), keep=encoded_df.columns
    ).collect()
    assert len(rows) == len(texts)
    for row in rows:
        ids = encode_with_reference(name, texts[row.doc_id])
        assert (np.frombuffer(row.token_ids, "<u4").tolist(), row.n_tokens) == (
            ids,
            len(ids),
        )
        assert row.decoded == library(name).decode(ids, skip_special_tokens=False)
        assert name == WORD_TOKENIZER or row.decoded == (texts[row.doc_id] or "")


def test_decode_handles_null_and_malformed_token_ids(spark):
    partial_emoji_ids = encode_with_reference(BYTE_TOKENIZER, "😀")[:1]
    packed_ids = [
        np.array(ids, "<u4").tobytes()
        for ids in ([64, 4_000_000_000, 65], partial_emoji_ids)
    ]
    df = make_dataframe(
        spark,
        "doc_id long, token_ids binary",
        enumerate([None, *packed_ids, b"@\0\0\0\1"]),
    )
    decoded_df = decode_tokens(df, get_tokenizer_path(BYTE_TOKENIZER))
    assert dict(decoded_df.collect()) == {0: "", 1: "ab", 2: "\ufffd", 3: "a"}


def test_handles_column_collisions_null_ids_duplicates_and_empty_input(spark):
    df = make_dataframe(
        spark,
        "doc_id long, text string, N_Tokens string, value int",
        [(None, "a", "x", 7)] * 2,
    )
    df = df.withColumnRenamed("value", "odd.`name")
    encoded_df = encode_texts(df, get_tokenizer_path(BYTE_TOKENIZER), keep=df.columns)
    assert encoded_df.columns == [
        "doc_id",
        "text",
        "odd.`name",
        "token_ids",
        "n_tokens",
    ]
    assert row_multiset(encoded_df) == {(None, "a", 7, b"@\0\0\0", 1): 2}
    assert encode_texts(df.limit(0), get_tokenizer_path(BYTE_TOKENIZER)).collect() == []


def test_rejects_unsupported_tokenizer_config(tmp_path):
    config = json.loads(
        Path(get_tokenizer_path(BYTE_TOKENIZER)).read_text(encoding="utf-8")
    )
    config["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "changed.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="adds prefixes"):
        Vocabulary(str(tmp_path / "changed.json"))


def test_round_trip_job_digests_match_reference(spark, sample_feeds):
    expected = []
    for doc in parquet.read_table(f"{sample_feeds}/documents.parquet").to_pylist():
        ids = encode_with_reference(WORD_TOKENIZER, doc["text"])
        contents = (
            np.array(ids, "<u4"),
            library(WORD_TOKENIZER).decode(ids, False).encode(),
        )
        digests = (hashlib.sha256(content).hexdigest() for content in contents)
        expected.append((doc["doc_id"], len(ids), *digests))
    assert row_multiset(jobs.bpe_round_trip(spark, sample_feeds)) == row_multiset(
        expected
    )
