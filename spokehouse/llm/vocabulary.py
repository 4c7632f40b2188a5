"""Byte-level BPE tokenizer that loads files in the ``tokenizers`` library format.

The library is used only for normalization and pre-tokenization, so that both follow its Unicode
tables. Plain Latin-letter words skip both steps. The BPE merges are applied by ``merges``.
"""

import json
import os
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyarrow import compute as pc
from tokenizers import Tokenizer

from spokehouse.llm.arrays import (
    to_byte_buffers,
    from_byte_buffers,
    lengths_to_offsets,
    iter_chunk_bounds,
)
from spokehouse.llm.merges import MergeRules, RaggedArray

TOKEN_ID = np.dtype("<u4")

# Byte-level vocabularies map printable bytes to themselves and the rest to U+0100 onwards.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CHAR_TO_BYTE = {chr(byte): byte for byte in _PRINTABLE} | {
    chr(0x100 + index): byte
    for index, byte in enumerate(sorted({*range(256)} - {*_PRINTABLE}))
}
_BYTE_TO_CODE_POINT = np.array(
    [*map(ord, sorted(_CHAR_TO_BYTE, key=_CHAR_TO_BYTE.get))]
)
# During merging, each special token is a one-character placeholder outside the byte alphabet.
_FIRST_SPECIAL_CODE_POINT = 0x200

_LATIN_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x180))))
_PROBE_TEXT = "It's 12345 o'clock.\n\n  Größe:\u00a0 été  (x)!\n\t中文 \n end "
_MOST_REMEMBERED_CHUNKS = 500_000
_MERGE_BATCH_BYTES = 1 << 18


def get_tokenizer_path(name: str) -> str:
    """Return the path of a file in the directory set by the TOKENIZER_DIR environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise FileNotFoundError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class Vocabulary:
    """Tokens and merge rules from a tokenizer file. Truncation and padding settings are ignored.

    Attributes:
        is_lossless: Whether the tokens of a text reproduce its bytes exactly.
        token_bytes: Byte length of each token, by id. Valid only when ``is_lossless`` is true.
    """

    def __init__(self, path: str) -> None:
        raw_json = Path(path).read_text(encoding="utf-8")
        settings = json.loads(raw_json)
        tokenizer = Tokenizer.from_str(raw_json)
        model = settings["model"]
        added_tokens = settings["added_tokens"]
        _validate_tokenizer_settings(settings)

        vocab = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        special_tokens = {token["content"]: token["id"] for token in added_tokens}
        id_to_token = {
            token_id: token for token, token_id in (vocab | special_tokens).items()
        }
        vocab_size = max(id_to_token) + 1
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        self.rules = MergeRules(
            [(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs], vocab_size
        )

        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        special_pattern = "|".join(
            map(re.escape, sorted(special_tokens, key=len, reverse=True))
        )
        self._special = re.compile(f"({special_pattern or '(?!)'})")
        self._letter = {
            token: chr(_FIRST_SPECIAL_CODE_POINT + i)
            for i, token in enumerate(special_tokens)
        }
        self._inner_symbol, self._last_symbol = (
            np.array(
                [
                    vocab.get(chr(code) + ending, -1)
                    for code in range(_FIRST_SPECIAL_CODE_POINT)
                ]
                + list(special_tokens.values())
            )
            for ending in ("", suffix)
        )

        self._plain_word, self._keeps_space = self._probe_plain_words()

        self._spells_bytes = settings["decoder"] is not None
        to_bytes = (
            _token_to_bytes
            if self._spells_bytes
            else lambda token: token.encode() + b" "
        )
        self._spellings = pa.array(
            [
                to_bytes(id_to_token[i]) if i in id_to_token else b""
                for i in range(vocab_size + 1)
            ]
        )
        self.is_lossless = (
            self._spells_bytes and not suffix and self._normalizer is None
        )
        self.token_bytes = pc.binary_length(self._spellings).to_numpy()

        tokenizer.no_truncation()
        tokenizer.no_padding()
        expected_ids = tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids
        if Encoder(self).encode(pa.array([_PROBE_TEXT]))[0].tolist() != expected_ids:
            raise ValueError(
                f"{path}: the words of this tokenizer run on into white space"
            )

    def encode_chunks(self, chunks: pa.Array) -> pa.Array:
        """Encode independent text chunks, returning one binary value of token ids per chunk."""
        if self._plain_word is None:
            return self._encode_any(chunks)
        is_plain = np.asarray(pc.match_substring_regex(chunks, self._plain_word))
        plain_idx = np.flatnonzero(is_plain)
        other_idx = np.flatnonzero(~is_plain)
        encoded = [
            self._encode_plain(chunks.take(plain_idx)),
            self._encode_any(chunks.take(other_idx)),
        ]
        return pa.concat_arrays(encoded).take(
            np.argsort(np.append(plain_idx, other_idx), kind="stable")
        )

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[str]:
        """Decode each id sequence to text, skipping unknown ids and keeping special tokens.

        If the tokenizer file has no decoder, the token strings are joined with spaces.
        """
        data, byte_offsets = to_byte_buffers(
            self._spellings.take(np.minimum(ids, len(self._spellings) - 1))
        )
        bounds = byte_offsets[offsets].tolist()
        texts = (
            str(data[start:end], "utf-8", "replace")
            for start, end in zip(bounds, bounds[1:])
        )
        return [text if self._spells_bytes else text[:-1] for text in texts]

    def _probe_plain_words(self) -> tuple[str | None, bool]:
        """Return the fast-path regex for single-word chunks and whether the leading space is kept.

        The regex is None if the tokenizer splits runs of letters or has an alphabetic special token.
        """
        letters = "".join(
            letter for letter in _LATIN_LETTERS if self._normalize(letter) == letter
        )
        probe = letters + letters[::-1]
        words = [_token_to_bytes(word) for word in self._words(f" {probe}")]
        keeps_space = words == [f" {probe}".encode()]
        is_single_word = keeps_space or words == [probe.encode()]
        can_use_fast_path = is_single_word and not any(map(str.isalpha, self._letter))
        return (f"^ [{letters}]+$" if can_use_fast_path else None), keeps_space

    def _encode_plain(self, chunks: pa.Array) -> pa.Array:
        data, offsets = to_byte_buffers(
            chunks if self._keeps_space else pc.ascii_ltrim(chunks, " ")
        )
        return from_byte_buffers(
            *self._encode_words(_BYTE_TO_CODE_POINT[data], offsets)
        )

    def _encode_any(self, chunks: pa.Array) -> pa.Array:
        words, chunk_offsets = [], [0]
        for chunk in chunks.to_numpy(zero_copy_only=False):
            for index, part in enumerate(self._special.split(chunk)):
                words += [self._letter[part]] if index % 2 else self._words(part)
            chunk_offsets.append(len(words))
        code_points = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
        word_offsets = lengths_to_offsets(
            np.fromiter(map(len, words), np.int64, len(words))
        )
        tokens, token_offsets = self._encode_words(code_points, word_offsets)
        return from_byte_buffers(tokens, token_offsets[chunk_offsets])

    def _encode_words(
        self, code_points: np.ndarray, offsets: np.ndarray
    ) -> RaggedArray:
        symbols = self._inner_symbol[code_points]
        symbols[offsets[1:] - 1] = self._last_symbol[code_points[offsets[1:] - 1]]
        tokens, token_offsets = self.rules.encode(symbols, offsets)
        return tokens.astype(TOKEN_ID), token_offsets

    def _words(self, text: str) -> list[str]:
        return [
            word
            for word, _ in self._splitter.pre_tokenize_str(self._normalize(text))
            if word
        ]

    def _normalize(self, text: str) -> str:
        return (
            text if self._normalizer is None else self._normalizer.normalize_str(text)
        )


class Encoder:
    """Per-task text encoder with a bounded cache of encoded chunks."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._vocabulary = vocabulary
        self._chunks = pa.array([], pa.string())
        self._ids = pa.array([], pa.binary())

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Encode texts, returning the flattened token ids and the offsets between texts."""
        chunks, first_chunk_idx = _split_into_chunks(texts)
        num_cached = len(self._chunks)
        dict_encoded = pa.concat_arrays([self._chunks, chunks]).dictionary_encode()
        uncached = dict_encoded.dictionary[num_cached:]
        batches = iter_chunk_bounds(to_byte_buffers(uncached)[1], _MERGE_BATCH_BYTES)
        new_ids = (
            self._vocabulary.encode_chunks(uncached[start:end])
            for start, end in batches
        )
        ids_by_chunk = pa.concat_arrays([self._ids, *new_ids])
        self._chunks = dict_encoded.dictionary[:_MOST_REMEMBERED_CHUNKS]
        self._ids = ids_by_chunk[:_MOST_REMEMBERED_CHUNKS]
        if self._ids.nbytes > 64 * _MOST_REMEMBERED_CHUNKS:
            self._chunks, self._ids = self._chunks[:num_cached], self._ids[:num_cached]

        data, offsets = to_byte_buffers(
            ids_by_chunk.take(dict_encoded.indices[num_cached:])
        )
        return data.view(TOKEN_ID), offsets[first_chunk_idx] // TOKEN_ID.itemsize


def _split_into_chunks(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts where whitespace starts, which is always a word boundary.

    Returns the chunks and the index of each text's first chunk.
    """
    data, offsets = to_byte_buffers(texts)
    space_idx = np.flatnonzero((data[3:] == ord(" ")) | (data[3:] == ord("\n"))) + 3
    # In UTF-8, non-ASCII whitespace is two bytes starting with C2 or three starting with E1 to E3.
    lead = data[space_idx - 3]
    may_follow_space = (
        (data[space_idx - 1] <= ord(" "))
        | (data[space_idx - 2] == 0xC2)
        | (lead >= 0xE1) & (lead <= 0xE3)
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[space_idx[~may_follow_space]] = is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return from_byte_buffers(data, boundaries, pa.string()), np.searchsorted(
        boundaries, offsets
    )


def _token_to_bytes(name: str) -> bytes:
    is_byte_level = all(char in _CHAR_TO_BYTE for char in name)
    return bytes(map(_CHAR_TO_BYTE.get, name)) if is_byte_level else name.encode()


def _validate_tokenizer_settings(settings: dict) -> None:
    model = settings["model"]
    pre_tokenizer = settings["pre_tokenizer"] or {}
    last_step = pre_tokenizer.get("pretokenizers", [pre_tokenizer])[-1]
    suffixes = ("", model.get("end_of_word_suffix") or "")
    checks = {
        "is not byte-level BPE": model.get("type") != "BPE"
        or last_step.get("type") != "ByteLevel"
        or any(
            char + suffix not in model["vocab"]
            for char in _CHAR_TO_BYTE
            for suffix in suffixes
        ),
        "has another decoder": (settings["decoder"] or last_step).get("type")
        != "ByteLevel",
        "adds prefixes or skips merges": last_step.get("add_prefix_space")
        or any(
            map(model.get, ("continuing_subword_prefix", "dropout", "ignore_merges"))
        ),
        "has added tokens that depend on their surroundings": any(
            any(map(token.get, ("single_word", "lstrip", "rstrip")))
            or token.get("normalized")
            and settings["normalizer"]
            or re.search(r"\s", token["content"])
            for token in settings["added_tokens"]
        ),
    }
    if errors := [message for message, failed in checks.items() if failed]:
        raise ValueError(f"unsupported tokenizer: it {errors[0]}")
