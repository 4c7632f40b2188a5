"""Encode text to token IDs and decode it back with a byte-level BPE tokenizer.

Each row's IDs are packed into one binary value of little-endian uint32s, the layout that trainers
memory-map. Results match the tokenizers library; see ``merges`` for the algorithm.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, length, lit, substring

from spokehouse.llm.arrays import to_byte_buffers, from_byte_buffers
from spokehouse.llm.tasks import (
    Step,
    column,
    map_values,
    broadcast_model,
    sanitize_text,
)
from spokehouse.llm.vocabulary import TOKEN_ID, Encoder, Vocabulary

# Larger than the default, because each slice also scans the encoder's chunk cache.
SLICE_BYTES = 3 << 20


def encode_texts(
    docs: DataFrame,
    tokenizer_path: str,
    text_col: str = "text",
    keep: Sequence[str] = ("doc_id",),
    with_decoded: bool = False,
) -> DataFrame:
    """Tokenize each row, returning the ``keep`` columns, ``token_ids`` and ``n_tokens``.

    Text is never truncated and no special tokens are added, but those already in the text map to
    their IDs. Null text is treated as empty and produces no IDs. Duplicate rows and nulls in
    ``keep`` columns are preserved. An output column replaces a ``keep`` column of the same name.
    ``with_decoded`` also decodes the IDs into a ``decoded`` column in the same pass.
    """
    broadcast_vocab = broadcast_model(docs.sparkSession, Vocabulary(tokenizer_path))

    def create_step() -> Step:
        encoder = Encoder(broadcast_vocab.value)

        def encode_batch(texts: pa.Array) -> list:
            ids, offsets = encoder.encode(texts)
            decoded = (
                [broadcast_vocab.value.decode(ids, offsets)] if with_decoded else []
            )
            return [
                from_byte_buffers(ids, offsets),
                offsets[1:] - offsets[:-1],
                *decoded,
            ]

        return encode_batch

    output_schema = "token_ids binary, n_tokens long" + (
        ", decoded string" if with_decoded else ""
    )
    return map_values(
        docs, sanitize_text(text_col), keep, output_schema, create_step, SLICE_BYTES
    )


def decode_tokens(
    df: DataFrame,
    tokenizer_path: str,
    ids_col: str = "token_ids",
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Decode each row's token IDs, returning the ``keep`` columns and ``decoded``.

    Null input decodes to an empty string. Unknown IDs and trailing bytes of a partial ID are
    skipped. A truncated character decodes to U+FFFD. Otherwise behaves like ``encode_texts``.
    """
    broadcast_vocab = broadcast_model(df.sparkSession, Vocabulary(tokenizer_path))
    packed = coalesce(column(ids_col), lit(b""))
    complete_ids = substring(
        packed, 1, length(packed) - length(packed) % TOKEN_ID.itemsize
    )

    def decode_batch(values: pa.Array) -> list:
        data, offsets = to_byte_buffers(values)
        return [
            broadcast_vocab.value.decode(
                data.view(TOKEN_ID), offsets // TOKEN_ID.itemsize
            )
        ]

    return map_values(df, complete_ids, keep, "decoded string", lambda: decode_batch)
