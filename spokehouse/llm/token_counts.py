"""Count tokens per document field or section, based on the tokenization of the full document.

Encoding sections separately gives incorrect counts because tokens can cross section boundaries.
Instead, each document is encoded once, each token is mapped to its character span, and the spans
are interval-joined to the sections. Both sides are sorted within a document, so the join is a merge
inside the task and tokens are never shuffled.
"""

from collections.abc import Sequence
from typing import Literal, get_args

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_prepend,
    coalesce,
    concat_ws,
    lit,
    regexp_extract,
    regexp_extract_all,
    struct,
    substr,
    transform,
)
from pyspark.sql.types import StructType

from spokehouse.llm import tasks
from spokehouse.llm.arrays import (
    to_byte_buffers,
    lengths_to_offsets,
    offsets_to_sequence_indices,
    concat_ranges,
)
from spokehouse.llm.bpe import SLICE_BYTES
from spokehouse.llm.tasks import Batches, slice_batches
from spokehouse.llm.vocabulary import Encoder, Vocabulary

CrossingRule = Literal["largest_overlap", "first", "last"]

_SECTIONS_SCHEMA = "array<struct<name: string, length: long>>"
_COUNTS_SCHEMA = (
    "section_no int, section string, start long, end long, "
    "n_tokens long, n_crossing long, doc_tokens long"
)


def split_paragraphs(text_col: str = "text") -> Column:
    """Split text into a ``lead`` section (the first sentence) and a ``body`` per remaining line.

    Each section includes its trailing whitespace delimiter. Empty text yields one empty lead.
    """
    text = tasks.sanitize_text(text_col)
    lead_length = F.length(regexp_extract(text, r"(?s)\A.*?(?:[.!?]\s|\n|\z)", 0))
    lines = regexp_extract_all(substr(text, lead_length + 1), lit(r"[^\n]+\n?|\n"), 0)
    body_sections = transform(
        lines, lambda line: _make_section(lit("body"), F.length(line))
    )
    return array_prepend(body_sections, _make_section(lit("lead"), lead_length))


def concat_fields(names: Sequence[str], separator: str = "\n") -> tuple[Column, Column]:
    """Concatenate columns and return the text and its sections. Separators are unnamed sections."""
    fields = [tasks.sanitize_text(name) for name in names]
    separator_section = _make_section(lit(None), lit(len(separator)))
    field_sections = (
        _make_section(lit(name), F.length(field)) for name, field in zip(names, fields)
    )
    sections = [
        section for field in field_sections for section in (separator_section, field)
    ][1:]
    return concat_ws(separator, *fields), F.array(*sections)


def count_tokens_by_section(
    docs: DataFrame,
    tokenizer_path: str,
    sections: Column,
    rule: CrossingRule = "largest_overlap",
    text_col: str = "text",
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return one row of token counts per section. A document's counts sum to its ``doc_tokens``.

    Args:
        docs: Input documents. Null text is treated as empty, text is never truncated, and
            duplicate rows are counted separately.
        tokenizer_path: Path to a lossless tokenizer, required to map tokens to exact spans.
        sections: Array of (name, length in code points) for consecutive sections starting at offset
            0. Null and negative lengths are treated as 0, and sections are clipped to the text.
            Any remaining text (all of it for a null or empty array) becomes an unnamed section.
        rule: How to assign a token that crosses a section boundary: to the section with the
            ``largest_overlap`` (earliest on ties), or to the ``first`` or ``last`` one it overlaps.
            A token containing only some of a character's bytes spans the whole character.
        text_col: Name of the text column.
        keep: Passthrough columns, with nulls preserved. An output column replaces one with the
            same name.

    Returns:
        The ``keep`` columns, zero-based ``section_no``, ``section``, ``start``, exclusive ``end``,
        ``n_tokens``, ``n_crossing`` (how many of those tokens also overlap another section), and
        ``doc_tokens``.
    """
    if rule not in get_args(CrossingRule):
        raise ValueError(f"rule must be one of {get_args(CrossingRule)}, not {rule!r}")
    vocabulary = Vocabulary(tokenizer_path)
    if not vocabulary.is_lossless:
        raise ValueError(
            f"{tokenizer_path} changes the text, so its tokens have no exact spans"
        )
    tasks.limit_arrow_batch_size(docs.sparkSession)
    broadcast_vocab = tasks.broadcast_model(docs.sparkSession, vocabulary)

    counts_schema = StructType.fromDDL(_COUNTS_SCHEMA)
    passthrough_cols = tasks.exclude_column_names(keep, counts_schema.names)
    input_sections = coalesce(sections.cast(_SECTIONS_SCHEMA), F.array())
    input_df = docs.select(
        *tasks.alias_by_position(passthrough_cols),
        tasks.sanitize_text(text_col).alias("text"),
        array_append(input_sections, lit(None)).alias("sections"),
    )
    schema = StructType([*input_df.schema[:-2], *counts_schema])

    def process_partition(batches: Batches) -> Batches:
        encoder = Encoder(broadcast_vocab.value)
        for batch in slice_batches(batches, "text", SLICE_BYTES):
            *passthrough_arrays, texts, section_lists = batch.columns
            token_ids, token_offsets = encoder.encode(texts)
            token_starts, token_ends, doc_bounds = _compute_token_spans(
                texts, broadcast_vocab.value.token_bytes[token_ids]
            )
            doc_idx, section_no, names, bounds = _flatten_sections(
                section_lists, doc_bounds
            )
            token_counts, crossing_counts = _allocate_tokens(
                token_starts, token_ends, bounds, rule
            )
            results = [
                section_no.astype(np.int32),
                names,
                bounds[:-1] - doc_bounds[doc_idx],
                bounds[1:] - doc_bounds[doc_idx],
                token_counts,
                crossing_counts,
                np.diff(token_offsets)[doc_idx],
            ]
            yield pa.record_batch(
                [*(array.take(doc_idx) for array in passthrough_arrays), *results],
                schema.names,
            )

    return input_df.mapInArrow(process_partition, schema).toDF(
        *passthrough_cols, *counts_schema.names
    )


def _make_section(name: Column, length: Column) -> Column:
    return struct(
        name.cast("string").alias("name"), length.cast("long").alias("length")
    )


def _compute_token_spans(
    texts: pa.Array, token_bytes: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return token starts, token ends and document bounds as batch-wide character offsets."""
    data, text_offsets = to_byte_buffers(texts)
    byte_to_char = lengths_to_offsets(data & 0xC0 != 0x80)
    byte_offsets = lengths_to_offsets(token_bytes)
    starts = byte_to_char[byte_offsets[:-1] + 1] - 1
    ends = byte_to_char[byte_offsets[1:]]
    return starts, ends, byte_to_char[text_offsets]


def _flatten_sections(section_lists: pa.ListArray, doc_bounds: np.ndarray) -> tuple:
    """Return each section's document index, number and name, plus the bounds of all sections.

    Each list ends with a null sentinel that covers any remaining text. An empty sentinel section
    is dropped unless it is the document's only section.
    """
    offsets = lengths_to_offsets(section_lists.value_lengths().to_numpy())
    names, lengths = section_lists.flatten().flatten()
    doc_idx = offsets_to_sequence_indices(offsets)
    sentinel_idx = offsets[1:] - 1
    char_offsets = lengths_to_offsets(
        np.clip(lengths.fill_null(0).to_numpy(), 0, doc_bounds[-1])
    )
    ends = np.minimum(
        doc_bounds[doc_idx] + char_offsets[1:] - char_offsets[offsets[doc_idx]],
        doc_bounds[doc_idx + 1],
    )
    ends[sentinel_idx] = doc_bounds[1:]
    section_no = np.arange(len(doc_idx)) - offsets[doc_idx]
    drop_idx = sentinel_idx[
        (section_no[sentinel_idx] > 0) & (ends[sentinel_idx] == ends[sentinel_idx - 1])
    ]
    keep_idx = np.delete(np.arange(len(doc_idx)), drop_idx)
    return (
        doc_idx[keep_idx],
        section_no[keep_idx],
        names.take(keep_idx),
        np.append(0, ends[keep_idx]),
    )


def _allocate_tokens(
    starts: np.ndarray, ends: np.ndarray, bounds: np.ndarray, rule: CrossingRule
) -> tuple[np.ndarray, np.ndarray]:
    """Assign tokens to sections and return the total and boundary-crossing counts per section."""
    char_to_section = offsets_to_sequence_indices(bounds)
    section_idx = char_to_section[starts]
    last_section_idx = char_to_section[ends - 1]
    crossing_idx = np.flatnonzero(section_idx != last_section_idx)
    if rule == "last":
        section_idx = last_section_idx
    elif rule == "largest_overlap":
        candidate_sections = concat_ranges(
            section_idx[crossing_idx], last_section_idx[crossing_idx] + 1
        )
        offsets = lengths_to_offsets(
            last_section_idx[crossing_idx] + 1 - section_idx[crossing_idx]
        )
        token_idx = crossing_idx[offsets_to_sequence_indices(offsets)]
        overlap = np.minimum(ends[token_idx], bounds[candidate_sections + 1])
        overlap -= np.maximum(starts[token_idx], bounds[candidate_sections])
        section_idx[crossing_idx] = candidate_sections[
            np.lexsort((-overlap, token_idx))[offsets[:-1]]
        ]
    num_sections = len(bounds) - 1
    return np.bincount(section_idx, minlength=num_sections), np.bincount(
        section_idx[crossing_idx], minlength=num_sections
    )
