"""Incremental parsing of JSON arrays inside Spark tasks.

Spark's JSON reader loads an entire array into memory and ignores trailing content. Like
``task_io``, this module is pickled by value and shipped with the tasks.
"""

import io
import itertools
import json
import re
import sys
from collections.abc import Iterator, Sequence
from typing import TextIO

import pyarrow as pa
from pyspark import cloudpickle

from spokehouse.sources.task_io import Batches, open_file_system

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_WHITESPACE_PATTERN = re.compile(r"[ \t\r\n]*")
_CHARACTERS_AT_ONCE = 1 << 20
_RECORDS_PER_BATCH = 10_000


class _Cursor:
    """A cursor over a JSON stream that buffers only the text around its current position."""

    def __init__(self, stream: TextIO) -> None:
        self._stream = stream
        self._text = ""
        self._place = 0
        self._decode = json.JSONDecoder(
            parse_constant=_raise_unexpected_token
        ).raw_decode

    def peek(self) -> str:
        """Return the next non-whitespace character, or an empty string at EOF."""
        while True:
            self._place = _WHITESPACE_PATTERN.match(self._text, self._place).end()
            if self._place < len(self._text) or not self._read_more():
                return self._text[self._place : self._place + 1]

    def take(self, *allowed: str) -> str:
        """Consume and return the next character, which must be one of ``allowed``."""
        if (token := self.peek()) not in allowed:
            _raise_unexpected_token(token)
        self._place += 1
        return token

    def record(self) -> dict:
        """Consume and return the next value, which must be a JSON object."""
        if self.peek() != "{":
            _raise_unexpected_token(self.peek())
        while True:
            try:
                record, self._place = self._decode(self._text, self._place)
                return record
            except json.JSONDecodeError:
                if not self._read_more():
                    raise

    def _read_more(self) -> bool:
        remaining = self._text[self._place :]
        chunk = self._stream.read(max(_CHARACTERS_AT_ONCE, len(remaining)))
        self._text, self._place = remaining + chunk, 0
        return bool(chunk)


def iter_array_records(stream: TextIO) -> Iterator[dict]:
    """Yield the records of a JSON array, raising ValueError on reaching invalid input."""
    cursor = _Cursor(stream)
    cursor.take("[")
    token = cursor.take("]") if cursor.peek() == "]" else ","
    while token == ",":
        yield cursor.record()
        token = cursor.take(",", "]")
    cursor.take("")


def page_batches(batches: Batches, fields: Sequence[str], schema: pa.Schema) -> Batches:
    """Parse the file at each ``page`` URI into rows of ``page``, ``place`` and string fields.

    ``place`` is the record's array index. A valid file ends with a sentinel row where it is null.
    """
    for batch in batches:
        for uri in batch["page"].to_pylist():
            rows = _read_page_rows(uri, fields)
            while chunk := list(itertools.islice(rows, _RECORDS_PER_BATCH)):
                yield pa.record_batch(
                    [[uri] * len(chunk), *map(list, zip(*chunk))], schema=schema
                )


def _read_page_rows(uri: str, fields: Sequence[str]) -> Iterator[tuple]:
    file_system, path = open_file_system(uri)
    with io.TextIOWrapper(file_system.open_input_stream(path), "utf-8-sig") as stream:
        try:
            for index, record in enumerate(iter_array_records(stream)):
                yield index, *(_as_text(record.get(name)) for name in fields)
        except ValueError:
            return
    yield None, *[None] * len(fields)


def _as_text(value: object) -> str | None:
    if isinstance(value, str):
        return value if value.isascii() else value.encode(errors="replace").decode()
    return None if value is None else json.dumps(value)


def _raise_unexpected_token(found: str) -> None:
    raise ValueError(f"unexpected {found!r}")
