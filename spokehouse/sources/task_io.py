"""Executor-side byte I/O for fetching source files and writing named files.

Spark has no HTTP source and no sink with custom file names, so these steps run in Python. They only
copy bytes; CSV is parsed in Spark. The module is pickled by value and shipped with the tasks, so
executors need PyArrow but not this package. It must not import anything else from the package.
"""

import errno
import hashlib
import io
import itertools
import re
import sys
import uuid
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple
from urllib import request
from urllib.error import HTTPError
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow import fs, parquet
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

Batches = Iterator[pa.RecordBatch]

# Not every URL maps safely to a file path: "a//b" and "a/b" would collide, and "../b" would escape
# the root. Such files are served from this directory, named by the SHA-256 of their relative URL.
BY_DIGEST_DIR = "_by_digest"
UNSAFE_PATH_PATTERN = rf"(?:^|/)[.]{{0,2}}(?![^/])|\x00|^{BY_DIGEST_DIR}(?![^/])"

# Appended to target directories that Spark would otherwise skip. Safe file names never contain it.
VISIBLE_SUFFIX = "~"

_BYTE_ORDER_MARK = b"\xef\xbb\xbf"
_COPY_IN_PROGRESS_SUFFIX = "._COPYING_"
_ENTRIES_PER_BATCH = 10_000
_TIMEOUT_SECONDS = 120


class Source(NamedTuple):
    """An open source file. ``size`` is None if the host does not report it."""

    stream: BinaryIO
    size: int | None
    is_seekable: bool


def is_http(url: str) -> bool:
    """Return whether the URL uses HTTP or HTTPS."""
    return url.startswith(("http://", "https://"))


def open_file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a URI to a PyArrow file system and a path within it."""
    file_system, root = fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
    return file_system, root.rstrip("/")


def open_source(base_url: str, rel_url: str, offset: int = 0) -> Source:
    """Open a file under an HTTP or file system base URL, starting at byte ``offset``.

    Raises:
        FileNotFoundError: If the file does not exist or ``rel_url`` escapes the base URL.
    """
    if is_http(base_url):
        if (
            "\0" in rel_url
            or rel_url.startswith("/")
            or ".." in unquote(rel_url).split("/")
        ):
            raise FileNotFoundError(rel_url)
        return _open_http(
            f"{base_url.rstrip('/')}/{quote(rel_url, safe='/%?=&')}", offset
        )
    file_system, root = open_file_system(base_url)
    path = f"{root}/{rel_url}"
    if re.search(UNSAFE_PATH_PATTERN, rel_url) or not _is_file(file_system, path):
        path = f"{root}/{BY_DIGEST_DIR}/{hashlib.sha256(rel_url.encode()).hexdigest()}"
        if not _is_file(file_system, path):
            raise FileNotFoundError(rel_url)
    file = file_system.open_input_file(path)
    file.seek(offset)
    return Source(io.BufferedReader(file), file.size(), is_seekable=True)


def probe_source(base_url: str, rel_url: str) -> dict | None:
    """Read only a source's header and return its metadata and body offset, or None if missing."""
    try:
        stream, size, is_seekable = open_source(base_url, rel_url)
    except FileNotFoundError:
        return None
    header, body_start = b"", 0
    with stream:
        while not header and (line := stream.readline()):
            text = line if body_start else line.removeprefix(_BYTE_ORDER_MARK)
            header = text.removesuffix(b"\r\n").removesuffix(b"\n")
            body_start += len(line)
    return {
        "rel_url": rel_url,
        "header": header.decode(errors="replace") or None,
        "body_start": body_start,
        "size": size,
        "is_seekable": is_seekable,
    }


def read_parts(
    base_url: str, source: dict, part_bytes: int
) -> Iterator[tuple[int, bool, bytes]]:
    """Yield ``(part_no, is_last, lines)`` for a probed source, starting at its ``first_part``.

    Part n contains the complete lines starting in the n-th ``part_bytes`` range after the header.
    For a seekable source only that one part is read; other sources are streamed to EOF.
    """
    body_start = source["body_start"]
    size = source["size"]
    first_part = source["first_part"]
    position = body_start + first_part * part_bytes - 1 if first_part else 0
    with open_source(base_url, source["rel_url"], position).stream as stream:
        position += len(stream.readline() if first_part else stream.read(body_start))
        for part_no in itertools.count(first_part):
            end = body_start + (part_no + 1) * part_bytes
            lines = stream.read(max(end - position, 0))
            if lines and not lines.endswith(b"\n"):
                lines += stream.readline()
            position += len(lines)
            if size is not None and position < min(end, size):
                raise OSError(
                    f"{source['rel_url']} ended after {position} of {size} bytes"
                )
            is_last = position < end if size is None else size <= end
            yield part_no, is_last, lines
            if is_last or source["is_seekable"]:
                return


def probe_batches(batches: Batches, base_url: str, schema: pa.Schema) -> Batches:
    """Probe every ``rel_url`` and yield metadata for the sources that exist."""
    for batch in batches:
        sources = (
            probe_source(base_url, rel_url) for rel_url in batch["rel_url"].to_pylist()
        )
        yield pa.RecordBatch.from_pylist(
            [source for source in sources if source], schema
        )


def fetch_batches(batches: Batches, base_url: str, part_bytes: int) -> Batches:
    """Fetch each source, yielding a row per part with ``part_no``, ``is_last`` and ``content``."""
    for batch in batches:
        for index, source in enumerate(batch.to_pylist()):
            for part_no, is_last, lines in read_parts(base_url, source, part_bytes):
                yield (
                    batch.slice(index, 1)
                    .append_column("part_no", pa.array([part_no], pa.int32()))
                    .append_column("is_last", pa.array([is_last]))
                    .append_column("content", pa.array([lines], pa.binary()))
                )


def list_batches(batches: Batches, root_uri: str, deep: bool) -> Batches:
    """Expand every ``path`` with a null ``length`` into its file entry or directory listing.

    Subdirectories are listed recursively if ``deep``, and otherwise returned with a null length.
    """
    file_system, root = open_file_system(root_uri)

    def iter_entries(path: str, length: int | None) -> Iterator[dict]:
        if length is None:
            length = file_system.get_file_info(f"{root}/{path}").size
        if length is None:
            yield from _list_folder_entries(file_system, root, path, deep)
        elif length and not _is_hidden(path.rpartition("/")[2]):
            yield {"path": path, "length": length}

    for batch in batches:
        entries = (entry for row in batch.to_pylist() for entry in iter_entries(**row))
        while chunk := list(itertools.islice(entries, _ENTRIES_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(chunk, batch.schema)


def read_batches(batches: Batches, root_uri: str) -> Batches:
    """Append a ``content`` column read from each row's ``path`` and optional ``part_no``."""
    file_system, root = open_file_system(root_uri)
    for batch in batches:
        for index, part in enumerate(batch.to_pylist()):
            path = f"{root}/{part['path']}"
            file_path = _part_path(path, part["part_no"]) if "part_no" in part else path
            with file_system.open_input_stream(file_path, compression=None) as stream:
                content = pa.array([stream.read()], pa.binary())
            yield batch.slice(index, 1).append_column("content", content)


def write_batches(batches: Batches, root_uri: str, journal: str | None) -> Batches:
    """Write every row's ``content`` at or under its ``path``, then journal the other columns."""
    file_system, root = open_file_system(root_uri)
    for batch in batches:
        metadata = batch.drop_columns("content")
        for part, content in zip(metadata.to_pylist(), batch["content"]):
            path = f"{root}/{part['path']}"
            file_path = _part_path(path, part["part_no"]) if "part_no" in part else path
            _write_atomic(file_system, file_path, content.as_buffer())
            if part.get("is_last"):
                _truncate_stale_parts(file_system, path, part["part_no"])
        if journal:
            buffer = io.BytesIO()
            parquet.write_table(pa.Table.from_batches([metadata]), buffer)
            _write_atomic(
                file_system,
                f"{root}/{journal}/{uuid.uuid4().hex}.parquet",
                buffer.getvalue(),
            )
        yield metadata
    # Python workers are reused across tasks and would otherwise retain their peak memory usage.
    pa.default_memory_pool().release_unused()


def _open_http(url: str, offset: int) -> Source:
    headers = {"Range": f"bytes={offset}-"} if offset else {}
    try:
        response = request.urlopen(
            request.Request(url, headers=headers), timeout=_TIMEOUT_SECONDS
        )
    except HTTPError as error:
        if error.code in (404, 410):
            raise FileNotFoundError(url) from error
        raise
    if offset and response.status != 206:
        response.close()
        raise OSError(f"{url} ignored a request for a range")
    length = response.headers.get("Content-Length")
    accepts_ranges = response.headers.get("Accept-Ranges") == "bytes"
    return Source(
        response, int(length) if length else None, bool(length) and accepts_ranges
    )


def _is_file(file_system: fs.FileSystem, path: str) -> bool:
    try:
        return file_system.get_file_info(path).is_file
    except OSError as error:
        if error.errno == errno.ENAMETOOLONG:
            return False
        raise


def _list_folder_entries(
    file_system: fs.FileSystem, root: str, path: str, deep: bool
) -> Iterator[dict]:
    for entry in file_system.get_file_info(fs.FileSelector(f"{root}/{path}")):
        if _is_hidden(entry.base_name) or entry.size == 0:
            continue
        if deep and not entry.is_file:
            yield from _list_folder_entries(
                file_system, root, f"{path}/{entry.base_name}", deep
            )
        else:
            yield {"path": f"{path}/{entry.base_name}", "length": entry.size}


def _is_hidden(name: str) -> bool:
    """Return whether Spark's built-in readers would skip a file or directory with this name."""
    is_marker = name.startswith("_") and "=" not in name
    return is_marker or name.startswith(".") or name.endswith(_COPY_IN_PROGRESS_SUFFIX)


def _part_path(path: str, part_no: int) -> str:
    directory = (
        path + VISIBLE_SUFFIX if path.endswith(_COPY_IN_PROGRESS_SUFFIX) else path
    )
    return f"{directory}/part-{part_no:05d}"


def _write_atomic(
    file_system: fs.FileSystem, path: str, content: bytes | pa.Buffer
) -> None:
    """Write a file atomically by writing a hidden temporary file and renaming it."""
    directory = path.rpartition("/")[0]
    temp_path = f"{directory}/.{uuid.uuid4().hex}.unfinished"
    file_system.create_dir(directory)
    with file_system.open_output_stream(temp_path, compression=None) as stream:
        stream.write(content)
    file_system.move(temp_path, path)


def _truncate_stale_parts(
    file_system: fs.FileSystem, path: str, last_part: int
) -> None:
    """Truncate the leftover parts when a file is overwritten by a shorter one."""
    for part_no in itertools.count(last_part + 1):
        if not _is_file(file_system, _part_path(path, part_no)):
            return
        _write_atomic(file_system, _part_path(path, part_no), b"")
