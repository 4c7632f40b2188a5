"""Tests for reading manifests, CSV directories and remote files. All malformed input is synthetic."""

import hashlib
import io
import json
from datetime import date
from urllib.error import HTTPError

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct

from spokehouse.session import session_settings
from spokehouse.sources import json_arrays, task_io
from spokehouse.sources.delimited import read_csv, read_delimited, write_delimited
from spokehouse.sources.manifest import ManifestError, read_manifest
from tests.awkward_feeds import EDGE_CASE_STRINGS
from tests.support import row_multiset, make_dataframe, write_texts

BASE_URL = "https://files.example/feeds"
MANIFEST_ENTRY = '{"p_rel_url": "a.csv", "p_sink_folder": "A", "p_file_name": "a.txt"}'


def test_manifest_entries_are_numbered_sequentially_across_pages(spark, tmp_path):
    pages = {
        "2.json": json.dumps([{"p_rel_url": "c", "p_sink_folder": None}], indent=2),
        "0.json": f"\ufeff[{MANIFEST_ENTRY}, {MANIFEST_ENTRY}]\n",
        "1.json": "[]",
    }
    assert row_multiset(
        read_manifest(spark, write_texts(tmp_path, pages))
    ) == row_multiset(
        [(1, "a.csv", "A", "a.txt"), (2, "a.csv", "A", "a.txt"), (3, "c", None, None)]
    )


@pytest.mark.parametrize(
    "text",
    [
        f"[{MANIFEST_ENTRY},]",
        f"[{MANIFEST_ENTRY}",
        "[] x",
        "[], []",
        "[]]",
        MANIFEST_ENTRY,
        "[1]",
        "[null]",
        "null",
        "",
    ],
)
def test_invalid_manifest_raises(spark, tmp_path, text):
    write_texts(tmp_path, {"manifest.json": text})
    with pytest.raises(ManifestError, match="manifest.json"):
        read_manifest(spark, str(tmp_path / "manifest.json"))


def test_json_lines_are_read_in_parallel_and_preserve_order(spark, tmp_path):
    lines = (
        MANIFEST_ENTRY.replace("a.csv", f"é{n}") + ("\n" if n % 7 else "\r\n \n")
        for n in range(3000)
    )
    write_texts(tmp_path, {"manifest.jsonl": "\ufeff" + "".join(lines)})
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "20000"}):
        manifest_df = read_manifest(spark, str(tmp_path / "manifest.jsonl"))
    assert len(manifest_df.inputFiles()) > 10
    assert row_multiset(manifest_df) == row_multiset(
        (n + 1, f"é{n}", "A", "a.txt") for n in range(3000)
    )


def test_manifest_pages_can_mix_json_arrays_and_json_lines(spark, tmp_path):
    pages = {
        "0.jsonl": '{"p_rel_url": 7, "x": [1]}\n{}',
        "1.json": f"[{MANIFEST_ENTRY}]",
        "2.jsonl": "\n",
    }
    assert row_multiset(
        read_manifest(spark, write_texts(tmp_path, pages))
    ) == row_multiset(
        [(1, "7", None, None), (2, None, None, None), (3, "a.csv", "A", "a.txt")]
    )


@pytest.mark.parametrize(
    "line", ["{} {}", "{},{}", "{},{}]", MANIFEST_ENTRY[:-1], "{'a': 1}", "null", "[]"]
)
def test_json_line_must_contain_exactly_one_object(spark, tmp_path, line):
    write_texts(
        tmp_path, {"manifest.jsonl": f"{MANIFEST_ENTRY}\n{line}\n{MANIFEST_ENTRY}"}
    )
    with pytest.raises(ManifestError, match="manifest.jsonl"):
        read_manifest(spark, str(tmp_path / "manifest.jsonl"))


def test_reads_200_mb_manifest(spark, tmp_path):
    entry = MANIFEST_ENTRY.replace("a.csv", "folder/" * 1420 + "a.csv")
    write_texts(tmp_path, {"manifest.json": f"[{', '.join([entry] * 21_000)}]"})
    manifest_df = read_manifest(spark, str(tmp_path / "manifest.json"))
    assert manifest_df.agg(count_distinct("entry_no"), F.max("entry_no")).first() == (
        21_000,
        21_000,
    )


@pytest.mark.parametrize("characters", [1, 2, 7])
def test_json_records_are_parsed_across_chunk_boundaries(monkeypatch, characters):
    monkeypatch.setattr(json_arrays, "_CHARACTERS_AT_ONCE", characters)
    records = [{"a": '}], "{'}, {}, {"b": [1, {"c": None}]}]
    stream = io.StringIO(f" {json.dumps(records, indent=3)}  \n")
    assert list(json_arrays.iter_array_records(stream)) == records


def test_schema_inference_supports_multiline_values(spark, tmp_path):
    df = make_dataframe(spark, "id int, note string", [(1, "two\nlines"), (2, "one")])
    write_delimited(df, str(tmp_path / "out"))
    assert row_multiset(read_csv(spark, str(tmp_path / "out"))) == row_multiset(df)


def test_delimited_text_is_quoted_and_round_trips(spark, tmp_path):
    records = [(row_id, text, text) for row_id, text in enumerate(EDGE_CASE_STRINGS)]
    df = make_dataframe(spark, "id int, middle string, last string", records)

    write_delimited(df.coalesce(1), str(tmp_path / "out"))

    (file,) = (tmp_path / "out").glob("*.csv")
    assert file.read_text().startswith('"id","middle","last"\n"0","",""\n')
    assert r'"say \"hi\""' in file.read_text()
    assert row_multiset(
        read_delimited(spark, str(tmp_path / "out"), df.schema)
    ) == row_multiset(
        (row_id, text or None, text or None) for row_id, text, _ in records
    )


def test_yearly_directories_are_read_as_one_table_with_inferred_schema(spark, tmp_path):
    files = {
        "Sales 2023/a.txt": "Day,Units,Note\n3/7/2023,2,x\n",
        "Sales 2024/b.txt": '"Day","Units","Note"\n"12/31/2024","3","y, z"\n',
        "Salesroom/c.txt": "Other\n1\n",
    }
    df = read_csv(spark, f"{write_texts(tmp_path, files)}/Sales *")

    assert df.dtypes == [("Day", "date"), ("Units", "int"), ("Note", "string")]
    assert row_multiset(df) == row_multiset(
        [(date(2023, 3, 7), 2, "x"), (date(2024, 12, 31), 3, "y, z")]
    )


def test_reordered_header_raises_instead_of_swapping_values(spark, tmp_path):
    write_texts(
        tmp_path, {"Sales 1/a.txt": "A,B\n1,2\n", "Sales 2/b.txt": "B,A\n2,1\n"}
    )
    with pytest.raises(Py4JJavaError, match="header does not conform"):
        read_csv(spark, f"{tmp_path}/Sales *", "A int, B int").collect()


def mock_http_server(
    monkeypatch,
    content,
    supports_ranges=True,
    send_content_length=True,
    cut_at=None,
    status=200,
):
    """Serve HTTP responses from memory and return a list that records the requested URLs."""
    requested_urls = []

    def urlopen(request, timeout):
        requested_urls.append(request.full_url)
        if status != 200:
            raise HTTPError(request.full_url, status, "", {}, None)
        range_header = (
            request.get_header("Range", "bytes=0-") if supports_ranges else "bytes=0-"
        )
        offset = int(range_header.removeprefix("bytes=").rstrip("-"))
        response = io.BytesIO(content[offset:cut_at])
        response.status = 206 if offset else 200
        response.headers = {"Accept-Ranges": "bytes" if supports_ranges else "none"}
        if send_content_length:
            response.headers["Content-Length"] = str(len(content) - offset)
        return response

    monkeypatch.setattr(task_io.request, "urlopen", urlopen)
    return requested_urls


def download(part_bytes):
    source = task_io.probe_source(BASE_URL, "a.csv")
    parts = []
    while not parts or not parts[-1][1]:
        parts += task_io.read_parts(
            BASE_URL, {**source, "first_part": len(parts)}, part_bytes
        )
    return source["header"], [lines for _, _, lines in parts]


@pytest.mark.parametrize(
    "ranges, length", [(True, True), (False, True), (False, False)]
)
@settings(deadline=None, database=None, derandomize=True)
@given(body=st.text(alphabet="ab\r\né", max_size=40), part_bytes=st.integers(1, 12))
def test_parts_split_on_line_boundaries_without_gaps_or_overlap(
    ranges, length, body, part_bytes
):
    with pytest.MonkeyPatch.context() as monkeypatch:
        mock_http_server(
            monkeypatch, f"\ufeff\n\r\nA,B\r\n{body}".encode(), ranges, length
        )
        header, parts = download(part_bytes)

    assert header == "A,B"
    assert b"".join(parts) == body.encode()
    assert all(part.endswith(b"\n") for part in [part for part in parts if part][:-1])


def test_truncated_download_raises(monkeypatch):
    mock_http_server(monkeypatch, b"A\n1\n2\n3\n", cut_at=6)
    with pytest.raises(OSError, match="ended after 6 of 8 bytes"):
        download(part_bytes=100)


def test_only_not_found_response_is_treated_as_missing_source(monkeypatch):
    requested_urls = mock_http_server(monkeypatch, b"", status=404)
    assert task_io.probe_source(BASE_URL, "Sales 2023/é.csv") is None
    assert requested_urls == [f"{BASE_URL}/Sales%202023/%C3%A9.csv"]

    mock_http_server(monkeypatch, b"", status=503)
    with pytest.raises(HTTPError):
        task_io.probe_source(BASE_URL, "a.csv")


@pytest.mark.parametrize(
    "rel_url", ["../a.csv", "a/../../b.csv", "/etc/a.csv", "%2e%2e/a.csv"]
)
def test_paths_outside_base_url_are_never_requested(monkeypatch, rel_url):
    requested_urls = mock_http_server(monkeypatch, b"A\n1\n")
    assert task_io.probe_source(BASE_URL, rel_url) is None
    assert requested_urls == []


@pytest.mark.parametrize("rel_url", ["a//b.csv", "./c.csv", "x%2F%2Fy.csv"])
def test_paths_within_base_url_are_requested_without_normalization(
    monkeypatch, rel_url
):
    requested_urls = mock_http_server(monkeypatch, b"A\n1\n")
    assert task_io.probe_source(BASE_URL, rel_url)["header"] == "A"
    assert requested_urls == [f"{BASE_URL}/{rel_url}"]


def test_local_source_maps_each_url_to_a_distinct_file(tmp_path):
    direct_urls = ["a/b.csv", "c.csv", "x%2F%2Fy.csv"]
    hashed_urls = ["a//b.csv", "./c.csv", "/d.csv", "a"]
    digest_files = {
        f"_by_digest/{hashlib.sha256(url.encode()).hexdigest()}": url
        for url in hashed_urls
    }
    write_texts(
        tmp_path / "host",
        digest_files
        | dict(zip(direct_urls, direct_urls))
        | {"../outside.csv": "Secret"},
    )
    base_url = (tmp_path / "host").as_uri()

    assert [
        task_io.probe_source(base_url, url)["header"]
        for url in direct_urls + hashed_urls
    ] == direct_urls + hashed_urls
    for unmapped_url in ("a/./b.csv", "/c.csv", "../outside.csv", *digest_files):
        assert task_io.probe_source(base_url, unmapped_url) is None
