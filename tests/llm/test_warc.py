"""Tests for WARC archives: lossless round trips, revisit records, file rollover, determinism and safe commits."""

import gzip
import hashlib
import re
from pathlib import Path

import pytest

from leadsieve.llm.shards import Folder, StagedFile
from leadsieve.llm.warc import read_warc, write_warc
from tests.comparing import assert_rows
from tests.llm.corpus import generate_words, make_df

PAGES_SCHEMA = "page_id bigint, url string, html string"
DUPLICATED_HTML = "é" * 500
PAGES = [
    *(
        (
            page_id,
            f"http://site{page_id % 7}.example/{page_id}",
            " ".join(generate_words(page_id, 150)),
        )
        for page_id in range(90)
    ),
    *(
        (page_id, f"http://mirror.example/{page_id}", DUPLICATED_HTML)
        for page_id in range(100, 150)
    ),
    (100, "http://mirror.example/100", DUPLICATED_HTML),
    (None, None, DUPLICATED_HTML),
    *((page_id, "http://small.example/", "x" * 999) for page_id in (200, 201)),
    (202, None, None),
    (203, "", ""),
    # CRLF injection: crafted to look like the end of a header and an additional record.
    (
        204,
        "http://odd.example/a b\r\nWARC-Type: revisit",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n",
    ),
    (205, "http://long.example/", " ".join(generate_words("long", 400_000))),
]
WARC_OPTIONS = {"max_file_bytes": 6_000, "range_bytes": 50_000}


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory) -> Path:
    archive_dir = tmp_path_factory.mktemp("archive") / "with space"
    write_warc(make_df(spark, PAGES, PAGES_SCHEMA), str(archive_dir), **WARC_OPTIONS)
    return archive_dir


def read_files(directory: Path) -> dict[str, bytes]:
    return {
        path.name: path.read_bytes()
        for path in sorted(directory.iterdir())
        if path.is_file()
    }


def test_each_row_round_trips_as_response_or_revisit(spark, archive):
    expected = []
    for page_id, _, html in PAGES:
        payload = (html or "").encode()
        is_revisit = html == DUPLICATED_HTML and page_id != 149
        record_fields = (
            ("revisit", 149, None) if is_revisit else ("response", None, payload)
        )
        expected.append(
            (page_id, len(payload), hashlib.sha1(payload).hexdigest(), *record_fields)
        )
    records_df = read_warc(spark, str(archive))
    actual_df = records_df.select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "payload",
    )
    assert_rows(actual_df, expected)

    id_rows = records_df.select("page_id", "record_id", "refers_to_record").collect()
    assert len({row.record_id for row in id_rows}) == len(PAGES)
    assert {row.refers_to_record for row in id_rows} == {
        None,
        *(row.record_id for row in id_rows if row.page_id == 149),
    }


def test_files_are_sorted_by_url_and_roll_over_at_compressed_size_limit(archive):
    files = read_files(archive)
    urls = {
        name: re.findall(rb"\nWARC-Target-URI: (\S+)\r", gzip.decompress(data))
        for name, data in files.items()
    }
    all_urls = [url for file_urls in urls.values() for url in file_urls]
    assert all_urls == sorted(all_urls) and len(all_urls) == len(PAGES)
    assert all(
        len(data) <= WARC_OPTIONS["max_file_bytes"] or len(urls[name]) == 1
        for name, data in files.items()
    )
    assert 2 < len({name.split("-")[1] for name in files}) < len(files)


@pytest.mark.usefixtures("as_if_large")
def test_output_is_byte_identical_after_repartitioning_and_matches_manifest(
    spark, archive, tmp_path
):
    manifest_df = write_warc(
        make_df(spark, PAGES[::-1], PAGES_SCHEMA, partitions=7),
        str(tmp_path),
        **WARC_OPTIONS,
    )
    assert read_files(tmp_path) == read_files(archive)
    expected = [
        (name, len(data), hashlib.sha256(data).hexdigest())
        for name, data in read_files(archive).items()
    ]
    assert_rows(manifest_df.select("file", "bytes", "sha256"), expected)


def test_failed_write_leaves_no_partial_output(spark, tmp_path):
    with pytest.raises(ZeroDivisionError), StagedFile(
        Folder.at(spark, str(tmp_path)), 0, 0, ".warc.gz"
    ) as file:
        file.write(b"half")
        assert [name[0] for name in read_files(tmp_path)] == ["."]
        raise ZeroDivisionError
    assert not read_files(tmp_path)
    with pytest.raises(FileNotFoundError):
        read_warc(spark, str(tmp_path))


def test_empty_input_commits_empty_archive_that_cannot_be_overwritten(spark, tmp_path):
    assert write_warc(make_df(spark, [], PAGES_SCHEMA), str(tmp_path)).isEmpty()
    assert read_warc(spark, str(tmp_path)).isEmpty()
    with pytest.raises(FileExistsError):
        write_warc(make_df(spark, [], PAGES_SCHEMA), str(tmp_path))
