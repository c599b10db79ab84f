"""Tests for WARC archives: parsing handcrafted valid and corrupt files, and round trips."""

import hashlib
import io
from datetime import datetime

import pytest
import zstandard

from marquee.llm.storage import open_file
from marquee.llm.warc import (
    DICTIONARY_FRAME,
    extract_page_id,
    parse_archive,
    read_archives,
    write_archives,
)
from marquee.llm.zstd_frames import SKIPPABLE_MAGIC, iter_frames, build_skippable_frame
from tests.llm.corpus import EDGE_CASE_TEXTS, make_text, with_clashing_columns

PAGES = "page_id long, url string, html string"
NOON = datetime(2025, 3, 20, 12)
RECORD = (
    b"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID: <urn:x:1>\r\n"
    b"WARC-Date: 2025-01-01T00:00:00Z\r\nWARC-Target-URI:\r\n http://example.org/\r\n"
    b"WARC-Block-Digest: sha256:%b\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
) % hashlib.sha256(b"hello").hexdigest().encode()


def parse_parts(*parts):
    return list(parse_archive(io.BytesIO(b"".join(parts)), "made-up"))


@pytest.mark.parametrize("pack", [bytes, zstandard.compress])
def test_loads_dictionary_from_first_frame(pack):
    samples = [RECORD + make_text(seed, 20).encode() for seed in range(200)]
    dictionary = zstandard.train_dictionary(2000, samples)
    compressor = zstandard.ZstdCompressor(
        dict_data=dictionary, write_content_size=False
    )
    frame = compressor.compress(RECORD)
    dictionary_frame = build_skippable_frame(
        DICTIONARY_FRAME, pack(dictionary.as_bytes())
    )
    records = parse_parts(
        dictionary_frame,
        frame,
        build_skippable_frame(SKIPPABLE_MAGIC, b"an extension"),
        frame,
    )
    assert [(record.url, record.payload) for record in records] == [
        ("http://example.org/", b"hello")
    ] * 2
    assert records[0].offset == len(dictionary_frame)
    assert parse_parts(frame)[0].error


@pytest.mark.parametrize(
    "broken, complaint",
    [
        (RECORD.replace(b"WARC/1.0", b"WARC/9"), "version"),
        (RECORD.replace(b"WARC-Date", b"Date"), "lacks warc-date"),
        (RECORD.replace(b"Length: 5", b"Length: 6"), "length"),
        (RECORD.replace(b"Length: 5", b"Length: five"), "length"),
        (RECORD[:-2], "length"),
        (RECORD + RECORD, "one record"),
        (RECORD.replace(b"hello", b"jello"), "digest does not match"),
        (RECORD.replace(b"sha256:", b"sha1:"), "unreadable"),
    ],
)
def test_parsing_continues_after_malformed_record(broken, complaint):
    invalid_record, valid_record = parse_parts(
        zstandard.compress(broken), zstandard.compress(RECORD)
    )
    assert complaint in invalid_record.error
    assert valid_record.payload == b"hello"


def test_reports_truncation_at_any_offset_in_frame():
    frame = zstandard.ZstdCompressor(write_checksum=True).compress(RECORD)
    for size in range(1, len(frame)):
        assert [bool(record.error) for record in parse_parts(frame, frame[:size])] == [
            False,
            True,
        ]
    assert parse_parts() == []


def test_round_trip_stores_large_duplicates_as_revisits(spark, tmp_path):
    htmls = [
        *EDGE_CASE_TEXTS,
        *["é" * 500] * 3,
        *["s" * 999] * 2,
        "\r\n\r\nWARC/1.1\r\n" * 20_000,
    ]
    htmls += [make_text(seed, 300) for seed in range(80)]
    urls = [None, *(f"http://example.org/ü {i}\r\nX: y" for i in range(1, len(htmls)))]
    rows = list(zip(range(len(htmls)), urls, htmls))
    pages_df = with_clashing_columns(
        spark.createDataFrame([*rows, rows[10], (None, None, "x")], PAGES)
    )
    files_df = write_archives(pages_df, str(tmp_path), NOON, file_bytes=60_000)
    with open_file(files_df.first().path) as stream:
        assert next(iter_frames(stream))[1] == DICTIONARY_FRAME

    id_columns = {
        "page_id": extract_page_id("record_id"),
        "original": extract_page_id("refers_to"),
    }
    records = (
        read_archives(files_df.union(files_df))
        .withColumns(id_columns)
        .orderBy("page_id")
        .collect()
    )
    revisits = {
        row.page_id: row.original for row in records if row.record_type == "revisit"
    }
    assert revisits == {8: 10, 9: 10}
    for row, html in zip(records, htmls, strict=True):
        payload = (html or "").encode()
        assert row.payload == (None if row.original else payload)
        assert (row.payload_bytes, row.http_status) == (len(payload), 200)
        assert row.payload_digest == hashlib.sha1(payload).hexdigest()
    assert records[0].url == "about:blank"
    assert records[1].url == "http://example.org/%C3%BC%201%0D%0AX:%20y"


def test_round_trip_when_most_pages_are_empty(spark, tmp_path):
    htmls = [None, ""] * 100 + [make_text(seed, 1500) for seed in range(15)]
    pages_df = spark.createDataFrame(
        [(i, None, html) for i, html in enumerate(htmls)], PAGES
    )
    records_df = read_archives(write_archives(pages_df, str(tmp_path), NOON))
    payloads = [
        row.payload
        for row in records_df.orderBy(extract_page_id("record_id")).collect()
    ]
    assert payloads == [(html or "").encode() for html in htmls]


def test_corrupt_archive_raises_only_in_strict_mode(spark, tmp_path):
    (tmp_path / "broken").write_bytes(zstandard.compress(RECORD) + b"rubbish")
    files_df = spark.createDataFrame(
        [(f"file:{tmp_path}/broken",), (None,)], "path string"
    )
    permissive_rows = read_archives(files_df, strict=False).collect()
    assert [bool(row.error) for row in permissive_rows] == [False, True]
    with pytest.raises(Exception, match="no frame starts"):
        read_archives(files_df).collect()


def test_empty_input_produces_no_records(spark, tmp_path):
    files_df = write_archives(spark.createDataFrame([], PAGES), str(tmp_path), NOON)
    assert read_archives(files_df).isEmpty()
