"""Read and write Zstandard-compressed web archives (`.warc.zst`).

A file may start with a skippable frame containing an optionally compressed dictionary. Each
subsequent frame contains one WARC record. Each file is streamed by a single task, so it does not
need to fit in memory.
"""

from __future__ import annotations

import base64
import hashlib
import io
from collections.abc import Iterator
from datetime import datetime
from itertools import chain
from typing import BinaryIO, NamedTuple
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.storage import new_file, repartition_by_file, open_file
from marquee.llm.tables import deduplicate_by_id, utf8_bytes
from marquee.llm.tasks import BLOCK_BYTES, Columns, map_tasks, rows_to_columns
from marquee.llm.zstd_frames import (
    COMPRESSED_MAGIC,
    FormatError,
    iter_frames,
    build_skippable_frame,
)
from marquee.operators.joins import broadcast_if_small, join_skewed
from marquee.sources.files import Location
from marquee.sources.scratch import frees_scratch, materialize

# Constants defined by the WARC standard and its Zstandard extension.
DICTIONARY_FRAME = 0x184D2A5D
_VERSIONS = ("WARC/1.0", "WARC/1.1")
_MANDATORY_FIELDS = ("warc-record-id", "content-length", "warc-date", "warc-type")
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLANK_LINE = b"\r\n\r\n"

_DICTIONARY_BYTES = 112 * 2**10
_DICTIONARY_SAMPLES = 1000
_DICTIONARY_SAMPLE_BYTES = 8 * 2**10
# Shorter pages are useless for training, and the trainer crashes if most samples are empty.
_MIN_SAMPLE_BYTES = 8
_RECORD_SCHEMA = """path string, offset long, record_type string, record_id string, date string,
    url string, refers_to string, http_status int, payload binary, payload_bytes long,
    payload_digest string, error string"""


class Record(NamedTuple):
    """An output row of `read_archives`."""

    path: str
    offset: int
    record_type: str | None = None
    record_id: str | None = None
    date: str | None = None
    url: str | None = None
    refers_to: str | None = None
    http_status: int | None = None
    payload: bytes | None = None
    payload_bytes: int | None = None
    payload_digest: str | None = None
    error: str | None = None


def read_archives(files_df: DataFrame, strict: bool = True) -> DataFrame:
    """Read the archives listed in the `path` column, returning one row per `Record`.

    Validates each record's version, mandatory fields, length and declared digests.
    `payload_digest` is the hex SHA-1 of the payload. Revisit records have no payload and report
    their declared size and digest. Null paths are skipped, duplicate paths are read once, and
    empty files produce no records.

    Malformed input fails the job if `strict`. Otherwise it produces a row with `error` set, and
    reading resumes at the next frame, or at the next file if the framing itself is corrupt.
    """

    def read_records(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for path in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
            records, buffered_bytes = [], 0
            with io.BufferedReader(open_file(path), BLOCK_BYTES) as stream:
                for record in parse_archive(stream, path):
                    if strict and record.error:
                        raise FormatError(
                            f"{path}, byte {record.offset}: {record.error}"
                        )
                    records.append(record)
                    buffered_bytes += 512 + len(record.payload or b"")
                    if buffered_bytes >= BLOCK_BYTES:
                        yield rows_to_columns(records, len(Record._fields))
                        records, buffered_bytes = [], 0
            yield rows_to_columns(records, len(Record._fields))

    paths_df = repartition_by_file(files_df.select("path").dropna().distinct())
    return map_tasks(paths_df, read_records, _RECORD_SCHEMA)


def parse_archive(stream: BinaryIO, path: str) -> Iterator[Record]:
    """Yield an archive's records. Parse failures have only `path`, `offset` and `error` set."""
    decoder = zstandard.ZstdDecompressor()
    try:
        for offset, magic, content in iter_frames(stream):
            if magic == DICTIONARY_FRAME and offset == 0:
                if int.from_bytes(content[:4], "little") == COMPRESSED_MAGIC:
                    content = decoder.decompressobj().decompress(content)
                decoder = zstandard.ZstdDecompressor(
                    zstandard.ZstdCompressionDict(content)
                )
            elif magic == COMPRESSED_MAGIC:
                try:
                    yield _parse_record(
                        decoder.decompressobj().decompress(content), path, offset
                    )
                except (FormatError, zstandard.ZstdError) as exc:
                    yield Record(path, offset, error=str(exc))
    except (FormatError, zstandard.ZstdError) as exc:
        yield Record(path, stream.tell(), error=str(exc))


def _parse_record(content: bytes, path: str, offset: int) -> Record:
    version, headers, body = _split_message(content)
    if version not in _VERSIONS:
        raise FormatError("the record does not start with a WARC version")
    if missing := [name for name in _MANDATORY_FIELDS if name not in headers]:
        raise FormatError(f"the record lacks {', '.join(missing)}")
    block = body[: -len(_BLANK_LINE)]
    if not body.endswith(_BLANK_LINE) or _parse_int(headers["content-length"]) != len(
        block
    ):
        raise FormatError("the frame does not hold one record of the declared length")
    _check_digest(headers, "warc-block-digest", block)

    status, http_headers, payload = None, {}, block
    if headers.get("content-type", "").startswith("application/http"):
        start_line, http_headers, payload = _split_message(block)
        status = _parse_int(start_line.partition(" ")[2][:3])
    if headers["warc-type"] == "revisit":
        algorithm, declared_digest = _parse_declared_digest(
            headers, "warc-payload-digest"
        )
        payload = None
        size = _parse_int(http_headers.get("content-length", ""))
        digest = declared_digest.hex() if algorithm == "sha1" else None
    else:
        if "warc-truncated" not in headers and "transfer-encoding" not in http_headers:
            _check_digest(headers, "warc-payload-digest", payload)
        size = len(payload)
        digest = hashlib.sha1(payload).hexdigest()
    return Record(
        path,
        offset,
        record_type=headers["warc-type"],
        record_id=headers["warc-record-id"],
        date=headers["warc-date"],
        url=headers.get("warc-target-uri"),
        refers_to=headers.get("warc-refers-to"),
        http_status=status,
        payload=payload,
        payload_bytes=size,
        payload_digest=digest,
    )


def _split_message(message: bytes) -> tuple[str, dict[str, str], bytes]:
    """Split a WARC or HTTP message into its start line, headers (lowercased names) and body."""
    head, _, body = message.partition(_BLANK_LINE)
    unfolded = (
        head.decode(errors="replace").replace("\r\n ", " ").replace("\r\n\t", " ")
    )
    start_line, *lines = unfolded.split("\r\n")
    parts = (line.partition(":") for line in lines)
    return start_line, {name.lower(): value.strip() for name, _, value in parts}, body


def _parse_int(text: str) -> int | None:
    return int(text) if text.isascii() and text.isdigit() and len(text) <= 18 else None


def _parse_declared_digest(
    headers: dict[str, str], name: str
) -> tuple[str | None, bytes]:
    """Return a base32 or hex digest's algorithm and bytes, or `(None, b"")` if absent or unknown."""
    algorithm, _, text = headers.get(name, "").lower().partition(":")
    if algorithm not in ("sha1", "sha256", "sha512"):
        return None, b""
    try:
        if len(text) == 2 * hashlib.new(algorithm).digest_size:
            return algorithm, bytes.fromhex(text)
        return algorithm, base64.b32decode(text + "=" * (-len(text) % 8), casefold=True)
    except ValueError:
        raise FormatError(f"{name} is unreadable") from None


def _check_digest(headers: dict[str, str], name: str, content: bytes) -> None:
    algorithm, declared_digest = _parse_declared_digest(headers, name)
    if algorithm and hashlib.new(algorithm, content).digest() != declared_digest:
        raise FormatError(f"{name} does not match")


def write_archives(
    pages_df: DataFrame,
    output_dir: str,
    crawled_at: datetime,
    revisit_bytes: int = 1000,
    file_bytes: int = 2**30,
) -> DataFrame:
    """Archive each page's `html` under its `url` and return each file's `path` and `n_records`.

    Payloads of at least `revisit_bytes` are deduplicated: the page with the highest `page_id` is
    stored and the others become revisit records. Null `html` is written as empty, a null `url` as
    `about:blank`, and invalid URI characters are percent-encoded. IDs are handled by
    `deduplicate_by_id`, other columns are ignored, and empty input produces no files. Read the
    returned paths instead of listing the directory, as task retries can leave orphaned files.
    """
    spark = pages_df.sparkSession
    pages_df = deduplicate_by_id(
        pages_df.select("page_id", "url", "html"), "page_id", "html"
    )
    payloads = pages_df.select("page_id", "url", utf8_bytes("html").alias("payload"))
    revisits_df = broadcast_if_small(_find_revisits(payloads, revisit_bytes))
    dictionary = _train_dictionary(payloads)
    base_uri = Location(spark, output_dir).uri()
    crawl_id = uuid4().hex
    date = f"{crawled_at:%FT%TZ}"

    def write_records(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        compression_dict = (
            zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        )
        encoder = zstandard.ZstdCompressor(
            dict_data=compression_dict, write_checksum=True
        )
        page_iter = chain.from_iterable(batch.to_pylist() for batch in batches)
        for first_page in page_iter:
            path = f"{base_uri}/{uuid4().hex}.warc.zst"
            record_count = 0
            with new_file(path) as stream:
                if dictionary:
                    stream.write(
                        build_skippable_frame(
                            DICTIONARY_FRAME, zstandard.compress(dictionary)
                        )
                    )
                for page in chain([first_page], page_iter):
                    stream.write(
                        encoder.compress(_format_record(crawl_id, date, **page))
                    )
                    record_count += 1
                    if stream.tell() >= file_bytes:
                        break
            yield [path], [record_count]

    records_df = payloads.join(revisits_df, "page_id", "left")
    return materialize(
        map_tasks(records_df, write_records, "path string, n_records long")
    )


def extract_page_id(record_id_col: str) -> Column:
    """Extract the page ID from a record ID generated by `write_archives`."""
    return F.regexp_extract(record_id_col, r"^<urn:crawl:\w+:(-?\d+)>$", 1).try_cast(
        "long"
    )


@frees_scratch
def _find_revisits(payloads: DataFrame, revisit_bytes: int) -> DataFrame:
    """Map each duplicate's `page_id` to its `original`, shuffling digests instead of payloads."""
    large_df = payloads.filter(F.length("payload") >= revisit_bytes)
    digests_df = materialize(
        large_df.select("page_id", F.unhex(F.sha2("payload", 256)).alias("digest"))
    )
    originals_df = digests_df.groupBy("digest").agg(
        F.max("page_id").alias("original"), F.count("*").alias("copies")
    )
    duplicates_df = join_skewed(
        digests_df, originals_df.filter("copies > 1"), ["digest"]
    )
    return duplicates_df.filter("page_id != original").select("page_id", "original")


def _train_dictionary(payloads: DataFrame) -> bytes:
    """Train a dictionary on a bounded sample of page prefixes; return `b""` on too little data."""
    stride = max(payloads.count() // _DICTIONARY_SAMPLES, 1)
    sampled_df = payloads.filter(F.xxhash64("page_id") % stride == 0).select(
        "page_id", F.substring("payload", 1, _DICTIONARY_SAMPLE_BYTES).alias("opening")
    )
    rows = sampled_df.orderBy("page_id").take(2 * _DICTIONARY_SAMPLES)
    samples = [
        bytes(row.opening) for row in rows if len(row.opening) >= _MIN_SAMPLE_BYTES
    ]
    if sum(map(len, samples)) < _DICTIONARY_BYTES:
        return b""
    return zstandard.train_dictionary(_DICTIONARY_BYTES, samples, k=256, d=8).as_bytes()


def _format_record(
    crawl_id: str,
    date: str,
    page_id: int,
    url: str | None,
    payload: bytes,
    original: int | None,
) -> bytes:
    def format_sha1(content: bytes) -> str:
        return f"sha1:{base64.b32encode(hashlib.sha1(content).digest()).decode()}"

    def build_message(
        start_line: str, headers: dict[str, object], body: bytes
    ) -> bytes:
        lines = [start_line, *(f"{name}: {value}" for name, value in headers.items())]
        return "\r\n".join(lines).encode() + _BLANK_LINE + body

    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = build_message(
        "HTTP/1.1 200 OK", http_headers, payload if original is None else b""
    )
    headers = {
        "WARC-Type": "response" if original is None else "revisit",
        "WARC-Record-ID": f"<urn:crawl:{crawl_id}:{page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "about:blank", safe="%/:?#[]@!$&'()*+,;="),
        "WARC-Block-Digest": format_sha1(block),
        "WARC-Payload-Digest": format_sha1(payload),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if original is not None:
        headers["WARC-Profile"] = _REVISIT_PROFILE
        headers["WARC-Refers-To"] = f"<urn:crawl:{crawl_id}:{original}>"
    return build_message(_VERSIONS[-1], headers, block) + _BLANK_LINE
