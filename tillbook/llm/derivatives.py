"""Derive metadata and plain-text records from WARC response records.

Each response produces a ``metadata`` record (JSON with all WARC and HTTP headers, digests, title
and links). Text responses also produce a ``conversion`` record with the extracted text. Both
reference the response in ``WARC-Refers-To`` and include its digests. Record ids are derived from
the response id, so reruns and task retries are byte-identical. Records are never shuffled.
"""

import base64
import codecs
import hashlib
import io
import json
import re
import zlib
from collections.abc import Iterator
from uuid import NAMESPACE_URL, uuid5

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession

from tillbook.llm.gzip_members import GZIP_MAGIC
from tillbook.llm.markup import (
    BLOCK_TAGS,
    Token,
    parse_attributes,
    normalize_whitespace,
    tokens,
    unescape,
)
from tillbook.llm.tasks import chunks, map_batches
from tillbook.llm.warc import (
    Headers,
    WarcRecord,
    get_header,
    read_warc,
    split_message,
    write_warc,
)
from tillbook.sources.scratch import materialize, scratch_scope

_TEXT_COLUMNS = (
    "warc_type",
    "record_id",
    "refers_to",
    "target_uri",
    "block_digest",
    "source_block_digest",
    "source_payload_digest",
    "problem",
)
_SCHEMA = pa.schema(
    [*((name, pa.string()) for name in _TEXT_COLUMNS), ("record", pa.binary())]
)

_MEDIA_TYPES = {
    "metadata": "application/json",
    "conversion": "text/plain; charset=utf-8",
}
_INHERITED_HEADERS = ("WARC-Target-URI", "WARC-Date", "WARC-Truncated")
_LINK_ATTRIBUTES = {
    "a": "href",
    "link": "href",
    "area": "href",
    "img": "src",
    "form": "action",
}
_CHARSET = re.compile(r"""charset\s*=\s*["']?([\w.:-]+)""", re.IGNORECASE)
_BYTE_ORDER_MARKS = {
    codecs.BOM_UTF8: "utf-8",
    codecs.BOM_UTF16_LE: "utf-16-le",
    codecs.BOM_UTF16_BE: "utf-16-be",
}

# Default limit on decompressed body size. Anything larger is treated as a decompression bomb.
MAX_INFLATED_BYTES = 2**28

# The Zstandard decompressor has no output size limit, so feed it input in small chunks.
_ZSTD_STEP_BYTES = 2**10

Row = dict[str, str | bytes | None]


class _BodyTooLargeError(Exception):
    """Raised when a decompressed body exceeds the size limit."""


def build_derivatives(
    spark: SparkSession,
    archives: str,
    output_dir: str,
    max_inflated_bytes: int | None = MAX_INFLATED_BYTES,
) -> DataFrame:
    """Convert a directory of WARC files into metadata and plain-text archives.

    Writes ``metadata`` and ``conversion`` under ``output_dir``, plus an ``index`` table of the
    ``derive_records`` output without the ``record`` column. Returns row counts by type and problem.
    """
    with scratch_scope():
        derived = materialize(
            derive_records(read_warc(spark, archives), max_inflated_bytes)
        )
        for warc_type in ("metadata", "conversion"):
            write_warc(
                derived.filter(derived.warc_type == warc_type),
                f"{output_dir}/{warc_type}",
            )
        derived.drop("record").write.parquet(f"{output_dir}/index")
    return (
        spark.read.parquet(f"{output_dir}/index")
        .groupBy("warc_type", "problem")
        .count()
    )


def derive_records(
    archive: DataFrame, max_inflated_bytes: int | None = MAX_INFLATED_BYTES
) -> DataFrame:
    """Return one row per record derived from the binary ``record`` column, with its main headers.

    Non-response records are skipped. The ``problem`` column flags these cases:

    - ``malformed``: the record is null, empty or incomplete. Produces one otherwise null row.
    - ``digest_mismatch``: the response doesn't match one of its declared digests.
    - ``undecodable``: the body can't be decoded. Produces metadata only, as for a non-text body.
    - ``truncated``: the crawler truncated the response or its compressed body ends early. The
      available content is converted.
    - ``too_large``: the body decompresses to more than ``max_inflated_bytes`` and could exhaust
      executor memory. Produces metadata only. Pass ``None`` to disable the limit.

    An empty body produces an empty conversion, and long bodies are converted in full. Missing
    source digests are computed. Duplicate responses produce identical records, empty input produces
    empty output, and other columns are ignored.
    """

    def derive_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch["record"]):
                records = batch["record"][chunk].to_pylist()
                rows = [
                    row
                    for raw in records
                    for row in derive_rows(raw, max_inflated_bytes)
                ]
                yield pa.RecordBatch.from_pylist(rows, _SCHEMA)

    schema = ", ".join([*(f"{name} string" for name in _TEXT_COLUMNS), "record binary"])
    return map_batches(archive.select("record"), derive_batches, schema)


def derive_rows(
    record: bytes | None, max_inflated_bytes: int | None = MAX_INFLATED_BYTES
) -> list[Row]:
    """Return the ``derive_records`` rows for a single WARC record."""
    try:
        response = WarcRecord.parse(record or b"")
    except ValueError:
        return [{"problem": "malformed"}]
    if response["WARC-Type"] != "response":
        return []
    if not (source_id := response["WARC-Record-ID"]):
        return [{"problem": "malformed"}]

    status = None
    http_headers = []
    payload = response.block
    if payload.startswith(b"HTTP/"):
        status, http_headers, payload = split_message(payload)
    block_digest = response["WARC-Block-Digest"] or digest(response.block)
    payload_digest = response["WARC-Payload-Digest"] or digest(payload)
    try:
        entity = _decode_chunked(payload, http_headers)
        body, is_complete = _decompress_body(
            entity, http_headers, max_inflated_bytes or 2**62
        )
        text, page_metadata = _extract_text(body, http_headers or response.headers)
        problem = (
            None if is_complete and not response["WARC-Truncated"] else "truncated"
        )
    except _BodyTooLargeError:
        text, page_metadata, problem = None, {}, "too_large"
    except (ValueError, zlib.error, zstandard.ZstdError):
        entity, text, page_metadata, problem = payload, None, {}, "undecodable"
    # Crawlers differ on whether the payload digest covers the chunk sizes.
    payload_matches = _digest_matches(payload_digest, payload) or _digest_matches(
        payload_digest, entity
    )
    if not (payload_matches and _digest_matches(block_digest, response.block)):
        problem = "digest_mismatch"

    source_fields = {
        "refers_to": source_id,
        "source_block_digest": block_digest,
        "source_payload_digest": payload_digest,
        "problem": problem,
    }
    metadata = {
        **source_fields,
        "conversion_record_id": (
            None if text is None else _derived_id(source_id, "conversion")
        ),
        "warc_headers": response.headers,
        "http_status_line": status,
        "http_headers": http_headers,
        "payload_bytes": len(payload),
        **page_metadata,
    }
    metadata_json = json.dumps(metadata, ensure_ascii=False)
    rows = [_build_derived_row(response, source_fields, "metadata", metadata_json)]
    if text is not None:
        rows.append(_build_derived_row(response, source_fields, "conversion", text))
    return rows


def digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def _digest_matches(expected: str, data: bytes) -> bool:
    """Verify a base32 or hex digest. Digests with an unknown algorithm are assumed valid."""
    algorithm, _, value = expected.lower().partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return True
    actual = hashlib.new(algorithm, data).digest()
    return value == actual.hex() or (
        value.rstrip("=") == base64.b32encode(actual).decode().lower().rstrip("=")
    )


def _derived_id(source_id: str, warc_type: str) -> str:
    return f"<urn:uuid:{uuid5(NAMESPACE_URL, f'{source_id}#{warc_type}')}>"


def _build_derived_row(
    response: WarcRecord, source_fields: Row, warc_type: str, text: str
) -> Row:
    block = text.encode(errors="replace")
    source_id = source_fields["refers_to"]
    record_id = _derived_id(source_id, warc_type)
    block_digest = digest(block)
    headers = [
        ("WARC-Type", warc_type),
        ("WARC-Record-ID", record_id),
        ("WARC-Refers-To", source_id),
        ("Source-Block-Digest", source_fields["source_block_digest"]),
        ("Source-Payload-Digest", source_fields["source_payload_digest"]),
        *((name, value) for name in _INHERITED_HEADERS if (value := response[name])),
        ("WARC-Block-Digest", block_digest),
        ("Content-Type", _MEDIA_TYPES[warc_type]),
    ]
    return source_fields | {
        "warc_type": warc_type,
        "record_id": record_id,
        "target_uri": response["WARC-Target-URI"],
        "block_digest": block_digest,
        "record": WarcRecord(headers, block).to_bytes(),
    }


def _decode_chunked(payload: bytes, headers: Headers) -> bytes:
    if "chunked" not in (get_header(headers, "Transfer-Encoding") or "").lower():
        return payload
    stream, body_chunks = io.BytesIO(payload), []
    while (size := int(stream.readline().partition(b";")[0] or b"0", 16)) > 0:
        body_chunks.append(stream.read(min(size, len(payload))))
        stream.readline()
    return b"".join(body_chunks)


def _decompress_body(
    entity: bytes, headers: Headers, max_bytes: int
) -> tuple[bytes, bool]:
    """Return the decompressed body and whether the compressed stream was complete."""
    encoding = (get_header(headers, "Content-Encoding") or "identity").lower()
    if encoding == "identity" or not entity:
        return entity, True
    if encoding == "zstd":
        return _inflate_frames(entity, max_bytes)
    if encoding not in ("gzip", "x-gzip", "deflate"):
        raise ValueError(f"unknown content encoding {encoding}")
    try:
        return _inflate_members(entity, zlib.MAX_WBITS + 32, max_bytes)
    except zlib.error:
        if encoding != "deflate":
            raise
        # Many servers send the deflate stream without its zlib header.
        return _inflate_members(entity, -zlib.MAX_WBITS, max_bytes)


def _inflate_frames(compressed: bytes, max_bytes: int) -> tuple[bytes, bool]:
    decompressor = zstandard.ZstdDecompressor()
    body = bytearray()
    offset = 0
    frame = decompressor.decompressobj()
    while chunk := compressed[offset : offset + _ZSTD_STEP_BYTES]:
        frame = decompressor.decompressobj() if frame.eof else frame
        body += frame.decompress(chunk)
        offset += len(chunk) - len(frame.unused_data)
        if len(body) > max_bytes:
            raise _BodyTooLargeError
    return bytes(body), frame.eof


def _inflate_members(
    compressed: bytes, window_bits: int, max_bytes: int
) -> tuple[bytes, bool]:
    body = bytearray()
    while True:
        decompressor = zlib.decompressobj(window_bits)
        body += decompressor.decompress(compressed, max_bytes + 1 - len(body))
        if len(body) > max_bytes:
            raise _BodyTooLargeError
        if not (compressed := decompressor.unused_data).startswith(GZIP_MAGIC):
            return bytes(body), decompressor.eof


def _extract_text(
    body: bytes, headers: Headers
) -> tuple[str | None, dict[str, object]]:
    """Return the plain text (``None`` for non-text content) and any HTML page metadata."""
    content_type = (get_header(headers, "Content-Type") or "text/html").lower()
    if "html" not in content_type and not content_type.startswith("text/"):
        return None, {}
    text = _decode_body(body, content_type)
    return _extract_text_and_metadata(text) if "html" in content_type else (text, {})


def _decode_body(body: bytes, content_type: str) -> str:
    """Decode as browsers do: a BOM overrides the declared charset and Latin-1 is read as cp1252."""
    for bom, charset in _BYTE_ORDER_MARKS.items():
        if body.startswith(bom):
            return body[len(bom) :].decode(charset, "replace")
    charset_match = _CHARSET.search(content_type) or _CHARSET.search(
        body[:1024].decode("latin-1")
    )
    try:
        charset = codecs.lookup(charset_match[1] if charset_match else "utf-8").name
        return body.decode(
            "cp1252" if charset in ("ascii", "iso8859-1") else charset, "replace"
        )
    except (LookupError, UnicodeError):
        return body.decode(errors="replace")


def _extract_text_and_metadata(html: str) -> tuple[str, dict[str, object]]:
    lines = []
    fragments = []
    titles = []
    metas = []
    links = []
    for kind, name, data in tokens(html):
        if kind is Token.TEXT:
            fragments.append(data)
        elif kind is Token.RAW and name == "title":
            titles.append(normalize_whitespace(unescape(data)))
        elif kind is Token.START and name == "meta":
            metas.append(parse_attributes(data))
        elif kind is Token.START and name in _LINK_ATTRIBUTES:
            if url := parse_attributes(data).get(_LINK_ATTRIBUTES[name]):
                links.append({"tag": name, "url": url})
        if fragments and name in BLOCK_TAGS:
            lines.append(normalize_whitespace("".join(fragments)))
            fragments = []
    text = "\n".join(filter(None, [*lines, normalize_whitespace("".join(fragments))]))
    return text, {
        "title": titles[0] if titles else None,
        "metas": metas,
        "links": links,
    }
