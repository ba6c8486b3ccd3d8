"""WARC tests on synthetic archives, some of which are deliberately corrupted."""

import gzip
import hashlib
import json
import zlib
from email import message_from_bytes
from html.parser import HTMLParser

import pytest
import zstandard

from tests.llm.support import documents, generate_text
from tests.support.compare import collect_multiset, collect_records, collect_tuples
from tillbook.llm.derivatives import derive_rows, derive_records, digest
from tillbook.llm.warc import WarcRecord, read_warc, write_warc

PAGE = (
    b"<title>A &amp; B</title><meta name=robots content='all'><script>no()</script>"
    b"<h1>Caf\xc3\xa9</h1><p>One  <a href='/two?a=1&amp;b=2'>two</a><p>three"
)


def make_response(body=PAGE, http="Content-Type: text/html", number=1, **warc_headers):
    block = b"HTTP/1.1 200 OK\r\n%b\r\n\r\n%b" % (http.encode(), body)
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": f"<urn:test:{number}>",
        "WARC-Date": "2024-05-06T07:08:09Z",
        "WARC-Target-URI": f"https://site.example/{number}",
        **{name.replace("_", "-"): value for name, value in warc_headers.items()},
    }
    return WarcRecord(list(headers.items()), block).to_bytes()


def derive_by_type(record):
    return {
        row["warc_type"]: WarcRecord.parse(row["record"]) for row in derive_rows(record)
    }


def test_derived_records_are_linked_and_preserve_source_metadata():
    payload_digest = "sha256:" + hashlib.sha256(PAGE).hexdigest()
    http = "Content-Type: text/html\r\nSet-Cookie: a\r\nSet-Cookie: b\r\nX-Long: one\r\n\ttwo"
    source = make_response(http=http, WARC_Payload_Digest=payload_digest)
    metadata, conversion = derive_by_type(source).values()
    assert conversion.block.decode() == "Café\nOne two\nthree"
    for record in (metadata, conversion):
        assert record["warc-refers-to"] == "<urn:test:1>" != record["WARC-Record-ID"]
        assert record["WARC-Target-URI"] == "https://site.example/1"
        assert record["WARC-Date"] == "2024-05-06T07:08:09Z"
        assert record["Source-Payload-Digest"] == payload_digest
        assert record["WARC-Block-Digest"] == digest(record.block)

    fields = json.loads(metadata.block)
    assert fields["conversion_record_id"] == conversion["WARC-Record-ID"]
    assert fields["warc_headers"] == [
        list(header) for header in WarcRecord.parse(source).headers
    ]
    assert [value for _, value in fields["http_headers"]] == [
        "text/html",
        "a",
        "b",
        "one two",
    ]
    assert fields["source_block_digest"] == digest(WarcRecord.parse(source).block)
    assert (fields["source_payload_digest"], fields["problem"]) == (
        payload_digest,
        None,
    )
    assert (fields["title"], fields["metas"]) == (
        "A & B",
        [{"name": "robots", "content": "all"}],
    )
    assert fields["links"] == [{"tag": "a", "url": "/two?a=1&b=2"}]
    assert digest(b"") == "sha1:3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ"


@pytest.mark.parametrize(
    ("body", "http", "text"),
    [
        (b"3;x\r\n<p>\r\n2\r\nhi\r\n0\r\n\r\n", "Transfer-Encoding: chunked", "hi"),
        (gzip.compress(b"<p>hi", mtime=0), "Content-Encoding: gzip", "hi"),
        (b"<b>\xe9", "Content-Type: text/plain; charset=ISO-8859-1", "<b>é"),
        (b"<meta charset=cp1251>\xe4\xe0", "Content-Type: text/html", "да"),
        (b"a\xff", "Content-Type: text/html; charset=unheard-of", "a�"),
        (b"", "Content-Length: 0", ""),
        (b"", "Content-Encoding: gzip", ""),
        (gzip.compress(b"<p>hi", mtime=0) * 2, "Content-Encoding: gzip", "hi\nhi"),
        (zlib.compress(b"<p>hi"), "Content-Encoding: deflate", "hi"),
        (zlib.compress(b"<p>hi", wbits=-15), "Content-Encoding: deflate", "hi"),
        ("<p>é".encode("utf-16"), "Content-Type: text/html; charset=utf-8", "é"),
        (b"\x93a\x94", "Content-Type: text/html; charset=latin1", "“a”"),
    ],
)
def test_bodies_are_decoded(body, http, text):
    assert (
        derive_by_type(make_response(body, http))["conversion"].block.decode() == text
    )


def test_truncated_body_is_converted_and_flagged():
    text = generate_text(1, 5000)
    truncated = make_response(
        gzip.compress(text.encode())[:-500], "Content-Encoding: gzip"
    )
    assert {row["problem"] for row in derive_rows(truncated)} == {"truncated"}
    prefix = derive_by_type(truncated)["conversion"].block.decode()
    assert prefix and text.startswith(prefix)

    declared_truncated = make_response(WARC_Truncated="length")
    assert {row["problem"] for row in derive_rows(declared_truncated)} == {"truncated"}
    assert (
        derive_by_type(declared_truncated)["conversion"]["WARC-Truncated"] == "length"
    )


def test_derive_records_handles_edge_cases(spark):
    long_text = generate_text(1, 200_000)
    archive = [
        None,
        b"",
        make_response()[:-20],
        make_response(WARC_Type="request"),
        make_response(b"\x89PNG", "Content-Type: image/png", number=2),
        make_response(b"not gzip", "Content-Encoding: gzip", number=3),
        make_response(number=4, WARC_Block_Digest=digest(b"something else")),
        *[make_response(long_text.encode(), number=5)] * 2,
    ]
    derived_df = derive_records(
        documents(spark, [(record,) for record in archive], "record binary")
    )
    assert collect_multiset(derived_df, "refers_to", "warc_type", "problem") == {
        (None, None, "malformed"): 3,
        ("<urn:test:2>", "metadata", None): 1,
        ("<urn:test:3>", "metadata", "undecodable"): 1,
        ("<urn:test:4>", "metadata", "digest_mismatch"): 1,
        ("<urn:test:4>", "conversion", "digest_mismatch"): 1,
        ("<urn:test:5>", "metadata", None): 2,
        ("<urn:test:5>", "conversion", None): 2,
    }
    [(duplicate,)] = collect_multiset(
        derived_df.filter("warc_type = 'conversion' AND problem IS NULL"), "record"
    )
    assert WarcRecord.parse(duplicate).block.decode() == long_text


def test_archives_round_trip_through_files(spark, tmp_path):
    archive = [(make_response(b"WARC/1.1\r\n\r\n%d" % n, number=n),) for n in range(30)]
    write_warc(
        documents(spark, [*archive, (None,)], "record binary"), str(tmp_path / "crawl")
    )
    crawl_df = read_warc(spark, str(tmp_path / "crawl"))
    assert collect_multiset(crawl_df, "record") == collect_multiset(archive)
    write_warc(derive_records(crawl_df), str(tmp_path / "derived"))
    assert collect_multiset(
        read_warc(spark, str(tmp_path / "derived")), "record"
    ) == collect_multiset(
        (row["record"],) for (record,) in archive for row in derive_rows(record)
    )


def test_recovers_intact_records_from_corrupt_files(spark, tmp_path):
    first = make_response(number=1)
    second = make_response(generate_text(2, 500).encode(), number=2)
    (tmp_path / "cut off.warc").write_bytes(b"junk\n" + first + second[:-5])
    (tmp_path / "cut.warc.gz").write_bytes(
        gzip.compress(first) + gzip.compress(second)[:-40]
    )
    rows = collect_records(derive_records(read_warc(spark, str(tmp_path))))
    assert collect_multiset((row["refers_to"], row["problem"]) for row in rows) == {
        ("<urn:test:1>", None): 4,
        (None, "malformed"): 2,
    }


def test_corrupt_gzip_member_does_not_affect_other_records(spark, tmp_path):
    sizes = [50, 40_000, 50, 50, 40_000, 50, 50, 50]
    archive = [
        make_response(generate_text(n, words).encode(), number=n)
        for n, words in enumerate(sizes)
    ]
    members = [bytearray(gzip.compress(record, mtime=0)) for record in archive]
    for index, offset in {1: 30_000, 3: 0, 6: -6}.items():
        members[index][offset] ^= 0xFF
    (tmp_path / "damaged.warc.gz").write_bytes(b"".join(members) + bytes(512))
    rows = collect_records(derive_records(read_warc(spark, str(tmp_path))))
    intact_ids = {row["refers_to"] for row in rows if not row["problem"]}
    assert intact_ids == {f"<urn:test:{number}>" for number in (0, 2, 4, 5, 7)}
    assert sum(row["problem"] == "malformed" for row in rows) == 3


def test_oversized_content_length_is_malformed(spark, tmp_path):
    bad_header = b"WARC/1.1\r\nContent-Length: %b\r\n\r\n" % (b"9" * 5000)
    (tmp_path / "absurd.warc").write_bytes(bad_header + make_response())
    derived_df = derive_records(read_warc(spark, str(tmp_path)))
    assert collect_multiset(derived_df, "problem") == {("malformed",): 1, (None,): 2}


def test_empty_input(spark, output_dir):
    write_warc(derive_records(documents(spark, [], "record binary")), output_dir)
    assert collect_tuples(read_warc(spark, output_dir)) == []


@pytest.mark.parametrize(
    ("name", "pack"), [("gzip", gzip.compress), ("zstd", zstandard.compress)]
)
def test_oversized_body_is_flagged_and_converts_without_size_limit(name, pack):
    text = generate_text(1, 9_000).encode()
    http = f"Content-Type: text/plain\r\nContent-Encoding: {name}"
    compressed = pack(text) + pack(b" end")
    [flagged_row] = derive_rows(
        make_response(compressed, http), max_inflated_bytes=len(text)
    )
    assert (flagged_row["warc_type"], flagged_row["problem"]) == (
        "metadata",
        "too_large",
    )
    _, conversion = derive_rows(
        make_response(compressed, http), max_inflated_bytes=None
    )
    assert WarcRecord.parse(conversion["record"]).block == text + b" end"
    assert conversion["problem"] is None
    assert (
        derive_rows(make_response(compressed[:-2], http))[0]["problem"] == "truncated"
    )
    assert (
        derive_rows(make_response(b"not packed", http))[0]["problem"] == "undecodable"
    )


def test_sample_page_conversions_match_stdlib_parsers(spark, small_dir):
    class VisibleTextParser(HTMLParser):
        text, is_shown = "", True

        def handle_starttag(self, tag, attributes):
            self.is_shown = tag not in ("script", "style", "title")

        def handle_endtag(self, tag):
            self.is_shown = True

        def handle_data(self, data):
            self.text += "".join(data.split()) * self.is_shown

    pages = dict(
        collect_tuples(
            spark.read.parquet(f"{small_dir}/pages.parquet"), "page_id", "html"
        )
    )
    archive = [
        (make_response(html.encode(), number=page_id),)
        for page_id, html in pages.items()
    ]
    derived_df = derive_records(documents(spark, archive, "record binary"))
    for (record,) in collect_tuples(
        derived_df.filter("warc_type = 'conversion'"), "record"
    ):
        raw_headers, _, block = record.removesuffix(b"\r\n\r\n").partition(b"\r\n\r\n")
        headers = message_from_bytes(raw_headers.partition(b"\r\n")[2])
        parser = VisibleTextParser()
        parser.feed(pages.pop(int(headers["WARC-Refers-To"].strip("<urn:test>"))))
        assert int(headers["Content-Length"]) == len(block)
        assert "".join(block.decode().split()) == parser.text
    assert not pages
