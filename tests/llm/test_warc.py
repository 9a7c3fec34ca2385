import base64
import gzip
import hashlib
import zlib
from datetime import UTC, datetime
from email.parser import BytesHeaderParser

import pytest

from ligandry.llm import queries, warc
from ligandry.sources.storage import create_small_dataframe
from tests.helpers import assert_same_rows
from tests.llm.corpus import read_sample_rows

# Synthetic pages. One payload mimics a WARC record terminator followed by a new record header.
PAGES = [
    (1, "http://example.org/1", "<p>é</p>"),
    (9, "http://example.org/9", "<p>é</p>"),
    (None, None, "<p>é</p>"),
    (2, "http://example.org/a b\r\nWARC-Type: forged", None),
    (3, "", ""),
    (4, "http://example.org/é", "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"),
    (5, "http://example.org/long", "long " * 1_000_000),
    (6, "http://example.org/long", "long " * 1_000_000),
    (7, "http://example.org/7", "twice"),
    (7, "http://example.org/7", "twice"),
    (1, "http://example.org/1", "<p>é</p>"),
]


def make_pages_df(spark, rows):
    pages = create_small_dataframe(
        spark, rows, "page_id bigint, url string, html string"
    ).repartition(2)
    return pages.selectExpr(
        "*", "1 AS id", "1 AS payload", "1 AS original", "1 AS record"
    )


def expected_rows(pages, min_bytes=0):
    payloads = [(page_id, (html or "").encode()) for page_id, _, html in pages]
    for page_id, payload in payloads:
        max_id = max(
            other_id
            for other_id, content in payloads
            if content == payload and other_id is not None
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        is_revisit = page_id != max_id and len(payload) >= min_bytes
        type_and_ref = ("revisit", max_id) if is_revisit else ("response", None)
        yield page_id, len(payload), digest, *type_and_ref


def select_report_columns(records):
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def test_edge_case_pages_round_trip(spark, tmp_path, either_join):
    manifest = warc.write_archives(
        make_pages_df(spark, PAGES), str(tmp_path / "100% é")
    )
    records = warc.read_archives(manifest, with_html=True)
    assert_same_rows(select_report_columns(records), expected_rows(PAGES))
    expected_html = [(page_id, (html or "").encode()) for page_id, _, html in PAGES]
    assert_same_rows(records.select("page_id", "html"), expected_html)


def test_rewriting_archives_deduplicates_all_but_small_payloads(spark, tmp_path):
    source_manifest = warc.write_archives(
        make_pages_df(spark, PAGES), str(tmp_path / "a"), min_bytes=2**30
    )
    pages = warc.read_archives(source_manifest, with_html=True)
    assert pages.where("record_type = 'revisit'").isEmpty()
    manifest = warc.write_archives(
        pages, str(tmp_path / "b"), min_bytes=9, archive_bytes=1
    )
    assert manifest.count() == len(PAGES)
    assert_same_rows(
        select_report_columns(warc.read_archives(manifest)), expected_rows(PAGES, 9)
    )


def test_files_conform_to_warc_spec(spark, tmp_path):
    date = datetime(2025, 1, 2, 3, 4, 5, tzinfo=UTC)
    warc.write_archives(
        make_pages_df(spark, PAGES[:4]).coalesce(1), str(tmp_path), captured_at=date
    )
    (file,) = tmp_path.glob("*.warc.gz")
    remaining, records = file.read_bytes(), {}
    while remaining:
        decompressor = zlib.decompressobj(31)
        header, _, block = decompressor.decompress(remaining).partition(b"\r\n\r\n")
        fields = BytesHeaderParser().parsebytes(header.removeprefix(b"WARC/1.1\r\n"))
        assert block[int(fields["Content-Length"]) :] == b"\r\n\r\n"
        assert fields["WARC-Date"] == "2025-01-02T03:04:05Z"
        records[fields["WARC-Type"], fields["Page-ID"]] = fields, block
        remaining = decompressor.unused_data
    assert next(iter(records)) == ("warcinfo", None)
    assert len({fields["WARC-Record-ID"] for fields, _ in records.values()}) == 5
    (revisit, revisit_block), (response, block) = (
        records["revisit", "1"],
        records["response", "9"],
    )
    assert revisit["WARC-Refers-To"] == response["WARC-Record-ID"]
    assert revisit["WARC-Refers-To-Target-URI"] == "http://example.org/9"
    assert revisit["WARC-Payload-Digest"] == response["WARC-Payload-Digest"]
    assert b"<p>" in block and b"<p>" not in revisit_block
    assert records["response", "2"][0]["WARC-Target-URI"].endswith(
        "a%20b%0D%0AWARC-Type:%20forged"
    )


def test_ignores_orphaned_files_but_raises_on_truncated_archive(spark, tmp_path):
    manifest = warc.write_archives(make_pages_df(spark, PAGES[:2]), str(tmp_path))
    (tmp_path / "cut.warc.gz").write_bytes(
        gzip.compress(b"WARC/1.1\r\nContent-Length: 9\r\n\r\nx")
    )
    assert warc.read_archives(manifest).count() == 2
    corrupt_archives = create_small_dataframe(
        spark, [(f"file:{tmp_path}/cut.warc.gz",)], "archive string"
    )
    with pytest.raises(Exception, match="cut off"):
        warc.read_archives(corrupt_archives)


def test_handles_empty_input(spark, tmp_path):
    assert warc.read_archives(
        warc.write_archives(make_pages_df(spark, []), str(tmp_path))
    ).isEmpty()


def test_report_matches_reference_on_sample_pages(spark, medium_dir):
    pages = read_sample_rows(medium_dir, "pages", "page_id", "url", "html")
    assert_same_rows(
        queries.archive_round_trip(spark, medium_dir), expected_rows(pages)
    )
