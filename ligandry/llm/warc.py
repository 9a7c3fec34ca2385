"""Archive web pages as WARC files with deduplicated payloads.

Only record headers are shuffled by payload digest. Among pages with identical payloads, one is
written as a response; the others are joined to it and written as revisit records with no payload.
Reading joins revisits back to their responses. Responses are written without a shuffle; when there
are too many revisits to broadcast, a Bloom filter separates the two.

Input pages need ``page_id``, ``url`` and ``html`` columns; other columns are ignored.
"""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ligandry.llm import warc_files
from ligandry.llm.spans import let
from ligandry.operators.skew import Lookup
from ligandry.session import materialize

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_BASE32_ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
_BASE32HEX_ALPHABET = "0123456789ABCDEFGHIJKLMNOPQRSTUV"

# SHA-1 collisions can be crafted, so the deduplication key includes a second, independent hash.
_PAYLOAD_KEY = ["payload_digest", "payload_check"]


def sha1_base32(content: Column) -> Column:
    def hex_to_base32(digest: Column) -> Column:
        chunks = [F.conv(digest.substr(1 + 10 * i, 10), 16, 32) for i in range(4)]
        return F.translate(
            F.concat(*[F.lpad(c, 8, "0") for c in chunks]),
            _BASE32HEX_ALPHABET,
            _BASE32_ALPHABET,
        )

    return let(F.sha1(content), hex_to_base32)


def _record_id(*parts: Column) -> Column:
    """Build a name-based UUID so that record ids are stable across task retries."""
    digest = F.md5(F.to_json(F.array(*[part.cast("string") for part in parts])))
    uuid_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return F.regexp_replace(digest, uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")


def _target_uri(url: Column) -> Column:
    """Percent-encode whitespace and control characters so that the URL is valid in a header."""

    def percent_encode(character: Column) -> Column:
        code = F.ascii(character)
        return F.when(code <= 0x20, F.format_string("%%%02X", code)).otherwise(
            character
        )

    escaped = F.array_join(F.transform(F.split(url, ""), percent_encode), "")
    return (
        F.when(url.rlike(r"[\x00-\x20]"), escaped)
        .when(url != "", url)
        .otherwise("about:blank")
    )


def _build_captures(pages: DataFrame, date: str) -> DataFrame:
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    return pages.select(
        _record_id(
            F.lit(date), F.col("page_id"), F.col("url"), F.xxhash64(payload)
        ).alias("id"),
        "page_id",
        _target_uri(F.col("url")).alias("uri"),
        payload.alias("payload"),
        sha1_base32(payload).alias("payload_digest"),
        F.xxhash64(payload).alias("payload_check"),
    )


def _find_revisits(captures: DataFrame, min_bytes: int) -> DataFrame:
    """Return the ``id`` of each record with a duplicate payload and the ``original`` it refers to."""
    headers = materialize(
        captures.where(F.length("payload") >= min_bytes).drop("payload")
    )
    originals = (
        headers.groupBy(*_PAYLOAD_KEY)
        .agg(
            F.expr("max(struct(page_id, id, uri)) AS original"), F.expr("count(*) AS n")
        )
        .where("n > 1")
    )
    return (
        Lookup.store(originals)
        .join_to(headers, _PAYLOAD_KEY, salt_by="id")
        .where("NOT page_id <=> original.page_id")
        .select("id", "original")
        .distinct()
    )


def _format_header(first_line: str, fields: dict[str, Column]) -> Column:
    """Format a WARC or HTTP header, omitting null fields."""
    lines = [
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in fields.items()
    ]
    return F.concat_ws("\r\n", F.lit(first_line), *lines, F.lit("\r\n")).cast("binary")


def _format_record(date: str) -> Column:
    is_revisit = F.col("original").isNotNull()
    http_fields = {
        "Content-Type": F.lit("text/html; charset=utf-8"),
        "Content-Length": F.length("payload"),
    }
    http_header = _format_header("HTTP/1.1 200 OK", http_fields)
    body = F.when(is_revisit, F.lit(b"")).otherwise(F.col("payload"))
    fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": F.col("id"),
        "WARC-Date": F.lit(date),
        "WARC-Target-URI": F.col("uri"),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "payload_digest"),
        "WARC-Profile": F.when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": F.col("original.id"),
        "WARC-Refers-To-Target-URI": F.col("original.uri"),
        "WARC-Refers-To-Date": F.when(is_revisit, date),
        "WARC-Truncated": F.when(is_revisit, "length"),
        "Page-ID": F.col("page_id"),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.length(http_header) + F.length(body),
    }
    return F.concat(
        _format_header("WARC/1.1", fields), http_header, body, F.lit(b"\r\n\r\n")
    )


def write_archives(
    pages: DataFrame,
    output_dir: str,
    min_bytes: int = 0,
    captured_at: datetime | None = None,
    archive_bytes: int = warc_files.ARCHIVE_BYTES,
) -> DataFrame:
    """Write one record per page with newly generated headers and return the archive manifest.

    The payload is the UTF-8 encoded html, with null treated as empty. Among identical payloads of
    at least ``min_bytes``, the page with the largest id becomes the response and the rest become
    revisits. Null ids sort lowest. Rows tied for the largest id are all responses, and duplicate
    rows produce duplicate records. A null or empty URL is written as ``about:blank``. Pages are
    never truncated, and empty input produces no archives.
    """
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    captures = _build_captures(pages, date)
    records = Lookup.store(_find_revisits(captures, min_bytes)).join_to_few(
        captures, ["id"], "left"
    )
    records = records.select(_format_record(date).alias("record"))
    return warc_files.write_records(records, output_dir, date, archive_bytes)


def read_archives(manifest: DataFrame, with_html: bool = False) -> DataFrame:
    """Read one row per response or revisit record, resolving each revisit to its response.

    The columns are page_id, url, archive, record_type, refers_to (the response's page_id),
    payload_bytes and payload_digest (computed from the full payload). ``with_html`` adds the binary
    html so that the rows can be archived again. A revisit whose response is missing keeps the digest
    from its header and has nulls in the other resolved columns.
    """
    records = warc_files.read_records(manifest, with_html).selectExpr(
        "try_cast(fields['page-id'] AS bigint) AS page_id",
        "fields['warc-target-uri'] AS url",
        "archive",
        "fields['warc-type'] AS record_type",
        "fields['warc-record-id'] AS id",
        "fields['warc-refers-to'] AS original_id",
        "substring_index(fields['warc-payload-digest'], ':', -1) AS stated_digest",
        "payload_bytes",
        "payload_digest",
        "payload AS html",
    )
    records = materialize(records)
    responses = records.where("record_type = 'response'")
    revisits = records.where("record_type = 'revisit'")
    join_keys = ["stated_digest", "original_id"]
    payload_cols = ["payload_bytes", *["html"] * with_html]
    originals = (
        responses.selectExpr(
            "payload_digest AS stated_digest",
            "id AS original_id",
            "page_id AS refers_to",
            *payload_cols,
        )
        .join(revisits.select(*join_keys).distinct(), join_keys, "semi")
        .dropDuplicates(join_keys)
    )
    resolved = Lookup.store(originals).join_to(
        revisits.drop(*payload_cols), join_keys, "left", salt_by="id"
    )
    record_cols = ["page_id", "url", "archive", "record_type"]
    response_rows = responses.selectExpr(
        *record_cols, "bigint(NULL) AS refers_to", "payload_digest", *payload_cols
    )
    return response_rows.union(
        resolved.selectExpr(*record_cols, "refers_to", "stated_digest", *payload_cols)
    )
