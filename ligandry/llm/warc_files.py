"""Read and write WARC files (ISO 28500) on executors, streaming one record at a time.

The directory must be accessible to PyArrow from every executor: a mounted path, HDFS, S3 or GCS.
"""

import base64
import gzip
import hashlib
import io
import uuid
from collections.abc import Iterator
from itertools import chain
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame

from ligandry.session import repartition_for_compute, distribute_package
from ligandry.sources import storage

ARCHIVE_BYTES = 1 << 30

_COMPRESSION_LEVEL = 3
_BATCH_BYTES = 4 << 20
_DOUBLE_CRLF = b"\r\n\r\n"
_WARCINFO_BODY = b"software: ligandry\r\nformat: WARC File Format 1.1\r\n"


def _build_warcinfo_record(file_name: str, date: str) -> bytes:
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": f"<{uuid.uuid4().urn}>",
        "WARC-Date": date,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
        "Content-Length": len(_WARCINFO_BODY),
    }
    header = "\r\n".join(
        ["WARC/1.1", *[f"{name}: {value}" for name, value in fields.items()]]
    )
    return header.encode() + _DOUBLE_CRLF + _WARCINFO_BODY + _DOUBLE_CRLF


def write_records(
    records: DataFrame, output_dir: str, date: str, archive_bytes: int = ARCHIVE_BYTES
) -> DataFrame:
    """Write each binary ``record`` as a gzip member, rolling files at about ``archive_bytes``.

    Returns the manifest (archive, n_records, n_bytes), which is saved as the ``manifest`` table in
    ``output_dir``. Each task attempt uses unique file names and only successful tasks are added to
    the manifest, so an executor failure cannot corrupt a listed file or duplicate a record.
    """
    spark = records.sparkSession
    distribute_package(spark)
    output_dir = storage.qualify_path(spark, output_dir)

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = storage.resolve_arrow_path(output_dir)
        remaining = (
            record.as_buffer() for batch in batches for record in batch["record"]
        )
        for first in remaining:
            file_system.create_dir(root)
            name = f"{uuid.uuid4().hex}.warc.gz"
            with file_system.open_output_stream(
                f"{root}/{name}", None, 1 << 20
            ) as file:
                file.write(gzip.compress(_build_warcinfo_record(name, date), mtime=0))
                for n_records, record in enumerate(chain([first], remaining), 1):
                    file.write(gzip.compress(record, _COMPRESSION_LEVEL, mtime=0))
                    if (n_bytes := file.tell()) >= archive_bytes:
                        break
            entry = {
                "archive": f"{output_dir}/{name}",
                "n_records": n_records,
                "n_bytes": n_bytes,
            }
            yield pa.RecordBatch.from_pylist([entry])

    manifest = records.mapInArrow(
        write_files, "archive string, n_records bigint, n_bytes bigint"
    )
    return storage.write_table(manifest, output_dir, "manifest")


def read_records(manifest: DataFrame, with_payloads: bool = True) -> DataFrame:
    """Read the records of each ``archive`` in a manifest, whether gzipped or uncompressed.

    Each row has the header ``fields`` keyed by lowercase name, the ``payload`` without any HTTP
    header, and its computed ``payload_bytes`` and ``payload_digest``. Corrupt files raise an error.
    """
    distribute_package(manifest.sparkSession)
    schema = "archive string, fields map<string, string>, payload binary"
    schema += ", payload_bytes bigint, payload_digest string"
    arrow_schema = storage.arrow_schema(schema)

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, n_bytes = [], 0
        for archive in (
            path for batch in batches for path in batch["archive"].to_pylist()
        ):
            for fields, payload in _iter_archive_records(archive):
                digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
                output_payload = payload if with_payloads else None
                rows.append((archive, fields, output_payload, len(payload), digest))
                if (
                    n_bytes := n_bytes + len(payload) + 100 * len(fields)
                ) > _BATCH_BYTES:
                    yield pa.record_batch(list(zip(*rows)), schema=arrow_schema)
                    rows, n_bytes = [], 0
        if rows:
            yield pa.record_batch(list(zip(*rows)), schema=arrow_schema)

    return repartition_for_compute(manifest.select("archive")).mapInArrow(
        read_files, schema
    )


def _iter_archive_records(archive: str) -> Iterator[tuple[dict[str, str], bytes]]:
    file_system, path = storage.resolve_arrow_path(archive)
    with io.BufferedReader(file_system.open_input_stream(path), 1 << 20) as file:
        while version := file.readline():
            if not version.startswith(b"WARC/"):
                raise ValueError(
                    f"{archive} has {version[:40]!r} where a record should start"
                )
            fields = _read_header_fields(file)
            block = file.read(int(fields.get("content-length", 0)))
            if file.read(len(_DOUBLE_CRLF)) != _DOUBLE_CRLF:
                raise ValueError(f"{archive} has a record that is cut off")
            is_http = fields.get("content-type", "").startswith("application/http")
            yield fields, block.partition(_DOUBLE_CRLF)[2] if is_http else block


def _read_header_fields(file: BinaryIO) -> dict[str, str]:
    fields, name = {}, ""
    while line := file.readline().rstrip(b"\r\n").decode():
        if line[0] in " \t":
            fields[name] += " " + line.strip(" \t")
        else:
            name, _, value = line.partition(":")
            fields[name := name.lower()] = value.strip(" \t")
    return fields
