"""Read and write pages as WARC 1.1 archives, using revisit records to deduplicate payloads.

Each record is a separate gzip member, which allows random access by offset. Tasks write size-bounded files, and
Spark commits a manifest listing them once all tasks finish.
"""

import base64
import hashlib
import string
import zlib
from collections.abc import Iterator
from datetime import datetime
from functools import partial
from itertools import chain
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from sunledger.llm.corpus import deduplicate_by_id, anti_join_ids
from sunledger.llm.tasks import Batches, map_batches, new_file, open_file, split_batches
from sunledger.operators.sizes import shuffle_partitions
from sunledger.operators.skew import salted_join
from sunledger.sources.folders import Folder
from sunledger.sources.workspace import stage, temporary_stages

_MANIFEST = "manifest"
_BATCH_BYTES = 1 << 22
_READ_BYTES = 1 << 14
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_PAGE_URN = "urn:sunledger:page:"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_UNKNOWN_DATE = "1970-01-01T00:00:00"
_CAPTURES_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "fetched_at": pa.timestamp("us"),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 1000,
    file_bytes: int = 1 << 28,
) -> None:
    """Write one record per page (`page_id`, `url`, `html`, and optionally `fetched_at`) to a new folder.

    Among pages with an identical payload of at least `min_revisit_bytes`, the highest id is written as a response
    record and the rest as revisit records. Duplicates are found by grouping on SHA-256 digests, not full payloads.

    Null html becomes an empty payload, and payloads are never split across records. A null URL becomes an empty
    string, and characters not allowed in a header are percent-encoded. `fetched_at` is timezone-naive, is written
    as UTC, and defaults to the Unix epoch if missing, null or unparseable. Null ids are dropped, and duplicate ids
    keep the row whose html sorts last. Extra columns are ignored. Empty input produces an empty manifest.
    """
    folder_uri = Folder(pages.sparkSession, folder).address
    fetched_at = (
        "try_cast(string(fetched_at) AS timestamp_ntz)"
        if "fetched_at" in pages.columns
        else "NULL"
    )
    pages = pages.selectExpr(
        "bigint(page_id) AS page_id",
        "coalesce(string(url), '') AS url",
        f"coalesce({fetched_at}, timestamp_ntz'{_UNKNOWN_DATE}') AS fetched_at",
        "binary(coalesce(string(html), '')) AS payload",
    )
    payload_metadata = {
        "payload_bytes": F.length("payload"),
        "sha1": F.unhex(F.sha1("payload")),
    }
    pages = deduplicate_by_id(pages, "page_id", "payload").withColumns(payload_metadata)
    with temporary_stages():
        large_pages = pages.where(F.col("payload_bytes") >= min_revisit_bytes)
        digests = stage(
            large_pages.withColumn("digest", F.unhex(F.sha2("payload", 256))).drop(
                "payload"
            )
        )
        originals = digests.groupBy("digest").agg(
            F.expr("max(struct(page_id, url, fetched_at)) AS original"),
            F.expr("count(*) AS copies"),
        )
        duplicates = salted_join(digests, originals.where("copies > 1"), "digest")
        revisits = stage(
            duplicates.where("page_id <> original.page_id").drop("digest", "copies")
        )
        records = anti_join_ids(pages, revisits, "page_id").unionByName(
            revisits, allowMissingColumns=True
        )
        write = partial(_write_files, folder=folder_uri, file_bytes=file_bytes)
        files = map_batches(records, write, "file string, n_records long")
        files.write.parquet(f"{folder_uri}/{_MANIFEST}")


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder of archives as one row per response or revisit record. A corrupt archive fails the read.

    The columns are `page_id`, `url`, `fetched_at`, `record_type`, `refers_to`, `payload_bytes`, `payload_digest`
    (hexadecimal SHA-1), `payload` (null for a revisit) and the record's `file`, `offset` and `length`.
    """
    folder_uri = Folder(spark, folder).address
    files = spark.read.parquet(f"{folder_uri}/{_MANIFEST}").repartition(
        shuffle_partitions(spark), "file"
    )
    schema = from_arrow_schema(_CAPTURES_SCHEMA, prefer_timestamp_ntz=True)
    return map_batches(files, partial(_read_files, folder=folder_uri), schema.toDDL())


def fetch_record(file_uri: str, offset: int, length: int) -> dict:
    """Read a single record at an indexed offset and length, with fields named as in `read_archives`."""
    with open_file(file_uri) as file:
        return _parse_record(zlib.decompress(file.read_at(length, offset), _GZIP_WBITS))


def _write_files(batches: Batches, folder: str, file_bytes: int) -> Batches:
    pages = (
        page
        for batch in split_batches(batches, "payload", _BATCH_BYTES)
        for page in batch.to_pylist()
    )
    for file_index, first_page in enumerate(pages):
        name = f"part-{TaskContext.get().partitionId():07}-{file_index:05}.warc.gz"
        n_records = 0
        with new_file(f"{folder}/{name}") as file:
            for page in chain([first_page], pages):
                file.write(zlib.compress(_format(**page), 3, _GZIP_WBITS))
                n_records += 1
                if file.tell() >= file_bytes:
                    break
        yield pa.record_batch({"file": [name], "n_records": [n_records]})


def _format(
    page_id: int,
    url: str,
    fetched_at: datetime,
    payload: bytes | None,
    payload_bytes: int,
    sha1: bytes,
    original: dict | None,
) -> bytes:
    block = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % payload_bytes
    )
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": f"<{_PAGE_URN}{page_id}>",
        "WARC-Date": f"{fetched_at.isoformat()}Z",
        "WARC-Target-URI": quote(url, string.punctuation),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(sha1).decode()}",
    }
    if original:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": f"<{_PAGE_URN}{original['page_id']}>",
            "WARC-Refers-To-Target-URI": quote(original["url"], string.punctuation),
            "WARC-Refers-To-Date": f"{original['fetched_at'].isoformat()}Z",
            "WARC-Truncated": "length",
        }
    else:
        block += payload
    fields |= {
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    header = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (header.encode(), block)


def _read_files(batches: Batches, folder: str) -> Batches:
    for entry in (row for batch in batches for row in batch.to_pylist()):
        captures, buffered_bytes, n_records = [], 0, 0
        with open_file(f"{folder}/{entry['file']}") as file:
            for offset, length, record in _gzip_members(
                pa.BufferedInputStream(file, _BATCH_BYTES)
            ):
                captures.append(
                    _parse_record(record)
                    | {"file": entry["file"], "offset": offset, "length": length}
                )
                buffered_bytes, n_records = buffered_bytes + len(record), n_records + 1
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(captures, _CAPTURES_SCHEMA)
                    captures, buffered_bytes = [], 0
        if n_records != entry["n_records"]:
            raise ValueError(
                f"{entry['file']} holds {n_records} records instead of {entry['n_records']}"
            )
        yield pa.RecordBatch.from_pylist(captures, _CAPTURES_SCHEMA)


def _gzip_members(file: BinaryIO) -> Iterator[tuple[int, int, bytes]]:
    """Yield the offset, compressed length and decompressed content of each gzip member."""
    offset, buffer = 0, b""
    while buffer := buffer or file.read(_READ_BYTES):
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        parts = []
        bytes_read = 0
        while not decompressor.eof:
            chunk = buffer or file.read(_READ_BYTES)
            buffer = b""
            if not chunk:
                raise ValueError(
                    f"the archive ends inside the record at offset {offset}"
                )
            parts.append(decompressor.decompress(chunk))
            bytes_read += len(chunk)
        buffer = decompressor.unused_data
        yield offset, bytes_read - len(buffer), b"".join(parts)
        offset += bytes_read - len(buffer)


def _parse_record(record: bytes) -> dict:
    fields, body = _split_header(record)
    http_headers, payload = _split_header(body[: int(fields["content-length"])])
    digest = base64.b32decode(fields["warc-payload-digest"].removeprefix("sha1:"))
    is_revisit = fields["warc-type"] == "revisit"
    if not is_revisit and hashlib.sha1(payload).digest() != digest:
        raise ValueError(
            f"the payload of {fields['warc-record-id']} does not match its digest"
        )
    return {
        "page_id": _parse_page_id(fields["warc-record-id"]),
        "url": fields["warc-target-uri"],
        "fetched_at": datetime.fromisoformat(fields["warc-date"].removesuffix("Z")),
        "record_type": fields["warc-type"],
        "refers_to": _parse_page_id(fields["warc-refers-to"]) if is_revisit else None,
        "payload_bytes": (
            int(http_headers["content-length"]) if is_revisit else len(payload)
        ),
        "payload_digest": digest.hex(),
        "payload": None if is_revisit else payload,
    }


def _split_header(message: bytes) -> tuple[dict[str, str], bytes]:
    header, _, body = message.partition(b"\r\n\r\n")
    lines = (line.partition(":") for line in header.decode().split("\r\n")[1:])
    return {name.lower(): value.strip() for name, _, value in lines}, body


def _parse_page_id(record_id: str) -> int:
    return int(record_id.strip("<>").removeprefix(_PAGE_URN))
