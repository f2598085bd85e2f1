"""Web pages as WARC archives with an index, and range reads of chosen records.

Each task writes one archive of gzip members, one member per record, and an
index row with the record's file, offset, length, URL and payload digest.
Reading starts from index rows: those of one part of a file are sorted by
offset, and neighbouring records are fetched with one read.

A page whose payload equals that of an earlier page (with a smaller id) becomes
a revisit record, which has the HTTP header but no payload.  Short payloads are
always written out.

Defined results: a null payload is empty; a null URL is written as an empty
target; of rows equal in id and payload, all have the same record type.
Archives go to the shared storage folder, which must be reachable from every
task (a shared mount, hdfs://, s3:// or gs://).
"""

from __future__ import annotations

import gzip
import hashlib
import uuid

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.config import new_run_dir
from tidemark.llm.common import read_table, stored
from tidemark.operators.ordered import range_count

LEAST_SHARED_BYTES = 100  # payloads below this length are never revisits
READ_BYTES = 8 << 20  # most that one read fetches, unless a record is longer
GAP_BYTES = 64 << 10  # unwanted bytes between two records that one read may skip
SPLIT_BYTES = 64 << 20  # part of an archive that one group of reads covers
SALTS = 16
INDEX = "page_id bigint, path string, offset bigint, length bigint, url string, digest string, record_type string"
RECORD = "page_id bigint, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint, payload binary"


def _filesystem(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))


def _line(text: str) -> str:
    """Header values stay on one line."""
    return " ".join(text.split())


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """A WARC/1.1 response, or a revisit of page ``refers_to`` if that is given."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
        f"WARC-Target-URI: {_line(url or '')}",
        "WARC-Date: 1970-01-01T00:00:00Z",
        f"WARC-Payload-Digest: sha256:{digest}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if refers_to is not None:
        lines[2:2] = [
            f"WARC-Refers-To: <urn:page:{refers_to}>",
            "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        ]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parsed(data: bytes) -> dict:
    """The fields of ``RECORD`` from one record; the digest of a response is computed from its payload."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:] if ": " in line)
    block = rest[: int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    size = next(int(line.split(b":")[1]) for line in http.split(b"\r\n") if line.startswith(b"Content-Length"))

    def page(name: str) -> int | None:
        number = fields.get(name, "").removeprefix("<urn:page:").removesuffix(">")
        return int(number) if number else None

    revisit = fields["WARC-Type"] == "revisit"
    return {
        "page_id": page("WARC-Record-ID"),
        "payload_bytes": size,
        "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha256:") if revisit else hashlib.sha256(payload).hexdigest(),
        "record_type": fields["WARC-Type"],
        "refers_to": page("WARC-Refers-To"),
        "payload": None if revisit else payload,
    }


def _first_pages(pages: DataFrame) -> DataFrame:
    """``(digest, salt, first_id)`` for each payload that several pages share, once for each salt."""
    long_enough = F.octet_length("html") >= LEAST_SHARED_BYTES
    shared = pages.where(long_enough).groupBy(F.sha2("html", 256).alias("digest")).agg(
        F.min("page_id").alias("first_id"), F.count("*").alias("pages"))
    salts = F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1)))
    return shared.where("pages > 1 and first_id is not null").select("digest", salts.alias("salt"), "first_id")


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write all ``pages`` (``page_id``, ``url``, ``html``) to archives in ``folder``; returns their index."""
    rows = pages.select(F.col("page_id").cast("bigint"), F.col("url").cast("string"),
                        F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html"))
    # Pages that share one payload are spread over the salts, so no task gets them all.
    keyed = rows.withColumns({"digest": F.sha2("html", 256), "salt": F.pmod(F.xxhash64("page_id"), F.lit(SALTS)).cast("int")})
    typed = keyed.join(_first_pages(rows), ["digest", "salt"], "left")
    refers_to = F.when(~F.col("page_id").eqNullSafe(F.col("first_id")), F.col("first_id"))
    columns = typed.select("page_id", "url", F.col("html").cast("binary"), "digest", refers_to.alias("refers_to"))

    def write(batches):
        target, path = _filesystem(folder)
        target.create_dir(path, recursive=True)
        name = f"pages-{uuid.uuid4().hex}.warc.gz"  # a repeated task writes a new file, and only its index rows count
        offset, out = 0, None
        for batch in batches:
            index = []
            for page_id, url, payload, digest, first in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                data = gzip.compress(record(page_id, url, payload, digest, first), 6, mtime=0)
                out = out or target.open_output_stream(f"{path}/{name}", compression=None)
                out.write(data)
                kind = "response" if first is None else "revisit"
                index.append((page_id, f"{folder}/{name}", offset, len(data), url, digest, kind))
                offset += len(data)
            if index:
                types = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string()]
                columns = [pa.array(column, kind) for column, kind in zip(zip(*index, strict=True), types, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, [part.split()[0] for part in INDEX.split(", ")])
        if out:
            out.close()

    return stored(columns.mapInArrow(write, INDEX), "warc-index")


def _ranges(offsets: np.ndarray, lengths: np.ndarray) -> list[tuple[int, int]]:
    """Runs (first, last + 1) of records that one read fetches, in order of their offsets."""
    runs, first = [], 0
    for i in range(1, len(offsets) + 1):
        if (
            i == len(offsets)
            or offsets[i] - offsets[i - 1] - lengths[i - 1] > GAP_BYTES
            or offsets[i] + lengths[i] - offsets[first] > READ_BYTES
        ):
            runs.append((first, i))
            first = i
    return runs


def read_records(index: DataFrame) -> DataFrame:
    """The records (see ``RECORD``) that ``index`` rows point to; choose records by filtering the index."""
    part = F.floor(F.col("offset") / SPLIT_BYTES)
    # Index rows are small, the records they point to are not: with a given number of tasks, Spark merges none.
    tasks = range_count(index.sparkSession)
    ordered = index.select("path", part.alias("part"), "offset", "length").repartition(tasks, "path", "part")
    ordered = ordered.sortWithinPartitions("path", "offset")

    def read(batches):
        for batch in batches:
            paths, offsets, lengths = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 2, 3))
            starts = [0, *(np.flatnonzero(paths[1:] != paths[:-1]) + 1), len(paths)]
            for start, end in zip(starts, starts[1:], strict=False):
                if start == end:
                    continue
                source, path = _filesystem(paths[start])
                with source.open_input_file(path) as archive:
                    for first, last in _ranges(offsets[start:end], lengths[start:end]):
                        begin = offsets[start + first]
                        size = offsets[start + last - 1] + lengths[start + last - 1] - begin
                        data = archive.read_at(int(size), int(begin))
                        rows = [
                            parsed(gzip.decompress(data[offset - begin : offset - begin + length]))
                            for offset, length in zip(offsets[start + first : start + last], lengths[start + first : start + last], strict=True)
                        ]
                        yield pa.RecordBatch.from_pylist(rows, schema)

    schema = pa.schema([("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                        ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary())])
    return ordered.mapInArrow(read, RECORD)


def page_archive_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every page to WARC archives and read all records back."""
    index = write_archives(read_table(spark, data_dir, "pages"), new_run_dir(spark, "warc"))
    return read_records(index).drop("payload")
