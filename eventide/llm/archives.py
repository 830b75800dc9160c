"""Web archives: WARC records and their index, stored in ZIP files.

Each archive holds ``archive/data.warc.gz`` (one gzip member a record) and
``indexes/index.cdxj`` as stored, uncompressed members. So a reader needs only the
directory at the end of the file and the index to fetch any run of records by
byte range. Files are opened with pyarrow's file systems, by URI.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import struct
import uuid
import zipfile
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.storage import stored
from eventide.session import new_run_dir

RECORDS, INDEX = "archive/data.warc.gz", "indexes/index.cdxj"
#: Bytes of records that one range read fetches, about.
RANGE_BYTES = 4 << 20
#: Bytes of records that one task reads, about.
TASK_BYTES = 16 << 20
_HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"


def _record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    block = _HTTP.format(len(payload)).encode() + (payload if refers_to is None else b"")
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": "1970-01-01T00:00:00Z",
        "WARC-Target-URI": " ".join((url or "").split()),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if refers_to is not None:
        fields |= {"WARC-Refers-To": f"<urn:page:{refers_to}>", "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    return gzip.compress(head.encode() + block + b"\r\n\r\n", 6, mtime=0)


def _writer(folder: str):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One archive for each task. Its name is new for each attempt; only what a
        successful attempt returns counts, so a lost executor leaves no trace."""
        system, path = fs.FileSystem.from_uri(folder)
        system.create_dir(path, recursive=True)
        name, index, at = f"{uuid.uuid4().hex}.wacz", [], 0
        with system.open_output_stream(f"{path}/{name}") as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as archive:
            with archive.open(RECORDS, "w", force_zip64=True) as records:
                for batch in batches:
                    for page in batch.to_pylist():
                        data = _record(page["page_id"], page["url"], (page["html"] or "").encode(), page["refers_to"])
                        records.write(data)
                        index.append(json.dumps({"url": page["url"], "offset": at, "length": len(data)}))
                        at += len(data)
            archive.writestr(INDEX, "\n".join(index))
        yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"]})

    return write


def write_archives(pages: DataFrame, revisit_bytes: int = 0) -> DataFrame:
    """Writes a record for each row of ``pages`` (page_id, url, html) and returns
    the archives' paths.

    Of pages with equal html of at least ``revisit_bytes`` bytes that with the
    smallest page_id is stored in full, and the others refer to it. Null html is
    an empty payload. Repeated rows of that smallest page_id are each stored in
    full; pages without page_id come last. An empty table gives no records.
    """
    pages = pages.select(F.col("page_id").cast("long"), "url", F.coalesce("html", F.lit("")).alias("html")).withColumn("digest", F.sha1(F.col("html").cast("binary")))
    shared = pages.where(F.octet_length("html") >= revisit_bytes).groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
    joined = pages.join(shared.where("n > 1").drop("n"), "digest", "left")
    refers_to = F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first"))
    folder = new_run_dir(pages.sparkSession, "archives")
    return stored(joined.select("page_id", "url", "html", refers_to.alias("refers_to")).mapInArrow(_writer(folder), "path string"), "archives")


def stored_members(file: pa.NativeFile) -> dict[str, tuple[int, int]]:
    """Where each stored member's bytes begin in a ZIP file and how many there
    are, from its central directory; ZIP64 fields replace those that overflow."""
    end = file.size()
    tail_at = max(0, end - 65_557 - 20)
    file.seek(tail_at)
    tail = file.read()
    at = tail.rfind(b"PK\5\6")
    if at < 0:
        raise ValueError("not a ZIP file: no end of central directory")
    entries, size, offset = struct.unpack_from("<10xHII", tail, at)
    if at >= 20 and tail[at - 20 : at - 16] == b"PK\6\7":
        file.seek(struct.unpack_from("<8xQ", tail, at - 20)[0])
        entries, size, offset = struct.unpack_from("<32xQQQ", file.read(56))
    file.seek(offset)
    directory, at, found = file.read(size), 0, {}
    for _ in range(entries):
        method, packed, plain, name_n, extra_n, note_n, head = struct.unpack_from("<10xH8xIIHHH8xI", directory, at)
        name = directory[at + 46 : at + 46 + name_n].decode()
        extra = directory[at + 46 + name_n : at + 46 + name_n + extra_n]
        while len(extra) >= 4:
            kind, n = struct.unpack_from("<HH", extra)
            if kind == 1:
                wide = iter(struct.unpack_from(f"<{n // 8}Q", extra, 4))
                plain = next(wide) if plain == 0xFFFFFFFF else plain
                packed = next(wide) if packed == 0xFFFFFFFF else packed
                head = next(wide) if head == 0xFFFFFFFF else head
            extra = extra[4 + n :]
        if method == 0:
            file.seek(head)
            own_name, own_extra = struct.unpack_from("<26xHH", file.read(30))
            found[name] = head + 30 + own_name + own_extra, packed
        at += 46 + name_n + extra_n + note_n
    return found


def _open(uri: str) -> pa.NativeFile:
    system, path = fs.FileSystem.from_uri(uri)
    return system.open_input_file(path)


def _ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of neighbouring records of each archive, from its index."""
    for batch in batches:
        for uri in batch.column("path").to_pylist():
            with _open(uri) as file:
                members = stored_members(file)
                (base, _), (at, size) = members[RECORDS], members[INDEX]
                file.seek(at)
                entries = [json.loads(line) for line in file.read(size).decode().split("\n") if line]
            runs: list[list[int]] = []
            for entry in entries:
                if not runs or runs[-1][1] >= RANGE_BYTES:
                    runs.append([base + entry["offset"], 0])
                runs[-1][1] += entry["length"]
            yield pa.RecordBatch.from_arrays([pa.array([uri] * len(runs), pa.string()), *(pa.array([x[i] for x in runs], pa.int64()) for i in (0, 1))], names=["path", "offset", "length"])


def _page(urn: str | None) -> int | None:
    number = (urn or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def _records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for run in batch.to_pylist():
            with _open(run["path"]) as file:
                file.seek(run["offset"])
                data = file.read(run["length"])
            out = []
            while data:
                member = zlib.decompressobj(31)
                record = member.decompress(data) + member.flush()
                data = member.unused_data
                head, _, block = record.partition(b"\r\n\r\n")
                fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
                http, _, payload = block[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
                size = int(http.decode().rpartition("Content-Length: ")[2])
                digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
                if fields["WARC-Type"] == "response" and (len(payload) != size or base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest):
                    raise ValueError(f"damaged record {fields['WARC-Record-ID']} in {run['path']}")
                out.append({
                    "page_id": _page(fields["WARC-Record-ID"]), "url": fields["WARC-Target-URI"], "payload_bytes": size, "payload_digest": digest,
                    "record_type": fields["WARC-Type"], "refers_to": _page(fields.get("WARC-Refers-To")),
                    "payload": payload if fields["WARC-Type"] == "response" else None,
                })
            yield pa.RecordBatch.from_pylist(out, schema=pa.schema({
                "page_id": pa.int64(), "url": pa.string(), "payload_bytes": pa.int64(), "payload_digest": pa.string(),
                "record_type": pa.string(), "refers_to": pa.int64(), "payload": pa.binary(),
            }))


def read_archives(archives: DataFrame) -> DataFrame:
    """All records of the archives whose URIs are in column ``path``: page_id, url,
    payload_bytes, payload_digest, record_type, refers_to and payload (null for
    revisits). Payloads are checked against their digest; a damaged one raises."""
    runs = stored(archives.select("path").mapInArrow(_ranges, "path string, offset long, length long"), "archives/runs")
    # A run's row is tiny next to what it makes a task read, so Spark can't size the tasks itself.
    total = runs.agg(F.sum("length")).first()[0] or 0
    runs = runs.repartition(-(-total // TASK_BYTES) or 1, F.xxhash64("path", "offset"))
    return runs.mapInArrow(_records, "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary")
