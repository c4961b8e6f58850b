"""WARC archives of web pages: written, made seekable, and read back.

Crawlers often leave archives that are one gzip stream from end to end, which
can only be read from the start. :func:`normalise_archives` inflates each such
file once, rewrites every record as a gzip member of its own and leaves an
index of the members beside it. Records can then be read in parallel, from any
place. Payloads that occur again become revisit records on the way.

Tasks read and write archives through ``pyarrow.fs``, so the folder's URI must
be one that it can open on every executor.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
from collections.abc import Iterator
from datetime import UTC, datetime
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.session import checkpointed, scratch_path
from streamlens.tables import read_table

#: Uncompressed bytes after which a task begins another archive.
ARCHIVE_BYTES = 1 << 30
ID_PREFIX = "urn:page:"


def payload_digest(payload: bytes) -> str:
    """The SHA-1 of a payload in upper-case base32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_id(page: object) -> str:
    """A page's record id; :func:`page_of` reads the page from it."""
    return f"<{ID_PREFIX}{'' if page is None else quote(str(page), safe='')}>"


def page_of(record: str | None) -> str | None:
    """The page, as text, that a record id names."""
    return unquote(record.strip("<>").removeprefix(ID_PREFIX)) or None if record else None


def format_record(headers: dict[str, str], block: bytes) -> bytes:
    """A WARC record; its length is added to the headers."""
    lines = [f"{k}: {v}" for k, v in {**headers, "Content-Length": str(len(block))}.items()]
    return "\r\n".join(["WARC/1.1", *lines, "", ""]).encode() + block + b"\r\n\r\n"


def read_headers(stream: io.BufferedIOBase) -> dict[str, str]:
    """Header lines up to the empty one, by name, without the version or status
    line; nothing at the end of the stream."""
    headers: dict[str, str] = {}
    first = stream.readline()
    while first and (line := stream.readline().rstrip(b"\r\n")):
        name, _, value = line.decode().partition(":")
        headers[name] = value.strip()
    return headers


def read_records(stream: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """Every record of an inflated archive: its headers and its block."""
    while headers := read_headers(stream):
        block = stream.read(int(headers["Content-Length"]))
        stream.read(4)
        yield headers, block


def response_block(payload: bytes) -> bytes:
    """An HTTP response that holds the payload."""
    return (b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
            + str(len(payload)).encode() + b"\r\n\r\n" + payload)


def archive_name(number: int) -> str:
    """A name that no other attempt of a task uses."""
    task = TaskContext.get()
    return f"{task.partitionId():06d}-{task.taskAttemptId()}-{number}.warc.gz"


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url",
                   payload_col: str = "html", level: int = 6) -> DataFrame:
    """Write each partition's pages as archives of one gzip stream each.

    Returns ``(id, archive, payload_bytes, payload_digest)``, one row for each
    record. It is kept in the checkpoint folder, so the archives are written
    once, and it names only those of attempts that succeeded. A null payload is
    an empty one; a null URL leaves its header out; other columns are ignored.
    """
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        out, held, number = None, ARCHIVE_BYTES, 0
        for batch in batches:
            rows = []
            for page, url, payload in zip(*(c.to_pylist() for c in batch.columns)):
                if held >= ARCHIVE_BYTES:
                    if out:
                        out.close()
                        sink.close()
                    name, held, number = archive_name(number), 0, number + 1
                    sink = store.open_output_stream(f"{root}/{name}", compression=None)
                    out = gzip.GzipFile(fileobj=sink, mode="wb", compresslevel=level, mtime=0)
                body = (payload or "").encode()
                digest = payload_digest(body)
                headers = {"WARC-Type": "response", "WARC-Record-ID": record_id(page), "WARC-Date": date,
                           "WARC-Payload-Digest": f"sha1:{digest}",
                           "Content-Type": "application/http;msgtype=response"}
                if url is not None:
                    headers["WARC-Target-URI"] = quote(url, safe="%/:=&?~#+!$,;'@()*[]")
                held += out.write(format_record(headers, response_block(body)))
                rows.append((page, name, len(body), digest))
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), [batch.schema.field(0).type, pa.string(),
                                                                 pa.int64(), pa.string()])],
                    ["id", "archive", "payload_bytes", "payload_digest"])
        if out:
            out.close()
            sink.close()

    fs.FileSystem.from_uri(folder)[0].create_dir(fs.FileSystem.from_uri(folder)[1])
    kind = pages.schema[id_col].dataType.simpleString()
    schema = f"id {kind}, archive string, payload_bytes long, payload_digest string"
    return pages.select(id_col, url_col, payload_col).mapInArrow(write, schema).transform(checkpointed)


def find_revisits(records: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Of records with equal payloads of at least ``least_bytes``, all but the
    one with the largest id: ``(id, payload_digest, archive, refers_to)``. Records
    without an id stay responses, as do all that share the largest id."""
    known = records.where(F.col("id").isNotNull() & (F.col("payload_bytes") >= least_bytes))
    latest = known.groupBy("payload_digest").agg(F.max("id").alias("refers_to"), F.count("*").alias("n"))
    return (known.join(latest.where("n > 1"), "payload_digest").where(F.col("id") != F.col("refers_to"))
            .select("id", "payload_digest", "archive", "refers_to"))


def normalise_archives(records: DataFrame, revisits: DataFrame, folder: str, target: str, level: int = 6) -> DataFrame:
    """Rewrite archives of one gzip stream as one member for each record.

    ``records`` names the archives in ``folder``. The new ones in ``target``
    have the same names, each with an index beside it (``.idx``: offset, length
    and record id of every member). Records in ``revisits`` keep their HTTP
    headers only and refer to the record with the same payload. Each file is
    one task and streams through it, a record at a time. Returns the names.
    """
    def rewrite(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        name = key[0].as_py()
        # By digest too, as pages with one id may have different payloads.
        refers = {(record_id(a), f"sha1:{digest}"): record_id(b) for a, digest, b in
                  zip(*(table[c].to_pylist() for c in ("id", "payload_digest", "refers_to"))) if b is not None}
        source, old = fs.FileSystem.from_uri(folder)
        store, new = fs.FileSystem.from_uri(target)
        index, offset = [], 0
        with (source.open_input_stream(f"{old}/{name}", compression=None) as packed,
              store.open_output_stream(f"{new}/{name}", compression=None) as out):
            for headers, block in read_records(io.BufferedReader(gzip.GzipFile(fileobj=packed), 1 << 20)):
                record = headers["WARC-Record-ID"]
                if original := refers.get((record, headers["WARC-Payload-Digest"])):
                    headers |= {"WARC-Type": "revisit", "WARC-Refers-To": original,
                                "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
                    block = block[:block.index(b"\r\n\r\n") + 4]
                member = gzip.compress(format_record(headers, block), level, mtime=0)
                out.write(member)
                index.append(f"{offset}\t{len(member)}\t{record}\n")
                offset += len(member)
        with store.open_output_stream(f"{new}/{name}.idx", compression=None) as out:
            out.write("".join(index).encode())
        return pa.table({"archive": [name]})

    fs.FileSystem.from_uri(target)[0].create_dir(fs.FileSystem.from_uri(target)[1])
    no_id = F.lit(None).cast(records.schema["id"].dataType)
    files = records.select("archive").distinct().select(
        no_id.alias("id"), F.lit(None).cast("string").alias("payload_digest"), "archive", no_id.alias("refers_to"))
    # A fixed number of partitions: by their few bytes, all archives would go to one task.
    return (revisits.unionByName(files).repartition(max(1, files.count()), "archive").groupBy("archive")
            .applyInArrow(rewrite, "archive string").transform(checkpointed))


def read_archives(archives: DataFrame, folder: str) -> DataFrame:
    """Every record of normalised archives, found by their indexes: ``(page,
    record_type, target_uri, payload_digest, refers_to, payload_bytes, payload)``.

    A revisit has no payload; its length is that of the HTTP headers it kept.
    """
    names = ["page", "record_type", "target_uri", "payload_digest", "refers_to", "payload_bytes", "payload"]

    def parse(member: bytes) -> tuple:
        headers, block = next(read_records(io.BytesIO(gzip.decompress(member))))
        stream = io.BytesIO(block)
        length = int(read_headers(stream)["Content-Length"])
        kind = headers["WARC-Type"]
        return (page_of(headers["WARC-Record-ID"]), kind, headers.get("WARC-Target-URI"),
                headers["WARC-Payload-Digest"].removeprefix("sha1:"), page_of(headers.get("WARC-Refers-To")), length,
                stream.read() if kind == "response" else None)

    types = [pa.string()] * 5 + [pa.int64(), pa.binary()]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for name in batch.column(0).to_pylist():
                with store.open_input_file(f"{root}/{name}.idx") as index:
                    members = [line.split(b"\t")[:2] for line in index.read().splitlines()]
                with store.open_input_file(f"{root}/{name}") as archive:
                    for start in range(0, len(members), 200):
                        rows = [parse(archive.read_at(int(n), int(at))) for at, n in members[start:start + 200]]
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    return archives.select("archive").mapInArrow(
        read, ", ".join(f"{n} string" for n in names[:5]) + ", payload_bytes long, payload binary")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The table ``pages`` written as WARC archives, normalised and read back."""
    root = scratch_path(spark, "warc")
    records = write_archives(read_table(spark, folder, "pages"), f"{root}/crawled")
    done = normalise_archives(records, find_revisits(records), f"{root}/crawled", f"{root}/archives")
    return read_archives(done, f"{root}/archives").select(
        F.col("page").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast("long"))
