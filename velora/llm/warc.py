"""Web archives: writing records, giving each its own gzip member, and reading them by offset."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
from collections.abc import Iterator
from typing import NamedTuple
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velora.llm.tables import stored
from velora.session import new_output_dir

ARCHIVE_BYTES = 1 << 26
READ_BYTES = 1 << 20


class Record(NamedTuple):
    """One WARC record: its version line, its header fields in order, and its block."""

    version: bytes
    fields: list[tuple[str, str]]
    block: bytes

    def get(self, name: str) -> str | None:
        return next((v for k, v in self.fields if k.lower() == name.lower()), None)

    def encode(self) -> bytes:
        head = "".join(f"{k}: {v}\r\n" for k, v in self.fields if k.lower() != "content-length")
        return self.version + b"\r\n" + head.encode() + b"Content-Length: %d\r\n\r\n" % len(self.block) + self.block + b"\r\n\r\n"


def read_records(stream: io.BufferedIOBase) -> Iterator[Record]:
    """Reads records one after another from an inflated archive."""
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"a record starts with {line[:40]!r}")
        version, fields = line.strip(), []
        while (line := stream.readline()).strip():
            name, _, value = line.decode(errors="surrogateescape").rstrip("\r\n").partition(":")
            if name[:1] in (" ", "\t") and fields:  # a folded line
                fields[-1] = (fields[-1][0], f"{fields[-1][1]} {line.decode(errors='surrogateescape').strip()}")
            else:
                fields.append((name, value.strip()))
        record = Record(version, fields, b"")
        size = int(record.get("Content-Length") or 0)
        block = stream.read(size)
        if len(block) < size:
            raise ValueError(f"a record of {size} bytes ends after {len(block)}")
        yield record._replace(block=block)


def response(number: int | None, url: str | None, payload: bytes, date: str) -> Record:
    """A response record whose block is an HTTP answer with ``payload``."""
    clean = lambda text: "".join(c for c in text if c >= " ")
    fields = [
        ("WARC-Type", "response"), ("WARC-Record-ID", f"<urn:page:{'' if number is None else number}>"), ("WARC-Date", date),
        *([("WARC-Target-URI", clean(url))] if url else []),
        ("WARC-Payload-Digest", "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()),
        ("Content-Type", "application/http;msgtype=response"),
    ]
    head = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    return Record(b"WARC/1.1", fields, head + payload)


def revisit(record: Record, refers_to: int | None) -> Record:
    """The record without its payload, pointing to the one that keeps it."""
    fields = [(k, "revisit" if k == "WARC-Type" else v) for k, v in record.fields]
    fields += [("WARC-Refers-To", f"<urn:page:{'' if refers_to is None else refers_to}>"), ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")]
    return record._replace(fields=fields, block=record.block.partition(b"\r\n\r\n")[0] + b"\r\n\r\n")


def write_archives(pages: DataFrame, folder: str, key: str = "page_id", url: str = "url", body: str = "html", date: str = "2026-01-01T00:00:00Z") -> DataFrame:
    """Writes a response record for every page into archives that are a single gzip stream each.

    Tasks write the pages they read, and begin a new archive after
    ``ARCHIVE_BYTES``. Returns a row per record: ``archive``, ``place`` in it,
    ``page``, ``digest`` and ``size`` of the payload.
    """
    rows = pages.select(pages[key].cast("long").alias("page"), pages[url].alias("url"), pages[body].alias("body"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        out, done = None, []

        def close() -> pa.RecordBatch:
            out[1].close()
            out[2].close()
            columns = list(zip(*done))
            done.clear()
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int64(), pa.int64(), pa.string(), pa.int64()))], names=["archive", "place", "page", "digest", "size"])

        for batch in batches:
            for page, address, text in zip(*(batch.column(i) for i in range(3))):
                if out is None:
                    name = f"{uuid4().hex}.warc.gz"
                    file = store.open_output_stream(f"{root}/{name}", compression=None)
                    out, written = (f"{folder}/{name}", gzip.GzipFile(fileobj=file, mode="wb", compresslevel=1, mtime=0), file), 0
                payload = (text.as_py() or "").encode()
                record = response(page.as_py(), address.as_py(), payload, date).encode()
                out[1].write(record)
                done.append((out[0], len(done), page.as_py(), hashlib.sha1(payload).hexdigest(), len(payload)))
                written += len(record)
                if written > ARCHIVE_BYTES:
                    yield close()
                    out = None
        if out:
            yield close()

    return stored(rows.mapInArrow(write, "archive string, place long, page long, digest string, size long"), "archive-records")


def find_revisits(records: DataFrame, least: int = 1000) -> DataFrame:
    """Adds ``refers_to`` to records: the largest page with an equal payload of at least ``least`` bytes, if it is another."""
    keeper = F.max(F.struct("page", "archive", "place")).alias("keeper")
    repeated = records.where(F.col("size") >= least).groupBy("digest", "size").agg(keeper, F.count("*").alias("n")).where("n > 1").drop("n")
    both = records.join(repeated, ["digest", "size"], "left")
    other = F.col("keeper").isNotNull() & ~((F.col("keeper.archive") == F.col("archive")) & (F.col("keeper.place") == F.col("place")))
    return both.select("archive", "place", other.alias("revisit"), F.when(other, F.col("keeper.page")).alias("refers_to"))


def normalise_archives(records: DataFrame, folder: str) -> DataFrame:
    """Rewrites archives so that every record is a gzip member of its own, each with a sidecar offset index.

    ``records`` names the archives and, by place, the records that become
    revisits (``find_revisits``). One task inflates an archive once, from start to
    end, and holds one record at a time. The index, ``<archive>.idx``, has a line
    per record: offset, length, type and record id. Returns ``archive``,
    ``index`` and ``records``.
    """

    def rewrite(key: tuple, table: pa.Table) -> pa.Table:
        source = key[0].as_py()
        changed = table.filter(table["revisit"])
        refers = dict(zip(changed["place"].to_pylist(), changed["refers_to"].to_pylist()))
        store, name = fs.FileSystem.from_uri(source)
        to, root = fs.FileSystem.from_uri(folder)
        to.create_dir(root, recursive=True)
        out, offset, lines = f"{uuid4().hex}.warc.gz", 0, []
        with store.open_input_stream(name, compression=None) as raw, to.open_output_stream(f"{root}/{out}", compression=None) as sink:
            with io.BufferedReader(gzip.GzipFile(fileobj=raw), READ_BYTES) as stream:
                for place, record in enumerate(read_records(stream)):
                    if place in refers:
                        record = revisit(record, refers[place])
                    member = gzip.compress(record.encode(), compresslevel=4, mtime=0)
                    sink.write(member)
                    lines.append(f"{offset}\t{len(member)}\t{record.get('WARC-Type')}\t{record.get('WARC-Record-ID')}\n")
                    offset += len(member)
        with to.open_output_stream(f"{root}/{out}.idx") as sink:
            sink.write("".join(lines).encode())
        return pa.table({"archive": [f"{folder}/{out}"], "index": [f"{folder}/{out}.idx"], "records": pa.array([len(lines)], pa.int64())})

    # A task for each archive: its rows here are few, but stand for much work.
    archives = max(1, records.select("archive").distinct().count())
    return stored(records.repartition(archives, "archive").groupBy("archive").applyInArrow(rewrite, "archive string, index string, records long"), "archives")


def read_archives(archives: DataFrame) -> DataFrame:
    """Reads every record back through the indexes, member by member.

    Returns ``page``, ``url``, ``record_type``, ``refers_to``, ``payload`` (null
    for a revisit), and ``payload_bytes`` and ``payload_digest`` of the full
    payload: measured on a response's payload, and as a revisit's headers say.
    """
    number = lambda text: int(text[10:-1]) if text and text[10:-1] else None
    names = ["page", "url", "record_type", "refers_to", "payload", "payload_bytes", "payload_digest"]
    kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary(), pa.int64(), pa.string()]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, index in zip(batch.column("archive").to_pylist(), batch.column("index").to_pylist()):
                store, name = fs.FileSystem.from_uri(path)
                with store.open_input_stream(fs.FileSystem.from_uri(index)[1]) as file:
                    members = [tuple(map(int, line.split(b"\t")[:2])) for line in file.read().splitlines()]
                rows, held = [], 0
                with store.open_input_file(name) as file:
                    for offset, length in members:
                        file.seek(offset)
                        record = next(read_records(io.BytesIO(gzip.decompress(file.read(length)))))
                        head, _, payload = record.block.partition(b"\r\n\r\n")
                        kept = record.get("WARC-Type") == "response"
                        size = len(payload) if kept else int(head.lower().partition(b"content-length:")[2].split(b"\r\n")[0])
                        digest = hashlib.sha1(payload).hexdigest() if kept else base64.b32decode(record.get("WARC-Payload-Digest")[5:]).hex()
                        rows.append((number(record.get("WARC-Record-ID")), record.get("WARC-Target-URI"), record.get("WARC-Type"), number(record.get("WARC-Refers-To")), payload if kept else None, size, digest))
                        held += len(payload)
                        if held > 1 << 23:
                            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names=names)
                            rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names=names)

    return archives.select("archive", "index").repartition(max(1, archives.count())).mapInArrow(read, "page long, url string, record_type string, refers_to long, payload binary, payload_bytes long, payload_digest string")


def archive_pages(pages: DataFrame, key: str = "page_id", url: str = "url", body: str = "html", folder: str | None = None) -> DataFrame:
    """Archives all pages, keeps repeated payloads once, and returns the finished archives (``normalise_archives``).

    A null body is an empty payload. Repeated rows give a record each. Without
    pages there are no archives.
    """
    folder = folder or new_output_dir(pages.sparkSession, "archives")
    written = write_archives(pages, f"{folder}/streams", key, url, body)
    return normalise_archives(find_revisits(written), f"{folder}/records")
