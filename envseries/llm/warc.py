"""Web archives: pages written as sorted, compressed WARC files, and read back.

Every record is a gzip member of its own.  A page whose payload an earlier one has is a ``revisit``
without payload.  Files are written under temporary names; a manifest then lists those of the tasks
that count, and only they get their final names, so lost or repeated tasks leave no trace in it.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from envseries.llm.tables import in_arrow, stored
from envseries.operators.ranking import global_rank
from envseries.session import new_work_dir, read_table

#: Neighbouring pages of one range go to one series of files.
RANGE_PAGES = 5_000
#: A file ends with the record that takes it over this size.
FILE_BYTES = 64 << 20
#: Pages at least this long are stored once and revisited.
LEAST_SHARED_BYTES = 0
LEVEL = 4
DATE = "2000-01-01T00:00:00Z"

MANIFEST = "part long, number long, temporary string, path string, records long, bytes long, sha1 string"


def _store(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder, and the folder's path in it."""
    if folder.startswith("file:"):
        folder = "/" + folder[5:].lstrip("/")
    return (fs.LocalFileSystem(), folder) if folder.startswith("/") else fs.FileSystem.from_uri(folder)


def _base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode()


def _record(kind: str, page: int | None, url: str | None, digest: bytes, length: int, payload: bytes = b"", refers_to: int | None = None) -> bytes:
    """One compressed record; the same input gives the same bytes."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {length}\r\n\r\n".encode()
    block, target = http + payload, "".join((url or "").split()) or f"page:{page}"
    fields = [
        ("WARC-Type", kind), ("WARC-Record-ID", f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{page} {target} {digest.hex()}')}>"),
        ("WARC-Date", DATE), ("WARC-Target-URI", target), ("WARC-Payload-Digest", f"sha1:{_base32(digest)}"),
        ("WARC-Block-Digest", f"sha1:{_base32(hashlib.sha1(block).digest())}"), ("Content-Type", "application/http; msgtype=response"),
        ("Page-ID", "" if page is None else page), ("Content-Length", len(block)),
    ]
    if kind == "revisit":
        fields[1:1] = [("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"), ("Refers-To-Page-ID", "" if refers_to is None else refers_to)]
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields) + "\r\n"
    return gzip.compress(head.encode() + block + b"\r\n\r\n", LEVEL, mtime=0)


def _range_starts(pages: DataFrame, range_pages: int) -> np.ndarray:
    """The id at which each range of pages starts; there is one for every ``range_pages`` pages."""
    ranked = global_rank(pages.select("page_id").where("page_id is not null"), [F.col("page_id")])
    rows = ranked.where((F.col("rnk") - 1) % range_pages == 0).select("page_id").distinct().collect()
    return np.sort(np.array([r[0] for r in rows], np.int64))


def _records(pages: DataFrame, starts: np.ndarray) -> DataFrame:
    """Each page as a finished response record, with its range; notes on revisits get their range only."""
    schema = pa.schema([("part", pa.int64()), ("page_id", pa.int64()), ("digest", pa.binary()), ("refers_to", pa.int64()), ("note", pa.bool_()),
                        ("length", pa.int64()), ("url", pa.string()), ("record", pa.binary())])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                rows = []
                for page, url, html, digest, refers_to in zip(*(c.to_pylist() for c in batch.slice(at, 256).columns)):
                    part = 0 if page is None else int(np.searchsorted(starts, page, "right"))
                    if digest is not None:
                        rows.append((part, page, digest, refers_to, True, 0, None, None))
                        continue
                    payload = (html or "").encode()
                    digest = hashlib.sha1(payload).digest()
                    rows.append((part, page, digest, None, False, len(payload), url, _record("response", page, url, digest, len(payload), payload)))
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    return pages.transform(in_arrow, run, "part long, page_id long, digest binary, refers_to long, note boolean, length long, url string, record binary")


def _write(folder: str, file_bytes: int):
    """Write the sorted records of each range; return a manifest row for every file."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _store(folder)
        attempt, part, number, out, revisit, before = uuid.uuid4().hex, None, 0, None, None, None
        done: list[tuple] = []

        def close() -> None:
            nonlocal out
            if out:
                out.close()
                done.append((part, number, temporary, f"{folder}/pages-{part:06d}-{number:05d}.warc.gz", records, size, sha1.hexdigest()))
                out = None

        for batch in batches:
            for row in (r for at in range(0, batch.num_rows, 256) for r in batch.slice(at, 256).to_pylist()):
                if row["note"]:
                    revisit = row
                    continue
                if row["part"] != part:
                    close()
                    part, number = row["part"], 0
                same = (row["page_id"], row["digest"])
                record = row["record"]
                if row["length"] >= LEAST_SHARED_BYTES:
                    if revisit and (revisit["page_id"], revisit["digest"]) == same:
                        record = _record("revisit", row["page_id"], row["url"], row["digest"], row["length"], refers_to=revisit["refers_to"])
                    elif before == same:  # a repeated row
                        record = _record("revisit", row["page_id"], row["url"], row["digest"], row["length"], refers_to=row["page_id"])
                before = same
                if not out:
                    temporary = f"{root}/unfinished/{attempt}-{part:06d}-{number:05d}"
                    store.create_dir(f"{root}/unfinished", recursive=True)
                    out, records, size, sha1 = store.open_output_stream(temporary, compression=None), 0, 0, hashlib.sha1()
                out.write(record)
                sha1.update(record)
                records, size = records + 1, size + len(record)
                if size >= file_bytes:
                    close()
                    number += 1
        close()
        if done:
            names = [c.split()[0] for c in MANIFEST.split(", ")]
            yield pa.RecordBatch.from_pylist([dict(zip(names, d)) for d in done])

    return run


def _publish():
    """Give the manifest's files their final names; one that has its name already is left alone."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                store, path = _store(row["path"])
                if store.get_file_info(row["temporary"]).type == fs.FileType.File:
                    store.move(row["temporary"], path)
                if store.get_file_info(path).size != row["bytes"]:
                    raise OSError(f"{row['path']} is not as its manifest says")
            yield batch

    return run


def write_archives(pages: DataFrame, folder: str, range_pages: int = RANGE_PAGES, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Archive ``pages`` (``page_id``, ``url``, ``html``) in a new ``folder`` and return its manifest.

    Records are sorted by page id.  Of pages with equal payloads the one with the smallest id is the
    response.  A null ``html`` is an empty payload; a page without an id comes first and is the
    response only if no page with an id has its payload.
    """
    pages = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"))
    digests = stored(pages.select("page_id", F.unhex(F.sha1(F.coalesce("html", F.lit("")).cast("binary"))).alias("digest")), "digests")
    shared = digests.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1 and refers_to is not null")
    notes = digests.join(shared, "digest").where("page_id is null or page_id != refers_to").select("page_id", "digest", "refers_to").distinct()
    starts = _range_starts(digests, range_pages)
    records = _records(pages.withColumns({"digest": F.lit(None).cast("binary"), "refers_to": F.lit(None).cast("long")}).unionByName(notes, True), starts)
    # A note on a page sorts just before it, so the writer needs no join with the payloads.
    ordered = records.repartitionById(len(starts) + 1, F.col("part").cast("int")).sortWithinPartitions("part", "page_id", "digest", F.col("note").desc())
    written = stored(ordered.transform(in_arrow, _write(folder, file_bytes), MANIFEST), "written")
    files = max(1, written.count())
    published = written.repartition(files).transform(in_arrow, _publish(), MANIFEST)
    published.write.parquet(f"{folder}/manifest")
    return pages.sparkSession.read.schema(MANIFEST).parquet(f"{folder}/manifest")


def _members(source) -> Iterator[bytes]:
    """The contents of each gzip member of a stream, one at a time."""
    data = source.read(1 << 20)
    while data:
        member, parts = zlib.decompressobj(31), []
        while data and not member.eof:
            parts.append(member.decompress(data))
            data = member.unused_data if member.eof else source.read(1 << 20)
        if not member.eof:
            raise EOFError("an archive ends within a record")
        data = data or source.read(1 << 20)
        yield b"".join(parts)


def _parse(record: bytes) -> dict:
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    length = int(http.decode().rpartition("Content-Length: ")[2])
    digest, kind = fields["WARC-Payload-Digest"].removeprefix("sha1:"), fields["WARC-Type"]
    if kind == "response" and (len(payload), _base32(hashlib.sha1(payload).digest())) != (length, digest):
        raise ValueError(f"the payload of page {fields['Page-ID']} is not as its record says")
    number = {k: int(v) if (v := fields.get(k)) else None for k in ("Page-ID", "Refers-To-Page-ID")}
    return {"page_id": number["Page-ID"], "payload_bytes": length, "payload_digest": digest, "record_type": kind,
            "refers_to": number["Refers-To-Page-ID"], "url": fields["WARC-Target-URI"], "payload": payload if kind == "response" else None}


RECORD = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, url string, payload binary"


def read_archives(manifest: DataFrame, payloads: bool = True) -> DataFrame:
    """The records of all files of a manifest, each checked against its digest.

    Without ``payloads`` the column ``payload`` is null; a revisit has none either way.
    """
    schema = pa.schema([("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("record_type", pa.string()),
                        ("refers_to", pa.int64()), ("url", pa.string()), ("payload", pa.binary())])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (p for batch in batches for p in batch.column(0).to_pylist()):
            store, own = _store(path)
            with store.open_input_stream(own, compression=None) as source:
                rows, size = [], 0
                for record in _members(source):
                    rows.append(_parse(record) | ({} if payloads else {"payload": None}))
                    size += len(record) if payloads else 100
                    if size > 4 << 20:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema)

    return manifest.select("path").repartition(max(1, manifest.count())).transform(in_arrow, run, RECORD)


def archive_pages(spark: SparkSession, base: str) -> DataFrame:
    """Archive the table ``pages`` in the work folder, and read every record back."""
    manifest = write_archives(read_table(spark, base, "pages"), new_work_dir(spark, "archives"))
    return read_archives(manifest, payloads=False).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
