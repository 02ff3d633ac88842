"""Web archives: WARC 1.1 records of pages in Zstandard files, written and read by all executors.

An archive is a ``.warc.zst`` file. It may start with a skippable frame that holds a dictionary, and then has one
compressed frame per record, so a record can be read alone and a damaged one does not touch those before it. A page whose
payload another record holds already becomes a ``revisit`` record that names it and carries no payload.

Tasks write their files straight to the folder, under names of their own. Which files count is told by a manifest, a table that Spark
commits once all tasks are done: what a lost or repeated task left behind is not in it and is never read. The folder
must be one that ``pyarrow.fs`` can open on every executor.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, functions as F

from featurewright.workspace import run_folder, write_table

#: Shorter payloads are stored each time; naming another record would take as much room.
LEAST_REVISIT = 100
#: A task starts a new archive beyond this size.
ARCHIVE_BYTES = 1_000_000_000
#: The dictionary, and the sample of pages it is made from: about so many pages, picked by a hash of their ids, and bytes of each.
DICTIONARY_BYTES, SAMPLE_PAGES, SAMPLE_BYTES = 65_536, 400, 16_384

DICTIONARY_FRAME = 0x184D2A5D.to_bytes(4, "little")
ZSTD_FRAME = 0xFD2FB528.to_bytes(4, "little")
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PAGE = "urn:page:"
#: Read from a file at once, and handed to the decoder at once: what it gives back after a frame is never more.
CHUNK, SLICE = 1 << 20, 1 << 13

MANIFEST = "archive string, records long, bytes long"
RECORD = ("archive string, record_id string, record_type string, target_uri string, refers_to string, "
          "payload_bytes long, payload_digest string, payload binary, problem string")


def record(page_id: str | None, url: str | None, payload: bytes, digest: str, first: str | None, date: str) -> bytes:
    """One WARC record; ``first`` is the page that holds the same payload, if this one revisits it."""
    own = f"<{PAGE}{quote(page_id or '')}>"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if first is not None else http + payload
    head = {"WARC-Type": "response" if first is None else "revisit", "WARC-Record-ID": own, "WARC-Date": date,
            "WARC-Target-URI": quote(url, safe="!#$%&'()*+,/:;=?@[]~") if url else own[1:-1],
            "WARC-Payload-Digest": f"sha256:{digest}"}
    if first is not None:
        head |= {"WARC-Profile": REVISIT, "WARC-Refers-To": f"<{PAGE}{quote(first)}>"}
    head |= {"Content-Type": "application/http;msgtype=response", "Content-Length": str(len(block))}
    return ("WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in head.items()) + "\r\n").encode() + block + b"\r\n\r\n"


def _fields(head: bytes) -> dict[str, str]:
    """Header lines by lower-case name."""
    pairs = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n"))
    return {name.strip().lower(): value.strip() for name, colon, value in pairs if colon}


def parse_record(data: bytes) -> dict:
    """The columns of :data:`RECORD` for one record, or a ``ValueError`` that says what is wrong with it."""
    head, blank, rest = data.partition(b"\r\n\r\n")
    version, _, lines = head.partition(b"\r\n")
    if not blank or version not in (b"WARC/1.0", b"WARC/1.1"):
        raise ValueError("no WARC header")
    fields = _fields(lines)
    if absent := [x for x in ("warc-type", "warc-record-id", "warc-date", "content-length") if not fields.get(x)]:
        raise ValueError(f"no {' or '.join(absent)}")
    length = fields["content-length"]
    if not length.isdecimal() or len(rest) != int(length) + 4 or rest[-4:] != b"\r\n\r\n":
        raise ValueError(f"content-length is {length}, the record holds {len(rest) - 4} bytes")
    block = rest[:-4]
    found = {"record_id": fields["warc-record-id"].strip("<>"), "record_type": fields["warc-type"],
             "target_uri": fields.get("warc-target-uri"), "refers_to": fields.get("warc-refers-to", "").strip("<>") or None,
             "payload_digest": fields.get("warc-payload-digest", "").removeprefix("sha256:") or None}
    if not fields.get("content-type", "").startswith("application/http"):
        return found | {"payload": block, "payload_bytes": len(block)}
    head, _, payload = block.partition(b"\r\n\r\n")
    length = _fields(head).get("content-length", str(len(payload)))
    if found["record_type"] == "revisit":
        return found | {"payload": None, "payload_bytes": int(length)}
    if length != str(len(payload)):
        raise ValueError(f"the page's length is given as {length}, the record holds {len(payload)} bytes")
    if found["payload_digest"] and found["payload_digest"] != hashlib.sha256(payload).hexdigest():
        raise ValueError("the payload does not match its digest")
    return found | {"payload": payload, "payload_bytes": len(payload)}


def read_frames(source) -> Iterator[bytes]:
    """The records of an open archive, one for each frame behind the dictionary."""
    start, dictionary = source.read(8), None
    if start[:4] == DICTIONARY_FRAME:
        content = source.read(int.from_bytes(start[4:], "little"))
        if content[:4] == ZSTD_FRAME:
            content = zstandard.ZstdDecompressor().decompressobj().decompress(content)
        dictionary, start = zstandard.ZstdCompressionDict(content), b""
    decoder, held, at = zstandard.ZstdDecompressor(dict_data=dictionary), memoryview(start), 0
    while True:
        frame, parts = None, []
        while frame is None or not frame.eof:
            if at == len(held):
                held, at = memoryview(source.read(CHUNK)), 0
                if not held and frame is None:
                    return
                if not held:
                    raise ValueError("the archive ends inside a record")
            frame = frame or decoder.decompressobj()
            piece = held[at:at + SLICE]
            parts.append(frame.decompress(piece))
            at += len(piece) - len(frame.unused_data)
        yield b"".join(parts)


class ArchiveWriter:
    """One archive in a folder, with a name that no other task takes."""

    def __init__(self, folder: str, dictionary: bytes | None):
        self.path, self.records, self.size = f"{folder}/{uuid.uuid4().hex}.warc.zst", 0, 0
        store, path = FileSystem.from_uri(self.path)
        store.create_dir(path.rpartition("/")[0], recursive=True)
        self.file, trained = store.open_output_stream(path), None
        if dictionary:
            content = zstandard.ZstdCompressor(level=19).compress(dictionary)
            self._write(DICTIONARY_FRAME + len(content).to_bytes(4, "little") + content)
            trained = zstandard.ZstdCompressionDict(dictionary)
            trained.precompute_compress(level=3)
        self.encoder = zstandard.ZstdCompressor(level=3, dict_data=trained, write_checksum=True)

    def _write(self, data: bytes) -> None:
        self.file.write(data)
        self.size += len(data)

    def add(self, data: bytes) -> None:
        self._write(self.encoder.compress(data))
        self.records += 1

    def close(self) -> pa.RecordBatch:
        self.file.close()
        return pa.RecordBatch.from_pydict({"archive": [self.path], "records": [self.records], "bytes": [self.size]})


def train_dictionary(rows: DataFrame) -> bytes | None:
    """A dictionary from a sample of the payloads; none if there are too few of them. It changes sizes, never contents."""
    nth = max(1, rows.count() // SAMPLE_PAGES)
    sample = rows.where(F.pmod(F.xxhash64("page_id"), F.lit(nth)) == 0).select(F.substring("payload", 1, SAMPLE_BYTES)).limit(2 * SAMPLE_PAGES)
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, [bytes(r[0]) for r in sample.collect() if r[0]]).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return None


def _revisits(rows: DataFrame, least: int) -> DataFrame:
    """``page_id``, ``digest`` and ``first`` of the pages whose payload belongs to a smaller ``page_id``; the payloads stay where they are."""
    spark = rows.sparkSession
    long = write_table(rows.where(F.col("bytes") >= least).select("page_id", "digest"), run_folder(spark, "payload_digests"))
    groups = long.groupBy("digest").agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    # As a table of its own the groups don't tie the join to their shuffle, so Spark can split a large group.
    groups = write_table(groups, run_folder(spark, "payload_groups"))
    return long.join(groups, "digest").where("page_id <> first").distinct()


def write_archives(pages: DataFrame, folder: str, least: int = LEAST_REVISIT) -> DataFrame:
    """Write a record for every row of ``pages`` to new archives in ``folder``; return their manifest.

    ``pages`` has ``page_id``, ``url`` and ``html``; other columns are ignored. Null and empty pages have an empty payload, very
    long ones are written whole. Of equal payloads of at least ``least`` bytes the one with the smallest ``page_id`` is stored and the others
    revisit it; rows that repeat that ``page_id`` and its payload are stored each, and so are pages with a null ``page_id``. A page without
    ``url`` is its own target. Characters that an address must not have are percent-encoded. An empty table gives an empty manifest.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    rows = pages.select("page_id", "url", payload.alias("payload")).select(
        "*", F.sha2("payload", 256).alias("digest"), F.octet_length("payload").alias("bytes"))
    dictionary = train_dictionary(rows)
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        archive = None
        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                archive = archive or ArchiveWriter(f"{folder}/archives", dictionary)
                archive.add(record(*row, date))
                if archive.size >= ARCHIVE_BYTES:
                    yield archive.close()
                    archive = None
        if archive:
            yield archive.close()

    # Joined by page, so that copies of one payload do not meet in a task.
    joined = rows.join(_revisits(rows, least), ["page_id", "digest"], "left").select(
        F.col("page_id").cast("string"), "url", "payload", "digest", F.col("first").cast("string"))
    return write_table(joined.mapInArrow(write, MANIFEST), f"{folder}/manifest")


def read_archives(manifest: DataFrame, payloads: bool = True) -> DataFrame:
    """Every record of the archives that a manifest names (column ``archive``), with the columns of :data:`RECORD`.

    A record with a wrong header, length or digest comes with its ``problem`` and without other values; where an archive cannot
    be decoded further, its last row says so. ``problem`` is null for good records. ``payloads`` leaves the payloads out if false.
    Revisits have the length and digest of the payload that they stand for.
    """
    def parsed(archive: str) -> Iterator[dict]:
        store, path = FileSystem.from_uri(archive)
        with store.open_input_stream(path) as source:
            try:
                for data in read_frames(source):
                    try:
                        found = parse_record(data)
                    except ValueError as e:
                        found = {"problem": str(e)}
                    yield found | {"archive": archive} | ({} if payloads else {"payload": None})
            except (zstandard.ZstdError, ValueError) as e:
                yield {"archive": archive, "problem": str(e)}

    names = [x.split()[0] for x in RECORD.split(", ")]
    kinds = {"payload_bytes": pa.int64(), "payload": pa.binary()}
    schema = pa.schema([(name, kinds.get(name, pa.string())) for name in names])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for archive in batch["archive"].to_pylist():
                for found in parsed(archive):
                    held.append(found)
                    size += 200 + len(found.get("payload") or b"")
                    if size >= 4_000_000:
                        yield pa.RecordBatch.from_pylist(held, schema)
                        held, size = [], 0
        yield pa.RecordBatch.from_pylist(held, schema)

    # One archive is read by one task.
    tasks = max(1, manifest.count())
    return manifest.select("archive").repartitionByRange(tasks, "archive").mapInArrow(read, RECORD)


def page_of(record_id: Column, kind: str) -> Column:
    """The ``page_id`` in a record id written by :func:`write_archives`."""
    return F.url_decode(F.replace(F.nullif(record_id, F.lit(PAGE)), F.lit(PAGE))).cast(kind)


def archive_pages(pages: DataFrame) -> DataFrame:
    """Write the pages to archives in a new folder and read them back: ``page_id``, ``payload_bytes``, ``payload_digest``,
    ``record_type``, ``refers_to`` (a ``page_id``) and ``problem`` for every record."""
    kind = pages.schema["page_id"].dataType.simpleString()
    manifest = write_archives(pages, run_folder(pages.sparkSession, "web_archives"))
    return read_archives(manifest, payloads=False).select(
        page_of(F.col("record_id"), kind).alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        page_of(F.col("refers_to"), kind).alias("refers_to"), "problem")
