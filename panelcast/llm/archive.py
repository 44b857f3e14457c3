"""WARC archives in seekable Zstandard bundles.

Pages become WARC records, grouped into frames that decompress on their own.
Each bundle ends with a seek table of its frames in a skippable frame, so any
Zstandard tool reads it as one stream. An index maps each record to its
bundle, frame and offset inside the frame. A page whose payload equals an
earlier page's is a revisit record that names that page.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.storage import saved, shared_folder
from panelcast.llm.tables import read

#: Uncompressed bytes after which a frame ends, and compressed ones for a bundle.
FRAME_BYTES, BUNDLE_BYTES = 1 << 20, 1 << 28
INDEX = "page_id long, record_id string, bundle string, frame long, offset long, length long"
RECORDS = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"
_RECORDS = pa.schema([
    ("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
])
_INDEX = pa.schema([
    ("page_id", pa.int64()), ("record_id", pa.string()), ("bundle", pa.string()), ("frame", pa.int64()), ("offset", pa.int64()), ("length", pa.int64()),
])
_SKIPPABLE, _SEEKABLE = 0x184D2A5E, 0x8F92EAB1
_PAGE = "urn:x-page:"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, first: int | None, date: str) -> tuple[str, bytes]:
    """A record's id and bytes. ``first`` is the page that a revisit names."""
    name = f"{_PAGE}{page_id}" if page_id is not None else f"urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{url} {_digest(payload)}')}"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    head = ["WARC/1.1", f"WARC-Type: {'response' if first is None else 'revisit'}", f"WARC-Record-ID: <{name}>", f"WARC-Date: {date}"]
    if url is not None:
        head.append("WARC-Target-URI: " + re.sub("[^!-~]", lambda m: "".join(f"%{b:02X}" for b in m[0].encode()), url))
    if first is not None:
        head += [f"WARC-Profile: {_PROFILE}", f"WARC-Refers-To: <{_PAGE}{first}>"]
    block = http if first is not None else http + payload
    head += [f"WARC-Payload-Digest: sha1:{_digest(payload)}", "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return name, "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


class BundleWriter:
    """Writes one bundle; ``places`` has the frame and offset of each record."""

    def __init__(self, folder: str) -> None:
        self.path = f"{folder}/{uuid.uuid4().hex}.warc.zst"
        store, path = fs.FileSystem.from_uri(self.path)
        store.create_dir(path.rpartition("/")[0], recursive=True)
        self.file = store.open_output_stream(path, compression=None)
        self.frames: list[tuple[int, int]] = []
        self.part = bytearray()
        self.size = 0

    def add(self, data: bytes) -> tuple[str, int, int, int]:
        place = self.path, len(self.frames), len(self.part), len(data)
        self.part += data
        if len(self.part) >= FRAME_BYTES:
            self._end_frame()
        return place

    def _end_frame(self) -> None:
        if self.part:
            packed = zstandard.ZstdCompressor().compress(bytes(self.part))
            self.file.write(packed)
            self.frames.append((len(packed), len(self.part)))
            self.size += len(packed)
            self.part = bytearray()

    def close(self) -> None:
        self._end_frame()
        table = b"".join(struct.pack("<II", *frame) for frame in self.frames) + struct.pack("<IBI", len(self.frames), 0, _SEEKABLE)
        self.file.write(struct.pack("<II", _SKIPPABLE, len(table)) + table)
        self.file.close()


class BundleReader:
    """Opens a bundle by its seek table; frames are read one at a time."""

    def __init__(self, address: str) -> None:
        store, path = fs.FileSystem.from_uri(address)
        self.file = store.open_input_file(path)
        end = self.file.size()
        count, _, mark = struct.unpack("<IBI", self.file.read_at(9, end - 9))
        if mark != _SEEKABLE:
            raise ValueError(f"{address} has no seek table")
        sizes = struct.iter_unpack("<II", self.file.read_at(8 * count, end - 9 - 8 * count))
        self.frames, at = [], 0
        for packed, plain in sizes:
            self.frames.append((at, packed, plain))
            at += packed

    def frame(self, k: int) -> bytes:
        at, packed, plain = self.frames[k]
        return zstandard.ZstdDecompressor().decompress(self.file.read_at(packed, at), max_output_size=plain)

    def record(self, frame: int, offset: int, length: int) -> bytes:
        return self.frame(frame)[offset : offset + length]


def parsed(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each record in a frame."""
    at = 0
    while at < len(data):
        end = data.index(b"\r\n\r\n", at)
        lines = data[at:end].decode().split("\r\n")[1:]
        head = dict(line.split(": ", 1) for line in lines)
        at = end + 4 + int(head["Content-Length"])
        yield head, data[end + 4 : at]
        at += 4


def _page(name: str | None) -> int | None:
    inside = (name or "").strip("<>")
    return int(inside[len(_PAGE) :]) if inside.startswith(_PAGE) else None


def write_archive(pages: DataFrame, folder: str, date: str, least_bytes: int = 0) -> DataFrame:
    """Write the pages' records below ``folder`` and return their index.

    A null html counts as empty. Among pages with equal payloads of at least
    ``least_bytes`` bytes, the one with the smallest page_id is stored and the
    others revisit it; pages without an id are always stored. The index is a
    saved table: bundles that it doesn't name come from failed attempts.
    """
    html = F.coalesce("html", F.lit("")).cast("binary")
    pages = pages.select("page_id", "url", html.alias("payload")).withColumn("digest", F.sha1("payload"))
    copies = pages.filter(F.octet_length("payload") >= least_bytes).groupBy("digest")
    firsts = copies.agg(F.min("page_id").alias("first"), F.count("*").alias("n")).filter("n > 1").select("digest", "first")
    rows = pages.join(firsts, "digest", "left").select("page_id", "url", "payload", F.when(F.col("page_id") != F.col("first"), F.col("first")).alias("first"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer = None
        for batch in batches:
            places = []
            for row in batch.to_pylist():
                writer = writer or BundleWriter(folder)
                name, data = record(row["page_id"], row["url"], row["payload"], row["first"], date)
                places.append((row["page_id"], name, *writer.add(data)))
                if writer.size >= BUNDLE_BYTES:
                    writer.close()
                    writer = None
            if places:
                names = ["page_id", "record_id", "bundle", "frame", "offset", "length"]
                yield pa.RecordBatch.from_pylist([dict(zip(names, place, strict=True)) for place in places], schema=_INDEX)
        if writer:
            writer.close()

    return saved(rows.mapInArrow(write, INDEX), "archive-index")


def read_archive(index: DataFrame) -> DataFrame:
    """Every record of the indexed bundles, with its payload's size and digest.

    Digests of stored payloads are computed anew from what was read.
    """
    bundles = index.select("bundle").distinct()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch["bundle"].to_pylist():
                reader = BundleReader(path)
                for k in range(len(reader.frames)):
                    rows = []
                    for head, block in parsed(reader.frame(k)):
                        http, _, payload = block.partition(b"\r\n\r\n")
                        stored = head["WARC-Type"] == "response"
                        rows.append({
                            "page_id": _page(head["WARC-Record-ID"]),
                            "payload_bytes": len(payload) if stored else int(re.search(rb"Content-Length: (\d+)", http)[1]),
                            "payload_digest": _digest(payload) if stored else head["WARC-Payload-Digest"].removeprefix("sha1:"),
                            "record_type": head["WARC-Type"],
                            "refers_to": _page(head.get("WARC-Refers-To")),
                        })
                    yield pa.RecordBatch.from_pylist(rows, schema=_RECORDS)

    # The paths are few bytes but much work, so they are dealt out one by one.
    return bundles.repartition(max(1, bundles.count())).mapInArrow(scan, RECORDS)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive the folder's pages and list what the archives hold."""
    index = write_archive(read(spark, folder, "pages"), shared_folder(spark, "archive"), "2025-01-01T00:00:00Z")
    return read_archive(index)
