"""WARC archives in seekable Zstandard files.

Records are grouped into frames that can be decompressed alone.  A table at the
end of each file lists the frames, in the skippable form that ordinary
Zstandard readers pass over, and the index maps each record to its file, frame
and offset in the frame.  Reading one record decompresses one frame.

Pages with equal payloads are stored once: the page with the smallest id is the
response and the others are revisit records that refer to it.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stardw.llm.storage import new_folder, open_folder, saved, small_batches

FRAME_BYTES = 1 << 20
#: The published seekable format: a skippable frame of (packed, unpacked) sizes, the number of frames, a flag byte and a magic number.
_SKIPPABLE, _SEEKABLE = 0x184D2A5E, 0x8F92EAB1
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_INDEX = pa.schema(
    [("page_id", pa.int64()), ("file", pa.string()), ("frame", pa.int64()), ("frame_offset", pa.int64()), ("record_bytes", pa.int64())]
)
_RECORDS = pa.schema(
    [
        ("page_id", pa.int64()),
        ("payload_bytes", pa.int64()),
        ("payload_digest", pa.string()),
        ("record_type", pa.string()),
        ("refers_to", pa.int64()),
        ("url", pa.string()),
        ("file", pa.string()),
        ("frame", pa.int64()),
        ("frame_offset", pa.int64()),
    ]
)
_INDEX_DDL = "page_id long, file string, frame long, frame_offset long, record_bytes long"
_RECORDS_DDL = (
    "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, url string, file string, frame long, frame_offset long"
)


def _record(row: dict, date: str) -> bytes:
    revisit = row["refers_to"] is not None
    name = "" if row["page_id"] is None else row["page_id"]
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row['payload_bytes']}\r\n\r\n".encode()
    block = http if revisit else http + (row["payload"] or b"")
    head = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:page:{name}>",
        "WARC-Date": date,
        "WARC-Target-URI": None if row["url"] is None else quote(row["url"], safe="!#$%&'()*+,/:;=?@[]~"),
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(row["sha1"])).decode(),
        "WARC-Refers-To": f"<urn:page:{row['refers_to']}>" if revisit else None,
        "WARC-Profile": _PROFILE if revisit else None,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items() if v is not None)
    return b"".join([b"WARC/1.1\r\n", lines.encode(), b"\r\n", block, b"\r\n\r\n"])


def _write_bundle(batches: Iterator[pa.RecordBatch], folder: str, date: str) -> Iterator[pa.RecordBatch]:
    """Write one task's records to a file of its own; yields their index rows."""
    files, base = open_folder(folder)
    files.create_dir(base, recursive=True)
    name, packer = f"{uuid.uuid4().hex}.warc.zst", zstandard.ZstdCompressor(level=3)
    sizes: list[tuple[int, int]] = []
    held: list[bytes] = []
    used = 0
    with files.open_output_stream(f"{base}/{name}", compression=None) as out:

        def close_frame() -> None:
            packed = packer.compress(b"".join(held))
            out.write(packed)
            sizes.append((len(packed), used))
            held.clear()

        for batch in small_batches(batches, 2):
            index = []
            for row in batch.to_pylist():
                record = _record(row, date)
                if held and used + len(record) > FRAME_BYTES:
                    close_frame()
                    used = 0
                index.append((row["page_id"], name, len(sizes), used, len(record)))
                held.append(record)
                used += len(record)
            yield pa.record_batch([pa.array(x, f.type) for x, f in zip(zip(*index, strict=True), _INDEX, strict=True)], schema=_INDEX)
        if held:
            close_frame()
        table = b"".join(struct.pack("<II", *x) for x in sizes) + struct.pack("<IBI", len(sizes), 0, _SEEKABLE)
        out.write(struct.pack("<II", _SKIPPABLE, len(table)) + table)


def write_archives(
    pages: DataFrame,
    folder: str,
    id_column: str = "page_id",
    url_column: str = "url",
    payload_column: str = "html",
    date: str = "1970-01-01T00:00:00Z",
    revisit_from: int = 0,
) -> DataFrame:
    """Write a record per row of ``pages`` below ``folder``; returns the index (page_id, file, frame, frame_offset, record_bytes).

    The payload is the text in UTF-8, empty if null.  Payloads of at least
    ``revisit_from`` bytes are stored once.  Rows that repeat the smallest id
    of their payload are responses too.  Rows without an id are responses
    unless another page has their payload.
    """
    payload = F.coalesce(F.encode(F.col(payload_column), "UTF-8"), F.lit(b""))
    rows = pages.select(F.col(id_column).cast("long").alias("page_id"), F.col(url_column).alias("url"), payload.alias("payload"))
    rows = rows.withColumns({"payload_bytes": F.octet_length("payload").cast("long"), "sha1": F.sha1("payload")})
    sums = rows.where(F.col("payload_bytes") >= revisit_from).groupBy("sha1")
    shared = sums.agg(F.min("page_id").alias("first_id"), F.count("*").alias("n")).where("n > 1 AND first_id IS NOT NULL").drop("n")
    refers = F.when(~F.col("page_id").eqNullSafe(F.col("first_id")), F.col("first_id"))
    placed = rows.join(shared, "sha1", "left").withColumn("refers_to", refers)
    stored = F.when(F.col("refers_to").isNull(), F.col("payload"))
    records = placed.select("page_id", "url", stored.alias("payload"), "payload_bytes", "sha1", "refers_to")
    return saved(records.mapInArrow(lambda batches: _write_bundle(batches, folder, date), _INDEX_DDL), "archive_index")


def frame_sizes(source: pa.NativeFile) -> list[tuple[int, int]]:
    """(packed, unpacked) bytes of each frame, from the table at the end of an archive."""
    source.seek(source.size() - 9)
    n, _, magic = struct.unpack("<IBI", source.read(9))
    if magic != _SEEKABLE:
        raise ValueError("the archive has no seek table")
    source.seek(source.size() - 9 - 8 * n)
    return list(struct.iter_unpack("<II", source.read(8 * n)))


def _unpacked(source: pa.NativeFile, packed: int, unpacked: int) -> bytes:
    """The frame that begins at the file's position."""
    return zstandard.ZstdDecompressor().decompress(source.read(packed), max_output_size=unpacked)


def _parsed(data: bytes, at: int) -> tuple[dict[str, str], bytes, int]:
    """The headers and block of the record at ``at``, and where the next one begins."""
    end = data.index(b"\r\n\r\n", at)
    head = dict(line.split(": ", 1) for line in data[at:end].decode().split("\r\n")[1:])
    size = int(head["Content-Length"])
    return head, data[end + 4 : end + 4 + size], end + 8 + size


def read_record(folder: str, file: str, frame: int, frame_offset: int) -> tuple[dict[str, str], bytes]:
    """The headers and block of one record, by its place in the index."""
    files, base = open_folder(folder)
    with files.open_input_file(f"{base}/{file}") as source:
        sizes = frame_sizes(source)
        source.seek(sum(packed for packed, _ in sizes[:frame]))
        data = _unpacked(source, *sizes[frame])
    return _parsed(data, frame_offset)[:2]


def _number(urn: str | None) -> int | None:
    found = re.fullmatch(r"<urn:page:(-?\d+)>", urn or "")
    return int(found[1]) if found else None


def _read_bundle(folder: str, file: str) -> Iterator[pa.RecordBatch]:
    files, base = open_folder(folder)
    with files.open_input_file(f"{base}/{file}") as source:
        sizes = frame_sizes(source)
        source.seek(0)
        for frame, size in enumerate(sizes):
            data, at, rows = _unpacked(source, *size), 0, []
            while at < len(data):
                head, block, after = _parsed(data, at)
                http, _, payload = block.partition(b"\r\n\r\n")
                response = head["WARC-Type"] == "response"
                if response:
                    length, digest = len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()
                else:
                    length, digest = int(re.search(rb"Content-Length: (\d+)", http)[1]), head["WARC-Payload-Digest"].removeprefix("sha1:")
                refers = _number(head.get("WARC-Refers-To"))
                rows.append((_number(head["WARC-Record-ID"]), length, digest, head["WARC-Type"], refers, head.get("WARC-Target-URI"), file, frame, at))
                at = after
            yield pa.record_batch([pa.array(x, f.type) for x, f in zip(zip(*rows, strict=True), _RECORDS, strict=True)], schema=_RECORDS)


def read_archives(index: DataFrame, folder: str) -> DataFrame:
    """Every record of the indexed archives.

    Columns: page_id, payload_bytes, payload_digest, record_type, refers_to,
    url, file, frame, frame_offset.  Size and digest are those of the full
    payload, also for revisits.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file in batch.column(0).to_pylist():
                yield from _read_bundle(folder, file)

    names = saved(index.select("file").distinct(), "archive_names")
    return names.repartition(max(1, names.count())).mapInArrow(run, _RECORDS_DDL)


def archived(pages: DataFrame) -> DataFrame:
    """Write ``pages`` (page_id, url, html) to archives in a new shared folder and read all records back."""
    folder = new_folder(pages.sparkSession, "archives")
    return read_archives(write_archives(pages, folder), folder)
