"""Web archives (WARC): a writer with one gzip member per record, and a salvage reader.

The writer hands finished members to Spark's text writer, so archives go
wherever Spark can write and a lost task leaves no half-written file behind.
The reader checks every member and record; where a check fails it searches for
the next valid member or version line, goes on from there and reports the bytes
in between as a quarantined gap. It does so within members of several records too.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType

from loanlens.llm.storage import stored

VERSION = b"WARC/1.1\r\n"
VERSION_LINE = re.compile(rb"WARC/1\.[01]\r?\n")
MEMBER = b"\x1f\x8b\x08"
LAST_BYTE = "\0"
READ_AHEAD = 16  # less than the shortest record has
CHECKSUM = 8  # bytes at the end of a member; with fewer before the next one, it is cut off
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORDS = ("file string, start bigint, stop bigint, problem string, headers map<string,string>, "
           "payload binary")


def digest(payload: bytes) -> str:
    """Base32 SHA-1, as WARC digests are written."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


@F.arrow_udf(StringType())
def payload_digest(payloads: pa.Array) -> pa.Array:
    return pa.array([digest(payload.as_py() or b"") for payload in payloads], pa.string())


def record(headers: list[tuple[str, str | None]], payload: bytes) -> bytes:
    """An uncompressed record; headers without a value are left out."""
    lines = "".join(f"{name}: {' '.join(str(value).split())}\r\n" for name, value in headers if value is not None)
    return VERSION + lines.encode() + b"Content-Length: %d\r\n\r\n" % len(payload) + payload + b"\r\n\r\n"


def compress(data: bytes) -> bytes:
    """A gzip member without time stamp, so that equal records give equal bytes."""
    packer = zlib.compressobj(1, zlib.DEFLATED, 31)
    return packer.compress(data) + packer.flush()


def write_archives(records: DataFrame, path: str, headers: dict[str, Column], payload: str) -> None:
    """Write a record per row to gzip-compressed archives in the new folder ``path``.

    ``headers`` maps header names to string columns (NULL: not written), in
    the order in which they are written; without a ``WARC-Date`` the time of
    writing is used. A NULL payload is written as empty.
    """
    now = F.to_utc_timestamp(F.current_timestamp(), F.current_timezone())
    headers = {"WARC-Date": F.date_format(now, "yyyy-MM-dd'T'HH:mm:ss'Z'"), **headers}
    names = list(headers)

    @F.arrow_udf(BinaryType())
    def member(payloads: pa.Array, *values: pa.Array) -> pa.Array:
        members = []
        for body, *row in zip(payloads, *values):
            data = compress(record([(name, value.as_py()) for name, value in zip(names, row)], body.as_py() or b""))
            # The text writer ends each value with a zero byte. The last byte of a member is
            # zero too unless the record has 16 MB; readers skip a zero byte between members.
            members.append(data[:-1] if data.endswith(b"\0") else data)
        return pa.array(members, pa.binary())

    members = records.select(member(F.col(payload), *headers.values()).cast("string"))
    members.write.option("lineSep", LAST_BYTE).text(path)


def _parse(data: bytes, at: int) -> tuple[dict[str, str], bytes, int]:
    """Headers, payload and end of the record at ``at``; ValueError if it is damaged."""
    version = VERSION_LINE.match(data, at)
    if not version:
        raise ValueError("no version line")
    end = data.find(b"\r\n\r\n", version.end() - 2)
    if end < 0:
        raise ValueError("headers without an end")
    headers = {}
    for line in data[version.end():end].decode("utf-8", "replace").split("\r\n"):
        name, colon, value = line.partition(":")
        if not colon:
            raise ValueError("damaged header")
        headers[name.strip().lower()] = value.strip()
    length = headers.get("content-length", "")
    start = end + 4
    if not length.isdecimal() or start + int(length) > len(data):
        raise ValueError("wrong length")
    stop = start + int(length)
    payload = data[start:stop]
    if data[stop:stop + 4] != b"\r\n\r\n":
        raise ValueError("no end of record")
    stated = headers.get("warc-payload-digest", "").removeprefix("sha1:")
    if stated and headers.get("warc-type") != "revisit" and stated != digest(payload):
        raise ValueError("wrong digest")
    return headers, payload, stop + 4


def _before_damage(unpacker, chunk: memoryview) -> list[bytes]:
    """All that can be unpacked of a chunk that has an error."""
    parts, size = [], len(chunk)
    while size := min(size, len(chunk)):
        trial = unpacker.copy()
        try:
            parts.append(trial.decompress(chunk[:size]))
        except zlib.error:
            size //= 2
            continue
        unpacker, chunk = trial, chunk[size:]
    return parts


def _unpack(data: bytes, at: int) -> tuple[bytes, int, Exception | None]:
    """The content and end of the gzip member at ``at``; if it is damaged, what comes before that, and the error."""
    unpacker = zlib.decompressobj(31)
    view, parts = memoryview(data), []
    while not unpacker.eof:
        if at >= len(data):
            return b"".join(parts), at, ValueError("member without an end")
        chunk, before = view[at:at + 65536], unpacker.copy()
        try:
            parts.append(unpacker.decompress(chunk))
        except zlib.error as error:
            return b"".join(parts + _before_damage(before, chunk)), at, error
        at += len(chunk) - len(unpacker.unused_data)
    return b"".join(parts), at, None


def _places(data: bytes, at: int, offsets: list[int]) -> dict[int, int]:
    """Where the archive stores the given bytes (in order) of the content of the member at ``at``."""
    unpacker, view, chunk, done, places = zlib.decompressobj(31), memoryview(data), b"", 0, {}
    for offset in offsets:
        while done < offset - 1:  # with the last byte, unpacking would go on to damage that follows
            if not chunk:
                chunk = view[at:at + 65536]
                at += len(chunk)
            try:
                part = unpacker.decompress(chunk, offset - 1 - done)
            except zlib.error:
                break  # the damage follows at once
            if not part and not chunk:
                break
            done, chunk = done + len(part), unpacker.unconsumed_tail
        places[offset] = at - len(chunk)
    return places


def _next_start(data: bytes, at: int) -> int:
    following = VERSION_LINE.search(data, at)
    starts = [data.find(MEMBER, at), following.start() if following else -1]
    return min((start for start in starts if start >= 0), default=len(data))


def salvage(data: bytes) -> Iterator[tuple[int, int, str | None, dict[str, str] | None, bytes | None]]:
    """Start, end, problem, headers and payload of every record and gap of an archive, in order.

    A record has no problem; a gap has neither headers nor payload. Offsets
    count bytes of the archive as stored; records of one member share its
    place. The archive may mix compressed members and plain records. The
    content of a member is searched like an archive, also what comes before
    the damage if the member is damaged. If only its checksum is wrong and all
    its records look right, any of them may be damaged: they are returned with
    the problem.
    """
    at, gap, problem = 0, None, None
    while at < len(data):
        if data[at] == 0 and gap is None:
            at += 1  # padding between members
            continue
        error, content = None, b""
        if data.startswith(MEMBER, at):
            content, stop, error = _unpack(data, at)
            found = list(salvage(content))
        else:
            try:
                headers, payload, stop = _parse(data, at)
                found = [(at, stop, None, headers, payload)]
            except ValueError as wrong:
                error, found = wrong, []
        while error and found and found[-1][3] is None:
            found.pop()  # the gap goes on to the next member
        if error and not found:
            if gap is None:
                gap, problem = at, str(error)
            at = _next_start(data, at + 1)
            continue
        if gap is not None:
            yield gap, at, problem, None, None
            gap = None
        doubt, following = None, stop
        gaps = [row for row in found if row[3] is None]
        places = _places(data, at, sorted({place for row in gaps for place in row[:2]} | (
            {found[-1][1]} if error else set()))) if gaps or error else {}
        if error:
            end = found[-1][1]
            stop = places[end]
            # Unpacking reads a few bytes ahead, where the next member may start.
            following = _next_start(data, max(at + 1, stop - READ_AHEAD))
            if end < len(content) or isinstance(error, ValueError) or following < stop + CHECKSUM:
                gap, problem = min(stop, following), str(error)
            elif not gaps:
                doubt = str(error)
        for first, last, wrong, headers, payload in found:
            if headers is None:
                yield places[first], places[last], wrong, None, None
            else:
                yield at, stop, wrong or doubt, headers, payload
        at = following
    if gap is not None:
        yield gap, len(data), problem, None, None


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """All records and gaps of the archives in a folder.

    One row each, with ``file``, ``start`` and ``stop`` (bytes in the file). A
    record has ``headers`` (names in lower case) and ``payload``; a gap has a
    ``problem`` instead, and a record that may be damaged has all three. A task holds one archive at a time, so archives
    should have the usual size of up to a gigabyte. Empty files give no rows.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("file", pa.string()), ("start", pa.int64()), ("stop", pa.int64()),
                            ("problem", pa.string()), ("headers", pa.map_(pa.string(), pa.string())),
                            ("payload", pa.binary())])
        for batch in batches:
            for file, content in zip(batch["path"], batch["content"]):
                rows, size = [], 0
                for start, stop, problem, headers, payload in salvage(content.as_py()):
                    rows.append({"file": file.as_py(), "start": start, "stop": stop, "problem": problem,
                                 "headers": None if headers is None else list(headers.items()), "payload": payload})
                    size += len(payload or b"")
                    if size > 16_000_000:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema)

    files = spark.read.format("binaryFile").load(path).where("length > 0").select("path", "content")
    return files.mapInArrow(read, RECORDS)


def mark_revisits(records: DataFrame, key: str, payload: str, min_bytes: int = 0) -> DataFrame:
    """Say which records repeat the payload of another.

    Adds ``payload_bytes``, ``payload_digest`` and ``refers_to``: of records
    with equal payloads of at least ``min_bytes`` bytes, those with the
    smallest key stand for themselves (NULL) and the others refer to that key.
    Rows that repeat the smallest key are kept as full records, and so are
    rows without a key. Earlier columns named as the results, ``_digest``,
    ``_bytes``, ``_first`` or ``_many`` are dropped.
    """
    described = records.drop("refers_to", "_digest", "_bytes", "_first", "_many").withColumns({
        "payload_bytes": F.coalesce(F.octet_length(payload), F.lit(0)).cast("long"),
        "payload_digest": payload_digest(payload)})
    firsts = (described.where(F.col("payload_bytes") >= min_bytes)
              .groupBy(F.col("payload_digest").alias("_digest"), F.col("payload_bytes").alias("_bytes"))
              .agg(F.min(key).alias("_first"), F.count("*").alias("_many")).where("_many > 1"))
    # Stored, so that Spark knows its size and need not move the payloads if it is small.
    firsts = stored(firsts, "first_payloads")
    same = (F.col("payload_digest") == F.col("_digest")) & (F.col("payload_bytes") == F.col("_bytes"))
    return (described.join(firsts, same, "left")
            .withColumn("refers_to", F.when(F.col(key) > F.col("_first"), F.col("_first")))
            .drop("_digest", "_bytes", "_first", "_many"))
