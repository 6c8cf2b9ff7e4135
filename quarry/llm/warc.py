"""WARC archives in Zstandard: one frame per record, with a shared dictionary.

An archive begins with a skippable frame that holds the dictionary of all its
frames.  Records are written and committed by Spark's own file writer, which
reaches any storage that Spark does: between two rows it puts an empty
skippable frame, which readers of Zstandard ignore.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from itertools import chain, islice

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DICTIONARY_FRAME = b"\x5d\x2a\x4d\x18"
EMPTY_FRAME = b"\x50\x2a\x4d\x18\x00\x00\x00\x00"
SKIPPABLE = {bytes([0x50 + i]) + b"\x2a\x4d\x18" for i in range(16)}
FRAME = b"\x28\xb5\x2f\xfd"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# The largest window a frame may ask for, and so the reader's memory.
WINDOW_LIMIT = 1 << 27


def mark_revisits(pages: DataFrame, least_bytes: int = 1000) -> DataFrame:
    """Add sha1 (hex), size and refers_to to ``pages`` (id bigint, payload binary).

    Of the rows with equal payloads of at least ``least_bytes`` bytes the one of
    the largest id keeps its payload; the others refer to it.  Null payloads
    count as empty, and rows without an id never refer or are referred to.
    """
    payload = F.coalesce("payload", F.lit("").cast("binary"))
    pages = pages.withColumn("payload", payload).withColumn("sha1", F.sha1("payload")).withColumn("size", F.octet_length("payload").cast("bigint"))
    # Only digests met twice go into the join.
    kept = pages.where(F.col("size") >= least_bytes).groupBy("sha1").agg(F.max("id").alias("kept"), F.count("id").alias("n"))
    pages = pages.join(kept.where("n > 1").drop("n"), "sha1", "left")
    return pages.withColumn("refers_to", F.when(F.col("kept") != F.col("id"), F.col("kept"))).drop("kept")


def record(row: dict, captured: str) -> bytes:
    """The WARC record of one page; one that refers to another has HTTP headers only."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row['size']}\r\n\r\n".encode()
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": f"<urn:page:{'' if row['id'] is None else row['id']}>",
        "WARC-Target-URI": " ".join((row["url"] or "").split()),
        "WARC-Date": captured,
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(row["sha1"])).decode(),
        "Content-Type": "application/http; msgtype=response",
    }
    body = http + row["payload"]
    if row["refers_to"] is not None:
        headers |= {"WARC-Type": "revisit", "WARC-Profile": SAME_PAYLOAD, "WARC-Refers-To": f"<urn:page:{row['refers_to']}>"}
        body = http
    headers["Content-Length"] = str(len(body))
    lines = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + body + b"\r\n\r\n"


def write_archives(
    pages: DataFrame,
    folder: str,
    captured: str = "1970-01-01T00:00:00Z",
    sample: int = 200,
    dictionary_bytes: int = 1 << 15,
) -> None:
    """Write ``pages`` (id, url, payload, sha1, size, refers_to) as archives in the new ``folder``.

    ``captured`` is the date that the records bear.  Each task writes one archive.  Its dictionary is trained on its first
    ``sample`` records; too few or too uniform records do without one.
    """

    def frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (record(row, captured) for batch in batches for piece in _slices(batch) for row in piece.to_pylist())
        first = list(islice(records, sample))
        if not first:
            return
        dictionary = None
        try:
            dictionary = zstandard.train_dictionary(dictionary_bytes, [r[: 1 << 14] for r in first])
        except zstandard.ZstdError:
            pass
        out = []
        if dictionary:
            content = dictionary.as_bytes()
            out.append(DICTIONARY_FRAME + len(content).to_bytes(4, "little") + content)
        compress = zstandard.ZstdCompressor(dict_data=dictionary, write_checksum=True).compress
        for content in chain(first, records):
            out.append(compress(content))
            if len(out) >= 256:
                yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], ["frame"])
                out = []
        yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], ["frame"])

    columns = pages.select("id", "url", "payload", "sha1", "size", "refers_to")
    made = columns.mapInArrow(frames, "frame binary").select(F.col("frame").cast("string"))
    # One file per task, for only the first file of a task would start with its dictionary.
    whole = {"lineSep": EMPTY_FRAME.decode("latin-1"), "maxRecordsPerFile": 0, "compression": "none"}
    made.write.options(**whole).text(folder)


def _slices(batch: pa.RecordBatch, rows: int = 64) -> Iterator[pa.RecordBatch]:
    return (batch.slice(at, rows) for at in range(0, batch.num_rows, rows))


def read_frames(archive: memoryview) -> Iterator[tuple[int, bytes]]:
    """Offset and content of each frame of an archive that is not skippable.

    The dictionary of a leading dictionary frame, itself compressed or not,
    serves all frames.  Raises ValueError where the archive is cut off or holds
    anything but frames.
    """
    at, options = 0, {}
    while at < len(archive):
        magic = bytes(archive[at : at + 4])
        if magic in SKIPPABLE:
            size = int.from_bytes(archive[at + 4 : at + 8], "little")
            if at + 8 + size > len(archive):
                raise ValueError(f"the archive ends inside the skippable frame at {at}")
            if at == 0 and magic == DICTIONARY_FRAME:
                content = bytes(archive[8 : 8 + size])
                if content[:4] == FRAME:
                    content = zstandard.ZstdDecompressor().decompressobj().decompress(content)
                options = {"dict_data": zstandard.ZstdCompressionDict(content)}
            at += 8 + size
            continue
        if magic != FRAME:
            raise ValueError(f"no frame begins at {at}")
        start, parts = at, []
        reader = zstandard.ZstdDecompressor(max_window_size=WINDOW_LIMIT, **options).decompressobj()
        while not reader.eof:
            if at >= len(archive):
                raise ValueError(f"the archive ends inside the frame at {start}")
            piece = archive[at : at + (1 << 14)]
            parts.append(reader.decompress(piece))
            at += len(piece)
        at -= len(reader.unused_data)
        yield start, b"".join(parts)


def read_digest(stated: str) -> tuple[str | None, str | None]:
    """Hexadecimal digest and algorithm of a labelled digest such as ``sha1:``, in base 32 or 16.

    Null digest: malformed.  Null algorithm: none that can be checked here.
    """
    algorithm, _, value = stated.rpartition(":")
    algorithm = algorithm.lower().replace("-", "") or "sha1"
    if algorithm not in {"md5", "sha1", "sha256", "sha512"}:
        return value.lower() or None, None
    size = hashlib.new(algorithm).digest_size
    try:
        raw = bytes.fromhex(value) if len(value) == 2 * size else base64.b32decode(value.upper() + "=" * (-len(value) % 8))
    except ValueError:
        return None, None
    return (raw.hex(), algorithm) if len(raw) == size else (None, None)


def parse_record(content: bytes) -> dict:
    """Fields of one record, its payload, and what is wrong with it (``problem``, else null).

    The payload is what follows the HTTP headers in a record of HTTP traffic, and the
    whole block in any other, such as a ``conversion`` or ``resource``.
    """
    head, _, rest = content.partition(b"\r\n\r\n")
    version, *lines = head.decode("utf-8", "replace").split("\r\n")
    fields = {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
    length = fields.get("content-length", "")
    body = rest[: int(length)] if length.isdecimal() else rest
    http, payload = b"", body
    if fields.get("content-type", "").lower().startswith("application/http"):
        http, _, payload = body.partition(b"\r\n\r\n")
    sizes = [x.split(b":")[1].strip() for x in http.split(b"\r\n")[1:] if x.lower().startswith(b"content-length:")]
    kind = fields.get("warc-type")
    stated = fields.get("warc-payload-digest", "")
    digest, known = read_digest(stated)
    size = int(sizes[0]) if sizes and sizes[0].isdigit() else None
    problem = None
    if not version.startswith("WARC/1.") or not {"warc-type", "warc-record-id", "warc-date", "content-length"} <= fields.keys():
        problem = "headers"
    elif not length.isdecimal() or len(rest) != int(length) + 4 or rest[-4:] != b"\r\n\r\n":
        problem = "record length"
    elif kind == "response" and size is not None and size != len(payload):
        problem = "payload length"
    elif stated and digest is None or known and kind != "revisit" and digest != hashlib.new(known, payload).hexdigest():
        problem = "payload digest"
    return {
        "record_type": kind,
        "record_id": fields.get("warc-record-id"),
        "refers_to": fields.get("warc-refers-to"),
        "target_uri": fields.get("warc-target-uri"),
        "payload_bytes": size if size is not None else len(payload),
        "payload_digest": digest,
        "payload": None if kind == "revisit" else payload,
        "problem": problem,
    }


RECORD_FIELDS = [
    ("path", pa.string()), ("frame_offset", pa.int64()), ("record_type", pa.string()), ("record_id", pa.string()),
    ("refers_to", pa.string()), ("target_uri", pa.string()), ("payload_bytes", pa.int64()),
    ("payload_digest", pa.string()), ("payload", pa.binary()), ("problem", pa.string()),
]
RECORD_SCHEMA = (
    "path string, frame_offset bigint, record_type string, record_id string, refers_to string, target_uri string, "
    "payload_bytes bigint, payload_digest string, payload binary, problem string"
)


def read_archives(spark, folder: str) -> DataFrame:
    """Read the Zstandard WARC archives in ``folder``, one row per record.

    Each record comes with its archive and the offset of its frame, its type,
    ids and URI, the length and SHA-1 (hex) of its full payload, the payload
    (null for revisits) and a ``problem``: null, or which of headers, record
    length, payload length and payload digest is wrong.  A damaged archive ends
    with a row that says so in ``problem``.  A task holds one archive in memory
    at a time, so archives should be of moderate size.
    """

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema(RECORD_FIELDS)
        for batch in batches:
            for path, content in zip(batch.column(0), batch.column(1), strict=True):
                rows, path = [], path.as_py()
                frames = read_frames(memoryview(content.as_buffer()))
                while True:
                    try:
                        offset, found = next(frames)
                    except StopIteration:
                        break
                    except (ValueError, zstandard.ZstdError) as error:
                        rows.append({"path": path, "problem": f"archive: {error}"})
                        break
                    rows.append({"path": path, "frame_offset": offset} | parse_record(found))
                    if len(rows) >= 256:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows = []
                yield pa.RecordBatch.from_pylist(rows, schema)

    files = spark.read.format("binaryFile").load(folder).select("path", "content")
    return files.mapInArrow(records, RECORD_SCHEMA)
