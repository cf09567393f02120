"""Write pages to WARC archives compressed with Zstandard, and read such archives.

Each record is one Zstandard frame, so a reader can start at any record.  A skippable frame at the head
of an archive holds the dictionary that its records are compressed with.  A page whose content was stored
before becomes a ``revisit`` record, which names the stored one in place of the content.

Archives are written with Spark's text writer, which reaches any storage that Spark does: a row is one
frame, and what ends a "line" is an empty skippable frame, which every Zstandard reader passes over.
"""

from __future__ import annotations

import hashlib
import re
import struct
from collections.abc import Iterator
from datetime import datetime, timezone
from itertools import islice

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.storage import folder_for

#: Contents with fewer bytes are stored each time.
LEAST_SHARED = 100
#: The dictionary, and the first records of an archive that it is made from, up to so many bytes each.
DICTIONARY_BYTES, SAMPLES, SAMPLE_BYTES = 32 << 10, 500, 8 << 10
LEVEL = 3

_SKIPPABLE, _DICTIONARY, _FRAME = 0x184D2A50, 0x184D2A5D, b"\x28\xb5\x2f\xfd"
_LINE_END = struct.pack("<II", _SKIPPABLE, 0).decode("ascii")
_CHUNK = 16 << 10
#: Decoded content that is passed on at once.
_BATCH_BYTES = 8 << 20
_BREAK = b"\r\n\r\n"
_REQUIRED = ("warc-type", "warc-record-id", "warc-date", "content-length")
_SAME_CONTENT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORD = ("archive string, position long, record_id string, record_type string, target_uri string, date string, "
          "refers_to string, payload_bytes long, payload_digest string, payload binary, problem string")


def _record(kind: str, name: str, uri: str | None, date: str, digest: str, size: int, payload: bytes,
            refers_to: str | None) -> bytes:
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    headers = {"WARC-Type": kind, "WARC-Record-ID": name, "WARC-Date": date}
    if uri is not None:
        headers["WARC-Target-URI"] = re.sub("[\x00-\x1f\x7f]", lambda c: f"%{ord(c[0]):02X}", uri)
    if refers_to is not None:
        headers |= {"WARC-Refers-To": refers_to, "WARC-Profile": _SAME_CONTENT}
    headers |= {"WARC-Payload-Digest": f"sha256:{digest}", "Content-Type": "application/http; msgtype=response",
                "Content-Length": str(len(http) + len(payload))}
    lines = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + http + payload + _BREAK


def _dictionary(records: list[bytes]) -> zstandard.ZstdCompressionDict | None:
    """A dictionary from the first records, or none if they are too few or too short for one."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, [r[:SAMPLE_BYTES] for r in records[:SAMPLES]])
    except zstandard.ZstdError:
        return None


def write_archives(pages: DataFrame, folder: str, written_at: datetime | None = None) -> None:
    """Write a record for every row of ``page_id``, ``url`` and ``html`` to archives in a new folder.

    Of rows with equal content of at least ``LEAST_SHARED`` bytes, those with the smallest id are
    responses and all others revisit them.  A null ``html`` is stored as empty content, a null ``url``
    leaves its header out, and a null id gives a record without a number in its name.
    """
    date = (written_at or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    content = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", content.alias("payload"),
                        F.sha2(content, 256).alias("digest"))
    shared = (rows.where(F.octet_length("payload") >= LEAST_SHARED).groupBy("digest")
              .agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1 and first is not null"))
    revisits = F.col("first").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first"))
    # A content that very many pages share is spread by adaptive execution, which splits such a join.
    records = rows.join(shared, "digest", "left").select(
        "page_id", "url", "digest", F.when(revisits, F.col("first")).alias("first"),
        F.octet_length("payload").cast("long").alias("size"), F.when(~revisits, F.col("payload")).alias("payload"))

    def name(page_id: int | None) -> str:
        return f"<urn:page:{'' if page_id is None else page_id}>"

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressor = None
        for batch in batches:
            frames, total = [], 0
            texts = (_record("response" if r["first"] is None else "revisit", name(r["page_id"]), r["url"], date,
                             r["digest"], r["size"], r["payload"] or b"",
                             None if r["first"] is None else name(r["first"]))
                     for i in range(len(batch)) for r in batch.slice(i, 1).to_pylist())
            if compressor is None:
                head = list(islice(texts, SAMPLES))
                dictionary = _dictionary(head)
                compressor = zstandard.ZstdCompressor(level=LEVEL, dict_data=dictionary, write_checksum=True)
                if dictionary:
                    data = dictionary.as_bytes()
                    frames.append(struct.pack("<II", _DICTIONARY, len(data)) + data)
                frames += map(compressor.compress, head)
            for text in texts:
                frames.append(compressor.compress(text))
                total += len(frames[-1])
                if total > _BATCH_BYTES:
                    yield pa.RecordBatch.from_arrays([pa.array(frames, pa.binary())], ["frame"])
                    frames, total = [], 0
            yield pa.RecordBatch.from_arrays([pa.array(frames, pa.binary())], ["frame"])

    (records.mapInArrow(pack, "frame binary").select(F.col("frame").cast("string").alias("value"))
     .write.option("lineSep", _LINE_END).text(folder))


def frames(archive: bytes) -> Iterator[tuple[int, bytes | None]]:
    """Where each frame of an archive begins and what it holds; None if it is damaged.

    After a damaged frame the next one is looked for by its first bytes.
    """
    decoder, at = zstandard.ZstdDecompressor(), 0
    while at < len(archive):
        magic = int.from_bytes(archive[at:at + 4], "little")
        if magic & ~0xF == _SKIPPABLE:
            size = int.from_bytes(archive[at + 4:at + 8], "little")
            if not at and magic == _DICTIONARY:
                data = archive[8:8 + size]
                if data.startswith(_FRAME):  # a dictionary may be compressed itself
                    data = zstandard.ZstdDecompressor().decompressobj().decompress(data)
                decoder = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(data))
            at += 8 + size
            continue
        begin, parts, one = at, [], decoder.decompressobj()
        try:
            while not one.eof:
                chunk = archive[at:at + _CHUNK]
                if not chunk:
                    raise zstandard.ZstdError("the archive ends inside a frame")
                parts.append(one.decompress(chunk))
                at += len(chunk) - len(one.unused_data)
            yield begin, b"".join(parts)
        except zstandard.ZstdError:
            yield begin, None
            at = archive.find(_FRAME, begin + 4)
            at = len(archive) if at < 0 else at


def _fields(lines: bytes) -> dict[str, str]:
    pairs = (line.partition(b":") for line in lines.split(b"\r\n"))
    return {name.strip().decode("utf-8", "replace").lower(): value.strip().decode("utf-8", "replace")
            for name, colon, value in pairs if colon}


def parse_record(record: bytes | None) -> dict:
    """The parts of a record.  ``problem`` says what is wrong with its frame, headers, length or digest, if anything."""
    if record is None:
        return {"problem": "damaged frame"}
    head, _, rest = record.partition(_BREAK)
    version, _, lines = head.partition(b"\r\n")
    fields = _fields(lines)
    found = {"record_id": fields.get("warc-record-id"), "record_type": fields.get("warc-type"),
             "target_uri": fields.get("warc-target-uri"), "date": fields.get("warc-date"),
             "refers_to": fields.get("warc-refers-to")}
    missing = [name for name in _REQUIRED if name not in fields]
    if not version.startswith(b"WARC/1.") or missing:
        return found | {"problem": "no header " + ", ".join(missing) if missing else "unknown version"}
    if rest[-4:] != _BREAK or fields["content-length"] != str(len(rest) - 4):
        return found | {"problem": "wrong record length"}
    payload, size, stored = rest[:-4], None, found["record_type"] != "revisit"
    if payload.startswith(b"HTTP/"):
        http, _, payload = payload.partition(_BREAK)
        size = _fields(http).get("content-length", "")
    size = int(size) if size and size.isdigit() else len(payload)
    method, _, digest = fields.get("warc-payload-digest", "").partition(":")
    digest = digest if method == "sha256" else None
    found |= {"payload_bytes": size, "payload_digest": digest}
    if stored:
        actual = hashlib.sha256(payload).hexdigest()
        found |= {"payload": payload, "payload_digest": actual}
        if size != len(payload):
            found["problem"] = "wrong content length"
        elif digest and digest != actual:
            found["problem"] = "wrong digest"
    return found


def read_archives(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """One row per record of all archives in a folder, in the columns of ``RECORD``.

    Damaged records are rows too, with a ``problem``.  ``payloads=False`` leaves the contents out.
    ``payload_bytes`` and ``payload_digest`` of a revisit are those of the content that it stands for.
    A folder of empty archives gives no rows.  Spark reads an archive as one value, so one may have 2 GB at most.
    """
    names = [part.split()[0] for part in RECORD.split(", ")]
    types = {"position": pa.int64(), "payload_bytes": pa.int64(), "payload": pa.binary()}
    schema = pa.schema([(name, types.get(name, pa.string())) for name in names])

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"], strict=True):
                rows, total = [], 0
                for position, record in frames(content.as_py()):
                    found = parse_record(record)
                    if not payloads:
                        found.pop("payload", None)
                    rows.append(found | {"archive": path.as_py(), "position": position})
                    total += len(found.get("payload") or b"") + 500
                    if total > _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, total = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    return spark.read.format("binaryFile").load(folder).select("path", "content").mapInArrow(unpack, RECORD)


def archive_report(pages: DataFrame) -> DataFrame:
    """Archive all pages, read the archives back, and report each page's content and record.

    A record that doesn't read back whole stops the job.
    """
    folder = folder_for(pages.sparkSession, "archives")
    write_archives(pages, folder)

    def page(name: str):
        return F.expr(f"try_cast(regexp_extract({name}, '[0-9-]+', 0) as long)")

    sound = F.when(F.col("problem").isNull(), page("record_id")).otherwise(
        F.raise_error(F.concat_ws(" ", "archive", "position", "problem")).cast("long"))
    return read_archives(pages.sparkSession, folder, payloads=False).select(
        sound.alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to"))
