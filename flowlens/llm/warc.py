"""Web archives (WARC 1.1) that survive damage.

Pages are written as one gzip member per record, so every record can be read
without those before it. The reader checks each record's compression, header,
length and payload digest. After a failed check it searches for the next member
or version line that opens a valid record, goes on from there, and reports the
bytes it had to leave out.
"""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from functools import partial

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.llm.stored import shared_folder, stored

#: A new archive is begun once the current one has this many bytes.
ARCHIVE_BYTES = 64 << 20
#: Payloads shorter than this are always written in full.
LEAST_SHARED = 1000

_MEMBER = b"\x1f\x8b\x08"
_VERSION = b"WARC/1."
_STEP = 1 << 20
_PAGE = "urn:page:"
_MISSING = "none"
_WRITTEN = "archive string, records long, bytes long"
_RECORDS = ("archive string, position long, size long, problem string, record_type string, record_id string, "
            "refers_to string, url string, payload_digest string, payload_bytes long, payload binary")


def _record(page_id, url, payload: bytes, digest: str, refers_to, date: str) -> bytes:
    kind = "response" if refers_to is None else "revisit"
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    block = http + payload if kind == "response" else http
    head = [f"WARC-Type: {kind}", f"WARC-Record-ID: <{_PAGE}{_MISSING if page_id is None else page_id}>",
            f"WARC-Date: {date}", f"WARC-Payload-Digest: sha1:{digest}"]
    if url is not None:
        head.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url))
    if kind == "revisit":
        head += [f"WARC-Refers-To: <{_PAGE}{refers_to}>",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(["WARC/1.1", *head, "", ""]).encode() + block + b"\r\n\r\n"


def _write(batches: Iterable[pa.RecordBatch], folder: str, date: str) -> Iterator[pa.RecordBatch]:
    system, root = fs.FileSystem.from_uri(folder)
    done, out, records, size = [], None, 0, 0

    def close():
        out.close()
        done.append((name, records, size))

    for batch in batches:
        for row in batch.to_pylist():
            if out is None:
                # Every attempt of a task writes files of its own; only those of
                # the attempt that counts are named in the result.
                name = f"pages-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex[:12]}.warc.gz"
                out, records, size = system.open_output_stream(f"{root}/{name}", compression=None), 0, 0
            packer = zlib.compressobj(6, wbits=31)
            data = _record(row["page_id"], row["url"], row["payload"] or b"", row["digest"], row["refers_to"], date)
            member = packer.compress(data) + packer.flush()
            out.write(member)
            records, size = records + 1, size + len(member)
            if size >= ARCHIVE_BYTES:
                close()
                out = None
    if out is not None:
        close()
    if done:
        names, counts, sizes = zip(*done)
        yield pa.RecordBatch.from_arrays(
            [pa.array([f"{folder}/{n}" for n in names]), pa.array(counts, pa.int64()), pa.array(sizes, pa.int64())],
            names=["archive", "records", "bytes"])


def write_archives(pages: DataFrame, date: str = "2000-01-01T00:00:00Z", folder: str | None = None) -> DataFrame:
    """Write a record for each row of ``pages (page_id, url, html)``.

    Of the pages with equal payloads of at least LEAST_SHARED bytes, the one
    with the largest page_id is written in full as a response; the others are
    revisits that refer to it. Returns ``archive, records, bytes`` for each file
    written, in a new folder of the shared checkpoint folder unless another is
    given. A null html is an empty payload. A missing page_id is never referred
    to. Rows that repeat the largest page_id are all responses.
    """
    folder = folder or shared_folder(pages.sparkSession, "archives")
    rows = pages.select("page_id", "url", F.coalesce(F.col("html"), F.lit("")).cast("binary").alias("payload"))
    rows = rows.withColumn("digest", F.sha1("payload"))
    full = (rows.where(F.octet_length("payload") >= LEAST_SHARED).groupBy("digest")
            .agg(F.max("page_id").alias("latest"), F.count("*").alias("n")).where("n > 1 and latest is not null")
            .select("digest", "latest"))
    rows = rows.join(full, "digest", "left").select(
        "page_id", "url", "payload", "digest", F.expr("if(page_id <=> latest, null, latest)").alias("refers_to"))
    return stored(rows.mapInArrow(partial(_write, folder=folder, date=date), _WRITTEN), "archive-list")


class _File:
    """Random access to an archive, holding one stretch of it at a time."""

    def __init__(self, path: str):
        system, name = fs.FileSystem.from_uri(path)
        self._file = system.open_input_file(name)
        self.size = self._file.size()
        self._at, self._data = 0, b""

    def read(self, at: int, count: int) -> bytes:
        if not self._at <= at <= at + count <= self._at + len(self._data):
            self._file.seek(at)
            self._at, self._data = at, self._file.read(max(count, _STEP))
        return self._data[at - self._at:at - self._at + count]

    def find(self, mark: bytes, at: int) -> int:
        """Next position of ``mark``, or the end of the file."""
        while at < self.size:
            data = self.read(at, min(_STEP, self.size - at))
            found = data.find(mark)
            if found >= 0:
                return at + found
            at += max(1, len(data) - len(mark) + 1)
        return self.size


def _headers(text: bytes) -> dict[str, str]:
    found = {}
    for line in text.split(b"\r\n")[1:]:
        name, colon, value = line.partition(b":")
        if not colon:
            raise ValueError("a header line without a colon")
        found[name.strip().decode("ascii").lower()] = value.strip().decode("utf-8")
    return found


#: Bytes searched for the end of a record's header.
LONGEST_HEADER = 8 << 20


def _parse(data: bytes, whole: bool) -> tuple[dict, int]:
    """A record at the start of ``data`` and its length. EOFError: more bytes
    are needed, unless ``data`` is ``whole``."""
    short = ValueError("the record ends early") if whole else EOFError()
    if not data.startswith(_VERSION):
        if len(data) < len(_VERSION) and not whole:
            raise short
        raise ValueError("no version line")
    end = data.find(b"\r\n\r\n")
    if end < 0:
        raise short if len(data) < LONGEST_HEADER else ValueError("the header does not end")
    header = _headers(data[:end])
    length = int(header["content-length"])
    if length < 0:
        raise ValueError("a negative length")
    stop = end + 4 + length
    if len(data) < stop + 4:
        raise short
    if data[stop:stop + 4] != b"\r\n\r\n":
        raise ValueError("the record is longer or shorter than its header says")
    payload, size = data[end + 4:stop], length
    if header.get("content-type", "").startswith("application/http"):
        http, gap, payload = payload.partition(b"\r\n\r\n")
        if not gap:
            raise ValueError("the response header does not end")
        size = int(_headers(http).get("content-length", len(payload)))
    digest = header.get("warc-payload-digest", "")
    if header.get("warc-type") != "revisit" and digest.startswith("sha1:") and len(digest) == 45:
        if hashlib.sha1(payload).hexdigest() != digest[5:]:
            raise ValueError("the payload does not match its digest")
    return {"record_type": header.get("warc-type"), "record_id": header.get("warc-record-id"),
            "refers_to": header.get("warc-refers-to"), "url": header.get("warc-target-uri"),
            "payload_digest": digest.removeprefix("sha1:") or None, "payload_bytes": size, "payload": payload}, stop + 4


def _read_member(file: _File, at: int) -> tuple[dict, int]:
    reader, parts, here = zlib.decompressobj(wbits=31), [], at
    while not reader.eof:
        data = file.read(here, min(1 << 16, file.size - here))
        if not data:
            raise ValueError("the member ends early")
        parts.append(reader.decompress(data))
        here += len(data)
        if not parts[0].startswith(_VERSION[:len(parts[0])]):
            raise ValueError("no version line")
    text = b"".join(parts)
    record, size = _parse(text, whole=True)
    if size != len(text):
        raise ValueError("bytes after the record")
    return record, here - len(reader.unused_data) - at


def _read_plain(file: _File, at: int) -> tuple[dict, int]:
    count = 1 << 16
    while True:
        rest = file.size - at
        try:
            return _parse(file.read(at, min(count, rest)), whole=count >= rest)
        except EOFError:
            count *= 4


def read_archive(path: str) -> Iterator[dict]:
    """Records of one archive in order, and a row with ``problem`` for every
    stretch of bytes in which no valid record begins."""
    file = _File(path)
    at, gap, problem = 0, None, None
    ahead = {_MEMBER: -1, _VERSION: -1}
    while at < file.size:
        packed = file.read(at, min(3, file.size - at)) == _MEMBER
        try:
            record, size = (_read_member if packed else _read_plain)(file, at)
        except (ValueError, KeyError, zlib.error) as error:
            if gap is None:
                gap, problem = at, str(error)
            for mark, found in ahead.items():
                if found <= at:
                    ahead[mark] = file.find(mark, at + 1)
            at = min(ahead.values())
            continue
        if gap is not None:
            yield {"position": gap, "size": at - gap, "problem": problem}
            gap = None
        yield {"position": at, "size": size, "problem": None, **record}
        at += size
    if gap is not None:
        yield {"position": gap, "size": file.size - gap, "problem": problem}


def _read(batches: Iterable[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path in batch.column("archive").to_pylist():
            rows, held = [], 0
            for row in read_archive(path):
                rows.append({"archive": path, **row})
                held += len(row.get("payload") or b"")
                if held > 16 << 20 or len(rows) >= 5000:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, held = [], 0
            if rows:
                yield pa.RecordBatch.from_pylist(rows, schema)


def read_archives(archives: DataFrame) -> DataFrame:
    """Read the files named in ``archives (archive)``, each in a task of its own.

    Returns a row per record, and a row per stretch of damaged bytes with the
    ``problem`` found at its start and no record. ``payload_bytes`` of a revisit
    is the length of the payload it refers to. An empty file gives no rows.
    """
    types = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}
    schema = pa.schema([(n, types[t]) for n, t in (c.split() for c in _RECORDS.split(", "))])
    # A fixed number of partitions: the names alone look like little work.
    return (archives.select("archive").repartition(max(1, archives.count()))
            .mapInArrow(partial(_read, schema=schema), _RECORDS))


def page_of(column: str):
    """The page_id inside a record id, or null."""
    return F.expr(f"try_cast(regexp_extract({column}, '{_PAGE}(-?[0-9]+)', 1) as bigint)")
