"""WARC archives: tasks write them and read any byte range of them.

Each record is a gzip member of its own. A reading task looks for gzip's magic bytes in its range,
keeps the candidates that decode to a WARC header, and owns the records that start inside the range,
also when they end beyond it. So one large archive is read by many tasks.

A payload may hold an archive itself. The search therefore goes on behind each record, not inside it. Only at the start of a
range a task can't tell an inner record from an outer one. There it reads on: outer records follow each other
without a gap, inner ones end within a payload. After a gap the archive is read from its start, which settles it. Only
an inner archive that fills a whole range (8 MB by default) is taken for an outer one.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlake.session import ensure_checkpoint_dir, run_dir
from airlake.sinks.folders import qualified

MAGIC = b"\x1f\x8b\x08"
_READ, _STEP = 1 << 20, 1 << 16
_MOST_TASKS = 10_000
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = ("record_id string, record_type string, target_uri string, refers_to string, payload_digest string, "
           "payload_bytes long, payload binary")


def record(record_id: str, url: str | None, payload: bytes, digest: str, size: int, refers_to: str | None) -> bytes:
    """One record as a gzip member. A revisit (with `refers_to`) keeps the HTTP header but no payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block = http if refers_to else http + payload
    fields = ["WARC/1.1", f"WARC-Type: {'revisit' if refers_to else 'response'}", f"WARC-Record-ID: <{record_id}>",
              "WARC-Date: 1970-01-01T00:00:00Z", f"WARC-Payload-Digest: sha1:{digest}",
              "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if url is not None:
        fields.append("WARC-Target-URI: " + url.replace("%", "%25").replace("\r", "%0D").replace("\n", "%0A"))
    if refers_to:
        fields += [f"WARC-Refers-To: <{refers_to}>", f"WARC-Profile: {_PROFILE}"]
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(fields).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + packer.flush()


def _fields(lines: list[str]) -> dict[str, str]:
    """Header fields by their names in lower case."""
    pairs = (line.partition(":") for line in lines)
    return {name.strip().lower(): value.strip() for name, colon, value in pairs if colon}


def _length(fields: dict[str, str]) -> int | None:
    value = fields.get("content-length", "")
    return int(value) if value.isascii() and value.isdigit() else None


def parsed(raw: bytes) -> dict | None:
    """The columns of RECORDS from an unpacked record; null if it is none.

    A record needs a WARC header with a type and an id. Without a usable length the block ends with the record. The payload is what
    follows the HTTP header of an HTTP message, and the whole block of other records, such as warcinfo. A revisit has
    none; its size is what its HTTP header says.
    """
    head, _, block = raw.partition(b"\r\n\r\n")
    lines = head.decode("utf-8", "replace").split("\r\n")
    field = _fields(lines[1:])
    if not lines[0].startswith("WARC/") or not {"warc-type", "warc-record-id"} <= field.keys():
        return None
    size = _length(field)
    payload, stated = block.removesuffix(b"\r\n\r\n") if size is None else block[:size], None
    if field.get("content-type", "").lower().startswith("application/http"):
        http, _, payload = payload.partition(b"\r\n\r\n")
        stated = _length(_fields(http.decode("latin-1").split("\r\n")))
    revisit, url = field["warc-type"] == "revisit", field.get("warc-target-uri")
    return {"record_id": field["warc-record-id"].strip("<>"), "record_type": field["warc-type"],
            "target_uri": url and url.replace("%0A", "\n").replace("%0D", "\r").replace("%25", "%"),
            "refers_to": field.get("warc-refers-to", "").strip("<>") or None if revisit else None,
            "payload_digest": field.get("warc-payload-digest", "").removeprefix("sha1:"),
            "payload_bytes": stated if revisit and stated is not None else len(payload), "payload": None if revisit else payload}


class _Archive:
    """An open archive; a part of it is kept, so that reading on costs nothing until its end."""

    def __init__(self, file):
        self.file, self.size, self.start, self.kept = file, file.size(), 0, b""

    def part(self, at: int, size: int) -> bytes:
        size = min(size, self.size - at)
        if at < self.start or at + size > self.start + len(self.kept):
            self.start, self.kept = at, self.file.read_at(min(_READ, self.size - at), at)
        return self.kept[at - self.start:at - self.start + size]

    def member(self, at: int) -> tuple[bytes, int] | None:
        """The unpacked gzip member that starts at a position and its end, or null if none that holds a record does."""
        unpack, parts, seen = zlib.decompressobj(31), [], 0
        while at < self.size and not unpack.eof:
            part = self.part(at, _STEP)
            try:
                parts.append(unpack.decompress(part))
            except zlib.error:
                return None
            at, seen = at + len(part), seen + len(parts[-1])
            if seen >= 5 and not b"".join(parts[:6])[:5].startswith(b"WARC/"):
                return None
        return (b"".join(parts), at - len(unpack.unused_data)) if unpack.eof and seen else None

    def members(self, start: int, end: int) -> Iterator[tuple[int, int, bytes]]:
        """Start, end and content of the members that start in a range; none lies within another one of them."""
        at = start
        while at < end:
            found = self.part(at, min(_STEP, end - at) + len(MAGIC) - 1).find(MAGIC)
            if found < 0:
                at += _STEP
            elif member := self.member(at + found):
                yield at + found, member[1], member[0]
                at = member[1]
            else:
                at += found + 1


def _records(archive: _Archive, start: int, end: int) -> Iterator[dict]:
    return (row for _, _, raw in archive.members(start, end) if (row := parsed(raw)))


def read_range(path: str, start: int, end: int) -> Iterator[dict]:
    """The records that start from `start` up to before `end`."""
    system, name = fs.FileSystem.from_uri(path)
    with system.open_input_file(name) as file:
        archive, rows, following = _Archive(file), [], None
        if start == 0:
            yield from _records(archive, start, end)
            return
        for at, stop, raw in archive.members(start, end):
            if following not in (None, at):
                break
            rows.append(parsed(raw))
            following = stop
        if following is None or following >= min(end, archive.size):
            yield from filter(None, rows)
            return
        for _, stop, _ in archive.members(0, start):
            following = stop
        yield from _records(archive, max(start, following), end)


def read_archives(files: DataFrame, split: int = 8 << 20) -> DataFrame:
    """All records of WARC files, with the columns of RECORDS.

    `files` has a path (a URI that every task can open) and the length in bytes; files are cut into
    ranges of `split` bytes. Bytes that are no gzip members with a WARC record are passed over: damaged records are left out,
    and those around them are returned.
    """
    starts = F.explode(F.sequence(F.lit(0).cast("long"), F.greatest(F.col("length") - 1, F.lit(0)), F.lit(split)))
    ranges = files.select("path", starts.alias("start"), "length")
    ranges = ranges.withColumn("end", F.least(F.col("start") + split, "length"))
    # The table of ranges is tiny, but each stands for much work: a stated number of tasks is not merged.
    ranges = ranges.repartition(max(1, min(ranges.count(), _MOST_TASKS)))
    kind = pa.schema([("record_id", pa.string()), ("record_type", pa.string()), ("target_uri", pa.string()), ("refers_to", pa.string()),
                      ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("payload", pa.binary())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for path, start, end in (tuple(r.values()) for b in batches for r in b.select(["path", "start", "end"]).to_pylist()):
            for row in read_range(path, start, end):
                rows.append(row)
                size += len(row["payload"] or b"")
                if size > 4 << 20:
                    yield pa.RecordBatch.from_pylist(rows, kind)
                    rows, size = [], 0
        yield pa.RecordBatch.from_pylist(rows, kind)

    return ranges.mapInArrow(read, RECORDS)


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write a record for each row into archives below `folder`, one for each task; return their path and length.

    `pages` has record_id, url, payload (binary), payload_digest, payload_bytes and refers_to. Only the
    files named in the result count: a task that is run again writes a new one. The folder is a URI or path that
    every task can write to.
    """
    folder = qualified(pages.sparkSession, folder)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, base = fs.FileSystem.from_uri(folder)
        system.create_dir(base, recursive=True)
        name, size = f"part-{uuid.uuid4().hex}.warc.gz", 0
        with system.open_output_stream(f"{base}/{name}", compression=None) as file:
            for batch in batches:
                for row in batch.to_pylist():
                    packed = record(row["record_id"], row["url"], row["payload"] or b"", row["payload_digest"],
                                    row["payload_bytes"], row["refers_to"])
                    file.write(packed)
                    size += len(packed)
        yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "length": [size]})

    columns = ["record_id", "url", "payload", "payload_digest", "payload_bytes", "refers_to"]
    ensure_checkpoint_dir(pages.sparkSession)
    return pages.select(*columns).mapInArrow(write, "path string, length long").checkpoint()


def with_revisits(pages: DataFrame, least: int = 1000) -> DataFrame:
    """Turn pages into records: equal payloads of `least` bytes or more are stored once.

    `pages` has page_id, url and html. Of equal payloads the one with the largest page_id is the
    response that the others refer to; rows that repeat this id are responses too, and so are all if
    none has an id. Null html is an empty payload.
    """
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    rows = pages.select("page_id", "url", payload.alias("payload")).withColumns(
        {"payload_digest": F.sha1("payload"), "payload_bytes": F.octet_length("payload").cast("long")})
    large = rows.where(F.col("payload_bytes") >= least).select("page_id", "payload_digest").distinct()
    last = large.groupBy("payload_digest").agg(F.max("page_id").alias("last"), F.count("*").alias("n")).where("n > 1 and last is not null")
    again = (large.join(last.drop("n").checkpoint(), "payload_digest").where(~F.col("page_id").eqNullSafe(F.col("last")))
             .select(F.col("page_id").alias("own"), F.col("payload_digest").alias("digest"), "last").checkpoint())
    same = rows["page_id"].eqNullSafe(again["own"]) & (rows["payload_digest"] == again["digest"])
    name = "urn:page:"
    return rows.join(again, same, "left").select(
        F.concat(F.lit(name), F.coalesce(F.col("page_id").cast("string"), F.lit("none"))).alias("record_id"), "url", "payload",
        "payload_digest", "payload_bytes", F.concat(F.lit(name), F.col("last").cast("string")).alias("refers_to"))


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to WARC archives in the shared folder, and report what reading them gives back."""
    ensure_checkpoint_dir(spark)
    files = write_archives(with_revisits(spark.read.parquet(f"{sf_dir}/pages.parquet")), run_dir(spark, "warc"))
    number = lambda column: F.expr(f"try_cast(substring({column}, 10) as bigint)")
    digest = F.when(F.col("record_type") == "revisit", F.col("payload_digest")).otherwise(F.sha1("payload"))
    return read_archives(files).select(number("record_id").alias("page_id"), "payload_bytes", digest.alias("payload_digest"),
                                       "record_type", number("refers_to").alias("refers_to"))
