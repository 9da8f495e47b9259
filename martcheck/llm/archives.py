"""Converting ARC web archives, the format before WARC, to WARC.

An ARC file is a row of records: a header line, then as many bytes as the line declares. The first record
describes the file and says which version its header lines have: version 1 gives address, host, time, type and
length, version 2 also a status, a checksum, a redirect target, an offset and a file name. WARC records need
more than that, so identifiers, types, times and digests are made from what there is: an identifier is a
checksum of the record's place and content, and of captures with one payload the earliest is a ``response`` and the
later ones are a ``revisit`` of it without the payload.

Files are read by Spark as wholes, unpacked and parsed as a stream, so a task holds one packed file and a few
records. Records are written by Spark's text writer, whose line end is what separates records of the format;
each task writes one file.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import uuid
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martcheck.tables import new_work_dir

# Header lines of both versions. Addresses and types may hold spaces, so the fields between them fix their ends.
_HEADER_LINES = {
    b"1": re.compile(rb"(?P<url>.*) (?P<ip>\S+) (?P<time>\d{12,14}) (?P<type>.*) (?P<length>\d+)"),
    b"2": re.compile(rb"(?P<url>.*) (?P<ip>\S+) (?P<time>\d{12,14}) (?P<type>.*) (?P<status>\S+) (?P<checksum>\S+) "
                     rb"(?P<location>\S+) (?P<offset>\d+) (?P<file>\S+) (?P<length>\d+)"),
}
_DESCRIPTION = b"filedesc://"
_BATCH_BYTES = 8 << 20
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

ARC_RECORDS = ("record_id string, url string, ip string, time string, content_type string, headers binary, "
               "payload binary, payload_bytes long, payload_digest string")
WARC_RECORDS = ("record_id string, type string, url string, time string, headers string, payload binary, "
                "payload_digest string, refers_to string")


class ArchiveError(ValueError):
    """An archive that does not hold what its headers declare."""


def sha1_digest(data: bytes) -> str:
    """The SHA-1 of ``data`` in upper-case base32, as web archives write it."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _opened(content: bytes) -> io.BufferedIOBase:
    raw = io.BytesIO(content)
    return gzip.GzipFile(fileobj=raw) if content[:2] == b"\x1f\x8b" else raw


def _exactly(file: io.BufferedIOBase, length: int, path: str) -> bytes:
    data = file.read(length)
    if len(data) != length:
        raise ArchiveError(f"{path}: a record declares {length} bytes, {len(data)} are left")
    return data


def _split_response(block: bytes) -> tuple[bytes, bytes]:
    """The HTTP headers, their blank line included, and the payload; no headers if it is no HTTP response."""
    end = block.find(b"\r\n\r\n") if block.startswith(b"HTTP/") else -1
    return (block[: end + 4], block[end + 4 :]) if end >= 0 else (b"", block)


def parse_arc(content: bytes, path: str) -> Iterator[tuple]:
    """The records of one ARC file but for its description, as rows of ``ARC_RECORDS``."""
    file, header, place = _opened(content), None, 0
    while line := file.readline():
        line = line.rstrip(b"\r\n")
        if not line:
            continue
        if line.startswith(_DESCRIPTION):
            block = _exactly(file, int(line.rsplit(b" ", 1)[1]), path)
            header = _HEADER_LINES.get(block.split(b" ", 1)[0])
            continue
        found = header and header.fullmatch(line)
        if not found:
            raise ArchiveError(f"{path}: no header line of a known version: {line[:200]!r}")
        block = _exactly(file, int(found["length"]), path)
        headers, payload = _split_response(block)
        digest = sha1_digest(payload)
        t = found["time"].decode().ljust(14, "0")
        place += 1
        name = hashlib.md5(b"%s %d %s %s" % (path.encode(), place, line, digest.encode())).digest()
        yield (f"<urn:uuid:{uuid.UUID(bytes=name, version=5)}>", found["url"].decode("utf-8", "replace"), found["ip"].decode(),
               f"{t[:4]}-{t[4:6]}-{t[6:8]}T{t[8:10]}:{t[10:12]}:{t[12:]}Z", found["type"].decode("utf-8", "replace"),
               headers, payload, len(payload), digest)


def parse_warc(content: bytes, path: str) -> Iterator[tuple]:
    """The records of one WARC file as rows of ``WARC_RECORDS``, each payload checked against its digest."""
    file = _opened(content)
    while line := file.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ArchiveError(f"{path}: a record begins with {line[:200]!r}")
        fields = {}
        while (line := file.readline().rstrip(b"\r\n")):
            name, _, value = line.partition(b":")
            fields[name.decode().lower()] = value.strip().decode("utf-8", "replace")
        headers, payload = _split_response(_exactly(file, int(fields["content-length"]), path))
        digest = fields.get("warc-payload-digest", "").removeprefix("sha1:")
        kind = fields["warc-type"]
        if kind != "revisit" and digest != sha1_digest(payload):
            raise ArchiveError(f"{path}: the payload of {fields['warc-record-id']} does not have its digest")
        yield (fields["warc-record-id"], kind, fields.get("warc-target-uri"), fields["warc-date"],
               headers.decode("utf-8", "replace"), payload, digest, fields.get("warc-refers-to"))


def _read(spark: SparkSession, path: str, parse: Callable[[bytes, str], Iterator[tuple]], schema: str) -> DataFrame:
    names = [field.split()[0] for field in schema.split(", ")]
    at = names.index("payload")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, content in zip(batch["path"], batch["content"]):
                rows, held = [], 0
                for row in parse(content, name):
                    rows.append(row)
                    held += len(row[at]) + 1000
                    if held > _BATCH_BYTES:
                        yield pd.DataFrame(rows, columns=names)
                        rows, held = [], 0
                if rows:
                    yield pd.DataFrame(rows, columns=names)

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInPandas(run, schema)


def read_arc(spark: SparkSession, path: str) -> DataFrame:
    """The records of all ARC files in the folder ``path``, packed with gzip or not."""
    return _read(spark, path, parse_arc, ARC_RECORDS)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """The records of all WARC files in the folder ``path``, packed with gzip or not."""
    return _read(spark, path, parse_warc, WARC_RECORDS)


def _line(name: str, value: Column) -> Column:
    """A header line, or nothing where ``value`` is NULL."""
    return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))


def _warc_record() -> Column:
    """One record as text whose bytes are those of the file."""
    first = F.col("first.record_id")
    is_revisit = first.isNotNull() & (first != F.col("record_id"))
    only = lambda value: F.when(is_revisit, value)
    is_http = F.length("headers") > 0
    block = F.concat("headers", F.when(is_revisit, F.lit(b"")).otherwise(F.col("payload")))
    kind = F.when(is_revisit, F.lit("revisit")).when(is_http, F.lit("response")).otherwise(F.lit("resource"))
    head = F.concat(
        F.lit("WARC/1.1\r\n"), _line("WARC-Type", kind), _line("WARC-Record-ID", F.col("record_id")),
        _line("WARC-Date", F.col("time")), _line("WARC-Target-URI", F.col("url")),
        _line("WARC-IP-Address", F.when(F.col("ip").rlike(r"^[0-9a-fA-F.:]+$") & (F.col("ip") != "0.0.0.0"), F.col("ip"))),
        _line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "payload_digest")),
        _line("WARC-Profile", only(F.lit(_REVISIT))), _line("WARC-Refers-To", only(first)),
        _line("WARC-Refers-To-Target-URI", only(F.col("first.url"))), _line("WARC-Refers-To-Date", only(F.col("first.time"))),
        _line("Content-Type", F.when(is_http, F.lit("application/http; msgtype=response")).otherwise(F.col("content_type"))),
        _line("Content-Length", F.length(block).cast("string")), F.lit("\r\n"))
    return F.concat(head.cast("binary"), block).cast("string")


def convert_archives(spark: SparkSession, arc_path: str, warc_path: str) -> None:
    """Write every record of the ARC files in ``arc_path`` as a WARC record in the new folder ``warc_path``.

    Of captures with equal payloads the earliest is kept whole, at equal times the one with the least address
    and then identifier; the others refer to it. An empty payload is a payload like any other. A file that
    breaks off, or has a version or header line that is not known, raises :class:`ArchiveError`.
    """
    payload = ["payload_digest", "payload_bytes"]
    order = F.struct("time", "url", "record_id")
    repeated = read_arc(spark, arc_path).groupBy(*payload).agg(F.min(order).alias("first"), F.count(F.lit(1)).alias("n"))
    repeated.where("n > 1").drop("n").write.parquet(path := new_work_dir(spark, "repeated-payloads"))
    records = read_arc(spark, arc_path).join(spark.read.parquet(path), payload, "left")
    records.select(_warc_record().alias("record")).write.text(warc_path, compression="gzip", lineSep="\r\n\r\n")
