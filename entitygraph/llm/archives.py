"""WARC records of web pages in ZIP packages, written by Spark and read by byte ranges.

A package holds stored (never compressed) members: ``archive/*.warc.gz`` with
one gzip member per record, and ``indexes/index.cdxj`` with the place of each
record. A reader takes the package's directory from its end, the index from
its place, and then only the ranges of the records it wants.
"""

from __future__ import annotations

import gzip
import json
import re
import struct
import zipfile
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyarrow import NativeFile, fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Payloads below this size are always stored, since a reference would hardly be smaller.
LEAST_SHARED = 100
#: Bytes of records after which an archive member is closed, and bytes read at once.
MEMBER_BYTES = 8 << 20
READ_BYTES = 4 << 20
INDEX = "indexes/index.cdxj"
CAPTURE_DATE = "1970-01-01T00:00:00Z"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = (
    "uri string, record_id string, record_type string, refers_to string, digest string, size long, payload binary"
)


@dataclass
class Member:
    """A stored member of a package: its data lie at ``start``, ``size`` bytes long."""

    name: str
    start: int
    size: int


def read_at(file: NativeFile, start: int, size: int) -> bytes:
    file.seek(start)
    data = file.read(size)
    if len(data) != size:
        raise ValueError("the package ends too early")
    return data


def read_directory(file: NativeFile) -> list[Member]:
    """The members of a ZIP package from its central directory, with ZIP64 fields where used.

    Members that are compressed or encrypted cannot be read by ranges and are an error.
    """
    file.seek(0, 2)
    length = file.tell()
    tail_at = max(0, length - 22 - 0xFFFF - 20)
    tail = read_at(file, tail_at, length - tail_at)
    end = tail.rfind(b"PK\5\6")
    if end < 0:
        raise ValueError("no ZIP directory found")
    count, size, start = struct.unpack_from("<HII", tail, end + 10)
    if end >= 20 and tail[end - 20 : end - 16] == b"PK\6\7":
        (at,) = struct.unpack_from("<Q", tail, end - 12)
        count, size, start = struct.unpack_from("<QQQ", read_at(file, at, 56), 32)
    directory, at, members = read_at(file, start, size), 0, []
    for _ in range(count):
        if directory[at : at + 4] != b"PK\1\2":
            raise ValueError("broken ZIP directory")
        flags, method = struct.unpack_from("<HH", directory, at + 8)
        packed, plain, n_name, n_extra, n_comment = struct.unpack_from("<IIHHH", directory, at + 20)
        (header,) = struct.unpack_from("<I", directory, at + 42)
        name = directory[at + 46 : at + 46 + n_name].decode()
        extra = directory[at + 46 + n_name : at + 46 + n_name + n_extra]
        plain, packed, header = large_fields(extra, plain, packed, header)
        if method or flags & 1:
            raise ValueError(f"{name} is not stored as it is")
        members.append(Member(name, header, packed))
        at += 46 + n_name + n_extra + n_comment
    return members


def large_fields(extra: bytes, *fields: int) -> list[int]:
    """Fields that are full of ones have their values in the ZIP64 block, in the same order."""
    at = 0
    while at + 4 <= len(extra):
        kind, size = struct.unpack_from("<HH", extra, at)
        if kind == 1:
            values = iter(struct.unpack_from(f"<{size // 8}Q", extra, at + 4))
            return [next(values) if field == 0xFFFFFFFF else field for field in fields]
        at += 4 + size
    return list(fields)


def data_start(file: NativeFile, member: Member) -> int:
    """Where a member's data begin: after its local header, whose fields can differ from the directory's."""
    n_name, n_extra = struct.unpack("<HH", read_at(file, member.start + 26, 4))
    return member.start + 30 + n_name + n_extra


class PackageSink:
    """Takes what zipfile writes and hands it out in rows, each followed by one line feed.

    Spark's text writer ends every row with a line feed. The positions told
    to zipfile count it, so that the directory stays right.
    """

    def __init__(self) -> None:
        self.parts: list[bytes] = []
        self.position = 0

    def write(self, data: bytes) -> int:
        self.parts.append(bytes(data))
        self.position += len(data)
        return len(data)

    def tell(self) -> int:
        return self.position

    def flush(self) -> None:
        """Nothing is held back."""

    def row(self) -> bytes:
        data, self.parts = b"".join(self.parts), []
        self.position += 1
        return data


def warc_record(page: dict, date: str) -> bytes:
    """One WARC record of a page: its payload after the HTTP header, or a reference to an equal one."""
    payload = page["payload"] or b""
    header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {page['size']}\r\n\r\n"
    block = header.encode() + (b"" if page["refers_to"] else payload)
    fields = {
        "WARC-Type": "revisit" if page["refers_to"] else "response",
        "WARC-Record-ID": f"<{page['record_id']}>",
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", page["uri"] or ""),
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if page["refers_to"]:
        fields |= {"WARC-Refers-To": f"<{page['refers_to']}>", "WARC-Profile": PROFILE}
    lines = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"


def packages(batches: Iterator[pd.DataFrame], date: str) -> Iterator[pd.DataFrame]:
    """The bytes of one package with all pages of a partition, in rows of about MEMBER_BYTES."""
    sink = PackageSink()
    package = zipfile.ZipFile(sink, "w", zipfile.ZIP_STORED)
    records: list[bytes] = []
    index: list[str] = []
    size = members = 0

    def close_member() -> bytes:
        package.writestr(zipfile.ZipInfo(f"archive/part-{members:05}.warc.gz"), b"".join(records))
        return sink.row()

    for batch in batches:
        for page in batch.to_dict("records"):
            record = gzip.compress(warc_record(page, date), 1, mtime=0)
            place = {"filename": f"part-{members:05}.warc.gz", "offset": size, "length": len(record)}
            index.append(f"{page['record_id']} {re.sub(r'[^0-9]', '', date)} {json.dumps(place)}\n")
            records.append(record)
            size += len(record)
            if size >= MEMBER_BYTES:
                yield pd.DataFrame({"value": [close_member()]})
                records, size, members = [], 0, members + 1
    if records:
        yield pd.DataFrame({"value": [close_member()]})
    if index:
        package.writestr(zipfile.ZipInfo(INDEX), "".join(index).encode())
        # The package's comment is the line feed that ends the last row.
        package.comment = b"\n"
        package.close()
        yield pd.DataFrame({"value": [sink.row()[:-1]]})


def write_packages(
    pages: DataFrame, page_id: Column, uri: Column, payload: Column, path: str, date: str = CAPTURE_DATE
) -> None:
    """Writes one WARC record per page into ZIP packages below ``path``, one package per task.

    Of pages with equal payloads of at least 100 bytes, the one with the
    smallest id keeps its payload and the others refer to it. A page that is
    listed more than once, or that has no id, is written as often as it is
    listed. Null payloads count as empty.
    """
    body = F.coalesce(payload.cast("binary"), F.lit(b""))
    rows = pages.select(page_id.cast("long").alias("page_id"), uri.alias("uri"), body.alias("payload"))
    rows = rows.select("*", F.sha2("payload", 256).alias("digest"), F.octet_length("payload").alias("size"))
    shared = rows.where(F.col("size") >= LEAST_SHARED).groupBy("digest")
    firsts = shared.agg(F.count("*").alias("n"), F.min("page_id").alias("first")).where("n > 1").drop("n")
    record_id = F.concat(F.lit("urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")))
    refers_to = F.when(F.col("page_id") > F.col("first"), F.concat(F.lit("urn:page:"), F.col("first")))
    records = rows.join(firsts, "digest", "left").select(
        record_id.alias("record_id"),
        refers_to.alias("refers_to"),
        "uri",
        "digest",
        "size",
        F.when(refers_to.isNull(), F.col("payload")).alias("payload"),
    )
    written = records.mapInPandas(lambda batches: packages(batches, date), "value binary")
    # The text writer copies the bytes of a string as they are.
    written.select(F.col("value").cast("string")).write.text(path)


def arrow_path(path: str) -> str:
    """A path as Hadoop writes it, in the form that Arrow knows: ``file:/a`` and ``s3a://b/a`` differ."""
    return re.sub(r"^s3[an]://", "s3://", re.sub(r"^file:/+", "file:///", path))


def open_package(path: str) -> NativeFile:
    """Opens a file of any store that Arrow reaches, for reads at any place."""
    store, name = fs.FileSystem.from_uri(arrow_path(path))
    return store.open_input_file(name)


def record_ranges(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Ranges of about READ_BYTES of each package, with the lengths of the records in them."""
    for batch in batches:
        for path in batch["path"]:
            with open_package(path) as file:
                members = read_directory(file)
                starts = {m.name.rpartition("/")[2]: data_start(file, m) for m in members}
                ranges: list[list] = []
                for member in members:
                    if not member.name.startswith("indexes/"):
                        continue
                    lines = read_at(file, data_start(file, member), member.size)
                    for line in lines.decode().splitlines():
                        place = json.loads(line[line.index("{") :])
                        at = starts[place["filename"]] + int(place["offset"])
                        last = ranges[-1] if ranges else None
                        if last and last[1] + last[3] == at and last[3] < READ_BYTES:
                            last[2].append(int(place["length"]))
                            last[3] += last[2][-1]
                        else:
                            ranges.append([path, at, [int(place["length"])], int(place["length"])])
                yield pd.DataFrame([r[:3] for r in ranges], columns=["path", "start", "lengths"])


def parse_record(data: bytes) -> dict:
    """The fields of one WARC record of an HTTP response; a reference has no payload."""
    head, _, block = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = block[: int(fields["Content-Length"])]
    headers, _, payload = block.partition(b"\r\n\r\n")
    return {
        "uri": fields["WARC-Target-URI"],
        "record_id": fields["WARC-Record-ID"].strip("<>"),
        "record_type": fields["WARC-Type"],
        "refers_to": fields.get("WARC-Refers-To", "").strip("<>") or None,
        "digest": fields["WARC-Payload-Digest"].rpartition(":")[2],
        "size": int(re.search(rb"(?i)content-length: *(\d+)", headers)[1]),
        "payload": None if fields["WARC-Type"] == "revisit" else payload,
    }


def read_ranges(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for path, start, lengths in zip(batch["path"], batch["start"], batch["lengths"]):
            with open_package(path) as file:
                data = memoryview(read_at(file, start, int(sum(lengths))))
            records, at = [], 0
            for length in lengths:
                record = zlib.decompress(data[at : at + length], wbits=31)
                records.append(parse_record(record))
                at += length
            yield pd.DataFrame(records)


def read_packages(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of all packages below ``path``, read by ranges and never unpacked.

    ``payload`` is null for records that refer to another one, whose id is
    then in ``refers_to``; ``digest`` and ``size`` are those that the record
    states for its full payload. A broken record is an error.
    """
    # Only the files' names are taken here; the column with their content is never asked for.
    files = spark.read.format("binaryFile").load(path).select("path")
    ranges = files.mapInPandas(record_ranges, "path string, start long, lengths array<int>")
    return ranges.repartition(F.col("path"), F.col("start")).mapInPandas(read_ranges, RECORDS)
