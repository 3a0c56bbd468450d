"""WARC archives in which a payload is stored once.

Digests of the payloads are grouped to find the first page of each; later
pages with the same payload become revisit records that name it. Only digests
and ids are shuffled for this, and the pages themselves only if there are too
many revisits to send to every task.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.llm.common import saved

LINE = "\r\n"
TERMINATOR = LINE * 2
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_ID = "urn:page:"
#: Bytes of compressed records in a file, unless a single record is longer; the reader holds one file at a time.
FILE_BYTES = 32 << 20
MEMBER_BYTES = (1 << 24) - 1
#: Bytes handed to the decompressor at a time, and of payloads put into one batch of rows.
READ_BYTES = 1 << 14
BATCH_BYTES = 16 << 20


def resolve_revisits(pages: DataFrame, least_bytes: int = 100) -> DataFrame:
    """(page_id, refers_to) of pages whose payload an earlier id has already.

    ``pages`` has page_id and html. Payloads under ``least_bytes`` bytes are
    never revisited. Rows that repeat the first page's id are no revisits.
    """
    headers = pages.where(F.octet_length("html") >= least_bytes).select("page_id", F.sha2("html", 256).alias("digest"))
    firsts = headers.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count(F.lit(1)).alias("n")).where("n > 1")
    firsts = saved(firsts.drop("n"), "repeated-payloads")
    return headers.join(firsts, "digest").where("page_id != refers_to").select("page_id", "digest", "refers_to")


def _record(date: str) -> Column:
    """A record's header and content block, without the two line ends after it."""
    revisit = F.col("refers_to").isNotNull()
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{LINE}Content-Type: text/html; charset=utf-8{LINE}Content-Length: "),
                    F.octet_length("html").cast("string"), F.lit(TERMINATOR))
    length = F.octet_length(http) + F.when(revisit, 0).otherwise(F.octet_length("html"))
    address = F.regexp_replace(F.coalesce("url", F.lit("about:blank")), r"[\x00-\x20\x7F]", "%20")
    fields = [
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit(f"WARC-Record-ID: <{RECORD_ID}"), F.col("page_id").cast("string"), F.lit(">")),
        F.lit(f"WARC-Date: {date}"),
        F.concat(F.lit("WARC-Target-URI: "), address),
        F.concat(F.lit("WARC-Payload-Digest: sha256:"), F.sha2("html", 256)),
        F.when(revisit, F.concat(F.lit(f"WARC-Profile: {PROFILE}{LINE}WARC-Refers-To: <{RECORD_ID}"), F.col("refers_to").cast("string"), F.lit(">"))),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), length.cast("string")),
    ]
    return F.concat(F.concat_ws(LINE, *fields), F.lit(TERMINATOR), http, F.when(revisit, "").otherwise(F.col("html")))


def _zipped(record: bytes) -> bytes:
    """A record as gzip members, without the zero byte at the end."""
    members = []
    for at in range(0, len(record), MEMBER_BYTES):
        packer = zlib.compressobj(wbits=31)
        members.append(packer.compress(record[at:at + MEMBER_BYTES]) + packer.flush())
    return b"".join(members)[:-1]


def write_archives(pages: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z", least_bytes: int = 100,
                   file_bytes: int = FILE_BYTES) -> None:
    """Write one record per page to new gzipped WARC files of about ``file_bytes`` at most.

    ``pages`` has page_id, url and html; other columns are ignored. A null html
    is an empty payload, a null address becomes ``about:blank``, and rows with a
    null id are left out. ``date`` is the time of archiving to state in records.
    """
    pages = pages.where("page_id is not null").select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    revisits = saved(resolve_revisits(pages, least_bytes), "revisits").distinct()
    pages = pages.withColumn("digest", F.sha2("html", 256)).join(revisits, ["page_id", "digest"], "left")

    def members(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        volume, size = 0, 0
        for frame in frames:
            zipped, volumes = [_zipped(bytes(record) + TERMINATOR.encode()) for record in frame["record"]], []
            for member in zipped:
                if size and size + len(member) > file_bytes:
                    volume, size = volume + 1, 0
                size += len(member)
                volumes.append(volume)
            yield pd.DataFrame({"member": zipped, "volume": volumes})

    zipped = pages.select(_record(date).cast("binary").alias("record")).mapInPandas(members, "member binary, volume int")
    zipped.select(F.col("member").cast("string"), "volume").write.partitionBy("volume").option("lineSep", "\0").text(path)


def _member(content: memoryview, at: int) -> tuple[bytes, int]:
    """What the gzip member at a position holds, and where the next one starts."""
    unpacker, parts = zlib.decompressobj(wbits=31), []
    while not unpacker.eof:
        piece = content[at:at + READ_BYTES]
        if not piece:
            raise ValueError("the archive ends within a record")
        parts.append(unpacker.decompress(piece))
        at += len(piece) - len(unpacker.unused_data)
    return b"".join(parts), at


def record_at(content: bytes, at: int = 0) -> tuple[dict[str, str], bytes, int]:
    """Header fields and content block of the record at a position of an archive, and the position of the next."""
    view, record, end = memoryview(content), b"", -1
    while end < 0:
        more, at = _member(view, at)
        record += more
        end = record.find(TERMINATOR.encode())
    lines = record[:end].decode().split(LINE)
    if not lines[0].startswith("WARC/"):
        raise ValueError("no record at this position")
    fields = dict(line.split(": ", 1) for line in lines[1:])
    start = end + len(TERMINATOR)
    stop, parts = start + int(fields["Content-Length"]), [record]
    size = len(record)
    while size < stop + len(TERMINATOR):
        more, at = _member(view, at)
        parts.append(more)
        size += len(more)
    return fields, b"".join(parts)[start:stop], at


def _page(fields: dict[str, str], block: bytes) -> tuple:
    http, payload = block.split(TERMINATOR.encode(), 1)
    stated = fields["WARC-Payload-Digest"].removeprefix("sha256:")
    revisit = fields["WARC-Type"] == "revisit"
    size = int(http.decode().rpartition("Content-Length: ")[2])
    if not revisit and (len(payload) != size or hashlib.sha256(payload).hexdigest() != stated):
        raise ValueError(f"record {fields['WARC-Record-ID']} is damaged")
    number = int(fields["WARC-Record-ID"].strip("<>").removeprefix(RECORD_ID))
    refers_to = int(fields["WARC-Refers-To"].strip("<>").removeprefix(RECORD_ID)) if revisit else None
    return number, fields["WARC-Target-URI"], size, stated, fields["WARC-Type"], refers_to, None if revisit else payload


def read_archives(spark: SparkSession, path: str, payload: bool = True) -> DataFrame:
    """Read archives back, one row per record, checking each stored payload.

    Returns page_id, url, payload_bytes, payload_digest, record_type, refers_to,
    the record's place (``file`` and ``offset``, for :func:`record_at`) and, if
    asked for, the payload (null for revisits).
    """
    columns = ["page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload", "file", "offset"]

    def rows(found: list[tuple]) -> pd.DataFrame:
        frame = pd.DataFrame(found, columns=columns).astype({"refers_to": "Int64"})
        return frame if payload else frame.drop(columns="payload")

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for file, content in zip(frame["path"], frame["content"]):
                found, size, at = [], 0, 0
                while at < len(content):
                    fields, block, after = record_at(content, at)
                    page = _page(fields, block)
                    found.append((*(page if payload else (*page[:6], None)), file, at))
                    size, at = size + len(block) * payload, after
                    if size > BATCH_BYTES:
                        yield rows(found)
                        found, size = [], 0
                yield rows(found)

    schema = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, file string, offset long"
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("path", "content")
    return files.mapInPandas(read, schema + ", payload binary" * payload)
