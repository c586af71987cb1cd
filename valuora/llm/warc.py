"""WARC archives with an index that comes first.

Pages are written as gzipped WARC records, one member each. The index table
holds every record's file, offset, length, URL and payload digest, so readers
select records there, sort their byte ranges and fetch neighbours in one read.

Of pages with equal payloads of at least ``min_revisit_bytes`` bytes, the one
with the smallest id is a response and the others revisit it, without storing
the payload again. Null payloads are empty. Rows that repeat the smallest id
are responses too, as are rows without an id. Line breaks in URLs become
spaces, and a null URL is empty.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from valuora.llm.storage import coalesced_reads, open_folder, shared_folder, written

INDEX = ["page_id long", "file string", "offset long", "length long", "url string",
         "payload_digest string", "record_type string"]
RECORD = ["page_id long", "url string", "record_type string", "payload_digest string",
          "payload_bytes long", "refers_to long", "payload binary"]
_TYPES = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
ROWS_AT_ONCE = 64
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _batch(fields: list[str], rows: list[tuple]) -> pa.RecordBatch:
    names, types = zip(*(f.split() for f in fields), strict=True)
    return pa.RecordBatch.from_arrays(
        [pa.array(c, _TYPES[t]) for c, t in zip(zip(*rows, strict=True), types, strict=True)],
        names=names)


def payload_digest(payload: bytes) -> str:
    """Bare upper-case base32 SHA-1."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id}/{digest}')}>"


def warc_record(page_id: int | None, url: str, payload: bytes, refers_to: int | None,
                date: str) -> bytes:
    """A response record, or a revisit record without the payload if ``refers_to`` is given."""
    digest = payload_digest(payload)
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    body = http if refers_to is not None else http + payload
    head = {"WARC-Type": "response" if refers_to is None else "revisit",
            "WARC-Record-ID": _record_id(page_id, digest), "WARC-Date": date,
            "WARC-Target-URI": " ".join(url.splitlines()), "WARC-Payload-Digest": f"sha1:{digest}",
            "Content-Type": "application/http; msgtype=response", "Content-Length": str(len(body))}
    if page_id is not None:
        head["X-Page-ID"] = str(page_id)
    if refers_to is not None:
        head |= {"WARC-Profile": _REVISIT_PROFILE, "WARC-Refers-To": _record_id(refers_to, digest),
                 "X-Refers-To-Page-ID": str(refers_to)}
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items())
    return f"WARC/1.1\r\n{lines}\r\n".encode() + body + b"\r\n\r\n"


def parse_record(record: bytes) -> tuple:
    """The fields of RECORD from an unpacked record; a revisit's payload is null."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    sizes = dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:])
    number = lambda name: int(fields[name]) if name in fields else None
    revisit = fields["WARC-Type"] == "revisit"
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if not revisit and payload_digest(payload) != digest:
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    return (number("X-Page-ID"), fields["WARC-Target-URI"], fields["WARC-Type"], digest,
            int(sizes["Content-Length"]), number("X-Refers-To-Page-ID"), None if revisit else payload)


def revisits(pages: DataFrame, min_revisit_bytes: int = 0) -> DataFrame:
    """page_id, digest and refers_to of every page whose payload a smaller id already has."""
    html = F.coalesce("html", F.lit(""))
    known = written(pages.select("page_id", F.sha1(html.cast("binary")).alias("digest"),
                                 F.octet_length(html).alias("bytes"))
                    .where(F.col("bytes") >= min_revisit_bytes), "page-digests")
    first = (known.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n"))
             .where("n > 1").drop("n"))
    return (known.join(first, "digest").where("page_id > refers_to")
            .select("page_id", "digest", "refers_to").distinct())


def write_archives(pages: DataFrame, folder: str, min_revisit_bytes: int = 0,
                   date: datetime | None = None) -> DataFrame:
    """Write ``pages`` (page_id, url, html) as archives in ``folder`` and return their index."""
    spark = pages.sparkSession
    stamp = (date or datetime.now(UTC)).strftime("%Y-%m-%dT%H:%M:%SZ")
    files, root = open_folder(folder)
    files.create_dir(f"{root}/archives", recursive=True)
    source = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    joined = (source.withColumn("digest", F.sha1(F.col("html").cast("binary")))
              .join(revisits(pages, min_revisit_bytes), ["page_id", "digest"], "left")
              .select("page_id", "url", "html", "refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, out, offset = TaskContext.get(), None, 0
        name = f"{folder}/archives/{task.partitionId():06d}-{task.taskAttemptId()}.warc.gz"
        task_files, path = open_folder(name)
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                rows = []
                for r in batch.slice(at, ROWS_AT_ONCE).to_pylist():
                    payload, url = r["html"].encode(), r["url"] or ""
                    data = gzip.compress(warc_record(r["page_id"], url, payload, r["refers_to"],
                                                     stamp), 3, mtime=0)
                    out = out or task_files.open_output_stream(path, compression=None)
                    out.write(data)
                    rows.append((r["page_id"], name, offset, len(data), r["url"],
                                 payload_digest(payload),
                                 "response" if r["refers_to"] is None else "revisit"))
                    offset += len(data)
                yield _batch(INDEX, rows)
        if out:
            out.close()

    joined.mapInArrow(write, ", ".join(INDEX)).write.parquet(f"{folder}/index")
    return spark.read.parquet(f"{folder}/index")


def read_records(selected: DataFrame) -> DataFrame:
    """The records that rows of an index name, read in file order by coalesced byte ranges."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(at, ROWS_AT_ONCE).to_pylist()
                wanted = ((r["file"], r["offset"], r["length"], None) for r in part)
                yield _batch(RECORD, [parse_record(gzip.decompress(data))
                                      for data, _ in coalesced_reads(wanted)])

    return (selected.select("file", "offset", "length").sortWithinPartitions("file", "offset")
            .mapInArrow(read, ", ".join(RECORD)))


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages and report on what the archives give back, one row per page."""
    index = write_archives(spark.read.parquet(f"{data_dir}/pages.parquet"),
                           shared_folder(spark, "archives"))
    return read_records(index).select("page_id", "payload_bytes", "payload_digest", "record_type",
                                      "refers_to", "url")
