"""Web pages as WARC files: the same pages always give the same files.

Pages are put in order of id and cut into shards of equal size, each of which one task
writes, starting a new file whenever the last has reached its compressed size.  A page
whose payload was seen under a smaller id becomes a revisit of that page.  Files are first
written under names of their own.  Those of tasks that succeeded get their final names, and
the manifest, written last, lists them: without it there is no archive.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.session import Stages, path_exists, run_folder

SHARD_BYTES = 128 << 20
FILE_BYTES = 64 << 20
# Part of each record that is not payload, roughly.
HEADER_BYTES = 1024
# Payloads with the most copies find their first page by a broadcast of at most so many rows;
# any other payload then has at most a thousandth of all pages.
FREQUENT_PAYLOADS = 1000
CAPTURED_AT = "1970-01-01T00:00:00Z"
IDENTICAL_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_NAMES = uuid.UUID("0f0d3a52-6a0e-5d0c-9a55-4e9a1c2f7b31")

MANIFEST = "shard long, file string, written_as string, records long, bytes long"
RECORDS = ("page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, "
           "payload binary")
# Payload read before a batch of records is handed on.
READ_BYTES = 16 << 20


def _file_system(folder: str) -> tuple[fs.FileSystem, str]:
    """The store behind a URI; Hadoop's names for S3 are understood too."""
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]://", "s3://", folder))


# --- Records ---------------------------------------------------------------------------------

def _digest(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _record_name(page_id: int | None) -> str:
    return f"<urn:uuid:{uuid.uuid5(RECORD_NAMES, str(page_id))}>"


def _record(fields: dict[str, object], block: bytes) -> bytes:
    """A compressed record; fields without a value are left out, control characters are escaped."""
    escaped = {k: re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", str(v)) if k.endswith("URI") else v
               for k, v in fields.items() if v is not None}
    head = "".join(f"{k}: {v}\r\n" for k, v in {**escaped, "Content-Length": len(block)}.items())
    return gzip.compress(b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n", mtime=0)


def page_record(page_id: int | None, url: str | None, payload: bytes, payload_bytes: int, digest: str,
                refers_to: int | None, captured_at: str) -> bytes:
    """The record of one page: a response with its payload, or a revisit of page ``refers_to`` without."""
    http = ("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {payload_bytes}\r\n\r\n").encode()
    block = http + (payload if refers_to is None else b"")
    revisit = {} if refers_to is None else {
        "WARC-Profile": IDENTICAL_PAYLOAD, "WARC-Refers-To": _record_name(refers_to), "Refers-To-Page": refers_to}
    return _record({"WARC-Type": "revisit" if revisit else "response", "WARC-Record-ID": _record_name(page_id),
                    "WARC-Date": captured_at, "WARC-Target-URI": url, "Page": page_id, **revisit,
                    "WARC-Payload-Digest": f"sha1:{digest}", "WARC-Block-Digest": f"sha1:{_digest(block)}",
                    "Content-Type": "application/http;msgtype=response"}, block)


def read_records(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of each record of a compressed archive, one at a time."""
    with gzip.GzipFile(fileobj=stream) as archive:
        while archive.readline():
            fields = {}
            while line := archive.readline().rstrip(b"\r\n"):
                name, value = line.decode().split(": ", 1)
                fields[name] = value
            block = archive.read(int(fields["Content-Length"]))
            archive.read(4)
            if fields.get("WARC-Block-Digest", "sha1:" + _digest(block)) != "sha1:" + _digest(block):
                raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
            yield fields, block


# --- Writing ---------------------------------------------------------------------------------

def _first_pages(payloads: DataFrame, stages: Stages, least_bytes: int) -> DataFrame:
    """``payloads`` with ``first``, the smallest page id of each payload, null for payloads too small to share."""
    shared = stages.save(payloads.where(F.col("bytes") >= least_bytes).groupBy("payload").agg(
        F.min("page_id").alias("first"), F.count("*").alias("copies")).where("copies > 1"))
    frequent = F.broadcast(shared.orderBy(F.desc("copies")).limit(FREQUENT_PAYLOADS)).drop("copies")
    return payloads.join(frequent, "payload").unionByName(
        payloads.join(frequent, "payload", "left_anti").join(shared.drop("copies"), "payload", "left"))


def _shard_starts(payloads: DataFrame, stages: Stages, shard_bytes: int) -> np.ndarray:
    """The place at which each shard starts, given the bytes at every place."""
    at = stages.save(payloads.groupBy("place").agg(F.sum(F.col("bytes") + HEADER_BYTES).alias("bytes"))
                     .repartitionByRange("place").withColumn("part", F.spark_partition_id()))
    parts = at.groupBy("part").agg(F.sum("bytes").alias("own")).withColumn(
        "before", F.sum("own").over(Window.orderBy("part")) - F.col("own"))
    until = F.col("before") + F.sum("bytes").over(Window.partitionBy("part").orderBy("place"))
    starts = (at.join(parts, "part").withColumn("shard", F.floor((until - F.col("bytes")) / shard_bytes))
              .groupBy("shard").agg(F.min("place").alias("place")).orderBy("shard").collect())
    return np.array([r.place for r in starts], np.int64)


def _write_files(folder: str, file_bytes: int, captured_at: str) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = _file_system(folder)
        shard = out = plan = None
        number = records = size = 0

        def finished() -> pa.RecordBatch:
            out.close()
            return pa.RecordBatch.from_pylist([{"shard": shard, "file": name, "written_as": own, "records": records,
                                                "bytes": size}], schema=pa.schema(
                [("shard", pa.int64()), ("file", pa.string()), ("written_as", pa.string()), ("records", pa.int64()),
                 ("bytes", pa.int64())]))

        for batch in batches:
            for i in range(batch.num_rows):
                value = lambda column: batch.column(column)[i].as_py()
                if value("html") is None:   # says how to write the pages that follow
                    plan = value("bytes"), base64.b32encode(value("sha1")).decode(), value("first")
                    continue
                if out and (value("shard") != shard or size >= file_bytes):
                    yield finished()
                    out = None
                if not out:
                    number = number + 1 if value("shard") == shard else 0
                    shard, records, size = value("shard"), 0, 0
                    name, own = f"pages-{shard:06d}-{number:04d}.warc.gz", uuid.uuid4().hex
                    out = store.open_output_stream(f"{path}/{own}")
                    size += out.write(_record({"WARC-Type": "warcinfo", "WARC-Record-ID": _record_name(name),
                                               "WARC-Date": captured_at, "WARC-Filename": name,
                                               "Content-Type": "application/warc-fields"}, b"format: WARC File Format 1.1\r\n"))
                page_id, (length, digest, first) = value("page_id"), plan
                size += out.write(page_record(page_id, value("url"), value("html"), length, digest,
                                              None if first == page_id else first, captured_at))
                records += 1
        if out:
            yield finished()
    return run


def _name_files(written: str, target: str) -> Callable:
    """Moves each file to its final name; one that was moved by an earlier try of the task is left alone."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (store, source), (_, goal) = _file_system(written), _file_system(target)
        for batch in batches:
            for own, name in zip(batch.column("written_as").to_pylist(), batch.column("file").to_pylist()):
                if store.get_file_info(f"{source}/{own}").type != fs.FileType.NotFound:
                    store.move(f"{source}/{own}", f"{goal}/{name}")
            yield batch
    return run


def write_archive(pages: DataFrame, target: str, stages: Stages, least_revisit_bytes: int = 0,
                  shard_bytes: int = SHARD_BYTES, file_bytes: int = FILE_BYTES, captured_at: str = CAPTURED_AT) -> None:
    """Write ``page_id, url, html`` as compressed WARC files and their ``manifest`` below the new folder ``target``.

    ``target`` is a URI or absolute path that all executors can write to.  A null ``html``
    is an empty payload, and a null ``url`` leaves its field out.  Of pages with equal
    payloads of at least ``least_revisit_bytes`` the one with the smallest id holds the
    payload and the others refer to it; rows repeated under that id all hold it, and rows
    without an id are written but referred to by none.  Other columns are ignored.
    """
    spark = pages.sparkSession
    if path_exists(spark, f"{target}/manifest"):
        raise FileExistsError(f"{target} already holds an archive")
    html = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    rows = pages.select("page_id", F.coalesce("page_id", F.lit(-2**63)).alias("place"), "url", html.alias("html")).withColumn(
        "payload", F.unhex(F.sha2("html", 256)))
    payloads = stages.save(rows.select("page_id", "place", "payload", F.octet_length("html").cast("long").alias("bytes"),
                                       F.unhex(F.sha1("html")).alias("sha1")))
    starts = _shard_starts(payloads, stages, shard_bytes)

    @F.pandas_udf("long")
    def shard_of(place: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(starts, place, side="right") - 1)

    # What is known of a page is sorted in right before it: texts move once, and no join is needed.
    both = rows.unionByName(_first_pages(payloads, stages, least_revisit_bytes), allowMissingColumns=True)
    dealt = (both.withColumn("shard", shard_of("place")).repartition(max(1, len(starts)), "shard")
             .sortWithinPartitions("shard", "place", "payload", F.col("html").isNotNull(), "url"))
    store, path = _file_system(target)
    written = f"{target}/written-{uuid.uuid4().hex}"
    store.create_dir(_file_system(written)[1], recursive=True)
    files = stages.save(dealt.mapInArrow(_write_files(written, file_bytes, captured_at), MANIFEST))
    files.mapInArrow(_name_files(written, target), MANIFEST).drop("written_as").write.parquet(f"{target}/manifest")
    store.delete_dir(_file_system(written)[1])


# --- Reading ---------------------------------------------------------------------------------

def _read_files(folder: str) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = _file_system(folder)
        schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                            ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())])
        number = lambda text: None if text is None else int(text)
        for name in (name for batch in batches for name in batch.column("file").to_pylist()):
            rows, size = [], 0
            with store.open_input_stream(f"{path}/{name}", compression=None) as stream:
                for fields, block in read_records(stream):
                    if fields["WARC-Type"] == "warcinfo":
                        continue
                    http, payload = block.split(b"\r\n\r\n", 1)
                    whole = fields["WARC-Type"] == "response"
                    rows.append({"page_id": number(fields.get("Page")), "url": fields.get("WARC-Target-URI"),
                                 "record_type": fields["WARC-Type"], "refers_to": number(fields.get("Refers-To-Page")),
                                 "payload_bytes": int(re.search(rb"Content-Length: (\d+)", http)[1]),
                                 "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:"),
                                 "payload": payload if whole else None})
                    size += len(payload)
                    if size >= READ_BYTES or len(rows) == 10_000:
                        yield pa.RecordBatch.from_pylist(rows, schema=schema)
                        rows, size = [], 0
            yield pa.RecordBatch.from_pylist(rows, schema=schema)
    return run


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Every page record of an archive: see ``RECORDS``; a revisit's ``payload`` is null, its size and digest are not.

    A record whose block doesn't match its digest fails the read.
    """
    files = spark.read.parquet(f"{folder}/manifest").select("file")
    return files.repartition(max(1, files.count())).mapInArrow(_read_files(folder), RECORDS)


def archived_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """All pages, written to an archive and read back from it."""
    stages, archive = Stages(spark, "web-archive"), run_folder(spark, "archives")
    write_archive(spark.read.parquet(f"{source_dir}/pages.parquet"), archive, stages)
    stages.close()
    return read_archive(spark, archive).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
