"""WARC archives compressed record by record with a shared Zstandard dictionary.

The dictionary is built from records of the same collection and stored in a skippable frame at
the head of each file, so a file can be read on its own and every record on its own. Pages with
a payload that another record holds become revisit records without it.
"""

from __future__ import annotations

import hashlib
import io
import struct
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import run_folder, stored

SKIPPABLE = 0x184D2A5D
LEVEL = 3
LEAST_SHARED = 100
FILE_BYTES = 256 << 20
DICTIONARY_BYTES = 64 << 10
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = ("page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary")


def build_dictionary(pages: DataFrame, records: int = 1000, most: int = 16 << 10) -> bytes:
    """A dictionary from the first ``most`` bytes of ``records`` pages, chosen by hash; empty for an empty table."""
    heads = pages.where("octet_length(html) > 0").select("page_id", F.substring(F.col("html").cast("binary"), 1, most).alias("head"))
    rows = heads.select(F.xxhash64("page_id", "head").alias("drawn"), "head")
    # tasks send only numbers to be drawn from; heads follow for those drawn, one for each number
    drawn = pages.sparkSession.createDataFrame(rows.select("drawn").orderBy("drawn").limit(records).collect(), "drawn long")
    found = rows.join(F.broadcast(drawn.distinct()), "drawn").groupBy("drawn").agg(F.min("head").alias("head"))
    samples = [bytes(r["head"]) for r in found.orderBy("drawn").collect()]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except (zstandard.ZstdError, ValueError):  # too few or too small samples: their own bytes serve as the dictionary
        return b"".join(samples)[-DICTIONARY_BYTES:]


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, first: int | None, date: str) -> bytes:
    """One WARC record; ``first`` names the page that holds the same payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if first is not None else http + payload
    fields = [f"WARC-Type: {'response' if first is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
              f"WARC-Date: {date}", f"WARC-Payload-Digest: sha256:{digest}", "Content-Type: application/http; msgtype=response"]
    if url is not None:
        fields.append(f"WARC-Target-URI: {quote(url, safe=':/?#[]@!$&()*+,;=%~')}")
    if first is not None:
        fields += [f"WARC-Refers-To: <urn:page:{first}>", f"WARC-Profile: {IDENTICAL}"]
    return "\r\n".join(["WARC/1.1", *fields, f"Content-Length: {len(block)}", "", ""]).encode() + block + b"\r\n\r\n"


def mark_revisits(pages: DataFrame) -> DataFrame:
    """Add ``digest`` and ``first``: the smallest page with the same payload, where that is another page."""
    payload = F.coalesce("html", F.lit(""))
    pages = pages.select("page_id", "url", payload.alias("html"), F.sha2(payload, 256).alias("digest"))
    same = pages.where(F.octet_length("html") >= LEAST_SHARED).groupBy("digest").agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("pages")).where("pages > 1")
    joined = pages.join(same.select("digest", "first"), "digest", "left")
    return joined.withColumn("first", F.when(~F.col("first").eqNullSafe(F.col("page_id")), F.col("first")))


def write_archives(pages: DataFrame, folder: str | None = None, date: str = "2024-01-01T00:00:00Z") -> DataFrame:
    """Archive every row of ``pages`` (``page_id``, ``url``, ``html``); null html is an empty payload.

    Files go to ``folder``, a place that all workers share, by default a fresh one below the
    checkpoint folder. Of pages with equal payloads of 100 bytes or more, the one with the smallest
    id holds the payload. Returns the list of files as ``path, records``. Files of failed or repeated
    tasks are not in it. An empty table gives an empty list.
    """
    spark = pages.sparkSession
    folder = folder or run_folder(spark, "archives")
    words = spark.sparkContext.broadcast(build_dictionary(pages))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = fs.FileSystem.from_uri(folder)
        system.create_dir(root, recursive=True)
        shared = zstandard.ZstdCompressionDict(words.value)
        packer = zstandard.ZstdCompressor(level=LEVEL, dict_data=shared) if words.value else zstandard.ZstdCompressor(level=LEVEL)
        name, out, records, size = "", None, 0, 0
        for batch in batches:
            for row in batch.to_pylist():
                if out is None:
                    name = f"{uuid.uuid4().hex}.warc.zst"
                    out, records, size = system.open_output_stream(f"{root}/{name}"), 0, 0
                    out.write(struct.pack("<II", SKIPPABLE, len(words.value)) + words.value)
                packed = packer.compress(record(row["page_id"], row["url"], row["html"].encode(), row["digest"], row["first"], date))
                out.write(packed)
                records, size = records + 1, size + len(packed)
                if size >= FILE_BYTES:
                    out.close()
                    out = None
                    yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "records": [records]})
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "records": [records]})

    return stored(mark_revisits(pages).select("page_id", "url", "html", "digest", "first").mapInArrow(write, "path string, records long"), "archive-list")


def records_of(stream) -> Iterator[dict]:
    """Read one archive record by record; memory holds one record at a time."""
    _, size = struct.unpack("<II", stream.read(8))
    words = stream.read(size)
    reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(words)) if words else zstandard.ZstdDecompressor()
    plain = io.BufferedReader(reader.stream_reader(stream, read_across_frames=True), 1 << 20)

    def fields() -> dict[str, str]:
        lines = iter(lambda: plain.readline().rstrip(b"\r\n"), b"")
        return dict(line.decode().split(": ", 1) for line in lines)

    def page(field: str | None) -> int | None:
        number = (field or "").removeprefix("<urn:page:").removesuffix(">")
        return int(number) if number else None

    while plain.readline():
        head = fields()
        plain.readline()
        http = fields()
        length, response = int(http["Content-Length"]), head["WARC-Type"] == "response"
        payload = plain.read(length) if response else None
        plain.read(4)
        yield {"page_id": page(head["WARC-Record-ID"]), "url": head.get("WARC-Target-URI"), "record_type": head["WARC-Type"],
               "refers_to": page(head.get("WARC-Refers-To")), "payload_bytes": length, "payload": payload,
               "payload_digest": hashlib.sha256(payload).hexdigest() if response else head["WARC-Payload-Digest"].removeprefix("sha256:")}


def read_archives(files: DataFrame, payloads: bool = True) -> DataFrame:
    """The records of all archives listed in ``files`` (column ``path``); see ``RECORDS``.

    Size and digest are those of the full payload, also for revisits, whose ``payload`` is null.
    """
    schema = RECORDS if payloads else RECORDS.removesuffix(", payload binary")
    names = [x.split()[0] for x in schema.split(", ")]
    kinds = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    types = [kinds[x.split()[1]] for x in schema.split(", ")]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (p for batch in batches for p in batch["path"].to_pylist()):
            system, name = fs.FileSystem.from_uri(path)
            rows, size = [], 0
            with system.open_input_stream(name) as stream:
                for row in records_of(stream):
                    rows.append(row)
                    size += row["payload_bytes"] if payloads else 1000
                    if size > 8 << 20:
                        yield pa.RecordBatch.from_arrays([pa.array([r[n] for r in rows], t) for n, t in zip(names, types)], names)
                        rows, size = [], 0
            yield pa.RecordBatch.from_arrays([pa.array([r[n] for r in rows], t) for n, t in zip(names, types)], names)

    return files.select("path").repartition(files.sparkSession.sparkContext.defaultParallelism).mapInArrow(read, schema)
