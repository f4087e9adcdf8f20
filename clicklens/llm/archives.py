"""Web archives (WARC) as Zstandard files that carry their own dictionary.

Each file begins with a skippable frame that holds a dictionary built from its
first records, followed by one frame for each record, so any record can be
read on its own. A page whose payload another page has already is a revisit of it.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote, unquote

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklens.llm import shared_arrays
from clicklens.llm.pieces import batch_of

#: Magic number of the skippable frame that holds a dictionary.
DICTIONARY_FRAME = 0x184D2A5D
#: Bytes of the dictionary, of the records it is built from, and of records after which a new file begins.
DICTIONARY_BYTES, SAMPLE_BYTES, FILE_BYTES = 64 << 10, 2 << 20, 256 << 20
#: Equal payloads from this size on are stored once.
LEAST_SHARED = 100

_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_READ = "record_id string, record_type string, url string, refers_to string, payload_digest string, payload_bytes long, payload binary"


def _dictionary(records: list[bytes]) -> zstandard.ZstdCompressionDict:
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, records, level=3)
    except zstandard.ZstdError:  # too few records to learn from: they serve as they are
        return zstandard.ZstdCompressionDict(b"".join(records)[:DICTIONARY_BYTES].ljust(8, b" "), dict_type=zstandard.DICT_TYPE_RAWCONTENT)


def record(record_id: str, url: str | None, payload: bytes, size: int, digest: str, refers_to: str | None, date: str) -> bytes:
    """One archive record with an HTTP response; a revisit has the response's header alone."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    fields = [("WARC-Type", "response" if refers_to is None else "revisit"), ("WARC-Record-ID", f"<urn:page:{quote(record_id, safe='')}>"), ("WARC-Date", date)]
    if url is not None:
        fields.append(("WARC-Target-URI", quote(url, safe=":/?#[]@!$&'()*+,;=%~")))
    if refers_to is not None:
        fields += [("WARC-Profile", _REVISIT), ("WARC-Refers-To", f"<urn:page:{quote(refers_to, safe='')}>")]
    fields += [("WARC-Payload-Digest", f"sha256:{digest}"), ("Content-Type", "application/http;msgtype=response"), ("Content-Length", str(len(block)))]
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields).encode() + b"\r\n" + block + b"\r\n\r\n"


def _write(folder: str, date: str):
    schema = pa.schema([("file", pa.string()), ("records", pa.int64())])

    def save(records: list[bytes], more: Iterator[bytes]) -> tuple[str, int]:
        """Write one file: the given records, then further ones until it is large."""
        store, path = fs.FileSystem.from_uri(folder)
        store.create_dir(path, recursive=True)
        name = f"{uuid.uuid4().hex}.warc.zst"
        dictionary = _dictionary(records)
        packer = zstandard.ZstdCompressor(level=3, dict_data=dictionary)
        size, n = 0, 0
        with store.open_output_stream(f"{path}/{name}") as out:
            raw = dictionary.as_bytes()
            out.write(struct.pack("<II", DICTIONARY_FRAME, len(raw)) + raw)
            for source in (records, more):
                for one in source:
                    out.write(packer.compress(one))
                    size, n = size + len(one), n + 1
                    if source is more and size >= FILE_BYTES:
                        break
        return name, n

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made = (
            record(*(x.as_py() for x in row), date)
            for batch in batches
            for row in zip(batch["id"], batch["url"], batch["payload"], batch["size"], batch["digest"], batch["refers_to"], strict=True)
        )
        while True:
            sample, size = [], 0
            for one in made:
                sample.append(one)
                size += len(one)
                if size >= SAMPLE_BYTES:
                    break
            if not sample:
                return
            name, n = save(sample, made)
            yield batch_of({"file": [name], "records": [n]}, schema)

    return write


def write_archives(pages: DataFrame, folder: str, *, id_column: str = "page_id", url_column: str = "url", payload_column: str = "html") -> DataFrame:
    """Archive every row as one record below ``folder`` and return the files: ``file`` and ``records``.

    Of rows with equal payloads of at least ``LEAST_SHARED`` bytes the one with
    the smallest id is a response, and the others are revisits of it; rows that
    repeat that id are responses too. A null payload counts as empty; a null
    address is left out. Other columns are not read. The list of files is
    stored in the folder, so a task that ran twice leaves no record twice.
    """
    spark = pages.sparkSession
    payload = F.coalesce(F.encode(F.col(payload_column).cast("string"), "UTF-8"), F.lit(b""))
    rows = pages.select(F.col(id_column).alias("id"), F.col(url_column).cast("string").alias("url"), payload.alias("payload"))
    rows = rows.withColumns({"size": F.octet_length("payload").cast("long"), "digest": F.sha2("payload", 256)})
    shared = rows.where(F.col("size") >= LEAST_SHARED).groupBy("digest").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last").select("digest", "first")
    known = rows.join(shared, "digest", "left").withColumn("refers_to", F.when(F.col("id") != F.col("first"), F.col("first").cast("string")))
    full = shared_arrays.qualified(spark, folder)
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    out = known.select(F.coalesce(F.col("id").cast("string"), F.lit("")).alias("id"), "url", F.when(F.col("refers_to").isNull(), F.col("payload")).otherwise(F.lit(b"")).alias("payload"), "size", "digest", "refers_to")
    out.mapInArrow(_write(f"{full}/records", date), "file string, records long").write.parquet(f"{folder}/files")
    return spark.read.parquet(f"{folder}/files")


def frames(source) -> Iterator[bytes]:
    """The records of an open archive, one after another."""
    kind, size = struct.unpack("<II", source.read(8))
    if kind != DICTIONARY_FRAME:
        raise ValueError("the archive has no dictionary frame")
    raw = source.read(size)
    full = raw[:4] == struct.pack("<I", 0xEC30A437)
    unpacker = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(raw, dict_type=zstandard.DICT_TYPE_FULLDICT if full else zstandard.DICT_TYPE_RAWCONTENT))
    rest = source.read(1 << 16)
    while rest:
        frame, parts = unpacker.decompressobj(), []
        while not frame.eof:
            if not rest:
                raise ValueError("the archive ends within a record")
            parts.append(frame.decompress(rest))
            rest = frame.unused_data if frame.eof else source.read(1 << 16)
        rest = rest or source.read(1 << 16)
        yield b"".join(parts)


def parse(raw: bytes) -> dict[str, object]:
    """The fields and the payload of a record made by ``record``."""
    head, _, rest = raw.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[: int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    size = int(dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:])["Content-Length"])

    def page(name: str) -> str | None:
        return unquote(fields[name][len("<urn:page:") : -1]) if name in fields else None

    revisit = fields["WARC-Type"] == "revisit"
    return {"record_id": page("WARC-Record-ID"), "record_type": fields["WARC-Type"], "url": fields.get("WARC-Target-URI"), "refers_to": page("WARC-Refers-To"), "payload_digest": fields["WARC-Payload-Digest"].split(":")[1], "payload_bytes": size, "payload": None if revisit else payload}


def read_archives(files: DataFrame, folder: str) -> DataFrame:
    """Read the records of archives back; a revisit has no payload, but its size and digest."""
    full = shared_arrays.qualified(files.sparkSession, folder)
    text, whole = pa.string(), pa.int64()
    schema = pa.schema([("record_id", text), ("record_type", text), ("url", text), ("refers_to", text), ("payload_digest", text), ("payload_bytes", whole), ("payload", pa.binary())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(f"{full}/records")
        for batch in batches:
            for name in batch.column(0).to_pylist():
                rows, size = [], 0
                with store.open_input_stream(f"{path}/{name}") as source:
                    for raw in frames(source):
                        rows.append(parse(raw))
                        size += len(raw)
                        if size >= 4 << 20:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema)

    # The names are few bytes, so without a number Spark would give all files to one task.
    return files.select("file").repartition(max(files.count(), 1), "file").mapInArrow(read, _READ)
