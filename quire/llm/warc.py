"""Web archives in the .warc.zst format: a writer and a checking reader.

An archive starts with a skippable frame that holds a compression dictionary; then
every WARC record is a Zstandard frame of its own, so a reader can start at any
record. Pages whose payload was stored before become revisit records, which name
the response record they repeat instead of holding the payload again.

The reader takes the dictionary from the leading frame, decodes one frame per
record and checks version, headers, block length, HTTP length and payload digest.
A record that fails raises ``ValueError``: a damaged archive never passes as a
short one.

Archives hold about ``ARCHIVE_BYTES`` of records, so neither writing nor reading
needs more memory than a few archives, and rows are written in a fixed order under
names that follow from it: a task that runs again after a lost executor writes the
same files.

Defined cases: a null payload is stored as an empty one; payloads below
``MIN_REVISIT_BYTES`` are never revisits; an empty table gives no archives; a
repeated page_id gives a record each time.
"""

from __future__ import annotations

import hashlib
import struct
import uuid
from collections.abc import Iterable, Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.functions.materialize import materialize, removing_shuffles, working_path
from quire.llm.tables import read_corpus

ARCHIVE_BYTES = 16 << 20
DICTIONARY_BYTES = 64 << 10
#: Bytes of records from which an archive's dictionary is trained.
TRAINING_BYTES = 2 << 20
MIN_REVISIT_BYTES = 100
#: Skippable frame with a dictionary, and the start of any Zstandard frame.
DICTIONARY_FRAME = 0x184D2A5D
ZSTD_FRAME = 0xFD2FB528
VERSION = b"WARC/1.1"
RECORD_ID = "<urn:page:{}>"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"


def _header_block(first: bytes, fields: Iterable[tuple[str, object]]) -> bytes:
    # Line ends in a value would start a new field.
    return b"\r\n".join([first, *(f"{k}: {' '.join(str(v).split())}".encode() for k, v in fields)]) + b"\r\n\r\n"


def format_record(page_id: int | None, url: str | None, payload: bytes | None, size: int, digest: str, refers_to: int | None) -> bytes:
    """One WARC record with its HTTP headers; a revisit has no payload but keeps its length."""
    http = _header_block(b"HTTP/1.1 200 OK", [("Content-Type", "text/html; charset=utf-8"), ("Content-Length", size)])
    block = http + (payload or b"") if refers_to is None else http
    fields = [("WARC-Type", "response" if refers_to is None else "revisit"), ("WARC-Record-ID", RECORD_ID.format("" if page_id is None else page_id))]
    if url:
        fields.append(("WARC-Target-URI", url))
    fields.append(("WARC-Payload-Digest", f"sha256:{digest}"))
    if refers_to is not None:
        fields += [("WARC-Refers-To", RECORD_ID.format(refers_to)), ("WARC-Profile", REVISIT_PROFILE)]
    fields += [("Content-Type", "application/http;msgtype=response"), ("Content-Length", len(block))]
    return _header_block(VERSION, fields) + block + b"\r\n\r\n"


def compress_archive(records: list[bytes]) -> bytes:
    """A dictionary frame, then one frame for each record."""
    samples, size = [], 0
    for record in records:
        if size >= TRAINING_BYTES:
            break
        samples.append(record[: 128 << 10])
        size += len(samples[-1])
    try:
        dictionary = zstandard.train_dictionary(min(DICTIONARY_BYTES, max(1024, size // 10)), samples)
    except zstandard.ZstdError:  # too few records to learn from
        dictionary = zstandard.ZstdCompressionDict(samples[0][:DICTIONARY_BYTES], dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    compressor = zstandard.ZstdCompressor(dict_data=dictionary, write_content_size=True, write_checksum=True)
    content = dictionary.as_bytes()
    return b"".join([struct.pack("<II", DICTIONARY_FRAME, len(content)), content, *map(compressor.compress, records)])


def decompress_archive(archive: bytes) -> Iterator[bytes]:
    """The records of an archive, decoded frame by frame."""
    at, dictionary = 0, None
    if len(archive) >= 8 and struct.unpack_from("<I", archive)[0] == DICTIONARY_FRAME:
        at = 8 + struct.unpack_from("<I", archive, 4)[0]
        content = archive[8:at]
        if content[:4] == struct.pack("<I", ZSTD_FRAME):  # the dictionary may itself be compressed
            content = zstandard.ZstdDecompressor().decompress(content)
        dictionary = zstandard.ZstdCompressionDict(content)
    decompressor = zstandard.ZstdDecompressor(dict_data=dictionary) if dictionary else zstandard.ZstdDecompressor()
    view = memoryview(archive)
    while at < len(archive):
        frame, parts, step = decompressor.decompressobj(), [], 1 << 14
        while not frame.eof:
            if at >= len(archive):
                raise ValueError("archive ends inside a record")
            parts.append(frame.decompress(view[at : at + step]))
            at += len(view[at : at + step])
        at -= len(frame.unused_data)
        yield b"".join(parts)


def _parse_headers(block: bytes, first: bytes) -> tuple[dict[str, str], bytes]:
    head, found, rest = block.partition(b"\r\n\r\n")
    start, *lines = head.split(b"\r\n")
    if not found or not start.startswith(first):
        raise ValueError(f"not a header block that starts with {first!r}")
    fields = {}
    for line in lines:
        name, colon, value = line.decode().partition(":")
        if not colon:
            raise ValueError(f"header without a colon: {name!r}")
        fields[name.lower()] = value.strip()
    return fields, rest


def _page_of(record_id: str) -> int | None:
    number = record_id.removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def parse_record(record: bytes) -> dict:
    """The checked content of one record."""
    fields, rest = _parse_headers(record, VERSION)
    missing = {"warc-type", "warc-record-id", "warc-payload-digest", "content-length"} - fields.keys()
    if missing:
        raise ValueError(f"record without {sorted(missing)}")
    length = int(fields["content-length"])
    if len(rest) != length + 4 or rest[length:] != b"\r\n\r\n":
        raise ValueError(f"record {fields['warc-record-id']} is not as long as it says")
    http, payload = _parse_headers(rest[:length], b"HTTP/1.1")
    size, digest, kind = int(http["content-length"]), fields["warc-payload-digest"].removeprefix("sha256:"), fields["warc-type"]
    if kind == "response" and (len(payload) != size or hashlib.sha256(payload).hexdigest() != digest):
        raise ValueError(f"record {fields['warc-record-id']} has another payload than it says")
    if kind not in ("response", "revisit") or (kind == "revisit" and (payload or "warc-refers-to" not in fields)):
        raise ValueError(f"record {fields['warc-record-id']} is no proper {kind}")
    return {
        "page_id": _page_of(fields["warc-record-id"]),
        "payload_bytes": size,
        "payload_digest": digest,
        "record_type": kind,
        "refers_to": _page_of(fields["warc-refers-to"]) if kind == "revisit" else None,
        "payload": payload if kind == "response" else None,
    }


def find_revisits(pages: DataFrame) -> DataFrame:
    """(page_id, repeats) of pages whose payload a page with a smaller id has.

    ``repeats`` maps the digest of such a payload to that page; a page_id may come with
    several payloads, of which only some were stored before.
    """
    payload = F.coalesce(F.col("html"), F.lit(""))
    digests = materialize(pages.where(F.octet_length(payload) >= MIN_REVISIT_BYTES).select("page_id", F.sha2(payload, 256).alias("digest")), "digests")
    # One row for each payload leaves the map side, however often it repeats.
    first = digests.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count(F.lit(1)).alias("n")).where("n > 1")
    revisits = digests.join(first, "digest").where("page_id > refers_to").select("page_id", F.struct("digest", "refers_to").alias("_repeat"))
    return revisits.groupBy("page_id").agg(F.map_from_entries(F.collect_set("_repeat")).alias("repeats"))


def write_archives(pages: DataFrame, folder: str) -> None:
    """Writes ``pages`` (page_id, url, html) as archives into the shared ``folder``."""
    spark = pages.sparkSession
    # Without rows there are no tasks, but readers still expect the folder.
    spark.range(0).write.mode("append").parquet(folder)
    payload = F.encode(F.coalesce(F.col("html"), F.lit("")), "UTF-8")
    rows = pages.select("page_id", "url", payload.alias("payload"), F.sha2(payload, 256).alias("digest"))
    # The payloads move once: the join finds them where the archives are written.
    rows = rows.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "page_id").join(find_revisits(pages), "page_id", "left")
    rows = rows.select(
        "page_id", "url", "payload", F.octet_length("payload").cast("long").alias("size"), "digest", F.try_element_at("repeats", F.col("digest")).alias("refers_to")
    )
    # In a fixed order a repeated task meets the same rows.
    rows = rows.withColumn("payload", F.when(F.col("refers_to").isNull(), F.col("payload"))).sortWithinPartitions("page_id", "digest", "url")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow import fs
        from pyspark import TaskContext

        system, root = fs.FileSystem.from_uri(folder if "://" in folder else f"file://{folder.removeprefix('file:')}")
        task, number, records, held = TaskContext.get().partitionId(), 0, [], 0

        def save() -> None:
            name = f"{root}/{task:06d}-{number:06d}.warc.zst"
            # Readers skip hidden names, so they never see half an archive.
            hidden = f"{root}/.{uuid.uuid4().hex}"
            with system.open_output_stream(hidden) as out:
                out.write(compress_archive(records))
            system.move(hidden, name)

        system.create_dir(root, recursive=True)
        for batch in batches:
            for start in range(0, batch.num_rows, 64):
                for row in batch.slice(start, 64).to_pylist():
                    records.append(format_record(row["page_id"], row["url"], row["payload"], row["size"], row["digest"], row["refers_to"]))
                    held += len(records[-1])
                    if held >= ARCHIVE_BYTES:
                        save()
                        number, records, held = number + 1, [], 0
        if records:
            save()
            number += 1
        yield pa.RecordBatch.from_pydict({"archives": pa.array([number], pa.int64())})

    with removing_shuffles(spark):
        rows.mapInArrow(write, "archives long").agg(F.sum("archives")).collect()


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """The records of all archives in ``folder`` (columns ``RECORDS``)."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.zst").load(folder).select("content")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary())])
        for batch in batches:
            for archive in batch.column(0):
                rows, held = [], 0
                for record in decompress_archive(archive.as_py()):
                    rows.append(parse_record(record))
                    held += len(record)
                    if held >= ARCHIVE_BYTES // 4:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    return files.mapInArrow(read, RECORDS)


def archive_pages(spark: SparkSession, location: str) -> DataFrame:
    """Writes all pages as archives into a new shared folder and returns what the reader finds there."""
    folder = working_path(spark, "warc")
    write_archives(read_corpus(spark, location, "pages", "page_id", "url", "html"), folder)
    return read_archives(spark, folder).drop("payload")
