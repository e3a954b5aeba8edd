"""WARC archives in which equal payloads are stored once.

Records are described by their headers alone while duplicates are resolved: the headers meet by
payload digest, and every record but the first with that digest becomes a revisit that refers to
it.  Payloads are then written next to fresh headers, or left out where a record is a revisit.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtlake.llm.tables import table, written
from courtlake.session import new_run_dir

#: Payloads below this size are always stored: a revisit record would not be smaller.
MIN_REVISIT_BYTES = 100
#: Records per archive file at most.
FILE_RECORDS = 1_000
RECORD_START, LINE, RECORD_END = "WARC/1.0", "\r\n", "\r\n\r\n"
ID_PREFIX = "urn:page:"

RECORD_FIELDS = [("record_id", "long"), ("record_type", "string"), ("refers_to", "long"), ("url", "string"),
                 ("payload_digest", "string"), ("payload_bytes", "long"), ("payload", "binary")]


def with_headers(pages: DataFrame) -> DataFrame:
    """record_id, url, payload, payload_bytes and payload_digest of ``pages`` (page_id, url, html).

    A null html is an empty payload.
    """
    payload = F.coalesce(F.col("html"), F.lit(""))
    return pages.select(F.col("page_id").alias("record_id"), "url", payload.alias("payload"),
                        F.octet_length(payload).cast("long").alias("payload_bytes"), F.sha2(payload, 256).alias("payload_digest"))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """``records`` with ``record_type`` and ``refers_to``.

    Of equal payloads of at least MIN_REVISIT_BYTES, the smallest record_id is the response and the
    others revisit it.  Only digests and ids are shuffled to find them; a digest that occurs once
    needs no join partner.
    """
    headers = records.where(F.col("payload_bytes") >= MIN_REVISIT_BYTES).select("payload_digest", "record_id")
    originals = written(headers.groupBy("payload_digest").agg(F.min("record_id").alias("original"), F.count(F.lit(1)).alias("n"))
                        .where("n > 1").select(F.col("payload_digest").alias("digest"), "original"), "warc-originals")
    revisits = F.col("original").isNotNull() & ~F.col("record_id").eqNullSafe(F.col("original"))
    return (records.drop("record_type", "refers_to")
            .join(originals, F.col("payload_digest") == F.col("digest"), "left")
            .withColumn("record_type", F.when(revisits, "revisit").otherwise("response"))
            .withColumn("refers_to", F.when(revisits, F.col("original"))).drop("digest", "original"))


def record_text(fetched: str) -> Column:
    """A record without its closing blank lines."""
    revisit = F.col("record_type") == "revisit"
    url = F.regexp_replace(F.coalesce(F.col("url"), F.lit("")), r"[\r\n]+", " ")
    block = F.concat(F.lit(f"HTTP/1.1 200 OK{LINE}Content-Type: text/html; charset=utf-8{LINE}Content-Length: "),
                     F.col("payload_bytes").cast("string"), F.lit(RECORD_END), F.when(revisit, "").otherwise(F.col("payload")))
    header = lambda name, value: F.when(value.isNotNull(), F.concat(F.lit(f"{LINE}{name}: "), value)).otherwise("")
    uri = lambda number: F.concat(F.lit(f"<{ID_PREFIX}"), number.cast("string"), F.lit(">"))
    return F.concat(
        F.lit(RECORD_START), header("WARC-Type", F.col("record_type")),
        header("WARC-Record-ID", uri(F.coalesce(F.col("record_id").cast("string"), F.lit("")))),
        header("WARC-Date", F.lit(fetched)), header("WARC-Target-URI", F.when(F.col("url").isNotNull(), url)),
        header("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("payload_digest"))),
        header("WARC-Refers-To", uri(F.col("refers_to"))),
        header("WARC-Profile", F.when(revisit, "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest")),
        F.lit(f"{LINE}Content-Type: application/http; msgtype=response{LINE}Content-Length: "),
        F.octet_length(block).cast("string"), F.lit(RECORD_END), block)


def write_archives(records: DataFrame, path: str, fetched: str) -> None:
    """Write resolved ``records`` as WARC files of at most FILE_RECORDS records under ``path``.

    ``fetched`` is the date that the fresh headers carry.  The writer ends every line with a record's
    closing blank lines, so a record is one line to it, whatever its payload holds.
    """
    (records.select(record_text(fetched).alias("value")).write
     .option("lineSep", RECORD_END).option("maxRecordsPerFile", FILE_RECORDS).text(path))


def parse_records(content: bytes) -> Iterator[tuple]:
    """The records of one archive file, found by their lengths and never by what a payload holds."""
    at, view = 0, memoryview(content)
    while at < len(content):
        body = content.index(RECORD_END.encode(), at) + len(RECORD_END)
        lines = content[at:body].decode().split(LINE)[1:-2]
        headers = dict(line.split(": ", 1) for line in lines)
        end = body + int(headers["Content-Length"])
        payload = content.index(RECORD_END.encode(), body) + len(RECORD_END)
        http = bytes(view[body:payload]).decode()
        number = lambda name: int(digits) if (digits := headers.get(name, "").strip("<>").removeprefix(ID_PREFIX)) else None
        yield (number("WARC-Record-ID"), headers["WARC-Type"], number("WARC-Refers-To"), headers.get("WARC-Target-URI"),
               headers["WARC-Payload-Digest"].removeprefix("sha256:"), int(re.search(r"Content-Length: (\d+)", http)[1]),
               None if headers["WARC-Type"] == "revisit" else bytes(view[payload:end]))
        at = end + len(RECORD_END)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of the archives under ``path``; a revisit has no payload of its own."""
    names = [name for name, _ in RECORD_FIELDS]
    schema = pa.schema(list(zip(names, [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary()])))

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                rows = list(parse_records(content.as_py()))
                for start in range(0, len(rows), FILE_RECORDS):
                    columns = zip(*rows[start:start + FILE_RECORDS])
                    yield pa.record_batch([pa.array(x, field.type) for x, field in zip(columns, schema)], schema=schema)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("content")
    return files.mapInArrow(parse, ", ".join(f"{name} {kind}" for name, kind in RECORD_FIELDS))


def restore_payloads(records: DataFrame) -> DataFrame:
    """``records`` as read, with the payload of each revisit taken from the response it refers to."""
    originals = (records.where("record_type = 'response'")
                 .select(F.col("record_id").alias("original_id"), F.col("payload").alias("original_payload")))
    return (records.join(originals, F.col("refers_to") == F.col("original_id"), "left")
            .withColumn("payload", F.coalesce("payload", "original_payload")).drop("original_id", "original_payload"))


def archive_pages(pages: DataFrame, fetched: str = "2025-01-01T00:00:00Z") -> DataFrame:
    """Write ``pages`` to new archives in the session's shared folder and return their records."""
    path = new_run_dir(pages.sparkSession, "warc")
    write_archives(resolve_revisits(with_headers(pages)), path, fetched)
    return read_archives(pages.sparkSession, path)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """How each crawled page is stored once equal payloads are archived a single time."""
    return archive_pages(table(spark, folder, "pages")).select(
        F.col("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")
