"""Web archives (WARC) in which repeated payloads are stored once.

Each page becomes one WARC record. Headers are shuffled by payload digest to
find, for every repeated payload, the record that keeps it; the others become
revisit records that refer to it. Payloads move only once, to be spread over
the archive files by page.
"""

from __future__ import annotations

import hashlib
import re
import zlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zoneflow.llm.storage import shared_folder
from zoneflow.settings import run_folder

_ARCHIVE_BYTES = 64_000_000
_SALTS = 32
_END = b"\r\n\r\n"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _described(pages: DataFrame) -> DataFrame:
    """Pages with their payload, its SHA-1 digest and its size in bytes."""
    payload = F.encode(F.coalesce("html", F.lit("")), "utf-8")
    return pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"), F.sha1(payload).alias("digest"), F.octet_length(payload).alias("bytes"))


def resolve_revisits(headers: DataFrame, least_bytes: int = 1000) -> DataFrame:
    """Which records revisit which others.

    ``headers`` has ``page_id``, ``digest`` and ``bytes``. Of records with the
    same digest and at least ``least_bytes`` bytes, the one with the largest
    ``page_id`` keeps the payload. Returns ``page_id``, ``digest`` and
    ``refers_to`` of all others, once each; a ``page_id`` may have several
    payloads. A very common payload is spread over several join keys.
    """
    large = headers.where((F.col("bytes") >= least_bytes) & F.col("page_id").isNotNull()).select("page_id", "digest").distinct()
    kept = large.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    kept = kept.select("digest", "refers_to", F.explode(F.sequence(F.lit(0), F.lit(_SALTS - 1))).alias("salt"))
    salted = large.withColumn("salt", F.pmod(F.xxhash64("page_id"), F.lit(_SALTS)).cast("int"))
    return salted.join(kept, ["digest", "salt"]).where("page_id != refers_to").select("page_id", "digest", "refers_to")


def _line(name: str, value: Column) -> Column:
    return F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))


def _identity(page: str) -> Column:
    return F.concat(F.lit("<urn:page:"), F.col(page).cast("string"), F.lit(">"))


def _record(date: str) -> Column:
    """The whole WARC record of a page as text, without the blank lines after it."""
    revisit = F.col("refers_to").isNotNull()
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"), _line("Content-Length", F.col("bytes").cast("string")), F.lit("\r\n")
    )
    length = F.octet_length(http) + F.when(revisit, 0).otherwise(F.col("bytes"))
    return F.concat(
        F.lit("WARC/1.1\r\n"),
        _line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        F.coalesce(_line("WARC-Record-ID", _identity("page_id")), F.lit("")),
        F.lit(f"WARC-Date: {date}\r\n"),
        F.coalesce(_line("WARC-Target-URI", F.regexp_replace("url", r"\s", "%20")), F.lit("")),
        _line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        F.when(revisit, F.concat(_line("WARC-Refers-To", _identity("refers_to")), F.lit(f"WARC-Profile: {_PROFILE}\r\n"))).otherwise(""),
        F.lit("Content-Type: application/http; msgtype=response\r\n"),
        _line("Content-Length", length.cast("string")),
        F.lit("\r\n"),
        http,
        F.when(revisit, "").otherwise(F.col("html")),
    )


def write_archives(pages: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write pages as compressed WARC files in which large repeated payloads occur once.

    ``pages`` has ``page_id``, ``url`` and ``html``; a null ``html`` is an empty
    payload, a null ``url`` gives no target line, and ``date`` goes into every
    header. There are as many files as keep each near 64 MB before compression.
    """
    described = _described(pages)
    total = described.select(F.sum("bytes")).first()[0] or 0
    revisits = resolve_revisits(described.drop("html", "url"))
    files = max(1 + total // _ARCHIVE_BYTES, int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    spread, revisits = (rows.repartition(files, "page_id", "digest") for rows in (described, revisits))
    records = spread.join(revisits.hint("merge"), ["page_id", "digest"], "left").select(_record(date).alias("value"))
    records.write.option("lineSep", _END.decode()).option("compression", "gzip").text(path)


def _records(content: bytes):
    """Headers and block of each record of an archive, compressed or not."""
    data = bytearray()
    while content[:2] == b"\x1f\x8b":
        member = zlib.decompressobj(31)
        data += member.decompress(content)
        content = member.unused_data
    view = bytes(data) or content
    at = 0
    while at < len(view):
        split = view.index(_END, at)
        headers = dict(re.findall(r"^([^:\r\n]+): ?([^\r\n]*)", view[at:split].decode("utf-8", "replace"), re.M))
        end = split + len(_END) + int(headers["Content-Length"])
        yield headers, view[split + len(_END) : end]
        at = end + len(_END)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Records of all WARC files below a folder.

    Returns ``page_id``, ``url``, ``payload_bytes`` and ``payload_digest`` (of
    the full payload, also where the record only refers to it), ``record_type``,
    ``refers_to`` and ``payload`` (null for revisits).
    """

    def page(identity: str | None) -> int | None:
        return int(identity.strip("<>").rpartition(":")[2]) if identity else None

    def parse(batches):
        for batch in batches:
            for content in batch.column("content"):
                rows = []
                for headers, block in _records(content.as_py()):
                    http, _, payload = block.partition(_END)
                    revisit = headers["WARC-Type"] == "revisit"
                    size = int(re.search(rb"Content-Length: (\d+)", http)[1]) if revisit else len(payload)
                    digest = headers["WARC-Payload-Digest"].partition(":")[2] if revisit else hashlib.sha1(payload).hexdigest()
                    rows.append(
                        {
                            "page_id": page(headers.get("WARC-Record-ID")),
                            "url": headers.get("WARC-Target-URI"),
                            "payload_bytes": size,
                            "payload_digest": digest,
                            "record_type": headers["WARC-Type"],
                            "refers_to": page(headers.get("WARC-Refers-To")),
                            "payload": None if revisit else payload,
                        }
                    )
                    if len(rows) == 500:
                        yield pa.RecordBatch.from_pylist(rows, fields)
                        rows = []
                yield pa.RecordBatch.from_pylist(rows, fields)

    text, number = pa.string(), pa.int64()
    fields = pa.schema(
        [("page_id", number), ("url", text), ("payload_bytes", number), ("payload_digest", text), ("record_type", text), ("refers_to", number), ("payload", pa.binary())]
    )
    schema = "page_id bigint, url string, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint, payload binary"
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    return files.select("content").mapInArrow(parse, schema)


def archived_pages(spark, tables_dir: str) -> DataFrame:
    """Write all pages to deduplicated archives and report what the archives hold."""
    path = run_folder(shared_folder(spark), "archive")
    write_archives(spark.read.parquet(f"{tables_dir}/pages.parquet"), path)
    return read_archives(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
