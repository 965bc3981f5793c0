"""Web archives: write pages as WARC records with revisits, and read records back by verified chains.

A record's header gives its length and so the offset of its successor. The record mark may also occur inside a
payload, where the bytes after it may even look like a header. So each task lists every place that looks like a record
with the offset its header points to, and pointer jumping from the start of the file finds the places that
the chain of records really visits; all others are payload.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeline.llm.components import stored
from spokeline.operators.joins import broadcast_if_small
from spokeline.session import new_work_dir

#: Smaller payloads are stored again rather than referred to.
LEAST_REVISIT = 1000
#: Bytes of an archive file before compression, on average.
ARCHIVE_BYTES = 32 << 20

END = "\r\n\r\n"
HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8" + END
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_MARK = re.compile(rb"WARC/1\.[01]\r\n")
_FIELD = re.compile(rb"^([\w-]+):[ \t]*(.*?)[ \t]*\r?$", re.M)


def write_archives(pages: DataFrame, path: str, archive_bytes: int = ARCHIVE_BYTES) -> None:
    """Write a record for every row of ``pages`` (page_id, url, html) to gzip archives below ``path``.

    Of pages with equal payloads of at least ``LEAST_REVISIT`` bytes, that with the largest page_id is a response and the
    others are revisits of it. A null html is an empty payload, a null url leaves the target out.
    """
    html = F.coalesce("html", F.lit(""))
    rows = pages.select(
        "page_id", "url", html.alias("html"), F.sha1(html).alias("digest"), F.octet_length(html).alias("size")
    )
    keys = rows.select("page_id", "digest", "size")
    keys = stored(keys, new_work_dir(pages.sparkSession, "web_archive") + "/payloads")
    total = keys.agg(F.count(F.lit(1)).alias("n"), F.sum("size").alias("size")).first()
    same = keys.where(F.col("size") >= LEAST_REVISIT).groupBy("digest")
    same = same.agg(F.max("page_id").alias("first_id"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    rows = rows.join(broadcast_if_small(same), "digest", "left")
    revisit = F.coalesce(F.col("first_id") != F.col("page_id"), F.lit(False))

    def field(name: str, value: Column) -> Column:
        return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))

    urn = F.format_string("<urn:page:%s>", F.col("page_id").cast("string"))
    first = F.format_string("<urn:page:%s>", F.col("first_id").cast("string"))
    block = F.concat(F.lit(HTTP_HEAD), F.when(revisit, "").otherwise(F.col("html")))
    record = F.concat(
        F.lit("WARC/1.1\r\n"),
        field("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        field("WARC-Record-ID", urn),
        field("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        field("WARC-Target-URI", F.regexp_replace("url", r"[\x00-\x20]", "%20")),
        field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        field("WARC-Refers-To", F.when(revisit, first)),
        field("WARC-Profile", F.when(revisit, PROFILE)),
        field("Payload-Length", F.col("size").cast("string")),
        field("Content-Type", F.lit("application/http; msgtype=response")),
        field("Content-Length", F.octet_length(block).cast("string")),
        F.lit("\r\n"),
        block,
    )
    each = max(1, int(archive_bytes / max(1, (total["size"] or 0) / max(1, total["n"]))))
    rows.select(record.alias("record")).write.option("lineSep", END).option("maxRecordsPerFile", each).option(
        "compression", "gzip"
    ).text(path)


def record_starts(content: bytes) -> list[tuple[int, int, int]]:
    """(start, start of the block, end of the block) of the records that the chain from offset 0 visits.

    Raises ValueError when the chain breaks off before the end of the file.
    """
    starts, blocks, ends = [], [], []
    for mark in _MARK.finditer(content):
        head_end = content.find(b"\r\n\r\n", mark.end())
        head = content[mark.end() : head_end] if head_end >= 0 else b""
        length = next((v for k, v in _FIELD.findall(head) if k.lower() == b"content-length"), b"")
        if length.isdigit():
            starts.append(mark.start())
            blocks.append(head_end + 4)
            ends.append(head_end + 4 + int(length))
    start = np.array([*starts, len(content)], np.int64)
    successor = np.array([*(e + 4 for e in ends), len(content)], np.int64)
    # A successor that isn't a candidate leads nowhere: such places point to themselves.
    jump = np.minimum(np.searchsorted(start, successor), len(start) - 1)
    jump = np.where(start[jump] == successor, jump, np.arange(len(start)))
    reached = start == 0
    while True:
        further = reached.copy()
        further[jump[reached]] = True
        if (further == reached).all():
            break
        reached, jump = further, jump[jump]
    if not reached[-1]:
        raise ValueError("the chain of records breaks off before the end of the file")
    return [(starts[k], blocks[k], ends[k]) for k in np.flatnonzero(reached[:-1]).tolist()]


def _records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for packed in batch.column(0):
            content = zlib.decompress(packed.as_py(), wbits=zlib.MAX_WBITS | 16)
            out = []
            for start, block, end in record_starts(content):
                fields = {k.lower().decode(): v.decode() for k, v in _FIELD.findall(content[start:block])}
                page = fields["warc-record-id"].removeprefix("<urn:page:").removesuffix(">")
                kind, digest = fields["warc-type"], fields["warc-payload-digest"].removeprefix("sha1:")
                size, first = int(fields["payload-length"]), None
                if kind == "revisit":
                    first = int(fields["warc-refers-to"].removeprefix("<urn:page:").removesuffix(">"))
                else:
                    payload = content[content.index(b"\r\n\r\n", block) + 4 : end]
                    if hashlib.sha1(payload).hexdigest() != digest:
                        raise ValueError(f"the payload of page {page} doesn't have the digest of its header")
                    size = len(payload)
                out.append((None if page == "null" else int(page), size, digest, kind, first))
            columns = list(zip(*out)) or [()] * 5
            kinds = (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64())
            yield pa.record_batch(
                [pa.array(c, t) for c, t in zip(columns, kinds)],
                names=["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"],
            )


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """(page_id, payload_bytes, payload_digest, record_type, refers_to) of every record below ``path``.

    Size and digest are those of the full payload, also for revisits; ``refers_to`` is the page whose payload a revisit
    repeats. A damaged file raises an error.
    """
    files = spark.read.format("binaryFile").load(path).where("length > 0").select("content")
    return files.mapInArrow(
        _records,
        "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long",
    )
