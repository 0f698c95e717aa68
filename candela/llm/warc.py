"""A content-addressed archive of WARC records, and standard WARC files from it.

The archive keeps two tables. ``payloads`` holds every distinct payload once,
under its SHA-256 digest. ``records`` holds each record's exact header bytes
(the WARC header, and the HTTP header that opens its block) and the digest of
its payload. Records are put together again by joining the two, and a payload
that no longer matches its digest stops the read.
"""

from __future__ import annotations

import gzip
import os
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.llm.tables import join_classes, written
from candela.session import local_path

HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
RECORDS = "page_id long, record_type string, head binary, digest string"


def sha1_base32(payload: Column) -> Column:
    """The SHA-1 of a binary column in upper-case base32, as WARC digests are written."""
    digest = F.sha1(payload)
    # Five hexadecimal digits are four of base 32; conv() writes those as 0-9 and A-V.
    groups = [F.lpad(F.conv(F.substring(digest, k, 5), 16, 32), 4, "0") for k in range(1, 41, 5)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _lines(*parts: tuple[str, Column]) -> Column:
    return F.concat(*[F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")) for name, value in parts])


def page_records(pages: DataFrame, min_revisit_bytes: int = 0, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """``(page_id, record_type, head, digest)``: the WARC record of every page, without its payload.

    ``pages`` holds ``page_id``, ``url`` and ``html``. Of the pages with equal
    payloads of at least ``min_revisit_bytes``, that with the largest id is a
    ``response`` and the others ``revisit`` it; other pages are responses. A
    null ``html`` is an empty payload, a null ``url`` an empty address, and
    white space in addresses becomes ``%20``. ``date`` is the capture time to
    state. Rows without an id are left out, and rows of one id count once.
    """
    html = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    facts = written(
        pages.where("page_id is not null").select(
            F.col("page_id").cast("long").alias("page_id"),
            F.regexp_replace(F.coalesce("url", F.lit("")), r"[\x00-\x20\x7F]+", "%20").alias("url"),
            F.sha2(html, 256).alias("digest"), sha1_base32(html).alias("sha1"),
            F.octet_length(html).cast("long").alias("bytes"),
        ), "page_digests",
    ).dropDuplicates(["page_id"])
    groups = facts.groupBy("digest").agg(F.max("page_id").alias("first_id"), F.count("*").alias("rows_of_key"))
    r = join_classes(facts, written(groups, "payload_groups"), "digest")
    revisit = (F.col("bytes") >= min_revisit_bytes) & (F.col("page_id") != F.col("first_id"))
    http = F.concat(F.lit(HTTP_HEAD.split("{}")[0]), F.col("bytes").cast("string"), F.lit(HTTP_HEAD.split("{}")[1]))
    kind = F.when(revisit, F.lit("revisit")).otherwise(F.lit("response"))
    name = lambda page: F.concat(F.lit("<urn:page:"), page.cast("string"), F.lit(">"))
    head = F.concat(
        F.lit("WARC/1.1\r\n"),
        _lines(("WARC-Type", kind), ("WARC-Record-ID", name(F.col("page_id"))), ("WARC-Target-URI", F.col("url")),
               ("WARC-Date", F.lit(date)), ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("sha1")))),
        F.when(revisit, _lines(
            ("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
            ("WARC-Refers-To", name(F.col("first_id"))),
        )).otherwise(F.lit("")),
        _lines(("Content-Type", F.lit("application/http; msgtype=response")),
               ("Content-Length", (F.length(http) + F.when(revisit, 0).otherwise(F.col("bytes"))).cast("string"))),
        F.lit("\r\n"), http,
    )
    return r.select("page_id", kind.alias("record_type"), head.cast("binary").alias("head"), "digest")


def store_records(records: DataFrame, payloads: DataFrame, folder: str) -> None:
    """Write an archive to ``folder``: ``records`` as they are, and each distinct payload once.

    ``payloads`` has one binary column, ``payload``, and may repeat itself.
    Copies are dropped in each task before the rest is shuffled by digest.
    """
    records.write.mode("errorifexists").parquet(f"{folder}/records")
    once = payloads.select(F.sha2("payload", 256).alias("digest"), "payload").groupBy("digest").agg(F.first("payload").alias("payload"))
    once.write.mode("errorifexists").option("compression", "zstd").parquet(f"{folder}/payloads")


def archived_records(spark: SparkSession, folder: str) -> DataFrame:
    """``(page_id, record_type, head, payload)`` of every record in an archive.

    Revisits carry no payload of their own, so theirs is null. A response
    whose payload is missing or differs from its digest raises an error.
    """
    records = spark.read.schema(RECORDS).parquet(f"{folder}/records")
    payloads = spark.read.schema("digest string, payload binary").parquet(f"{folder}/payloads")
    responses = records.where("record_type = 'response'").join(payloads, "digest", "left")
    whole = F.when(F.sha2("payload", 256) == F.col("digest"), F.col("payload")).otherwise(
        F.raise_error(F.concat(F.lit("no intact payload for page "), F.col("page_id").cast("string"))).cast("binary")
    )
    return responses.select("page_id", "record_type", "head", whole.alias("payload")).unionAll(
        records.where("record_type <> 'response'").select("page_id", "record_type", "head", F.lit(None).cast("binary"))
    )


def header_field(name: str, head: str = "head") -> Column:
    """A field of the records' WARC headers as text, null where it is missing."""
    found = F.regexp_extract(F.col(head).cast("string"), rf"\r\n{name}: ([^\r\n]*)\r\n", 1)
    return F.when(found != "", found)


def page_of(uri: Column) -> Column:
    """The page id in a record's name."""
    return F.regexp_extract(uri, r"^<urn:page:(-?\d+)>$", 1).cast("long")


def payload_facts(archived: DataFrame) -> DataFrame:
    """``(page_id, payload_bytes, payload_digest, record_type, refers_to)`` of records read from an archive.

    Lengths and digests are taken from the payloads themselves; a revisit has
    those of the response that its header refers to.
    """
    facts = written(archived.select(
        "page_id", F.octet_length("payload").cast("long").alias("payload_bytes"), sha1_base32(F.col("payload")).alias("payload_digest"),
        header_field("WARC-Type").alias("record_type"), page_of(header_field("WARC-Refers-To")).alias("refers_to"),
    ), "payload_facts")
    revisits = facts.where("refers_to is not null").select("page_id", "record_type", "refers_to")
    uses = revisits.groupBy("refers_to").agg(F.count("*").alias("rows_of_key"))
    target = facts.where("refers_to is null").select(F.col("page_id").alias("refers_to"), "payload_bytes", "payload_digest")
    found = join_classes(revisits, target.join(uses, "refers_to"), "refers_to")
    return facts.where("refers_to is null").unionByName(found.select(*facts.columns))


def write_warc_files(archived: DataFrame, folder: str) -> list[str]:
    """Write records as standard ``.warc.gz`` files, one for each partition with rows; return their names.

    Every record is a gzip member of its own, so readers can start at any of
    them. ``folder`` is one that all executors mount.
    """
    path = local_path(folder)
    if "://" in path:
        raise ValueError(f"{folder}: WARC files need a folder that all executors mount")
    os.makedirs(path, exist_ok=True)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, rows = f"{TaskContext.get().partitionId():06d}.warc.gz", 0
        own = f"{path}/.{name}-{uuid.uuid4().hex}"
        with open(own, "wb") as out:
            for batch in batches:
                for head, payload in zip(batch.column(0), batch.column(1)):
                    out.write(gzip.compress(head.as_py() + (payload.as_py() or b"") + b"\r\n\r\n", mtime=0))
                    rows += 1
        os.replace(own, f"{path}/{name}")  # a repeated task replaces its file by an equal one
        yield pa.RecordBatch.from_pylist([{"name": name, "rows": rows}])

    files = archived.select("head", "payload").mapInArrow(write, "name string, rows long").collect()
    return sorted(f.name for f in files if f.rows)
