"""Web archive that stores every payload once.

An archive is two tables. ``payloads`` holds each distinct payload under its SHA-256 digest. ``headers`` holds, for every
record, its exact WARC and HTTP header bytes and the digest of its payload. Joining them gives the original records back,
byte for byte. The first record of a payload (smallest id) is the *response*; later ones are *revisits* that refer to it.

Digests are computed again from the stored bytes when records are rebuilt, and a payload that does not match its digest
stops the job. Null payloads are stored as empty ones. Null URLs give an empty target. Repeated rows give repeated records.
"""

from __future__ import annotations

import base64
import datetime as dt

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.llm.storage import new_folder

#: Tells readers that a revisit's payload is that of the record it refers to.
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "


def base32(digest: Column) -> Column:
    """Upper-case base32 of short binary values."""

    @F.pandas_udf("string")
    def encode(values: pd.Series) -> pd.Series:
        return values.map(lambda x: base64.b32encode(x).decode())

    return encode(digest)


def record_head(record_type: Column, refers_to: Column, date: dt.datetime) -> Column:
    """WARC header, blank line and HTTP header of one record; HTTP bytes count towards the record's length."""
    http = F.concat(F.lit(HTTP_HEAD), F.col("payload_bytes").cast("string"), F.lit("\r\n\r\n"))
    stored = F.when(record_type == "response", F.col("payload_bytes")).otherwise(F.lit(0))
    return F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "),
        record_type,
        F.lit("\r\nWARC-Record-ID: <urn:page:"),
        F.col("page_id").cast("string"),
        F.lit(f">\r\nWARC-Date: {date:%Y-%m-%dT%H:%M:%SZ}\r\nWARC-Target-URI: "),
        # A line break would end the header field.
        F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]", " "),
        F.lit("\r\nWARC-Payload-Digest: sha1:"),
        F.col("payload_digest"),
        F.coalesce(F.concat(F.lit("\r\nWARC-Refers-To: <urn:page:"), refers_to.cast("string"), F.lit(f">\r\nWARC-Profile: {SAME_PAYLOAD}")), F.lit("")),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "),
        (F.octet_length(http) + stored).cast("string"),
        F.lit("\r\n\r\n"),
        http,
    )


def write_archive(pages: DataFrame, folder: str, date: dt.datetime | None = None) -> None:
    """Write the tables ``payloads`` and ``headers`` of an archive of ``pages`` (page_id, url, html) below ``folder``.

    ``date`` is when the pages were captured, in UTC; by default it is now.
    """
    payload = F.coalesce(F.encode("html", "utf-8"), F.lit(b""))
    pages.select(payload.alias("payload")).groupBy(F.sha2("payload", 256).alias("digest")).agg(
        F.first("payload").alias("payload")
    ).write.parquet(f"{folder}/payloads")
    records = pages.select(
        "page_id",
        "url",
        F.sha2(payload, 256).alias("digest"),
        F.octet_length(payload).cast("long").alias("payload_bytes"),
        F.unhex(F.sha1(payload)).alias("sha1"),
    )
    # The digests are stored before anything is joined, so that pages are read and hashed once.
    records.write.parquet(f"{folder}/digests")
    records = pages.sparkSession.read.parquet(f"{folder}/digests")
    firsts = records.groupBy("digest").agg(F.min("page_id").alias("first_id"))
    revisit = F.col("page_id") != F.col("first_id")
    head = record_head(F.when(revisit, "revisit").otherwise("response"), F.when(revisit, F.col("first_id")), date or dt.datetime.now(dt.UTC))
    records.join(firsts, "digest").withColumn("payload_digest", base32(F.col("sha1"))).select(
        "page_id", "digest", F.encode(head, "utf-8").alias("head")
    ).write.parquet(f"{folder}/headers")


def read_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """``digest`` and ``payload`` of an archive; a payload whose bytes have another digest raises an error."""
    stored = spark.read.parquet(f"{folder}/payloads")
    damaged = F.raise_error(F.concat(F.lit("damaged payload "), F.col("digest"))).cast("binary")
    return stored.select(
        "digest", F.when(F.sha2("payload", 256) == F.col("digest"), F.col("payload")).otherwise(damaged).alias("payload")
    )


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """``page_id``, the whole ``record`` as it stands in a WARC file, and the ``payload`` that a revisit leaves out."""
    headers = spark.read.parquet(f"{folder}/headers")
    response = header_field("Type") == "response"
    end = F.lit(b"\r\n\r\n")
    return headers.join(read_payloads(spark, folder), "digest").select(
        "page_id",
        F.when(response, F.concat("head", "payload", end)).otherwise(F.concat("head", end)).alias("record"),
        "payload",
    )


def header_field(name: str) -> Column:
    """A ``WARC-`` field of the column ``head``; empty if the record has none."""
    return F.regexp_extract(F.decode("head", "utf-8"), rf"\r\nWARC-{name}: ([^\r\n]*)", 1)


def list_records(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record, from its header and from the stored bytes of its payload, each of which is hashed once."""
    payloads = read_payloads(spark, folder).select(
        "digest",
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        base32(F.unhex(F.sha1("payload"))).alias("payload_digest"),
    )
    refers_to = F.regexp_extract(header_field("Refers-To"), r"^<urn:page:(-?\d+)>$", 1)
    return (
        spark.read.parquet(f"{folder}/headers")
        .join(payloads, "digest")
        .select(
            "page_id",
            "payload_bytes",
            "payload_digest",
            header_field("Type").alias("record_type"),
            F.when(refers_to != "", refers_to).cast("long").alias("refers_to"),
        )
    )


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every row of ``pages`` in the session's shared folder and list the records read back from it."""
    archive = new_folder(spark, "archive")
    write_archive(spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url", "html"), archive)
    return list_records(spark, archive)
