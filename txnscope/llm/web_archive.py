"""Content-addressed archive of web pages as WARC records.

Each page becomes one WARC record. The archive keeps two tables:

* ``headers``: the exact header block of every record, with the SHA-256 of its payload;
* ``payloads``: every distinct payload once, under its SHA-256.

A join on the digest restores the original records byte for byte. Payloads are
checked against their digest whenever they are read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnscope.session import scratch_path
from txnscope.sources.tables import read_table

CRLF = "\r\n"
HEX_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def base32_sha1(body: Column) -> Column:
    """Upper-case base32 SHA-1 of a string's UTF-8 bytes, as WARC headers write it."""
    digest = F.sha1(body)
    groups = [
        F.translate(F.lpad(F.conv(F.substring(digest, 1 + 10 * i, 10), 16, 32), 8, "0"), HEX_DIGITS, BASE32_DIGITS)
        for i in range(4)
    ]
    return F.concat(*groups)


def record_headers(pages: DataFrame, min_revisit_bytes: int = 0, captured_at: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """``page_id, header, digest``: the WARC header block of every page's record.

    Of the pages with equal payloads of at least ``min_revisit_bytes`` bytes, the one
    with the smallest ``page_id`` is the response; the others are revisits that refer to
    it. Smaller payloads are all responses. A null page is an empty payload, a null URL
    gives a record without a target, and a repeated row gives a repeated record.
    """
    body = F.coalesce("html", F.lit(""))
    hashed = pages.select(
        "page_id",
        F.regexp_replace("url", r"[\x00-\x20\x7F]", "%20").alias("url"),
        F.octet_length(body).alias("size"),
        base32_sha1(body).alias("sha1"),
        F.sha2(body, 256).alias("digest"),
    )
    first = hashed.groupBy("digest").agg(F.min("page_id").alias("response_id"))
    revisit = (F.col("size") >= min_revisit_bytes) & (F.col("page_id") != F.col("response_id"))
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit(CRLF))
    uri = lambda page: F.concat(F.lit("<urn:page:"), page.cast("string"), F.lit(">"))
    header = F.concat(
        F.lit(f"WARC/1.1{CRLF}"),
        line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        F.coalesce(line("WARC-Record-ID", uri(F.col("page_id"))), F.lit("")),
        F.coalesce(line("WARC-Target-URI", F.col("url")), F.lit("")),
        line("WARC-Date", F.lit(captured_at)),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("sha1"))),
        F.when(revisit, line("WARC-Refers-To", uri(F.col("response_id")))).otherwise(""),
        line("Content-Length", F.col("size").cast("string")),
        F.lit(CRLF),
    )
    return hashed.join(first, "digest").select("page_id", header.alias("header"), "digest")


def distinct_payloads(pages: DataFrame) -> DataFrame:
    """``digest, payload``: every distinct payload once.

    The page that supplies a payload is chosen on the digests alone, so copies of a
    payload are dropped by a narrow aggregate and page texts are dealt out by page, never
    gathered by digest.
    """
    bodies = pages.select(
        F.coalesce("page_id", F.lit(2**63 - 1)).alias("supplier"), F.coalesce("html", F.lit("")).alias("payload")
    ).withColumn("digest", F.sha2("payload", 256))
    supplier = bodies.groupBy("digest").agg(F.min("supplier").alias("supplier"))
    return bodies.join(supplier, ["digest", "supplier"], "left_semi").dropDuplicates(["digest", "supplier"]).select(
        "digest", "payload"
    )


def write_archive(pages: DataFrame, folder: str, min_revisit_bytes: int = 0) -> None:
    """Write the archive of ``pages`` (``page_id, url, html``) into a new folder."""
    distinct_payloads(pages).write.parquet(f"{folder}/payloads")
    record_headers(pages, min_revisit_bytes).write.parquet(f"{folder}/headers")


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of an archive, restored: its header fields, payload and whole text.

    Columns: ``page_id, record_type, refers_to, payload_bytes, payload_digest, url, payload,
    record``. A payload that does not match its digest ends the read with an error. Columns
    that the caller doesn't use (such as the texts) are not moved between machines.
    """
    payloads = spark.read.parquet(f"{folder}/payloads")
    intact = F.sha2("payload", 256) == F.col("digest")
    payloads = payloads.select(
        F.when(intact, F.col("digest")).otherwise(F.raise_error(F.lit("payload does not match its digest"))).alias("digest"),
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        base32_sha1(F.col("payload")).alias("payload_digest"),
        "payload",
    )
    headers = spark.read.parquet(f"{folder}/headers")
    field = lambda name: F.regexp_extract("header", rf"\r\n{name}: ([^\r]*)", 1)
    return headers.join(payloads, "digest").select(
        "page_id",
        field("WARC-Type").alias("record_type"),
        F.regexp_extract("header", r"\r\nWARC-Refers-To: <urn:page:(-?\d+)>", 1).try_cast("long").alias("refers_to"),
        "payload_bytes",
        "payload_digest",
        F.nullif(field("WARC-Target-URI"), F.lit("")).alias("url"),
        "payload",
        F.concat("header", "payload").alias("record"),
    )


def export_warc_files(records: DataFrame, folder: str) -> None:
    """Write restored records as plain WARC files, each record followed by two line breaks."""
    records.select("record").write.option("lineSep", CRLF * 2).text(folder)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page, read the archive back and list its records."""
    folder = scratch_path(spark, "web-archive")
    write_archive(read_table(spark, data_dir, "pages"), folder)
    return read_archive(spark, folder).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"
    )
