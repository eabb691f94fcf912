"""Web archives that keep equal payloads once."""

from __future__ import annotations

import gzip
import hashlib
from datetime import datetime, timezone
from io import BytesIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arenaflow.llm.common import map_batches, small_side, table
from arenaflow.session import fresh_location, stage

FILE_BYTES = 64 << 20
LEAST_SHARED = 1000
END = "\r\n"


def write_archive(pages: DataFrame, path: str, least_shared: int = LEAST_SHARED, at: datetime | None = None) -> None:
    """Write one WARC/1.1 record for each row of pages(page_id, url, html) under path.

    Payloads are addressed by their SHA-256. Of records with equal payloads of at least least_shared
    bytes, the one with the largest page_id is a response and keeps the payload; the others are
    revisits, which have their own headers and name the response. Smaller payloads stay with their
    records. Files are gzipped and hold about 64 MiB of payload each. A null html is empty, a null url
    leaves its header out, and line ends in a url are percent-encoded. Repeated rows with the largest
    page_id are all responses.
    """
    html = F.coalesce("html", F.lit(""))
    rows = pages.select(F.col("page_id").alias("page"), F.regexp_replace(F.regexp_replace("url", "\r", "%0D"), "\n", "%0A").alias("url"),
                        html.alias("html"), F.octet_length(html).alias("bytes"), F.sha2(html, 256).alias("digest"))
    shared = (rows.where(F.col("bytes") >= least_shared).groupBy("digest").agg(F.max("page").alias("keeper"), F.count("*").alias("n"))
              .where("n > 1").drop("n"))
    rows = rows.join(small_side(stage(shared, "shared-payloads"), 100_000), "digest", "left")
    revisit = F.coalesce(F.col("page") != F.col("keeper"), F.col("keeper").isNotNull())
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{END}Content-Type: text/html; charset=utf-8{END}Content-Length: "), F.col("bytes"), F.lit(END + END))
    block = F.concat(http, F.when(revisit, "").otherwise(F.col("html")))
    date = (at or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")

    def header(name, value):
        return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit(END)), F.lit(""))

    record = F.concat(
        F.lit(f"WARC/1.1{END}"), header("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        header("WARC-Record-ID", F.concat(F.lit("<urn:page:"), F.coalesce(F.col("page").cast("string"), F.lit("")), F.lit(">"))),
        header("WARC-Date", F.lit(date)), header("WARC-Target-URI", F.col("url")),
        header("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("digest"))),
        header("WARC-Profile", F.when(revisit, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        header("WARC-Refers-To", F.when(revisit, F.concat(F.lit("<urn:page:"), F.col("keeper"), F.lit(">")))),
        header("Content-Type", F.lit("application/http;msgtype=response")), header("Content-Length", F.octet_length(block)),
        F.lit(END), block)
    total = pages.agg(F.sum(F.octet_length("html"))).first()[0] or 0
    files = total // FILE_BYTES + 1
    spread = max(files, pages.sparkSession.sparkContext.defaultParallelism)
    rows.select(record.alias("value")).repartition(spread).write.option("lineSep", END + END).option("compression", "gzip").text(path)


def parse_records(data: bytes):
    """Headers (a dict) and payload of every record in a gzipped WARC file; a payload must match its digest."""
    with gzip.open(BytesIO(data)) as file:
        while line := file.readline():
            if line in (b"\r\n", b"\n"):
                continue
            if not line.startswith(b"WARC/"):
                raise ValueError("a WARC record must begin here")
            headers = {}
            while (line := file.readline()).strip():
                name, _, value = line.decode().partition(":")
                headers[name] = value.strip(" \r\n")
            _, _, payload = file.read(int(headers["Content-Length"])).partition(b"\r\n\r\n")
            if headers["WARC-Type"] == "revisit":
                payload = None
            elif "sha256:" + hashlib.sha256(payload).hexdigest() != headers["WARC-Payload-Digest"]:
                raise ValueError(f"the payload of {headers['WARC-Record-ID']} does not match its digest")
            yield headers, payload


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Records of the archives under path: headers (a map) and payload, null for revisits."""
    kind = pa.map_(pa.string(), pa.string())

    def run(batches):
        for batch in batches:
            for content in batch.column(0):
                held, size = [], 0
                for headers, payload in parse_records(content.as_py()):
                    held.append((list(headers.items()), payload))
                    size += len(payload or b"")
                    if size > 8 << 20 or len(held) >= 2000:
                        yield pa.RecordBatch.from_arrays([pa.array([h for h, _ in held], kind), pa.array([p for _, p in held], pa.binary())], ["headers", "payload"])
                        held, size = [], 0
                if held:
                    yield pa.RecordBatch.from_arrays([pa.array([h for h, _ in held], kind), pa.array([p for _, p in held], pa.binary())], ["headers", "payload"])

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
    return map_batches(files.select("content"), run, "headers map<string,string>, payload binary")


def restore(records: DataFrame) -> DataFrame:
    """Give every revisit the payload of the response that it names; both keep their own headers.

    Besides headers, records may hold the payload, values derived from it, or both. All of them are taken
    from the response, so a reader who needs only a length or a digest never copies a payload.
    """
    values = [c for c in records.columns if c != "headers"]
    revisit = F.col("headers")["WARC-Type"] == "revisit"
    digest = F.col("headers")["WARC-Payload-Digest"].alias("digest")
    named = records.where(revisit).select("headers", F.col("headers")["WARC-Refers-To"].alias("id"), digest)
    wanted = named.select("id", "digest").distinct()
    kept = records.where(~revisit).select(F.col("headers")["WARC-Record-ID"].alias("id"), digest, *values)
    once = kept.join(wanted, ["id", "digest"], "left_semi").dropDuplicates(["id", "digest"])
    return records.where(~revisit).unionByName(named.join(once, ["id", "digest"]).select("headers", *values))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page, and describe each record as restored from the archive's files."""
    path = fresh_location(spark, "warc")
    write_archive(table(spark, folder, "pages"), path)

    def page(name):
        return F.regexp_extract(F.col("headers")[name], "^<urn:page:(.*)>$", 1).try_cast("long")

    stored = read_archive(spark, path).select(
        "headers", F.octet_length("payload").cast("long").alias("payload_bytes"), F.sha1("payload").alias("payload_digest"))
    return restore(stage(stored, "archived-payloads")).select(
        page("WARC-Record-ID").alias("page_id"), "payload_bytes", "payload_digest",
        F.col("headers")["WARC-Type"].alias("record_type"), page("WARC-Refers-To").alias("refers_to"))
