"""Convert legacy ARC web archives to WARC, and read WARC archives.

An ARC file starts with a record that states its version and names the fields of the header
lines to come: five fields in version 1, ten in version 2. Each later record is such a line and
as many bytes as it declares. The converter derives what WARC asks for and ARC lacks: record
ids, ISO timestamps, record types and digests. Of captures with equal payloads the latest stays
a response; the others become revisits that refer to it and do not store the payload again.

Archives are written and read by Spark, so they may lie in any store that Spark reaches.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smogcell.session import cut_lineage

#: Smaller payloads are stored each time: a revisit record would not be shorter.
LEAST_REVISIT = 1000
RECORDS_PER_FILE = 500
PROFILE = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"
CAPTURE = ("record_id string, url string, ip string, captured string, content_type string, head binary, payload binary, "
           "payload_bytes long, payload_digest string")


def arc_records(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and content of each capture in an ARC file of version 1 or 2.

    An url may hold spaces: the other fields are counted from the end of the line. A record
    whose declared length runs past the end of the file is an error.
    """
    names, at = None, 0
    while at < len(data):
        end = data.find(b"\n", at)
        if not data[at:end].strip() and end >= 0:
            at = end + 1
            continue
        line = data[at : end if end >= 0 else len(data)].decode("utf-8", "replace").rstrip("\r").split(" ")
        length = int(line[-1])
        content, at = data[end + 1 : end + 1 + length], end + 1 + length
        if end < 0 or len(content) < length:
            raise ValueError("an ARC record is shorter than it declares")
        if names is None:
            if not line[0].startswith("filedesc:"):
                raise ValueError("an ARC file starts with its own description")
            names = content.decode("utf-8", "replace").split("\n")[1].strip().split(" ")
        else:
            rest = len(names) - 1
            yield dict(zip(names, [" ".join(line[:-rest]), *line[-rest:]], strict=True)), content


def _capture(fields: dict[str, str], content: bytes) -> dict:
    head, gap, payload = content.partition(b"\r\n\r\n") if content.startswith(b"HTTP/") else (b"", b"", content)
    d = fields["Archive-date"].ljust(14, "0")
    captured = f"{d[:4]}-{d[4:6]}-{d[6:8]}T{d[8:10]}:{d[10:12]}:{d[12:14]}Z"
    digest = hashlib.sha1(payload).hexdigest()
    identity = uuid.uuid5(uuid.NAMESPACE_URL, "\n".join((fields["URL"], captured, digest, hashlib.sha1(head).hexdigest())))
    return {"record_id": f"<urn:uuid:{identity}>", "url": fields["URL"], "ip": fields["IP-address"], "captured": captured,
            "content_type": fields["Content-type"], "head": head + gap, "payload": payload, "payload_bytes": len(payload), "payload_digest": digest}


def read_arc(files: DataFrame) -> DataFrame:
    """The captures in ARC files, given as rows with ``content`` (as Spark's ``binaryFile`` source gives them).

    Null and empty files hold nothing. Captures that agree in all they hold share one record id.
    """
    kind = pa.struct([(n, {"binary": pa.binary(), "long": pa.int64()}.get(t, pa.string())) for n, t in (f.split() for f in CAPTURE.split(", "))])

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data in batch.column(0):
                if found := [_capture(*r) for r in arc_records(data.as_py() or b"")]:
                    yield pa.RecordBatch.from_struct_array(pa.array(found, kind))

    return files.select("content").mapInArrow(parse, CAPTURE)


def with_revisits(captures: DataFrame) -> DataFrame:
    """Adds ``refers_to`` and ``refers_to_date``: the latest capture with the same payload, null for itself.

    Of captures of one second the one with the greatest head counts as the latest. Captures are matched
    without their payloads, which then meet the revisits by record id, so a common payload piles up nowhere.
    """
    long = cut_lineage(captures.where(F.col("payload_bytes") >= LEAST_REVISIT).select("payload_digest", "captured", "head", "record_id"))
    latest = long.groupBy("payload_digest").agg(F.max(F.struct("captured", "head", "record_id")).alias("latest"), F.count("*").alias("n")).where("n > 1")
    revisits = long.join(latest, "payload_digest").where(F.col("latest.record_id") != F.col("record_id")).select(
        "record_id", F.col("latest.record_id").alias("refers_to"), F.col("latest.captured").alias("refers_to_date")).distinct()
    return captures.join(revisits, "record_id", "left").select(*captures.columns, "refers_to", "refers_to_date")


def write_warc(captures: DataFrame, folder: str) -> None:
    """Write captures with their revisits as gzipped WARC 1.0 files.

    Captures without an HTTP head, such as name look-ups, become resource records.
    """
    def field(name: str, value) -> F.Column:
        return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))

    revisit, http = F.col("refers_to").isNotNull(), F.octet_length("head") > 0
    block = F.when(revisit, F.col("head")).otherwise(F.concat("head", "payload"))
    header = F.concat(
        F.lit("WARC/1.0\r\n"), field("WARC-Type", F.when(revisit, "revisit").when(http, "response").otherwise("resource")), field("WARC-Record-ID", F.col("record_id")),
        field("WARC-Date", F.col("captured")), field("WARC-Target-URI", F.col("url")), field("WARC-IP-Address", F.col("ip")),
        field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "payload_digest")), field("X-Payload-Length", F.col("payload_bytes").cast("string")),
        field("WARC-Profile", F.when(revisit, PROFILE)), field("WARC-Refers-To", F.col("refers_to")), field("WARC-Refers-To-Date", F.col("refers_to_date")),
        field("Content-Type", F.when(http, "application/http; msgtype=response").otherwise(F.col("content_type"))), field("Content-Length", F.octet_length(block).cast("string")), F.lit("\r\n"))
    # The text writer copies bytes as they are and ends each record with the line break left out here.
    record = F.concat(header.cast("binary"), block, F.lit("\r\n\r").cast("binary")).cast("string")
    captures.select(record.alias("value")).write.option("compression", "gzip").option("maxRecordsPerFile", RECORDS_PER_FILE).text(folder)


def warc_records(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields, named in lower case, and block of each record in a gzipped or plain WARC file."""
    if data[:2] == b"\x1f\x8b":
        data = gzip.GzipFile(fileobj=io.BytesIO(data)).read()  # all members, however many
    at = 0
    while (end := data.find(b"\r\n\r\n", at)) >= 0:
        fields = dict(re.findall(r"^([^:\r\n]+): ?(.*?)\r?$", data[at:end].decode("utf-8", "replace"), re.M))
        fields = {k.lower(): v for k, v in fields.items()}
        start, at = end + 4, end + 8 + int(fields["content-length"])
        yield fields, data[start : at - 4]


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """One row per response, resource or revisit record: its main header fields, HTTP ``head`` and stored ``payload``.

    ``payload_bytes`` and ``payload_digest`` are those of the payload found here, so damage shows. A revisit stores
    none: it has the digest that the archive notes, and the full length if noted, else that of what is stored.
    """
    names = {"record_id": "warc-record-id", "record_type": "warc-type", "url": "warc-target-uri", "captured": "warc-date",
             "refers_to": "warc-refers-to"}

    def measured(fields: dict[str, str], payload: bytes) -> tuple[int, str | None]:
        if fields["warc-type"] == "revisit":
            return int(fields.get("x-payload-length", len(payload))), fields.get("warc-payload-digest")
        return len(payload), f"sha1:{hashlib.sha1(payload).hexdigest()}"

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data in batch.column(0):
                rows = [r for r in warc_records(data.as_py()) if r[0].get("warc-type") in ("response", "resource", "revisit")]
                heads = [b.partition(b"\r\n\r\n") if b.startswith(b"HTTP/") else (b"", b"", b) for _, b in rows]
                sizes = [measured(f, p) for (f, _), (_, _, p) in zip(rows, heads, strict=True)]
                columns = [pa.array([f.get(k) for f, _ in rows], pa.string()) for k in names.values()]
                yield pa.RecordBatch.from_arrays(
                    [*columns, pa.array([d for _, d in sizes], pa.string()), pa.array([n for n, _ in sizes], pa.int64()),
                     pa.array([h for h, _, _ in heads], pa.binary()), pa.array([p for _, _, p in heads], pa.binary())],
                    [*names, "payload_digest", "payload_bytes", "head", "payload"])

    return spark.read.format("binaryFile").load(folder).select("content").mapInArrow(
        parse, ", ".join(f"{n} string" for n in names) + ", payload_digest string, payload_bytes long, head binary, payload binary")


def convert(files: DataFrame, folder: str) -> DataFrame:
    """Convert ARC files to WARC files in a new folder; returns what `read_warc` finds there."""
    write_warc(with_revisits(read_arc(files)), folder)
    return read_warc(files.sparkSession, folder)
