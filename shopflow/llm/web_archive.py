"""Write pages as WARC archives with an index, and read chosen records back through it.

The index has a row for each record: its file, offset, length, URL and payload digest. Readers pick
rows there first. Records that lie close together in a file are then fetched in one read.
"""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.llm.common import shuffle_partitions

#: Equal payloads are stored once from this size on.
MIN_SHARED_BYTES = 1000
#: Gaps that are read through rather than skipped, and the most that one read fetches.
MAX_GAP, MAX_READ = 1 << 16, 1 << 23

INDEX = ("file string, offset long, length long, page_id long, url string, digest string, "
         "record_type string")
RECORDS = ("page_id long, url string, record_type string, refers_to long, payload_bytes long, "
           "payload_digest string, payload binary")


def _open(folder: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder URI as Hadoop writes it."""
    if ":" not in folder.split("/")[0]:
        return fs.LocalFileSystem(), folder
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", folder))


def _record(page_id: int | None, url: str | None, payload: bytes, digest: str,
            refers_to: int | None) -> bytes:
    """One compressed record; a revisit has the headers of its payload but not the payload."""
    name = "none" if page_id is None else page_id
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    kind = "response" if refers_to is None else "revisit"
    body = http + payload if refers_to is None else http
    more = "" if refers_to is None else (
        "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\n"
        f"WARC-Refers-To: <urn:page:{refers_to}>\r\n")
    address = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or "")
    head = (f"WARC/1.1\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <urn:page:{name}>\r\n"
            f"WARC-Date: 1970-01-01T00:00:00Z\r\nWARC-Target-URI: {address}\r\n{more}"
            f"WARC-Payload-Digest: sha1:{digest}\r\nContent-Type: application/http; msgtype=response"
            f"\r\nContent-Length: {len(body)}\r\n\r\n").encode("utf-8", "replace")
    packer = zlib.compressobj(wbits=31)
    return packer.compress(head + body + b"\r\n\r\n") + packer.flush()


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write `pages` (page_id, url, html) to new archives under `folder` and return their index.

    Of equal payloads of `MIN_SHARED_BYTES` or more, the one with the largest page_id is stored and
    the others refer to it. A null page is an empty payload. Each task writes a file of its own, and
    only files of tasks that finished are in the index, which is saved as Parquet in `folder`/index.
    """
    whole = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url",
                        whole.alias("payload"), F.sha1(whole).alias("digest"))
    shared = (
        rows.where(F.octet_length("payload") >= MIN_SHARED_BYTES).groupBy("digest")
        .agg(F.max("page_id").alias("last"), F.count("*").alias("n")).where("n > 1").drop("n")
    )
    refers_to = F.when(~F.col("page_id").eqNullSafe(F.col("last")), F.col("last"))
    rows = rows.join(shared, "digest", "left").select(
        "page_id", "url", "payload", "digest", refers_to.alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = _open(folder)
        name = f"pages-{uuid.uuid4()}.warc.gz"
        out, offset = None, 0
        for batch in batches:
            found = []
            for row in batch.to_pylist():
                if out is None:
                    store.create_dir(path, recursive=True)
                    out = store.open_output_stream(f"{path}/{name}", compression=None)
                data = _record(**row)
                out.write(data)
                found.append({
                    "file": name, "offset": offset, "length": len(data), "page_id": row["page_id"],
                    "url": row["url"], "digest": row["digest"],
                    "record_type": "response" if row["refers_to"] is None else "revisit"})
                offset += len(data)
            yield pa.RecordBatch.from_pylist(found, _arrow(INDEX))
        if out is not None:
            out.close()

    rows.mapInArrow(write, INDEX).write.parquet(f"{folder}/index")
    return pages.sparkSession.read.parquet(f"{folder}/index")


def _arrow(schema: str) -> pa.Schema:
    types = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}
    return pa.schema([(n, types[t]) for n, t in (x.split() for x in schema.split(", "))])


def _parsed(data: bytes, url: str | None) -> dict:
    head, _, rest = zlib.decompress(data, wbits=31).partition(b"\r\n\r\n")
    fields = dict(x.split(": ", 1) for x in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    size = int(re.search(rb"Content-Length: (\d+)", http)[1])
    stored = fields["WARC-Type"] == "response"
    if stored and (len(payload) != size or hashlib.sha1(payload).hexdigest() != digest):
        raise ValueError(f"the payload of {fields['WARC-Record-ID']} does not have its digest")
    name = fields["WARC-Record-ID"][len("<urn:page:"):-1]
    refers_to = fields.get("WARC-Refers-To")
    return {"page_id": None if name == "none" else int(name), "url": url,
            "record_type": fields["WARC-Type"],
            "refers_to": refers_to and int(refers_to[len("<urn:page:"):-1]),
            "payload_bytes": size, "payload_digest": digest, "payload": payload if stored else None}


def read_records(index: DataFrame, folder: str, with_payload: bool = True) -> DataFrame:
    """The records that the rows of `index` point to, checked against their digests.

    A revisit has no payload of its own; `refers_to` names the page whose record holds it.
    """
    schema = RECORDS if with_payload else RECORDS.rpartition(", ")[0]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = _open(folder)
        for batch in batches:
            runs: list[list[dict]] = []
            for row in batch.to_pylist():
                last = runs[-1] if runs else None
                if last and last[0]["file"] == row["file"] and (
                        row["offset"] - last[-1]["offset"] - last[-1]["length"] <= MAX_GAP
                        and row["offset"] + row["length"] - last[0]["offset"] <= MAX_READ):
                    last.append(row)
                else:
                    runs.append([row])
            for run in runs:
                first = run[0]["offset"]
                with store.open_input_file(f"{path}/{run[0]['file']}") as file:
                    data = file.read_at(run[-1]["offset"] + run[-1]["length"] - first, first)
                found = [_parsed(data[r["offset"] - first:r["offset"] - first + r["length"]],
                                 r["url"]) for r in run]
                yield pa.RecordBatch.from_pylist(found, _arrow(schema))

    parts = shuffle_partitions(index.sparkSession)
    chosen = index.select("file", "offset", "length", "url").repartitionByRange(
        parts, "file", "offset").sortWithinPartitions("file", "offset")
    return chosen.mapInArrow(read, schema)
