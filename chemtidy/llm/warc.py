"""Web archives: WARC files with an index, and selected records read back by byte range.

Every record is a gzip member of its own, so any run of records can be read alone.
The index comes first: a table with file, offset, length, URL and digest of each
record. Readers choose records there, then read neighbouring ones in one go.
Payloads that occur several times are stored once and referred to by revisits.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chemtidy.llm.tables import saved
from chemtidy.session import scratch_path
from chemtidy.sources.tables import read_table

# Records nearer to each other than GAP bytes are read together, up to RUN bytes.
GAP, RUN = 64 << 10, 8 << 20
_INDEX = "page_id long, url string, payload_digest string, file string, offset long, length long"
_RECORD = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"


def _record(page_id: int, url: str, payload: bytes, refers_to: int | None) -> tuple[bytes, str]:
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    body = payload if refers_to is None else b""
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{page_id}>",
            "WARC-Date: 1970-01-01T00:00:00Z", f"WARC-Target-URI: {' '.join(url.split())}", f"WARC-Payload-Digest: sha1:{digest}",
            f"Payload-Length: {len(payload)}", f"Content-Length: {len(body)}"]
    if refers_to is not None:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To: <urn:page:{refers_to}>"]
    packer = zlib.compressobj(3, wbits=31)
    return packer.compress("\r\n".join([*head, "", ""]).encode() + body + b"\r\n\r\n") + packer.flush(), digest


def _parsed(data: bytes) -> tuple:
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(x.split(": ", 1) for x in head.decode().split("\r\n")[1:])
    payload, kind = rest[:int(fields["Content-Length"])], fields["WARC-Type"]
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if kind == "response" and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    number = lambda x: int(x.removeprefix("<urn:page:").rstrip(">"))
    return (number(fields["WARC-Record-ID"]), fields["WARC-Target-URI"], int(fields["Payload-Length"]), digest, kind,
            number(fields["WARC-Refers-To"]) if "WARC-Refers-To" in fields else None, payload if kind == "response" else None)


def with_originals(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Add ``refers_to``: the largest ``page_id`` with an equal payload, or null for that page itself.

    Payloads of under ``least_bytes`` bytes are always stored.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    keyed = pages.select("page_id", "url", payload.alias("payload")).withColumn("_sha", F.unhex(F.sha1("payload")))
    groups = keyed.where(F.octet_length("payload") >= least_bytes).groupBy("_sha").agg(F.max("page_id").alias("_last"), F.count("*").alias("_n")).where("_n > 1").drop("_n")
    return keyed.join(groups, "_sha", "left").withColumn("refers_to", F.when(F.col("_last") != F.col("page_id"), F.col("_last"))).drop("_sha", "_last")


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``page_id``, ``url``, ``payload`` and ``refers_to`` as WARC files under ``folder``; return their index.

    ``folder`` is a URI that all executors reach. A task that is run again writes a
    new file; only files of finished tasks stand in the index, so read the stored
    index, not the folder.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow import fs
        system, path = fs.FileSystem.from_uri(folder)
        system.create_dir(path)
        file, place = f"{path}/{uuid.uuid4().hex}.warc.gz", 0
        out = None
        for batch in batches:
            rows = []
            for page, url, payload, refers in zip(*(batch.column(c) for c in ("page_id", "url", "payload", "refers_to"))):
                data, digest = _record(page.as_py(), url.as_py() or "", payload.as_py(), refers.as_py())
                out = out or system.open_output_stream(file, compression=None)
                out.write(data)
                rows.append((page.as_py(), url.as_py(), digest, file, place, len(data)))
                place += len(data)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), _types(_INDEX))] if rows else [pa.array([], t) for t in _types(_INDEX)], _names(_INDEX))
        if out:
            out.close()

    rows = pages.where("page_id IS NOT NULL").select(F.col("page_id").cast("long").alias("page_id"), "url", "payload", "refers_to")
    return saved(rows.mapInArrow(write, _INDEX), "archive-index")


def _names(schema: str) -> list[str]:
    return [x.split()[0] for x in schema.split(", ")]


def _types(schema: str) -> list[pa.DataType]:
    kinds = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    return [kinds[x.split()[1]] for x in schema.split(", ")]


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """The records that the rows of ``index`` name, each checked against its digest.

    Rows are sorted by file and offset within parts of a file, and neighbouring
    ranges become one read. A revisit has no ``payload`` of its own.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow import fs
        system, _ = fs.FileSystem.from_uri(folder)
        for batch in batches:
            rows = list(zip(*(batch.column(c).to_pylist() for c in ("file", "offset", "length"))))
            start = 0
            while start < len(rows):
                file, first, length = rows[start]
                stop, end = start + 1, first + length
                while stop < len(rows) and rows[stop][0] == file and rows[stop][1] - end <= GAP and rows[stop][1] + rows[stop][2] - first <= RUN:
                    end = rows[stop][1] + rows[stop][2]
                    stop += 1
                with system.open_input_file(file) as source:
                    data = source.read_at(end - first, first)
                found = [_parsed(zlib.decompress(data[o - first:o - first + n], wbits=31)) for _, o, n in rows[start:stop]]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), _types(_RECORD))], _names(_RECORD))
                start = stop

    tasks = -(-(index.agg(F.sum("length")).first()[0] or 1) // (2 * RUN))
    near = index.select("file", "offset", "length", (F.col("offset") / F.lit(RUN)).cast("long").alias("_part"))
    return near.repartition(tasks, "file", "_part").sortWithinPartitions("file", "offset").drop("_part").mapInArrow(read, _RECORD)


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages to archives and read every record back."""
    folder = scratch_path(spark, "archives")
    folder = folder if "://" in folder or folder.startswith("file:") else f"file://{folder}"
    index = write_archives(with_originals(read_table(spark, root, "pages")), folder)
    return read_records(index, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
