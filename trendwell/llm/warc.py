"""Write web pages as WARC archives, and read archives as a Spark data source."""

import base64
import gzip
import hashlib
import io
import json
import uuid
import zlib
from array import array
from bisect import bisect_left

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, In, InputPartition,
                                    IsNotNull, WriterCommitMessage)
from pyspark.sql.types import StructType

from trendwell.llm.common import join_groups

END = "\r\n\r\n"
HEX_32, BASE_32 = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
HEADER_COLUMNS = {
    "record_id": "warc-record-id", "record_type": "warc-type", "target_uri": "warc-target-uri", "date": "warc-date",
    "refers_to": "warc-refers-to", "stored_digest": "warc-payload-digest",
}
SCHEMA = ("record_id string, record_type string, target_uri string, date string, refers_to string, "
          "stored_digest string, stored_length long, payload binary, payload_digest string")
PARTITION_BYTES = 32 << 20
INDEX, COMMITTED = ".offsets", "_committed-"


def base32_sha1(payload):
    """SHA-1 in upper-case base32: four parts of 40 bits, eight digits each."""
    digits = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(digits, 10 * k + 1, 10), 16, 32), 8, "0") for k in range(4)]
    return F.translate(F.concat(*parts), HEX_32, BASE_32)


def write_warc(pages: DataFrame, folder: str, page_id: str = "page_id", url: str = "url", html: str = "html",
               captured: str = "2026-01-01T00:00:00Z", min_revisit_bytes: int = 0) -> None:
    """Write one record per row into new WARC/1.1 files in ``folder``, each record compressed by itself.

    Of the pages with equal payloads of at least ``min_revisit_bytes`` bytes, the one with
    the largest id is stored as a response; the others are revisit records that refer to
    it and hold headers only.  Beside each archive lies an index of its records' offsets.  A null
    payload is empty; a null URL is left out; a null id ranks last.  Rows that repeat the largest
    id are responses, too.
    """
    clean = lambda c: F.regexp_replace(c, "[\r\n]", "")
    rows = pages.select(F.col(page_id).cast("string").alias("id"), F.col(page_id).alias("page"),
                        clean(F.col(url)).alias("url"), F.coalesce(F.col(html), F.lit("")).alias("payload"))
    rows = rows.withColumns({"digest": base32_sha1(F.encode("payload", "UTF-8")), "n": F.octet_length("payload")})
    first = rows.groupBy("digest").agg(F.max("page").alias("first"))
    rows = join_groups(rows, first, ["digest"], "inner")
    revisit = (F.col("n") >= min_revisit_bytes) & ~F.col("page").eqNullSafe(F.col("first"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.col("n"), F.lit(END))
    block = F.when(revisit, http).otherwise(F.concat(http, "payload"))
    name = lambda c: F.concat(F.lit("<urn:page:"), F.coalesce(c.cast("string"), F.lit("")), F.lit(">\r\n"))
    header = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), F.when(revisit, "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: "), name(F.col("id")), F.lit(f"WARC-Date: {captured}\r\n"),
        F.coalesce(F.concat(F.lit("WARC-Target-URI: "), "url", F.lit("\r\n")), F.lit("")),
        F.lit("WARC-Payload-Digest: sha1:"), "digest", F.lit("\r\n"),
        F.when(revisit, F.concat(
            F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\nWARC-Refers-To: "),
            name(F.col("first")))).otherwise(""),
        F.lit("Content-Type: application/http; msgtype=response\r\nContent-Length: "), F.octet_length(block),
        F.lit(END))
    pages.sparkSession.dataSource.register(WarcSource)
    rows.select(F.concat(header, block, F.lit(END)).alias("value")).write.format("warc").mode("append").save(folder)


class Archive(WriterCommitMessage):
    def __init__(self, name):
        self.name = name


class WarcWriter(DataSourceArrowWriter):
    """Each task writes one archive and its index; readers see those of a finished job only."""

    def __init__(self, options):
        self.folder = options["path"]

    def write(self, iterator):
        store, path = _store(self.folder)
        store.create_dir(path)
        name, offsets, at = f"pages-{uuid.uuid4().hex}.warc.gz", array("Q"), 0
        store.open_output_stream(f"{path}/{name}{INDEX}", compression=None).close()  # marks the archive as unfinished
        with store.open_output_stream(f"{path}/{name}", compression=None) as out:
            for batch in iterator:
                for record in batch.column(0):
                    member = gzip.compress(record.as_py().encode(), 6, mtime=0)
                    out.write(member)
                    offsets.append(at)
                    at += len(member)
        offsets.append(at)
        with store.open_output_stream(f"{path}/{name}{INDEX}", compression=None) as out:
            out.write(offsets.tobytes())
        return Archive(name)

    def commit(self, messages):
        store, path = _store(self.folder)
        store.create_dir(path)
        with store.open_output_stream(f"{path}/{COMMITTED}{uuid.uuid4().hex}", compression=None) as out:
            out.write(json.dumps([m.name for m in messages if m]).encode())


def _headers(stream) -> dict:
    """Header lines up to the empty one, by lower-case name."""
    found = {}
    while (line := stream.readline()) not in (b"\r\n", b"\n", b""):
        key, _, value = line.partition(b":")
        found[key.decode("latin-1").strip().lower()] = value.decode("utf-8", "replace").strip()
    return found


class Pieces(InputPartition):
    """Parts of archives: (path, first byte, byte after the last, whether an index exists)."""

    def __init__(self, pieces):
        self.pieces = pieces


class Member(io.RawIOBase):
    """One compressed record, unpacked only as far as it is read."""

    def __init__(self, raw, start, end):
        self._raw, self._left, self._unpack, self._at = raw, end - start, zlib.decompressobj(31), 0
        raw.seek(start)

    def readable(self):
        return True

    def tell(self):
        return self._at

    def readinto(self, buffer):
        data = b""
        while not data and not self._unpack.eof:
            packed = self._unpack.unconsumed_tail
            if not packed:
                packed = self._raw.read(min(self._left, max(1024, len(buffer) // 4)))
                self._left -= len(packed)
                if not packed:
                    raise EOFError("an archived record ends too early")
            data = self._unpack.decompress(packed, len(buffer))
        buffer[:len(data)] = data
        self._at += len(data)
        return len(data)


class WarcReader(DataSourceReader):
    """Reads records, headers first.  Payloads that no column needs are skipped."""

    def __init__(self, schema, options):
        self.columns, self.folder, self.wanted = schema.names, options["path"], []
        self.schema = schema

    def pushFilters(self, filters):
        """Take over conditions on headers; Spark applies the others."""
        for f in filters:
            known = len(f.attribute) == 1 and f.attribute[0] in HEADER_COLUMNS if hasattr(f, "attribute") else False
            if known and isinstance(f, (EqualTo, In, IsNotNull)):
                values = {f.value} if isinstance(f, EqualTo) else set(f.value) if isinstance(f, In) else None
                self.wanted.append((HEADER_COLUMNS[f.attribute[0]], values))
            else:
                yield f

    def partitions(self):
        """Pieces of about ``PARTITION_BYTES``; archives without an index are read in one piece."""
        store, path = _store(self.folder)
        files = {f.path: f.size for f in store.get_file_info(fs.FileSelector(path, recursive=True)) if f.is_file}
        committed = set()
        for name in files:
            if name.rpartition("/")[2].startswith(COMMITTED):
                with store.open_input_file(name) as raw:
                    committed |= {f"{name.rpartition('/')[0]}/{archive}" for archive in json.loads(raw.read())}
        plan, room = [], 0
        for name in sorted(files):
            indexed = f"{name}{INDEX}" in files
            if name.rpartition("/")[2].startswith(("_", ".")) or name.endswith(INDEX) or indexed and name not in committed:
                continue
            step = PARTITION_BYTES if indexed else max(1, files[name])
            for start in range(0, files[name], step):
                end = min(start + step, files[name])
                if end - start > room:
                    plan.append(Pieces([]))
                    room = PARTITION_BYTES
                plan[-1].pieces.append((name, start, end, indexed))
                room -= end - start
        return plan or [Pieces([])]

    def read(self, partition):
        store, _ = _store(self.folder)
        rows, size = [], 0
        for piece in partition.pieces:
            for row in self.rows(store, *piece):
                rows.append(row)
                size += 200 + len(row.get("payload") or b"")
                if size > 8 << 20:
                    yield self.batch(rows)
                    rows, size = [], 0
        if rows:
            yield self.batch(rows)

    def rows(self, store, path, start, end, indexed):
        """The records that begin within a piece."""
        with store.open_input_file(path) as raw:
            if not indexed:
                yield from self.records(gzip.GzipFile(fileobj=raw) if path.endswith(".gz") else _buffered(raw), path)
                return
            offsets = array("Q")
            with store.open_input_file(f"{path}{INDEX}") as index:
                offsets.frombytes(index.read())
            file = _buffered(raw)
            for k in range(bisect_left(offsets, start), bisect_left(offsets, end)):
                record = io.BufferedReader(Member(file, offsets[k], offsets[k + 1]), 2048)
                record.readline()
                if row := self.record(record)[0]:
                    yield row

    def batch(self, rows):
        kinds = {"payload": pa.binary(), "stored_length": pa.int64()}
        return pa.RecordBatch.from_arrays(
            [pa.array([r.get(c) for r in rows], kinds.get(c, pa.string())) for c in self.columns], self.columns)

    def records(self, stream, path):
        """All records of a stream, one after another."""
        while line := stream.readline():
            if line in (b"\r\n", b"\n"):
                continue
            if not line.startswith(b"WARC/"):
                raise ValueError(f"{path}: a record should begin at {line[:40]!r}")
            row, end = self.record(stream)
            if row:
                yield row
            stream.seek(end)

    def record(self, stream):
        """The record whose headers come next, or None if a condition rules it out, and where it ends."""
        headers = _headers(stream)
        end = stream.tell() + int(headers["content-length"])
        if not all(headers.get(h) is not None and (v is None or headers[h] in v) for h, v in self.wanted):
            return None, end
        row = {c: headers.get(h) for c, h in HEADER_COLUMNS.items()}
        if headers.get("content-type", "").startswith("application/http"):
            http = _headers(stream)
            row["stored_length"] = int(http["content-length"]) if "content-length" in http else None
        if {"payload", "payload_digest"} & set(self.columns) and row["record_type"] != "revisit":
            row["payload"] = stream.read(end - stream.tell())
            row["payload_digest"] = base64.b32encode(hashlib.sha1(row["payload"]).digest()).decode()
        return row, end


def _buffered(raw):
    """Line reads and seeks over a file of any store."""
    return io.BufferedReader(raw, 1 << 18)


def _store(folder):
    return fs.FileSystem.from_uri(folder.replace("file:/", "file:///", 1) if folder.startswith("file:/") and
                                  not folder.startswith("file://") else folder)


class WarcSource(DataSource):
    """``spark.read.format("warc")``: one row per record; see ``read_warc``."""

    @classmethod
    def name(cls):
        return "warc"

    def schema(self):
        return SCHEMA

    def reader(self, schema):
        return WarcReader(schema, self.options)

    def writer(self, schema, overwrite):
        return WarcWriter(self.options)


def read_warc(spark: SparkSession, folder: str, columns: list[str] | None = None) -> DataFrame:
    """Records of all archives below ``folder``, plain or gzip-compressed, from any tool.

    Columns: record_id, record_type, target_uri, date, refers_to, stored_digest (header),
    stored_length (of the payload by the HTTP header), payload, payload_digest (worked out
    from the payload; null for revisits).  Name the columns you need: payloads are read only
    for the last two.  Conditions on the header columns are checked before a record's body.
    Where ``write_warc`` left an index, other payloads aren't even unpacked, and large archives
    are split over tasks.
    """
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)
    schema = StructType.fromDDL(SCHEMA)
    return spark.read.format("warc").schema(StructType([schema[c] for c in columns or schema.names])).load(folder)
