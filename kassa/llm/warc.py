"""Web archives (WARC 1.1): one gzip member per record, written and read by Spark tasks.

Repeated payloads are stored once; the other records are revisits that name the record to look
at. The reader goes through an archive from front to back in small pieces: it inflates member
after member, takes each block by its Content-Length, and checks its digest as it passes, so
its memory doesn't depend on the size of archives or records.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kassa.llm.shared_files import attempt_name, create, resolve
from kassa.operators.sizing import broadcast_if_small
from kassa.session import cut_lineage, fresh_location
from kassa.sources.tables import table_path

PIECE = 1 << 20
ARCHIVE_BYTES = 1 << 30
#: Repeated payloads up to which their digests (some 100 bytes each) are sent to every executor.
BROADCAST_DIGESTS = 200_000
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def record(name, url: str | None, payload: bytes, digest: str, refers_to, date: str) -> bytes:
    """One record as a gzip member. A revisit holds the HTTP header only, with the length of what it leaves out."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    head = {"WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": f"<urn:page:{name if name is not None else ''}>", "WARC-Date": date}
    if url:
        head["WARC-Target-URI"] = url.replace("\r", "%0D").replace("\n", "%0A")
    if refers_to is not None:
        head |= {"WARC-Refers-To": f"<urn:page:{refers_to}>", "WARC-Profile": PROFILE}
    head |= {"WARC-Payload-Digest": f"sha256:{digest}", "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}", "Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    text = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in head.items()) + "\r\n"
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(text.encode() + block + b"\r\n\r\n") + packer.flush()


class ArchiveReader:
    """Iterates over the records of a gzip-per-record archive read from a stream."""

    def __init__(self, stream, piece: int = PIECE):
        self.stream, self.piece = stream, piece
        self.packed, self.plain, self.member = b"", b"", None

    def _more(self) -> bool:
        """Inflate another piece of the current member; False at its end."""
        while True:
            if self.member.eof:
                return False
            packed = self.packed or self.stream.read(self.piece)
            out = self.member.decompress(packed, self.piece)
            if not packed and not out and not self.member.eof:
                raise ValueError("the archive ends within a record")
            self.packed = self.member.unconsumed_tail or self.member.unused_data
            if out:
                self.plain += out
                return True

    def _head(self) -> dict[str, str]:
        while (end := self.plain.find(b"\r\n\r\n")) < 0:
            if not self._more():
                raise ValueError("a record's header has no end")
        lines = self.plain[:end].decode("utf-8").split("\r\n")
        self.plain = self.plain[end + 4 :]
        return {"": lines[0]} | {k.lower(): v.strip() for k, _, v in (x.partition(":") for x in lines[1:])}

    def _take(self, length: int) -> Iterator[bytes]:
        while length:
            if not self.plain and not self._more():
                raise ValueError("a record is shorter than its Content-Length")
            part, self.plain = self.plain[:length], self.plain[length:]
            length -= len(part)
            yield part

    def __iter__(self) -> Iterator[tuple[dict[str, str], dict[str, str], bytes | None]]:
        return self.records(keep=True)

    def records(self, keep: bool) -> Iterator[tuple[dict[str, str], dict[str, str], bytes | None]]:
        """(record header, HTTP header, payload) of each record; the payload is only checked, not held, unless ``keep``."""
        while self.packed or (packed := self.stream.read(self.piece)):
            self.packed = self.packed or packed
            self.member, self.plain = zlib.decompressobj(31), b""
            head = self._head()
            if not head[""].startswith("WARC/"):
                raise ValueError(f"not a WARC record: {head['']!r}")
            block, payload, http, kept, size = hashlib.sha256(), hashlib.sha256(), b"", [], 0
            inside = False
            for part in self._take(int(head["content-length"])):
                block.update(part)
                if not inside:
                    http += part
                    if (end := http.find(b"\r\n\r\n")) < 0:
                        continue
                    inside, part, http = True, http[end + 4 :], http[:end]
                payload.update(part)
                size += len(part)
                if keep:
                    kept.append(part)
            if b"".join(self._rest()) != b"\r\n\r\n":
                raise ValueError("a record doesn't end where its Content-Length says")
            fields = {k.lower(): v.strip() for k, _, v in (x.partition(":") for x in http.decode("utf-8").split("\r\n")[1:])}
            if head["warc-block-digest"] != f"sha256:{block.hexdigest()}":
                raise ValueError(f"{head['warc-record-id']}: its block doesn't match its digest")
            if head["warc-type"] == "response" and (head["warc-payload-digest"] != f"sha256:{payload.hexdigest()}" or size != int(fields["content-length"])):
                raise ValueError(f"{head['warc-record-id']}: its payload doesn't match its digest or length")
            yield head, fields, b"".join(kept) if keep else None

    def _rest(self) -> Iterator[bytes]:
        yield self.plain
        self.plain = b""
        while self._more():
            yield self.plain
            self.plain = b""


def with_revisits(pages: DataFrame, least_bytes: int) -> DataFrame:
    """Pages (name, url, payload) with digest and refers_to: the smallest name that holds the same payload.

    Payloads under ``least_bytes`` and rows without a name refer to nothing; nor do rows that share
    the smallest name.
    """
    digests = pages.select("name", "url", "payload", F.sha2("payload", 256).alias("digest"))
    # Only digests are grouped. Stored, the repeated ones are a plain side of the join: payloads stay where they are if it is
    # small, and else a payload on very many pages is split over tasks.
    repeated = digests.filter((F.octet_length("payload") >= least_bytes) & F.col("name").isNotNull()).groupBy("digest").agg(F.min("name").alias("first"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    repeated = broadcast_if_small(cut_lineage(repeated.select("digest", "first")), BROADCAST_DIGESTS)
    refers = F.when(F.col("name") > F.col("first"), F.col("first")).alias("refers_to")
    return digests.join(repeated, "digest", "left").select("name", "url", "payload", "digest", refers)


def write_archives(pages: DataFrame, folder: str, date: str = "2026-01-01T00:00:00Z", least_bytes: int = 100) -> DataFrame:
    """Write ``pages`` (name, url, payload binary) as archives of about a gigabyte; one row per archive: its path and records.

    A null payload is an empty one. Only archives named in the result count; a repeated task writes new ones.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, size, files, count = None, 0, [], []
        for batch in batches:
            for row in zip(*(batch[c] for c in ("name", "url", "payload", "digest", "refers_to"))):
                if out is None or size >= ARCHIVE_BYTES:
                    if out is not None:
                        out.close()
                    out, size = create(folder, file := attempt_name(TaskContext.get().partitionId(), ".warc.gz")), 0
                    files.append(f"{folder}/{file}")
                    count.append(0)
                packed = record(*(x.as_py() for x in row), date)
                out.write(packed)
                size += len(packed)
                count[-1] += 1
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"file": files, "records": count})

    rows = with_revisits(pages.withColumn("payload", F.coalesce("payload", F.lit(b""))), least_bytes)
    return cut_lineage(rows.mapInArrow(write, "file string, records bigint"))


def read_archives(files: DataFrame, payloads: bool = True) -> DataFrame:
    """Every record of the archives: record_id, url, record_type, payload_digest, payload_bytes, refers_to and payload (null for revisits, or if not asked for)."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch["file"].to_pylist():
                system, path = resolve(path)
                rows, held = [], 0
                with system.open_input_stream(path, compression=None) as stream:
                    for head, http, payload in ArchiveReader(stream).records(payloads):
                        visit = head["warc-type"] == "revisit"
                        rows.append((_name(head["warc-record-id"]), head.get("warc-target-uri"), head["warc-type"], head["warc-payload-digest"].removeprefix("sha256:"), int(http["content-length"]), _name(head.get("warc-refers-to")), None if visit else payload))
                        held += len(payload or b"")
                        if held > 16 * PIECE or len(rows) >= 10_000:
                            yield _batch(rows)
                            rows, held = [], 0
                if rows:
                    yield _batch(rows)

    n = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return files.select("file").repartition(n, "file").mapInArrow(read, "record_id string, url string, record_type string, payload_digest string, payload_bytes bigint, refers_to string, payload binary")


def _name(field: str | None) -> str | None:
    return field and field.removeprefix("<urn:page:").removesuffix(">") or None


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.string()] * 4 + [pa.int64(), pa.string(), pa.binary()]
    names = ["record_id", "url", "record_type", "payload_digest", "payload_bytes", "refers_to", "payload"]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)


def page_archive_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all ``pages`` and list the records found on reading the archives back."""
    pages = spark.read.parquet(table_path(data_dir, "pages"))
    files = write_archives(pages.select(F.col("page_id").alias("name"), "url", F.encode("html", "UTF-8").alias("payload")), fresh_location(spark, "warc"))
    found = read_archives(files, payloads=False)
    return found.select(F.col("record_id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast("long").alias("refers_to"))
