"""Token-id files from which single documents can be read.

A file holds one zstandard frame per document, each decodable on its own and with a content
checksum, then a frame naming the documents, and last a seek table in the published seekable
zstandard layout: a skippable frame listing the compressed size, plain size and checksum of
every frame. A reader takes the table from the end of the file and decompresses only the
frames it wants. Ids are little-endian, two bytes wide where the vocabulary allows, else four.
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from kassa.llm.encoder import TextEncoder
from kassa.llm.shared_files import attempt_name, create, resolve
from kassa.llm.textscan import slices
from kassa.session import cut_lineage, fresh_location
from kassa.sources.tables import table_path

SKIPPABLE_MAGIC = 0x184D2A5E
SEEKABLE_MAGIC = 0x8F92EAB1
HAS_CHECKSUMS = 0x80


class TokenFileWriter:
    """Appends documents to an open binary stream."""

    def __init__(self, stream, id_bytes: int):
        self.stream, self.kind = stream, np.dtype(f"<u{id_bytes}")
        self.compressor = zstandard.ZstdCompressor(level=1, write_checksum=True, write_content_size=True)
        self.table: list[tuple[int, int, int]] = []
        self.names: list[pa.Array] = []

    def _frame(self, plain: bytes) -> None:
        packed = self.compressor.compress(plain)
        self.stream.write(packed)
        self.table.append((len(packed), len(plain), xxhash.xxh64_intdigest(plain) & 0xFFFFFFFF))

    def add(self, names: pa.Array, ids: np.ndarray, offsets: np.ndarray) -> None:
        self.names.append(names)
        for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
            self._frame(ids[a:b].astype(self.kind).tobytes())

    def finish(self) -> None:
        """Write the frame of names and the seek table."""
        names = pa.table({"name": pa.chunked_array(self.names)}).replace_schema_metadata({"id_bytes": str(self.kind.itemsize)})
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, names.schema) as out:
            out.write_table(names)
        self._frame(sink.getvalue().to_pybytes())
        entries = b"".join(struct.pack("<III", *x) for x in self.table)
        footer = struct.pack("<IBI", len(self.table), HAS_CHECKSUMS, SEEKABLE_MAGIC)
        self.stream.write(struct.pack("<II", SKIPPABLE_MAGIC, len(entries) + len(footer)) + entries + footer)


class TokenFileReader:
    """Reads documents by position from a seekable binary file, checking every frame it opens."""

    def __init__(self, file, size: int):
        self.file, self.unpack = file, zstandard.ZstdDecompressor()
        file.seek(size - 9)
        frames, flags, magic = struct.unpack("<IBI", file.read(9))
        if magic != SEEKABLE_MAGIC or not flags & HAS_CHECKSUMS:
            raise ValueError("no seek table with checksums at the end of the file")
        file.seek(size - 9 - 12 * frames)
        self.table = np.frombuffer(file.read(12 * frames), "<u4").reshape(frames, 3)
        self.starts = np.concatenate([[0], np.cumsum(self.table[:, 0], dtype=np.int64)])
        names = pa.ipc.open_stream(self.frame(frames - 1)).read_all()
        self.names = names["name"].combine_chunks()
        self.kind = np.dtype(f"<u{names.schema.metadata[b'id_bytes'].decode()}")

    def __len__(self) -> int:
        return len(self.table) - 1

    def frame(self, k: int) -> bytes:
        self.file.seek(int(self.starts[k]))
        plain = self.unpack.decompress(self.file.read(int(self.table[k, 0])), max_output_size=int(self.table[k, 1]))
        if xxhash.xxh64_intdigest(plain) & 0xFFFFFFFF != self.table[k, 2]:
            raise ValueError(f"frame {k} does not match its checksum")
        return plain

    def document(self, k: int) -> np.ndarray:
        return np.frombuffer(self.frame(k), self.kind).astype(np.uint32)


FILES = StructType([StructField("part", IntegerType()), StructField("file", StringType()), StructField("documents", LongType()), StructField("tokens", LongType())])


def write_token_files(df: DataFrame, folder: str, tokenizer_file: str, end_id: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every text, append ``end_id``, and write token files in ascending order of ``id_col``.

    Returns one row per file, in order of ``part``: its path and what it holds. Only files
    named there count: a repeated task writes a new file and leaves the old one unused.
    Null texts are empty documents, null ids come first, rows with equal ids all stay.
    """
    tokenizer = TextEncoder(tokenizer_file)
    id_bytes = 2 if max(tokenizer.largest_id(), end_id) < 1 << 16 else 4
    encoder = df.sparkSession.sparkContext.broadcast(tokenizer)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, writer, tokens, documents = TaskContext.get().partitionId(), None, 0, 0
        for batch in batches:
            for piece in slices(batch, "text"):
                ids, offsets = encoder.value.encode(piece["text"])
                if writer is None:
                    stream = create(folder, name := attempt_name(part, ".tokens.zst"))
                    writer = TokenFileWriter(stream, id_bytes)
                ids = np.insert(ids, offsets[1:], end_id)
                offsets = offsets + np.arange(len(offsets))
                writer.add(piece["name"], ids, offsets)
                tokens, documents = tokens + len(ids), documents + piece.num_rows
        if writer is not None:
            writer.finish()
            stream.close()
            yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "file": [f"{folder}/{name}"], "documents": [documents], "tokens": [tokens]})

    rows = df.select(F.col(id_col).alias("name"), F.col(text_col).alias("text"))
    return cut_lineage(rows.repartitionByRange("name").sortWithinPartitions("name").mapInArrow(write, FILES))


def read_token_files(files: DataFrame, id_type: str = "bigint") -> DataFrame:
    """Every document of the files: name, start (tokens of all documents before it), n_tokens, ids_crc32 (of its 32-bit ids)."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, before in zip(batch["file"].to_pylist(), batch["before"].to_pylist()):
                system, path = resolve(path)
                with system.open_input_file(path) as file:
                    reader = TokenFileReader(file, file.size())
                    sizes, sums = np.empty(len(reader), np.int64), np.empty(len(reader), np.int64)
                    for k in range(len(reader)):
                        ids = reader.document(k)
                        sizes[k], sums[k] = len(ids), zlib.crc32(ids.astype("<u4").tobytes())
                    yield pa.RecordBatch.from_arrays([reader.names, pa.array(before + np.cumsum(sizes) - sizes), pa.array(sizes), pa.array(sums)], ["name", "start", "n_tokens", "ids_crc32"])

    before = F.coalesce(F.sum("tokens").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    placed = files.select("file", before.alias("before"))
    n = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return placed.repartition(n, "file").mapInArrow(read, f"name {id_type}, start bigint, n_tokens bigint, ids_crc32 bigint")


def read_documents(files: DataFrame, wanted: list) -> Iterator[tuple[object, np.ndarray]]:
    """Token ids of a few documents by name, decompressing only their frames; for looking into a corpus by hand."""
    for row in files.orderBy("part").select("file").toLocalIterator():
        system, path = resolve(row.file)
        with system.open_input_file(path) as file:
            reader = TokenFileReader(file, file.size())
            for k, name in enumerate(reader.names.to_pylist()):
                if name in wanted:
                    yield name, reader.document(k)


def document_token_index(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the token files of ``documents`` and index each document from the files: its place, length and checksum."""
    tokenizer = f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    files = write_token_files(spark.read.parquet(table_path(data_dir, "documents")), fresh_location(spark, "tokens"), tokenizer, end_id=2)
    return read_token_files(files).withColumnRenamed("name", "doc_id")
