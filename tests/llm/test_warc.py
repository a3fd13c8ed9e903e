import gzip
import hashlib
import io

import pytest
from pyspark.sql import functions as F

from kassa.llm.warc import ArchiveReader, page_archive_index, read_archives, record, write_archives


def test_reader_takes_records_whatever_the_piece_size():
    bodies = [b"", b"x" * 5000, "é\r\n\r\nWARC/1.1\r\n".encode()]
    data = b"".join(record(k, "http://a/\n", b, hashlib.sha256(b).hexdigest(), None, "2026-01-01T00:00:00Z") for k, b in enumerate(bodies))
    assert gzip.decompress(data).count(b"WARC-Type: response") == 3
    for piece in (1, 7, 1 << 20):
        assert [p for _, _, p in ArchiveReader(io.BytesIO(data), piece)] == bodies


def test_reader_finds_damage():
    body = b"y" * 200
    good = gzip.decompress(record(1, None, body, hashlib.sha256(body).hexdigest(), None, "2026-01-01T00:00:00Z"))
    for bad in (good.replace(b"yyy", b"yyz", 1), good.replace(b"WARC/", b"WORK/", 1), good[:-1], good.replace(b"Content-Length: 2", b"Content-Length: 1")):
        with pytest.raises(ValueError):
            list(ArchiveReader(io.BytesIO(gzip.compress(bad))))
    with pytest.raises(ValueError):
        list(ArchiveReader(io.BytesIO(gzip.compress(good)[:-20])))


def test_archived_pages_match_the_table(spark, odd):
    pages = [(r.page_id, (r.html or "").encode()) for r in spark.read.parquet(f"{odd}/pages.parquet").collect()]
    first = {}
    for name, body in sorted(pages):
        first.setdefault(body, name)
    expected = {}
    for name, body in pages:
        again = len(body) >= 100 and first[body] != name
        expected[name] = (len(body), hashlib.sha256(body).hexdigest(), "revisit" if again else "response", first[body] if again else None)
    assert {r.page_id: tuple(r)[1:] for r in page_archive_index(spark, odd).collect()} == expected


def test_payloads_come_back_and_odd_rows_are_kept(spark, tmp_path):
    rows = [(None, None, b"q" * 200), (2, "u", b"q" * 200), (3, "", None), (4, "u", b"q" * 200), (2, "u", b"q" * 200)]
    df = spark.createDataFrame(rows, "name int, url string, payload binary")
    out = read_archives(write_archives(df, str(tmp_path))).select("record_id", "refers_to", F.length("payload"))
    assert sorted(map(tuple, out.collect()), key=str) == sorted([(None, None, 200), ("2", None, 200), ("2", None, 200), ("3", None, 0), ("4", "2", None)], key=str)
    assert read_archives(write_archives(df.limit(0), str(tmp_path))).count() == 0
