import io
import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer
from tokenizers.models import WordLevel
from tokenizers.pre_tokenizers import WhitespaceSplit

from kassa.llm.encoder import BATCH, TextEncoder
from kassa.llm.packing import SquaresPacker, pack_documents, packed_documents
from kassa.llm.shared_files import resolve
from kassa.llm.token_files import TokenFileReader, TokenFileWriter, document_token_index, read_documents, write_token_files

FOLDER = os.environ["TOKENIZER_DIR"]
FILES = {name: f"{FOLDER}/{name}.json" for name in ("word_bpe_49k", "byte_bpe_50k")}
PLAIN = {name: Tokenizer.from_file(path) for name, path in FILES.items()}
ENCODERS = {name: TextEncoder(path) for name, path in FILES.items()}
# Made-up texts: white space of every kind, marks that combine, endings, special tokens.
PIECES = ["a", "Word", "it's", " ", "  ", "\n", "\t ", " ", " ", "　", "\x85", "é", "é", "́", "<|endoftext|>", "12 34", "ΑΣ", "的", "”", "…", "x" * 30, "\x1c", "🙂"]


@pytest.mark.parametrize("name", FILES)
@settings(max_examples=150, deadline=None)
@given(st.lists(st.one_of(st.none(), st.lists(st.sampled_from(PIECES), max_size=12).map("".join)), max_size=5))
def test_stretches_give_the_ids_of_whole_texts(name, texts):
    ids, offsets = ENCODERS[name].encode(pa.array(texts, pa.string()))
    for k, text in enumerate(texts):
        assert ids[offsets[k] : offsets[k + 1]].tolist() == PLAIN[name].encode(text or "", add_special_tokens=False).ids


def test_new_stretches_are_encoded_in_batches():
    """Results of the tokenizer are large, so a text of many new words must not hold them all at once."""
    encoder, seen = TextEncoder(FILES["byte_bpe_50k"]), []
    encoder._open()

    class Counting:
        def encode_batch_fast(self, texts, **options):
            seen.append(len(texts))
            return PLAIN["byte_bpe_50k"].encode_batch_fast(texts, **options)

    encoder.tokenizer = Counting()
    text = " ".join(f"w{k}" for k in range(2 * BATCH + 5))
    ids, _ = encoder.encode(pa.array([text]))
    assert ids.tolist() == PLAIN["byte_bpe_50k"].encode(text, add_special_tokens=False).ids
    assert sum(seen) == 2 * BATCH + 5 and max(seen) <= BATCH


def test_reader_opens_single_frames_and_finds_damage():
    out = io.BytesIO()
    writer = TokenFileWriter(out, 2)
    writer.add(pa.array([7, None]), np.array([5, 6, 7, 2], np.uint32), np.array([0, 3, 4]))
    writer.finish()
    reader = TokenFileReader(out, len(out.getvalue()))
    assert len(reader) == 2 and reader.names.to_pylist() == [7, None]
    assert reader.document(1).tolist() == [2] and reader.document(0).tolist() == [5, 6, 7]
    damaged = bytearray(out.getvalue())
    damaged[8] ^= 1
    broken = TokenFileReader(io.BytesIO(bytes(damaged)), len(damaged))
    assert broken.document(1).tolist() == [2]
    with pytest.raises(Exception):
        broken.document(0)


def _expected(texts, name, end):
    return {k: PLAIN[name].encode(t or "", add_special_tokens=False).ids + [end] for k, t in texts}


def _crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_token_index_covers_every_document(spark, odd):
    rows = {r.doc_id: r for r in document_token_index(spark, odd).collect()}
    texts = [(r.doc_id, r.text) for r in spark.read.parquet(f"{odd}/documents.parquet").orderBy("doc_id").collect()]
    expected, at = _expected(texts, "word_bpe_49k", 2), 0
    assert rows.keys() == expected.keys()
    for key, ids in expected.items():
        assert (rows[key].start, rows[key].n_tokens, rows[key].ids_crc32) == (at, len(ids), _crc(ids))
        at += len(ids)


def test_single_documents_are_read_and_empty_tables_work(spark, tmp_path):
    df = spark.createDataFrame([(2, "two words", 1), (1, None, 2), (3, "", 3)], "doc_id bigint, text string, start int")
    files = write_token_files(df, str(tmp_path), FILES["word_bpe_49k"], 2)
    assert {k: len(v) for k, v in read_documents(files, [1, 2])} == {1: 1, 2: 3}
    assert write_token_files(df.limit(0), str(tmp_path), FILES["word_bpe_49k"], 2).count() == 0


def test_large_vocabularies_and_object_stores(spark, tmp_path):
    """A made-up vocabulary of 70,000 words needs four bytes an id."""
    words = Tokenizer(WordLevel({f"w{k}": k for k in range(70_000)}, unk_token="w0"))
    words.pre_tokenizer = WhitespaceSplit()
    words.save(f"{tmp_path}/words.json")
    df = spark.createDataFrame([(1, "w69999 w5 w65536")], "doc_id bigint, text string")
    files = write_token_files(df, f"{tmp_path}/out", f"{tmp_path}/words.json", 2)
    assert {k: v.tolist() for k, v in read_documents(files, [1])} == {1: [69_999, 5, 65_536, 2]}
    system, path = resolve("s3a://bucket/folder/file?region=eu-west-1")
    assert (system.type_name, path) == ("s3", "bucket/folder/file")


def _check_pieces(pieces, expected, window):
    by_doc, by_sequence = {}, {}
    for p in pieces:
        by_doc.setdefault(p[0], []).append(p)
        by_sequence.setdefault(p[4], []).append(p)
    for name, ids in expected.items():
        parts = sorted(by_doc[name], key=lambda p: p[1])
        assert [i for p in parts for i in p[2]] == ids and all(p[3] == len(ids) for p in parts)
    for parts in by_sequence.values():
        at = 0
        for p in sorted(parts, key=lambda p: p[5]):
            assert p[5] == at and len(p[2])
            at += len(p[2])
        assert at == window or at & (at - 1) == 0


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(1, 70), max_size=80), st.integers(1, 20))
def test_packer_places_every_id_once_without_padding(sizes, most_open):
    packer, expected = SquaresPacker(16, 0, most_open), {}
    for k, n in enumerate(sizes):
        expected[k] = list(range(k * 100, k * 100 + n))
        packer.add(k, np.array(expected[k], np.uint32))
    packer.pour()
    assert packer.waiting == 0
    _check_pieces([(n, s, i.tolist(), z, q, o) for n, s, i, z, q, o in packer.done], expected, 16)


def test_packed_documents(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    expected = _expected([(r.doc_id, r.text) for r in docs.collect()], "byte_bpe_50k", 1)
    rows = packed_documents(spark, odd).collect()
    assert sum(r.length for r in rows) == sum(map(len, expected.values()))
    for r in rows:
        assert r.ids_crc32 == _crc(expected[r.doc_id][r.start : r.start + r.length]) and r.doc_tokens == len(expected[r.doc_id])
    pieces = pack_documents(docs.repartition(3), FILES["byte_bpe_50k"], 1).collect()
    _check_pieces([(r.name, r.start, np.frombuffer(r.ids, "<u4").tolist(), r.doc_tokens, r.sequence_id, r.offset) for r in pieces], expected, 2048)
    assert packed_documents(spark, odd).limit(0).count() == 0
