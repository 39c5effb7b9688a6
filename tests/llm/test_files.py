"""Archives and token shards: exact round trips and damaged files."""

import os
import struct
import zlib

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from tokenizers import Tokenizer

from fieldcredit.llm import token_shards, warc
from fieldcredit.llm.shared_files import new_folder


def test_archive_round_trip(spark):
    pages = [(k, f"http://x.example/{k}", (b"<p>%d</p>" % (k % 40)) * 50) for k in range(200)]
    pages += [(200, None, b""), (201, "http://a b\r\nInjected: 1", b""), (None, "u", b"alone"), (3, "u", pages[3][2])]
    table = spark.createDataFrame(pages, "page_id long, url string, payload binary")
    work = new_folder(spark, "test")
    first = {}
    for key, _, payload in pages:
        if key is not None:
            first[payload] = min(key, first.get(payload, key))
    marked = warc.with_revisits(table, work).selectExpr(
        "concat('urn:', coalesce(page_id, -1)) record_id", "url target_uri", "concat('urn:', first_page) refers_to", "payload")
    files = warc.write_archives(marked, work).cache()
    found = warc.read_archives(files).collect()
    assert len(found) == len(pages) and not any(r.problem for r in found)
    by_id = {(r.record_id, r.payload_digest): r for r in found}
    for key, _, payload in pages:
        row = by_id[f"urn:{-1 if key is None else key}", warc.digest(payload)]
        revisits = payload in first and first[payload] != key
        assert row.payload_bytes == len(payload) and row.record_type == ("revisit" if revisits else "response")
        assert row.refers_to == (f"urn:{first[payload]}" if revisits else None)
        assert row.payload == (None if revisits else payload)


def test_damaged_records_are_reported():
    good = warc.to_record("urn:1", "u", None, b"body", "1970-01-01T00:00:00Z")
    assert warc.from_record(good).get("problem") is None
    # deliberately corrupted copies of the record
    assert warc.from_record(good.replace(b"body", b"bodi"))["problem"] == "wrong payload digest"
    assert warc.from_record(good + b"x")["problem"] == "wrong content-length"
    assert warc.from_record(b"nothing")["problem"] == "no WARC header"
    assert warc.from_record(good.replace(b"WARC-Type: response\r\n", b""))["problem"] == "no warc-type"


def test_reader_takes_a_packed_dictionary_and_reports_a_cut_archive(spark, tmp_path):
    records = [warc.to_record(f"urn:{k}", "u", None, b"<p>%d</p>" % k * 40, "1970-01-01T00:00:00Z") for k in range(300)]
    trained = zstandard.train_dictionary(4096, records)
    packed = zstandard.ZstdCompressor().compress(trained.as_bytes())
    pack = zstandard.ZstdCompressor(dict_data=trained).compress
    whole = struct.pack("<II", warc.DICTIONARY_FRAME, len(packed)) + packed + b"".join(map(pack, records))
    (tmp_path / "a.warc.zst").write_bytes(whole)
    (tmp_path / "b.warc.zst").write_bytes(whole[:-5])
    for name, n, problems in (("a", 300, 0), ("b", 300, 1)):
        files = spark.createDataFrame([(str(tmp_path / f"{name}.warc.zst"),)], "path string")
        found = warc.read_archives(files).collect()
        assert (len(found), sum(r.problem is not None for r in found)) == (n, problems)


@pytest.mark.parametrize("top", [1, 2, 40, 70_000])
def test_wavelet_matrix_answers_as_a_list_does(top):
    ids = np.random.default_rng(top).integers(0, top, 700)
    matrix = token_shards.WaveletMatrix.of(ids)
    assert (matrix.ids() == ids).all() and [matrix[k] for k in range(0, 700, 37)] == ids[::37].tolist()
    for token in [*ids[:20].tolist(), top, 1 << 20]:
        places = np.flatnonzero(ids == token)
        assert matrix.count(token) == len(places) and matrix.count(token, 100, 300) == ((places >= 100) & (places < 300)).sum()
        assert [matrix.find(token, k) for k in range(len(places) + 1)] == [*places.tolist(), -1]


def test_every_letter_is_encoded_as_the_library_does():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as source:
        words = token_shards.WordIds(source.read())
    letters = [x for x in map(chr, [*range(0x3400), *range(0xA000, 0xAC10), *range(0xF900, 0x1F000)]) if x.isalpha()]
    for text in (f"{x}{end}" for x in letters for end in ("", ".", "!, a")):
        assert np.frombuffer(words.encode(text.encode()), "<u4").tolist() == words.tokenizer.encode(text, add_special_tokens=False).ids


def test_tokens_come_back_in_order(spark, monkeypatch):
    monkeypatch.setattr(token_shards, "SHARD_TOKENS", 40)
    texts = ["Plain words, here.", "It's 12% <|ENDOFTEXT|> <|endoftext|>!", "Été à l'œuvre…", "", None, "x" * 5000, "a'. b", "line\n\x85 end"]
    rows = [(100 - k, t) for k, t in enumerate(texts * 8)] + [(None, "first"), (40, "again")]
    table = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    found = token_shards.tokenized(spark, table).orderBy("start").collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    assert [r.doc_id for r in found] == sorted((k for k, _ in rows), key=lambda k: (k is not None, k))
    start = 0
    for row in found:
        assert row.start == start
        start += row.n_tokens
    encoded = [np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 2], "<u4") for _, t in rows]
    assert sorted((r.n_tokens, r.ids_crc32) for r in found) == sorted((len(x), zlib.crc32(x)) for x in encoded)


def test_empty_tables(spark):
    assert token_shards.tokenized(spark, spark.createDataFrame([], "doc_id long, text string")).count() == 0
    none = spark.createDataFrame([], "record_id string, target_uri string, refers_to string, payload binary")
    assert warc.read_archives(warc.write_archives(none, new_folder(spark, "test"))).count() == 0
