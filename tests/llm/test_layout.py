"""Sharding, archives, token files and packing: round trips on made-up rows."""

from __future__ import annotations

import gzip
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from lakelayers.llm import packing, sharding, tokens, warc

ODD = ["", None, " \n ", "Ünïcode wörds… 漢字 🍺 é İ Σ", "<|endoftext|> and <|ENDOFTEXT|>", "it's   we'll 10,000.50 a b c", "ab " * 9000]


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def ids_of(tokenizer_file, texts, literal=False):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.encode_special_tokens = literal
    return [e.ids for e in tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]


def shards_of(slot_map):
    return {r.slot: r.shard for r in slot_map.collect()}


def test_rebalancing_evens_bytes_and_moves_little(spark):
    draw = random.Random(2)
    rows = spark.createDataFrame([(i, int(draw.paretovariate(1.3) * 100)) for i in range(3000)], "doc_id long, size long")
    rows = rows.withColumn("slot", sharding.slot_of(F.col("doc_id"), 512))
    weights = sharding.slot_weights(rows, 512)
    size = {r.slot: r.bytes for r in weights.collect()}

    def loads(m, n):
        return [sum(size[s] for s, x in m.items() if x == k) for k in range(n)]

    balanced = sharding.rebalance(sharding.first_map(spark, 6, 512), weights, 6).cache()
    before = shards_of(balanced)
    assert len(before) == 512 and max(loads(before, 6)) - min(loads(before, 6)) <= 0.02 * sum(size.values()) / 6
    assert shards_of(sharding.rebalance(balanced, weights, 6)) == before
    grown = shards_of(sharding.rebalance(balanced, weights, 7))
    assert max(loads(grown, 7)) < 1.05 * sum(size.values()) / 7
    shrunk = shards_of(sharding.rebalance(balanced, weights, 5))
    assert set(shrunk.values()) == set(range(5))


def test_positions_have_no_gaps(spark, tmp_path):
    rows = spark.createDataFrame([(i % 50 or None, 1, 9) for i in range(400)], "doc_id long, size long, rank int")
    rows = rows.withColumn("slot", sharding.slot_of(F.col("doc_id"), 16))
    sharding.save_map(sharding.first_map(spark, 3, 16), str(tmp_path), 1)
    placed = sharding.assign(rows, sharding.load_map(spark, str(tmp_path), 1), sharding.slot_weights(rows, 16), F.col("doc_id")).collect()
    assert len(placed) == 400 and {r["rank"] for r in placed} == {9}
    for shard in range(3):
        at = sorted(r.position for r in placed if r.shard == shard)
        assert at == list(range(len(at)))


def test_archive_round_trip(spark, tmp_path):
    payloads = [b"", None, b"x", b"x", bytes(range(256)) * 300, b"a\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n" * 40, b"WARC/1.1\r\n" * 3, b"WARC/1." * 3, b"0\r\n\r\n", bytes(range(256)) * 300]
    rows = [(f"<urn:p:{i}>", i, None if i % 3 else f"http://h/{i}", p) for i, p in enumerate(payloads)]
    pages = spark.createDataFrame(rows, "record_id string, order int, uri string, payload binary")
    warc.write_archive(pages, str(tmp_path / "a"), segment_bytes=1000)
    got = {r.record_id: r for r in warc.read_archive(spark, str(tmp_path / "a")).collect()}
    assert len(got) == len(rows)
    first = {}
    for i, (name, _, uri, payload) in enumerate(rows):
        r, payload = got[name], payload or b""
        origin = first.setdefault(payload, name)
        assert (r.target_uri, r.payload_bytes, r.payload_digest, r.complete) == (uri, len(payload), warc.payload_digest(payload), True)
        assert (r.record_type, r.refers_to) == (("response", None) if origin == name else ("revisit", origin))
        assert r.payload is None if origin != name else bytes(r.payload) == payload


def test_missing_segment_is_noticed(spark, tmp_path):
    parts = warc.response_records("<urn:p:1>", None, b"z" * 5000, 1000, "2026-03-01T00:00:00Z")
    lines = spark.createDataFrame([(p,) for i, p in enumerate(parts) if i != 2], "r binary").select(F.col("r").cast("string"))
    lines.coalesce(1).write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(str(tmp_path / "a"))
    assert [r.complete for r in warc.read_archive(spark, str(tmp_path / "a")).collect()] == [False]


def test_records_carry_the_mandatory_headers(spark, tmp_path):
    rows = [("<urn:p:1>", 1, "http://h/1", b"x"), ("<urn:p:2>", 2, "http://h/2", b"x"), ("<urn:p:3>", 3, None, b"y" * 900)]
    pages = spark.createDataFrame(rows, "record_id string, order int, uri string, payload binary")
    warc.write_archive(pages, str(tmp_path / "a"), segment_bytes=500, date="2026-03-01T12:00:00Z")
    text = b"".join(gzip.decompress(p.read_bytes()) for p in (tmp_path / "a").glob("*.gz"))
    heads = [r.split(b"\r\n\r\n")[0] for r in text.split(b"WARC/1.1\r\n")[1:]]
    assert len(heads) == 4
    for head in heads:
        assert all(name in head for name in (b"WARC-Record-ID: <", b"WARC-Type: ", b"WARC-Date: 2026-03-01T12:00:00Z", b"Content-Length: "))
        assert (b"WARC-Profile: " in head) == (b"WARC-Type: revisit" in head)


def test_archives_of_other_writers_are_read(spark, tmp_path):
    """A made-up WARC/1.0 file: records compressed apart, header names in any case, no digests, the last record cut off."""
    page = b"HTTP/1.1 200 OK\r\ncontent-length:5\r\n\r\nhello"
    records = [("warcinfo", b"software: x\r\n"), ("response", page), ("request", b"GET / HTTP/1.1\r\n\r\n"), ("response", page.replace(b"5", b"none"))]
    head = "WARC/1.0\r\nwarc-type:{}\r\nWARC-Record-Id: <urn:r:{}>\r\nCONTENT-LENGTH: {}\r\n\r\n"
    parts = [head.format(kind, i, len(block)).encode() + block + b"\r\n\r\n" for i, (kind, block) in enumerate(records)]
    parts.append(head.format("resource", 4, 100).encode() + b"short")
    (tmp_path / "a.warc.gz").write_bytes(b"".join(map(gzip.compress, parts)))
    got = sorted(warc.read_archive(spark, str(tmp_path)).collect(), key=lambda r: r.record_id)
    assert [(r.record_type, bytes(r.payload), r.complete) for r in got] == [
        ("warcinfo", records[0][1], True), ("response", b"hello", True), ("request", records[2][1], True), ("response", b"hello", True),
        ("resource", b"short", False),
    ]
    assert got[1].payload_digest == warc.payload_digest(b"hello")


@pytest.mark.parametrize("literal", [False, True])
def test_ids_equal_those_of_whole_texts(tokenizer_file, literal, data_dir):
    import pyarrow.parquet as pq

    texts = ODD + pq.read_table(f"{data_dir}/sf0.001/documents.parquet", columns=["text"])["text"].to_pylist()
    encoder = tokens.ChunkEncoder(tokenizer_file, literal, most=3000)
    got = [ids.tolist() for at in range(0, len(texts), 20) for ids in encoder.encode([(t or "").encode() for t in texts[at : at + 20]])]
    assert got == ids_of(tokenizer_file, texts, literal)


def test_token_files_count_every_document(spark, tmp_path, tokenizer_file):
    docs = spark.createDataFrame([(i if i != 3 else None, t, 1) for i, t in enumerate(ODD * 3)], "doc_id long, text string, at int")
    tokens.write_token_files(docs.repartition(4), str(tmp_path / "t"), tokenizer_file, 49407)
    got = sorted((int(r.name or -1), r.n_tokens) for r in tokens.token_counts(spark, str(tmp_path / "t"), 49407).collect())
    assert got == sorted((i if i != 3 else -1, len(x)) for i, x in enumerate(ids_of(tokenizer_file, ODD * 3, True)))


def test_one_token_file_is_read_in_ranges(spark, tmp_path, tokenizer_file):
    texts = [*ODD, *("one two three " * (n % 40) for n in range(900))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    path = str(tmp_path / "t")
    tokens.write_token_files(docs, path, tokenizer_file, 49407)
    before = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    try:
        for k in before:
            spark.conf.set(k, "1001")
        ranges = F.struct(F.spark_partition_id().alias("task"), F.octet_length("value").alias("bytes"))
        pieces = tokens.read_pieces(spark, f"{path}/stream=tokens", 49407, ranges).collect()
        got = {int(r.name): r.n_tokens for r in tokens.token_counts(spark, path, 49407).collect()}
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    want = [len(x) for x in ids_of(tokenizer_file, texts, True)]
    assert len({r.value.task for r in pieces}) > 20
    assert [r.value.bytes // 2 for r in sorted(pieces, key=lambda r: r.number)] == want
    assert got == dict(enumerate(want))


def test_token_files_with_any_separator(spark, tmp_path, tokenizer_file):
    docs = spark.createDataFrame([(i + 1, t) for i, t in enumerate(["a b", "", "one two three"])], "doc_id long, text string")
    tokens.write_token_files(docs, str(tmp_path / "t"), tokenizer_file, 0)
    got = {int(r.name): r.n_tokens for r in tokens.token_counts(spark, str(tmp_path / "t"), 0).collect()}
    assert got == {i + 1: len(x) for i, x in enumerate(ids_of(tokenizer_file, ["a b", "", "one two three"], True))}


def test_lengths_do_not_depend_on_blocks():
    stream = np.array([5, 5, 0, 0, 7, 7, 7, 7, 7, 0, 1, 0, 4, 4])
    assert all(tokens.document_lengths(stream, 0, block).tolist() == [2, 0, 5, 1, 2] for block in range(1, 20))


def test_packing_covers_all_ids_tightly(spark, tokenizer_file):
    texts = ODD + ["one two three " * n for n in range(120)] + ["short"] * 500
    docs = spark.createDataFrame([(i if i % 90 else None, t) for i, t in enumerate(texts)], "doc_id long, text string")
    pieces = packing.cut(docs.withColumn("rank", F.lit(1)), tokenizer_file, capacity=256)
    got = packing.pack(pieces, 256, spread=3).collect()
    want = [x + [0] for x in ids_of(tokenizer_file, texts)]
    assert sum(r.length for r in got) == sum(map(len, want)) and len(got) == sum(-(-len(x) // 256) for x in want)
    by_sequence = {}
    for r in got:
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for placed in by_sequence.values():
        at = 0
        for offset, length in sorted(placed):
            assert offset == at
            at += length
        assert at <= 256
    assert len(by_sequence) <= 1.01 * sum(map(len, want)) / 256 + 1
    whole = packing.sequences(docs, tokenizer_file, 256).collect()
    assert sorted(i for r in whole for i in np.frombuffer(r.ids, "<u2").tolist()) == sorted(i for x in want for i in x)
    assert all(len(r.ids) == 2 * r.length for r in whole)


def test_no_rows(spark, tokenizer_file):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack(packing.cut(docs, tokenizer_file)).count() == 0


def test_no_documents_have_no_token_counts(spark, tmp_path, tokenizer_file):
    none = spark.createDataFrame([], "doc_id long, text string")
    path = str(tmp_path / "none")
    tokens.write_token_files(none, path, tokenizer_file, 49407)
    assert tokens.token_counts(spark, path, 49407).count() == 0
