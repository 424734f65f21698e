"""Sharding, source mix, token shards, archives and byte pair encoding: laws, round trips and odd rows."""

from __future__ import annotations

import gzip
import hashlib
import os
import random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

from rebate_analytics.llm import batch_encoding, byte_pairs, sharding, source_mix, token_shards, web_archive

DOCUMENT = "doc_id long, text string, source string, size int, key string"


@pytest.fixture
def encoder():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], byte_pairs.RANK_FILE), "rb") as lines:
        return byte_pairs._encoder(lines.read())


def test_encoding_equals_the_library(encoder):
    library = tiktoken.Encoding("test", pat_str=byte_pairs.SPLIT, mergeable_ranks=encoder.ranks, special_tokens={})
    random.seed(1)
    parts = ["a", "the", "ing", "é", "ß", " ", "  ", "\n", "\t", "1", "'s", "日本", "!!", "...", "🙂", "<|endoftext|>", "\x00", "zz", "=="]
    texts = ["", "a" * 5000, " " * 5000, "ab" * 3000] + ["".join(random.choices(parts, k=random.randrange(40))) for _ in range(3000)]
    for text in texts:
        packed = encoder.encode(text)
        assert np.frombuffer(packed, "<u4").tolist() == library.encode_ordinary(text), text[:80]
        assert encoder.decode(packed) == text.encode()
    assert encoder.encode(None) == b"" == encoder.decode(None)


def test_tables_of_last_tokens_go_on_and_are_mended(encoder):
    random.seed(2)
    data = b"the quick brown fox jumps over it" * 20
    table = encoder.last_tokens(data)
    assert encoder.last_tokens(data, table[:100]) == table
    for _ in range(200):
        start = random.randrange(len(data))
        end = random.randrange(start, len(data) + 1)
        edited, mended = encoder.edit(data, table, start, end, random.choice([b"", b"x", b"zzing the", b"a" * 40]))
        assert mended == encoder.last_tokens(edited)


def test_shards_are_even_whole_and_gapless(spark):
    random.seed(3)
    rows = [(i, f"text {i} " * random.randrange(1, 60), "s", 1, "x") for i in range(3000)]
    rows += [(5000 + i, "copied text " * 20, "s", 1, "x") for i in range(1500)] + [(9000, None, None, None, None), (9001, "", "s", 1, "x")]
    placed = sharding.shard_documents(spark.createDataFrame(rows, DOCUMENT), 10).toPandas()
    assert sorted(placed["doc_id"]) == sorted(r[0] for r in rows)
    sizes = placed.groupby("shard")["size"].sum()
    assert len(sizes) == 10 and sizes.max() - sizes.min() < 0.06 * sizes.mean()
    for _, slots in placed.groupby("shard")["slot"]:
        assert sorted(slots) == list(range(len(slots)))
    assert placed.set_index("doc_id").loc[9000, ["size", "text_crc32"]].tolist() == [16, 0]
    assert sharding.shard_documents(spark.createDataFrame([], DOCUMENT)).count() == 0


def test_copies_of_a_text_are_numbered_by_several_tasks(spark):
    rows = [(i if i % 2 else None, "", "s", 1, "x") for i in range(4000)]
    placed = sharding.shard_documents(spark.createDataFrame(rows, DOCUMENT), 1)
    assert sorted(r["slot"] for r in placed.select("slot").collect()) == list(range(4000))
    tasks = placed.groupBy(F.spark_partition_id()).count().collect()
    assert max(r["count"] for r in tasks) < 3200


def test_mix_meets_targets_and_caps(spark):
    random.seed(4)
    rows = [(i, "w " * random.randrange(1, 50), f"s{i % 4}" if i % 5 else None, 1, "x") for i in range(2000)]
    rows += [(9000, None, "s1", None, None), (9001, " ", "s2", 1, "x")]
    docs = spark.createDataFrame(rows, DOCUMENT)
    mixed = source_mix.mix_documents(docs).toPandas()
    totals = mixed.fillna({"source": "~"}).assign(taken=mixed["size"] * mixed["copies"]).groupby("source").agg(
        size=("size", "sum"), target=("target", "first"), taken=("taken", "sum"))
    # Weights 5, 2, 1, 5 and, for the null source, 2; what goes beyond twice a source's size is shared again.
    most, budget, weights = 2.0 * totals["size"], 1.5 * totals["size"].sum(), np.array([5, 2, 1, 5, 2])
    level = next(x for x in np.linspace(0, budget, 2_000_001) if np.minimum(x * weights, most).sum() >= budget)
    assert np.allclose(totals["target"], np.minimum(level * weights, most), rtol=1e-3)
    assert (abs(totals["taken"] - totals["target"]) <= 60).all()
    assert mixed["copies"].between(0, 2).all() and len(mixed) == len(rows)
    drawn = source_mix.draw_mix(docs)
    assert drawn.schema == docs.schema and drawn.count() == mixed["copies"].sum()
    assert source_mix.draw_mix(docs.limit(0)).count() == 0
    assert source_mix.mix_documents(docs.where("text IS NULL")).count() == 1


def test_permutation_is_one_to_one():
    for size in (1, 2, 3, 5, 17, 1000, 4097):
        assert sorted(token_shards.feistel_slots(np.arange(size), size)) == list(range(size))


def test_token_shards_give_back_the_stream(spark, tmp_path):
    ids = [bytes(random.Random(i).randbytes(i * 37 % 900)) for i in range(200)] + [None, b"", bytes(range(256)) * 40]
    docs = spark.createDataFrame([(x,) for x in ids], "ids binary").coalesce(3)
    path = str(tmp_path / "shards")
    size = dict(id_bytes=2, sequence_ids=64, shard_sequences=50)
    count = token_shards.write_token_shards(docs, path, **size)
    records = {r["slot"]: bytes(r["ids"]) for r in token_shards.read_token_shards(spark, path, **size).collect()}
    assert sorted(records) == list(range(count))
    stream = b"".join(records[slot] for slot in token_shards.feistel_slots(np.arange(count), count).tolist())
    expected = b"".join(bytes(r["ids"] or b"") for r in docs.collect())
    assert stream[:len(expected)] == expected and set(stream[len(expected):]) <= {255}
    # Slot 60 is record 10 of shard 1.
    file = next((tmp_path / "shards" / "shard=1").glob("part-*"))
    assert file.read_bytes()[10 * 129:10 * 129 + 128] == records[60]


def test_a_batch_of_texts_is_encoded_like_single_texts(encoder):
    random.seed(6)
    parts = ["a", "b", "the", " the", "'s", "'t", "é", "中", "🙂", "12", "!", "...", " ", " ", " ", "  ", "\n", " \n", "\t", "\x1c", "\x85", "\u3000", "\0",
             "ab" * 40, "x" * 20]
    texts = ["".join(random.choices(parts, k=random.randrange(20))) for _ in range(5000)] + ["", None, " ", " a", "a "]
    end = b"\xff" * 4
    batch = batch_encoding.BatchEncoder(encoder, 4)
    assert batch.encode(pa.array(texts), end) == b"".join(encoder.encode(text) + end for text in texts)
    assert batch.encode(pa.array([None, ""])) == batch.encode(pa.array([], pa.string())) == b""


def test_token_ids_are_stored_and_shuffled_in_less_room_than_they_take(spark, tmp_path):
    text = " ".join(f"word{i % 900} of many" for i in range(3000))
    docs = spark.createDataFrame([(text,)] * 50, "text string")
    stream = batch_encoding.token_stream(docs, os.path.join(os.environ["TOKENIZER_DIR"], byte_pairs.RANK_FILE), 2, b"\xff\xff")
    rows = stream.collect()
    assert sum(len(r["ids"]) for r in rows) < sum(r["n_bytes"] for r in rows) / 2


def test_shards_of_documents_hold_vocabulary_ids(spark, tmp_path, encoder, monkeypatch):
    texts = ["the quick brown fox", None, "", "日本 🙂\n"] + [f"text {i} of many" for i in range(2000)]
    docs = spark.createDataFrame([(i, text) for i, text in enumerate(texts)], "doc_id long, text string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    shards = tmp_path / "shards"
    monkeypatch.setattr(token_shards, "fresh_path", lambda *_: str(shards))
    listed = token_shards.tokenized_shards(spark, str(tmp_path)).collect()
    assert {r["n_ids"] for r in listed} == {token_shards.SEQUENCE_IDS}
    records = {r["slot"]: bytes(r["ids"]) for r in token_shards.read_token_shards(spark, str(shards), id_bytes=2).collect()}
    order = token_shards.feistel_slots(np.arange(len(records)), len(records)).tolist()
    ids = np.frombuffer(b"".join(records[slot] for slot in order), "<u2")
    ends = np.flatnonzero(ids == 0xFFFF)[:len(texts)]
    found = [encoder.decode(part[part != 0xFFFF].astype("<u4").tobytes()).decode() for part in np.split(ids, ends + 1)[:-1]]
    assert sorted(found) == sorted(text or "" for text in texts)
    assert (ids[ends[-1]:] == 0xFFFF).all() and ends[-1] < sum(len(text or "") for text in texts) / 2


def test_archives_give_back_pages_and_revisits(spark, tmp_path):
    long, tricky = "x" * 100, "é\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n" * 5
    pages = [(5, "http://b.org/2", long), (3, "http://b.org/1", long), (9, "http://a.b.org/", long), (4, None, None), (-1, "http://d.org/", "minus"),
             (6, "http://b.org/1", "short"), (7, "http://b.org/1", "short"), (8, "http://c.org/\r\nX: y", tricky), (2, "", ""),
             (None, "http://b.org/1", long), (3, "http://b.org/1", long), (2**62 + 1, "http://e.org/", "z" * (17 << 20)), (3, "http://b.org/1", "other")]
    table = spark.createDataFrame([(*p, "kept") for p in pages], "page_id long, url string, html string, digest string")
    web_archive.write_archives(table, str(tmp_path / "warc"))
    rows = web_archive.merge_index(web_archive.archive_runs(spark, str(tmp_path / "warc"))).collect()

    def expected(page, _, html):
        data = (html or "").encode()
        first = 3 if html == long and page not in (3, None) else None
        return page, len(data), hashlib.sha256(data).hexdigest(), "revisit" if first else "response", first

    found = [(r["page_id"], r["payload_bytes"], r["payload_digest"], r["record_type"], r["refers_to"]) for r in rows]
    assert sorted(found, key=str) == sorted([expected(*p) for p in pages], key=str)
    keys = [(r["url_key"], r["captured_at"], r["page_id"] is not None, r["page_id"] or 0) for r in rows]
    assert keys == sorted(keys)
    names = set()
    for r in rows:
        # One record is read by its offset alone.
        with open(r["archive"].removeprefix("file:"), "rb") as archive:
            archive.seek(r["record_offset"])
            fields, _, payload = web_archive.read_record(gzip.decompress(archive.read(r["record_length"])))
        names.add(fields["WARC-Record-ID"])
        assert ("WARC-Profile" in fields) == (r["record_type"] == "revisit")
        assert len(payload) == (r["payload_bytes"] if r["record_type"] == "response" else 0)
    assert len(names) == len(pages) and {fields.get("WARC-Refers-To")} <= names | {None}
    web_archive.write_archives(table.limit(0), str(tmp_path / "none"))
    assert web_archive.merge_index(web_archive.archive_runs(spark, str(tmp_path / "none"))).count() == 0


def test_one_large_and_many_small_sources_are_queued_evenly(spark):
    rows = [(i, "w " * 9, "large", 1, "x") for i in range(3000)] + [(5000 + i, "w " * 9, f"s{i % 1000}", 1, "x") for i in range(3000)]
    rows += [(None, f"w {i} " * 5, "nameless", 1, "x") for i in range(600)]
    sized = source_mix._sized(spark.createDataFrame(rows, DOCUMENT), 1)
    mixed = source_mix.mix_documents(spark.createDataFrame(rows, DOCUMENT)).toPandas()
    totals = mixed.assign(taken=mixed["size"] * mixed["copies"]).groupby("source").agg(target=("target", "first"), taken=("taken", "sum"))
    assert (abs(totals["taken"] - totals["target"]) <= 20).all()
    assert sized.where("source = 'nameless'").select("key").distinct().count() == 600


def test_runs_are_merged_in_order():
    random.seed(6)
    for count in (0, 1, 2, 3, 5, 8, 13):
        runs = [sorted((random.randrange(9), run, i) for i in range(random.randrange(9))) for run in range(count)]
        assert list(web_archive.merge_runs(runs)) == sorted(x for run in runs for x in run)
