"""Token ids in training order, as binary shards that are read in sequence.

All documents form one stream of ids, cut into sequences of equal length. A
keyed Feistel permutation gives every sequence its global slot, so the order
is random, needs no shuffle table and can be recomputed from the key. A shard
holds a range of slots in fixed strides: the place of any slot follows from
its number, and reading can resume anywhere.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rebate_analytics.llm.batch_encoding import token_stream
from rebate_analytics.llm.byte_pairs import RANK_FILE
from rebate_analytics.llm.corpus import compressed, decompressed, read_corpus, ship_package, stored
from rebate_analytics.session import fresh_path

SEQUENCE_IDS = 4096
SHARD_SEQUENCES = 1024
PERMUTATION_KEY = 0x5EED_0F_0DE5
ROUNDS = 4

# Two bytes hold every id of a vocabulary of 50,000.
SHARD_ID_BYTES = 2
# An id made of this byte alone is in no vocabulary: it ends a document.
END_OF_DOCUMENT = b"\xff"
# Every record ends with this byte, which shows a reader that it is in step.
GUARD = "\n"


def feistel_slots(indexes: np.ndarray, size: int, key: int = PERMUTATION_KEY) -> np.ndarray:
    """The slot of each index in a permutation of ``range(size)``.

    The network permutes the next larger even number of bits; values that
    fall outside are put through again until they fall inside.
    """
    half = np.uint64(max(1, -(-int(size - 1).bit_length() // 2)))
    mask = np.uint64((1 << int(half)) - 1)
    keys = np.random.default_rng(key).integers(0, 1 << 63, ROUNDS, dtype=np.uint64)
    slots, outside = indexes.astype(np.uint64), np.ones(len(indexes), dtype=bool)
    while outside.any():
        left, right = slots[outside] >> half, slots[outside] & mask
        for round_key in keys:
            mixed = (right + round_key) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
            left, right = right, left ^ ((mixed >> np.uint64(32)) & mask)
        slots[outside] = left << half | right
        outside = slots >= size
    return slots.astype(np.int64)


def write_token_shards(docs: DataFrame, path: str, ids: str = "ids", id_bytes: int = 1,
                       sequence_ids: int = SEQUENCE_IDS, shard_sequences: int = SHARD_SEQUENCES,
                       key: int = PERMUTATION_KEY, n_bytes: str | None = None) -> int:
    """Write the packed ids of all rows of ``docs`` to ``path`` and return the number of sequences.

    ``docs`` must give its rows in the same partitions and order each time, as files and
    stored tables do. Documents follow each other without gaps, also from
    one sequence to the next; null counts as no ids. The last sequence is filled up with bytes
    of ``END_OF_DOCUMENT``. Folder ``shard=N`` holds one file with slots ``N *
    shard_sequences`` onwards; a record is ``sequence_ids * id_bytes`` bytes
    and the guard. The stream is shuffled once, compressed. An empty table writes no shards.
    If the ids are compressed already, column ``n_bytes`` holds their sizes before, and no row is null.
    """
    spark = docs.sparkSession
    ship_package(spark)
    width = sequence_ids * id_bytes
    sizes = F.col(n_bytes) if n_bytes else F.octet_length(ids)
    lengths = docs.groupBy(F.spark_partition_id().alias("part")).agg(F.sum(sizes).cast("long").alias("n"))
    # One number per partition of the input.
    starts, total = {}, 0
    for part, n in sorted(map(tuple, lengths.collect())):
        starts[part] = (total, n or 0)
        total += n or 0
    sequences = -(-total // width)
    shared = spark.sparkContext.broadcast(starts)

    def streams(batches: Iterator[pd.DataFrame]) -> Iterator[bytes]:
        for batch in batches:
            if n_bytes:
                # A compressed row may hold many texts, so rows are unpacked one at a time.
                yield from map(decompressed, batch["ids"], batch["n"])
            else:
                yield b"".join(x for x in batch["ids"] if x is not None)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        first, expected = shared.value.get(TaskContext.get().partitionId(), (0, 0))
        at = first
        for stream in streams(batches):
            edges = [at, *range((at // width + 1) * width, at + len(stream), width), at + len(stream)]
            if stream:
                begins = np.array(edges[:-1])
                yield pd.DataFrame({
                    "slot": feistel_slots(begins // width, sequences, key), "begin": begins % width, "size": np.diff(edges),
                    "piece": [compressed(stream[a - at:b - at]) for a, b in zip(edges, edges[1:])]})
            at += len(stream)
        if at != first + expected:
            raise RuntimeError("the rows of the input changed between two reads; store the table first")
        if expected and at == total and total % width:
            yield pd.DataFrame({"slot": feistel_slots(np.array([sequences - 1]), sequences, key), "begin": total % width,
                                "size": width - total % width, "piece": [compressed(END_OF_DOCUMENT * (width - total % width))]})

    def join(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # A record's pieces follow each other, maybe into the next batch.
        record = b""
        for batch in batches:
            whole = []
            for shard, slot, size, piece in zip(batch["shard"], batch["slot"], batch["size"], batch["piece"]):
                record += decompressed(piece, size)
                if len(record) == width:
                    whole.append((shard, slot, record))
                    record = b""
            if whole:
                yield pd.DataFrame(whole, columns=["shard", "slot", "record"])

    pieces = docs.select(F.col(ids).alias("ids"), sizes.alias("n")).mapInPandas(cut, "slot long, begin long, size long, piece binary")
    shards = -(-sequences // shard_sequences)
    ranged = (pieces.withColumn("shard", F.floor(F.col("slot") / shard_sequences).cast("int"))
              .repartitionById(max(1, shards), F.col("shard")))
    records = (ranged.sortWithinPartitions("shard", "slot", "begin").select("shard", "slot", "size", "piece")
               .mapInPandas(join, "shard int, slot long, record binary").sortWithinPartitions("shard", "slot"))
    # A text file holds the bytes of its strings as they are.
    (records.select("shard", F.col("record").cast("string").alias("value"))
     .write.partitionBy("shard").option("lineSep", GUARD).text(path))
    return sequences


def read_token_shards(spark: SparkSession, path: str, id_bytes: int = 1, sequence_ids: int = SEQUENCE_IDS,
                      shard_sequences: int = SHARD_SEQUENCES) -> DataFrame:
    """Every record of the shards in ``path``: ``slot``, ``shard``, ``byte_offset`` in its file and packed ``ids``."""
    stride = sequence_ids * id_bytes + len(GUARD)

    def records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for shard, content in zip(batch["shard"], batch["content"]):
                offsets = np.arange(0, len(content), stride)
                if len(content) % stride or any(content[i + stride - 1:i + stride] != GUARD.encode() for i in offsets):
                    raise ValueError(f"shard {shard} is damaged")
                yield pd.DataFrame({
                    "slot": shard * shard_sequences + offsets // stride, "shard": shard, "byte_offset": offsets,
                    "ids": [content[i:i + stride - 1] for i in offsets]})

    files = spark.read.format("binaryFile").load(path).select(
        F.regexp_extract("path", r"shard=(\d+)", 1).cast("int").alias("shard"), "content")
    return files.mapInPandas(records, "slot long, shard int, byte_offset long, ids binary")


def tokenized_shards(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the token ids of all documents as shards, and list every sequence as read back from them."""
    rank_file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE)
    # The writer reads the ids twice; encoding them is dear.
    docs = stored(token_stream(read_corpus(spark, sf_dir, "documents"), rank_file, SHARD_ID_BYTES, END_OF_DOCUMENT * SHARD_ID_BYTES))
    path = fresh_path(spark, "token-shards")
    if not write_token_shards(docs, path, id_bytes=SHARD_ID_BYTES, n_bytes="n_bytes"):
        return spark.createDataFrame([], "slot long, shard int, byte_offset long, n_ids int, ids_crc32 long")
    return read_token_shards(spark, path, id_bytes=SHARD_ID_BYTES).select(
        "slot", "shard", "byte_offset", (F.octet_length("ids") / SHARD_ID_BYTES).cast("int").alias("n_ids"),
        F.crc32("ids").alias("ids_crc32"))
