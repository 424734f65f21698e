"""Dealing documents into shards of nearly equal bytes by a histogram sort.

Documents are ordered by a key that starts with a hash of the text, so equal
texts stand together. The boundaries between shards are found by counting:
each round sums the exact bytes below a set of candidate keys over all
partitions and narrows the candidates of every boundary that is not yet
within tolerance. Then the rows move to their shards in one exchange.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rebate_analytics.llm.corpus import KEY_BITS, KEY_MASK, hash_key, read_corpus, stored
from rebate_analytics.operators.history import number_within_groups

ROW_OVERHEAD = 16
SHARDS = 40
TOLERANCE = 0.005
ROUND_BITS = 7

# The last bits of a sort key come from the document's id, so that a text with
# very many copies can be divided between shards.
ID_BITS = 23


def shard_key(text: Column, doc_id: str) -> Column:
    """The sort key: 40 bits of the text's hash, then 23 bits of the id's."""
    spread = (1 << ID_BITS) - 1
    return (hash_key(text).bitwiseAND(F.lit(KEY_MASK ^ spread))
            .bitwiseOR(hash_key(doc_id).bitwiseAND(F.lit(spread))))


def find_splitters(sized: DataFrame, shards: int, tolerance: float = TOLERANCE) -> list[int]:
    """``shards - 1`` keys that cut the rows (``key``, ``size``) into ranges of nearly equal bytes.

    A boundary is settled when the bytes below it are within ``tolerance`` of
    a shard from the ideal, or when a single key is left. Each round brings
    at most ``shards * 2 ** ROUND_BITS`` sums to the driver. An empty table
    gives boundaries at 0.
    """
    total = sized.agg(F.sum("size")).first()[0] or 0
    slack = tolerance * total / shards
    found = {k: 0 for k in range(1, shards)} if not total else {}
    # For each open boundary: the leading bits its key is known to have and the bytes below them.
    open_ranges = {k: (0, 0) for k in range(1, shards) if k not in found}
    left = KEY_BITS
    while open_ranges:
        prefixes = sorted({prefix for prefix, _ in open_ranges.values()})
        step = min(ROUND_BITS, left)
        inside = sized.where(F.shiftright("key", left).isin(prefixes)) if left < KEY_BITS else sized
        sums: dict[int, list[tuple[int, int]]] = {}
        counted = inside.groupBy(F.shiftright("key", left - step).alias("probe")).agg(F.sum("size").alias("size"))
        for probe, size in sorted(map(tuple, counted.collect())):
            sums.setdefault(probe >> step, []).append((probe, size))
        left -= step
        still_open = {}
        for k, (prefix, below) in open_ranges.items():
            ideal = total * k / shards
            for probe, size in sums[prefix]:
                if below + size >= ideal:
                    break
                below += size
            under, over = ideal - below, below + size - ideal
            if min(under, over) <= slack or left == 0:
                found[k] = (probe if under <= over else probe + 1) << left
            else:
                still_open[k] = (probe, below)
        open_ranges = still_open
    return [found[k] for k in sorted(found)]


def shard_documents(docs: DataFrame, shards: int = SHARDS, tolerance: float = TOLERANCE) -> DataFrame:
    """One row per document with its ``shard`` (from 0) and ``slot`` (gapless from 0 in each shard).

    ``size`` is the text's UTF-8 bytes plus a fixed overhead per row. Copies
    of a text share a shard unless that would unbalance the bytes; then a
    boundary falls between them. A null text counts as empty. Documents with
    equal text and id, repeated rows included, have equal keys and stay
    together. An empty table gives no rows. Other columns are not read.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    sized = stored(docs.select(
        "doc_id", (F.octet_length(text) + F.lit(ROW_OVERHEAD)).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), shard_key(text, "doc_id").alias("key"),
        F.monotonically_increasing_id().alias("_row")))
    bounds = find_splitters(sized, shards, tolerance)
    shard = F.size(F.filter(F.array(*map(F.lit, bounds)), lambda b: b <= F.col("key"))) if bounds else F.lit(0)
    placed = sized.withColumn("shard", shard.cast("int"))
    # The row's number lets even copies with equal ids be spread over tasks.
    numbered = number_within_groups(placed, ["shard"], [F.col("key"), F.col("doc_id"), F.col("_row")], "slot", kind="long")
    return numbered.withColumn("slot", F.col("slot") - 1).drop("_row")


def sharded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents dealt into 40 shards of nearly equal bytes."""
    placed = shard_documents(read_corpus(spark, sf_dir, "documents"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                         F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))
