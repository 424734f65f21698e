"""Near-duplicate documents by SimHash fingerprints, compared exactly in tiles.

Fingerprints are cut into one piece more than the bits in which two may
differ, so two near ones are equal in at least one piece. Only fingerprints that
share a piece are compared, tile by tile, by exclusive-or and bit counts. A
piece that very many share is tiled by the number of set bits, and tiles
whose numbers differ by more than the radius are skipped.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rebate_analytics.llm.corpus import read_corpus, ship_package, small_side, stored
from rebate_analytics.operators.groups import connected_groups

SHINGLE_WORDS = 3
RADIUS = 3
SEED = 42
BITS = 64
# Fingerprints in a tile at most; fuller tiles are cut into slices.
TILE = 2048
# Shingles whose hashes are taken apart at a time.
SLICE = 100_000


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text's word shingles, as a signed number.

    A to Z are lower-cased. A bit is set if it is in over half of the
    shingles' hashes. A text with fewer words is one shingle; one without
    words, or null, has no bits.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(word) + 1 for word in words]) - 1
    last = ends[shingle_words - 1:].tolist() or [len(line)]
    starts = [0, *(ends + 1).tolist()]
    counts = np.zeros(64, dtype=np.int64)
    for at in range(0, len(last), SLICE):
        hashes = np.array([xxhash.xxh64_intdigest(line[a:b], SEED) for a, b in zip(starts[at:], last[at:at + SLICE])], dtype="<u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(last), bitorder="little").view("<i8")[0])


def fingerprint_column(text: str, shingle_words: int = SHINGLE_WORDS) -> Column:
    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(text, shingle_words) for text in texts], dtype="int64")

    return fingerprints(text)


def pieces(radius: int) -> Column:
    """The number and bits of each piece of ``fingerprint``, for two that differ in ``radius`` bits or fewer."""
    cuts = [BITS * p // (radius + 1) for p in range(radius + 2)]
    # All 64 bits are -1 as a signed number.
    masks = [(1 << (end - start)) - 1 if end - start < BITS else -1 for start, end in zip(cuts, cuts[1:])]
    return F.array(*[F.struct(F.lit(p).alias("piece"), F.shiftrightunsigned("fingerprint", start).bitwiseAND(F.lit(mask)).alias("bits"))
                     for p, (start, mask) in enumerate(zip(cuts, masks))])


def links_between(left: np.ndarray, right: np.ndarray, radius: int) -> Iterator[tuple[int, int]]:
    """Links between fingerprints of two tiles that differ in ``radius`` bits or fewer.

    Of links that close a ring only some are given: what was connected stays
    connected, with fewer links than there are fingerprints.
    """
    unlike = left[:, None] ^ right[None, :]
    near = (np.bitwise_count(unlike.view(np.uint64)) <= radius) & (unlike != 0)
    groups = np.arange(len(right))
    for i in np.flatnonzero(near.any(axis=1)):
        linked = np.flatnonzero(near[i])
        met, first = np.unique(groups[linked], return_index=True)
        for j in linked[first]:
            yield int(left[i]), int(right[j])
        groups[np.isin(groups, met)] = met[0]


def near_links(fingerprints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Links (``a``, ``b``) that connect all distinct ``fingerprint`` values within ``radius`` bits of each other."""
    shared = ["piece", "bits"]
    marked = fingerprints.select("fingerprint", F.bit_count("fingerprint").alias("ones"), F.inline(pieces(radius)))
    counts = marked.groupBy(*shared, "ones").agg(F.count(F.lit(1)).alias("size"))
    sharing = F.sum("size").over(Window.partitionBy(*shared))
    full = stored(counts.withColumn("sharing", sharing).where(F.col("sharing") > TILE)
                  .select(*shared, "ones", F.ceil(F.col("size") / TILE).alias("slices")))
    # Slices come from a hash, so that a full tile is never gathered to be cut.
    sliced = marked.join(small_side(full), [*shared, "ones"], "left").select(
        "fingerprint", *shared, F.when(F.col("slices").isNotNull(), F.col("ones")).alias("ones"),
        F.coalesce(F.pmod(F.xxhash64("fingerprint"), "slices"), F.lit(0)).alias("slice"))
    tiles = stored(sliced.groupBy(*shared, "ones", "slice").agg(F.collect_list("fingerprint").alias("values"))
                   .where(F.size("values") > F.when(F.col("ones").isNull(), 1).otherwise(0)))
    alone = tiles.where("ones IS NULL").select(F.col("values").alias("left_values"), "values")
    cut = tiles.where("ones IS NOT NULL")
    wanted = cut.select(*shared, F.explode(F.sequence(F.lit(0), F.lit(radius))).alias("step"), F.col("slice").alias("from_slice"),
                        F.col("values").alias("left_values"), (F.col("ones") + F.col("step")).alias("ones"))
    pairs = alone.union(wanted.join(cut, [*shared, "ones"]).where("step > 0 OR from_slice <= slice").select("left_values", "values"))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [link for a, b in zip(batch["left_values"], batch["values"])
                     for link in links_between(np.asarray(a, np.int64), np.asarray(b, np.int64), radius)]
            yield pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    return pairs.mapInPandas(compare, "a long, b long")


def rooted_fingerprints(marked: DataFrame, value: Column, radius: int = RADIUS) -> DataFrame:
    """Every distinct ``fingerprint`` of ``marked`` with its smallest ``value`` (``first``) and its group's ``root``."""
    distinct = stored(marked.groupBy("fingerprint").agg(F.min(value).alias("first")))
    groups = connected_groups(near_links(distinct.select("fingerprint"), radius))
    return stored(distinct.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint")))


def group_documents(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``fingerprint`` (signed) and ``component_id``.

    ``component_id`` is the smallest ``doc_id`` that can be reached over links
    between fingerprints at most ``radius`` bits apart; null if all ids there
    are null. Texts without words are linked like any others.
    """
    ship_package(docs.sparkSession)
    marked = stored(docs.select("doc_id", fingerprint_column("text", shingle_words).alias("fingerprint")))
    rooted = rooted_fingerprints(marked, F.col("doc_id"), radius)
    smallest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    members = rooted.join(smallest, "root").select("fingerprint", "component_id")
    return marked.join(members, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one_of_each(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """The rows of ``docs`` with one document of each group of near duplicates, that with the smallest id.

    A row without an id stays only if no row of its group has one. Among rows
    that are alike in this, a hash of the whole row decides.
    """
    ship_package(docs.sparkSession)
    columns = [F.col(f"`{c}`") for c in docs.columns]
    # Maps, which may lie within other types, have no hash of their own.
    hashed = [c.cast("string") if "map<" in kind else c for c, (_, kind) in zip(columns, docs.dtypes)]
    # Hashes pass over nulls, so their places are hashed too. Two hashes tell the rows of any table apart.
    content = [*hashed, *[c.isNull() for c in columns]]
    row = [F.xxhash64(*content).alias("_row"), F.xxhash64(F.lit(1), *content).alias("_row2")]
    marked = stored(docs.select("doc_id", *row, fingerprint_column("text", shingle_words).alias("fingerprint")))
    rank = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "_row", "_row2")
    first = rooted_fingerprints(marked, rank, radius).groupBy("root").agg(F.min("first").alias("first"))
    whole = docs.select(F.struct(*columns).alias("_doc"), *row)
    left = whole.join(first.select("first._row", "first._row2"), ["_row", "_row2"], "left_semi")
    # Only rows that repeat each other in all columns are left to be told apart.
    return left.groupBy("_row", "_row2").agg(F.first("_doc").alias("_doc")).select("_doc.*")


def grouped_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's fingerprint and its group of near duplicates."""
    grouped = group_documents(read_corpus(spark, sf_dir, "documents"))
    return grouped.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
