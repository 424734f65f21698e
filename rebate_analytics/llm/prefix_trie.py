"""A trie of conversations by their common openings, built by halving its depth.

Every conversation is cut at half the depth of the trie, and the cut prefixes are named: equal
prefixes get equal names. The trie of the first halves and those of the second
halves, one below each name, are then cut alike, all of one depth at the same
time. So a trie of depth ``d`` takes about ``log2(d)`` steps, whose tables hold single turns or
fewer rows, however long a conversation is. Afterwards the totals of the lower
tries are grafted onto the upper ones in as many steps.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rebate_analytics.llm.corpus import read_corpus, ship_package, stored
from rebate_analytics.operators.history import number_within_groups

# Conversations are grouped by the hundred; each begins with up to five turns of the first of its group.
GROUP, MOST_SHARED = 100, 5
# Ids are joined in pieces of this many before they are digested.
PIECE = 10_000


def _name(*parts: Column | str) -> Column:
    """A 128-bit name for a sequence of parts, each of them a name or a text made unambiguous."""
    return F.unhex(F.md5(F.concat(*parts)))


def ordered_turns(conversations: DataFrame) -> DataFrame:
    """``conv_id``, ``at`` (0, 1, ... by turn, null first, then role and text), ``name`` and ``chars`` of every turn.

    Null roles and texts count as empty, repeated rows as turns of their own.
    Rows without a ``conv_id`` belong to no conversation and are left out. Equal turns have equal names.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    turns = (conversations.where("conv_id IS NOT NULL")
             .select("conv_id", "turn", role.alias("role"), text.alias("text")))
    numbered = number_within_groups(turns, ["conv_id"], [F.col("turn").asc_nulls_first(), F.col("role"), F.col("text")], "at")
    size = F.octet_length("role").cast("string")
    name = _name(*[part.cast("binary") for part in (size, F.lit(":"), F.col("role"), F.col("text"))])
    return stored(numbered.select("conv_id", (F.col("at") - 1).alias("at"), name.alias("name"), F.length("text").alias("chars")))


def with_shared_openings(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The turns of every conversation after its opening is replaced, and each conversation's new number of turns.

    The first ``h`` turns are those of the first conversation of its group (all if
    it has fewer, none if it is absent), ``h`` being a hash of the id from 0 to 5; the
    conversation's own turns from ``h`` on follow.
    """
    shared = (F.crc32(F.col("conv_id").cast("string").cast("binary")) % (MOST_SHARED + 1)).cast("int")
    first = F.col("conv_id") - F.col("conv_id") % GROUP
    sizes = turns.groupBy("conv_id").agg(F.count(F.lit(1)).alias("own"))
    firsts = sizes.where(first == F.col("conv_id")).select(F.col("conv_id").alias("first"), F.col("own").alias("there"))
    opened = stored(sizes.withColumn("first", first).join(firsts, "first", "left").select(
        "conv_id", "first", "own", shared.alias("shared"), F.least(shared, F.coalesce("there", F.lit(0))).cast("int").alias("taken")))
    heads = turns.where((first == F.col("conv_id")) & (F.col("at") < MOST_SHARED)).withColumnRenamed("conv_id", "first")
    openings = heads.join(opened, "first").where("at < taken").select("conv_id", "at", "name", "chars")
    own = (turns.join(opened.select("conv_id", "taken"), "conv_id").where(F.col("at") >= shared)
           .select("conv_id", (F.col("at") - shared + F.col("taken")).alias("at"), "name", "chars"))
    turn_counts = opened.select("conv_id", (F.col("taken") + F.greatest(F.col("own") - F.col("shared"), F.lit(0))).alias("turns"))
    return stored(openings.unionByName(own)), turn_counts


def name_prefixes(turns: DataFrame, turn_counts: DataFrame, steps: int) -> DataFrame:
    """``conv_id``, ``depth``, ``name`` and ``turns`` for every prefix of every conversation, from the empty one on.

    Prefixes have equal names if and only if their turns are equal.
    """
    # Names of whole blocks of 1, 2, 4, ... turns.
    blocks = [turns.select("conv_id", "at", "name")]
    for _ in range(1, steps):
        half = [F.max(F.when(F.col("at") % 2 == side, F.col("name"))).alias(f"half{side}") for side in (0, 1)]
        pairs = blocks[-1].groupBy("conv_id", F.floor(F.col("at") / 2).cast("int").alias("at")).agg(*half)
        blocks.append(stored(pairs.where("half0 IS NOT NULL AND half1 IS NOT NULL").select(
            "conv_id", "at", _name("half0", "half1").alias("name"))))
    # Each step cuts all tries at half their depth: the upper one keeps its root's name, and a lower one hangs
    # below each cut prefix. A conversation that ends above the cut has no block there.
    roots = turn_counts.select("conv_id", "turns", F.lit(0).alias("at"), F.lit(b"").alias("name"))
    for block in reversed(blocks):
        upper = block.where("at % 2 = 0").select("conv_id", F.floor(F.col("at") / 2).cast("int").alias("at"), F.col("name").alias("block"))
        same = F.struct((F.col("at") * 2).alias("at"), F.col("name"))
        below = F.struct((F.col("at") * 2 + 1).alias("at"), _name("name", "block").alias("name"))
        both = F.when(F.col("block").isNull(), F.array(same)).otherwise(F.array(same, below))
        roots = roots.join(upper, ["conv_id", "at"], "left").select("conv_id", "turns", F.inline(both))
    return stored(roots.select("conv_id", "turns", F.col("at").alias("depth"), "name"))


def graft_totals(nodes: DataFrame, prefixes: DataFrame, values: list[str], steps: int) -> DataFrame:
    """``depth``, ``name`` and the sums of ``values`` over the subtree of every node.

    ``nodes`` has one row per node: a conversation through it, its depth and the values.
    """
    bag = nodes.select("conv_id", "depth", *values)
    sums = [F.sum(value).alias(value) for value in values]
    for step in reversed(range(steps)):
        # The total of each lower trie is added to the last node above the cut. Then no trie needs the others.
        cut = F.shiftleft(F.shiftright("depth", step), step)
        lower = bag.where(F.shiftright("depth", step) % 2 == 1).groupBy("conv_id", cut.alias("depth")).agg(*sums)
        named = lower.join(prefixes.where(F.col("depth") % (1 << step) == 0).select("conv_id", "depth", "name"), ["conv_id", "depth"])
        grafts = named.groupBy("depth", "name").agg(F.min("conv_id").alias("conv_id"), *sums)
        bag = bag.unionByName(stored(grafts.select("conv_id", (F.col("depth") - 1).alias("depth"), *values)))
    return bag.join(prefixes, ["conv_id", "depth"]).groupBy("depth", "name").agg(*sums)


def digest_ends(prefixes: DataFrame) -> DataFrame:
    """``depth``, ``name`` and ``ends_sha256``: the digest of the ids of the conversations that end at a node.

    The ids are sorted and joined in pieces by many tasks; only the digest itself runs through a node's text in order.
    """
    ship_package(prefixes.sparkSession)
    ends = prefixes.where("depth = turns").select("depth", "name", "conv_id")
    numbered = number_within_groups(ends, ["depth", "name"], [F.col("conv_id")], "number", kind="long")
    pieces = (numbered.groupBy("depth", "name", F.floor((F.col("number") - 1) / PIECE).alias("piece"))
              .agg(F.array_sort(F.collect_list("conv_id")).alias("ids"))
              .select("depth", "name", "piece", F.array_join(F.col("ids").cast("array<string>"), ",").alias("ids")))

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        node, running = None, None
        for batch in batches:
            done = []
            for depth, name, ids in zip(batch["depth"], batch["name"], batch["ids"]):
                if (depth, name) == node:
                    running.update(b"," + ids.encode())
                    continue
                if node is not None:
                    done.append((*node, running.hexdigest()))
                node, running = (depth, name), hashlib.sha256(ids.encode())
            yield pd.DataFrame(done, columns=["depth", "name", "ends_sha256"])
        if node is not None:
            yield pd.DataFrame([(*node, running.hexdigest())], columns=["depth", "name", "ends_sha256"])

    ordered = pieces.repartition("depth", "name").sortWithinPartitions("depth", "name", "piece").select("depth", "name", "ids")
    return ordered.mapInPandas(digest, "depth int, name binary, ends_sha256 string")


def build_trie(turns: DataFrame, turn_counts: DataFrame) -> DataFrame:
    """One row per distinct prefix, the empty one included, known by its smallest conversation and its depth.

    ``turns`` has ``conv_id``, ``at`` from 0 without gaps, ``name`` and
    ``chars``; ``turn_counts`` has each conversation once with its ``turns``, 0 included. An empty table gives an empty
    trie. ``saved_tokens`` of a node: over its subtree, the characters of last turns that need no
    second copy because conversations share them.
    """
    deepest = turn_counts.agg(F.max("turns")).first()[0] or 0
    steps = int(deepest).bit_length()
    prefixes = name_prefixes(turns, turn_counts, steps)
    members = stored(prefixes.groupBy("depth", "name").agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs")))
    above = prefixes.select("conv_id", (F.col("depth") + 1).alias("depth"), F.col("name").alias("above"))
    last = turns.select("conv_id", (F.col("at") + 1).alias("depth"), "chars")
    linked = stored(members.join(above, ["conv_id", "depth"], "left").join(last, ["conv_id", "depth"], "left"))
    children = (linked.where("above IS NOT NULL").groupBy((F.col("depth") - 1).alias("depth"), F.col("above").alias("name"))
                .agg(F.count(F.lit(1)).alias("n_children")))
    nodes = stored(linked.join(children, ["depth", "name"], "left").select(
        "depth", "name", "conv_id", "n_convs", "above", F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"),
        F.col("n_children").isNull().cast("long").alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.coalesce("chars", F.lit(0))).cast("long").alias("saved_tokens")))
    totals = graft_totals(nodes, prefixes, ["n_leaves", "saved_tokens"], steps)
    parents = members.select((F.col("depth") + 1).alias("depth"), F.col("name").alias("above"), F.col("conv_id").alias("parent_conv_id"))
    return (nodes.drop("n_leaves", "saved_tokens").join(parents, ["depth", "above"], "left")
            .join(totals, ["depth", "name"]).join(digest_ends(prefixes), ["depth", "name"], "left")
            .select("conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children",
                    "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256")))


def conversation_trie(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The trie of all conversations after they got common openings."""
    return build_trie(*with_shared_openings(ordered_turns(read_corpus(spark, sf_dir, "conversations"))))
