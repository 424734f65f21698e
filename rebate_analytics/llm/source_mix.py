"""Mixing sources to target weights by weighted fair queueing.

Every source sends its documents in a shuffled order, again from the start
when it runs out, up to a number of passes. A document's virtual finish time
is the number of words its source has sent by its end, divided by the
source's weight. Sorted by finish time over all sources, the documents form a
stream in which the sources keep to their weights at any point; it is cut
where the word budget is reached.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rebate_analytics.llm.corpus import (
    WORD, hash_key, key_piece, read_corpus, running_total, small_side, stored)
from rebate_analytics.operators.ordered import running_total as range_total

BUDGET_SHARE = 1.5
MAX_PASSES = 2
CYCLE = (5.0, 2.0, 1.0)
SEED = 20_240_501


def cyclic_weights(sources: DataFrame, cycle: tuple[float, ...] = CYCLE) -> DataFrame:
    """Give the sources, by name with null last, the weights of ``cycle`` again and again."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weights = F.array(*map(F.lit, cycle))
    return sources.select("source", weights[place % len(cycle)].alias("weight"))


def source_targets(totals: DataFrame, budget_share: float, max_passes: int) -> DataFrame:
    """Add each source's ``target`` words to (``source``, ``source_size``, ``weight``), one row per source.

    The budget is ``budget_share`` times all words, shared by weight. No
    target exceeds ``max_passes`` times its source's words; what is over is
    shared again among the others. That is one common level: each target is
    the smaller of ``level * weight`` and the source's most.
    """
    most = F.col("source_size") * max_passes
    by_need = Window.orderBy("_full_at", F.col("source").asc_nulls_last())
    spent = F.coalesce(F.sum(most).over(by_need.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    weight_left = F.sum("weight").over(by_need.rowsBetween(0, Window.unboundedFollowing))
    everyone = Window.partitionBy()
    levels = (totals.withColumn("_full_at", most / F.col("weight"))
              .withColumn("_budget", F.sum("source_size").over(everyone) * budget_share)
              .withColumn("_level", (F.col("_budget") - spent) / weight_left))
    level = F.min(F.when(F.col("_level") <= F.col("_full_at"), F.struct("_full_at", "_level"))).over(everyone)
    return levels.withColumn("_common", level["_level"]).select(
        *totals.columns, F.least(F.coalesce(F.col("_common") * F.col("weight"), most), most).cast("double").alias("target"))


def queue_documents(sized: DataFrame, targets: DataFrame, max_passes: int) -> DataFrame:
    """The last document each source sends before the budget is spent, as (``source``, ``last_pass``, ``last_key``).

    ``sized`` has ``source``, ``key`` (the shuffled order) and ``size``. A
    source that sends nothing is absent.
    """
    named = F.coalesce(F.concat(F.lit("s"), "source"), F.lit("null"))
    sent = running_total(sized.select("source", "key", "size", named.alias("_name")), F.col("size"), "sent",
                         key_piece("key"), [F.col("key")], ["_name"])
    weighed = with_source(sent, targets)
    copies = weighed.withColumn("pass", F.explode(F.sequence(F.lit(0), F.lit(max_passes - 1)))).withColumn(
        "finish", (F.col("sent") + F.col("size") + F.col("pass") * F.col("source_size")) / F.col("weight"))
    budget = targets.agg(F.sum("target")).first()[0] or 0.0
    # Range partitions hold about equally many documents, however the finish times are spread.
    stream = range_total(copies.select("source", "pass", "key", "size", "finish"), [], ["finish", "source", "pass", "key"], "size", "spent")
    # A rounded sum of targets must not push out the last document.
    taken = stream.where(F.col("spent") <= F.lit(budget * (1 + 1e-12) + 1e-6))
    last = F.max(F.struct("pass", "key"))
    return taken.groupBy("source").agg(last.alias("last")).select(
        "source", F.col("last.pass").alias("last_pass"), F.col("last.key").alias("last_key"))


def with_source(rows: DataFrame, facts: DataFrame) -> DataFrame:
    """Add to ``rows`` the facts of their ``source``, null being a source too; one fact row per source."""
    named = small_side(facts.withColumnRenamed("source", "_of"))
    return rows.join(named, F.col("source").eqNullSafe(F.col("_of")), "left").drop("_of")


def plan_mix(sized: DataFrame, weights: DataFrame | None, budget_share: float, max_passes: int) -> DataFrame:
    """Per source: size, weight, target and how far its queue is taken."""
    totals = stored(sized.groupBy("source").agg(F.sum("size").alias("source_size")))
    shares = with_source(totals, cyclic_weights(totals) if weights is None else weights)
    targets = stored(source_targets(shares.where("weight > 0"), budget_share, max_passes))
    return stored(with_source(targets, queue_documents(sized, targets, max_passes)))


def _sized(docs: DataFrame, seed: int) -> DataFrame:
    words = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    return docs.select("doc_id", "source", words.alias("size"), _place(seed).alias("key"))


def _place(seed: int):
    """The place of a document in its source's shuffled queue. The text tells documents apart that share an id or have none."""
    return hash_key(F.lit(seed), "doc_id", F.lit(0), "text")


def _copies():
    return F.coalesce(F.col("last_pass") + (F.col("key") <= F.col("last_key")).cast("int"), F.lit(0)).cast("int")


def mix_documents(docs: DataFrame, weights: DataFrame | None = None, budget_share: float = BUDGET_SHARE,
                  max_passes: int = MAX_PASSES, seed: int = SEED) -> DataFrame:
    """Every document with the number of ``copies`` (0 to ``max_passes``) that the mix takes of it.

    ``weights`` has a ``weight`` for each ``source``; one without a positive
    weight is left out of the mix and has no target. Without ``weights`` the sources take turns
    with those of ``CYCLE``. The result has ``doc_id``, ``source``, ``size``
    (words; null text: 0), ``source_size``, ``target`` and ``copies``. Null
    sources form one source. Rows that share ``doc_id`` and text stand and fall
    together. Reruns with one ``seed`` agree. An empty table gives no rows.
    Only sizes are shuffled, never texts.
    """
    sized = stored(_sized(docs, seed))
    return with_source(sized, plan_mix(sized, weights, budget_share, max_passes)).select(
        "doc_id", "source", "size", "source_size", "target", _copies().alias("copies"))


def draw_mix(docs: DataFrame, weights: DataFrame | None = None, budget_share: float = BUDGET_SHARE,
             max_passes: int = MAX_PASSES, seed: int = SEED) -> DataFrame:
    """The documents of the mix with all their columns, each as often as the mix takes it.

    The texts are not shuffled: a document's place in its source's queue
    follows from its id and text, and what is taken of a queue is one row per source.
    """
    sized = stored(_sized(docs, seed).drop("doc_id"))
    plan = plan_mix(sized, weights, budget_share, max_passes).select("source", "last_pass", "last_key")
    whole = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    queued = docs.select(whole.alias("_doc"), "source", _place(seed).alias("key"))
    drawn = with_source(queued, plan).select("_doc", F.explode(F.array_repeat(F.lit(0), _copies())))
    return drawn.select("_doc.*")


def mixed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words the mix takes from every document, repeats counted."""
    mixed = mix_documents(read_corpus(spark, sf_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target",
                        (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")
