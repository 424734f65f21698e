"""The orders in which roles decide on allowances."""

from __future__ import annotations

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rebate_analytics.sources.tables import Tables

# Roles in the order of the workflow, which also orders decisions of one time.
ROLES = ["SR", "DM", "EX", "AE", "CE", "SU", "FA"]


def decision_steps(approval: DataFrame) -> DataFrame:
    """Each allowance's ``steps``: its dated approvals and declines, like ``SR A``, in order of time."""
    place = F.array_position(F.array(*map(F.lit, ROLES)), F.col("role"))
    decided = approval.where(F.col("decided_at").isNotNull() & F.col("role").isin(*ROLES) & F.col("decision").isin("A", "D"))
    step = F.struct("decided_at", place.alias("place"), "decision", F.concat_ws(" ", "role", "decision").alias("step"))
    return decided.groupBy("allowance_id").agg(F.array_sort(F.collect_set(step))["step"].alias("steps"))


def frequent_paths(steps: DataFrame, min_share: float) -> DataFrame:
    """Every path that at least ``min_share`` of the rows of ``steps`` follow, with other steps between or not."""
    size = steps.agg(F.count(F.lit(1)).alias("rows"), F.max(F.size("steps")).alias("longest")).first()
    total = size["rows"] or 1
    # The share is rounded when it becomes a count, so slightly more is asked for and cut exactly.
    miner = PrefixSpan(minSupport=min_share * (1 - 1e-9), maxPatternLength=max(size["longest"] or 1, 1), sequenceCol="sequence")
    found = miner.findFrequentSequentialPatterns(steps.select(F.transform("steps", lambda s: F.array(s)).alias("sequence")))
    share = F.col("freq") / F.lit(total)
    return found.where(share >= min_share).select(
        F.array_join(F.flatten("sequence"), " > ").alias("path"), F.size("sequence").alias("steps"),
        F.col("freq").alias("allowances"), share.alias("share"))


def approval_paths(spark: SparkSession, data_dir: str, min_share: float = 0.01) -> DataFrame:
    """The commonest orders of decisions, with how many allowances follow each."""
    return frequent_paths(decision_steps(Tables(spark, data_dir).approval).checkpoint(), min_share)
