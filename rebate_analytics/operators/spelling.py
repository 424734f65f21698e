"""Finding texts that are spelled nearly alike, without comparing every two of them.

If few characters differ, some part of one text must stand unchanged in the
other, at nearly the same place. Only texts that share such a part are compared.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _whole(expression: str) -> Column:
    return F.expr(expression).cast("int")


def alike_pairs(texts: DataFrame, text: str, per_error: int = 5) -> DataFrame:
    """Pairs (``a``, ``b``) of different values of ``text`` with at most one error for each ``per_error`` characters of the longer one.

    An error is a character inserted, deleted or replaced. Each pair appears once.
    With ``e`` errors allowed, the shorter text is cut into ``e + 1`` parts, of which one at least has no error. It
    stands in the longer text, moved by no more than the errors on either side of it.
    """
    words = texts.select(F.col(text).alias("text")).where("text IS NOT NULL").distinct().withColumn("size", F.length("text"))
    # The start of part ``part`` of a text of ``short`` characters, and its length.
    start, length = "(part * short) div (errors + 1)", "((part + 1) * short) div (errors + 1) - (part * short) div (errors + 1)"
    parts = (words.where(F.col("size") >= per_error - 1)
             .select(F.col("text").alias("a"), F.col("size").alias("short"),
                     F.explode(F.sequence(F.greatest(F.lit(1), _whole(f"size div {per_error}")), _whole(f"size div {per_error - 1}"))).alias("errors"))
             .withColumn("part", F.explode(F.sequence(F.lit(0), "errors")))
             .withColumn("piece", F.substring("a", _whole(f"{start} + 1"), _whole(length))))
    longer = (words.where(F.col("size") >= per_error)
              .select(F.col("text").alias("b"), "size", _whole(f"size div {per_error}").alias("errors"))
              .withColumn("short", F.explode(F.sequence(F.col("size") - F.col("errors"), "size")))
              .withColumn("part", F.explode(F.sequence(F.lit(0), "errors")))
              .withColumn("start", _whole(start)).withColumn("length", _whole(length))
              .withColumn("first", _whole("greatest(0, start - part, start + (size - short) - (errors - part))"))
              .withColumn("last", _whole("least(size - length, start + part, start + (size - short) + (errors - part))"))
              .where("first <= last")
              .withColumn("piece", F.expr("explode(transform(sequence(first, last), at -> substring(b, at + 1, length)))"))
              .select("b", "size", "errors", "short", "part", "piece").distinct())
    met = longer.join(parts, ["errors", "short", "part", "piece"]).where("short < size OR a < b")
    return met.select("a", "b", "errors").distinct().where(F.expr("levenshtein(a, b, errors) >= 0")).select("a", "b")


def one_error_pairs(texts: DataFrame, text: str, keys: Sequence[str]) -> DataFrame:
    """Pairs ``a`` < ``b`` of values of ``text`` with equal ``keys`` that exactly one inserted, deleted or replaced character tells apart.

    Two such texts become equal when at most one character is taken out of each. So every text is listed under itself and under
    what is left without each of its characters. A list holds texts that differ in one place
    only, so none grows with the table. NULL keys match nothing.
    """
    shortened = F.expr(f"transform(sequence(1, length({text})), at -> concat(left({text}, at - 1), substring({text}, at + 1)))")
    forms = F.array_distinct(F.concat(F.array(text), shortened))
    listed = texts.where(F.length(text) > 0).select(*keys, text).distinct().select(*keys, F.col(text).alias("a"), F.explode(forms).alias("_form"))
    others = listed.withColumnRenamed("a", "b")
    return (listed.join(others, [*keys, "_form"]).where("a < b").select(*keys, "a", "b").distinct()
            .where(F.levenshtein("a", "b") == 1))
