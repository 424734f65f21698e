"""Judging text quality by weak supervision.

Simple rules look at a document's surface. Each votes that it is good or bad,
or abstains. No rule is trusted outright: expectation-maximisation estimates
from all documents how often each rule is right about good and about bad
ones, and a document is kept by its posterior probability of being good.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import mul

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rebate_analytics.llm.corpus import BLANKS, read_corpus, stored

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
KEEP_FROM = 0.5
ROUNDS = 25

FEATURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Each rule: the share it looks at, from where it votes bad, up to where it
# votes good; between the two it abstains.
RULES = {
    "symbols": ("n_symbols / n_words", 0.1, 0.02),
    "repeats": ("n_repeat_words / n_words", 0.3, 0.1),
    "repeated_lines": ("n_dup_lines * 10 / n_words", 0.2, 0.05),
    "long_words": ("word_chars / n_words", 12.0, 8.0),
    "short_words": ("n_words / word_chars", 0.5, 0.3),
}
# How often a rule is believed to be right about bad and about good documents
# before any are seen, the share of bad ones, and for how many documents these beliefs count.
START_BAD, START_GOOD, START_SHARE, BELIEF = 0.3, 0.995, 0.15, 10.0
# What makes the hidden classes "good" and "bad" and not some other division of
# the corpus: no rule accuses more than this share of the good documents.
MAX_FALSE_ALARM = 0.01


def measure(docs: DataFrame, *carry: str) -> DataFrame:
    """The ``carry`` columns and the counts named in ``FEATURES`` over each whole text; a null text has none of anything."""
    text = F.coalesce(F.col("text"), F.lit(""))
    blank = "[" + "".join(f"\\x{ord(c):02x}" for c in BLANKS) + "]"
    trimmed = F.btrim(text, F.lit(BLANKS))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, blank + "+"))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(BLANKS)) != "")
    split = docs.select(*carry, words.alias("_words"), lines.alias("_lines"),
                        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"))
    starts = F.when(F.size("_words") < 3, F.array().cast("array<int>")).otherwise(
        F.sequence(F.lit(0), F.size("_words") - 3))
    at = lambda i: F.get(F.col("_words"), i)
    windows = F.transform(starts, lambda i: F.xxhash64(at(i), at(i + 1), at(i + 2)))
    hashed = split.select(
        *carry, "n_symbols", windows.alias("_windows"), F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"))
    # Windows with equal neighbours in sorted order occur more than once.
    repeats = F.size("_windows") > F.size(F.array_distinct("_windows"))
    placed = F.array_sort(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    ranked = hashed.withColumn("_ranked", F.when(repeats, placed))
    same = lambda a, b: F.get(F.col("_ranked"), a)["h"] == F.get(F.col("_ranked"), b)["h"]
    places = F.filter("_ranked", lambda x, i: F.coalesce(same(i, i - 1), F.lit(False)) | F.coalesce(same(i, i + 1), F.lit(False)))
    repeated = ranked.withColumn("_at", F.array_sort(F.transform(places, lambda x: x["i"]))).drop("_ranked", "_windows")
    # A repeated window covers three words, or fewer if the next begins before its end.
    covered = F.transform("_at", lambda p, i: F.least(F.lit(3), F.coalesce(F.get(F.col("_at"), i + 1) - p, F.lit(3))))
    total = F.coalesce(F.aggregate(covered, F.lit(0), lambda a, b: a + b), F.lit(0)).cast("long")
    return repeated.withColumn("n_repeat_words", total).select(*carry, *FEATURES)


def votes(features: DataFrame) -> DataFrame:
    """Add a column per rule: 1 for bad, 0 for good, null where it abstains, as for texts without words."""
    for name, (share, bad_from, good_to) in RULES.items():
        value = F.expr(f"try_divide({share.replace(' / ', ', ')})")
        features = features.withColumn(f"vote_{name}", F.when(value >= bad_from, 1).when(value <= good_to, 0))
    return features


@dataclass(frozen=True)
class RuleModel:
    """The share of bad documents and each rule's rates: votes bad on bad ones, votes good on good ones."""

    bad_share: float
    right_on_bad: dict[str, float]
    right_on_good: dict[str, float]

    def good_probability(self) -> Column:
        """The posterior probability that a document with its ``vote_`` columns is good."""
        def chance(of_bad_vote: dict[str, float]) -> Column:
            return reduce(mul, [
                F.when(F.col(f"vote_{n}") == 1, p).when(F.col(f"vote_{n}") == 0, 1 - p).otherwise(1.0)
                for n, p in of_bad_vote.items()])
        bad = F.lit(self.bad_share) * chance(self.right_on_bad)
        good = F.lit(1 - self.bad_share) * chance({n: 1 - p for n, p in self.right_on_good.items()})
        return good / (good + bad)

    def probability(self, votes: dict[str, int]) -> float:
        """The same for one combination of votes, abstentions left out."""
        bad, good = self.bad_share, 1 - self.bad_share
        for name, vote in votes.items():
            bad *= self.right_on_bad[name] if vote else 1 - self.right_on_bad[name]
            good *= 1 - self.right_on_good[name] if vote else self.right_on_good[name]
        return good / (good + bad)


def fit_rules(voted: DataFrame, rounds: int = ROUNDS) -> RuleModel:
    """Estimate the rules' rates by expectation-maximisation over all documents.

    Spark counts the documents of each combination of votes, at most 3 to the
    power of the number of rules; the rounds work on these counts. An empty
    table leaves the starting beliefs.
    """
    counted = voted.groupBy(*[f"vote_{n}" for n in RULES]).agg(F.count(F.lit(1)).alias("n")).collect()
    patterns = [(row["n"], {n: row[f"vote_{n}"] for n in RULES if row[f"vote_{n}"] is not None}) for row in counted]
    model = RuleModel(START_SHARE, dict.fromkeys(RULES, START_BAD), dict.fromkeys(RULES, START_GOOD))
    for _ in range(rounds):
        bad = [n * (1 - model.probability(votes)) for n, votes in patterns]
        good = [n - b for (n, _), b in zip(patterns, bad)]

        def rate(weights: list[float], name: str, right: int, start: float) -> float:
            cast = sum(w for w, (_, votes) in zip(weights, patterns) if name in votes)
            return (sum(w for w, (_, votes) in zip(weights, patterns) if votes.get(name) == right)
                    + BELIEF * start) / (cast + BELIEF)

        model = RuleModel((sum(bad) + BELIEF * START_SHARE) / (sum(bad) + sum(good) + BELIEF),
                          {n: rate(bad, n, 1, START_BAD) for n in RULES},
                          {n: max(rate(good, n, 0, START_GOOD), 1 - MAX_FALSE_ALARM) for n in RULES})
    return model


def _judged(features: DataFrame, model: RuleModel, keep_from: float) -> DataFrame:
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    return (votes(features).withColumn("good_probability", model.good_probability())
            .withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & (F.col("good_probability") >= keep_from)))


def judge_documents(docs: DataFrame, keep_from: float = KEEP_FROM) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, its counts, votes, ``good_probability`` and whether it is ``kept``.

    Texts of fewer than 50 words or with over half their words in repeated
    passages fail without regard to the votes. Null and empty texts fail so.
    Repeated rows are judged alike. An empty table gives no rows. Columns
    other than ``doc_id`` and ``text`` are not read.
    """
    features = stored(measure(docs, "doc_id"))
    return _judged(features, fit_rules(votes(features)), keep_from)


def keep_good(docs: DataFrame, keep_from: float = KEEP_FROM) -> DataFrame:
    """The rows of ``docs`` that ``judge_documents`` keeps, with all their columns."""
    whole = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_doc"), "text")
    features = stored(measure(whole, "_doc"))
    judged = _judged(features, fit_rules(votes(features.drop("_doc"))), keep_from)
    return judged.where("kept").select("_doc.*")


def judged_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The quality counts and verdict of every document."""
    return judge_documents(read_corpus(spark, sf_dir, "documents")).select("doc_id", *FEATURES, "base_failed", "kept", "good_probability")
