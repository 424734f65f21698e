"""Finding secrets in texts by their known forms and by how random they look.

Passwords behind their names, access keys and long hexadecimal strings have
known forms. Any other long string is tested for randomness: whether it uses
its encoding's symbols equally often, changes between halves of the alphabet
as often as chance would, and has neighbours that tell nothing of each other.
Short strings pass such tests more easily, so how well a string must pass depends on
how many strings of its length pass only because they are many.
"""

from __future__ import annotations

import math
import re
import string

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rebate_analytics.llm.corpus import read_corpus, ship_package, stored

# Forms that secrets are known by, in the order in which they are listed where they start alike.
ASSIGNMENT = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX_STRING = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}+")
LEAST_ASSIGNED = 6
KNOWN_FORMS = ["assign", "access", "hex"]
# Every assignment holds one of these, whatever its case.
NAMES = ("passw", "secret", "token", "apikey", "api_key")

RANDOM = "random"
UNKNOWN_FORM = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}+")
# The first alphabet that holds all symbols of a string is taken for its encoding. Plain numbers are no secrets.
LETTERS = string.ascii_uppercase + string.ascii_lowercase
ENCODINGS = ["0123456789abcdef", "0123456789ABCDEF", string.ascii_uppercase + "234567",
             LETTERS + string.digits + "+/", LETTERS + string.digits + "-_"]
TABLES = [(set(alphabet), bytes(max(alphabet.find(chr(code)), 0) for code in range(128)), len(alphabet))
          for alphabet in ENCODINGS]

# At most this share of the random-looking strings of one length class may be there by chance.
FALSE_SHARE = 0.05
# How the scores from 0 to 1 are counted.
STEPS = 100
SPANS = "array<struct<kind:string,start:int,end:int,score:double>>"


def _beyond(z: float) -> float:
    """How often a normal variable is as far from 0."""
    return math.erfc(abs(z) / math.sqrt(2))


def randomness(text: str) -> float:
    """How often a random string does as badly as ``text`` in three tests: near 0 for language, 0 to 1 for random strings.

    Padding at the end is left out. Strings of digits alone, and those that fit no encoding, get 0.
    """
    text = text.rstrip("=")
    used = set(text)
    found = next(((table, size) for symbols, table, size in TABLES if used <= symbols), None)
    if found is None or len(text) < 10 or text.isdigit():
        return 0.0
    table, size = found
    codes = np.frombuffer(text.encode().translate(table.ljust(256, b"\0")), np.uint8).astype(np.int64)
    n = len(codes)
    # Neighbouring symbols are counted together, so that each count is expected to be 5 or more.
    bins = min(size, n // 5)
    expected = np.bincount(np.arange(size) * bins // size, minlength=bins) * (n / size)
    chi = float(((np.bincount(codes * bins // size, minlength=bins) - expected) ** 2 / expected).sum())
    spread = 2 / (9 * (bins - 1))
    uniform = math.erfc(((chi / (bins - 1)) ** (1 / 3) - 1 + spread) / math.sqrt(2 * spread)) / 2
    upper = codes * 2 >= size
    changes = int((upper[1:] != upper[:-1]).sum())
    runs = _beyond((2 * changes - (n - 1)) / math.sqrt(n - 1))
    centred = codes - (size - 1) / 2
    serial = _beyond(float(centred[1:] @ centred[:-1]) / ((size * size - 1) / 12 * math.sqrt(n - 1)))
    # Fisher's method joins three independent results.
    half = -sum(math.log(max(p, 1e-300)) for p in (uniform, runs, serial))
    return math.exp(-half) * (1 + half + half * half / 2)


def scan_text(text: str | None) -> list[tuple[str, int, int, float]]:
    """The spans of one text by start, then kind: those of known form, and other strings with their randomness.

    Positions count code points, the end exclusive. A string that overlaps a span of known form is not tested.
    """
    text = text or ""
    spans = [("access", *m.span(), 1.0) for m in ACCESS_KEY.finditer(text)]
    spans += [("hex", *m.span(), 1.0) for m in HEX_STRING.finditer(text)]
    lower = text.lower()
    if any(name in lower for name in NAMES):
        spans += [("assign", *m.span(), 1.0) for m in ASSIGNMENT.finditer(text) if len(m[2]) >= LEAST_ASSIGNED]
    known = sorted((start, end) for _, start, end, _ in spans)
    at = 0
    for match in UNKNOWN_FORM.finditer(text):
        start, end = match.span()
        # Spans of known form that end before this string cannot overlap later ones either.
        while at < len(known) and known[at][1] <= start:
            at += 1
        if not any(a < end and start < b for a, b in known[at:at + len(KNOWN_FORMS)]):
            score = randomness(match[0])
            if score >= 1 / STEPS:
                spans.append((RANDOM, start, end, score))
    order = [*KNOWN_FORMS, RANDOM]
    return sorted(spans, key=lambda span: (span[1], order.index(span[0])))


def length_class(span: Column) -> Column:
    """Spans of one class differ in length by less than a factor of two."""
    return F.floor(F.log2(span["end"] - span["start"])).cast("int")


def least_scores(counts: list[tuple[int, int, int]], false_share: float = FALSE_SHARE) -> dict[int, float]:
    """The score from which strings of each length class count as random, from ``(class, step, strings)``.

    Scores of random strings are spread evenly and those of language gather near 0, so the
    upper half tells how many random strings there are at each step. What is
    above that is language. The lowest score is taken from which on its share is at most ``false_share``.
    """
    least = {}
    for length in {length for length, _, _ in counts}:
        by_step = np.zeros(STEPS)
        for found, step, strings in counts:
            if found == length:
                by_step[min(step, STEPS - 1)] += strings
        random_each = by_step[STEPS // 2:].sum() / (STEPS - STEPS // 2)
        kept = by_step[::-1].cumsum()[::-1]
        false = kept - random_each * np.arange(STEPS, 0, -1)
        fits = np.flatnonzero(false[1:STEPS // 2 + 1] <= false_share * kept[1:STEPS // 2 + 1])
        least[length] = (int(fits[0]) + 1) / STEPS
    return least


def find_secrets(docs: DataFrame, false_share: float = FALSE_SHARE) -> DataFrame:
    """One row per row of ``docs``: ``doc_id`` and ``spans`` (kind, start, end, score), by start, then kind.

    Whole texts are read once. Null and empty texts have no spans; repeated
    rows have equal ones; other columns are not read. An empty table gives no rows.
    """
    ship_package(docs.sparkSession)

    @F.pandas_udf(SPANS)
    def scan(texts: pd.Series) -> pd.Series:
        names = ("kind", "start", "end", "score")
        return pd.Series([[dict(zip(names, span)) for span in scan_text(text)] for text in texts], dtype=object)

    scanned = stored(docs.select("doc_id", scan("text").alias("spans")))
    span = F.col("span")
    counts = (scanned.select(F.explode("spans").alias("span")).where(span["kind"] == RANDOM)
              .groupBy(length_class(span).alias("length"), F.floor(span["score"] * STEPS).cast("int").alias("step"))
              .count())
    # A text has under 2^31 characters, so there are at most 31 classes of 100 steps.
    least = least_scores([tuple(row) for row in counts.collect()], false_share)
    wanted = F.create_map(*[F.lit(x) for pair in least.items() for x in pair]) if least else None

    def stays(found: Column) -> Column:
        known = found["kind"] != RANDOM
        return known if wanted is None else known | (found["score"] >= wanted[length_class(found)])

    return scanned.select("doc_id", F.filter("spans", stays).alias("spans"))


def scanned_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where every document holds secrets, with a count and a digest of those of known form."""
    found = find_secrets(read_corpus(spark, sf_dir, "documents"))

    def listed(spans: Column | str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s["kind"] != RANDOM)
    return found.select("doc_id", *[count(kind) for kind in KNOWN_FORMS],
                        F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"), listed("spans").alias("spans"))
