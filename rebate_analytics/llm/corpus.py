"""What the corpus operators share: reading tables, word rules, running totals."""

from __future__ import annotations

import tempfile
import zipfile
from collections.abc import Sequence
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rebate_analytics.session import work_dir
from rebate_analytics.sources.tables import table_path

# A word is a run of characters other than the space and the control
# characters tab to carriage return.
BLANKS = " \t\n\x0b\x0c\r"
WORD = r"[^\x20\x09-\x0D]+"

# Hash keys are cut to 63 bits, so that their order as signed numbers is the
# order of their bits.
KEY_BITS = 63
KEY_MASK = (1 << KEY_BITS) - 1
PIECE_BITS = 10



def read_corpus(spark: SparkSession, location: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(location, name))


def ship_package(spark: SparkSession) -> None:
    """Let Python tasks import this package on executors that don't have it installed."""
    context = spark.sparkContext
    if getattr(context, "_shipped_package", False):
        return
    package = Path(__file__).resolve().parents[1]
    archive = Path(tempfile.mkdtemp(prefix="package-")) / f"{package.name}.zip"
    with zipfile.ZipFile(archive, "w") as packed:
        for module in sorted(package.rglob("*.py")):
            packed.write(module, module.relative_to(package.parent))
    context.addPyFile(str(archive))
    context._shipped_package = True


def stored(df: DataFrame) -> DataFrame:
    """``df``, computed once and kept in the cluster's shared checkpoint folder.

    Later reads survive lost executors and do not repeat the work.
    """
    work_dir(df.sparkSession)
    return df.checkpoint()


def compressed(data: bytes) -> bytes:
    """``data`` by Zstandard, which makes token ids a fifth smaller than Spark's own compression does."""
    return pa.Codec("zstd", 3).compress(data, asbytes=True)


def decompressed(data: bytes, size: int) -> bytes:
    return pa.Codec("zstd").decompress(data, size, asbytes=True)


def hash_key(*columns: Column | str) -> Column:
    """A uniform 63-bit number made from the columns."""
    return F.xxhash64(*columns).bitwiseAND(F.lit(KEY_MASK))


def key_piece(key: Column | str) -> Column:
    """The leading bits of a hash key: 1,024 ranges of about equally many rows."""
    return F.shiftright(key, KEY_BITS - PIECE_BITS)


def small_side(df: DataFrame, max_rows: int = 100_000) -> DataFrame:
    """``df`` marked for broadcast if it has at most ``max_rows`` rows, else as it is.

    Use it on stored tables of a few narrow columns. A larger table is joined by
    shuffling, with the same result.
    """
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def running_total(df: DataFrame, value: Column, name: str, piece: Column, order: Sequence[Column],
                  within: Sequence[str] = ()) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows before each row in ``order``.

    ``piece`` numbers ranges of that order and must not fall along it. A task
    sums one piece of one group; a second sum over the piece totals supplies
    what lies before the piece. So neither a hot group nor the whole table
    passes through one task. ``within`` columns must not be null. ``df`` is
    read twice: store it first if it is dear. Rows that are equal in
    ``order`` get successive totals in any order.
    """
    within = list(within)
    pieced = df.withColumn("_value", value).withColumn("_piece", piece)
    before = Window.partitionBy(*within, "_piece").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    inside = pieced.withColumn("_inside", F.coalesce(F.sum("_value").over(before), F.lit(0)))
    earlier = Window.partitionBy(*within).orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (pieced.groupBy(*within, "_piece").agg(F.sum("_value").alias("_total"))
               .withColumn("_offset", F.coalesce(F.sum("_total").over(earlier), F.lit(0))).drop("_total"))
    return (inside.join(offsets, [*within, "_piece"])
            .select(*df.columns, (F.col("_inside") + F.col("_offset")).alias(name)))
