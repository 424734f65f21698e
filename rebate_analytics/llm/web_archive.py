"""Web archives: writing pages as WARC records and reading them back by URL history.

Pages whose payload was seen before become short revisit records. Every
archive file yields an index run sorted by URL key and time. The runs are
merged per range of keys with a loser tree, so that together they list each
URL's captures in order of time.
"""

from __future__ import annotations

import gzip
import hashlib
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rebate_analytics.llm.corpus import read_corpus, ship_package, stored
from rebate_analytics.session import fresh_path

# Shorter payloads are always written in full.
MIN_REVISIT_BYTES = 100
# Payload bytes per archive file, before compression.
ARCHIVE_BYTES = 32 << 20
CAPTURED_AT = "1970-01-01T00:00:00Z"
END = "\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# The last byte of a gzip member of under 16 MB, counted before compression.
LAST_BYTE = "\0"
# Bytes of an archive that are unpacked at a time, and index entries that one task merges.
WINDOW, RANGE_ENTRIES = 1 << 16, 100_000

# While runs are merged, a page without an id has number 0 and ``has_id`` false, and ids referred to are text.
INDEX = ("url_key string, captured_at string, has_id boolean, page_id long, payload_bytes long, payload_digest string, "
         "record_type string, refers_to string, archive string, record_offset long, record_length long")
COLUMNS = [column.split()[0] for column in INDEX.split(", ")]
HISTORY = COLUMNS[:4]


def url_key(url: Column) -> Column:
    """The sort form of a URL: host labels from last to first, then the rest; lower case, without scheme or fragment."""
    plain = F.regexp_replace(F.lower(url), r"^[a-z][a-z0-9+.-]*://|#.*$", "")
    host = F.regexp_extract(plain, r"^[^/?]*", 0)
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"), F.substring(plain, F.length(host) + 1, F.lit(1 << 30)))


def write_archives(pages: DataFrame, path: str, captured_at: str = CAPTURED_AT) -> None:
    """Write one record per row of ``pages`` (``page_id``, ``url``, ``html``) to WARC files in ``path``.

    Every record is a gzip member of its own, so it can be read alone from its offset.
    Of equal payloads of 100 bytes or more, that with the smallest
    ``page_id`` is a response, and the others revisit it. A page without an id is always a response. A null page has an
    empty payload; a null URL is written as ``urn:page:`` with the id. Rows
    that repeat both id and payload are told apart by a number in their record ids. The texts are shuffled once.
    """
    ship_package(pages.sparkSession)
    payload = F.coalesce(F.col("html"), F.lit(""))
    known = pages.select("page_id", "url", payload.alias("payload")).withColumn("digest", F.sha2("payload", 256))
    size = F.octet_length("payload").cast("long")
    facts = stored(known.select("page_id", "digest", size.alias("bytes")))
    firsts = (facts.where(F.col("bytes") >= MIN_REVISIT_BYTES).groupBy("digest")
              .agg(F.min("page_id").alias("first"), F.max("page_id").alias("last")).where("first < last"))
    revisits = facts.join(firsts, "digest").where("page_id > first").select("page_id", "digest", "first").distinct()
    files = -(-(facts.agg(F.sum("bytes")).first()[0] or 0) // ARCHIVE_BYTES)
    spread = max(files, int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    records = known.repartition(spread, "page_id", "digest").join(revisits, ["page_id", "digest"], "left")
    kind = F.when(F.col("first").isNull(), "response").otherwise("revisit")
    copy = F.row_number().over(Window.partitionBy("page_id", "digest").orderBy("url"))
    records = records.withColumn("copy", F.when(copy > 1, F.concat(F.lit(":"), copy.cast("string"))).otherwise(""))
    name = lambda page, copy: F.concat(F.lit("<urn:page:"), page.cast("string"), F.lit(":"), F.left("digest", F.lit(16)), copy, F.lit(">"))
    target = F.coalesce(F.regexp_replace("url", r"[\r\n]", ""), F.concat(F.lit("urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("none"))))
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{END}Content-Type: text/html; charset=utf-8{END}Content-Length: "),
                    size.cast("string"), F.lit(END * 2))
    block = F.when(F.col("first").isNull(), F.concat(http, "payload")).otherwise(http)
    fields = [("WARC-Type", kind), ("WARC-Record-ID", name(F.coalesce(F.col("page_id").cast("string"), F.lit("none")), F.col("copy"))),
              ("WARC-Date", F.lit(captured_at)), ("WARC-Target-URI", target),
              ("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("digest"))),
              ("WARC-Refers-To", name(F.col("first"), F.lit(""))),
              ("WARC-Profile", F.when(F.col("first").isNotNull(), REVISIT_PROFILE)), ("Content-Type", F.lit("application/http; msgtype=response"))]
    header = F.concat_ws(END, F.lit("WARC/1.1"), *[F.concat(F.lit(f"{key}: "), value) for key, value in fields])
    whole = records.withColumn("_block", block).select(F.concat(
        header, F.lit(f"{END}Content-Length: "), F.octet_length("_block").cast("string"), F.lit(END * 2), "_block", F.lit(END * 2)).alias("record"))

    @F.pandas_udf("binary")
    def packed(contents: pd.Series) -> pd.Series:
        return pd.Series([pack_member(content) for content in contents], dtype=object)

    # A text file holds the bytes of its strings as they are, and the line end completes each member.
    (whole.select(packed(F.col("record").cast("binary")).cast("string").alias("value"))
     .write.option("lineSep", LAST_BYTE).text(path))


def pack_member(content: bytes) -> bytes:
    """A gzip member without its last byte, which is 0. A very long record is followed by an empty member that ends so."""
    member = gzip.compress(content, mtime=0)
    return (member if member[-1] == 0 else member + gzip.compress(b"", mtime=0))[:-1]


def read_members(data: bytes) -> Iterator[tuple[int, int, bytes]]:
    """The offset, length and content of every gzip member that isn't empty."""
    view, at = memoryview(data), 0
    while at < len(data):
        start, unpack, parts = at, zlib.decompressobj(wbits=31), []
        while not unpack.eof:
            if at >= len(data):
                raise ValueError(f"the record at {start} is cut off")
            window = view[at:at + WINDOW]
            parts.append(unpack.decompress(window))
            at += len(window) - len(unpack.unused_data)
        if any(parts):
            yield start, at - start, b"".join(parts)


def read_record(record: bytes) -> tuple[dict[str, str], bytes, bytes]:
    """The header fields, HTTP header and payload of a record."""
    header_end = record.index(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in record[:header_end].decode().split(END)[1:])
    begin = header_end + 4
    end = begin + int(fields["Content-Length"])
    http_end = record.index(b"\r\n\r\n", begin, end) + 4
    return fields, record[begin:http_end], record[http_end:end]


def merge_runs(runs: list[list[tuple]]) -> Iterator[tuple]:
    """Merge sorted lists with a loser tree: each step replays one path of the tree, whatever their number."""
    runs = [run for run in runs if run]
    places = [0] * len(runs)

    def beats(a: int, b: int) -> bool:
        """Whether run ``a`` is to deliver before run ``b``. Ended runs come last; ties go to the earlier run."""
        if places[a] == len(runs[a]) or places[b] == len(runs[b]):
            return places[b] == len(runs[b])
        return (runs[a][places[a]], a) < (runs[b][places[b]], b)

    # Inner node i has the children 2i and 2i + 1; run r is leaf len(runs) + r. Inner nodes hold losers.
    losers, winners = [0] * len(runs), [0] * len(runs) + list(range(len(runs)))
    for node in range(len(runs) - 1, 0, -1):
        a, b = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (a, b) if beats(a, b) else (b, a)
    best = winners[1] if len(runs) > 1 else 0
    while runs and places[best] < len(runs[best]):
        yield runs[best][places[best]]
        places[best] += 1
        node = (len(runs) + best) // 2
        while node:
            if beats(losers[node], best):
                losers[node], best = best, losers[node]
            node //= 2


def archive_runs(spark: SparkSession, path: str) -> DataFrame:
    """The index entries of all archives in ``path``, sorted within each archive, with their ``position`` there.

    A payload's digest is computed anew; a record whose payload is damaged fails the job.
    """
    ship_package(spark)

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        page_of = lambda name: name.split(":")[2]
        for batch in batches:
            for archive, content in zip(batch["path"], batch["content"]):
                entries = []
                for offset, length, record in read_members(content):
                    fields, http, payload = read_record(record)
                    digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
                    if fields["WARC-Type"] == "response" and hashlib.sha256(payload).hexdigest() != digest:
                        raise ValueError(f"damaged record at {offset} of {archive}")
                    page, refers_to = page_of(fields["WARC-Record-ID"]), fields.get("WARC-Refers-To")
                    size = int(http.decode().split("Content-Length: ")[1].split(END)[0])
                    entries.append((fields["WARC-Target-URI"], fields["WARC-Date"], page != "none", int(page) if page != "none" else 0, size,
                                    digest, fields["WARC-Type"], refers_to and page_of(refers_to), archive, offset, length))
                yield pd.DataFrame(entries, columns=["url", *COLUMNS[1:]])

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    entries = files.mapInPandas(read, INDEX.replace("url_key", "url", 1))
    keyed = entries.select(url_key(F.col("url")).alias("url_key"), *COLUMNS[1:])
    return keyed.sortWithinPartitions("archive", *HISTORY).withColumn("position", F.monotonically_increasing_id())


def merge_index(runs: DataFrame) -> DataFrame:
    """All index entries in ranges of URL key, time and page id, each range merged from its slices of the sorted runs.

    A range is one task's share of the index, of about equal size however large that is, and captures of one URL may
    span several. Pages without an id come first among captures of one time, with a null ``page_id``.
    """
    place, archive = len(HISTORY), COLUMNS.index("archive")

    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        slices: dict[str, list[tuple]] = {}
        for batch in batches:
            for entry in batch[COLUMNS].itertuples(index=False, name=None):
                slices.setdefault(entry[archive], []).append((entry[:place], entry[archive:], entry))
        yield pd.DataFrame([entry for *_, entry in merge_runs(list(slices.values()))], columns=COLUMNS)

    runs = stored(runs)
    parts = max(int(runs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-runs.count() // RANGE_ENTRIES))
    merged = runs.repartitionByRange(parts, *HISTORY).sortWithinPartitions("archive", "position").mapInPandas(merge, INDEX)
    known = {"page_id": F.when(F.col("has_id"), F.col("page_id")), "refers_to": F.col("refers_to").cast("long")}
    return merged.select(*[known.get(c, F.col(c)).alias(c) for c in COLUMNS if c != "has_id"])


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive all pages and list the records as read back, in order of URL history."""
    path = fresh_path(spark, "web-archives")
    write_archives(read_corpus(spark, sf_dir, "pages"), path)
    history = merge_index(archive_runs(spark, path))
    return history.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to",
                          "url_key", "captured_at", "record_offset", "record_length")
