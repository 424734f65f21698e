"""Byte-level BPE encoding and decoding by prefix dynamic programming.

A sequence of tokens is what byte pair merging yields exactly if each pair of
neighbours is: no other division of a prefix passes that test. So a prefix
has one valid last token, found from those of shorter prefixes. A table of last
tokens encodes a text, goes on exactly when text is appended, and after an
edit needs recomputing only until it agrees with the old table again.
"""

from __future__ import annotations

import base64
import os
import struct
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rebate_analytics.llm.corpus import read_corpus, ship_package

# How texts are split before merging; no token spans two matches.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
ID_BYTES = 4
PACKED = struct.Struct("<I").pack
# Words and prefixes a worker remembers before it forgets those not met lately, and pairs of ids, which are small.
REMEMBERED, REMEMBERED_PAIRS = 200_000, 600_000
# Tokens are sorted out by this many last bytes.
TAIL = 3
SHORT = tuple(range(TAIL - 1, 0, -1))


class _Memory(dict):
    """Values made on first use. When it is full, entries not used since it last was are forgotten."""

    def __init__(self, make: Callable, most: int = REMEMBERED):
        super().__init__()
        self.make = make
        self.most = most
        self.earlier: dict = {}

    def __missing__(self, key):
        value = self.earlier.get(key)
        if value is None:
            value = self.make(key)
        self[key] = value
        return value

    def forget(self) -> None:
        if len(self) > self.most // 2:
            self.earlier = dict(self)
            self.clear()


class PrefixEncoder:
    """Encoding by one vocabulary, given as ``{token bytes: rank}``; ranks are the ids."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.longest = max(map(len, ranks))
        # The lengths of tokens, longest first, by their last bytes: what else a text ends with need not be looked up.
        lengths: dict[bytes, set[int]] = {}
        for token in ranks:
            if len(token) >= TAIL:
                lengths.setdefault(token[-TAIL:], {n for n in range(1, TAIL) if token[-n:] in ranks}).add(len(token))
        self.lengths = {tail: sorted(found, reverse=True) for tail, found in lengths.items()}
        self.words = _Memory(lambda word: self.encode_word(word.encode()))
        self.prefixes = _Memory(self.encode_prefix)
        self.split = regex.compile(SPLIT)
        self._edges: dict[bytes, tuple | None] = {}
        # Whether two neighbours fit, by both ids in one number. A text's start counts as an id of its own.
        self.pairs = _Memory(self.fits, REMEMBERED_PAIRS)

    def edges(self, token: bytes) -> tuple[list, list] | None:
        """How the first and the last part of a token grow while it is merged; None if merging never makes it.

        Each is a list of (part, rank of the merge that takes it up), the
        token itself with a rank beyond all others.
        """
        if token not in self._edges:
            parts = [token[i:i + 1] for i in range(len(token))]
            first, last, end = [], [], len(self.ranks)
            while len(parts) > 1:
                rank, at = min((self.ranks.get(a + b, end), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
                if rank == end:
                    break
                if at == 0:
                    first.append((parts[0], rank))
                if at == len(parts) - 2:
                    last.append((parts[-1], rank))
                parts[at:at + 2] = [parts[at] + parts[at + 1]]
            whole = (token, end)
            self._edges[token] = ([*first, whole], [*last, whole]) if len(parts) == 1 else None
        return self._edges[token]

    def fits(self, pair: int) -> bool:
        """Whether merging the bytes of two tokens gives the same two tokens.

        It does unless, at some time, the parts that meet between them merge
        before either is taken up by its own token. Of equal merges the
        leftmost comes first. Any token that merging makes fits a text's start.
        """
        left, right = divmod(pair, len(self.ranks) + 1)
        if not self.edges(self.tokens[right]) or left == len(self.ranks):
            return bool(self.edges(self.tokens[right]))
        left, right = self.tokens[left], self.tokens[right]
        before, after = iter(self.edges(left)[1]), iter(self.edges(right)[0])
        (a, a_rank), (b, b_rank) = next(before), next(after)
        end = len(self.ranks)
        while True:
            across = self.ranks.get(a + b, end)
            if across < a_rank and across <= b_rank and across < end:
                return False
            if a_rank == b_rank == end:
                return True
            if a_rank <= b_rank:
                a, a_rank = next(before)
            else:
                b, b_rank = next(after)

    def last_token(self, data: bytes, before: Callable[[int], int]) -> int:
        """The id of the last token of ``data``; ``before(n)`` is that of its first ``n`` bytes."""
        if not data:
            return len(self.ranks)
        size, ranks = len(data), self.ranks
        for length in self.lengths.get(data[-TAIL:], SHORT):
            if length <= size:
                rank = ranks.get(data[size - length:])
                if rank is not None and self.pairs[before(size - length) * (len(ranks) + 1) + rank]:
                    return rank
        raise ValueError("the vocabulary lacks a single byte")

    def last_tokens(self, data: bytes, known: list[int] | None = None) -> list[int]:
        """The id of the last token of every prefix of ``data``; ``known`` holds those of the first ones."""
        last = list(known or ())
        for end in range(len(last) + 1, len(data) + 1):
            skipped = max(0, end - self.longest)
            last.append(self.last_token(
                data[skipped:end], lambda n: last[skipped + n - 1] if skipped + n else len(self.ranks)))
        return last

    def edit(self, data: bytes, last: list[int], start: int, end: int, new: bytes) -> tuple[bytes, list[int]]:
        """``data`` with ``new`` in place of ``[start, end)``, and its last tokens, recomputed near the edit only.

        A last token depends on the ``longest`` bytes before it, so once that
        many agree with the old ones behind the edit, all later ones do.
        """
        edited = data[:start] + new + data[end:]
        shift, table, agreed = len(new) - (end - start), last[:start], 0
        while len(table) < len(edited) and agreed < self.longest:
            table = self.last_tokens(edited[:len(table) + 1], table)
            old = len(table) - 1 - shift
            same = old - end >= self.longest and last[old] == table[-1]
            agreed = agreed + 1 if same else 0
        return edited, table + last[len(table) - shift:]

    def encode_prefix(self, data: bytes) -> tuple[int, bytes]:
        """The id of the last token of ``data``, and all its ids packed, made from those of a shorter prefix."""
        size, ranks = len(data), self.ranks
        if not data:
            return len(ranks), b""
        for length in self.lengths.get(data[-TAIL:], SHORT):
            if length <= size:
                rank = ranks.get(data[size - length:])
                if rank is not None:
                    last, packed = self.prefixes[data[:size - length]]
                    if self.pairs[last * (len(ranks) + 1) + rank]:
                        return rank, packed + PACKED(rank)
        raise ValueError("the vocabulary lacks a single byte")

    def encode_word(self, data: bytes) -> bytes:
        """The packed ids of one match of the split pattern. An entry of the vocabulary is always one token."""
        rank = self.ranks.get(data)
        if rank is not None:
            return PACKED(rank)
        if len(data) <= self.longest:
            # Words share their first bytes with many others, so their prefixes are remembered.
            return self.encode_prefix(data)[1]
        last, ids, end = self.last_tokens(data), [], len(data)
        while end:
            ids.append(last[end - 1])
            end -= len(self.tokens[ids[-1]])
        return b"".join(map(PACKED, reversed(ids)))

    def release(self) -> None:
        """Give back the memory of values that were not used lately, and what Arrow holds of batches that are gone."""
        for memory in (self.words, self.prefixes, self.pairs):
            memory.earlier = {}
        pa.default_memory_pool().release_unused()

    def encode(self, text: str | None) -> bytes:
        """The ids of a text as little-endian unsigned 32-bit integers; none for null."""
        for memory in (self.words, self.prefixes, self.pairs):
            memory.forget()
        words = self.words
        return b"".join([words[word] for word in self.split.findall(text or "")])

    def decode(self, packed: bytes | None) -> bytes:
        """The bytes that packed ids stand for; none for null."""
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(packed or b"", dtype="<u4").tolist()))


@lru_cache(maxsize=1)
def _encoder(rank_lines: bytes) -> PrefixEncoder:
    """One encoder per worker process, so that what it remembers serves its later tasks too."""
    entries = (line.split() for line in rank_lines.splitlines() if line)
    return PrefixEncoder({base64.b64decode(token): int(rank) for token, rank in entries})


def _on_values(spark: SparkSession, rank_file: str, kind: str, apply: Callable[[PrefixEncoder, list], object]):
    """A column function that runs ``apply`` on lists of values with the vocabulary of ``rank_file``.

    The file is read where the job starts and broadcast: a vocabulary is a few megabytes at most.
    """
    ship_package(spark)
    with open(rank_file, "rb") as lines:
        shared = spark.sparkContext.broadcast(lines.read())

    @F.pandas_udf(kind)
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = _encoder(shared.value)
        for values in batches:
            yield apply(encoder, values)
        # The worker stays for later tasks, which may need the memory for something else.
        encoder.release()

    return run


def encode_column(spark: SparkSession, rank_file: str, text: Column, id_bytes: int = ID_BYTES) -> Column:
    """The text's token ids, packed as little-endian unsigned integers of ``id_bytes`` (2 or 4) bytes.

    Whole texts are encoded, special tokens' names as ordinary text. Null and
    empty texts give no ids. The largest integer is never an id, so it can serve as
    a mark; a vocabulary that needs it fails the job.
    """
    def encode(encoder: PrefixEncoder, texts: pd.Series) -> pd.Series:
        if max(encoder.tokens) >= (1 << 8 * id_bytes) - 1:
            raise ValueError(f"the vocabulary has ids that don't fit {id_bytes} bytes")
        packed = map(encoder.encode, texts)
        if id_bytes != ID_BYTES:
            packed = (np.frombuffer(ids, "<u4").astype(f"<u{id_bytes}").tobytes() for ids in packed)
        return pd.Series(packed, dtype=object)

    return _on_values(spark, rank_file, "binary", encode)(text)


def decode_column(spark: SparkSession, rank_file: str, token_ids: Column) -> Column:
    """The bytes that packed token ids stand for. An id outside the vocabulary fails the job."""
    return _on_values(spark, rank_file, "binary", lambda e, ids: pd.Series(map(e.decode, ids), dtype=object))(token_ids)


def tokenize_documents(docs: DataFrame, rank_file: str) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``token_ids`` (packed) and ``n_tokens``.

    Repeated rows are encoded alike; an empty table gives no rows; other columns are not read.
    """
    ids = encode_column(docs.sparkSession, rank_file, F.col("text"))
    return docs.select("doc_id", ids.alias("token_ids")).select(
        "doc_id", "token_ids", (F.octet_length("token_ids") / ID_BYTES).cast("long").alias("n_tokens"))


def tokenized_documents(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the text that they decode to."""
    rank_file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE)

    def both_ways(encoder: PrefixEncoder, texts: pd.Series) -> pd.DataFrame:
        ids = [encoder.encode(text) for text in texts]
        return pd.DataFrame({"token_ids": ids, "decoded": map(encoder.decode, ids)}, dtype=object)

    # One pass for both, so that each core runs one Python worker.
    recode = _on_values(spark, rank_file, "token_ids binary, decoded binary", both_ways)
    documents = read_corpus(spark, sf_dir, "documents").select("doc_id", recode("text").alias("coded"))
    return documents.select(
        "doc_id", (F.octet_length("coded.token_ids") / ID_BYTES).cast("long").alias("n_tokens"),
        F.sha2("coded.token_ids", 256).alias("ids_sha256"), F.sha2("coded.decoded", 256).alias("decoded_sha256"))
