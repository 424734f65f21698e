"""Byte pair encoding of many texts at once.

Texts are cut into chunks at spaces, and chunks met before are looked up. The
words of new ones are merged side by side in arrays: each step does the next
merge of every word. The ids are those that ``PrefixEncoder`` gives.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from rebate_analytics.llm.byte_pairs import PrefixEncoder, _encoder
from rebate_analytics.llm.corpus import compressed, ship_package

# Larger batches are encoded in parts of about so many bytes.
PART_BYTES = 1 << 22
# Chunks a worker remembers before it starts anew.
REMEMBERED = 600_000
# Words are padded to a multiple of so many bytes.
PADDING = 4

# A match of the split pattern starts at every space before a character that isn't blank. Other spaces may lie within one.
APART = regex.compile(r" (?=\S)")
# Finds all texts with such other spaces, and some without.
WITHIN = r" ([^!-~\pL\pN]|$)"


class BatchEncoder:
    """Encodes whole batches with the vocabulary of ``encoder``, into unsigned integers of ``id_bytes`` bytes."""

    def __init__(self, encoder: PrefixEncoder, id_bytes: int):
        self.encoder, self.kind = encoder, np.dtype(f"<u{id_bytes}")
        # Stands for no token, and for the rank of a merge that there is not.
        self.none = max(encoder.tokens) + 1
        if self.none > np.iinfo(self.kind).max:
            raise ValueError(f"the vocabulary has ids that don't fit {id_bytes} bytes")
        ranks, merges = encoder.ranks, {}
        for token, rank in ranks.items():
            for i in range(1, len(token)):
                left, right = ranks.get(token[:i]), ranks.get(token[i:])
                if left is not None and right is not None:
                    merges[left * (self.none + 1) + right] = rank
        # The last key is never asked for, so that every search ends at one.
        self.keys = np.array([*sorted(merges), np.iinfo(np.int64).max])
        self.results = np.array([merges.get(key, self.none) for key in self.keys.tolist()], dtype=np.int32)
        self.byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)], dtype=np.int32)
        self.byte_merges = self._merged(self.byte_ids[:, None], self.byte_ids)
        self.vocabulary = pa.array(ranks, pa.binary())
        self.vocabulary_ids = np.array(list(ranks.values()), dtype=np.int32)
        self._forget()

    def _forget(self) -> None:
        self.chunks, self.chunk_ids = pa.array([], pa.string()), pa.array([], pa.binary())

    def _merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The token that two neighbours merge to, which is also the merge's rank."""
        wanted = left.astype(np.int64) * (self.none + 1) + right
        at = np.searchsorted(self.keys, wanted)
        return np.where(self.keys[at] == wanted, self.results[at], self.none).astype(np.int32)

    def _merge_words(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, ...]:
        """Merge the words at ``starts`` in ``data``: the order they are done in, how many ids each has, and all ids."""
        # One column per word. The last row stays empty, so that every token has neighbours.
        height = int(lengths.max()) + 1
        place = np.arange(height, dtype=np.int32)[:, None]
        inside = place < lengths
        letters = data[np.where(inside, starts + place, 0)]
        ids = np.where(inside, self.byte_ids[letters], self.none)
        ranks = np.full_like(ids, self.none)
        ranks[:-1] = np.where(inside[1:], self.byte_merges[letters[:-1], letters[1:]], self.none)
        words, finished = np.arange(len(starts)), []
        while len(words):
            # The lowest rank, and of equal ones the leftmost.
            rank, at = np.divmod((ranks * height + place).min(axis=0), height)
            done = rank == self.none
            if done.any():
                whole = ids[:, done].T
                used = whole != self.none
                finished.append((words[done], used.sum(axis=1), whole[used]))
                ids, ranks, words, rank, at = ids[:, ~done], ranks[:, ~done], words[~done], rank[~done], at[~done]
            behind, column = place[:-1] > at, np.arange(len(words))
            for values in (ids, ranks):
                values[:-1] = np.where(behind, values[1:], values[:-1])
            ids[at, column] = rank
            ranks[at - 1, column] = self._merged(ids[at - 1, column], rank)
            ranks[at, column] = self._merged(rank, ids[at + 1, column])
        return tuple(map(np.concatenate, zip(*finished)))

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """The packed ids of matches of the split pattern. An entry of the vocabulary is always one token."""
        coded = words.dictionary_encode()
        distinct = coded.dictionary
        offsets = np.frombuffer(distinct.buffers()[1], np.int32)[:len(distinct) + 1].astype(np.int64)
        data, lengths = np.frombuffer(distinct.buffers()[2] or b"", np.uint8), np.diff(offsets)
        entry = pc.fill_null(pc.index_in(distinct, self.vocabulary), -1).to_numpy()
        known = np.flatnonzero(entry >= 0)
        done = [(known, np.ones(len(known), dtype=np.int64), self.vocabulary_ids[entry[known]])]
        padded = np.where(entry < 0, -(-lengths // PADDING), 0)
        longest = -(-self.encoder.longest // PADDING)
        for size in np.unique(padded[(padded > 0) & (padded <= longest)]):
            rows = np.flatnonzero(padded == size)
            order, counts, ids = self._merge_words(data, offsets[rows], lengths[rows])
            done.append((rows[order], counts, ids))
        for row in np.flatnonzero(padded > longest):
            ids = np.frombuffer(self.encoder.encode_word(distinct[row].as_py()), "<u4")
            done.append(([row], [len(ids)], ids))
        order, counts, ids = map(np.concatenate, zip(*done))
        place = np.empty(len(order), dtype=np.int64)
        place[order] = np.arange(len(order))
        packed = _binary(np.cumsum(counts) * self.kind.itemsize, ids.astype(self.kind).tobytes())
        return packed.take(pa.array(place[coded.indices.to_numpy()]))

    def _encode_chunks(self, spaced: list[str], starts: list[str]) -> pa.Array:
        """The packed ids of each of ``spaced`` with a space before it, then of each of ``starts``."""
        split = self.encoder.split.findall
        # Matches start where chunks with a space do, so these can be split as one text.
        words = split("".join([" " + chunk for chunk in spaced]))
        ends = np.searchsorted(np.cumsum([0, *map(len, words)]), np.cumsum([len(chunk) + 1 for chunk in spaced]))
        others = [split(chunk) for chunk in starts]
        ends = np.concatenate([ends, len(words) + np.cumsum(list(map(len, others)))]).astype(np.int64)
        packed = self._encode_words(pa.array(chain(words, *others), pa.string()).cast(pa.binary()))
        return _binary(np.frombuffer(packed.buffers()[1], np.int32)[ends], packed.buffers()[2] or b"")

    def encode(self, texts: pa.Array, end: bytes = b"") -> bytes:
        """The packed ids of all texts in one piece, each followed by ``end``. Null gives no ids."""
        if not len(texts):
            return b""
        texts = pc.fill_null(texts, "")
        chunks = pc.split_pattern(texts, " ")
        odd = np.flatnonzero(pc.match_substring_regex(texts, WITHIN).to_numpy(zero_copy_only=False))
        if len(odd):
            order = np.arange(len(texts))
            order[odd] = len(texts) + np.arange(len(odd))
            apart = pa.array([APART.split(text) for text in texts.take(pa.array(odd)).to_pylist()], chunks.type)
            chunks = pa.concat_arrays([chunks, apart]).take(pa.array(order))
        # Only a text's first chunk has no space before it.
        first = np.zeros(len(chunks.flatten()), dtype=bool)
        first[np.cumsum([0, *pc.list_value_length(chunks).to_numpy()[:-1]])] = True
        starts = chunks.flatten().filter(pa.array(first)).to_pylist()
        coded = chunks.flatten().filter(pa.array(~first)).dictionary_encode()
        if len(self.chunks) > REMEMBERED:
            self._forget()
        place = pc.fill_null(pc.index_in(coded.dictionary, self.chunks), -1).to_numpy(zero_copy_only=False).astype(np.int64)
        new = coded.dictionary.filter(pa.array(place < 0))
        place[place < 0] = len(self.chunks) + np.arange(len(new))
        packed = self._encode_chunks(new.to_pylist(), starts)
        self.chunks = pa.concat_arrays([self.chunks, new])
        self.chunk_ids = pa.concat_arrays([self.chunk_ids, packed[:len(new)]])
        packed = pa.concat_arrays([self.chunk_ids, packed[len(new):]])
        # Where a text starts, the one before it ends.
        order = np.empty(len(first), dtype=np.int64)
        order[~first], order[first] = place[coded.indices.to_numpy()], len(self.chunks) + np.arange(len(texts))
        if end:
            packed = pa.concat_arrays([packed, pa.array([end], pa.binary())])
            order = np.append(np.insert(order, np.flatnonzero(first)[1:], len(packed) - 1), len(packed) - 1)
        stream = packed.take(pa.array(order))
        return bytes(stream.buffers()[2] or b"")[:np.frombuffer(stream.buffers()[1], np.int32)[len(stream)]]


@lru_cache(maxsize=1)
def _batch_encoder(rank_lines: bytes, id_bytes: int) -> BatchEncoder:
    """One encoder per worker process, which serves its later tasks too."""
    return BatchEncoder(_encoder(rank_lines), id_bytes)


def token_stream(docs: DataFrame, rank_file: str, id_bytes: int, end: bytes, text: str = "text") -> DataFrame:
    """The packed token ids of all texts, each text followed by ``end``, in pieces of many texts.

    Pieces follow the order of ``docs``. ``ids`` is compressed, ``n_bytes`` its size before.
    """
    ship_package(docs.sparkSession)
    with open(rank_file, "rb") as lines:
        shared = docs.sparkSession.sparkContext.broadcast(lines.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _batch_encoder(shared.value, id_bytes)
        for batch in batches:
            rows = max(1, batch.num_rows * PART_BYTES // max(PART_BYTES, batch.nbytes))
            for start in range(0, batch.num_rows, rows):
                ids = encoder.encode(batch.column(0)[start:start + rows], end)
                yield pa.RecordBatch.from_pydict({
                    "n_bytes": pa.array([len(ids)], pa.int64()), "ids": pa.array([compressed(ids)], pa.binary())})
        # The worker stays for later tasks, which may need the memory for something else.
        pa.default_memory_pool().release_unused()

    return docs.select(text).mapInArrow(encode, "n_bytes long, ids binary")


def _binary(ends: np.ndarray, data: bytes | pa.Buffer) -> pa.Array:
    """The parts of ``data`` up to each of ``ends``."""
    offsets = np.concatenate([[0], ends]).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(ends), [None, pa.py_buffer(offsets), pa.py_buffer(data)])
