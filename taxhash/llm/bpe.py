"""Byte-level BPE: encode documents by the ranks of a vocabulary and decode them.

The distinct words of many documents are encoded together. An index leads from
each mergeable pair to the places where it stands, and merges are replayed in
rank order over that index, so a merge costs only the places that it touches.
"""

from __future__ import annotations

import base64
import heapq
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Parts of a text that are encoded separately.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Words whose ids a task remembers; beyond that it starts anew.
REMEMBERED_WORDS = 400_000
CHARS_AT_ONCE = 2_000_000

ENCODED = T.StructType().add("doc_id", "long").add("n_tokens", "long").add("ids", "binary").add("checksum", "long")
DECODED = T.StructType([*ENCODED, T.StructField("decoded", T.BinaryType())])


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes -> rank, from a file with one base64 token and rank per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(bytes.strip, lines))}


class MergeReplay:
    """Encodes many words at once by replaying merges in rank order."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.single = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        self.pairs: dict[tuple[int, int], int] = {}

    def merged(self, left: int, right: int) -> int:
        """The rank of the token that the pair makes, or -1."""
        pair = (left, right)
        rank = self.pairs.get(pair)
        if rank is None:
            rank = self.pairs[pair] = self.ranks.get(self.tokens[left] + self.tokens[right], -1)
        return rank

    def encode(self, words: list[bytes]) -> list[bytes]:
        """The ids of each word, as little-endian unsigned 32-bit integers."""
        if not words:
            return []
        data = np.frombuffer(b"".join(words), np.uint8)
        ends = np.cumsum([len(w) for w in words])
        ids = self.single[data]
        last = np.zeros(len(data), bool)
        last[ends[ends > 0] - 1] = True
        places = self._index(ids, np.flatnonzero(~last[:-1]))
        symbols = ids.tolist()
        following = np.where(last, -1, np.arange(1, len(data) + 1)).tolist()
        first = np.concatenate(([True], last[:-1]))
        preceding = np.where(first, -1, np.arange(-1, len(data) - 1)).tolist()
        queue = list(places)
        heapq.heapify(queue)
        merged = self.merged
        while queue:
            rank = heapq.heappop(queue)
            spots = sorted(places.pop(rank, ()))
            for i, at in enumerate(spots):
                right = following[at]
                if right < 0 or symbols[at] < 0 or merged(symbols[at], symbols[right]) != rank:
                    continue
                symbols[at], symbols[right] = rank, -1
                after = following[at] = following[right]
                least = rank
                if after >= 0:
                    preceding[after] = at
                    new = merged(rank, symbols[after])
                    if new >= 0:
                        if new not in places:
                            heapq.heappush(queue, new)
                        places[new].append(at)
                        least = min(least, new)
                before = preceding[at]
                if before >= 0:
                    new = merged(symbols[before], rank)
                    if new >= 0:
                        if new not in places:
                            heapq.heappush(queue, new)
                        places[new].append(before)
                        least = min(least, new)
                if least < rank:  # the new pair comes first; the rest of this rank waits
                    if i + 1 < len(spots):
                        places[rank].extend(spots[i + 1:])
                        heapq.heappush(queue, rank)
                    break
        left = np.array(symbols, np.int64)
        alive = left >= 0
        packed = left[alive].astype("<u4").tobytes()
        cuts = np.concatenate(([0], np.cumsum(alive)))[np.concatenate(([0], ends))] * 4
        cuts = cuts.tolist()
        return [packed[a:b] for a, b in zip(cuts[:-1], cuts[1:], strict=True)]

    def _index(self, ids: np.ndarray, at: np.ndarray) -> defaultdict[int, list[int]]:
        """Rank of each mergeable pair -> its places."""
        pair, which = np.unique(ids[at] << 32 | ids[at + 1], return_inverse=True)
        ranks = np.array([self.merged(p >> 32, p & 0xFFFFFFFF) for p in pair.tolist()], np.int64)[which]
        at, ranks = at[ranks >= 0], ranks[ranks >= 0]
        order = np.argsort(ranks, kind="stable")
        edges = np.flatnonzero(np.diff(ranks[order])) + 1
        places = defaultdict(list)
        for group in np.split(order, edges):
            if len(group):
                places[int(ranks[group[0]])] = at[group].tolist()
        return places


def encoded_batches(batches: Iterator[pa.RecordBatch], ranks: dict[bytes, int], pattern: str) -> Iterator[pa.RecordBatch]:
    """Encode batches of (doc_id, text, checksum); each batch leaves in parts of about CHARS_AT_ONCE."""
    replay, split, known = MergeReplay(ranks), regex.compile(pattern).findall, {}
    for batch in batches:
        texts, row = batch.column("text"), 0
        chars = np.cumsum(np.nan_to_num(pc.utf8_length(texts).to_numpy(zero_copy_only=False)))
        while row < len(texts):
            end = max(row + 1, int(np.searchsorted(chars, (chars[row - 1] if row else 0) + CHARS_AT_ONCE, "right")))
            part = batch.slice(row, end - row)
            parts = [split(t or "") for t in part.column("text").to_pylist()]
            if len(known) > REMEMBERED_WORDS:
                known = {}
            new = list({w for words in parts for w in words if w not in known})
            known.update(zip(new, replay.encode([w.encode() for w in new]), strict=True))
            ids = [b"".join([known[w] for w in words]) for words in parts]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array([len(i) // 4 for i in ids], pa.int64()), pa.array(ids, pa.binary()), part.column("checksum")],
                ENCODED.names)
            row = end


def decoded_batches(batches: Iterator[pa.RecordBatch], ranks: dict[bytes, int]) -> Iterator[pa.RecordBatch]:
    token = {rank: t for t, rank in ranks.items()}.__getitem__
    for batch in batches:
        decoded = [b"".join(map(token, np.frombuffer(i.as_buffer(), "<u4").tolist())) for i in batch.column("ids")]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(decoded, pa.binary())], DECODED.names)


def _with_checksum(documents: DataFrame) -> DataFrame:
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return documents.select(F.col("doc_id").cast("long"), text.alias("text"), F.crc32(text.cast("binary")).alias("checksum"))


def encode_documents(documents: DataFrame, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> DataFrame:
    """(doc_id, n_tokens, ids, checksum) of every document.

    ``ids`` holds little-endian unsigned 32-bit integers, ``checksum`` the
    CRC-32 of the text's bytes, to test what the ids decode to. Texts are ordinary
    text: there are no special tokens. A null text is empty and has no ids.
    Every row is encoded, repeated ones too. Other columns are ignored.
    """
    shared = documents.sparkSession.sparkContext.broadcast(ranks)
    return _with_checksum(documents).mapInArrow(lambda batches: encoded_batches(batches, shared.value, pattern), ENCODED)


def decode_documents(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Add ``decoded``, the bytes that ``ids`` stands for, to the encoded documents."""
    shared = encoded.sparkSession.sparkContext.broadcast(ranks)
    return encoded.select(*ENCODED.names).mapInArrow(lambda batches: decoded_batches(batches, shared.value), DECODED)


def encode_and_decode(documents: DataFrame, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> DataFrame:
    """``encode_documents`` and ``decode_documents`` in one pass, with one Python process per task."""
    shared = documents.sparkSession.sparkContext.broadcast(ranks)
    return _with_checksum(documents).mapInArrow(
        lambda batches: decoded_batches(encoded_batches(batches, shared.value, pattern), shared.value), DECODED)
