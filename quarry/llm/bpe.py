"""Byte-level BPE encoding and decoding from a file of token ranks.

Encoding has two tiers.  A minimal perfect hash finds pre-tokens that are
themselves in the vocabulary; the others start as single bytes in a linked
list, and a heap yields the adjacent pair of lowest rank until none is left.
"""

from __future__ import annotations

import base64
import heapq
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from quarry.llm.words import WordMemory, blocks, spaced_pieces

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and ranks of a file with a base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class PerfectHash:
    """A minimal perfect hash from byte strings to numbers, by hash and displace.

    Keys fall into buckets.  From the fullest bucket on, each tries displacements
    until all its keys land on free slots of a table exactly as long as the
    keys; buckets of one key take the free slots left.  A slot holds its key,
    which tells strangers apart.
    """

    def __init__(self, numbers: dict[bytes, int]):
        self._size = n = max(len(numbers), 1)
        self._buckets = n // 2 + 1
        self._shift = [0] * self._buckets
        self._slots: list[tuple[bytes | None, int]] = [(None, -1)] * n
        members: dict[int, list[tuple[int, bytes]]] = {}
        for key in numbers:
            h = xxhash.xxh3_64_intdigest(key)
            members.setdefault(h % self._buckets, []).append((h, key))
        free = bytearray(b"\1") * n
        single = []
        for bucket, keys in sorted(members.items(), key=lambda x: -len(x[1])):
            if len(keys) == 1:
                single.append((bucket, keys[0][1]))
                continue
            shift = 1
            while True:
                slots = [self._slot(h, shift) for h, _ in keys]
                if all(free[slot] for slot in slots) and len(set(slots)) == len(slots):
                    break
                shift += 1
            self._shift[bucket] = shift
            for slot, (_, key) in zip(slots, keys, strict=True):
                free[slot] = 0
                self._slots[slot] = (key, numbers[key])
        for (bucket, key), slot in zip(single, (slot for slot in range(n) if free[slot]), strict=False):
            self._shift[bucket] = -slot
            self._slots[slot] = (key, numbers[key])

    def _slot(self, h: int, shift: int) -> int:
        return ((h >> 20) ^ (shift * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFF)) % self._size

    def get(self, key: bytes) -> int:
        """The number of ``key``, or -1."""
        h = xxhash.xxh3_64_intdigest(key)
        shift = self._shift[h % self._buckets]
        found, number = self._slots[self._slot(h, shift) if shift > 0 else -shift]
        return number if found == key else -1


def merge_bytes(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of ``word`` by merging the adjacent pair of lowest rank, leftmost first.

    A heap entry is one number: rank, offset and joint length of a pair.
    """
    end, rank_of = len(word), ranks.get
    bits = end.bit_length()
    low = (1 << bits) - 1
    # Parts are linked by their offsets: each ends where the next one starts.
    stop = list(range(1, end + 1))
    before = list(range(-1, end - 1))
    heap = [(rank << bits | i) << bits | 2 for i in range(end - 1) if (rank := rank_of(word[i : i + 2])) is not None]
    heapq.heapify(heap)
    pop, push = heapq.heappop, heapq.heappush
    while heap:
        entry = pop(heap)
        left = entry >> bits & low
        right = stop[left]
        # Stale once the part has been merged away or the pair has another length.
        if right < 0 or right == end or (last := stop[right]) - left != entry & low:
            continue
        stop[left], stop[right] = last, -1
        if last < end:
            before[last] = left
            following = stop[last]
            if (rank := rank_of(word[left:following])) is not None:
                push(heap, (rank << bits | left) << bits | following - left)
        previous = before[left]
        if previous >= 0 and (rank := rank_of(word[previous:last])) is not None:
            push(heap, (rank << bits | previous) << bits | last - previous)
    ids, at = [], 0
    while at < end:
        ids.append(ranks[word[at : stop[at]]])
        at = stop[at]
    return ids


class ByteEncoder:
    """Encodes pieces of text to packed ids (four bytes each, native order)."""

    def __init__(self, path: str, pattern: str = SPLIT_PATTERN):
        self.ranks = read_ranks(path)
        self._whole = PerfectHash(self.ranks)
        self._split = regex.compile(pattern).findall

    def encode(self, text: str) -> bytes:
        ids = []
        for part in self._split(text):
            word = part.encode()
            number = self._whole.get(word)
            if number >= 0:
                ids.append(number)
            else:
                ids += merge_bytes(word, self.ranks)
        return array("I", ids).tobytes()

    def encode_spaced(self, words: list[str]) -> list[bytes]:
        return [self.encode(" " + word) for word in words]


@lru_cache(maxsize=2)
def byte_encoder(path: str, pattern: str) -> ByteEncoder:
    return ByteEncoder(path, pattern)


def encode(text: Column, ranks: str, pattern: str = SPLIT_PATTERN) -> Column:
    """Token ids (array<int>) of whole texts by the rank file at path ``ranks``.

    Each match of ``pattern`` is encoded separately; there are no special
    tokens.  Null gives an empty array, as an empty text does.  The path must
    be readable on every executor.
    """

    @arrow_udf("array<int>")
    def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = byte_encoder(ranks, pattern)
        memory = WordMemory(encoder.encode_spaced)
        for texts in batches:
            found, ends = [], [0]
            for value in texts:
                packed = []
                for block in blocks(value.as_py() or ""):
                    first, *rest = spaced_pieces(block)
                    packed.append(encoder.encode(first))
                    packed += memory(rest)
                found.append(b"".join(packed))
                ends.append(ends[-1] + len(found[-1]) // 4)
            values = pa.array(np.frombuffer(b"".join(found), np.int32))
            yield pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values)

    return ids(text)


def decode(ids: Column, ranks: str) -> Column:
    """The bytes (binary) that ``ids`` stand for; null gives none.

    Bytes, not text, because a text cut between tokens may end inside a character.
    """

    @arrow_udf("binary")
    def content(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        numbers = byte_encoder(ranks, SPLIT_PATTERN).ranks
        tokens = np.empty(max(numbers.values()) + 1, object)
        for token, number in numbers.items():
            tokens[number] = token
        for arrays in batches:
            values = arrays.values.to_numpy()
            bounds = pairwise(arrays.offsets.to_numpy().tolist())
            # A null's bounds enclose nothing.
            yield pa.array([b"".join(tokens[values[start:end]].tolist()) for start, end in bounds], pa.binary())

    return content(ids)
