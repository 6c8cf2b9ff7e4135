"""Document fingerprints by winnowing.

Every run of k characters is hashed; of each window of consecutive hashes the
smallest is kept (the rightmost among equals), with its position.  Two texts
that share a passage of ``window + k - 1`` characters share a kept hash.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

BASE = 0x100000001B3  # odd, so that it has an inverse modulo 2**64
MIX = np.uint64(0x9E3779B97F4A7C15)


@lru_cache(maxsize=1)
def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of BASE and of its inverse modulo 2**64."""
    up, down = np.full(length, BASE, np.uint64), np.full(length, pow(BASE, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)


def kgram_hashes(text: str, k: int) -> np.ndarray:
    """32-bit hashes of all runs of ``k`` code points, by a rolling polynomial modulo 2**64."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64) + np.uint64(1)
    size = 1 << max(16, len(codes).bit_length())
    up, down = _powers(size)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(codes * down[: len(codes)], dtype=np.uint64)])
    runs = len(codes) - k + 1
    # What enters less what leaves, shifted back to the front of the run.
    rolled = (sums[k:] - sums[:-k]) * up[:runs]
    rolled ^= rolled >> np.uint64(29)
    return (rolled * MIX) >> np.uint64(32)


def winnow(text: str, k: int, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Kept hashes and their positions, in order of position.

    A text shorter than ``k`` is one run; one with fewer runs than a window is
    one window; an empty text has no fingerprint.
    """
    if not text:
        return np.empty(0, np.int32), np.empty(0, np.int32)
    hashes = kgram_hashes(text, min(k, len(text)))
    # Hash above, reversed position below: the minimum is the rightmost of equals.
    least = hashes << np.uint64(32) | (np.uint64(0xFFFFFFFF) - np.arange(len(hashes), dtype=np.uint64))
    window, reach = min(window, len(least)), 1
    while reach * 2 <= window:
        least, reach = np.minimum(least[reach:], least[:-reach]), reach * 2
    if reach < window:
        least = np.minimum(least[window - reach :], least[: reach - window])
    kept = least[np.concatenate([[True], least[1:] != least[:-1]])]
    positions = np.uint64(0xFFFFFFFF) - (kept & np.uint64(0xFFFFFFFF))
    return (kept >> np.uint64(32)).astype(np.uint32).view(np.int32), positions.astype(np.int32)


def fingerprint(text: Column, k: int = 12, window: int = 37) -> Column:
    """Fingerprint of whole texts: struct of ``hashes`` and ``positions`` (arrays of int).

    By default any shared passage of 48 characters is found.  Null counts as
    empty; equal texts have equal fingerprints.
    """

    @arrow_udf("struct<hashes:array<int>,positions:array<int>>")
    def kept(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found = [winnow(value.as_py() or "", k, window) for value in texts]
            ends = pa.array(np.cumsum([0, *(len(hashes) for hashes, _ in found)]), pa.int32())
            parts = [np.concatenate([x[i] for x in found]) if found else np.empty(0, np.int32) for i in (0, 1)]
            lists = [pa.ListArray.from_arrays(ends, pa.array(part)) for part in parts]
            yield pa.StructArray.from_arrays(lists, ["hashes", "positions"])

    return kept(text)


def likeness(a: Column, b: Column) -> Column:
    """Share (0 to 1) of the distinct hashes of two fingerprints that both have; 1 if neither has any."""
    a, b = a["hashes"], b["hashes"]
    either = F.size(F.array_union(a, b))
    return F.when(either == 0, 1.0).otherwise(F.size(F.array_intersect(a, b)) / either)


def as_text(fingerprint: Column) -> Column:
    """A fingerprint's hashes as decimal numbers joined by spaces."""
    return F.array_join(fingerprint["hashes"].cast("array<string>"), " ")
