"""Keyed uniforms: random draws that depend only on (seed, stream, step, key).

``F.rand(seed)`` depends on how rows are split into partitions, so a rerun on
differently partitioned input would draw differently.  Hashing the key
instead makes every draw a pure function of the row's identity.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_POW_53 = float(2**53)


def keyed_uniform(seed: int, stream: str, step: Column | int, *keys: Column | str) -> Column:
    """A uniform in (0, 1) from 53 bits of ``xxhash64(seed, stream, step, keys...)``."""
    cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    step_col = F.lit(step) if isinstance(step, int) else step
    h = F.xxhash64(F.lit(int(seed)), F.lit(stream), step_col, *cols)
    return (F.shiftrightunsigned(h, 11).cast("double") + F.lit(0.5)) / F.lit(_TWO_POW_53)
