"""Best-fit packing of tokenized documents into training sequences.

Pieces are packed by length, not one by one: there are at most as many lengths
as a sequence has tokens, so the histogram of lengths is small at any size of
the corpus.  A vector best-fit plan over that histogram says which run of equal
pieces goes to which run of sequences; Spark then numbers the pieces of each
length and looks up their places.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from quarry.llm.words import WordMemory, word_tokenizer
from quarry.session import checkpoint_dir

PIECES = "array<struct<piece:int,start:bigint,length:bigint,ids:binary>>"


def token_pieces(
    docs: DataFrame, tokenizer: str, capacity: int = 2048, separator: int = 0, text: str = "text"
) -> DataFrame:
    """Tokenize whole texts and cut those longer than ``capacity`` tokens.

    ``tokenizer`` is a ``tokenizers`` file that drops white space.  Each
    document's ids (without special tokens) are followed by ``separator``, so a
    null or empty text gives one piece of one token.  Returns the other columns
    of ``docs`` with piece (from 0), start, length and ids (little-endian
    unsigned 32-bit); all pieces but a document's last are full.
    """

    @arrow_udf(PIECES)
    def cut(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        words = WordMemory(word_tokenizer(tokenizer, ""))
        last = np.uint32(separator).astype("<u4").tobytes()
        for texts in batches:
            found = []
            for value in texts:
                value = value.as_py() or ""
                ids = b"".join(words(value.replace("\n", " ").split(" "))) + last
                found.append(
                    [
                        {"piece": i, "start": at // 4, "length": min(capacity, (len(ids) - at) // 4), "ids": ids[at : at + 4 * capacity]}
                        for i, at in enumerate(range(0, len(ids), 4 * capacity))
                    ]
                )
            yield pa.array(found, PIECE_TYPE)

    kept = [c for c in docs.columns if c.lower() not in {text.lower(), "piece", "start", "length", "ids"}]
    return docs.select(*kept, F.explode(cut(F.col(text))).alias("_p")).select(*kept, "_p.*")


PIECE_TYPE = pa.list_(
    pa.struct([("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary())])
)


@dataclass(frozen=True)
class Capacity:
    """What one sequence can hold; attention cost is the sum of squared piece lengths."""

    tokens: int = 2048
    documents: int = 2048
    attention: int = 2048 * 2048


def best_fit_plan(
    histogram: dict[int, int],
    capacity: Capacity = Capacity(),
    rule: str = "norm",
    weights: tuple[float, float, float] = (1.0, 0.01, 0.01),
) -> np.ndarray:
    """Plan the packing of ``histogram[length]`` pieces of each length.

    Longest first, each piece goes to the open sequence that takes it under
    every capacity and then has the smallest weighted norm of what is left
    (``rule="norm"``), or whose free room has the largest weighted dot product
    with the piece (``"dot"``); a new sequence opens when none takes it.
    Sequences with the same history form one class and are filled together, so
    the work depends on the number of lengths, not of pieces.

    Returns rows (length, first rank, pieces, first sequence, offset): pieces
    first rank + i of the length go to sequences first sequence + i at offset.
    """
    room = np.array([capacity.tokens, capacity.documents, capacity.attention], np.int64)
    weight = np.asarray(weights) / room
    free = np.empty((0, 3), np.int64)  # per class: free tokens, documents, attention cost
    first = np.empty(0, np.int64)
    size = np.empty(0, np.int64)
    runs, opened = [], 0
    for length in sorted(histogram, reverse=True):
        need = np.array([length, 1, length * length], np.int64)
        if (need > room).any():
            raise ValueError(f"a piece of {length} tokens exceeds the capacity of a sequence")
        left, rank = histogram[length], 0
        while left:
            fits = np.flatnonzero((free >= need).all(axis=1))
            if len(fits):
                if rule == "norm":
                    score = (((free[fits] - need) * weight) ** 2).sum(axis=1)
                else:
                    score = -(free[fits] * weight * (need * weight)).sum(axis=1)
                best = fits[np.argmin(score)]
            else:
                each = int((room // need).min())
                free = np.vstack([free, room])
                first, size = np.append(first, opened), np.append(size, -(-left // each))
                opened += size[-1]
                best = len(free) - 1
            # A sequence that took one piece fits the next one even better.
            each = min(int((free[best] // need).min()), left)
            bins = min(int(size[best]), left // each)
            for i in range(each):
                offset = capacity.tokens - free[best, 0] + i * length
                runs.append((length, rank, bins, first[best], offset))
                rank += bins
            left -= bins * each
            if bins < size[best]:  # the rest of the class stays as it is
                free = np.vstack([free, free[best]])
                first, size = np.append(first, first[best] + bins), np.append(size, size[best] - bins)
            free[best] -= each * need
            size[best] = bins
        keep = free[:, 0] > 0
        free, first, size = free[keep], first[keep], size[keep]
    return np.array(runs, np.int64).reshape(-1, 5)


def pack(
    pieces: DataFrame,
    capacity: Capacity = Capacity(),
    rule: str = "norm",
    weights: tuple[float, float, float] = (1.0, 0.01, 0.01),
) -> DataFrame:
    """Give each row of ``pieces`` (with a ``length``) a sequence_id and an offset.

    ``pieces`` is read three times: checkpoint it if it is costly.  Equal rows
    are packed one by one like any others.  Numbering is split over hash
    buckets within each length, so a length that most pieces share is not
    numbered by one task.
    """
    spark = pieces.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    names = pieces.columns
    keyed = pieces.withColumn("_bucket", F.pmod(F.xxhash64(*names), F.lit(buckets)))
    counts = keyed.groupBy("length", "_bucket").agg(F.count("*").alias("_n"))
    before = Window.partitionBy("length").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select("length", "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    within = Window.partitionBy("length", "_bucket").orderBy(*names)
    ranked = keyed.withColumn("_rank", F.row_number().over(within) - 1).join(counts, ["length", "_bucket"])

    lengths = pieces.groupBy("length").count().collect()  # at most capacity.tokens rows
    plan = best_fit_plan({row["length"]: row["count"] for row in lengths}, capacity, rule, weights)
    starts = plan[:, 0] << 44 | plan[:, 1]
    order = np.argsort(starts)
    starts, plan = starts[order], plan[order]

    @arrow_udf("struct<sequence_id:bigint,offset:bigint>")
    def place(length: pa.Array, rank: pa.Array) -> pa.Array:
        length, rank = (np.asarray(x, np.int64) for x in (length, rank))
        run = plan[np.searchsorted(starts, length << 44 | rank, "right") - 1]
        return pa.StructArray.from_arrays(
            [pa.array(run[:, 3] + rank - run[:, 1]), pa.array(run[:, 4])], ["sequence_id", "offset"]
        )

    placed = ranked.withColumn("_at", place("length", F.col("_rank") + F.col("_before")))
    return placed.select(*names, "_at.sequence_id", "_at.offset")


def pack_documents(docs: DataFrame, tokenizer: str | None = None, capacity: int = 2048) -> DataFrame:
    """Pack whole documents into as few sequences of ``capacity`` tokens as best fit finds.

    ``docs`` needs doc_id and text.  One row per piece: doc_id, piece, start,
    length, ids_crc32 (checksum of the piece's ids), sequence_id and offset.
    The default tokenizer is word_bpe_49k.json in $TOKENIZER_DIR.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = token_pieces(docs.select("doc_id", "text"), tokenizer, capacity)
    slim = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    checkpoint_dir(docs.sparkSession)
    return pack(slim.checkpoint(), Capacity(capacity, capacity, capacity * capacity))
