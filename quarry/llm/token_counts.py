"""Exact token counts of texts of any length.

A huge text is encoded in overlapping chunks.  Inside each overlap the two
encodings are spliced where both start a token at a place that no merge can
cross; where there is none the overlap grows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from quarry.llm.words import WordMemory, spaced_pieces, word_tokenizer


def count_by_chunks(text: str, starts_of, chunk: int, overlap: int) -> int:
    """Count the tokens of ``text`` from encodings of overlapping chunks.

    ``starts_of(part)`` gives the character offset at which each token of
    ``part`` starts.  Two neighbouring encodings are spliced at a space after a
    non-space inside their overlap where both start a token: the tokenizer's
    splitting never joins the two characters and no special token holds a
    space, so the cut ends of the chunks have no effect beyond that place.
    Without such a place the overlap doubles, up to the whole text.
    """
    begin = splice = total = 0  # tokens before ``splice`` are counted
    left = starts_of(text[: chunk + overlap])
    while begin + chunk < len(text):
        after, reach = begin + chunk, overlap
        while True:
            right = after + starts_of(text[after : after + max(chunk, reach) + overlap])
            common = np.intersect1d(left, right)
            common = [p for p in common[common > after].tolist() if text[p] == " " and not text[p - 1].isspace()]
            if common or after + reach >= len(text):
                break
            reach *= 2
            left = begin + starts_of(text[begin : after + reach])
        if not common:
            break
        total += int(((left >= splice) & (left < common[0])).sum())
        begin, splice, left = after, common[0], right
    return total + int((left >= splice).sum())


def token_count(text: Column, tokenizer: str, chunk: int = 1 << 15, overlap: int = 256) -> Column:
    """Tokens (bigint) of whole texts as the ``tokenizers`` library counts them.

    ``tokenizer`` is the path of a byte-level BPE file, readable on every
    executor.  Nothing is added, cut or padded; special strings inside a text
    count as the library's default has it.  Null counts as empty.  Texts longer
    than ``chunk`` characters are encoded in overlapping chunks.
    """

    @arrow_udf("bigint")
    def counted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        words = word_tokenizer(tokenizer, " ")
        memory = WordMemory(words)

        def starts_of(part: str) -> np.ndarray:
            offsets = words.library.encode(part, add_special_tokens=False).offsets
            return np.fromiter((start for start, _ in offsets), np.int64, len(offsets))

        def count(value: str) -> int:
            if len(value) > chunk:
                return count_by_chunks(value, starts_of, chunk, overlap)
            first, *rest = spaced_pieces(value)
            return (len(words.full([first])[0]) + sum(map(len, memory(rest)))) // 4

        for texts in batches:
            yield pa.array([count(value.as_py() or "") for value in texts], pa.int64())

    return counted(text)
