"""Tokenizer operators against the libraries that define their results."""

import base64
import os
import random

import numpy as np
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quarry.llm import bpe, packing, token_counts, words

FOLDER = os.environ["TOKENIZER_DIR"]
RANKS = os.path.join(FOLDER, "byte_bpe_50k.tiktoken")
# Made up to hold what tokenizers trip over.
TEXTS = [
    None, "", " ", "\n\n  a  b \t c ", "don't we'll I'M", "x<|endoftext|> y", "İstanbul ΣΑΣ ß é x́", "a\x1cb\x85c\xa0d",
    "12,345.67 …!!", "word " * 3000, "nospaces" * 5000, "日本語 текст 😀😀", "thing, thing. Thing", "thing, thing. Thing",
]


def _docs(spark):
    rows = [(i, text, "x", 1) for i, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string, piece int")


def test_byte_pairs_match_tiktoken_and_round_trip(spark):
    ranks = bpe.read_ranks(RANKS)
    library = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    found = _docs(spark).select("doc_id", bpe.encode(F.col("text"), RANKS).alias("found"))
    found = found.select("doc_id", "found", bpe.decode(F.col("found"), RANKS).alias("back")).collect()
    for row in found:
        text = TEXTS[row["doc_id"]] or ""
        assert row["found"] == library.encode_ordinary(text)
        assert bytes(row["back"]).decode() == text


def test_perfect_hash_finds_its_keys_only():
    numbers = {base64.b64encode(str(i).encode()): i for i in range(3000)}
    table = bpe.PerfectHash(numbers)
    assert all(table.get(key) == number for key, number in numbers.items())
    assert table.get(b"stranger") == -1
    assert bpe.PerfectHash({}).get(b"") == -1


def test_blocks_join_to_the_text():
    text = "ab  cd\n ef " * 50
    assert "".join(words.blocks(text, 20)) == text and len(list(words.blocks(text, 20))) > 10
    assert list(words.blocks("x" * 50, 20)) == ["x" * 50]


def test_token_counts_match_the_library(spark):
    path = os.path.join(FOLDER, "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    # Small chunks splice even these short texts, and widen where there is no space.
    for chunk, overlap in ((1 << 15, 256), (40, 8)):
        counts = _docs(spark).select("doc_id", token_counts.token_count(F.col("text"), path, chunk, overlap).alias("n"))
        for row in counts.collect():
            text = TEXTS[row["doc_id"]] or ""
            assert row["n"] == len(library.encode(text, add_special_tokens=False).ids), text[:40]


def test_pieces_hold_the_ids_of_the_library(spark):
    path = os.path.join(FOLDER, "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    pieces = packing.token_pieces(_docs(spark), path, 100).orderBy("doc_id", "piece").collect()
    for i, text in enumerate(TEXTS):
        own = [row for row in pieces if row["doc_id"] == i]
        ids = b"".join(bytes(row["ids"]) for row in own)
        assert np.frombuffer(ids, "<u4").tolist() == [*library.encode(text or "", add_special_tokens=False).ids, 0]
        assert [row["length"] for row in own[:-1]] == [100] * (len(own) - 1)
        assert [row["start"] for row in own] == list(range(0, 100 * len(own), 100))


def test_packing_respects_every_capacity(spark):
    draw = random.Random(3)
    lengths = [draw.choice([1, 5, 9, 30, 64]) for _ in range(500)] + [64] * 300
    pieces = spark.createDataFrame([(i // 2, n) for i, n in enumerate(lengths)], "doc_id long, length long")
    capacity = packing.Capacity(tokens=64, documents=6, attention=3000 + 1096)
    for rule in ("norm", "dot"):
        bins = {}
        for row in packing.pack(pieces, capacity, rule).collect():
            bins.setdefault(row["sequence_id"], []).append((row["offset"], row["length"]))
        assert sum(map(len, bins.values())) == len(lengths)
        for places in bins.values():
            assert len(places) <= 6 and sum(n * n for _, n in places) <= 4096
            at = 0
            for offset, length in sorted(places):
                assert offset == at
                at += length
            assert at <= 64
    full = packing.best_fit_plan({3: 100, 61: 100}, packing.Capacity(64, 64, 64 * 64))
    assert len({first + i for _, _, n, first, _ in full for i in range(n)}) == 100
    assert packing.pack(pieces.where("false"), capacity).count() == 0


def test_digest_columns_of_an_empty_document(spark):
    row = packing.pack_documents(spark.createDataFrame([(1, None)], "doc_id long, text string")).first()
    assert (row["length"], row["offset"], row["ids_crc32"]) == (1, 0, 0x2144DF1C)  # crc32 of four zero bytes
