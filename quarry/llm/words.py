"""Tokenizer results per word, remembered within a Python worker.

Byte-pair tokenizers never merge across the start of a white space run, so a
text can be cut there and each piece encoded on its own.  Words repeat far
more often than texts, which makes a bounded memory of words the cheapest way
to get a library's exact ids for a whole corpus.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np

# A space that follows other white space continues a run: no cut before it.
_SPACE_IN_RUN = re.compile(r"\s ")
_CUT = re.compile(r"(?<=\S)(?= )")
# Letters whose lower case is one letter, then a comma, a full stop or nothing.
_PLAIN_WORD = re.compile("([A-Za-zÀ-ÖØ-öø-įı-ɏ]+)([.,]?)")


def spaced_pieces(text: str) -> list[str]:
    """Cut ``text`` before each white space run that begins with a space.

    Every piece but the first has lost its leading space, so that
    ``" ".join(spaced_pieces(text)) == text``.
    """
    if _SPACE_IN_RUN.search(text):
        first, *rest = _CUT.split(text)
        return [first, *(piece[1:] for piece in rest)]
    return text.split(" ")


def blocks(text: str, size: int = 1 << 20) -> Iterator[str]:
    """Cut a long text into blocks of about ``size`` characters.

    Each cut lies before a space that follows a non-space, where no token can
    span.  The blocks join to the text; a text without such a place stays whole.
    """
    start = 0
    while len(text) - start > size:
        cut = text.find(" ", start + size)
        while cut > 0 and text[cut - 1].isspace():
            cut = text.find(" ", cut + 1)
        if cut < 0:
            break
        yield text[start:cut]
        start = cut
    yield text[start:] if start else text


class WordMemory:
    """Maps words to results of ``compute``, called with lists of new words.

    Holds about ``limit`` words in two halves.  When the newer half is full the
    older one is forgotten; words found there in the meantime have moved over.
    So memory stays bounded, common words stay known and results never change.
    """

    def __init__(self, compute: Callable[[list[str]], Iterable], limit: int = 600_000):
        self._compute = compute
        self._half = limit // 2
        self._known: dict[str, object] = {}
        self._older: dict[str, object] = {}

    def __call__(self, words: list[str]) -> list:
        known = self._known
        try:
            return [known[word] for word in words]
        except KeyError:
            pass
        if len(known) >= self._half:
            self._older, self._known = known, {}
            known = self._known
        older, new = self._older, []
        for word in set(words):
            if word not in known:
                if word in older:
                    known[word] = older[word]
                else:
                    new.append(word)
        known.update(zip(new, self._compute(new), strict=True))
        return [known[word] for word in words]


def _byte_of_mark() -> dict[str, int]:
    """The byte behind each character in which byte-level vocabularies are written.

    Printable Latin-1 characters stand for themselves; the other bytes take the
    characters from code point 256 on, in order.
    """
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [byte for byte in range(256) if byte not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class WordTokenizer:
    """Token ids of single words by a byte-level BPE file of ``tokenizers``.

    ``prefix`` goes before each word: a space where the tokenizer keeps white
    space, nothing where it drops it and marks the ends of words instead.

    Plain words, which the library would lower (if it does) and merge as one
    piece, are merged together in one call of ``tiktoken`` with the same table.
    In a trained table each token arises from one pair only, so merging by the
    rank of the joined token gives the library's ids.  Everything else takes
    the library's own path.  Ids come packed, four bytes each in native order:
    bytes are small, join fast and cost Python's garbage collector nothing.
    """

    def __init__(self, path: str, prefix: str):
        import tiktoken
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_file(path)
        self.prefix = prefix
        spec = json.loads(self.library.to_str())
        self._lower = spec["normalizer"] is not None
        suffix = spec["model"]["end_of_word_suffix"] or ""
        byte_of, special = _byte_of_mark(), {t["content"] for t in spec["added_tokens"]}
        # The end of a word is byte 0 to tiktoken: plain words do not hold it.
        self._end = "\0" if suffix else ""
        ranks = {}
        for token, rank in spec["model"]["vocab"].items():
            if token not in special:
                ends = bool(suffix) and token.endswith(suffix)
                body = token[: -len(suffix)] if ends else token
                ranks[bytes(byte_of[c] for c in body) + b"\0" * ends] = rank
        pattern = r"[^\x00]+\x00" if suffix else r" [^ ]+"
        self._merge = tiktoken.Encoding("words", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
        # Tokens that end (or, with spaces kept, begin) a word.
        self._edge = np.zeros(max(ranks.values()) + 1, bool)
        edge = [r for t, r in ranks.items() if (t.endswith(b"\0") if suffix else t.startswith(b" "))]
        self._edge[edge] = True
        self._marks = {mark: self.full([mark])[0] if mark else b"" for mark in ("", ",", ".")}

    def full(self, texts: list[str]) -> list[bytes]:
        """Packed ids of whole texts, by the library's own path."""
        found = self.library.encode_batch_fast(texts, add_special_tokens=False)
        return [array("I", encoding.ids).tobytes() for encoding in found]

    def _plain(self, words: list[str]) -> list[bytes]:
        text = "".join([self.prefix + word + self._end for word in words])
        ids = np.array(self._merge.encode_ordinary(text.lower() if self._lower else text), np.uint32)
        edges = np.flatnonzero(self._edge[ids]) * 4
        packed = ids.tobytes()
        cuts = [0, *(edges + 4).tolist()] if self._end else [*edges.tolist(), len(packed)]
        return [packed[a:b] for a, b in pairwise(cuts)]

    def __call__(self, words: list[str]) -> list[bytes]:
        matches = [_PLAIN_WORD.fullmatch(word) for word in words]
        plain = iter(self._plain([m[1] for m in matches if m]))
        other = iter(self.full([self.prefix + w for w, m in zip(words, matches, strict=True) if not m]))
        marks = self._marks
        return [next(plain) + marks[m[2]] if m else next(other) for m in matches]


@lru_cache(maxsize=4)
def word_tokenizer(path: str, prefix: str) -> WordTokenizer:
    """The tokenizer of ``path``, loaded once per Python worker."""
    return WordTokenizer(path, prefix)
