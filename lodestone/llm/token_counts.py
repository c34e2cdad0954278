"""Count the tokens of whole texts, however long.

Texts up to a chunk are counted in one go. A longer one is encoded in
overlapping chunks. Each chunk gives the offsets at which its pieces end, and
two chunks are spliced at an offset that ends a piece in both, away from the
outer ends of the overlap. If they share none, the overlap is widened and
encoded again, up to the rest of the text.

Why such an offset is stable: a piece ends where a character other than white
space is followed by white space. The split pattern of byte-level vocabularies
never matches across that place and never looks back behind it, so a tokenizer
ends a token there whatever surrounds the chunk.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from lodestone.llm.vocabulary import BYTE_CHARACTERS, Memory, is_simple_word, load

CHUNK, OVERLAP = 1 << 15, 1 << 9
# Python counts the separators 1C to 1F as white space, tokenizers do not.
_PIECE = re.compile(r"[^\S\x1c-\x1f]*[\S\x1c-\x1f]+|[^\S\x1c-\x1f]+")


class TokenCounter:
    """Counts for one byte-level tokenizers file."""

    def __init__(self, path: str, chunk: int = CHUNK, overlap: int = OVERLAP):
        self.tokenizer, self.chunk, self.overlap = load(path), chunk, overlap
        self.pieces = Memory(lambda piece: len(self.tokenizer.encode(piece, add_special_tokens=False).ids))
        self.spaced = Memory(self._after_space)

    def _after_space(self, word: str) -> int:
        """Tokens of a word with the space before it. KeyError: it cannot be cut off after its end."""
        if not word or _PIECE.fullmatch(" " + word) is None or (word[-1].isspace() and word[-1] not in "\x1c\x1d\x1e\x1f"):
            raise KeyError(word)
        if word[0] == "\n":
            return self.pieces[word]
        if len(word) > 1 and word[-1] in ".," and is_simple_word(word[:-1]):
            return self.spaced[word[:-1]] + self.pieces[word[-1]]
        if is_simple_word(word):
            letters = (" " + word).encode().decode("latin-1").translate(BYTE_CHARACTERS)
            return len(self.tokenizer.model.tokenize(letters))
        return self.pieces[" " + word]

    def count(self, text: str) -> int:
        """Tokens of ``text``."""
        if not text:
            return 0
        if len(text) > self.chunk:
            return self._count_long(text)
        first, *words = text.replace("\n", " \n").split(" ")
        try:
            if first and not first[-1].isspace():
                return self.pieces[first] + sum(map(self.spaced.__getitem__, words))
        except KeyError:
            pass  # white space in a row: cut by the pattern instead
        return sum(map(self.pieces.__getitem__, _PIECE.findall(text)))

    def encode(self, text: str, start: int, end: int) -> tuple[np.ndarray, np.ndarray]:
        """Offsets in ``text`` at which the pieces of ``text[start:end]`` end, and the tokens up to each."""
        pieces = _PIECE.findall(text[start:end])
        ends = start + np.cumsum(np.fromiter(map(len, pieces), np.int64, len(pieces)))
        return ends, np.cumsum(np.fromiter(map(self.pieces.__getitem__, pieces), np.int64, len(pieces)))

    def _count_long(self, text: str) -> int:
        total, start = 0, 0
        while True:
            end, overlap = min(start + self.chunk, len(text)), self.overlap
            ends, tokens = self.encode(text, start, end)
            while end < len(text):
                # The first and last piece of a chunk may be cut short by its ends.
                right, _ = self.encode(text, max(start, end - overlap), min(end + overlap, len(text)))
                common = np.intersect1d(ends[:-1], right[1:-1] if end - overlap > start else right[:-1], assume_unique=True)
                if len(common):
                    break
                end, overlap = min(end + overlap, len(text)), 2 * overlap
                ends, tokens = self.encode(text, start, end)
            else:
                return total + int(tokens[-1])
            start = int(common[-1])
            total += int(tokens[np.searchsorted(ends, start)])


@lru_cache(maxsize=4)
def counter(path: str) -> TokenCounter:
    return TokenCounter(path)


def token_count(text: Column, tokenizer: str) -> Column:
    """Tokens (long) of ``text`` as the byte-level tokenizers file at ``tokenizer`` gives them.

    No begin, end or added tokens, no truncation. Special strings inside a text
    count as the library treats them by default. Null counts as empty, which has
    no tokens. The file must exist on every node.
    """

    @F.pandas_udf("long")
    def count(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        found = counter(tokenizer)
        for part in texts:
            yield pd.Series([found.count(text) for text in part], dtype="int64")

    return count(F.coalesce(text, F.lit("")))
