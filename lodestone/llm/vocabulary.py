"""Token ids of words, worked out once for equal ones.

The tokenizers library spends most of its time outside the merges. Text is
therefore cut where a tokenizer always cuts as well, and what the library
gives for a frequent piece is looked up instead of being worked out again.
"""

from __future__ import annotations

import struct
from collections.abc import Callable
from functools import lru_cache

import pyarrow as pa
import pyarrow.compute as pc

#: Letters up to here have one composed form and no marks of their own.
LATIN_END = "ɐ"
#: Latin letters that have one lower-case letter each (İ has not), then ASCII symbols: tokenizers cut between the two.
LETTERS_THEN_SYMBOLS = r"^(?P<letters>[A-Za-zÀ-ÖØ-öø-įı-ɏ]+)(?P<symbols>[!-/:-@\[-`{-~]*)$"
LIMIT = 400_000
#: Longer pieces are worked out each time: they rarely come back, and would fill the memory.
LONGEST = 64


def _byte_characters() -> dict[int, str]:
    """The character that stands for each byte in byte-level vocabularies."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


BYTE_CHARACTERS = _byte_characters()


def is_simple_word(word: str) -> bool:
    """Whether ``word`` is one run of Latin letters, which tokenizers normalise and split in no other way."""
    return word.isalpha() and max(word) < LATIN_END


@lru_cache(maxsize=4)
def load(path: str):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)


class Memory(dict):
    """A dictionary that fills itself, bounded in its number of keys and in their length.

    When full, it starts afresh and takes what is still asked for from the
    generation before, so frequent keys are worked out once.
    """

    def __init__(self, find):
        super().__init__()
        self.find, self.before = find, {}

    def __missing__(self, key):
        if len(key) > LONGEST:
            return self.find(key)
        value = self.before.get(key)
        if value is None:
            value = self.find(key)
        if len(self) >= LIMIT // 2:
            self.before = dict(self)
            self.clear()
        self[key] = value
        return value


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


@lru_cache(maxsize=4)
def _remembered_ids(path: str) -> Memory:
    tokenizer = load(path)
    return Memory(lambda word: _packed(tokenizer.encode(word, add_special_tokens=False).ids))


def _for_distinct(find: Callable[[str], bytes], words: pa.Array) -> pa.Array:
    """What ``find`` gives for each word, called once for equal ones; null stays null."""
    coded = words.dictionary_encode()
    # By way of numpy, strings become Python's several times faster.
    distinct = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
    return pa.array(list(map(find, distinct)), pa.binary()).take(coded.indices)


def word_ids(path: str, words: pa.Array) -> pa.Array:
    """Ids (little-endian unsigned 32-bit, one binary value a word) of words without spaces and line feeds.

    For tokenizers that lower-case, drop white space, part letters from symbols
    and mark word ends. Merging Latin letters costs little more than a look into
    a large memory, so only what takes the whole library is remembered.
    """
    tokenize = load(path).model.tokenize

    def merged(letters: str) -> bytes:
        if not letters.isascii():
            letters = letters.encode().decode("latin-1").translate(BYTE_CHARACTERS)
        return _packed([t.id for t in tokenize(letters)])

    parts = pc.extract_regex(words, LETTERS_THEN_SYMBOLS)
    letters, symbols = pc.struct_field(parts, "letters"), pc.struct_field(parts, "symbols")
    first = _for_distinct(merged, pc.utf8_lower(letters))
    # Words of another form have no first part.
    rest = _for_distinct(_remembered_ids(path).__getitem__, pc.coalesce(symbols, words))
    return pc.binary_join_element_wise(pc.fill_null(first, b""), rest, b"")
