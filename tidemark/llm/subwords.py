"""Fast exact encoding of whole texts with a published tokenizer file.

Texts repeat most of their words, so a text is cut into units that the
tokenizer treats independently of their neighbours, each distinct unit is
encoded once, and the ids of a text are joined from the cached units.
"""

from __future__ import annotations

import os
import re
import string
import sys
from array import array
from collections.abc import Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Beyond this many distinct units a worker starts its cache afresh, which bounds its memory.
CACHE_UNITS = 1_000_000
# Longer units are rare and seldom repeat; they are encoded each time.
LONGEST_CACHED = 48

# A plain word of Latin letters. Every such word is one piece to the tokenizers used here.
_PLAIN_WORD = re.compile(r" ?[A-Za-zÀ-ÖØ-öø-įı-ɏ]+")

# Texts are cut into units together, up to about this many bytes, so that each distinct unit is looked up once for many texts.
PART_BYTES = 1 << 22

_SPACES = b"\t\n\v\f\r "
_ONE_SPACE = bytes(32 if byte in _SPACES else byte for byte in range(256))

# Kinds of bytes, by which joined texts are cut without looking at whole characters. White space beyond ASCII begins
# with one of four bytes, which also begin other characters; next to these, a text is cut only where it is right for both.
_LETTER, _SYMBOL, _OTHER, _UNSURE, _INNER, _SPACE, _BREAK = range(7)


def _kind(byte: int) -> int:
    if byte in _SPACES:
        return _SPACE if byte == 32 else _BREAK
    if byte >= 0x80:
        return _INNER if byte < 0xC0 else _UNSURE if byte in (0xC2, 0xE1, 0xE2, 0xE3) else _OTHER
    if chr(byte).isalpha():
        return _LETTER
    return _SYMBOL if chr(byte) in string.punctuation and byte != ord("'") else _OTHER


def _starts(first: int, second: int) -> int:
    """For two neighbouring bytes: 1 if a unit starts at the second, 2 if at the first, 3 if at both."""
    solid, space = (_LETTER, _SYMBOL, _OTHER), (_SPACE, _BREAK)
    at_second = {first, second} == {_LETTER, _SYMBOL} or (first in solid and second in space) or (first == _BREAK and second in solid)
    return at_second + 2 * (first in space and second in solid)


_KINDS = bytes(map(_kind, range(256)))
_STARTS = bytes(_starts(pair >> 3, pair & 7) for pair in range(256))


def pack_ids(ids: list[int]) -> bytes:
    """Ids as little-endian unsigned 32-bit integers."""
    packed = array("I", ids)
    if sys.byteorder == "big":
        packed.byteswap()
    return packed.tobytes()


def byte_alphabet() -> dict[int, str]:
    """The printable character by which byte-level vocabularies write each byte."""
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = iter(range(0x100, 0x200))
    return {byte: chr(byte if byte in shown else next(hidden)) for byte in range(256)}


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """The file of a tokenizer in ``folder``, or else in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class SubwordEncoder:
    """Encodes texts to ids, kept as little-endian unsigned 32-bit integers.

    ``keeps_space`` is true for byte-level vocabularies, in which a space
    belongs to the word after it, and false for those that drop white space.
    The cache of distinct units starts afresh beyond ``most_cached``: fewer take less memory and more time.
    """

    def __init__(self, path: str, keeps_space: bool, most_cached: int = CACHE_UNITS):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model = self.tokenizer.model
        self.alphabet = byte_alphabet()
        self.keeps_space = keeps_space
        self.most_cached = most_cached
        special = [re.escape(token.content.encode()) for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile(b"|".join(special)) if special else None
        self.known: dict[str, bytes] = {}

    def units(self, texts: bytes, firsts: np.ndarray) -> np.ndarray:
        """Where units start in joined texts, which themselves start at ``firsts``.

        White space goes with the word after it, as far as the tokenizer joins them. Letters and symbols are parted,
        but not at apostrophes, nor inside special tokens.
        """
        kinds = np.frombuffer(texts.translate(_KINDS), np.uint8)
        found = np.frombuffer((kinds[:-1] << 3 | kinds[1:]).tobytes().translate(_STARTS), np.uint8)
        special = [token.span() for token in self.special.finditer(texts)] if self.special else []
        starts = np.zeros(len(texts) + 1, bool)
        starts[:-2] = found & 2
        # White space before a special token or the end of a text has no word after it to go with.
        closed = np.append(firsts, [start for start, _ in special]).astype(np.int64)
        starts[closed[closed > 0] - 1] = False
        starts[1:-1] |= (found & 1).view(bool)
        for start, end in special:
            starts[start + 1 : end] = False
        starts[firsts] = True
        return np.flatnonzero(starts[:-1])

    def _word_ids(self, word: str) -> bytes:
        """The ids of one plain word, straight from the model."""
        if not self.keeps_space:
            word = word.lstrip(" ").lower()
        shown = word.encode().decode("latin-1").translate(self.alphabet)
        return pack_ids([token.id for token in self.model.tokenize(shown)])

    def _learn(self, units: list[str]) -> dict[str, bytes]:
        """The ids of new units, which are kept unless they are long."""
        new = {unit: self._word_ids(unit) for unit in units if _PLAIN_WORD.fullmatch(unit)}
        others = [unit for unit in units if unit not in new]
        for at in range(0, len(others), 4096):
            some = others[at : at + 4096]
            for unit, found in zip(some, self.tokenizer.encode_batch_fast(some, add_special_tokens=False)):
                new[unit] = pack_ids(found.ids)
        self.known.update((unit, ids) for unit, ids in new.items() if len(unit) <= LONGEST_CACHED)
        return new

    def _encode_part(self, texts: bytes, firsts: np.ndarray) -> list[bytes]:
        """The ids of joined texts, each from one of ``firsts`` to the next."""
        if not self.keeps_space:
            texts = texts.translate(_ONE_SPACE)
        starts = self.units(texts, firsts)
        ends = pa.py_buffer(np.append(starts, len(texts)).astype(np.int32))
        units = pa.StringArray.from_buffers(len(starts), ends, pa.py_buffer(texts)).dictionary_encode()
        distinct = units.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self.known) > self.most_cached:
            self.known = {}
        ids = list(map(self.known.get, distinct))
        if None in ids:
            new = self._learn([unit for unit, found in zip(distinct, ids) if found is None])
            ids = [new[unit] if found is None else found for unit, found in zip(distinct, ids)]
        joined = pa.array(ids, pa.large_binary()).take(units.indices)
        _, places, packed = joined.buffers()
        edges = np.frombuffer(places, np.int64)[np.searchsorted(starts, firsts)].tolist()
        return [packed[a:b].to_pybytes() for a, b in zip(edges, edges[1:])]

    def encode(self, texts: Sequence[str | None] | pa.StringArray) -> list[bytes]:
        """The ids of each text (null: none), equal to encoding it whole without special tokens added."""
        column = texts if isinstance(texts, pa.Array) else pa.array(texts, pa.string())
        column = pc.fill_null(column.cast(pa.string()), "")
        _, places, data = column.buffers()
        if not len(column):
            return []
        firsts = np.frombuffer(places, np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
        encoded: list[bytes] = []
        while len(encoded) < len(column):
            at = len(encoded)
            to = max(at + 1, int(np.searchsorted(firsts, firsts[at] + PART_BYTES, "right")) - 1)
            first, last = int(firsts[at]), int(firsts[to])
            if first == last:
                encoded += [b""] * (to - at)
            else:
                encoded += self._encode_part(data[first:last].to_pybytes(), firsts[at : to + 1] - first)
        return encoded


@lru_cache(maxsize=4)
def subword_encoder(path: str, keeps_space: bool, most_cached: int = CACHE_UNITS) -> SubwordEncoder:
    """One encoder for each worker process, so its cache serves all tasks that run there."""
    return SubwordEncoder(path, keeps_space, most_cached)
