"""Encoding with a SentencePiece merge vocabulary by a table of prefixes, and decoding.

Merging is greedy: the best-scored pair of neighbours in the vocabulary is
joined until none is left. Two facts make its result readable from a table:

* pieces stand side by side in a result exactly if merging the text of the two
  alone gives the same two pieces, so neighbours can be tested in pairs;
* every prefix of a text has one result, so it ends in one piece.

The table holds that last piece for every prefix. An automaton lists the pieces
that end at a place; the one that fits the last piece of the prefix before it is
entered. The ids are then read from the end of the table backwards. A text of n
characters takes O(n) pair tests, and each distinct pair is merged only once.
"""

from __future__ import annotations

import codecs
import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.subwords import pack_ids

SPACE = "▁"
# A worker forgets the words and pairs that it knows beyond this many, which bounds its memory.
KNOWN_WORDS = 500_000
KNOWN_PAIRS = 1_000_000
LONGEST_KNOWN = 48
# Texts are encoded in parts of about so many characters, which bounds the arrays of a part.
PART_CHARACTERS = 4_000_000

# Spaces belong to the word after them; no piece crosses from a word into the next space.
_WORDS = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")

# The library shows every byte that is not valid UTF-8 as one replacement mark.
codecs.register_error("mark-each-byte", lambda error: ("�" * (error.end - error.start), error.end))


class PieceCodec:
    """A merge vocabulary read from a model file: text to ids with begin and end ids, and ids to text.

    The model must leave texts as they are (no normalisation) and fall back to
    bytes for characters that it does not know.
    """

    def __init__(self, path: str):
        from sentencepiece import sentencepiece_model_pb2

        model = sentencepiece_model_pb2.ModelProto()
        with open(path, "rb") as file:
            model.ParseFromString(file.read())
        rules, kinds = model.normalizer_spec, model.SentencePiece
        if rules.precompiled_charsmap or rules.remove_extra_whitespaces or not model.trainer_spec.byte_fallback:
            raise ValueError("only models that keep texts as they are and fall back to bytes can be used")
        self.begin, self.end = model.trainer_spec.bos_id, model.trainer_spec.eos_id
        self.numbers: dict[str, int] = {}
        self.scores: list[float] = [piece.score for piece in model.pieces]
        self.texts: list[str] = [piece.piece for piece in model.pieces]
        self.bytes: dict[int, int] = {}
        shown: list[bytes] = []
        for number, piece in enumerate(model.pieces):
            if piece.type == kinds.NORMAL:
                if SPACE in piece.piece.lstrip(SPACE):
                    raise ValueError("pieces with a space after other characters are not supported")
                self.numbers[piece.piece] = number
                shown.append(piece.piece.replace(SPACE, " ").encode())
            elif piece.type == kinds.BYTE:
                value = int(piece.piece[1:-1], 16)
                self.bytes[value] = number
                shown.append(bytes([value]))
            elif piece.type == kinds.UNKNOWN:
                shown.append(model.trainer_spec.unk_surface.encode())
            else:
                shown.append(b"")
        self.shown = pa.array(shown, pa.binary())
        self.starts_with_space = np.array([text.startswith(SPACE) for text in self.texts])
        self.is_silent = np.array([piece.type == kinds.CONTROL for piece in model.pieces])
        self.endings = ahocorasick.Automaton()
        for text, number in self.numbers.items():
            self.endings.add_word(text, number)
        self.endings.make_automaton()
        self.fits: dict[tuple[int, int], bool] = {}
        self.known: dict[str, bytes] = {}

    def merge(self, text: str) -> list[str]:
        """Greedy merging itself, for the short texts of one or two pieces."""
        parts, numbers, scores = list(text), self.numbers, self.scores
        while True:
            best, place = None, -1
            for at in range(len(parts) - 1):
                number = numbers.get(parts[at] + parts[at + 1])
                if number is not None and (best is None or scores[number] > best):
                    best, place = scores[number], at
            if best is None:
                return parts
            parts[place : place + 2] = [parts[place] + parts[place + 1]]

    def fit(self, left: int, right: int) -> bool:
        """Whether the two pieces can stand side by side; ``left`` is -1 at the start of a word."""
        found = self.fits.get((left, right))
        if found is None:
            pair = [self.texts[number] for number in (left, right) if number >= 0]
            found = self.fits[left, right] = self.merge("".join(pair)) == pair
        return found

    def encode_word(self, word: str) -> list[int]:
        """The ids of a stretch of text without a piece across its borders."""
        # The last piece of every prefix; -1 stands before the word and after a character that has no piece.
        last, length = [-1] * (len(word) + 1), [1] * (len(word) + 1)
        texts, reached = self.texts, 0
        for end, number in self.endings.iter(word):
            if end < reached:
                continue
            size = len(texts[number])
            if self.fit(last[end + 1 - size], number):
                last[end + 1], length[end + 1], reached = number, size, end + 1
        ids: list[int] = []
        place = len(word)
        while place:
            if last[place] >= 0:
                ids.append(last[place])
            else:
                ids.extend(self.bytes[byte] for byte in reversed(word[place - 1].encode()))
            place -= length[place]
        return ids[::-1]

    def encode(self, texts: list[str | None]) -> pa.ListArray:
        """The ids of whole texts between a begin and an end id; a null text counts as empty."""
        if len(self.known) > KNOWN_WORDS:
            self.known = {}
        if len(self.fits) > KNOWN_PAIRS:
            self.fits = {}
        known, encoded, ends = self.known, [], [0]
        first, final = pack_ids([self.begin]), pack_ids([self.end])
        for text in texts:
            words = _WORDS.findall(SPACE + text.replace(" ", SPACE)) if text else []
            found = list(map(known.get, words))
            if None in found:
                for place, word in enumerate(words):
                    if found[place] is None:
                        found[place] = known.get(word) or pack_ids(self.encode_word(word))
                        if len(word) <= LONGEST_KNOWN:
                            known[word] = found[place]
            encoded.append(b"".join([first, *found, final]))
            ends.append(ends[-1] + len(encoded[-1]) // 4)
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(encoded), "<i4")))

    def decode(self, ids: pa.ListArray) -> pa.StringArray:
        """The text of each list of ids: the pieces joined, without the space that encoding puts before a text."""
        joined = pc.binary_join(pa.ListArray.from_arrays(ids.offsets, self.shown.take(ids.values)), b"").to_pylist()
        values, ends = ids.values.to_numpy(), ids.offsets.to_numpy()
        silent = self.is_silent[values]
        texts = []
        for place, text in enumerate(joined):
            start, end = ends[place], ends[place + 1]
            while start < end and silent[start]:
                start += 1
            while start < end and silent[end - 1]:
                end -= 1
            if silent[start:end].any():
                # Bytes on both sides of a control id never form one character.
                parts = np.split(values[start:end], np.flatnonzero(silent[start:end]))
                text = "".join(b"".join(self.shown.take(pa.array(part)).to_pylist()).decode("utf-8", "mark-each-byte") for part in parts)
            else:
                text = text.decode("utf-8", "mark-each-byte")
            texts.append(text[1:] if start < end and self.starts_with_space[values[start]] else text)
        return pa.array(texts, pa.string())


@lru_cache(maxsize=2)
def piece_codec(path: str) -> PieceCodec:
    """One codec for each worker process, so that what it knows serves all tasks that run there."""
    return PieceCodec(path)


def _parts(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Stretches of rows with a bounded number of characters, or of one long text."""
    lengths = pc.fill_null(pc.utf8_length(texts), 0).to_pylist()
    start, characters = 0, 0
    for place, length in enumerate(lengths):
        if place > start and characters + length > PART_CHARACTERS:
            yield start, place
            start, characters = place, 0
        characters += length
    if start < len(lengths):
        yield start, len(lengths)


def encode_and_decode(documents: DataFrame, path: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Ids of every whole text, with begin and end ids, and the text that these ids stand for.

    ``path`` names a SentencePiece model file that every worker can read. Returns
    ``key``, ``ids`` (little-endian unsigned 32-bit integers) and ``decoded``, one row for each row of
    ``documents``, repeated rows included. A null or empty text has only the
    begin and end ids and decodes to the empty text; white space is kept.
    Other columns are not read, whatever they are called.
    """
    kind = documents.schema[key].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = piece_codec(path)
        for batch in batches:
            for start, end in _parts(batch.column(1)):
                part = batch.slice(start, end - start)
                ids = codec.encode(part.column(1).to_pylist())
                ends = pa.array(ids.offsets.to_numpy() * 4, pa.int32())
                packed = pa.Array.from_buffers(pa.binary(), len(ids), [None, ends.buffers()[1], ids.values.buffers()[1]])
                yield pa.RecordBatch.from_arrays([part.column(0), packed, codec.decode(ids)], [key, "ids", "decoded"])

    wanted = documents.select(F.col(key), F.col(text).cast("string"))
    return wanted.mapInArrow(encode, f"`{key}` {kind}, ids binary, decoded string")
