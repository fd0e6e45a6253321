"""Byte-pair encoding and decoding with a priority queue of merges.

The merge loop keeps the symbols of a word in a doubly linked list and the
possible merges in a heap ordered by rank, then by place. A merge changes only
its neighbours, so the heap may hold entries whose symbols are gone; these are
skipped when they come up. A word of n symbols takes O(n log n), whatever its length.
"""

from __future__ import annotations

import heapq
import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.subwords import CACHE_UNITS, LONGEST_CACHED, byte_alphabet, pack_ids

# Latin letters that lower-case to a single letter and need no composition.
_LATIN_WORD = re.compile(r"[A-Za-zÀ-ÖØ-öø-įı-ɏ]+")


class MergeCodec:
    """A byte-pair vocabulary read from a tokenizer file: text to ids, and ids to text.

    The file's own normaliser and splitter prepare the text; the merges are
    applied here. Special tokens that stand in a text get their own ids.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as file:
            model = json.load(file)["model"]
        tokenizer = Tokenizer.from_file(path)
        self.normalizer, self.splitter = tokenizer.normalizer, tokenizer.pre_tokenizer
        self.vocabulary: dict[str, int] = model["vocab"]
        self.word_end: str = model.get("end_of_word_suffix") or ""
        self.merges: dict[tuple[int, int], tuple[int, int]] = {}
        for rank, pair in enumerate(model["merges"]):
            left, right = pair if isinstance(pair, list) else pair.split(" ")
            self.merges[self.vocabulary[left], self.vocabulary[right]] = rank, self.vocabulary[left + right]
        special = {token.content: number for number, token in tokenizer.get_added_tokens_decoder().items()}
        self.special = special
        longest_first = sorted(special, key=len, reverse=True)
        self.special_pattern = re.compile("(" + "|".join(map(re.escape, longest_first)) + ")") if special else None
        self.strings = {number: token for token, number in {**self.vocabulary, **special}.items()}
        self.alphabet = byte_alphabet()
        self.shown = pa.array([self.strings.get(number, "") for number in range(max(self.strings) + 1)], pa.string())
        self.known: dict[str, bytes] = {"": b""}

    def merge(self, word: str) -> list[int]:
        """The ids of one word, written in the vocabulary's alphabet."""
        if not word:
            return []
        symbols = [self.vocabulary.get(character) for character in word[:-1]]
        symbols.append(self.vocabulary.get(word[-1] + self.word_end))
        symbols = [symbol for symbol in symbols if symbol is not None]
        last = len(symbols) - 1
        before, after = list(range(-1, last)), list(range(1, last + 2))
        merges = self.merges
        queue = []
        for place in range(last):
            found = merges.get((symbols[place], symbols[place + 1]))
            if found is not None:
                queue.append((found[0], place, symbols[place], symbols[place + 1], found[1]))
        heapq.heapify(queue)
        while queue:
            _, place, left, right, merged = heapq.heappop(queue)
            other = after[place]
            if symbols[place] != left or other > last or symbols[other] != right:
                continue
            symbols[place], symbols[other] = merged, None
            after[place] = following = after[other]
            if following <= last:
                before[following] = place
                found = merges.get((merged, symbols[following]))
                if found is not None:
                    heapq.heappush(queue, (found[0], place, merged, symbols[following], found[1]))
            previous = before[place]
            if previous >= 0:
                found = merges.get((symbols[previous], merged))
                if found is not None:
                    heapq.heappush(queue, (found[0], previous, symbols[previous], merged, found[1]))
        return [symbol for symbol in symbols if symbol is not None]

    def encode_unit(self, unit: str) -> list[int]:
        """The ids of a stretch of text that may hold several words and special tokens."""
        if _LATIN_WORD.fullmatch(unit):
            return self.merge(unit.lower().encode().decode("latin-1").translate(self.alphabet))
        ids: list[int] = []
        for part in self.special_pattern.split(unit) if self.special_pattern else [unit]:
            if part in self.special:
                ids.append(self.special[part])
            elif part:
                normal = self.normalizer.normalize_str(part) if self.normalizer else part
                for word, _ in self.splitter.pre_tokenize_str(normal):
                    ids.extend(self.merge(word))
        return ids

    def encode(self, texts: list[str | None]) -> pa.ListArray:
        """The ids of whole texts; null counts as empty. Words are merged once and their ids kept."""
        if len(self.known) > CACHE_UNITS:
            self.known = {"": b""}
        known, ids, ends = self.known, [], [0]
        for text in texts:
            units = (text or "").replace("\n", " ").split(" ")
            found = list(map(known.get, units))
            if None in found:
                for place, unit in enumerate(units):
                    if found[place] is None:
                        found[place] = known.get(unit) or pack_ids(self.encode_unit(unit))
                        if len(unit) <= LONGEST_CACHED:
                            known[unit] = found[place]
            ids.append(b"".join(found))
            ends.append(ends[-1] + len(ids[-1]) // 4)
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(ids), "<i4")))

    def decode(self, ids: pa.ListArray, separator: str = " ") -> pa.StringArray:
        """The vocabulary strings of each list of ids, joined."""
        return pc.binary_join(pa.ListArray.from_arrays(ids.offsets, self.shown.take(ids.values)), separator)


@lru_cache(maxsize=2)
def merge_codec(path: str) -> MergeCodec:
    """One codec for each worker process, so its cache of words serves all tasks that run there."""
    return MergeCodec(path)


def encode_and_decode(documents: DataFrame, path: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Ids of every whole text, and the text that these ids stand for.

    ``path`` names a tokenizer file whose normaliser drops white space. Returns
    ``key``, ``ids`` (array of int) and ``decoded``, one row for each row of
    ``documents``. A null or empty text has no ids and decodes to the empty
    text. Repeated rows are encoded each; other columns are not read.
    """
    kind = documents.schema[key].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = merge_codec(path)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                ids = codec.encode(part.column(1).to_pylist())
                yield pa.RecordBatch.from_arrays([part.column(0), ids, codec.decode(ids)], [key, "ids", "decoded"])

    wanted = documents.select(F.col(key), F.col(text).cast("string"))
    return wanted.mapInArrow(encode, f"`{key}` {kind}, ids array<int>, decoded string")
