"""Packing documents into training sequences of a fixed length, best fit first.

Pieces are taken from longest to shortest. Each goes into the open sequence whose
free room is the least that still holds it; a segment tree over the possible
amounts of room finds that sequence in logarithmic time.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm.subwords import CACHE_UNITS, pack_ids, subword_encoder

# Pieces that are packed together in one task. A share leaves its last few sequences part empty, so larger shares
# pack tighter; this size loses less than one sequence in a thousand.
SHARE_PIECES = 25_000


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Sequence number and offset of each piece, and the number of sequences. Lengths are from 0 to ``capacity``."""
    leaves = 1 << capacity.bit_length()
    filled = [0] * (2 * leaves)  # how many open sequences lie below each node; leaf r: those with room r
    open_at: list[list[int]] = [[] for _ in range(capacity + 1)]

    def change(room: int, by: int) -> None:
        node = leaves + room
        while node:
            filled[node] += by
            node >>= 1

    def tightest(least: int) -> int:
        """The smallest room of an open sequence that is at least ``least``, or -1."""
        node = leaves + least
        if filled[node]:
            return least
        while node > 1 and (node & 1 or not filled[node + 1]):
            node >>= 1
        if node <= 1:
            return -1
        node += 1
        while node < leaves:
            node = 2 * node if filled[2 * node] else 2 * node + 1
        return node - leaves

    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    used = 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        room = tightest(length)
        if room < 0:
            place, room, used = used, capacity, used + 1
        else:
            place = open_at[room].pop()
            change(room, -1)
        sequence[i], offset[i] = place, capacity - room
        open_at[room - length].append(place)
        change(room - length, 1)
    return sequence, offset, used


def cut_pieces(
    documents: DataFrame, tokenizer: str, end_id: int, capacity: int = 2048, key: str = "doc_id", text: str = "text",
    most_cached: int = CACHE_UNITS,
) -> DataFrame:
    """Every whole text as ids with ``end_id`` after them, cut only where it exceeds ``capacity``.

    Returns ``key``, ``piece`` (from 0), ``start`` (the document's ids before it), ``length`` and ``ids`` (binary,
    little-endian unsigned 32-bit). A null or empty text gives one piece with the end id. Other columns are not read.
    Each worker keeps the ids of at most about ``most_cached`` distinct words.
    """
    end, kind = pack_ids([end_id]), documents.schema[key].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = subword_encoder(tokenizer, False, most_cached)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                rows, pieces, ids = [], [], []
                for row, found in enumerate(encoder.encode(part.column(1))):
                    found += end
                    for piece, first in enumerate(range(0, len(found), 4 * capacity)):
                        rows.append(row)
                        pieces.append(piece)
                        ids.append(found[first : first + 4 * capacity])
                columns = [
                    part.column(0).take(pa.array(rows, pa.int32())),
                    pa.array(pieces, pa.int32()),
                    pa.array([piece * capacity for piece in pieces], pa.int64()),
                    pa.array([len(x) // 4 for x in ids], pa.int64()),
                    pa.array(ids, pa.binary()),
                ]
                yield pa.RecordBatch.from_arrays(columns, [key, "piece", "start", "length", "ids"])

    wanted = documents.select(F.col(key), F.col(text).cast("string"))
    return wanted.mapInArrow(cut, f"`{key}` {kind}, piece int, start bigint, length bigint, ids binary")


def pack(pieces: DataFrame, expected: int, capacity: int = 2048, length: str = "length") -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of at most ``capacity`` tokens, in as few sequences as it can.

    Pieces are dealt at random into shares that are packed apart from each other. ``expected`` is about how many
    pieces there are; it sets the number of shares. All columns are kept; columns named ``sequence_id`` or
    ``offset`` are replaced.
    """
    pieces = pieces.drop("sequence_id", "offset")
    shares = max(1, math.ceil(expected / SHARE_PIECES))
    names = pieces.columns
    schema = T.StructType([*pieces.schema, T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])

    def fill(share: tuple, table: pa.Table) -> pa.Table:
        lengths = table.column(length).to_numpy().astype(np.int64)
        sequence, offset, _ = best_fit(lengths, capacity)
        table = table.select(names).append_column("sequence_id", pa.array(sequence * shares + share[0].as_py()))
        return table.append_column("offset", pa.array(offset))

    share = F.pmod(F.xxhash64(*[c for c in names if not isinstance(pieces.schema[c].dataType, T.MapType)]), F.lit(shares))
    return pieces.groupBy(share.alias("_share")).applyInArrow(fill, schema)
