"""Token ids of a corpus stored as compressed bit or byte planes.

Ids are cut into blocks of a fixed size. The bytes (or bits) of a block are
transposed, so that each plane holds the same byte of every id, and each plane is
compressed on its own: the upper planes of small ids shrink to almost nothing.

A store is a folder of Parquet files, which any file system that Spark knows can
hold. Each row is a shard: whole documents, in order, of about a million ids.

- ``key_range``, ``shard_start``: the shard's range of document ids, and the ids of
  that range before it
- ``doc_ids``, ``lengths``: its documents and their numbers of ids
- ``planes``: the compressed planes of its blocks, joined
- ``plane_ends``: the chunk index, where each plane ends, so that a block can be read alone
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.ordering import in_ranges, range_edges, range_number
from tidemark.llm.subwords import pack_ids, subword_encoder

BLOCK_IDS = 65_536
SHARD_IDS = 1_048_576
PLANES = {"byte": 4, "bit": 32}

_SHARDS = "key_range int, shard_start bigint, doc_ids array<bigint>, lengths array<bigint>, planes binary, plane_ends array<bigint>"


def to_planes(ids: np.ndarray, kind: str = "byte") -> list[bytes]:
    """One block's planes, lowest byte or bit first."""
    rows = np.ascontiguousarray(ids, "<u4").view(np.uint8).reshape(-1, 4)
    if kind == "bit":
        bits = np.unpackbits(rows, axis=1, bitorder="little")
        return [plane.tobytes() for plane in np.packbits(bits.T, axis=1, bitorder="little")]
    return [plane.tobytes() for plane in np.ascontiguousarray(rows.T)]


def from_planes(planes: list[bytes], count: int, kind: str = "byte") -> np.ndarray:
    """The ids of a block of ``count`` ids."""
    stacked = np.frombuffer(b"".join(planes), np.uint8).reshape(PLANES[kind], -1)
    if kind == "bit":
        bits = np.unpackbits(stacked, axis=1, count=count, bitorder="little")
        stacked = np.packbits(bits.T, axis=1, bitorder="little").T
    return np.ascontiguousarray(stacked.T).view("<u4").reshape(-1)


def compress_ids(ids: np.ndarray, kind: str = "byte", level: int = 1) -> tuple[bytes, list[int]]:
    """All blocks of ``ids`` as joined compressed planes, and where each plane ends."""
    packer = zstandard.ZstdCompressor(level=level)
    planes = [packer.compress(p) for at in range(0, len(ids), BLOCK_IDS) for p in to_planes(ids[at : at + BLOCK_IDS], kind)]
    return b"".join(planes), list(accumulate(map(len, planes)))


def expand_ids(joined: bytes, ends: list[int], total: int, kind: str = "byte") -> np.ndarray:
    """The ``total`` ids that ``compress_ids`` stored."""
    unpacker, each = zstandard.ZstdDecompressor(), PLANES[kind]
    planes = [unpacker.decompress(joined[a:b]) for a, b in zip([0, *ends], ends)]
    blocks = [
        from_planes(planes[i * each : (i + 1) * each], min(BLOCK_IDS, total - i * BLOCK_IDS), kind)
        for i in range(len(planes) // each)
    ]
    return np.concatenate(blocks) if blocks else np.zeros(0, "<u4")


def write_token_files(
    documents: DataFrame, folder: str, tokenizer: str, end_id: int, key: str = "doc_id", text: str = "text", kind: str = "byte"
) -> None:
    """Encode every whole text, add ``end_id`` to each, and store the ids in ascending ``key`` order.

    ``tokenizer`` names a byte-level tokenizer file. A null or empty text has the end id alone.
    Repeated keys are kept, in the order of their texts. Other columns are not read.
    """
    rows = documents.select(F.col(key).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    rows = rows.withColumn("key_range", range_number("doc_id", range_edges(rows, "doc_id")))
    end = pack_ids([end_id])

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = subword_encoder(tokenizer, True)
        now, start, size = None, 0, 0
        doc_ids: list[int] = []
        held: list[bytes] = []

        def shard() -> pa.RecordBatch:
            joined, ends = compress_ids(np.frombuffer(b"".join(held), "<u4"), kind)
            row = {"key_range": now, "shard_start": start, "doc_ids": doc_ids, "lengths": [len(x) // 4 for x in held]}
            return pa.RecordBatch.from_pylist([row | {"planes": joined, "plane_ends": ends}], schema)

        for batch in batches:
            for at in range(0, batch.num_rows, 1024):
                part = batch.slice(at, 1024)
                keys = part.column("key_range").to_pylist(), part.column("doc_id").to_pylist()
                for key_range, doc_id, ids in zip(*keys, encoder.encode(part.column("text"))):
                    if held and (key_range != now or size >= SHARD_IDS):
                        yield shard()
                        start, size, doc_ids, held = start + size, 0, [], []
                    if key_range != now:
                        now, start = key_range, 0
                    doc_ids.append(doc_id)
                    held.append(ids + end)
                    size += len(ids) // 4 + 1
        if held:
            yield shard()

    schema = pa.schema(
        [("key_range", pa.int32()), ("shard_start", pa.int64()), ("doc_ids", pa.list_(pa.int64()))]
        + [("lengths", pa.list_(pa.int64())), ("planes", pa.binary()), ("plane_ends", pa.list_(pa.int64()))]
    )
    ordered = in_ranges(rows, "doc_id", "text")
    ordered.mapInArrow(shards, _SHARDS).write.option("compression", "none").parquet(folder)


def read_token_files(spark: SparkSession, folder: str, kind: str = "byte") -> DataFrame:
    """The documents of a store: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``, ``ids``.

    ``ids`` is binary: little-endian unsigned 32-bit integers.
    """
    shards = spark.read.schema(_SHARDS).parquet(folder)
    # One number for each key range, of which there are a bounded number.
    sizes = shards.select("key_range", F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b).alias("n"))
    totals = {row.key_range: row.n for row in sizes.groupBy("key_range").agg(F.sum("n").alias("n")).collect()}
    order = sorted(totals)
    before = dict(zip(order, accumulate([0, *(totals[k] for k in order)])))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i].as_py() for name in batch.schema.names}
                ends = list(accumulate(row["lengths"]))
                ids = expand_ids(row["planes"], row["plane_ends"], ends[-1], kind)
                first = before[row["key_range"]] + row["shard_start"]
                starts = [0, *ends[:-1]]
                columns = [row["doc_ids"], [first + s for s in starts], row["lengths"], [ids[a:b].tobytes() for a, b in zip(starts, ends)]]
                kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], ["doc_id", "start", "n_tokens", "ids"])

    return shards.mapInArrow(documents, "doc_id bigint, start bigint, n_tokens bigint, ids binary")
