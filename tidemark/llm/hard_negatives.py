"""Hard negatives for training embeddings: near vectors of another label, within a window of scores.

The search is exact and runs on an inverted multi-index. Each vector is cut into
two halves, each half belongs to the nearest word of its own small codebook, and
the pair of words is the vector's cell. No row of a cell can score above the sum
of its two half scores, each with the reach of the word's farthest half. A query
takes the cells in falling order of that sum, from a heap over the two sorted
lists of half scores, and stops as soon as no later cell can change its result.

Rows are spread over shards by a hash of their id. Each shard is searched by all
queries in turn, and the best of all shards are merged. Two searches are needed:
the second one's windows depend on the scores that the first one finds.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.session import new_work_dir

WORDS = 8
# The codebooks are fitted to so many vectors, chosen by a hash of their id; every row is indexed.
CODEBOOK_ROWS = 4096
SHARD_ROWS, LEAST_SHARD_ROWS = 100_000, 4_000
BLOCK_ROWS = 4096
QUERIES_AT_ONCE = 1024
# How many cells a query takes from its heap before it looks at its result again.
CELLS_A_ROUND = (1, 3, 12, 48)


@dataclass(frozen=True)
class Layout:
    """What every task has to know about the vectors and the index."""

    size: int
    dtype: str
    shards: int
    codebooks: tuple[np.ndarray, np.ndarray]

    @property
    def half(self) -> int:
        return self.size // 2

    def unpack(self, vectors: pa.Array) -> np.ndarray:
        joined = b"".join(vectors.to_pylist())
        return np.frombuffer(joined, self.dtype).reshape(-1, self.size)


def _codebook(halves: np.ndarray, rounds: int = 12) -> np.ndarray:
    """The means of up to ``WORDS`` clusters."""
    words = np.unique(halves, axis=0)
    words = words[np.linspace(0, len(words) - 1, min(WORDS, len(words))).astype(int)].astype(float)
    for _ in range(rounds):
        nearest = _nearest(halves, words)
        words = np.stack([halves[nearest == w].mean(0) if (nearest == w).any() else words[w] for w in range(len(words))])
    return words


def _nearest(halves: np.ndarray, words: np.ndarray) -> np.ndarray:
    return np.argmax(halves @ words.T - (words**2).sum(1) / 2, axis=1)


def usable_vectors(frame: DataFrame, key: str, vector: str, label: str) -> DataFrame:
    """``id, label, values`` of rows with a label and only finite components; of rows that share an id, the greatest."""
    values = F.col(vector).cast("array<double>")
    usable = F.forall(values, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    found = frame.select(F.col(key).cast("long").alias("id"), F.col(label).cast("long").alias("label"), values.alias("values"))
    return found.filter(F.col("id").isNotNull() & F.col("label").isNotNull() & (F.size(values) > 0) & usable)


def _first_of_id(frame: DataFrame, *partition: str) -> DataFrame:
    order = Window.partitionBy(*partition, "id").orderBy(F.col("label").desc(), F.col("values").desc())
    return frame.withColumn("copy", F.row_number().over(order)).filter("copy = 1").drop("copy")


def _packed(frame: DataFrame, layout: Layout, scale: int) -> DataFrame:
    """``values`` as whole numbers in ``vector``, and the cell of each vector."""
    columns = [f"`{c}` {t}" for c, t in frame.drop("values").dtypes]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index("values")
            values = batch.column(at)
            whole = np.zeros((len(batch), layout.size))
            lengths = np.diff(values.offsets.to_numpy())
            whole[np.arange(layout.size) < lengths[:, None]] = np.floor(scale * values.flatten().to_numpy())
            cells = [_nearest(h, w) for h, w in zip(np.split(whole, [layout.half], axis=1), layout.codebooks)]
            vectors = pa.array([row.tobytes() for row in whole.astype(layout.dtype)], pa.binary())
            kept = [n for n in batch.schema.names if n != "values"]
            arrays = [*(batch.column(n) for n in kept), pa.array(cells[0] * WORDS + cells[1], pa.int32()), vectors]
            yield pa.RecordBatch.from_arrays(arrays, [*kept, "cell", "vector"])

    return frame.mapInArrow(pack, ", ".join([*columns, "cell int", "vector binary"]))


def _blocks(rows: DataFrame, layout: Layout) -> DataFrame:
    """Rows of a shard in blocks of one cell: ``shard, cell, ids, labels, vectors``, the last three packed."""

    def block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shard, cell = batch.column("shard").to_numpy(), batch.column("cell").to_numpy()
            cuts = np.flatnonzero((np.diff(shard) != 0) | (np.diff(cell) != 0)) + 1
            starts = [s for a, b in zip([0, *cuts], [*cuts, len(batch)]) for s in range(a, b, BLOCK_ROWS)]
            ends = [*starts[1:], len(batch)]
            ids, labels = batch.column("id").to_numpy(), batch.column("label").to_numpy()
            vectors = batch.column("vector")
            packed = [
                [ids[a:b].tobytes() for a, b in zip(starts, ends)],
                [labels[a:b].tobytes() for a, b in zip(starts, ends)],
                [b"".join(vectors.slice(a, b - a).to_pylist()) for a, b in zip(starts, ends)],
            ]
            arrays = [pa.array(shard[starts], pa.int32()), pa.array(cell[starts], pa.int32()), *(pa.array(p, pa.binary()) for p in packed)]
            yield pa.RecordBatch.from_arrays(arrays, ["shard", "cell", "ids", "labels", "vectors"])

    ordered = rows.select("shard", "cell", "id", "label", "vector").sortWithinPartitions("shard", "cell", "id")
    return ordered.mapInArrow(block, "shard int, cell int, ids binary, labels binary, vectors binary")


class Shard:
    """The blocks of one shard, and how far the halves of their rows lie from their words."""

    def __init__(self, layout: Layout, blocks: list[tuple]):
        self.layout = layout
        self.cells: dict[int, list[tuple[np.ndarray, np.ndarray, np.ndarray]]] = {}
        reach = [np.full(len(words), -np.inf) for words in layout.codebooks]
        longest = 0.0
        for cell, ids, labels, vectors in blocks:
            rows = np.frombuffer(vectors, layout.dtype).reshape(-1, layout.size).astype(float)
            for side, (part, words) in enumerate(zip(np.split(rows, [layout.half], axis=1), layout.codebooks)):
                word = cell // WORDS if side == 0 else cell % WORDS
                reach[side][word] = max(reach[side][word], np.sqrt(((part - words[word]) ** 2).sum(1).max()))
            longest = max(longest, np.sqrt((rows**2).sum(1).max()))
            self.cells.setdefault(cell, []).append((np.frombuffer(ids, "<i8"), np.frombuffer(labels, "<i8"), rows))
        self.reach, self.longest = reach, longest

    def in_exact_type(self, queries: np.ndarray) -> np.ndarray:
        """The queries in the fastest type in which no inner product is rounded; the rows are kept in it too."""
        largest = self.longest * np.sqrt((queries.astype(float) ** 2).sum(1).max(initial=0))
        exact = np.float32 if largest < 2**24 else np.float64 if largest < 2**53 else np.int64
        for blocks in self.cells.values():
            for at, (ids, labels, rows) in enumerate(blocks):
                blocks[at] = ids, labels, rows.astype(exact, copy=False)
        return queries.astype(exact)

    def half_scores(self, queries: np.ndarray) -> list[np.ndarray]:
        """For each query and word, the most that a half of that word can add to a score."""
        found = []
        for part, words, reach in zip(np.split(queries.astype(float), [self.layout.half], axis=1), self.layout.codebooks, self.reach):
            lengths = np.sqrt((part**2).sum(1))[:, None]
            # A little more than the bound itself, as both are rounded.
            bound = part @ words.T + lengths * np.where(np.isfinite(reach), reach, 0)
            found.append(np.where(np.isfinite(reach), bound + 1e-9 * np.abs(bound) + 1, -np.inf))
        return found

    def by_bound(self, first: np.ndarray, second: np.ndarray) -> Iterator[tuple[float, int]]:
        """The cells that have rows, by falling sum of half scores: a heap walks over the two sorted lists."""
        rows, columns = np.argsort(-first).tolist(), np.argsort(-second).tolist()
        first, second = first.tolist(), second.tolist()
        heap, columns_seen = [(-first[rows[0]] - second[columns[0]], 0, 0)], len(columns)
        while heap:
            below, i, j = heapq.heappop(heap)
            if below == np.inf:
                return
            cell = rows[i] * WORDS + columns[j]
            if cell in self.cells:
                yield -below, cell
            if j + 1 < columns_seen:
                heapq.heappush(heap, (-first[rows[i]] - second[columns[j + 1]], i, j + 1))
            if j == 0 and i + 1 < len(rows):
                heapq.heappush(heap, (-first[rows[i + 1]] - second[columns[0]], i + 1, 0))


def _best(found: np.ndarray, wanted: int) -> np.ndarray:
    """Rows (slot, score, id) ordered by slot, falling score and id, with the first ``wanted`` of each slot."""
    found = found[np.lexsort((found[:, 2], -found[:, 1], found[:, 0]))]
    slots = found[:, 0]
    starts = np.flatnonzero(np.diff(slots, prepend=slots[0] - 1 if len(slots) else 0))
    place = np.arange(len(found)) - np.repeat(starts, np.diff([*starts, len(found)]))
    return found[place < wanted]


def search_shard(shard: Shard, queries: np.ndarray, ids: np.ndarray, labels: np.ndarray, lowest: np.ndarray, highest: np.ndarray, same: bool, wanted: int) -> np.ndarray:
    """The best ``wanted`` rows for each query and window: (query * windows + window, score, id).

    Row q of ``lowest`` and ``highest`` has the windows of query q, bounds included; a window whose lowest score is above
    its highest is never filled. ``same`` asks for rows of the query's own label, but for the query itself, else for
    rows of other labels.
    """
    windows = lowest.shape[1]
    queries = shard.in_exact_type(queries)
    paths = [shard.by_bound(*halves) for halves in zip(*shard.half_scores(queries))]
    upcoming = [next(path, None) for path in paths]
    kept = np.empty((0, 3), np.int64)
    # The least score that can still enter a window: its lower bound, later its last kept score.
    needed = np.where(lowest <= highest, lowest, np.iinfo(np.int64).max).astype(float)
    turn = 0
    while True:
        least, visits = needed.min(axis=1), {}
        for q, path in enumerate(paths):
            for _ in range(CELLS_A_ROUND[min(turn, len(CELLS_A_ROUND) - 1)]):
                if upcoming[q] is None or upcoming[q][0] < least[q]:
                    break
                visits.setdefault(upcoming[q][1], []).append(q)
                upcoming[q] = next(path, None)
        if not visits:
            return kept
        turn += 1
        found = [kept]
        for cell, visitors in visits.items():
            who = np.array(visitors)
            for row_ids, row_labels, rows in shard.cells[cell]:
                scores = queries[who] @ rows.T
                q, r = np.nonzero((scores >= least[who, None]) & ((labels[who, None] == row_labels) == same))
                score, q = scores[q, r].astype(np.int64), who[q]
                other = row_ids[r] != ids[q]
                q, r, score = q[other], r[other], score[other]
                for w in range(windows):
                    inside = (score >= needed[q, w]) & (score <= highest[q, w])
                    found.append(np.stack([q[inside] * windows + w, score[inside], row_ids[r[inside]]], axis=1))
        kept = _best(np.concatenate(found), wanted)
        slots, counts = np.unique(kept[:, 0], return_counts=True)
        last = np.cumsum(counts) - 1
        full = counts == wanted
        needed.reshape(-1)[slots[full]] = kept[last[full], 1]


def _search(index: DataFrame, queries: DataFrame, layout: Layout, same: bool, wanted: int) -> DataFrame:
    """Searches all shards for all ``queries`` (``id, label, vector, lowest, highest``): ``query, window, id, score``.

    Every shard gives its own best; they are merged here.
    """
    every = queries.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(layout.shards - 1))))
    both = index.withColumn("is_query", F.lit(False)).unionByName(every.withColumn("is_query", F.lit(True)), allowMissingColumns=True)
    columns = ("shard", "is_query", "cell", "ids", "labels", "vectors", "id", "label", "vector", "lowest", "highest")
    together = both.select(*columns).repartition(layout.shards, "shard").sortWithinPartitions("shard", "is_query")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, blocks, shard = None, [], None
        for batch in batches:
            shards, is_query = batch.column("shard").to_numpy(), batch.column("is_query").to_numpy(zero_copy_only=False)
            cuts = np.flatnonzero((np.diff(shards) != 0) | (np.diff(is_query.astype(int)) != 0)) + 1
            for start, end in zip([0, *cuts], [*cuts, len(batch)]):
                part = batch.slice(start, end - start)
                if shards[start] != number:
                    number, blocks, shard = shards[start], [], None
                if not is_query[start]:
                    blocks.extend(zip(*[part.column(n).to_pylist() for n in ("cell", "ids", "labels", "vectors")]))
                    continue
                if not blocks and shard is None:
                    continue
                shard = shard or Shard(layout, blocks)
                blocks = []
                for at in range(0, len(part), QUERIES_AT_ONCE):
                    some = part.slice(at, QUERIES_AT_ONCE)
                    ids, labels = some.column("id").to_numpy(), some.column("label").to_numpy()
                    bounds = [np.array(some.column(n).to_pylist(), np.int64) for n in ("lowest", "highest")]
                    found = search_shard(shard, layout.unpack(some.column("vector")), ids, labels, *bounds, same, wanted)
                    windows = bounds[0].shape[1]
                    arrays = [ids[found[:, 0] // windows], found[:, 0] % windows, found[:, 2], found[:, 1]]
                    yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()) for a in arrays], ["query", "window", "id", "score"])

    found = together.mapInArrow(run, "query bigint, window bigint, id bigint, score bigint")
    best = Window.partitionBy("query", "window").orderBy(F.col("score").desc(), "id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= wanted)


def mine_hard_negatives(
    frame: DataFrame, is_anchor: Column, *, key: str = "vec_id", vector: str = "embedding", label: str = "label",
    scale: int = 256, positives: int = 5, negatives: int = 3, window: tuple[int, int] = (50, 95),
) -> DataFrame:
    """For each anchor and near row of its label, the best rows of other labels within a window below that row's score.

    Components are taken as whole numbers, ``floor(scale * x)``; a score is the inner product, exact in 64 bits. The
    window is in percent of the positive's score. Higher scores come first, then smaller ids. Returns ``anchor_id,
    positive_id, rank, negative_id, positive_score, negative_score``.

    Rows without a label, a vector or an id, or with a null or non-finite component, take no part. Shorter vectors
    count as filled up with zeros. Of rows that share an id only the one with the greatest label and vector counts.
    Fewer rows than asked for give fewer results. Other columns are not read.
    """
    spark = frame.sparkSession
    rows = usable_vectors(frame, key, vector, label)
    largest = F.max(F.array_max(F.transform("values", lambda x: F.abs(x))))
    count, size, most = rows.agg(F.count(F.lit(1)), F.max(F.size("values")), largest).first()
    if not count:
        return spark.createDataFrame([], "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint")
    parallel = spark.sparkContext.defaultParallelism
    shards = max(-(-count // SHARD_ROWS), min(parallel, -(-count // LEAST_SHARD_ROWS)))
    sample = rows.orderBy(F.xxhash64("id"), "id").limit(CODEBOOK_ROWS).select("values").toArrow().column(0).to_pylist()
    whole = np.array([np.floor(scale * np.pad(v, (0, size - len(v)))) for v in sample])
    codebooks = tuple(_codebook(half) for half in np.split(whole, [size // 2], axis=1))
    layout = Layout(size, "<i2" if scale * most < 2**15 - 1 else "<i8", shards, codebooks)

    folder = new_work_dir(spark, "hard-negatives")
    placed = rows.withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int")).repartition(shards, "shard")
    _blocks(_packed(_first_of_id(placed, "shard"), layout, scale), layout).write.parquet(f"{folder}/index")
    index = spark.read.parquet(f"{folder}/index")
    anchors = rows.join(frame.filter(is_anchor).select(F.col(key).cast("long").alias("id")).distinct(), "id", "left_semi")
    _packed(_first_of_id(anchors), layout, scale).drop("cell").write.parquet(f"{folder}/anchors")
    anchors = spark.read.parquet(f"{folder}/anchors")

    # Scores are below 2^62 in size, so these bounds leave nothing out.
    anything = [F.array(F.lit(sign * 2**62)).alias(name) for sign, name in ((-1, "lowest"), (1, "highest"))]
    _search(index, anchors.select("*", *anything), layout, True, positives).write.parquet(f"{folder}/positives")
    near = spark.read.parquet(f"{folder}/positives").select("query", "rank", F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))

    # 100 * score must lie from window[0] to window[1] times the positive's score, which no score does if that is negative.
    lowest = F.when(F.col("positive_score") < 0, 1).otherwise(F.expr(f"(positive_score * {window[0]} + 99) div 100"))
    highest = F.when(F.col("positive_score") < 0, 0).otherwise(F.expr(f"positive_score * {window[1]} div 100"))
    windows = F.struct("rank", lowest.cast("long").alias("lowest"), highest.cast("long").alias("highest"))
    listed = near.groupBy("query").agg(F.array_sort(F.collect_list(windows)).alias("near"))
    # Windows of positives that an anchor lacks stay empty.
    fill = lambda bound, beyond: F.slice(F.concat(f"near.{bound}", F.array_repeat(F.lit(beyond).cast("long"), positives)), 1, positives)
    asked = anchors.join(listed, anchors["id"] == listed["query"]).select(
        "id", "label", "vector", fill("lowest", 1).alias("lowest"), fill("highest", 0).alias("highest")
    )
    found = _search(index, asked, layout, False, negatives).select(
        "query", (F.col("window") + 1).cast("int").alias("place"), F.col("id").alias("negative_id"), F.col("score").alias("negative_score"), "rank"
    )
    return found.join(near.withColumnRenamed("rank", "place"), ["query", "place"]).select(
        F.col("query").alias("anchor_id"), "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
