"""Near-duplicate documents by a chosen-path similarity join on minwise tokens.

A document is the set of its five-word shingles. Its signature holds 128 minwise
tokens; two sets agree in each token with the probability of their resemblance.
Each of several independent trees sends a document down a path of chosen tokens,
so that similar documents tend to end in the same node. Nodes that are still
large are branched by further tokens; small ones are compared exhaustively.

1. Documents with equal sets become one, so copies cost nothing from here on.
2. In each node, signatures link documents that may be similar. Linked documents
   form candidate groups.
3. Within a candidate group, the full sets decide. A group too large for that is
   decided in the parts of it that met in a node. Only what connects the documents is kept of their links.
4. Branching may part similar documents. All that were in a node too large to
   compare are therefore joined once more, on their rarest shingles, which finds
   every link that is left between two groups.
5. Connected components of all links are the groups of near-duplicates.

What is shuffled grows with the documents, not with the pairs in a group. Only
documents of different groups that share rare shingles are paired.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable, Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.components import connected_components, stored
from tidemark.llm.shingles import mix, shingle_set
from tidemark.operators.likely import likely_among
from tidemark.session import new_work_dir

WORDS = 5
TOKENS = 128
FIRST_TOKENS = 3
# A pair at the threshold shares no first node once in four million times, and its signatures differ too much as rarely.
# The number of trees and the least agreement of signatures follow from this.
MISSED = 2.5e-7
# Nodes of more documents are branched, by so many tokens at a time.
# A document goes on to one child only, so branching never makes more rows, however large a group of copies is. Pairs that
# are parted in all trees are found by their rarest shingles, so branching only saves work.
LARGEST_NODE = 500
MORE_TOKENS = 6
DEEPEST = 3
# Shingles are counted in so many buckets to tell rare ones from common ones. Any order finds all links; a good one pairs fewer documents.
BUCKETS = 1 << 20

_SEEDS = mix(np.arange(1, TOKENS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)


def _agreement(percent: int) -> np.ndarray:
    """The chance of each number of tokens in which two sets at the threshold agree."""
    p = percent / 100
    return np.array([comb(TOKENS, n) * p**n * (1 - p) ** (TOKENS - n) for n in range(TOKENS + 1)])


def trees_for(percent: int) -> int:
    """So many trees that a pair at the threshold shares a first node in one of them."""
    chances, parted = _agreement(percent), 1 - (np.arange(TOKENS + 1) / TOKENS) ** FIRST_TOKENS
    return bisect_left(range(1 << 20), -MISSED, lo=1, key=lambda trees: -float(chances @ parted**trees))


def least_agreeing(percent: int) -> int:
    """The number of tokens in which the signatures of a pair at the threshold agree at least."""
    return int(np.searchsorted(np.cumsum(_agreement(percent)), MISSED, side="right"))


def signature(hashes: np.ndarray) -> np.ndarray:
    """The 16-bit minwise tokens of a set that is not empty."""
    lowest = np.full(TOKENS, np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(hashes), 4096):
        lowest = np.minimum(lowest, (hashes[at : at + 4096] * _SEEDS[:, None]).min(axis=1))
    return (mix(lowest) >> np.uint64(48)).astype(np.uint16)


def similar(shared: np.ndarray | int, one: np.ndarray | int, other: np.ndarray | int, percent: int) -> np.ndarray | bool:
    """Whether sets of two sizes with so many shared members reach the threshold."""
    return 100 * shared >= percent * (one + other - shared)


def _sketch(percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, first, second, tokens = [], [], [], []
            for value in batch.column(1):
                hashes = shingle_set(value.as_py() or "", WORDS)
                sizes.append(len(hashes))
                first.append(int(hashes.sum().view(np.int64)) if len(hashes) else 0)
                second.append(int(mix(hashes).sum().view(np.int64)) if len(hashes) else 0)
                tokens.append(signature(hashes).tobytes() if len(hashes) else None)
            arrays = [pa.array(sizes, pa.int64()), pa.array(first, pa.int64()), pa.array(second, pa.int64()), pa.array(tokens, pa.binary())]
            yield pa.RecordBatch.from_arrays([batch.column(0), *arrays], ["doc_id", "n_shingles", "first", "second", "tokens"])

    return sketch


def _nodes(batch: pa.RecordBatch, parents: np.ndarray | None, percent: int) -> Iterator[pa.RecordBatch]:
    """Nodes that documents reach from the nodes they are in, or their first nodes."""
    tokens = np.frombuffer(b"".join(batch.column("tokens").to_pylist()), np.uint16).reshape(-1, TOKENS).astype(np.uint64)

    def child(node: np.ndarray, rows: np.ndarray, number: int) -> np.ndarray:
        chosen = (mix(node + np.uint64(number)) % np.uint64(TOKENS)).astype(np.int64)
        return mix(node * np.uint64(3) + (tokens[rows, chosen] << np.uint64(8)) + (chosen.astype(np.uint64) << np.uint64(32)) + np.uint64(number))

    def shaped(nodes: np.ndarray, rows: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(nodes.view(np.int64)), batch.column("doc_id").take(pa.array(rows))], ["node", "doc_id"])

    rows = np.arange(len(tokens))
    if parents is None:
        for tree in range(trees_for(percent)):
            node = mix(np.full(len(tokens), 1000 + tree, np.uint64))
            for _ in range(FIRST_TOKENS):
                node = child(node, rows, 1)
            yield shaped(node, rows)
    else:
        for _ in range(MORE_TOKENS):
            parents = child(parents, rows, 1)
        yield shaped(parents, rows)


def _first_nodes(percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def first_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _nodes(batch, None, percent)

    return first_nodes


def _child_nodes(percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def child_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield from _nodes(batch, batch.column("node").to_numpy().view(np.uint64), percent)

    return child_nodes


def _groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Whole groups, some at a time, of rows that arrive sorted by ``key``."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy()
        last = int(np.searchsorted(keys, keys[-1]))
        if last or (held and held[-1].column(key)[-1].as_py() != keys[0]):
            split = last or 0
            ready = pa.Table.from_batches([*held, batch.slice(0, split)])
            if ready.num_rows:
                yield ready
            held = [batch.slice(split)]
        else:
            held.append(batch)
    if held:
        yield pa.Table.from_batches(held)


class Sets:
    """Disjoint sets of the numbers below ``count``, each known by its smallest member."""

    def __init__(self, count: int):
        self.parent = list(range(count))

    def find(self, i: int) -> int:
        while self.parent[i] != i:
            self.parent[i] = self.parent[self.parent[i]]
            i = self.parent[i]
        return i

    def join(self, i: int, j: int) -> None:
        i, j = self.find(i), self.find(j)
        self.parent[max(i, j)] = min(i, j)


def _stars(sets: Sets, ids: np.ndarray) -> pa.RecordBatch:
    """Each member of a joined set with the set's first member."""
    roots = np.array([sets.find(i) for i in range(len(ids))], np.int64)
    others = np.flatnonzero(roots != np.arange(len(ids)))
    return pa.RecordBatch.from_arrays([pa.array(ids[others]), pa.array(ids[roots[others]])], ["a", "b"])


def _may_meet(table: pa.Table, percent: int) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Whether pairs of rows that share a rare shingle can be similar and are not in one group yet."""
    roots, sizes, few = (table.column(name).to_numpy() for name in ("root", "size", "few"))

    def may_meet(i: np.ndarray, j: np.ndarray) -> np.ndarray:
        one, other = sizes[i], sizes[j]
        met = (few[i] & (one <= other)) | (few[j] & (other <= one))
        return met & (roots[i] != roots[j]) & (100 * np.minimum(one, other) >= percent * np.maximum(one, other))

    return may_meet


def _compare_signatures(percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    least = least_agreeing(percent)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _groups(batches, "node"):
            nodes, ids = table.column("node").to_numpy(), table.column("doc_id").to_numpy()
            tokens = np.frombuffer(b"".join(table.column("tokens").to_pylist()), np.uint16).reshape(-1, TOKENS)
            may_meet = _may_meet(table, percent) if "few" in table.column_names else None
            sets = Sets(len(nodes))
            roots = np.arange(len(nodes))
            rows, ahead = np.arange(len(nodes)), 1
            while len(rows := rows[rows + ahead < len(nodes)]) and len(rows := rows[nodes[rows] == nodes[rows + ahead]]):
                # Rows that are joined already need no comparison.
                apart = rows[roots[rows] != roots[rows + ahead]]
                if may_meet:
                    apart = apart[may_meet(apart, apart + ahead)]
                for at in range(0, len(apart), 8192):
                    one = apart[at : at + 8192]
                    near = one[np.count_nonzero(tokens[one] == tokens[one + ahead], axis=1) >= least]
                    for i in near.tolist():
                        sets.join(i, i + ahead)
                    if len(near):
                        roots = np.array(sets.parent)
                ahead += 1
            stars = _stars(sets, ids)
            others = np.flatnonzero([sets.find(i) != i for i in range(len(ids))])
            yield pa.RecordBatch.from_arrays([pa.array(nodes[others]), *stars.columns], ["node", "a", "b"])

    return compare


def _compare_sets(percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Links between the full shingle sets of each part, found by counting shared shingles.

    Documents of one root are linked already and only compared with others.
    """

    def links(ids: np.ndarray, roots: np.ndarray, texts: list[str]) -> pa.RecordBatch:
        found, counts = np.unique(roots, return_counts=True)
        others = roots != found[counts.argmax()]
        order = np.argsort(others, kind="stable")
        ids, roots, texts, first = ids[order], roots[order], [texts[i] for i in order.tolist()], len(ids) - np.count_nonzero(others)
        shingles = [shingle_set(text, WORDS) for text in texts]
        sizes = np.array([len(s) for s in shingles])
        _, numbers = np.unique(np.concatenate(shingles), return_inverse=True)
        owners = np.repeat(np.arange(len(ids)), sizes)
        order = np.argsort(numbers, kind="stable")
        holders = owners[order]
        ends = np.cumsum(np.bincount(numbers))
        starts = ends - np.diff(ends, prepend=0)
        sets, at = Sets(len(ids)), 0
        for i, size in enumerate(sizes.tolist()):
            own = numbers[at : at + size]
            at += size
            if i < first:
                continue
            counts = ends[own] - starts[own]
            places = np.repeat(starts[own] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
            shared = np.bincount(holders[places], minlength=len(ids))
            for j in np.flatnonzero(similar(shared[:i], size, sizes[:i], percent) & (roots[:i] != roots[i])).tolist():
                sets.join(i, j)
        return _stars(sets, ids)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _groups(batches, "part"):
            parts, ids, roots = (table.column(name).to_numpy() for name in ("part", "doc_id", "root"))
            edges = [0, *(np.flatnonzero(np.diff(parts)) + 1).tolist(), len(parts)]
            for a, b in zip(edges, edges[1:]):
                if b - a > 1:
                    yield links(ids[a:b], roots[a:b], table.column("text").slice(a, b - a).to_pylist())

    return compare


def _links(placed: DataFrame, texts: DataFrame, percent: int, folder: str) -> DataFrame:
    """Links between documents of different roots (``doc_id``, ``root``, ``text``) that share a node."""
    partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    compared = placed.repartition(partitions, "node").sortWithinPartitions("node", "doc_id")
    met = stored(compared.mapInArrow(_compare_signatures(percent), "node bigint, a bigint, b bigint"), f"{folder}/met")
    groups = stored(connected_components(met.select("a", "b"), f"{folder}/candidates"), f"{folder}/groups")

    sizes = groups.groupBy("root").agg(F.count("*").alias("size"))
    sized = groups.join(sizes, "root")
    whole = sized.filter(F.col("size") <= LARGEST_NODE).select(F.col("root").alias("part"), F.col("node").alias("doc_id"))
    large = sized.filter(F.col("size") > LARGEST_NODE).select(F.col("node").alias("a"))
    within = met.join(large, "a", "left_semi").select(F.xxhash64("node", "b").alias("part"), "a", "b")
    parts = whole.union(within.select("part", "a")).union(within.select("part", "b").distinct())
    needed = likely_among(texts, groups.select(F.col("node").alias("doc_id")), ["doc_id"])
    parted = parts.join(needed, "doc_id").repartition(partitions, "part").sortWithinPartitions("part", "doc_id")
    return parted.mapInArrow(_compare_sets(percent), "a bigint, b bigint")


def _count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(BUCKETS, np.int64)
    for batch in batches:
        if batch.num_rows:
            hashes = np.concatenate([shingle_set(text, WORDS) for text in batch.column("text").to_pylist()])
            counts += np.bincount((hashes % np.uint64(BUCKETS)).astype(np.int64), minlength=BUCKETS)
    filled = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(filled), pa.array(counts[filled])], ["bucket", "n"])


def _rarest_shingles(percent: int, counts: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """So many of the rarest shingles of each document that it shares one of them with every similar document.

    Of two similar sets, the smaller one shares so much that fewer of its shingles do; these are marked ``few``.
    """

    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            chosen, sizes, lengths, few = [], [], [], []
            for text in batch.column("text").to_pylist():
                hashes = shingle_set(text, WORDS)
                size = len(hashes)
                length = size + percent * -size // 100 + 1
                order = np.lexsort((hashes, counts[(hashes % np.uint64(len(counts))).astype(np.int64)]))
                chosen.append(hashes[order[:length]])
                sizes.append(size)
                lengths.append(len(chosen[-1]))
                few.append(np.arange(lengths[-1]) < size + 2 * percent * -size // (100 + percent) + 1)
            rows = pa.array(np.repeat(np.arange(batch.num_rows), lengths))
            own = [batch.column("doc_id").take(rows), batch.column("root").take(rows), pa.array(np.repeat(sizes, lengths))]
            shingles = pa.array(np.concatenate(chosen).view(np.int64))
            yield pa.RecordBatch.from_arrays([shingles, *own, pa.array(np.concatenate(few))], ["shingle", "doc_id", "root", "size", "few"])

    return rarest


def _links_across(crowded: DataFrame, distinct: DataFrame, percent: int, folder: str) -> DataFrame:
    """All links between documents (``doc_id``, ``root``, ``text``) of different roots.

    Two similar documents share one of their rarest shingles. The documents that
    hold such a shingle are compared in parts: those of its most frequent root
    with all others, and the others among themselves.
    """
    counted = crowded.mapInArrow(_count_shingles, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(BUCKETS, np.int64)
    counts[counted.column("bucket").to_numpy()] = counted.column("n").to_numpy()
    held = "shingle bigint, doc_id bigint, root bigint, size bigint, few boolean"
    rarest = stored(crowded.mapInArrow(_rarest_shingles(percent, counts), held), f"{folder}/rarest")
    several = rarest.groupBy("shingle").agg(F.min("root").alias("low"), F.max("root").alias("high"), F.max("few").alias("any"))
    rarest = stored(rarest.join(several.filter("low < high and any").select("shingle"), "shingle"), f"{folder}/shared")

    of_root = rarest.groupBy("shingle", "root").agg(F.count("*").alias("n"))
    most = of_root.groupBy("shingle").agg(F.max(F.struct("n", "root")).alias("most"), F.sum("n").alias("n"))
    blocks = most.select(
        "shingle",
        F.col("most.root").alias("main"),
        F.ceil(F.col("most.n") / LARGEST_NODE).alias("mains"),
        F.ceil((F.col("n") - F.col("most.n")) / LARGEST_NODE).alias("others"),
    )
    parts = """
        case when root = main then transform(sequence(0, others - 1), i -> xxhash64(shingle, 'main', pmod(xxhash64(doc_id), mains), i))
        else concat(
            transform(sequence(0, mains - 1), i -> xxhash64(shingle, 'main', i, pmod(xxhash64(doc_id), others))),
            transform(filter(sequence(0, others - 1), i -> others > 1), i -> xxhash64(
                shingle, 'others', least(i, pmod(xxhash64(doc_id), others)), greatest(i, pmod(xxhash64(doc_id), others)))))
        end"""
    placed = rarest.join(blocks, "shingle").select(F.explode(F.expr(parts)).alias("node"), "doc_id", "root", "size", "few")
    return _links(placed.join(distinct.select("doc_id", "tokens"), "doc_id"), crowded, percent, folder)


def _small_nodes(distinct: DataFrame, percent: int, folder: str) -> tuple[DataFrame, DataFrame | None]:
    """``node`` and ``doc_id`` of every node that holds two documents or more, none of them larger than allowed.

    Also the ``doc_id`` of all documents that were in a larger node, if there are any. Some of their links may be in no node.
    """
    signatures = distinct.select("doc_id", "tokens")
    level = signatures.mapInArrow(_first_nodes(percent), "node bigint, doc_id bigint")
    small, crowded = [], None
    for depth in range(DEEPEST + 1):
        level = stored(level, f"{folder}/level-{depth}")
        sizes = level.groupBy("node").agg(F.count("*").alias("size")).filter("size > 1")
        sized = stored(level.join(sizes, "node"), f"{folder}/sized-{depth}")
        small.append(sized.filter(F.col("size") <= LARGEST_NODE).select("node", "doc_id"))
        large = sized.filter(F.col("size") > LARGEST_NODE)
        if large.isEmpty():
            break
        if depth == 0:
            crowded = stored(large.select("doc_id").distinct(), f"{folder}/in-large")
        if depth < DEEPEST:
            level = large.join(signatures, "doc_id").select("node", "doc_id", "tokens").mapInArrow(_child_nodes(percent), "node bigint, doc_id bigint")
        else:
            # What still shares a node agrees in almost all tokens. Blocks of it are held together by one common member, which
            # finds most links; those between blocks are left to the search by rare shingles.
            blocks = F.ceil(F.col("size") / LARGEST_NODE).cast("int")
            own = large.select(F.xxhash64("node", F.pmod(F.xxhash64("doc_id"), blocks)).alias("node"), "doc_id")
            common = large.groupBy("node", "size").agg(F.min("doc_id").alias("doc_id"))
            spread = common.select("node", "doc_id", F.explode(F.sequence(F.lit(0), blocks - 1)).alias("block"))
            small.append(own.union(spread.select(F.xxhash64("node", F.col("block").cast("bigint")), "doc_id")).distinct())
    nodes = small[0]
    for more in small[1:]:
        nodes = nodes.union(more)
    return nodes, crowded


def near_duplicate_groups(documents: DataFrame, percent: int = 85, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the smallest ``doc_id`` linked to it directly or through others.

    Two documents are linked if the shared part of their shingles is at least
    ``percent`` of all their shingles. A text of fewer than five words has one
    shingle. A null text or one without words has none and is linked with nothing. Keys are
    integers; rows with a null key are left out. Rows that repeat a key are
    returned each, with the component of their own text. Other columns are not read.
    """
    folder = new_work_dir(documents.sparkSession, "near-duplicates")
    rows = documents.select(F.col(key).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text")).filter("doc_id is not null")
    sketched = "doc_id bigint, n_shingles bigint, first bigint, second bigint, tokens binary"
    sketches = stored(rows.mapInArrow(_sketch(percent), sketched), f"{folder}/sketches")
    equal = sketches.filter("n_shingles > 0").groupBy("first", "second", "n_shingles")
    distinct = stored(equal.agg(F.min("doc_id").alias("doc_id"), F.first("tokens").alias("tokens")), f"{folder}/distinct")

    nodes, crowded = _small_nodes(distinct, percent, folder)
    compared = nodes.join(distinct.select("doc_id", "tokens"), "doc_id")
    links = stored(_links(compared, rows.withColumn("root", F.col("doc_id")), percent, folder), f"{folder}/links-found")
    linked = connected_components(links, f"{folder}/links")
    if crowded is not None:
        linked = stored(linked, f"{folder}/linked")
        roots = crowded.join(linked, crowded.doc_id == linked.node, "left").select("doc_id", F.coalesce("root", "doc_id").alias("root"))
        texts = stored(likely_among(rows, crowded, ["doc_id"]).join(roots, "doc_id"), f"{folder}/crowded")
        across = stored(_links_across(texts, distinct, percent, f"{folder}/across"), f"{folder}/across/links")
        if not across.isEmpty():
            linked = connected_components(linked.select(F.col("node").alias("a"), F.col("root").alias("b")).union(across), f"{folder}/all-links")

    lowest = distinct.join(linked, distinct.doc_id == linked.node, "left").select("first", "second", F.coalesce("root", "doc_id").alias("root"))
    found = sketches.join(lowest, ["first", "second"], "left")
    return found.select("doc_id", "n_shingles", F.coalesce("root", "doc_id").alias("component_id"))
