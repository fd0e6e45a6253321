"""Hard negatives against a comparison of all pairs."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.llm import hard_negatives
from tidemark.llm.hard_negatives import mine_hard_negatives

SCHEMA = "vec_id bigint, embedding array<float>, label int, score string"


def all_pairs(rows, every):
    """(anchor, positive, rank, negative, scores) by looking at every row for every anchor."""
    kept = {}
    for number, vector, label in rows:
        if None in (number, vector, label) or not vector or not all(x is not None and np.isfinite(x) for x in vector):
            continue
        kept[number] = max(kept.get(number, (label, [])), (label, [float(np.float32(x)) for x in vector]))
    ids = np.array(sorted(kept))
    labels = np.array([kept[i][0] for i in ids])
    size = max(len(kept[i][1]) for i in ids)
    whole = np.array([np.floor(256 * np.pad(kept[i][1], (0, size - len(kept[i][1])))) for i in ids]).astype(np.int64)
    found = set()
    for anchor in np.flatnonzero(ids % every == 0):
        scores = whole @ whole[anchor]
        order = np.lexsort((ids, -scores))
        for positive in [i for i in order if labels[i] == labels[anchor] and i != anchor][:5]:
            p = scores[positive]
            near = [i for i in order if labels[i] != labels[anchor] and 50 * p <= 100 * scores[i] <= 95 * p][:3]
            found |= {(ids[anchor], ids[positive], n + 1, ids[i], p, scores[i]) for n, i in enumerate(near)}
    return found


def compare(spark, rows, every=10):
    frame = spark.createDataFrame([(*row, "clash") for row in rows], SCHEMA)
    found = [tuple(row) for row in mine_hard_negatives(frame, F.col("vec_id") % every == 0).collect()]
    assert len(set(found)) == len(found)
    assert set(found) == all_pairs(rows, every)
    return found


@pytest.fixture()
def small_shards(monkeypatch):
    monkeypatch.setattr(hard_negatives, "LEAST_SHARD_ROWS", 100)
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 16)


def test_clusters_copies_and_ties(spark, small_shards):
    dice = np.random.default_rng(3)
    centres = dice.normal(size=(6, 8))
    rows = [(i, (centres[i % 6] + dice.normal(size=8) * 0.3).tolist(), int(dice.integers(4))) for i in range(600)]
    rows += [(1000 + i, centres[0].tolist(), i % 3) for i in range(200)]
    assert len(compare(spark, rows)) > 500


def test_rows_that_take_no_part(spark):
    dice = np.random.default_rng(4)
    rows = [(i, dice.normal(size=4).tolist(), i % 3) for i in range(60)]
    rows += [(60, None, 1), (61, [], 1), (70, [1.0, None, 0.0, 0.0], 1), (80, [float("nan")] * 4, 0), (90, [1.0] * 4, None)]
    rows += [(None, [1.0] * 4, 1), (10, [3.0] * 4, 2), (10, [3.0] * 4, 2), (20, [1.0, 2.0], 0), (30, [9e4, -9e4, 1e4, 5.0], 1)]
    compare(spark, rows)


def test_cells_are_visited_by_bound_and_left_when_certain(spark):
    """Far clusters are never looked at: the heap's next bound lies below what is already found."""
    dice = np.random.default_rng(5)
    layout = hard_negatives.Layout(4, "<i2", 1, (np.array([[100.0, 0], [-100, 0]]), np.array([[100.0, 0], [-100, 0]])))
    blocks = []
    for cell, sign in ((0, 1), (hard_negatives.WORDS + 1, -1)):
        rows = (sign * np.array([100, 0, 100, 0]) + dice.integers(-5, 6, (50, 4))).astype("<i2")
        blocks.append((cell, np.arange(50, dtype="<i8").tobytes(), np.zeros(50, "<i8").tobytes(), rows.tobytes()))
    shard = hard_negatives.Shard(layout, blocks)
    query = np.array([[90, 0, 90, 0]], "<i2")
    bounds = list(shard.by_bound(*(h[0] for h in shard.half_scores(query))))
    assert [cell for _, cell in bounds] == [0, hard_negatives.WORDS + 1] and bounds[0][0] > 0 > bounds[1][0]
    del shard.cells[hard_negatives.WORDS + 1][0]
    window = np.array([[0]]), np.array([[2**40]])
    assert len(hard_negatives.search_shard(shard, query, np.array([-1]), np.array([0]), *window, True, 5)) == 5


def test_no_rows(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert mine_hard_negatives(none, F.col("vec_id") % 2 == 0).collect() == []
