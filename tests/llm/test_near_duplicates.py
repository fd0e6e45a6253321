"""Near-duplicate groups against a comparison of all pairs."""

from __future__ import annotations

import random
import re
from math import comb

import numpy as np
import pyarrow as pa
import pytest

from tidemark.llm import near_duplicates
from tidemark.llm.components import connected_components


def shingles(text: str | None) -> set[tuple[str, ...]]:
    words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall(r"[^\x20\x09-\x0D]+", text or "")]
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def smallest_linked(documents: dict[int, str | None], percent: int = 85) -> dict[int, int]:
    sets = {key: shingles(text) for key, text in documents.items()}
    group = {key: key for key in documents}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {key: low if value == high else value for key, value in group.items()}
    return group


def made_up_documents(seed: int, base_texts: int, copies: int, edits: int) -> dict[int, str | None]:
    pick = random.Random(seed)
    words = [f"w{i}" for i in range(3000)]
    texts: list[str | None] = [None, "", " \n", "one two", "ONE  two", "one two three four five", "One two three four five"]
    for _ in range(base_texts):
        base = [pick.choice(words) for _ in range(pick.randint(5, 250))]
        texts.append(" ".join(base))
        for _ in range(copies):
            changed = list(base)
            for _ in range(pick.randint(0, edits)):
                changed[pick.randrange(len(changed))] = pick.choice(words)
            texts.append(" ".join(changed))
    pick.shuffle(texts)
    return {i * 7 - 20: text for i, text in enumerate(texts)}


@pytest.mark.parametrize(("base_texts", "copies", "edits", "node"), [(60, 3, 4, 500), (2, 150, 9, 20)])
def test_groups_equal_a_comparison_of_all_pairs(spark, monkeypatch, base_texts, copies, edits, node):
    monkeypatch.setattr(near_duplicates, "LARGEST_NODE", node)
    documents = made_up_documents(base_texts, base_texts, copies, edits)
    rows = [(key, text, 1) for key, text in documents.items()]
    frame = spark.createDataFrame(rows, "doc_id bigint, text string, component_id int")
    found = near_duplicates.near_duplicate_groups(frame).collect()
    assert {row.doc_id: row.n_shingles for row in found} == {key: len(shingles(text)) for key, text in documents.items()}
    assert {row.doc_id: row.component_id for row in found} == smallest_linked(documents)


def crowd_on_one_template(pairs: int, percent: int) -> dict[int, str | None]:
    """Made-up texts that share most of their words; only the two of each pair are similar enough, and barely so."""
    pick = random.Random(pairs)
    template = [f"w{i}" for i in range(250)]
    own_end = 246 * (100 - percent) // (100 + percent)
    documents: dict[int, str | None] = {}
    for pair in range(pairs):
        start = pick.randrange(200)
        shared = [*template[:start], *(f"p{pair}-{i}" for i in range(15)), *template[start + 15 :]]
        for side in range(2):
            documents[pair + side * pairs] = " ".join([*shared[: 250 - own_end], *(f"e{pair}-{side}-{i}" for i in range(own_end))])
    return documents


def test_pairs_inside_a_large_crowd_are_found(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "LARGEST_NODE", 10)
    monkeypatch.setattr(near_duplicates, "DEEPEST", 0)
    documents = crowd_on_one_template(60, 85)
    frame = spark.createDataFrame(list(documents.items()), "doc_id bigint, text string")
    found = near_duplicates.near_duplicate_groups(frame).collect()
    expected = smallest_linked(documents)
    assert len(set(expected.values())) == 60
    assert {row.doc_id: row.component_id for row in found} == expected


@pytest.mark.parametrize("percent", [70, 80, 85, 95, 100])
def test_pairs_at_the_threshold_are_hardly_ever_missed(percent):
    p, tokens = percent / 100, near_duplicates.TOKENS
    chances = [comb(tokens, n) * p**n * (1 - p) ** (tokens - n) for n in range(tokens + 1)]
    trees = near_duplicates.trees_for(percent)
    assert sum(chance * (1 - (n / tokens) ** 3) ** trees for n, chance in enumerate(chances)) <= 2.5e-7
    assert sum(chances[: near_duplicates.least_agreeing(percent)]) <= 2.5e-7


def test_no_documents(spark):
    none = spark.createDataFrame([], "doc_id bigint, text string")
    assert near_duplicates.near_duplicate_groups(none).count() == 0


def test_components_of_a_long_chain_and_a_star(spark, scratch):
    chain = [(i, i + 1) for i in range(0, 60)]
    star = [(1000, i) for i in range(1001, 1100)]
    found = connected_components(spark.createDataFrame([*chain, *star, (5, 5)], "a bigint, b bigint"), f"{scratch}/graph").collect()
    assert {row.node: row.root for row in found} == {**{i: 0 for i in range(61)}, **{i: 1000 for i in range(1000, 1100)}}
    assert len(found) == 161


def test_branching_a_group_of_copies_makes_no_more_rows():
    count = 2000
    tokens = near_duplicates.signature(np.arange(1, 50, dtype=np.uint64)).tobytes()
    columns = [pa.array([7] * count), pa.array(range(count)), pa.array([tokens] * count)]
    batch = pa.RecordBatch.from_arrays(columns, ["node", "doc_id", "tokens"])
    children = pa.Table.from_batches(near_duplicates._child_nodes(80)(iter([batch])))
    assert children.column("doc_id").to_pylist() == list(range(count))
    assert len(set(children.column("node").to_pylist())) == 1
