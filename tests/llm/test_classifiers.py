"""Language, quality network and quality rules: held-out accuracy and odd rows."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from tidemark.llm import language, linear, quality_net, quality_rules
from tidemark.llm.queries import documents_of


def ranking(scores: np.ndarray, labels: np.ndarray) -> float:
    """The chance that a good text scores higher than a bad one."""
    good, bad = scores[labels == 1], scores[labels == 0]
    return float((good[:, None] > bad).mean() + 0.5 * (good[:, None] == bad).mean())


@pytest.fixture(scope="module")
def labelled(spark, data_dir) -> pd.DataFrame:
    labels = spark.read.parquet(f"{data_dir}/sf0.01/labels.parquet")
    return documents_of(spark, f"{data_dir}/sf0.01").join(labels, "doc_id").toPandas().sort_values("doc_id", ignore_index=True)


def split(rows: pd.DataFrame) -> tuple[pd.DataFrame, pd.DataFrame]:
    apart = rows.doc_id % 3 == 0
    return rows[~apart].assign(label=rows.quality, weight=1.0), rows[apart]


def test_languages_of_unseen_documents(spark, data_dir):
    documents = documents_of(spark, f"{data_dir}/sf0.01")
    model = language.fit_languages(documents.filter("doc_id % 4 > 0"))
    assert (model.weights == 0).mean() > 0.3
    found = language.identify_languages(documents.filter("doc_id % 4 = 0"), model).toPandas()
    assert (found.lang_pred == found.lang).mean() > 0.97
    assert found.score.between(0, 1).all()


def test_languages_of_odd_rows(odd_documents, odd_texts):
    untaught = language.fit_languages(odd_documents)
    assert {tuple(row) for row in language.identify_languages(odd_documents, untaught).select("lang_pred", "score").collect()} == {("und", 0.0)}
    weights = np.ones((language.BUCKETS, 2), np.float32)
    model = language.LanguageModel(["aa", "bb"], np.ones(language.BUCKETS, np.float32), weights, 1.0)
    rows = language.identify_languages(odd_documents.withColumnRenamed("source", "score"), model).orderBy("doc_id").collect()
    for row, text in zip(rows, odd_texts, strict=True):
        assert (row.lang_pred == "und") == (not any(c.isalpha() for c in text or ""))


def test_quality_network_on_unseen_documents(labelled, odd_documents):
    taught, unseen = split(labelled)
    net = quality_net.train_quality_net(taught, passes=10)
    assert ranking(np.array([net.score(text) for text in unseen.text]), unseen.quality.to_numpy()) > 0.9
    rows = quality_net.score_quality(odd_documents, net).collect()
    assert all(0 <= row.score <= 1 for row in rows)
    empty = quality_net.train_quality_net(taught[:0])
    assert empty.score("any") == 0.5


def test_long_texts_are_scored_in_parts(labelled):
    net = quality_net.train_quality_net(split(labelled)[0][:40], passes=1)
    data = quality_net._bytes_of("The quick brown fox. " * 40_000)
    strongest, places = quality_net._half_maxima(data, net.tables)
    starts = range(0, len(data) - quality_net.WIDTH + 1, quality_net.STRIDE)
    assert len(strongest) == -(-len(starts) // quality_net.HALF)
    last = [sum(net.tables[k][data[p + k]] for k in range(quality_net.WIDTH)) for p in starts[(len(strongest) - 1) * quality_net.HALF :]]
    assert np.allclose(strongest[-1], np.max(last, axis=0), atol=1e-4)
    assert places.max() <= len(data)


def test_quality_rules_keep_good_documents(labelled):
    taught, unseen = split(labelled)
    judge = quality_rules.train_judge(taught)
    chances = np.array([judge.chance(text) for text in unseen.text])
    assert ranking(chances, unseen.quality.to_numpy()) > 0.93
    long_enough = np.array([quality_rules.measure(text)[0] >= quality_rules.LEAST_WORDS for text in unseen.text])
    good = (unseen.quality == 1).to_numpy() & long_enough
    assert (chances[good] >= quality_rules.LEAST_CHANCE).mean() > 0.98
    assert quality_rules.train_judge(taught[:0]).chance("any") > 0.99


def plain_measures(text: str) -> tuple[int, ...]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    times = Counter(windows)
    repeated = {i + k for i, window in enumerate(windows) if times[window] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_measures_equal_a_plain_count(odd_documents, odd_texts, labelled):
    for text in [*odd_texts, *labelled.text[:100]]:
        assert quality_rules.measure(text) == plain_measures(text or "")
    judge = quality_rules.train_judge(labelled[:0].assign(label=[], weight=[]))
    rows = quality_rules.judge_documents(odd_documents.withColumnRenamed("source", "kept"), judge).orderBy("doc_id").collect()
    assert [row.kept for row in rows] == [not row.base_failed for row in rows]
    assert [tuple(row[name] for name in quality_rules.MEASURES) for row in rows] == [plain_measures(text or "") for text in odd_texts]


def test_sample_is_bounded_and_weighted(spark):
    documents = spark.createDataFrame([(i, f"text {i % 1500}") for i in range(3000)], "doc_id int, text string")
    labels = spark.createDataFrame([(i, int(i % 10 > 0)) for i in range(3000)], "doc_id int, quality int")
    found = linear.labelled_texts(documents, labels, "quality", 100)
    assert 120 < len(found) < 280 and not found.duplicated(["text", "label"]).any()
    assert abs((found.weight * found.label).sum() / found.weight.sum() - 0.9) < 0.01


def test_signs_for_numbers_are_not_letters():
    assert not any(map(language.has_letter, ["", "12 ½ ² ① _ -", "😀"]))
    assert all(map(language.has_letter, ["½ a", "é", "字"]))
