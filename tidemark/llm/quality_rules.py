"""Quality rules for documents: measured repetition and symbols, and a calibrated n-gram classifier.

Two fixed rules reject texts that are too short or repeat themselves. Texts that
pass are judged by a logistic regression on hashed words and character n-grams,
trained on labelled rows and calibrated on rows kept out of that training.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tidemark.llm.linear import calibrate, follow_regularised_leader, gram_counts, sigmoid
from tidemark.llm.shingles import window_hashes, word_hashes

BITS = 15
BUCKETS = 1 << BITS
WIDTHS = (1, 2, 3)
# A text is kept unless the classifier gives good quality less than this chance. It is low on purpose: a good
# document that is thrown away is lost, a bad one can be caught later.
LEAST_CHANCE = 0.2
LEAST_WORDS = 50
MOST_REPEATED = 0.5

_WHITE = " \t\n\v\f\r"
_SYMBOLS = "#*$%&|<>"
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def measure(text: str | None) -> tuple[int, int, int, int, int]:
    """Words, characters in words, symbols, repeated lines, and words in repeated three-word windows.

    A line counts as repeated if it has a word and equals an earlier line. A
    null text measures as an empty one.
    """
    text = text or ""
    words = word_hashes(text)
    lines = [line for line in text.split("\n") if line.strip(_WHITE)]
    repeated = 0
    if len(words) >= 3:
        _, where, counts = np.unique(window_hashes(words, 3), return_inverse=True, return_counts=True)
        often = counts[where] > 1
        inside = np.zeros(len(words), bool)
        for k in range(3):
            inside[k : k + len(often)] |= often
        repeated = int(inside.sum())
    symbols = sum(map(text.count, _SYMBOLS))
    return len(words), len(text) - sum(map(text.count, _WHITE)), symbols, len(lines) - len(set(lines)), repeated


@dataclass
class QualityJudge:
    """Weights of the hashed n-grams and the line that calibrates their sum."""

    weights: np.ndarray
    slope: float
    intercept: float

    @staticmethod
    def vector(text: str) -> tuple[np.ndarray, np.ndarray]:
        places, counts = gram_counts(text, BITS, WIDTHS, words=True)
        values = 1 + np.log(counts)
        return places, values / (np.linalg.norm(values) or 1)

    def raw(self, text: str) -> float:
        places, values = self.vector(text)
        return float(values @ self.weights[places])

    def chance(self, text: str | None) -> float:
        """The calibrated probability that a text is of good quality."""
        return float(sigmoid(self.slope * self.raw(text or "") + self.intercept))


def train_judge(sample: pd.DataFrame) -> QualityJudge:
    """Fit the classifier to ``text``, ``label`` (0 or 1) and ``weight``; every fourth row serves calibration.

    Without both labels the judge accepts every text.
    """
    if sample.label.nunique() < 2 or len(sample) < 8:
        return QualityJudge(np.zeros(BUCKETS, np.float32), 1.0, 10.0)
    sample = sample.sample(frac=1, random_state=3)
    vectors, labels = [QualityJudge.vector(t) for t in sample.text], sample.label.to_numpy()
    apart = np.arange(len(sample)) % 4 == 3
    both = follow_regularised_leader([v for v, out in zip(vectors, apart) if not out], labels[~apart], BUCKETS, 2, l1=0.01)
    judge = QualityJudge(both[:, 1] - both[:, 0], 1.0, 0.0)
    raw = np.array([values @ judge.weights[places] for (places, values), out in zip(vectors, apart) if out])
    judge.slope, judge.intercept = calibrate(raw, labels[apart], sample.weight.to_numpy()[apart])
    return judge


def judge_documents(documents: DataFrame, judge: QualityJudge, text: str = "text") -> DataFrame:
    """Add the measures, ``base_failed``, ``chance`` (0 to 1) and ``kept`` to every row, from its whole text.

    ``base_failed`` marks texts of fewer than 50 words or with more than half of
    their words in repeated windows; these are not kept, and neither are texts
    whose ``chance`` is below the threshold. All rows and columns are kept;
    columns with these names are replaced.
    """
    added = (*MEASURES, "base_failed", "chance", "kept")
    documents = documents.drop(*added)
    schema = T.StructType([*documents.schema])
    for name in MEASURES:
        schema = schema.add(name, "long")
    schema = schema.add("base_failed", "boolean").add("chance", "double").add("kept", "boolean")

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for value in batch.column(text):
                found, chance = measure(value.as_py()), judge.chance(value.as_py())
                failed = found[0] < LEAST_WORDS or found[4] > MOST_REPEATED * found[0]
                rows.append((*found, failed, chance, not failed and chance >= LEAST_CHANCE))
            columns = list(zip(*rows)) or [()] * len(added)
            kinds = [pa.int64()] * len(MEASURES) + [pa.bool_(), pa.float64(), pa.bool_()]
            arrays = [pa.array(column, kind) for column, kind in zip(columns, kinds)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *arrays], [*batch.schema.names, *added])

    return documents.mapInArrow(look, schema)
