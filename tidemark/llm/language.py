"""Language identification with a sparse multinomial logistic regression on character n-grams.

Texts become TF-IDF vectors of hashed character n-grams. The model is trained
with follow-the-regularised-leader and an elastic-net penalty on a bounded
sample, and a temperature fitted on texts kept out of that training makes its
probabilities honest. Document frequencies are counted over all training rows.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm.linear import bucket_frequencies, follow_regularised_leader, gram_counts, labelled_sample, softmax

BITS = 15
BUCKETS = 1 << BITS
WIDTHS = (1, 2, 3)
UNDETERMINED = "und"
# Letters, and fractions and other signs that stand for numbers.
_MAYBE_LETTER = re.compile(r"[^\W\d_]")


def has_letter(text: str) -> bool:
    return any(found.group().isalpha() for found in _MAYBE_LETTER.finditer(text))


def _grams(text: str) -> tuple[np.ndarray, np.ndarray]:
    return gram_counts(text.lower(), BITS, WIDTHS)


@dataclass
class LanguageModel:
    """Languages, inverse document frequencies, weights and temperature; about 1 MB for a few languages."""

    languages: list[str]
    rarity: np.ndarray
    weights: np.ndarray
    temperature: float

    def vector(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        places, counts = _grams(text)
        values = (1 + np.log(counts)) * self.rarity[places]
        return places, values / (np.linalg.norm(values) or 1)

    def scores(self, text: str) -> np.ndarray:
        places, values = self.vector(text)
        return values @ self.weights[places]

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its probability; ``und`` and 0 for a text without letters."""
        if not text or not self.languages or not has_letter(text):
            return UNDETERMINED, 0.0
        chances = softmax(self.scores(text) / self.temperature)
        best = int(chances.argmax())
        return self.languages[best], float(chances[best])


def fit_languages(rows: DataFrame, text: str = "text", label: str = "lang", per_language: int = 1500) -> LanguageModel:
    """Learn every non-null value of ``label`` from the texts of ``rows``.

    ``per_language`` bounds the texts that weights are trained on; document
    frequencies cover all rows. Without labelled rows the model knows no
    language and answers ``und``.
    """
    rows = rows.filter(F.col(text).isNotNull() & F.col(label).isNotNull())
    sample = labelled_sample(rows, text, label, per_language)
    languages = sorted(set(sample.label))
    if not languages:
        return LanguageModel([], np.zeros(BUCKETS, np.float32), np.zeros((BUCKETS, 0), np.float32), 1.0)
    found, total = bucket_frequencies(rows, text, BUCKETS, _grams)
    rarity = (np.log((1 + total) / (1 + found)) + 1).astype(np.float32)
    model = LanguageModel(languages, rarity, np.zeros((BUCKETS, len(languages)), np.float32), 1.0)
    vectors = [model.vector(value) for value in sample.text]
    classes = np.array([languages.index(value) for value in sample.label])
    apart = np.arange(len(vectors)) % 5 == 4
    model.weights = follow_regularised_leader(
        [v for v, out in zip(vectors, apart) if not out], classes[~apart], BUCKETS, len(languages)
    )
    if apart.any():
        scores = np.array([values @ model.weights[places] for (places, values), out in zip(vectors, apart) if out])
        model.temperature = fit_temperature(scores, classes[apart])
    return model


def fit_temperature(scores: np.ndarray, classes: np.ndarray) -> float:
    """The divisor of the scores under which the held-out classes are likeliest."""
    tried = np.geomspace(0.05, 5, 80)
    rows = np.arange(len(classes))
    losses = [-np.log(softmax(scores / t)[rows, classes] + 1e-12).mean() for t in tried]
    return float(tried[int(np.argmin(losses))])


def identify_languages(documents: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) to every row, from its whole text alone.

    A null text or one without a letter gets ``und`` and 0. All rows and columns
    are kept; columns named ``lang_pred`` or ``score`` are replaced.
    """
    documents = documents.drop("lang_pred", "score")
    schema = T.StructType([*documents.schema]).add("lang_pred", "string").add("score", "double")

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.predict(value.as_py()) for value in batch.column(text)]
            columns = [*batch.columns, pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names, "lang_pred", "score"])

    return documents.mapInArrow(identify, schema)
