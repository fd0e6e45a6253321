"""A small convolutional network over bytes that scores the quality of whole texts.

Learned filters slide over the UTF-8 bytes of a text. Their strongest responses
are taken in overlapping chunks that cover the text from end to end; the largest,
the mean and the smallest of these over all chunks give one probability. Because a filter over
embedded bytes is linear, it is stored as one table of byte responses for each
place in the filter, and scoring only looks up and adds.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tidemark.llm.linear import sigmoid

WIDTH = 8
STRIDE = 2
FILTERS = 16
EMBEDDED = 8
# Filter positions in half a chunk. A chunk is two halves, and each half but the first and last lies in two chunks.
HALF = 256
# Halves that are computed at once, which bounds memory for very long texts.
HALVES = 256


def _bytes_of(text: str | None) -> np.ndarray:
    data = (text or "").encode("utf-8", "surrogatepass")
    return np.frombuffer(data + b"\0" * max(0, WIDTH - len(data)), np.uint8)


def _half_maxima(data: np.ndarray, tables: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The strongest response of each filter in each half chunk, and the byte where its window starts."""
    positions = (len(data) - WIDTH) // STRIDE + 1 + ((len(data) - WIDTH) % STRIDE > 0)
    data = np.append(data, np.zeros(STRIDE, np.uint8))
    strongest, places = [], []
    for first in range(0, positions, HALF * HALVES):
        count = min(positions - first, HALF * HALVES)
        at = first * STRIDE
        response = np.zeros((-(-count // HALF) * HALF, FILTERS), np.float32)
        for k in range(WIDTH):
            response[:count] += tables[k].take(data[at + k : at + k + (count - 1) * STRIDE + 1 : STRIDE], axis=0)
        response[count:] = -np.inf
        halves = response.reshape(-1, HALF, FILTERS)
        best = halves.argmax(axis=1)
        strongest.append(np.take_along_axis(halves, best[:, None], axis=1)[:, 0])
        places.append((best + (np.arange(len(halves)) * HALF)[:, None] + first) * STRIDE)
    return np.concatenate(strongest), np.concatenate(places)


def _chunks(halves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Maxima of the overlapping chunks, and for each the half it comes from."""
    if len(halves) == 1:
        return halves, np.zeros(halves.shape, np.int64)
    later = halves[1:] > halves[:-1]
    return np.where(later, halves[1:], halves[:-1]), later + np.arange(len(later))[:, None]


@dataclass
class QualityNet:
    """Response tables (width x 256 x filters), filter offsets, output weights (largest, mean, smallest) and intercept."""

    tables: np.ndarray
    offsets: np.ndarray
    output: np.ndarray
    intercept: float

    def score(self, text: str | None) -> float:
        """The probability, from 0 to 1, that a text is of good quality."""
        chunks = np.maximum(_chunks(_half_maxima(_bytes_of(text), self.tables)[0])[0] + self.offsets, 0)
        pooled = np.concatenate([chunks.max(axis=0), chunks.mean(axis=0), chunks.min(axis=0)])
        return float(sigmoid(pooled @ self.output + self.intercept))


def train_quality_net(sample: pd.DataFrame, passes: int = 14, batch: int = 24, rate: float = 0.01, seed: int = 11) -> QualityNet:
    """Fit the network to ``text``, ``label`` (0 or 1) and ``weight`` by stochastic gradients (Adam).

    Only the window with the strongest response in a chunk passes a gradient
    back. An empty sample gives a network that answers one half for every text.
    """
    random = np.random.default_rng(seed)
    values = {
        "bytes": random.normal(0, 0.5, (256, EMBEDDED)),
        "filters": random.normal(0, 0.3, (WIDTH, EMBEDDED, FILTERS)),
        "offsets": np.zeros(FILTERS),
        "output": random.normal(0, 0.1, 3 * FILTERS) * bool(len(sample)),
        "intercept": np.zeros(1),
    }
    first = {name: np.zeros_like(value) for name, value in values.items()}
    second = {name: np.zeros_like(value) for name, value in values.items()}
    texts, labels, weights = [_bytes_of(t) for t in sample.text], sample.label.to_numpy(), sample.weight.to_numpy()
    steps, total = 0, passes * -(-len(texts) // batch)
    columns = np.arange(FILTERS)
    for _ in range(passes):
        order = random.permutation(len(texts))
        for begin in range(0, len(order), batch):
            tables = np.einsum("be,kef->kbf", values["bytes"], values["filters"]).astype(np.float32)
            slopes = {name: np.zeros_like(value) for name, value in values.items()}
            table_slopes = np.zeros((WIDTH, 256, FILTERS))
            chosen = order[begin : begin + batch]
            for i in chosen:
                halves, places = _half_maxima(texts[i], tables)
                maxima, source = _chunks(halves)
                active = maxima + values["offsets"]
                chunks = np.maximum(active, 0)
                top, low = chunks.argmax(axis=0), chunks.argmin(axis=0)
                pooled = np.concatenate([chunks[top, columns], chunks.mean(axis=0), chunks[low, columns]])
                wrong = weights[i] * (sigmoid(pooled @ values["output"] + values["intercept"][0]) - labels[i]) / len(chosen)
                slopes["output"] += wrong * pooled
                slopes["intercept"] += wrong
                back = np.repeat(wrong * values["output"][None, FILTERS : 2 * FILTERS] / len(chunks), len(chunks), axis=0)
                back[top, columns] += wrong * values["output"][:FILTERS]
                back[low, columns] += wrong * values["output"][2 * FILTERS :]
                back *= active > 0
                slopes["offsets"] += back.sum(axis=0)
                starts = places[source, columns]
                for k in range(WIDTH):
                    seen = texts[i][np.minimum(starts + k, len(texts[i]) - 1)]
                    np.add.at(table_slopes[k], (seen, np.broadcast_to(columns, seen.shape)), back)
            slopes["filters"] = np.einsum("be,kbf->kef", values["bytes"], table_slopes) + 1e-4 * values["filters"]
            slopes["bytes"] = np.einsum("kbf,kef->be", table_slopes, values["filters"]) + 1e-4 * values["bytes"]
            steps += 1
            for name, slope in slopes.items():
                first[name] = 0.9 * first[name] + 0.1 * slope
                second[name] = 0.999 * second[name] + 0.001 * slope**2
                size = rate * (1 - 0.9 * steps / total) * np.sqrt(1 - 0.999**steps) / (1 - 0.9**steps)
                values[name] = values[name] - size * first[name] / (np.sqrt(second[name]) + 1e-8)
    tables = np.einsum("be,kef->kbf", values["bytes"], values["filters"]).astype(np.float32)
    return QualityNet(tables, values["offsets"].astype(np.float32), values["output"], float(values["intercept"][0]))


def score_quality(documents: DataFrame, net: QualityNet, text: str = "text") -> DataFrame:
    """Add ``score`` (0 to 1) to every row, from its whole text; a null text scores as an empty one.

    All rows and columns are kept; a column named ``score`` is replaced.
    """
    documents = documents.drop("score")
    schema = T.StructType([*documents.schema]).add("score", "double")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array([net.score(value.as_py()) for value in batch.column(text)], pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, scores], [*batch.schema.names, "score"])

    return documents.mapInArrow(score, schema)
