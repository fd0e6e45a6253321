"""Sparse linear text classifiers: hashed n-grams, labelled samples and online training."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.shingles import word_hashes

# Code points are hashed in stretches of this length, so a very long text needs no more memory than a long one.
STRETCH = 1 << 20


def gram_counts(text: str, bits: int, widths: tuple[int, ...], words: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashed character n-grams of a whole text (and its words, if asked): filled buckets and their counts.

    There are two to the power ``bits`` buckets, 16 at most.
    """
    shift = np.uint64(64 - bits)
    found = [(word_hashes(text) >> shift).astype(np.uint16)] if words else []
    overlap = max(widths) - 1
    for at in range(0, len(text), STRETCH):
        points = np.frombuffer(text[at : at + STRETCH + overlap].encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
        for width in widths:
            here = min(len(points) - width + 1, STRETCH)
            if here <= 0:
                continue
            gram = np.full(here, width, np.uint64)
            for k in range(width):
                gram = (gram + points[k : k + here]) * np.uint64(0x9E3779B97F4A7C15)
                if k + 1 < width:
                    gram ^= gram >> np.uint64(29)
            found.append((gram >> shift).astype(np.uint16))
    # Sixteen-bit numbers are sorted by radix, which is quicker here than counting into all buckets.
    ordered = np.sort(np.concatenate(found), kind="stable") if found else np.zeros(0, np.uint16)
    firsts = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1])) if len(ordered) else np.zeros(0, np.int64)
    return ordered[firsts].astype(np.int64), np.diff(firsts, append=len(ordered))


def labelled_sample(rows: DataFrame, text: str, label: str, per_label: int) -> pd.DataFrame:
    """About ``per_label`` distinct texts of each label, chosen by a hash of the text, for training on the driver.

    Copies of a text count once. Rows with a null text or label are left out.
    """
    rows = rows.select(F.col(text).cast("string").alias("text"), F.col(label).alias("label")).dropna()
    sizes = {row.label: row["count"] for row in rows.groupBy("label").count().collect()}
    if not sizes:
        return pd.DataFrame({"text": [], "label": []})
    share = F.lit(0.0)
    for value, size in sizes.items():
        share = F.when(F.col("label") == F.lit(value), F.lit(per_label / size)).otherwise(share)
    draw = F.xxhash64("text")
    chosen = rows.withColumn("draw", draw).filter(F.pmod("draw", F.lit(1_000_003)) < share * 1_000_003)
    once = chosen.groupBy("draw", "label").agg(F.min("text").alias("text"))
    return once.toPandas().sort_values(["draw", "label"], ignore_index=True)[["text", "label"]]


def labelled_texts(
    documents: DataFrame, labels: DataFrame, label: str, per_label: int, key: str = "doc_id", text: str = "text"
) -> pd.DataFrame:
    """About ``per_label`` texts for each of the labels 0 and 1: ``text``, ``label`` and ``weight``.

    Rows are chosen by a hash of their key before texts are read, so the chosen
    keys, a bounded number, can be broadcast. Weights restore the labels' true
    shares. Copies of a text with the same label count once; null texts are empty.
    """
    marked = labels.select(F.col(key).alias("key"), F.col(label).cast("int").alias("label")).filter(F.col("label").isin(0, 1))
    sizes = {row.label: row["count"] for row in marked.groupBy("label").count().collect()}
    share = F.when(F.col("label") == 1, F.lit(per_label / sizes.get(1, 1))).otherwise(F.lit(per_label / sizes.get(0, 1)))
    chosen = marked.filter(F.pmod(F.xxhash64("key"), F.lit(1_000_003)) < share * 1_000_003).dropDuplicates()
    texts = documents.select(F.col(key).alias("key"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
    found = texts.join(F.broadcast(chosen), "key").toPandas()
    found = found.sort_values(["key", "label"]).drop_duplicates(["text", "label"], ignore_index=True)
    drawn = found.label.value_counts()
    found["weight"] = [sizes[v] / drawn[v] * len(found) / sum(sizes.values()) for v in found.label]
    return found[["text", "label", "weight"]]


def sigmoid(scores: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(scores, -40, 40)))


def calibrate(scores: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> tuple[float, float]:
    """Slope and intercept that turn scores into log odds, fitted by Newton's method with a slight pull to (1, 0)."""
    line = np.array([1.0, 0.0])
    rows = np.column_stack([scores, np.ones(len(scores))])
    for _ in range(25):
        chance = sigmoid(rows @ line)
        pull = 0.1 * (line - [1.0, 0.0])
        slope = rows.T @ (weights * (chance - labels)) + pull
        curve = (rows * (weights * chance * (1 - chance))[:, None]).T @ rows + 0.1 * np.eye(2)
        step = np.linalg.solve(curve, slope)
        line = line - step * min(1.0, 2 / (np.abs(step).max() + 1e-12))
    return float(line[0]), float(line[1])


def bucket_frequencies(rows: DataFrame, text: str, buckets: int, grams: Callable) -> tuple[np.ndarray, int]:
    """In how many texts each bucket of ``grams`` is filled, over all rows, and the number of rows.

    Tasks add up their own texts first, so at most one row for each bucket and task is shuffled.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, total = np.zeros(buckets, np.int64), 0
        for batch in batches:
            for value in batch.column(0):
                found[grams(value.as_py() or "")[0]] += 1
                total += 1
        filled = np.flatnonzero(found)
        places, numbers = np.append(filled, -1), np.append(found[filled], total)
        yield pa.RecordBatch.from_arrays([pa.array(places), pa.array(numbers)], ["bucket", "n"])

    partial = rows.select(F.col(text).cast("string")).mapInArrow(count, "bucket bigint, n bigint")
    summed = partial.groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    frequencies, rest = np.zeros(buckets, np.int64), summed[summed.bucket >= 0]
    frequencies[rest.bucket.to_numpy()] = rest.n.to_numpy()
    return frequencies, int(summed[summed.bucket < 0].n.sum())


def softmax(scores: np.ndarray) -> np.ndarray:
    powers = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return powers / powers.sum(axis=-1, keepdims=True)


def follow_regularised_leader(
    vectors: list[tuple[np.ndarray, np.ndarray]],
    classes: np.ndarray,
    buckets: int,
    n_classes: int,
    rate: float = 0.5,
    l1: float = 0.02,
    l2: float = 0.02,
    passes: int = 4,
    seed: int = 7,
) -> np.ndarray:
    """Weights (buckets x classes) of a multinomial logistic regression, most of them exactly zero.

    The follow-the-regularised-leader update keeps, for each weight, the sum of
    its adjusted gradients and of their squares; the elastic-net penalty is
    applied when a weight is read.
    """
    sums = np.zeros((buckets, n_classes))
    squares = np.zeros((buckets, n_classes))

    def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return np.where(np.abs(z) > l1, (np.sign(z) * l1 - z) / ((1 + np.sqrt(n)) / rate + l2), 0.0)

    order = np.random.default_rng(seed)
    for _ in range(passes):
        for i in order.permutation(len(vectors)):
            places, values = vectors[i]
            z, n = sums[places], squares[places]
            w = weights(z, n)
            wrong = softmax(values @ w)
            wrong[classes[i]] -= 1
            gradient = values[:, None] * wrong
            squares[places] = more = n + gradient**2
            sums[places] = z + gradient - (np.sqrt(more) - np.sqrt(n)) / rate * w
    return weights(sums, squares).astype(np.float32)
