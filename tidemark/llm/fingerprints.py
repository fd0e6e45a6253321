"""Document fingerprints: the k smallest hashes of a text's five-word shingles.

A fingerprint of parts is the k smallest of their fingerprints' hashes, so
fingerprints merge without the texts. From two of them follow the resemblance and
containment of the texts, and from one the number of distinct shingles.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm.shingles import window_hashes, word_hashes

SIZE = 128
WORDS = 5
# Hashes keep 48 bits, which is six bytes or eight characters each.
_BITS = 48


def fingerprint(text: str | None, size: int = SIZE) -> np.ndarray:
    """The ascending smallest shingle hashes; none for a text without words, one for fewer than five words."""
    hashes = window_hashes(word_hashes(text or "", fold_ascii=True), WORDS) >> np.uint64(64 - _BITS)
    if len(hashes) > 8 * size:
        # Repeats can fill the lower part, so the cut is taken only if it leaves enough distinct hashes.
        low = np.unique(np.partition(hashes, 2 * size)[: 2 * size])
        if len(low) >= size:
            return low[:size]
    return np.unique(hashes)[:size]


def merge(*parts: np.ndarray, size: int = SIZE) -> np.ndarray:
    """The fingerprint of the union of all parts' shingles."""
    return np.unique(np.concatenate(parts))[:size] if parts else np.zeros(0, np.uint64)


def resemblance(a: np.ndarray, b: np.ndarray, size: int = SIZE) -> float:
    """Estimated shared part of all shingles, from 0 to 1; two texts without words resemble each other fully."""
    union = merge(a, b, size=size)
    if not len(union):
        return 1.0
    return len(np.intersect1d(np.intersect1d(a, b, assume_unique=True), union, assume_unique=True)) / len(union)


def distinct_shingles(a: np.ndarray, size: int = SIZE) -> float:
    """Estimated number of distinct shingles; exact below the fingerprint's size."""
    return float(len(a)) if len(a) < size else (size - 1) * 2.0**_BITS / float(a[-1])


def containment(a: np.ndarray, b: np.ndarray, size: int = SIZE) -> float:
    """Estimated part of a's shingles that b has too, from 0 to 1; nothing is contained in everything."""
    if not len(a):
        return 1.0
    union = distinct_shingles(merge(a, b, size=size), size)
    return min(1.0, resemblance(a, b, size) * union / distinct_shingles(a, size))


def to_text(a: np.ndarray) -> str:
    """A printable form, six bytes for each hash in base 64."""
    rows = np.ascontiguousarray(a, ">u8").view(np.uint8).reshape(-1, 8)[:, 2:]
    return base64.b64encode(rows.tobytes()).decode()


def from_text(text: str) -> np.ndarray:
    rows = np.frombuffer(base64.b64decode(text), np.uint8).reshape(-1, 6)
    return np.pad(rows, ((0, 0), (2, 0))).view(">u8").reshape(-1).astype(np.uint64)


def fingerprint_documents(documents: DataFrame, text: str = "text") -> DataFrame:
    """Add ``fingerprint`` to every row, from its whole text.

    Equal texts have equal fingerprints; a null text has that of an empty one.
    All rows and columns are kept; a column named ``fingerprint`` is replaced.
    """
    documents = documents.drop("fingerprint")
    schema = T.StructType([*documents.schema]).add("fingerprint", "string")

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([to_text(fingerprint(value.as_py())) for value in batch.column(text)], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, found], [*batch.schema.names, "fingerprint"])

    return documents.mapInArrow(add, schema)


def merge_groups(fingerprints: DataFrame, group: str) -> DataFrame:
    """One row for each value of ``group`` with the ``fingerprint`` of all its rows together.

    Each task merges its own rows first, so a group of any size sends one fingerprint from each task.
    """
    kind = fingerprints.schema[group].dataType.simpleString()

    def partly(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict = {}
        for batch in batches:
            for name, value in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                held[name] = merge(held.get(name, np.zeros(0, np.uint64)), from_text(value or ""))
        columns = [pa.array(held, batch_type), pa.array(map(to_text, held.values()), pa.string())]
        yield pa.RecordBatch.from_arrays(columns, [group, "fingerprint"])

    def wholly(table: pa.Table) -> pa.Table:
        joined = to_text(merge(*map(from_text, table.column("fingerprint").to_pylist())))
        return table.slice(0, 1).set_column(1, "fingerprint", pa.array([joined], pa.string()))

    from pyspark.sql.pandas.types import to_arrow_type

    batch_type = to_arrow_type(fingerprints.schema[group].dataType)
    schema = f"`{group}` {kind}, fingerprint string"
    parts = fingerprints.select(F.col(group), "fingerprint").mapInArrow(partly, schema)
    return parts.groupBy(group).applyInArrow(wholly, schema)


def compare_with_next(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """How fingerprints tell an edited text from another one.

    The last quarter of each text is overwritten by the beginning of the next
    document's, in ascending ``key`` order; after the last comes the first.
    Returns ``key``, ``n_chars``, ``edited_text``, ``fingerprint``,
    ``edited_fingerprint``, ``near_edited`` and ``near_next``, the resemblance of
    the fingerprint to the edited text's and to the next document's. A null text
    counts as empty; rows with equal keys follow each other in the order of their texts.
    """
    from tidemark.llm.ordering import with_followers

    rows = documents.select(F.col(key), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("_text"))
    kind = documents.schema[key].dataType.simpleString()
    names = [key, "n_chars", "edited_text", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = None
        for batch in batches:
            found: list[list] = [[] for _ in names]
            for name, value, key_range, follows in zip(*(column.to_pylist() for column in batch.columns)):
                own = None
                if before is not None and before[3] == key_range:
                    own = fingerprint(value)
                    last, last_text, last_own, _ = before
                    cut = len(last_text) // 4
                    edited = last_text[: len(last_text) - cut] + value[:cut]
                    new = fingerprint(edited)
                    row = (last, len(last_text), edited, to_text(last_own), to_text(new), resemblance(last_own, new), resemblance(last_own, own))
                    for column, item in zip(found, row):
                        column.append(item)
                before = None if follows else (name, value, fingerprint(value) if own is None else own, key_range)
            kinds = (batch.schema.field(0).type, pa.int64(), *[pa.string()] * 3, *[pa.float64()] * 2)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(found, kinds)], names)

    schema = f"`{key}` {kind}, n_chars bigint, edited_text string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    ordered = with_followers(rows, key, "_text").select(key, "_text", "key_range", "follows")
    return ordered.mapInArrow(compare, schema)
