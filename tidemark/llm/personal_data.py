"""Personal data in texts: fixed patterns, and a skip-chain random field that carries them to other mentions.

Patterns find e-mail addresses, IP addresses, payment cards and international
phone numbers. The random field then labels every number and address in a
document. Neighbours in the text are linked, and so are distant mentions that
share their digits or address, for instance a phone number that is written
later without its country code. Messages passed along these links make the
labels of a document agree.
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

KINDS = ("email", "ip", "card", "phone")
Span = tuple[str, int, int]

_LOCAL_PART = re.compile(r"[A-Za-z0-9._%+-]+\Z")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
# A match cannot begin inside a run of digits, so only the first digit of a run is tried.
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NUMBER = re.compile(r"\+?\(?[0-9](?:[ ().-]{0,2}[0-9])*")
_ADDRESS = re.compile(r"[^\s@,;<>()]{1,200}@[^\s@,;<>()]{1,200}")
_DIGIT = re.compile(r"[0-9]")


def passes_luhn(digits: str) -> bool:
    """The checksum of payment cards: every second digit from the right counts double."""
    total = 0
    for place, digit in enumerate(reversed(digits)):
        value = int(digit) * (1 + place % 2)
        total += value - 9 * (value > 9)
    return total % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    done, at = 0, text.find("@")
    while at >= 0:
        # The local part is all that fits before the sign, back to the end of the previous match.
        first = at
        while first > done:
            part = _LOCAL_PART.search(text, max(done, first - 64), first)
            if part is None:
                break
            reached, first = first, part.start()
            if first > max(done, reached - 64):
                break
        domain = _DOMAIN.match(text, at + 1) if first < at else None
        if domain:
            yield "email", first, domain.end()
            done = domain.end()
        at = text.find("@", max(at + 1, done))


def pattern_spans(text: str) -> list[Span]:
    """Personal data that the fixed patterns find, by start and then kind."""
    found = list(_emails(text)) if "@" in text else []
    if _DIGIT.search(text):
        for match in _IP.finditer(text):
            parts = [part.lstrip("0") for part in match[0].split(".")]
            if all(len(part) < 4 and int(part or 0) <= 255 for part in parts):
                found.append(("ip", *match.span()))
        for match in _CARD.finditer(text):
            digits = match[0].replace(" ", "").replace("-", "")
            if 14 <= len(digits) <= 19 and passes_luhn(digits):
                found.append(("card", *match.span()))
        if "+" in text:
            for match in _PHONE.finditer(text):
                if 10 <= len(_DIGIT.findall(match[0])) <= 15:
                    found.append(("phone", *match.span()))
    return sorted(found, key=lambda span: (span[1], KINDS.index(span[0])))


@dataclass
class Mention:
    """A number or address in a text: where it stands, its features, and what its other mentions share with it."""

    start: int
    end: int
    features: list[int]
    shared: str | None


# Features: always on; an address; number of digits in steps; dots; a plus sign; grouping; a full check for each kind.
FEATURES = 16


def mentions(text: str) -> list[Mention]:
    """All numbers and addresses of a text in order."""
    found = []
    if "@" in text:
        for match in _ADDRESS.finditer(text):
            body = match[0].rstrip(".:!?'\"")
            found.append(Mention(match.start(), match.start() + len(body), [0, 1, 2 + ("." in body.partition("@")[2])], body.lower()))
    taken = [(m.start, m.end) for m in found]
    next_taken = 0
    for match in _NUMBER.finditer(text):
        while next_taken < len(taken) and taken[next_taken][1] <= match.start():
            next_taken += 1
        if next_taken < len(taken) and taken[next_taken][0] < match.end():
            continue
        digits = "".join(_DIGIT.findall(match[0]))
        if len(digits) < 7:
            continue
        steps = 4 + min(4, (len(digits) - 7) // 3)
        features = [0, steps]
        features += [9] * (match[0].count(".") == 3) + [10] * ("+" in match[0]) + [11] * (len(digits) != len(match[0]))
        features += [12] * (14 <= len(digits) <= 19 and passes_luhn(digits))
        shared = match[0] if match[0].count(".") == 3 else digits[-9:] if len(digits) >= 9 else None
        found.append(Mention(match.start(), match.end(), features, shared))
    return sorted(found, key=lambda m: m.start)


def links(items: list[Mention]) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of linked mentions, and for each whether it skips: 0 for neighbours, 1 for others of the same value.

    A mention is linked to the last one that shares its value, so a value repeated n times has n - 1 links.
    """
    pairs, skips, last = [(i, i + 1) for i in range(len(items) - 1)], [0] * (len(items) - 1), {}
    for i, item in enumerate(items):
        if item.shared is not None:
            if item.shared in last:
                pairs.append((last[item.shared], i))
                skips.append(1)
            last[item.shared] = i
    return np.array(pairs, np.int64).reshape(-1, 2), np.array(skips, np.int64)


def known_labels(items: list[Mention], spans: list[Span]) -> np.ndarray:
    """For each mention the kind of the pattern match that it overlaps, from 1, or 0."""
    labels, first = np.zeros(len(items), np.int64), 0
    for i, item in enumerate(items):
        while first < len(spans) and spans[first][2] <= item.start and all(s[2] <= item.start for s in spans[first : first + 4]):
            first += 1
        for kind, start, end in spans[first : first + 8]:
            if start < item.end and end > item.start:
                labels[i] = KINDS.index(kind) + 1
                break
    return labels


def _log_sum(values: np.ndarray, axis: int) -> np.ndarray:
    top = values.max(axis=axis, keepdims=True)
    return np.log(np.exp(values - top).sum(axis=axis)) + top.squeeze(axis)


@dataclass
class RandomField:
    """Weights of the features (features x labels) and of linked labels (neighbour or skip x label x label)."""

    nodes: np.ndarray
    pairs: np.ndarray

    def own(self, items: list[Mention]) -> np.ndarray:
        return np.array([self.nodes[item.features].sum(axis=0) for item in items])

    def infer(self, own: np.ndarray, edges: np.ndarray, skips: np.ndarray, rounds: int = 8) -> tuple[np.ndarray, np.ndarray]:
        """Label probabilities of each mention and label pair probabilities of each link, by loopy message passing."""
        count, labels = len(edges), own.shape[1]
        start, end = np.concatenate([edges, edges[:, ::-1]]).T.reshape(2, -1)
        shared = self.pairs[skips]
        shared = np.concatenate([shared, shared.transpose(0, 2, 1)])
        sent = np.zeros((2 * count, labels))
        back = np.roll(np.arange(2 * count), count)
        for _ in range(rounds if count else 0):
            beliefs = own.copy()
            np.add.at(beliefs, end, sent)
            new = _log_sum((beliefs[start] - sent[back])[:, :, None] + shared, 1)
            sent = 0.5 * sent + 0.5 * (new - new.max(axis=1, keepdims=True))
        beliefs = own.copy()
        np.add.at(beliefs, end, sent)
        single = np.exp(beliefs - _log_sum(beliefs, 1)[:, None])
        ahead = beliefs[start[:count]] - sent[back[:count]]
        behind = beliefs[end[:count]] - sent[:count]
        joint = ahead[:, :, None] + behind[:, None, :] + shared[:count]
        joint = np.exp(joint - joint.max(axis=(1, 2), keepdims=True)) if count else joint
        return single, joint / joint.sum(axis=(1, 2), keepdims=True) if count else joint


def train_field(texts: list[str], passes: int = 12, rate: float = 0.3) -> RandomField:
    """Fit the random field to the pattern matches of some texts, by the difference of seen and expected counts.

    In each pass half of the mentions hide their own features. Otherwise these
    would explain every label and the links would learn nothing.
    """
    random = np.random.default_rng(5)
    labels = len(KINDS) + 1
    field = RandomField(np.zeros((FEATURES, labels)), np.zeros((2, labels, labels)))
    field.pairs[1] += 2 * np.eye(labels)
    examples = []
    for text in texts:
        items = mentions(text or "")
        if items:
            examples.append((items, *links(items), known_labels(items, pattern_spans(text))))
    for step in range(passes):
        size = rate / (1 + 0.2 * step)
        for items, edges, skips, truth in examples:
            hidden = random.random(len(items)) < 0.5
            items = [Mention(m.start, m.end, [0], m.shared) if hide else m for m, hide in zip(items, hidden)]
            single, joint = field.infer(field.own(items), edges, skips)
            wrong = np.eye(labels)[truth] - single
            scale = size / np.sqrt(len(items))
            for item, slope in zip(items, wrong):
                field.nodes[item.features] += scale * slope
            seen = np.zeros_like(joint)
            seen[np.arange(len(edges)), truth[edges[:, 0]], truth[edges[:, 1]]] = 1
            np.add.at(field.pairs, skips, scale * (seen - joint))
            field.pairs *= 1 - 0.001 * size
            field.nodes *= 1 - 0.001 * size
    return field


def find_personal_data(text: str | None, field: RandomField, least: float = 0.8) -> tuple[list[Span], list[Span]]:
    """Spans of the fixed patterns, and all spans: these and the mentions that the field is sure enough of."""
    text = text or ""
    spans = pattern_spans(text)
    if not spans:
        return spans, spans
    items = mentions(text)
    if not items:
        return spans, spans
    known = known_labels(items, spans)
    own = field.own(items)
    own[known > 0] -= 20
    own[known > 0, known[known > 0]] += 20
    edges, skips = links(items)
    single, _ = field.infer(own, edges, skips)
    best = single.argmax(axis=1)
    linked = {int(i) for pair in edges[skips == 1] for i in pair}
    added = [
        (KINDS[best[i] - 1], items[i].start, items[i].end)
        for i in linked
        if known[i] == 0 and best[i] > 0 and single[i, best[i]] >= least
    ]
    return spans, sorted([*spans, *added], key=lambda span: (span[1], KINDS.index(span[0])))


def masked(text: str | None, spans: list[Span]) -> str | None:
    """The text with each span replaced by its kind in angle brackets; of overlapping spans the first gives the kind."""
    if text is None or not spans:
        return text
    parts, done = [], 0
    for kind, start, end in spans:
        if start >= done:
            parts += [text[done:start], f"<{kind.upper()}>"]
        done = max(done, end)
    return "".join([*parts, text[done:]])


def fit_field(documents: DataFrame, text: str = "text", texts: int = 600) -> RandomField:
    """Train on about ``texts`` distinct texts that hold an address or a long number, chosen by hash over all rows."""
    value = F.col(text).cast("string")
    telling = documents.select(value.alias("text")).filter(F.col("text").rlike(r"[0-9][0-9 ().-]{5,}[0-9]|[0-9A-Za-z]@[0-9A-Za-z]"))
    hashed = telling.select("text", F.xxhash64("text").alias("draw"))
    count = hashed.count()
    part = hashed.filter(F.pmod("draw", F.lit(1_000_003)) < 1_000_003 * min(1.0, texts / max(1, count)))
    chosen = part.groupBy("draw").agg(F.min("text").alias("text")).toPandas().sort_values("draw")
    return train_field(chosen.text.tolist())


_SPAN = "array<struct<kind: string, start: int, end: int>>"


def mark_personal_data(documents: DataFrame, field: RandomField, text: str = "text") -> DataFrame:
    """Add ``pattern_spans``, ``spans`` (kind, start, end in code points) and ``masked_text`` to every row.

    A null text has no spans and stays null when masked. All rows and columns are
    kept; columns with these names are replaced.
    """
    documents = documents.drop("pattern_spans", "spans", "masked_text")
    schema = T.StructType([*documents.schema]).add("pattern_spans", T.StructType.fromDDL(f"s {_SPAN}")["s"].dataType)
    schema = schema.add("spans", schema["pattern_spans"].dataType).add("masked_text", "string")
    span = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shaped = lambda spans: [dict(zip(("kind", "start", "end"), s)) for s in spans]
        for batch in batches:
            texts = batch.column(text).to_pylist()
            found = [find_personal_data(value, field) for value in texts]
            columns = [
                pa.array([shaped(base) for base, _ in found], span),
                pa.array([shaped(spans) for _, spans in found], span),
                pa.array([masked(value, spans) for value, (_, spans) in zip(texts, found)], pa.string()),
            ]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], [*batch.schema.names, "pattern_spans", "spans", "masked_text"])

    return documents.mapInArrow(mark, schema)
