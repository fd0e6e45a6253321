"""Fingerprints, personal data and visible page text."""

from __future__ import annotations

import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tidemark.llm import fingerprints, page_text, personal_data


def shingle_count(text: str) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", text.lower())
    return len({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))}) if words else 0


def test_fingerprints_estimate_likeness_and_merge():
    random = np.random.default_rng(4)
    words = [f"w{i}" for i in random.integers(0, 10**6, 6000)]
    whole, half = " ".join(words), " ".join(words[:3000])
    a, b = fingerprints.fingerprint(whole), fingerprints.fingerprint(half)
    assert abs(fingerprints.resemblance(a, b) - 0.5) < 0.15
    assert fingerprints.containment(b, a) > 0.8 > 0.7 > fingerprints.containment(a, b)
    assert abs(fingerprints.distinct_shingles(a) / shingle_count(whole) - 1) < 0.3
    parts = [fingerprints.fingerprint(" ".join(words[i : i + 1004])) for i in range(0, 6000, 1000)]
    assert np.array_equal(fingerprints.merge(*parts), a)
    assert np.array_equal(fingerprints.from_text(fingerprints.to_text(a)), a)
    assert fingerprints.resemblance(fingerprints.fingerprint(None), fingerprints.fingerprint(" ")) == 1.0


def test_each_document_is_compared_with_the_next(spark, odd_documents, odd_texts):
    rows = sorted(fingerprints.compare_with_next(odd_documents).collect(), key=lambda row: row.doc_id)
    assert len(rows) == len(odd_texts)
    texts = [text or "" for text in odd_texts]
    for row, text, following in zip(rows, texts, [*texts[1:], texts[0]]):
        cut = len(text) // 4
        edited = text[: len(text) - cut] + following[:cut]
        assert (row.n_chars, row.edited_text) == (len(text), edited)
        own, new, other = (fingerprints.fingerprint(t) for t in (text, edited, following))
        assert (row.fingerprint, row.edited_fingerprint) == (fingerprints.to_text(own), fingerprints.to_text(new))
        assert (row.near_edited, row.near_next) == (fingerprints.resemblance(own, new), fingerprints.resemblance(own, other))
    assert fingerprints.compare_with_next(odd_documents.filter("false")).count() == 0
    one = fingerprints.compare_with_next(odd_documents.filter("doc_id = 8")).collect()
    assert len(one) == 1 and one[0].near_next == 1.0


def test_groups_of_fingerprints_merge(spark, odd_documents, odd_texts):
    found = fingerprints.fingerprint_documents(odd_documents)
    merged = fingerprints.merge_groups(found, "source").collect()
    everything = fingerprints.merge(*map(fingerprints.fingerprint, odd_texts))
    assert [row.fingerprint for row in merged] == [fingerprints.to_text(everything)]


PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_matches(text: str) -> list[tuple[str, int, int]]:
    found = []
    for kind, pattern in PATTERNS.items():
        for match in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", match[0])
            passes = {
                "email": True,
                "ip": all(int(part) <= 255 for part in match[0].split(".")) if kind == "ip" else False,
                "card": 14 <= len(digits) <= 19 and personal_data.passes_luhn(digits),
                "phone": 10 <= len(digits) <= 15,
            }
            if passes[kind]:
                found.append((kind, *match.span()))
    return sorted(found, key=lambda span: (span[1], list(PATTERNS).index(span[0])))


# Made-up pieces that put matches next to each other and inside each other.
PIECES = ["4111 1111 1111 1111", "4111111111111111", "+1 (212) 555-0100", "10.0.0.255", "300.1.1.1", "a.b", "@", "c-d.example", ".", " ", "-", "+", "7", "é", "x" * 70]


@settings(max_examples=500, deadline=None)
@given(st.lists(st.sampled_from(PIECES), max_size=9))
def test_patterns_equal_plain_expressions(pieces):
    text = "".join(pieces)
    assert personal_data.pattern_spans(text) == plain_matches(text)


@pytest.fixture(scope="module")
def field():
    # Made-up texts with made-up numbers; cards are known test numbers.
    texts = [f"Call +44 20 7946 0{i} or mail p{i}@example.org. Again: +44 20 7946 0{i}; order 77{i}00{i}." for i in range(100, 160)]
    texts += [f"Card 4111 1111 1111 1111 from 10.0.{i}.7, stock {i}1234567 and {i}1234567." for i in range(60)]
    return personal_data.train_field(texts)


def test_other_mentions_of_a_number_are_found(field):
    text = "Call +44 20 7946 0958 today. From here dial 020 7946 0958. Order 555123456 is ready."
    base, spans = personal_data.find_personal_data(text, field)
    assert [text[a:b] for _, a, b in base] == ["+44 20 7946 0958"]
    assert [(kind, text[a:b]) for kind, a, b in spans] == [("phone", "+44 20 7946 0958"), ("phone", "020 7946 0958")]
    assert personal_data.masked(text, spans) == "Call <PHONE> today. From here dial <PHONE>. Order 555123456 is ready."
    assert personal_data.find_personal_data("Part 5551234567, part 5551234567 in 2024.", field) == ([], [])


def test_every_row_keeps_its_columns(odd_documents, odd_texts, field):
    clashing = odd_documents.withColumnRenamed("source", "spans")
    rows = personal_data.mark_personal_data(clashing, field).collect()
    assert len(rows) == len(odd_texts) and rows[0].masked_text is None
    assert all(row.spans == [] and row.masked_text == row.text for row in rows)
    assert personal_data.fit_field(odd_documents.filter("false")).nodes.shape == (personal_data.FEATURES, 5)


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (None, ""),
        ("", ""),
        ("<title>no</title><p>a<p>b  <b>c</b>\nd", "a\n\nb c d"),
        ("<ul><li>x<li>y<ol><li>z<li>w</ol></ul>", "- x\n- y\n  1. z\n  2. w"),
        ("<table><tr><th>n<th>name<tr><td>22<td>b</table>after", "n   name\n22  b\n\nafter"),
        ("<div hidden>no</div>a<script>no</script><span style='display: none'>no</span>b", "ab"),
        ("<pre>  k\n    m</pre>", "  k\n    m"),
        ("one<br>two &amp; &lt;three", "one\ntwo & <three"),
        ("<p>broken <<< </b></table> still", "broken <<< still"),
        ("<head><title>t</title>Hello <b>you</b>", "Hello you"),
        ("<head><meta name=a><b>bold</b> first", "bold first"),
        ("<div>" * 250 + "<b>a</b><script>no()</script><style>no</style> b<p hidden>no<i>no</i></p>" + "</div>" * 250 + "c", "a b\nc"),
        ("<span aria-hidden=true>shown</span> <textarea>typed</textarea>", "shown typed"),
        ("<select><option>one<option selected>two</select> <select><optgroup><option>x<option>y</select>", "two x"),
        ("<table><tr><td colspan=2>both columns<td>z<tr><td>1<td>22<td>3</table>", "both columns  z\n1  22  3"),
    ],
)
def test_layout(html, text):
    assert page_text.visible_text(html) == text


def test_deep_and_empty_pages(spark):
    pages = spark.createDataFrame([(1, "<div>" * 5000 + "x", "old"), (2, None, None)], "page_id int, html string, text string")
    assert [tuple(row) for row in page_text.extract_text(pages).orderBy("page_id").collect()] == [(1, "x"), (2, "")]
    assert page_text.extract_text(pages.filter("false")).columns == ["page_id", "text"]
